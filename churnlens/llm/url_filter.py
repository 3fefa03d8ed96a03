"""Judging web addresses by their host and path.

Rules decide first: a rule names a host (with all its subdomains) and the start
of a path, and the longest rule that fits wins.  Other addresses are scored by
their words.  Host names run words together, so each is split by the most
probable sequence of known words (a Viterbi search over a unigram model), and a
multinomial naive Bayes model compares how often blocked and ordinary addresses
use the words of host and path.

Both models are counted over all addresses and stay tables: names and addresses
are joined with the words they hold, so no word is left out.  Addresses whose split host holds
one of the ``seeds`` (words of trades that fill the web with junk) are the
blocked class; naive Bayes then spreads the verdict to the words they share.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType

from churnlens.session import cut_lineage

RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

# Words that mark junk hosts: gambling, pills, adverts, adult and fraud.
SEEDS = (
    "ads adult affiliate banner bets betting bingo bonus casino cheap clicks coupon escort farm free gambling "
    "jackpot loan lottery malware payday pharmacy phishing pills poker porn promo replica scam sexy slots "
    "spam sweepstakes tracker track viagra warez win xxx"
).split()
# Seeds that are harmless on their own: only two different ones mark a host.
WEAK = frozenset("cheap clicks farm free bonus coupon loan promo track tracker win bets".split())

# What a seed that marks a host by itself counts for, as blocked addresses seen.
SEED_COUNT = 10

LONGEST_WORD = 20
# Letters of a name that are searched for words at once.
PART = 64


def host_of(url: Column) -> Column:
    """Between the first :// and the next / ? # or the end, A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ? # or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule that fits, or null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, rule).otherwise(found)
    return found


def split_words(name: str, cost: dict[str, float], unknown: float) -> list[str]:
    """The cheapest split of a run of letters into known words and unknown letters.

    ``cost`` is minus the log probability of a word; ``unknown`` is paid once
    per letter outside known words.  Neighbouring unknown letters form one word.
    """
    best, back = [0.0], [0]
    for end in range(1, len(name) + 1):
        options = [(best[end - 1] + unknown, end - 1)]
        for begin in range(max(0, end - LONGEST_WORD), end):
            if (c := cost.get(name[begin:end])) is not None:
                options.append((best[begin] + c, begin))
        value, begin = min(options)
        best.append(value)
        back.append(begin)
    words, end = [], len(name)
    while end:
        begin = back[end]
        words.append(name[begin:end])
        end = begin
    merged: list[str] = []
    for known, run in groupby(reversed(words), cost.__contains__):
        merged += run if known else ["".join(run)]
    return merged


def is_seeded(words: Iterable[str]) -> bool:
    found = set(words) & set(SEEDS)
    return bool(found - WEAK) or len(found) > 1


def _runs_together(name: str, words: set[str]) -> bool:
    """Whether a name consists of two or more of ``words``, each of three letters at least."""
    reached, longest = {0}, max(map(len, words), default=0)
    for end in range(3, len(name) + 1):
        begins = range(max(0, end - longest), end - 2)
        if any(b in reached and (b, end) != (0, len(name)) and name[b:end] in words for b in begins):
            reached.add(end)
    return len(name) in reached


def _with_words(names: DataFrame, words: DataFrame) -> DataFrame:
    """Add to each distinct name the ``words`` found anywhere in it, and their counts n.

    A long name is searched in overlapping parts, since finding a place in it takes
    the longer the farther back it lies.
    """
    part = F.expr(
        f"explode(transform(sequence(1, length(name), {PART}), i -> substring(name, i, {PART + LONGEST_WORD - 1})))"
    )
    piece = F.expr(
        "explode(array_distinct(flatten(transform(sequence(1, length(part) - 1), i -> "
        f"transform(sequence(2, least({LONGEST_WORD}, length(part) - i + 1)), k -> substring(part, i, k))))))"
    )
    # Pieces carry a digest of their name, not the name, which may be far longer than they are.
    names = names.withColumn("of", F.sha2("name", 256))
    parts = names.filter(F.length("name") > 1).select("of", part.alias("part")).filter(F.length("part") > 1)
    pieces = parts.select("of", piece.alias("word"))
    found = pieces.join(words.select("word", "n"), "word").groupBy("of")
    found = found.agg(F.collect_list("word").alias("words"), F.collect_list("n").alias("counts"))
    return names.join(found, "of", "left").drop("of")


@F.pandas_udf(BooleanType())
def _only_runs_together(names: pd.Series, words: pd.Series) -> pd.Series:
    return pd.Series([w is not None and _runs_together(name, set(w)) for name, w in zip(names, words)], dtype=bool)


@F.pandas_udf(ArrayType(StringType()))
def _letter_runs(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: re.findall(r"[^\W\d_]+", text))


@F.pandas_udf(BooleanType())
def _is_junk(words: pd.Series) -> pd.Series:
    return words.map(is_seeded).astype(bool)


def _word_counts(parts: DataFrame) -> DataFrame:
    """Words and their counts n: those that paths and hyphenated hosts spell out, the seeds, and plain host names.

    A plain host name is no word if it only runs other words together.
    """
    names = parts.select(F.explode(F.split("host", "[.]")).alias("name"), "n")
    spelt = names.filter("name like '%-%'").unionByName(parts.select(F.lower("path").alias("name"), "n"))
    spelt = spelt.select(F.explode(F.split("name", r"[^\p{L}]+")).alias("word"), "n", F.lit(False).alias("plain"))
    plain = names.filter("name not like '%-%'").select(F.col("name").alias("word"), "n", F.lit(True).alias("plain"))
    seeds = parts.sparkSession.createDataFrame([(w, 1, False) for w in SEEDS], "word string, n bigint, plain boolean")
    words = spelt.unionByName(plain).filter(F.length("word").between(2, LONGEST_WORD)).unionByName(seeds)
    counts = cut_lineage(words.groupBy("word").agg(F.sum("n").alias("n"), F.min("plain").alias("plain")))
    known = counts.filter("not plain").select("word", "n")
    plain = _with_words(counts.filter("plain").select(F.col("word").alias("name"), F.col("n").alias("uses")), known)
    plain = plain.filter(~_only_runs_together("name", "words")).select(F.col("name").alias("word"), F.col("uses").alias("n"))
    return cut_lineage(known.unionByName(plain))


def _host_words(parts: DataFrame) -> DataFrame:
    """The words of every distinct host, in order: host, own."""
    words = _word_counts(parts)
    total = words.agg(F.sum("n")).first()[0]

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, found: pd.Series, counts: pd.Series) -> pd.Series:
        out = []
        for name, known, uses in zip(names, found, counts):
            cost = {} if known is None else {w: -math.log(n / total) for w, n in zip(known, uses)}
            out.append(split_words(name, cost, math.log(total) + 1))
        return pd.Series(out, dtype=object)

    runs = cut_lineage(parts.select("host").distinct().select("host", F.posexplode(_letter_runs("host")).alias("at", "name")))
    pieces = _with_words(runs.select("name").distinct(), words).select("name", split("name", "words", "counts").alias("own"))
    ordered = F.sort_array(F.collect_list(F.struct("at", "own")))
    return runs.join(pieces, "name").groupBy("host").agg(F.flatten(ordered["own"]).alias("own"))


def judge_urls(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Return page_id, host, path, rule, verdict and junk_score for every row.

    Needs page_id and url; other columns are ignored.  ``verdict`` is the rule's
    where one fits, else "block" for a positive ``junk_score`` (log odds of the
    blocked class) and "allow" otherwise.  Null and malformed addresses have an
    empty host and path, no rule and the verdict "allow".
    """
    rules = RULES if rules is None else rules
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    # Paths count without their numbers, which leaves few distinct ones per host.
    urls = urls.withColumn("plain_path", F.regexp_replace("path", r"[0-9]+", "0"))
    parts = cut_lineage(urls.groupBy("host", F.col("plain_path").alias("path")).agg(F.count("*").alias("n")))
    own = F.coalesce("own", F.array().cast("array<string>"))
    tokens = F.concat(
        F.transform(own, lambda w: F.concat(F.lit("host:"), w)),
        F.transform(_letter_runs(F.lower("path")), lambda w: F.concat(F.lit("path:"), w)),
    )
    hosts = _host_words(parts).withColumn("seeded", _is_junk("own"))
    parts = cut_lineage(
        parts.join(hosts, "host", "left").select(
            "host", "path", "n", F.coalesce("seeded", F.lit(False)).alias("seeded"),
            F.col("own").isNotNull().alias("named"), tokens.alias("tokens"),
        )
    )
    used = parts.select("host", "path", "n", "seeded", F.explode("tokens").alias("token"))
    counts = cut_lineage(
        used.groupBy("token").agg(
            F.sum(F.when(F.col("seeded"), F.col("n")).otherwise(0)).alias("junk"),
            F.sum(F.when(F.col("seeded"), 0).otherwise(F.col("n"))).alias("fine"),
        )
    )
    size, junk, fine = counts.agg(
        F.count("*"), F.coalesce(F.sum("junk"), F.lit(0)), F.coalesce(F.sum("fine"), F.lit(0))
    ).first()
    even = math.log((fine + size + 1) / (junk + size + 1))
    odds = F.log((F.col("junk") + 1) / (F.col("fine") + 1)) + even
    strong = F.col("token").isin([f"host:{seed}" for seed in sorted(set(SEEDS) - WEAK)])
    least = F.lit(math.log(SEED_COUNT) + max(even, 0.0))
    odds = counts.select("token", F.when(strong, F.greatest(odds, least)).otherwise(odds).alias("odds"))
    prior = math.log((junk + SEED_COUNT) / (fine + SEED_COUNT))
    scores = cut_lineage(
        used.filter("host != ''").join(odds, "token").groupBy("host", "path").agg(F.sum("odds").alias("odds"))
        .join(parts.filter("named").select("host", "path"), ["host", "path"], "left_semi")
        .select("host", F.col("path").alias("plain_path"), (F.col("odds") + prior).alias("junk_score"))
    )
    urls = urls.join(scores, ["host", "plain_path"], "left")

    judged = urls.withColumn("rule", matching_rule(F.col("host"), F.col("path"), rules)).withColumn(
        "junk_score", F.coalesce("junk_score", F.lit(min(prior, 0.0)))
    )
    by_rule = F.lit(None).cast("string")
    for rule, verdict in rules.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    verdict = F.coalesce(by_rule, F.when(F.col("junk_score") > 0, "block").otherwise("allow"))
    return judged.select("page_id", "host", "path", "rule", verdict.alias("verdict"), "junk_score")

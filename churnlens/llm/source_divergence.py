"""How far the sources of a language differ in the terms they use.

Counting terms is the heavy part.  A task finds the terms of many texts at once
in their bytes and packs them by length: up to 8 bytes make one unsigned 64-bit
word, up to 16 bytes two, so equal terms are equal numbers.  A radix sort brings
equal terms together and the lengths of the runs are the counts.  Longer terms
are sorted as bytes, one bucket per length.  Spark then adds up the counts.

Shares are whole billionths from exact integer arithmetic, so the result does
not depend on how the rows are spread.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import cut_lineage

# A term of a language counts when at least so many of its documents have it.
MIN_DOCS = 30
# Terms reported per source.
TOP = 50
# Occurrences added to every term before shares are taken.
PRIOR = 5
BILLION = 1_000_000_000
# Bytes of text that a task packs at once; a longer text is packed alone.
BLOCK_BYTES = 8 << 20

# Terms are runs of letters: A to Z in either case and everything outside ASCII.
_FOLD = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalpha() else b if b > 127 else 0 for b in range(256))
_MASKS = np.array([(2**64 - 1) >> 8 * n << 8 * n for n in range(8, -1, -1)], np.uint64)


def _radix_order(columns: list[np.ndarray]) -> np.ndarray:
    """The order that sorts rows by the last column, then the one before it, and so on.

    Numpy sorts 16-bit numbers by radix, so each column is sorted digit by digit,
    the lowest first.
    """
    order = None
    for column in columns:
        for shift in range(0, 8 * column.itemsize, 16):
            digit = (column >> column.dtype.type(shift)).astype(np.uint16)
            if digit.any():
                step = np.argsort(digit if order is None else digit[order], kind="stable")
                order = step if order is None else order[step]
    return np.arange(len(columns[0])) if order is None else order


def _runs(terms: np.ndarray, doc: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, ...]:
    """First row, group, occurrences and documents of each run of rows equal in term and group."""
    same_term = terms[1:] == terms[:-1]
    if terms.ndim == 2:
        same_term = same_term.all(axis=1)
    of = group[doc]
    new = np.r_[True, ~(same_term & (of[1:] == of[:-1]))]
    first = np.flatnonzero(new)
    new_doc = new | np.r_[True, doc[1:] != doc[:-1]]
    return first, of[first], np.diff(np.r_[first, len(terms)]), np.add.reduceat(new_doc, first, dtype=np.int64)


def count_terms(texts: bytes, ends: np.ndarray, group: np.ndarray) -> Iterator[tuple]:
    """Count the terms of texts that lie one after another, each ended by a byte that no term has.

    ``ends`` holds the texts' ends and ``group`` their groups, in ascending
    order.  Yields (terms, groups, occurrences, documents), one entry per term
    and group.
    """
    folded = texts.translate(_FOLD) + bytes(16)
    raw = np.frombuffer(folded, np.uint8)
    edge = np.flatnonzero(np.diff(raw != 0, prepend=False))
    start, size = edge[::2], edge[1::2] - edge[::2]
    doc = np.searchsorted(ends, start, "right").astype(np.uint32)
    # The 8 bytes from any place on, as a number that sorts as they do.
    at = np.ndarray((len(raw) - 7,), ">u8", folded, strides=(1,))
    for low, high in ((1, 8), (9, 16)):
        own = np.flatnonzero((size >= low) & (size <= high))
        if len(own):
            words = [at[start[own] + skip].astype(np.uint64) & _MASKS[np.clip(size[own] - skip, 0, 8)]
                     for skip in range(0, high, 8)]
            order = _radix_order([doc[own], *reversed(words)])
            terms = np.stack(words, axis=1)[order]
            first, *counts = _runs(terms, doc[own][order], group)
            yield terms[first].astype(">u8").view(f"S{high}").ravel(), *counts
    for length in np.unique(size[size > 16]).tolist():
        own = np.flatnonzero(size == length)
        terms = np.ndarray((len(raw) - length + 1,), f"S{length}", folded, strides=(1,))[start[own]]
        order = np.argsort(terms, kind="stable")
        first, *counts = _runs(terms[order], doc[own][order], group)
        yield terms[order][first], *counts


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["lang", "source", "term", "n", "docs"]
    for batch in batches:
        frame = pd.DataFrame({"lang": batch["lang"].to_pandas(), "source": batch["source"].to_pandas()})
        group = frame.groupby(["lang", "source"], sort=False).ngroup().to_numpy()
        labels = frame.assign(group=group).drop_duplicates("group").sort_values("group")
        order = np.argsort(group, kind="stable")
        ordered = batch["text"].take(pa.array(order))
        sizes = pc.binary_length(ordered).to_numpy().astype(np.int64)
        block = np.cumsum(sizes) // BLOCK_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(sizes)]
        for a, b in zip(cuts, cuts[1:]):
            if a == b:
                continue
            texts = b"".join(ordered[a:b].to_pylist())
            for terms, of, n, docs in count_terms(texts, np.cumsum(sizes[a:b]), group[order[a:b]]):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(labels["lang"].to_numpy()[of], pa.string()),
                     pa.array(labels["source"].to_numpy()[of], pa.string()),
                     pa.array(terms.tolist(), pa.binary()), pa.array(n, pa.int64()), pa.array(docs, pa.int64())],
                    names,
                )


def _share(n: Column, total: Column, kinds: Column) -> Column:
    """The share of a term in whole billionths, from 1."""
    wide = "decimal(19,0)"
    part = (n + PRIOR).cast(wide) * F.lit(BILLION).cast("decimal(10,0)")
    whole = (total + PRIOR * kinds).cast(wide)
    return (F.lit(1) + F.call_function("div", part, whole)).cast("long")


def _add_differences(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Per language, the summed differences between every two sources over a batch of terms."""
    for batch in batches:
        for lang, rows in batch.groupby("lang", sort=False):
            absent = np.array(rows["absent"].iloc[0], np.int64)
            shares = np.tile(absent, (len(rows), 1))
            at = np.repeat(np.arange(len(rows)), rows["places"].map(len))
            shares[at, np.concatenate(rows["places"].to_list())] = np.concatenate(rows["shares"].to_list())
            sums = [np.abs(shares - shares[:, [i]]).sum(axis=0) for i in range(len(absent))]
            yield pd.DataFrame({"lang": lang, "place": range(len(absent)), "sums": sums})


def compare_sources(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP) -> DataFrame:
    """Differences between the sources of each language, and the terms that mark a source.

    Needs text, lang and source; other columns are ignored, nulls count as empty,
    and repeated rows count as often as they occur.  Terms are runs of letters
    with A to Z lower-cased; a language keeps those that at least ``min_docs`` of
    its documents have.  Returns lang, source, part, item, value, rank:

    * part ``pair``: every other source of the language, with the summed absolute
      difference of the two sources' term shares (0 without kept terms);
    * part ``term``: the ``top`` terms that the source uses more than its
      language does, with the difference of the shares.

    Ranks start at 1 with the greatest value, ties by item.  Shares and values are
    in billionths.  An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    # The added blank ends the last term of a text.
    found = docs.withColumn("text", F.concat("text", F.lit(" ")).cast("binary")).mapInArrow(
        _count_batches, "lang string, source string, term binary, n bigint, docs bigint"
    )
    counts = cut_lineage(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    kept = (
        counts.groupBy("lang", "term")
        .agg(F.sum("n").alias("in_lang"), F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= min_docs)
        .drop("docs")
    )
    counts = cut_lineage(counts.drop("docs").join(kept, ["lang", "term"]))

    # One row per source of a language, also without any kept term.
    langs = kept.groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("in_lang").alias("lang_total"))
    sources = (
        docs.select("lang", "source").distinct()
        .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0, ["total", "kinds", "lang_total"])
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1)
    )
    sources = cut_lineage(sources)

    shares = counts.join(sources, ["lang", "source"]).select(
        "lang", "source", "term", "place",
        _share(F.col("n"), F.col("total"), F.col("kinds")).alias("share"),
        _share(F.col("in_lang"), F.col("lang_total"), F.col("kinds")).alias("usual"),
    )
    by_value = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    terms = (
        shares.filter("share > usual")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                (F.col("share") - F.col("usual")).alias("value"))
        .withColumn("rank", F.row_number().over(by_value))
        .filter(F.col("rank") <= top)
    )

    absent = sources.filter("kinds > 0").groupBy("lang").agg(
        F.sort_array(F.collect_list(F.struct("place", _share(F.lit(0), F.col("total"), F.col("kinds")).alias("share"))))
        .getField("share").alias("absent")
    )
    vectors = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("place", "share")).alias("own")).join(absent, "lang")
    sums = vectors.select("lang", F.col("own.place").alias("places"), F.col("own.share").alias("shares"), "absent").mapInPandas(
        _add_differences, "lang string, place int, sums array<bigint>"
    )
    apart = sums.select("lang", "place", F.posexplode("sums").alias("other_place", "part")).groupBy(
        "lang", "place", "other_place"
    ).agg(F.sum("part").alias("value"))
    others = sources.select("lang", F.col("source").alias("item"), F.col("place").alias("other_place"))
    pairs = (
        sources.select("lang", "source", "place").join(others, "lang").filter("place != other_place")
        .join(apart, ["lang", "place", "other_place"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
        .withColumn("rank", F.row_number().over(by_value))
    )
    return pairs.unionByName(terms)


SOURCE_DIVERGENCE_SQL = r"""
    WITH d AS (
        SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
               regexp_extract_all(
                   translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                   '[^\x00-\x40\x5B-\x60\x7B-\x7F]+') AS terms
        FROM documents),
    t AS (SELECT row, lang, source, unnest(terms) AS term FROM d),
    kept AS (SELECT lang, term, count(*) AS n FROM t GROUP BY ALL HAVING count(DISTINCT row) >= 30),
    langs AS (SELECT lang, count(*) AS v, sum(n)::HUGEINT AS total FROM kept GROUP BY lang),
    sources AS (SELECT DISTINCT lang, source FROM d),
    counts AS (SELECT lang, source, term, count(*) AS n FROM t SEMI JOIN kept USING (lang, term) GROUP BY ALL),
    dense AS (
        SELECT s.lang, s.source, k.term, coalesce(c.n, 0) AS n, k.n AS lang_n,
               sum(coalesce(c.n, 0)) OVER (PARTITION BY s.lang, s.source)::HUGEINT AS total
        FROM sources s JOIN kept k USING (lang) LEFT JOIN counts c USING (lang, source, term)),
    shares AS (
        SELECT lang, source, term, n, 1 + 1000000000::HUGEINT * (n + 5) // (d.total + 5 * v) AS p,
               1 + 1000000000::HUGEINT * (lang_n + 5) // (l.total + 5 * v) AS q
        FROM dense d JOIN langs l USING (lang)),
    apart AS (
        SELECT a.lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS value
        FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
    parts AS (
        SELECT a.lang, a.source, 'pair' AS part, b.source AS item, coalesce(value, 0)::BIGINT AS value
        FROM sources a JOIN sources b ON a.lang = b.lang AND a.source <> b.source
        LEFT JOIN apart p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
        UNION ALL
        SELECT lang, source, 'term', term, (p - q)::BIGINT FROM shares WHERE n > 0 AND p > q)
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank FROM parts)
    WHERE part = 'pair' OR rank <= 50"""

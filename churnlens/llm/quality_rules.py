"""Rule-based quality filter whose cutoffs follow each language and source.

Every text is measured once: word and line statistics, all computed by Spark
SQL expressions.  A few measures have no sensible fixed cutoff across languages
and sources (average word length, symbols per word, share of repeated lines, ...), so their
limits come from quantile sketches of the corpus itself.  One mergeable sketch
is built per (language, source); the sketches of a language merge into the
language's, and those into the corpus's.  A group's limits blend all three levels,
and its own quantiles count for more the more rows it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.llm.texts import keep_rows, text_digest, whole_text
from churnlens.session import cut_lineage

WHITE = r"[ \t\n\x0B\f\r]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Measures with adaptive limits: name -> (value of a measured row, margin).  A value
# is an outlier beyond REACH times the way from the median to the outer quantiles,
# plus the margin, which is all that a measure has that is nearly always the same.
# One repeated line is no sign of a poor text, however short.
MEASURES = {
    "word_length": ("word_chars / n_words", 0.2),
    "symbol_rate": ("n_symbols / n_words", 0.05),
    "dup_line_rate": ("greatest(n_dup_lines - 1, 0) / n_lines", 0.1),
}
QUANTILES = (0.15, 0.5, 0.85)
REACH = 5.0
# Rows with which a (language, source) weighs as much as its language, and a
# language as much as the corpus.
PRIOR_ROWS = 200
# Size of a sketch; ranks are off by about 0.3%, and exact up to this many rows.
SKETCH_SIZE = 800


def _repeat_words(words: Column, hashes: Column) -> Column:
    """Words lying in a 5-word window that occurs at least twice in the text."""
    ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.aggregate(
        F.sort_array(
            F.transform(
                F.filter(
                    F.transform(
                        F.arrays_zip(
                            ordered.alias("own"),
                            F.concat(F.array(F.lit(None)), F.slice(ordered, 1, F.size(ordered) - 1)).alias("before"),
                            F.concat(F.slice(ordered, 2, F.size(ordered)), F.array(F.lit(None))).alias("after"),
                        ),
                        lambda t: F.struct(
                            t["own"]["i"].alias("i"),
                            (
                                F.coalesce(t["own"]["h"] == t["before"]["h"], F.lit(False))
                                | F.coalesce(t["own"]["h"] == t["after"]["h"], F.lit(False))
                            ).alias("twice"),
                        ),
                    ),
                    lambda t: t["twice"],
                ),
                lambda t: t["i"],
            )
        ),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("covered")),
        lambda acc, i: F.struct(
            (i + WINDOW).alias("end"),
            (acc["covered"] + i + WINDOW - F.greatest(acc["end"], i)).alias("covered"),
        ),
        lambda acc: acc["covered"],
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """One row per document with its counts; a null text counts as empty.

    Columns: doc_id, lang, source, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, n_lines, text_sha256.
    """
    text = whole_text()
    split = docs.select(
        "doc_id",
        "lang",
        "source",
        text.alias("text"),
        F.array_remove(F.split(text, f"{WHITE}+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike("[^ \\t\\n\\x0B\\f\\r]")).alias("lines"),
    )
    n = F.size("words")
    at = F.col("words")
    hashed = split.withColumn(
        "hashes",
        F.when(
            n >= WINDOW,
            F.transform(
                F.sequence(F.lit(0), n - WINDOW), lambda i: F.xxhash64(*[F.get(at, i + k) for k in range(WINDOW)])
            ),
        ).otherwise(F.array().cast("array<bigint>")),
    )
    return hashed.select(
        "doc_id",
        "lang",
        "source",
        n.cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("hashes")) == F.size("hashes"), 0)
        .otherwise(_repeat_words(at, F.col("hashes")))
        .cast("long")
        .alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        text_digest().alias("text_sha256"),
    )


def _quantiles(measure: str) -> Column:
    return F.array(*[F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in QUANTILES])


def _blend(own: Column, wider: Column, rows: Column, prior_rows: int) -> Column:
    """Quantiles between a group's own and those of what it is part of, by its number of rows."""
    return F.zip_with(own, wider, lambda a, b: (a * rows + b * prior_rows) / (rows + prior_rows))


def adaptive_limits(measured: DataFrame, prior_rows: int = PRIOR_ROWS, reach: float = REACH) -> DataFrame:
    """Lower and upper limit of every measure per (lang, source).

    ``measured`` holds rows with at least one word.
    """
    size = F.lit(SKETCH_SIZE)
    sketches = [F.kll_sketch_agg_double(F.expr(v).cast("double"), size).alias(m) for m, (v, _) in MEASURES.items()]
    merged = [F.kll_merge_agg_double(m, size).alias(m) for m in MEASURES]
    own = cut_lineage(measured.groupBy("lang", "source").agg(F.count("*").alias("n"), *sketches))
    by_lang = own.groupBy("lang").agg(F.sum("n").alias("n"), *merged)
    corpus = by_lang.agg(*merged)

    by_lang = by_lang.crossJoin(F.broadcast(corpus.select(*[_quantiles(m).alias(f"all_{m}") for m in MEASURES])))
    by_lang = by_lang.select(
        F.col("lang").alias("of_lang"),
        *[_blend(_quantiles(m), F.col(f"all_{m}"), F.col("n"), prior_rows).alias(f"lang_{m}") for m in MEASURES],
    )
    limits = []
    for m, (_, margin) in MEASURES.items():
        low, middle, high = (_blend(_quantiles(m), F.col(f"lang_{m}"), F.col("n"), prior_rows)[i] for i in range(3))
        limits += [
            (middle - reach * (middle - low) - margin).alias(f"{m}_min"),
            (middle + reach * (high - middle) + margin).alias(f"{m}_max"),
        ]
    return own.join(by_lang, F.col("lang").eqNullSafe(F.col("of_lang"))).select("lang", "source", *limits)


def judge_quality(docs: DataFrame, prior_rows: int = PRIOR_ROWS, reach: float = REACH) -> DataFrame:
    """Measure every document and decide whether it is kept.

    Needs doc_id, text, lang and source; other columns are ignored.  Returns one
    row per input row: doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept and text_sha256.

    A document fails the base rules with fewer than 10 words, or with more than
    20% of its words in repeated 5-word windows.  Of the others, those outside
    an adaptive limit of their language and source are not kept.  Null and empty
    texts have no words and fail; rows with a null language or source form
    groups of their own; an empty table gives an empty result.
    """
    measured = cut_lineage(measure_texts(docs)).withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    )
    limits = cut_lineage(adaptive_limits(measured.filter(~F.col("base_failed")), prior_rows, reach)).select(
        F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "*"
    ).drop("lang", "source")
    within = F.lit(True)
    for m, (value, _) in MEASURES.items():
        within = within & F.expr(value).between(F.col(f"{m}_min"), F.col(f"{m}_max"))
    return measured.join(
        limits,
        F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")),
        "left",
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        F.when(F.col("base_failed"), False).otherwise(F.coalesce(within, F.lit(True))).alias("kept"),
        "text_sha256",
    )


def drop_poor_texts(docs: DataFrame) -> DataFrame:
    """Keep the documents that pass, with all their columns."""
    return keep_rows(docs, judge_quality(docs), once=False)

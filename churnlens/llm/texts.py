"""Identity of texts, and applying per-row decisions back to whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlens.session import cut_lineage


def whole_text() -> Column:
    """The text column, with null read as empty."""
    return F.coalesce("text", F.lit(""))


def text_digest() -> Column:
    """SHA-256 of the whole text in UTF-8, lower-case hex."""
    return F.sha2(whole_text(), 256)


def keep_rows(docs: DataFrame, decisions: DataFrame, once: bool = True) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``decisions`` marks as kept.

    ``decisions`` has a row (doc_id, text_sha256, kept) for each row of ``docs``.
    Rows alike in both doc_id and text cannot be told apart by a join; if one of
    them is kept, exactly one comes out, or with ``once`` false all of them.
    """
    rows = cut_lineage(decisions.select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("sha"), "kept"))
    stay = rows.filter("kept").select("id", "sha").distinct()
    left = docs.select(F.struct("*").alias("doc"), F.col("doc_id").alias("of"), text_digest().alias("of_sha"))
    same = F.col("of").eqNullSafe(F.col("id")) & (F.col("of_sha") == F.col("sha"))
    left = left.join(stay, same, "left_semi")
    if not once:
        return left.select("doc.*")
    repeated = cut_lineage(
        rows.groupBy("id", "sha").agg(F.count("*").alias("n"), F.max("kept").alias("kept")).filter("n > 1 and kept")
    )
    if repeated.isEmpty():
        return left.select("doc.*")
    single = left.join(repeated, same, "left_semi").dropDuplicates(["of", "of_sha"])
    return left.join(repeated, same, "left_anti").unionByName(single).select("doc.*")

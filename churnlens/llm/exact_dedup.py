"""Exact duplicates of whole texts, found by merging sorted digest runs in a tree.

Every input partition yields a run of (digest, best row, count) sorted by
digest.  In each round the runs of neighbouring partitions are exchanged and
merged, several at a time, and only the best row of a digest survives.  A text
that fills a third of the corpus is thus reduced inside each task first and
then once per round, so it never gathers in one place.  All steps are Spark SQL
operations: the struct maximum makes Spark merge the runs in sorted order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.texts import keep_rows, text_digest, whole_text
from churnlens.session import cut_lineage

# Runs at the leaves of the tree, and how many merge into one per round.
RUNS = 64
FAN_IN = 8

# SHA-256 decides equality; length and an unrelated 64-bit hash verify each merge.
KEY = ("text_sha256", "n_bytes", "check")


def with_digest(docs: DataFrame) -> DataFrame:
    """Add text_sha256, n_bytes and check, the identity of a text (null counts as empty)."""
    return docs.withColumns(
        {"text_sha256": text_digest(), "n_bytes": F.octet_length(whole_text()), "check": F.xxhash64(whole_text())}
    )


def merge_runs(digests: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """Merge digest rows (KEY, run, best, members) to one row per digest.

    ``best`` is a struct ordered by preference: the greatest one stays.
    """
    while True:
        digests = digests.groupBy("run", *KEY).agg(F.max("best").alias("best"), F.sum("members").alias("members"))
        if runs <= 1:
            return digests.drop("run")
        runs = -(-runs // fan_in)
        digests = digests.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))


def find_exact_copies(docs: DataFrame, runs: int = RUNS, fan_in: int = FAN_IN) -> DataFrame:
    """Return one row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Needs doc_id and text; other columns are ignored.  Texts are equal when
    identical, with null read as empty.  The row with the greatest doc_id stays
    (a null doc_id is less than any other).  If that very row is repeated, one
    of the repeats is kept.  An empty table gives an empty result.
    """
    row = F.struct("doc_id", F.monotonically_increasing_id().alias("row"))
    digests = cut_lineage(
        with_digest(docs.select("doc_id", "text")).select(
            *KEY, row.alias("best"), F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run")
        )
    )
    # Written out so that the join below can split the rows of a large group.
    merged = cut_lineage(merge_runs(digests.withColumn("members", F.lit(1)), runs, fan_in))
    stays = merged.select(*KEY, F.col("best").alias("stays"), "members")
    return digests.join(stays, list(KEY)).select(
        F.col("best.doc_id").alias("doc_id"),
        F.col("stays.doc_id").alias("keep_id"),
        F.col("members").alias("group_size"),
        (F.col("best.row") == F.col("stays.row")).alias("kept"),
        "text_sha256",
    )


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """Keep one document of each group of equal texts, with all its columns."""
    return keep_rows(docs, find_exact_copies(docs))

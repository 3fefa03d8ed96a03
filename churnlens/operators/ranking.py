"""Numbering rows in a global order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-sorted (a distributed sort), each row gets its
partition index and its place inside the partition, the per-partition row
counts (one small row per partition) are turned into starting offsets, and each
row's position is its partition's offset plus its place.  The sorted rows are
materialised in the checkpoint folder first, so the count pass and the numbering
pass see exactly the same partitions even if executors are lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.session import cut_lineage

_LOCAL_BITS = (1 << 33) - 1


def with_positions(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Add a 1-based position (bigint) following ``order``; ties get consecutive positions."""
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_BITS)).alias("_local"),
    )
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_rows"))
    offsets = counts.select(
        "_part",
        (F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + F.col("_local") + 1).cast("long"))
        .drop("_part", "_local", "_offset")
    )

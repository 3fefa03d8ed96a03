"""Connected components of a link table, by alternating star operations.

Each round links every node to the smallest node it can see, once through its
larger and once through its smaller neighbours.  Components become stars in a
number of rounds that grows with the logarithm of their size, and no step
gathers a component in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.session import cut_lineage, drop_stored


def _star(links: DataFrame, smaller: bool) -> DataFrame:
    """Link the neighbours of each node a to the least node around it; stored, and ``links`` is deleted."""
    given = links
    if not smaller:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = cut_lineage(links.groupBy(F.col("a").alias("of")).agg(F.least(F.min("b"), F.col("of")).alias("least")))
    near = links.join(least, F.col("a") == F.col("of"))
    if smaller:
        moved = near.select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
        moved = moved.unionByName(least.select(F.col("of").alias("a"), F.col("least").alias("b")))
    else:
        moved = near.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    moved = cut_lineage(moved.distinct())
    drop_stored(given, least)
    return moved


def connected_components(links: DataFrame) -> DataFrame:
    """Turn links (a, b) into (node, root): every linked node but the roots, with its smallest member.

    Self-links and repeats are ignored; nodes must be non-null integers.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    links, before = cut_lineage(links), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        links, before = _star(_star(links, smaller=False), smaller=True), state

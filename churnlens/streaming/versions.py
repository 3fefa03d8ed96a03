"""Following the current version of each entity of a change log in a stream.

A streaming aggregation keeps, per entity (say an invoice), the set of versions
seen so far, each tagged with the micro-batch that delivered it.  Spark fixes
``current_timestamp()`` per micro-batch and logs it, so a replayed batch gets
the same tag.  For an entity touched by a batch, the version current before the
batch is the newest one delivered earlier, and the current version is the
newest of all.  When they differ, the old version's contribution is retracted
(sign -1) and the new one added (sign +1); an older or repeated version changes
nothing.  Everything runs as JVM expressions, and state stays per entity, so an
entity's history is never regrouped and no key is hot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def version_sets(log: DataFrame, key: str, contrib_cols: list[str], version: str = "updated_at") -> DataFrame:
    """Streaming aggregation: key -> set of (version, delivery batch, contributed values)."""
    tagged = log.select(
        key,
        F.struct(
            F.col(version).alias("v"),
            F.current_timestamp().alias("delivered"),
            *[F.col(c) for c in contrib_cols],
        ).alias("ver"),
    )
    return tagged.groupBy(key).agg(F.collect_set("ver").alias("versions"))


def _newest(versions: Column) -> Column:
    return F.array_max(versions)


def signed_changes(changed: DataFrame, contrib_cols: list[str]) -> DataFrame:
    """For the entities a micro-batch touched: rows (sign, *contrib_cols) to add to totals."""
    versions = F.col("versions")
    this_batch = F.array_max(F.transform(versions, lambda x: x["delivered"]))
    before = _newest(F.filter(versions, lambda x: x["delivered"] < this_batch))
    now = _newest(versions)

    def signed(sign: int, ver: Column) -> Column:
        return F.struct(F.lit(sign).cast("long").alias("sign"), *[ver[c].alias(c) for c in contrib_cols])

    rows = (
        F.when(before.isNull(), F.array(signed(1, now)))
        .when(now["v"] > before["v"], F.array(signed(-1, before), signed(1, now)))
    )
    return changed.select(F.explode(rows).alias("r")).select("r.*")

"""Keyed tables maintained by streaming queries, written once per micro-batch.

Each micro-batch writes the rows of the keys it changed into its own
``batch_id=<n>`` folder, replacing that folder if the batch is replayed after a
failure, so a replay never duplicates.  Two kinds of rows are kept:

* full rows (``mode="latest"``): per key, the row of the greatest batch id wins;
* additive deltas (``mode="sum"``): per key, the deltas of all batches add up.

Every ``compact_every`` micro-batches the sink folds the table into a snapshot
(``_snapshots/upto=<n>``).  A reader combines the newest snapshot with the batch
folders after it (pruned by the batch_id partition), so reads stay proportional
to the table plus recent changes, and writing a micro-batch costs in proportion
to the keys it changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from churnlens.session import is_missing_path

LATEST = "latest"
SUM = "sum"


def upsert_batch(changes: DataFrame, table_dir: str, batch_id: int) -> None:
    """Write one micro-batch's changed rows; idempotent for a replayed batch id."""
    changes.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/batch_id={int(batch_id)}")


def _latest_snapshot(spark: SparkSession, table_dir: str, through: int | None = None) -> int | None:
    try:
        snaps = spark.read.parquet(f"{table_dir}/_snapshots")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    if through is not None:
        snaps = snaps.where(F.col("upto") <= through)
    row = snaps.agg(F.max("upto")).first()
    return None if row is None else row[0]


def _fold(rows: DataFrame, key: list[str], mode: str, schema) -> DataFrame:
    if mode == SUM:
        measures = [f.name for f in schema.fields if f.name not in key]
        return rows.groupBy(*key).agg(*[F.sum(m).cast(schema[m].dataType).alias(m) for m in measures])
    w = Window.partitionBy(*key).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank", "batch_id")


def read_table(spark: SparkSession, table_dir: str, key: list[str], schema, mode: str = LATEST,
               through: int | None = None) -> DataFrame:
    """The current rows of a maintained table, optionally as of batch ``through``."""
    table_dir = table_dir.rstrip("/")
    upto = _latest_snapshot(spark, table_dir, through)
    try:
        history = spark.read.parquet(table_dir)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        history = None
    parts = []
    if history is not None:
        if through is not None:
            history = history.where(F.col("batch_id") <= through)
        recent = history if upto is None else history.where(F.col("batch_id") > upto)
        if mode == SUM:
            recent = recent.drop("batch_id")
        parts.append(recent)
    if upto is not None:
        snap = spark.read.parquet(f"{table_dir}/_snapshots/upto={upto}")
        if mode == LATEST:
            snap = snap.withColumn("batch_id", F.lit(upto).cast("int"))
        parts.append(snap)
    if not parts:
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p, allowMissingColumns=True)
    return _fold(rows, key, mode, schema).select(*[f.name for f in schema.fields])


def compact(spark: SparkSession, table_dir: str, key: list[str], schema, upto: int, mode: str = LATEST) -> None:
    """Fold everything up to micro-batch ``upto`` into one snapshot folder."""
    table_dir = table_dir.rstrip("/")
    current = read_table(spark, table_dir, key, schema, mode, through=upto)
    current.write.mode("overwrite").parquet(f"{table_dir}/_snapshots/upto={int(upto)}")


def upsert_sink(table_dir: str, key: list[str], schema, mode: str = LATEST, prepare=None,
                compact_every: int = 50):
    """A ``foreachBatch`` function that writes each micro-batch and compacts now and then."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch) if prepare is not None else batch
        upsert_batch(rows, table_dir, batch_id)
        if compact_every and batch_id > 0 and batch_id % compact_every == 0:
            compact(batch.sparkSession, table_dir, key, schema, batch_id, mode)

    return sink


def read_current(spark: SparkSession, table_dir: str, key: list[str], schema=None) -> DataFrame:
    """The current row of every key of a table of full rows."""
    if schema is None:
        schema = spark.read.parquet(table_dir.rstrip("/")).drop("batch_id").schema
    return read_table(spark, table_dir, key, schema, LATEST)


def sum_deltas(spark: SparkSession, table_dir: str, key: list[str], schema) -> DataFrame:
    """The current totals of every key: the sum of its deltas over all micro-batches."""
    return read_table(spark, table_dir, key, schema, SUM)

"""Named tables: stored under a name, replaced whole, read back by name or SQL.

Tables can be bucketed by an entity key when they are written.  Jobs that later
group or window by that key (for example, the latest version of each invoice)
then read co-located buckets and skip the shuffle of the largest table: the
shuffle is paid once, at load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Holds the number of buckets of a table, beside its files; Spark's readers skip the name.
_BUCKETS = "_buckets"


def replace_table(df: DataFrame, name: str, path: str | None = None, bucket_by: list[str] | None = None,
                  buckets: int | None = None, sort_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as table ``name``, replacing any earlier schema and rows.

    With ``path`` the table's files live at that location (an external table, the
    usual choice on a shared file system); otherwise in the session's warehouse.
    With ``bucket_by`` the rows are hash-bucketed into ``buckets`` buckets (and
    sorted within them by ``sort_by``).  A rerun replaces the table, never appends.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if bucket_by:
        n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Each task then holds whole buckets and writes one file for each.
        writer = df.repartition(n, *bucket_by).write.mode("overwrite").format("parquet").bucketBy(n, *bucket_by)
        if sort_by:
            writer = writer.sortBy(*sort_by)
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    if bucket_by and path is not None:
        spark = df.sparkSession
        spark.range(1).select(F.lit(n).alias("buckets")).write.mode("overwrite").parquet(f"{path}/{_BUCKETS}")
    return df.sparkSession.table(name)


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create ``database`` with its files under ``location`` unless it exists."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")


def attach_table(spark: SparkSession, name: str, path: str, schema: T.StructType,
                 bucket_by: list[str] | None = None, sort_by: list[str] | None = None) -> DataFrame:
    """Register existing table files under ``name`` (keeping their bucketing) and read them.

    The number of buckets is the one stored with the files: with any other, Spark
    would skip files or miss matches.  Used when a later session resumes from files an earlier one stored; an
    existing registration is kept as it is.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    clustered = ""
    if bucket_by:
        n = spark.read.parquet(f"{path}/{_BUCKETS}").first()["buckets"]
        sort = f" SORTED BY ({', '.join(sort_by)})" if sort_by else ""
        clustered = f" CLUSTERED BY ({', '.join(bucket_by)}){sort} INTO {n} BUCKETS"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet{clustered} LOCATION '{path}'")
    return spark.table(name)


def query_table(spark: SparkSession, name_or_sql: str) -> DataFrame:
    """Read a stored table by its name, or run SQL text over stored tables."""
    text = name_or_sql.strip()
    if " " not in text and "\n" not in text:
        return spark.table(text)
    return spark.sql(text)

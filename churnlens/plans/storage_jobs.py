"""Loading exports into stored tables and moving tables through CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens import schemas
from churnlens.operators import features
from churnlens.plans import common
from churnlens.session import new_run_dir
from churnlens.sources import csv as csv_io
from churnlens.sources.catalog import attach_table, query_table, replace_table

INGESTED = ("customers", "subscriptions", "invoices")
# Change logs are stored bucketed by their entity id and sorted by version, so the
# latest version of each entity is found without another shuffle.
BUCKETING = {
    "subscriptions": (["subscription_id"], ["subscription_id", "updated_at"]),
    "invoices": (["invoice_id"], ["invoice_id", "updated_at"]),
}


def read_export(spark: SparkSession, path: str, table: str, fmt: str = "csv") -> DataFrame:
    """Read one exported table from headed CSV (declared schema) or Parquet."""
    schema = schemas.TABLES[table]
    if fmt == "csv":
        return csv_io.read_csv(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def stored_table_name(name: str, database: str | None = None) -> str:
    return f"`{database}`.`{name}`" if database else name


def attach_stored(spark: SparkSession, name: str, output_dir: str, database: str | None = None) -> DataFrame:
    """A stored billing table, registered again from its files if this session lacks it."""
    bucket_by, sort_by = BUCKETING.get(name, (None, None))
    return attach_table(spark, stored_table_name(name, database), f"{output_dir}/{name}", schemas.TABLES[name],
                        bucket_by, sort_by)


def ingest_billing(spark: SparkSession, exports: dict[str, str], output_dir: str, fmt: str = "csv",
                   database: str | None = None, buckets: int | None = None) -> DataFrame:
    """Load the customers, subscriptions and invoices exports into stored tables.

    ``exports`` maps each table name to its export path.  Each table is replaced
    whole (a rerun never appends) and keeps every input row, copies and versions
    included; the change logs are bucketed by entity id.  Returns the load report:
    one row for customers (status null) and one row per raw status value of
    subscriptions and of invoices, with row counts.
    """
    stored = {}
    for name in INGESTED:
        df = read_export(spark, exports[name], name, fmt)
        bucket_by, sort_by = BUCKETING.get(name, (None, None))
        stored[name] = replace_table(df, stored_table_name(name, database), f"{output_dir}/{name}",
                                     bucket_by, buckets, sort_by)
    report = stored["customers"].agg(F.count("*").alias("row_count")).select(
        F.lit("customers").alias("table_name"), F.lit(None).cast("string").alias("status"), "row_count"
    )
    for name in ("subscriptions", "invoices"):
        report = report.unionByName(
            stored[name].groupBy("status").agg(F.count("*").alias("row_count")).select(
                F.lit(name).alias("table_name"), "status", "row_count"
            )
        )
    return report


INGEST_BILLING_SQL = """
    SELECT 'customers' AS table_name, NULL::VARCHAR AS status, count(*)::BIGINT AS row_count FROM customers
    UNION ALL SELECT 'subscriptions', status, count(*)::BIGINT FROM subscriptions GROUP BY status
    UNION ALL SELECT 'invoices', status, count(*)::BIGINT FROM invoices GROUP BY status"""


def table_replace(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                  name: str = "subscriptions") -> DataFrame:
    """Store the subscriptions log under ``name``, replacing any earlier table, and read it back."""
    out = output_dir or new_run_dir(spark, "table_replace")
    return replace_table(common.tables(spark, source_dir).subscriptions, name, f"{out}/{name}")


TABLE_REPLACE_SQL = "SELECT * FROM subscriptions"


def table_query(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the invoices log as table ``invoices`` and read it back through SQL text."""
    out = output_dir or new_run_dir(spark, "table_query")
    replace_table(common.tables(spark, source_dir).invoices, "invoices", f"{out}/invoices")
    return query_table(spark, "SELECT * FROM invoices")


TABLE_QUERY_SQL = "SELECT * FROM invoices"


def csv_export(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the feature rows to one headed CSV file in customer order and read it back."""
    out = output_dir or new_run_dir(spark, "csv_export")
    path = f"{out}/features_csv"
    csv_io.write_csv(common.feature_rows(spark, source_dir), path, order_by=features.first_rows_order())
    return csv_io.read_csv(spark, path, schemas.FEATURES)


def csv_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV export of the customers table with its declared types."""
    return csv_io.read_csv(spark, path, schemas.CUSTOMERS)

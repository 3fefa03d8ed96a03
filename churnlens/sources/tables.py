"""Reading the billing export folder.

An export folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Tables are read with their declared schemas, so a scan
reads only the columns a plan needs and filters reach the Parquet reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from churnlens import schemas


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one table of an export folder with its declared schema."""
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class BillingTables:
    """The four raw tables of a billing export, as lazily read DataFrames."""

    customers: DataFrame
    subscriptions: DataFrame
    invoices: DataFrame
    risk_replies: DataFrame


def load_billing_tables(spark: SparkSession, source_dir: str) -> BillingTables:
    return BillingTables(
        customers=read_table(spark, source_dir, "customers"),
        subscriptions=read_table(spark, source_dir, "subscriptions"),
        invoices=read_table(spark, source_dir, "invoices"),
        risk_replies=read_table(spark, source_dir, "risk_replies"),
    )

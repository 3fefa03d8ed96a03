"""Synthetic subscription and invoice tables generated for an export's customers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnlens.operators import synthetic
from churnlens.plans import common
from churnlens.plans.common import EXPORT_DAY


def generate_customers(spark: SparkSession, source_dir: str, run_day: dt.date = EXPORT_DAY,
                       seed: int = 42) -> DataFrame:
    """As many synthetic customers as the export has distinct customers."""
    n = common.tables(spark, source_dir).customers.select("customer_id").distinct().count()
    return synthetic.generate_customers(spark, n, run_day, seed)


def generate_subscriptions(spark: SparkSession, source_dir: str, run_day: dt.date = EXPORT_DAY,
                           seed: int = 42) -> DataFrame:
    """One synthetic subscription per customer of the export."""
    return synthetic.generate_subscriptions(common.tables(spark, source_dir).customers, run_day, seed)


def generate_invoices(spark: SparkSession, source_dir: str, seed: int = 42) -> DataFrame:
    """One to twelve synthetic monthly invoices per customer of the export."""
    return synthetic.generate_invoices(common.tables(spark, source_dir).customers, seed)

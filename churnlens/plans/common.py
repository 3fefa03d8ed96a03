"""Shared defaults and input loading for the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from churnlens.operators import features, versions
from churnlens.sources import load_billing_tables

# The day the billing export was taken; tenure, future-dated invoices and payment
# recency are measured to it unless a job is given another day.
EXPORT_DAY = dt.date(2026, 7, 1)
# Rows of the feature table, in key order, that are sent to the language model.
LLM_BUDGET = 20


def tables(spark: SparkSession, source_dir: str):
    return load_billing_tables(spark, source_dir)


def current_invoices(spark: SparkSession, source_dir: str):
    return versions.current_invoices(tables(spark, source_dir).invoices)


def current_subscriptions(spark: SparkSession, source_dir: str):
    return versions.current_subscriptions(tables(spark, source_dir).subscriptions)


def scored_features(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_DAY, budget: int = LLM_BUDGET):
    """Feature rows with subscription_id, failed_invoices and llm_status kept."""
    t = tables(spark, source_dir)
    return features.scored_features(t.customers, t.subscriptions, t.invoices, t.risk_replies, as_of, budget)


def feature_rows(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_DAY, budget: int = LLM_BUDGET):
    """The nine-column feature table."""
    return features.feature_table(scored_features(spark, source_dir, as_of, budget))

"""Current state of the change logs.

Subscriptions and invoices arrive as change logs: one row per version, some rows
delivered twice, some late.  The current state of an entity is its version with
the greatest ``updated_at``; rows equal in (key, updated_at) are exact copies, so
which copy wins does not matter.  Delivery order never matters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.numeric import month_start


def latest_versions(log: DataFrame, key: str, version: str = "updated_at") -> DataFrame:
    """One row per ``key``: the row with the greatest ``version``.

    Plans as one hash exchange on the key and a sort within partitions; keys are
    entity ids, so no group is large.
    """
    w = Window.partitionBy(key).orderBy(F.col(version).desc())
    return log.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_invoices(invoices: DataFrame) -> DataFrame:
    """The latest version of each invoice, all columns unchanged."""
    return latest_versions(invoices, "invoice_id")


def current_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """The latest version of each subscription, all columns unchanged."""
    return latest_versions(subscriptions, "subscription_id")


def distinct_customers(customers: DataFrame) -> DataFrame:
    """One row per customer: rows sharing a customer_id are copies, so whole-row distinct."""
    return customers.dropDuplicates()


def as_of_versions(log: DataFrame, key: str, cutoff, version: str = "updated_at") -> DataFrame:
    """The latest version of each entity among versions written before ``cutoff``."""
    return latest_versions(log.where(F.col(version) < F.lit(cutoff)), key, version)


def invoice_status_changes(invoices: DataFrame) -> DataFrame:
    """Invoices with two or more distinct versions, first and current status side by side.

    Rows equal in (invoice_id, updated_at) are copies, so whole-row distinct leaves
    one row per version.
    """
    versions = invoices.distinct()
    return (
        versions.groupBy("invoice_id")
        .agg(
            F.count("*").alias("versions"),
            F.min("updated_at").alias("first_at"),
            F.max("updated_at").alias("last_at"),
            F.min_by("status", "updated_at").alias("first_status"),
            F.max_by(F.struct("customer_id", "status"), "updated_at").alias("current"),
        )
        .where("versions >= 2")
        .select(
            "invoice_id",
            F.col("current.customer_id").alias("customer_id"),
            "first_status",
            F.col("current.status").alias("status"),
            "versions",
            "first_at",
            "last_at",
        )
    )


def dunning_recovery(invoices: DataFrame) -> DataFrame:
    """Per invoice month: invoices whose first version failed, and how many were collected later.

    An invoice counts when its earliest version has status exactly 'failed'; it is
    recovered when its current version has status exactly 'paid'.
    """
    per_invoice = (
        invoices.distinct()
        .groupBy("invoice_id")
        .agg(
            F.min_by("status", "updated_at").alias("first_status"),
            F.max_by(F.struct("status", "amount_paid", "created_at"), "updated_at").alias("now"),
        )
        .where(F.col("first_status") == F.lit("failed"))
    )
    recovered = F.col("now.status") == F.lit("paid")
    return per_invoice.groupBy(month_start("now.created_at").alias("month")).agg(
        F.count("*").alias("failed_first"),
        F.count_if(recovered).alias("recovered"),
        F.coalesce(F.sum(F.when(recovered, F.col("now.amount_paid"))), F.lit(0)).cast("long").alias("recovered_amount"),
        (F.count_if(recovered) / F.count("*")).alias("recovery_rate"),
    )

"""Data-quality checks on arriving rows and on the feature join's blind spots.

The validation jobs tag each raw row with the first rule it breaks; rows that
break none pass on unchanged.  Existence checks against customers use joins with
the stored distinct customer ids, which adaptive execution splits when one
invoice customer is very large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.numeric import days_between, normalized_status
from churnlens.operators.profiles import cancelled_everywhere
from churnlens.session import cut_lineage

INVOICE_STATUSES = ["paid", "failed", "open", "void"]
SUBSCRIPTION_STATUSES = ["active", "cancelled"]
# Rules of the longer of the two lists below.
MOST_REASONS = 5


def _known_ids(customers: DataFrame) -> DataFrame:
    # Stored, because a join can split a very large customer only if no aggregate feeds it directly.
    ids = cut_lineage(customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct())
    return ids.withColumn("_known", F.lit(True))


def _first_rule(rules: list[tuple[str, object]]):
    expr = None
    for name, broken in rules:
        cond = F.coalesce(broken, F.lit(False))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def invoice_reasons(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Every raw invoice row with ``reason``: the first rule it breaks, or null."""
    tagged = invoices.join(_known_ids(customers), "customer_id", "left")
    status_ok = F.col("status").isin(*INVOICE_STATUSES)
    reason = _first_rule([
        ("missing_customer", F.col("customer_id").isNull()),
        ("unknown_customer", F.col("_known").isNull()),
        ("bad_status", F.col("status").isNull() | ~status_ok),
        ("missing_amount_paid", F.col("amount_paid").isNull() & F.col("status").isin("paid", "failed", "void")),
        ("negative_amount", (F.col("amount_due") < 0) | (F.col("amount_paid") < 0)),
    ])
    return tagged.select(*invoices.columns, reason.alias("reason"))


def subscription_reasons(subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    """Every raw subscription row with ``reason``: the first rule it breaks, or null."""
    tagged = subscriptions.join(_known_ids(customers), "customer_id", "left")
    cancelled = normalized_status("status") == F.lit("cancelled")
    reason = _first_rule([
        ("unknown_customer", F.col("_known").isNull()),
        ("bad_status", F.col("status").isNull() | ~F.col("status").isin(*SUBSCRIPTION_STATUSES)),
        ("label_mismatch", F.col("is_churned").isNull()
         | (F.col("is_churned") != F.when(cancelled, F.lit(1)).otherwise(F.lit(0)))),
        ("bad_amount", F.col("plan_amount").isNull() | (F.col("plan_amount") <= 0)),
        ("end_before_start", F.col("current_period_end") < F.col("created_at")),
    ])
    return tagged.select(*subscriptions.columns, reason.alias("reason"))


def quarantined(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNotNull())


def passed(tagged: DataFrame) -> DataFrame:
    return tagged.where(F.col("reason").isNull()).drop("reason")


def reason_counts(tagged: DataFrame) -> DataFrame:
    return quarantined(tagged).groupBy("reason").agg(F.count("*").alias("rows"))


def orphan_invoices(current_invoices: DataFrame, customers: DataFrame) -> DataFrame:
    """Current invoices with a null customer or one that no customers row has."""
    return current_invoices.join(_known_ids(customers), "customer_id", "left_anti").select(
        "invoice_id",
        "customer_id",
        "amount_due",
        "created_at",
        F.col("customer_id").isNull().alias("missing"),
    )


def overpaid_invoices(current_invoices: DataFrame) -> DataFrame:
    return current_invoices.where(F.col("amount_paid") > F.col("amount_due")).select(
        "invoice_id",
        "customer_id",
        "amount_due",
        "amount_paid",
        (F.col("amount_paid") - F.col("amount_due")).alias("excess"),
    )


def invoices_after_cancellation(current_invoices: DataFrame, current_subscriptions: DataFrame) -> DataFrame:
    """Invoices dated after every subscription of their customer had ended by cancellation."""
    ended = cut_lineage(cancelled_everywhere(current_subscriptions))
    return (
        current_invoices.join(ended, "customer_id", "inner")
        .where(F.col("created_at") > F.col("end_day"))
        .select(
            "invoice_id",
            "customer_id",
            "created_at",
            "end_day",
            days_between("end_day", "created_at").alias("days_after"),
        )
    )


def customers_without_features(
    customers: DataFrame, subscriptions: DataFrame, current_invoices: DataFrame
) -> DataFrame:
    """Customers that get no feature row: no subscription at all, or no current invoice.

    A feature row needs a subscription and at least one current invoice, so these
    two reasons cover every customer that is not in the feature table.
    """
    ids = customers.select("customer_id").distinct()
    with_sub = subscriptions.select("customer_id").distinct().withColumn("_sub", F.lit(True))
    with_inv = (
        current_invoices.where(F.col("customer_id").isNotNull())
        .select("customer_id")
        .distinct()
        .withColumn("_inv", F.lit(True))
    )
    joined = ids.join(with_sub, "customer_id", "left").join(with_inv, "customer_id", "left")
    reason = F.when(F.col("_sub").isNull(), F.lit("no_subscription")).when(
        F.col("_inv").isNull(), F.lit("no_invoice")
    )
    return joined.select("customer_id", reason.alias("reason")).where(F.col("reason").isNotNull())

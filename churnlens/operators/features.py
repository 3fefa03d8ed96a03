"""The per-subscription churn feature table.

One row per current subscription whose customer has a customers row and at least
one current invoice: tenure, plan amount, invoice count, amount paid, payment
failure rate, the churn label and a language-model risk score.

``as_of`` fixes the day tenure is measured to.  It does not make the features
point-in-time correct: invoices dated after it still count, and so do invoices
after a cancellation (see :func:`point_in_time_features` for a rebuild from what
was known on a past day).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.numeric import age_days, utc_day_start
from churnlens.operators import enrichment, joins, rollups, versions
from churnlens.schemas import FEATURE_COLUMNS, MODEL_INPUTS, UNSCORED
from churnlens.session import cut_lineage


def base_features(
    customers: DataFrame,
    current_subscriptions: DataFrame,
    current_invoices: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Feature rows before language-model scoring, keyed by subscription_id.

    Columns: customer_id, subscription_id, name, plan_amount, subscription_age_days,
    is_churned, total_invoices, total_paid, payment_failure_rate, failed_invoices.
    """
    pairs = joins.join_subscriptions(customers, current_subscriptions)
    rollup = rollups.customer_rollup(current_invoices)
    joined = joins.join_invoice_rollup(pairs, rollup)
    return joined.select(
        "customer_id",
        "subscription_id",
        "name",
        "plan_amount",
        age_days("created_at", as_of).alias("subscription_age_days"),
        "is_churned",
        "total_invoices",
        "total_paid",
        "payment_failure_rate",
        "failed_invoices",
    )


def scored_features(
    customers: DataFrame,
    subscriptions: DataFrame,
    invoices: DataFrame,
    risk_replies: DataFrame,
    as_of: dt.date,
    budget: int = 20,
) -> DataFrame:
    """Feature rows from the raw logs, scored from recorded replies, keeping the helper columns.

    The unscored rows are materialised once: the budget pick and the final rows
    both read them, and recomputing the change-log versions for each would double
    the heaviest part of the plan.
    """
    base = base_features(
        customers,
        versions.current_subscriptions(subscriptions),
        versions.current_invoices(invoices),
        as_of,
    )
    return enrichment.score_from_recorded(cut_lineage(base), risk_replies, budget)


def feature_table(scored: DataFrame) -> DataFrame:
    """The nine stored feature columns, in order."""
    return scored.select(*FEATURE_COLUMNS)


def project_model_columns(features: DataFrame) -> DataFrame:
    """customer_id, the six model inputs in order, and the label."""
    return features.select("customer_id", *MODEL_INPUTS, "is_churned")


def scored_rows(features: DataFrame) -> DataFrame:
    """Rows that carry a language-model score (a parsed -1 looks unscored and drops too)."""
    return features.where(F.col("llm_risk_score") != UNSCORED)


def first_rows_order() -> list:
    """Order of the exported table, which has no subscription_id: customer_id, then longest tenure, then plan amount, label and score."""
    return [
        F.col("customer_id").asc(),
        F.col("subscription_age_days").desc(),
        F.col("plan_amount").asc(),
        F.col("is_churned").asc(),
        F.col("llm_risk_score").asc(),
    ]


def first_rows(keyed_features: DataFrame, n: int) -> DataFrame:
    """The first ``n`` feature rows by customer_id and subscription_id, the rows that a language model is asked about."""
    return feature_table(enrichment.pick_rows(keyed_features, n))


def point_in_time_features(
    customers: DataFrame,
    subscriptions: DataFrame,
    invoices: DataFrame,
    as_of: dt.date,
) -> DataFrame:
    """Features as they could have been known at the end of ``as_of`` (UTC).

    Only versions written before the start of the next day count, and only
    invoices dated on or before ``as_of``.  Later log rows never change the result.
    """
    cutoff = utc_day_start(as_of + dt.timedelta(days=1))
    subs = versions.as_of_versions(subscriptions, "subscription_id", cutoff)
    invs = versions.as_of_versions(invoices, "invoice_id", cutoff).where(F.col("created_at") <= F.lit(as_of))
    return base_features(customers, subs, invs, as_of).select(
        "subscription_id",
        "customer_id",
        "plan_amount",
        "subscription_age_days",
        "total_invoices",
        "total_paid",
        "payment_failure_rate",
        "is_churned",
    )

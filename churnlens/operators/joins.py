"""The two inner joins that attach subscriptions and invoice totals to customers.

Both join on customer_id.  The join sides are one row per customer or per
subscription, so no key is hot; Catalyst and adaptive execution choose between a
broadcast and a sort-merge join from the measured sizes at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from churnlens.functions.numeric import failure_rate


def join_subscriptions(customers: DataFrame, current_subscriptions: DataFrame) -> DataFrame:
    """Pairs of a customer and each of its current subscriptions; customers without one drop out."""
    people = customers.select("customer_id", "name").distinct()
    subs = current_subscriptions.select(
        "customer_id", "subscription_id", "plan_amount", "created_at", "is_churned"
    )
    return people.join(subs, "customer_id", "inner").select(
        "customer_id", "name", "subscription_id", "plan_amount", "created_at", "is_churned"
    )


def join_invoice_rollup(subscription_pairs: DataFrame, rollup: DataFrame) -> DataFrame:
    """Attach a customer's invoice totals to each of its subscriptions; customers without invoices drop out.

    ``rollup`` has customer_id, total_invoices, total_paid and failed_invoices.
    """
    return subscription_pairs.join(rollup, "customer_id", "inner").withColumn(
        "payment_failure_rate", failure_rate("failed_invoices", "total_invoices")
    )

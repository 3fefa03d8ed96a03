"""Recurring revenue over time and how long subscriptions last."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.numeric import month_start

MOVEMENTS = ["new", "returned", "expansion", "contraction", "churned"]


def revenue_movements(current_subscriptions: DataFrame, last_month: dt.date) -> DataFrame:
    """Per month, how new, returned, growing, shrinking and lost customers changed recurring revenue.

    A subscription adds its amount in the month it starts and takes it away in the
    month it ends.  Only these months of a customer are looked at: in all others
    the customer's amount is what it was.  A subscription that ends in the month
    of its start never runs at a month end.
    """
    begins, ends = month_start("created_at"), month_start("current_period_end")
    ended = F.col("is_churned") != 0
    amount = F.col("plan_amount")
    running = current_subscriptions.where(~ended | (ends > begins))
    changes = running.select(
        "customer_id",
        F.explode(F.array(
            F.struct(begins.alias("month"), amount.alias("change")),
            F.struct(F.when(ended, ends).alias("month"), (-amount).alias("change")),
        )).alias("c"),
    ).select("customer_id", "c.*").where(F.col("month") <= F.lit(last_month))
    monthly = changes.groupBy("customer_id", "month").agg(F.sum("change").alias("change"))

    earlier = Window.partitionBy("customer_id").orderBy("month")
    after = F.sum("change").over(earlier)
    steps = monthly.withColumn("after", after).withColumn("before", F.col("after") - F.col("change"))
    steps = steps.withColumn("known", F.max(F.col("after") > 0).over(earlier.rowsBetween(Window.unboundedPreceding, -1)))
    was, now, change = F.col("before") > 0, F.col("after") > 0, F.col("change")
    known = F.coalesce("known", F.lit(False))
    parts = {
        "new": (~was & now & ~known, change),
        "returned": (~was & now & known, change),
        "expansion": (was & now & (change > 0), change),
        "contraction": (was & now & (change < 0), -change),
        "churned": (was & ~now, -change),
    }
    totals = steps.groupBy("month").agg(
        *[F.sum(F.when(c, v).otherwise(0)).alias(name) for name, (c, v) in parts.items()], F.sum("change").alias("net")
    )

    # One row per month from here on.
    first = current_subscriptions.agg(F.min(begins).alias("first")).where(F.col("first") <= F.lit(last_month))
    months = first.select(F.explode(F.sequence("first", F.lit(last_month), F.expr("interval 1 month"))).alias("month"))
    closing = F.sum("net").over(Window.orderBy("month"))
    return (
        months.join(totals, "month", "left").fillna(0)
        .withColumn("closing", closing.cast("long"))
        .select("month", (F.col("closing") - F.col("net")).cast("long").alias("opening"),
                *[F.col(m).cast("long").alias(m) for m in MOVEMENTS], "closing")
    )


def survival(current_subscriptions: DataFrame, as_of: dt.date) -> DataFrame:
    """Kaplan-Meier estimate per plan: the share of subscriptions that lasts longer than each number of days.

    Subscriptions still running count as at risk up to their age, so young ones do
    not make a plan look short-lived.  After one aggregation there is a row per
    plan and number of days.
    """
    day = F.lit(as_of)
    ended = (F.col("is_churned") == 1) & (F.col("current_period_end") <= day)
    length = F.when(ended, F.greatest(F.datediff("current_period_end", "created_at"), F.lit(0))).otherwise(
        F.datediff(day, "created_at")
    )
    by_length = (
        current_subscriptions.where(F.col("created_at") <= day)
        .groupBy("plan", length.cast("long").alias("days"))
        .agg(F.count("*").alias("subscriptions"), F.count_if(ended).alias("ended"))
    )
    longest_first = Window.partitionBy("plan").orderBy(F.col("days").desc())
    shortest_first = Window.partitionBy("plan").orderBy("days")
    return (
        by_length.withColumn("at_risk", F.sum("subscriptions").over(longest_first))
        .where("ended > 0")
        .withColumn("survival", F.product((F.col("at_risk") - F.col("ended")) / F.col("at_risk")).over(shortest_first))
        .select("plan", "days", "at_risk", "ended", "survival")
    )

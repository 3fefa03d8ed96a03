"""Counts, churn breakdowns and feature summaries.

Every aggregate here is one pass with partial aggregation.  Reports that must list
a fixed set of categories (label classes, risk bands) compute them as conditional
counts in a single aggregate row and then unpivot, so an empty category still
appears with 0 and no join against a category table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlens.functions.numeric import days_between, month_start, normalized_status
from churnlens.schemas import MODEL_INPUTS, UNSCORED


def customer_count(customers: DataFrame) -> DataFrame:
    """Rows as loaded (copies included) and distinct customer ids, in one pass."""
    return customers.agg(
        F.count("*").alias("total_customers"),
        F.count_distinct("customer_id").alias("distinct_customers"),
    )


def status_counts(table: DataFrame) -> DataFrame:
    """Rows per status value exactly as stored; null is its own group."""
    return table.groupBy("status").agg(F.count("*").alias("count"))


def label_balance(features: DataFrame) -> DataFrame:
    return features.agg(
        F.count_if(F.col("is_churned") == 0).alias("active"),
        F.count_if(F.col("is_churned") == 1).alias("churned"),
    )


def mean_llm_score(features: DataFrame) -> DataFrame:
    """Rows carrying a score and their mean as a double (null when none)."""
    present = F.col("llm_risk_score") != UNSCORED
    return features.agg(
        F.count_if(present).alias("scored_rows"),
        F.avg(F.when(present, F.col("llm_risk_score").cast("double"))).alias("mean_score"),
    )


def _unpivot_inputs(wide: DataFrame, measures: list[str]) -> DataFrame:
    """Turn one aggregate row with ``<input>__<measure>`` columns into one row per input."""
    rows = [
        F.struct(F.lit(name).alias("feature"), *[F.col(f"{name}__{m}").alias(m) for m in measures])
        for name in MODEL_INPUTS
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def feature_profile(features: DataFrame) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of each model input, in one pass."""
    aggs = []
    for name in MODEL_INPUTS:
        c = F.col(name).cast("double")
        aggs += [
            F.count(c).alias(f"{name}__rows"),
            F.avg(c).alias(f"{name}__mean"),
            F.stddev_samp(c).alias(f"{name}__stddev"),
            F.min(c).alias(f"{name}__min"),
            F.max(c).alias(f"{name}__max"),
        ]
    return _unpivot_inputs(features.agg(*aggs), ["rows", "mean", "stddev", "min", "max"])


QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def approx_feature_quantiles(features: DataFrame, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of every model input from one pass of mergeable sketches.

    Each value is an actual input value whose rank is within n / ``accuracy`` of
    the requested rank.
    """
    qs = [float(q) for q in quantiles]
    wide = features.agg(
        *[
            F.percentile_approx(F.col(name).cast("double"), qs, accuracy).alias(name)
            for name in MODEL_INPUTS
        ]
    )
    rows = [
        F.struct(F.lit(name).alias("feature"), F.lit(q).alias("q"), F.col(name)[i].alias("value"))
        for name in MODEL_INPUTS
        for i, q in enumerate(qs)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def churn_rate_by_plan(current_subscriptions: DataFrame) -> DataFrame:
    return current_subscriptions.groupBy("plan").agg(
        F.count("*").alias("subscriptions"),
        F.count_if(F.col("is_churned") == 1).alias("churned"),
        (F.count_if(F.col("is_churned") == 1) / F.count("*")).alias("churn_rate"),
        F.avg(F.col("plan_amount").cast("double")).alias("mean_plan_amount"),
    )


def churn_rate_by_city(current_subscriptions: DataFrame, customers: DataFrame) -> DataFrame:
    """Churn per city over (customer, current subscription) pairs, spelling variants of a city as one.

    Only customers that have a customers row count, as in the feature join; the
    customers table is read once, for its ids and cities.
    """
    cities = customers.select("customer_id", "city").distinct()
    city = F.lower(F.regexp_replace(F.col("city"), r"^\s+|\s+$", "")).alias("city")
    return (
        current_subscriptions.select("customer_id", "is_churned")
        .join(cities, "customer_id", "inner")
        .groupBy(city)
        .agg(
            F.count_distinct("customer_id").alias("customers"),
            F.count("*").alias("subscriptions"),
            F.count_if(F.col("is_churned") == 1).alias("churned"),
        )
        .withColumn("churn_rate", F.col("churned") / F.col("subscriptions"))
    )


TENURE_BANDS = [30, 90, 180, 365, 730]


def _band_label(col: Column, bounds: list, fmt) -> Column:
    expr = None
    low = None
    for high in bounds:
        label = fmt(low, high)
        cond = col <= high
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
        low = high
    return expr.otherwise(F.lit(fmt(low, None)))


def churn_by_tenure(subscription_ages: DataFrame, bounds: list = TENURE_BANDS) -> DataFrame:
    """Churn per tenure band (days up to each bound, the last band open-ended)."""
    def fmt(low, high):
        if low is None:
            return f"..{high}"
        return f"{low + 1}..{high}" if high is not None else f"{low + 1}.."

    age = F.col("subscription_age_days")
    band = _band_label(age, bounds, fmt)
    order = F.when(age <= bounds[0], 0)
    for i, b in enumerate(bounds[1:], start=1):
        order = order.when(age <= b, i)
    order = order.otherwise(len(bounds))
    return (
        subscription_ages.groupBy(order.alias("band_order"), band.alias("tenure_band"))
        .agg(
            F.count("*").alias("subscriptions"),
            F.count_if(F.col("is_churned") == 1).alias("churned"),
        )
        .withColumn("churn_rate", F.col("churned") / F.col("subscriptions"))
    )


FAILURE_BANDS = [0.0, 0.1, 0.25, 0.5]


def churn_by_failure_rate(features: DataFrame, bounds: list = FAILURE_BANDS) -> DataFrame:
    """Churn per payment-failure-rate band of the feature rows: the model's main signal, in plain numbers."""
    def fmt(low, high):
        if low is None:
            return f"<={high}"
        return f"{low}-{high}" if high is not None else f">{low}"

    rate = F.col("payment_failure_rate")
    band = _band_label(rate, bounds, fmt)
    return (
        features.groupBy(band.alias("failure_band"))
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("is_churned") == 1).alias("churned"),
            (F.count_if(F.col("is_churned") == 1) / F.count("*")).alias("churn_rate"),
            F.avg(F.col("subscription_age_days").cast("double")).alias("mean_tenure_days"),
        )
    )


def signup_cohort_churn(current_subscriptions: DataFrame) -> DataFrame:
    """Churn by start month, with the lower median days to the end among churned ones.

    The median comes from a (month, days) histogram: partial aggregation keeps it
    small whatever the cohort size, and the lower median is the first day count
    whose running total reaches half the churned subscriptions.
    """
    subs = current_subscriptions.select(
        month_start("created_at").alias("cohort_month"),
        "is_churned",
        days_between("created_at", "current_period_end").alias("days_to_end"),
    )
    cohorts = subs.groupBy("cohort_month").agg(
        F.count("*").alias("subscriptions"),
        F.count_if(F.col("is_churned") == 1).alias("churned"),
    )
    hist = subs.where(F.col("is_churned") == 1).groupBy("cohort_month", "days_to_end").agg(F.count("*").alias("k"))
    w = Window.partitionBy("cohort_month").orderBy("days_to_end").rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy("cohort_month")
    median = (
        hist.withColumn("running", F.sum("k").over(w))
        .withColumn("n", F.sum("k").over(total))
        .where(F.col("running") * 2 >= F.col("n"))
        .groupBy("cohort_month")
        .agg(F.min("days_to_end").alias("median_days_to_end"))
    )
    return (
        cohorts.join(median, "cohort_month", "left")
        .select(
            "cohort_month",
            "subscriptions",
            "churned",
            (F.col("churned") / F.col("subscriptions")).alias("churn_rate"),
            "median_days_to_end",
        )
    )


def churned_revenue_by_month(current_subscriptions: DataFrame) -> DataFrame:
    """Per month of the cancellation day: cancelled subscriptions and their recurring plan amount."""
    cancelled = current_subscriptions.where(normalized_status("status") == F.lit("cancelled"))
    return cancelled.groupBy(month_start("current_period_end").alias("month")).agg(
        F.count("*").alias("cancellations"),
        F.sum("plan_amount").cast("long").alias("lost_plan_amount"),
        F.count_distinct("customer_id").alias("customers"),
    )


def top_paying_customers(rollup: DataFrame, customers: DataFrame, k: int = 10) -> DataFrame:
    """The k customers with the largest total paid (ties by id), named where known."""
    top = rollup.orderBy(F.col("total_paid").desc(), F.col("customer_id").asc()).limit(int(k))
    names = (
        customers.select("customer_id", "name")
        .join(F.broadcast(top.select("customer_id")), "customer_id", "left_semi")
        .distinct()
    )
    named = top.join(F.broadcast(names), "customer_id", "left")
    rank = F.row_number().over(Window.orderBy(F.col("total_paid").desc(), F.col("customer_id").asc()))
    return named.select(
        rank.cast("int").alias("rank"), "customer_id", "name", "total_paid", "total_invoices"
    )


def cancelled_everywhere(current_subscriptions: DataFrame) -> DataFrame:
    """Customers all of whose current subscriptions are cancelled, with the last end day."""
    cancelled = normalized_status("status") == F.lit("cancelled")
    return (
        current_subscriptions.groupBy("customer_id")
        .agg(F.bool_and(cancelled).alias("all_cancelled"), F.max("current_period_end").alias("end_day"))
        .where("all_cancelled")
        .select("customer_id", "end_day")
    )


DRIFT_EPSILON = 1e-6


def _long_inputs(df: DataFrame, columns: list[str]) -> DataFrame:
    rows = [F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns]
    return df.select(F.explode(F.array(*rows)).alias("r")).select("r.*").where(F.col("value").isNotNull())


def feature_drift(baseline: DataFrame, current: DataFrame, columns: list[str], bins: int = 10,
                  accuracy: int = 10_000) -> DataFrame:
    """Population stability index of each column between a baseline and a current table.

    Bin edges are the baseline's approximate quantiles (deduplicated); each value
    falls in the bin counted by how many edges lie below it.  Per bin, the shares
    of baseline and current rows give PSI = sum((c - b) * ln(c / b)), with empty
    shares raised to a small epsilon.  All counting is partial aggregation; only
    one small row per (column, bin) reaches the final step.
    """
    probs = [i / bins for i in range(1, bins)]
    edges = baseline.agg(*[
        F.array_distinct(F.percentile_approx(F.col(c).cast("double"), probs, accuracy)).alias(c) for c in columns
    ])
    edge_rows = edges.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("feature"), F.col(c).alias("edges")) for c in columns
    ])).alias("e")).select("e.*")

    def binned(df: DataFrame, side: str) -> DataFrame:
        long = _long_inputs(df, columns).join(F.broadcast(edge_rows), "feature")
        bin_of = F.size(F.filter("edges", lambda e: F.col("value") > e))
        return long.groupBy("feature", bin_of.alias("bin")).agg(F.count("*").alias(side))

    counts = binned(baseline, "b").join(binned(current, "c"), ["feature", "bin"], "full").fillna(0, ["b", "c"])
    totals = counts.groupBy("feature").agg(F.sum("b").alias("bn"), F.sum("c").alias("cn"))
    share_b = F.greatest(F.col("b") / F.col("bn"), F.lit(DRIFT_EPSILON))
    share_c = F.greatest(F.col("c") / F.col("cn"), F.lit(DRIFT_EPSILON))
    psi = counts.join(totals, "feature").groupBy("feature", "bn", "cn").agg(
        F.sum((share_c - share_b) * F.log(share_c / share_b)).alias("psi"),
        F.count("*").alias("bins"),
    )
    means_b = _long_inputs(baseline, columns).groupBy("feature").agg(F.avg("value").alias("baseline_mean"))
    means_c = _long_inputs(current, columns).groupBy("feature").agg(F.avg("value").alias("current_mean"))
    return psi.join(means_b, "feature", "left").join(means_c, "feature", "left").select(
        "feature",
        "psi",
        "bins",
        F.col("bn").alias("baseline_rows"),
        F.col("cn").alias("current_rows"),
        "baseline_mean",
        "current_mean",
    )

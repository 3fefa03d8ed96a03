"""Per-customer and per-month invoice aggregates.

All of them aggregate with partial (map-side) aggregation, so a customer that
holds a large share of the invoices is reduced inside each task before the
shuffle and never lands whole on one task.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions.numeric import days_between, failure_rate, month_start, utc_date

FAILED = "failed"
PAID = "paid"


def is_failed(status="status"):
    """Exactly the text 'failed'; other spellings and null are not failed payments."""
    col = F.col(status) if isinstance(status, str) else status
    return F.coalesce(col == F.lit(FAILED), F.lit(False))


def customer_rollup(current_invoices: DataFrame) -> DataFrame:
    """customer_id, total_invoices, total_paid, failed_invoices over invoices with a customer."""
    return (
        current_invoices.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count("invoice_id").alias("total_invoices"),
            F.coalesce(F.sum("amount_paid"), F.lit(0)).cast("long").alias("total_paid"),
            F.count_if(is_failed()).alias("failed_invoices"),
        )
    )


def invoice_rollup(current_invoices: DataFrame) -> DataFrame:
    return customer_rollup(current_invoices).select("customer_id", "total_invoices", "total_paid")


def failed_invoice_count(current_invoices: DataFrame) -> DataFrame:
    return customer_rollup(current_invoices).select("customer_id", "failed_invoices")


def payment_failure_rates(current_invoices: DataFrame) -> DataFrame:
    return customer_rollup(current_invoices).select(
        "customer_id",
        "failed_invoices",
        "total_invoices",
        failure_rate("failed_invoices", "total_invoices").alias("payment_failure_rate"),
    )


def monthly_billing_totals(current_invoices: DataFrame) -> DataFrame:
    """Billed, collected and failed per invoice month, with distinct paying customers."""
    paying = F.when((F.col("amount_paid") > 0) & F.col("customer_id").isNotNull(), F.col("customer_id"))
    return (
        current_invoices.groupBy(month_start("created_at").alias("month"))
        .agg(
            F.count("*").alias("invoices"),
            F.sum("amount_due").cast("long").alias("amount_due"),
            F.coalesce(F.sum("amount_paid"), F.lit(0)).cast("long").alias("amount_paid"),
            F.count_if(is_failed()).alias("failed"),
            F.count_distinct(paying).alias("paying_customers"),
        )
    )


def _paying(invoices: DataFrame) -> DataFrame:
    return invoices.where(F.col("customer_id").isNotNull() & (F.col("amount_paid") > 0))


def approx_distinct_payers_by_month(current_invoices: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct paying customers per month from mergeable theta sketches.

    Months of up to 2**lg_k payers are exact; beyond, the relative standard error
    is near 0.8% with lg_k 14.  Sketches merge map-side, so the shuffle carries
    one small sketch per month and task.
    """
    return (
        _paying(current_invoices)
        .groupBy(month_start("created_at").alias("month"))
        .agg(F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_k)).alias("paying_customers_est"))
    )


def days_since_last_payment(current_invoices: DataFrame, as_of: dt.date) -> DataFrame:
    paid = (F.col("status") == F.lit(PAID)) & (F.col("created_at") <= F.lit(as_of))
    return (
        current_invoices.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count_if(paid).alias("paid_invoices"),
            F.max(F.when(paid, F.col("created_at"))).alias("last_paid_day"),
        )
        .select(
            "customer_id",
            "paid_invoices",
            "last_paid_day",
            days_between("last_paid_day", F.lit(as_of)).alias("days_since_payment"),
        )
    )


def future_dated_invoices(current_invoices: DataFrame, as_of: dt.date) -> DataFrame:
    return (
        current_invoices.where(F.col("created_at") > F.lit(as_of))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("future_invoices"),
            F.min("created_at").alias("first_day"),
            F.max("created_at").alias("last_day"),
        )
    )


def late_invoice_arrivals(invoices: DataFrame, late_days: int = 7) -> DataFrame:
    """How many days after the invoice day each row was written, per invoice month."""
    delay = days_between("created_at", utc_date("updated_at"))
    return (
        invoices.select(month_start("created_at").alias("month"), delay.alias("delay_days"))
        .groupBy("month")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("delay_days") >= late_days).alias("late_rows"),
            F.max("delay_days").alias("max_delay_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


# --- runs of consecutive failed invoices -------------------------------------------------

_SEGMENT = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("first_created", T.DateType()),
    T.StructField("first_invoice", T.StringType()),
    T.StructField("n", T.LongType()),
    T.StructField("lead", T.LongType()),
    T.StructField("trail", T.LongType()),
    T.StructField("best", T.LongType()),
    T.StructField("all_failed", T.BooleanType()),
])
_SEGMENT_COLS = [f.name for f in _SEGMENT.fields]


def _merge_segments(a: dict, b: dict) -> dict:
    """Join two adjacent stretches of one customer's ordered invoices."""
    a = {k: (v.item() if hasattr(v, "item") else v) for k, v in a.items()}
    b = {k: (v.item() if hasattr(v, "item") else v) for k, v in b.items()}
    return {
        "customer_id": a["customer_id"],
        "first_created": a["first_created"],
        "first_invoice": a["first_invoice"],
        "n": a["n"] + b["n"],
        "lead": a["lead"] + b["lead"] if a["all_failed"] else a["lead"],
        "trail": a["trail"] + b["trail"] if b["all_failed"] else b["trail"],
        "best": max(a["best"], b["best"], a["trail"] + b["lead"]),
        "all_failed": a["all_failed"] and b["all_failed"],
    }


def _batch_segments(pdf: pd.DataFrame) -> pd.DataFrame:
    """One summary row per customer stretch of a sorted batch, computed on whole columns."""
    cust = pdf["customer_id"].to_numpy(dtype=object)
    failed = pdf["failed"].to_numpy(dtype=bool)
    m = len(failed)
    idx = np.arange(m)
    starts = np.flatnonzero(np.r_[True, cust[1:] != cust[:-1]])
    ends = np.r_[starts[1:], m]
    seg_of = np.repeat(np.arange(len(starts)), ends - starts)
    last_ok = np.maximum.accumulate(np.where(~failed, idx, -1))
    run_from = np.maximum(last_ok, starts[seg_of] - 1)
    run = np.where(failed, idx - run_from, 0)
    n = (ends - starts).astype(np.int64)
    lead = (np.minimum(np.minimum.reduceat(np.where(~failed, idx, m), starts), ends) - starts).astype(np.int64)
    return pd.DataFrame({
        "customer_id": cust[starts],
        "first_created": pdf["created_at"].to_numpy(dtype=object)[starts],
        "first_invoice": pdf["invoice_id"].to_numpy(dtype=object)[starts],
        "n": n,
        "lead": lead,
        "trail": run[ends - 1].astype(np.int64),
        "best": np.maximum.reduceat(run, starts).astype(np.int64),
        "all_failed": lead == n,
    }, columns=_SEGMENT_COLS)


def _segment_summaries(batches):
    """Summarise each customer's stretch of a sorted partition (carried across batches)."""
    pending = None
    for pdf in batches:
        if pdf.empty:
            continue
        segs = _batch_segments(pdf)
        if pending is not None:
            head = segs.iloc[0].to_dict()
            if pending["customer_id"] == head["customer_id"]:
                joined = _merge_segments(pending, head)
                segs = pd.concat([pd.DataFrame([joined], columns=_SEGMENT_COLS), segs.iloc[1:]], ignore_index=True)
            else:
                segs = pd.concat([pd.DataFrame([pending], columns=_SEGMENT_COLS), segs], ignore_index=True)
        pending = segs.iloc[-1].to_dict()
        if len(segs) > 1:
            yield segs.iloc[:-1]
    if pending is not None:
        yield pd.DataFrame([pending], columns=_SEGMENT_COLS)


def failed_payment_streaks(current_invoices: DataFrame, partitions: int | None = None) -> DataFrame:
    """Longest and latest run of consecutive failed invoices per customer.

    Invoices are ordered by (created_at, invoice_id) within each customer.  A
    per-customer window would put a very large customer on one task, so instead
    the invoices are range-partitioned on (customer_id, created_at, invoice_id):
    the sampled range bounds split a large customer over many tasks.  Each task
    summarises every stretch of a customer it holds (length, leading and trailing
    failed runs, best run); the summaries of one customer, at most one per task,
    are then merged in order with an associative fold.
    """
    spark = current_invoices.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = ["customer_id", "created_at", "invoice_id"]
    ordered = (
        current_invoices.where(F.col("customer_id").isNotNull())
        .select(*keys, is_failed().alias("failed"))
        .repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
    )
    segments = ordered.mapInPandas(_segment_summaries, schema=_SEGMENT)
    zero = F.struct(
        F.lit(0).cast("long").alias("n"),
        F.lit(0).cast("long").alias("lead"),
        F.lit(0).cast("long").alias("trail"),
        F.lit(0).cast("long").alias("best"),
        F.lit(True).alias("all_failed"),
    )

    def merge(acc, s):
        return F.struct(
            (acc["n"] + s["n"]).alias("n"),
            F.when(acc["all_failed"], acc["lead"] + s["lead"]).otherwise(acc["lead"]).alias("lead"),
            F.when(s["all_failed"], acc["trail"] + s["n"]).otherwise(s["trail"]).alias("trail"),
            F.greatest(acc["best"], s["best"], acc["trail"] + s["lead"]).alias("best"),
            (acc["all_failed"] & s["all_failed"]).alias("all_failed"),
        )

    ordered_segments = F.array_sort(
        F.collect_list(F.struct("first_created", "first_invoice", "n", "lead", "trail", "best", "all_failed"))
    )
    return (
        segments.groupBy("customer_id")
        .agg(F.aggregate(ordered_segments, zero, merge).alias("r"))
        .select(
            "customer_id",
            F.col("r.n").alias("invoices"),
            F.col("r.best").alias("longest_streak"),
            F.col("r.trail").alias("current_streak"),
        )
    )

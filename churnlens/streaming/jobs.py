"""Streaming jobs: latest language-model scores, invoice rollups and monthly billing.

Each job can run continuously (``trigger`` of the caller's choice) or, as the
registered queries do, process everything available and stop
(``availableNow``).  Restarting with the same checkpoint and table folders
resumes where the last committed micro-batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens.functions import replies as R
from churnlens.functions.numeric import month_start
from churnlens.operators.rollups import is_failed
from churnlens.session import new_run_dir, state_on_disk
from churnlens.streaming.sources import stream_table
from churnlens.streaming.upserts import SUM, read_current, sum_deltas, upsert_sink
from churnlens.streaming.versions import signed_changes, version_sets


def _run(stream: DataFrame, sink, checkpoint_dir: str, trigger: dict | None):
    writer = stream.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    # The invoice streams keep an entry per invoice, more than the heaps of a cluster hold.
    with state_on_disk(stream.sparkSession):
        query = writer.start()
    if not (trigger and "processingTime" in trigger):
        query.awaitTermination()
    return query


# --- latest language-model score per customer ---------------------------------------------------

LLM_SCORE_COLUMNS = ["customer_id", "reply_id", "score", "status", "requested_at", "attempts"]
LLM_SCORE_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("reply_id", T.LongType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("status", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("attempts", T.LongType()),
])


def latest_scores_stream(replies: DataFrame) -> DataFrame:
    """Streaming aggregation: per customer, the latest request's reply and the request count."""
    return replies.groupBy("customer_id").agg(
        F.max_by(
            F.struct("reply_id", "requested_at", "reply_text", "error"),
            F.struct("requested_at", "reply_id"),
        ).alias("r"),
        F.count("*").alias("attempts"),
    )


def _parse_latest(batch: DataFrame) -> DataFrame:
    parsed = R.parse_reply(F.col("r.reply_text"), F.col("r.error"))
    return batch.select(
        "customer_id",
        F.col("r.reply_id").alias("reply_id"),
        parsed["score"].alias("score"),
        parsed["status"].alias("status"),
        F.col("r.requested_at").alias("requested_at"),
        "attempts",
    )


def run_llm_scores(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                   max_files_per_trigger: int | None = None, trigger: dict | None = None,
                   compact_every: int = 50):
    replies = stream_table(spark, source_dir, "risk_replies", max_files_per_trigger)
    sink = upsert_sink(table_dir, ["customer_id"], LLM_SCORE_SCHEMA, prepare=_parse_latest, compact_every=compact_every)
    return _run(latest_scores_stream(replies), sink, checkpoint_dir, trigger)


def streaming_llm_scores(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Maintain each customer's latest language-model score as replies stream in."""
    out = output_dir or new_run_dir(spark, "streaming_llm_scores")
    run_llm_scores(spark, source_dir, f"{out}/table", f"{out}/checkpoint")
    return read_current(spark, f"{out}/table", ["customer_id"], LLM_SCORE_SCHEMA).select(*LLM_SCORE_COLUMNS)


# --- per-customer invoice rollup ---------------------------------------------------------------------

ROLLUP_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("total_invoices", T.LongType()),
    T.StructField("total_paid", T.LongType()),
    T.StructField("failed_invoices", T.LongType()),
])


def _customer_deltas(changes: DataFrame) -> DataFrame:
    sign = F.col("sign")
    return (
        changes.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum(sign).alias("total_invoices"),
            F.sum(sign * F.coalesce(F.col("amount_paid"), F.lit(0))).alias("total_paid"),
            F.sum(F.when(F.col("failed"), sign).otherwise(F.lit(0))).alias("failed_invoices"),
        )
    )


ROLLUP_CONTRIBUTIONS = ["customer_id", "amount_paid", "failed"]


def invoice_versions_stream(invoices: DataFrame, contributions: list[str]) -> DataFrame:
    """Per-invoice version sets of the invoice stream, with the derived contribution columns."""
    prepared = invoices.withColumn("failed", is_failed()).withColumn("month", month_start("created_at"))
    return version_sets(prepared, "invoice_id", contributions)


def rollup_deltas(changed_invoices: DataFrame) -> DataFrame:
    """Per-customer changes to (invoices, paid, failed) caused by one micro-batch."""
    return _customer_deltas(signed_changes(changed_invoices, ROLLUP_CONTRIBUTIONS))


def run_invoice_rollup(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, trigger: dict | None = None,
                       compact_every: int = 50):
    invoices = stream_table(spark, source_dir, "invoices", max_files_per_trigger)
    sink = upsert_sink(table_dir, ["customer_id"], ROLLUP_SCHEMA, mode=SUM, prepare=rollup_deltas, compact_every=compact_every)
    return _run(invoice_versions_stream(invoices, ROLLUP_CONTRIBUTIONS), sink, checkpoint_dir, trigger)


def current_rollup(spark: SparkSession, table_dir: str) -> DataFrame:
    """Customers that currently hold at least one invoice, with their totals."""
    return sum_deltas(spark, table_dir, ["customer_id"], ROLLUP_SCHEMA).where(F.col("total_invoices") > 0)


def streaming_invoice_rollup(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Maintain each customer's invoice count, amount paid and failed count from the invoice stream."""
    out = output_dir or new_run_dir(spark, "streaming_invoice_rollup")
    run_invoice_rollup(spark, source_dir, f"{out}/table", f"{out}/checkpoint")
    return current_rollup(spark, f"{out}/table")


# --- monthly billing totals ----------------------------------------------------------------------------

MONTHLY_SCHEMA = T.StructType([
    T.StructField("month", T.DateType()),
    T.StructField("invoices", T.LongType()),
    T.StructField("amount_due", T.LongType()),
    T.StructField("amount_paid", T.LongType()),
    T.StructField("failed", T.LongType()),
])


MONTHLY_CONTRIBUTIONS = ["month", "amount_due", "amount_paid", "failed"]


def monthly_deltas(changed_invoices: DataFrame) -> DataFrame:
    """Per-month changes to the billing totals caused by one micro-batch."""
    sign = F.col("sign")
    return signed_changes(changed_invoices, MONTHLY_CONTRIBUTIONS).groupBy("month").agg(
        F.sum(sign).alias("invoices"),
        F.sum(sign * F.col("amount_due")).alias("amount_due"),
        F.sum(sign * F.coalesce(F.col("amount_paid"), F.lit(0))).alias("amount_paid"),
        F.sum(F.when(F.col("failed"), sign).otherwise(F.lit(0))).alias("failed"),
    )


def run_monthly_billing(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, trigger: dict | None = None,
                        compact_every: int = 50):
    invoices = stream_table(spark, source_dir, "invoices", max_files_per_trigger)
    sink = upsert_sink(table_dir, ["month"], MONTHLY_SCHEMA, mode=SUM, prepare=monthly_deltas, compact_every=compact_every)
    return _run(invoice_versions_stream(invoices, MONTHLY_CONTRIBUTIONS), sink, checkpoint_dir, trigger)


def current_monthly(spark: SparkSession, table_dir: str) -> DataFrame:
    return sum_deltas(spark, table_dir, ["month"], MONTHLY_SCHEMA).where(F.col("invoices") > 0)


def streaming_monthly_billing(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Maintain monthly billed, collected and failed totals as the invoice log streams in."""
    out = output_dir or new_run_dir(spark, "streaming_monthly_billing")
    run_monthly_billing(spark, source_dir, f"{out}/table", f"{out}/checkpoint")
    return current_monthly(spark, f"{out}/table")

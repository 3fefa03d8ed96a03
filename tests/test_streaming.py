import datetime as dt
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from churnlens import schemas
from churnlens.operators import enrichment, rollups, versions
from churnlens.streaming import jobs
from churnlens.streaming.upserts import read_current, upsert_batch

UTC = dt.timezone.utc


def _t(d, h=0):
    return dt.datetime.fromisoformat(d).replace(hour=h, tzinfo=UTC)


# A small invoice change log, made up for the test, in delivery order.
LOG = [
    ("i1", "c1", 100, 0, "failed", "2026-01-01", _t("2026-01-01")),
    ("i2", "c1", 100, 100, "paid", "2026-01-15", _t("2026-01-15")),
    ("i3", "c2", 200, None, "open", "2026-02-01", _t("2026-02-01")),
    ("i1", "c1", 100, 100, "paid", "2026-01-01", _t("2026-01-09")),   # retry paid
    ("i2", "c1", 100, 100, "paid", "2026-01-15", _t("2026-01-15")),   # delivered twice
    ("i4", None, 50, 50, "paid", "2026-02-03", _t("2026-02-03")),
    ("i3", "c3", 200, 200, "paid", "2026-02-01", _t("2026-02-10")),   # moves to c3
    ("i5", "c2", 300, 0, "FAILED", "2026-03-01", _t("2026-03-01")),
    ("i1", "c1", 100, 0, "failed", "2026-01-01", _t("2026-01-05")),   # late, older: ignored
    ("i6", "c2", 300, 0, "failed", "2026-03-02", _t("2026-03-02")),
    ("i6", "c2", 300, 0, "failed", "2026-03-02", _t("2026-03-02")),
    ("i7", "c4", 10, 10, "paid", "2026-03-03", _t("2026-03-03")),
    ("i7", "c2", 10, 10, "paid", "2026-03-03", _t("2026-03-04")),     # moves c4 -> c2, c4 empties
]


def _write_files(folder, rows, start):
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema([("invoice_id", pa.string()), ("customer_id", pa.string()), ("amount_due", pa.int64()),
                        ("amount_paid", pa.int64()), ("status", pa.string()), ("created_at", pa.date32()),
                        ("updated_at", pa.timestamp("us", tz="UTC"))])
    for k, chunk in enumerate(rows):
        df = pd.DataFrame(chunk, columns=[f.name for f in schema])
        df["created_at"] = pd.to_datetime(df["created_at"]).dt.date
        pq.write_table(pa.Table.from_pandas(df, schema=schema, preserve_index=False),
                       f"{folder}/part-{start + k:04d}.parquet")


def _batch_df(spark):
    rows = [(r[0], r[1], r[2], r[3], r[4], dt.date.fromisoformat(r[5]), r[6]) for r in LOG]
    return spark.createDataFrame(rows, schemas.INVOICES)


def test_invoice_rollup_and_months_survive_a_restart(spark, scratch):
    src = f"{scratch}/src"
    folder = f"{src}/invoices.parquet"
    chunks = [LOG[0:2], LOG[2:5], LOG[5:6], LOG[6:9], LOG[9:12], LOG[12:]]
    _write_files(folder, chunks[:3], 0)
    out = f"{scratch}/out"
    jobs.run_invoice_rollup(spark, src, f"{out}/r", f"{out}/rc", max_files_per_trigger=1, compact_every=2)
    jobs.run_monthly_billing(spark, src, f"{out}/m", f"{out}/mc", max_files_per_trigger=2)
    _write_files(folder, chunks[3:], 3)  # more of the log lands while the jobs are stopped
    jobs.run_invoice_rollup(spark, src, f"{out}/r", f"{out}/rc", max_files_per_trigger=1, compact_every=2)
    jobs.run_invoice_rollup(spark, src, f"{out}/r", f"{out}/rc", max_files_per_trigger=1)  # nothing new
    jobs.run_monthly_billing(spark, src, f"{out}/m", f"{out}/mc", max_files_per_trigger=2, compact_every=1)

    current = versions.current_invoices(_batch_df(spark))
    want = rollups.customer_rollup(current).select("customer_id", "total_invoices", "total_paid", "failed_invoices")
    got = jobs.current_rollup(spark, f"{out}/r")
    assert sorted(got.collect()) == sorted(want.collect())
    assert {r["customer_id"] for r in got.collect()} == {"c1", "c2", "c3"}

    want_m = rollups.monthly_billing_totals(current).drop("paying_customers")
    got_m = jobs.current_monthly(spark, f"{out}/m")
    assert sorted(got_m.collect()) == sorted(want_m.collect())
    assert os.path.isdir(f"{out}/r/_snapshots/upto=4") and os.path.isdir(f"{out}/m/_snapshots/upto=2")


def test_latest_scores_stream_equals_batch(spark, scratch):
    src = f"{scratch}/src"
    folder = f"{src}/risk_replies.parquet"
    os.makedirs(folder)
    # Replies made up for the test, one file per delivery.
    rows = [
        (1, "c1", _t("2026-06-10"), "m1", "4", None),
        (2, "c1", _t("2026-06-12"), "m1", None, "timeout"),
        (3, "c2", _t("2026-06-12"), "m2", " ８ ", None),
        (4, "c1", _t("2026-06-11"), "m1", "9", None),     # arrives late, older request
        (5, "c2", _t("2026-06-12"), "m2", "3", None),     # same time, greater id wins
    ]
    schema = pa.schema([("reply_id", pa.int64()), ("customer_id", pa.string()),
                        ("requested_at", pa.timestamp("us", tz="UTC")), ("model", pa.string()),
                        ("reply_text", pa.string()), ("error", pa.string())])
    for k, chunk in enumerate([rows[:2], rows[2:3], rows[3:]]):
        pq.write_table(pa.Table.from_pandas(pd.DataFrame(chunk, columns=schema.names), schema=schema,
                                            preserve_index=False), f"{folder}/part-{k}.parquet")
    jobs.run_llm_scores(spark, src, f"{scratch}/t", f"{scratch}/c", max_files_per_trigger=1, compact_every=1)
    got = read_current(spark, f"{scratch}/t", ["customer_id"], jobs.LLM_SCORE_SCHEMA).select(*jobs.LLM_SCORE_COLUMNS)
    want = enrichment.latest_replies(spark.createDataFrame(rows, schemas.RISK_REPLIES))
    assert sorted(got.collect()) == sorted(want.collect())
    by = {r["customer_id"]: r for r in got.collect()}
    assert (by["c1"]["score"], by["c1"]["status"], by["c1"]["attempts"]) == (5, "fallback", 3)
    assert (by["c2"]["reply_id"], by["c2"]["score"]) == (5, 3)


def test_replayed_micro_batch_does_not_duplicate(spark, scratch):
    rows = spark.createDataFrame([("c1", 1)], "customer_id string, n long")
    upsert_batch(rows, f"{scratch}/t", 3)
    upsert_batch(rows, f"{scratch}/t", 3)
    assert spark.read.parquet(f"{scratch}/t").count() == 1


def test_score_sink_replay_keeps_a_full_rescore(spark, scratch, sf001):
    """Replaying a micro-batch that changed the picks must rescore every row again."""
    import datetime as dt

    from pyspark.sql import functions as F

    from churnlens.plans import common, model_jobs
    from churnlens.sources import load_billing_tables
    from churnlens.streaming.scores import ScoreSink, current_scores

    fitted = model_jobs.trained_model(spark, sf001)
    t = load_billing_tables(spark, sf001)
    sink = ScoreSink(spark, fitted.model, t.customers, t.subscriptions, t.risk_replies, f"{scratch}/s",
                     dt.date(2026, 7, 1), 20)
    invoices = common.tables(spark, sf001).invoices.withColumn("failed", F.coalesce(F.col("status") == "failed",
                                                                                   F.lit(False)))
    early = invoices.where(F.col("customer_id") < "cust_0000000050").select("invoice_id").distinct()
    later = invoices.join(early, "invoice_id", "left_semi")
    first = invoices.join(early, "invoice_id", "left_anti")

    def version_sets(rows, delivered):
        return rows.groupBy("invoice_id").agg(F.collect_set(F.struct(
            F.col("updated_at").alias("v"), F.lit(delivered).cast("timestamp").alias("delivered"),
            "customer_id", "amount_paid", "failed")).alias("versions"))

    sink(version_sets(first, "2026-01-01 00:00:00"), 0)
    second = version_sets(later, "2026-01-02 00:00:00")
    sink(second, 1)
    sink(second, 1)  # the same micro-batch again, as after a failure
    got = sorted(current_scores(spark, f"{scratch}/s").collect())
    want = sorted(model_jobs.score_customers(spark, sf001).collect())
    assert got == want


def test_invoice_state_is_kept_on_disk(spark, scratch):
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    _write_files(f"{scratch}/src/invoices.parquet", [LOG], 0)
    query = jobs.run_invoice_rollup(spark, f"{scratch}/src", f"{scratch}/r", f"{scratch}/rc")
    metrics = [op["customMetrics"] for p in query.recentProgress for op in p["stateOperators"]]
    assert metrics and all("rocksdbPutCount" in m for m in metrics)
    assert spark.conf.get(provider) == before

"""Rescoring customers with the saved churn model as their invoices change.

The invoice log streams through the per-invoice version sets (each invoice at
its current version).  Every micro-batch adds the changed customers' deltas to
the rollup table, then rebuilds and rescores only the feature rows of those customers, against fixed
customers, subscriptions and recorded replies and a model loaded once.

Two inputs of a score are shared by all rows: which rows carry a language-model
score (the first ``budget`` feature rows by key) and the fill value for the rest
(the mean of those scores).  When a batch changes either, every row is rescored
once; otherwise only the touched customers are.  A customer left without
invoices gets its rows removed (a tombstone in the upsert table).
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnlens import schemas
from churnlens.functions.numeric import age_days, failure_rate
from churnlens.operators import enrichment, joins, model, scoring, versions
from churnlens.plans.common import EXPORT_DAY, LLM_BUDGET
from churnlens.plans.model_jobs import trained_model
from churnlens.schemas import FALLBACK_SCORE, UNSCORED
from churnlens.session import new_run_dir
from churnlens.sources import load_billing_tables
from churnlens.streaming.jobs import (
    ROLLUP_CONTRIBUTIONS,
    ROLLUP_SCHEMA,
    _run,
    current_rollup,
    invoice_versions_stream,
    rollup_deltas,
)
from churnlens.streaming.sources import stream_table
from churnlens.streaming.upserts import SUM, compact, read_current, read_table, upsert_batch

_KEY = ["subscription_id"]
_SLOTS = T.StructType([
    T.StructField("slot", T.IntegerType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("subscription_id", T.StringType()),
    T.StructField("score", T.IntegerType()),
    T.StructField("status", T.StringType()),
])


def _features_for(pairs: DataFrame, rollup: DataFrame, as_of: dt.date) -> DataFrame:
    return pairs.join(rollup, "customer_id", "inner").select(
        "customer_id",
        "subscription_id",
        "name",
        "plan_amount",
        age_days("created_at", as_of).alias("subscription_age_days"),
        "is_churned",
        "total_invoices",
        "total_paid",
        failure_rate("failed_invoices", "total_invoices").alias("payment_failure_rate"),
    )


class ScoreSink:
    """``foreachBatch`` target that keeps the score table in step with the rollup stream."""

    def __init__(self, spark: SparkSession, fitted: PipelineModel, customers: DataFrame, subscriptions: DataFrame,
                 risk_replies: DataFrame, out_dir: str, as_of: dt.date, budget: int, compact_every: int = 50):
        self.model = fitted
        self.pairs = joins.join_subscriptions(customers, versions.current_subscriptions(subscriptions)).cache()
        self.replies = risk_replies
        self.out = out_dir
        self.as_of = as_of
        self.budget = budget
        self.spark = spark
        self.compact_every = compact_every

    def _previous_picks(self, batch_id: int):
        """The picks as the previous micro-batch left them (a replayed batch ignores its own write)."""
        if batch_id == 0:
            return None
        rows = read_table(self.spark, f"{self.out}/picks", ["slot"], _SLOTS, through=batch_id - 1).collect()
        return sorted(
            (r["customer_id"], r["subscription_id"], r["score"], r["status"]) for r in rows if r["subscription_id"]
        )

    def __call__(self, changed_invoices: DataFrame, batch_id: int) -> None:
        spark = self.spark
        upsert_batch(rollup_deltas(changed_invoices), f"{self.out}/rollup", batch_id)
        changed = spark.read.parquet(f"{self.out}/rollup/batch_id={int(batch_id)}")
        rollup = current_rollup(spark, f"{self.out}/rollup").persist(StorageLevel.MEMORY_AND_DISK)
        everyone = _features_for(self.pairs, rollup, self.as_of).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._rescore(spark, changed, rollup, everyone, batch_id)
        finally:
            everyone.unpersist()
            rollup.unpersist()

    def _rescore(self, spark, changed, rollup, everyone, batch_id: int) -> None:
        """Rescore the touched customers, or every row when the picks or the fill changed."""
        picks = enrichment.pick_rows(everyone.select("customer_id", "subscription_id"), self.budget)
        scored = enrichment.score_from_recorded(picks, self.replies, self.budget)
        pick_rows = sorted(
            (r["customer_id"], r["subscription_id"], r["llm_risk_score"], r["llm_status"]) for r in scored.collect()
        )
        present = [s for _, _, s, _ in pick_rows if s != UNSCORED]
        fill = float(sum(present)) / len(present) if present else float(FALLBACK_SCORE)
        everything = pick_rows != self._previous_picks(batch_id)

        touched = changed.select("customer_id").distinct()
        rows = everyone if everything else everyone.join(touched, "customer_id", "left_semi")
        picked = spark.createDataFrame(
            pick_rows, "customer_id string, subscription_id string, score int, status string"
        )
        with_scores = enrichment.attach_scores(rows, picked)
        probs = model.churn_probability(self.model, model.impute_llm_score(with_scores, fill))
        live = scoring.add_risk(probs).select(*_KEY, *schemas.SCORE_COLUMNS).withColumn("live", F.lit(True))
        gone = (
            self.pairs.join(touched, "customer_id", "left_semi")
            .join(rollup.select("customer_id"), "customer_id", "left_anti")
            .select(*_KEY)
        )
        tombstones = gone.select(
            *_KEY, *[F.lit(None).cast(live.schema[c].dataType).alias(c) for c in schemas.SCORE_COLUMNS],
            F.lit(False).alias("live"),
        )
        upsert_batch(live.unionByName(tombstones), f"{self.out}/scores", batch_id)
        slots = spark.createDataFrame(
            [(i, *row) for i, row in enumerate(pick_rows)]
            + [(i, None, None, None, None) for i in range(len(pick_rows), self.budget)],
            _SLOTS,
        )
        upsert_batch(slots, f"{self.out}/picks", batch_id)
        if self.compact_every and batch_id > 0 and batch_id % self.compact_every == 0:
            compact(spark, f"{self.out}/rollup", ["customer_id"], ROLLUP_SCHEMA, batch_id, SUM)
            compact(spark, f"{self.out}/scores", _KEY, live.schema, batch_id)
            compact(spark, f"{self.out}/picks", ["slot"], _SLOTS, batch_id)


def current_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_current(spark, f"{out_dir}/scores", _KEY).where("live").select(*schemas.SCORE_COLUMNS)


def run_churn_scores(spark: SparkSession, source_dir: str, model_path: str, out_dir: str, as_of: dt.date,
                     budget: int = 20, max_files_per_trigger: int | None = None, trigger: dict | None = None,
                     compact_every: int = 50):
    """Stream the invoice log and keep ``out_dir/scores`` current; the model is loaded once."""
    t = load_billing_tables(spark, source_dir)
    sink = ScoreSink(spark, model.load_model(model_path), t.customers, t.subscriptions, t.risk_replies,
                     out_dir, as_of, budget, compact_every)
    invoices = stream_table(spark, source_dir, "invoices", max_files_per_trigger)
    return _run(invoice_versions_stream(invoices, ROLLUP_CONTRIBUTIONS), sink, f"{out_dir}/checkpoint", trigger)


def streaming_churn_scores(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           model_path: str | None = None, as_of: dt.date = EXPORT_DAY,
                           budget: int = LLM_BUDGET) -> DataFrame:
    """Keep a current churn-score table while the invoice log streams in, using the saved model.

    With ``model_path`` that model is used and nothing is fitted.
    """
    out = output_dir or new_run_dir(spark, "streaming_churn_scores")
    if model_path is None:
        model_path = f"{out}/model"
        model.save_model(trained_model(spark, source_dir, as_of, budget).model, model_path)
    run_churn_scores(spark, source_dir, model_path, out, as_of, budget)
    return current_scores(spark, out)

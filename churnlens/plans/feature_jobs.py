"""The feature job and the steps around it: language-model scores, imputation,
model inputs, feature summaries, point-in-time rebuilds and arrival checks."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.operators import enrichment, features, model, profiles, quality, versions
from churnlens.plans import common
from churnlens.plans.common import EXPORT_DAY, LLM_BUDGET
from churnlens.plans.sql import FEATURE_COLUMNS_SQL, features_sql
from churnlens.schemas import FEATURE_COLUMNS
from churnlens.session import cut_lineage, new_run_dir, open_partition_files
from churnlens.sources import csv as csv_io
from churnlens.sources.catalog import replace_table

FEATURES_SQL = f"SELECT {FEATURE_COLUMNS_SQL} FROM ({features_sql()})"


def build_features(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                   as_of: dt.date = EXPORT_DAY, budget: int = LLM_BUDGET,
                   client_factory: Callable[[], enrichment.Client] | None = None) -> DataFrame:
    """Build the feature table, store it (replacing it whole) and write it as one headed CSV.

    Returns the stored table.  The CSV holds the same rows ordered by
    (customer_id, subscription_age_days desc, ...), the table's customer order.
    Scores come from the recorded reply log, or from a language model if
    ``client_factory`` is given (see ``enrichment.invoke_model``).
    """
    out = output_dir or new_run_dir(spark, "build_features")
    if client_factory is None:
        rows = common.scored_features(spark, source_dir, as_of, budget)
    else:
        base = _unscored(spark, source_dir, as_of)
        rows = enrichment.score_with_model(base, client_factory, budget, f"{out}/replies")
    table = features.feature_table(rows)
    stored = replace_table(table, "features", f"{out}/features")
    csv_io.write_csv(stored, f"{out}/features_csv", order_by=features.first_rows_order())
    return stored


def llm_prompts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language-model request for every feature row."""
    rows = common.feature_rows(spark, source_dir)
    return enrichment.render_prompts(rows).select("customer_id", "prompt")


def _unscored(spark: SparkSession, source_dir: str, as_of: dt.date) -> DataFrame:
    """Feature rows without scores, stored once: the pick and the final rows both read them."""
    t = common.tables(spark, source_dir)
    return cut_lineage(
        features.base_features(
            t.customers,
            versions.current_subscriptions(t.subscriptions),
            versions.current_invoices(t.invoices),
            as_of,
        )
    )


def llm_invoke(spark: SparkSession, source_dir: str, output_dir: str | None = None,
               budget: int = LLM_BUDGET, as_of: dt.date = EXPORT_DAY,
               client_factory: Callable[[], enrichment.Client] | None = None) -> DataFrame:
    """Send the first ``budget`` feature rows' prompts to the model and store the raw replies.

    Without a ``client_factory`` the recorded reply log stands in for the model
    (see ``RecordedReplies``).
    """
    out = output_dir or new_run_dir(spark, "llm_invoke")
    requests = enrichment.render_prompts(enrichment.pick_rows(_unscored(spark, source_dir, as_of), budget))
    if client_factory is None:
        requests = enrichment.attach_recorded_replies(requests, common.tables(spark, source_dir).risk_replies)
        replies = enrichment.invoke_model(
            requests,
            enrichment.RecordedReplies(),
            context=("recorded_reply", "recorded_error", "has_recording"),
            rate_per_second=None,
        )
    else:
        replies = enrichment.invoke_model(requests, client_factory)
    replies.write.mode("overwrite").parquet(f"{out}/replies")
    return spark.read.parquet(f"{out}/replies")


def llm_enrich(spark: SparkSession, source_dir: str, output_dir: str | None = None,
               budget: int = LLM_BUDGET, as_of: dt.date = EXPORT_DAY,
               client_factory: Callable[[], enrichment.Client] | None = None) -> DataFrame:
    """Score the first ``budget`` feature rows through the model path; every row is kept.

    The replies are stored before they are read.  Without a ``client_factory``
    the recorded reply log stands in for the model.
    """
    out = output_dir or new_run_dir(spark, "llm_enrich")
    base = _unscored(spark, source_dir, as_of)
    if client_factory is None:
        context = enrichment.attach_recorded_replies(
            enrichment.pick_rows(base.select("customer_id", "subscription_id"), budget),
            common.tables(spark, source_dir).risk_replies,
        ).select("customer_id", "recorded_reply", "recorded_error", "has_recording").distinct()
        scored = enrichment.score_with_model(
            base, enrichment.RecordedReplies(), budget, f"{out}/replies", context=context, rate_per_second=None
        )
    else:
        scored = enrichment.score_with_model(base, client_factory, budget, f"{out}/replies")
    return scored.select("customer_id", "subscription_id", "llm_risk_score", "llm_status")


def score_all_with_llm(spark: SparkSession, source_dir: str, client_factory: Callable[[], enrichment.Client],
                       output_dir: str | None = None, as_of: dt.date = EXPORT_DAY,
                       rate_per_second: float | None = 1.0, partitions: int = 4) -> DataFrame:
    """The feature table with a language model's score for every row, stored.

    Rows with equal prompts share one call.  Replies are kept under the output
    folder: a run that was stopped goes on with the same ``output_dir`` and asks
    only for the missing ones.
    """
    out = output_dir or new_run_dir(spark, "score_all_with_llm")
    scored = enrichment.score_every_row(_unscored(spark, source_dir, as_of), client_factory, f"{out}/replies",
                                        rate_per_second=rate_per_second, partitions=partitions)
    table = scored.select("subscription_id", *FEATURE_COLUMNS, "llm_status")
    table.write.mode("overwrite").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


LLM_ENRICH_SQL = f"SELECT customer_id, subscription_id, llm_risk_score, llm_status FROM ({features_sql()})"


def mean_llm_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows carrying a language-model score and the mean of those scores."""
    return profiles.mean_llm_score(common.feature_rows(spark, source_dir))


MEAN_LLM_SCORE_SQL = f"""
    SELECT count(*) FILTER (WHERE llm_risk_score <> -1)::BIGINT AS scored_rows,
           avg(llm_risk_score) FILTER (WHERE llm_risk_score <> -1)::DOUBLE AS mean_score
    FROM ({features_sql()})"""


def impute_llm_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows with -1 replaced by the mean present score (5.0 if none), as a double."""
    return model.impute_llm_score(common.feature_rows(spark, source_dir))


IMPUTED_FEATURES_SQL = f"""
    WITH f AS ({features_sql()}),
    m AS (SELECT coalesce(avg(llm_risk_score) FILTER (WHERE llm_risk_score <> -1), 5.0)::DOUBLE AS fill FROM f)
    SELECT customer_id, name, plan_amount, subscription_age_days, is_churned, total_invoices, total_paid,
           payment_failure_rate,
           CASE WHEN llm_risk_score = -1 THEN m.fill ELSE llm_risk_score::DOUBLE END AS llm_risk_score
    FROM f, m"""
IMPUTE_LLM_SCORE_SQL = IMPUTED_FEATURES_SQL


def assemble_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each imputed feature row as the model's ordered input array and its label."""
    return model.assemble_features(impute_llm_score(spark, source_dir))


def project_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The model's input columns and label, in order, for every feature row."""
    return features.project_model_columns(common.feature_rows(spark, source_dir))


PROJECT_COLUMNS_SQL = f"""
    SELECT customer_id, plan_amount, subscription_age_days, total_invoices, total_paid, payment_failure_rate,
           llm_risk_score, is_churned FROM ({features_sql()})"""


def scored_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Feature rows that carry a language-model score."""
    return features.scored_rows(common.feature_rows(spark, source_dir))


SCORED_ROWS_SQL = f"SELECT {FEATURE_COLUMNS_SQL} FROM ({features_sql()}) WHERE llm_risk_score <> -1"


def first_customers(spark: SparkSession, source_dir: str, n: int = LLM_BUDGET) -> DataFrame:
    """The first n feature rows by customer_id and subscription_id."""
    return features.first_rows(common.scored_features(spark, source_dir), n)


FIRST_CUSTOMERS_SQL = f"""
    SELECT {FEATURE_COLUMNS_SQL} FROM ({features_sql()})
    ORDER BY customer_id, subscription_id LIMIT 20"""


def label_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Active and churned feature rows."""
    return profiles.label_balance(common.feature_rows(spark, source_dir))


LABEL_BALANCE_SQL = f"""
    SELECT count(*) FILTER (WHERE is_churned = 0)::BIGINT AS active,
           count(*) FILTER (WHERE is_churned = 1)::BIGINT AS churned FROM ({features_sql()})"""


def feature_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count, mean, spread, minimum and maximum of each model input after imputation."""
    return profiles.feature_profile(impute_llm_score(spark, source_dir))


FEATURE_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS feature, count({c})::BIGINT AS rows, avg({c}::DOUBLE) AS mean,
           stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max
    FROM ({IMPUTED_FEATURES_SQL})"""
    for c in ["plan_amount", "subscription_age_days", "total_invoices", "total_paid", "payment_failure_rate",
              "llm_risk_score"]
)


DRIFT_INPUTS = ["plan_amount", "subscription_age_days", "total_invoices", "total_paid", "payment_failure_rate"]


def feature_drift(spark: SparkSession, source_dir: str, baseline_day: dt.date = dt.date(2025, 12, 31),
                  as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """How far each billing input of the model moved since a past day (population stability index).

    The baseline is the feature table rebuilt from what the logs held at the end
    of ``baseline_day``; the current table is the features at ``as_of``.  A PSI
    above about 0.25 usually calls for retraining.
    """
    t = common.tables(spark, source_dir)
    baseline = features.point_in_time_features(t.customers, t.subscriptions, t.invoices, baseline_day)
    current = common.feature_rows(spark, source_dir, as_of)
    return profiles.feature_drift(baseline, current, DRIFT_INPUTS)


def churn_by_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn per payment-failure-rate band of the feature rows."""
    return profiles.churn_by_failure_rate(common.feature_rows(spark, source_dir))


CHURN_BY_FAILURE_RATE_SQL = f"""
    SELECT CASE WHEN payment_failure_rate <= 0.0 THEN '<=0.0' WHEN payment_failure_rate <= 0.1 THEN '0.0-0.1'
                WHEN payment_failure_rate <= 0.25 THEN '0.1-0.25' WHEN payment_failure_rate <= 0.5 THEN '0.25-0.5'
                ELSE '>0.5' END AS failure_band,
           count(*)::BIGINT AS rows, count(*) FILTER (WHERE is_churned = 1)::BIGINT AS churned,
           (count(*) FILTER (WHERE is_churned = 1))::DOUBLE / count(*) AS churn_rate,
           avg(subscription_age_days)::DOUBLE AS mean_tenure_days
    FROM ({features_sql()}) GROUP BY 1"""


def approx_feature_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate quartiles and 1st/99th percentiles of each model input, in one pass."""
    return profiles.approx_feature_quantiles(impute_llm_score(spark, source_dir))


def point_in_time_features(spark: SparkSession, source_dir: str, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """Features rebuilt from what the logs held at the end of ``as_of``."""
    t = common.tables(spark, source_dir)
    return features.point_in_time_features(t.customers, t.subscriptions, t.invoices, as_of)


POINT_IN_TIME_FEATURES_SQL = """
    WITH cs AS (SELECT * EXCLUDE (rn) FROM (
                  SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn
                  FROM subscriptions WHERE updated_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') WHERE rn = 1),
    ci AS (SELECT * EXCLUDE (rn) FROM (
                  SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn
                  FROM invoices WHERE updated_at < TIMESTAMPTZ '2026-01-01 00:00:00+00') WHERE rn = 1
           AND created_at <= DATE '2025-12-31'),
    roll AS (SELECT customer_id, count(*) AS total_invoices, coalesce(sum(amount_paid), 0) AS total_paid,
                    count(*) FILTER (WHERE status = 'failed') AS failed
             FROM ci WHERE customer_id IS NOT NULL GROUP BY customer_id)
    SELECT s.subscription_id, customer_id, s.plan_amount, (DATE '2025-12-31' - s.created_at)::BIGINT AS subscription_age_days,
           r.total_invoices::BIGINT AS total_invoices, r.total_paid::BIGINT AS total_paid,
           round_even(r.failed::DOUBLE / r.total_invoices * 100, 0) / 100 AS payment_failure_rate, s.is_churned
    FROM (SELECT DISTINCT customer_id FROM customers) c JOIN cs s USING (customer_id) JOIN roll r USING (customer_id)"""


# --- checks on arrival -------------------------------------------------------------------------------


def validate_invoices(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine raw invoice rows that would distort the features, with the first rule broken.

    Writes the quarantined rows, the passing rows and the count per reason under
    the output folder; returns the quarantined rows.
    """
    out = output_dir or new_run_dir(spark, "validate_invoices")
    t = common.tables(spark, source_dir)
    return _split_on_rules(quality.invoice_reasons(t.invoices, t.customers), out)


def validate_subscriptions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Quarantine raw subscription rows whose status, label or dates cannot be trusted."""
    out = output_dir or new_run_dir(spark, "validate_subscriptions")
    t = common.tables(spark, source_dir)
    return _split_on_rules(quality.subscription_reasons(t.subscriptions, t.customers), out)


def _split_on_rules(tagged: DataFrame, out: str) -> DataFrame:
    """Write the checked rows once, partitioned by reason, then the quarantine and counts.

    Passing rows are the reason-null partition of ``checked`` (see
    :func:`passed_rows`); quarantined rows get their own table.
    """
    spark = tagged.sparkSession
    with open_partition_files(spark, quality.MOST_REASONS + 1):
        tagged.write.mode("overwrite").partitionBy("reason").parquet(f"{out}/checked")
    checked = spark.read.parquet(f"{out}/checked")
    quality.quarantined(checked).select(*tagged.columns).write.mode("overwrite").parquet(f"{out}/quarantine")
    quality.reason_counts(checked).write.mode("overwrite").parquet(f"{out}/reason_counts")
    return spark.read.parquet(f"{out}/quarantine")


def passed_rows(spark: SparkSession, output_dir: str) -> DataFrame:
    """Rows of a validation run that broke no rule, unchanged (reads one partition)."""
    return quality.passed(spark.read.parquet(f"{output_dir}/checked"))


VALIDATE_INVOICES_SQL = """
    SELECT * FROM (
        SELECT i.*, CASE
            WHEN i.customer_id IS NULL THEN 'missing_customer'
            WHEN i.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
                THEN 'unknown_customer'
            WHEN i.status IS NULL OR i.status NOT IN ('paid', 'failed', 'open', 'void') THEN 'bad_status'
            WHEN i.amount_paid IS NULL AND i.status IN ('paid', 'failed', 'void') THEN 'missing_amount_paid'
            WHEN i.amount_due < 0 OR i.amount_paid < 0 THEN 'negative_amount'
        END AS reason FROM invoices i)
    WHERE reason IS NOT NULL"""

VALIDATE_SUBSCRIPTIONS_SQL = """
    SELECT * FROM (
        SELECT s.*, CASE
            WHEN s.customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)
                THEN 'unknown_customer'
            WHEN s.status IS NULL OR s.status NOT IN ('active', 'cancelled') THEN 'bad_status'
            WHEN s.is_churned IS NULL OR s.is_churned <>
                 (CASE WHEN lower(regexp_replace(s.status, '^\\s+|\\s+$', '', 'g')) = 'cancelled' THEN 1 ELSE 0 END)
                THEN 'label_mismatch'
            WHEN s.plan_amount IS NULL OR s.plan_amount <= 0 THEN 'bad_amount'
            WHEN s.current_period_end < s.created_at THEN 'end_before_start'
        END AS reason FROM subscriptions s)
    WHERE reason IS NOT NULL"""


def stored_reason_counts(spark: SparkSession, output_dir: str) -> DataFrame:
    """The count per reason written by a validation run."""
    return spark.read.parquet(f"{output_dir}/reason_counts").select("reason", F.col("rows"))

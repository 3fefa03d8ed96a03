"""Training, evaluating, saving and applying the churn model; the whole scoring chain.

Fitting a forest of 100 trees is the most expensive step, so within one Spark
application a model is fitted once per input and parameter set and shared by
the jobs that need it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from churnlens import schemas
from churnlens.operators import attribution, enrichment, evaluation, features, model, profiles, scoring, versions
from churnlens.plans import common
from churnlens.plans.common import EXPORT_DAY, LLM_BUDGET
from churnlens.plans.storage_jobs import attach_stored, ingest_billing
from churnlens.session import cut_lineage, is_missing_path, new_run_dir
from churnlens.sources import csv as csv_io
from churnlens.sources.catalog import ensure_database, replace_table

KEYED_FEATURE_COLUMNS = ["subscription_id", *schemas.FEATURE_COLUMNS]


@dataclass
class TrainedModel:
    """A fitted churn model and the rows it was fitted and tested on."""

    model: PipelineModel
    fill: float
    rows: DataFrame  # keyed feature rows with is_test, materialised
    train_rows: int
    test_rows: int


_fitted: dict = {}


def train(rows: DataFrame, test_share: float = model.TEST_SHARE, seed: int = model.SEED,
          trees: int = model.TREES, max_depth: int = model.MAX_DEPTH) -> TrainedModel:
    """Split keyed feature rows exactly, fit the forest on the training part.

    The fill value for unscored rows is the mean score over all rows (the neutral
    score if none), stored inside the model.
    """
    split = model.split_rows(cut_lineage(rows), test_share, seed)
    fill = model.fill_value(split)
    sizes = split.agg(F.count_if(~F.col("is_test")).alias("train"), F.count_if("is_test").alias("test")).first()
    fitted = model.fit_forest(split.where(~F.col("is_test")), fill, trees, seed, max_depth,
                              partitions=model.training_partitions(int(sizes["train"])))
    return TrainedModel(fitted, fill, split, int(sizes["train"]), int(sizes["test"]))


def trained_model(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_DAY, budget: int = LLM_BUDGET,
                  test_share: float = model.TEST_SHARE, seed: int = model.SEED, trees: int = model.TREES,
                  max_depth: int = model.MAX_DEPTH) -> TrainedModel:
    """The model fitted on an export folder's features as they are now.

    The rows are built anew on every call; a fit is reused within an application
    only for rows and parameters equal to those it was made from.
    """
    rows = cut_lineage(common.scored_features(spark, source_dir, as_of, budget).select(*KEYED_FEATURE_COLUMNS))
    content = rows.agg(F.count("*"), F.sum(F.xxhash64(*KEYED_FEATURE_COLUMNS).cast("decimal(38,0)"))).first()
    key = (spark.sparkContext.applicationId, tuple(content), test_share, seed, trees, max_depth)
    if key not in _fitted:
        _fitted[key] = train(rows, test_share, seed, trees, max_depth)
    return _fitted[key]


# --- individual steps ----------------------------------------------------------------------------


def train_test_split(spark: SparkSession, source_dir: str, test_share: float = model.TEST_SHARE,
                     seed: int = model.SEED) -> DataFrame:
    """Which feature rows are held out: exactly ceil(share * n), chosen by a seeded hash."""
    rows = cut_lineage(common.scored_features(spark, source_dir).select("subscription_id", "customer_id"))
    return model.split_rows(rows, test_share, seed).select("subscription_id", "customer_id", "is_test")


def fit_forest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fit the 100-tree forest (seed 42) on the training rows; describe what was fitted."""
    fitted = trained_model(spark, source_dir)
    return model.describe_model(spark, fitted.model).select(
        "*", F.lit(fitted.train_rows).cast("long").alias("training_rows"),
        F.lit(fitted.test_rows).cast("long").alias("test_rows"),
    )


def predict_class(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churned-or-active predictions for the held-out rows."""
    fitted = trained_model(spark, source_dir)
    held_out = fitted.rows.where("is_test")
    return model.predict_class(fitted.model, held_out).select(
        "subscription_id", "customer_id", F.col("is_churned").alias("label"), "prediction"
    )


def predict_probability(spark: SparkSession, source_dir: str) -> DataFrame:
    """The churn probability of every feature row, training rows included."""
    fitted = trained_model(spark, source_dir)
    return model.churn_probability(fitted.model, fitted.rows).select("subscription_id", "customer_id", "probability")


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six model inputs ranked by the forest's impurity importance."""
    return model.feature_importance(spark, trained_model(spark, source_dir).model)


def save_model(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the fitted model with its preprocessing and describe what the path now holds."""
    path = f"{output_dir or new_run_dir(spark, 'save_model')}/model"
    model.save_model(trained_model(spark, source_dir).model, path)
    return model.describe_model(spark, model.load_model(path))


def load_model(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Score every feature row with a model restored from storage."""
    fitted = trained_model(spark, source_dir)
    path = f"{output_dir or new_run_dir(spark, 'load_model')}/model"
    model.save_model(fitted.model, path)
    restored = model.load_model(path)
    return model.churn_probability(restored, fitted.rows).select("subscription_id", "customer_id", "probability")


# --- the training and scoring jobs ------------------------------------------------------------------


def evaluate(fitted: TrainedModel) -> DataFrame:
    """The classification report of the model on its held-out rows."""
    held_out = model.predict_class(fitted.model, fitted.rows.where("is_test"))
    return evaluation.classification_report(held_out.withColumnRenamed("is_churned", "label"))


def run_training(spark: SparkSession, feature_rows: DataFrame, output_dir: str, **params) -> DataFrame:
    """Train, evaluate and save; write the report, label counts, sizes and importances.

    ``feature_rows`` are keyed feature rows (subscription_id plus the feature
    columns).  Returns the held-out classification report.
    """
    return write_training_outputs(spark, train(feature_rows, **params), output_dir)


def write_training_outputs(spark: SparkSession, fitted: TrainedModel, output_dir: str) -> DataFrame:
    """Save the model and write its report, label counts, sizes and importances."""
    model.save_model(fitted.model, f"{output_dir}/model")
    report = evaluate(fitted)
    report.write.mode("overwrite").parquet(f"{output_dir}/report")
    balance = profiles.label_balance(fitted.rows).select(
        "*", F.lit(fitted.train_rows).cast("long").alias("training_rows"),
        F.lit(fitted.test_rows).cast("long").alias("test_rows"),
    )
    balance.write.mode("overwrite").parquet(f"{output_dir}/sizes")
    model.feature_importance(spark, fitted.model).write.mode("overwrite").parquet(f"{output_dir}/importance")
    return spark.read.parquet(f"{output_dir}/report")


def train_churn_model(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Train the churn forest on the export's features, evaluate on the held-out fifth, save it.

    Besides the model, the output folder gets the report, the label counts with
    the training and test sizes, and the feature importances.
    """
    out = output_dir or new_run_dir(spark, "train_churn_model")
    return write_training_outputs(spark, trained_model(spark, source_dir), out)


def score_rows(fitted_model: PipelineModel, feature_rows: DataFrame, high: float = 70.0,
               medium: float = 40.0) -> DataFrame:
    """Churn percentage and band for every feature row, in the export's nine columns.

    The unscored marker is replaced by the mean score of this input (the neutral
    score if none), then the model's probability of churn becomes the percentage.
    """
    imputed = model.impute_llm_score(feature_rows)
    probs = model.churn_probability(fitted_model, imputed)
    return scoring.add_risk(probs, "probability", high, medium).select(*schemas.SCORE_COLUMNS)


def run_scoring(spark: SparkSession, feature_rows: DataFrame, model_path: str, output_dir: str) -> DataFrame:
    """Load the saved model, score, write the ranked CSV, the band counts and the top ten."""
    restored = model.load_model(model_path)
    scored = score_rows(restored, feature_rows)
    scored.write.mode("overwrite").parquet(f"{output_dir}/scores")
    stored = spark.read.parquet(f"{output_dir}/scores")
    csv_io.write_csv(stored, f"{output_dir}/churn_scores_csv", order_by=scoring.risk_order())
    scoring.band_counts(stored).write.mode("overwrite").parquet(f"{output_dir}/band_counts")
    stored.orderBy(*scoring.risk_order()).limit(10).write.mode("overwrite").parquet(f"{output_dir}/top_ten")
    return stored


def score_customers(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                    model_path: str | None = None, as_of: dt.date = EXPORT_DAY,
                    budget: int = LLM_BUDGET) -> DataFrame:
    """Score every feature row with the saved model and export the ranked list.

    With ``model_path`` that model is used and nothing is fitted.
    """
    out = output_dir or new_run_dir(spark, "score_customers")
    if model_path:
        current = common.scored_features(spark, source_dir, as_of, budget).select(*KEYED_FEATURE_COLUMNS)
        return run_scoring(spark, cut_lineage(current), model_path, out)
    fitted = trained_model(spark, source_dir, as_of, budget)
    model.save_model(fitted.model, f"{out}/model")
    rows = fitted.rows.select(*KEYED_FEATURE_COLUMNS)
    return run_scoring(spark, rows, f"{out}/model", out)


def expected_churn_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per plan: still-active subscriptions, their plan amount, expected churners and expected lost amount."""
    fitted = trained_model(spark, source_dir)
    probs = model.churn_probability(fitted.model, fitted.rows)
    plans = common.current_subscriptions(spark, source_dir).select("subscription_id", "plan")
    return scoring.expected_churn_revenue(probs.join(plans, "subscription_id", "inner"))


def risk_band_calibration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Observed churn rate and mean predicted percentage per risk band of the scored rows."""
    return scoring.risk_band_calibration(score_customers(spark, source_dir))


def explain_churn_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every still-active subscription, how much each model input moves its churn probability.

    Every input is compared with its median over all feature rows, churned ones
    included.  Rank 1 is the input that raises the probability most.
    """
    fitted = trained_model(spark, source_dir)
    rows = model.impute_llm_score(fitted.rows, fitted.fill)
    typical = attribution.lower_medians(rows, schemas.MODEL_INPUTS)
    return attribution.input_effects(fitted.model, rows.where("is_churned = 0"), typical)


def customer_lifetime_value(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_DAY,
                            months: int = 12) -> DataFrame:
    """Per customer, what they have paid so far and what their active subscriptions should still bring.

    The model's churn probability discounts the plan amounts of the next ``months``.
    """
    fitted = trained_model(spark, source_dir, as_of)
    active = model.churn_probability(fitted.model, fitted.rows.where("is_churned = 0"))
    expected = active.groupBy("customer_id").agg(
        F.sum("plan_amount").alias("active_plan_amount"),
        F.sum(F.col("plan_amount") * months * (1 - F.col("probability"))).alias("expected_remaining"),
    )
    paid = (
        common.current_invoices(spark, source_dir).where(F.col("created_at") <= F.lit(as_of))
        .groupBy("customer_id").agg(F.sum("amount_paid").alias("paid_to_date"))
    )
    customers = common.tables(spark, source_dir).customers.select("customer_id").distinct()
    values = customers.join(paid, "customer_id", "left").join(expected, "customer_id", "left").fillna(0)
    return values.select(
        "customer_id", "paid_to_date", "active_plan_amount", "expected_remaining",
        (F.col("paid_to_date") + F.col("expected_remaining")).alias("lifetime_value"),
    )


# --- the whole chain ---------------------------------------------------------------------------------


def _stage_done(spark: SparkSession, run_dir: str, stage: str) -> bool:
    try:
        return spark.read.parquet(f"{run_dir}/_stages/{stage}").count() > 0
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return False


def _mark_done(spark: SparkSession, run_dir: str, stage: str) -> None:
    marker = spark.range(1).select(F.lit(stage).alias("stage"), F.current_timestamp().alias("finished_at"))
    marker.write.mode("overwrite").parquet(f"{run_dir}/_stages/{stage}")


def churn_scoring_run(spark: SparkSession, source_dir: str, run_dir: str | None = None,
                      as_of: dt.date = EXPORT_DAY, budget: int = LLM_BUDGET) -> DataFrame:
    """Export folder -> stored tables -> features -> trained model -> ranked scores.

    Each stage reads what the previous stage stored and records its completion;
    rerunning with the same ``run_dir`` skips completed stages, so a run that
    failed part-way restarts from the last stored output.  The run's tables live
    in their own database, with the change logs bucketed by entity id so the
    feature stage finds current versions without shuffling them.  Returns the
    scores.
    """
    run = run_dir or new_run_dir(spark, "churn_scoring_run")
    database = "churnlens_run_" + hashlib.sha1(run.encode("utf-8")).hexdigest()[:16]
    ensure_database(spark, database, f"{run}/catalog")
    tables_dir = f"{run}/tables"
    if not _stage_done(spark, run, "ingest"):
        exports = {name: f"{source_dir.rstrip('/')}/{name}.parquet" for name in ("customers", "subscriptions", "invoices")}
        ingest_billing(spark, exports, tables_dir, fmt="parquet", database=database).write.mode("overwrite").parquet(
            f"{run}/load_report"
        )
        _mark_done(spark, run, "ingest")
    if not _stage_done(spark, run, "features"):
        stored = {n: attach_stored(spark, n, tables_dir, database) for n in ("customers", "subscriptions", "invoices")}
        replies = common.tables(spark, source_dir).risk_replies
        base = features.base_features(
            stored["customers"],
            versions.current_subscriptions(stored["subscriptions"]),
            versions.current_invoices(stored["invoices"]),
            as_of,
        )
        keyed = enrichment.score_from_recorded(cut_lineage(base), replies, budget).select(*KEYED_FEATURE_COLUMNS)
        table = replace_table(keyed, f"`{database}`.`features`", f"{run}/features")
        csv_io.write_csv(table.select(*schemas.FEATURE_COLUMNS), f"{run}/features_csv",
                         order_by=features.first_rows_order())
        _mark_done(spark, run, "features")
    keyed_features = spark.read.parquet(f"{run}/features")
    if not _stage_done(spark, run, "train"):
        run_training(spark, keyed_features, f"{run}/training")
        _mark_done(spark, run, "train")
    if not _stage_done(spark, run, "score"):
        run_scoring(spark, keyed_features, f"{run}/training/model", f"{run}/scoring")
        _mark_done(spark, run, "score")
    return spark.read.parquet(f"{run}/scoring/scores")

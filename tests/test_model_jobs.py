"""The model jobs on the sf0.01 export: invariants that hold for any fitted forest."""

import math

import pytest
from pyspark.sql import functions as F

from churnlens.plans import common, feature_jobs, model_jobs
from churnlens.streaming.scores import streaming_churn_scores


@pytest.fixture(scope="module")
def n_rows(spark, sf001):
    return feature_jobs.label_balance(spark, sf001).select(F.col("active") + F.col("churned")).first()[0]


def test_split_and_predictions(spark, sf001, n_rows):
    split = model_jobs.train_test_split(spark, sf001)
    assert split.where("is_test").count() == math.ceil(0.2 * n_rows)
    preds = model_jobs.predict_class(spark, sf001)
    assert preds.count() == math.ceil(0.2 * n_rows)
    probs = model_jobs.predict_probability(spark, sf001)
    assert probs.count() == n_rows
    assert probs.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    joined = preds.join(probs, ["subscription_id", "customer_id"])
    assert joined.where((F.col("probability") > 0.5).cast("int") != F.col("prediction")).count() == 0


def test_importance_and_stored_model(spark, sf001):
    imp = model_jobs.feature_importance(spark, sf001).collect()
    assert abs(sum(r["importance"] for r in imp) - 1) < 1e-9 and sorted(r["rank"] for r in imp) == list(range(1, 7))
    desc = model_jobs.save_model(spark, sf001).first()
    assert desc["trees"] == 100 and desc["positive_label"] == 1
    assert desc["features"] == ["plan_amount", "subscription_age_days", "total_invoices", "total_paid",
                                "payment_failure_rate", "llm_risk_score"]
    before = {r["subscription_id"]: r["probability"] for r in model_jobs.predict_probability(spark, sf001).collect()}
    after = {r["subscription_id"]: r["probability"] for r in model_jobs.load_model(spark, sf001).collect()}
    assert before == after


def test_scoring_chain_streaming_and_calibration_agree(spark, sf001, n_rows):
    scores = model_jobs.score_customers(spark, sf001)
    assert scores.count() == n_rows
    bad_band = scores.where(
        ((F.col("churn_risk_pct") >= 70) & (F.col("risk_level") != "HIGH"))
        | ((F.col("churn_risk_pct") < 40) & (F.col("risk_level") != "LOW"))
    )
    assert bad_band.count() == 0
    run = model_jobs.churn_scoring_run(spark, sf001)
    assert sorted(run.collect()) == sorted(scores.collect())
    streamed = streaming_churn_scores(spark, sf001)
    assert sorted(streamed.collect()) == sorted(scores.collect())
    cal = {r["risk_level"]: r for r in model_jobs.risk_band_calibration(spark, sf001).collect()}
    assert sum(r["rows"] for r in cal.values()) == n_rows
    assert cal["HIGH"]["churn_rate"] > cal["LOW"]["churn_rate"]


def test_scoring_run_resumes_from_stored_stages(spark, sf001, scratch):
    first = model_jobs.churn_scoring_run(spark, sf001, run_dir=f"{scratch}/run")
    again = model_jobs.churn_scoring_run(spark, sf001, run_dir=f"{scratch}/run")
    assert sorted(first.collect()) == sorted(again.collect())


def test_expected_churn_revenue_adds_up(spark, sf001):
    got = {r["plan"]: r for r in model_jobs.expected_churn_revenue(spark, sf001).collect()}
    probs = {r["subscription_id"]: r["probability"] for r in model_jobs.predict_probability(spark, sf001).collect()}
    subs = {r["subscription_id"]: r["plan"] for r in common.current_subscriptions(spark, sf001).collect()}
    feats = {r["subscription_id"]: r for r in model_jobs.trained_model(spark, sf001).rows.collect()}
    want = {}
    for sid, row in feats.items():
        if row["is_churned"] == 0:
            w = want.setdefault(subs[sid], [0, 0, 0.0, 0.0])
            w[0] += 1
            w[1] += row["plan_amount"]
            w[2] += probs[sid]
            w[3] += row["plan_amount"] * probs[sid]
    assert set(got) == set(want)
    for plan, (n, amount, churners, lost) in want.items():
        r = got[plan]
        assert (r["active_subscriptions"], r["plan_amount"]) == (n, amount)
        assert r["expected_churners"] == pytest.approx(churners) and r["expected_lost_amount"] == pytest.approx(lost)



def test_replaced_export_and_saved_model_are_used(spark, sf001, scratch, monkeypatch):
    import os
    import shutil

    from churnlens import schemas

    export = f"{scratch}/export"
    os.makedirs(export)
    for name in schemas.TABLES:
        shutil.copyfile(f"{sf001}/{name}.parquet", f"{export}/{name}.parquet")
    before = model_jobs.score_customers(spark, export, output_dir=f"{scratch}/first").count()
    fewer = spark.read.parquet(f"{sf001}/subscriptions.parquet").where("customer_id < 'cust_0000000500'")
    fewer.coalesce(1).write.parquet(f"{scratch}/fewer")
    part = next(f for f in os.listdir(f"{scratch}/fewer") if f.endswith(".parquet"))
    shutil.copyfile(f"{scratch}/fewer/{part}", f"{export}/subscriptions.parquet")
    spark.catalog.refreshByPath(export)
    monkeypatch.setattr(model_jobs, "train", None)  # a saved model needs no fit
    after = model_jobs.score_customers(spark, export, f"{scratch}/second", model_path=f"{scratch}/first/model")
    assert 0 < after.count() < before
    assert after.count() == common.feature_rows(spark, export).count()

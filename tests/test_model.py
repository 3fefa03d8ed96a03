import random

import pytest
from pyspark.sql import functions as F

from churnlens.operators import model
from churnlens.operators.ranking import with_positions
from churnlens.plans import model_jobs


def _keyed(spark, n, seed=1, signal=True):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        rate = round(rng.random(), 2)
        churned = int(rate > 0.3) if signal else rng.randint(0, 1)
        rows.append((f"sub_{i:05d}", f"c{i:05d}", f"N{i}", rng.choice([499, 999, 2999]), rng.randint(1, 900), churned,
                     rng.randint(1, 12), rng.randint(0, 30000), rate, rng.choice([-1, -1, -1, 3, 8])))
    return spark.createDataFrame(
        rows,
        "subscription_id string, customer_id string, name string, plan_amount long, subscription_age_days long, "
        "is_churned int, total_invoices long, total_paid long, payment_failure_rate double, llm_risk_score int",
    )


@pytest.mark.parametrize("n,expected", [(100, 20), (101, 21), (1, 1), (0, 0), (7, 2)])
def test_split_holds_out_exactly_a_fifth(spark, n, expected):
    df = _keyed(spark, n) if n else _keyed(spark, 1).limit(0)
    split = model.split_rows(df, 0.2, 42)
    assert split.where("is_test").count() == expected
    assert split.count() == n


def test_split_does_not_depend_on_partitioning_and_follows_the_seed(spark):
    df = _keyed(spark, 500)
    a = sorted(r["subscription_id"] for r in model.split_rows(df.coalesce(1), 0.2, 42).where("is_test").collect())
    b = sorted(r["subscription_id"] for r in model.split_rows(df.repartition(9), 0.2, 42).where("is_test").collect())
    c = sorted(r["subscription_id"] for r in model.split_rows(df, 0.2, 7).where("is_test").collect())
    assert a == b and len(a) == 100 and a != c


def test_split_with_few_bucket_bits_still_exact(spark):
    df = _keyed(spark, 300)
    assert model.split_rows(df, 0.2, 42, buckets_bits=2).where("is_test").count() == 60


def test_impute_keeps_fractional_mean_and_falls_back(spark):
    df = spark.createDataFrame([(1,), (2,), (-1,)], "llm_risk_score int")
    assert [r[0] for r in model.impute_llm_score(df).collect()] == [1.0, 2.0, 1.5]
    none = spark.createDataFrame([(-1,), (-1,)], "llm_risk_score int")
    assert [r[0] for r in model.impute_llm_score(none).collect()] == [5.0, 5.0]


def test_assemble_fails_on_null_input(spark):
    df = _keyed(spark, 3).withColumn("total_paid", F.when(F.col("customer_id") == "c00001", None).otherwise(
        F.col("total_paid")))
    with pytest.raises(Exception):
        model.assemble_features(model.impute_llm_score(df)).collect()
    ok = model.assemble_features(model.impute_llm_score(_keyed(spark, 3))).collect()
    assert all(len(r["features"]) == 6 for r in ok)


def test_fit_does_not_depend_on_input_partitioning(spark):
    rows = _keyed(spark, 300, seed=5)
    a = model_jobs.train(rows.coalesce(1), trees=5, max_depth=4)
    b = model_jobs.train(rows.repartition(7), trees=5, max_depth=4)
    pa = {r["subscription_id"]: r["probability"] for r in model.churn_probability(a.model, a.rows).collect()}
    pb = {r["subscription_id"]: r["probability"] for r in model.churn_probability(b.model, b.rows).collect()}
    assert pa == pb


def test_fit_computes_the_training_rows_once(spark):
    rows = _keyed(spark, 300, seed=6)
    computed = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            computed.add(len(batch))
            yield batch

    model.fit_forest(rows.mapInPandas(counted, rows.schema), 5.0, trees=2, max_depth=2, partitions=2)
    assert computed.value == 300


def test_positions_match_a_global_row_number(spark):
    rng = random.Random(11)
    rows = [(f"c{rng.randint(0, 400):04d}", float(rng.randint(0, 50))) for _ in range(3000)]
    df = spark.createDataFrame(rows, "customer_id string, churn_risk_pct double").repartition(6)
    got = with_positions(df, [F.col("churn_risk_pct").desc(), F.col("customer_id").asc()]).collect()
    assert sorted(r["position"] for r in got) == list(range(1, 3001))
    ordered = sorted(got, key=lambda r: r["position"])
    keys = [(-r["churn_risk_pct"], r["customer_id"]) for r in ordered]
    assert keys == sorted(keys)


def _brute_psi(base, cur, bins=10):
    import numpy as np

    edges = np.unique(np.quantile(np.array(base, dtype=float), [i / bins for i in range(1, bins)], method="lower"))
    def shares(xs):
        idx = np.searchsorted(edges, np.array(xs, dtype=float), side="left")
        counts = np.bincount(idx, minlength=len(edges) + 1)
        return np.maximum(counts / len(xs), 1e-6)
    b, c = shares(base), shares(cur)
    return float(np.sum((c - b) * np.log(c / b)))


def test_feature_drift_is_zero_for_the_same_rows_and_matches_brute_force(spark):
    from churnlens.operators import profiles

    rng = random.Random(4)
    base = [float(rng.randint(0, 1000)) for _ in range(2000)]
    cur = [float(rng.randint(200, 1400)) for _ in range(1500)]
    b = spark.createDataFrame([(x, x / 10) for x in base], "a double, b double")
    c = spark.createDataFrame([(x, x / 10) for x in cur], "a double, b double")
    same = {r["feature"]: r["psi"] for r in profiles.feature_drift(b, b, ["a", "b"]).collect()}
    assert same == {"a": pytest.approx(0.0, abs=1e-12), "b": pytest.approx(0.0, abs=1e-12)}
    got = {r["feature"]: r for r in profiles.feature_drift(b, c, ["a", "b"]).collect()}
    assert got["a"]["psi"] == pytest.approx(_brute_psi(base, cur), rel=0.05)
    assert got["a"]["baseline_rows"] == 2000 and got["a"]["current_rows"] == 1500
    assert got["a"]["psi"] > 0.25

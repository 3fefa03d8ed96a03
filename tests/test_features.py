import datetime as dt

import pytest
from pyspark.sql import functions as F

from churnlens import schemas
from churnlens.functions import replies as R
from churnlens.operators import enrichment, features, versions
from churnlens.plans import feature_jobs
from tests.conftest import customers_df, invoices_df, replies_df, subscriptions_df, ts

AS_OF = dt.date(2026, 7, 1)


def _build(spark, customers, subs, invs, replies=(), budget=20):
    return features.scored_features(
        customers_df(spark, customers),
        subscriptions_df(spark, subs),
        invoices_df(spark, invs),
        replies_df(spark, list(replies)) if replies else spark.createDataFrame([], "reply_id long, customer_id string, "
                                                                              "requested_at timestamp, model string, "
                                                                              "reply_text string, error string"),
        AS_OF,
        budget,
    )


def test_inner_joins_drop_customers_without_subscription_or_invoice(spark):
    customers = [("c1", "Ann"), ("c2", "Bo"), ("c3", "Cy"), ("c1", "Ann")]  # c1 delivered twice
    subs = [("sub_c1", "c1", "active", 499, "2026-06-01", 0), ("sub_c3", "c3", "active", 999, "2026-06-01", 0),
            ("sub_c1_2", "c1", "cancelled", 999, "2026-07-02", 1)]
    invs = [("i1", "c1", 499, 499, "paid", "2026-06-01"), ("i2", "c2", 499, 499, "paid", "2026-06-01"),
            ("i3", "c9", 499, 499, "paid", "2026-06-01")]  # c9 is no customer
    rows = _build(spark, customers, subs, invs).collect()
    assert sorted(r["subscription_id"] for r in rows) == ["sub_c1", "sub_c1_2"]
    ages = {r["subscription_id"]: r["subscription_age_days"] for r in rows}
    assert ages == {"sub_c1": 30, "sub_c1_2": -1}


def test_budget_scores_first_rows_and_keeps_every_row(spark):
    customers = [(f"c{i:02d}", f"N{i}") for i in range(25)]
    subs = [(f"sub_c{i:02d}", f"c{i:02d}", "active", 499, "2026-01-01", 0) for i in range(25)]
    invs = [(f"i{i}", f"c{i:02d}", 499, 499, "paid", "2026-01-01") for i in range(25)]
    # Replies made up for the test.
    replies = [(1, "c00", ts("2026-06-20"), "8", None), (2, "c00", ts("2026-06-21"), None, "timeout"),
               (3, "c01", ts("2026-06-20"), " 3\n", None), (4, "c02", ts("2026-06-20"), "42", None),
               (5, "c24", ts("2026-06-20"), "9", None)]
    for n, budget in [(5, 20), (20, 20), (21, 20), (25, 0)]:
        rows = _build(spark, customers[:n], subs[:n], invs[:n], replies, budget).collect()
        assert len(rows) == n
        assert sum(r["llm_risk_score"] == -1 for r in rows) == n - min(budget, n)
    rows = {r["customer_id"]: r for r in _build(spark, customers, subs, invs, replies).collect()}
    assert (rows["c00"]["llm_risk_score"], rows["c00"]["llm_status"]) == (5, R.FALLBACK)
    assert (rows["c01"]["llm_risk_score"], rows["c01"]["llm_status"]) == (3, R.OK)
    assert (rows["c02"]["llm_risk_score"], rows["c02"]["llm_status"]) == (42, R.OUT_OF_RANGE)
    assert (rows["c05"]["llm_risk_score"], rows["c05"]["llm_status"]) == (5, R.FALLBACK)
    assert (rows["c24"]["llm_risk_score"], rows["c24"]["llm_status"]) == (-1, R.SKIPPED)


def test_two_subscriptions_stay_two_rows_after_enrichment(spark):
    customers = [("c1", "Ann")]
    subs = [("sub_c1", "c1", "active", 499, "2026-01-01", 0), ("sub_c1_2", "c1", "active", 999, "2026-03-01", 0)]
    invs = [("i1", "c1", 499, 499, "paid", "2026-01-01")]
    rows = _build(spark, customers, subs, invs, [(1, "c1", ts("2026-06-01"), "6", None)]).collect()
    assert len(rows) == 2 and all(r["llm_risk_score"] == 6 for r in rows)


def test_prompts_carry_numbers_but_no_identity(spark):
    df = spark.createDataFrame(
        [("cust_0000000042", "Secret Name", 120, 999, 7, 0.29, 4995)],
        "customer_id string, name string, subscription_age_days long, plan_amount long, total_invoices long, "
        "payment_failure_rate double, total_paid long",
    )
    prompt = enrichment.render_prompts(df).first()["prompt"]
    assert "29%" in prompt and "120" in prompt and "999" in prompt and "4995" in prompt
    assert "cust_" not in prompt and "Secret" not in prompt and "1 (" in prompt and "10 (" in prompt


def test_model_calls_survive_failures_and_are_stored_first(spark, scratch):
    rows = spark.createDataFrame(
        [(f"c{i}", f"s{i}", 10, 499, 2, 0.5, 998) for i in range(6)],
        "customer_id string, subscription_id string, subscription_age_days long, plan_amount long, "
        "total_invoices long, payment_failure_rate double, total_paid long",
    )

    class Flaky:
        # A made-up model client: replies by hashing the prompt, and fails for some.
        def __call__(self):
            def reply(prompt, context):
                k = sum(map(ord, prompt + context.get("tag", ""))) % 3
                if k == 0:
                    raise TimeoutError("model did not answer")
                return " 7 " if k == 1 else "seven"

            return reply

    out = enrichment.score_with_model(rows, Flaky(), budget=4, replies_path=f"{scratch}/replies",
                                      rate_per_second=None, partitions=2)
    got = out.collect()
    assert len(got) == 6
    stored = spark.read.parquet(f"{scratch}/replies")
    assert stored.count() == 4
    assert sum(r["llm_status"] != R.SKIPPED for r in got) == 4
    assert {r["llm_risk_score"] for r in got} <= {7, 5, -1}


def test_rate_limit_spaces_calls(spark):
    import time

    reqs = spark.createDataFrame([(f"c{i}", f"s{i}", "p") for i in range(3)],
                                 "customer_id string, subscription_id string, prompt string")

    def factory():
        return lambda prompt, ctx: "5"

    start = time.time()
    n = enrichment.invoke_model(reqs, factory, rate_per_second=2.0, partitions=1).count()
    assert n == 3 and time.time() - start >= 1.0


def test_point_in_time_ignores_later_rows(spark):
    customers = [("c1", "Ann")]
    subs = [("sub_c1", "c1", "active", 499, "2025-06-01", 0, ts("2025-06-01")),
            ("sub_c1", "c1", "cancelled", 499, "2025-06-01", 1, ts("2026-02-01"))]
    invs = [("i1", "c1", 499, 0, "failed", "2025-12-01", ts("2025-12-01")),
            ("i1", "c1", 499, 499, "paid", "2025-12-01", ts("2026-01-03")),
            ("i2", "c1", 499, 499, "paid", "2026-01-01", ts("2026-01-01"))]
    base = dict(customers=customers_df(spark, customers), subscriptions=subscriptions_df(spark, subs))
    early = features.point_in_time_features(invoices=invoices_df(spark, invs), as_of=dt.date(2025, 12, 31), **base)
    r = early.first()
    assert (r["is_churned"], r["total_invoices"], r["payment_failure_rate"], r["subscription_age_days"]) == (
        0, 1, 1.0, 213)
    more = invoices_df(spark, invs + [("i3", "c1", 499, 0, "failed", "2025-12-15", ts("2026-03-01"))])
    again = features.point_in_time_features(invoices=more, as_of=dt.date(2025, 12, 31), **base)
    assert again.collect() == early.collect()


def test_scored_rows_and_first_rows(spark):
    rows = [("c2", "s1", 5, -1), ("c1", "s3", 3, 7), ("c1", "s1", 3, -1), ("c1", "s2", 9, 4), ("c3", "s1", 1, 5)]
    df = spark.createDataFrame(rows, "customer_id string, subscription_id string, subscription_age_days long, llm_risk_score int")
    df = df.select("*", *[F.lit(None).alias(c) for c in schemas.FEATURE_COLUMNS if c not in df.columns])
    assert sorted(r["customer_id"] for r in features.scored_rows(df).collect()) == ["c1", "c1", "c3"]
    # By subscription_id within a customer, not by tenure.
    first = features.first_rows(df, 3).collect()
    assert [(r["customer_id"], r["llm_risk_score"]) for r in first] == [("c1", -1), ("c1", 4), ("c1", 7)]
    assert first[0].asDict().keys() == set(schemas.FEATURE_COLUMNS)
    assert features.first_rows(df, 10).count() == 5


@pytest.mark.parametrize("budget", [0, 1])
def test_pick_rows_is_a_top_k(spark, budget):
    df = spark.range(50).select(F.format_string("c%02d", "id").alias("customer_id"),
                                F.lit("s").alias("subscription_id")).repartition(5)
    got = [r["customer_id"] for r in enrichment.pick_rows(df, budget).collect()]
    assert got == [f"c{i:02d}" for i in range(budget)]


def test_current_subscriptions_keep_two_per_customer(spark):
    subs = [("sub_c1", "c1", "active", 499, "2026-01-01", 0, ts("2026-01-01")),
            ("sub_c1_2", "c1", "active", 999, "2026-03-01", 0, ts("2026-03-01")),
            ("sub_c1", "c1", " Cancelled", 499, "2026-01-01", 1, ts("2026-04-01"))]
    got = versions.current_subscriptions(subscriptions_df(spark, subs)).collect()
    assert sorted((r["subscription_id"], r["status"]) for r in got) == [("sub_c1", " Cancelled"), ("sub_c1_2", "active")]


def test_feature_jobs_ask_a_given_model_client(spark, sf001, scratch):
    def client():
        return lambda prompt, context: "7"  # a reply made up for the test

    features = feature_jobs.build_features(spark, sf001, f"{scratch}/f", budget=2, client_factory=client)
    assert features.groupBy("llm_risk_score").count().where("llm_risk_score <> -1").collect() == [(7, 2)]
    replies = feature_jobs.llm_invoke(spark, sf001, f"{scratch}/i", budget=2, client_factory=client)
    assert [r["reply_text"] for r in replies.collect()] == ["7", "7"]
    enriched = feature_jobs.llm_enrich(spark, sf001, f"{scratch}/e", budget=2, client_factory=client)
    assert enriched.where("llm_risk_score = 7").count() == 2
    assert enriched.count() == features.count()

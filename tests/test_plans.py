"""Plan checks: the jobs stay in the JVM and never funnel a whole table through one task."""

import re

import pytest
from pyspark.sql import functions as F

from churnlens.operators import quality, versions
from churnlens.plans import feature_jobs as fj
from churnlens.plans import reports as rp

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JOBS = {
    "merge_subscription_versions_plan": lambda s, d: rp.common.current_subscriptions(s, d),
    "invoice_rollup": rp.invoice_rollup,
    "monthly_billing_totals": rp.monthly_billing_totals,
    "days_since_last_payment": rp.days_since_last_payment,
    "churn_rate_by_city": rp.churn_rate_by_city,
    "signup_cohort_churn": rp.signup_cohort_churn,
    "invoices_after_cancellation": rp.invoices_after_cancellation,
    "customers_without_features": rp.customers_without_features,
    "latest_llm_scores": rp.latest_llm_scores,
    "llm_reply_outcomes": rp.llm_reply_outcomes,
    "dunning_recovery": rp.dunning_recovery,
    "feature_rows": lambda s, d: fj.common.feature_rows(s, d),
    "feature_profile": fj.feature_profile,
}


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def _single_partition_funnels(plan: str) -> list[str]:
    """Exchanges into one partition that are not fed by a partial aggregate (one row per task)."""
    nodes = re.findall(r"^\((\d+)\) (\w+)", plan, flags=re.M)
    details = {}
    for block in re.split(r"\n(?=\(\d+\) )", plan):
        m = re.match(r"\((\d+)\) (\w+)", block)
        if m:
            details[int(m.group(1))] = block
    bad = []
    for i, (num, name) in enumerate(nodes):
        if name == "Exchange" and "SinglePartition" in details[int(num)]:
            child = nodes[i - 1][1] if i > 0 else ""
            if child not in ("HashAggregate", "ObjectHashAggregate", "SortAggregate"):
                bad.append(details[int(num)])
    return bad


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_and_no_single_partition_exchange(spark, sf001, capsys, name):
    plan = _plan(JOBS[name](spark, sf001), capsys)
    assert not any(node in plan for node in PYTHON_NODES), name
    assert _single_partition_funnels(plan) == [], name


def test_scans_read_only_needed_columns(spark, sf001, capsys):
    plan = _plan(rp.monthly_billing_totals(spark, sf001), capsys)
    assert "ReadSchema: struct<invoice_id:string,customer_id:string,amount_due:bigint,amount_paid:bigint," \
           "status:string,created_at:date,updated_at:timestamp>" in plan
    plan = _plan(rp.churn_rate_by_plan(spark, sf001), capsys)
    assert "ReadSchema: struct<subscription_id:string,plan:string,plan_amount:bigint,is_churned:int," \
           "updated_at:timestamp>" in plan


def test_partial_aggregation_before_the_customer_shuffle(spark, sf001, capsys):
    plan = _plan(rp.invoice_rollup(spark, sf001), capsys)
    assert plan.count("HashAggregate") >= 2


def test_results_do_not_depend_on_shuffle_partitions(spark, sf001):
    prior = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append((
                sorted(rp.failed_payment_streaks(spark, sf001).collect()),
                sorted(fj.common.feature_rows(spark, sf001).collect()),
            ))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prior)


HOT_JOINS = {
    "invoice_reasons": lambda i, c, s: quality.invoice_reasons(i, c),
    "orphan_invoices": lambda i, c, s: quality.orphan_invoices(versions.current_invoices(i), c),
    "invoices_after_cancellation": lambda i, c, s: quality.invoices_after_cancellation(
        versions.current_invoices(i), versions.current_subscriptions(s)
    ),
}


@pytest.mark.parametrize("name", sorted(HOT_JOINS))
def test_a_customer_with_many_invoices_is_split_in_joins(spark, name):
    """One customer has most invoices, and no side is small enough to broadcast."""
    def at(day):
        return F.lit(day).cast("timestamp")

    hot = F.when(F.col("id") % 10 < 8, 7).otherwise(F.col("id") % 2000)
    invoices = spark.range(0, 60_000, 1, 6).select(
        F.format_string("i%s", "id").alias("invoice_id"), F.format_string("c%s", hot).alias("customer_id"),
        F.lit(5).alias("amount_due"), F.lit(5).alias("amount_paid"), F.lit("paid").alias("status"),
        at("2026-01-01").cast("date").alias("created_at"), at("2026-01-02").alias("updated_at"),
    )
    customers = spark.range(1500).select(F.format_string("c%s", "id").alias("customer_id"))
    subscriptions = customers.select(
        F.col("customer_id").alias("subscription_id"), "customer_id", F.lit("cancelled").alias("status"),
        at("2025-06-01").cast("date").alias("current_period_end"), at("2025-06-01").alias("updated_at"),
    )
    low = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",  # keeps several map tasks before the join
    }
    prior = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        rows = HOT_JOINS[name](invoices, customers, subscriptions)
        rows.collect()
        assert "skew=true" in rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in prior.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)

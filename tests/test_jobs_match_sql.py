"""Every job that has reference SQL gives the same rows as DuckDB on the sf0.01 export."""

import os

import pytest

from churnlens.plans import feature_jobs as fj
from churnlens.plans import reports as rp
from churnlens.plans import storage_jobs as sj
from churnlens.streaming import jobs as sjobs
from tests.oracle import compare, duck_connection

CASES = {
    "churn_rate_by_plan": (rp.churn_rate_by_plan, rp.CHURN_RATE_BY_PLAN_SQL),
    "churn_rate_by_city": (rp.churn_rate_by_city, rp.CHURN_RATE_BY_CITY_SQL),
    "signup_cohort_churn": (rp.signup_cohort_churn, rp.SIGNUP_COHORT_CHURN_SQL),
    "monthly_billing_totals": (rp.monthly_billing_totals, rp.MONTHLY_BILLING_TOTALS_SQL),
    "failed_payment_streaks": (rp.failed_payment_streaks, rp.FAILED_PAYMENT_STREAKS_SQL),
    "days_since_last_payment": (rp.days_since_last_payment, rp.DAYS_SINCE_LAST_PAYMENT_SQL),
    "top_paying_customers": (rp.top_paying_customers, rp.TOP_PAYING_CUSTOMERS_SQL),
    "feature_profile": (fj.feature_profile, fj.FEATURE_PROFILE_SQL),
    "point_in_time_features": (fj.point_in_time_features, fj.POINT_IN_TIME_FEATURES_SQL),
    "table_replace": (sj.table_replace, sj.TABLE_REPLACE_SQL),
    "table_query": (sj.table_query, sj.TABLE_QUERY_SQL),
    "csv_export": (sj.csv_export, fj.FEATURES_SQL),
    "validate_invoices": (fj.validate_invoices, fj.VALIDATE_INVOICES_SQL),
    "validate_subscriptions": (fj.validate_subscriptions, fj.VALIDATE_SUBSCRIPTIONS_SQL),
    "dedupe_customers": (rp.dedupe_customers, rp.DEDUPE_CUSTOMERS_SQL),
    "orphan_invoices": (rp.orphan_invoices, rp.ORPHAN_INVOICES_SQL),
    "customers_without_features": (rp.customers_without_features, rp.CUSTOMERS_WITHOUT_FEATURES_SQL),
    "overpaid_invoices": (rp.overpaid_invoices, rp.OVERPAID_INVOICES_SQL),
    "invoices_after_cancellation": (rp.invoices_after_cancellation, rp.INVOICES_AFTER_CANCELLATION_SQL),
    "future_dated_invoices": (rp.future_dated_invoices, rp.FUTURE_DATED_INVOICES_SQL),
    "build_features": (fj.build_features, fj.FEATURES_SQL),
    "merge_invoice_versions": (rp.merge_invoice_versions, rp.MERGE_INVOICE_VERSIONS_SQL),
    "merge_subscription_versions": (rp.merge_subscription_versions, rp.MERGE_SUBSCRIPTION_VERSIONS_SQL),
    "llm_parse_score": (rp.llm_parse_score, rp.LLM_PARSE_SCORE_SQL),
    "latest_llm_scores": (rp.latest_llm_scores, rp.LATEST_LLM_SCORES_SQL),
    "llm_enrich": (fj.llm_enrich, fj.LLM_ENRICH_SQL),
    "llm_reply_outcomes": (rp.llm_reply_outcomes, rp.LLM_REPLY_OUTCOMES_SQL),
    "impute_llm_score": (fj.impute_llm_score, fj.IMPUTE_LLM_SCORE_SQL),
    "project_columns": (fj.project_columns, fj.PROJECT_COLUMNS_SQL),
    "scored_rows": (fj.scored_rows, fj.SCORED_ROWS_SQL),
    "join_subscriptions": (rp.join_subscriptions, rp.JOIN_SUBSCRIPTIONS_SQL),
    "join_invoice_rollup": (rp.join_invoice_rollup, rp.JOIN_INVOICE_ROLLUP_SQL),
    "customer_count": (rp.customer_count, rp.CUSTOMER_COUNT_SQL),
    "subscription_status_counts": (rp.subscription_status_counts, rp.SUBSCRIPTION_STATUS_COUNTS_SQL),
    "invoice_status_counts": (rp.invoice_status_counts, rp.INVOICE_STATUS_COUNTS_SQL),
    "invoice_rollup": (rp.invoice_rollup, rp.INVOICE_ROLLUP_SQL),
    "failed_invoice_count": (rp.failed_invoice_count, rp.FAILED_INVOICE_COUNT_SQL),
    "label_balance": (fj.label_balance, fj.LABEL_BALANCE_SQL),
    "subscription_age": (rp.subscription_age, rp.SUBSCRIPTION_AGE_SQL),
    "payment_failure_rate": (rp.payment_failure_rate, rp.PAYMENT_FAILURE_RATE_SQL),
    "first_customers": (fj.first_customers, fj.FIRST_CUSTOMERS_SQL),
    "mean_llm_score": (fj.mean_llm_score, fj.MEAN_LLM_SCORE_SQL),
    "late_invoice_arrivals": (rp.late_invoice_arrivals, rp.LATE_INVOICE_ARRIVALS_SQL),
    "invoice_status_changes": (rp.invoice_status_changes, rp.INVOICE_STATUS_CHANGES_SQL),
    "dunning_recovery": (rp.dunning_recovery, rp.DUNNING_RECOVERY_SQL),
    "churned_revenue_by_month": (rp.churned_revenue_by_month, rp.CHURNED_REVENUE_BY_MONTH_SQL),
    "churn_by_tenure": (rp.churn_by_tenure, rp.CHURN_BY_TENURE_SQL),
    "churn_by_failure_rate": (fj.churn_by_failure_rate, fj.CHURN_BY_FAILURE_RATE_SQL),
    "subscription_survival": (rp.subscription_survival, rp.SUBSCRIPTION_SURVIVAL_SQL),
    "recurring_revenue_movements": (rp.recurring_revenue_movements, rp.RECURRING_REVENUE_MOVEMENTS_SQL),
    "streaming_llm_scores": (sjobs.streaming_llm_scores, rp.LATEST_LLM_SCORES_SQL),
    "streaming_invoice_rollup": (sjobs.streaming_invoice_rollup, rp.STREAMING_INVOICE_ROLLUP_SQL),
    "streaming_monthly_billing": (sjobs.streaming_monthly_billing, rp.STREAMING_MONTHLY_BILLING_SQL),
}


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_connection(sf001)


@pytest.fixture(scope="module")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd_duck(odd_dir):
    return duck_connection(odd_dir)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, sf001, duck, name):
    job, sql = CASES[name]
    assert compare(job(spark, sf001), duck, sql) == []


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql_on_odd_rows(spark, odd_dir, odd_duck, name):
    """The same on a small copy of the tables with nulls, repeated rows and repeated keys."""
    job, sql = CASES[name]
    assert compare(job(spark, odd_dir), odd_duck, sql) == []


def test_approximate_payers_within_five_percent(spark, sf001, duck):
    est = {r["month"]: r["paying_customers_est"] for r in rp.approx_distinct_payers_by_month(spark, sf001).collect()}
    exact = {r["month"]: r["paying_customers"] for r in rp.monthly_billing_totals(spark, sf001).collect()}
    assert set(est) == {m for m, v in exact.items() if v > 0}
    for month, value in est.items():
        if exact[month] <= 1000:
            assert value == exact[month]
        assert abs(value - exact[month]) <= 0.05 * exact[month]


def test_approximate_quantiles_rank_within_one_percent(spark, sf001):
    imputed = fj.impute_llm_score(spark, sf001)
    values = {c: sorted(r[0] for r in imputed.select(c).collect()) for c in
              ["plan_amount", "subscription_age_days", "total_invoices", "total_paid", "payment_failure_rate",
               "llm_risk_score"]}
    got = fj.approx_feature_quantiles(spark, sf001).collect()
    assert len(got) == 30
    for r in got:
        xs = values[r["feature"]]
        n = len(xs)
        lo = sum(1 for x in xs if x < r["value"])
        hi = sum(1 for x in xs if x <= r["value"])
        assert r["value"] in xs
        assert lo - 0.01 * n <= r["q"] * n <= hi + 0.01 * n

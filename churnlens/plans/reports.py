"""Billing and churn reports over an export folder.

Each job takes (spark, source_dir) plus optional parameters and returns a
DataFrame.  The ``*_SQL`` constants state the same result in DuckDB SQL over the
raw tables; tests compare the two.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from churnlens import schemas
from churnlens.functions.numeric import age_days
from churnlens.operators import enrichment, joins, profiles, quality, revenue, rollups, versions
from churnlens.plans import common, incremental
from churnlens.plans.common import EXPORT_DAY
from churnlens.plans.sql import CURRENT_INVOICES, CURRENT_SUBSCRIPTIONS, CUSTOMER_ROLLUP, reply_score, reply_status
from churnlens.session import new_run_dir

# --- change logs -------------------------------------------------------------------------------


def merge_invoice_versions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current-invoices table from the invoice change log and return it.

    Further batches of the log merge into the same table with
    ``plans.incremental.merge_into_current(spark, output_dir, name, batch, "invoice_id", schemas.INVOICES)``,
    which writes only the versions that become current.
    """
    out = output_dir or new_run_dir(spark, "merge_invoice_versions")
    log = common.tables(spark, source_dir).invoices
    return incremental.merge_into_current(spark, out, "export", log, "invoice_id", schemas.INVOICES)


MERGE_INVOICE_VERSIONS_SQL = CURRENT_INVOICES


def merge_subscription_versions(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the current-subscriptions table from the subscription change log and return it."""
    out = output_dir or new_run_dir(spark, "merge_subscription_versions")
    log = common.tables(spark, source_dir).subscriptions
    return incremental.merge_into_current(spark, out, "export", log, "subscription_id", schemas.SUBSCRIPTIONS)


MERGE_SUBSCRIPTION_VERSIONS_SQL = CURRENT_SUBSCRIPTIONS


def dedupe_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customers export with rows delivered twice reduced to one."""
    return versions.distinct_customers(common.tables(spark, source_dir).customers)


DEDUPE_CUSTOMERS_SQL = "SELECT DISTINCT * FROM customers"


def invoice_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices whose status changed between versions (for example failed, then paid)."""
    return versions.invoice_status_changes(common.tables(spark, source_dir).invoices)


INVOICE_STATUS_CHANGES_SQL = """
    SELECT invoice_id,
           arg_max({'v': customer_id}, updated_at).v AS customer_id,
           arg_min({'v': status}, updated_at).v AS first_status,
           arg_max({'v': status}, updated_at).v AS status,
           count(*)::BIGINT AS versions,
           min(updated_at) AS first_at, max(updated_at) AS last_at
    FROM (SELECT DISTINCT * FROM invoices)
    GROUP BY invoice_id HAVING count(*) >= 2"""

def dunning_recovery(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per invoice month: invoices that first failed, how many were collected later, and how much."""
    return versions.dunning_recovery(common.tables(spark, source_dir).invoices)


DUNNING_RECOVERY_SQL = """
    WITH inv AS (
        SELECT invoice_id,
               arg_min({'v': status}, updated_at).v AS first_status,
               arg_max({'s': status, 'p': amount_paid, 'c': created_at}, updated_at) AS now
        FROM (SELECT DISTINCT * FROM invoices) GROUP BY invoice_id)
    SELECT date_trunc('month', now.c)::DATE AS month,
           count(*)::BIGINT AS failed_first,
           count(*) FILTER (WHERE now.s = 'paid')::BIGINT AS recovered,
           coalesce(sum(now.p) FILTER (WHERE now.s = 'paid'), 0)::BIGINT AS recovered_amount,
           (count(*) FILTER (WHERE now.s = 'paid'))::DOUBLE / count(*) AS recovery_rate
    FROM inv WHERE first_status = 'failed' GROUP BY 1"""

# --- counts ------------------------------------------------------------------------------------


def customer_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows in the customers export (copies included) and distinct customers."""
    return profiles.customer_count(common.tables(spark, source_dir).customers)


CUSTOMER_COUNT_SQL = """
    SELECT count(*)::BIGINT AS total_customers, count(DISTINCT customer_id)::BIGINT AS distinct_customers
    FROM customers"""


def subscription_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current subscriptions per raw status value."""
    return profiles.status_counts(common.current_subscriptions(spark, source_dir))


SUBSCRIPTION_STATUS_COUNTS_SQL = f"""
    SELECT status, count(*)::BIGINT AS count FROM ({CURRENT_SUBSCRIPTIONS}) GROUP BY status"""


def invoice_status_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current invoices per raw status value."""
    return profiles.status_counts(common.current_invoices(spark, source_dir))


INVOICE_STATUS_COUNTS_SQL = f"""
    SELECT status, count(*)::BIGINT AS count FROM ({CURRENT_INVOICES}) GROUP BY status"""

# --- invoice rollups -------------------------------------------------------------------------------


def invoice_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: current invoices of every status and date, and the amount paid."""
    return rollups.invoice_rollup(common.current_invoices(spark, source_dir))


INVOICE_ROLLUP_SQL = f"SELECT customer_id, total_invoices, total_paid FROM ({CUSTOMER_ROLLUP})"
STREAMING_INVOICE_ROLLUP_SQL = f"SELECT customer_id, total_invoices, total_paid, failed_invoices FROM ({CUSTOMER_ROLLUP})"


def failed_invoice_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: current invoices whose status is exactly 'failed'."""
    return rollups.failed_invoice_count(common.current_invoices(spark, source_dir))


FAILED_INVOICE_COUNT_SQL = f"SELECT customer_id, failed_invoices FROM ({CUSTOMER_ROLLUP})"


def payment_failure_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: failed share of current invoices, rounded half-even to two places."""
    return rollups.payment_failure_rates(common.current_invoices(spark, source_dir))


PAYMENT_FAILURE_RATE_SQL = f"""
    SELECT customer_id, failed_invoices, total_invoices,
           round_even(failed_invoices::DOUBLE / total_invoices * 100, 0) / 100 AS payment_failure_rate
    FROM ({CUSTOMER_ROLLUP})"""


def monthly_billing_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Billed, collected and failed per invoice month, with distinct paying customers."""
    return rollups.monthly_billing_totals(common.current_invoices(spark, source_dir))


MONTHLY_BILLING_TOTALS_SQL = f"""
    SELECT date_trunc('month', created_at)::DATE AS month,
           count(*)::BIGINT AS invoices,
           sum(amount_due)::BIGINT AS amount_due,
           coalesce(sum(amount_paid), 0)::BIGINT AS amount_paid,
           count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed,
           count(DISTINCT customer_id) FILTER (WHERE amount_paid > 0 AND customer_id IS NOT NULL)::BIGINT
               AS paying_customers
    FROM ({CURRENT_INVOICES}) GROUP BY 1"""
STREAMING_MONTHLY_BILLING_SQL = f"""
    SELECT month, invoices, amount_due, amount_paid, failed FROM ({MONTHLY_BILLING_TOTALS_SQL})"""


def approx_distinct_payers_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct paying customers per invoice month, exact for months of up to 16,384."""
    return rollups.approx_distinct_payers_by_month(common.current_invoices(spark, source_dir))


def days_since_last_payment(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """Per customer: paid invoices up to as_of, the last paid invoice day and days since."""
    return rollups.days_since_last_payment(common.current_invoices(spark, source_dir), as_of)


DAYS_SINCE_LAST_PAYMENT_SQL = f"""
    SELECT customer_id,
           count(*) FILTER (WHERE status = 'paid' AND created_at <= DATE '2026-07-01')::BIGINT AS paid_invoices,
           max(created_at) FILTER (WHERE status = 'paid' AND created_at <= DATE '2026-07-01') AS last_paid_day,
           (DATE '2026-07-01' - max(created_at) FILTER (WHERE status = 'paid' AND created_at <= DATE '2026-07-01'))::BIGINT
               AS days_since_payment
    FROM ({CURRENT_INVOICES}) WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def failed_payment_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: longest and latest run of consecutive failed invoices."""
    return rollups.failed_payment_streaks(common.current_invoices(spark, source_dir))


FAILED_PAYMENT_STREAKS_SQL = f"""
    WITH ordered AS (
        SELECT customer_id, coalesce(status = 'failed', false) AS failed,
               row_number() OVER (PARTITION BY customer_id ORDER BY created_at, invoice_id) AS pos
        FROM ({CURRENT_INVOICES}) WHERE customer_id IS NOT NULL),
    marked AS (
        SELECT *, pos - row_number() OVER (PARTITION BY customer_id, failed ORDER BY pos) AS grp FROM ordered),
    runs AS (
        SELECT customer_id, count(*) AS len, max(pos) AS last_pos FROM marked WHERE failed GROUP BY customer_id, grp),
    totals AS (SELECT customer_id, count(*) AS invoices FROM ordered GROUP BY customer_id)
    SELECT t.customer_id, t.invoices::BIGINT AS invoices,
           coalesce(max(r.len), 0)::BIGINT AS longest_streak,
           coalesce(max(r.len) FILTER (WHERE r.last_pos = t.invoices), 0)::BIGINT AS current_streak
    FROM totals t LEFT JOIN runs r USING (customer_id) GROUP BY t.customer_id, t.invoices"""


def future_dated_invoices(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """Per customer: current invoices dated after as_of, which the features still count."""
    return rollups.future_dated_invoices(common.current_invoices(spark, source_dir), as_of)


FUTURE_DATED_INVOICES_SQL = f"""
    SELECT customer_id, count(*)::BIGINT AS future_invoices, min(created_at) AS first_day, max(created_at) AS last_day
    FROM ({CURRENT_INVOICES}) WHERE created_at > DATE '2026-07-01' GROUP BY customer_id"""


def late_invoice_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per invoice month: how many rows were written a week or more after the invoice day."""
    return rollups.late_invoice_arrivals(common.tables(spark, source_dir).invoices)


LATE_INVOICE_ARRIVALS_SQL = """
    SELECT date_trunc('month', created_at)::DATE AS month,
           count(*)::BIGINT AS rows,
           count(*) FILTER (WHERE (updated_at AT TIME ZONE 'UTC')::DATE - created_at >= 7)::BIGINT AS late_rows,
           max((updated_at AT TIME ZONE 'UTC')::DATE - created_at)::BIGINT AS max_delay_days,
           (count(*) FILTER (WHERE (updated_at AT TIME ZONE 'UTC')::DATE - created_at >= 7))::DOUBLE / count(*)
               AS late_share
    FROM invoices GROUP BY 1"""


def top_paying_customers(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k customers who paid the most in total, with their names where known."""
    t = common.tables(spark, source_dir)
    return profiles.top_paying_customers(rollups.invoice_rollup(versions.current_invoices(t.invoices)), t.customers, k)


TOP_PAYING_CUSTOMERS_SQL = f"""
    SELECT row_number() OVER (ORDER BY r.total_paid DESC, r.customer_id)::INTEGER AS rank,
           r.customer_id, c.name, r.total_paid, r.total_invoices
    FROM (SELECT * FROM ({CUSTOMER_ROLLUP}) ORDER BY total_paid DESC, customer_id LIMIT 10) r
    LEFT JOIN (SELECT DISTINCT customer_id, name FROM customers) c USING (customer_id)"""

# --- subscriptions and churn -----------------------------------------------------------------------


def subscription_age(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """Per current subscription: whole days from its start to as_of, counting on after cancellation."""
    subs = common.current_subscriptions(spark, source_dir)
    return subs.select("subscription_id", "customer_id", "created_at",
                       age_days("created_at", as_of).alias("subscription_age_days"))


SUBSCRIPTION_AGE_SQL = f"""
    SELECT subscription_id, customer_id, created_at, (DATE '2026-07-01' - created_at)::BIGINT AS subscription_age_days
    FROM ({CURRENT_SUBSCRIPTIONS})"""


def churn_rate_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per plan: current subscriptions, churned ones, churn rate and mean plan amount."""
    return profiles.churn_rate_by_plan(common.current_subscriptions(spark, source_dir))


CHURN_RATE_BY_PLAN_SQL = f"""
    SELECT plan, count(*)::BIGINT AS subscriptions,
           count(*) FILTER (WHERE is_churned = 1)::BIGINT AS churned,
           (count(*) FILTER (WHERE is_churned = 1))::DOUBLE / count(*) AS churn_rate,
           avg(plan_amount)::DOUBLE AS mean_plan_amount
    FROM ({CURRENT_SUBSCRIPTIONS}) GROUP BY plan"""


def churned_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month of cancellation: cancelled current subscriptions and the plan amount lost."""
    return profiles.churned_revenue_by_month(common.current_subscriptions(spark, source_dir))


CHURNED_REVENUE_BY_MONTH_SQL = f"""
    SELECT date_trunc('month', current_period_end)::DATE AS month, count(*)::BIGINT AS cancellations,
           sum(plan_amount)::BIGINT AS lost_plan_amount, count(DISTINCT customer_id)::BIGINT AS customers
    FROM ({CURRENT_SUBSCRIPTIONS})
    WHERE lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'cancelled' GROUP BY 1"""


def join_subscriptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer with each of its current subscriptions."""
    t = common.tables(spark, source_dir)
    return joins.join_subscriptions(t.customers, versions.current_subscriptions(t.subscriptions))


JOIN_SUBSCRIPTIONS_SQL = f"""
    SELECT c.customer_id, c.name, s.subscription_id, s.plan_amount, s.created_at, s.is_churned
    FROM (SELECT DISTINCT customer_id, name FROM customers) c JOIN ({CURRENT_SUBSCRIPTIONS}) s USING (customer_id)"""


def join_invoice_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's invoice totals and failure rate attached to its subscriptions."""
    t = common.tables(spark, source_dir)
    pairs = joins.join_subscriptions(t.customers, versions.current_subscriptions(t.subscriptions))
    rollup = rollups.customer_rollup(versions.current_invoices(t.invoices))
    return joins.join_invoice_rollup(pairs, rollup).select(
        "customer_id", "subscription_id", "total_invoices", "total_paid", "payment_failure_rate"
    )


JOIN_INVOICE_ROLLUP_SQL = f"""
    SELECT customer_id, s.subscription_id, r.total_invoices, r.total_paid,
           round_even(r.failed_invoices::DOUBLE / r.total_invoices * 100, 0) / 100 AS payment_failure_rate
    FROM ({JOIN_SUBSCRIPTIONS_SQL}) s JOIN ({CUSTOMER_ROLLUP}) r USING (customer_id)"""


def churn_rate_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn per customer city, spelling variants of a city counted as one."""
    t = common.tables(spark, source_dir)
    return profiles.churn_rate_by_city(versions.current_subscriptions(t.subscriptions), t.customers)


CHURN_RATE_BY_CITY_SQL = f"""
    SELECT lower(regexp_replace(c.city, '^\\s+|\\s+$', '', 'g')) AS city,
           count(DISTINCT p.customer_id)::BIGINT AS customers,
           count(*)::BIGINT AS subscriptions,
           count(*) FILTER (WHERE p.is_churned = 1)::BIGINT AS churned,
           (count(*) FILTER (WHERE p.is_churned = 1))::DOUBLE / count(*) AS churn_rate
    FROM ({JOIN_SUBSCRIPTIONS_SQL}) p JOIN (SELECT DISTINCT customer_id, city FROM customers) c USING (customer_id)
    GROUP BY 1"""


def churn_by_tenure(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """Churn per tenure band of the current subscriptions at as_of."""
    subs = common.current_subscriptions(spark, source_dir)
    ages = subs.select("is_churned", age_days("created_at", as_of).alias("subscription_age_days"))
    return profiles.churn_by_tenure(ages).select("tenure_band", "subscriptions", "churned", "churn_rate")


CHURN_BY_TENURE_SQL = f"""
    WITH s AS (SELECT is_churned, (DATE '2026-07-01' - created_at) AS age FROM ({CURRENT_SUBSCRIPTIONS}))
    SELECT CASE WHEN age <= 30 THEN '..30' WHEN age <= 90 THEN '31..90' WHEN age <= 180 THEN '91..180'
                WHEN age <= 365 THEN '181..365' WHEN age <= 730 THEN '366..730' ELSE '731..' END AS tenure_band,
           count(*)::BIGINT AS subscriptions, count(*) FILTER (WHERE is_churned = 1)::BIGINT AS churned,
           (count(*) FILTER (WHERE is_churned = 1))::DOUBLE / count(*) AS churn_rate
    FROM s GROUP BY 1"""


def signup_cohort_churn(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per start month: subscriptions, churned ones, churn rate and lower median days to the end."""
    return profiles.signup_cohort_churn(common.current_subscriptions(spark, source_dir))


SIGNUP_COHORT_CHURN_SQL = f"""
    WITH s AS (SELECT date_trunc('month', created_at)::DATE AS cohort_month, is_churned,
                      (current_period_end - created_at)::BIGINT AS d FROM ({CURRENT_SUBSCRIPTIONS})),
    ranked AS (SELECT cohort_month, d, row_number() OVER (PARTITION BY cohort_month ORDER BY d) AS rn,
                      count(*) OVER (PARTITION BY cohort_month) AS n FROM s WHERE is_churned = 1),
    med AS (SELECT cohort_month, d AS median_days_to_end FROM ranked WHERE rn = (n + 1) // 2)
    SELECT cohort_month, count(*)::BIGINT AS subscriptions,
           count(*) FILTER (WHERE is_churned = 1)::BIGINT AS churned,
           (count(*) FILTER (WHERE is_churned = 1))::DOUBLE / count(*) AS churn_rate,
           any_value(median_days_to_end)::BIGINT AS median_days_to_end
    FROM s LEFT JOIN med USING (cohort_month) GROUP BY cohort_month"""

# --- data quality ------------------------------------------------------------------------------------


def orphan_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current invoices the feature join drops: no customer, or one not in customers."""
    t = common.tables(spark, source_dir)
    return quality.orphan_invoices(versions.current_invoices(t.invoices), t.customers)


ORPHAN_INVOICES_SQL = f"""
    SELECT invoice_id, customer_id, amount_due, created_at, customer_id IS NULL AS missing
    FROM ({CURRENT_INVOICES}) i
    WHERE customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.customer_id = i.customer_id)"""


def overpaid_invoices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current invoices where more was collected than was due."""
    return quality.overpaid_invoices(common.current_invoices(spark, source_dir))


OVERPAID_INVOICES_SQL = f"""
    SELECT invoice_id, customer_id, amount_due, amount_paid, amount_paid - amount_due AS excess
    FROM ({CURRENT_INVOICES}) WHERE amount_paid > amount_due"""


def invoices_after_cancellation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Invoices dated after all of a customer's subscriptions had ended by cancellation."""
    t = common.tables(spark, source_dir)
    return quality.invoices_after_cancellation(
        versions.current_invoices(t.invoices), versions.current_subscriptions(t.subscriptions)
    )


INVOICES_AFTER_CANCELLATION_SQL = f"""
    WITH ended AS (
        SELECT customer_id, max(current_period_end) AS end_day FROM ({CURRENT_SUBSCRIPTIONS})
        GROUP BY customer_id
        HAVING bool_and(lower(regexp_replace(status, '^\\s+|\\s+$', '', 'g')) = 'cancelled'))
    SELECT i.invoice_id, i.customer_id, i.created_at, e.end_day, (i.created_at - e.end_day)::BIGINT AS days_after
    FROM ({CURRENT_INVOICES}) i JOIN ended e USING (customer_id) WHERE i.created_at > e.end_day"""


def customers_without_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with no feature row, and why: no subscription or no current invoice."""
    t = common.tables(spark, source_dir)
    return quality.customers_without_features(t.customers, t.subscriptions, versions.current_invoices(t.invoices))


CUSTOMERS_WITHOUT_FEATURES_SQL = f"""
    SELECT customer_id,
           CASE WHEN customer_id NOT IN (SELECT customer_id FROM subscriptions) THEN 'no_subscription'
                ELSE 'no_invoice' END AS reason
    FROM (SELECT DISTINCT customer_id FROM customers) c
    WHERE customer_id NOT IN (SELECT customer_id FROM subscriptions)
       OR customer_id NOT IN (SELECT customer_id FROM ({CURRENT_INVOICES}) WHERE customer_id IS NOT NULL)"""

# --- language-model replies ----------------------------------------------------------------------------


def llm_parse_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every recorded reply parsed into a score and a status."""
    return enrichment.parsed_replies(common.tables(spark, source_dir).risk_replies)


LLM_PARSE_SCORE_SQL = f"""
    SELECT reply_id, customer_id, {reply_score('reply_text', 'error')} AS score,
           {reply_status('reply_text', 'error')} AS status
    FROM risk_replies"""


def latest_llm_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: the parsed score of the most recent request, and the number of requests."""
    return enrichment.latest_replies(common.tables(spark, source_dir).risk_replies)


LATEST_LLM_SCORES_SQL = f"""
    SELECT customer_id, reply_id, {reply_score('reply_text', 'error')} AS score,
           {reply_status('reply_text', 'error')} AS status, requested_at, attempts
    FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, reply_id DESC) AS rn,
                 count(*) OVER (PARTITION BY customer_id)::BIGINT AS attempts
          FROM risk_replies) WHERE rn = 1"""


def llm_reply_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per model: requests answered in range, out of range, failed or unusable."""
    return enrichment.reply_outcomes(common.tables(spark, source_dir).risk_replies)


LLM_REPLY_OUTCOMES_SQL = f"""
    SELECT model, count(*)::BIGINT AS requests,
           count(*) FILTER (WHERE st = 'ok')::BIGINT AS ok,
           count(*) FILTER (WHERE st = 'out_of_range')::BIGINT AS out_of_range,
           count(*) FILTER (WHERE error IS NOT NULL)::BIGINT AS errors,
           count(*) FILTER (WHERE st = 'fallback' AND error IS NULL)::BIGINT AS unusable,
           count(DISTINCT customer_id)::BIGINT AS customers
    FROM (SELECT *, {reply_status('reply_text', 'error')} AS st FROM risk_replies) GROUP BY model"""


# --- revenue and survival ---------------------------------------------------------------------------


def recurring_revenue_movements(spark: SparkSession, source_dir: str,
                                last_month: dt.date = dt.date(2026, 6, 1)) -> DataFrame:
    """Each month's recurring revenue, from opening to closing, by what customers did."""
    return revenue.revenue_movements(common.current_subscriptions(spark, source_dir), last_month)


RECURRING_REVENUE_MOVEMENTS_SQL = f"""
    WITH cs AS ({CURRENT_SUBSCRIPTIONS}),
    months AS (SELECT unnest(generate_series(date_trunc('month', (SELECT min(created_at) FROM cs)), DATE '2026-06-01',
                                             INTERVAL 1 MONTH))::DATE AS month),
    owners AS (SELECT DISTINCT customer_id FROM cs),
    amounts AS (
        SELECT owners.customer_id, month, coalesce(sum(plan_amount), 0) AS after
        FROM owners CROSS JOIN months LEFT JOIN cs
          ON cs.customer_id = owners.customer_id AND created_at <= last_day(month)
             AND (is_churned = 0 OR current_period_end > last_day(month))
        GROUP BY ALL),
    steps AS (
        SELECT *, coalesce(lag(after) OVER w, 0) AS before,
               coalesce(max(after) OVER (PARTITION BY customer_id ORDER BY month
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) > 0 AS known
        FROM amounts WINDOW w AS (PARTITION BY customer_id ORDER BY month))
    SELECT month, sum(before)::BIGINT AS opening,
           coalesce(sum(after) FILTER (WHERE before = 0 AND NOT known), 0)::BIGINT AS new,
           coalesce(sum(after) FILTER (WHERE before = 0 AND known), 0)::BIGINT AS returned,
           coalesce(sum(after - before) FILTER (WHERE before > 0 AND after > before), 0)::BIGINT AS expansion,
           coalesce(sum(before - after) FILTER (WHERE after > 0 AND after < before), 0)::BIGINT AS contraction,
           coalesce(sum(before) FILTER (WHERE after = 0), 0)::BIGINT AS churned,
           sum(after)::BIGINT AS closing
    FROM steps GROUP BY month"""


def subscription_survival(spark: SparkSession, source_dir: str, as_of: dt.date = EXPORT_DAY) -> DataFrame:
    """Per plan, the share of subscriptions that lasts longer than each number of days."""
    return revenue.survival(common.current_subscriptions(spark, source_dir), as_of)


SUBSCRIPTION_SURVIVAL_SQL = f"""
    WITH s AS (
        SELECT plan, is_churned = 1 AND current_period_end <= DATE '2026-07-01' AS over,
               CASE WHEN over THEN greatest(current_period_end - created_at, 0) ELSE DATE '2026-07-01' - created_at END AS days
        FROM ({CURRENT_SUBSCRIPTIONS}) WHERE created_at <= DATE '2026-07-01'),
    ends AS (
        SELECT e.plan, e.days, (SELECT count(*) FROM s WHERE s.plan = e.plan AND s.days >= e.days) AS at_risk, e.ended
        FROM (SELECT plan, days, count(*) AS ended FROM s WHERE over GROUP BY ALL) e)
    SELECT plan, days::BIGINT AS days, at_risk::BIGINT AS at_risk, ended::BIGINT AS ended,
           product(1 - ended / at_risk) OVER (PARTITION BY plan ORDER BY days) AS survival
    FROM ends"""

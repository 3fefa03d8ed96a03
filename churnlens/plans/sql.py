"""Reference SQL building blocks (DuckDB dialect) for checking the jobs.

The jobs never run this SQL; tests run it in DuckDB over the same export tables
(registered as views under their table names) and compare the rows.  The reply
parser's character tables come from the same Unicode rule the Spark expression
uses.
"""

from __future__ import annotations

from churnlens.functions import replies as R

CURRENT_INVOICES = """
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY updated_at DESC) AS rn FROM invoices
    ) WHERE rn = 1"""

CURRENT_SUBSCRIPTIONS = """
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY subscription_id ORDER BY updated_at DESC) AS rn FROM subscriptions
    ) WHERE rn = 1"""

CUSTOMER_ROLLUP = f"""
    SELECT customer_id,
           count(*)::BIGINT AS total_invoices,
           coalesce(sum(amount_paid), 0)::BIGINT AS total_paid,
           count(*) FILTER (WHERE status = 'failed')::BIGINT AS failed_invoices
    FROM ({CURRENT_INVOICES}) WHERE customer_id IS NOT NULL GROUP BY customer_id"""


def _duck_class(chars: str) -> str:
    return "[" + "".join(f"\\x{{{ord(c):X}}}" for c in chars) + "]"


_WS = _duck_class(R.WHITESPACE)


def reply_number(text: str) -> str:
    """SQL for the whole number a reply states (null when none), as the Spark parser."""
    trimmed = f"regexp_replace({text}, '^{_WS}+|{_WS}+$', '', 'g')"
    ascii_text = f"translate({trimmed}, '{R.DIGITS_FROM}', '{R.DIGITS_TO}')"
    return (
        f"CASE WHEN regexp_full_match({ascii_text}, '[+-]?[0-9]+(_[0-9]+)*') "
        f"THEN TRY_CAST(replace({ascii_text}, '_', '') AS INTEGER) END"
    )


def reply_score(text: str, error: str) -> str:
    n = reply_number(text)
    return f"(CASE WHEN {error} IS NULL AND ({n}) IS NOT NULL THEN ({n}) ELSE 5 END)::INTEGER"


def reply_status(text: str, error: str) -> str:
    n = reply_number(text)
    return (
        f"CASE WHEN {error} IS NOT NULL OR ({n}) IS NULL THEN 'fallback' "
        f"WHEN ({n}) BETWEEN 1 AND 10 THEN 'ok' ELSE 'out_of_range' END"
    )


def features_sql(as_of: str = "2026-07-01", budget: int = 20) -> str:
    """The nine-column feature table plus subscription_id, failed_invoices and llm_status."""
    return f"""
    WITH cs AS ({CURRENT_SUBSCRIPTIONS}),
    cust AS (SELECT DISTINCT customer_id, name FROM customers),
    roll AS ({CUSTOMER_ROLLUP}),
    base AS (
        SELECT c.customer_id, s.subscription_id, c.name, s.plan_amount,
               (DATE '{as_of}' - s.created_at)::BIGINT AS subscription_age_days,
               s.is_churned, r.total_invoices, r.total_paid,
               round_even(r.failed_invoices::DOUBLE / r.total_invoices * 100, 0) / 100 AS payment_failure_rate,
               r.failed_invoices
        FROM cust c JOIN cs s USING (customer_id) JOIN roll r USING (customer_id)),
    picks AS (SELECT customer_id, subscription_id FROM base ORDER BY customer_id, subscription_id LIMIT {budget}),
    latest AS (
        SELECT customer_id, {reply_score('reply_text', 'error')} AS score,
               {reply_status('reply_text', 'error')} AS status
        FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY requested_at DESC, reply_id DESC) AS rn
              FROM risk_replies) WHERE rn = 1)
    SELECT b.*,
           CASE WHEN p.customer_id IS NULL THEN -1 ELSE coalesce(l.score, 5) END::INTEGER AS llm_risk_score,
           CASE WHEN p.customer_id IS NULL THEN 'skipped' ELSE coalesce(l.status, 'fallback') END AS llm_status
    FROM base b
    LEFT JOIN picks p USING (customer_id, subscription_id)
    LEFT JOIN latest l ON l.customer_id = p.customer_id"""


FEATURE_COLUMNS_SQL = (
    "customer_id, name, plan_amount, subscription_age_days, is_churned, total_invoices, total_paid, "
    "payment_failure_rate, llm_risk_score"
)

"""Declared schemas of the billing tables and the feature tables derived from them."""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
    T.StructField("created_at", T.DateType()),
    T.StructField("city", T.StringType()),
])

SUBSCRIPTIONS = T.StructType([
    T.StructField("subscription_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("plan", T.StringType()),
    T.StructField("plan_amount", T.LongType()),
    T.StructField("created_at", T.DateType()),
    T.StructField("current_period_end", T.DateType()),
    T.StructField("is_churned", T.IntegerType()),
    T.StructField("updated_at", T.TimestampType()),
])

INVOICES = T.StructType([
    T.StructField("invoice_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("amount_due", T.LongType()),
    T.StructField("amount_paid", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("created_at", T.DateType()),
    T.StructField("updated_at", T.TimestampType()),
])

RISK_REPLIES = T.StructType([
    T.StructField("reply_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("model", T.StringType()),
    T.StructField("reply_text", T.StringType()),
    T.StructField("error", T.StringType()),
])

TABLES = {
    "customers": CUSTOMERS,
    "subscriptions": SUBSCRIPTIONS,
    "invoices": INVOICES,
    "risk_replies": RISK_REPLIES,
}

# The feature table written by the feature job, one row per current subscription.
FEATURES = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("plan_amount", T.LongType()),
    T.StructField("subscription_age_days", T.LongType()),
    T.StructField("is_churned", T.IntegerType()),
    T.StructField("total_invoices", T.LongType()),
    T.StructField("total_paid", T.LongType()),
    T.StructField("payment_failure_rate", T.DoubleType()),
    T.StructField("llm_risk_score", T.IntegerType()),
])
FEATURE_COLUMNS = [f.name for f in FEATURES.fields]

# The model's inputs, in the order the vector is assembled.
MODEL_INPUTS = [
    "plan_amount",
    "subscription_age_days",
    "total_invoices",
    "total_paid",
    "payment_failure_rate",
    "llm_risk_score",
]
LABEL = "is_churned"

# Columns of the ranked churn-score export.
SCORE_COLUMNS = [
    "customer_id",
    "name",
    "plan_amount",
    "subscription_age_days",
    "payment_failure_rate",
    "llm_risk_score",
    "churn_risk_pct",
    "risk_level",
    "is_churned",
]

# Marker stored in llm_risk_score for rows that were not sent to the language model.
UNSCORED = -1
# Score used when a reply is missing, failed or cannot be parsed, and the
# imputation value when no row carries a score.
FALLBACK_SCORE = 5

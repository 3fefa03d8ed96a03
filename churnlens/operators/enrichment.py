"""Language-model risk scores for feature rows.

A language model is asked, per feature row, for a churn risk from 1 to 10.  The
calls are expensive and rate limited, so by default only the first ``budget``
rows in key order are asked; every other row keeps the unscored marker -1.
:func:`score_every_row` asks for all rows, once per distinct prompt.

The model itself is supplied by the caller as a client factory.  Calls run on
executors through ``mapInPandas``: one client and one share of the rate limit per
partition, a failed call recorded as an error instead of stopping the job.
Because Spark may rerun a task, calls are at-least-once; the replies are written
to storage before anything reads them, so every later step sees one fixed set.

Recorded replies (the ``risk_replies`` log) can stand in for the model: the
:class:`RecordedReplies` client replays a customer's latest recorded reply.
"""

from __future__ import annotations

import time
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from churnlens.functions import replies as R
from churnlens.schemas import FALLBACK_SCORE, UNSCORED
from churnlens.session import cut_lineage, drop_stored, is_missing_path

# --- recorded replies ---------------------------------------------------------------------


def parsed_replies(risk_replies: DataFrame) -> DataFrame:
    """reply_id, customer_id, score, status for every recorded reply."""
    parsed = R.parse_reply("reply_text", "error")
    return risk_replies.select(
        "reply_id", "customer_id", parsed["score"].alias("score"), parsed["status"].alias("status")
    )


def latest_replies(risk_replies: DataFrame) -> DataFrame:
    """Per customer, the parsed score of the most recent request and the number of requests.

    The latest request has the greatest requested_at, ties broken by the greatest
    reply_id.  A failed latest call gives the fallback score even if an earlier
    call succeeded.  Only the winning reply is parsed.
    """
    latest = (
        risk_replies.groupBy("customer_id")
        .agg(
            F.max_by(
                F.struct("reply_id", "requested_at", "reply_text", "error"),
                F.struct("requested_at", "reply_id"),
            ).alias("r"),
            F.count("*").alias("attempts"),
        )
    )
    parsed = R.parse_reply(F.col("r.reply_text"), F.col("r.error"))
    return latest.select(
        "customer_id",
        F.col("r.reply_id").alias("reply_id"),
        parsed["score"].alias("score"),
        parsed["status"].alias("status"),
        F.col("r.requested_at").alias("requested_at"),
        "attempts",
    )


def reply_outcomes(risk_replies: DataFrame) -> DataFrame:
    """Per model: requests, replies in range, out of range, failed calls and unusable replies."""
    parsed = R.parse_reply("reply_text", "error")
    status = parsed["status"]
    return risk_replies.groupBy("model").agg(
        F.count("*").alias("requests"),
        F.count_if(status == R.OK).alias("ok"),
        F.count_if(status == R.OUT_OF_RANGE).alias("out_of_range"),
        F.count_if(F.col("error").isNotNull()).alias("errors"),
        F.count_if((status == R.FALLBACK) & F.col("error").isNull()).alias("unusable"),
        F.count_distinct("customer_id").alias("customers"),
    )


# --- prompts --------------------------------------------------------------------------------

PROMPT_TEMPLATE = (
    "You assess churn risk for a subscription business. "
    "A customer has been subscribed for %d days on a plan costing %d per billing period. "
    "They have received %d invoices, %d%% of which failed to be paid, and have paid %d in total. "
    "On a scale from 1 (very unlikely to cancel) to 10 (very likely to cancel), how likely is this "
    "customer to cancel? Answer with a single whole number from 1 to 10 and nothing else."
)


def failure_percent(rate="payment_failure_rate"):
    """Failure rate as a whole percentage, rounded before the cast so 0.29 gives 29."""
    col = F.col(rate) if isinstance(rate, str) else rate
    return F.rint(col * 100).cast("long")


def render_prompts(features: DataFrame) -> DataFrame:
    """Add a ``prompt`` column built only from billing numbers (no id, name, email or label)."""
    prompt = F.format_string(
        PROMPT_TEMPLATE,
        F.col("subscription_age_days").cast("long"),
        F.col("plan_amount").cast("long"),
        F.col("total_invoices").cast("long"),
        failure_percent(),
        F.col("total_paid").cast("long"),
    )
    return features.withColumn("prompt", prompt)


# --- picking rows ---------------------------------------------------------------------------

PICK_ORDER = ["customer_id", "subscription_id"]


def pick_rows(features: DataFrame, budget: int) -> DataFrame:
    """The first ``budget`` rows by (customer_id, subscription_id): a distributed top-k."""
    return features.orderBy(*PICK_ORDER).limit(int(budget))


# --- calling a model ------------------------------------------------------------------------

Client = Callable[[str, dict], str]


class RecordedReplies:
    """A client factory that replays recorded replies instead of calling a model.

    Requests carry the customer's latest recorded reply in ``recorded_reply`` and
    ``recorded_error`` (see :func:`attach_recorded_replies`).  A recorded failure is
    raised again, and a customer without a recorded reply raises, so both end as
    failed calls.
    """

    def __call__(self) -> Client:
        def reply(prompt: str, context: dict) -> str:
            if not context.get("has_recording"):
                raise LookupError("no recorded reply for this customer")
            if context.get("recorded_error") is not None:
                raise RuntimeError(context["recorded_error"])
            return context.get("recorded_reply")

        return reply


def attach_recorded_replies(requests: DataFrame, risk_replies: DataFrame) -> DataFrame:
    """Add each request's latest recorded reply, looked up for the requested customers only.

    ``requests`` are the budget rows picked for the model, a set bounded by the
    budget, so the requested ids and their replies are broadcast.
    """
    wanted = requests.select("customer_id").distinct()
    recent = (
        risk_replies.join(F.broadcast(wanted), "customer_id", "left_semi")
        .groupBy("customer_id")
        .agg(F.max_by(F.struct("reply_text", "error"), F.struct("requested_at", "reply_id")).alias("r"))
        .select(
            "customer_id",
            F.col("r.reply_text").alias("recorded_reply"),
            F.col("r.error").alias("recorded_error"),
            F.lit(True).alias("has_recording"),
        )
    )
    return requests.join(F.broadcast(recent), "customer_id", "left")


def invoke_model(
    requests: DataFrame,
    client_factory: Callable[[], Client],
    keep: tuple[str, ...] = ("customer_id", "subscription_id"),
    context: tuple[str, ...] = (),
    prompt_col: str = "prompt",
    rate_per_second: float | None = 1.0,
    partitions: int = 4,
) -> DataFrame:
    """Send each request's prompt to the model; one output row per request.

    ``client_factory`` is called once per task on the executors; create API
    clients and read credentials there, never on the driver.

    Output columns: ``keep`` + prompt, reply_text, error, requested_at.  A call that
    raises gives a null reply and the error text; it never stops the job.  The
    rate limit is shared out among ``partitions`` concurrent tasks.
    """
    fields = [requests.schema[c] for c in keep]
    out_schema = T.StructType(
        [T.StructField(f.name, f.dataType) for f in fields]
        + [
            T.StructField("prompt", T.StringType()),
            T.StructField("reply_text", T.StringType()),
            T.StructField("error", T.StringType()),
            T.StructField("requested_at", T.TimestampType()),
        ]
    )
    gap = (partitions / rate_per_second) if rate_per_second else 0.0
    cols = list(dict.fromkeys([*keep, prompt_col, *context]))

    def run(batches):
        client = client_factory()
        last_call = None
        for pdf in batches:
            rows = []
            for rec in pdf.to_dict("records"):
                if last_call is not None and gap:
                    wait = last_call + gap - time.monotonic()
                    if wait > 0:
                        time.sleep(wait)
                started = pd.Timestamp.now(tz="UTC")
                last_call = time.monotonic()
                ctx = {c: (None if pd.isna(rec[c]) else rec[c]) for c in context}
                try:
                    text, error = client(rec[prompt_col], ctx), None
                    text = None if text is None else str(text)
                except Exception as exc:  # a failed call is data, not a job failure
                    text, error = None, f"{type(exc).__name__}: {exc}"
                rows.append({**{k: rec[k] for k in keep}, "prompt": rec[prompt_col],
                             "reply_text": text, "error": error, "requested_at": started})
            yield pd.DataFrame(rows, columns=[f.name for f in out_schema.fields])

    return requests.select(*cols).repartition(partitions).mapInPandas(run, schema=out_schema)


# --- attaching scores -----------------------------------------------------------------------


def attach_scores(features: DataFrame, scored_picks: DataFrame) -> DataFrame:
    """Give picked rows their score and status; all other rows get -1 and 'skipped'.

    ``scored_picks`` holds at most ``budget`` rows, so it is broadcast.
    """
    picks = scored_picks.select(*PICK_ORDER, F.col("score").alias("_score"), F.col("status").alias("_status"))
    return (
        features.join(F.broadcast(picks), PICK_ORDER, "left")
        .withColumn("llm_risk_score", F.coalesce(F.col("_score"), F.lit(UNSCORED)).cast("int"))
        .withColumn("llm_status", F.coalesce(F.col("_status"), F.lit(R.SKIPPED)))
        .drop("_score", "_status")
    )


def score_from_recorded(features: DataFrame, risk_replies: DataFrame, budget: int) -> DataFrame:
    """Score the first ``budget`` rows with each customer's latest recorded reply (5 without one)."""
    picks = pick_rows(features.select(*PICK_ORDER), budget)
    wanted = picks.select("customer_id").distinct()
    latest = latest_replies(risk_replies.join(F.broadcast(wanted), "customer_id", "left_semi"))
    scored = picks.join(F.broadcast(latest.select("customer_id", "score", "status")), "customer_id", "left").select(
        *PICK_ORDER,
        F.coalesce("score", F.lit(FALLBACK_SCORE)).alias("score"),
        F.coalesce("status", F.lit(R.FALLBACK)).alias("status"),
    )
    return attach_scores(features, scored)


def score_with_model(
    features: DataFrame,
    client_factory: Callable[[], Client],
    budget: int,
    replies_path: str,
    context: DataFrame | None = None,
    rate_per_second: float | None = 1.0,
    partitions: int = 4,
) -> DataFrame:
    """Ask the model for the first ``budget`` rows, store the replies, then score from them.

    ``context`` optionally maps requests to extra columns for the client: at most
    one row per picked customer (it is broadcast and joined on customer_id).  The stored replies at ``replies_path`` are the single
    source for the scores, whatever Spark recomputes later.
    """
    picks = render_prompts(pick_rows(features, budget))
    ctx_cols: tuple[str, ...] = ()
    if context is not None:
        ctx_cols = tuple(c for c in context.columns if c != "customer_id")
        picks = picks.join(F.broadcast(context), "customer_id", "left")
    replies = invoke_model(picks, client_factory, context=ctx_cols, rate_per_second=rate_per_second,
                           partitions=partitions)
    replies.write.mode("overwrite").parquet(replies_path)
    stored = features.sparkSession.read.parquet(replies_path)
    parsed = R.parse_reply("reply_text", "error")
    scored = stored.select(*PICK_ORDER, parsed["score"].alias("score"), parsed["status"].alias("status"))
    return attach_scores(features, scored)


# Calls after which the replies are stored: what a stopped run loses at most.
CALLS_PER_STORE = 10_000


def _stored_replies(spark, replies_path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(replies_path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def ask_missing_prompts(
    prompts: DataFrame,
    client_factory: Callable[[], Client],
    replies_path: str,
    rate_per_second: float | None = 1.0,
    partitions: int = 4,
    calls_per_store: int = CALLS_PER_STORE,
) -> DataFrame:
    """Ask the model for every distinct prompt without a stored reply; return all stored replies.

    The reply store at ``replies_path`` grows by a share of the prompts at a time,
    so a run that was stopped asks only for what it had not stored.  A failed call
    is stored with its error and not asked again.
    """
    spark = prompts.sparkSession
    wanted, stored = prompts.select("prompt").distinct(), _stored_replies(spark, replies_path)
    missing = cut_lineage(wanted if stored is None else wanted.join(stored, "prompt", "left_anti"))
    shares = -(-missing.count() // calls_per_store)
    for share in range(shares):
        own = missing.where(F.pmod(F.xxhash64("prompt"), F.lit(shares)) == share)
        replies = invoke_model(own, client_factory, keep=(), rate_per_second=rate_per_second, partitions=partitions)
        replies.write.mode("append").parquet(replies_path)
    if not shares and stored is None:  # no rows to ask for
        invoke_model(missing, client_factory, keep=(), partitions=1).write.mode("append").parquet(replies_path)
    drop_stored(missing)
    return spark.read.parquet(replies_path)


def score_every_row(features: DataFrame, client_factory: Callable[[], Client], replies_path: str, **calls) -> DataFrame:
    """Give every feature row the model's score and status; equal prompts share one call.

    ``calls`` are the settings of :func:`ask_missing_prompts`.
    """
    rows = render_prompts(features)
    replies = ask_missing_prompts(rows, client_factory, replies_path, **calls)
    parsed = R.parse_reply("reply_text", "error")
    scores = replies.select("prompt", parsed["score"].alias("llm_risk_score"), parsed["status"].alias("llm_status"))
    return rows.join(scores, "prompt").drop("prompt")

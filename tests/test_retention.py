"""Explanations, backtests, revenue movements, survival, lateness and full language-model scoring on small data."""

import datetime as dt
import os
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from churnlens.operators import attribution, enrichment, model, revenue
from churnlens.plans import common, model_jobs
from churnlens.streaming.lateness import late_row_counts
from tests.conftest import day, invoices_df, subscriptions_df, ts

# --- a language model for every row ---------------------------------------------------------


def logging_client(path, stop_after=None):
    """A made-up model that notes every call in a folder and may stop the whole job."""

    def factory():
        def reply(prompt, context):
            seen = os.listdir(path)
            if stop_after is not None and len(seen) >= stop_after:
                os._exit(1)
            open(f"{path}/{len(seen)}-{os.getpid()}-{random.random()}", "w").write(prompt)
            if "1 invoices" in prompt:
                raise RuntimeError("made-up failure")
            return "11" if "2 invoices" in prompt else "7"

        return reply

    return factory


def feature_rows(spark, n):
    return spark.range(n).select(
        F.format_string("s%03d", "id").alias("subscription_id"),
        F.lit(499).cast("long").alias("plan_amount"),
        F.lit(30).cast("long").alias("subscription_age_days"),
        (F.col("id") % 20 + 1).alias("total_invoices"),
        F.lit(0.29).alias("payment_failure_rate"),
        F.lit(100).cast("long").alias("total_paid"),
    )


def test_equal_prompts_share_a_call_and_a_restart_asks_only_for_the_rest(spark, scratch):
    calls, store = f"{scratch}/calls", f"{scratch}/replies"
    os.makedirs(calls)
    settings = {"rate_per_second": None, "partitions": 2, "calls_per_store": 3}
    some = feature_rows(spark, 200).where("total_invoices <= 8")
    enrichment.score_every_row(some, logging_client(calls), store, **settings).count()
    assert len(os.listdir(calls)) == 8
    scored = enrichment.score_every_row(feature_rows(spark, 200), logging_client(calls), store, **settings)
    rows = {r.subscription_id: (r.llm_risk_score, r.llm_status) for r in scored.collect()}
    prompts = [open(f"{calls}/{f}").read() for f in os.listdir(calls)]
    assert len(rows) == 200 and len(prompts) == len(set(prompts)) == 20
    assert rows["s000"] == (5, "fallback") and rows["s001"] == (11, "out_of_range") and rows["s002"] == (7, "ok")
    empty = enrichment.score_every_row(feature_rows(spark, 0), logging_client(calls), f"{scratch}/none", **settings)
    assert empty.count() == 0


def test_a_stopped_run_keeps_what_it_stored(spark, scratch):
    calls, store = f"{scratch}/calls", f"{scratch}/replies"
    os.makedirs(calls)
    settings = {"rate_per_second": None, "partitions": 1, "calls_per_store": 4}
    with pytest.raises(Exception):
        enrichment.score_every_row(feature_rows(spark, 20), logging_client(calls, stop_after=12), store, **settings)
    stored = {r.prompt for r in spark.read.parquet(store).collect()}
    before = set(os.listdir(calls))
    assert 0 < len(stored) < 20
    assert enrichment.score_every_row(feature_rows(spark, 20), logging_client(calls), store, **settings).count() == 20
    asked = {open(f"{calls}/{f}").read() for f in set(os.listdir(calls)) - before}
    assert not asked & stored and len(asked) == 20 - len(stored)


# --- what drives a score ------------------------------------------------------------------------


def test_lower_medians(spark):
    rng = random.Random(1)
    for n in (1, 2, 7, 300):
        rows = [(rng.choice([1, 1, 5]), rng.random() * 1e9, rng.randint(-9, 9) / 7, 3) for _ in range(n)]
        df = spark.createDataFrame(rows, "a long, b double, c double, d int")
        want = {c: float(sorted(v)[(n + 1) // 2 - 1]) for c, v in zip("abcd", zip(*rows))}
        assert attribution.lower_medians(df, list("abcd")) == want
    assert attribution.lower_medians(df.limit(0), ["a"]) == {}


def test_effects_compare_with_one_replaced_input(spark, sf001):
    fitted = model_jobs.trained_model(spark, sf001)
    rows = model.impute_llm_score(fitted.rows, fitted.fill)
    got = model_jobs.explain_churn_scores(spark, sf001)
    assert got.count() == 6 * rows.where("is_churned = 0").count()
    assert got.where("(value = typical and effect != 0) or abs(effect) > 1").count() == 0
    by_row = defaultdict(list)
    ids = [r[0] for r in got.select("subscription_id").distinct().orderBy("subscription_id").limit(5).collect()]
    for r in got.where(F.col("subscription_id").isin(ids)).collect():
        by_row[r.subscription_id].append(r)
    for name, effects in by_row.items():
        effects.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in effects] == [1, 2, 3, 4, 5, 6]
        assert effects == sorted(effects, key=lambda r: (-r.effect, r.feature))
        one = rows.where(F.col("subscription_id") == name)
        own = model.churn_probability(fitted.model, one).first().probability
        for r in effects:
            other = one.withColumn(r.feature, F.lit(r.typical).cast(one.schema[r.feature].dataType))
            assert r.effect == pytest.approx(own - model.churn_probability(fitted.model, other).first().probability)


def test_lifetime_value(spark, sf001):
    got = model_jobs.customer_lifetime_value(spark, sf001)
    customers = common.tables(spark, sf001).customers
    assert got.count() == got.select("customer_id").distinct().count() == customers.select("customer_id").distinct().count()
    assert got.where("expected_remaining < 0 or expected_remaining > 12 * active_plan_amount "
                     "or lifetime_value != paid_to_date + expected_remaining").count() == 0
    paid = common.current_invoices(spark, sf001).where("created_at <= date'2026-07-01'").join(
        customers.select("customer_id").distinct(), "customer_id").agg(F.sum("amount_paid")).first()[0]
    assert got.agg(F.sum("paid_to_date")).first()[0] == paid


# --- past days ------------------------------------------------------------------------------------


# --- revenue and survival -------------------------------------------------------------------------


def test_customers_who_return_are_not_new(spark):
    rows = [  # (id, customer, status, amount, start, churned, written, end)
        ("a1", "a", "cancelled", 500, "2026-01-10", 1, ts("2026-02-01"), day("2026-02-10")),
        ("a2", "a", "active", 300, "2026-04-30", 0, ts("2026-04-30"), day("2026-05-30")),
        ("b1", "b", "cancelled", 100, "2026-02-01", 1, ts("2026-02-01"), day("2026-02-20")),  # never at a month end
        ("c1", "c", "active", 200, "2026-01-31", 0, ts("2026-01-31"), day("2026-03-01")),
        ("c2", "c", "cancelled", 700, "2026-02-01", 1, ts("2026-02-01"), day("2026-03-31")),
    ]
    got = revenue.revenue_movements(subscriptions_df(spark, rows), dt.date(2026, 5, 1)).orderBy("month").collect()
    assert [tuple(r)[1:] for r in got] == [
        # opening, new, returned, expansion, contraction, churned, closing
        (0, 700, 0, 0, 0, 0, 700),
        (700, 0, 0, 700, 0, 500, 900),
        (900, 0, 0, 0, 700, 0, 200),
        (200, 0, 300, 0, 0, 0, 500),
        (500, 0, 0, 0, 0, 0, 500),
    ]
    assert revenue.revenue_movements(subscriptions_df(spark, []), dt.date(2026, 5, 1)).count() == 0


def test_survival_equals_a_plain_product(spark):
    rng, rows = random.Random(7), []
    for i in range(200):
        begin, churned = dt.date(2026, 1, 1) + dt.timedelta(rng.randint(0, 40)), rng.random() < 0.6
        end = begin + dt.timedelta(rng.choice([-2, 0, 5, 5, 9, 30, 90]))
        rows.append((f"s{i}", "c", "x", 1, str(begin), int(churned), ts("2026-01-01"), end))
    as_of = dt.date(2026, 2, 5)
    lengths = []
    for *_, begin, churned, _, end in rows:
        begin = day(begin)
        if begin <= as_of:
            over = churned == 1 and end <= as_of
            lengths.append((max(0, (end - begin).days) if over else (as_of - begin).days, over))
    want, left = [], 1.0
    for days in sorted({n for n, over in lengths if over}):
        at_risk, ended = sum(n >= days for n, _ in lengths), sum(n == days and over for n, over in lengths)
        left *= 1 - ended / at_risk
        want.append((days, at_risk, ended, pytest.approx(left)))
    assert [tuple(r)[1:] for r in revenue.survival(subscriptions_df(spark, rows), as_of).orderBy("days").collect()] == want


# --- late rows ------------------------------------------------------------------------------------


def test_late_rows_after_a_stop(spark, scratch):
    rows = [(f"i{i}", "c", 1, 1, "paid", f"2026-0{1 + i % 3}-01", ts(f"2026-0{1 + i % 3}-{1 + i % 20:02d}", i % 24)) for i in range(90)]

    def deliver(part):
        invoices_df(spark, part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        return {r.arrival_month: tuple(r)[1:] for r in late_row_counts(spark, f"{scratch}/in", f"{scratch}/out").collect()}

    first = deliver(rows[:40])
    assert sum(r[0] for r in first.values()) == 40
    assert late_row_counts(spark, f"{scratch}/in", f"{scratch}/out").count() == len(first)  # nothing new, nothing twice
    want = defaultdict(list)
    for r in rows:
        want[day(r[5])].append((r[6].date() - day(r[5])).days)
    assert deliver(rows[40:]) == {m: (len(d), sum(x > 7 for x in d), max(d)) for m, d in want.items()}

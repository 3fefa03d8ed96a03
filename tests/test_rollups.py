import datetime as dt
import random

from pyspark.sql import functions as F

from churnlens.operators import rollups, versions
from tests.conftest import invoices_df, ts


def test_latest_version_wins_whatever_the_delivery_order(spark):
    rows = [
        ("inv_1", "c1", 100, 0, "failed", "2026-01-01", ts("2026-01-01", 1)),
        ("inv_1", "c1", 100, 100, "paid", "2026-01-01", ts("2026-01-05")),
        ("inv_1", "c1", 100, 100, "paid", "2026-01-01", ts("2026-01-05")),  # delivered twice
        ("inv_2", None, 50, None, None, "2026-02-01", ts("2026-02-01")),
    ]
    forward = versions.current_invoices(invoices_df(spark, rows))
    backward = versions.current_invoices(invoices_df(spark, list(reversed(rows))).repartition(3))
    assert sorted(forward.collect()) == sorted(backward.collect())
    got = {r["invoice_id"]: r for r in forward.collect()}
    assert got["inv_1"]["status"] == "paid" and got["inv_2"]["customer_id"] is None
    assert forward.count() == 2


def test_status_changes_keep_nulls(spark):
    rows = [
        ("inv_1", "c1", 100, 0, "failed", "2026-01-01", ts("2026-01-01")),
        ("inv_1", "c1", 100, 100, None, "2026-01-01", ts("2026-01-03")),
        ("inv_1", "c1", 100, 100, None, "2026-01-01", ts("2026-01-03")),
        ("inv_2", "c2", 50, 50, "paid", "2026-02-01", ts("2026-02-01")),
    ]
    got = versions.invoice_status_changes(invoices_df(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["first_status"], r["status"], r["versions"]) == ("failed", None, 2)


def test_rollup_counts_every_status_and_only_exact_failed(spark):
    rows = [
        ("i1", "c1", 10, None, "open", "2026-01-01"),
        ("i2", "c1", 10, None, "failed", "2026-02-01"),
        ("i3", "c1", 10, 0, "FAILED", "2026-03-01"),
        ("i4", "c1", 10, 0, "failed ", "2026-04-01"),
        ("i5", "c1", 10, 0, None, "2026-05-01"),
        ("i6", None, 10, 10, "paid", "2026-05-01"),
    ]
    got = rollups.payment_failure_rates(invoices_df(spark, rows)).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["total_invoices"], r["failed_invoices"], r["payment_failure_rate"]) == (5, 1, 0.2)
    paid = rollups.invoice_rollup(invoices_df(spark, rows[:2])).first()
    assert paid["total_paid"] == 0


def _brute_streaks(rows):
    by_customer = {}
    for cid, created, iid, status in rows:
        if cid is not None:
            by_customer.setdefault(cid, []).append((created, iid, status == "failed"))
    out = {}
    for cid, items in by_customer.items():
        items.sort()
        best = run = 0
        for _, _, failed in items:
            run = run + 1 if failed else 0
            best = max(best, run)
        out[cid] = (len(items), best, run)
    return out


def test_failed_streaks_match_brute_force_with_a_hot_customer(spark):
    rng = random.Random(7)
    rows = []
    n = 0
    for c in range(40):
        cid = f"c{c:03d}"
        count = 600 if c == 3 else rng.randint(1, 12)  # c003 holds most rows
        for k in range(count):
            n += 1
            status = rng.choice(["failed", "failed", "paid", "open", None, "FAILED"])
            rows.append((cid, f"2025-{1 + k % 12:02d}-{1 + (k * 7) % 28:02d}", f"inv_{n:06d}", status))
    rows.append((None, "2025-01-01", "inv_x", "failed"))
    df = spark.createDataFrame(
        [(iid, cid, 1, 1, st, dt.date.fromisoformat(d), ts("2026-01-01")) for cid, d, iid, st in rows],
        "invoice_id string, customer_id string, amount_due long, amount_paid long, status string, created_at date, "
        "updated_at timestamp",
    )
    expected = _brute_streaks([(cid, d, iid, st) for cid, d, iid, st in rows])
    prior = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    try:
        for batch_rows in ("10000", "7"):  # 7 makes stretches cross Arrow batches
            spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
            for parts in (1, 5, 23):
                got = {r["customer_id"]: (r["invoices"], r["longest_streak"], r["current_streak"])
                       for r in rollups.failed_payment_streaks(df, partitions=parts).collect()}
                assert got == expected
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", prior)


def test_monthly_totals_and_paying_customers(spark):
    rows = [
        ("i1", "c1", 100, 100, "paid", "2026-01-03"),
        ("i2", "c1", 100, 100, "paid", "2026-01-20"),
        ("i3", "c2", 100, 0, "failed", "2026-01-21"),
        ("i4", None, 100, 100, "paid", "2026-01-22"),
        ("i5", "c3", 100, None, "open", "2026-02-01"),
    ]
    got = {r["month"].isoformat(): r for r in rollups.monthly_billing_totals(invoices_df(spark, rows)).collect()}
    jan, feb = got["2026-01-01"], got["2026-02-01"]
    assert (jan["invoices"], jan["amount_due"], jan["amount_paid"], jan["failed"], jan["paying_customers"]) == (
        4, 400, 300, 1, 1)
    assert (feb["amount_paid"], feb["paying_customers"]) == (0, 0)


def test_approx_payers_is_exact_for_small_months(spark):
    rows = [(f"i{i}", f"c{i % 300}", 10, 10, "paid", "2026-03-05") for i in range(900)]
    df = invoices_df(spark, rows)
    est = rollups.approx_distinct_payers_by_month(df).first()["paying_customers_est"]
    assert est == 300
    assert df.select(F.count_distinct("customer_id")).first()[0] == 300


def test_approx_payers_are_exact_for_small_months(spark):
    rows = [(f"a{i}", f"c{i % 300}", 10, 10, "paid", "2026-03-05") for i in range(900)]
    rows += [(f"b{i}", f"d{i}", 10, 10, "paid", "2026-04-05") for i in range(5000)]
    rows += [("a1", "c1", 10, 0, "failed", "2026-03-05", ts("2026-03-01"))]  # an older version, superseded
    log = invoices_df(spark, rows)
    got = {r["month"].isoformat(): r["paying_customers_est"]
           for r in rollups.approx_distinct_payers_by_month(versions.current_invoices(log)).collect()}
    assert got["2026-03-01"] == 300
    assert abs(got["2026-04-01"] - 5000) <= 250

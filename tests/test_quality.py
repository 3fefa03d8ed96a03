import datetime as dt

from pyspark.sql import DataFrameWriter

from churnlens.operators import quality
from churnlens.plans import feature_jobs
from tests.conftest import customers_df, invoices_df, subscriptions_df, ts, write_export


def test_invoice_rules_in_order(spark):
    # Rows made up for the test, each breaking one rule (the comment names it).
    customers = customers_df(spark, [("c1", "A")])
    rows = [
        ("i1", None, 10, None, "paid", "2026-01-01"),      # missing_customer
        ("i2", "c9", 10, 10, "bogus", "2026-01-01"),       # unknown_customer first
        ("i3", "c1", 10, 10, "PAID", "2026-01-01"),        # bad_status
        ("i4", "c1", 10, None, "failed", "2026-01-01"),    # missing_amount_paid
        ("i5", "c1", -10, 0, "void", "2026-01-01"),        # negative_amount
        ("i6", "c1", 10, None, "open", "2026-01-01"),      # fine
        ("i6", "c1", 10, None, "open", "2026-01-01"),      # fine, repeated
        ("i7", "c1", 10, 10, None, "2026-01-01"),          # bad_status
        ("i7", "c1", 10, 10, None, "2026-01-01"),          # repeated breaking row
    ]
    tagged = quality.invoice_reasons(invoices_df(spark, rows), customers)
    got = sorted((r["invoice_id"], r["reason"]) for r in quality.quarantined(tagged).collect())
    assert got == [("i1", "missing_customer"), ("i2", "unknown_customer"), ("i3", "bad_status"),
                   ("i4", "missing_amount_paid"), ("i5", "negative_amount"), ("i7", "bad_status"),
                   ("i7", "bad_status")]
    assert quality.passed(tagged).count() == 2


def test_subscription_rules_in_order(spark):
    customers = customers_df(spark, [("c1", "A")])
    rows = [
        ("s1", "c9", "active", 499, "2026-01-01", 0),
        ("s2", "c1", "Active", 499, "2026-01-01", 0),
        ("s3", "c1", "cancelled", 499, "2026-01-01", 0),
        ("s4", "c1", "active", 0, "2026-01-01", 0),
        ("s5", "c1", "cancelled", 499, "2026-01-01", 1, ts("2026-01-01"), dt.date(2025, 1, 1)),
        ("s6", "c1", "cancelled", 499, "2026-01-01", 1),
    ]
    tagged = quality.subscription_reasons(subscriptions_df(spark, rows), customers)
    got = sorted((r["subscription_id"], r["reason"]) for r in quality.quarantined(tagged).collect())
    assert got == [("s1", "unknown_customer"), ("s2", "bad_status"), ("s3", "label_mismatch"), ("s4", "bad_amount"),
                   ("s5", "end_before_start")]


def test_customers_without_features_reasons(spark):
    customers = customers_df(spark, [("c1", "A"), ("c2", "B"), ("c3", "C"), ("c3", "C")])
    subs = subscriptions_df(spark, [("s1", "c1", "active", 499, "2026-01-01", 0),
                                    ("s2", "c2", "active", 499, "2026-01-01", 0)])
    invs = invoices_df(spark, [("i1", "c1", 1, 1, "paid", "2026-01-01"), ("i2", None, 1, 1, "paid", "2026-01-01")])
    got = sorted(tuple(r) for r in quality.customers_without_features(customers, subs, invs).collect())
    assert got == [("c2", "no_invoice"), ("c3", "no_subscription")]


def test_orphans_and_invoices_after_cancellation(spark):
    customers = customers_df(spark, [("c1", "A"), ("c2", "B")])
    invs = invoices_df(spark, [("i1", None, 1, 1, "paid", "2026-01-01"), ("i2", "c9", 1, 1, "paid", "2026-01-01"),
                               ("i3", "c1", 1, 1, "paid", "2026-03-01"), ("i4", "c2", 1, 1, "paid", "2026-03-01")])
    got = sorted((r["invoice_id"], r["missing"]) for r in quality.orphan_invoices(invs, customers).collect())
    assert got == [("i1", True), ("i2", False)]

    subs = subscriptions_df(spark, [
        ("s1", "c1", " Cancelled", 499, "2026-01-01", 1, ts("2026-01-01"), dt.date(2026, 2, 1)),
        ("s2", "c2", "cancelled", 499, "2026-01-01", 1, ts("2026-01-01"), dt.date(2026, 2, 1)),
        ("s2b", "c2", "active", 499, "2026-01-01", 0, ts("2026-01-01"), dt.date(2026, 9, 1)),
    ])
    after = quality.invoices_after_cancellation(invs, subs).collect()
    assert [(r["invoice_id"], r["days_after"]) for r in after] == [("i3", 28)]


def test_checked_rows_are_written_without_sorting_them_by_reason(spark, scratch, monkeypatch):
    # Rows made up for the test: two that break a rule and one that breaks none.
    invoices = invoices_df(spark, [("i1", None, 1, 1, "paid", "2026-01-01"), ("i2", "c1", 1, 1, "PAID", "2026-01-01"),
                                   ("i3", "c1", 1, 1, "paid", "2026-01-01")])
    write_export(spark, scratch, customers=customers_df(spark, [("c1", "A")]), invoices=invoices)
    name, open_files, write = "spark.sql.maxConcurrentOutputFileWriters", {}, DataFrameWriter.parquet

    def recorded(self, path, *args, **kwargs):
        open_files[path.rsplit("/", 1)[1]] = int(spark.conf.get(name))
        return write(self, path, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", recorded)
    before = spark.conf.get(name)
    broken = feature_jobs.validate_invoices(spark, scratch, f"{scratch}/out")
    assert sorted((r["invoice_id"], r["reason"]) for r in broken.collect()) == [("i1", "missing_customer"), ("i2", "bad_status")]
    assert open_files["checked"] == 6  # five rules, and the rows that break none
    assert spark.conf.get(name) == before

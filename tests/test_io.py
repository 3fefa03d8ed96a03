import datetime as dt

from churnlens import schemas
from churnlens.sources.catalog import query_table, replace_table
from tests.conftest import invoices_df, subscriptions_df, ts

# Names made up for the test, with the characters that break naive CSV handling.
ODD_NAMES = ['Last, "First"', "  padded  ", "Zoë Ångström", "北京 客户", "line\nbreak", "", None, "x" * 400,
             'quote " inside', "tab\there"]


def test_replace_table_never_appends_and_replaces_schema(spark, scratch):
    subs = subscriptions_df(spark, [("s1", "c1", "active", 499, "2026-01-01", 0, ts("2026-01-01")),
                                    ("s1", "c1", "active", 499, "2026-01-01", 0, ts("2026-01-01"))])
    first = replace_table(spark.range(5), "churnlens_t", f"{scratch}/t")
    assert first.count() == 5
    for _ in range(2):
        stored = replace_table(subs, "churnlens_t", f"{scratch}/t")
        assert sorted(stored.collect()) == sorted(subs.collect())
        assert stored.schema == subs.schema
    assert query_table(spark, "SELECT count(*) FROM churnlens_t").first()[0] == 2
    assert query_table(spark, "churnlens_t").count() == 2


def test_bucketed_table_reattaches_from_its_files(spark, scratch, capsys):
    from churnlens.operators import versions
    from churnlens.plans.storage_jobs import attach_stored, ingest_billing

    invs = invoices_df(spark, [("i1", "c1", 1, 0, "failed", "2026-01-01", ts("2026-01-01")),
                               ("i1", "c1", 1, 1, "paid", "2026-01-01", ts("2026-01-03")),
                               ("i2", "c2", 1, 1, "paid", "2026-01-02")])
    cust = spark.createDataFrame([("c1", "A", None, None, None)], schemas.CUSTOMERS)
    subs = subscriptions_df(spark, [("s1", "c1", "active", 499, "2026-01-01", 0)])
    paths = {}
    for name, df in [("customers", cust), ("subscriptions", subs), ("invoices", invs)]:
        paths[name] = f"{scratch}/exp/{name}"
        df.write.parquet(paths[name])
    spark.sql(f"CREATE DATABASE IF NOT EXISTS churnlens_io_test LOCATION '{scratch}/catalog'")
    ingest_billing(spark, paths, f"{scratch}/tables", fmt="parquet", database="churnlens_io_test", buckets=16)
    spark.sql("DROP TABLE churnlens_io_test.invoices")  # external table: only the registration goes
    again = attach_stored(spark, "invoices", f"{scratch}/tables", "churnlens_io_test")  # the session has 8 partitions
    assert sorted(again.collect()) == sorted(invs.collect())
    capsys.readouterr()
    versions.current_invoices(again).explain("formatted")
    plan = capsys.readouterr().out
    assert "Bucketed: true" in plan and "Exchange" not in plan
    assert versions.current_invoices(again).count() == 2

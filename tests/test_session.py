from churnlens.session import cut_lineage, new_run_dir, shared_dir


def test_run_folders_are_fresh_and_under_the_shared_folder(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(shared_dir(spark)) and b.startswith(shared_dir(spark))


def test_cut_lineage_keeps_rows_and_schema(spark):
    df = spark.range(1000).selectExpr("id", "cast(id % 7 as string) as k", "id / 3 as x")
    cut = cut_lineage(df)
    # Columns read back from files are nullable; names and types are kept.
    assert [(f.name, f.dataType) for f in cut.schema] == [(f.name, f.dataType) for f in df.schema]
    assert sorted(cut.collect()) == sorted(df.collect())


def test_damaged_state_is_an_error_and_missing_state_is_not(spark, scratch):
    import os

    import pytest

    from churnlens.plans.incremental import applied_batches

    assert applied_batches(spark, f"{scratch}/nothing") == set()
    os.makedirs(f"{scratch}/bad/ledger")
    with open(f"{scratch}/bad/ledger/part-0.parquet", "w") as f:
        f.write("not a table")  # deliberately damaged for the test
    with pytest.raises(Exception):
        applied_batches(spark, f"{scratch}/bad")

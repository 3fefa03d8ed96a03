from churnlens.__main__ import available_jobs, main


def test_jobs_are_listed():
    jobs = available_jobs()
    assert {"build_features", "monthly_billing_totals", "score_customers", "streaming_invoice_rollup"} <= set(jobs)
    assert "trained_model" not in jobs


def test_run_writes_result(spark, sf001, scratch):
    assert main(["run", "invoice_status_counts", "--source", sf001, "--write", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() > 0

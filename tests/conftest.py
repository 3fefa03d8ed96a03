import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from churnlens import schemas


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("churnlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getConf().get("spark.checkpoint.dir", None) and not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="churnlens-test-checkpoints-"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="churnlens-test-")


def ts(day: str, hour: int = 0) -> dt.datetime:
    y, m, d = map(int, day.split("-"))
    return dt.datetime(y, m, d, hour, tzinfo=dt.timezone.utc)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def customers_df(spark, rows):
    """rows: (customer_id, name[, city])"""
    full = [(r[0], r[1], None, day("2025-01-01"), r[2] if len(r) > 2 else None) for r in rows]
    return spark.createDataFrame(full, schemas.CUSTOMERS)


def subscriptions_df(spark, rows):
    """rows: (subscription_id, customer_id, status, plan_amount, created_at, is_churned[, updated_at, end])"""
    full = []
    for r in rows:
        updated = r[6] if len(r) > 6 else ts("2025-01-01")
        end = r[7] if len(r) > 7 else day("2026-12-31")
        full.append((r[0], r[1], r[2], "basic", r[3], day(r[4]), end, r[5], updated))
    return spark.createDataFrame(full, schemas.SUBSCRIPTIONS)


def invoices_df(spark, rows):
    """rows: (invoice_id, customer_id, amount_due, amount_paid, status, created_at[, updated_at])"""
    full = [(r[0], r[1], r[2], r[3], r[4], day(r[5]), r[6] if len(r) > 6 else ts(r[5], 1)) for r in rows]
    return spark.createDataFrame(full, schemas.INVOICES)


def replies_df(spark, rows):
    """rows: (reply_id, customer_id, requested_at, reply_text, error[, model])"""
    full = [(r[0], r[1], r[2], r[5] if len(r) > 5 else "model-a", r[3], r[4]) for r in rows]
    return spark.createDataFrame(full, schemas.RISK_REPLIES)


def write_export(spark, folder, **tables):
    """Write an export folder with the given tables; the others are empty."""
    for name, schema in schemas.TABLES.items():
        tables.get(name, spark.createDataFrame([], schema)).write.parquet(f"{folder}/{name}.parquet")

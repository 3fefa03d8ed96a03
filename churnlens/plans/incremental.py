"""Keeping stored tables current as change-log batches arrive, writing only what changed.

State lives under one folder, as keyed tables that are merged on read (see
``streaming.upserts``): every applied batch ``n`` writes only the rows it
changed into ``batch_id=<n>`` folders, and a reader takes, per key, the row of
the greatest batch id up to the last committed batch.

* ``current_subscriptions``, ``current_invoices``: the versions a batch made
  current (a version wins only with a greater updated_at, so batch order and
  repeats do not matter);
* ``features``: refreshed feature rows of the customers a batch touched, rows
  whose language-model pick changed, and tombstones for rows that disappeared;
* ``ledger``: one row per applied batch, written last, which commits it.

A batch already in the ledger is skipped.  Reads never look past the last
committed batch, so a batch interrupted half-way is simply redone on restart.
Every ``compact_every`` batches the tables are folded into snapshots.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from churnlens.session import cut_lineage, drop_stored, is_missing_path
from churnlens import schemas
from churnlens.operators import enrichment, features, versions
from churnlens.streaming.upserts import compact, read_table, upsert_batch

_KEYED = ["subscription_id", *schemas.FEATURE_COLUMNS]
_KEYED_SCHEMA = T.StructType(
    [T.StructField("subscription_id", T.StringType()), *schemas.FEATURES.fields,
     T.StructField("llm_status", T.StringType()), T.StructField("live", T.BooleanType())]
)
_BASE_COLUMNS = ["customer_id", "subscription_id", "name", "plan_amount", "subscription_age_days", "is_churned",
                 "total_invoices", "total_paid", "payment_failure_rate"]


def _ledger(spark: SparkSession, state_dir: str) -> list:
    try:
        return spark.read.parquet(f"{state_dir}/ledger").orderBy("version").collect()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return []


def applied_batches(spark: SparkSession, state_dir: str) -> set[str]:
    return {r["batch"] for r in _ledger(spark, state_dir)}


def _version(spark: SparkSession, state_dir: str) -> int:
    rows = _ledger(spark, state_dir)
    return rows[-1]["version"] if rows else 0


def _commit(spark: SparkSession, state_dir: str, version: int, batch: str) -> None:
    entry = spark.createDataFrame([(version, batch)], "version int, batch string").withColumn(
        "applied_at", F.current_timestamp()
    )
    entry.write.mode("append").parquet(f"{state_dir}/ledger")


def _current(spark: SparkSession, table_dir: str, key: str, schema, through: int) -> DataFrame:
    return read_table(spark, table_dir, [key], schema, through=through)


def _winners(spark: SparkSession, table_dir: str, batch: DataFrame, key: str, schema, through: int) -> DataFrame:
    """The batch's versions that become current."""
    newest = versions.latest_versions(batch.select(*[f.name for f in schema.fields]), key)
    keys = batch.select(key).distinct()
    old = _current(spark, table_dir, key, schema, through).join(keys, key, "left_semi")
    prior = old.select(key, F.col("updated_at").alias("_old_at"))
    return newest.join(prior, key, "left").where(
        F.col("_old_at").isNull() | (F.col("updated_at") > F.col("_old_at"))
    ).drop("_old_at")


def merge_into_current(spark: SparkSession, table_dir: str, batch_name: str, batch: DataFrame, key: str,
                       schema, compact_every: int = 20) -> DataFrame:
    """Upsert one batch of a change log into a stored current-version table and return the table.

    A batch already in the table's ledger changes nothing; the greater updated_at
    wins whatever the order of the batches; only the winning versions are written.
    """
    ledger = _ledger(spark, table_dir)
    v = ledger[-1]["version"] if ledger else 0
    if batch_name not in {r["batch"] for r in ledger}:
        won = _winners(spark, f"{table_dir}/current", batch, key, schema, v)
        upsert_batch(won, f"{table_dir}/current", v + 1)
        if compact_every and (v + 1) % compact_every == 0:
            compact(spark, f"{table_dir}/current", [key], schema, v + 1)
        _commit(spark, table_dir, v + 1, batch_name)
        v += 1
    return _current(spark, f"{table_dir}/current", key, schema, v)


def current_table(spark: SparkSession, table_dir: str, key: str, schema) -> DataFrame:
    """The stored current-version table after the last applied batch."""
    return _current(spark, f"{table_dir}/current", key, schema, _version(spark, table_dir))


def _features(spark: SparkSession, state_dir: str, through: int) -> DataFrame:
    return read_table(spark, f"{state_dir}/features", ["subscription_id"], _KEYED_SCHEMA, through=through)


def stored_features(spark: SparkSession, state_dir: str) -> DataFrame:
    """The feature table as of the last committed batch (nine columns)."""
    rows = _features(spark, state_dir, _version(spark, state_dir))
    return rows.where("live").select(*schemas.FEATURE_COLUMNS)


def apply_batch(spark: SparkSession, state_dir: str, batch: str, subscriptions: DataFrame, invoices: DataFrame,
                customers: DataFrame, risk_replies: DataFrame, as_of: dt.date, budget: int = 20,
                compact_every: int = 20) -> bool:
    """Merge one batch of subscription and invoice versions; False if it was applied before."""
    ledger = _ledger(spark, state_dir)
    if batch in {r["batch"] for r in ledger}:
        return False
    v = ledger[-1]["version"] if ledger else 0
    nv = v + 1
    subs_dir, invs_dir = f"{state_dir}/current_subscriptions", f"{state_dir}/current_invoices"
    new_subs = _winners(spark, subs_dir, subscriptions, "subscription_id", schemas.SUBSCRIPTIONS, v)
    new_invs = _winners(spark, invs_dir, invoices, "invoice_id", schemas.INVOICES, v)
    upsert_batch(new_subs, subs_dir, nv)
    upsert_batch(new_invs, invs_dir, nv)
    written_subs = spark.read.parquet(f"{subs_dir}/batch_id={nv}")
    written_invs = spark.read.parquet(f"{invs_dir}/batch_id={nv}")
    replaced_subs = _current(spark, subs_dir, "subscription_id", schemas.SUBSCRIPTIONS, v).join(
        written_subs.select("subscription_id"), "subscription_id", "left_semi"
    )
    replaced_invs = _current(spark, invs_dir, "invoice_id", schemas.INVOICES, v).join(
        written_invs.select("invoice_id"), "invoice_id", "left_semi"
    )

    # Customers whose rows can change: those a new version names, and those that
    # lose a subscription or an invoice which the batch moved to another customer.
    touched = cut_lineage(
        written_subs.select("customer_id")
        .unionByName(written_invs.select("customer_id"))
        .unionByName(replaced_subs.select("customer_id"))
        .unionByName(replaced_invs.select("customer_id"))
        .where(F.col("customer_id").isNotNull())
        .distinct()
    )
    subs_now = _current(spark, subs_dir, "subscription_id", schemas.SUBSCRIPTIONS, nv)
    invs_now = _current(spark, invs_dir, "invoice_id", schemas.INVOICES, nv)
    fresh = features.base_features(
        customers,
        subs_now.join(touched, "customer_id", "left_semi"),
        invs_now.join(touched, "customer_id", "left_semi"),
        as_of,
    ).select(*_BASE_COLUMNS).persist(StorageLevel.MEMORY_AND_DISK)
    old_live = _features(spark, state_dir, v).where("live").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        _write_feature_changes(spark, state_dir, nv, fresh, old_live, touched, risk_replies, budget)
    finally:
        fresh.unpersist()
        old_live.unpersist()
        drop_stored(touched)
    if compact_every and nv % compact_every == 0:
        compact(spark, subs_dir, ["subscription_id"], schemas.SUBSCRIPTIONS, nv)
        compact(spark, invs_dir, ["invoice_id"], schemas.INVOICES, nv)
        compact(spark, f"{state_dir}/features", ["subscription_id"], _KEYED_SCHEMA, nv)
    _commit(spark, state_dir, nv, batch)
    return True


def _write_feature_changes(spark: SparkSession, state_dir: str, nv: int, fresh: DataFrame, old_live: DataFrame,
                           touched: DataFrame, risk_replies: DataFrame, budget: int) -> None:
    """Write the touched customers' rows, pick changes and tombstones as batch ``nv``."""
    kept = old_live.join(touched, "customer_id", "left_anti").select(*_BASE_COLUMNS)
    everyone = kept.unionByName(fresh)
    picks = cut_lineage(enrichment.pick_rows(everyone.select("customer_id", "subscription_id"), budget))
    scored_picks = enrichment.score_from_recorded(picks, risk_replies, budget)
    old_picks = old_live.where(F.col("llm_status") != "skipped").select("subscription_id")
    # Rows to write: the touched customers' rows, and rows entering or leaving the picks.
    pick_change = old_picks.unionByName(picks.select("subscription_id")).distinct()
    changed = fresh.unionByName(kept.join(pick_change, "subscription_id", "left_semi"))
    rescored = enrichment.attach_scores(changed, scored_picks.select("customer_id", "subscription_id",
                                                                     F.col("llm_risk_score").alias("score"),
                                                                     F.col("llm_status").alias("status")))
    live_rows = rescored.select(*_KEYED, "llm_status", F.lit(True).alias("live"))
    gone = (
        old_live.join(touched, "customer_id", "left_semi")
        .join(fresh.select("subscription_id"), "subscription_id", "left_anti")
        .select(*_KEYED, "llm_status", F.lit(False).alias("live"))
    )
    upsert_batch(live_rows.unionByName(gone), f"{state_dir}/features", nv)
    drop_stored(picks)


def apply_batches(spark: SparkSession, state_dir: str, batches: list[tuple[str, DataFrame, DataFrame]],
                  customers: DataFrame, risk_replies: DataFrame, as_of: dt.date, budget: int = 20,
                  compact_every: int = 20) -> DataFrame:
    """Apply (name, subscriptions, invoices) batches in order, skipping applied ones; return the table."""
    for name, subs, invs in batches:
        apply_batch(spark, state_dir, name, subs, invs, customers, risk_replies, as_of, budget, compact_every)
    return stored_features(spark, state_dir)

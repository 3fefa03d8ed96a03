import datetime as dt

from churnlens.operators import features
from churnlens.plans import incremental
from tests.conftest import customers_df, invoices_df, replies_df, subscriptions_df, ts

AS_OF = dt.date(2026, 7, 1)


def _logs(spark):
    # Billing rows made up for the test: a retried payment, a second subscription,
    # an invoice that moves to another customer, an orphan and a future invoice.
    customers = customers_df(spark, [(f"c{i}", f"N{i}") for i in range(6)])
    subs = subscriptions_df(spark, [
        ("sub_c0", "c0", "active", 499, "2026-01-01", 0, ts("2026-01-01")),
        ("sub_c1", "c1", "active", 999, "2026-01-01", 0, ts("2026-01-01")),
        ("sub_c1", "c1", "cancelled", 999, "2026-01-01", 1, ts("2026-03-01")),
        ("sub_c2", "c2", "active", 499, "2026-02-01", 0, ts("2026-02-01")),
        ("sub_c2_2", "c2", "active", 2999, "2026-04-01", 0, ts("2026-04-01")),
        ("sub_c3", "c3", "active", 499, "2026-02-01", 0, ts("2026-02-01")),
        ("sub_c4", "c4", "active", 499, "2026-02-01", 0, ts("2026-02-01")),
    ])
    invs = invoices_df(spark, [
        ("i1", "c0", 499, 0, "failed", "2026-01-01", ts("2026-01-01")),
        ("i1", "c0", 499, 499, "paid", "2026-01-01", ts("2026-02-01")),
        ("i2", "c1", 999, 999, "paid", "2026-01-01", ts("2026-01-01")),
        ("i3", "c2", 499, None, "open", "2026-02-01", ts("2026-02-01")),
        ("i4", "c3", 499, 499, "paid", "2026-02-01", ts("2026-02-01")),
        ("i4", "c2", 499, 499, "paid", "2026-02-01", ts("2026-05-01")),  # moves c3 -> c2
        ("i5", None, 1, 1, "paid", "2026-02-01", ts("2026-02-01")),
        ("i6", "c4", 499, 0, "failed", "2026-08-01", ts("2026-08-01")),
    ])
    replies = replies_df(spark, [(1, "c1", ts("2026-06-01"), "7", None), (2, "c2", ts("2026-06-01"), "x", None)])
    return customers, subs, invs, replies


def _batches(subs, invs, order):
    cut = [("2025-12-01", "2026-01-15"), ("2026-01-15", "2026-03-15"), ("2026-03-15", "2026-12-31")]
    out = []
    for k in order:
        lo, hi = cut[k]
        cond = f"updated_at >= '{lo}' AND updated_at < '{hi}'"
        out.append((f"b{k}", subs.where(cond), invs.where(cond)))
    return out


def test_incremental_equals_full_rebuild_in_any_order_and_after_restart(spark, scratch):
    customers, subs, invs, replies = _logs(spark)
    want = features.feature_table(features.scored_features(customers, subs, invs, replies, AS_OF, 3))
    for order in ([0, 1, 2], [2, 0, 1]):
        state = f"{scratch}/state{order[0]}"
        batches = _batches(subs, invs, order)
        incremental.apply_batches(spark, state, batches[:2], customers, replies, AS_OF, 3, compact_every=2)
        # stopped here; a restart replays the whole list, including applied batches
        got = incremental.apply_batches(spark, state, batches + batches[:1], customers, replies, AS_OF, 3,
                                        compact_every=2)
        assert sorted(got.collect()) == sorted(want.collect())
        assert len(incremental.applied_batches(spark, state)) == 3


def test_merging_a_log_in_any_split_and_order_gives_one_table(spark, scratch):
    from churnlens import schemas
    from churnlens.operators import versions

    _, _, invs, _ = _logs(spark)
    want = sorted(versions.current_invoices(invs).collect())
    parts = [invs.where("updated_at < '2026-02-01'"), invs.where("updated_at >= '2026-02-01'")]
    for k, order in enumerate(([0, 1], [1, 0], [1, 0, 1])):
        table = f"{scratch}/t{k}"
        for i in order:
            got = incremental.merge_into_current(spark, table, f"p{i}", parts[i], "invoice_id", schemas.INVOICES,
                                                 compact_every=2)
        assert sorted(got.collect()) == want


def test_former_owner_of_a_moved_subscription_loses_its_row(spark, scratch):
    customers = customers_df(spark, [("c0", "A"), ("c1", "B")])
    # Billing rows made up for the test: the subscription moves to a customer without invoices.
    subs = subscriptions_df(spark, [
        ("s", "c0", "active", 499, "2026-01-01", 0, ts("2026-01-01")),
        ("s", "c1", "active", 499, "2026-01-01", 0, ts("2026-02-01")),
    ])
    invs = invoices_df(spark, [("i1", "c0", 499, 499, "paid", "2026-01-01", ts("2026-01-01"))])
    replies = replies_df(spark, [(1, "c1", ts("2026-06-01"), "7", None)])
    want = features.feature_table(features.scored_features(customers, subs, invs, replies, AS_OF, 3)).collect()
    first, second = (subs.where("customer_id = 'c0'"), invs), (subs.where("customer_id = 'c1'"), invs.limit(0))
    for k, order in enumerate(([first, second], [second, first])):
        named = [(f"b{i}", *batch) for i, batch in enumerate(order)]
        got = incremental.apply_batches(spark, f"{scratch}/moved{k}", named, customers, replies, AS_OF, 3)
        assert got.collect() == want


def test_a_batch_is_read_only_to_find_its_newest_versions(spark, scratch):
    customers, subs, invs, replies = _logs(spark)
    reads = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            reads.add(batch.num_rows)
            yield batch

    incremental.apply_batch(spark, f"{scratch}/state", "all", subs, invs.mapInArrow(counted, invs.schema), customers,
                            replies, AS_OF)
    assert reads.value <= 2 * invs.count()  # once for the versions, once for their keys

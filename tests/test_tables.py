"""Loading, defaults, ids, merges, the change feed, networks and alerts."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from builders import UTC, table, ts, txn
from fraudlens.operators.components import connected_components
from fraudlens.operators.latest import current_transactions, latest_where
from fraudlens.plans import alerts, contracts, maintenance, networks, summaries
from fraudlens.sources import BankTables


def _scratch():
    return tempfile.mkdtemp(prefix="fraudlens-test-")


def test_defaults_fill_absent_columns_and_keep_explicit_nulls(spark):
    extract = spark.createDataFrame([(1, 2, None)], "account_id long, customer_id long, balance decimal(18,2)")
    as_of = dt.datetime(2024, 2, 1, tzinfo=UTC)
    row = contracts.apply_defaults(extract, "accounts", as_of).first()
    assert row.account_type == "savings" and row.currency == "INR" and row.status == "active"
    assert row.balance is None and row.branch_id is None and row.account_number is None
    assert row.created_at == dt.datetime(2024, 2, 1)
    complete = contracts.apply_defaults(extract, "accounts", as_of)
    assert contracts.apply_defaults(complete, "accounts", as_of).collect() == complete.collect()


def test_csv_binds_by_header_name_and_reads_flags(spark):
    folder = _scratch()
    with open(os.path.join(folder, "cards.csv"), "w") as f:
        f.write("account_id,card_hash,card_id\n7,abc,1\n,def,2\n")
    rows = {r.card_id: r for r in contracts.load_csv(spark, "cards", folder).collect()}
    assert rows[1].account_id == 7 and rows[1].card_number_hash == "abc"
    assert rows[2].account_id is None
    assert rows[1].card_type == "debit" and rows[1].status == "active" and rows[1].scheme is None
    labels = _scratch()
    with open(os.path.join(labels, "labels.csv"), "w") as f:
        f.write("is_fraud,transaction_id\n1,10\n0,11\n,12\n")
    loaded = contracts.load_csv(spark, "transaction_labels", labels)
    flags = {r.transaction_id: r.is_fraud for r in loaded.collect()}
    assert flags == {10: True, 11: False, 12: None}


def test_assigned_ids_do_not_depend_on_partitioning(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 20), rng.choice(["a", "b", None])) for _ in range(200)]
    new = spark.createDataFrame(rows, "x long, y string")
    existing = spark.createDataFrame([(41,)], "id long")
    one = contracts.assign_ids(new.repartition(1), existing, "id", ["x", "y"], _scratch())
    many = contracts.assign_ids(new.repartition(7), existing, "id", ["x", "y"], _scratch())
    assert sorted(one.collect()) == sorted(many.collect())
    ids = sorted(r.id for r in one.collect())
    assert ids == list(range(42, 242))
    ordered = [(r.x, r.y) for r in one.orderBy("id").collect()]
    assert ordered == sorted(ordered, key=lambda p: (p[0], p[1] is not None, p[1] or ""))


def test_merge_is_idempotent_and_equals_latest_versions(spark):
    def at(d):
        return dt.datetime(2024, 1, d, tzinfo=UTC)

    old = table(spark, "txns", [txn(1, "2024-01-02 10:00:00", status="pending", created_at=at(2)),
                                 txn(2, "2024-01-03 10:00:00", created_at=at(3))])
    batch = table(spark, "txns", [txn(1, "2024-01-02 10:00:00", status="Success ", created_at=at(5)),
                                   txn(3, "2024-01-04 10:00:00", created_at=at(5)),
                                   txn(2, "2024-01-03 10:00:00", status="failed", created_at=at(1))])
    path = os.path.join(_scratch(), "txns")
    maintenance.create_transaction_table(current_transactions(old), path)
    merged, dates = maintenance.merge_transactions(spark, path, batch, os.path.join(_scratch(), "s"))
    got = {r.transaction_id: r.status for r in merged.collect()}
    assert got == {1: "success", 2: None, 3: None}
    assert sorted(dates) == [dt.date(2024, 1, 2), dt.date(2024, 1, 4)]
    again, dates2 = maintenance.merge_transactions(spark, path, batch, os.path.join(_scratch(), "s"))
    assert dates2 == [] and sorted(again.collect()) == sorted(merged.collect())


def test_incremental_summary_equals_full_summary(spark, sf001):
    cutoff = dt.datetime(2024, 6, 1, tzinfo=UTC)
    txns = BankTables(spark, sf001).txns
    old, batch = txns.where(F.col("created_at") < cutoff), txns.where(F.col("created_at") >= cutoff)
    base = _scratch()
    current = maintenance.create_transaction_table(current_transactions(old), f"{base}/txns")
    maintenance.create_daily_summary(current, f"{base}/summary")
    got = maintenance.update_daily_summary(spark, f"{base}/txns", f"{base}/summary", batch, f"{base}/stage")
    want = summaries.daily_activity_summary(current_transactions(txns))
    assert sorted(got.collect()) == sorted(want.collect())
    again = maintenance.update_daily_summary(spark, f"{base}/txns", f"{base}/summary", batch, f"{base}/stage2")
    assert sorted(again.collect()) == sorted(want.collect())


def test_customer_change_feed(spark):
    t0 = dt.datetime(2024, 1, 1, tzinfo=UTC)
    customers = table(
        spark,
        "customers",
        [{"customer_id": 1, "first_name": "Asha", "created_at": t0, "updated_at": t0},
         {"customer_id": 2, "first_name": "Ravi", "created_at": t0, "updated_at": t0}],
    )
    def at(d):
        return dt.datetime(2024, 2, d, tzinfo=UTC)

    updates = table(
        spark,
        "customer_updates",
        [{"customer_id": 1, "first_name": "Asha", "changed_at": at(1)},
         {"customer_id": 2, "first_name": "Ravi K", "changed_at": at(2)},
         {"customer_id": 2, "first_name": "Ravi K", "changed_at": at(2)},
         {"customer_id": 2, "first_name": "Ravi K", "changed_at": at(3)},
         {"customer_id": 3, "first_name": "Meera", "changed_at": at(4)},
         {"customer_id": 3, "first_name": "Meera", "changed_at": at(5)}],
    )
    out = {r.customer_id: r for r in maintenance.apply_customer_updates(customers, updates).collect()}
    assert out[1].updated_at == dt.datetime(2024, 1, 1)
    assert out[2].first_name == "Ravi K" and out[2].updated_at == dt.datetime(2024, 2, 2)
    assert out[3].created_at == dt.datetime(2024, 2, 4) and out[3].updated_at == dt.datetime(2024, 2, 4)
    applied = maintenance.apply_customer_updates(customers, updates)
    twice = maintenance.apply_customer_updates(applied, updates)
    assert sorted(twice.collect()) == sorted(applied.collect())


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in parent}


def test_components_match_union_find(spark):
    rng = random.Random(11)
    edges = [(rng.randint(1, 300), rng.randint(1, 300)) for _ in range(260)]
    # A long chain and a hub, the shapes that slow naive label propagation.
    edges += [(1000 + i, 1001 + i) for i in range(60)] + [(2000, 2001 + i) for i in range(50)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_identity_links_are_stars_not_pairs(spark):
    accounts = table(spark, "accounts", [{"account_id": a, "customer_id": a} for a in range(1, 6)])
    cards = table(
        spark, "cards", [{"card_id": a, "account_id": a, "card_number_hash": "same"} for a in range(1, 6)]
    )
    logins = table(
        spark,
        "logins",
        [{"login_id": 1, "customer_id": 9, "account_id": 5, "login_time": ts("2024-01-02 10:00:00")}],
    )
    links = networks.identity_links(accounts, cards, logins)
    assert links.count() == 5
    found = networks.shared_identity_clusters(accounts, cards, logins).collect()
    clusters = {r.customer_id: (r.cluster_id, r.cluster_size) for r in found}
    assert clusters == {c: (1, 6) for c in (1, 2, 3, 4, 5, 9)}


def test_second_alert_run_raises_nothing(spark, sf001):
    bank = BankTables(spark, sf001)
    store = os.path.join(_scratch(), "alerts")
    bank.fraud_alerts.write.parquet(store)
    first = alerts.new_alerts(bank.current_txns, bank.merchants, spark.read.parquet(store), _scratch())
    assert first.count() > 0
    first.write.mode("append").parquet(store)
    second = alerts.new_alerts(bank.current_txns, bank.merchants, spark.read.parquet(store), _scratch())
    assert second.count() == 0


def test_written_tables_read_back_whole(spark, odd_root):
    from fraudlens.sources.tables import read_table
    from fraudlens.sources.writer import write_table

    bank = BankTables(spark, odd_root)
    out = _scratch()
    for name in ("txns", "logins", "accounts"):
        original = bank.table(name)
        write_table(original, name, out)
        back = read_table(spark, out, name)
        assert back.exceptAll(original).isEmpty() and original.exceptAll(back).isEmpty()


def test_summary_retry_after_a_stop_between_merge_and_refresh(spark, sf001):
    cutoff = dt.datetime(2024, 6, 1, tzinfo=UTC)
    txns = BankTables(spark, sf001).txns
    old, batch = txns.where(F.col("created_at") < cutoff), txns.where(F.col("created_at") >= cutoff)
    base = _scratch()
    current = maintenance.create_transaction_table(current_transactions(old), f"{base}/txns")
    maintenance.create_daily_summary(current, f"{base}/summary")
    # A first attempt records its dates and merges, then stops before the refresh.
    maintenance.recorded_dates(
        spark, f"{base}/summary_pending", lambda: maintenance.changed_dates(spark, f"{base}/txns", batch)
    )
    maintenance.merge_transactions(spark, f"{base}/txns", batch, f"{base}/stage0")
    got = maintenance.update_daily_summary(spark, f"{base}/txns", f"{base}/summary", batch, f"{base}/stage1")
    want = summaries.daily_activity_summary(current_transactions(txns))
    assert sorted(got.collect()) == sorted(want.collect())


def test_rows_that_meet_a_condition_are_still_the_latest(spark):
    """An older version that meets it doesn't count when the latest one doesn't."""
    rows = [(1, 1, 900, "a"), (1, 2, 5, "b"), (2, 1, 5, None), (2, 3, 900, None), (3, 1, 900, "c"), (3, 1, 900, "c"), (4, 1, None, "d")]
    df = spark.createDataFrame(rows, "id int, version int, amount int, note string")
    found = latest_where(df, "id", "version", F.col("amount") > 100)
    assert found.columns == df.columns
    assert sorted(map(tuple, found.collect())) == [(2, 3, 900, None), (3, 1, 900, "c")]

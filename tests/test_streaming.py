"""Streaming jobs stopped and restarted from their checkpoint end where one
uninterrupted run ends: the batch answer over the whole feed."""

import datetime as dt
import os
import tempfile

from builders import ARRIVAL, table, txn
from pyspark.sql import Window
from pyspark.sql import functions as F

from fraudlens.operators.latest import current_transactions
from fraudlens.plans import alerts, behaviour, maintenance, rules
from fraudlens.sources import BankTables
from fraudlens.sources.versions import read_latest
from fraudlens.streaming import monitors


def _feed_in_parts(spark, source, table, order_col, parts):
    """Copy ``table`` into a folder as ``parts`` files in arrival order."""
    root = tempfile.mkdtemp(prefix="fraudlens-feed-")
    df = BankTables(spark, source).table(table)
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    folders = []
    for i in range(1, parts + 1):
        folder = os.path.join(root, f"part-{i}")
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(folder)
        folders.append(folder)
    return root, folders


def _land(files_from, target, index):
    """Move the index-th part's file into the watched folder (a file landing)."""
    os.makedirs(target, exist_ok=True)
    for name in os.listdir(files_from):
        if name.endswith(".parquet"):
            os.link(os.path.join(files_from, name), os.path.join(target, f"{index:03d}-{name}"))


def _run_in_two_goes(spark, source, table, order_col, job):
    root, parts = _feed_in_parts(spark, source, table, order_col, 4)
    watched = os.path.join(root, "landing", f"{table}.parquet")
    state = tempfile.mkdtemp(prefix="fraudlens-state-")
    for i, part in enumerate(parts[:2]):
        _land(part, watched, i)
    job(monitors.read_feed(spark, os.path.dirname(watched), table, files_per_batch=1), state).count()
    for i, part in enumerate(parts[2:], start=2):
        _land(part, watched, i)
    return job(monitors.read_feed(spark, os.path.dirname(watched), table, files_per_batch=1), state)


def test_ingest_survives_restart(spark, sf001):
    got = _run_in_two_goes(spark, sf001, "txns", "created_at", monitors.stream_transactions_ingest)
    want = maintenance.normalise_transactions(current_transactions(BankTables(spark, sf001).txns))
    assert sorted(got.collect()) == sorted(want.collect())


def test_minute_velocity_survives_restart(spark, sf001):
    got = _run_in_two_goes(spark, sf001, "txns", "created_at", monitors.stream_minute_velocity)
    want = rules.minute_velocity(current_transactions(BankTables(spark, sf001).txns))
    assert got.count() > 0
    assert sorted(got.collect()) == sorted(want.collect())


def test_daily_outflow_survives_restart(spark, sf001):
    got = _run_in_two_goes(spark, sf001, "txns", "created_at", monitors.stream_daily_outflow)
    want = behaviour.daily_outflow(current_transactions(BankTables(spark, sf001).txns))
    assert sorted(got.collect()) == sorted(want.collect())


def test_login_bursts_survive_restart(spark, sf001):
    got = _run_in_two_goes(spark, sf001, "logins", "login_id", monitors.stream_login_bursts)
    want = behaviour.login_bursts(BankTables(spark, sf001).logins)
    assert got.count() > 0
    assert sorted(got.collect()) == sorted(want.collect())


def test_running_monitor_keeps_up_with_landing_files(spark, sf001):
    root, parts = _feed_in_parts(spark, sf001, "txns", "created_at", 3)
    watched = os.path.join(root, "landing", "txns.parquet")
    state = tempfile.mkdtemp(prefix="fraudlens-state-")
    _land(parts[0], watched, 0)
    feed = monitors.read_feed(spark, os.path.dirname(watched), "txns", files_per_batch=1)
    query = monitors.stream_daily_outflow(feed, state, every="1 second")
    try:
        query.processAllAvailable()
        for i, part in enumerate(parts[1:], start=1):
            _land(part, watched, i)
        query.processAllAvailable()
    finally:
        query.stop()
    got = read_latest(spark, os.path.join(state, "result")).select("account_id", "txn_date", "total_out")
    want = behaviour.daily_outflow(current_transactions(BankTables(spark, sf001).txns))
    assert sorted(got.collect()) == sorted(want.collect())


def test_same_day_countries_survive_restart(spark, sf001):
    got = _run_in_two_goes(spark, sf001, "txns", "created_at", monitors.stream_same_day_countries)
    want = behaviour.same_day_countries(current_transactions(BankTables(spark, sf001).txns))
    assert sorted(got.collect()) == sorted(want.collect())


def test_account_alerts_join_split_and_close(spark):
    def days_later(k):
        return ARRIVAL + dt.timedelta(days=k)

    # Each list is a batch, in order of arrival; all transactions are made up for the test.
    batches = [
        [txn(1, "2024-03-01 10:00", amount=60000), txn(2, "2024-03-03 09:00", amount=70000), txn(9, "2024-03-01 11:00", account=2, amount=50000)],
        # A late hit joins the two alerts, and a small transaction of another account lets them close.
        [txn(3, "2024-03-02 10:00", amount=80000), txn(4, "2024-03-04 09:00:01", account=2, amount=5)],
        # A correction takes the joining hit away again; its first version arrives once more.
        [txn(3, "2024-03-02 10:00", amount=8, created_at=days_later(1)), txn(5, "2024-03-04 12:00", account=3, amount=90000)],
        [txn(3, "2024-03-02 10:00", amount=80000)],
    ]
    root = tempfile.mkdtemp(prefix="fraudlens-alerts-")
    state = os.path.join(root, "state")
    seen = []
    for rows in batches:
        table(spark, "txns", rows).coalesce(1).write.mode("append").parquet(os.path.join(root, "txns.parquet"))
        alerts = monitors.stream_account_alerts(monitors.read_feed(spark, root, "txns"), state)
        seen.append(sorted((r.account_id, str(r.opened_at), r.hit_count, int(r.total_amount), r.alert_status, str(r.closed_at)) for r in alerts.collect()))
    first = (1, "2024-03-01 10:00:00", 1, 60000, "closed", "2024-03-02 10:00:00")
    second = (1, "2024-03-03 09:00:00", 1, 70000)
    assert seen[0] == [first, (*second, "open", "None")]
    assert seen[1] == [(1, "2024-03-01 10:00:00", 3, 210000, "closed", "2024-03-04 09:00:00")]
    assert seen[2] == [first, (*second, "closed", "2024-03-04 09:00:00"), (3, "2024-03-04 12:00:00", 1, 90000, "open", "None")]
    assert seen[3] == seen[2]


def test_account_alerts_survive_restart(spark, sf001):
    got = _run_in_two_goes(spark, sf001, "txns", "created_at", monitors.stream_account_alerts)
    want = alerts.account_alerts(alerts.alert_days(current_transactions(BankTables(spark, sf001).txns), 50000))
    assert got.count() > 0
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))

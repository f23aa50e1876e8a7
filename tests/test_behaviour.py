"""Trailing-window checks and the skew-safe slicing they run on.

The slicing helpers are compared with a direct computation over each
entity's whole history, using slices far smaller than the data so that many
windows straddle slice edges.
"""

import datetime as dt
import random
from decimal import Decimal

import pandas as pd

from builders import table, ts, txn
from fraudlens.operators import sequence
from fraudlens.plans import behaviour, rules


def test_rolling_velocity_window_edges(spark):
    ten = [txn(i, "2024-01-02 10:00:00") for i in range(10)]
    inside = table(spark, "txns", ten + [txn(99, "2024-01-02 10:04:59")])
    outside = table(spark, "txns", ten + [txn(99, "2024-01-02 10:05:00")])
    got = behaviour.rolling_velocity(inside).collect()
    assert [(r.account_id, r.peak_count, r.first_breach) for r in got] == [(1, 11, ts("2024-01-02 10:04:59"))]
    assert behaviour.rolling_velocity(outside).count() == 0


def test_rolling_velocity_covers_minute_velocity(spark):
    rows = [txn(i, "2024-01-02 10:00:59") for i in range(6)] + [
        txn(10 + i, "2024-01-02 10:01:00") for i in range(5)
    ]
    t = table(spark, "txns", rows)
    assert rules.minute_velocity(t).count() == 0
    assert behaviour.rolling_velocity(t).first().peak_count == 11


def test_daily_outflow_is_per_day(spark):
    rows = [txn(1, "2024-01-02 10:00:00", amount=60000), txn(2, "2024-01-03 10:00:00", amount=60000)]
    t = table(spark, "txns", rows)
    accounts = table(spark, "accounts", [{"account_id": 1, "customer_id": 1}])
    assert rules.high_outflow(accounts, t).first().total_out == Decimal("120000.00")
    assert behaviour.daily_outflow(t).count() == 0


def test_same_day_countries_needs_one_day(spark):
    rows = [
        txn(1, "2024-01-02 10:00:00", merchant_country="IN"),
        txn(2, "2024-01-03 10:00:00", merchant_country="AE"),
        txn(3, "2024-01-04 10:00:00", merchant_country="sg"),
    ]
    t = table(spark, "txns", rows)
    assert rules.many_countries(t).first().country_count == 3
    assert behaviour.same_day_countries(t).count() == 0


def test_card_hop_after_a_month_of_silence(spark):
    merchants = table(
        spark, "merchants", [{"merchant_id": 1, "city": "Mumbai"}, {"merchant_id": 2, "city": " delhi"}]
    )
    rows = [
        txn(1, "2023-12-01 09:00:00", card_id=5, merchant_id=1),
        txn(2, "2024-01-02 10:00:00", card_id=5, merchant_id=1),
        txn(3, "2024-01-02 10:10:00", card_id=5, merchant_id=2),
    ]
    t = table(spark, "txns", rows)
    hops = behaviour.card_location_hops(t, merchants).collect()
    assert [(h.transaction_id, h.prev_transaction_id, h.prev_city, h.city, h.gap_seconds) for h in hops] == [
        (3, 2, "mumbai", "delhi", 600)
    ]
    assert rules.short_card_span(t).count() == 0


def _random_events(n: int, keys: int, seed: int):
    rng = random.Random(seed)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(n):
        # Clustered times with repeats, so equal timestamps and dense bursts occur.
        base = rng.choice([0, 3600, 7200, 86400]) + rng.randint(0, 1800)
        rows.append((i, rng.randint(1, keys), start + dt.timedelta(seconds=base)))
    return rows


def test_trailing_counts_match_a_direct_count(spark):
    rows = _random_events(600, 3, seed=1)
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz")
    got = {
        r.id: r.trailing_count
        for r in sequence.trailing_counts(df, ["k"], "ts", span_seconds=300, slice_seconds=400).collect()
    }
    pdf = pd.DataFrame(rows, columns=["id", "k", "ts"])
    for _, r in pdf.iterrows():
        same = pdf[(pdf.k == r.k) & (pdf.ts <= r.ts) & (pdf.ts > r.ts - pd.Timedelta(seconds=300))]
        assert got[r.id] == len(same)


def test_row_slices_give_the_preceding_rows(spark):
    rows = _random_events(500, 2, seed=2)
    df = spark.createDataFrame(rows, "id long, k long, ts timestamp_ntz")
    expanded, w = sequence.row_sliced(df, ["k"], ["ts", "id"], "ts", look_back=3, rows_per_slice=7)
    from pyspark.sql import functions as F

    got = {
        r.id: list(r.prev)
        for r in expanded.withColumn("prev", F.collect_list("id").over(w.rowsBetween(-3, -1)))
        .where(~F.col(sequence.CONTEXT))
        .collect()
    }
    pdf = pd.DataFrame(rows, columns=["id", "k", "ts"]).sort_values(["k", "ts", "id"])
    for _, group in pdf.groupby("k"):
        ids = list(group.id)
        for i, x in enumerate(ids):
            assert got[x] == ids[max(0, i - 3): i]


def test_amount_spikes_against_a_direct_mean(spark):
    rng = random.Random(3)
    rows = []
    for i in range(300):
        amount = rng.choice([10, 20, 30, 5000]) if i % 13 else None
        rows.append(txn(i, f"2024-01-02 10:{i // 60:02d}:{i % 60:02d}", account=1 + i % 2, amount=amount))
    t = table(spark, "txns", rows)
    got = {
        r.transaction_id: r.baseline_amount
        for r in behaviour.amount_spikes(t, rows_per_slice=25).collect()
    }
    pdf = t.toPandas()
    pdf = pdf[pdf.amount.notna()].sort_values(["account_id", "txn_timestamp", "transaction_id"])
    want = {}
    for _, g in pdf.groupby("account_id"):
        amounts = list(g.amount)
        ids = list(g.transaction_id)
        for i in range(len(ids)):
            prev = amounts[max(0, i - 20): i]
            if len(prev) >= 5 and amounts[i] * len(prev) > 5 * sum(prev):
                want[ids[i]] = (sum(prev) / len(prev)).quantize(Decimal("0.000001"))
    assert got == want


def test_login_bursts_and_refund_bursts(spark):
    logins = table(
        spark,
        "logins",
        [{"login_id": i, "customer_id": 1, "login_time": ts(f"2024-01-02 10:{i:02d}:00")} for i in range(21)],
    )
    assert behaviour.login_bursts(logins).first().peak_count == 21
    refunds = table(spark, "txns", [txn(i, f"2024-01-0{2 + i // 3} 10:00:00", kind="refund") for i in range(4)])
    assert behaviour.refund_bursts(refunds).count() == 0
    burst = table(spark, "txns", [txn(i, f"2024-01-02 1{i}:00:00", kind=" Refund") for i in range(4)])
    assert behaviour.refund_bursts(burst).first().peak_count == 4


def test_takeover_signals_need_a_recent_login_from_somewhere_new(spark):
    at = lambda s: f"timestamp_ntz'2024-01-{s}'"
    logins = spark.sql(f"""SELECT * FROM VALUES
        (1L, 7L, 70L, {at('01 10:00:00')}, 'phone', '1.1.1.1', true),
        (2L, 7L, 70L, {at('02 10:00:00')}, ' PHONE', '2.2.2.2', true),
        (3L, 7L, 70L, {at('02 11:00:00')}, 'laptop', '1.1.1.1', false),
        (4L, 7L, 71L, {at('05 10:00:00')}, 'laptop', null, true)
        AS t(login_id, customer_id, account_id, login_time, device_info, ip_address, success)""")
    txns = spark.sql(f"""SELECT id AS transaction_id, account_id, 5.00BD AS amount, ts AS txn_timestamp FROM VALUES
        (1L, 70L, {at('01 10:00:00')}), (2L, 70L, {at('02 10:00:00')}), (3L, 70L, {at('03 10:00:00')}),
        (4L, 70L, {at('03 10:00:01')}), (5L, 71L, {at('05 12:00:00')}), (6L, 70L, {at('05 12:00:00')}) AS t(id, account_id, ts)""")
    found = behaviour.account_takeover_signals(txns, logins).select("transaction_id", "login_id", "new_device", "new_ip")
    assert sorted(map(tuple, found.collect())) == [(2, 2, False, True), (3, 2, False, True), (5, 4, True, False)]


def test_distant_card_uses(spark):
    uses = spark.sql("""SELECT id AS transaction_id, 1L AS card_id, 9L AS account_id, m AS merchant_id, ts AS txn_timestamp FROM VALUES
        (1L, 1L, timestamp_ntz'2024-01-01 10:00:00'), (2L, 2L, timestamp_ntz'2024-01-01 10:14:59'),
        (3L, 1L, timestamp_ntz'2024-01-01 10:29:59'), (4L, 3L, timestamp_ntz'2024-01-01 10:30:00') AS t(id, m, ts)""")
    places = spark.createDataFrame([(1, 0.0, 0.0), (2, 0.0, 1.0), (3, 95.0, 0.0)], "merchant_id long, latitude double, longitude double")
    (hop,) = behaviour.card_location_hops_by_distance(uses, places).collect()
    assert (hop.transaction_id, hop.prev_transaction_id, hop.gap_seconds) == (2, 1, 899)
    assert abs(hop.distance_km - 111.19) < 0.01  # a degree along the equator

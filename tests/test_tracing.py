"""Money followed through made-up transfers with loops, equal times and repeated rows,
compared with direct searches over the whole graph."""

import datetime as dt
import random

import numpy as np
import pytest

from builders import table, ts, txn
from fraudlens import jobs
from fraudlens.plans import tracing

DAY = dt.timedelta(days=1)


def transfer(i, a, b, when, status="success"):
    return {"transfer_id": i, "from_account": a, "to_account": b, "amount": 1, "transfer_timestamp": when, "status": status}


def random_transfers(seed, accounts, n):
    rng = random.Random(seed)
    start = ts("2024-01-01 00:00:00")
    rows = [
        transfer(i, rng.randrange(accounts), rng.randrange(accounts), start + DAY * rng.randrange(60), rng.choice(("success", " Success", "failed")))
        for i in range(n)
    ]
    return rows + rows[::7]


def moves(rows):
    good = {r["transfer_id"]: r for r in rows if r["status"].strip().lower() == "success" and r["from_account"] != r["to_account"]}
    return [(i, r["from_account"], r["to_account"], r["transfer_timestamp"]) for i, r in good.items()]


def earliest(reached, links, last=None):
    """Relax all links until nothing changes."""
    changed = True
    while changed:
        changed = False
        for _, a, b, when in links:
            if a in reached and reached[a] <= when and (last is None or when <= last) and when < reached.get(b, dt.datetime.max):
                reached[b], changed = when, True
    return reached


@pytest.mark.parametrize("seed", [1, 2])
def test_money_trail(spark, seed):
    rows = random_transfers(seed, 40, 60)
    txns = [txn(1, "2024-01-05 00:00:00", account=3), txn(2, "2024-01-09 00:00:00", account=3), txn(3, "2024-01-20 00:00:00", account=99)]
    labels = [{"transaction_id": 1, "is_fraud": True}, {"transaction_id": 2, "is_fraud": True}, {"transaction_id": 3, "is_fraud": True}]
    got = tracing.money_trail(table(spark, "txns", txns), table(spark, "transaction_labels", labels), table(spark, "transfers", rows)).collect()
    want = earliest({3: ts("2024-01-05 00:00:00"), 99: ts("2024-01-20 00:00:00")}, moves(rows))
    assert {r.account_id: r.reached_at for r in got} == want and len(got) == len(want) > 2
    assert {r.account_id for r in got if r.is_source} == {3, 99}


@pytest.mark.parametrize("seed,accounts", [(1, 12), (3, 16)])
def test_round_trips(spark, seed, accounts):
    rows = random_transfers(seed, accounts, 90)
    got = {r.transfer_id: r for r in tracing.round_trips(table(spark, "transfers", rows)).collect()}
    links = {m[0]: m for m in moves(rows)}
    want = {}
    for i, a, b, when in links.values():
        # Ways that come home end there, so home is not left again.
        onward = [m for m in links.values() if m[1] != a]
        back = earliest({b: when}, onward, when + 30 * DAY).get(a)
        if back is not None:
            want[i] = back
    assert {i: r.returned_at for i, r in got.items()} == want and want
    for i, r in got.items():
        way = [links[k] for k in r.chain]
        assert way[0][0] == i and way[-1][3] == r.returned_at and r.left_at == way[0][3]
        assert way[0][1] == way[-1][2] == r.account_id
        assert all(x[2] == y[1] and x[3] <= y[3] for x, y in zip(way, way[1:]))
        assert len({x[1] for x in way}) == len(way)


def test_proximity_matches_a_dense_solution(spark):
    rows = random_transfers(4, 30, 25) + [transfer(900 + k, 100 + k, 101 + k, ts("2024-01-01 00:00:00")) for k in range(9)]
    txns = [txn(1, "2024-01-05 00:00:00", account=100), txn(2, "2024-01-05 00:00:00", account=5), txn(3, "2024-01-05 00:00:00", account=999)]
    labels = [{"transaction_id": k, "is_fraud": True} for k in (1, 2, 3)]
    got = tracing.fraud_proximity(table(spark, "txns", txns), table(spark, "transaction_labels", labels), table(spark, "transfers", rows)).collect()
    ids = sorted({x for m in moves(rows) for x in m[1:3]} | {5, 999})
    at = {x: k for k, x in enumerate(ids)}
    link = np.zeros((len(ids), len(ids)))
    for _, a, b, _ in moves(rows):
        link[at[a], at[b]] = link[at[b], at[a]] = 1
    home = np.zeros(len(ids))
    home[[at[5], at[100], at[999]]] = 1 / 3
    degree = link.sum(axis=1)
    step = np.where(degree[:, None] > 0, 0.15 * home + 0.85 * link / np.maximum(degree, 1)[:, None], home)
    share = home
    for _ in range(2000):
        share = share @ step
    want = {x: share[at[x]] for x in ids if share[at[x]] > 1e-15}
    assert {r.account_id for r in got} == set(want)
    assert all(abs(r.proximity / want[r.account_id] - 1) < 0.01 for r in got)
    assert abs(sum(r.proximity for r in got) - 1) < 1e-9
    assert {r.account_id for r in got if r.is_source} == {5, 100, 999}


def test_no_step_sends_accounts_to_every_task(spark, monkeypatch):
    plans, store = [], tracing._store

    def keep(df, path):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return store(df, path)

    monkeypatch.setattr(tracing, "_store", keep)
    txns, labels = table(spark, "txns", [txn(1, "2024-01-05 00:00:00", account=3)]), table(spark, "transaction_labels", [{"transaction_id": 1, "is_fraud": True}])
    tracing.fraud_proximity(txns, labels, table(spark, "transfers", random_transfers(5, 9, 20)))
    assert len(plans) > 3 and not any("Broadcast" in p for p in plans[2:])


def test_tables_without_fraud_or_transfers(spark):
    txns, labels = table(spark, "txns", [txn(1, "2024-01-05 00:00:00")]), table(spark, "transaction_labels", [{"transaction_id": 1, "is_fraud": False}])
    none = table(spark, "transfers", [])
    assert tracing.money_trail(txns, labels, none).count() == 0
    assert tracing.fraud_proximity(txns, labels, none).count() == 0
    assert tracing.round_trips(none).count() == 0


def test_jobs_on_odd_tables(spark, odd_root):
    assert abs(jobs.fraud_proximity(spark, odd_root).agg({"proximity": "sum"}).first()[0] - 1) < 1e-9
    jobs.round_trip_transfers(spark, odd_root).count()

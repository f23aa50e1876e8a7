"""Features and checks over account histories, with made-up rows around their edges."""

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from builders import table, ts, txn
from fraudlens import jobs
from fraudlens.plans import activity, analytics, behaviour, history, networks
from fraudlens.sources.versions import read_latest


def test_later_rows_change_no_feature(spark):
    rng = random.Random(8)
    start = ts("2024-01-01 00:00:00")
    rows = [
        txn(i, str(start + dt.timedelta(hours=rng.randrange(24 * 30))), account=rng.choice((1, 1, 1, 2)), amount=rng.randrange(1, 900), merchant_country=rng.choice(("IN", " in", "US", None)))
        for i in range(300)
    ]
    labels = table(spark, "transaction_labels", [{"transaction_id": i, "is_fraud": i % 3 == 0} for i in range(0, 300, 5)])
    logins = table(spark, "logins", [{"login_id": k, "customer_id": 1, "account_id": 1, "login_time": start + dt.timedelta(hours=7 * k), "success": False} for k in range(90)])
    cut = start + dt.timedelta(days=14)
    whole = {r.transaction_id: r for r in history.training_features(table(spark, "txns", rows), labels, logins).collect()}
    early = [r for r in rows if r["txn_timestamp"] <= cut]
    some = history.training_features(table(spark, "txns", early), labels, logins.where(F.col("login_time") <= F.lit(cut))).collect()
    assert len(whole) == 60 and 10 < len(some) < 60
    assert all(r == whole[r.transaction_id] for r in some)


def test_no_feature_window_slides(spark, capsys):
    """A sliding window adds up a busy account's whole day again for each of its rows."""
    txns, labels, logins = (table(spark, name, []) for name in ("txns", "transaction_labels", "logins"))
    history.training_features(txns, labels, logins).explain("extended")
    behaviour.rolling_velocity(txns).explain("extended")
    frames = re.findall(r"specifiedwindowframe\((\w+), ([^,]+),", capsys.readouterr().out)
    assert frames and {start for _, start in frames} == {"unboundedpreceding$()"}


def test_name_keys_are_not_sent_to_every_task(spark, capsys):
    """Made-up names: tables this small would be broadcast if nothing kept the joins from it."""
    people = table(spark, "customers", [{"customer_id": k, "first_name": f"name{k}", "last_name": "x", "email": f"{k}@mail.test", "date_of_birth": dt.date(1990, 1, 1)} for k in range(50)])
    networks.duplicate_links(people).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_card_testing_edges(spark):
    at = "2024-02-08 12:00:00"
    small = lambda i, when, **kw: txn(i, when, amount=kw.pop("amount", 10), card_id=kw.pop("card_id", 1), **kw)
    tests = [small(1, "2024-02-01 12:00:00"), small(2, "2024-02-08 11:59:59", amount=0, status="failed")]
    others = [small(3, at), small(4, "2024-02-01 11:59:59"), small(5, "2024-02-05 00:00:00", amount=500), small(6, "2024-02-05 00:00:00", kind="refund"), small(7, "2024-02-05 00:00:00", card_id=2)]
    large = txn(9, at, amount=50001, card_id=1, kind=" Payment")
    got = history.card_testing(table(spark, "txns", [*tests, *others, large])).collect()
    assert [(r.transaction_id, r.test_count, r.first_test_at) for r in got] == [(9, 2, ts("2024-02-01 12:00:00"))]
    assert history.card_testing(table(spark, "txns", [*tests[1:], *others, large])).count() == 0


def test_level_shift_is_found_and_steady_accounts_have_none(spark):
    rng = random.Random(1)
    start = ts("2024-01-01 00:00:00")
    day = lambda k: str(start + dt.timedelta(days=k))
    shifted = [txn(k, day(k), account=1, amount=rng.randrange(90, 110) * (5 if k >= 40 else 1)) for k in range(70)]
    steady = [txn(100 + k, day(k), account=2, amount=100 + k % 7) for k in range(70)]
    got = {r.account_id: r for r in history.spending_level_shifts(table(spark, "txns", shifted + steady)).collect()}
    assert got[1].is_shift and got[1].transaction_id == 40 and got[1].rank_change == 40 * 30 and got[1].usual_after > 4 * got[1].usual_before
    assert not got[2].is_shift


@pytest.mark.parametrize("length", [1, 6, 20, 29, 30, 31, 32, 33, 60])
def test_names_two_edits_apart_share_a_group(spark, length):
    """Made-up names on one birth date: each second record is a misspelling of the one before."""
    rng = random.Random(length)
    letter = lambda: rng.choice("abcdefghijklmnopqrstuvwxyzé")
    rows = []
    for k in range(0, 60, 2):
        name = [letter() for _ in range(length)]
        other = list(name)
        for _ in range(2):
            at = rng.randrange(len(other) + 1)
            other[at : at + rng.randrange(2)] = [letter()] * rng.randrange(2)
        rows += [(k, "".join(name), "X"), (k + 1, "".join(other) or "q", "x")]
    people = table(spark, "customers", [{"customer_id": i, "first_name": a, "last_name": b, "date_of_birth": dt.date(1900, 1, 1)} for i, a, b in rows])
    group = {r.customer_id: r.group_id for r in networks.customer_duplicates(people).collect()}
    assert all(group.get(k) == group.get(k + 1) is not None for k in range(0, 60, 2))
    if length > 10:
        assert len(set(group.values())) == 30


def test_active_customers_from_stored_days(spark):
    accounts = table(spark, "accounts", [{"account_id": k, "customer_id": k // 2} for k in range(6000)])
    start = ts("2024-01-01 00:00:00")
    rows = [txn(i, str(start + dt.timedelta(days=i % 40)), account=(i * 7919) % 6100) for i in range(12000)]
    early, late = (activity.daily_customers(table(spark, "txns", r), accounts) for r in (rows[:7000], rows[7000:]))
    days = activity.add_days(activity.add_days(None, early), late)
    active = {}
    for r in rows:
        if r["account_id"] < 6000:
            active.setdefault((r["txn_timestamp"] - start).days, set()).add(r["account_id"] // 2)
    got = activity.rolling_active_customers(days).collect()
    assert len(got) == 40
    for r in got:
        end = (r.activity_date - start.date()).days
        for span, found in ((1, r.active_1d), (7, r.active_7d), (30, r.active_30d)):
            exact = len(set().union(*(active[d] for d in range(max(0, end - span + 1), end + 1))))
            assert abs(found / exact - 1) < 0.05
    some = activity.active_customers(days, "2024-01-03", "2024-01-12").first().active
    assert abs(some / len(set().union(*(active[d] for d in range(2, 12)))) - 1) < 0.05


def test_merchant_reach_with_small_sketches(spark, capsys):
    """Made-up customers: one busy merchant, and many with a few customers, whose sketches must stay short."""
    rows = [txn(k, "2024-01-01 00:00:00", account=k, merchant_id=0 if k < 3000 else k // 3) for k in range(6000)]
    accounts = table(spark, "accounts", [{"account_id": k, "customer_id": k} for k in range(6000)])
    reach = analytics.approx_merchant_reach(table(spark, "txns", rows), accounts)
    found = {r.merchant_id: r.approx_customers for r in reach.collect()}
    assert abs(found.pop(0) / 3000 - 1) < 0.05 and len(found) == 1000 and all(abs(n - 3) < 0.15 for n in found.values())
    reach.explain()
    assert "ObjectHashAggregate" in capsys.readouterr().out  # it goes over to sorting when it holds many sketches


def test_customer_history_grows_by_changes_only(spark, sf0001, tmp_path):
    path = str(tmp_path / "history")
    first = sorted(map(repr, jobs.customer_history(spark, sf0001, path).collect()))
    assert sorted(map(repr, jobs.customer_history(spark, sf0001, path).collect())) == first
    current = {(r.customer_id, r.email, r.phone) for r in read_latest(spark, path).where("is_current").collect()}
    assert current == {(r.customer_id, r.email, r.phone) for r in jobs.apply_customer_updates(spark, sf0001).collect()}

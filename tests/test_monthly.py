"""Monthly runs over made-up arrivals: corrections, repeats and alerts that must be raised once."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import UTC, table, txn
from fraudlens import jobs
from fraudlens.plans import monthly


def came(month, day=1):
    return dt.datetime(2024, month, day, tzinfo=UTC)


@pytest.fixture
def txns(spark):
    burst = [txn(100 + k, f"2024-01-05 10:00:{k:02}", account=7, created_at=came(1 if k < 10 else 3)) for k in range(12)]
    rows = [
        txn(1, "2024-01-02 10:00:00", amount=60000, created_at=came(1)), txn(1, "2024-01-02 10:00:00", amount=10, created_at=came(2)),
        txn(1, "2024-01-03 10:00:00", amount=70000, created_at=came(3)), txn(2, "2024-01-02 10:00:00", amount=10, created_at=came(1)),
        txn(2, "2024-01-02 10:00:00", amount=90000, created_at=came(2)), txn(3, "2024-01-02 10:00:00", amount=None, created_at=came(2)),
    ]
    return table(spark, "txns", rows + rows[:2] + burst)


WANT = [
    (dt.date(2024, 1, 1), 12, 0, 12, Decimal(60000 + 10 + 1000), 1, 0),
    (dt.date(2024, 2, 1), 1, 2, 13, Decimal(10 + 90000 + 1000), 1, 0),
    (dt.date(2024, 3, 1), 2, 1, 15, Decimal(70000 + 90000 + 1200), 0, 1),
]


def test_months_in_order_and_again(txns, tmp_path):
    got = lambda df: sorted(map(tuple, df.collect()))
    assert got(monthly.run_months(txns, str(tmp_path), last=dt.date(2024, 2, 1))) == WANT[:2]
    assert got(monthly.run_months(txns, str(tmp_path))) == WANT
    assert got(monthly.run_months(txns, str(tmp_path))) == WANT


def test_a_run_stopped_after_the_merge_goes_on(txns, tmp_path, monkeypatch):
    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        monthly.run_months(txns, str(tmp_path), last=dt.date(2024, 1, 1))
        m.setattr(monthly.behaviour, "rolling_velocity", stop)
        with pytest.raises(RuntimeError):
            monthly.run_months(txns, str(tmp_path))
    assert sorted(map(tuple, monthly.run_months(txns, str(tmp_path)).collect())) == WANT


def test_last_month_holds_the_current_transactions(spark, sf0001):
    last = jobs.monthly_alert_run(spark, sf0001).orderBy(F.desc("arrival_month")).first()
    current = jobs.BankTables(spark, sf0001).current_txns.agg(F.count("*"), F.sum("amount")).first()
    assert (last.stored_transactions, last.stored_amount) == tuple(current)


def test_rules_read_only_the_days_around_new_rows(spark, tmp_path, monkeypatch):
    """Made-up arrivals: the second month brings one row, far from the five stored before."""
    read, velocity = [], monthly.behaviour.rolling_velocity
    monkeypatch.setattr(monthly.behaviour, "rolling_velocity", lambda t: read.append(t.count()) or velocity(t))
    rows = [txn(k, "2024-01-02 10:00:00", created_at=came(1)) for k in range(5)] + [txn(9, "2024-02-10 10:00:00", created_at=came(2))]
    monthly.run_months(table(spark, "txns", rows), str(tmp_path))
    assert read == [5, 1]

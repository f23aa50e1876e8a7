"""Fraud rules and KPIs at their edges, on hand-made rows."""

from decimal import Decimal

from builders import table, ts, txn
from fraudlens.plans import kpis, rules, views
from fraudlens.operators.latest import current_transactions


def test_minute_velocity_threshold_is_strict(spark):
    ten = [txn(i, f"2024-01-02 10:00:{i:02d}") for i in range(10)]
    eleven = [txn(100 + i, f"2024-01-02 11:00:{i:02d}", account=2) for i in range(11)]
    out = rules.minute_velocity(table(spark, "txns", ten + eleven)).collect()
    assert [(r.account_id, r.txn_count) for r in out] == [(2, 11)]
    assert out[0].window_start == ts("2024-01-02 11:00:00")
    assert out[0].window_end == ts("2024-01-02 11:00:10")


def test_minute_velocity_splits_a_burst_across_minutes(spark):
    rows = [txn(i, "2024-01-02 10:00:59") for i in range(6)] + [
        txn(10 + i, "2024-01-02 10:01:00") for i in range(5)
    ]
    assert rules.minute_velocity(table(spark, "txns", rows)).count() == 0


def test_night_activity_bounds(spark):
    rows = [
        txn(1, "2024-01-01 23:59:59"),
        txn(2, "2024-01-02 00:00:00"),
        txn(3, "2024-01-02 04:59:59"),
        txn(4, "2024-01-02 05:00:00"),
    ]
    got = sorted(r.transaction_id for r in rules.night_activity(table(spark, "txns", rows)).collect())
    assert got == [2, 3]


def test_structuring_counts_below_the_limit_only(spark):
    under = [txn(i, f"2024-01-02 10:{i:02d}:00", account=1, amount=499.99) for i in range(21)]
    at = [txn(100 + i, f"2024-01-02 10:{i:02d}:00", account=2, amount=500) for i in range(21)]
    out = rules.structuring(table(spark, "txns", under + at)).collect()
    assert [(r.account_id, r.txn_count) for r in out] == [(1, 21)]


def test_short_card_span_edges(spark):
    rows = [
        txn(1, "2024-01-02 10:00:00", card_id=1),
        txn(2, "2024-01-02 10:00:00", card_id=2),
        txn(3, "2024-01-02 10:14:59", card_id=2),
        txn(4, "2024-01-02 10:00:00", card_id=3),
        txn(5, "2024-01-02 10:15:00", card_id=3),
        txn(6, "2024-01-02 10:00:00"),
    ]
    got = sorted((r.card_id or 0) for r in rules.short_card_span(table(spark, "txns", rows)).collect())
    assert got == [0, 1, 2]


def test_login_failures_ignores_unknown_outcome(spark):
    rows = [
        {"login_id": i, "customer_id": 1, "login_time": ts(f"2024-01-02 10:0{i}:00"), "success": False}
        for i in range(5)
    ] + [{"login_id": 9, "customer_id": 1, "login_time": ts("2024-01-02 11:00:00"), "success": None}]
    assert rules.login_failures(table(spark, "logins", rows)).count() == 0


def test_risky_locations_is_case_blind_and_skips_null(spark):
    rows = [
        txn(1, "2024-01-02 10:00:00", merchant_city="Unknown"),
        txn(2, "2024-01-02 10:00:00", merchant_city=" UNKNOWN "),
        txn(3, "2024-01-02 10:00:00", merchant_city=None),
        txn(4, "2024-01-02 10:00:00", merchant_city="outside India"),
        txn(5, "2024-01-02 10:00:00", merchant_city="Pune"),
    ]
    got = sorted(r.transaction_id for r in rules.risky_locations(table(spark, "txns", rows)).collect())
    assert got == [1, 2, 4]


def test_null_keys_form_a_group(spark):
    alerts = [{"alert_id": i, "account_id": None} for i in range(6)]
    out = rules.repeat_alerts(table(spark, "fraud_alerts", alerts)).collect()
    assert [(r.account_id, r.total_alerts) for r in out] == [(None, 6)]


def test_total_debits_is_one_null_row_without_debits(spark):
    out = kpis.total_debits(table(spark, "txns", [txn(1, "2024-01-02 10:00:00", kind="credit")])).collect()
    assert len(out) == 1 and out[0].total_revenue is None


def test_failed_debit_and_refund_count_in_revenue(spark):
    rows = [
        txn(1, "2024-01-02 10:00:00", amount=10, status="failed", merchant_id=7),
        txn(2, "2024-01-02 10:00:00", amount=5, kind="refund", merchant_id=7),
    ]
    t = table(spark, "txns", rows)
    merchants = table(spark, "merchants", [{"merchant_id": 7, "merchant_name": "m"}])
    assert kpis.total_debits(t).first().total_revenue == Decimal("10.00")
    assert kpis.merchant_revenue(merchants, t).first().total_revenue == Decimal("15.00")


def test_customer_mean_is_over_transactions_not_accounts(spark):
    t = table(
        spark,
        "txns",
        [txn(1, "2024-01-02 10:00:00", account=1, amount=1), txn(2, "2024-01-02 10:00:00", account=1, amount=1),
         txn(3, "2024-01-02 10:00:00", account=2, amount=0)],
    )
    accounts = table(spark, "accounts", [{"account_id": 1, "customer_id": 5}, {"account_id": 2, "customer_id": 5}])
    customers = table(spark, "customers", [{"customer_id": 5, "first_name": "A"}])
    out = kpis.customer_avg_amount(customers, accounts, t).first()
    assert out.avg_amount == Decimal("0.666667")


def test_top_k_ties_keep_the_smaller_id(spark):
    rows = [txn(i, "2024-01-02 10:00:00", amount=100) for i in range(12, 0, -1)]
    got = [r.transaction_id for r in kpis.top_transactions(table(spark, "txns", rows)).collect()]
    assert got == list(range(1, 11))


def test_month_and_day_edges(spark):
    t = table(spark, "txns", [txn(1, "2023-12-31 23:59:59"), txn(2, "2024-01-01 00:00:00")])
    assert kpis.daily_transactions(t).count() == 2
    assert sorted(r.month for r in kpis.monthly_transactions(t).collect()) == ["2023-12", "2024-01"]


def test_branch_balance_leaves_out_accounts_without_branch(spark):
    accounts = table(
        spark,
        "accounts",
        [{"account_id": 1, "customer_id": 1, "branch_id": 3, "balance": 10},
         {"account_id": 2, "customer_id": 1, "branch_id": None, "balance": 5}],
    )
    branches = table(spark, "branches", [{"branch_id": 3, "name": "Main"}])
    out = kpis.branch_balance(branches, accounts).collect()
    assert [(r.branch_id, r.branch_name, r.total_balance) for r in out] == [(3, "Main", Decimal("10.00"))]


def test_unmatched_references_keep_the_row_with_null_parent_id(spark):
    t = table(spark, "txns", [txn(1, "2024-01-02 10:00:00", merchant_id=99, card_id=98)])
    merchants = table(spark, "merchants", [{"merchant_id": 7}])
    cards = table(spark, "cards", [{"card_id": 7, "account_id": 1, "card_number_hash": "h"}])
    m = views.transaction_merchants(t, merchants).first()
    c = views.transaction_cards(t, cards).first()
    assert m.transaction_id == 1 and m.merchant_id is None
    assert c.transaction_id == 1 and c.card_id is None


def test_recent_logins_fan_out_per_owned_account(spark):
    customers = table(spark, "customers", [{"customer_id": 1}, {"customer_id": 2}])
    accounts = table(
        spark,
        "accounts",
        [{"account_id": a, "customer_id": 1} for a in (10, 11, 12)],
    )
    logins = table(
        spark,
        "logins",
        [{"login_id": 1, "customer_id": 1, "login_time": ts("2024-01-02 10:00:00")},
         {"login_id": 2, "customer_id": 2, "login_time": ts("2024-01-02 09:00:00")}],
    )
    rows = views.recent_logins(logins, customers, accounts).collect()
    assert [(r.login_id, r.account_id) for r in rows] == [(1, 10), (1, 11), (1, 12), (2, None)]


def test_latest_version_wins(spark):
    import datetime as dt

    utc = dt.timezone.utc
    first = txn(1, "2024-01-02 10:00:00", status="pending", created_at=dt.datetime(2024, 1, 2, tzinfo=utc))
    final = txn(1, "2024-01-02 10:00:00", status="success", created_at=dt.datetime(2024, 1, 3, tzinfo=utc))
    t = current_transactions(table(spark, "txns", [first, final, final]))
    assert [r.status for r in t.collect()] == ["success"]


def test_null_key_groups_can_be_dropped(spark):
    alerts = [{"alert_id": i, "account_id": None} for i in range(6)] + [
        {"alert_id": 10 + i, "account_id": 3} for i in range(6)
    ]
    df = table(spark, "fraud_alerts", alerts)
    assert sorted((r.account_id or 0) for r in rules.repeat_alerts(df).collect()) == [0, 3]
    assert [r.account_id for r in rules.repeat_alerts(df, drop_null_keys=True).collect()] == [3]

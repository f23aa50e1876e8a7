"""Data-quality checks on hand-made tables with planted faults (made up for
the tests)."""

from builders import table, ts, txn
from fraudlens.plans import quality
from fraudlens.schemas import BANK_TABLES


def _tables(spark, **rows):
    return {name: table(spark, name, rows.get(name, [])) for name in BANK_TABLES}


def test_null_emails_never_collide_and_emails_compare_case_blind(spark):
    tables = _tables(
        spark,
        customers=[
            {"customer_id": 1, "email": None},
            {"customer_id": 2, "email": None},
            {"customer_id": 3, "email": "A@x.in"},
            {"customer_id": 4, "email": " a@X.in "},
        ],
    )
    rows = quality.duplicate_keys(tables).collect()
    assert [(r.table_name, r.column_name, r.key_value, r.row_count) for r in rows] == [
        ("customers", "email", "a@x.in", 2)
    ]


def test_versions_of_a_transaction_count_as_repeated_keys(spark):
    tables = _tables(spark, txns=[txn(1, "2024-01-02 10:00:00"), txn(1, "2024-01-02 10:00:00", status="failed")])
    rows = quality.duplicate_keys(tables).collect()
    assert [(r.table_name, r.key_value, r.row_count) for r in rows] == [("txns", "1", 2)]


def test_null_references_are_valid_and_dangling_ones_reported_once(spark):
    tables = _tables(
        spark,
        accounts=[{"account_id": 10, "customer_id": 1}],
        customers=[{"customer_id": 1}],
        txns=[
            txn(1, "2024-01-02 10:00:00", account=10, card_id=None),
            txn(2, "2024-01-02 10:00:00", account=99),
            txn(2, "2024-01-02 10:00:00", account=99),
        ],
    )
    rows = quality.orphan_references(tables).collect()
    assert [(r.table_name, r.column_name, r.child_key, r.missing_value) for r in rows] == [
        ("txns", "account_id", 2, 99)
    ]


def test_missing_required_values_and_keys(spark):
    tables = _tables(
        spark,
        cards=[{"card_id": 1, "account_id": None, "card_number_hash": ""}],
        logins=[{"login_id": None, "customer_id": 3, "login_time": ts("2024-01-02 10:00:00")}],
    )
    rows = sorted(
        (r.table_name, r.key_value, r.column_name) for r in quality.missing_required(tables).collect()
    )
    assert rows == [("cards", 1, "account_id"), ("logins", None, "login_id")]


def test_invalid_enums_lengths_and_json(spark):
    tables = _tables(
        spark,
        txns=[
            txn(1, "2024-01-02 10:00:00", kind=" DEBIT ", channel="UPI", txn_raw_json='{"a": 1}'),
            txn(2, "2024-01-02 10:00:00", kind="bribe", currency="RUPEE", txn_raw_json='{"a": '),
        ],
        logins=[
            {"login_id": 5, "customer_id": 1, "login_time": ts("2024-01-02 10:00:00"), "ip_address": "1" * 46}
        ],
    )
    rows = sorted(
        (r.table_name, r.key_value, r.column_name, r.value) for r in quality.invalid_values(tables).collect()
    )
    assert rows == [
        ("logins", 5, "ip_address", "1" * 46),
        ("txns", 2, "currency", "RUPEE"),
        ("txns", 2, "transaction_type", "bribe"),
        ("txns", 2, "txn_raw_json", '{"a": '),
    ]


def test_violation_counts_per_table_and_check(spark):
    tables = _tables(spark, customers=[{"customer_id": 1}, {"customer_id": 1}])
    counts = {
        (r.table_name, r.check_name): r.violations
        for r in quality.violation_counts(quality.run_checks(tables)).collect()
    }
    assert counts == {("customers", "duplicate_key"): 1}


def test_reference_load_keeps_the_first_valid_owner_of_an_email(spark):
    from fraudlens.plans import ingest

    tables = _tables(
        spark,
        customers=[
            {"customer_id": 1, "first_name": "x" * 101, "email": "dup@x.in"},
            {"customer_id": 2, "email": " DUP@x.in"},
            {"customer_id": 3, "email": "dup@x.in"},
            {"customer_id": 4, "email": None},
            {"customer_id": 5, "email": None},
        ],
        accounts=[
            {"account_id": 10, "customer_id": 2, "account_type": " Savings"},
            {"account_id": 11, "customer_id": 3},
            {"account_id": 12, "customer_id": 4, "account_type": "gold"},
        ],
        cards=[
            {"card_id": 1, "account_id": 10, "card_number_hash": "h"},
            {"card_id": 2, "account_id": 11, "card_number_hash": "h"},
        ],
    )
    out = ingest.clean_reference_tables(tables)
    kept = {t: sorted(r[0] for r in acc.collect()) for t, (acc, _) in out.items()}
    assert kept["customers"] == [2, 4, 5]
    assert kept["accounts"] == [10]
    assert kept["cards"] == [1]
    reasons = {r.key_value: r.reason for r in out["customers"][1].collect()}
    assert reasons == {"1": "first_name_too_long", "3": "email_duplicate"}

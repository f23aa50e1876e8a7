"""Merges that move rows between days, and loaders given unusual files. All rows are made up for the tests."""

import datetime as dt
import os
import shutil

import pytest
from builders import ARRIVAL, table, ts, txn
from compare import assert_same, duck
from pyspark.sql import functions as F

from fraudlens import jobs
from fraudlens.functions import is_json
from fraudlens.plans import behaviour, contracts, ingest, maintenance
from fraudlens.sources.versions import read_latest, replace_table


def test_a_transaction_that_moves_to_another_day_leaves_its_old_one(spark, tmp_path):
    path = str(tmp_path / "txns")
    maintenance.create_transaction_table(table(spark, "txns", [txn(1, "2024-01-02 10:00:00"), txn(2, "2024-01-04 10:00:00")]), path)
    moved = table(spark, "txns", [txn(1, "2024-01-03 10:00:00", created_at=ts("2024-02-01 00:00:00+00:00"))])
    merged, dates = maintenance.merge_transactions(spark, path, moved, str(tmp_path / "a"))
    assert [str(d) for d in dates] == ["2024-01-02", "2024-01-03"]
    rows = sorted((r.transaction_id, r.txn_timestamp.day) for r in merged.collect())
    assert rows == [(1, 3), (2, 4)]
    assert maintenance.merge_transactions(spark, path, moved, str(tmp_path / "b"))[1] == []


def test_json_is_one_whole_value(spark):
    good = ['{"a":1}', '{"a":1,"a":2}', "[1]", "3", "null", ' {"a": [1, {}]} ']
    bad = ['{"a":1} x', '{"a":1}]', "{'a':1}", "{", "", "1,2", "nope", "1,2]", '{"a":1},{"b":2}]', '{"a":1},{"b":2}] x', '1,"g":0', '1,"g":0}']
    df = spark.createDataFrame([(x,) for x in good + bad], "j string").select("j", is_json(F.col("j")).alias("ok"))
    assert {r.j for r in df.collect() if r.ok} == set(good)


def test_csv_columns_bind_by_name_in_every_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("card_id,account_id,card_hash\n1,8,x\n")
    (tmp_path / "b.csv").write_text("account_id,card_hash,card_id\n8,\"say \"\"hi\"\", you\",91\n")
    rows = contracts.load_csv(spark, "cards", str(tmp_path)).select("card_id", "account_id", "card_number_hash").collect()
    assert sorted(map(tuple, rows)) == [(1, 8, "x"), (91, 8, 'say "hi", you')]


def test_absent_columns_take_their_defaults(spark, sf0001, tmp_path):
    for name in ("customers", "branches", "cards", "merchants"):
        spark.read.parquet(os.path.join(sf0001, f"{name}.parquet")).write.parquet(str(tmp_path / f"{name}.parquet"))
    few = spark.read.parquet(os.path.join(sf0001, "accounts.parquet")).select("account_id", "customer_id", "branch_id")
    few.write.parquet(str(tmp_path / "accounts.parquet"))
    jobs.ingest_reference_tables(spark, str(tmp_path), str(tmp_path / "out")).collect()
    loaded = spark.read.parquet(str(tmp_path / "out" / "accounts"))
    assert loaded.count() > 0 and loaded.where("status is null or account_type is null").count() == 0


def test_an_email_belongs_to_the_first_customer_even_if_too_long(spark):
    address = "x" * 300 + "@example.com"
    base = {n: table(spark, n, []) for n in ("branches", "accounts", "cards", "merchants")}
    people = [{"customer_id": k, "first_name": "A", "created_at": ts("2024-01-01"), "email": address + pad} for k, pad in ((1, ""), (2, " "))]
    rejected = ingest.clean_reference_tables(base | {"customers": table(spark, "customers", people)})["customers"][1]
    assert "email_duplicate" in str(rejected.orderBy("key_value" if "key_value" in rejected.columns else rejected.columns[0]).collect())


def test_balance_drops_and_refund_outliers_match_sql(spark, sf001):
    assert_same(jobs.daily_balance_drop(spark, sf001), duck(sf001), behaviour.DAILY_BALANCE_DROP_SQL, columns=True)
    assert_same(jobs.refund_outliers(spark, sf001), duck(sf001), behaviour.REFUND_OUTLIERS_SQL, columns=True)


def test_a_merge_stopped_after_old_files_are_gone_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    """The stop is made up: the first day's folder is deleted, then the merge fails."""
    path = str(tmp_path / "txns")
    rows = [txn(1, "2024-01-02 10:00:00"), txn(2, "2024-01-02 11:00:00"), txn(3, "2024-01-03 10:00:00")]
    maintenance.create_transaction_table(table(spark, "txns", rows), path)
    later = ARRIVAL + dt.timedelta(days=1)
    batch = table(spark, "txns", [txn(1, "2024-01-04 10:00:00", amount=5, created_at=later), txn(3, "2024-01-02 09:00:00", created_at=later)])

    def stop(*_):
        shutil.rmtree(tmp_path / "txns" / "txn_date=2024-01-02")
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(maintenance, "_swap_dates", stop)
        with pytest.raises(RuntimeError):
            maintenance.merge_transactions(spark, path, batch, str(tmp_path / "a"))
    merged, dates = maintenance.merge_transactions(spark, path, batch, str(tmp_path / "b"))
    assert sorted((r.transaction_id, str(r.txn_timestamp)) for r in merged.collect()) == [
        (1, "2024-01-04 10:00:00"), (2, "2024-01-02 11:00:00"), (3, "2024-01-02 09:00:00")
    ]
    assert dates == []


def test_old_versions_and_staged_days_do_not_pile_up(spark, tmp_path):
    path, made = str(tmp_path / "table"), []
    for k in range(5):
        replace_table(spark.range(k + 1), path, made)
    assert read_latest(spark, path).count() == 5 and len(list((tmp_path / "table").glob("version-*"))) == 2
    txns = str(tmp_path / "txns")
    maintenance.create_transaction_table(table(spark, "txns", [txn(0, "2024-01-02 10:00:00")]), txns)
    for k in range(1, 4):
        maintenance.merge_transactions(spark, txns, table(spark, "txns", [txn(k, "2024-01-02 10:00:00")]), str(tmp_path / f"s{k}"))
    assert spark.read.parquet(txns).count() == 4 and not list((tmp_path / "txns-swaps").glob("*/rows"))

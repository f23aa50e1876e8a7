"""Whole jobs over the stored tables: loaders, the model, approximate
statistics, and the physical plans of the report."""

import os
import tempfile


import pytest
from pyspark.sql import functions as F

from compare import duck
from fraudlens import jobs, report
from fraudlens.plans import model
from fraudlens.sources import BankTables
from fraudlens.sources.versions import read_latest, replace_table


def _scratch():
    return tempfile.mkdtemp(prefix="fraudlens-test-")


def test_ingest_transactions_keeps_valid_current_rows(spark, odd_root):
    out = _scratch()
    clean = jobs.ingest_transactions(spark, odd_root, out)
    quarantine = spark.read.parquet(f"{out}/quarantine")
    current = BankTables(spark, odd_root).current_txns
    assert clean.count() + quarantine.count() == current.count()
    assert clean.groupBy("transaction_id").count().where("count > 1").count() == 0
    assert clean.where(F.col("amount").isNull()).count() == 0
    reasons = {r.reason for r in quarantine.select(F.explode(F.split("reason", ";")).alias("reason")).collect()}
    assert "amount_null" in reasons
    rows = clean.count()
    again = jobs.ingest_transactions(spark, odd_root, out)
    assert again.count() == rows


def test_reference_load_counts_add_up(spark, odd_root):
    rows = jobs.ingest_reference_tables(spark, odd_root, _scratch()).collect()
    assert {r.table_name for r in rows} == {"customers", "branches", "accounts", "cards", "merchants"}
    for r in rows:
        assert r.rows_written + r.rows_rejected == r.rows_read
    assert sum(r.rows_rejected for r in rows) > 0


def test_reference_load_rejects_later_duplicate_emails(spark, odd_root):
    out = _scratch()
    jobs.ingest_reference_tables(spark, odd_root, out)
    written = spark.read.parquet(f"{out}/customers")
    emails = written.where(F.col("email").isNotNull()).groupBy(F.lower(F.trim("email"))).count()
    assert emails.where("count > 1").count() == 0


def test_activity_load_counts_add_up(spark, odd_root):
    rows = jobs.ingest_activity_tables(spark, odd_root, _scratch()).collect()
    assert {r.table_name for r in rows} == {"logins", "transfers", "fraud_alerts", "transaction_labels"}
    for r in rows:
        assert r.duplicates + r.rows_rejected + r.rows_written == r.rows_read
    con = duck(odd_root)
    repeats = con.execute(
        "SELECT count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM transfers)) FROM transfers"
    ).fetchone()[0]
    assert {r.table_name: r.duplicates for r in rows}["transfers"] == repeats


def test_quantiles_are_within_one_percent_of_rank(spark, sf001):
    got = {r.transaction_type: r for r in jobs.amount_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    amounts = con.execute(
        """SELECT lower(trim(transaction_type)), list(amount ORDER BY amount) FROM (
             SELECT * FROM txns
             QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1)
           WHERE amount IS NOT NULL GROUP BY 1"""
    ).fetchall()
    for kind, values in amounts:
        n = len(values)
        row = got[kind]
        assert row.amount_count == n
        for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            at_or_below = sum(1 for v in values if v <= value)
            below = sum(1 for v in values if v < value)
            assert at_or_below >= (q - 0.01) * n and below <= (q + 0.01) * n


def test_approximate_distinct_counts_within_five_percent(spark, sf001):
    con = duck(sf001)
    exact = dict(
        con.execute(
            "SELECT CAST(txn_timestamp AS DATE), count(DISTINCT account_id) FROM txns GROUP BY 1"
        ).fetchall()
    )
    for r in jobs.approx_daily_active_accounts(spark, sf001).collect():
        assert abs(r.approx_accounts - exact[r.txn_date]) <= 0.05 * exact[r.txn_date]
    reach = dict(
        con.execute(
            """SELECT t.merchant_id, count(DISTINCT a.customer_id) FROM txns t
               JOIN accounts a ON t.account_id = a.account_id GROUP BY 1"""
        ).fetchall()
    )
    for r in jobs.approx_merchant_reach(spark, sf001).collect():
        assert abs(r.approx_customers - reach[r.merchant_id]) <= 0.05 * reach[r.merchant_id]


def test_fraud_model_ranks_held_out_labels(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    out = _scratch()
    scores = jobs.fraud_model(spark, root, out)
    bank = BankTables(spark, root)
    assert scores.count() == bank.current_txns.count()
    score = F.col("fraud_score")
    assert scores.where(score.isNull() | (score < 0) | (score > 1)).count() == 0
    assert model.held_out_auc(scores, bank.transaction_labels) >= 0.78
    assert os.path.isdir(f"{out}/model")


def test_report_restarts_without_rewriting(spark, sf0001):
    out = _scratch()
    first = {r.output_name: r.row_count for r in jobs.full_report_run(spark, sf0001, out).collect()}
    assert len(first) == 51
    folder = report.results_folder(spark, sf0001, out)
    stamp = os.path.getmtime(os.path.join(folder, "refunds", "_SUCCESS"))
    again = {r.output_name: r.row_count for r in jobs.full_report_run(spark, sf0001, out).collect()}
    assert again == first
    assert os.path.getmtime(os.path.join(folder, "refunds", "_SUCCESS")) == stamp


def test_reports_of_other_input_are_computed_anew(spark, sf0001, sf001):
    out = _scratch()
    few = {"risky_merchants": report.RULES["risky_merchants"]}
    rows = [report.run_results(spark, root, out, few).first().row_count for root in (sf0001, sf001)]
    assert rows == [jobs.risky_merchants(spark, root).count() for root in (sf0001, sf001)]


def test_customer_changes_are_stored_once(spark, sf001):
    table = _scratch()
    first = sorted(map(str, jobs.apply_customer_updates(spark, sf001, table).collect()))
    assert sorted(map(str, jobs.apply_customer_updates(spark, sf001, table).collect())) == first


def test_a_half_written_version_is_never_read(spark):
    table = _scratch()
    replace_table(spark.range(3), table)
    stopped = os.path.join(table, "version-2")
    spark.range(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stopped)
    assert not os.path.exists(os.path.join(stopped, "_SUCCESS"))
    assert read_latest(spark, table).count() == 3
    replace_table(read_latest(spark, table).where("id > 0"), table)
    assert read_latest(spark, table).count() == 2


@pytest.mark.parametrize("name", sorted(report.REPORT))
def test_report_plans_stay_in_the_jvm(spark, sf001, name):
    plan = report.REPORT[name](BankTables(spark, sf001))._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_scans_read_only_needed_columns(spark, sf001):
    plan = jobs.count_by_channel(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "txn_raw_json" not in plan.split("ReadSchema")[1].split("\n")[0]



def test_command_line_lists_and_runs_jobs(capsys, spark, sf0001):
    from fraudlens.__main__ import job_names, main

    assert "top_spenders" in job_names() and "full_report_run" in job_names()
    out = _scratch()
    assert main(["count_by_status", sf0001, "--out", f"{out}/status"]) == 0
    assert spark.read.parquet(f"{out}/status").count() > 0

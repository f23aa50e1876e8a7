"""The bank's full report: every detail view, KPI and fraud rule in one run.

``run_report`` reads the raw tables under a source root, materialises the
current-transactions table once (every result reads it), computes each
result and writes it as its own table under an output root, then returns
one row per result with its row count.

A result is written to its folder only as a whole: Spark's commit protocol
marks a finished table with ``_SUCCESS``. A rerun over the same input files
skips finished results, so a run stopped midway restarts where it stopped and
never writes a result twice. Other or changed input files get a folder of
results of their own.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.plans import kpis, rules, views
from fraudlens.schemas import BANK_TABLES
from fraudlens.sources import BankTables
from fraudlens.sources.tables import table_path

Result = Callable[[BankTables], DataFrame]

VIEWS: dict[str, Result] = {
    "customer_accounts": lambda b: views.customer_accounts(b.customers, b.accounts),
    "recent_transactions": lambda b: views.recent_transactions(b.accounts, b.current_txns),
    "transaction_merchants": lambda b: views.transaction_merchants(b.current_txns, b.merchants),
    "transaction_cards": lambda b: views.transaction_cards(b.current_txns, b.cards),
    "recent_logins": lambda b: views.recent_logins(b.logins, b.customers, b.accounts),
    "top_alerts": lambda b: views.top_alerts(b.fraud_alerts, b.txns, b.accounts),
}

KPIS: dict[str, Result] = {
    "daily_transactions": lambda b: kpis.daily_transactions(b.current_txns),
    "count_by_type": lambda b: kpis.count_by_type(b.current_txns),
    "total_debits": lambda b: kpis.total_debits(b.current_txns),
    "customer_avg_amount": lambda b: kpis.customer_avg_amount(b.customers, b.accounts, b.current_txns),
    "top_spenders": lambda b: kpis.top_spenders(b.customers, b.accounts, b.current_txns),
    "merchant_revenue": lambda b: kpis.merchant_revenue(b.merchants, b.current_txns),
    "customer_txn_count": lambda b: kpis.customer_txn_count(b.customers, b.accounts, b.current_txns),
    "count_by_channel": lambda b: kpis.count_by_channel(b.current_txns),
    "city_revenue": lambda b: kpis.city_revenue(b.merchants, b.current_txns),
    "count_by_status": lambda b: kpis.count_by_status(b.current_txns),
    "avg_balance_by_type": lambda b: kpis.avg_balance_by_type(b.accounts),
    "top_merchants": lambda b: kpis.top_merchants(b.merchants, b.current_txns),
    "monthly_transactions": lambda b: kpis.monthly_transactions(b.current_txns),
    "daily_avg_amount": lambda b: kpis.daily_avg_amount(b.current_txns),
    "account_credits": lambda b: kpis.account_credits(b.accounts, b.current_txns),
    "account_debits": lambda b: kpis.account_debits(b.accounts, b.current_txns),
    "branch_balance": lambda b: kpis.branch_balance(b.branches, b.accounts),
    "multi_card_customers": lambda b: kpis.multi_card_customers(b.accounts, b.cards),
    "top_transactions": lambda b: kpis.top_transactions(b.current_txns),
    "customer_logins": lambda b: kpis.customer_logins(b.customers, b.logins),
}

RULES: dict[str, Result] = {
    "minute_velocity": lambda b: rules.minute_velocity(b.current_txns),
    "large_amounts": lambda b: rules.large_amounts(b.current_txns),
    "night_activity": lambda b: rules.night_activity(b.current_txns),
    "many_ips": lambda b: rules.many_ips(b.logins),
    "many_devices": lambda b: rules.many_devices(b.logins),
    "shared_ips": lambda b: rules.shared_ips(b.logins),
    "risky_merchants": lambda b: rules.risky_merchants(b.merchants),
    "failed_transactions": lambda b: rules.failed_transactions(b.current_txns),
    "high_outflow": lambda b: rules.high_outflow(b.accounts, b.current_txns),
    "structuring": lambda b: rules.structuring(b.current_txns),
    "many_countries": lambda b: rules.many_countries(b.current_txns),
    "short_card_span": lambda b: rules.short_card_span(b.current_txns),
    "login_failures": lambda b: rules.login_failures(b.logins),
    "shared_cards": lambda b: rules.shared_cards(b.cards),
    "merchant_exposure": lambda b: rules.merchant_exposure(b.current_txns, b.accounts),
    "refunds": lambda b: rules.refunds(b.current_txns),
    "multi_account_logins": lambda b: rules.multi_account_logins(b.logins),
    "repeat_alerts": lambda b: rules.repeat_alerts(b.fraud_alerts),
    "card_many_cities": lambda b: rules.card_many_cities(b.current_txns, b.merchants),
    "many_transfers": lambda b: rules.many_transfers(b.transfers),
    "many_withdrawals": lambda b: rules.many_withdrawals(b.current_txns),
    "high_avg_amount": lambda b: rules.high_avg_amount(b.current_txns),
    "risky_locations": lambda b: rules.risky_locations(b.current_txns),
    "many_logins": lambda b: rules.many_logins(b.logins),
    "many_refunds": lambda b: rules.many_refunds(b.current_txns),
}

REPORT: dict[str, Result] = {**VIEWS, **KPIS, **RULES}


def _finished(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.text(os.path.join(path, "_SUCCESS"))
        return True
    except AnalysisException:
        return False


def _write_once(df_of: Callable[[], DataFrame], path: str, spark: SparkSession) -> DataFrame:
    if not _finished(spark, path):
        df_of().write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def results_folder(spark: SparkSession, source_root: str, output_root: str) -> str:
    """The folder under ``output_root`` for results of the files now under ``source_root``: their paths, sizes and times name it."""
    paths = [table_path(source_root, n) for n in BANK_TABLES if n != "transaction_labels"]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    mark = files.agg(F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()[0]
    return os.path.join(output_root, f"input-{(mark or 0) % (1 << 64):016x}")


class _Materialised(BankTables):
    """Bank tables whose current transactions come from a written table."""

    def __init__(self, spark: SparkSession, root: str, current: DataFrame):
        super().__init__(spark, root)
        self.__dict__["current_txns"] = current


def run_results(
    spark: SparkSession,
    source_root: str,
    output_root: str,
    results: dict[str, Result],
    concurrent_jobs: int = 4,
) -> DataFrame:
    """Write each of ``results`` to its ``results_folder``; one (output_name, row_count) row each.

    Results are submitted from ``concurrent_jobs`` threads, so small results
    overlap instead of leaving the cluster idle between jobs.
    """
    bank = BankTables(spark, source_root)
    output_root = results_folder(spark, source_root, output_root)
    current = _write_once(lambda: bank.current_txns, os.path.join(output_root, "_current_txns"), spark)
    bank = _Materialised(spark, source_root, current)

    def write(item):
        name, make = item
        return name, _write_once(lambda: make(bank), os.path.join(output_root, name), spark)

    with ThreadPoolExecutor(max_workers=max(1, concurrent_jobs)) as pool:
        written = dict(pool.map(write, results.items()))
    tagged = [df.select(F.lit(name).alias("output_name")) for name, df in written.items()]
    counts = tagged[0]
    for df in tagged[1:]:
        counts = counts.unionByName(df)
    counted = counts.groupBy("output_name").agg(F.count(F.lit(1)).alias("row_count"))
    names = spark.createDataFrame([(n,) for n in results], "output_name string")
    return names.join(counted, "output_name", "left").select(
        "output_name", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")
    )


def run_report(spark: SparkSession, source_root: str, output_root: str) -> DataFrame:
    """Compute and write the fifty-one report results; return their row counts."""
    return run_results(spark, source_root, output_root, REPORT)


def run_rules(spark: SparkSession, source_root: str, output_root: str) -> DataFrame:
    """Run the twenty-five fraud rules, writing each one's flagged rows; (rule_name, hits)."""
    counts = run_results(spark, source_root, output_root, RULES)
    return counts.select(F.col("output_name").alias("rule_name"), F.col("row_count").alias("hits"))


def main(argv: list[str] | None = None) -> None:
    """Command line: ``python -m fraudlens.report SOURCE_ROOT OUTPUT_ROOT``."""
    import argparse

    from fraudlens.session import build_session

    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source_root")
    parser.add_argument("output_root")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    run_report(spark, args.source_root, args.output_root).orderBy("output_name").show(60, False)


if __name__ == "__main__":
    main()


def _count_sql(names, name_col: str, count_col: str) -> str:
    modules = (views, kpis, rules)
    parts = []
    for name in names:
        sql = next(getattr(m, f"{name.upper()}_SQL") for m in modules if hasattr(m, f"{name.upper()}_SQL"))
        parts.append(f"SELECT '{name}' AS {name_col}, count(*) AS {count_col} FROM ({sql})")
    return "\nUNION ALL\n".join(parts)


FULL_REPORT_RUN_SQL = _count_sql(REPORT, "output_name", "row_count")
RULE_HITS_SUMMARY_SQL = _count_sql(RULES, "rule_name", "hits")

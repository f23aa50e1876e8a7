"""Named jobs over a root of raw bank tables.

Each function takes a Spark session and the root directory holding the raw
tables and returns the job's result as a DataFrame (lazy; nothing is
collected). They bind the plans in ``fraudlens.plans`` to the stored tables:
transaction reports read the current version of each transaction.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from fraudlens.plans import (
    activity,
    alerts,
    analytics,
    behaviour,
    contracts,
    history,
    ingest,
    kpis,
    maintenance,
    model,
    monthly,
    networks,
    payloads,
    quality,
    rules,
    summaries,
    tracing,
    views,
)
from fraudlens import report
from fraudlens.functions import norm
from fraudlens.schemas import TABLES
from fraudlens.session import scratch_dir
from fraudlens.sources import BankTables
from fraudlens.sources.tables import stored_columns
from fraudlens.sources.versions import read_latest, replace_table
from fraudlens.sources.writer import write_by_date
from fraudlens.streaming import monitors


def _bank(spark: SparkSession, root: str) -> BankTables:
    return BankTables(spark, root)


# Business KPIs


def daily_transactions(spark: SparkSession, root: str) -> DataFrame:
    return kpis.daily_transactions(_bank(spark, root).current_txns)


def count_by_type(spark: SparkSession, root: str) -> DataFrame:
    return kpis.count_by_type(_bank(spark, root).current_txns)


def total_debits(spark: SparkSession, root: str) -> DataFrame:
    return kpis.total_debits(_bank(spark, root).current_txns)


def customer_avg_amount(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return kpis.customer_avg_amount(b.customers, b.accounts, b.current_txns)


def top_spenders(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return kpis.top_spenders(b.customers, b.accounts, b.current_txns)


def merchant_revenue(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return kpis.merchant_revenue(b.merchants, b.current_txns)


def customer_txn_count(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return kpis.customer_txn_count(b.customers, b.accounts, b.current_txns)


def count_by_channel(spark: SparkSession, root: str) -> DataFrame:
    return kpis.count_by_channel(_bank(spark, root).current_txns)


def city_revenue(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return kpis.city_revenue(b.merchants, b.current_txns)


def count_by_status(spark: SparkSession, root: str) -> DataFrame:
    return kpis.count_by_status(_bank(spark, root).current_txns)


def avg_balance_by_type(spark: SparkSession, root: str) -> DataFrame:
    return kpis.avg_balance_by_type(_bank(spark, root).accounts)


def top_merchants(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return kpis.top_merchants(b.merchants, b.current_txns)


def monthly_transactions(spark: SparkSession, root: str) -> DataFrame:
    return kpis.monthly_transactions(_bank(spark, root).current_txns)


def daily_avg_amount(spark: SparkSession, root: str) -> DataFrame:
    return kpis.daily_avg_amount(_bank(spark, root).current_txns)


def account_credits(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return kpis.account_credits(b.accounts, b.current_txns)


def account_debits(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return kpis.account_debits(b.accounts, b.current_txns)


def branch_balance(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return kpis.branch_balance(b.branches, b.accounts)


def multi_card_customers(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return kpis.multi_card_customers(b.accounts, b.cards)


def top_transactions(spark: SparkSession, root: str) -> DataFrame:
    return kpis.top_transactions(_bank(spark, root).current_txns)


def customer_logins(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return kpis.customer_logins(b.customers, b.logins)


# Fraud rules, at their default thresholds


def minute_velocity(spark: SparkSession, root: str) -> DataFrame:
    return rules.minute_velocity(_bank(spark, root).current_txns)


def large_amounts(spark: SparkSession, root: str) -> DataFrame:
    return rules.large_amounts(_bank(spark, root).current_where(rules.is_large()))


def night_activity(spark: SparkSession, root: str) -> DataFrame:
    return rules.night_activity(_bank(spark, root).current_where(rules.is_at_night()))


def many_ips(spark: SparkSession, root: str) -> DataFrame:
    return rules.many_ips(_bank(spark, root).logins)


def many_devices(spark: SparkSession, root: str) -> DataFrame:
    return rules.many_devices(_bank(spark, root).logins)


def shared_ips(spark: SparkSession, root: str) -> DataFrame:
    return rules.shared_ips(_bank(spark, root).logins)


def risky_merchants(spark: SparkSession, root: str) -> DataFrame:
    return rules.risky_merchants(_bank(spark, root).merchants)


def failed_transactions(spark: SparkSession, root: str) -> DataFrame:
    return rules.failed_transactions(_bank(spark, root).current_txns)


def high_outflow(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return rules.high_outflow(b.accounts, b.current_txns)


def structuring(spark: SparkSession, root: str) -> DataFrame:
    return rules.structuring(_bank(spark, root).current_txns)


def many_countries(spark: SparkSession, root: str) -> DataFrame:
    return rules.many_countries(_bank(spark, root).current_txns)


def short_card_span(spark: SparkSession, root: str) -> DataFrame:
    return rules.short_card_span(_bank(spark, root).current_txns)


def login_failures(spark: SparkSession, root: str) -> DataFrame:
    return rules.login_failures(_bank(spark, root).logins)


def shared_cards(spark: SparkSession, root: str) -> DataFrame:
    return rules.shared_cards(_bank(spark, root).cards)


def merchant_exposure(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return rules.merchant_exposure(b.current_txns, b.accounts)


def refunds(spark: SparkSession, root: str) -> DataFrame:
    return rules.refunds(_bank(spark, root).current_where(norm("transaction_type") == "refund"))


def multi_account_logins(spark: SparkSession, root: str) -> DataFrame:
    return rules.multi_account_logins(_bank(spark, root).logins)


def repeat_alerts(spark: SparkSession, root: str) -> DataFrame:
    return rules.repeat_alerts(_bank(spark, root).fraud_alerts)


def card_many_cities(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return rules.card_many_cities(b.current_txns, b.merchants)


def many_transfers(spark: SparkSession, root: str) -> DataFrame:
    return rules.many_transfers(_bank(spark, root).transfers)


def many_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    return rules.many_withdrawals(_bank(spark, root).current_txns)


def high_avg_amount(spark: SparkSession, root: str) -> DataFrame:
    return rules.high_avg_amount(_bank(spark, root).current_txns)


def risky_locations(spark: SparkSession, root: str) -> DataFrame:
    return rules.risky_locations(_bank(spark, root).current_where(rules.is_risky_location()))


def many_logins(spark: SparkSession, root: str) -> DataFrame:
    return rules.many_logins(_bank(spark, root).logins)


def many_refunds(spark: SparkSession, root: str) -> DataFrame:
    return rules.many_refunds(_bank(spark, root).current_txns)


# Detail views


def customer_accounts(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return views.customer_accounts(b.customers, b.accounts)


def recent_transactions(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return views.recent_transactions(b.accounts, b.current_txns)


def transaction_merchants(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return views.transaction_merchants(b.current_txns, b.merchants)


def transaction_cards(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return views.transaction_cards(b.current_txns, b.cards)


def recent_logins(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return views.recent_logins(b.logins, b.customers, b.accounts)


def top_alerts(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return views.top_alerts(b.fraud_alerts, b.txns, b.accounts)


# Behavioural checks


def rolling_velocity(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.rolling_velocity(_bank(spark, root).current_txns)


def daily_outflow(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.daily_outflow(_bank(spark, root).current_txns)


def daily_balance_drop(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that spent more than half their balance in debits within a day."""
    b = _bank(spark, root)
    return behaviour.daily_balance_drop(b.current_txns, b.accounts)


def refund_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Accounts and merchants whose refunds are high relative to their purchases."""
    return behaviour.refund_outliers(_bank(spark, root).current_txns)


def card_location_hops_by_distance(spark: SparkSession, root: str) -> DataFrame:
    """Cards used at merchants over 50 km apart within fifteen minutes."""
    b = _bank(spark, root)
    return behaviour.card_location_hops_by_distance(b.current_txns, b.merchant_locations)


def account_takeover_signals(spark: SparkSession, root: str) -> DataFrame:
    """Transactions that follow a login from a device or address new to the customer."""
    b = _bank(spark, root)
    return behaviour.account_takeover_signals(b.current_txns, b.logins)


def shared_ip_accounts(spark: SparkSession, root: str) -> DataFrame:
    """IP addresses used to access more than three accounts."""
    return rules.shared_ip_accounts(_bank(spark, root).logins)


def unpack_txn_payloads(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the unpacked payloads to ``out``, invalid ones in a partition of their own; return the valid ones."""
    out = out or scratch_dir(spark, "payloads")
    unpacked = payloads.unpack_payloads(_bank(spark, root).current_txns)
    unpacked.write.mode("overwrite").partitionBy("valid").parquet(out)
    return spark.read.schema(unpacked.schema).parquet(out).where("valid").drop("valid", "txn_raw_json")


def same_day_countries(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.same_day_countries(_bank(spark, root).current_txns)


def same_day_countries_by_card(spark: SparkSession, root: str) -> DataFrame:
    """Cards used in more than two merchant countries on one calendar day."""
    return behaviour.same_day_countries(_bank(spark, root).current_txns, key="card_id")


def risky_merchant_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Transactions at merchants in the high-risk categories."""
    b = _bank(spark, root)
    return behaviour.risky_merchant_transactions(b.current_txns, b.merchants)


def atm_withdrawals(spark: SparkSession, root: str) -> DataFrame:
    """Accounts with more than five cash withdrawals at ATMs."""
    return behaviour.atm_withdrawals(_bank(spark, root).current_txns)


def customer_failed_transactions(spark: SparkSession, root: str) -> DataFrame:
    """Customers with more than five failed transactions over their accounts."""
    b = _bank(spark, root)
    return behaviour.customer_failed_transactions(b.current_txns, b.accounts)


def card_location_hops(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return behaviour.card_location_hops(b.current_txns, b.merchants)


def amount_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Amount spikes over a stored narrow copy of the current amounts, so the
    version ranking runs once although positions read the rows twice."""
    t = _bank(spark, root).current_txns
    narrow = t.where(t["amount"].isNotNull()).select("account_id", "transaction_id", "amount", "txn_timestamp")
    path = scratch_dir(spark, "amounts")
    narrow.write.mode("overwrite").parquet(path)
    return behaviour.amount_spikes(spark.read.parquet(path))


def login_bursts(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.login_bursts(_bank(spark, root).logins)


def refund_bursts(spark: SparkSession, root: str) -> DataFrame:
    return behaviour.refund_bursts(_bank(spark, root).current_txns)


def avg_logins(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return behaviour.avg_logins(b.customers, b.logins)


# Data quality


def duplicate_key_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(_bank(spark, root).all())


def orphan_reference_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_references(_bank(spark, root).all())


def missing_required_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.missing_required(_bank(spark, root).all())


def invalid_value_check(spark: SparkSession, root: str) -> DataFrame:
    return quality.invalid_values(_bank(spark, root).all())


def validate_bank_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the four checks, write each one's violation rows under ``out`` and
    report violations per table and check (read back from the written rows)."""
    out = out or scratch_dir(spark, "quality")
    written = {}
    for name, rows in quality.run_checks(_bank(spark, root).all()).items():
        path = f"{out}/{name}"
        rows.write.mode("overwrite").parquet(path)
        written[name] = spark.read.parquet(path)
    return quality.violation_counts(written)


# Analyst tables and profiles


def enrich_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the enriched table by transaction date to ``out``/enriched_txns and return it."""
    b = _bank(spark, root)
    enriched = summaries.enrich_transactions(b.current_txns, b.accounts, b.cards, b.merchants)
    out = out or scratch_dir(spark, "enriched")
    written = write_by_date(
        enriched, f"{out}/enriched_txns", "txn_timestamp", sort_by=["account_id", "txn_timestamp"]
    )
    return written.select(*summaries.ENRICHED_COLUMNS)


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return summaries.customer_summary(b.customers, b.accounts, b.current_txns, b.cards, b.logins)


def merchant_summary(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return summaries.merchant_summary(b.merchants, b.current_txns, b.accounts)


def daily_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return summaries.daily_activity_summary(_bank(spark, root).current_txns)


# Rule evaluation and approximate statistics


def rule_precision_vs_labels(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return analytics.rule_precision_vs_labels(b.current_txns, b.transaction_labels)


def alert_precision_by_type(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return analytics.alert_precision_by_type(b.fraud_alerts, b.transaction_labels)


def alert_backlog(spark: SparkSession, root: str) -> DataFrame:
    """Open and investigating alerts per type and age band."""
    return analytics.alert_backlog(_bank(spark, root).fraud_alerts)


def customer_rule_flags(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return analytics.customer_rule_flags(b.current_txns, b.accounts, b.logins, b.fraud_alerts)


def amount_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.amount_quantiles(_bank(spark, root).current_txns)


def approx_merchant_reach(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return analytics.approx_merchant_reach(b.current_txns, b.accounts)


def approx_daily_active_accounts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_daily_active_accounts(_bank(spark, root).txns)


# Loading, layout and maintenance


def preview_rows(spark: SparkSession, root: str) -> DataFrame:
    return contracts.preview(_bank(spark, root).txns, ["transaction_id", "created_at"])


def ingest_transactions(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the transaction feed into ``out``/clean (by date) and ``out``/quarantine."""
    b = _bank(spark, root)
    out = out or scratch_dir(spark, "ingest-transactions")
    return ingest.ingest_transactions(
        b.txns, b.accounts, b.cards, b.merchants, b.branches, f"{out}/clean", f"{out}/quarantine"
    )


def ingest_reference_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the five reference tables into ``out``; report rows read, written, rejected."""
    b = _bank(spark, root)
    out = out or scratch_dir(spark, "ingest-reference")
    names = ("customers", "branches", "accounts", "cards", "merchants")
    raw = {n: contracts.apply_defaults(b.table(n).select(*stored_columns(spark, root, n)), n) for n in names}
    parts = []
    rejected_all = []
    for name, (accepted, rejected) in ingest.clean_reference_tables(raw).items():
        accepted.write.mode("overwrite").parquet(f"{out}/{name}")
        parts.append((name, "rows_read", raw[name]))
        parts.append((name, "rows_written", spark.read.parquet(f"{out}/{name}")))
        rejected_all.append(rejected)
    ingest.union_all(rejected_all).write.mode("overwrite").parquet(f"{out}/_quarantine")
    quarantine = spark.read.parquet(f"{out}/_quarantine")
    for name in names:
        parts.append((name, "rows_rejected", quarantine.where(quarantine["table_name"] == name)))
    return ingest.load_report(parts, ["rows_read", "rows_written", "rows_rejected"])


def ingest_activity_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load logins, transfers, alerts and labels into ``out``; report the counts."""
    b = _bank(spark, root)
    out = out or scratch_dir(spark, "ingest-activity")
    names = ("logins", "transfers", "fraud_alerts", "transaction_labels")
    raw = {n: b.table(n) for n in names}
    cleaned = ingest.clean_activity_tables(raw, b.customers, b.accounts, b.txns)
    parts = []
    rejected_all = []
    for name, (unique, accepted, rejected) in cleaned.items():
        accepted.write.mode("overwrite").parquet(f"{out}/{name}")
        parts.append((name, "rows_read", raw[name]))
        parts.append((name, "_unique", unique))
        parts.append((name, "rows_written", spark.read.parquet(f"{out}/{name}")))
        rejected_all.append(rejected)
    ingest.union_all(rejected_all).write.mode("overwrite").parquet(f"{out}/_quarantine")
    quarantine = spark.read.parquet(f"{out}/_quarantine")
    for name in names:
        parts.append((name, "rows_rejected", quarantine.where(quarantine["table_name"] == name)))
    report = ingest.load_report(parts, ["rows_read", "_unique", "rows_rejected", "rows_written"])
    return report.select(
        "table_name",
        "rows_read",
        (report["rows_read"] - report["_unique"]).alias("duplicates"),
        "rows_rejected",
        "rows_written",
    )


def write_partitioned_tables(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the feed by date to ``out``/txns, verify the round trip, report per date."""
    out = out or scratch_dir(spark, "txns-by-date")
    return maintenance.write_and_verify(_bank(spark, root).txns, f"{out}/txns")


def apply_customer_updates(spark: SparkSession, root: str, customers_table: str | None = None) -> DataFrame:
    """Merge the change feed into the customer table at ``customers_table``; return the stored table.

    The table starts from the customers under ``root`` when it does not exist yet.
    """
    b = _bank(spark, root)
    customers_table = customers_table or scratch_dir(spark, "customers")
    stored = read_latest(spark, customers_table)
    merged = maintenance.apply_customer_updates(b.customers if stored is None else stored, b.customer_updates)
    return replace_table(merged, customers_table)


def customer_history(spark: SparkSession, root: str, history_table: str | None = None) -> DataFrame:
    """Merge the change feed into the versions of all customers stored at ``history_table``; return them.

    The table starts from the customers under ``root`` when it does not exist yet.
    """
    b = _bank(spark, root)
    history_table = history_table or scratch_dir(spark, "customer-history")
    stored = read_latest(spark, history_table)
    known = maintenance.first_versions(b.customers) if stored is None else stored
    return replace_table(maintenance.extend_history(known, b.customer_updates), history_table)


# Networks


def transfer_network_components(spark: SparkSession, root: str) -> DataFrame:
    return networks.transfer_network_components(_bank(spark, root).transfers)


def shared_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    b = _bank(spark, root)
    return networks.shared_identity_clusters(b.accounts, b.cards, b.logins)


def fraud_money_trail(spark: SparkSession, root: str) -> DataFrame:
    """Accounts that money from confirmed fraud could have reached, and when."""
    b = _bank(spark, root)
    return tracing.money_trail(b.current_txns, b.transaction_labels, b.transfers)


def fraud_training_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the training table of the fraud labels to ``out`` and return it."""
    b = _bank(spark, root)
    out = out or scratch_dir(spark, "training-features")
    history.training_features(b.current_txns, b.transaction_labels, b.logins).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def card_testing(spark: SparkSession, root: str) -> DataFrame:
    """Large card payments that follow several small ones on the same card."""
    return history.card_testing(_bank(spark, root).current_txns)


def common_purchase_points(spark: SparkSession, root: str) -> DataFrame:
    """Merchants where cards were used before fraud struck them."""
    b = _bank(spark, root)
    return history.common_purchase_points(b.current_txns, b.transaction_labels)


def spending_level_shifts(spark: SparkSession, root: str) -> DataFrame:
    """When each account's usual amount changed most, and whether chance could explain it."""
    return history.spending_level_shifts(_bank(spark, root).current_txns)


def customer_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Customer records that probably describe one person."""
    return networks.customer_duplicates(_bank(spark, root).customers)


def rolling_active_customers(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Merge the feed's days into the sketches stored at ``out``; active customers per day, week and month from these."""
    b = _bank(spark, root)
    out = out or scratch_dir(spark, "daily-customers")
    days = replace_table(activity.add_days(read_latest(spark, out), activity.daily_customers(b.txns, b.accounts)), out)
    return activity.rolling_active_customers(days)


def round_trip_transfers(spark: SparkSession, root: str) -> DataFrame:
    """Transfers whose money can be back with its sender within thirty days."""
    return tracing.round_trips(_bank(spark, root).transfers)


def fraud_proximity(spark: SparkSession, root: str) -> DataFrame:
    """How closely transfers tie each account to accounts with confirmed fraud."""
    b = _bank(spark, root)
    return tracing.fraud_proximity(b.current_txns, b.transaction_labels, b.transfers)


# Alerts


def raise_fraud_alerts(spark: SparkSession, root: str, alerts_table: str | None = None) -> DataFrame:
    """Raise new open alerts and append them to the alert table at ``alerts_table``.

    The table starts as a copy of the stored alerts when it does not exist
    yet. Returns the alerts raised by this run; a second run raises none.
    """
    b = _bank(spark, root).materialise_current(
        scratch_dir(spark, "current-txns"),
        ["transaction_id", "account_id", "card_id", "merchant_id", "amount", "txn_timestamp"],
    )
    alerts_table = alerts_table or scratch_dir(spark, "alerts")
    try:
        existing = spark.read.parquet(alerts_table)
    except AnalysisException:
        b.fraud_alerts.write.parquet(alerts_table)
        existing = spark.read.parquet(alerts_table)
    raised = alerts.new_alerts(b.current_txns, b.merchants, existing, scratch_dir(spark, "alert-ids"))
    raised.write.mode("append").parquet(alerts_table)
    return raised


def monthly_alert_run(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Apply the feed month by month to the tables under ``state``; one summary row per month of arrival."""
    return monthly.run_months(_bank(spark, root).txns, state or scratch_dir(spark, "monthly-alerts"))


# Whole report runs


def full_report_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write every view, KPI and rule result under ``out``; row count per result."""
    return report.run_report(spark, root, out or scratch_dir(spark, "report"))


def rule_hits_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write each fraud rule's flagged rows under ``out``; hits per rule."""
    return report.run_rules(spark, root, out or scratch_dir(spark, "rule-hits"))


# Fraud model


def fraud_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Train the fraud model on the labels, save it under ``out``/model and write
    every transaction's score to ``out``/scores; return the scores."""
    out = out or scratch_dir(spark, "fraud-model")
    b = _bank(spark, root).materialise_current(
        f"{out}/current_txns", [c for c in TABLES["txns"].columns if c != "txn_raw_json"]
    )
    return model.fraud_scores(
        b.current_txns, b.transaction_labels, b.accounts, b.cards, b.merchants, f"{out}/model", f"{out}/scores"
    )


# Streaming jobs: each consumes the whole feed available now, then returns its table.


def stream_transactions_ingest(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    feed = monitors.read_feed(spark, root, "txns")
    return monitors.stream_transactions_ingest(feed, state or scratch_dir(spark, "stream-ingest"))


def stream_minute_velocity(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    feed = monitors.read_feed(spark, root, "txns")
    return monitors.stream_minute_velocity(feed, state or scratch_dir(spark, "stream-velocity"))


def stream_daily_outflow(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    feed = monitors.read_feed(spark, root, "txns")
    return monitors.stream_daily_outflow(feed, state or scratch_dir(spark, "stream-outflow"))


def stream_login_bursts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    feed = monitors.read_feed(spark, root, "logins")
    return monitors.stream_login_bursts(feed, state or scratch_dir(spark, "stream-logins"))


def stream_account_alerts(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    feed = monitors.read_feed(spark, root, "txns")
    return monitors.stream_account_alerts(feed, state or scratch_dir(spark, "stream-alerts"))


def stream_same_day_countries(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    feed = monitors.read_feed(spark, root, "txns")
    return monitors.stream_same_day_countries(feed, state or scratch_dir(spark, "stream-countries"))

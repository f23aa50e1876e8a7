"""Rule evaluation, customer roll-ups and approximate statistics.

* ``rule_precision_vs_labels``: how well each transaction-level rule agrees
  with the ground-truth fraud labels;
* ``alert_precision_by_type``: confirmed fraud and false positives per alert
  type;
* ``customer_rule_flags``: which fraud rules flag each customer, directly or
  through an owned account;
* ``amount_quantiles``, ``approx_merchant_reach``,
  ``approx_daily_active_accounts``: sketch-based statistics (quantile
  summaries, HyperLogLog++) whose memory per group is fixed, so they scale to
  any group size where exact answers need a shuffle of every distinct value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import alert_type_name, norm, txn_date
from fraudlens.plans import rules
from fraudlens.plans.sql_fragments import CURRENT_TXNS

TS = "txn_timestamp"


def transaction_rule_flags() -> dict[str, Column]:
    """Row-level conditions of the transaction rules, by rule name."""
    return {
        "large_amounts": F.col("amount") > rules.LARGE_AMOUNT,
        "night_activity": F.hour(TS).between(0, 4),
        "refunds": norm("transaction_type") == "refund",
        "risky_locations": norm("merchant_city").isin(*rules.RISKY_CITIES),
    }


def rule_precision_vs_labels(t: DataFrame, labels: DataFrame) -> DataFrame:
    """Per transaction rule: flagged labelled rows, flagged fraud, precision, recall."""
    known = labels.where(F.col("is_fraud").isNotNull()).select("transaction_id", "is_fraud")
    flags = transaction_rule_flags()
    labelled = t.select("transaction_id", "amount", TS, "transaction_type", "merchant_city").join(
        known, "transaction_id"
    )
    fraud = F.col("is_fraud")
    aggs = [F.count(F.when(fraud, 1)).alias("all_fraud")]
    for name, cond in flags.items():
        hit = F.coalesce(cond, F.lit(False))
        aggs.append(F.count(F.when(hit, 1)).alias(f"{name}__l"))
        aggs.append(F.count(F.when(hit & fraud, 1)).alias(f"{name}__f"))
    totals = labelled.agg(*aggs)
    per_rule = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("rule_name"),
                    F.col(f"{name}__l").alias("flagged_labelled"),
                    F.col(f"{name}__f").alias("flagged_fraud"),
                )
                for name in flags
            ]
        )
    )
    rows = totals.select("all_fraud", per_rule.alias("r")).select("all_fraud", "r.*")
    return rows.select(
        "rule_name",
        "flagged_labelled",
        "flagged_fraud",
        F.when(F.col("flagged_labelled") > 0, F.col("flagged_fraud") / F.col("flagged_labelled")).alias(
            "precision"
        ),
        F.when(F.col("all_fraud") > 0, F.col("flagged_fraud") / F.col("all_fraud")).alias("recall"),
    )


def alert_precision_by_type(alerts: DataFrame, labels: DataFrame) -> DataFrame:
    """Per alert type: alerts, labelled, confirmed fraud and false positives."""
    known = labels.where(F.col("is_fraud").isNotNull()).select("transaction_id", "is_fraud")
    return (
        alerts.select("transaction_id", "alert_type", "alert_status")
        .join(known, "transaction_id", "left")
        .groupBy(alert_type_name("alert_type").alias("alert_type"))
        .agg(
            F.count(F.lit(1)).alias("alerts"),
            F.count("is_fraud").alias("labelled"),
            F.count(F.when(F.col("is_fraud"), 1)).alias("confirmed_fraud"),
            F.count(F.when(norm("alert_status") == "false_positive", 1)).alias("false_positives"),
        )
    )


CUSTOMER_RULES = ("many_ips", "many_devices", "login_failures", "multi_account_logins", "many_logins")
ACCOUNT_RULES = (
    "minute_velocity",
    "failed_transactions",
    "high_outflow",
    "structuring",
    "many_countries",
    "many_withdrawals",
    "high_avg_amount",
    "many_refunds",
    "repeat_alerts",
)


def _flag_names(flags: dict[str, Column]) -> Column:
    """Array of the names whose condition holds (nulls never hold)."""
    return F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in flags.items()]))


def account_rule_hits(t: DataFrame, alerts: DataFrame) -> DataFrame:
    """(account_id, rule_name) for every account rule at its default threshold.

    Seven rules are measures of one grouping of transactions by account, so
    they share a single aggregation (one scan and one shuffle); minute
    velocity groups by (account, minute) and repeat alerts reads the alerts.
    """
    kind = norm("transaction_type")
    amount = F.col("amount")
    per_account = t.groupBy("account_id").agg(
        F.count(F.when(norm("status") == "failed", 1)).alias("failed"),
        F.sum(F.when(kind == "debit", amount)).alias("debits"),
        F.count(F.when(amount < rules.SMALL_AMOUNT, 1)).alias("small"),
        F.count_distinct(norm("merchant_country")).alias("countries"),
        F.count(F.when(kind == "cash_withdrawal", 1)).alias("withdrawals"),
        F.sum(amount).alias("total"),
        F.count(amount).alias("priced"),
        F.count(F.when(kind == "refund", 1)).alias("refunds"),
    )
    flags = {
        "failed_transactions": F.col("failed") > rules.FAILED_TRANSACTIONS_LIMIT,
        "high_outflow": F.col("debits") > rules.HIGH_OUTFLOW_LIMIT,
        "structuring": F.col("small") > rules.STRUCTURING_LIMIT,
        "many_countries": F.col("countries") > rules.MANY_COUNTRIES_LIMIT,
        "many_withdrawals": F.col("withdrawals") > rules.MANY_WITHDRAWALS_LIMIT,
        "high_avg_amount": (F.col("priced") > 0)
        & (F.col("total") > F.col("priced") * F.lit(rules.HIGH_AVG_AMOUNT_LIMIT)),
        "many_refunds": F.col("refunds") > rules.MANY_REFUNDS_LIMIT,
    }
    grouped = per_account.select("account_id", F.explode(_flag_names(flags)).alias("rule_name"))
    velocity = rules.minute_velocity(t).select("account_id", F.lit("minute_velocity").alias("rule_name"))
    repeated = rules.repeat_alerts(alerts).select("account_id", F.lit("repeat_alerts").alias("rule_name"))
    return grouped.unionByName(velocity.distinct()).unionByName(repeated)


def customer_login_rule_hits(logins: DataFrame) -> DataFrame:
    """(customer_id, rule_name) for the five login rules, from one aggregation."""
    per_customer = logins.groupBy("customer_id").agg(
        F.count_distinct(norm("ip_address")).alias("ips"),
        F.count_distinct(norm("device_info")).alias("devices"),
        F.count(F.when(~F.col("success"), 1)).alias("failures"),
        F.count_distinct("account_id").alias("accounts"),
        F.count(F.lit(1)).alias("logins"),
    )
    flags = {
        "many_ips": F.col("ips") > rules.MANY_IPS_LIMIT,
        "many_devices": F.col("devices") > rules.MANY_DEVICES_LIMIT,
        "login_failures": F.col("failures") > rules.LOGIN_FAILURES_LIMIT,
        "multi_account_logins": F.col("accounts") > rules.MULTI_ACCOUNT_LOGINS_LIMIT,
        "many_logins": F.col("logins") > rules.MANY_LOGINS_LIMIT,
    }
    return per_customer.select("customer_id", F.explode(_flag_names(flags)).alias("rule_name"))


def customer_rule_flags(
    t: DataFrame, accounts: DataFrame, logins: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Per flagged customer: the rules flagging them (sorted) and how many.

    Account rules flag the owner of each flagged account; flagged accounts
    that are null or unknown flag no one. Each rule is the one in
    ``fraudlens.plans.rules`` at its default threshold.
    """
    owners = accounts.select("account_id", "customer_id")
    through_accounts = account_rule_hits(t, alerts).join(owners, "account_id").select("customer_id", "rule_name")
    hits = customer_login_rule_hits(logins).unionByName(through_accounts)
    return (
        hits.groupBy("customer_id")
        .agg(F.array_sort(F.collect_set("rule_name")).alias("rule_names"))
        .select("customer_id", F.size("rule_names").cast("bigint").alias("rules_hit"), "rule_names")
    )


def amount_quantiles(t: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 amounts per transaction type, exact counts.

    The rank error of a quantile summary is at most 1/accuracy of the group.
    """
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        t.groupBy(norm("transaction_type").alias("transaction_type"))
        .agg(F.count("amount").alias("amount_count"), q.alias("q"))
        .select(
            "transaction_type",
            "amount_count",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p90"),
            F.col("q")[2].alias("p99"),
        )
    )


def approx_merchant_reach(t: DataFrame, accounts: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct customers per merchant (null merchant is one row).

    A sketch has 2^``precision`` registers at most, for a standard error of 0.7%. It starts as a short list, so the
    many merchants with few customers take little memory.
    """
    pairs = t.select("merchant_id", "account_id").distinct()
    return (
        pairs.join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("merchant_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", precision)).cast("double").alias("approx_customers"))
    )


def approx_daily_active_accounts(txns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct accounts transacting per day, over every feed row."""
    return txns.groupBy(txn_date(TS).alias("txn_date")).agg(
        F.approx_count_distinct("account_id", rsd).cast("double").alias("approx_accounts")
    )


RULE_PRECISION_VS_LABELS_SQL = f"""WITH {CURRENT_TXNS},
l AS (SELECT t.*, x.is_fraud FROM t JOIN transaction_labels x ON t.transaction_id = x.transaction_id
      WHERE x.is_fraud IS NOT NULL),
f AS (
  SELECT 'large_amounts' AS rule_name, coalesce(amount > 50000, false) AS hit, is_fraud FROM l
  UNION ALL SELECT 'night_activity', hour(txn_timestamp) BETWEEN 0 AND 4, is_fraud FROM l
  UNION ALL SELECT 'refunds', coalesce(lower(trim(transaction_type)) = 'refund', false), is_fraud FROM l
  UNION ALL SELECT 'risky_locations', coalesce(lower(trim(merchant_city)) IN ('unknown', 'outside india'), false), is_fraud FROM l
),
a AS (SELECT count(*) FILTER (WHERE is_fraud) AS all_fraud FROM l)
SELECT rule_name, count(*) FILTER (WHERE hit) AS flagged_labelled,
  count(*) FILTER (WHERE hit AND is_fraud) AS flagged_fraud,
  CASE WHEN count(*) FILTER (WHERE hit) > 0
    THEN (count(*) FILTER (WHERE hit AND is_fraud))::DOUBLE / count(*) FILTER (WHERE hit) END AS precision,
  CASE WHEN max(a.all_fraud) > 0 THEN (count(*) FILTER (WHERE hit AND is_fraud))::DOUBLE / max(a.all_fraud) END AS recall
FROM f, a GROUP BY rule_name"""

ALERT_PRECISION_BY_TYPE_SQL = """SELECT
  CASE lower(trim(f.alert_type)) WHEN 'amount' THEN 'suspicious_amount' WHEN 'geo' THEN 'geo_anomaly'
    ELSE lower(trim(f.alert_type)) END AS alert_type,
  count(*) AS alerts, count(x.is_fraud) AS labelled,
  count(*) FILTER (WHERE x.is_fraud) AS confirmed_fraud,
  count(*) FILTER (WHERE lower(trim(f.alert_status)) = 'false_positive') AS false_positives
FROM fraud_alerts f LEFT JOIN (SELECT * FROM transaction_labels WHERE is_fraud IS NOT NULL) x
  ON f.transaction_id = x.transaction_id
GROUP BY 1"""


def _customer_rule_flags_sql() -> str:
    parts = [
        f"SELECT customer_id, '{name}' AS rule_name FROM ({getattr(rules, name.upper() + '_SQL')})"
        for name in CUSTOMER_RULES
    ]
    parts += [
        f"SELECT a.customer_id, '{name}' AS rule_name FROM ({getattr(rules, name.upper() + '_SQL')}) r "
        "JOIN accounts a ON r.account_id = a.account_id"
        for name in ACCOUNT_RULES
    ]
    hits = "\nUNION ALL\n".join(parts)
    return f"""SELECT customer_id, CAST(count(DISTINCT rule_name) AS BIGINT) AS rules_hit,
  list_sort(list(DISTINCT rule_name)) AS rule_names
FROM ({hits}) GROUP BY customer_id"""


CUSTOMER_RULE_FLAGS_SQL = _customer_rule_flags_sql()


# Age bands of open alerts, in days since the alert was raised: upper bounds.
BACKLOG_BANDS = (("under_1_day", 1), ("1_to_7_days", 7), ("7_to_30_days", 30))
OLDEST_BAND = "30_days_or_more"


def alert_backlog(alerts: DataFrame, as_of=None) -> DataFrame:
    """Open and investigating alerts per type and age band, for investigator workload.

    Age is counted from ``created_at`` to ``as_of`` (by default the newest
    alert's ``created_at``, read from the table as one value). Types are
    trimmed and lower-cased with older names mapped to current ones.
    """
    if as_of is None:
        as_of = alerts.agg(F.max("created_at")).first()[0]
    pending = alerts.where(norm("alert_status").isin("open", "investigating"))
    age_us = F.unix_micros(F.lit(as_of).cast("timestamp")) - F.unix_micros("created_at")
    band = F.lit(OLDEST_BAND)
    for name, upper in reversed(BACKLOG_BANDS):
        band = F.when(age_us < upper * 86_400_000_000, F.lit(name)).otherwise(band)
    return pending.groupBy(
        alert_type_name("alert_type").alias("alert_type"),
        F.when(F.col("created_at").isNull(), F.lit(None)).otherwise(band).alias("age_band"),
    ).agg(
        F.count(F.lit(1)).alias("alerts"),
        F.count(F.when(norm("alert_status") == "investigating", 1)).alias("investigating"),
    )


ALERT_BACKLOG_SQL = """WITH a AS (
  SELECT *, (epoch_us((SELECT max(created_at) FROM fraud_alerts)) - epoch_us(created_at)) / 86400000000 AS age
  FROM fraud_alerts WHERE lower(trim(alert_status)) IN ('open', 'investigating')
)
SELECT CASE lower(trim(alert_type)) WHEN 'amount' THEN 'suspicious_amount' WHEN 'geo' THEN 'geo_anomaly'
    ELSE lower(trim(alert_type)) END AS alert_type,
  CASE WHEN created_at IS NULL THEN NULL WHEN age < 1 THEN 'under_1_day' WHEN age < 7 THEN '1_to_7_days'
    WHEN age < 30 THEN '7_to_30_days' ELSE '30_days_or_more' END AS age_band,
  count(*) AS alerts, count(*) FILTER (WHERE lower(trim(alert_status)) = 'investigating') AS investigating
FROM a GROUP BY 1, 2"""

"""Turning rule hits into fraud alerts.

Three detectors raise alerts of the three named types: a large amount
(``suspicious_amount``), a card used in another city minutes after its last
use (``geo_anomaly``) and an account with more than ten transactions within
five minutes (``velocity``, which has no single transaction). A hit already
alerted — same type (older names included), account and transaction, nulls
matching nulls — is skipped, so running the job again raises nothing new.
New alerts are numbered after the largest stored alert id in a fixed order.

``account_alerts`` makes one case of an account's large amounts that follow each
other within a quiet time. Those of one calendar day always belong together, so
it works on one row per account and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import alert_type_name, txn_date
from fraudlens.functions.decimals import money_sum
from fraudlens.plans import behaviour, contracts, rules
from fraudlens.schemas import SCORE, TABLES

RAISED_AT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def alert_hits(t: DataFrame, merchants: DataFrame) -> DataFrame:
    """(alert_type, account_id, transaction_id) for every detector hit."""
    amounts = rules.large_amounts(t).select(
        F.lit("suspicious_amount").alias("alert_type"), "account_id", "transaction_id"
    )
    hops = behaviour.card_location_hops(t, merchants).select(
        F.lit("geo_anomaly").alias("alert_type"), "account_id", "transaction_id"
    )
    velocity = behaviour.rolling_velocity(t).select(
        F.lit("velocity").alias("alert_type"),
        "account_id",
        F.lit(None).cast("bigint").alias("transaction_id"),
    )
    return amounts.unionByName(hops).unionByName(velocity).distinct()


def new_alerts(
    t: DataFrame,
    merchants: DataFrame,
    existing: DataFrame,
    scratch: str,
    as_of: dt.datetime = RAISED_AT,
) -> DataFrame:
    """Open alert rows for hits not yet alerted, numbered after existing ids."""
    known = existing.select(
        alert_type_name("alert_type").alias("k_type"),
        F.col("account_id").alias("k_account"),
        F.col("transaction_id").alias("k_txn"),
    )
    hits = alert_hits(t, merchants)
    fresh = hits.join(
        known,
        (hits["alert_type"] == known["k_type"])
        & hits["account_id"].eqNullSafe(known["k_account"])
        & hits["transaction_id"].eqNullSafe(known["k_txn"]),
        "left_anti",
    )
    rows = fresh.select(
        "transaction_id",
        "account_id",
        "alert_type",
        F.lit(None).cast(SCORE).alias("alert_score"),
        F.lit("open").alias("alert_status"),
        F.lit(as_of).alias("created_at"),
        F.lit(None).cast("timestamp").alias("closed_at"),
        F.lit(None).cast("string").alias("investigator"),
        F.lit(None).cast("string").alias("notes"),
    )
    numbered = contracts.assign_ids(
        rows, existing, "alert_id", ["alert_type", "account_id", "transaction_id"], scratch
    )
    return numbered.select(*TABLES["fraud_alerts"].columns)


def alert_days(t: DataFrame, threshold) -> DataFrame:
    """Each account's transactions above ``threshold`` of each day as one row, and a row for the newest transaction of a day."""
    dated = t.withColumn("_day", txn_date("txn_timestamp"))
    hits = dated.where(F.col("amount") > threshold).groupBy("account_id", "_day").agg(
        F.min("txn_timestamp").alias("opened_at"), F.max("txn_timestamp").alias("last_hit_at"),
        F.count(F.lit(1)).alias("hit_count"), money_sum("amount").alias("total_amount"),
    )
    return hits.unionByName(dated.groupBy("_day").agg(F.max("txn_timestamp").alias("newest")), allowMissingColumns=True)


def account_alerts(days: DataFrame, quiet_seconds: int = 86400) -> DataFrame:
    """One row per alert from the rows of ``alert_days``: a day opens a new alert if it begins after a quiet time.

    An alert is closed once any transaction is more than ``quiet_seconds`` later than its last hit.
    """
    if quiet_seconds < 86400:
        raise ValueError("quiet_seconds must be a day or more, since a day's hits are kept as one row")
    quiet = F.make_dt_interval(secs=F.lit(quiet_seconds))
    in_time = Window.partitionBy("account_id").orderBy("opened_at")
    before = F.lag("last_hit_at").over(in_time)
    opens = before.isNull() | (F.col("opened_at") > before + quiet)
    runs = days.where("hit_count > 0").withColumn("_opens", opens.cast("int")).withColumn("_alert", F.sum("_opens").over(in_time))
    alerts = runs.groupBy("account_id", "_alert").agg(
        F.min("opened_at").alias("opened_at"), F.max("last_hit_at").alias("last_hit_at"),
        F.sum("hit_count").alias("hit_count"), money_sum("total_amount").alias("total_amount"),
    )
    closes = F.col("last_hit_at") + quiet
    closed = days.agg(F.max("newest")).scalar() > closes
    return alerts.select(
        "account_id", "opened_at", "last_hit_at", "hit_count", "total_amount",
        F.when(closed, "closed").otherwise("open").alias("alert_status"), F.when(closed, closes).alias("closed_at"),
    )


ACCOUNT_ALERTS_SQL = """WITH t AS (
  SELECT account_id, amount, txn_timestamp FROM txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1
),
hits AS (
  SELECT *, lag(txn_timestamp) OVER (PARTITION BY account_id ORDER BY txn_timestamp) AS before FROM t WHERE amount > 50000
),
runs AS (
  SELECT *, count(*) FILTER (WHERE before IS NULL OR txn_timestamp > before + INTERVAL 86400 SECONDS)
    OVER (PARTITION BY account_id ORDER BY txn_timestamp) AS alert FROM hits
),
alerts AS (
  SELECT account_id, min(txn_timestamp) AS opened_at, max(txn_timestamp) AS last_hit_at, count(*) AS hit_count,
    CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, max(txn_timestamp) + INTERVAL 86400 SECONDS AS closes
  FROM runs GROUP BY account_id, alert
)
SELECT account_id, opened_at, last_hit_at, hit_count, total_amount, CASE WHEN newest > closes THEN 'closed' ELSE 'open' END AS alert_status,
  CASE WHEN newest > closes THEN closes END AS closed_at
FROM alerts, (SELECT max(txn_timestamp) AS newest FROM t)"""


def _raise_sql() -> str:
    return f"""WITH hits AS (
  SELECT DISTINCT * FROM (
    SELECT 'suspicious_amount' AS alert_type, account_id, transaction_id FROM ({rules.LARGE_AMOUNTS_SQL})
    UNION ALL SELECT 'geo_anomaly', account_id, transaction_id FROM ({behaviour.CARD_LOCATION_HOPS_SQL})
    UNION ALL SELECT 'velocity', account_id, CAST(NULL AS BIGINT) FROM ({behaviour.ROLLING_VELOCITY_SQL})
  )
),
known AS (
  SELECT CASE lower(trim(alert_type)) WHEN 'amount' THEN 'suspicious_amount' WHEN 'geo' THEN 'geo_anomaly'
    ELSE lower(trim(alert_type)) END AS k_type, account_id AS k_account, transaction_id AS k_txn
  FROM fraud_alerts
),
fresh AS (
  SELECT * FROM hits h WHERE NOT EXISTS (
    SELECT 1 FROM known k WHERE k.k_type = h.alert_type
      AND k.k_account IS NOT DISTINCT FROM h.account_id AND k.k_txn IS NOT DISTINCT FROM h.transaction_id)
)
SELECT (SELECT max(alert_id) FROM fraud_alerts) + row_number() OVER (
    ORDER BY alert_type NULLS FIRST, account_id NULLS FIRST, transaction_id NULLS FIRST) AS alert_id,
  transaction_id, account_id, alert_type, CAST(NULL AS DECIMAL(5,2)) AS alert_score, 'open' AS alert_status,
  TIMESTAMPTZ '2024-07-01 00:00:00+00' AS created_at, CAST(NULL AS TIMESTAMPTZ) AS closed_at,
  CAST(NULL AS VARCHAR) AS investigator, CAST(NULL AS VARCHAR) AS notes
FROM fresh"""


RAISE_FRAUD_ALERTS_SQL = _raise_sql()

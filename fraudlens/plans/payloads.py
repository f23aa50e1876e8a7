"""The raw payload of each transaction as typed columns, checked against the transaction itself."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import norm
from fraudlens.functions.columns import is_json
from fraudlens.plans.sql_fragments import CURRENT_TXNS

PAYLOAD = (
    "rrn string, amount string, type string, channel string, device struct<os: string, app: string>, "
    "geo struct<lat: double, lon: double>, risk struct<score: double>"
)


def unpack_payloads(t: DataFrame) -> DataFrame:
    """One row per transaction with a payload.

    ``valid`` says whether the payload is JSON. If so, its members are in typed
    columns (null where absent), and three flags mark where amount, type and channel
    differ from the transaction's. If not, the payload stays in ``txn_raw_json``.
    """
    p = lambda c: F.col(f"_p.{c}")
    differs = lambda a, b: F.coalesce(a != b, F.lit(False))
    parsed = t.where(F.col("txn_raw_json").isNotNull()).withColumns(
        {"valid": is_json(F.col("txn_raw_json")), "_p": F.from_json("txn_raw_json", PAYLOAD)}
    )
    amount = p("amount").try_cast("decimal(18,2)")
    return parsed.select(
        "transaction_id",
        p("rrn").alias("rrn"),
        amount.alias("payload_amount"),
        p("type").alias("payload_type"),
        p("channel").alias("payload_channel"),
        p("device.os").alias("device_os"),
        p("device.app").alias("device_app"),
        p("geo.lat").alias("geo_lat"),
        p("geo.lon").alias("geo_lon"),
        p("risk.score").alias("risk_score"),
        differs(amount, F.col("amount")).alias("amount_differs"),
        differs(norm(p("type")), norm("transaction_type")).alias("type_differs"),
        differs(norm(p("channel")), norm("channel")).alias("channel_differs"),
        F.when(~F.col("valid"), F.col("txn_raw_json")).alias("txn_raw_json"),
        "valid",
    )


UNPACK_TXN_PAYLOADS_SQL = f"""WITH {CURRENT_TXNS}, p AS (
  SELECT transaction_id, amount, lower(trim(transaction_type)) AS kind, lower(trim(channel)) AS way, CAST(txn_raw_json AS JSON) AS j
  FROM t WHERE CASE WHEN json_valid(txn_raw_json) THEN true ELSE false END
), u AS (
  SELECT *, j->>'$.rrn' AS rrn, TRY_CAST(j->>'$.amount' AS DECIMAL(18,2)) AS payload_amount, j->>'$.type' AS payload_type,
    j->>'$.channel' AS payload_channel, j->>'$.device.os' AS device_os, j->>'$.device.app' AS device_app,
    TRY_CAST(j->>'$.geo.lat' AS DOUBLE) AS geo_lat, TRY_CAST(j->>'$.geo.lon' AS DOUBLE) AS geo_lon,
    TRY_CAST(j->>'$.risk.score' AS DOUBLE) AS risk_score
  FROM p
)
SELECT transaction_id, rrn, payload_amount, payload_type, payload_channel, device_os, device_app, geo_lat, geo_lon, risk_score,
  coalesce(payload_amount <> amount, false) AS amount_differs, coalesce(lower(trim(payload_type)) <> kind, false) AS type_differs,
  coalesce(lower(trim(payload_channel)) <> way, false) AS channel_differs
FROM u"""

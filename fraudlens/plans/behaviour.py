"""Behavioural checks: the rules as their descriptions state them.

The classic rules approximate several questions coarsely (a calendar minute
for "five minutes", lifetime totals for "in a day", a card's whole history
for "two places within fifteen minutes"). These checks answer the stated
questions directly, beside the classic rules:

* ``rolling_velocity``: more than ten transactions within any five minutes;
* ``daily_outflow``: debits above 100,000 within one calendar day;
* ``same_day_countries``: more than two merchant countries in one day;
* ``card_location_hops``: consecutive card uses in different cities under
  fifteen minutes apart;
* ``amount_spikes``: an amount more than five times the account's recent mean;
* ``login_bursts`` and ``refund_bursts``: more than twenty logins in an hour,
  more than three refunds in a day;
* ``avg_logins``: the mean number of login attempts per customer.

Trailing windows are (t - span, t], with events at equal times counted
together. All per-entity windows run over skew-safe slices
(``fraudlens.operators.sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import int_div, norm, txn_date
from fraudlens.functions.decimals import MEAN_TYPE, money_sum
from fraudlens.operators import sequence
from fraudlens.plans import kpis, rules
from fraudlens.plans.sql_fragments import CURRENT_TXNS

TS = "txn_timestamp"
EARTH_RADIUS_KM = 6371


def rolling_velocity(t: DataFrame, seconds: int = 300, threshold: int = 10) -> DataFrame:
    """Accounts with more than ``threshold`` transactions within ``seconds``."""
    counted = sequence.trailing_counts(t.select("account_id", TS), ["account_id"], TS, seconds)
    return sequence.breaches(counted, ["account_id"], TS, threshold)


def daily_outflow(t: DataFrame, threshold=100000) -> DataFrame:
    """(account, day) pairs whose debits total more than ``threshold``."""
    return (
        t.where(norm("transaction_type") == "debit")
        .groupBy("account_id", txn_date(TS).alias("txn_date"))
        .agg(money_sum("amount").alias("total_out"))
        .where(F.col("total_out") > threshold)
    )


def daily_balance_drop(t: DataFrame, accounts: DataFrame, share: float = 0.5) -> DataFrame:
    """(account, day) pairs whose debits total more than ``share`` of the account's stored balance."""
    held = accounts.where(F.col("balance") > 0).select("account_id", "balance")
    return daily_outflow(t, 0).join(held, "account_id").where(F.col("total_out") > F.col("balance") * F.lit(share).cast("decimal(4,2)"))


def refund_outliers(t: DataFrame, least: int = 3, share: float = 0.5) -> DataFrame:
    """Accounts and merchants with more than ``least`` refunds that total more than ``share`` of their purchases.

    Totals are first taken per account and merchant, so the feed is shuffled once
    and a busy merchant is summed from its accounts' totals.
    """
    kind = norm("transaction_type")
    zero = F.lit(0).cast("decimal(28,2)")
    total = lambda c, when: F.sum(F.when(when, F.col(c)))
    pairs = (
        t.where(kind.isin("refund", "debit", "payment"))
        .groupBy("account_id", "merchant_id")
        .agg(
            F.count_if(kind == "refund").alias("n"),
            total("amount", kind == "refund").cast("decimal(28,2)").alias("refunded"),
            total("amount", kind != "refund").cast("decimal(28,2)").alias("spent"),
        )
    )
    parties = pairs.select(F.inline(F.array(
        F.struct(F.lit("account").alias("party_type"), F.col("account_id").alias("party_id")),
        F.struct(F.lit("merchant").alias("party_type"), F.col("merchant_id").alias("party_id")),
    )), "n", "refunded", "spent")
    return (
        parties.where((F.col("party_type") == "account") | F.col("party_id").isNotNull())
        .groupBy("party_type", "party_id")
        .agg(
            F.sum("n").alias("refund_count"),
            F.coalesce(F.sum("refunded").cast("decimal(28,2)"), zero).alias("refund_total"),
            F.coalesce(F.sum("spent").cast("decimal(28,2)"), zero).alias("purchase_total"),
        )
        .where((F.col("refund_count") > least) & (F.col("refund_total") > F.col("purchase_total") * F.lit(share).cast("decimal(4,2)")))
    )


def same_day_countries(t: DataFrame, key: str = "account_id", threshold: int = 2) -> DataFrame:
    """(entity, day) pairs with more than ``threshold`` merchant countries.

    ``key='card_id'`` gives the per-card form; rows without that entity are
    dropped.
    """
    rows = t if key == "account_id" else t.where(F.col(key).isNotNull())
    return (
        rows.groupBy(key, txn_date(TS).alias("txn_date"))
        .agg(F.count_distinct(norm("merchant_country")).alias("country_count"))
        .where(F.col("country_count") > threshold)
    )


def _successive_uses(located: DataFrame, span: int, place: list[str]) -> DataFrame:
    """Each located card use with the one before, if less than ``span`` seconds earlier.

    Uses are ordered by time, then transaction id. ``place`` columns of the earlier use get the prefix prev_.
    """
    expanded, part = sequence.time_sliced(located, ["card_id"], TS, span)
    w = part.orderBy(sequence.MICROS, "transaction_id")
    before = {f"prev_{c}": F.lag(c).over(w) for c in ("transaction_id", sequence.MICROS, *place)}
    gap_us = F.col(sequence.MICROS) - F.col(f"prev_{sequence.MICROS}")
    return (
        expanded.withColumns(before)
        .where(~F.col(sequence.CONTEXT) & F.col("prev_transaction_id").isNotNull() & (gap_us < span * 1_000_000))
        .withColumn("gap_seconds", int_div(gap_us, 1_000_000))
    )


def _card_uses(t: DataFrame) -> DataFrame:
    return t.where(F.col("card_id").isNotNull() & F.col("merchant_id").isNotNull()).select(
        "card_id", "account_id", "transaction_id", "merchant_id", TS
    )


def card_location_hops(t: DataFrame, merchants: DataFrame, minutes: int = 15) -> DataFrame:
    """Consecutive located uses of one card in different cities under ``minutes`` apart.

    A use is located when its merchant is known and has a city.
    """
    cities = merchants.where(F.col("city").isNotNull()).select("merchant_id", norm("city").alias("city"))
    uses = _successive_uses(_card_uses(t).join(cities, "merchant_id"), minutes * 60, ["city"])
    return uses.where(F.col("city") != F.col("prev_city")).select(
        "card_id", "account_id", "transaction_id", "prev_transaction_id", "prev_city", "city", "gap_seconds"
    )


def card_location_hops_by_distance(t: DataFrame, locations: DataFrame, minutes: int = 15, km: float = 50) -> DataFrame:
    """Consecutive located uses of one card more than ``km`` kilometres and under ``minutes`` apart.

    A use is located when its merchant has valid coordinates. Distances are along
    great circles of a sphere with the earth's mean radius.
    """
    placed = locations.where(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)).select(
        "merchant_id", "latitude", "longitude"
    )
    uses = _successive_uses(_card_uses(t).join(placed, "merchant_id"), minutes * 60, ["latitude", "longitude"])
    half = lambda c: F.sin(F.radians(F.col(c) - F.col(f"prev_{c}")) / 2)
    across = F.cos(F.radians("latitude")) * F.cos(F.radians("prev_latitude")) * half("longitude") * half("longitude")
    chord = half("latitude") * half("latitude") + across
    distance = 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(F.lit(1.0), chord)))
    return uses.withColumn("distance_km", distance).where(F.col("distance_km") > km).select(
        "card_id", "account_id", "transaction_id", "prev_transaction_id", "gap_seconds", "distance_km"
    )


def account_takeover_signals(t: DataFrame, logins: DataFrame, seconds: int = 86400) -> DataFrame:
    """Transactions within ``seconds`` of a successful login from a device or address new to its customer.

    A transaction belongs to the latest successful login that names its account.
    What a customer's first login uses isn't new.
    """
    entered = logins.where("success").select(
        "login_id", "customer_id", "account_id", "login_time", norm("device_info").alias("device"), norm("ip_address").alias("ip")
    )
    begun = entered.groupBy("customer_id").agg(F.min("login_time").alias("_begun"))
    trail = entered.join(begun, "customer_id")
    for value in ("device", "ip"):
        seen = entered.where(F.col(value).isNotNull()).groupBy("customer_id", value).agg(F.min("login_time").alias("_seen"))
        new = (F.col("_seen") == F.col("login_time")) & (F.col("_begun") < F.col("login_time"))
        trail = trail.join(seen, ["customer_id", value], "left").withColumn(f"new_{value}", F.coalesce(new, F.lit(False))).drop("_seen")
    login = F.struct("login_id", "customer_id", "login_time", "new_device", "new_ip")
    events = trail.where(F.col("account_id").isNotNull()).select(
        "account_id", F.col("login_time").alias(TS), "login_id", login.alias("login")
    ).unionByName(
        t.where(F.col("account_id").isNotNull()).select("account_id", TS, "transaction_id", "amount"), allowMissingColumns=True
    )
    # One second more than the span, as a login right at its start counts.
    expanded, part = sequence.time_sliced(events, ["account_id"], TS, seconds + 1)
    so_far = part.orderBy(sequence.MICROS, F.col("login").isNull(), "login_id").rowsBetween(Window.unboundedPreceding, 0)
    followed = expanded.withColumn("last", F.last("login", ignorenulls=True).over(so_far)).where(
        ~F.col(sequence.CONTEXT) & F.col("login").isNull() & (F.col("last.new_device") | F.col("last.new_ip"))
    )
    recent = F.timestamp_diff("MICROSECOND", F.col("last.login_time"), F.col(TS)) <= seconds * 1_000_000
    return followed.where(recent).select(
        "transaction_id", "account_id", "amount", "last.login_id", "last.customer_id", "last.new_device", "last.new_ip"
    )


def amount_spikes(
    t: DataFrame, factor=5, history: int = 20, min_history: int = 5, rows_per_slice: int = 100_000
) -> DataFrame:
    """Transactions above ``factor`` times the mean of the account's previous amounts.

    The baseline is the exact mean of up to ``history`` preceding amounts (by
    time, then id), and at least ``min_history`` of them must exist.
    """
    rows = t.where(F.col("amount").isNotNull()).select("account_id", "transaction_id", "amount", TS)
    expanded, w = sequence.row_sliced(
        rows, ["account_id"], [TS, "transaction_id"], TS, history, rows_per_slice
    )
    frame = w.rowsBetween(-history, -1)
    scored = (
        expanded.withColumn("_base_sum", F.sum("amount").over(frame))
        .withColumn("_base_n", F.count("amount").over(frame))
        .where(~F.col(sequence.CONTEXT) & (F.col("_base_n") >= min_history))
    )
    # amount > factor * (sum / n), compared exactly as amount * n > factor * sum.
    spike = F.col("amount") * F.col("_base_n") > F.lit(factor) * F.col("_base_sum")
    baseline = (F.col("_base_sum").cast("decimal(28,2)") / F.col("_base_n").cast("decimal(20,0)")).cast(
        MEAN_TYPE
    )
    return scored.where(spike).select(
        "account_id", "transaction_id", "amount", baseline.alias("baseline_amount")
    )


def login_bursts(logins: DataFrame, seconds: int = 3600, threshold: int = 20) -> DataFrame:
    """Customers with more than ``threshold`` logins within ``seconds``."""
    counted = sequence.trailing_counts(
        logins.select("customer_id", "login_time"), ["customer_id"], "login_time", seconds
    )
    return sequence.breaches(counted, ["customer_id"], "login_time", threshold)


def refund_bursts(t: DataFrame, seconds: int = 86400, threshold: int = 3) -> DataFrame:
    """Accounts with more than ``threshold`` refunds within ``seconds``."""
    refunds = t.where(norm("transaction_type") == "refund").select("account_id", TS)
    counted = sequence.trailing_counts(refunds, ["account_id"], TS, seconds)
    return sequence.breaches(counted, ["account_id"], TS, threshold)


def avg_logins(customers: DataFrame, logins: DataFrame) -> DataFrame:
    """Mean login attempts per customer, over customers with any; one row."""
    per_customer = kpis.customer_logins(customers, logins)
    return per_customer.agg(
        (F.sum("total_logins").cast("double") / F.count(F.lit(1)).cast("double")).alias("avg_logins")
    )


def risky_merchant_transactions(
    t: DataFrame, merchants: DataFrame, codes=None
) -> DataFrame:
    """Transactions made at merchants in the high-risk categories.

    The classic rule lists the risky merchants themselves; this lists the
    payments that involve them.
    """
    codes = codes or rules.RISKY_CATEGORY_CODES
    risky = rules.risky_merchants(merchants, codes).select("merchant_id")
    return t.join(risky, "merchant_id", "left_semi").select(*t.columns)


def atm_withdrawals(t: DataFrame, threshold: int = 5) -> DataFrame:
    """Accounts with more than ``threshold`` cash withdrawals at ATMs."""
    atm = t.where((norm("transaction_type") == "cash_withdrawal") & (norm("channel") == "atm"))
    return rules.flag_groups(atm, ["account_id"], F.count(F.lit(1)), "atm_withdrawals", threshold)


def customer_failed_transactions(t: DataFrame, accounts: DataFrame, threshold: int = 5) -> DataFrame:
    """Customers with more than ``threshold`` failed transactions over their accounts."""
    per_account = t.where(norm("status") == "failed").groupBy("account_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_account.join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id")
        .agg(F.sum("n").alias("failed_txns"))
        .where(F.col("failed_txns") > threshold)
    )


def _trailing_sql(source: str, key: str, ts: str, seconds: int, threshold: int) -> str:
    return f"""c AS (
  SELECT {key}, {ts},
    count(*) OVER (PARTITION BY {key} ORDER BY epoch_us({ts})
      RANGE BETWEEN {seconds * 1_000_000 - 1} PRECEDING AND CURRENT ROW) AS n
  FROM {source}
)
SELECT {key}, max(n) AS peak_count, min({ts}) AS first_breach FROM c WHERE n > {threshold} GROUP BY {key}"""


ROLLING_VELOCITY_SQL = f"""WITH {CURRENT_TXNS}, {_trailing_sql('t', 'account_id', 'txn_timestamp', 300, 10)}"""

DAILY_OUTFLOW_SQL = f"""WITH {CURRENT_TXNS}
SELECT account_id, CAST(txn_timestamp AS DATE) AS txn_date, CAST(sum(amount) AS DECIMAL(28,2)) AS total_out
FROM t WHERE lower(trim(transaction_type)) = 'debit' GROUP BY 1, 2 HAVING sum(amount) > 100000"""

DAILY_BALANCE_DROP_SQL = f"""WITH {CURRENT_TXNS}, o AS (
  SELECT account_id, CAST(txn_timestamp AS DATE) AS txn_date, CAST(sum(amount) AS DECIMAL(28,2)) AS total_out
  FROM t WHERE lower(trim(transaction_type)) = 'debit' GROUP BY 1, 2
)
SELECT account_id, txn_date, total_out, balance FROM o JOIN accounts USING (account_id)
WHERE balance > 0 AND 2 * total_out > balance"""

REFUND_OUTLIERS_SQL = f"""WITH {CURRENT_TXNS}, p AS (
  SELECT 'account' AS party_type, account_id AS party_id, lower(trim(transaction_type)) AS kind, amount FROM t
  UNION ALL
  SELECT 'merchant', merchant_id, lower(trim(transaction_type)), amount FROM t WHERE merchant_id IS NOT NULL
), s AS (
  SELECT party_type, party_id, count(*) FILTER (kind = 'refund') AS refund_count,
    CAST(coalesce(sum(amount) FILTER (kind = 'refund'), 0) AS DECIMAL(28,2)) AS refund_total,
    CAST(coalesce(sum(amount) FILTER (kind IN ('debit', 'payment')), 0) AS DECIMAL(28,2)) AS purchase_total
  FROM p GROUP BY 1, 2
)
SELECT * FROM s WHERE refund_count > 3 AND 2 * refund_total > purchase_total"""

SAME_DAY_COUNTRIES_SQL = f"""WITH {CURRENT_TXNS}
SELECT account_id, CAST(txn_timestamp AS DATE) AS txn_date,
  count(DISTINCT lower(trim(merchant_country))) AS country_count
FROM t GROUP BY 1, 2 HAVING count(DISTINCT lower(trim(merchant_country))) > 2"""

CARD_LOCATION_HOPS_SQL = f"""WITH {CURRENT_TXNS}, u AS (
  SELECT t.card_id, t.account_id, t.transaction_id, t.txn_timestamp, lower(trim(m.city)) AS city
  FROM t JOIN merchants m ON t.merchant_id = m.merchant_id
  WHERE t.card_id IS NOT NULL AND m.city IS NOT NULL
), p AS (
  SELECT *, lag(transaction_id) OVER w AS prev_transaction_id, lag(city) OVER w AS prev_city,
    lag(txn_timestamp) OVER w AS prev_ts
  FROM u WINDOW w AS (PARTITION BY card_id ORDER BY txn_timestamp, transaction_id)
)
SELECT card_id, account_id, transaction_id, prev_transaction_id, prev_city, city,
  CAST(floor((epoch_us(txn_timestamp) - epoch_us(prev_ts)) / 1000000) AS BIGINT) AS gap_seconds
FROM p WHERE prev_transaction_id IS NOT NULL AND city <> prev_city
  AND epoch_us(txn_timestamp) - epoch_us(prev_ts) < 900000000"""

AMOUNT_SPIKES_SQL = f"""WITH {CURRENT_TXNS}, s AS (
  SELECT account_id, transaction_id, amount,
    CAST(sum(amount) OVER w * 100 AS HUGEINT) AS c, count(amount) OVER w AS n
  FROM t WHERE amount IS NOT NULL
  WINDOW w AS (PARTITION BY account_id ORDER BY txn_timestamp, transaction_id
    ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT account_id, transaction_id, amount,
  CAST(sign(c) * ((abs(c) * 20000 + n) // (2 * n)) AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS baseline_amount
FROM s WHERE n >= 5 AND CAST(amount * 100 AS HUGEINT) * n > 5 * c"""

LOGIN_BURSTS_SQL = f"""WITH {_trailing_sql('logins', 'customer_id', 'login_time', 3600, 20)}"""

REFUND_BURSTS_SQL = f"""WITH {CURRENT_TXNS}, r AS (
  SELECT * FROM t WHERE lower(trim(transaction_type)) = 'refund'
), {_trailing_sql('r', 'account_id', 'txn_timestamp', 86400, 3)}"""

AVG_LOGINS_SQL = """SELECT avg(n) AS avg_logins FROM (
  SELECT l.customer_id, count(*) AS n FROM logins l JOIN customers c ON l.customer_id = c.customer_id
  GROUP BY l.customer_id
)"""

SAME_DAY_COUNTRIES_BY_CARD_SQL = f"""WITH {CURRENT_TXNS}
SELECT card_id, CAST(txn_timestamp AS DATE) AS txn_date,
  count(DISTINCT lower(trim(merchant_country))) AS country_count
FROM t WHERE card_id IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT lower(trim(merchant_country))) > 2"""

RISKY_MERCHANT_TRANSACTIONS_SQL = f"""WITH {CURRENT_TXNS}
SELECT t.* FROM t WHERE t.merchant_id IN (
  SELECT merchant_id FROM merchants WHERE trim(merchant_category_code) IN ('5411', '5814', '4111'))"""

ATM_WITHDRAWALS_SQL = f"""WITH {CURRENT_TXNS}
SELECT account_id, count(*) AS atm_withdrawals FROM t
WHERE lower(trim(transaction_type)) = 'cash_withdrawal' AND lower(trim(channel)) = 'atm'
GROUP BY account_id HAVING count(*) > 5"""

CUSTOMER_FAILED_TRANSACTIONS_SQL = f"""WITH {CURRENT_TXNS}
SELECT a.customer_id, count(*) AS failed_txns FROM t JOIN accounts a ON t.account_id = a.account_id
WHERE lower(trim(t.status)) = 'failed' GROUP BY a.customer_id HAVING count(*) > 5"""

CARD_LOCATION_HOPS_BY_DISTANCE_SQL = f"""WITH {CURRENT_TXNS}, u AS (
  SELECT t.card_id, t.account_id, t.transaction_id, t.txn_timestamp, radians(latitude) AS lat, radians(longitude) AS lon
  FROM t JOIN merchant_locations USING (merchant_id)
  WHERE t.card_id IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), p AS (
  SELECT *, lag(transaction_id) OVER w AS prev_transaction_id, lag(lat) OVER w AS lat0, lag(lon) OVER w AS lon0,
    epoch_us(txn_timestamp) - epoch_us(lag(txn_timestamp) OVER w) AS gap
  FROM u WINDOW w AS (PARTITION BY card_id ORDER BY txn_timestamp, transaction_id)
), d AS (
  SELECT *, 12742 * asin(sqrt(least(1, sin((lat - lat0) / 2) ** 2 + cos(lat) * cos(lat0) * sin((lon - lon0) / 2) ** 2))) AS distance_km
  FROM p WHERE gap < 900000000
)
SELECT card_id, account_id, transaction_id, prev_transaction_id, gap // 1000000 AS gap_seconds, distance_km
FROM d WHERE distance_km > 50"""

ACCOUNT_TAKEOVER_SIGNALS_SQL = f"""WITH {CURRENT_TXNS}, s AS (
  SELECT DISTINCT login_id, customer_id, account_id, login_time, lower(trim(device_info)) AS device, lower(trim(ip_address)) AS ip
  FROM logins WHERE success
), m AS (
  SELECT t.transaction_id, t.account_id, t.amount, s.* EXCLUDE (account_id) FROM t JOIN s ON s.account_id = t.account_id
    AND s.login_time <= t.txn_timestamp AND s.login_time >= t.txn_timestamp - INTERVAL 86400 SECOND
  QUALIFY row_number() OVER (PARTITION BY t.transaction_id ORDER BY s.login_time DESC, s.login_id DESC) = 1
), f AS (
  SELECT transaction_id, account_id, amount, login_id, customer_id,
    EXISTS (FROM s WHERE s.customer_id = m.customer_id AND s.login_time < m.login_time) AS later,
    device IS NOT NULL AND NOT EXISTS (
      FROM s WHERE s.customer_id = m.customer_id AND s.login_time < m.login_time AND s.device = m.device) AS new_device,
    ip IS NOT NULL AND NOT EXISTS (
      FROM s WHERE s.customer_id = m.customer_id AND s.login_time < m.login_time AND s.ip = m.ip) AS new_ip
  FROM m
)
SELECT * EXCLUDE (later) FROM f WHERE later AND (new_device OR new_ip)"""

"""The twenty-five fraud rules.

Twenty rules share one shape: group rows by an entity, measure the group
(a count, a distinct count, a sum, a mean or a time span) and keep groups past
a threshold. ``flag_groups`` is that shape; every threshold is strict and a
null grouping key forms its own group that can be flagged. The other five
rules are row filters.

Thresholds default to the bank's values and can be tuned per call. Distinct
counts are exact. Aggregations run partial-then-final, so a hot account or a
marketplace merchant with a large share of rows costs one partial row per
task before the shuffle. Where a rule joins transactions to a dimension
(merchant exposure, cities per card) the transactions are first reduced to
distinct (entity, join key) pairs, which both shrinks the join and bounds the
null-key group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import epoch_seconds, int_div, norm
from fraudlens.functions.decimals import mean_of
from fraudlens.plans import kpis
from fraudlens.plans.sql_fragments import CURRENT_TXNS, avg6

TS = "txn_timestamp"

# Default thresholds of the rules; every comparison with them is strict.
MINUTE_VELOCITY_LIMIT = 10
LARGE_AMOUNT = 50000
MANY_IPS_LIMIT = 5
MANY_DEVICES_LIMIT = 3
SHARED_IPS_LIMIT = 3
FAILED_TRANSACTIONS_LIMIT = 5
HIGH_OUTFLOW_LIMIT = 100000
STRUCTURING_LIMIT = 20
MANY_COUNTRIES_LIMIT = 2
LOGIN_FAILURES_LIMIT = 5
MULTI_ACCOUNT_LOGINS_LIMIT = 1
REPEAT_ALERTS_LIMIT = 5
MANY_WITHDRAWALS_LIMIT = 5
HIGH_AVG_AMOUNT_LIMIT = 20000
MANY_LOGINS_LIMIT = 20
MANY_REFUNDS_LIMIT = 3
SMALL_AMOUNT = 500
SHORT_SPAN_MINUTES = 15
SHARED_CARDS_LIMIT = 1
MERCHANT_EXPOSURE_LIMIT = 50
CARD_CITIES_LIMIT = 5
MANY_TRANSFERS_LIMIT = 10


def _rows() -> Column:
    """Row count of a group."""
    return F.count(F.lit(1))


def flag_groups(
    df: DataFrame,
    keys: Sequence[str | Column],
    measure: Column,
    name: str,
    threshold,
    drop_null_keys: bool = False,
) -> DataFrame:
    """Groups of ``df`` by ``keys`` whose ``measure`` is strictly above ``threshold``.

    A null key forms its own group unless ``drop_null_keys``.
    """
    groups = df.groupBy(*keys).agg(measure.alias(name)).where(F.col(name) > threshold)
    if drop_null_keys:
        groups = groups.dropna(subset=groups.columns[: len(keys)])
    return groups


def _of_type(t: DataFrame, kind: str) -> DataFrame:
    return t.where(norm("transaction_type") == kind)


def minute_velocity(t: DataFrame, threshold: int = MINUTE_VELOCITY_LIMIT) -> DataFrame:
    """Accounts with more than ``threshold`` transactions in one calendar minute.

    One row per such (account, minute); the window bounds are the first and
    last event times inside the minute.
    """
    minute = int_div(epoch_seconds(TS), 60)
    return (
        t.groupBy("account_id", minute.alias("minute"))
        .agg(
            _rows().alias("txn_count"),
            F.min(TS).alias("window_start"),
            F.max(TS).alias("window_end"),
        )
        .where(F.col("txn_count") > threshold)
        .select("account_id", "txn_count", "window_start", "window_end")
    )


def is_large(threshold=LARGE_AMOUNT) -> Column:
    return F.col("amount") > threshold


def is_at_night(first_hour: int = 0, last_hour: int = 4) -> Column:
    return F.hour(TS).between(first_hour, last_hour)


def large_amounts(t: DataFrame, threshold=LARGE_AMOUNT) -> DataFrame:
    """Transactions with an amount strictly above ``threshold``."""
    return t.where(is_large(threshold))


def night_activity(t: DataFrame, first_hour: int = 0, last_hour: int = 4) -> DataFrame:
    """Transactions whose wall-clock hour lies in [first_hour, last_hour]."""
    return t.where(is_at_night(first_hour, last_hour))


def many_ips(logins: DataFrame, threshold: int = MANY_IPS_LIMIT) -> DataFrame:
    """Customers seen from more than ``threshold`` distinct IP addresses."""
    return flag_groups(logins, ["customer_id"], F.count_distinct(norm("ip_address")), "ip_count", threshold)


def many_devices(logins: DataFrame, threshold: int = MANY_DEVICES_LIMIT) -> DataFrame:
    """Customers seen on more than ``threshold`` distinct devices."""
    return flag_groups(
        logins, ["customer_id"], F.count_distinct(norm("device_info")), "device_count", threshold
    )


def shared_ips(
    logins: DataFrame, threshold: int = SHARED_IPS_LIMIT, drop_null_keys: bool = False
) -> DataFrame:
    """Addresses used by more than ``threshold`` customers; null is one address."""
    return flag_groups(
        logins,
        [norm("ip_address").alias("ip_address")],
        F.count_distinct("customer_id"),
        "different_customers",
        threshold,
        drop_null_keys,
    )


def shared_ip_accounts(logins: DataFrame, threshold: int = SHARED_IPS_LIMIT) -> DataFrame:
    """Addresses used to access more than ``threshold`` accounts, whoever logs in."""
    address = norm("ip_address").alias("ip_address")
    return flag_groups(logins, [address], F.count_distinct("account_id"), "different_accounts", threshold, True)


RISKY_CATEGORY_CODES = ("5411", "5814", "4111")


def risky_merchants(merchants: DataFrame, codes: Sequence[str] = RISKY_CATEGORY_CODES) -> DataFrame:
    """Merchants in high-risk categories (the merchants, not their payments)."""
    return merchants.where(F.trim("merchant_category_code").isin(*codes))


def failed_transactions(t: DataFrame, threshold: int = FAILED_TRANSACTIONS_LIMIT) -> DataFrame:
    """Accounts with more than ``threshold`` failed transactions."""
    failed = t.where(norm("status") == "failed")
    return flag_groups(failed, ["account_id"], _rows(), "failed_txns", threshold)


def high_outflow(accounts: DataFrame, t: DataFrame, threshold=HIGH_OUTFLOW_LIMIT) -> DataFrame:
    """Known accounts whose lifetime debit total exceeds ``threshold``."""
    debits = kpis.account_debits(accounts, t)
    return debits.where(F.col("total_debit") > threshold).select(
        "account_id", F.col("total_debit").alias("total_out")
    )


def structuring(t: DataFrame, below=SMALL_AMOUNT, threshold: int = STRUCTURING_LIMIT) -> DataFrame:
    """Accounts with more than ``threshold`` transactions under ``below``."""
    small = t.where(F.col("amount") < below)
    return flag_groups(small, ["account_id"], _rows(), "txn_count", threshold)


def many_countries(t: DataFrame, threshold: int = MANY_COUNTRIES_LIMIT) -> DataFrame:
    """Accounts that used more than ``threshold`` merchant countries, ever."""
    return flag_groups(
        t, ["account_id"], F.count_distinct(norm("merchant_country")), "country_count", threshold
    )


def short_card_span(t: DataFrame, minutes: int = SHORT_SPAN_MINUTES) -> DataFrame:
    """Cards whose whole history spans under ``minutes`` whole minutes.

    A card used once spans zero and qualifies; cardless rows form one group.
    """
    spans = t.groupBy("card_id").agg(F.min(TS).alias("first_txn"), F.max(TS).alias("last_txn"))
    span = F.timestamp_diff("SECOND", F.col("first_txn"), F.col("last_txn"))
    return spans.where(span < minutes * 60)


def login_failures(logins: DataFrame, threshold: int = LOGIN_FAILURES_LIMIT) -> DataFrame:
    """Customers with more than ``threshold`` failed logins (null is not a failure)."""
    failed = logins.where(~F.col("success"))
    return flag_groups(failed, ["customer_id"], _rows(), "failed_attempts", threshold)


def shared_cards(cards: DataFrame, threshold: int = SHARED_CARDS_LIMIT) -> DataFrame:
    """Card numbers linked to more than ``threshold`` accounts."""
    return flag_groups(
        cards, ["card_number_hash"], F.count_distinct("account_id"), "linked_accounts", threshold
    )


def merchant_exposure(
    t: DataFrame, accounts: DataFrame, threshold: int = MERCHANT_EXPOSURE_LIMIT, drop_null_keys: bool = False
) -> DataFrame:
    """Merchants reached by more than ``threshold`` customers; null merchant is one group."""
    pairs = t.select("account_id", "merchant_id").distinct()
    reached = pairs.join(accounts.select("account_id", "customer_id"), "account_id")
    return flag_groups(
        reached, ["merchant_id"], F.count_distinct("customer_id"), "unique_customers", threshold, drop_null_keys
    )


def refunds(t: DataFrame) -> DataFrame:
    """Every refund, largest first."""
    return _of_type(t, "refund").orderBy(F.col("amount").desc_nulls_last(), "transaction_id")


def multi_account_logins(
    logins: DataFrame, threshold: int = MULTI_ACCOUNT_LOGINS_LIMIT
) -> DataFrame:
    """Customers logging in to more than ``threshold`` accounts."""
    return flag_groups(logins, ["customer_id"], F.count_distinct("account_id"), "total_accounts", threshold)


def repeat_alerts(
    alerts: DataFrame, threshold: int = REPEAT_ALERTS_LIMIT, drop_null_keys: bool = False
) -> DataFrame:
    """Accounts with more than ``threshold`` alerts; null account is one group."""
    return flag_groups(alerts, ["account_id"], _rows(), "total_alerts", threshold, drop_null_keys)


def card_many_cities(
    t: DataFrame, merchants: DataFrame, threshold: int = CARD_CITIES_LIMIT, drop_null_keys: bool = False
) -> DataFrame:
    """Cards used at merchants in more than ``threshold`` cities; cardless rows are one group."""
    pairs = t.select("card_id", "merchant_id").distinct()
    located = pairs.join(merchants.select("merchant_id", "city"), "merchant_id", "left")
    return flag_groups(
        located, ["card_id"], F.count_distinct(norm("city")), "different_cities", threshold, drop_null_keys
    )


def many_transfers(transfers: DataFrame, threshold: int = MANY_TRANSFERS_LIMIT) -> DataFrame:
    """Accounts that sent more than ``threshold`` distinct transfers."""
    return flag_groups(
        transfers, ["from_account"], F.count_distinct("transfer_id"), "transfer_count", threshold
    )


def many_withdrawals(t: DataFrame, threshold: int = MANY_WITHDRAWALS_LIMIT) -> DataFrame:
    """Accounts with more than ``threshold`` cash withdrawals on any channel."""
    return flag_groups(_of_type(t, "cash_withdrawal"), ["account_id"], _rows(), "cash_withdrawals", threshold)


def high_avg_amount(t: DataFrame, threshold=HIGH_AVG_AMOUNT_LIMIT) -> DataFrame:
    """Accounts whose exact lifetime mean amount is above ``threshold``."""
    sums = t.groupBy("account_id").agg(F.sum("amount").alias("s"), F.count("amount").alias("n"))
    exact_above = (F.col("n") > 0) & (F.col("s") > F.col("n") * F.lit(threshold))
    return sums.where(exact_above).select("account_id", mean_of("s", "n").alias("avg_amount"))


RISKY_CITIES = ("unknown", "outside india")


def is_risky_location(cities: Sequence[str] = RISKY_CITIES) -> Column:
    return norm("merchant_city").isin(*[c.lower() for c in cities])


def risky_locations(t: DataFrame, cities: Sequence[str] = RISKY_CITIES) -> DataFrame:
    """Transactions whose own merchant_city is one of ``cities`` (any case)."""
    return t.where(is_risky_location(cities))


def many_logins(logins: DataFrame, threshold: int = MANY_LOGINS_LIMIT) -> DataFrame:
    """Customers with more than ``threshold`` logins, ever."""
    return flag_groups(logins, ["customer_id"], _rows(), "total_logins", threshold)


def many_refunds(t: DataFrame, threshold: int = MANY_REFUNDS_LIMIT) -> DataFrame:
    """Accounts with more than ``threshold`` refunds, ever."""
    return flag_groups(_of_type(t, "refund"), ["account_id"], _rows(), "refund_count", threshold)


# Reference SQL (DuckDB) for each rule, over the raw tables.

TXN_COLS = (
    "transaction_id, account_id, related_account_id, card_id, merchant_id, branch_id, "
    "transaction_type, amount, currency, order_id, status, channel, txn_timestamp, created_at, "
    "merchant_city, merchant_country, txn_raw_json"
)

MINUTE_VELOCITY_SQL = f"""WITH {CURRENT_TXNS}
SELECT account_id, count(*) AS txn_count, min(txn_timestamp) AS window_start, max(txn_timestamp) AS window_end
FROM t GROUP BY account_id, date_trunc('minute', txn_timestamp) HAVING count(*) > 10"""

LARGE_AMOUNTS_SQL = f"""WITH {CURRENT_TXNS}
SELECT {TXN_COLS} FROM t WHERE amount > 50000"""

NIGHT_ACTIVITY_SQL = f"""WITH {CURRENT_TXNS}
SELECT {TXN_COLS} FROM t WHERE hour(txn_timestamp) BETWEEN 0 AND 4"""

MANY_IPS_SQL = """SELECT customer_id, count(DISTINCT lower(trim(ip_address))) AS ip_count
FROM logins GROUP BY customer_id HAVING count(DISTINCT lower(trim(ip_address))) > 5"""

MANY_DEVICES_SQL = """SELECT customer_id, count(DISTINCT lower(trim(device_info))) AS device_count
FROM logins GROUP BY customer_id HAVING count(DISTINCT lower(trim(device_info))) > 3"""

SHARED_IPS_SQL = """SELECT lower(trim(ip_address)) AS ip_address, count(DISTINCT customer_id) AS different_customers
FROM logins GROUP BY 1 HAVING count(DISTINCT customer_id) > 3"""

RISKY_MERCHANTS_SQL = """SELECT merchant_id, merchant_name, merchant_category_code, city, country, created_at
FROM merchants WHERE trim(merchant_category_code) IN ('5411', '5814', '4111')"""

FAILED_TRANSACTIONS_SQL = f"""WITH {CURRENT_TXNS}
SELECT account_id, count(*) AS failed_txns FROM t WHERE lower(trim(status)) = 'failed'
GROUP BY account_id HAVING count(*) > 5"""

HIGH_OUTFLOW_SQL = f"""WITH {CURRENT_TXNS}
SELECT a.account_id, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_out
FROM t JOIN accounts a ON t.account_id = a.account_id
WHERE lower(trim(t.transaction_type)) = 'debit'
GROUP BY a.account_id HAVING sum(t.amount) > 100000"""

STRUCTURING_SQL = f"""WITH {CURRENT_TXNS}
SELECT account_id, count(*) AS txn_count FROM t WHERE amount < 500
GROUP BY account_id HAVING count(*) > 20"""

MANY_COUNTRIES_SQL = f"""WITH {CURRENT_TXNS}
SELECT account_id, count(DISTINCT lower(trim(merchant_country))) AS country_count FROM t
GROUP BY account_id HAVING count(DISTINCT lower(trim(merchant_country))) > 2"""

SHORT_CARD_SPAN_SQL = f"""WITH {CURRENT_TXNS}
SELECT card_id, min(txn_timestamp) AS first_txn, max(txn_timestamp) AS last_txn FROM t
GROUP BY card_id HAVING epoch(max(txn_timestamp)) - epoch(min(txn_timestamp)) < 900"""

LOGIN_FAILURES_SQL = """SELECT customer_id, count(*) AS failed_attempts FROM logins
WHERE success = false GROUP BY customer_id HAVING count(*) > 5"""

SHARED_CARDS_SQL = """SELECT card_number_hash, count(DISTINCT account_id) AS linked_accounts
FROM cards GROUP BY card_number_hash HAVING count(DISTINCT account_id) > 1"""

MERCHANT_EXPOSURE_SQL = f"""WITH {CURRENT_TXNS}
SELECT t.merchant_id, count(DISTINCT a.customer_id) AS unique_customers
FROM t JOIN accounts a ON t.account_id = a.account_id
GROUP BY t.merchant_id HAVING count(DISTINCT a.customer_id) > 50"""

REFUNDS_SQL = f"""WITH {CURRENT_TXNS}
SELECT {TXN_COLS} FROM t WHERE lower(trim(transaction_type)) = 'refund'"""

MULTI_ACCOUNT_LOGINS_SQL = """SELECT customer_id, count(DISTINCT account_id) AS total_accounts
FROM logins GROUP BY customer_id HAVING count(DISTINCT account_id) > 1"""

REPEAT_ALERTS_SQL = """SELECT account_id, count(*) AS total_alerts FROM fraud_alerts
GROUP BY account_id HAVING count(*) > 5"""

CARD_MANY_CITIES_SQL = f"""WITH {CURRENT_TXNS}
SELECT t.card_id, count(DISTINCT lower(trim(m.city))) AS different_cities
FROM t LEFT JOIN merchants m ON t.merchant_id = m.merchant_id
GROUP BY t.card_id HAVING count(DISTINCT lower(trim(m.city))) > 5"""

MANY_TRANSFERS_SQL = """SELECT from_account, count(DISTINCT transfer_id) AS transfer_count
FROM transfers GROUP BY from_account HAVING count(DISTINCT transfer_id) > 10"""

MANY_WITHDRAWALS_SQL = f"""WITH {CURRENT_TXNS}
SELECT account_id, count(*) AS cash_withdrawals FROM t
WHERE lower(trim(transaction_type)) = 'cash_withdrawal'
GROUP BY account_id HAVING count(*) > 5"""

HIGH_AVG_AMOUNT_SQL = f"""WITH {CURRENT_TXNS}
SELECT account_id, {avg6('amount')} AS avg_amount FROM t
GROUP BY account_id HAVING count(amount) > 0 AND sum(amount) > 20000 * count(amount)"""

RISKY_LOCATIONS_SQL = f"""WITH {CURRENT_TXNS}
SELECT {TXN_COLS} FROM t WHERE lower(trim(merchant_city)) IN ('unknown', 'outside india')"""

MANY_LOGINS_SQL = """SELECT customer_id, count(*) AS total_logins FROM logins
GROUP BY customer_id HAVING count(*) > 20"""

MANY_REFUNDS_SQL = f"""WITH {CURRENT_TXNS}
SELECT account_id, count(*) AS refund_count FROM t
WHERE lower(trim(transaction_type)) = 'refund'
GROUP BY account_id HAVING count(*) > 3"""

SHARED_IP_ACCOUNTS_SQL = """SELECT lower(trim(ip_address)) AS ip_address, count(DISTINCT account_id) AS different_accounts
FROM logins WHERE ip_address IS NOT NULL GROUP BY 1 HAVING count(DISTINCT account_id) > 3"""

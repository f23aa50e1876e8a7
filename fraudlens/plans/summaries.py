"""Analyst tables: the enriched transaction table and per-customer, per-merchant
and per-day profiles.

Profiles aggregate transactions by account (and merchant) before joining any
dimension, so the large table is reduced by a partial aggregate before its
one shuffle and a hot account or merchant costs one row per task. Joins to
dimensions are left to adaptive execution, which broadcasts a side only when
its measured size is below the broadcast threshold and splits skewed
partitions of a sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import norm, txn_date
from fraudlens.functions.decimals import SUM_TYPE, mean_of, money_sum
from fraudlens.plans.sql_fragments import CURRENT_TXNS, avg6

TS = "txn_timestamp"

ENRICHED_COLUMNS = (
    "transaction_id",
    "account_id",
    "customer_id",
    "card_id",
    "card_type",
    "scheme",
    "merchant_id",
    "merchant_name",
    "merchant_category_code",
    "city",
    "transaction_type",
    "amount",
    "status",
    "channel",
    TS,
)


def enrich_transactions(
    t: DataFrame, accounts: DataFrame, cards: DataFrame, merchants: DataFrame
) -> DataFrame:
    """Every current transaction with its owner, card and merchant details.

    Left joins on unique parent keys: no row is added or lost.
    """
    owners = accounts.select("account_id", "customer_id")
    card = cards.select("card_id", norm("card_type").alias("card_type"), "scheme")
    merchant = merchants.select("merchant_id", "merchant_name", "merchant_category_code", "city")
    return (
        t.select(
            "transaction_id",
            "account_id",
            "card_id",
            "merchant_id",
            norm("transaction_type").alias("transaction_type"),
            "amount",
            norm("status").alias("status"),
            norm("channel").alias("channel"),
            TS,
        )
        .join(owners, "account_id", "left")
        .join(card, "card_id", "left")
        .join(merchant, "merchant_id", "left")
        .select(*ENRICHED_COLUMNS)
    )


def customer_summary(
    customers: DataFrame, accounts: DataFrame, t: DataFrame, cards: DataFrame, logins: DataFrame
) -> DataFrame:
    """One profile row per customer: activity, spend, cards and logins."""
    is_debit = norm("transaction_type") == "debit"
    per_account = t.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("txn_n"),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_n"),
        F.sum(F.when(is_debit, F.col("amount"))).alias("debit_sum"),
    )
    cards_per_account = cards.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("card_n")
    )
    owners = accounts.select("account_id", "customer_id")
    per_customer = (
        owners.join(per_account, "account_id", "left")
        .join(cards_per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.sum("txn_n").alias("txn_n"),
            F.sum("amount_sum").alias("amount_sum"),
            F.sum("amount_n").alias("amount_n"),
            F.sum("debit_sum").alias("debit_sum"),
            F.sum("card_n").alias("card_n"),
        )
    )
    logins_per_customer = logins.groupBy("customer_id").agg(F.count(F.lit(1)).alias("login_n"))
    return (
        customers.select("customer_id")
        .join(per_customer, "customer_id", "left")
        .join(logins_per_customer, "customer_id", "left")
        .select(
            "customer_id",
            F.coalesce("txn_n", F.lit(0)).cast("bigint").alias("txn_count"),
            F.col("amount_sum").cast(SUM_TYPE).alias("total_amount"),
            mean_of("amount_sum", F.coalesce("amount_n", F.lit(0))).alias("avg_amount"),
            F.col("debit_sum").cast(SUM_TYPE).alias("total_debit"),
            F.coalesce("card_n", F.lit(0)).cast("bigint").alias("card_count"),
            F.coalesce("login_n", F.lit(0)).cast("bigint").alias("login_count"),
        )
    )


def merchant_summary(merchants: DataFrame, t: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per known merchant with activity: count, total and distinct customers reached."""
    per_pair = (
        t.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id", "account_id")
        .agg(F.count(F.lit(1)).alias("txn_n"), F.sum("amount").alias("amount_sum"))
    )
    return (
        per_pair.join(accounts.select("account_id", "customer_id"), "account_id", "left")
        .groupBy("merchant_id")
        .agg(
            F.sum("txn_n").alias("txn_count"),
            money_sum("amount_sum").alias("total_amount"),
            F.count_distinct("customer_id").alias("unique_customers"),
        )
        .join(merchants.select("merchant_id", "merchant_name"), "merchant_id")
        .select("merchant_id", "merchant_name", "txn_count", "total_amount", "unique_customers")
    )


def daily_activity_summary(t: DataFrame) -> DataFrame:
    """Per calendar day: count, total, mean, failures and active accounts."""
    return t.groupBy(txn_date(TS).alias("txn_date")).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        money_sum("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.count(F.when(norm("status") == "failed", 1)).alias("failed_transactions"),
        F.count_distinct("account_id").alias("active_accounts"),
    )


ENRICH_TRANSACTIONS_SQL = f"""WITH {CURRENT_TXNS}
SELECT t.transaction_id, t.account_id, a.customer_id, t.card_id, lower(trim(c.card_type)) AS card_type, c.scheme,
  t.merchant_id, m.merchant_name, m.merchant_category_code, m.city,
  lower(trim(t.transaction_type)) AS transaction_type, t.amount, lower(trim(t.status)) AS status,
  lower(trim(t.channel)) AS channel, t.txn_timestamp
FROM t LEFT JOIN accounts a ON t.account_id = a.account_id
LEFT JOIN cards c ON t.card_id = c.card_id
LEFT JOIN merchants m ON t.merchant_id = m.merchant_id"""

CUSTOMER_SUMMARY_SQL = f"""WITH {CURRENT_TXNS},
tx AS (
  SELECT a.customer_id, count(*) AS txn_count, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount,
    {avg6('t.amount')} AS avg_amount,
    CAST(sum(CASE WHEN lower(trim(t.transaction_type)) = 'debit' THEN t.amount END) AS DECIMAL(28,2)) AS total_debit
  FROM t JOIN accounts a ON t.account_id = a.account_id GROUP BY a.customer_id
),
cd AS (SELECT a.customer_id, count(*) AS card_count FROM cards c JOIN accounts a ON c.account_id = a.account_id GROUP BY 1),
lg AS (SELECT customer_id, count(*) AS login_count FROM logins GROUP BY 1)
SELECT c.customer_id, coalesce(tx.txn_count, 0) AS txn_count, tx.total_amount, tx.avg_amount, tx.total_debit,
  coalesce(cd.card_count, 0) AS card_count, coalesce(lg.login_count, 0) AS login_count
FROM customers c LEFT JOIN tx ON c.customer_id = tx.customer_id
LEFT JOIN cd ON c.customer_id = cd.customer_id LEFT JOIN lg ON c.customer_id = lg.customer_id"""

MERCHANT_SUMMARY_SQL = f"""WITH {CURRENT_TXNS}
SELECT m.merchant_id, m.merchant_name, count(*) AS txn_count, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount,
  count(DISTINCT a.customer_id) AS unique_customers
FROM t JOIN merchants m ON t.merchant_id = m.merchant_id
LEFT JOIN accounts a ON t.account_id = a.account_id
GROUP BY m.merchant_id, m.merchant_name"""

DAILY_ACTIVITY_SUMMARY_SQL = f"""WITH {CURRENT_TXNS}
SELECT CAST(txn_timestamp AS DATE) AS txn_date, count(*) AS total_transactions,
  CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount, {avg6('amount')} AS avg_amount,
  count(*) FILTER (WHERE lower(trim(status)) = 'failed') AS failed_transactions,
  count(DISTINCT account_id) AS active_accounts
FROM t GROUP BY 1"""

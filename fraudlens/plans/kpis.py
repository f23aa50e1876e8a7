"""Business KPIs over current transactions, accounts, cards and logins.

Each function takes DataFrames and returns the KPI as a DataFrame. ``t`` is
the current-transactions table (latest version per transaction_id). No KPI
filters on status or converts currency: failed, pending and reversed
transactions count. Joins are inner, so an entity without activity is absent
rather than shown as zero.

Plan notes. The transaction table is large and its accounts and merchants
are skewed (one collections account, one marketplace merchant). Where a KPI
joins transactions to a dimension, it first aggregates the transactions by
the join key (a partial aggregate before the shuffle, so a hot key costs one
row per task), then joins the small result. The dimension side is left to
adaptive execution, which broadcasts it only when its measured size is under
the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import norm, txn_date
from fraudlens.functions.decimals import SUM_TYPE, mean_of, money_sum
from fraudlens.plans.sql_fragments import CURRENT_TXNS, avg6

TS = "txn_timestamp"


def _per_account(t: DataFrame) -> DataFrame:
    """Sum, non-null count and row count of amounts per account."""
    return t.groupBy("account_id").agg(
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_n"),
        F.count(F.lit(1)).alias("txn_n"),
    )


def _per_customer(per_account: DataFrame, accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Roll per-account aggregates up to account owners that exist."""
    owners = accounts.select("account_id", "customer_id")
    people = customers.select("customer_id", "first_name", "last_name")
    return (
        per_account.join(owners, "account_id")
        .groupBy("customer_id")
        .agg(
            F.sum("amount_sum").alias("amount_sum"),
            F.sum("amount_n").alias("amount_n"),
            F.sum("txn_n").alias("txn_n"),
        )
        .join(people, "customer_id")
    )


def daily_transactions(t: DataFrame) -> DataFrame:
    """Transactions per calendar day, oldest first; empty days are absent."""
    return (
        t.groupBy(txn_date(TS).alias("transaction_date"))
        .agg(F.count(F.lit(1)).alias("total_transactions"))
        .orderBy("transaction_date")
    )


def count_by_type(t: DataFrame) -> DataFrame:
    """Transactions per type, all eight types and any stray value alike."""
    return t.groupBy(norm("transaction_type").alias("transaction_type")).agg(
        F.count(F.lit(1)).alias("total_count")
    )


def total_debits(t: DataFrame) -> DataFrame:
    """Total of debit amounts; one row, null when there are none."""
    return t.where(norm("transaction_type") == "debit").agg(money_sum("amount").alias("total_revenue"))


def customer_avg_amount(customers: DataFrame, accounts: DataFrame, t: DataFrame) -> DataFrame:
    """Mean amount over all of a customer's transactions."""
    return _per_customer(_per_account(t), accounts, customers).select(
        "customer_id", "first_name", "last_name", mean_of("amount_sum", "amount_n").alias("avg_amount")
    )


def top_spenders(customers: DataFrame, accounts: DataFrame, t: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest debit totals."""
    debits = _per_account(t.where(norm("transaction_type") == "debit"))
    return (
        _per_customer(debits, accounts, customers)
        .select("customer_id", "first_name", "last_name", F.col("amount_sum").cast(SUM_TYPE).alias("total_spent"))
        .orderBy(F.col("total_spent").desc_nulls_last(), "customer_id")
        .limit(n)
    )


def _per_merchant(t: DataFrame) -> DataFrame:
    return (
        t.where(F.col("merchant_id").isNotNull())
        .groupBy("merchant_id")
        .agg(F.sum("amount").alias("amount_sum"), F.count(F.lit(1)).alias("txn_n"))
    )


def merchant_revenue(merchants: DataFrame, t: DataFrame) -> DataFrame:
    """Amount per merchant, refunds added rather than netted, largest first."""
    return (
        _per_merchant(t)
        .join(merchants.select("merchant_id", "merchant_name"), "merchant_id")
        .select("merchant_id", "merchant_name", F.col("amount_sum").cast(SUM_TYPE).alias("total_revenue"))
        .orderBy(F.col("total_revenue").desc_nulls_last(), "merchant_id")
    )


def customer_txn_count(customers: DataFrame, accounts: DataFrame, t: DataFrame) -> DataFrame:
    """Transactions per customer across their accounts."""
    return _per_customer(_per_account(t), accounts, customers).select(
        "customer_id", "first_name", "last_name", F.col("txn_n").alias("total_transactions")
    )


def count_by_channel(t: DataFrame) -> DataFrame:
    """Transactions per channel; a row count, not money."""
    return t.groupBy(norm("channel").alias("channel")).agg(F.count(F.lit(1)).alias("total_transactions"))


def city_revenue(merchants: DataFrame, t: DataFrame) -> DataFrame:
    """Amount per merchant city (the merchant's, not the transaction's)."""
    return (
        _per_merchant(t)
        .join(merchants.select("merchant_id", "city"), "merchant_id")
        .groupBy(norm("city").alias("city"))
        .agg(money_sum("amount_sum").alias("total_amount"))
        .orderBy(F.col("total_amount").desc_nulls_last(), "city")
    )


def count_by_status(t: DataFrame) -> DataFrame:
    """Transactions per final status."""
    return t.groupBy(norm("status").alias("status")).agg(F.count(F.lit(1)).alias("total_count"))


def avg_balance_by_type(accounts: DataFrame) -> DataFrame:
    """Mean balance per account type, closed and frozen accounts included."""
    return accounts.groupBy(norm("account_type").alias("account_type")).agg(
        F.avg("balance").alias("avg_balance")
    )


def top_merchants(merchants: DataFrame, t: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` merchants with the most transactions."""
    return (
        _per_merchant(t)
        .join(merchants.select("merchant_id", "merchant_name"), "merchant_id")
        .select("merchant_id", "merchant_name", F.col("txn_n").alias("txn_count"))
        .orderBy(F.col("txn_count").desc(), "merchant_id")
        .limit(n)
    )


def monthly_transactions(t: DataFrame) -> DataFrame:
    """Transactions per calendar month, labelled yyyy-MM."""
    return (
        t.groupBy(F.date_format(txn_date(TS), "yyyy-MM").alias("month"))
        .agg(F.count(F.lit(1)).alias("total"))
        .orderBy("month")
    )


def daily_avg_amount(t: DataFrame) -> DataFrame:
    """Mean amount per calendar day."""
    return t.groupBy(txn_date(TS).alias("txn_date")).agg(F.avg("amount").alias("avg_txn_amount"))


def _account_type_total(accounts: DataFrame, t: DataFrame, kind: str, name: str) -> DataFrame:
    return (
        t.where(norm("transaction_type") == kind)
        .groupBy("account_id")
        .agg(money_sum("amount").alias(name))
        .join(accounts.select("account_id"), "account_id", "left_semi")
        .orderBy(F.col(name).desc_nulls_last(), "account_id")
    )


def account_credits(accounts: DataFrame, t: DataFrame) -> DataFrame:
    """Credit total per known account; deposits and refunds excluded."""
    return _account_type_total(accounts, t, "credit", "total_credit")


def account_debits(accounts: DataFrame, t: DataFrame) -> DataFrame:
    """Debit total per known account; fees, payments and withdrawals excluded."""
    return _account_type_total(accounts, t, "debit", "total_debit")


def branch_balance(branches: DataFrame, accounts: DataFrame) -> DataFrame:
    """Balance held per branch; accounts with no known branch are left out."""
    per_branch = (
        accounts.where(F.col("branch_id").isNotNull())
        .groupBy("branch_id")
        .agg(money_sum("balance").alias("total_balance"))
    )
    return per_branch.join(
        branches.select("branch_id", F.col("name").alias("branch_name")), "branch_id"
    ).select("branch_id", "branch_name", "total_balance")


def multi_card_customers(accounts: DataFrame, cards: DataFrame, threshold: int = 1) -> DataFrame:
    """Customers holding more than ``threshold`` cards over all their accounts."""
    per_account = cards.where(F.col("account_id").isNotNull()).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        per_account.join(accounts.select("account_id", "customer_id"), "account_id")
        .groupBy("customer_id")
        .agg(F.sum("n").alias("total_cards"))
        .where(F.col("total_cards") > threshold)
    )


def top_transactions(t: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` largest transactions of any type."""
    return (
        t.select("transaction_id", "amount", TS)
        .orderBy(F.col("amount").desc_nulls_last(), "transaction_id")
        .limit(n)
    )


def customer_logins(customers: DataFrame, logins: DataFrame) -> DataFrame:
    """Login attempts per known customer, failures included."""
    return (
        logins.groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("total_logins"))
        .join(customers.select("customer_id"), "customer_id", "left_semi")
    )


# Reference SQL (DuckDB) for each KPI, over the raw tables.

DAILY_TRANSACTIONS_SQL = f"""WITH {CURRENT_TXNS}
SELECT CAST(txn_timestamp AS DATE) AS transaction_date, count(*) AS total_transactions
FROM t GROUP BY 1 ORDER BY 1"""

COUNT_BY_TYPE_SQL = f"""WITH {CURRENT_TXNS}
SELECT lower(trim(transaction_type)) AS transaction_type, count(*) AS total_count
FROM t GROUP BY 1"""

TOTAL_DEBITS_SQL = f"""WITH {CURRENT_TXNS}
SELECT CAST(sum(amount) AS DECIMAL(28,2)) AS total_revenue
FROM t WHERE lower(trim(transaction_type)) = 'debit'"""

CUSTOMER_AVG_AMOUNT_SQL = f"""WITH {CURRENT_TXNS}
SELECT c.customer_id, c.first_name, c.last_name, {avg6('t.amount')} AS avg_amount
FROM t JOIN accounts a ON t.account_id = a.account_id
JOIN customers c ON a.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name"""

TOP_SPENDERS_SQL = f"""WITH {CURRENT_TXNS}
SELECT c.customer_id, c.first_name, c.last_name, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_spent
FROM t JOIN accounts a ON t.account_id = a.account_id
JOIN customers c ON a.customer_id = c.customer_id
WHERE lower(trim(t.transaction_type)) = 'debit'
GROUP BY c.customer_id, c.first_name, c.last_name
ORDER BY total_spent DESC NULLS LAST, c.customer_id LIMIT 10"""

MERCHANT_REVENUE_SQL = f"""WITH {CURRENT_TXNS}
SELECT m.merchant_id, m.merchant_name, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_revenue
FROM t JOIN merchants m ON t.merchant_id = m.merchant_id
GROUP BY m.merchant_id, m.merchant_name"""

CUSTOMER_TXN_COUNT_SQL = f"""WITH {CURRENT_TXNS}
SELECT c.customer_id, c.first_name, c.last_name, count(t.transaction_id) AS total_transactions
FROM t JOIN accounts a ON t.account_id = a.account_id
JOIN customers c ON a.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name"""

COUNT_BY_CHANNEL_SQL = f"""WITH {CURRENT_TXNS}
SELECT lower(trim(channel)) AS channel, count(*) AS total_transactions FROM t GROUP BY 1"""

CITY_REVENUE_SQL = f"""WITH {CURRENT_TXNS}
SELECT lower(trim(m.city)) AS city, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_amount
FROM t JOIN merchants m ON t.merchant_id = m.merchant_id GROUP BY 1"""

COUNT_BY_STATUS_SQL = f"""WITH {CURRENT_TXNS}
SELECT lower(trim(status)) AS status, count(*) AS total_count FROM t GROUP BY 1"""

AVG_BALANCE_BY_TYPE_SQL = f"""SELECT lower(trim(account_type)) AS account_type, {avg6('balance')} AS avg_balance
FROM accounts GROUP BY 1"""

TOP_MERCHANTS_SQL = f"""WITH {CURRENT_TXNS}
SELECT m.merchant_id, m.merchant_name, count(t.transaction_id) AS txn_count
FROM t JOIN merchants m ON t.merchant_id = m.merchant_id
GROUP BY m.merchant_id, m.merchant_name
ORDER BY txn_count DESC, m.merchant_id LIMIT 10"""

MONTHLY_TRANSACTIONS_SQL = f"""WITH {CURRENT_TXNS}
SELECT strftime(txn_timestamp, '%Y-%m') AS month, count(*) AS total FROM t GROUP BY 1 ORDER BY 1"""

DAILY_AVG_AMOUNT_SQL = f"""WITH {CURRENT_TXNS}
SELECT CAST(txn_timestamp AS DATE) AS txn_date, {avg6('amount')} AS avg_txn_amount FROM t GROUP BY 1"""

ACCOUNT_CREDITS_SQL = f"""WITH {CURRENT_TXNS}
SELECT a.account_id, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_credit
FROM t JOIN accounts a ON t.account_id = a.account_id
WHERE lower(trim(t.transaction_type)) = 'credit' GROUP BY a.account_id"""

ACCOUNT_DEBITS_SQL = f"""WITH {CURRENT_TXNS}
SELECT a.account_id, CAST(sum(t.amount) AS DECIMAL(28,2)) AS total_debit
FROM t JOIN accounts a ON t.account_id = a.account_id
WHERE lower(trim(t.transaction_type)) = 'debit' GROUP BY a.account_id"""

BRANCH_BALANCE_SQL = """SELECT b.branch_id, b.name AS branch_name, CAST(sum(a.balance) AS DECIMAL(28,2)) AS total_balance
FROM accounts a JOIN branches b ON a.branch_id = b.branch_id GROUP BY b.branch_id, b.name"""

MULTI_CARD_CUSTOMERS_SQL = """SELECT a.customer_id, count(c.card_id) AS total_cards
FROM cards c JOIN accounts a ON c.account_id = a.account_id
GROUP BY a.customer_id HAVING count(c.card_id) > 1"""

TOP_TRANSACTIONS_SQL = f"""WITH {CURRENT_TXNS}
SELECT transaction_id, amount, txn_timestamp FROM t
ORDER BY amount DESC NULLS LAST, transaction_id LIMIT 10"""

CUSTOMER_LOGINS_SQL = """SELECT c.customer_id, count(l.login_id) AS total_logins
FROM logins l JOIN customers c ON l.customer_id = c.customer_id GROUP BY c.customer_id"""

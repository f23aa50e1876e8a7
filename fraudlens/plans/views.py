"""Joined detail views for analysts: accounts with owners, newest transactions,
transactions with merchant or card details, newest logins, top alerts.

``n=None`` returns the whole view. Every ordering ends on a unique key, so a
limited view is repeatable.

Plan notes. A view that keeps every row of its left side (left joins on a
unique parent key) takes its top ``n`` first and joins only those rows. The
top-``n`` keys are then a bounded set, so restricting the large side to them
uses a broadcast of at most ``n`` keys, applied to the raw feed before the
per-transaction version ranking, so only those ids are ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import norm
from fraudlens.operators.latest import current_transactions
from fraudlens.plans.sql_fragments import CURRENT_TXNS


def _limit(df: DataFrame, n: int | None) -> DataFrame:
    return df if n is None else df.limit(n)


def customer_accounts(customers: DataFrame, accounts: DataFrame, n: int | None = 20) -> DataFrame:
    """Accounts with their owners, first ``n`` by account_id.

    Accounts of known owners are found with a semi join, the first ``n`` taken,
    and only those are joined to their owners' names.
    """
    owners = customers.select("customer_id", "first_name", "last_name")
    known = accounts.select("account_id", "customer_id", "account_type", "balance").join(
        customers.select("customer_id"), "customer_id", "left_semi"
    )
    first = _limit(known.orderBy("account_id"), n)
    joined = first.join(owners, "customer_id").select(
        "customer_id",
        "first_name",
        "last_name",
        "account_id",
        norm("account_type").alias("account_type"),
        "balance",
    )
    return _limit(joined.orderBy("account_id"), n)


def recent_transactions(accounts: DataFrame, t: DataFrame, n: int | None = 20) -> DataFrame:
    """Newest transactions of known accounts with the account's owner.

    Transactions of known accounts are found with a semi join, the newest
    ``n`` taken, and only those are joined to their owners.
    """
    known = t.select(
        "account_id", "transaction_id", "transaction_type", "amount", "status", "txn_timestamp"
    ).join(accounts.select("account_id"), "account_id", "left_semi")
    newest = _limit(known.orderBy(F.col("txn_timestamp").desc(), "transaction_id"), n)
    joined = newest.join(accounts.select("account_id", "customer_id"), "account_id").select(
        "account_id",
        "customer_id",
        "transaction_id",
        norm("transaction_type").alias("transaction_type"),
        "amount",
        norm("status").alias("status"),
        "txn_timestamp",
    )
    return _limit(joined.orderBy(F.col("txn_timestamp").desc(), "transaction_id"), n)


def _first_transactions(t: DataFrame, cols: list[str], n: int | None) -> DataFrame:
    return _limit(t.select(*cols).orderBy("transaction_id"), n)


def transaction_merchants(t: DataFrame, merchants: DataFrame, n: int | None = 20) -> DataFrame:
    """First ``n`` transactions by id, with their merchant's details when known."""
    first = _first_transactions(t, ["transaction_id", "amount", "transaction_type", "merchant_id"], n)
    m = merchants.select(
        F.col("merchant_id").alias("m_merchant_id"), "merchant_name", "city", "country"
    )
    joined = first.join(m, first["merchant_id"] == m["m_merchant_id"], "left")
    return joined.select(
        "transaction_id",
        "amount",
        norm("transaction_type").alias("transaction_type"),
        F.col("m_merchant_id").alias("merchant_id"),
        "merchant_name",
        "city",
        "country",
    ).orderBy("transaction_id")


def transaction_cards(t: DataFrame, cards: DataFrame, n: int | None = 20) -> DataFrame:
    """First ``n`` transactions by id, with their card's details when known."""
    first = _first_transactions(t, ["transaction_id", "amount", "card_id"], n)
    c = cards.select(
        F.col("card_id").alias("c_card_id"), "card_type", "scheme", "card_number_hash"
    )
    joined = first.join(c, first["card_id"] == c["c_card_id"], "left")
    return joined.select(
        "transaction_id",
        "amount",
        F.col("c_card_id").alias("card_id"),
        norm("card_type").alias("card_type"),
        "scheme",
        "card_number_hash",
    ).orderBy("transaction_id")


def recent_logins(
    logins: DataFrame, customers: DataFrame, accounts: DataFrame, n: int | None = 30
) -> DataFrame:
    """Newest logins of known customers, once per account the customer owns.

    ``logins.account_id`` is ignored; a customer owning no account gives one
    row with null account columns. Rows of one login are adjacent in the
    order, so the first ``n`` rows come from at most ``n`` logins: those are
    picked first and only they are fanned out.
    """
    known = logins.select("login_id", "customer_id", "login_time", "ip_address").join(
        customers.select("customer_id"), "customer_id", "left_semi"
    )
    newest = _limit(known.orderBy(F.col("login_time").desc(), "login_id"), n)
    people = customers.select("customer_id", "first_name", "last_name")
    owned = accounts.select("customer_id", "account_id", norm("account_type").alias("account_type"))
    rows = newest.join(people, "customer_id").join(owned, "customer_id", "left").select(
        "login_id",
        "customer_id",
        "login_time",
        "ip_address",
        "first_name",
        "last_name",
        "account_id",
        "account_type",
    )
    ordered = rows.orderBy(
        F.col("login_time").desc(), "login_id", F.col("account_id").asc_nulls_first()
    )
    return _limit(ordered, n)


def top_alerts(alerts: DataFrame, txns: DataFrame, accounts: DataFrame, n: int | None = 30) -> DataFrame:
    """Highest-scored alerts with their transaction and the alert account's owner.

    ``txns`` may be the raw feed or current transactions: only the alerted
    ids are kept, then reduced to their latest version, so just those
    transactions are ranked rather than the whole feed.
    """
    top = _limit(
        alerts.orderBy(F.col("alert_score").desc_nulls_last(), "alert_id").select(
            "alert_id",
            "alert_type",
            "alert_score",
            norm("alert_status").alias("alert_status"),
            "created_at",
            F.col("transaction_id").alias("a_transaction_id"),
            F.col("account_id").alias("a_account_id"),
        ),
        n,
    )
    ids = top.select(F.col("a_transaction_id").alias("transaction_id")).where(
        F.col("transaction_id").isNotNull()
    )
    if n is not None:
        ids = F.broadcast(ids)
    tx = current_transactions(txns.join(ids, "transaction_id", "left_semi")).select(
        "transaction_id", "amount", norm("transaction_type").alias("transaction_type")
    )
    acc = accounts.select("account_id", "customer_id")
    joined = top.join(tx, top["a_transaction_id"] == tx["transaction_id"], "left").join(
        acc, top["a_account_id"] == acc["account_id"], "left"
    )
    return joined.select(
        "alert_id",
        "alert_type",
        "alert_score",
        "alert_status",
        "created_at",
        tx["transaction_id"],
        "amount",
        "transaction_type",
        acc["account_id"],
        "customer_id",
    ).orderBy(F.col("alert_score").desc_nulls_last(), "alert_id")


CUSTOMER_ACCOUNTS_SQL = """SELECT c.customer_id, c.first_name, c.last_name, a.account_id,
  lower(trim(a.account_type)) AS account_type, a.balance
FROM accounts a JOIN customers c ON a.customer_id = c.customer_id
ORDER BY a.account_id LIMIT 20"""

RECENT_TRANSACTIONS_SQL = f"""WITH {CURRENT_TXNS}
SELECT t.account_id, a.customer_id, t.transaction_id, lower(trim(t.transaction_type)) AS transaction_type,
  t.amount, lower(trim(t.status)) AS status, t.txn_timestamp
FROM t JOIN accounts a ON t.account_id = a.account_id
ORDER BY t.txn_timestamp DESC, t.transaction_id LIMIT 20"""

TRANSACTION_MERCHANTS_SQL = f"""WITH {CURRENT_TXNS}, f AS (SELECT * FROM t ORDER BY transaction_id LIMIT 20)
SELECT f.transaction_id, f.amount, lower(trim(f.transaction_type)) AS transaction_type,
  m.merchant_id, m.merchant_name, m.city, m.country
FROM f LEFT JOIN merchants m ON f.merchant_id = m.merchant_id"""

TRANSACTION_CARDS_SQL = f"""WITH {CURRENT_TXNS}, f AS (SELECT * FROM t ORDER BY transaction_id LIMIT 20)
SELECT f.transaction_id, f.amount, c.card_id, lower(trim(c.card_type)) AS card_type, c.scheme, c.card_number_hash
FROM f LEFT JOIN cards c ON f.card_id = c.card_id"""

RECENT_LOGINS_SQL = """SELECT l.login_id, l.customer_id, l.login_time, l.ip_address, c.first_name, c.last_name,
  a.account_id, lower(trim(a.account_type)) AS account_type
FROM logins l JOIN customers c ON l.customer_id = c.customer_id
LEFT JOIN accounts a ON a.customer_id = c.customer_id
ORDER BY l.login_time DESC, l.login_id, a.account_id NULLS FIRST LIMIT 30"""

TOP_ALERTS_SQL = f"""WITH {CURRENT_TXNS}
SELECT f.alert_id, f.alert_type, f.alert_score, lower(trim(f.alert_status)) AS alert_status, f.created_at,
  t.transaction_id, t.amount, lower(trim(t.transaction_type)) AS transaction_type, a.account_id, a.customer_id
FROM fraud_alerts f LEFT JOIN t ON f.transaction_id = t.transaction_id
LEFT JOIN accounts a ON f.account_id = a.account_id
ORDER BY f.alert_score DESC NULLS LAST, f.alert_id LIMIT 30"""

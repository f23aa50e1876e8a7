"""Batch loading of the raw feeds into clean, typed tables with quarantine.

Every loader reads with the declared schema, normalises enum text (trimmed,
lower-cased), decides for each row the reasons it breaks the table's contract,
writes accepted rows to the clean table and rejected rows, with their table,
key and reasons, to a quarantine table. Writes overwrite, so a rerun replaces
its output instead of adding to it.

Reference checks are anti/semi joins against the parent key sets; adaptive
execution broadcasts a parent whose measured size is small and otherwise
shuffles both sides on the key, splitting skewed partitions.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import is_json, norm
from fraudlens.operators.latest import current_transactions
from fraudlens.schemas import (
    ACCOUNT_STATUSES,
    ACCOUNT_TYPES,
    ALERT_STATUSES,
    CARD_STATUSES,
    CARD_TYPES,
    CHANNELS,
    LABEL_SOURCES,
    TABLES,
    TRANSACTION_STATUSES,
    TRANSACTION_TYPES,
    TRANSFER_STATUSES,
)
from fraudlens.sources.writer import write_by_date

REASONS = "_reasons"


def _reasons(*checks: tuple[str, Column]) -> Column:
    """Array of the names of the checks that fire (null-safe: null never fires)."""
    return F.array_compact(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    )


def _flag_known(
    df: DataFrame, col: str, parent: DataFrame, parent_key: str, flag: str, cut: bool = False
) -> DataFrame:
    """Add boolean ``flag``: the non-null ``col`` matches a parent key.

    With ``cut``, for a small child of a large parent, the parent's keys are
    first cut to the values the child refers to, so those values are broadcast
    and the parent is filtered where it is scanned rather than shuffled.
    """
    keys = parent.select(F.col(parent_key).alias(col))
    if cut:
        keys = keys.join(df.select(col).where(F.col(col).isNotNull()).distinct(), col, "left_semi")
    keys = keys.distinct().withColumn(flag, F.lit(True))
    return df.join(keys, col, "left").withColumn(
        flag, F.when(F.col(col).isNull(), F.lit(True)).otherwise(F.coalesce(F.col(flag), F.lit(False)))
    )


def _unknown(flag: str) -> Column:
    return ~F.col(flag)


def _split(checked: DataFrame, table: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    accepted = checked.where(F.size(REASONS) == 0).select(*columns)
    rejected = checked.where(F.size(REASONS) > 0).select(
        F.lit(table).alias("table_name"),
        F.col(TABLES[table].key).cast("string").alias("key_value"),
        F.concat_ws(";", REASONS).alias("reason"),
        F.to_json(F.struct(*columns)).alias("row"),
    )
    return accepted, rejected


def clean_transactions(
    txns: DataFrame, accounts: DataFrame, cards: DataFrame, merchants: DataFrame, branches: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejected) current transactions.

    Older versions of a transaction are dropped, not quarantined. A kept row
    is rejected for a null amount, a type, status or channel outside its list,
    an invalid JSON payload, or a reference to an unknown account, card,
    merchant or branch.
    """
    columns = TABLES["txns"].columns
    t = current_transactions(txns).withColumns(
        {c: norm(c) for c in ("transaction_type", "status", "channel")}
    )
    for col, parent, key, flag in (
        ("account_id", accounts, "account_id", "_acct"),
        ("card_id", cards, "card_id", "_card"),
        ("merchant_id", merchants, "merchant_id", "_merch"),
        ("branch_id", branches, "branch_id", "_branch"),
    ):
        t = _flag_known(t, col, parent, key, flag)
    checked = t.withColumn(
        REASONS,
        _reasons(
            ("amount_null", F.col("amount").isNull()),
            (
                "transaction_type_invalid",
                ~F.coalesce(F.col("transaction_type").isin(*TRANSACTION_TYPES), F.lit(False)),
            ),
            ("status_invalid", F.col("status").isNotNull() & ~F.col("status").isin(*TRANSACTION_STATUSES)),
            ("channel_invalid", F.col("channel").isNotNull() & ~F.col("channel").isin(*CHANNELS)),
            (
                "txn_raw_json_invalid",
                F.col("txn_raw_json").isNotNull() & ~is_json(F.col("txn_raw_json")),
            ),
            ("account_unknown", _unknown("_acct")),
            ("card_unknown", _unknown("_card")),
            ("merchant_unknown", _unknown("_merch")),
            ("branch_unknown", _unknown("_branch")),
        ),
    )
    return _split(checked, "txns", columns)


def ingest_transactions(
    txns: DataFrame,
    accounts: DataFrame,
    cards: DataFrame,
    merchants: DataFrame,
    branches: DataFrame,
    clean_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Write the clean transaction table by date and the quarantine; return the clean table."""
    accepted, rejected = clean_transactions(txns, accounts, cards, merchants, branches)
    rejected.write.mode("overwrite").parquet(quarantine_path)
    written = write_by_date(accepted, clean_path, "txn_timestamp", ["account_id", "txn_timestamp"])
    return written.select(*TABLES["txns"].columns)


# Lengths declared for the reference tables, in characters.
REFERENCE_LENGTHS = {
    "customers": {"first_name": 100, "last_name": 100, "email": 255, "phone": 20},
    "branches": {"branch_code": 20, "name": 255, "city": 100, "state": 100, "country": 100},
    "accounts": {"account_number": 30, "currency": 3},
    "cards": {"card_number_hash": 64, "scheme": 50},
    "merchants": {"merchant_name": 255, "merchant_category_code": 10, "city": 100, "country": 100},
}
REFERENCE_ENUMS = {
    "accounts": {"account_type": ACCOUNT_TYPES, "status": ACCOUNT_STATUSES},
    "cards": {"card_type": CARD_TYPES, "status": CARD_STATUSES},
}
REFERENCE_REQUIRED = {"accounts": ("customer_id",), "cards": ("account_id", "card_number_hash")}


def _contract_checks(table: str) -> list[tuple[str, Column]]:
    checks = [(f"{c}_null", F.col(c).isNull()) for c in REFERENCE_REQUIRED.get(table, ())]
    checks += [
        (f"{c}_too_long", F.char_length(c) > n) for c, n in REFERENCE_LENGTHS.get(table, {}).items()
    ]
    checks += [
        (f"{c}_invalid", F.col(c).isNotNull() & ~norm(c).isin(*allowed))
        for c, allowed in REFERENCE_ENUMS.get(table, {}).items()
    ]
    return checks


def clean_reference_tables(tables: dict[str, DataFrame]) -> dict[str, tuple[DataFrame, DataFrame]]:
    """(accepted, rejected) for customers, branches, accounts, cards and merchants.

    A customer is also rejected when its email (trimmed, case-blind) repeats
    that of a customer with a smaller id whose other columns pass.
    References are checked against the parents that were accepted.
    """
    out: dict[str, tuple[DataFrame, DataFrame]] = {}

    cust = tables["customers"].withColumn("_base", _reasons(*_contract_checks("customers")))
    email = norm("email")
    first_owner = (
        cust.where((F.size(F.array_remove("_base", "email_too_long")) == 0) & email.isNotNull())
        .groupBy(email.alias("_email"))
        .agg(F.min("customer_id").alias("_owner"))
    )
    cust = cust.join(first_owner, email == F.col("_email"), "left").withColumn(
        REASONS,
        F.concat(
            "_base",
            _reasons(("email_duplicate", F.col("_owner").isNotNull() & (F.col("customer_id") > F.col("_owner")))),
        ),
    )
    out["customers"] = _split(cust, "customers", TABLES["customers"].columns)

    for table in ("branches", "merchants"):
        checked = tables[table].withColumn(REASONS, _reasons(*_contract_checks(table)))
        out[table] = _split(checked, table, TABLES[table].columns)

    acc = _flag_known(tables["accounts"], "customer_id", out["customers"][0], "customer_id", "_cust")
    acc = _flag_known(acc, "branch_id", out["branches"][0], "branch_id", "_branch")
    acc = acc.withColumn(
        REASONS,
        _reasons(
            *_contract_checks("accounts"),
            ("customer_unknown", _unknown("_cust")),
            ("branch_unknown", _unknown("_branch")),
        ),
    ).withColumns({c: norm(c) for c in REFERENCE_ENUMS["accounts"]})
    out["accounts"] = _split(acc, "accounts", TABLES["accounts"].columns)

    crd = _flag_known(tables["cards"], "account_id", out["accounts"][0], "account_id", "_acct")
    crd = crd.withColumn(
        REASONS, _reasons(*_contract_checks("cards"), ("account_unknown", _unknown("_acct")))
    ).withColumns({c: norm(c) for c in REFERENCE_ENUMS["cards"]})
    out["cards"] = _split(crd, "cards", TABLES["cards"].columns)
    return out


ACTIVITY_REQUIRED = {
    "logins": ("customer_id", "login_time"),
    "transfers": ("from_account", "to_account", "amount", "transfer_timestamp"),
}
ACTIVITY_ENUMS = {
    "transfers": {"status": TRANSFER_STATUSES},
    "fraud_alerts": {"alert_status": ALERT_STATUSES},
    "transaction_labels": {"label_source": LABEL_SOURCES},
}
ACTIVITY_LENGTHS = {"logins": {"device_info": 512, "ip_address": 45}}


def clean_activity_tables(
    tables: dict[str, DataFrame], customers: DataFrame, accounts: DataFrame, txns: DataFrame
) -> dict[str, tuple[DataFrame, DataFrame, DataFrame]]:
    """(deduplicated input, accepted, rejected) for logins, transfers, alerts and labels.

    Exact repeats are dropped first; the remaining rows are checked for
    required columns, enum lists, lengths and references to customers,
    accounts and transactions.
    """
    parents = {
        "logins": [("customer_id", customers, "customer_id", "customer_unknown")],
        "fraud_alerts": [
            ("account_id", accounts, "account_id", "account_unknown"),
            ("transaction_id", txns, "transaction_id", "transaction_unknown"),
        ],
        "transaction_labels": [("transaction_id", txns, "transaction_id", "transaction_unknown")],
    }
    out = {}
    for table in ("logins", "transfers", "fraud_alerts", "transaction_labels"):
        columns = TABLES[table].columns
        unique = tables[table].distinct()
        df = unique
        checks = [(f"{c}_null", F.col(c).isNull()) for c in ACTIVITY_REQUIRED.get(table, ())]
        checks += [
            (f"{c}_invalid", F.col(c).isNotNull() & ~norm(c).isin(*allowed))
            for c, allowed in ACTIVITY_ENUMS.get(table, {}).items()
        ]
        checks += [(f"{c}_too_long", F.char_length(c) > n) for c, n in ACTIVITY_LENGTHS.get(table, {}).items()]
        for i, (col, parent, key, reason) in enumerate(parents.get(table, [])):
            flag = f"_known{i}"
            df = _flag_known(df, col, parent, key, flag, cut=parent is txns)
            checks.append((reason, _unknown(flag)))
        checked = df.withColumn(REASONS, _reasons(*checks))
        accepted, rejected = _split(checked, table, columns)
        out[table] = (unique, accepted, rejected)
    return out


def load_report(parts: list[tuple[str, str, DataFrame]], kinds: Sequence[str]) -> DataFrame:
    """Row counts per table and kind (read, written, ...) in one aggregation.

    ``parts`` holds (table, kind, rows); every kind in ``kinds`` becomes a
    count column, zero where a table has no rows of that kind.
    """
    tagged = union_all(
        [df.select(F.lit(table).alias("table_name"), F.lit(kind).alias("_kind")) for table, kind, df in parts]
    )
    return tagged.groupBy("table_name").agg(
        *[F.count(F.when(F.col("_kind") == k, 1)).alias(k) for k in kinds]
    )


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _in_list(col: str, values) -> str:
    listed = ", ".join(f"'{v}'" for v in values)
    return f"lower(trim({col})) IN ({listed})"


def _fits(col: str, n: int) -> str:
    return f"coalesce(length({col}) <= {n}, true)"


def _fits_all(table: str, lengths: dict) -> str:
    return " AND ".join(_fits(c, n) for c, n in lengths.get(table, {}).items()) or "true"


INGEST_TRANSACTIONS_SQL = f"""WITH t AS (
  SELECT * REPLACE (lower(trim(transaction_type)) AS transaction_type, lower(trim(status)) AS status,
    lower(trim(channel)) AS channel)
  FROM txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1
)
SELECT transaction_id, account_id, related_account_id, card_id, merchant_id, branch_id, transaction_type, amount,
  currency, order_id, status, channel, txn_timestamp, created_at, merchant_city, merchant_country, txn_raw_json
FROM t
WHERE amount IS NOT NULL AND {_in_list('transaction_type', TRANSACTION_TYPES)}
  AND (status IS NULL OR {_in_list('status', TRANSACTION_STATUSES)})
  AND (channel IS NULL OR {_in_list('channel', CHANNELS)})
  AND (txn_raw_json IS NULL OR json_valid(txn_raw_json))
  AND (account_id IS NULL OR account_id IN (SELECT account_id FROM accounts))
  AND (card_id IS NULL OR card_id IN (SELECT card_id FROM cards))
  AND (merchant_id IS NULL OR merchant_id IN (SELECT merchant_id FROM merchants))
  AND (branch_id IS NULL OR branch_id IN (SELECT branch_id FROM branches))"""


def _enums_ok(table: str) -> str:
    return " AND ".join(
        f"({c} IS NULL OR {_in_list(c, allowed)})" for c, allowed in REFERENCE_ENUMS.get(table, {}).items()
    ) or "true"


INGEST_REFERENCE_TABLES_SQL = f"""WITH c AS (
  SELECT *, {_fits_all('customers', REFERENCE_LENGTHS)} AS base_ok FROM customers
),
owner AS (
  SELECT lower(trim(email)) AS e, min(customer_id) AS m FROM c WHERE base_ok AND email IS NOT NULL GROUP BY 1
),
cw AS (
  SELECT c.* FROM c LEFT JOIN owner o ON lower(trim(c.email)) = o.e
  WHERE c.base_ok AND (o.m IS NULL OR c.customer_id <= o.m)
),
bw AS (SELECT * FROM branches WHERE {_fits_all('branches', REFERENCE_LENGTHS)}),
mw AS (SELECT * FROM merchants WHERE {_fits_all('merchants', REFERENCE_LENGTHS)}),
aw AS (
  SELECT * FROM accounts WHERE customer_id IS NOT NULL AND {_fits_all('accounts', REFERENCE_LENGTHS)}
    AND {_enums_ok('accounts')} AND customer_id IN (SELECT customer_id FROM cw)
    AND (branch_id IS NULL OR branch_id IN (SELECT branch_id FROM bw))
),
kw AS (
  SELECT * FROM cards WHERE account_id IS NOT NULL AND card_number_hash IS NOT NULL
    AND {_fits_all('cards', REFERENCE_LENGTHS)} AND {_enums_ok('cards')}
    AND account_id IN (SELECT account_id FROM aw)
),
counts AS (
  SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_read, (SELECT count(*) FROM cw) AS rows_written
  UNION ALL SELECT 'branches', (SELECT count(*) FROM branches), (SELECT count(*) FROM bw)
  UNION ALL SELECT 'accounts', (SELECT count(*) FROM accounts), (SELECT count(*) FROM aw)
  UNION ALL SELECT 'cards', (SELECT count(*) FROM cards), (SELECT count(*) FROM kw)
  UNION ALL SELECT 'merchants', (SELECT count(*) FROM merchants), (SELECT count(*) FROM mw)
)
SELECT table_name, rows_read, rows_written, rows_read - rows_written AS rows_rejected FROM counts"""


def _activity_sql() -> str:
    keep = {
        "logins": f"customer_id IS NOT NULL AND login_time IS NOT NULL AND {_fits_all('logins', ACTIVITY_LENGTHS)}"
        " AND customer_id IN (SELECT customer_id FROM customers)",
        "transfers": "from_account IS NOT NULL AND to_account IS NOT NULL AND amount IS NOT NULL"
        f" AND transfer_timestamp IS NOT NULL AND (status IS NULL OR {_in_list('status', TRANSFER_STATUSES)})",
        "fraud_alerts": f"(alert_status IS NULL OR {_in_list('alert_status', ALERT_STATUSES)})"
        " AND (account_id IS NULL OR account_id IN (SELECT account_id FROM accounts))"
        " AND (transaction_id IS NULL OR transaction_id IN (SELECT transaction_id FROM txns))",
        "transaction_labels": f"(label_source IS NULL OR {_in_list('label_source', LABEL_SOURCES)})"
        " AND (transaction_id IS NULL OR transaction_id IN (SELECT transaction_id FROM txns))",
    }
    parts = []
    for table, condition in keep.items():
        parts.append(
            f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows_read,
  (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicates,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE {condition}) AS rows_rejected,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}) WHERE {condition}) AS rows_written"""
        )
    return "\nUNION ALL\n".join(parts)


INGEST_ACTIVITY_TABLES_SQL = _activity_sql()

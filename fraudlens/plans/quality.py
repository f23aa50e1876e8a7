"""Data-quality checks over the raw bank tables.

The bank's tables declare keys, required columns, enum lists, string lengths,
JSON payloads and references between tables. A row store would enforce these
row by row on write; here they are whole-table Spark jobs that return the
violating rows, so a caller can reject, quarantine or report them:

* ``duplicate_keys``: key or unique values held by more than one row;
* ``orphan_references``: non-null references that match no parent row;
* ``missing_required``: rows leaving a required column null;
* ``invalid_values``: enum, length and JSON violations;
* ``run_checks`` and ``violation_counts``: the four together, counted per
  table and check.

Each check unions narrow projections of the tables and then shuffles once, so
the cost is one pass over each table whatever the number of columns checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import is_json, norm
from fraudlens.schemas import BANK_TABLES, TABLES

# (table, column, compared case-blind) for every key or unique column.
KEY_COLUMNS = (
    ("customers", "customer_id", False),
    ("branches", "branch_id", False),
    ("accounts", "account_id", False),
    ("cards", "card_id", False),
    ("merchants", "merchant_id", False),
    ("txns", "transaction_id", False),
    ("logins", "login_id", False),
    ("fraud_alerts", "alert_id", False),
    ("transfers", "transfer_id", False),
    ("transaction_labels", "transaction_id", False),
    ("customers", "email", True),
    ("branches", "branch_code", False),
    ("accounts", "account_number", False),
)

# (child table, column, parent table, parent key) for the declared references.
REFERENCES = (
    ("accounts", "customer_id", "customers", "customer_id"),
    ("accounts", "branch_id", "branches", "branch_id"),
    ("cards", "account_id", "accounts", "account_id"),
    ("txns", "account_id", "accounts", "account_id"),
    ("txns", "card_id", "cards", "card_id"),
    ("txns", "merchant_id", "merchants", "merchant_id"),
    ("txns", "branch_id", "branches", "branch_id"),
    ("logins", "customer_id", "customers", "customer_id"),
    ("fraud_alerts", "transaction_id", "txns", "transaction_id"),
    ("fraud_alerts", "account_id", "accounts", "account_id"),
    ("transaction_labels", "transaction_id", "txns", "transaction_id"),
)

# Declared lengths, in characters, checked on the raw tables.
VALUE_LENGTHS = {
    "customers": {"first_name": 100, "last_name": 100, "email": 255, "phone": 20},
    "accounts": {"account_number": 30, "currency": 3},
    "cards": {"card_number_hash": 64},
    "merchants": {"merchant_name": 255, "merchant_category_code": 10},
    "txns": {"currency": 3, "order_id": 100, "merchant_city": 100, "merchant_country": 100},
    "logins": {"device_info": 512, "ip_address": 45, "location": 255},
    "fraud_alerts": {"alert_type": 100, "investigator": 255},
}

VALUE_TABLES = (
    "customers",
    "accounts",
    "cards",
    "merchants",
    "txns",
    "logins",
    "fraud_alerts",
    "transfers",
    "transaction_labels",
)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, key_value, row_count) for values held twice or more.

    Nulls never collide. Emails compare trimmed and case-blind.
    """
    values = []
    for table, column, case_blind in KEY_COLUMNS:
        value = norm(column) if case_blind else F.col(column).cast("string")
        values.append(
            tables[table].select(
                F.lit(table).alias("table_name"),
                F.lit(column).alias("column_name"),
                value.alias("key_value"),
            )
        )
    return (
        _union(values)
        .where(F.col("key_value").isNotNull())
        .groupBy("table_name", "column_name", "key_value")
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def orphan_references(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, child_key, missing_value) for dangling references."""
    found = []
    for child, column, parent, parent_key in REFERENCES:
        child_key = TABLES[child].key
        refs = (
            tables[child]
            .where(F.col(column).isNotNull())
            .select(F.col(child_key).alias("child_key"), F.col(column).alias("missing_value"))
        )
        parents = tables[parent].select(F.col(parent_key).alias("missing_value"))
        if parent == "txns":
            # The feed is the largest table and its children (alerts, labels)
            # are small: cut the feed's keys to the values they refer to, so
            # those values are broadcast and the feed is filtered as it is
            # scanned instead of shuffled.
            parents = parents.join(refs.select("missing_value").distinct(), "missing_value", "left_semi")
        found.append(
            refs.join(parents, "missing_value", "left_anti").select(
                F.lit(child).alias("table_name"),
                F.lit(column).alias("column_name"),
                "child_key",
                "missing_value",
            )
        )
    return _union(found).distinct()


def _violations(table: str, df: DataFrame, checks: list[tuple[str, Column, Column]]) -> DataFrame:
    """Explode (column, value) pairs of the checks that fire on each row."""
    key = TABLES[table].key
    hits = F.array_compact(
        F.array(
            *[
                F.when(fires, F.struct(F.lit(name).alias("column_name"), value.alias("value")))
                for name, fires, value in checks
            ]
        )
    )
    return (
        df.select(F.col(key).alias("key_value"), F.explode(hits).alias("v"))
        .select(F.lit(table).alias("table_name"), "key_value", "v.column_name", "v.value")
    )


def missing_required(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, column_name) for required columns left null."""
    found = []
    for table in BANK_TABLES:
        checks = [
            (c, F.col(c).isNull(), F.lit(None).cast("string")) for c in TABLES[table].required
        ]
        found.append(_violations(table, tables[table], checks).drop("value"))
    return _union(found).distinct()


def invalid_values(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, key_value, column_name, value) for enum, length and JSON violations."""
    found = []
    for table in VALUE_TABLES:
        decl = TABLES[table]
        checks = []
        for column, allowed in decl.enums.items():
            bad = F.col(column).isNotNull() & ~norm(column).isin(*allowed)
            checks.append((column, bad, F.col(column)))
        for column, limit in VALUE_LENGTHS.get(table, {}).items():
            checks.append((column, F.char_length(column) > limit, F.col(column)))
        for column in decl.json_columns:
            bad = F.col(column).isNotNull() & ~is_json(F.col(column))
            checks.append((column, bad, F.col(column)))
        if checks:
            found.append(_violations(table, tables[table], checks))
    return _union(found).distinct()


CHECKS = ("duplicate_key", "orphan_reference", "missing_required", "invalid_value")


def run_checks(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The four checks by name."""
    return {
        "duplicate_key": duplicate_keys(tables),
        "orphan_reference": orphan_references(tables),
        "missing_required": missing_required(tables),
        "invalid_value": invalid_values(tables),
    }


def violation_counts(results: dict[str, DataFrame]) -> DataFrame:
    """(table_name, check_name, violations) for checks with at least one violation."""
    counted = [
        df.groupBy("table_name").agg(F.count(F.lit(1)).alias("violations")).select(
            "table_name", F.lit(name).alias("check_name"), "violations"
        )
        for name, df in results.items()
    ]
    return _union(counted)


DUPLICATE_KEY_CHECK_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, {f"lower(trim({c}))" if ci else f"CAST({c} AS VARCHAR)"} AS key_value,
  count(*) AS row_count FROM {t} WHERE {c} IS NOT NULL GROUP BY 3 HAVING count(*) > 1"""
    for t, c, ci in KEY_COLUMNS
)

ORPHAN_REFERENCE_CHECK_SQL = "\nUNION\n".join(
    f"""SELECT DISTINCT '{ct}' AS table_name, '{c}' AS column_name, x.{TABLES[ct].key} AS child_key, x.{c} AS missing_value
FROM {ct} x WHERE x.{c} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {pt} p WHERE p.{pk} = x.{c})"""
    for ct, c, pt, pk in REFERENCES
)

MISSING_REQUIRED_CHECK_SQL = "\nUNION\n".join(
    f"""SELECT DISTINCT '{t}' AS table_name, {TABLES[t].key} AS key_value, '{c}' AS column_name FROM {t} WHERE {c} IS NULL"""
    for t in BANK_TABLES
    for c in TABLES[t].required
)


def _invalid_sql() -> str:
    parts = []
    for t in VALUE_TABLES:
        decl = TABLES[t]
        key = decl.key
        for c, allowed in decl.enums.items():
            listed = ", ".join(f"'{v}'" for v in allowed)
            parts.append(
                f"SELECT '{t}' AS table_name, {key} AS key_value, '{c}' AS column_name, {c} AS value "
                f"FROM {t} WHERE {c} IS NOT NULL AND lower(trim({c})) NOT IN ({listed})"
            )
        for c, n in VALUE_LENGTHS.get(t, {}).items():
            parts.append(
                f"SELECT '{t}' AS table_name, {key} AS key_value, '{c}' AS column_name, {c} AS value "
                f"FROM {t} WHERE length({c}) > {n}"
            )
        for c in decl.json_columns:
            parts.append(
                f"SELECT '{t}' AS table_name, {key} AS key_value, '{c}' AS column_name, {c} AS value "
                f"FROM {t} WHERE {c} IS NOT NULL AND NOT json_valid({c})"
            )
    return "\nUNION\n".join(parts)


INVALID_VALUE_CHECK_SQL = _invalid_sql()

VALIDATE_BANK_TABLES_SQL = f"""SELECT table_name, 'duplicate_key' AS check_name, count(*) AS violations
FROM ({DUPLICATE_KEY_CHECK_SQL}) GROUP BY 1
UNION ALL SELECT table_name, 'orphan_reference', count(*) FROM ({ORPHAN_REFERENCE_CHECK_SQL}) GROUP BY 1
UNION ALL SELECT table_name, 'missing_required', count(*) FROM ({MISSING_REQUIRED_CHECK_SQL}) GROUP BY 1
UNION ALL SELECT table_name, 'invalid_value', count(*) FROM ({INVALID_VALUE_CHECK_SQL}) GROUP BY 1"""

"""Small typed tables built by the tests (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from fraudlens.schemas import TABLES

UTC = dt.timezone.utc
ARRIVAL = dt.datetime(2024, 1, 1, tzinfo=UTC)


def table(spark, name: str, rows: list[dict]):
    schema = TABLES[name].schema
    filled = []
    for r in rows:
        row = []
        for f in schema.fields:
            v = r.get(f.name)
            if v is None and f.name == "created_at" and name == "txns":
                v = ARRIVAL
            if isinstance(v, (int, float)) and f.dataType.typeName() == "decimal":
                v = Decimal(str(v))
            row.append(v)
        filled.append(tuple(row))
    return spark.createDataFrame(filled, schema)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def txn(i: int, when: str, account: int = 1, amount=100, kind: str = "debit", **extra) -> dict:
    return {
        "transaction_id": i,
        "account_id": account,
        "transaction_type": kind,
        "amount": amount,
        "txn_timestamp": ts(when),
        **extra,
    }

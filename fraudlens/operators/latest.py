"""Latest version of each keyed row.

The transaction feed carries repeats and versions: a transaction may arrive
first as ``pending`` and later with its final status. Reports are defined over
the latest version of each transaction (largest ``created_at``); rows tied on
both key and ``created_at`` are identical, so any one of them will do.

Plan: one shuffle on the key, then a per-key ``row_number``. Spark places a
partial group limit before the exchange, so repeats that share a partition are
dropped before they are shuffled. The key is a transaction id, which is never
hot, so the shuffle spreads evenly however skewed the accounts are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__version_rank"


def latest_per_key(df: DataFrame, keys: str | Sequence[str], version_col: str) -> DataFrame:
    """Keep the row with the largest ``version_col`` for each key."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(F.col(version_col).desc())
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def current_transactions(txns: DataFrame) -> DataFrame:
    """One row per transaction_id: the version with the latest created_at."""
    return latest_per_key(txns, "transaction_id", "created_at")


def latest_where(df: DataFrame, key: str, version_col: str, condition: Column) -> DataFrame:
    """The latest row of each key, where it meets ``condition``.

    Only the key and version of the other rows are shuffled: they still decide
    which row is the latest, but their remaining columns stay behind.
    """
    others = [c for c in df.columns if c not in (key, version_col)]
    narrow = df.select(key, version_col, F.when(condition, F.struct(*others)).alias("_row"))
    latest = latest_per_key(narrow, key, version_col).where("_row is not null")
    return latest.select(*(c if c in (key, version_col) else F.col(f"_row.{c}").alias(c) for c in df.columns))

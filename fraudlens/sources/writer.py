"""Writing tables laid out by day.

Fact tables are written partitioned by the calendar date of their event time
and sorted within each date by account and time, so a date range prunes
whole directories and an account lookup skips row groups by their min/max
statistics. Rows are range-partitioned on (date, sort columns): tasks get
balanced slices of the sort order whatever the skew of a day or an account
(a busy account's day is split by time across tasks), and each task writes
files for one or a few dates. ``max_rows_per_file`` caps file size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from fraudlens.functions import txn_date

DATE_COLUMN = "txn_date"


def with_date(df: DataFrame, ts: str, name: str = DATE_COLUMN) -> DataFrame:
    return df.withColumn(name, txn_date(ts))


def layout_by_date(
    df: DataFrame, ts: str, sort_by: Sequence[str], name: str = DATE_COLUMN
) -> DataFrame:
    """Range-partition rows on (date, ``sort_by``) and sort each task's rows the same way."""
    dated = with_date(df, ts, name)
    return dated.repartitionByRange(name, *sort_by).sortWithinPartitions(name, *sort_by)


def write_by_date(
    df: DataFrame,
    path: str,
    ts: str,
    sort_by: Sequence[str],
    mode: str = "overwrite",
    max_rows_per_file: int = 5_000_000,
) -> DataFrame:
    """Write ``df`` partitioned by the date of ``ts`` and return the written table."""
    (
        layout_by_date(df, ts, sort_by)
        .write.mode(mode)
        .option("maxRecordsPerFile", max_rows_per_file)
        .partitionBy(DATE_COLUMN)
        .parquet(path)
    )
    return df.sparkSession.read.parquet(path)


# Event-time column and sort order of the fact tables; other tables are
# written sorted by their key.
FACT_LAYOUT = {
    "txns": ("txn_timestamp", ["account_id", "txn_timestamp"]),
    "logins": ("login_time", ["customer_id", "login_time"]),
    "transfers": ("transfer_timestamp", ["from_account", "transfer_timestamp"]),
}


def write_table(df: DataFrame, table: str, root: str) -> DataFrame:
    """Persist ``df`` as table ``table`` under ``root`` and return the stored table.

    Fact tables are laid out by event date and sorted by entity and time
    within each date; the others are range-partitioned and sorted by key.
    """
    from fraudlens.schemas import TABLES
    from fraudlens.sources.tables import table_path

    path = table_path(root, table)
    if table in FACT_LAYOUT:
        ts, sort_by = FACT_LAYOUT[table]
        return write_by_date(df, path, ts, sort_by).drop(DATE_COLUMN)
    key = TABLES[table].key
    df.repartitionByRange(key).sortWithinPartitions(key).write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)

"""Typed access to the bank tables stored under one root directory.

A root holds one Parquet table per name (``<root>/<name>.parquet``, a file or a
directory of part files). Every read binds the declared schema, so a drifting
file surfaces as a read error or as nulls rather than as silently re-typed
columns, and Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from fraudlens.operators.latest import current_transactions, latest_where
from fraudlens.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` under ``root`` with its declared schema.

    A table written by day (``write_table``) carries a date partition level;
    only the declared columns are returned.
    """
    decl = TABLES[name]
    return spark.read.schema(decl.schema).parquet(table_path(root, name)).select(*decl.columns)


def stored_columns(spark: SparkSession, root: str, name: str) -> list[str]:
    """The declared columns of ``name`` that its files really have."""
    there = set(spark.read.parquet(table_path(root, name)).columns)
    return [c for c in TABLES[name].columns if c in there]


class BankTables:
    """Lazy accessors for the raw tables under ``root``.

    ``current_txns`` is the transaction feed reduced to the latest version of
    each transaction, which most reports are defined over.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @property
    def branches(self) -> DataFrame:
        return self.table("branches")

    @property
    def accounts(self) -> DataFrame:
        return self.table("accounts")

    @property
    def cards(self) -> DataFrame:
        return self.table("cards")

    @property
    def merchants(self) -> DataFrame:
        return self.table("merchants")

    @property
    def merchant_locations(self) -> DataFrame:
        return self.table("merchant_locations")

    @property
    def txns(self) -> DataFrame:
        return self.table("txns")

    @property
    def logins(self) -> DataFrame:
        return self.table("logins")

    @property
    def transfers(self) -> DataFrame:
        return self.table("transfers")

    @property
    def fraud_alerts(self) -> DataFrame:
        return self.table("fraud_alerts")

    @property
    def transaction_labels(self) -> DataFrame:
        return self.table("transaction_labels")

    @property
    def customer_updates(self) -> DataFrame:
        return self.table("customer_updates")

    def all(self, names=None) -> dict[str, DataFrame]:
        """The named tables (default: the ten bank tables) by name."""
        from fraudlens.schemas import BANK_TABLES

        return {n: self.table(n) for n in (names or BANK_TABLES)}

    @cached_property
    def current_txns(self) -> DataFrame:
        return current_transactions(self.txns)

    def current_where(self, condition: Column) -> DataFrame:
        """The current transactions that meet ``condition``; the others' wide columns are never shuffled."""
        if "current_txns" in self.__dict__:
            return self.current_txns.where(condition)
        return latest_where(self.txns, "transaction_id", "created_at", condition)

    def materialise_current(self, path: str, columns: list[str] | None = None) -> "BankTables":
        """Write the current transactions to ``path`` once and read them from there.

        Jobs that run several plans over current transactions call this first,
        so the version ranking (a shuffle of the feed) happens once and the
        plans scan a stored table with column pruning and filter pushdown.
        ``columns`` keeps only what the plans read (the payload column alone
        can outweigh all others).
        """
        current = self.current_txns if columns is None else self.current_txns.select(*columns)
        current.write.mode("overwrite").parquet(path)
        self.__dict__["current_txns"] = self.spark.read.parquet(path)
        return self

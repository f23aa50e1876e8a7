"""Reading and writing the bank tables."""

from fraudlens.sources.tables import BankTables, read_table

__all__ = ["BankTables", "read_table"]

"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from fraudlens.functions.columns import (
    alert_type_name,
    epoch_micros,
    epoch_seconds,
    int_div,
    is_json,
    norm,
    txn_date,
)

__all__ = ["alert_type_name", "epoch_micros", "epoch_seconds", "int_div", "is_json", "norm", "txn_date"]

"""Exact decimal means.

Money is decimal(18,2). A mean is reported as decimal(22,6), rounded half-up,
exactly as Spark's own ``avg`` of such a column computes it. Jobs that
pre-aggregate (sum and count per account, then per customer) use
``mean_of`` so the combined mean equals ``avg`` over the raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SUM_TYPE = DecimalType(28, 2)
MEAN_TYPE = DecimalType(22, 6)


def money_sum(c: str | Column) -> Column:
    """Sum of money values typed decimal(28,2), as a direct ``sum`` would be."""
    return F.sum(c).cast(SUM_TYPE)


def mean_of(total: str | Column, count: str | Column) -> Column:
    """Mean from a money total and a row count, as ``avg`` would give it."""
    total = F.col(total) if isinstance(total, str) else total
    count = F.col(count) if isinstance(count, str) else count
    quotient = total.cast(SUM_TYPE) / count.cast(DecimalType(20, 0))
    return F.when(count > 0, quotient.cast(MEAN_TYPE))

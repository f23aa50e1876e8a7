"""How many different customers are active in any range of days, without reading the feed again.

Each day keeps a sketch of its customers: a few kilobytes, however busy the day.
Sketches of several days merge into one that counts a customer once. A new batch
of transactions only merges into the sketches of its own days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraudlens.functions import txn_date

#: Sketches of 2^14 registers count within about 2%, twice the standard error included.
REGISTERS = 14

RANGES = (1, 7, 30)


def daily_customers(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """(activity_date, customers): a sketch of the customers with transactions on each day."""
    active = txns.select("account_id", txn_date("txn_timestamp").alias("activity_date")).distinct()
    owned = active.join(accounts.select("account_id", "customer_id"), "account_id").where("customer_id is not null")
    return owned.groupBy("activity_date").agg(F.hll_sketch_agg("customer_id", REGISTERS).alias("customers"))


def add_days(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """The stored sketches with those of a new batch merged into their days."""
    both = new if stored is None else stored.unionByName(new)
    return both.groupBy("activity_date").agg(F.hll_union_agg("customers").alias("customers"))


def active_customers(days: DataFrame, first: str, last: str) -> DataFrame:
    """(active): about how many different customers were active from ``first`` to ``last``, both included."""
    some = days.where(F.col("activity_date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return some.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("customers")), F.lit(0)).alias("active"))


def rolling_active_customers(days: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """One row per day with activity: about how many customers were active in the 1, 7 and 30 days that end with it."""
    ends = days.select(F.col("activity_date").alias("end"))
    span = F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1))).alias("age")
    aged = days.select("activity_date", "customers", span).withColumn("end", F.date_add("activity_date", F.col("age")))
    within = lambda n: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < n, F.col("customers")))).cast("double")
    return aged.join(ends, "end").groupBy(F.col("end").alias("activity_date")).agg(*(within(n).alias(f"active_{n}d") for n in ranges))

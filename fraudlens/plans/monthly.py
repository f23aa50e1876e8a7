"""Ingestion and fraud alerts month by month, as data arrives.

Each run takes the months of arrival in order. A month's rows are merged into the
stored transactions, alerts are raised for what the stored rows now show and no
earlier month has alerted, and one row sums the month up. Layout under the state
folder:

* ``txns``: the current transactions, partitioned by date;
* ``arrivals/<month>``: the month's transaction ids and whether they were stored
  before, written before the merge so that a repeated merge counts them alike;
* ``alerts/<month>``: the alerts raised in the month;
* ``months/<month>``: the month's summary, written last. It marks the month as done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import txn_date
from fraudlens.functions.decimals import money_sum
from fraudlens.operators.latest import current_transactions
from fraudlens.plans import behaviour, maintenance, rules
from fraudlens.sources.writer import DATE_COLUMN

SUMMARY = (
    "arrival_month date, new_transactions bigint, corrected_transactions bigint, stored_transactions bigint, "
    "stored_amount decimal(28,2), amount_alerts bigint, velocity_alerts bigint"
)


def arrival_month(created_at: str = "created_at") -> Column:
    """First day of the UTC month in which a row arrived."""
    return F.trunc(F.to_date(F.to_utc_timestamp(created_at, F.current_timezone())), "month")


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path`` if it has been written whole."""
    try:
        done = spark.read.text(f"{path}/_SUCCESS")
    except AnalysisException:
        return None
    return spark.read.parquet(path) if done is not None else None


def _around(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """The stored rows of the batch's days and of the days next to them.

    Whatever is new to alert has a row of the batch in it, and no rule looks further than from one day to the next.
    Older days have been judged with the months before.
    """
    days = {r[0] for r in batch.select(txn_date("txn_timestamp")).distinct().collect() if r[0] is not None}
    near = sorted({day + dt.timedelta(days=k) for day in days for k in (-1, 0, 1)})
    return stored.where(F.col(DATE_COLUMN).isNull() | F.col(DATE_COLUMN).isin(near))


def run_month(txns: DataFrame, state: str, month: dt.date, earlier: list[dt.date]) -> None:
    """Apply the rows that arrived in ``month`` after those of the ``earlier`` months. A finished month stays as it is."""
    spark, table = txns.sparkSession, f"{state}/txns"
    if _stored(spark, f"{state}/months/{month}") is not None:
        return
    batch = txns.where(arrival_month() == F.lit(month))
    if _stored(spark, f"{state}/arrivals/{month}") is None:
        ids = batch.select("transaction_id").distinct()
        if earlier:
            maintenance.finish_swaps(spark, table)
            known = spark.read.parquet(table).select("transaction_id", F.lit(True).alias("known"))
            ids = ids.join(known, "transaction_id", "left").select("transaction_id", F.coalesce("known", F.lit(False)).alias("known"))
        else:
            ids = ids.withColumn("known", F.lit(False))
        ids.write.mode("overwrite").parquet(f"{state}/arrivals/{month}")
    if earlier:
        maintenance.merge_transactions(spark, table, batch, f"{state}/staging/{month}")
    else:
        maintenance.create_transaction_table(current_transactions(batch), table)
    stored = spark.read.parquet(table)

    changed = _around(stored, batch)
    amounts = rules.large_amounts(changed).select(F.lit("amount").alias("kind"), F.col("transaction_id").alias("id"))
    velocity = behaviour.rolling_velocity(changed).select(F.lit("velocity").alias("kind"), F.col("account_id").alias("id"))
    raised = amounts.unionByName(velocity)
    if earlier:
        raised = raised.join(spark.read.parquet(*(f"{state}/alerts/{m}" for m in earlier)), ["kind", "id"], "left_anti")
    raised.write.mode("overwrite").parquet(f"{state}/alerts/{month}")

    arrivals, alerts = (spark.read.parquet(f"{state}/{part}/{month}") for part in ("arrivals", "alerts"))
    count = lambda condition, name: F.count_if(condition).alias(name)
    row = (
        arrivals.agg(count(~F.col("known"), "new_transactions"), count(F.col("known"), "corrected_transactions")).first()
        + stored.agg(F.count("*"), F.coalesce(money_sum("amount"), F.lit(0).cast("decimal(28,2)"))).first()
        + alerts.agg(count(F.col("kind") == "amount", "a"), count(F.col("kind") == "velocity", "v")).first()
    )
    spark.createDataFrame([(month, *row)], SUMMARY).coalesce(1).write.mode("overwrite").parquet(f"{state}/months/{month}")


def run_months(txns: DataFrame, state: str, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
    """Apply the months of arrival from ``first`` to ``last`` in order, by default all; return all summaries so far.

    Months before ``first`` must have been applied. A run that was stopped goes on where it stopped.
    """
    spark = txns.sparkSession
    months = sorted(r[0] for r in txns.select(arrival_month()).distinct().collect() if r[0] is not None)
    for k, month in enumerate(months):
        if (first is None or month >= first) and (last is None or month <= last):
            run_month(txns, state, month, months[:k])
    done = [f"{state}/months/{m}" for m in months if _stored(spark, f"{state}/months/{m}") is not None]
    return spark.read.schema(SUMMARY).parquet(*done) if done else spark.createDataFrame([], SUMMARY)

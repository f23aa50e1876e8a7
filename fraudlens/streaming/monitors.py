"""Streaming ingestion and monitors: the deduplicated transaction table, minute
velocity, daily outflow, same-day countries, login bursts and account alerts, kept
current as the feeds arrive.

Layout under a job's state folder:

* ``txns`` (or ``logins``): the current rows, partitioned by event date;
* ``result``: the monitor's result table, in versions (``sources.versions.read_latest`` reads it);
* ``pending``: for each micro-batch, the dates it changes, written before
  the batch is applied;
* ``checkpoint``: the stream's offsets and commits.

Each job either consumes everything available and returns its table, or,
given ``every`` (a trigger interval), keeps running and returns the query.

Per micro-batch, a transaction monitor records the dates the batch changes,
merges the batch into ``txns`` and recomputes its result for those dates,
reading only those date partitions. If the job dies between the merge and
the refresh, the replayed batch finds its recorded dates and finishes the
refresh; the merge itself is a no-op the second time.

The login-burst monitor appends logins it has not stored yet and recounts the
trailing windows of the batch's customers around the batch's dates. Inserts
can only raise a trailing count, so the stored peak and first breach are
merged with the recount by max and min, which is also safe to repeat.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraudlens.functions import txn_date
from fraudlens.operators import sequence
from fraudlens.operators.latest import current_transactions
from fraudlens.plans import alerts, behaviour, maintenance, rules
from fraudlens.schemas import TABLES
from fraudlens.sources.tables import table_path
from fraudlens.sources.versions import read_latest, remove_own, replace_table
from fraudlens.sources.writer import DATE_COLUMN

TS = "txn_timestamp"


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def read_feed(spark: SparkSession, root: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw table ``table`` under ``root`` as a stream, with its declared schema.

    A table stored as a folder streams its files as they land; a table stored
    as a single file streams that one file.
    """
    reader = spark.readStream.schema(TABLES[table].schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(root, table)
    if _is_directory(spark, path):
        return reader.parquet(path)
    folder, name = os.path.split(path)
    return reader.option("pathGlobFilter", name).parquet(folder)


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path)
        return True
    except AnalysisException:
        return False


def _run(writer, checkpoint: str, every: str | None = None):
    """Start the stream; without ``every``, consume all available input and stop.

    With ``every`` (such as ``"1 minute"``) the stream keeps running with that
    trigger interval and its ``StreamingQuery`` is returned.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return None


def _pending_dates(spark: SparkSession, state: str, batch_id: int, compute: Callable[[], list]) -> list:
    """The dates of a batch, recorded once before the batch is applied."""
    path = os.path.join(state, "pending", f"batch-{batch_id}")
    if _exists(spark, path):
        recorded = [r["d"] for r in spark.read.parquet(path).collect()]
    else:
        recorded = []
    dates = sorted(set(recorded) | set(compute()))
    if not recorded:
        spark.createDataFrame([(d,) for d in dates], "d date").write.mode("overwrite").parquet(path)
    return dates


def _apply_transactions(spark: SparkSession, batch: DataFrame, state: str, batch_id: int) -> list:
    """Merge a micro-batch into ``state``/txns; return the dates to refresh."""
    table = os.path.join(state, "txns")
    stage = os.path.join(state, "staging", f"batch-{batch_id}")
    if not _exists(spark, table):
        def first_dates() -> list:
            rows = current_transactions(batch).select(txn_date(TS).alias("d")).distinct()
            return [r["d"] for r in rows.collect()]

        dates = _pending_dates(spark, state, batch_id, first_dates)
        maintenance.create_transaction_table(current_transactions(batch), table)
        return dates
    winners, planned = maintenance.plan_merge(spark, table, batch, stage)
    dates = _pending_dates(spark, state, batch_id, lambda: planned)
    maintenance.apply_merge(spark, table, winners, planned)
    remove_own(spark, os.path.join(stage, "winners"))
    return dates


def _refresh_by_date(
    spark: SparkSession,
    state: str,
    dates: list,
    compute: Callable[[DataFrame], DataFrame],
    made: list[str],
) -> None:
    """Recompute the result rows of ``dates`` from the stored transactions.

    ``compute`` returns result rows with a ``_day`` column. The result table is
    rebuilt as its rows of other days plus the fresh rows and written as its next
    version; rows of a day whose fresh result is empty disappear.
    """
    if not dates:
        return
    rows = spark.read.parquet(os.path.join(state, "txns")).where(F.col(DATE_COLUMN).isin(dates))
    fresh = compute(rows.drop(DATE_COLUMN))
    result = os.path.join(state, "result")
    old = read_latest(spark, result)
    if old is not None:
        fresh = old.where(~F.col("_day").isin(dates)).unionByName(fresh)
    replace_table(fresh, result, made)


def _result(spark: SparkSession, state: str, schema: str) -> DataFrame:
    empty = spark.createDataFrame([], schema)
    stored = read_latest(spark, os.path.join(state, "result"))
    return empty if stored is None else stored.select(*empty.columns)


def stream_transactions_ingest(stream: DataFrame, state: str, every: str | None = None):
    """Apply the transaction stream to ``state``/txns; return the table.

    With ``every`` the stream keeps running and its query is returned.
    """
    spark = stream.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        _apply_transactions(spark, batch, state, batch_id)

    running = _run(stream.writeStream.foreachBatch(apply), os.path.join(state, "checkpoint"), every)
    if running is not None:
        return running
    return spark.read.parquet(os.path.join(state, "txns")).select(*TABLES["txns"].columns)


def _transaction_monitor(
    stream: DataFrame,
    state: str,
    compute: Callable[[DataFrame], DataFrame],
    schema: str,
    every: str | None = None,
):
    spark = stream.sparkSession
    made: list[str] = []

    def apply(batch: DataFrame, batch_id: int) -> None:
        dates = _apply_transactions(spark, batch, state, batch_id)
        _refresh_by_date(spark, state, dates, compute, made)

    running = _run(stream.writeStream.foreachBatch(apply), os.path.join(state, "checkpoint"), every)
    return running if running is not None else _result(spark, state, schema)


def stream_minute_velocity(
    stream: DataFrame, state: str, threshold: int = rules.MINUTE_VELOCITY_LIMIT, every: str | None = None
):
    """Accounts with more than ``threshold`` distinct transactions in one calendar minute."""
    return _transaction_monitor(
        stream,
        state,
        lambda t: rules.minute_velocity(t, threshold).withColumn("_day", txn_date("window_start")),
        "account_id bigint, txn_count bigint, window_start timestamp_ntz, window_end timestamp_ntz",
        every,
    )


def stream_daily_outflow(
    stream: DataFrame, state: str, threshold=rules.HIGH_OUTFLOW_LIMIT, every: str | None = None
):
    """(account, day) pairs whose debits exceed ``threshold``, kept current."""
    return _transaction_monitor(
        stream,
        state,
        lambda t: behaviour.daily_outflow(t, threshold).withColumn("_day", F.col("txn_date")),
        "account_id bigint, txn_date date, total_out decimal(28,2)",
        every,
    )


def stream_same_day_countries(
    stream: DataFrame, state: str, threshold: int = rules.MANY_COUNTRIES_LIMIT, every: str | None = None
):
    """(account, day) pairs with more than ``threshold`` merchant countries, kept current."""
    return _transaction_monitor(
        stream,
        state,
        lambda t: behaviour.same_day_countries(t, threshold=threshold).withColumn("_day", F.col("txn_date")),
        "account_id bigint, txn_date date, country_count bigint",
        every,
    )


def stream_login_bursts(
    stream: DataFrame, state: str, seconds: int = 3600, threshold: int = 20, every: str | None = None
):
    """Customers with more than ``threshold`` logins within ``seconds``, kept current."""
    spark = stream.sparkSession
    store = os.path.join(state, "logins")
    result = os.path.join(state, "result")
    made: list[str] = []
    reach = [dt.timedelta(days=k) for k in range(-(-seconds // 86400) + 1)]

    def apply(batch: DataFrame, batch_id: int) -> None:
        stage = os.path.join(state, "staging", f"batch-{batch_id}")
        batch.dropDuplicates(["login_id"]).withColumn(DATE_COLUMN, txn_date("login_time")).write.mode(
            "overwrite"
        ).parquet(stage)
        arrived = spark.read.parquet(stage)
        dates = [r[DATE_COLUMN] for r in arrived.select(DATE_COLUMN).distinct().collect()]
        if not dates:
            return
        new = arrived
        if _exists(spark, store):
            same_days = spark.read.parquet(store).where(F.col(DATE_COLUMN).isin(dates))
            new = arrived.join(same_days.select("login_id"), "login_id", "left_anti")
        new.write.mode("append").partitionBy(DATE_COLUMN).parquet(store)
        # A login raises the counts of logins up to ``seconds`` later: recount
        # the batch's customers on its dates and as many days after as the span
        # reaches, reading as many days back for the look-back.
        counted_days = sorted({x + d for x in dates for d in reach})
        read_days = sorted({x - d for x in counted_days for d in reach})
        touched = arrived.select("customer_id").distinct()
        rows = (
            spark.read.parquet(store)
            .where(F.col(DATE_COLUMN).isin(read_days))
            .join(touched, "customer_id", "left_semi")
        )
        counted = sequence.trailing_counts(
            rows.select("customer_id", "login_time", DATE_COLUMN), ["customer_id"], "login_time", seconds
        ).where(F.col(DATE_COLUMN).isin(counted_days))
        delta = sequence.breaches(counted, ["customer_id"], "login_time", threshold)
        old = read_latest(spark, result)
        if old is not None:
            delta = (
                old.alias("o")
                .join(delta.alias("n"), "customer_id", "full_outer")
                .select(
                    "customer_id",
                    F.greatest("o.peak_count", "n.peak_count").alias("peak_count"),
                    F.least("o.first_breach", "n.first_breach").alias("first_breach"),
                )
            )
        replace_table(delta, result, made)

    running = _run(stream.writeStream.foreachBatch(apply), os.path.join(state, "checkpoint"), every)
    if running is not None:
        return running
    return _result(spark, state, "customer_id bigint, peak_count bigint, first_breach timestamp_ntz")


ALERT_DAYS = (
    "account_id bigint, opened_at timestamp_ntz, last_hit_at timestamp_ntz, hit_count bigint, "
    "total_amount decimal(28,2), newest timestamp_ntz"
)


def read_account_alerts(spark: SparkSession, state: str, quiet_seconds: int = 86400) -> DataFrame:
    """The alerts that the stored days under ``state`` add up to, as of the newest transaction so far."""
    return alerts.account_alerts(_result(spark, state, ALERT_DAYS), quiet_seconds)


def stream_account_alerts(
    stream: DataFrame, state: str, threshold=rules.LARGE_AMOUNT, quiet_seconds: int = 86400, every: str | None = None
):
    """One alert for each account's run of transactions above ``threshold``, closed after ``quiet_seconds`` without one.

    The state is one row per account and day with such transactions, so late rows and corrections only
    rebuild their own days, and a busy account costs no more than a row a day. Alerts are put together
    from these rows when they are read: ``read_account_alerts`` does so at any time while the stream
    runs. An alert closes as soon as any account's transactions show that its quiet time has passed.
    """
    running = _transaction_monitor(stream, state, lambda t: alerts.alert_days(t, threshold), ALERT_DAYS, every)
    return running if every is not None else read_account_alerts(stream.sparkSession, state, quiet_seconds)


# Reference SQL: after the whole feed, each stream equals its batch form.

STREAM_TRANSACTIONS_INGEST_SQL = maintenance.CURRENT_NORMALISED_TXNS_SQL
STREAM_MINUTE_VELOCITY_SQL = rules.MINUTE_VELOCITY_SQL
STREAM_DAILY_OUTFLOW_SQL = behaviour.DAILY_OUTFLOW_SQL
STREAM_LOGIN_BURSTS_SQL = behaviour.LOGIN_BURSTS_SQL
STREAM_SAME_DAY_COUNTRIES_SQL = behaviour.SAME_DAY_COUNTRIES_SQL
STREAM_ACCOUNT_ALERTS_SQL = alerts.ACCOUNT_ALERTS_SQL

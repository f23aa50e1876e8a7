"""Keeping stored tables current: transaction upserts, the customer change
feed, the incrementally maintained daily summary and the day-partitioned
transaction layout.

Stored fact tables are partitioned by transaction date. A merge finds the
dates it changes (dates of the incoming rows and of the stored rows they
replace), stores the rebuilt date partitions beside the table and then swaps
them in with a dynamic partition overwrite; every other partition is left
untouched. A merge that was stopped during the swap is finished by the next one
from these stored rows. A merge that changes nothing writes nothing, so replaying a batch
(after a retry or a restart) is harmless.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraudlens.functions import norm, txn_date
from fraudlens.functions.decimals import money_sum
from fraudlens.operators.latest import current_transactions
from fraudlens.plans import summaries
from fraudlens.schemas import TABLES
from fraudlens.sources.versions import read_latest, remove_own, replace_table, version_numbers
from fraudlens.sources.writer import DATE_COLUMN, layout_by_date, write_by_date

TS = "txn_timestamp"
TXN_COLUMNS = TABLES["txns"].columns
ENUM_COLUMNS = ("transaction_type", "status", "channel")


def normalise_transactions(df: DataFrame) -> DataFrame:
    """Enum text trimmed and lower-cased; other columns unchanged."""
    return df.withColumns({c: norm(c) for c in ENUM_COLUMNS}).select(*TXN_COLUMNS)


def create_transaction_table(t: DataFrame, path: str) -> DataFrame:
    """Write current transactions as a table partitioned by transaction date."""
    return write_by_date(
        normalise_transactions(t), path, TS, ["account_id", TS]
    ).select(*TXN_COLUMNS)


def _swaps(path: str) -> str:
    return f"{path.rstrip('/')}-swaps"


def _swap_dates(spark: SparkSession, path: str, number: int) -> None:
    """Put the stored rows of a swap in place of its date partitions at ``path``. Doing it again changes nothing."""
    folder = f"{_swaps(path)}/version-{number}"
    staged = spark.read.parquet(f"{folder}/rows")
    staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DATE_COLUMN).parquet(path)
    filled = {r[0] for r in staged.select(DATE_COLUMN).distinct().collect()}
    for (date,) in spark.read.parquet(f"{folder}/dates").collect():
        if date not in filled:  # a day that lost all its rows
            staged.drop(DATE_COLUMN).where("false").write.mode("overwrite").parquet(os.path.join(path, f"{DATE_COLUMN}={date}"))
    spark.range(0).write.mode("overwrite").parquet(f"{folder}/done")


def finish_swaps(spark: SparkSession, path: str) -> None:
    """Finish what a merge into ``path`` had begun to swap when it was stopped.

    Its new days are stored whole before the first old one goes, so nothing is lost however far it got.
    """
    ready, done = (set(version_numbers(spark, _swaps(path), f"/{part}/_SUCCESS")) for part in ("rows", "done"))
    for number in sorted(ready - done):
        _swap_dates(spark, path, number)


def _overwrite_dates(rows: DataFrame, path: str, dates: list) -> None:
    """Replace the date partitions ``dates`` at ``path`` by ``rows`` (with date column)."""
    spark = rows.sparkSession
    number = max(version_numbers(spark, _swaps(path)), default=0) + 1
    folder = f"{_swaps(path)}/version-{number}"
    spark.createDataFrame([(d,) for d in dates], "d date").coalesce(1).write.parquet(f"{folder}/dates")
    laid = layout_by_date(rows.drop(DATE_COLUMN), TS, ["account_id", TS])
    laid.write.option("maxRecordsPerFile", 5_000_000).partitionBy(DATE_COLUMN).parquet(f"{folder}/rows")
    _swap_dates(spark, path, number)
    remove_own(spark, f"{folder}/rows")


def _winners(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Batch rows that win the merge, with their new date and the stored row's date."""
    candidates = normalise_transactions(current_transactions(batch))
    current = stored.select(
        "transaction_id", F.col("created_at").alias("_stored_at"), F.col(DATE_COLUMN).alias("_old_date")
    )
    # Only the batch's ids are looked up: a small batch is broadcast, and the stored table isn't shuffled.
    current = current.join(batch.select("transaction_id").distinct(), "transaction_id", "left_semi")
    return (
        candidates.join(current, "transaction_id", "left")
        .where(F.col("_stored_at").isNull() | (F.col("created_at") > F.col("_stored_at")))
        .withColumn(DATE_COLUMN, txn_date(TS))
    )


def _dates_of(winners: DataFrame) -> list:
    dates = (
        winners.select(F.col(DATE_COLUMN).alias("d"))
        .union(winners.where(F.col("_old_date").isNotNull()).select(F.col("_old_date").alias("d")))
        .distinct()
    )
    # Bounded by the calendar span of the data.
    return sorted(r["d"] for r in dates.collect())


def plan_merge(spark: SparkSession, path: str, batch: DataFrame, staging: str) -> tuple[DataFrame, list]:
    """The rows a merge of ``batch`` into ``path`` would write, and the dates it changes.

    The winning rows are stored under ``staging`` once, so the lookup of the
    batch's ids in the table runs a single time.
    """
    finish_swaps(spark, path)
    winners_path = os.path.join(staging, "winners")
    _winners(spark.read.parquet(path), batch).write.mode("overwrite").parquet(winners_path)
    winners = spark.read.parquet(winners_path)
    return winners, _dates_of(winners)


def changed_dates(spark: SparkSession, path: str, batch: DataFrame) -> list:
    """Dates whose rows a merge of ``batch`` into ``path`` would change."""
    finish_swaps(spark, path)
    return _dates_of(_winners(spark.read.parquet(path), batch))


def apply_merge(spark: SparkSession, path: str, winners: DataFrame, dates: list) -> DataFrame:
    """Rewrite the ``dates`` partitions of ``path`` with ``winners`` in place of older rows."""
    stored = spark.read.parquet(path)
    if dates:
        kept = stored.where(F.col(DATE_COLUMN).isin(dates)).join(
            winners.select("transaction_id"), "transaction_id", "left_anti"
        )
        rebuilt = kept.unionByName(winners.select(*TXN_COLUMNS, DATE_COLUMN))
        _overwrite_dates(rebuilt, path, dates)
    return spark.read.parquet(path).select(*TXN_COLUMNS)


def merge_transactions(
    spark: SparkSession, path: str, batch: DataFrame, staging: str
) -> tuple[DataFrame, list]:
    """Merge ``batch`` into the day-partitioned transaction table at ``path``.

    Per transaction_id the batch row with the latest created_at is the
    candidate; it replaces the stored row when it is strictly later, and is
    inserted when the id is new. Only date partitions holding changed rows
    (before or after the change) are rewritten. Returns the merged table and
    the dates that changed.
    """
    winners, dates = plan_merge(spark, path, batch, staging)
    return apply_merge(spark, path, winners, dates), dates


CUSTOMER_FIELDS = ("first_name", "last_name", "email", "phone", "date_of_birth")


def apply_customer_updates(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Customers after applying the change feed.

    Changes apply per customer in changed_at order; among distinct changes
    tied on changed_at the greatest field tuple (nulls first) applies last.
    Exact repeats act once. updated_at moves to the changed_at of the last
    change that altered a field (compared exactly, null-safe); an unknown id
    is inserted from its first change.

    Only customers named in the feed are re-sequenced: the rest pass through
    an anti join on the feed's ids, so the cost follows the feed's size rather
    than the customer table's.
    """
    cols = ("customer_id", *CUSTOMER_FIELDS)
    out_cols = [*cols, "created_at", "updated_at"]
    changes = updates.select(*cols, "changed_at").distinct()
    ids = changes.select("customer_id").distinct()
    untouched = customers.join(ids, "customer_id", "left_anti").select(*out_cols)
    base = customers.join(ids, "customer_id", "left_semi").select(
        *cols,
        F.lit(0).alias("_stage"),
        F.lit(None).cast("timestamp").alias("changed_at"),
        "created_at",
        "updated_at",
    )
    staged = changes.select(
        *cols,
        F.lit(1).alias("_stage"),
        "changed_at",
        F.lit(None).cast("timestamp").alias("created_at"),
        F.lit(None).cast("timestamp").alias("updated_at"),
    )
    order = [F.col("_stage"), F.col("changed_at")] + [F.col(c).asc_nulls_first() for c in CUSTOMER_FIELDS]
    w = Window.partitionBy("customer_id").orderBy(*order)
    prev_same = [F.lag(c).over(w).eqNullSafe(F.col(c)) for c in CUSTOMER_FIELDS]
    has_prev = F.lag("_stage").over(w).isNotNull()
    altered = ~has_prev | ~F.coalesce(
        prev_same[0] & prev_same[1] & prev_same[2] & prev_same[3] & prev_same[4], F.lit(False)
    )
    seq = base.unionByName(staged).withColumn("_altered", F.when(F.col("_stage") == 1, altered))
    # Struct comparison puts nulls first, matching the window order.
    last = F.max_by(F.struct(*CUSTOMER_FIELDS), F.struct("_stage", "changed_at", *CUSTOMER_FIELDS))
    result = seq.groupBy("customer_id").agg(
        last.alias("_final"),
        F.max("created_at").alias("_created"),
        F.max("updated_at").alias("_updated"),
        F.min(F.when(F.col("_stage") == 1, F.col("changed_at"))).alias("_first_change"),
        F.max(F.when(F.col("_altered"), F.col("changed_at"))).alias("_last_altered"),
        F.min("_stage").alias("_is_new"),
    )
    touched = result.select(
        "customer_id",
        *[F.col(f"_final.{c}").alias(c) for c in CUSTOMER_FIELDS],
        F.when(F.col("_is_new") == 1, F.col("_first_change")).otherwise(F.col("_created")).alias("created_at"),
        F.coalesce(F.col("_last_altered"), F.col("_updated")).alias("updated_at"),
    )
    return untouched.unionByName(touched)


def first_versions(customers: DataFrame) -> DataFrame:
    """Customers as the history that they start with."""
    return customers.select("customer_id", *CUSTOMER_FIELDS, F.lit(None).cast("timestamp").alias("valid_from"))


def extend_history(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Every version of each customer's details with the time it was valid.

    ``history`` has the versions known so far (customer_id, the fields, valid_from; null for a first one), and
    ``updates`` the change feed. A change starts a version if any field differs from the version before it,
    compared exactly. Of changes at one time, the one with the greatest fields counts. Applying a feed again adds
    nothing. A change that came with an earlier feed and altered nothing then isn't kept, so feeds should be
    applied in the order of their times.
    """
    fields = F.struct(*CUSTOMER_FIELDS)
    changes = updates.select("customer_id", *CUSTOMER_FIELDS, F.col("changed_at").alias("valid_from"))
    known = history.select("customer_id", *CUSTOMER_FIELDS, "valid_from").unionByName(changes)
    states = known.groupBy("customer_id", "valid_from").agg(F.max(fields).alias("now"))
    in_time = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    versions = states.withColumn("before", F.lag("now").over(in_time)).where(~F.col("before").eqNullSafe(F.col("now")))
    return versions.select(
        "customer_id", F.row_number().over(in_time).alias("version"), "now.*", "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), F.lead(F.lit(1)).over(in_time).isNull().alias("is_current"),
    )


CUSTOMER_HISTORY_SQL = """WITH states AS (
  SELECT customer_id, first_name, last_name, email, phone, date_of_birth, NULL::TIMESTAMPTZ AS valid_from FROM customers
  UNION ALL
  SELECT customer_id, first_name, last_name, email, phone, date_of_birth, changed_at FROM customer_updates
  QUALIFY row_number() OVER (PARTITION BY customer_id, changed_at ORDER BY first_name DESC NULLS LAST, last_name DESC NULLS LAST,
    email DESC NULLS LAST, phone DESC NULLS LAST, date_of_birth DESC NULLS LAST) = 1
),
versions AS (
  SELECT * FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR (first_name, last_name, email, phone, date_of_birth) IS DISTINCT FROM
    (lag(first_name) OVER w, lag(last_name) OVER w, lag(email) OVER w, lag(phone) OVER w, lag(date_of_birth) OVER w)
)
SELECT customer_id, (row_number() OVER w)::INT AS version, first_name, last_name, email, phone, date_of_birth, valid_from,
  lead(valid_from) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY valid_from NULLS FIRST)"""


def summary_for_dates(t: DataFrame) -> DataFrame:
    """The daily activity summary of the given current transactions."""
    return summaries.daily_activity_summary(t)


def create_daily_summary(t: DataFrame, path: str) -> DataFrame:
    """Write the daily summary of ``t`` as a new version of the table at ``path``."""
    return replace_table(summary_for_dates(t), path)


def recorded_dates(spark: SparkSession, record: str, compute) -> list:
    """Dates to refresh, recorded at ``record`` before any table changes.

    If a previous attempt recorded dates and stopped before finishing, those
    dates are refreshed too, so a retry never leaves a summary stale even
    though the transaction merge it repeats is a no-op.
    """
    try:
        earlier = [r["d"] for r in spark.read.parquet(record).collect()]
    except AnalysisException:
        earlier = []
    dates = sorted(set(earlier) | set(compute()))
    spark.createDataFrame([(d,) for d in dates], "d date").write.mode("overwrite").parquet(record)
    return dates


def clear_record(spark: SparkSession, record: str) -> None:
    """Mark the recorded dates as applied."""
    spark.createDataFrame([], "d date").write.mode("overwrite").parquet(record)


def update_daily_summary(
    spark: SparkSession, txn_path: str, summary_path: str, batch: DataFrame, staging: str
) -> DataFrame:
    """Apply ``batch`` to the stored transactions and refresh the summary rows of
    the dates it touches, reading only those date partitions.

    Touched dates are the dates of changed transactions before and after the
    change; late rows and corrected statuses therefore update days already
    stored. Only the touched dates' transactions are read and summarised.
    Reapplying the batch changes nothing.
    """
    record = summary_path.rstrip("/") + "_pending"
    winners, planned = plan_merge(spark, txn_path, batch, os.path.join(staging, "txns"))
    dates = recorded_dates(spark, record, lambda: planned)
    apply_merge(spark, txn_path, winners, planned)
    summary = read_latest(spark, summary_path)
    if not dates:
        return summary
    fresh = summary_for_dates(spark.read.parquet(txn_path).where(F.col(DATE_COLUMN).isin(dates)))
    # The summary holds one row per day, so it is rebuilt whole: untouched days
    # as stored, touched days fresh; a day left without transactions drops out.
    merged = summary.where(~F.col("txn_date").isin(dates)).unionByName(fresh)
    updated = replace_table(merged, summary_path)
    clear_record(spark, record)
    return updated


def write_and_verify(txns: DataFrame, path: str) -> DataFrame:
    """Write every feed row, repeats included, partitioned by date; read it back,
    check it against the input, and report rows and amount per date.

    The check compares, per date, the row count and two independent order-free
    hash sums of all columns between input and read-back; any lost, added or
    altered row changes them.
    """
    written = write_by_date(txns, path, TS, ["account_id", TS])
    back = written.select(*txns.columns)

    def fingerprint(df: DataFrame) -> DataFrame:
        cols = [F.col(c) for c in df.columns]
        return df.groupBy(txn_date(TS).alias("txn_date")).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(F.xxhash64(*cols).cast("decimal(38,0)")).alias("h1"),
            F.sum(F.hash(*cols).cast("decimal(38,0)")).alias("h2"),
        )

    a = fingerprint(txns).alias("a")
    b = fingerprint(back).alias("b")
    diff = a.join(b, F.col("a.txn_date").eqNullSafe(F.col("b.txn_date")), "full_outer").where(
        ~(
            F.col("a.n").eqNullSafe(F.col("b.n"))
            & F.col("a.h1").eqNullSafe(F.col("b.h1"))
            & F.col("a.h2").eqNullSafe(F.col("b.h2"))
        )
    )
    if not diff.isEmpty():
        raise RuntimeError(f"round trip of {path} does not match its input")
    return back.groupBy(txn_date(TS).alias("txn_date")).agg(
        F.count(F.lit(1)).alias("row_count"), money_sum("amount").alias("amount_sum")
    )


WRITE_PARTITIONED_TABLES_SQL = """SELECT CAST(txn_timestamp AS DATE) AS txn_date, count(*) AS row_count,
  CAST(sum(amount) AS DECIMAL(28,2)) AS amount_sum FROM txns GROUP BY 1"""


APPLY_CUSTOMER_UPDATES_SQL = """WITH ch AS (SELECT DISTINCT * FROM customer_updates),
seq AS (
  SELECT customer_id, first_name, last_name, email, phone, date_of_birth, 0 AS stage,
    NULL::TIMESTAMPTZ AS changed_at, created_at, updated_at FROM customers
  UNION ALL
  SELECT customer_id, first_name, last_name, email, phone, date_of_birth, 1, changed_at, NULL, NULL FROM ch
),
o AS (
  SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY customer_id) AS n,
    lag(stage) OVER w AS p_stage,
    (lag(first_name) OVER w IS NOT DISTINCT FROM first_name AND lag(last_name) OVER w IS NOT DISTINCT FROM last_name
     AND lag(email) OVER w IS NOT DISTINCT FROM email AND lag(phone) OVER w IS NOT DISTINCT FROM phone
     AND lag(date_of_birth) OVER w IS NOT DISTINCT FROM date_of_birth) AS same
  FROM seq
  WINDOW w AS (PARTITION BY customer_id ORDER BY stage, changed_at, first_name NULLS FIRST,
    last_name NULLS FIRST, email NULLS FIRST, phone NULLS FIRST, date_of_birth NULLS FIRST)
)
SELECT f.customer_id, f.first_name, f.last_name, f.email, f.phone, f.date_of_birth,
  CASE WHEN min(o.stage) = 1 THEN min(o.changed_at) FILTER (WHERE o.stage = 1) ELSE max(o.created_at) END AS created_at,
  coalesce(max(o.changed_at) FILTER (WHERE o.stage = 1 AND (o.p_stage IS NULL OR NOT o.same)), max(o.updated_at)) AS updated_at
FROM o JOIN o f ON f.customer_id = o.customer_id AND f.rn = f.n
GROUP BY f.customer_id, f.first_name, f.last_name, f.email, f.phone, f.date_of_birth"""

CURRENT_NORMALISED_TXNS_SQL = """SELECT transaction_id, account_id, related_account_id, card_id, merchant_id, branch_id,
  lower(trim(transaction_type)) AS transaction_type, amount, currency, order_id, lower(trim(status)) AS status,
  lower(trim(channel)) AS channel, txn_timestamp, created_at, merchant_city, merchant_country, txn_raw_json
FROM txns QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY created_at DESC) = 1"""

"""Per-entity ordered computations that stay balanced under heavy skew.

Trailing counts ("how many events of this account in the last five minutes"),
predecessor lookups ("the card's previous use") and preceding-row statistics
("mean of the account's previous 20 amounts") are window functions over an
entity's events in time order. A plain ``Window.partitionBy(entity)`` puts all
of an entity's events in one task; one collections account with a tenth of
all transactions would then make one task read a tenth of the table.

These helpers split each entity's events into bounded slices and copy into
each slice just the context its windows need from the slice before:

* ``time_sliced``: slices of a fixed time length; the context is every event
  within the look-back span before the slice. Exact for look-backs bounded
  in time (trailing counts, predecessors closer than a gap).
* ``row_sliced``: slices of a fixed number of events in order; the context
  is the last ``look_back`` events before the slice. Exact for look-backs
  bounded in rows. The position of each event is found from per-(entity,
  hour) counts and their running totals, so no step orders an entity's whole
  history in one task.

A slice holds at most one time slice or ``rows_per_slice`` events plus its
context, whatever the entity's share of the data. Each copy of an event
carries ``_context``; results are read from the non-context copies only.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fraudlens.functions import epoch_micros, int_div

SLICE = "_slice"
CONTEXT = "_context"
POS = "_pos"
MICROS = "_us"
SIGN = "_sign"

_MICRO = 1_000_000


def time_sliced(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    look_back_seconds: int,
    slice_seconds: int | None = None,
) -> tuple[DataFrame, Window]:
    """Copy events into (entity, time slice) groups with look-back context.

    Returns the expanded rows (with ``_us`` microseconds, ``_slice`` and
    ``_context`` columns) and the window partitioning to use over them.
    Every event later than ``slice start - look_back`` is present in the
    slice, so any window looking back at most ``look_back_seconds`` from a
    non-context row sees exactly the events it would see over the whole
    history.
    """
    if slice_seconds is None:
        slice_seconds = max(4 * look_back_seconds, 3600)
    if slice_seconds < look_back_seconds:
        raise ValueError("a slice must be at least as long as the look-back span")
    length = slice_seconds * _MICRO
    span = look_back_seconds * _MICRO
    us = epoch_micros(ts)
    own = int_div(MICROS, length)
    # An event is context for the next slice when it lies within the look-back
    # span of that slice's start.
    needed_next = F.col(MICROS) > (own + 1) * F.lit(length) - F.lit(span)
    copies = F.when(
        needed_next,
        F.array(
            F.struct(own.alias("s"), F.lit(False).alias("c")),
            F.struct((own + 1).alias("s"), F.lit(True).alias("c")),
        ),
    ).otherwise(F.array(F.struct(own.alias("s"), F.lit(False).alias("c"))))
    expanded = (
        df.withColumn(MICROS, us)
        .withColumn("_copy", F.explode(copies))
        .withColumn(SLICE, F.col("_copy.s"))
        .withColumn(CONTEXT, F.col("_copy.c"))
        .drop("_copy")
    )
    return expanded, Window.partitionBy(*keys, SLICE)


def with_departures(expanded: DataFrame, keys: Sequence[str], span_seconds: int) -> DataFrame:
    """Each row of ``time_sliced`` twice: when it comes (``_sign`` 1), and when it is ``span_seconds`` old (``_sign`` -1).

    A trailing sum is then the sum of all signed values so far. A window that only grows reads each row once, while
    one that slides adds up all its rows again for every row, which takes ever longer the busier an entity is.
    Rows are dealt to their slices before they are doubled.
    """
    came = F.struct(F.col(MICROS).alias("at"), F.lit(1).alias("sign"))
    left = F.struct((F.col(MICROS) + span_seconds * _MICRO).alias("at"), F.lit(-1).alias("sign"))
    moves = F.when(F.col(MICROS).isNull(), F.array(came)).otherwise(F.array(came, left))
    doubled = expanded.repartition(*keys, SLICE).withColumn("_move", F.explode(moves))
    return doubled.withColumns({MICROS: F.col("_move.at"), SIGN: F.col("_move.sign")}).drop("_move")


def trailing_counts(
    df: DataFrame,
    keys: Sequence[str],
    ts: str,
    span_seconds: int,
    slice_seconds: int | None = None,
) -> DataFrame:
    """Each row with ``trailing_count``: events of its entity in (ts - span, ts].

    Events at equal times count together. Timestamps are compared to the
    microsecond.
    """
    expanded, part = time_sliced(df, keys, ts, span_seconds, slice_seconds)
    so_far = part.orderBy(MICROS).rangeBetween(Window.unboundedPreceding, 0)
    return (
        with_departures(expanded, keys, span_seconds)
        .withColumn("trailing_count", F.sum(SIGN).over(so_far))
        .where(~F.col(CONTEXT) & (F.col(SIGN) == 1))
        .drop(MICROS, SLICE, CONTEXT, SIGN)
    )


def breaches(
    counted: DataFrame, keys: Sequence[str], ts: str, threshold: int
) -> DataFrame:
    """Per entity: peak trailing count and first time it went above ``threshold``."""
    return (
        counted.where(F.col("trailing_count") > threshold)
        .groupBy(*keys)
        .agg(F.max("trailing_count").alias("peak_count"), F.min(ts).alias("first_breach"))
    )


def _hour_of(ts: str) -> Column:
    return int_div(epoch_micros(ts), 3600 * _MICRO)


def with_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str) -> DataFrame:
    """Add ``_pos``: the 0-based position of each event in its entity's order.

    ``order`` must start with ``ts`` and end on a unique column. Positions come
    from per-(entity, hour) counts with running totals over an entity's hours,
    plus a row number inside the hour; the largest window partition is one
    entity-hour.
    """
    hour = "_hour"
    with_hour = df.withColumn(hour, _hour_of(ts))
    counts = with_hour.groupBy(*keys, hour).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy(hour).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = Window.partitionBy(*keys, hour).orderBy(*order)
    return (
        with_hour.join(offsets, [*keys, hour])
        .withColumn(POS, F.col("_offset") + F.row_number().over(within) - 1)
        .drop(hour, "_offset")
    )


def row_sliced(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
    look_back: int,
    rows_per_slice: int = 100_000,
) -> tuple[DataFrame, Window]:
    """Copy events into (entity, slice of positions) groups with row context.

    Returns expanded rows with ``_pos``, ``_slice`` and ``_context`` and the
    window, ordered by position, to use over them. A window looking back at
    most ``look_back`` rows from a non-context row sees the same rows as over
    the entity's whole history.
    """
    if rows_per_slice <= look_back:
        raise ValueError("a slice must hold more rows than the look-back")
    positioned = with_positions(df, keys, order, ts)
    own = int_div(POS, rows_per_slice)
    needed_next = F.pmod(F.col(POS), F.lit(rows_per_slice)) >= rows_per_slice - look_back
    copies = F.when(
        needed_next,
        F.array(
            F.struct(own.alias("s"), F.lit(False).alias("c")),
            F.struct((own + 1).alias("s"), F.lit(True).alias("c")),
        ),
    ).otherwise(F.array(F.struct(own.alias("s"), F.lit(False).alias("c"))))
    expanded = (
        positioned.withColumn("_copy", F.explode(copies))
        .withColumn(SLICE, F.col("_copy.s"))
        .withColumn(CONTEXT, F.col("_copy.c"))
        .drop("_copy")
    )
    return expanded, Window.partitionBy(*keys, SLICE).orderBy(POS)


def running_total(df: DataFrame, keys: Sequence[str], part: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over an entity's rows up to and with this one, by ``order``.

    ``part`` must rise with ``order``. Its totals carry over from one part to
    the next, so the largest window partition is one part of an entity.
    """
    before = Window.partitionBy(*keys).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    totals = df.groupBy(*keys, part).agg(F.sum(value).alias("_sum"))
    carried = totals.withColumn("_carried", F.coalesce(F.sum("_sum").over(before), F.lit(0))).drop("_sum")
    within = Window.partitionBy(*keys, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return df.join(carried, [*keys, part]).withColumn(name, F.col("_carried") + F.sum(value).over(within)).drop("_carried")

"""Table contracts applied as whole-table jobs: column defaults, legacy CSV
extracts, repeatable id assignment and a keyed preview.

* ``apply_defaults`` fills the columns an extract lacks with their declared
  defaults; an explicit null stays null.
* ``load_csv`` reads a headed CSV holding some of a table's columns in any
  order, binds them by header name (accepting legacy names), types them and
  fills the rest with defaults.
* ``assign_ids`` numbers rows without an id after the largest stored id, in a
  total order, without funnelling the rows through one task.
* ``preview`` shows the first rows by key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from fraudlens.schemas import NOW, TABLES

# Header names of older extracts and the columns they stand for.
LEGACY_HEADERS = {"card_hash": "card_number_hash"}


def _as_of(as_of: dt.datetime | None) -> Column:
    return F.current_timestamp() if as_of is None else F.lit(as_of)


def apply_defaults(df: DataFrame, table: str, as_of: dt.datetime | None = None) -> DataFrame:
    """All declared columns of ``table``, in order: present columns as they are
    (cast to the declared type), absent ones filled with their default or null.

    ``as_of`` stands for the load time of defaults declared as "now".
    """
    decl = TABLES[table]
    present = set(df.columns)
    cols = []
    for field in decl.schema.fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
            continue
        default = decl.defaults.get(field.name)
        if default is NOW:
            value = _as_of(as_of)
        elif default is None:
            value = F.lit(None)
        else:
            value = F.lit(default)
        cols.append(value.cast(field.dataType).alias(field.name))
    return df.select(*cols)


def _typed(raw: Column, field) -> Column:
    if isinstance(field.dataType, BooleanType):
        text = F.lower(F.trim(raw))
        return (
            F.when(text.isin("1", "true", "t", "yes"), F.lit(True))
            .when(text.isin("0", "false", "f", "no"), F.lit(False))
            .otherwise(F.lit(None).cast("boolean"))
        )
    return raw.try_cast(field.dataType)


def load_csv(
    spark: SparkSession, table: str, path: str, as_of: dt.datetime | None = None
) -> DataFrame:
    """Load a headed CSV extract of ``table``, a file or a folder, into its full typed schema.

    Every field is read as text, bound to its column by header name, then
    typed; 0/1 flags become booleans and an empty field is null. Columns the
    file lacks take their declared defaults. Files of one folder may order their
    columns differently. Inside a quoted field a doubled quote stands for one.
    """
    reader = spark.read.option("header", True).option("inferSchema", False).option("escape", '"')
    alike: dict[tuple[str, ...], list[str]] = {}
    for file in map(unquote, reader.csv(path).inputFiles()):
        alike.setdefault(tuple(reader.csv(file).columns), []).append(file)
    loaded = [_bind(reader.csv(files), table, as_of) for files in alike.values()]
    return reduce(lambda a, b: a.unionByName(b), loaded or [_bind(reader.csv(path), table, as_of)])


def _bind(raw: DataFrame, table: str, as_of: dt.datetime | None) -> DataFrame:
    fields = {f.name: f for f in TABLES[table].schema.fields}
    bound = []
    for header in raw.columns:
        name = LEGACY_HEADERS.get(header.strip().lower(), header.strip().lower())
        if name in fields:
            bound.append(_typed(F.col(f"`{header}`"), fields[name]).alias(name))
    return apply_defaults(raw.select(*bound), table, as_of)


def assign_ids(
    new: DataFrame,
    existing: DataFrame,
    id_col: str,
    order_by: Sequence[Column | str],
    scratch: str,
) -> DataFrame:
    """Number ``new`` rows max(existing id) + 1, + 2, ... in ``order_by`` order.

    The order must be total up to identical rows. Rows are range-partitioned on
    the order and sorted within each partition; a row's rank is its position
    in its partition plus the sizes of the partitions before it. The sorted
    rows are written to ``scratch`` once, so the numbering is computed from one
    materialised copy and a lost executor cannot renumber anything.
    """
    spark = new.sparkSession
    start_row = existing.agg(F.max(id_col).alias("m")).first()
    start = (start_row["m"] if start_row is not None else None) or 0
    order = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]
    body = new.drop(id_col) if id_col in new.columns else new
    ranked = (
        body.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    ranked.write.mode("overwrite").parquet(scratch)
    stored = spark.read.parquet(scratch)
    # _seq is the partition index in its upper bits and the row's position in
    # the partition in its lower 33 bits.
    stored = stored.withColumn("_pos", F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), 33))
    sizes = stored.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition of the sorted rows: small and bounded by the
    # partition count, so a global running total and a broadcast are safe.
    running = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0))).drop("_n")
    numbered = stored.join(F.broadcast(before), "_part").withColumn(
        id_col, F.lit(start) + F.col("_offset") + F.col("_pos") + 1
    )
    return numbered.select(id_col, *body.columns)


def preview(df: DataFrame, keys: Sequence[str], n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order."""
    return df.orderBy(*keys).limit(n)


PREVIEW_ROWS_SQL = """SELECT * FROM txns ORDER BY transaction_id, created_at LIMIT 10"""

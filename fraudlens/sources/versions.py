"""Tables that are replaced whole, and stay readable if the job stops at any point.

Every version is written to a folder of its own under the table's path, and
Spark marks it with ``_SUCCESS`` once it is complete. Readers take the newest
complete version, so a half-written one is never seen and an older one is
never touched.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession


def version_numbers(spark: SparkSession, path: str, inside: str = "") -> list[int]:
    """Numbers of the version folders at ``path`` (that hold the file ``inside``), none if there are none."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version-*{inside}")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return [int(re.findall(r"/version-(\d+)", s.getPath().toString())[-1]) for s in found or []]


def read_latest(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete version of the table at ``path``, or None."""
    complete = version_numbers(spark, path, "/_SUCCESS")
    return spark.read.parquet(f"{path.rstrip('/')}/version-{max(complete)}") if complete else None


def replace_table(rows: DataFrame, path: str, made: list[str] | None = None) -> DataFrame:
    """Write ``rows``, which may read the current version, as the next version of the table at ``path``.

    A job that replaces a table many times passes the same list ``made`` each time: of its own versions, only
    the newest and the one before it (which someone may still be reading) are kept.
    """
    spark = rows.sparkSession
    target = f"{path.rstrip('/')}/version-{max(version_numbers(spark, path), default=0) + 1}"
    rows.write.parquet(target)
    if made is not None:
        made.append(target)
        while len(made) > 2:
            remove_own(spark, made.pop(0))
    return spark.read.parquet(target)


def remove_own(spark: SparkSession, folder: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

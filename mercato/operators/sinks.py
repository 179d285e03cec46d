"""Sinks: partition replacement, whole-table rebuilds and append-only loads.

Dimensions and other tables that are built whole keep one folder for each version, of which readers see
the newest. Silver, Quarantine and fact tables are Parquet folders partitioned by ``business_date``.
A build replaces exactly the requested dates: dates with rows are swapped in by dynamic
partition overwrite; requested dates that produced nothing are overwritten with an empty
file, so a rerun over an emptied load clears the date. Other dates are never touched.
"""

from __future__ import annotations

import datetime as dt
import re
import time
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def date_list(start, end) -> list[dt.date]:
    """Every calendar date from start to end inclusive (bounded by the calendar, not the data)."""
    s, e = _as_date(start), _as_date(end)
    return [s + dt.timedelta(days=i) for i in range((e - s).days + 1)]


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def on_dates(column: str, dates: Iterable[dt.date]) -> Column:
    """Whether a date column holds one of the dates.

    They go to Spark as one text: hundreds of literals made one by one take seconds for each filter.
    """
    listed = ", ".join(f"DATE'{d.isoformat()}'" for d in dates)
    return F.expr(f"`{column}` IN ({listed})") if listed else F.lit(False)


def replace_partitions(
    df: DataFrame,
    path: str,
    dates: Iterable,
    sort_by: Sequence[str] = (),
    partition: str = "business_date",
) -> list[dt.date]:
    """Replace the partitions of `dates` under `path` with the rows of `df`; return the dates
    that came out empty (and were cleared).

    Rows are rebalanced by date (adaptive execution splits a heavy date over several tasks
    and merges light ones) and sorted by their key inside each file, so Parquet statistics
    let readers skip row groups.
    """
    spark = df.sparkSession
    requested = sorted({_as_date(d) for d in dates})
    rows = df.where(on_dates(partition, requested)) if requested else df.limit(0)
    before = _date_files(_stored(spark, path, df.schema), partition, requested)
    (
        balanced(rows, partition)
        .sortWithinPartitions(partition, *sort_by)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition)
        .parquet(path)
    )
    stored = _stored(spark, path, df.schema)
    after = _date_files(stored, partition, requested)
    # Every write names its files anew, so a date that still has its old file produced no
    # rows now; it is the one to clear, unless it was empty before.
    unwritten = [d for d in sorted(before) if after.get(d) == before[d]]
    written = set(after) - set(unwritten)
    stale = []
    if unwritten:
        stale = [r[0] for r in stored.where(on_dates(partition, unwritten)).select(partition).distinct().collect()]
    if stale:
        payload = T.StructType([f for f in df.schema.fields if f.name != partition])
        blank = spark.createDataFrame([], payload)
        for d in stale:
            blank.coalesce(1).write.mode("overwrite").parquet(f"{path}/{partition}={d.isoformat()}")
    empty = [d for d in requested if d not in written]
    return empty


def balanced(rows: DataFrame, partition: str) -> DataFrame:
    """Rows brought together by partition value for a partitioned write.

    An explicit task count keeps small writes spread over all cores (one writer would create
    every partition folder alone); a heavy value is still split.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return rows.hint("rebalance", tasks, partition)


def _stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table as it is now; None if it is absent."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _date_files(stored: DataFrame | None, partition: str, requested: list[dt.date]) -> dict[dt.date, str]:
    """The first file name of each requested date that has one; no file is opened."""
    names = stored.inputFiles() if stored is not None and requested else []
    found = [m.groups() for m in (re.search(rf"/{partition}=([\d-]+)/([^/]+)$", name) for name in names) if m]
    first = {dt.date.fromisoformat(day): name for day, name in sorted(found, reverse=True)}
    return {d: first[d] for d in requested if d in first}


VERSION = "_version"


def versions_path(path: str) -> str:
    """Where the versions of a table that are whole are noted."""
    return f"{path}_versions"


def publish_version(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> None:
    """Replace a whole table at once: readers find the old rows until all new ones are written.

    Each version has a folder of its own and counts from when it is noted as whole, so that a failed
    write leaves the table as it was. Older versions stay on disk, as a reader may still be using them.
    """
    version = time.time_ns()
    rebuild_table(df, f"{path}/{VERSION}={version}", sort_by)
    df.sparkSession.createDataFrame([(version,)], f"{VERSION} long").coalesce(1).write.mode("append").parquet(versions_path(path))


def read_newest_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The newest whole version of a table, looked up whenever the rows are read."""
    number = T.StructField(VERSION, T.LongType())
    newest = read_table(spark, versions_path(path), T.StructType([number])).agg(F.max(VERSION).alias(VERSION))
    stored = read_table(spark, path, T.StructType([*schema.fields, number]))
    return stored.join(F.broadcast(newest), VERSION, "left_semi").drop(VERSION)


def rebuild_table(df: DataFrame, path: str, sort_by: Sequence[str] = ()) -> None:
    """Write a whole table to a folder, in place of what is there."""
    out = df.sortWithinPartitions(*sort_by) if sort_by else df
    out.write.mode("overwrite").parquet(path)


def append_rows(df: DataFrame, path: str, partition: str | None = None) -> None:
    """Append rows to a table; existing files are never rewritten."""
    if partition:
        balanced(df, partition).write.mode("append").partitionBy(partition).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a written table with its declared schema (an absent or empty table reads as no rows)."""
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:  # the folder does not exist yet
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise

"""Typed ingest of quoted CSV exports of the shop's customer, seller and review tables.

Each source file must exist and start with exactly its contract's header, in order and
case (a UTF-8 byte-order mark is ignored). All files are checked before anything is
written; then each is read with its declared schema (zip prefixes stay text, quoted
empties become NULL, line breaks inside quoted fields are kept), a row that does not fit
fails the job, and the target table is overwritten.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato import contracts as C
from mercato.operators.sinks import rebuild_table

# Source name -> (file name, declared schema).
SHOP_SOURCES: dict[str, tuple[str, T.StructType]] = {
    "customers": ("customers.csv", C.SHOP_CUSTOMERS),
    "sellers": ("sellers.csv", C.SHOP_SELLERS),
    "reviews": ("reviews.csv", C.SHOP_REVIEWS),
}

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


class SourceSchemaError(RuntimeError):
    """A source file is missing or its header differs from the contract."""


class SourceConstraintError(RuntimeError):
    """A source violates its key or not-null constraints."""


def _header(spark: SparkSession, path: str) -> list[str] | None:
    """The header names of a CSV file (BOM dropped, quotes stripped), or None if absent."""
    try:
        first = spark.read.text(path).limit(1).collect()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise
    if not first:
        return []
    line = first[0][0].lstrip("\ufeff")
    rows = spark.createDataFrame([(line,)], "line string")
    names = rows.select(F.from_csv("line", ", ".join(f"c{i} string" for i in range(line.count(",") + 1))).alias("h"))
    return [v for v in names.first()["h"]]


def check_headers(spark: SparkSession, folder: str, sources: Mapping = SHOP_SOURCES) -> DataFrame:
    """One row per expected source: ok, and 'missing file' or 'header mismatch' when not."""
    results = []
    for name, (file_name, schema) in sources.items():
        header = _header(spark, f"{folder.rstrip('/')}/{file_name}")
        if header is None:
            results.append((name, False, "missing file"))
        elif header != [f.name for f in schema.fields]:
            results.append((name, False, "header mismatch"))
        else:
            results.append((name, True, None))
    return spark.createDataFrame(results, "source_name string, ok boolean, problem string")


def read_source(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read one quoted CSV export with its declared types; a row that does not parse fails."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("enforceSchema", False)
        .option("timestampNTZFormat", TIMESTAMP_FORMAT)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def ingest_sources(
    spark: SparkSession, folder: str, target_root: str, sources: Mapping = SHOP_SOURCES, check_constraints: bool = True
) -> DataFrame:
    """Check every header and the sources' key and not-null constraints, then load each
    source into `<target_root>/<source>` (overwrite). Nothing is written when a check fails.

    Returns one row per source with its loaded row count.
    """
    problems = [r for r in check_headers(spark, folder, sources).collect() if not r.ok]
    if problems:
        detail = ", ".join(f"{r.source_name}: {r.problem}" for r in problems)
        raise SourceSchemaError(f"refusing to load: {detail}")
    frames = {name: read_source(spark, f"{folder.rstrip('/')}/{file_name}", schema) for name, (file_name, schema) in sources.items()}
    if check_constraints and set(SHOP_SOURCES) <= set(frames):
        from mercato.plans.checks import source_constraints

        bad = (
            source_constraints(frames["customers"], frames["sellers"], frames["reviews"])
            .where(F.col("violations") > 0)
            .collect()
        )
        if bad:
            detail = ", ".join(f"{r.table_name}.{r.column_name} {r.check_kind}: {r.violations}" for r in bad)
            raise SourceConstraintError(f"refusing to load: {detail}")
    counts = []
    for name, df in frames.items():
        target = f"{target_root.rstrip('/')}/{name}"
        rebuild_table(df, target)
        counts.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(counts, "source_name string, rows bigint")

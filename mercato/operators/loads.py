"""Load visibility: which landed rows a reader may see.

A load is every landed row sharing one (_business_date, _loaded_at). Loads are appended
and never updated; a load becomes visible only once a manifest row commits it. Readers
always take the newest *committed* instant from the manifest, never from the data, so
an uncommitted newer load stays invisible and an empty committed load hides older rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_range(df: DataFrame, column: str, start=None, end=None) -> DataFrame:
    """Inclusive date range on a date column; None leaves that side open.

    The comparison is a plain predicate on the column, so Parquet pushes it down and a
    date-partitioned table prunes partitions.
    """
    if start is not None:
        df = df.where(F.col(column) >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col(column) <= F.lit(end).cast("date"))
    return df


def current_loads(shop_loads: DataFrame, start=None, end=None) -> DataFrame:
    """The newest committed instant per business date: (_business_date, _loaded_at).

    One row per business date, so its size is bounded by the calendar, not by the data.
    """
    manifest = in_range(shop_loads.select("_business_date", "_loaded_at"), "_business_date", start, end)
    return manifest.groupBy("_business_date").agg(F.max("_loaded_at").alias("_loaded_at"))


def current_load_rows(landed: DataFrame, shop_loads: DataFrame, start=None, end=None) -> DataFrame:
    """Landed rows of each date's newest committed load, repeats kept, columns unchanged.

    The newest-load table has one row per date (a proven bound), so it is broadcast and the
    semi join streams the landed table without a shuffle; on a date-partitioned landed table
    the same broadcast drives dynamic partition pruning.
    """
    newest = current_loads(shop_loads, start, end)
    rows = in_range(landed, "_business_date", start, end)
    return rows.join(F.broadcast(newest), ["_business_date", "_loaded_at"], "left_semi").select(*landed.columns)


def committed_rows(landed: DataFrame, shop_loads: DataFrame, start=None, end=None) -> DataFrame:
    """Landed rows of any committed load (any instant listed in the manifest)."""
    manifest = in_range(shop_loads.select("_business_date", "_loaded_at"), "_business_date", start, end).distinct()
    landed = in_range(landed, "_business_date", start, end)
    return landed.join(manifest, ["_business_date", "_loaded_at"], "left_semi").select(*landed.columns)


def newest_catalog_instant(catalog_loads: DataFrame) -> DataFrame:
    """The newest committed catalog instant overall, as a one-row DataFrame."""
    return catalog_loads.agg(F.max("_loaded_at").alias("_loaded_at")).where(F.col("_loaded_at").isNotNull())


def latest_snapshot(sheet: DataFrame, catalog_loads: DataFrame) -> DataFrame:
    """Rows of a catalog sheet at the newest committed file; older files are invisible."""
    newest = F.broadcast(newest_catalog_instant(catalog_loads))
    return sheet.join(newest, ["_loaded_at"], "left_semi").select(*sheet.columns)

"""Bring the built tables up to date, rebuilding only the dates that later loads or catalog files can have changed.

A log notes for each business date the load and the catalog file that its tables were built from, a
digest of their rows, and the date's Revenue. It is written last: a run that fails half-way is done again
by the next one, which still reports every date that differs from what was noted before.
"""

from __future__ import annotations

import datetime as dt
import time
from collections import defaultdict

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.operators.loads import current_load_rows, current_loads, newest_catalog_instant
from mercato.operators.sinks import append_rows, on_dates
from mercato.plans import jobs, silver
from mercato.plans.warehouse import PARTITIONED, Warehouse
from mercato.sources.shop import Shop

NOTED = ("loaded_at", "catalog_at", "digest", "revenue")


def catch_up(shop: Shop, wh: Warehouse, start=None, end=None) -> DataFrame:
    """Bring the range's dates and the dimensions up to date; on an empty warehouse, build them.

    Returns a row for each date whose rows changed: its Revenue before and after, and whether it has a
    load that it had not been built from. Dates without a load are left out, and before the first
    catalog file every date is empty.
    """
    run = time.time_ns()
    before = _noted(wh)
    newest = newest_catalog_instant(shop.catalog_loads).select(F.unix_micros("_loaded_at")).first()
    catalog = F.timestamp_micros(F.lit(newest[0] if newest else None).cast("long"))
    loads = current_loads(shop.shop_loads, start, end).select(F.col("_business_date").alias("business_date"), F.col("_loaded_at").alias("loaded_at"))
    now = loads.withColumn("catalog_at", catalog)
    old = before.select("business_date", *(F.col(c).alias(f"_{c}") for c in NOTED))
    same = F.col("loaded_at").eqNullSafe(F.col("_loaded_at")) & F.col("catalog_at").eqNullSafe(F.col("_catalog_at"))
    outdated = now.join(old, "business_date", "left").where(~same)

    reloaded, relisted = _dates_to_build(shop, outdated) if newest else ([], [])
    dates = sorted([*reloaded, *relisted])
    jobs.rebuild_dates(shop, wh, dates, reloaded)
    if newest and before.where(F.col("catalog_at") == catalog).isEmpty():
        jobs.build_dimensions(shop, wh)

    built = on_dates("business_date", dates)
    rows = outdated.join(_digests(wh, dates), "business_date", "left").select(
        "business_date",
        "loaded_at",
        "catalog_at",
        F.when(built, F.col("digest")).otherwise(F.col("_digest")).alias("digest"),
        F.coalesce(F.when(built, F.col("revenue")).otherwise(F.col("_revenue")), F.lit(0)).cast("decimal(28,2)").alias("revenue"),
        F.lit(run).alias("run"),
    )
    append_rows(rows.coalesce(1), wh.path("build_log"))
    return changes(wh, run)


def changes(wh: Warehouse, run: int) -> DataFrame:
    """The dates whose rows one run changed, read from the log."""
    old = _noted(wh, run).select("business_date", *(F.col(c).alias(f"_{c}") for c in NOTED))
    new = wh.read("build_log").where(F.col("run") == run).join(old, "business_date", "left")
    return new.where(~F.col("digest").eqNullSafe(F.col("_digest"))).select(
        "business_date",
        F.coalesce("_revenue", F.lit(0)).cast("decimal(28,2)").alias("revenue_before"),
        F.col("revenue").alias("revenue_after"),
        (F.col("_loaded_at").isNull() | (F.col("loaded_at") > F.col("_loaded_at"))).alias("has_new_load"),
    )


def _noted(wh: Warehouse, before_run: int | None = None) -> DataFrame:
    """What the log says of each date, as of now or of the start of a run."""
    log = wh.read("build_log")
    if before_run is not None:
        log = log.where(F.col("run") < before_run)
    return log.groupBy("business_date").agg(F.max_by(F.struct(*NOTED), "run").alias("_last")).select("business_date", "_last.*")


def _dates_to_build(shop: Shop, outdated: DataFrame) -> tuple[list[dt.date], list[dt.date]]:
    """Dates with another load or never built, and others with items of products that came to the catalog or left it.

    Only dates reach Spark's driver, so their number is bounded by the calendar.
    """
    has_new_load = ~F.col("loaded_at").eqNullSafe(F.col("_loaded_at")) | F.col("_catalog_at").isNull()
    reloaded, relisted, by_file = [], [], defaultdict(list)
    for r in outdated.select("business_date", has_new_load.alias("reloaded"), F.unix_micros("_catalog_at").alias("file")).collect():
        if r.reloaded:
            reloaded.append(r.business_date)
        else:
            by_file[r.file].append(r.business_date)
    for file, unsure in by_file.items():
        earlier = shop.with_tables(catalog_loads=shop.catalog_loads.where(F.unix_micros("_loaded_at") <= file))
        listed = silver.silver_products(earlier).select("product_id").unionAll(silver.silver_products(shop).select("product_id"))
        moved = listed.groupBy("product_id").count().where("count = 1")
        seen = jobs.touched_dates(shop, unsure)
        items = current_load_rows(seen.landed_order_items, seen.shop_loads).join(moved, "product_id", "left_semi")
        relisted += [r[0] for r in items.select("_business_date").distinct().collect()]
    return reloaded, relisted


def _digests(wh: Warehouse, dates: list[dt.date]) -> DataFrame:
    """A digest of each date's rows in all tables, whatever their order, and the date's Revenue."""
    digests = None
    for table in PARTITIONED:
        rows = wh.read(table).where(on_dates("business_date", dates))
        value = F.conv(F.substring(F.md5(F.to_json(F.struct(*rows.columns))), 1, 15), 16, 10).cast("decimal(38,0)")
        sold = F.when(F.col("counts_as_revenue"), F.col("price")) if table == "fact_order_items" else F.lit(None)
        part = rows.groupBy("business_date").agg(
            F.concat_ws(" ", F.lit(table), F.count(F.lit(1)), F.sum(value)).alias("_part"), F.sum(sold.cast("decimal(18,2)")).alias("_sold")
        )
        digests = part if digests is None else digests.unionByName(part)
    return digests.groupBy("business_date").agg(
        F.array_join(F.sort_array(F.collect_list("_part")), ", ").alias("digest"), F.sum("_sold").alias("revenue")
    )

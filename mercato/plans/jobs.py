"""Jobs that write: build steps, the daily run and the backfill.

Every step takes a date range, so one date and a two-year backfill are the same Spark
job shape. Steps replace exactly their dates' partitions (clearing dates that come out
empty) and can each be rerun alone:

* ``build_silver``     - Silver orders, items, payments and the Quarantine of the range;
* ``build_facts``      - the fact partitions, read from the written Silver tables;
* ``build_dimensions`` - product and date dimensions, rebuilt whole.

The load gate runs before anything is written, and the sixteen assertions run over the
whole written tables afterwards; a violation fails the job.
"""

from __future__ import annotations

import datetime as dt
import warnings
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato import contracts as C
from mercato.operators.copies import expand_copies
from mercato.operators.loads import current_loads, newest_catalog_instant
from mercato.operators.quality import raise_on_violations
from mercato.operators.sinks import VERSION, append_rows, date_list, on_dates, publish_version, replace_partitions, versions_path
from mercato.plans import checks, gold, silver
from mercato.plans.warehouse import SORT_KEYS, Warehouse
from mercato.sources.shop import Shop


SILVER_TABLES = ("silver_orders", "silver_order_items", "silver_payments", "quarantine")
#: Those that no catalog file can change.
WITHOUT_CATALOG = ("silver_orders", "silver_payments")


def build_silver(shop: Shop, wh: Warehouse, start, end, tables=SILVER_TABLES, dates=None, reloaded=None) -> None:
    """Write Silver orders, items, payments and the Quarantine for every date of the range.

    reloaded: the dates to write in tables that no catalog file can change; None for all.

    All four tables derive from the per-key winners, which are persisted (memory and disk)
    for the duration of the step; a lost executor only recomputes its share from the
    landed data.
    """
    dates = date_list(start, end) if dates is None else dates
    dates_of = {t: dates if reloaded is None or t not in WITHOUT_CATALOG else reloaded for t in tables}
    products = silver.silver_products(shop)
    orders = silver.order_winners(shop, start, end).persist(StorageLevel.MEMORY_AND_DISK)
    items = silver.item_winners(shop, start, end, orders, products).persist(StorageLevel.MEMORY_AND_DISK)
    payments = silver.payment_winners(shop, start, end, orders).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        outputs = {
            "silver_orders": lambda: silver.silver_orders_from(silver.valid_only(orders)),
            "silver_order_items": lambda: silver.silver_order_items_from(silver.valid_only(items)),
            "silver_payments": lambda: silver.silver_payments_from(silver.valid_only(payments)),
            "quarantine": lambda: expand_copies(
                silver.quarantine_counts_from_winners(shop, start, end, orders, items, payments), "_n"
            ).select(*silver.QUARANTINE_COLUMNS),
        }
        # The tables are independent writes over the same persisted winners, so they are
        # submitted as concurrent Spark jobs; the scheduler shares the executors among them.
        with ThreadPoolExecutor(max_workers=max(len(tables), 1)) as pool:
            futures = [
                pool.submit(replace_partitions, outputs[table](), wh.path(table), dates_of[table], SORT_KEYS[table])
                for table in tables
                if dates_of[table]
            ]
            for f in futures:
                f.result()
    finally:
        for df in (orders, items, payments):
            df.unpersist()


def build_facts(wh: Warehouse, start, end, dates=None) -> None:
    """Write the fact partitions of the range (or of `dates` in it) from the written Silver tables."""
    fact = gold.fact_order_items_from(wh.read("silver_order_items", start, end), wh.read("silver_orders", start, end))
    requested = date_list(start, end) if dates is None else dates
    replace_partitions(fact, wh.path("fact_order_items"), requested, SORT_KEYS["fact_order_items"])


def touched_dates(shop: Shop, dates: list[dt.date]) -> Shop:
    """The shop with the loads and landed rows of some business dates only."""
    tables = ("shop_loads", "landed_orders", "landed_order_items", "landed_payments")
    return shop.with_tables(**{t: getattr(shop, t).where(on_dates("_business_date", dates)) for t in tables})


def rebuild_dates(shop: Shop, wh: Warehouse, dates: list[dt.date], reloaded: list[dt.date] | None = None) -> None:
    """Build Silver, the Quarantine and the fact of some dates, reading no others, however far apart they lie.

    reloaded: those with another load, if for the others only the catalog changed.
    """
    if dates:
        first, last = min(dates), max(dates)
        build_silver(touched_dates(shop, dates), wh, first, last, dates=dates, reloaded=reloaded)
        build_facts(wh, first, last, dates=dates)


def build_dimensions(shop: Shop, wh: Warehouse, calendar_start=C.CALENDAR_START, calendar_end=C.CALENDAR_END) -> None:
    """Rebuild the product dimension from the newest catalog file, and the calendar."""
    dim = gold.dim_product_from(silver.silver_products(shop), silver.silver_product_categories(shop))
    publish_version(dim, wh.path("dim_product"), ["product_id"])
    spark = shop.shop_loads.sparkSession
    publish_version(gold.dim_date(spark, calendar_start, calendar_end), wh.path("dim_date"), ["calendar_date"])


def report(wh: Warehouse, start=None, end=None) -> DataFrame:
    """The live report over the written fact and the current product dimension."""
    return gold.daily_revenue_by_category_from(wh.read("fact_order_items"), wh.read("dim_product"), start, end)


def publish_report_view(wh: Warehouse, name: str = "daily_revenue_by_category") -> None:
    """Publish the report as a SQL view over the written fact and product dimension.

    The view is kept in the session's catalog, so other sessions can read it by name. It keeps
    its SQL text and is resolved again on every read, so it always sees the newest fact
    partitions and the current catalog (a dimension rebuild restates old dates without
    touching the fact). Publishing under the same name again replaces it.
    """
    fact, dim = wh.path("fact_order_items"), wh.path("dim_product")
    wh.spark.sql(
        f"""
        CREATE OR REPLACE VIEW {name} AS
        SELECT f.business_date AS business_date,
               coalesce(nullif(d.product_category, ''), '{C.UNCATEGORIZED}') AS product_category,
               CAST(sum(f.price) AS DECIMAL(28,2)) AS revenue,
               count(DISTINCT f.order_id) AS order_count,
               count(1) AS order_item_count
        FROM parquet.`{fact}` f
        LEFT JOIN (
            SELECT * FROM parquet.`{dim}` WHERE {VERSION} = (SELECT max({VERSION}) FROM parquet.`{versions_path(dim)}`)
        ) d ON d.product_id = f.product_id
        WHERE f.counts_as_revenue
        GROUP BY f.business_date, coalesce(nullif(d.product_category, ''), '{C.UNCATEGORIZED}')
        """
    )


def assertions(wh: Warehouse) -> DataFrame:
    """The sixteen assertions over the whole written tables."""
    return checks.build_assertions(
        wh.read("silver_orders"),
        wh.read("silver_order_items"),
        wh.read("silver_payments"),
        wh.read("quarantine"),
        wh.read("fact_order_items"),
        wh.read("dim_product"),
        report(wh),
    )


def _assert(wh: Warehouse, fail_on_violations: bool) -> None:
    checked = assertions(wh)
    if fail_on_violations:
        raise_on_violations(checked)
    else:
        bad = checked.where(F.col("violations") > 0).collect()
        for r in bad:
            warnings.warn(f"assertion {r.table_name} {r.check_kind}({r.check_columns}): {r.violations} violations")


def daily_run(shop: Shop, wh: Warehouse, day, fail_on_violations: bool = True) -> DataFrame:
    """Gate, build Silver with Quarantine, the fact and dimensions for one date, assert, and
    return that date's report read from the written tables."""
    checks.require_loads(shop, day, day)
    build_silver(shop, wh, day, day)
    build_facts(wh, day, day)
    build_dimensions(shop, wh)
    _assert(wh, fail_on_violations)
    return report(wh, day, day)


def _chunks(start, end, days: int | None):
    all_days = date_list(start, end)
    if not days:
        return [(all_days[0], all_days[-1])]
    return [(all_days[i], all_days[min(i + days, len(all_days)) - 1]) for i in range(0, len(all_days), days)]


def completed_chunks(wh: Warehouse) -> set[tuple[dt.date, dt.date, str]]:
    """Chunks that earlier backfills finished, with the sources that they were built from."""
    done = wh.read("backfill_progress").groupBy("chunk_start", "chunk_end").agg(F.max_by("sources", "finished_at").alias("sources"))
    return {(r.chunk_start, r.chunk_end, r.sources) for r in done.collect()}


def chunk_sources(shop: Shop, start, end) -> str:
    """A digest of what a chunk is built from: each date's newest load, and the newest catalog file."""
    loads = current_loads(shop.shop_loads, start, end).select(F.col("_business_date").cast("string").alias("date"), "_loaded_at")
    catalog = newest_catalog_instant(shop.catalog_loads).select(F.lit("catalog").alias("date"), "_loaded_at")
    instants = loads.union(catalog).select(F.concat_ws(" ", "date", F.unix_micros("_loaded_at")).alias("x"))
    return instants.agg(F.sha2(F.array_join(F.sort_array(F.collect_list("x")), ","), 256)).first()[0]


def backfill(
    shop: Shop,
    wh: Warehouse,
    start=None,
    end=None,
    chunk_days: int | None = None,
    resume: bool = False,
    on_chunk_done: Callable[[dt.date, dt.date], None] | None = None,
    fail_on_violations: bool = True,
) -> DataFrame:
    """Build every layer for an inclusive range, equal to a daily run per date.

    The whole range is gated first. By default the range is one Spark job per step;
    `chunk_days` splits it into chunks that each commit a row to a progress table after
    their partitions are written, so a stopped backfill can `resume` and skip chunks
    that are finished and whose loads and catalog have not changed since (a half-written chunk is simply redone; partition replacement makes that safe).
    Dimensions are built once, after all chunks.
    """
    if start is None or end is None:
        lo, hi = history_bounds(shop)
        start, end = start or lo, end or hi
    checks.require_loads(shop, start, end)
    finished = completed_chunks(wh) if resume else set()
    spark = shop.shop_loads.sparkSession
    for chunk_start, chunk_end in _chunks(start, end, chunk_days):
        sources = chunk_sources(shop, chunk_start, chunk_end)
        if (chunk_start, chunk_end, sources) in finished:
            continue
        build_silver(shop, wh, chunk_start, chunk_end)
        build_facts(wh, chunk_start, chunk_end)
        marker = spark.createDataFrame(
            [(chunk_start, chunk_end, sources)], "chunk_start date, chunk_end date, sources string"
        ).withColumn("finished_at", F.current_timestamp())
        append_rows(marker, wh.path("backfill_progress"))
        if on_chunk_done is not None:
            on_chunk_done(chunk_start, chunk_end)
    build_dimensions(shop, wh)
    _assert(wh, fail_on_violations)
    return report(wh, start, end)


def history_bounds(shop: Shop) -> tuple[dt.date, dt.date]:
    """First and last business date in the shop manifest (one tiny aggregate)."""
    row = shop.shop_loads.agg(F.min("_business_date").alias("lo"), F.max("_business_date").alias("hi")).first()
    if row is None or row.lo is None:
        raise checks.LoadGateRefused("no committed shop load at all")
    return row.lo, row.hi

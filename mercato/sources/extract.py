"""Extracts from the shop database into the landed tables, and reloads of landed dates.

An extract selects the orders purchased on each business date of a range (23:59:59 is
in, the next midnight is out), their items and payments (children inherit the parent's
date; orphans are not extracted), renders every column as text (NULL stays NULL, money
keeps its two decimals), and appends all rows with one load instant. Only then is one
manifest row per date appended, with per-table counts, also for a date with no rows: the
manifest row is what commits the load.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato import contracts as C
from mercato.operators.loads import current_load_rows
from mercato.operators.sinks import append_rows, date_list
from mercato.sources.shop import Shop


class LandedTables:
    """Append-only landed tables and the shop manifest under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame:
        from mercato.sources.shop import TABLE_SCHEMAS

        schema = TABLE_SCHEMAS[table]
        return self.spark.read.schema(schema).parquet(self.path(table)).select(*schema.fieldNames())

    def append(self, table: str, rows: DataFrame) -> None:
        """Append landed rows, stored apart by business date: reading a date reads no other's files."""
        append_rows(rows, self.path(table), "_business_date")

    def months(self) -> DataFrame:
        """Landed rows and loads of each table and month."""
        month = F.trunc("_business_date", "month").alias("month")
        counts = [F.count(F.lit(1)).alias("rows"), F.count_distinct("_business_date", "_loaded_at").alias("loads")]
        tables = [self.read(t).groupBy(F.lit(t).alias("table_name"), month).agg(*counts) for t in C.SHOP_TABLE_COUNT_KEYS]
        return reduce(DataFrame.unionByName, tables)


def _as_text(df: DataFrame, columns) -> DataFrame:
    out = []
    for name in columns:
        field = df.schema[name]
        kind = field.dataType.typeName()
        c = F.col(name)
        if kind in ("timestamp", "timestamp_ntz"):
            # The cast keeps zone-less times as they are; date_format would pass them through the session's zone.
            out.append(c.cast("string").substr(1, 19).alias(name))
        else:
            out.append(c.cast("string").alias(name))
    return df.select(*out, "_business_date")


def _commit(landed: LandedTables, dates: list[dt.date], counts: dict[str, DataFrame], instant) -> DataFrame:
    """Append one manifest row per date (zero counts included) and return them."""
    spark = landed.spark
    manifest = spark.createDataFrame([(d,) for d in dates], "_business_date date")
    for key, c in counts.items():
        manifest = manifest.join(c.withColumnRenamed("n", key), "_business_date", "left")
    manifest = manifest.fillna(0, list(counts))
    rows = manifest.select(
        "_business_date",
        F.lit(instant).cast("timestamp").alias("_loaded_at"),
        F.create_map(*[x for key in counts for x in (F.lit(key), F.col(key).cast("long"))]).alias("row_counts"),
    )
    append_rows(rows, landed.path("shop_loads"))
    return rows


def extract_shop(
    orders: DataFrame, items: DataFrame, payments: DataFrame, landed: LandedTables, start, end, instant=None
) -> DataFrame:
    """Extract every business date of the range as one load; returns the manifest rows.

    The purchase-time filter is a plain half-open range on the source column, so a JDBC
    or Parquet source evaluates it at the scan.
    """
    spark = landed.spark
    if instant is None:
        instant = spark.range(1).select(F.current_timestamp().alias("t")).first().t
    lo = F.lit(str(start)).cast("timestamp_ntz")
    hi = F.date_add(F.lit(str(end)).cast("date"), 1).cast("timestamp_ntz")
    ts = F.col("order_purchase_timestamp")
    picked = orders.where((ts >= lo) & (ts < hi)).withColumn("_business_date", F.to_date(ts))
    parents = picked.select("order_id", "_business_date")
    tables = {
        "landed_orders": (_as_text(picked, C.ORDER_COLUMNS), "orders"),
        "landed_order_items": (_as_text(items.join(parents, "order_id"), C.ORDER_ITEM_COLUMNS), "order_items"),
        "landed_payments": (_as_text(payments.join(parents, "order_id"), C.PAYMENT_COLUMNS), "order_payments"),
    }
    counts = {}
    for table, (rows, key) in tables.items():
        rows = rows.withColumn("_loaded_at", F.lit(instant).cast("timestamp")).persist()
        landed.append(table, rows)
        counts[key] = rows.groupBy("_business_date").agg(F.count(F.lit(1)).alias("n"))
        counts[key] = spark.createDataFrame(counts[key].collect(), "_business_date date, n long")
        rows.unpersist()
    return _commit(landed, date_list(start, end), counts, instant)


def reload_dates(shop: Shop, landed: LandedTables, start, end, instant) -> DataFrame:
    """Land each committed date's current rows again as a new load at `instant` and commit
    it with counts (a manifest row even for an empty current load)."""
    spark = landed.spark
    counts = {}
    for table, key in C.SHOP_TABLE_COUNT_KEYS.items():
        rows = current_load_rows(getattr(shop, table), shop.shop_loads, start, end).withColumn(
            "_loaded_at", F.lit(instant).cast("timestamp")
        ).persist()
        landed.append(table, rows)
        counts[key] = spark.createDataFrame(
            rows.groupBy("_business_date").agg(F.count(F.lit(1)).alias("n")).collect(), "_business_date date, n long"
        )
        rows.unpersist()
    dates = [
        r[0]
        for r in shop.shop_loads.where(F.col("_business_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
        .select("_business_date")
        .distinct()
        .orderBy("_business_date")
        .collect()
    ]
    return _commit(landed, dates, counts, instant)

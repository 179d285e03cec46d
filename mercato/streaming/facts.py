"""Keep the item-grain fact current from streams of orders and items.

One streaming state holds the newest committed row of every order and of every item of an order, under
the order's id. Items are judged with their order when the fact is read: a newer row of an order, a
newer item or a newer catalog thus changes the fact without any other row being written again, and it
doesn't matter which came first. An invalid newest row hides older ones and is quarantined with its reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.operators.copies import rank_key
from mercato.operators.rules import first_failure, record_key
from mercato.plans import silver
from mercato.plans.gold import fact_rows
from mercato.streaming.changes import Changes

KEYS = ["order_id", "item_number"]
RAW = ("customer_id", "order_status", "order_purchase_timestamp", "order_item_id", "product_id", "seller_id", "price", "freight_value")
#: An order's own row has no item number.
NEWEST = f"order_id string, item_number int, business_date date, loaded_at timestamp, {', '.join(f'{c} string' for c in RAW)}"


def _candidates(rows: DataFrame, number: Column, rank: Column) -> DataFrame:
    own = {f.name: F.col(f.name) for f in rows.schema.fields}
    text = [own.get(c, F.lit(None).cast("string")).alias(c) for c in RAW]
    payload = F.struct(F.col("_business_date").alias("business_date"), F.col("_loaded_at").alias("loaded_at"), *text)
    return rows.select("order_id", number.alias("item_number"), F.struct(silver.newest_first(rank).alias("o"), payload.alias("p")).alias("_row"))


def newest_rows(orders: DataFrame, items: DataFrame) -> DataFrame:
    """The newest landed row of each order and of each of its items, as one aggregation over both."""
    orders = silver.typed_orders(orders.where(F.col("order_id").isNotNull()))
    items = silver.typed_items(items).where(F.col("order_id").isNotNull() & F.col("item_number").isNotNull())
    # Items have one column less to tell copies apart by; ranks need one type.
    items = items.withColumn("_none", F.lit(None).cast("string"))
    both = _candidates(orders, F.lit(None).cast("int"), rank_key(silver.valid_order(), silver.ORDER_TIE_BREAK)).union(
        _candidates(items, F.col("item_number"), rank_key(silver.valid_item(), (*silver.ORDER_ITEM_TIE_BREAK, "_none")))
    )
    return both.groupBy(*KEYS).agg(F.min("_row").alias("_row")).select(*KEYS, "_row.p.*")


def start_facts(orders: DataFrame, items: DataFrame, newest_path: str, checkpoint: str):
    """Follow two streams of committed landed rows (see mercato.streaming.latest)."""
    changes = Changes(orders.sparkSession, newest_path, NEWEST, KEYS)
    stream = newest_rows(orders, items).writeStream.outputMode("update").foreachBatch(changes.add)
    return stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _judged(spark: SparkSession, newest_path: str, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Newest orders and items with the first rule that they fail."""
    rows = Changes(spark, newest_path, NEWEST, KEYS).newest()
    orders = silver.typed_orders(rows.where("item_number IS NULL").withColumns({c: F.lit(None).cast("string") for c in ("order_estimated_delivery_date", "order_delivered_customer_date")}))
    orders = orders.withColumn(silver.FIRST_REASON, first_failure(silver.order_rules()))
    parents = orders.select(
        "order_id", F.col("business_date").alias("_order_date"), F.col("order_status").alias("_status"),
        F.lit(True).alias("_has_parent"), F.col(silver.FIRST_REASON).alias("_parent_reason"),
    )
    items = silver.typed_items(rows.where("item_number IS NOT NULL")).join(parents, "order_id", "left")
    items = items.join(products.select("product_id", F.lit(True).alias("_known_product")), "product_id", "left")
    return orders, items.withColumn(silver.FIRST_REASON, first_failure(silver.item_rules()))


def read_facts(spark: SparkSession, newest_path: str, products: DataFrame) -> DataFrame:
    """The fact as of now: one row for each valid item, with its order's date and status."""
    _, items = _judged(spark, newest_path, products)
    valid = items.where(F.col(silver.FIRST_REASON).isNull())
    return fact_rows(
        valid.select(
            F.col("_order_date").alias("business_date"), "order_id", F.col("item_number").alias("order_item_id"), "product_id", "seller_id",
            F.col("_status").alias("order_status"), F.col("price_amount").alias("price"), F.col("freight_amount").alias("freight"),
        )
    )


def read_quarantine(spark: SparkSession, newest_path: str, products: DataFrame) -> DataFrame:
    """Orders and items whose newest row is invalid, each with its reason."""
    orders, items = _judged(spark, newest_path, products)
    own = {"order": (orders, F.col("order_id")), "order_item": (items, record_key("order_id", "order_item_id"))}
    parts = [
        rows.where(F.col(silver.FIRST_REASON).isNotNull()).select(
            "business_date", F.lit(entity).alias("entity"), key.alias("record_key"), F.col(silver.FIRST_REASON).alias("failure_reason"), "loaded_at"
        )
        for entity, (rows, key) in own.items()
    ]
    return parts[0].union(parts[1])

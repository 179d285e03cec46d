"""Gold: the item-grain fact, the product and date dimensions, and the revenue report.

Revenue is the sum of item prices (freight excluded, payments ignored) over orders whose
status is neither canceled nor unavailable. Those items stay in the fact with
``counts_as_revenue`` false. The report is evaluated at read time against the current
product dimension, so a new catalog file restates old dates without rebuilding facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato import contracts as C
from mercato.operators.loads import in_range

REPORT_COLUMNS = ("business_date", "product_category", "revenue", "order_count", "order_item_count")


def revenue_flag(status_col: str = "order_status"):
    """True unless the order status is exactly canceled or unavailable."""
    return ~F.col(status_col).isin(*C.LOST_ORDER_STATUSES)


def dim_product_from(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Each product with its resolved category: English name, else the category name, else
    'Uncategorized'. The match is exact on the untrimmed translation key; NULL never matches."""
    t = categories.select(
        F.col("product_category_name").alias("_key"), F.col("product_category_name_english").alias("_english")
    )
    joined = products.join(t, products["product_category_name"] == t["_key"], "left")
    return joined.select(
        "product_id",
        "product_category_name",
        F.coalesce(F.col("_english"), F.col("product_category_name"), F.lit(C.UNCATEGORIZED)).alias(
            "product_category"
        ),
    )


def fact_order_items_from(silver_items: DataFrame, silver_orders: DataFrame) -> DataFrame:
    """Valid items of valid orders with the order's status and the Revenue flag."""
    orders = silver_orders.select("business_date", "order_id", "order_status")
    return fact_rows(silver_items.join(orders, ["business_date", "order_id"], "inner"))


def fact_rows(items: DataFrame) -> DataFrame:
    """Fact rows from valid items that carry their order's status."""
    return items.select(
        "business_date",
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "order_status",
        "price",
        "freight",
        revenue_flag().alias("counts_as_revenue"),
    )


def resolved_category(category: Column | str = "product_category") -> Column:
    """The report's category: the dimension's, or 'Uncategorized' when unmatched or blank."""
    category = F.col(category) if isinstance(category, str) else category
    return F.coalesce(F.nullif(category, F.lit("")), F.lit(C.UNCATEGORIZED))


def revenue_items(fact: DataFrame, dim_product: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue items of the range with their current category (facts without a product survive)."""
    return with_category(in_range(fact, "business_date", start, end).where(F.col("counts_as_revenue")), dim_product)


def with_category(items: DataFrame, dim_product: DataFrame) -> DataFrame:
    """The items with their current category."""
    dim = dim_product.select("product_id", F.col("product_category").alias("_category"))
    return items.join(dim, "product_id", "left").withColumn("product_category", resolved_category("_category")).drop(
        "_category"
    )


def daily_revenue_by_category_from(fact: DataFrame, dim_product: DataFrame, start=None, end=None) -> DataFrame:
    """Revenue, distinct orders and items per business date and current category."""
    items = revenue_items(fact, dim_product, start, end)
    return items.groupBy("business_date", "product_category").agg(
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("order_item_count"),
    )


def dim_date(spark: SparkSession, start: str = C.CALENDAR_START, end: str = C.CALENDAR_END) -> DataFrame:
    """One row per calendar day from start to end inclusive; ISO weekday, Monday = 1."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("calendar_date")
    )
    dow = (F.weekday("calendar_date") + 1).cast("int")
    return days.select(
        "calendar_date",
        F.year("calendar_date").alias("year"),
        F.month("calendar_date").alias("month"),
        F.dayofmonth("calendar_date").alias("day_of_month"),
        dow.alias("day_of_week"),
        (dow >= 6).alias("is_weekend"),
    )

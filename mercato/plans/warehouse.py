"""Where the built tables live and how they are read back.

One folder per table under a warehouse root; date-partitioned tables use
``business_date=YYYY-MM-DD`` sub-folders. Reads use declared schemas, so an empty or
missing table reads as zero rows with the right columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from mercato.operators.loads import in_range
from mercato.operators.sinks import read_newest_version, read_table

_REVIEW = (
    "review_id string, order_id string, review_score int, review_comment_title string, review_comment_message string, "
    "review_creation_date timestamp_ntz, review_answer_timestamp timestamp_ntz"
)
SCHEMAS = {
    "silver_orders": (
        "order_id string, customer_id string, order_status string, purchased_at timestamp_ntz, "
        "estimated_delivery_at timestamp_ntz, delivered_at timestamp_ntz, business_date date"
    ),
    "silver_order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "price decimal(18,2), freight decimal(18,2), business_date date"
    ),
    "silver_payments": (
        "order_id string, payment_sequential int, payment_type string, payment_installments int, "
        "payment_value decimal(18,2), business_date date"
    ),
    "quarantine": "entity string, record_key string, failure_reason string, loaded_at timestamp, business_date date",
    "fact_order_items": (
        "order_id string, order_item_id int, product_id string, seller_id string, order_status string, "
        "price decimal(18,2), freight decimal(18,2), counts_as_revenue boolean, business_date date"
    ),
    "dim_product": "product_id string, product_category_name string, product_category string",
    "dim_date": (
        "calendar_date date, year int, month int, day_of_month int, day_of_week int, is_weekend boolean"
    ),
    "silver_reviews": _REVIEW,
    "quarantined_reviews": f"{_REVIEW}, failure_reason string",
    "build_log": (
        "business_date date, loaded_at timestamp, catalog_at timestamp, digest string, revenue decimal(28,2), run long"
    ),
    "backfill_progress": "chunk_start date, chunk_end date, sources string, finished_at timestamp",
}

# Column order of each table as callers see it (partition column first, as built).
COLUMNS = {
    "silver_orders": (
        "business_date", "order_id", "customer_id", "order_status", "purchased_at",
        "estimated_delivery_at", "delivered_at",
    ),
    "silver_order_items": (
        "business_date", "order_id", "order_item_id", "product_id", "seller_id", "price", "freight",
    ),
    "silver_payments": (
        "business_date", "order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value",
    ),
    "quarantine": ("business_date", "entity", "record_key", "failure_reason", "loaded_at"),
    "fact_order_items": (
        "business_date", "order_id", "order_item_id", "product_id", "seller_id", "order_status",
        "price", "freight", "counts_as_revenue",
    ),
}

#: Tables that are always built whole.
REBUILT = ("dim_product", "dim_date", "silver_reviews", "quarantined_reviews")
PARTITIONED = ("silver_orders", "silver_order_items", "silver_payments", "quarantine", "fact_order_items")

# Sort keys inside each written file (clustered storage for data skipping).
SORT_KEYS = {
    "silver_orders": ("order_id",),
    "silver_order_items": ("order_id", "order_item_id"),
    "silver_payments": ("order_id", "payment_sequential"),
    "quarantine": ("entity", "record_key"),
    "fact_order_items": ("order_id", "order_item_id"),
}


class Warehouse:
    """Table folders under one root path."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, start=None, end=None) -> DataFrame:
        read = read_newest_version if table in REBUILT else read_table
        df = read(self.spark, self.path(table), T.StructType.fromDDL(SCHEMAS[table]))
        if table in COLUMNS:
            df = df.select(*COLUMNS[table])
        if table in PARTITIONED:
            df = in_range(df, "business_date", start, end)
        return df

"""Fixed schemas, keys, statuses and rule texts shared by every layer.

Schemas are declared, never inferred. The reason strings and status names are part of
the data contract: downstream monitoring groups by them verbatim.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Order statuses the shop emits; matching is exact and case-sensitive.
KNOWN_ORDER_STATUSES = (
    "created",
    "approved",
    "invoiced",
    "processing",
    "shipped",
    "delivered",
    "canceled",
    "unavailable",
)

# Statuses whose items never count as Revenue.
LOST_ORDER_STATUSES = ("canceled", "unavailable")

UNCATEGORIZED = "Uncategorized"

# Landed (Bronze) payload columns, in source order. Every one is nullable text.
ORDER_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_ITEM_COLUMNS = (
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
)
PAYMENT_COLUMNS = (
    "order_id",
    "payment_sequential",
    "payment_type",
    "payment_installments",
    "payment_value",
)
PRODUCT_COLUMNS = (
    "product_id",
    "product_category_name",
    "product_name_lenght",
    "product_description_lenght",
    "product_photos_qty",
    "product_weight_g",
    "product_length_cm",
    "product_height_cm",
    "product_width_cm",
)
TRANSLATION_COLUMNS = ("product_category_name", "product_category_name_english")

# Manifest count keys per landed shop table.
SHOP_TABLE_COUNT_KEYS = {
    "landed_orders": "orders",
    "landed_order_items": "order_items",
    "landed_payments": "order_payments",
}
CATALOG_SHEET_COUNT_KEYS = {
    "catalog_products": "products",
    "catalog_translations": "category_translation",
}


def _text_schema(columns, *extra: T.StructField) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns] + list(extra))


BUSINESS_DATE = T.StructField("_business_date", T.DateType(), False)
LOADED_AT = T.StructField("_loaded_at", T.TimestampType(), False)
SOURCE_CHECKSUM = T.StructField("_source_checksum", T.StringType(), False)

LANDED_ORDERS = _text_schema(ORDER_COLUMNS, BUSINESS_DATE, LOADED_AT)
LANDED_ORDER_ITEMS = _text_schema(ORDER_ITEM_COLUMNS, BUSINESS_DATE, LOADED_AT)
LANDED_PAYMENTS = _text_schema(PAYMENT_COLUMNS, BUSINESS_DATE, LOADED_AT)
CATALOG_PRODUCTS = _text_schema(PRODUCT_COLUMNS, SOURCE_CHECKSUM, LOADED_AT)
CATALOG_TRANSLATIONS = _text_schema(TRANSLATION_COLUMNS, SOURCE_CHECKSUM, LOADED_AT)

COUNTS = T.StructField("row_counts", T.MapType(T.StringType(), T.LongType()), False)
SHOP_LOADS = T.StructType([BUSINESS_DATE, LOADED_AT, COUNTS])
CATALOG_LOADS = T.StructType([SOURCE_CHECKSUM, LOADED_AT, COUNTS])

# Typed shop sources that are ingested from CSV exports, with their keys.
SHOP_CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.StringType(), False),
        T.StructField("customer_unique_id", T.StringType(), False),
        T.StructField("customer_zip_code_prefix", T.StringType(), True),
        T.StructField("customer_city", T.StringType(), True),
        T.StructField("customer_state", T.StringType(), True),
    ]
)
SHOP_SELLERS = T.StructType(
    [
        T.StructField("seller_id", T.StringType(), False),
        T.StructField("seller_zip_code_prefix", T.StringType(), True),
        T.StructField("seller_city", T.StringType(), True),
        T.StructField("seller_state", T.StringType(), True),
    ]
)
SHOP_REVIEWS = T.StructType(
    [
        T.StructField("review_id", T.StringType(), False),
        T.StructField("order_id", T.StringType(), False),
        T.StructField("review_score", T.IntegerType(), True),
        T.StructField("review_comment_title", T.StringType(), True),
        T.StructField("review_comment_message", T.StringType(), True),
        T.StructField("review_creation_date", T.TimestampNTZType(), True),
        T.StructField("review_answer_timestamp", T.TimestampNTZType(), True),
    ]
)

# Source constraints checked before a typed source is loaded: (table, column, kind).
SOURCE_CONSTRAINTS = (
    ("shop_customers", "customer_id", "not_null"),
    ("shop_customers", "customer_id", "unique"),
    ("shop_customers", "customer_unique_id", "not_null"),
    ("shop_sellers", "seller_id", "not_null"),
    ("shop_sellers", "seller_id", "unique"),
    ("shop_reviews", "review_id", "not_null"),
    ("shop_reviews", "order_id", "not_null"),
)

# Default calendar bounds of the date dimension.
CALENDAR_START = "2016-01-01"
CALENDAR_END = "2018-12-31"

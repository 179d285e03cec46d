"""The landed shop tables, catalog sheets, manifests and typed shop sources as DataFrames.

Every table is read with its declared schema, so a drifted file fails at read time
instead of silently changing types downstream.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from mercato import contracts as C

TABLE_SCHEMAS = {
    "landed_orders": C.LANDED_ORDERS,
    "landed_order_items": C.LANDED_ORDER_ITEMS,
    "landed_payments": C.LANDED_PAYMENTS,
    "shop_loads": C.SHOP_LOADS,
    "catalog_products": C.CATALOG_PRODUCTS,
    "catalog_translations": C.CATALOG_TRANSLATIONS,
    "catalog_loads": C.CATALOG_LOADS,
    "shop_customers": C.SHOP_CUSTOMERS,
    "shop_sellers": C.SHOP_SELLERS,
    "shop_reviews": C.SHOP_REVIEWS,
}


@dataclass(frozen=True)
class Shop:
    """All inputs of the pipeline. Fields are lazily read DataFrames."""

    landed_orders: DataFrame
    landed_order_items: DataFrame
    landed_payments: DataFrame
    shop_loads: DataFrame
    catalog_products: DataFrame
    catalog_translations: DataFrame
    catalog_loads: DataFrame
    shop_customers: DataFrame | None = None
    shop_sellers: DataFrame | None = None
    shop_reviews: DataFrame | None = None

    def with_tables(self, **tables: DataFrame) -> Shop:
        return replace(self, **tables)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(folder, name))


def read_shop(spark: SparkSession, folder: str) -> Shop:
    """All pipeline inputs stored as one Parquet table per name under `folder`."""
    return Shop(**{name: read_table(spark, folder, name) for name in TABLE_SCHEMAS})


def empty_like(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with a table's declared schema."""
    return spark.createDataFrame([], TABLE_SCHEMAS[name])

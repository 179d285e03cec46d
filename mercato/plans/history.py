"""What changed over time: revisions by reloads, past statuses and categories, and records as of a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.parsing import normalise_state
from mercato.operators.loads import in_range
from mercato.operators.timeline import stretches, totals_before
from mercato.plans import gold, silver
from mercato.plans.model import StarModel
from mercato.plans.reports import days_late
from mercato.sources.shop import Shop

SHOP_ZONE = "America/Sao_Paulo"


def _committed_loads(shop: Shop, start=None, end=None) -> DataFrame:
    """business_date and loaded_at of every committed load, several writers' rows being one."""
    loads = in_range(shop.shop_loads, "_business_date", start, end)
    return loads.select(F.col("_business_date").alias("business_date"), F.col("_loaded_at").alias("loaded_at")).distinct()


def revenue_revisions(shop: Shop, start=None, end=None) -> DataFrame:
    """Revenue that each committed load of a date gave it, and the change from the load before.

    All loads are judged side by side in one pass, each by its own orders and by the current catalog.
    """
    items = silver.valid_only(silver.item_winners(shop, start, end, every_load=True)).where(gold.revenue_flag())
    revenue = items.groupBy("business_date", "loaded_at").agg(
        F.sum("price_amount").alias("_revenue"), F.count_distinct("order_id").alias("_orders")
    )
    key = ["business_date", "loaded_at"]
    loads = _committed_loads(shop, start, end).join(revenue, key, "left")
    loads = loads.withColumn("revenue", F.coalesce("_revenue", F.lit(0)).cast("decimal(28,2)"))
    # A date has a few loads, so these windows are small.
    order = Window.partitionBy("business_date").orderBy("loaded_at")
    return loads.select(
        *key,
        "revenue",
        F.coalesce("_orders", F.lit(0)).cast("long").alias("order_count"),
        (F.col("revenue") - F.lag("revenue").over(order)).cast("decimal(28,2)").alias("change"),
        F.lead("loaded_at").over(order).isNull().alias("is_current"),
    )


def order_status_history(shop: Shop, start=None, end=None) -> DataFrame:
    """Each order's status from load to load of its date, as stretches without a gap.

    A null status means that the date's Silver held no such order at those loads.
    """
    # One row for each date, so it is small enough to send to all tasks.
    loads = _committed_loads(shop, start, end).groupBy("business_date").agg(F.sort_array(F.collect_list("loaded_at")).alias("_loads"))
    orders = silver.valid_only(silver.order_winners(shop, start, end, every_load=True))
    placed = orders.join(F.broadcast(loads), "business_date").select(
        "business_date", "order_id", "order_status", F.array_position("_loads", F.col("loaded_at")).alias("_place"), F.size("_loads").alias("_all")
    )
    # The place after a date's last load ends the last stretch: an order missing from it is gone.
    end_mark = placed.groupBy("business_date", "order_id").agg((F.first("_all") + 1).cast("long").alias("_place"))
    marked = placed.select("business_date", "order_id", "order_status", "_place").unionByName(
        end_mark.select("business_date", "order_id", F.lit("").alias("order_status"), "_place")
    )
    runs = stretches(marked, ["business_date", "order_id"], "_place", "order_status")
    runs = runs.join(F.broadcast(loads), "business_date").where(F.col("first") <= F.size("_loads"))
    return runs.select(
        "business_date",
        "order_id",
        "order_status",
        F.get("_loads", (F.col("first") - 1).cast("int")).alias("valid_from"),
        F.get("_loads", F.col("last").cast("int")).alias("valid_to"),
        (F.col("last") - F.col("first") + 1).alias("loads"),
    )


def revenue_by_category_at_sale(shop: Shop, start=None, end=None, zone: str = SHOP_ZONE) -> DataFrame:
    """Revenue per date and the category that each product had when it was sold.

    A sale's catalog file is the newest one loaded by then that lists the product, or else the oldest.
    Purchase times are wall-clock times of the zone. Categories get their current English names.
    """
    loaded = F.struct(F.unix_micros("_loaded_at").alias("since"), "product_category_name")
    before = F.lag(loaded).over(Window.partitionBy("product_id").orderBy("_loaded_at"))
    files = silver.products_by_file(shop).withColumn("_file", loaded).withColumn("_before", before)
    moved = F.col("_before").isNull() | ~F.col("_before.product_category_name").eqNullSafe(F.col("product_category_name"))
    # A product has as many entries as it had categories in a row, so it fits into one value.
    past = files.where(moved).groupBy("product_id").agg(F.sort_array(F.collect_list("_file")).alias("_past"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    sold = F.timestamp_diff("MICROSECOND", epoch, F.convert_timezone(F.lit(zone), F.lit("UTC"), F.col("purchased_at")))
    sales = StarModel(shop, start, end).revenue_sales.withColumn("_sold", sold).join(past, "product_id", "left")
    by_then = F.filter("_past", lambda p: p["since"] <= F.col("_sold"))
    name = F.coalesce(F.try_element_at(by_then, F.lit(-1)), F.get("_past", F.lit(0)))["product_category_name"]
    sales = sales.select("business_date", "order_id", "price", name.alias("product_category_name"))
    # Few products differ from their current category, so names are looked up per category, not per product.
    english = silver.silver_product_categories(shop).withColumnRenamed("product_category_name", "_key")
    named = sales.join(english, F.col("product_category_name") == F.col("_key"), "left")
    category = gold.resolved_category(F.coalesce("product_category_name_english", "product_category_name"))
    return named.groupBy("business_date", category.alias("product_category")).agg(
        F.sum("price").cast("decimal(28,2)").alias("revenue"),
        F.count_distinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("order_item_count"),
    )


def checkout_history(shop: Shop, customers: DataFrame, start=None, end=None) -> DataFrame:
    """Past deliveries, and late ones, of each order's sellers and of its customer's state, as known at purchase.

    An order's sellers and its state are the parties that it is linked to. A delivery counts for
    all its parties from the moment it arrives. Orders of all dates count, whatever the range.
    """
    model = StarModel(shop)
    key = ["business_date", "order_id"]
    orders = model.silver_orders.withColumn("is_late", days_late() > 0)
    states = customers.select("customer_id", normalise_state("customer_state").alias("_state"))
    own = orders.join(states.where(F.col("_state").isNotNull()), "customer_id").select(*key, F.concat(F.lit("state "), "_state").alias("party"))
    sellers = model.silver_order_items.where(F.col("seller_id").isNotNull()).select(*key, F.concat(F.lit("seller "), "seller_id").alias("party")).distinct()
    links = own.unionByName(sellers).join(orders.select(*key, "purchased_at", "delivered_at", "is_late"), key)

    delivered = F.col("is_late").isNotNull()
    events = links.where(delivered).select("party", F.col("delivered_at").alias("at"), F.lit(1).cast("long").alias("deliveries"), F.col("is_late").cast("long").alias("late"))
    asking = in_range(links, "business_date", start, end)
    past = totals_before(events, asking.select("party", F.col("purchased_at").alias("at")), "party", "at", ["deliveries", "late"])
    # An order that claims to have arrived before its purchase is no past delivery of its own.
    itself = delivered & (F.col("delivered_at") < F.col("purchased_at"))
    met = asking.withColumn("at", F.col("purchased_at")).join(past, ["party", "at"]).select(
        *key,
        F.col("party").startswith("state ").alias("_of_state"),
        (F.col("deliveries") - F.when(itself, 1).otherwise(0)).alias("deliveries"),
        (F.col("late") - F.when(itself & F.col("is_late"), 1).otherwise(0)).alias("late"),
    )
    counts = met.groupBy(*key).agg(
        *(
            F.sum(F.when(F.col("_of_state") == of_state, F.col(c))).alias(f"{who}_{c}")
            for who, of_state in (("seller", False), ("state", True))
            for c in ("deliveries", "late")
        )
    )
    whole = in_range(model.silver_orders, "business_date", start, end).select(*key).join(counts, key, "left")
    names = ("seller_deliveries", "seller_late", "state_deliveries", "state_late")
    return whole.select(*key, *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in names))

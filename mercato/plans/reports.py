"""Business reports over the star schema: revenue, customers, sellers, payments, reviews and
delivery. Each takes a ``StarModel`` (the lazily built layers of a date range) and the
typed shop sources it joins; nothing is collected to the driver.

Shared definitions:
* Revenue items - fact rows of the range with ``counts_as_revenue``.
* Category - the current product dimension's, 'Uncategorized' when unmatched or blank.
* Customer - the person (``customer_unique_id``), not the per-order customer id.
* States are trimmed and upper-cased.
* Money sums are exact decimals; ratios of money are rounded half up to two decimals.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.parsing import normalise_state, round_half_up
from mercato.operators.loads import in_range
from mercato.operators.sinks import date_list
from mercato.plans import gold
from mercato.plans.model import StarModel

MONEY = "decimal(28,2)"


def _money_sum(c: str):
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY)


def _month(c: str = "business_date"):
    return F.trunc(F.col(c), "month")


def _customers(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", "customer_unique_id", "customer_state")


def average_order_value(model: StarModel) -> DataFrame:
    """Revenue / distinct Revenue orders per business date."""
    agg = model.fact_order_items.where("counts_as_revenue").groupBy("business_date").agg(
        _money_sum("price").alias("revenue"), F.count_distinct("order_id").alias("orders")
    )
    return agg.withColumn("average_order_value", round_half_up(F.col("revenue") / F.col("orders")))


def daily_kpis(model: StarModel) -> DataFrame:
    """Headline figures per business date with at least one valid order."""
    orders = model.silver_orders.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status").isin("canceled", "unavailable")).alias("lost_orders"),
    )
    items = model.fact_order_items.where("counts_as_revenue").groupBy("business_date").agg(
        F.count_distinct("order_id").alias("revenue_orders"),
        F.count(F.lit(1)).alias("items"),
        F.sum("price").alias("revenue"),
        F.sum("freight").alias("freight"),
    )
    out = orders.join(items, "business_date", "left")
    return out.select(
        "business_date",
        F.col("orders").cast("long"),
        F.col("lost_orders").cast("long"),
        F.coalesce("revenue_orders", F.lit(0)).cast("long").alias("revenue_orders"),
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        F.coalesce("freight", F.lit(0)).cast(MONEY).alias("freight"),
        round_half_up(F.try_divide(F.col("revenue"), F.col("revenue_orders"))).alias("average_order_value"),
    )


def monthly_revenue_by_category(model: StarModel) -> DataFrame:
    """Revenue, distinct orders and items per calendar month and current category."""
    return (
        model.revenue_items.groupBy(_month().alias("month"), "product_category")
        .agg(
            _money_sum("price").alias("revenue"),
            F.count_distinct("order_id").alias("order_count"),
            F.count(F.lit(1)).alias("order_item_count"),
        )
    )


def revenue_by_customer_state(model: StarModel, customers: DataFrame) -> DataFrame:
    """Revenue, orders and distinct persons per customer state."""
    orders = model.silver_orders.select("business_date", "order_id", "customer_id")
    items = model.fact_order_items.where("counts_as_revenue").join(orders, ["business_date", "order_id"])
    items = items.join(_customers(customers), "customer_id", "left")
    return items.groupBy(normalise_state("customer_state").alias("customer_state")).agg(
        _money_sum("price").alias("revenue"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("customer_unique_id").alias("customers"),
    )


def _top_k(df: DataFrame, group: str, order, k: int) -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_sellers_by_month(model: StarModel, k: int = 10) -> DataFrame:
    """The k Sellers with most Revenue per calendar month (ties by seller id).

    Items are first summed per (month, seller), so the window ranks one row per seller and
    the hot seller's items never meet in one task.
    """
    per_seller = (
        model.fact_order_items.where(F.col("counts_as_revenue") & F.col("seller_id").isNotNull())
        .groupBy(_month().alias("month"), "seller_id")
        .agg(_money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("items"))
    )
    ranked = _top_k(per_seller, "month", [F.col("revenue").desc(), F.col("seller_id").asc()], k)
    return ranked.select("month", F.col("rank").cast("int"), "seller_id", "revenue", "items")


def top_products_per_category(model: StarModel, k: int = 5) -> DataFrame:
    """The k best-selling products by Revenue in each current category."""
    per_product = model.revenue_items.groupBy("product_category", "product_id").agg(
        _money_sum("price").alias("revenue"), F.count(F.lit(1)).alias("items")
    )
    ranked = _top_k(
        per_product,
        "product_category",
        [F.col("revenue").desc(), F.col("items").desc(), F.col("product_id").asc_nulls_last()],
        k,
    )
    return ranked.select("product_category", F.col("rank").cast("int"), "product_id", "revenue", "items")


def freight_share_by_category(model: StarModel) -> DataFrame:
    """Freight relative to Revenue plus freight per current category."""
    agg = model.revenue_items.groupBy("product_category").agg(
        _money_sum("price").alias("revenue"), _money_sum("freight").alias("freight")
    )
    total = F.col("revenue") + F.col("freight")
    return agg.withColumn(
        "freight_share", F.when(total != 0, F.col("freight").cast("double") / total.cast("double"))
    )


def payment_type_mix(model: StarModel) -> DataFrame:
    """Payments of valid orders per month and raw payment type, with the share of value."""
    orders = model.silver_orders.select("business_date", "order_id")
    pays = model.silver_payments.join(orders, ["business_date", "order_id"], "left_semi")
    agg = pays.groupBy(_month().alias("month"), "payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_distinct("order_id").alias("orders"),
        _money_sum("payment_value").alias("value"),
    )
    month_total = F.sum("value").over(Window.partitionBy("month"))
    return agg.withColumn("value_share", F.try_divide(F.col("value").cast("double"), month_total.cast("double")))


def _orders_with_person(model: StarModel, customers: DataFrame) -> DataFrame:
    return model.silver_orders.join(_customers(customers), "customer_id", "inner")


def repeat_customers(model: StarModel, customers: DataFrame) -> DataFrame:
    """How many persons placed exactly n valid orders."""
    per_person = _orders_with_person(model, customers).groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("n")
    )
    return per_person.groupBy(F.col("n").alias("orders_per_customer")).agg(
        F.count(F.lit(1)).alias("customers")
    ).withColumn("orders", F.col("orders_per_customer") * F.col("customers"))


def customer_cohort_retention(model: StarModel, customers: DataFrame) -> DataFrame:
    """Persons per cohort month (first valid purchase) active in each later month."""
    o = _orders_with_person(model, customers).where(F.col("purchased_at").isNotNull())
    months = o.select("customer_unique_id", F.trunc("purchased_at", "month").alias("m")).distinct()
    cohort = months.groupBy("customer_unique_id").agg(F.min("m").alias("cohort_month"))
    active = months.join(cohort, "customer_unique_id").withColumn(
        "months_since", F.months_between("m", "cohort_month").cast("int")
    )
    counts = active.groupBy("cohort_month", "months_since").agg(
        F.count_distinct("customer_unique_id").alias("active_customers")
    )
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month")


def rfm_values(model: StarModel, customers: DataFrame, end) -> DataFrame:
    """Recency (days from last purchase to the day after `end`), frequency and monetary value
    per person over Revenue orders."""
    orders = model.silver_orders.select("business_date", "order_id", "customer_id")
    items = model.fact_order_items.where("counts_as_revenue").join(orders, ["business_date", "order_id"])
    items = items.join(_customers(customers), "customer_id", "inner")
    agg = items.groupBy("customer_unique_id").agg(
        F.max("business_date").alias("last_purchase_date"),
        F.count_distinct("business_date", "order_id").alias("frequency"),
        _money_sum("price").alias("monetary"),
    )
    return agg.select(
        "customer_unique_id",
        "last_purchase_date",
        F.datediff(F.date_add(F.lit(end).cast("date"), 1), "last_purchase_date").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def days_late() -> Column:
    """Days from an order's estimated to its actual delivery date; NULL if it lacks either."""
    return F.datediff(F.to_date("delivered_at"), F.to_date("estimated_delivery_at"))


def late_delivery(model: StarModel) -> DataFrame:
    """Each valid order as late, on time or not delivered (NULL), with days late."""
    return model.silver_orders.select(
        "business_date", "order_id", (days_late() > 0).alias("is_late"), days_late().cast("int").alias("days_late")
    )


def late_rate_by_date(model: StarModel) -> DataFrame:
    """Share of delivered valid orders that arrived late, per business date."""
    return late_delivery(model).groupBy("business_date").agg(
        F.count("is_late").alias("delivered_orders"),
        F.count_if("is_late").alias("late_orders"),
        F.try_divide(F.count_if("is_late"), F.count("is_late")).alias("late_rate"),
    )


def delivery_time_by_state(model: StarModel, customers: DataFrame) -> DataFrame:
    """Delivery speed and late share per customer state."""
    o = model.silver_orders.where(F.col("purchased_at").isNotNull() & F.col("delivered_at").isNotNull())
    o = o.join(_customers(customers), "customer_id", "left")
    # Zone-less times: the difference is taken on the wall clock, never through a time zone.
    seconds = F.timestamp_diff("SECOND", F.col("purchased_at"), F.col("delivered_at"))
    late = F.datediff(F.to_date("delivered_at"), F.to_date("estimated_delivery_at")) > 0
    return o.groupBy(normalise_state("customer_state").alias("customer_state")).agg(
        F.count(F.lit(1)).alias("delivered_orders"),
        F.avg(seconds / 86400.0).alias("average_days"),
        F.avg(F.when(F.coalesce(late, F.lit(False)), 1.0).otherwise(0.0)).alias("late_share"),
    )


def seller_late_rate(model: StarModel) -> DataFrame:
    """Share of each seller's delivered orders that arrived late."""
    pairs = (
        model.fact_order_items.where(F.col("seller_id").isNotNull())
        .select("seller_id", "business_date", "order_id")
        .distinct()
        .join(late_delivery(model).where(F.col("is_late").isNotNull()), ["business_date", "order_id"])
    )
    return pairs.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("delivered_orders"), F.count_if("is_late").alias("late_orders")
    ).withColumn("late_share", F.try_divide(F.col("late_orders"), F.col("delivered_orders")).cast("double"))


def revenue_moving_average(model: StarModel, start, end) -> DataFrame:
    """Daily Revenue with its trailing seven-day mean; days without sales count as zero.

    The calendar is one row per day, so the ordered window over it is bounded by the
    number of days, not by the data.
    """
    spark = model.shop.shop_loads.sparkSession
    first = date_list(start, start)[0]
    calendar = spark.createDataFrame(
        [(d,) for d in date_list(first - dt.timedelta(days=6), end)], "business_date date"
    )
    daily = model.daily_revenue_by_category.groupBy("business_date").agg(F.sum("revenue").alias("_r"))
    days = calendar.join(daily, "business_date", "left").withColumn(
        "revenue", F.coalesce(F.col("_r"), F.lit(0)).cast(MONEY)
    )
    w = Window.orderBy("business_date").rowsBetween(-6, 0)
    out = days.withColumn("average_7d", round_half_up(F.sum("revenue").over(w) / F.lit(7)))
    return in_range(out, "business_date", start, end).select("business_date", "revenue", "average_7d")


def cumulative_revenue_by_category(model: StarModel) -> DataFrame:
    """Running Revenue per category across the range (a window per category over its days)."""
    w = Window.partitionBy("product_category").orderBy("business_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    r = model.daily_revenue_by_category
    return r.select(
        "business_date",
        "product_category",
        "revenue",
        F.sum("revenue").over(w).cast(MONEY).alias("running_revenue"),
    )


def weekday_revenue(model: StarModel, calendar: DataFrame) -> DataFrame:
    """Revenue per ISO day of week with the calendar's weekend flag."""
    r = model.daily_revenue_by_category.join(
        calendar.select(F.col("calendar_date").alias("business_date"), "day_of_week", "is_weekend"), "business_date"
    )
    agg = r.groupBy("day_of_week", "is_weekend").agg(
        F.count_distinct("business_date").alias("dates"), _money_sum("revenue").alias("revenue")
    )
    return agg.withColumn("average_daily_revenue", round_half_up(F.col("revenue") / F.col("dates")))


def order_status_funnel(model: StarModel) -> DataFrame:
    """Valid orders per date and status, with their share of the date's valid orders."""
    agg = model.silver_orders.groupBy("business_date", "order_status").agg(F.count(F.lit(1)).alias("orders"))
    day_total = F.sum("orders").over(Window.partitionBy("business_date"))
    return agg.withColumn("share", F.try_divide(F.col("orders"), day_total).cast("double"))


def interstate_shipping(model: StarModel, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """Items, Revenue and Freight per (seller state, customer state)."""
    orders = model.silver_orders.select("business_date", "order_id", "customer_id")
    items = model.fact_order_items.where("counts_as_revenue").join(orders, ["business_date", "order_id"], "left")
    items = items.join(customers.select("customer_id", "customer_state"), "customer_id", "left")
    items = items.join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
    agg = items.groupBy(
        normalise_state("seller_state").alias("seller_state"),
        normalise_state("customer_state").alias("customer_state"),
    ).agg(
        F.count(F.lit(1)).alias("items"), _money_sum("price").alias("revenue"), _money_sum("freight").alias("freight")
    )
    return agg.withColumn("average_freight", round_half_up(F.col("freight") / F.col("items")))


def installment_usage(model: StarModel) -> DataFrame:
    """Payments per raw type and installment count, with value and mean value."""
    agg = model.silver_payments.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payments"), _money_sum("payment_value").alias("value")
    )
    return agg.withColumn("average_value", round_half_up(F.col("value") / F.col("payments")))


def review_score_by_category(model: StarModel, reviews: DataFrame) -> DataFrame:
    """Review scores per category: each (order, category) pair meets every review of its order."""
    pairs = model.revenue_items.select("order_id", "product_category").distinct()
    joined = pairs.join(reviews.select("order_id", "review_score"), "order_id")
    score = F.col("review_score")
    return joined.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count(score).alias("scored"),
        F.avg(score.cast("double")).alias("average_score"),
        F.try_divide(F.count_if(score <= 2), F.count(score)).cast("double").alias("low_share"),
    )


def review_score_vs_late_delivery(model: StarModel, reviews: DataFrame) -> DataFrame:
    """Review scores of late, on-time and undelivered orders."""
    joined = late_delivery(model).join(reviews.select("order_id", "review_score"), "order_id")
    score = F.col("review_score")
    return joined.groupBy("is_late").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(score.cast("double")).alias("average_score"),
        F.try_divide(F.count_if(score <= 2), F.count(score)).cast("double").alias("low_share"),
    )


def dim_customer(model: StarModel, customers: DataFrame) -> DataFrame:
    """Customer dimension keyed by the person, with order activity and current location."""
    activity = model.silver_orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_orders"), F.min("purchased_at").alias("_first"), F.max("purchased_at").alias("_last")
    )
    # Location comes from the customer row of the person's latest purchase (ties: smallest
    # customer id), else from the person's smallest customer id. Days and seconds of the
    # wall clock are negated, so that the latest purchase is the smallest.
    last = F.col("_last")
    clock = F.hour(last) * 3600 + F.minute(last) * 60 + F.date_part(F.lit("second"), last)
    latest = F.struct(last.isNull(), -F.unix_date(F.to_date(last)), -clock, "customer_id")
    out = (
        customers.join(activity, "customer_id", "left")
        .groupBy("customer_unique_id")
        .agg(
            F.count(F.lit(1)).alias("customer_ids"),
            F.sum("_orders").alias("orders"),
            F.min("_first").alias("first_purchase_at"),
            F.max("_last").alias("last_purchase_at"),
            F.min_by(F.struct("customer_zip_code_prefix", "customer_city", "customer_state"), latest).alias("_loc"),
        )
    )
    return out.select(
        "customer_unique_id",
        F.col("customer_ids").cast("long"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        "first_purchase_at",
        "last_purchase_at",
        F.col("_loc.customer_zip_code_prefix").alias("customer_zip_code_prefix"),
        F.col("_loc.customer_city").alias("customer_city"),
        F.col("_loc.customer_state").alias("customer_state"),
    )


def dim_seller(model: StarModel, sellers: DataFrame) -> DataFrame:
    """Seller dimension with location and item activity of the range."""
    activity = model.fact_order_items.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(F.when(F.col("counts_as_revenue"), F.col("price"))).alias("revenue"),
    )
    out = sellers.join(activity, "seller_id", "left")
    return out.select(
        "seller_id",
        "seller_zip_code_prefix",
        "seller_city",
        "seller_state",
        F.coalesce("items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
    )


def approx_distinct_customers(
    model: StarModel, customers: DataFrame, rsd: float = 0.01, exact_below: int = 1000
) -> DataFrame:
    """Approximate distinct persons with valid orders per month (HyperLogLog++ sketch).

    Sketches merge map-side, so no month gathers its persons in one place. Months whose
    estimate is near or under `exact_below` are small by definition; they are recounted
    exactly (the month list is one row per month, a calendar bound, so it is broadcast).
    """
    o = _orders_with_person(model, customers).select(_month().alias("month"), "customer_unique_id")
    approx = o.groupBy("month").agg(
        F.approx_count_distinct("customer_unique_id", rsd).alias("_approx"),
        F.count(F.lit(1)).alias("orders"),
    )
    margin = exact_below * (1 + 10 * rsd)
    small = approx.where(F.col("_approx") < margin).select("month")
    exact = (
        o.join(F.broadcast(small), "month", "left_semi")
        .groupBy("month")
        .agg(F.count_distinct("customer_unique_id").alias("_exact"))
    )
    out = approx.join(exact, "month", "left")
    estimate = F.when(F.col("_exact").isNotNull() & (F.col("_exact") < exact_below), F.col("_exact")).otherwise(
        F.col("_approx")
    )
    return out.select("month", estimate.cast("double").alias("approx_customers"), F.col("orders").cast("long"))


def approx_price_quantiles(model: StarModel, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of Revenue item prices per category.

    ``percentile_approx`` keeps a bounded sketch per group (partial aggregation), so a huge
    category never gathers its prices in one place; each result is an actual price.
    """
    return model.revenue_items.groupBy("product_category").agg(
        F.count(F.lit(1)).alias("items"),
        F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    ).select(
        "product_category",
        "items",
        F.col("_q")[0].cast("decimal(18,2)").alias("p50"),
        F.col("_q")[1].cast("decimal(18,2)").alias("p90"),
        F.col("_q")[2].cast("decimal(18,2)").alias("p99"),
    )


def stratified_order_sample(model: StarModel, k: int = 5, seed: int = 17) -> DataFrame:
    """A reproducible random sample of k valid orders per business date.

    Each order gets a seeded hash of its id as its random key; the k smallest per date are
    kept. Equal seeds and data give equal samples; every order of a date is equally likely.
    """
    o = model.silver_orders.withColumn("_u", F.xxhash64(F.lit(seed), "order_id"))
    w = Window.partitionBy("business_date").orderBy("_u", "order_id")
    return (
        o.withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= k)
        .select("business_date", "order_id", "customer_id", "order_status")
    )


def category_restatement(model: StarModel, previous_dim: DataFrame) -> DataFrame:
    """Per date and category, report Revenue under the previous and the current catalog file;
    only differing rows."""
    before = gold.daily_revenue_by_category_from(model.fact_order_items, previous_dim).select(
        "business_date", "product_category", F.col("revenue").alias("_prev")
    )
    after = model.daily_revenue_by_category.select(
        "business_date", "product_category", F.col("revenue").alias("_cur")
    )
    both = before.join(after, ["business_date", "product_category"], "full")
    out = both.select(
        "business_date",
        "product_category",
        F.coalesce("_prev", F.lit(0)).cast(MONEY).alias("previous_revenue"),
        F.coalesce("_cur", F.lit(0)).cast(MONEY).alias("current_revenue"),
    )
    return out.where(F.col("previous_revenue") != F.col("current_revenue"))

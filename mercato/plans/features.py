"""Late Delivery prediction at purchase time: features known at checkout and a model.

Features use only what is known when the order is placed: the purchase time, the
promised delivery date, the basket (items, value, freight, sellers) and the customer's
state. Approval, carrier and delivery times and the order status are never read. The
label is the Late Delivery flag (NULL for orders never delivered, which are not used).
Training and scoring are Spark ML pipelines, so both scale with the cluster.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.parsing import normalise_state
from mercato.plans.model import StarModel
from mercato.plans.reports import late_delivery

FEATURE_COLUMNS = (
    "purchase_hour",
    "purchase_dow",
    "estimated_days",
    "items",
    "price_total",
    "freight_total",
    "sellers",
    "customer_state",
)


def purchase_time_features(model: StarModel, customers: DataFrame) -> DataFrame:
    """One row per valid order with a purchase time: checkout-time features and the label."""
    key = ["business_date", "order_id"]
    orders = model.silver_orders.where(F.col("purchased_at").isNotNull())
    labels = late_delivery(model).select(*key, F.col("is_late").alias("label"))
    return known_at_checkout(orders, model.silver_order_items, customers, key).join(labels, key, "left")


def known_at_checkout(orders: DataFrame, items: DataFrame, customers: DataFrame, key: list[str]) -> DataFrame:
    """The features of orders with some key, which their items share."""
    basket = items.groupBy(*key).agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum("price").alias("_price"),
        F.sum("freight").alias("_freight"),
        F.count_distinct("seller_id").alias("_sellers"),
    )
    states = customers.select("customer_id", normalise_state("customer_state").alias("customer_state"))
    orders = orders.select(*key, "customer_id", "purchased_at", "estimated_delivery_at")
    return orders.join(basket, key, "left").join(states, "customer_id", "left").select(
        *key,
        F.hour("purchased_at").cast("int").alias("purchase_hour"),
        (F.weekday("purchased_at") + 1).cast("int").alias("purchase_dow"),
        F.datediff(F.to_date("estimated_delivery_at"), F.to_date("purchased_at")).cast("int").alias("estimated_days"),
        F.coalesce("_items", F.lit(0)).cast("long").alias("items"),
        F.coalesce("_price", F.lit(0)).cast("decimal(28,2)").alias("price_total"),
        F.coalesce("_freight", F.lit(0)).cast("decimal(28,2)").alias("freight_total"),
        F.coalesce("_sellers", F.lit(0)).cast("long").alias("sellers"),
        "customer_state",
    )


def numeric(features: DataFrame) -> DataFrame:
    """The features with the columns that vector_stages() reads."""
    return features.select(
        "*",
        F.coalesce(F.col("estimated_days"), F.lit(-1)).cast("double").alias("_estimated_days"),
        F.col("price_total").cast("double").alias("_price_total"),
        F.col("freight_total").cast("double").alias("_freight_total"),
        F.coalesce(F.col("customer_state"), F.lit("?")).alias("_state"),
        F.col("label").cast("double").alias("_label"),
    )


def vector_stages() -> list:
    """Pipeline stages that turn numeric() features into one vector, `_features`."""
    return [
        StringIndexer(inputCol="_state", outputCol="_state_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["_state_ix"], outputCols=["_state_vec"], handleInvalid="keep"),
        VectorAssembler(
            inputCols=[
                "purchase_hour", "purchase_dow", "_estimated_days", "items",
                "_price_total", "_freight_total", "sellers", "_state_vec",
            ],
            outputCol="_features",
        ),
    ]


def kept_for_fitting(rows: DataFrame) -> DataFrame:
    """The rows, persisted in at most one partition for each core.

    Trees read their rows some hundred times, and every task of every time reports to the driver.
    """
    return rows.coalesce(rows.sparkSession.sparkContext.defaultParallelism).persist(StorageLevel.MEMORY_AND_DISK)


def train_late_delivery(features: DataFrame, train_end, seed: int = 7) -> PipelineModel:
    """Fit a gradient-boosted trees classifier on labelled orders up to `train_end`."""
    train = numeric(features).where((F.col("business_date") <= F.lit(train_end).cast("date")) & F.col("label").isNotNull())
    trees = GBTClassifier(featuresCol="_features", labelCol="_label", maxIter=40, maxDepth=4, seed=seed)
    pipeline = Pipeline(stages=[*vector_stages(), trees])
    # Fitting reads its rows many times; without this, each time would start from the landed text.
    train = kept_for_fitting(train)
    try:
        return pipeline.fit(train)
    finally:
        train.unpersist()


def calibration(scored: DataFrame, folder: str, groups: int = 10) -> DataFrame:
    """Predicted against observed lateness, from the lowest probabilities to the highest.

    The rows are cut into groups whose sizes differ by at most one, larger ones first. They
    are written to the folder in sorted order; a row's place is its place in its task's share
    plus the rows of the shares before, so that no task sees them all.
    """
    ordered = scored.orderBy("probability", "business_date", "order_id").withColumn("_at", F.monotonically_increasing_id())
    ordered.write.parquet(folder)
    rows = scored.sparkSession.read.parquet(folder).withColumn("_share", F.shiftright("_at", 33))
    sizes = rows.groupBy("_share").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        "_share", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"), F.sum("_n").over(Window.partitionBy()).alias("_all")
    )
    place = F.col("_before") + F.col("_at").bitwiseAND((1 << 33) - 1)
    size, larger = F.floor(F.col("_all") / groups), F.col("_all") % groups
    in_larger = larger * (size + 1)
    group = F.when(place < in_larger, F.floor(place / (size + 1))).otherwise(
        larger + F.floor((place - in_larger) / F.greatest(size, F.lit(1)))
    )
    placed = rows.join(F.broadcast(sizes), "_share").withColumn("decile", (group + 1).cast("int"))
    return placed.groupBy("decile").agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("probability").alias("mean_probability"),
        F.count_if("label").alias("late_orders"),
        (F.count_if("label") / F.count(F.lit(1))).alias("late_share"),
    )


def score_late_delivery(fitted: PipelineModel, features: DataFrame, train_end, end=None) -> DataFrame:
    """Probability of lateness for labelled orders after `train_end` (up to `end`)."""
    rows = numeric(features).where((F.col("business_date") > F.lit(train_end).cast("date")) & F.col("label").isNotNull())
    if end is not None:
        rows = rows.where(F.col("business_date") <= F.lit(end).cast("date"))
    scored = fitted.transform(rows)
    return scored.select(
        "business_date",
        "order_id",
        vector_to_array("probability")[1].cast("double").alias("probability"),
        "label",
    )

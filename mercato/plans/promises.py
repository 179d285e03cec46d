"""Delivery dates to promise at checkout: earlier than the shop's own estimates, yet kept as often.

Boosted trees learn how many days a delivery takes from what is known at checkout. The promise is that
number times a factor. The factor is set on the latest part of the training orders, which the trees
haven't seen: with it, the share of them that missed their promise is the share of all training orders
that missed the shop's own estimate.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.plans.features import kept_for_fitting, numeric, purchase_time_features, vector_stages
from mercato.plans.model import StarModel
from mercato.plans.reports import days_late

KEY = ["business_date", "order_id"]


def checkout_orders(model: StarModel, customers: DataFrame) -> DataFrame:
    """Features known at checkout, and next to them the order's own dates."""
    dates = model.silver_orders.select(
        *KEY,
        F.to_date("purchased_at").alias("purchase_date"),
        F.to_date("estimated_delivery_at").alias("estimated_date"),
        F.to_date("delivered_at").alias("delivered_date"),
        (days_late() > 0).alias("is_late"),
    )
    return purchase_time_features(model, customers).drop("label").join(dates, KEY)


def train_promise(orders: DataFrame, train_end, calibrating: float = 0.25, seed: int = 7) -> PipelineModel:
    """A pipeline that adds promised_days, learned from orders up to train_end.

    The latest of them, about a share `calibrating`, set the factor; the others grow the trees.
    """
    taken = F.datediff("delivered_date", "purchase_date").cast("double")
    known = numeric(orders.withColumn("label", F.col("is_late"))).withColumn("_days", taken)
    known = kept_for_fitting(known.where((F.col("business_date") <= F.lit(train_end).cast("date")) & (F.col("_days") >= 0)))
    try:
        last_day = F.percentile_approx(F.unix_date("business_date"), 1 - calibrating, 1000)
        row = known.agg(last_day.alias("cut"), F.avg(F.col("is_late").cast("double")).alias("late")).first()
        if row.cut is None:
            raise ValueError(f"no delivered order up to {train_end} to learn from")
        earlier = F.unix_date("business_date") <= row.cut
        trees = GBTRegressor(featuresCol="_features", labelCol="_days", predictionCol="_expected", maxIter=30, maxDepth=4, seed=seed)
        fitted = Pipeline(stages=[*vector_stages(), trees]).fit(known.where(earlier))
        ratio = F.col("_days") / F.greatest("_expected", F.lit(1.0))
        kept = 1 - (row.late or 0.0)
        factor = fitted.transform(known.where(~earlier)).agg(F.percentile_approx(ratio, kept, 10_000)).first()[0]
    finally:
        known.unpersist()
    promise = f"SELECT *, CAST(floor(greatest(_expected, 1.0) * {2.0 if factor is None else factor!r}D) AS INT) AS promised_days FROM __THIS__"
    return PipelineModel([*fitted.stages, SQLTransformer(statement=promise)])


def promised_dates(fitted: PipelineModel, orders: DataFrame, train_end, end=None) -> DataFrame:
    """The promise for each order after train_end, and whether its delivery missed it (NULL if it never came)."""
    later = orders.where(F.col("business_date") > F.lit(train_end).cast("date"))
    if end is not None:
        later = later.where(F.col("business_date") <= F.lit(end).cast("date"))
    scored = fitted.transform(numeric(later.withColumn("label", F.lit(None).cast("boolean"))))
    promised = F.date_add("purchase_date", F.col("promised_days"))
    return scored.select(*KEY, "estimated_date", promised.alias("promised_date"), (F.col("delivered_date") > promised).alias("missed"))

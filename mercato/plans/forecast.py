"""Forecast daily Revenue per Product Category from its recent level and the course of the week.

A category's level is its average Revenue per day, in which a day counts half as much for every half-life
that has passed since. All categories share one weekly pattern, since most sell too seldom to have one of
their own. The half-life is the one that would have forecast the latest training days best.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Half-lives to choose from, in days.
HALF_LIVES = (7, 14, 28, 56, 112, 224)


def expected_revenue(revenue: DataFrame, until: dt.date, half_lives: Sequence[int] = HALF_LIVES) -> DataFrame:
    """Expected Revenue per half-life, category and weekday (Monday is 0), learned from rows up to `until`.

    revenue: rows of the daily report; a date without a row of a category had no Revenue.
    """
    last = F.lit(until)
    known = revenue.where(F.col("business_date") <= last)
    lives = F.explode(F.array(*map(F.lit, half_lives))).alias("half_life")
    weight = F.pow(F.lit(0.5), F.datediff(last, F.col("business_date")) / F.col("half_life"))
    weekday = F.weekday("business_date").alias("weekday")
    # Days count from the first of any category; the calendar bounds the rows of `days` and `week`.
    span = known.agg(F.min("business_date").alias("first")).where("first IS NOT NULL")
    days = span.select(F.explode(F.sequence("first", last)).alias("business_date")).select("business_date", lives)
    days = days.groupBy("half_life", weekday).agg(F.sum(weight).alias("_days"))
    sold = known.select("business_date", "product_category", F.col("revenue").cast("double").alias("_sold"), lives)
    sold = sold.groupBy("half_life", "product_category", weekday).agg(F.sum(F.col("_sold") * weight).alias("_sold"))
    whole = days.groupBy("half_life").agg(F.sum("_days").alias("_all_days"))
    levels = sold.groupBy("half_life", "product_category").agg(F.sum("_sold").alias("_level")).join(F.broadcast(whole), "half_life")
    week = days.join(sold.groupBy("half_life", "weekday").agg(F.sum("_sold").alias("_day_sold")), ["half_life", "weekday"], "left")
    total = sold.groupBy("half_life").agg(F.sum("_sold").alias("_all_sold")).join(whole, "half_life")
    week = week.join(total, "half_life").select(
        "half_life",
        "weekday",
        # Revenue of this weekday relative to that of any day; one if nothing was sold at all.
        F.coalesce(F.try_divide(F.coalesce("_day_sold", F.lit(0.0)) / F.col("_days"), F.col("_all_sold") / F.col("_all_days")), F.lit(1.0)).alias("_factor"),
    )
    expected = F.col("_level") / F.col("_all_days") * F.col("_factor")
    return levels.join(F.broadcast(week), "half_life").select("half_life", "product_category", "weekday", expected.alias("expected"))


def train_forecast(revenue: DataFrame, train_end: dt.date, days: int = 28) -> DataFrame:
    """The model: expected Revenue per category and weekday, with the half-life that suits the last `days` best."""
    held_out = train_end - dt.timedelta(days=days)
    tried = _dated(expected_revenue(revenue, held_out), revenue, held_out, days)
    error = F.sum(F.pow(F.col("forecast") - F.col("actual").cast("double"), F.lit(2)))
    best = tried.groupBy("half_life").agg(error.alias("error")).orderBy("error", "half_life").first()
    return expected_revenue(revenue, train_end, [best.half_life if best else HALF_LIVES[2]])


def forecast(model: DataFrame, revenue: DataFrame, train_end: dt.date, days: int = 28) -> DataFrame:
    """Forecast and actual Revenue of each category of the model, for each of the days after train_end."""
    return _dated(model, revenue, train_end, days).select("business_date", "product_category", "forecast", "actual")


def _dated(model: DataFrame, revenue: DataFrame, train_end: dt.date, days: int) -> DataFrame:
    dates = F.sequence(F.lit(train_end + dt.timedelta(days=1)), F.lit(train_end + dt.timedelta(days=days)))
    # As many rows as there are days to forecast.
    calendar = model.sparkSession.range(1).select(F.explode(dates).alias("business_date")).withColumn("weekday", F.weekday("business_date"))
    actual = revenue.select("business_date", "product_category", F.col("revenue").alias("_sold"))
    rows = model.join(F.broadcast(calendar), "weekday").join(actual, ["business_date", "product_category"], "left")
    return rows.withColumn("forecast", F.col("expected")).withColumn("actual", F.coalesce("_sold", F.lit(0)).cast("decimal(28,2)"))

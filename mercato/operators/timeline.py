"""Totals of what had happened before an instant, and stretches without change, over many keys at once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def totals_before(events: DataFrame, asked: DataFrame, key: str, at: str, sums: Sequence[str]) -> DataFrame:
    """For each different (key, at) asked for, the sums over the key's events strictly before.

    Events and questions are merged into one timeline, which holds each key's instant once. Running
    totals are taken within each day of a key, and totals of whole days are carried on from day to
    day. So a task never gets more of a busy key than the instants of a day (86,400, if times are
    whole seconds) or its days, however many events there are. Null keys and instants match nothing.
    """
    known = F.col(key).isNotNull() & F.col(at).isNotNull()
    zeros = [F.lit(0).cast("long").alias(c) for c in sums]
    marks = events.select(key, at, *sums, F.lit(False).alias("_asked")).unionByName(asked.select(key, at, *zeros, F.lit(True).alias("_asked")))
    points = marks.where(known).groupBy(key, at).agg(*(F.sum(c).alias(c) for c in sums), F.max("_asked").alias("_asked"))
    points = points.withColumn("_day", F.to_date(at))

    def running(frame: DataFrame, within: list[str], order: str, names: Sequence[str]) -> list[Column]:
        earlier = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(n) for c, n in zip(sums, names, strict=True)]

    names = [f"_day_{c}" for c in sums]
    days = points.groupBy(key, "_day").agg(*(F.sum(c).alias(c) for c in sums))
    days = days.select(key, "_day", *running(days, [key], "_day", names))
    today = points.select(key, at, "_day", "_asked", *running(points, [key, "_day"], at, sums)).where("_asked")
    return today.join(days, [key, "_day"]).select(key, at, *((F.col(c) + F.col(n)).alias(c) for c, n in zip(sums, names, strict=True)))


def stretches(rows: DataFrame, keys: Sequence[str], place: str, value: str) -> DataFrame:
    """keys, value, first and last place of each longest run of consecutive places with one value.

    Places are whole numbers, each at most once for a key. Where places are missing between two rows,
    a stretch with a null value fills the gap.
    """
    order = Window.partitionBy(*keys).orderBy(place)
    fresh = F.coalesce((F.lag(place).over(order) != F.col(place) - 1) | ~F.lag(value).over(order).eqNullSafe(F.col(value)), F.lit(True))
    marked = rows.select(*keys, place, value, fresh.cast("int").alias("_fresh"))
    numbered = marked.withColumn("_run", F.sum("_fresh").over(order))
    runs = numbered.groupBy(*keys, "_run", value).agg(F.min(place).alias("first"), F.max(place).alias("last"))
    following = F.lead("first").over(Window.partitionBy(*keys).orderBy("first"))
    own = F.struct(F.col(value), "first", "last")
    gap = F.struct(F.lit(None).cast(rows.schema[value].dataType).alias(value), (F.col("last") + 1).alias("first"), (F.col("_next") - 1).alias("last"))
    both = F.when(F.col("_next") > F.col("last") + 1, F.array(own, gap)).otherwise(F.array(own))
    return runs.withColumn("_next", following).select(*keys, F.explode(both).alias("_s")).select(*keys, f"_s.{value}", "_s.first", "_s.last")

"""Queries without an exact statement: approximate counts and quantiles against brute force,
the per-date sample, and the late-delivery model's held-out accuracy."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from mercato import queries as q
from mercato.plans import features, reports
from mercato.plans.model import StarModel
from mercato.sources.shop import read_shop


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return StarModel(read_shop(spark, os.path.join(data_dir, "sf0.01")))


def test_approx_distinct_customers_bounds(model):
    got = {r.month: (r.approx_customers, r.orders) for r in reports.approx_distinct_customers(model, model.shop.shop_customers).collect()}
    o = model.silver_orders.join(model.shop.shop_customers, "customer_id")
    exact = {
        r.month: (r.n, r.orders)
        for r in o.groupBy(F.trunc("business_date", "month").alias("month"))
        .agg(F.count_distinct("customer_unique_id").alias("n"), F.count(F.lit(1)).alias("orders"))
        .collect()
    }
    assert set(got) == set(exact)
    for month, (n, orders) in exact.items():
        approx, got_orders = got[month]
        assert got_orders == orders
        assert approx == n if n < 1000 else abs(approx - n) <= 0.05 * n


def test_approx_price_quantiles_are_actual_prices_near_their_rank(model):
    got = {r.product_category: r for r in reports.approx_price_quantiles(model).collect()}
    prices = {}
    for r in model.revenue_items.select("product_category", "price").collect():
        prices.setdefault(r.product_category, []).append(r.price)
    assert set(got) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        assert got[cat].items == n
        for p, value in ((0.5, got[cat].p50), (0.9, got[cat].p90), (0.99, got[cat].p99)):
            target = math.ceil(p * n)
            tolerance = max(1, math.ceil(0.01 * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks, (cat, p)
            assert min(abs(r - target) for r in ranks) <= tolerance, (cat, p)


def test_stratified_sample_size_and_reproducibility(model):
    a = reports.stratified_order_sample(model, k=5, seed=3)
    b = reports.stratified_order_sample(model, k=5, seed=3)
    assert sorted(a.collect()) == sorted(b.collect())
    per_date = {r.business_date: r.n for r in model.silver_orders.groupBy("business_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = {r.business_date: r.n for r in a.groupBy("business_date").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert got == {d: min(5, n) for d, n in per_date.items()}
    valid = model.silver_orders.select("business_date", "order_id", "customer_id", "order_status")
    assert a.exceptAll(valid).count() == 0


def test_late_delivery_model_held_out_auc(spark, data_dir):
    scored = q.late_delivery_model(spark, os.path.join(data_dir, "sf0.01"))
    assert scored.where("business_date <= DATE'2018-03-31'").count() == 0
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="y", metricName="areaUnderROC")
    assert evaluator.evaluate(scored.withColumn("y", F.col("label").cast("double"))) >= 0.70


def test_rows_for_fitting_lie_in_no_more_partitions_than_cores(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = features.kept_for_fitting(spark.range(0, 1000, 1, 5 * cores))
    try:
        assert rows.rdd.getNumPartitions() == cores and rows.count() == 1000
    finally:
        rows.unpersist()


def test_rows_for_fitting_lie_in_no_more_partitions_than_there_are_cores(spark):
    """Each task of each pass over them reports to the driver."""
    kept = features.kept_for_fitting(spark.range(0, 1000, 1, 200))
    try:
        assert kept.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism and kept.count() == 1000
    finally:
        kept.unpersist()

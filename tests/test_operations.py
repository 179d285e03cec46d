"""Known results for landed storage, monitoring, model calibration and failing builds."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mercato.operators.copies import number_copies, rank_key
from mercato.operators.quality import AssertionFailed
from mercato.plans import checks, features, jobs
from mercato.plans.model import StarModel
from mercato.plans.warehouse import Warehouse
from mercato.sources.extract import LandedTables
from tests.mini import D, D2, T1, T2, bought, standard

NEXT_FRIDAY = dt.date(2018, 3, 16)
#: Made up for the tests: one good order and one with a status that doesn't exist.
LATER_ORDERS = [
    ("F600", "k16", "teleported", "2018-03-16 10:00:00", None, "2018-03-30 00:00:00"),
    ("G700", "k17", "shipped", "2018-03-16 11:00:00", None, "2018-03-30 00:00:00"),
]


def test_reading_a_date_opens_no_other_dates_files(spark, scratch):
    orders = standard().shop(spark).landed_orders
    landed = LandedTables(spark, scratch)
    landed.append("landed_orders", orders)
    landed.append("landed_orders", orders.where(F.col("_business_date") == D))
    months = [(r.month, r.rows, r.loads) for r in landed.read("landed_orders").groupBy(F.trunc("_business_date", "month").alias("month")).agg(
        F.count("*").alias("rows"), F.count_distinct("_business_date", "_loaded_at").alias("loads")).collect()]
    assert months == [(dt.date(2018, 3, 1), 8, 2)]
    # The other date's files are made unreadable for the test.
    for file in Path(scratch.removeprefix("file:"), "landed_orders", f"_business_date={D2}").glob("*.parquet"):
        file.write_bytes(b"broken")
    one = landed.read("landed_orders").where(F.col("_business_date") == D)
    assert sorted(r.order_id for r in one.collect()) == ["A100", "A100", "B200", "B200", "C300", "C300"]


def test_revenue_refresh_reads_touched_dates_only(spark):
    shop = standard().land(NEXT_FRIDAY, T1, LATER_ORDERS).shop(spark)
    seen = jobs.touched_dates(shop, [D, NEXT_FRIDAY])
    assert {r[0] for r in seen.landed_orders.select("_business_date").collect()} == {D, NEXT_FRIDAY}
    assert {r[0] for r in seen.shop_loads.select("_business_date").collect()} == {D, NEXT_FRIDAY}


def test_quarantine_trend_shows_weeks_without_a_reason_as_zero(spark):
    m = StarModel(standard().land(NEXT_FRIDAY, T1, LATER_ORDERS).shop(spark))
    trend = checks.quarantine_trend(m.shop, m).where("entity = 'order'").orderBy("week_start").collect()
    assert [(r.week_start, r.rows, r.landed_rows, r.share, r.change) for r in trend] == [
        (dt.date(2018, 3, 5), 0, 5, 0.0, None),
        (dt.date(2018, 3, 12), 1, 2, 0.5, 0.5),
    ]


@pytest.mark.parametrize("n", [0, 4, 23])
def test_calibration_groups_differ_by_one_row_at_most(spark, scratch, n):
    rows = [(i / 100, D, f"o{i:02}", i >= 12) for i in range(n)]
    scored = spark.createDataFrame(rows[::-1], "probability double, business_date date, order_id string, label boolean").repartition(5)
    got = features.calibration(scored, f"{scratch}-{n}").orderBy("decile").collect()
    sizes = [s for s in (n // 10 + (i < n % 10) for i in range(10)) if s]
    assert [r.orders for r in got] == sizes
    start = 0
    for r, size in zip(got, sizes, strict=True):
        group = rows[start : start + size]
        start += size
        assert r.mean_probability == pytest.approx(sum(g[0] for g in group) / size)
        assert (r.late_orders, r.late_share) == (sum(g[3] for g in group), sum(g[3] for g in group) / size)


def test_a_violated_assertion_fails_the_build(spark, scratch):
    orders, items, payments = bought(D2)
    again = ("A100", "k11", "shipped", "2018-03-10 08:00:00", None, "2018-03-20 00:00:00")
    shop = standard().land(D2, T2, [*orders, again], items, payments).shop(spark)
    with pytest.raises(AssertionFailed, match=r"silver_orders unique\(order_id\)=1"):
        jobs.backfill(shop, Warehouse(spark, scratch), D, D2)


def test_a_key_with_a_third_of_all_rows_is_numbered_over_tasks(spark):
    """Copies of one key that start alike are told apart by what follows, and no task gets most of them."""
    rows = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, None).otherwise(F.col("id").cast("string")).alias("k"),
        F.lit("delivered").alias("status"),
        F.format_string("2018-01-%02d %02d:00:00", F.col("id") % 28 + 1, F.col("id") % 24).alias("at"),
        (F.col("id") % 2 + 1).alias("copies"),
    )
    copies = rows.groupBy("k", "status", "at").agg(F.sum("copies").alias("copies"))
    numbered = number_copies(copies, ["k"], rank_key(F.lit(True), ["status", "at"]))
    hot = numbered.where("k IS NULL").orderBy("occurrence").collect()
    assert [r.occurrence for r in hot] == list(range(1, len(hot) + 1)) and [r["at"] for r in hot] == sorted(r["at"] for r in hot)


def test_an_order_without_status_counts_on_neither_side(spark):
    """Such an order is quarantined, and the landed source leaves it out too."""
    lost = [("N1", "k18", None, "2018-03-09 10:00:00", None, None)]
    shop = standard().land(D, T2, bought(D)[0] + lost, [*bought(D)[1], ("N1", "1", "mug", "v2", "15.25", "7.75")]).shop(spark)
    m = StarModel(shop)
    row = checks.reconcile_revenue(shop, m.daily_revenue_by_category, m.quarantine_counts).first()
    assert row.matches and row.source_revenue == row.gold_revenue > 0 and row.quarantined_rows == 2

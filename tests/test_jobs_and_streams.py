"""Restartable backfill, load audits and streaming jobs on the small homeware shop."""

from __future__ import annotations

from pyspark.sql import functions as F

from mercato import contracts as C
from mercato.plans import checks, jobs
from mercato.plans.model import StarModel
from mercato.plans.warehouse import Warehouse
from mercato.sources.shop import TABLE_SCHEMAS
from mercato.streaming import bronze, latest, revenue
from tests.mini import D, D2, ORDERS, T1, T2, bought, standard


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stopped_backfill_resumes_to_the_same_tables(spark, scratch):
    shop = standard().land(D, T2, [o for o in ORDERS if o[0] in ("A100", "B200")]).shop(spark)
    full = Warehouse(spark, scratch + "-full")
    jobs.backfill(shop, full, D, D2, chunk_days=1)

    class Halt(RuntimeError):
        pass

    def halt(start, end):
        raise Halt()

    wh = Warehouse(spark, scratch + "-resumed")
    try:
        jobs.backfill(shop, wh, D, D2, chunk_days=1, on_chunk_done=halt)
    except Halt:
        pass
    assert {c[:2] for c in jobs.completed_chunks(wh)} == {(D, D)}
    jobs.backfill(shop, wh, D, D2, chunk_days=1, resume=True)
    for table in ("silver_orders", "silver_order_items", "silver_payments", "quarantine", "fact_order_items"):
        assert _same(full.read(table), wh.read(table)), table


def test_resumed_backfill_takes_up_later_loads(spark, scratch):
    mini = standard()
    wh = Warehouse(spark, scratch + "-resumed")
    jobs.backfill(mini.shop(spark), wh, D, D2, chunk_days=1)
    # A reload cancels the order of D2. The next backfill stops after D.
    orders, items, payments = bought(D2)
    mini.land(D2, T2, [(o[0], o[1], "canceled", *o[3:]) for o in orders], items, payments)
    shop = mini.shop(spark)
    jobs.backfill(shop, wh, D, D, chunk_days=1)
    jobs.backfill(shop, wh, D, D2, chunk_days=1, resume=True)
    assert jobs.report(wh, D2, D2).count() == 0
    assert wh.read("silver_orders", D2, D2).where("order_status = 'canceled'").count() == 2


def test_load_audit_uncommitted_and_empty_reloads(spark):
    mini = standard()
    mini.land(D2, T2, [o for o in ORDERS if o[0] == "D400"], commit=False)  # newer, never committed
    mini.land(D, T2)  # committed, found nothing
    shop = mini.shop(spark)
    audit = {(r.business_date, r.loaded_at): r for r in checks.load_audit(shop).collect()}
    assert audit[(D, T1)].landed_orders == 3 and audit[(D, T1)].consistent and not audit[(D, T1)].is_current
    assert audit[(D, T2)].is_current and audit[(D, T2)].landed_orders == 0
    uncommitted = [(r.table_name, r.business_date, r.rows, r.newer_than_current) for r in checks.uncommitted_loads(shop).collect()]
    assert uncommitted == [("landed_orders", D2, 1, True)]
    empty = [(r.business_date, r.newest_loaded_at, r.older_rows) for r in checks.empty_reloads(shop).collect()]
    assert empty == [(D, T2, 3)]


def test_row_conservation_and_duplicates(spark):
    mini = standard()
    extra = [o for o in ORDERS if o[0] == "A100"] * 2
    mini.land(D, T2, [o for o in ORDERS if o[3].startswith("2018-03-09")] + extra)
    m = StarModel(mini.shop(spark))
    rows = checks.row_conservation(m.shop, m).collect()
    assert all(r.balanced for r in rows)
    dup = [(r.entity, r.record_key, r.copies, r.winner_valid, r.winner_reason) for r in checks.duplicate_copies(m).collect()]
    assert dup == [("order", "A100", 3, True, None)]


def _file_stream(spark, df, folder, files):
    df.repartition(files).write.parquet(folder)
    return spark.readStream.schema(df.schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_stream_landing_commits_each_batch_once(spark, scratch):
    mini = standard()
    orders = mini.shop(spark).landed_orders.drop("_loaded_at")
    landed, manifest = scratch + "-landed", scratch + "-manifest"
    q = bronze.start_landing(_file_stream(spark, orders, scratch + "-src", 3), landed, manifest, scratch + "-ckpt", "orders")
    q.awaitTermination()
    # A restart over the same checkpoint finds nothing new and lands nothing twice.
    stream = spark.readStream.schema(orders.schema).parquet(scratch + "-src")
    bronze.start_landing(stream, landed, manifest, scratch + "-ckpt", "orders").awaitTermination()
    got = bronze.read_landed(spark, landed, [*C.ORDER_COLUMNS, "_business_date"])
    assert _same(got, orders)
    m = spark.read.parquet(manifest)
    per_date = {r._business_date: r.n for r in m.groupBy("_business_date").agg(F.sum(F.col("row_counts")["orders"]).alias("n")).collect()}
    assert per_date == {D: 3, D2: 2}


def test_latest_row_stream_waits_for_commits(spark, scratch):
    mini = standard()
    moved = [(o[0], o[1], "delivered", *o[3:]) for o in ORDERS if o[0] == "A100"]
    mini.land(D, T2, moved, commit=False)
    shop = mini.shop(spark)
    released, updates = scratch + "-released", scratch + "-updates"
    latest.start_release(
        _file_stream(spark, shop.landed_orders, scratch + "-l", 2),
        _file_stream(spark, shop.shop_loads, scratch + "-m", 2),
        scratch + "-arrived",
        released,
        scratch + "-c1",
    ).awaitTermination()
    src = spark.readStream.schema(TABLE_SCHEMAS["landed_orders"]).parquet(released)
    latest.start_latest(src, updates, scratch + "-c2").awaitTermination()
    got = latest.read_latest(spark, updates)
    from mercato.plans.silver import latest_row_per_key

    assert _same(got, latest_row_per_key(shop))
    assert got.where("order_id = 'A100'").first().order_status == "shipped"


def test_streamed_commits_keep_the_report_current(spark, scratch):
    shop = standard().shop(spark)
    wh = Warehouse(spark, scratch + "-wh")
    revenue.start_report_maintenance(
        shop, _file_stream(spark, shop.shop_loads, scratch + "-m", 2), wh, scratch + "-commits", scratch + "-ckpt"
    ).awaitTermination()
    assert _same(revenue.current_report(wh), StarModel(shop).daily_revenue_by_category)


def test_history_bounds(spark):
    assert jobs.history_bounds(standard().shop(spark)) == (D, D2)


def test_published_view_restates_after_a_catalog_rebuild(spark, scratch):
    mini = standard()
    wh = Warehouse(spark, scratch)
    jobs.backfill(mini.shop(spark), wh, D, D2)
    jobs.publish_report_view(wh, "report_view_test")
    before = {r.product_category for r in spark.table("report_view_test").where(F.col("business_date") == D).collect()}
    assert before == {"Uncategorized", "lighting", "moveis"}
    mini.products = [p for p in mini.products if p[0] != "sofa"]
    jobs.build_dimensions(mini.shop(spark), wh)
    after = {
        (r.product_category, r.revenue)
        for r in spark.newSession().table("report_view_test").where(F.col("business_date") == D).collect()
    }
    from decimal import Decimal

    assert after == {("Uncategorized", Decimal("1254.50")), ("lighting", Decimal("179.80"))}

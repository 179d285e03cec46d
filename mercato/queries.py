"""Named queries: each takes a SparkSession and the folder holding the input tables
(one ``<name>.parquet`` per table) and returns a DataFrame over the whole history.

These are the entry points a scheduler or notebook calls. Queries that write (Silver,
facts, dimensions, runs) build into a fresh warehouse folder under the session's shared
checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.contracts import SHOP_TABLE_COUNT_KEYS
from mercato.operators.loads import current_load_rows, latest_snapshot
from mercato.operators.sinks import date_list, publish_version, rebuild_table
from mercato.plans import baskets, catch_up as catching_up, checks, forecast, gold, history, jobs, reports, reviews, silver
from mercato.plans.model import StarModel
from mercato.plans.warehouse import Warehouse
from mercato.session import fresh_dir
from mercato.sources.extract import LandedTables
from mercato.sources.shop import read_shop


def _model(spark: SparkSession, folder: str) -> StarModel:
    return StarModel(read_shop(spark, folder))


def _warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse(spark, fresh_dir(spark, "warehouse"))


# --- reads of the landed tables -----------------------------------------------------------


def latest_shop_load(spark: SparkSession, folder: str) -> DataFrame:
    """Landed orders at each date's newest committed load."""
    shop = read_shop(spark, folder)
    return current_load_rows(shop.landed_orders, shop.shop_loads)


def latest_catalog_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The product sheet at the newest committed catalog file."""
    shop = read_shop(spark, folder)
    return latest_snapshot(shop.catalog_products, shop.catalog_loads)


# --- Silver --------------------------------------------------------------------------------


def orders_checked(spark: SparkSession, folder: str) -> DataFrame:
    return silver.orders_checked(read_shop(spark, folder))


def order_items_checked(spark: SparkSession, folder: str) -> DataFrame:
    return silver.order_items_checked(read_shop(spark, folder))


def payments_checked(spark: SparkSession, folder: str) -> DataFrame:
    return silver.payments_checked(read_shop(spark, folder))


def _built_silver_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    shop = read_shop(spark, folder)
    start, end = jobs.history_bounds(shop)
    checks.require_loads(shop, start, end)
    wh = _warehouse(spark)
    jobs.build_silver(shop, wh, start, end, tables=(table,))
    return wh.read(table)


def silver_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders, written date-partitioned for the whole history and read back."""
    return _built_silver_table(spark, folder, "silver_orders")


def silver_order_items(spark: SparkSession, folder: str) -> DataFrame:
    return _built_silver_table(spark, folder, "silver_order_items")


def silver_payments(spark: SparkSession, folder: str) -> DataFrame:
    return _built_silver_table(spark, folder, "silver_payments")


def quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _built_silver_table(spark, folder, "quarantine")


def silver_products(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_products(read_shop(spark, folder))


def silver_product_categories(spark: SparkSession, folder: str) -> DataFrame:
    return silver.silver_product_categories(read_shop(spark, folder))


# --- Gold ----------------------------------------------------------------------------------


def fact_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """The fact for the whole history: Silver orders and items written, then the fact."""
    shop = read_shop(spark, folder)
    start, end = jobs.history_bounds(shop)
    checks.require_loads(shop, start, end)
    wh = _warehouse(spark)
    jobs.build_silver(shop, wh, start, end, tables=("silver_orders", "silver_order_items"))
    jobs.build_facts(wh, start, end)
    return wh.read("fact_order_items")


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    shop = read_shop(spark, folder)
    wh = _warehouse(spark)
    jobs.build_dimensions(shop, wh)
    return wh.read("dim_product")


def daily_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship report over the whole history, one plan from the landed tables."""
    return _model(spark, folder).daily_revenue_by_category


def range_total(spark: SparkSession, folder: str) -> DataFrame:
    return checks.range_total(_model(spark, folder).daily_revenue_by_category)


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    path = fresh_dir(spark, "dim_customer")
    rebuild_table(reports.dim_customer(m, m.shop.shop_customers), path, ["customer_unique_id"])
    return spark.read.parquet(path)


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    path = fresh_dir(spark, "dim_seller")
    rebuild_table(reports.dim_seller(m, m.shop.shop_sellers), path, ["seller_id"])
    return spark.read.parquet(path)


# --- jobs ----------------------------------------------------------------------------------


def daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """The daily run for the newest business date in the manifest."""
    shop = read_shop(spark, folder)
    _, last = jobs.history_bounds(shop)
    return jobs.daily_run(shop, _warehouse(spark), last)


def backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every layer for the whole history in one job per step.

    Whole-table uniqueness of order ids is reported, not enforced here: an order that lands
    under two dates is valid on both (deduplication is per date), see ``cross_date_orders``.
    """
    shop = read_shop(spark, folder)
    return jobs.backfill(shop, _warehouse(spark), fail_on_violations=False)


def backfill_restart(spark: SparkSession, folder: str) -> DataFrame:
    """A whole-history backfill in yearly chunks that is halted after its first
    chunk and started again with the same parameters; the resumed job skips the chunks
    recorded as finished and its result equals an uninterrupted backfill."""
    shop = read_shop(spark, folder)
    wh = _warehouse(spark)

    class Halt(RuntimeError):
        pass

    done = []

    def halt_after_first(chunk_start, chunk_end):
        done.append((chunk_start, chunk_end))
        if len(done) == 1:
            raise Halt(f"halted after {chunk_end}")

    try:
        jobs.backfill(shop, wh, chunk_days=366, on_chunk_done=halt_after_first, fail_on_violations=False)
    except Halt:
        pass
    return jobs.backfill(shop, wh, chunk_days=366, resume=True, fail_on_violations=False)


def build_assertions(spark: SparkSession, folder: str) -> DataFrame:
    """The sixteen assertions over tables built by a whole-history backfill."""
    shop = read_shop(spark, folder)
    wh = _warehouse(spark)
    jobs.backfill(shop, wh, fail_on_violations=False)
    return jobs.assertions(wh)


def load_gate(spark: SparkSession, folder: str) -> DataFrame:
    shop = read_shop(spark, folder)
    start, end = jobs.history_bounds(shop)
    return checks.load_gate(shop, start, end)


def reconcile_revenue(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return checks.reconcile_revenue(m.shop, m.daily_revenue_by_category, m.quarantine_counts)


def rerun_fingerprint(spark: SparkSession, folder: str) -> DataFrame:
    return checks.rerun_fingerprint(_model(spark, folder).daily_revenue_by_category)


def row_conservation(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return checks.row_conservation(m.shop, m)


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return checks.quarantine_summary(m.shop, m)


def quarantine_trend(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return checks.quarantine_trend(m.shop, m)


def store_landed_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The landed tables written anew, stored apart by business date, with each month's rows and loads."""
    shop = read_shop(spark, folder)
    landed = LandedTables(spark, fresh_dir(spark, "landed"))
    for table in SHOP_TABLE_COUNT_KEYS:
        landed.append(table, getattr(shop, table))
    return landed.months()


def publish_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report as another session reads it by name: published over the catalog file before
    the newest, and read after the product dimension was rebuilt from the newest."""
    shop = read_shop(spark, folder)
    start, end = jobs.history_bounds(shop)
    checks.require_loads(shop, start, end)
    wh = _warehouse(spark)
    jobs.build_silver(shop, wh, start, end, tables=("silver_orders", "silver_order_items"))
    jobs.build_facts(wh, start, end)
    jobs.build_dimensions(shop, wh)
    previous = silver.catalog_dimension_before_newest(shop)
    if not previous.isEmpty():
        publish_version(previous, wh.path("dim_product"), ["product_id"])
    jobs.publish_report_view(wh, "daily_revenue_by_category")
    jobs.build_dimensions(shop, wh)
    return spark.newSession().table("daily_revenue_by_category")


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    return checks.load_audit(read_shop(spark, folder))


def uncommitted_loads(spark: SparkSession, folder: str) -> DataFrame:
    return checks.uncommitted_loads(read_shop(spark, folder))


def empty_reloads(spark: SparkSession, folder: str) -> DataFrame:
    return checks.empty_reloads(read_shop(spark, folder))


def duplicate_copies(spark: SparkSession, folder: str) -> DataFrame:
    return checks.duplicate_copies(_model(spark, folder))


def cross_date_orders(spark: SparkSession, folder: str) -> DataFrame:
    return checks.cross_date_orders(_model(spark, folder))


def purchase_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return checks.purchase_date_mismatch(_model(spark, folder))


def order_payment_balance(spark: SparkSession, folder: str) -> DataFrame:
    return checks.order_payment_balance(_model(spark, folder))


def source_constraints(spark: SparkSession, folder: str) -> DataFrame:
    shop = read_shop(spark, folder)
    return checks.source_constraints(shop.shop_customers, shop.shop_sellers, shop.shop_reviews)


# --- reports -------------------------------------------------------------------------------


def average_order_value(spark: SparkSession, folder: str) -> DataFrame:
    return reports.average_order_value(_model(spark, folder))


def daily_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_kpis(_model(spark, folder))


def monthly_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_revenue_by_category(_model(spark, folder))


def revenue_by_customer_state(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.revenue_by_customer_state(m, m.shop.shop_customers)


def top_sellers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_sellers_by_month(_model(spark, folder))


def top_products_per_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_products_per_category(_model(spark, folder))


def freight_share_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.freight_share_by_category(_model(spark, folder))


def payment_type_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.payment_type_mix(_model(spark, folder))


def repeat_customers(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.repeat_customers(m, m.shop.shop_customers)


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.customer_cohort_retention(m, m.shop.shop_customers)


def rfm_values(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    _, end = jobs.history_bounds(m.shop)
    return reports.rfm_values(m, m.shop.shop_customers, end)


def late_delivery(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_delivery(_model(spark, folder))


def delivery_time_by_state(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.delivery_time_by_state(m, m.shop.shop_customers)


def seller_late_rate(spark: SparkSession, folder: str) -> DataFrame:
    return reports.seller_late_rate(_model(spark, folder))


def revenue_moving_average(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    start, end = jobs.history_bounds(m.shop)
    return reports.revenue_moving_average(m, start, end)


def cumulative_revenue_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return reports.cumulative_revenue_by_category(_model(spark, folder))


def weekday_revenue(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    start, end = jobs.history_bounds(m.shop)
    return reports.weekday_revenue(m, gold.dim_date(spark, str(start), str(end)))


def order_status_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return reports.order_status_funnel(_model(spark, folder))


def interstate_shipping(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.interstate_shipping(m, m.shop.shop_customers, m.shop.shop_sellers)


def installment_usage(spark: SparkSession, folder: str) -> DataFrame:
    return reports.installment_usage(_model(spark, folder))


def review_score_by_category(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.review_score_by_category(m, m.shop.shop_reviews)


def review_score_vs_late_delivery(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.review_score_vs_late_delivery(m, m.shop.shop_reviews)


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return reports.approx_distinct_customers(m, m.shop.shop_customers)


def approx_price_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_price_quantiles(_model(spark, folder))


def stratified_order_sample(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stratified_order_sample(_model(spark, folder))


def category_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Report Revenue under the second-newest catalog file against the newest one."""
    m = _model(spark, folder)
    previous = silver.catalog_dimension_before_newest(m.shop)
    return reports.category_restatement(m, previous)


def catalog_diff(spark: SparkSession, folder: str) -> DataFrame:
    return silver.catalog_diff(read_shop(spark, folder))


def latest_row_per_key(spark: SparkSession, folder: str) -> DataFrame:
    return silver.latest_row_per_key(read_shop(spark, folder))


def late_rate_by_date(spark: SparkSession, folder: str) -> DataFrame:
    return reports.late_rate_by_date(_model(spark, folder))


def checkout_history(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery record of each order's sellers and state, as known when it was placed."""
    shop = read_shop(spark, folder)
    return history.checkout_history(shop, shop.shop_customers)


def revenue_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """How each reload of a business date revised its Revenue."""
    return history.revenue_revisions(read_shop(spark, folder))


def order_status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's status from load to load."""
    return history.order_status_history(read_shop(spark, folder))


def revenue_by_category_at_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by the category that products had when they were sold."""
    return history.revenue_by_category_at_sale(read_shop(spark, folder))


def also_bought(spark: SparkSession, folder: str) -> DataFrame:
    """The products that most customers of a product also bought."""
    m = _model(spark, folder)
    return baskets.also_bought(m, m.shop.shop_customers)


def reviews_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Every review as it went to Silver or, with a reason, to the reviews' Quarantine."""
    wh = _warehouse(spark)
    reviews.build_reviews(read_shop(spark, folder), wh)
    return wh.read("silver_reviews").unionByName(wh.read("quarantined_reviews"), allowMissingColumns=True)


def complaint_words(spark: SparkSession, folder: str) -> DataFrame:
    """The words that mark bad reviews in each category."""
    m = _model(spark, folder)
    judged = reviews.judged_reviews(m.shop)
    return reviews.complaint_words(m, judged.where("failure_reason IS NULL"))


def catch_up(spark: SparkSession, folder: str, as_of: str = "2018-08-08 00:00:00") -> DataFrame:
    """Build all tables as of an instant (UTC), then bring them up to date; returns the dates that changed."""
    shop, wh = read_shop(spark, folder), _warehouse(spark)
    by_then = F.col("_loaded_at") <= F.to_timestamp(F.lit(f"{as_of}+00:00"))
    catching_up.catch_up(shop.with_tables(shop_loads=shop.shop_loads.where(by_then), catalog_loads=shop.catalog_loads.where(by_then)), wh)
    return catching_up.catch_up(shop, wh)


def revenue_forecast(spark: SparkSession, folder: str, train_end: str = "2018-08-31", days: int = 28) -> DataFrame:
    """Daily Revenue per category for the days after `train_end`, by a model that is kept, next to what was sold."""
    last = dt.date.fromisoformat(train_end)
    report, model = fresh_dir(spark, "daily-revenue"), fresh_dir(spark, "revenue-model")
    _model(spark, folder).daily_revenue_by_category.write.parquet(report)
    revenue = spark.read.parquet(report)
    forecast.train_forecast(revenue, last, days).write.parquet(model)
    return forecast.forecast(spark.read.parquet(model), revenue, last, days)


def purchase_time_features(spark: SparkSession, folder: str) -> DataFrame:
    from mercato.plans import features

    m = _model(spark, folder)
    return features.purchase_time_features(m, m.shop.shop_customers)


def late_delivery_model(spark: SparkSession, folder: str, train_end: str = "2018-03-31") -> DataFrame:
    """Train on orders up to `train_end`, keep the fitted model under the shared folder,
    reload it and score the later labelled orders."""
    from pyspark.ml import PipelineModel

    from mercato.plans import features

    m = _model(spark, folder)
    feats = features.purchase_time_features(m, m.shop.shop_customers)
    fitted = features.train_late_delivery(feats, train_end)
    path = fresh_dir(spark, "late-delivery-model")
    fitted.write().save(path)
    return features.score_late_delivery(PipelineModel.load(path), feats, train_end)


def delivery_promise(spark: SparkSession, folder: str, train_end: str = "2018-03-31") -> DataFrame:
    """Delivery dates to promise for orders after `train_end`, by a model learned from those before and kept."""
    from pyspark.ml import PipelineModel

    from mercato.plans import promises

    m = _model(spark, folder)
    orders = promises.checkout_orders(m, m.shop.shop_customers)
    path = fresh_dir(spark, "delivery-promise-model")
    promises.train_promise(orders, train_end).write().save(path)
    return promises.promised_dates(PipelineModel.load(path), orders, train_end)


def late_delivery_calibration(spark: SparkSession, folder: str, train_end: str = "2018-03-31") -> DataFrame:
    """Predicted against observed lateness of the orders that the model was not trained on."""
    from mercato.plans import features

    return features.calibration(late_delivery_model(spark, folder, train_end), fresh_dir(spark, "scored-orders"))

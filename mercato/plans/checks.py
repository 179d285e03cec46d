"""Data-quality, load and reconciliation checks over the landed tables and built layers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato import contracts as C
from mercato.functions.parsing import parse_money
from mercato.operators.loads import current_load_rows, current_loads, in_range
from mercato.operators.quality import table_checks
from mercato.operators.sinks import date_list
from mercato.plans.model import StarModel
from mercato.sources.shop import Shop

ENTITY_TABLES = (
    ("order", "landed_orders", "silver_orders"),
    ("order_item", "landed_order_items", "silver_order_items"),
    ("payment", "landed_payments", "silver_payments"),
)


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def load_gate(shop: Shop, start, end) -> DataFrame:
    """Dates in the inclusive range with no committed shop load, plus a row when no catalog
    file was ever committed. No rows means the build may go ahead."""
    spark = shop.shop_loads.sparkSession
    requested = spark.createDataFrame([(d,) for d in date_list(start, end)], "business_date date")
    loaded = in_range(shop.shop_loads, "_business_date", start, end).select(
        F.col("_business_date").alias("business_date")
    )
    missing = requested.join(loaded, "business_date", "left_anti").select(
        "business_date", F.lit("no shop load").alias("problem")
    )
    no_catalog = (
        shop.catalog_loads.agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") == 0)
        .select(F.lit(None).cast("date").alias("business_date"), F.lit("no catalog load").alias("problem"))
    )
    return missing.unionByName(no_catalog)


class LoadGateRefused(RuntimeError):
    """A build was asked for dates that have no committed load (or no catalog)."""


def require_loads(shop: Shop, start, end) -> None:
    """Raise before anything is written when the load gate reports a problem."""
    problems = load_gate(shop, start, end)
    if total := problems.count():
        shown = ", ".join(f"{r.business_date or '-'}: {r.problem}" for r in problems.limit(20).collect())
        raise LoadGateRefused(f"refusing to build, {total} problem(s), of which up to 20 follow: {shown}")


def build_assertions(
    silver_orders: DataFrame,
    silver_order_items: DataFrame,
    silver_payments: DataFrame,
    quarantine: DataFrame,
    fact_order_items: DataFrame,
    dim_product: DataFrame,
    report: DataFrame,
) -> DataFrame:
    """The sixteen not-null and whole-table uniqueness assertions on Silver and Gold."""
    checks = [
        table_checks(silver_orders, "silver_orders", ["business_date", "order_id"], ["order_id"]),
        table_checks(silver_order_items, "silver_order_items", ["order_id", "product_id"], ["order_id", "order_item_id"]),
        table_checks(silver_payments, "silver_payments", ["order_id"], ["order_id", "payment_sequential"]),
        table_checks(quarantine, "quarantine", ["failure_reason"]),
        table_checks(fact_order_items, "fact_order_items", ["business_date", "product_id"], ["business_date", "order_id", "order_item_id"]),
        table_checks(dim_product, "dim_product", ["product_id", "product_category"], ["product_id"]),
        table_checks(report, "daily_revenue_by_category", unique=["business_date", "product_category"]),
    ]
    return _union(checks)


def source_revenue(shop: Shop, start=None, end=None) -> DataFrame:
    """Revenue straight from the landed tables, independent of Silver and Gold code paths:
    parsed prices of every current-load item row (repeats included) whose order id matches
    a current-load order row of the same date with a Revenue status."""
    orders = current_load_rows(shop.landed_orders, shop.shop_loads, start, end)
    revenue_orders = (
        orders.where(~F.col("order_status").isin(*C.LOST_ORDER_STATUSES))
        .select("_business_date", "order_id")
        .distinct()
    )
    items = current_load_rows(shop.landed_order_items, shop.shop_loads, start, end)
    matched = items.join(revenue_orders, ["_business_date", "order_id"], "left_semi")
    return matched.agg(
        F.coalesce(F.sum(parse_money("price")), F.lit(0)).cast("decimal(28,2)").alias("source_revenue")
    )


def range_total(report: DataFrame, start=None, end=None) -> DataFrame:
    """Total report Revenue over an inclusive range; 0.00 when nothing qualifies."""
    return in_range(report, "business_date", start, end).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("decimal(28,2)").alias("revenue")
    )


def reconcile_revenue(shop: Shop, report: DataFrame, quarantine: DataFrame, start=None, end=None) -> DataFrame:
    """One row comparing source and Gold Revenue exactly, with the quarantined row count.

    `quarantine` may be the expanded table or pointer counts with a ``_n`` column.
    """
    src = source_revenue(shop, start, end)
    gold_total = range_total(report, start, end).select(F.col("revenue").alias("gold_revenue"))
    weight = F.col("_n") if "_n" in quarantine.columns else F.lit(1)
    rejected = in_range(quarantine, "business_date", start, end).agg(
        F.coalesce(F.sum(weight), F.lit(0)).cast("long").alias("quarantined_rows")
    )
    money, count = "decimal(28,2)", "long"
    columns = {"source_revenue": money, "gold_revenue": money, "quarantined_rows": count}

    def padded(df: DataFrame) -> DataFrame:
        return df.select(*[F.col(c) if c in df.columns else F.lit(None).cast(t).alias(c) for c, t in columns.items()])

    parts = padded(src).unionByName(padded(gold_total)).unionByName(padded(rejected))
    # Three one-row totals stacked and folded into one row.
    one = parts.agg(
        F.max("source_revenue").alias("source_revenue"),
        F.max("gold_revenue").alias("gold_revenue"),
        F.max("quarantined_rows").alias("quarantined_rows"),
    )
    return one.withColumn("matches", F.col("source_revenue") == F.col("gold_revenue"))


def rerun_fingerprint(report: DataFrame, start=None, end=None) -> DataFrame:
    """Order-free fingerprint per date: the count and the sum of the first 15 hex digits of
    each row's MD5 over 'date|category|revenue|orders|items'."""
    rows = in_range(report, "business_date", start, end)
    text = F.concat_ws(
        "|",
        F.date_format("business_date", "yyyy-MM-dd"),
        F.col("product_category"),
        F.col("revenue").cast("decimal(28,2)").cast("string"),
        F.col("order_count").cast("string"),
        F.col("order_item_count").cast("string"),
    )
    value = F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("decimal(38,0)")
    return rows.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(value).cast("decimal(38,0)").alias("fingerprint")
    )


def row_conservation(shop: Shop, model: StarModel, start=None, end=None) -> DataFrame:
    """Per committed date and entity: landed current-load rows = Silver rows + Quarantine rows."""
    dates = current_loads(shop.shop_loads, start, end).select(F.col("_business_date").alias("business_date"))
    entities = _union([dates.withColumn("entity", F.lit(entity)) for entity, _, _ in ENTITY_TABLES])
    landed = _union(
        [
            current_load_rows(getattr(shop, table), shop.shop_loads, start, end)
            .groupBy(F.col("_business_date").alias("business_date"))
            .agg(F.count(F.lit(1)).alias("landed_rows"))
            .withColumn("entity", F.lit(entity))
            for entity, table, _ in ENTITY_TABLES
        ]
    )
    silver_counts = _union(
        [
            getattr(model, table)
            .groupBy("business_date")
            .agg(F.count(F.lit(1)).alias("silver_rows"))
            .withColumn("entity", F.lit(entity))
            for entity, _, table in ENTITY_TABLES
        ]
    )
    rejected = model.quarantine_counts.groupBy("business_date", "entity").agg(F.sum("_n").alias("quarantined_rows"))
    out = (
        entities.join(landed, ["business_date", "entity"], "left")
        .join(silver_counts, ["business_date", "entity"], "left")
        .join(rejected, ["business_date", "entity"], "left")
        .fillna(0, ["landed_rows", "silver_rows", "quarantined_rows"])
    )
    return out.select(
        "business_date",
        "entity",
        F.col("landed_rows").cast("long"),
        F.col("silver_rows").cast("long"),
        F.col("quarantined_rows").cast("long"),
        (F.col("landed_rows") == F.col("silver_rows") + F.col("quarantined_rows")).alias("balanced"),
    )


def quarantine_trend(shop: Shop, model: StarModel, start=None, end=None) -> DataFrame:
    """Share of each week's landed rows that went to Quarantine, per entity and reason, and its
    change against the week before (NULL without landed rows in that week).

    Weeks start on Monday. A reason found anywhere in the range has a row in each of its
    entity's weeks, so that a week without it shows zero.
    """
    landed = _union(
        [
            current_load_rows(getattr(shop, table), shop.shop_loads, start, end)
            .groupBy(F.trunc("_business_date", "week").alias("week_start"))
            .agg(F.count(F.lit(1)).alias("landed_rows"))
            .withColumn("entity", F.lit(entity))
            for entity, table, _ in ENTITY_TABLES
        ]
    )
    key = ["week_start", "entity", "failure_reason"]
    rejected = model.quarantine_counts.groupBy(
        F.trunc("business_date", "week").alias("week_start"), "entity", "failure_reason"
    ).agg(F.sum("_n").cast("long").alias("rows"))
    weeks = landed.join(rejected.select("entity", "failure_reason").distinct(), "entity")
    out = weeks.join(rejected, key, "left").fillna(0, ["rows"])
    out = out.withColumn("share", F.col("rows") / F.col("landed_rows"))
    by_week = Window.partitionBy("entity", "failure_reason").orderBy("week_start")
    follows = F.lag("week_start").over(by_week) == F.date_sub("week_start", 7)
    return out.select(
        *key, "rows", "landed_rows", "share", F.when(follows, F.col("share") - F.lag("share").over(by_week)).alias("change")
    )


def _landed_counts(shop: Shop):
    frames = []
    for table, key in C.SHOP_TABLE_COUNT_KEYS.items():
        frames.append(
            getattr(shop, table)
            .groupBy("_business_date", "_loaded_at")
            .agg(F.count(F.lit(1)).alias("n"))
            .withColumn("table_name", F.lit(table))
            .withColumn("count_key", F.lit(key))
        )
    return _union(frames)


def load_audit(shop: Shop) -> DataFrame:
    """Each committed load's manifest counts against the rows actually landed."""
    m = shop.shop_loads
    expected = m.groupBy("_business_date", "_loaded_at").agg(
        *[
            F.sum(F.coalesce(F.element_at("row_counts", key), F.lit(0))).cast("long").alias(f"expected_{name}")
            for key, name in (("orders", "orders"), ("order_items", "items"), ("order_payments", "payments"))
        ]
    )
    landed = (
        _landed_counts(shop)
        .join(m.select("_business_date", "_loaded_at").distinct(), ["_business_date", "_loaded_at"], "left_semi")
        .groupBy("_business_date", "_loaded_at")
        .pivot("count_key", ["orders", "order_items", "order_payments"])
        .agg(F.first("n"))
    )
    newest = current_loads(m).withColumnRenamed("_loaded_at", "_newest")
    out = expected.join(landed, ["_business_date", "_loaded_at"], "left").join(newest, "_business_date", "left")
    landed_cols = {
        "landed_orders": F.coalesce(F.col("orders"), F.lit(0)).cast("long"),
        "landed_items": F.coalesce(F.col("order_items"), F.lit(0)).cast("long"),
        "landed_payments": F.coalesce(F.col("order_payments"), F.lit(0)).cast("long"),
    }
    out = out.withColumns(landed_cols)
    return out.select(
        F.col("_business_date").alias("business_date"),
        F.col("_loaded_at").alias("loaded_at"),
        "expected_orders",
        "landed_orders",
        "expected_items",
        "landed_items",
        "expected_payments",
        "landed_payments",
        (F.col("_loaded_at") == F.col("_newest")).alias("is_current"),
        (
            (F.col("expected_orders") == F.col("landed_orders"))
            & (F.col("expected_items") == F.col("landed_items"))
            & (F.col("expected_payments") == F.col("landed_payments"))
        ).alias("consistent"),
    )


def uncommitted_loads(shop: Shop) -> DataFrame:
    """Landed loads that no manifest row commits; Silver never reads them."""
    m = shop.shop_loads
    committed = m.select("_business_date", "_loaded_at").distinct()
    newest = current_loads(m).withColumnRenamed("_loaded_at", "_newest")
    loads = _landed_counts(shop).join(committed, ["_business_date", "_loaded_at"], "left_anti")
    out = loads.join(newest, "_business_date", "left")
    return out.select(
        "table_name",
        F.col("_business_date").alias("business_date"),
        F.col("_loaded_at").alias("loaded_at"),
        F.col("n").cast("long").alias("rows"),
        (F.col("_newest").isNull() | (F.col("_loaded_at") > F.col("_newest"))).alias("newer_than_current"),
    )


def empty_reloads(shop: Shop) -> DataFrame:
    """Dates whose newest committed load landed no orders while an older committed load did."""
    m = shop.shop_loads
    committed = m.select("_business_date", "_loaded_at").distinct()
    newest = current_loads(m).withColumnRenamed("_loaded_at", "newest_loaded_at")
    per_load = (
        shop.landed_orders.join(committed, ["_business_date", "_loaded_at"], "left_semi")
        .groupBy("_business_date", "_loaded_at")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    newest_rows = per_load.join(
        newest.withColumnRenamed("newest_loaded_at", "_loaded_at"), ["_business_date", "_loaded_at"], "left_semi"
    )
    older = (
        per_load.join(newest, "_business_date")
        .where(F.col("_loaded_at") < F.col("newest_loaded_at"))
        .groupBy("_business_date")
        .agg(F.max_by("n", "_loaded_at").alias("older_rows"))
    )
    return (
        newest.join(newest_rows.select("_business_date"), "_business_date", "left_anti")
        .join(older, "_business_date")
        .select(
            F.col("_business_date").alias("business_date"),
            "newest_loaded_at",
            F.col("older_rows").cast("long"),
        )
    )


def quarantine_summary(shop: Shop, model: StarModel, start=None, end=None) -> DataFrame:
    """Quarantined rows per date, entity and reason, with their share of the landed rows."""
    landed = _union(
        [
            current_load_rows(getattr(shop, table), shop.shop_loads, start, end)
            .groupBy(F.col("_business_date").alias("business_date"))
            .agg(F.count(F.lit(1)).alias("_landed"))
            .withColumn("entity", F.lit(entity))
            for entity, table, _ in ENTITY_TABLES
        ]
    )
    counts = model.quarantine_counts.groupBy("business_date", "entity", "failure_reason").agg(
        F.sum("_n").alias("rows")
    )
    out = counts.join(landed, ["business_date", "entity"], "left")
    return out.select(
        "business_date",
        "entity",
        "failure_reason",
        F.col("rows").cast("long"),
        (F.col("rows") / F.col("_landed")).cast("double").alias("share"),
    )


def duplicate_copies(model: StarModel) -> DataFrame:
    """Per key with several copies in a current load: copies, whether the winner is a valid
    copy, and the winner's reason."""
    def per_entity(judged: DataFrame, entity: str, number: str | None, valid):
        key = F.col("order_id") if number is None else F.concat_ws("/", F.col("order_id"), F.col(number).cast("string"))
        rows = judged.where(F.col("order_id").isNotNull())
        if number is not None:
            rows = rows.where(F.col(number).isNotNull())
        grouped = rows.groupBy("business_date", key.alias("record_key")).agg(
            F.sum("copies").alias("copies"),
            F.max_by(F.struct(F.coalesce(valid, F.lit(False)).alias("v"), F.col("first_reason").alias("r")),
                     F.col("is_winner").cast("int")).alias("_w"),
        )
        return grouped.where(F.col("copies") > 1).select(
            F.lit(entity).alias("entity"),
            "business_date",
            "record_key",
            F.col("copies").cast("long"),
            F.col("_w.v").alias("winner_valid"),
            F.col("_w.r").alias("winner_reason"),
        )

    p, f = F.col("price_amount"), F.col("freight_amount")
    return _union(
        [
            per_entity(
                model.judged_orders,
                "order",
                None,
                F.col("customer_id").isNotNull()
                & F.col("purchased_at").isNotNull()
                & F.col("order_status").isin(*C.KNOWN_ORDER_STATUSES),
            ),
            per_entity(model.judged_items, "order_item", "item_number",
                       F.col("product_id").isNotNull() & (p >= 0) & (f >= 0)),
            per_entity(model.judged_payments, "payment", "sequence_number", F.col("amount") >= 0),
        ]
    )


def cross_date_orders(model: StarModel) -> DataFrame:
    """Order ids valid under more than one business date of the range."""
    return (
        model.silver_orders.groupBy("order_id")
        .agg(
            F.count_distinct("business_date").alias("dates"),
            F.min("business_date").alias("first_date"),
            F.max("business_date").alias("last_date"),
        )
        .where(F.col("dates") > 1)
        .select("order_id", F.col("dates").cast("long"), "first_date", "last_date")
    )


def purchase_date_mismatch(model: StarModel) -> DataFrame:
    """Valid orders whose purchase day differs from the business date they were loaded under."""
    o = model.silver_orders.withColumn("purchase_date", F.to_date("purchased_at"))
    return o.where(F.col("purchase_date") != F.col("business_date")).select(
        "business_date",
        "order_id",
        "purchase_date",
        F.datediff("purchase_date", "business_date").cast("int").alias("days_apart"),
    )


def order_payment_balance(model: StarModel) -> DataFrame:
    """What each valid order was charged (items + freight) against what its payments add up to."""
    key = ["business_date", "order_id"]
    items = model.silver_order_items.groupBy(*key).agg(F.sum(F.col("price") + F.col("freight")).alias("_items"))
    paid = model.silver_payments.groupBy(*key).agg(F.sum("payment_value").alias("_paid"))
    out = model.silver_orders.select(*key).join(items, key, "left").join(paid, key, "left")
    items_total = F.coalesce(F.col("_items"), F.lit(0)).cast("decimal(28,2)")
    paid_total = F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(28,2)")
    out = out.select(*key, items_total.alias("items_total"), paid_total.alias("paid_total"))
    diff = (F.col("paid_total") - F.col("items_total")).cast("decimal(28,2)")
    return out.withColumn("difference", diff).withColumn("balanced", F.col("difference") == 0)


def source_constraints(customers: DataFrame, sellers: DataFrame, reviews: DataFrame) -> DataFrame:
    """Key and not-null constraints of the typed shop sources, one row per constraint.

    Each table is read once: rows are counted per key, and the counts then answer every check.
    """
    tables = {"shop_customers": customers, "shop_sellers": sellers, "shop_reviews": reviews}
    frames = []
    for table, df in tables.items():
        checks = [(column, kind) for name, column, kind in C.SOURCE_CONSTRAINTS if name == table]
        keys = [column for column, kind in checks if kind == "unique"]
        missing = [F.count_if(F.col(c).isNull()).alias(f"missing_{c}") for c, kind in checks if kind == "not_null"]
        per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"), *missing)
        violations = [
            F.sum(f"missing_{c}") if kind == "not_null" else F.count_if(F.col(c).isNotNull() & (F.col("copies") > 1))
            for c, kind in checks
        ]
        totals = per_key.agg(*[F.coalesce(v, F.lit(0)).cast("long").alias(f"v{i}") for i, v in enumerate(violations)])
        rows = [
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.lit(kind).alias("check_kind"), F.col(f"v{i}").alias("violations"))
            for i, (c, kind) in enumerate(checks)
        ]
        frames.append(totals.select(F.inline(F.array(*rows))))
    return _union(frames)


def reconciliation_exit_status(reconciliation: DataFrame) -> int:
    """Process exit status for a scheduler: 0 when source and Gold Revenue match, else 1."""
    row = reconciliation.select("matches").first()
    return 0 if row is not None and row.matches else 1

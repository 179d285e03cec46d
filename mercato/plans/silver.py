"""Silver: typed, deduplicated and checked shop rows, with every rejected row quarantined.

For each business date only the newest committed load is read. Each landed row is typed
leniently (bad text becomes NULL), ranked among the copies of its key (a copy that passes
its own checks first, then the raw text ascending with NULL last), and labelled with the
first rule it fails. Rank-1 rows without a reason are Silver; every other row goes to the
Quarantine with exactly one reason, so per date and entity
landed rows = Silver rows + Quarantine rows.

Two derivations share these rules:

* Silver and the Quarantine read *winners*: one ``min(struct)`` aggregate per key picks the
  rank-1 copy (partial aggregation, so a hot key never gathers in one task), lookups and
  the remaining rules apply to winners only, and rejected copies are counted per key and
  raw text (see the end of this module).
* The audit relations (``*_checked``) number every row exactly: rows of an order meet once, for
  their numbers and their parent. Orders with very many rows are numbered by their distinct
  copies instead. See ``mercato.operators.copies``.

*Judged copies* are identical rows collapsed with a ``copies`` count, with each key's winner marked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato import contracts as C
from mercato.functions.parsing import blank_to_null, parse_int, parse_money, parse_timestamp
from mercato.operators.copies import (
    IS_WINNER,
    collapse_copies,
    mark_winners,
    number_copies,
    number_rows,
    rank_key,
    split_by_size,
)
from mercato.operators.loads import committed_rows, current_load_rows, latest_snapshot
from mercato.operators.rules import first_failure, record_key
from mercato.sources.shop import Shop

FIRST_REASON = "first_reason"
REPEAT_REASON = "repeat_reason"

ORDER_KEY = ("business_date", "order_id")
ORDER_ITEM_KEY = ("business_date", "order_id", "item_number")
PAYMENT_KEY = ("business_date", "order_id", "sequence_number")

# Raw columns that break ties among copies, in priority order.
ORDER_TIE_BREAK = (
    "order_status",
    "order_purchase_timestamp",
    "customer_id",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
ORDER_ITEM_TIE_BREAK = ("product_id", "price", "freight_value", "seller_id", "shipping_limit_date", "order_item_id")
PAYMENT_TIE_BREAK = ("payment_type", "payment_value", "payment_installments", "payment_sequential")


def _collapsed_current_load(landed: DataFrame, shop_loads: DataFrame, columns, start, end) -> DataFrame:
    rows = current_load_rows(landed, shop_loads, start, end)
    rows = rows.withColumnRenamed("_business_date", "business_date").withColumnRenamed("_loaded_at", "loaded_at")
    return collapse_copies(rows, ["business_date", *columns, "loaded_at"])


def _judge(collapsed: DataFrame, keys, valid: Column, tie_break, before_rank, repeat_reason: str, after_rank) -> DataFrame:
    """Mark each key's winner and attach the reason for its first and for further copies.

    `before_rank` rules fire whatever the rank (a missing key); the repeat reason comes next;
    `after_rank` rules apply only to a rank-1 copy.
    """
    marked = mark_winners(collapsed, keys, rank_key(valid, tie_break))
    before = first_failure(before_rank)
    return marked.withColumns(
        {
            FIRST_REASON: F.coalesce(before, first_failure(after_rank)),
            REPEAT_REASON: F.coalesce(before, F.lit(repeat_reason)),
        }
    )


# --- what each entity's rows are typed as, when a copy is valid, and the rules that a winner must pass ---


def typed_orders(rows: DataFrame) -> DataFrame:
    times = {
        "purchased_at": "order_purchase_timestamp",
        "estimated_delivery_at": "order_estimated_delivery_date",
        "delivered_at": "order_delivered_customer_date",
    }
    return rows.withColumns({name: parse_timestamp(raw) for name, raw in times.items()})


def typed_items(rows: DataFrame) -> DataFrame:
    amounts = {"price_amount": parse_money("price"), "freight_amount": parse_money("freight_value")}
    return rows.withColumns({"item_number": parse_int("order_item_id"), **amounts})


def typed_payments(rows: DataFrame) -> DataFrame:
    numbers = {"sequence_number": parse_int("payment_sequential"), "installments": parse_int("payment_installments")}
    return rows.withColumns({**numbers, "amount": parse_money("payment_value")})


def valid_order() -> Column:
    return F.col("customer_id").isNotNull() & F.col("purchased_at").isNotNull() & F.col("order_status").isin(*C.KNOWN_ORDER_STATUSES)


def valid_item() -> Column:
    return F.col("product_id").isNotNull() & (F.col("price_amount") >= 0) & (F.col("freight_amount") >= 0)


def missing_key(number: str | None = None, raw: str | None = None) -> list[tuple[Column, str]]:
    """Rules that fail whatever a row's rank: it has no key. number: the parsed column of `raw`, if the key has one."""
    missing = [(F.col("order_id").isNull(), "missing order_id")]
    return [*missing, (F.col(number).isNull(), f"invalid {raw}")] if number else missing


def order_rules() -> list[tuple[Column, str]]:
    status = F.col("order_status")
    return [
        (F.col("customer_id").isNull(), "missing customer_id"),
        (F.col("purchased_at").isNull(), "invalid order_purchase_timestamp"),
        (status.isNull(), "missing order_status"),
        (~status.isin(*C.KNOWN_ORDER_STATUSES), "unknown order_status"),
    ]


def parent_rules() -> list[tuple[Column, str]]:
    return [
        (F.col("_has_parent").isNull(), "unknown order"),
        (F.col("_parent_reason").isNotNull(), "parent order quarantined"),
    ]


def item_rules() -> list[tuple[Column, str]]:
    price, freight = F.col("price_amount"), F.col("freight_amount")
    return [
        *parent_rules(),
        (F.col("product_id").isNull(), "missing product_id"),
        (F.col("_known_product").isNull(), "unknown product"),
        (price.isNull(), "invalid price"),
        (price < 0, "negative price"),
        (freight.isNull(), "invalid freight_value"),
        (freight < 0, "negative freight_value"),
    ]


def payment_rules() -> list[tuple[Column, str]]:
    amount = F.col("amount")
    return [*parent_rules(), (amount.isNull(), "invalid payment_value"), (amount < 0, "negative payment_value")]


def judge_orders(shop: Shop, start=None, end=None) -> DataFrame:
    """Judged order copies of each date's current load."""
    collapsed = _collapsed_current_load(shop.landed_orders, shop.shop_loads, C.ORDER_COLUMNS, start, end)
    return _judge(typed_orders(collapsed), ORDER_KEY, valid_order(), ORDER_TIE_BREAK, missing_key(), "duplicate order_id", order_rules())


def parent_orders(judged_orders: DataFrame) -> DataFrame:
    """The rank-1 order copy per (date, order_id), valid or not, with its reason.

    Children look their parent up here to tell a missing parent from a quarantined one.
    """
    return judged_orders.where(F.col(IS_WINNER) & F.col("order_id").isNotNull()).select(
        "business_date",
        "order_id",
        F.lit(True).alias("_has_parent"),
        F.col(FIRST_REASON).alias("_parent_reason"),
    )


def _with_parent(collapsed: DataFrame, parents: DataFrame) -> DataFrame:
    return collapsed.join(parents, ["business_date", "order_id"], "left")


def judge_order_items(
    shop: Shop, start=None, end=None, judged_orders: DataFrame | None = None, products: DataFrame | None = None
) -> DataFrame:
    """Judged item copies of each date's current load, with parent-order and catalog checks."""
    if judged_orders is None:
        judged_orders = judge_orders(shop, start, end)
    if products is None:
        products = silver_products(shop)
    collapsed = _collapsed_current_load(shop.landed_order_items, shop.shop_loads, C.ORDER_ITEM_COLUMNS, start, end)
    typed = _with_parent(typed_items(collapsed), parent_orders(judged_orders))
    known = products.select("product_id", F.lit(True).alias("_known_product"))
    typed = typed.join(known, "product_id", "left")
    missing = missing_key("item_number", "order_item_id")
    return _judge(typed, ORDER_ITEM_KEY, valid_item(), ORDER_ITEM_TIE_BREAK, missing, "duplicate order item", item_rules())


def judge_payments(shop: Shop, start=None, end=None, judged_orders: DataFrame | None = None) -> DataFrame:
    """Judged payment copies of each date's current load, with the parent-order check."""
    if judged_orders is None:
        judged_orders = judge_orders(shop, start, end)
    collapsed = _collapsed_current_load(shop.landed_payments, shop.shop_loads, C.PAYMENT_COLUMNS, start, end)
    typed = _with_parent(typed_payments(collapsed), parent_orders(judged_orders))
    missing = missing_key("sequence_number", "payment_sequential")
    return _judge(typed, PAYMENT_KEY, F.col("amount") >= 0, PAYMENT_TIE_BREAK, missing, "duplicate payment", payment_rules())


# --- checked relations: every current-load row with its exact occurrence and reason -------


def _numbered(rows: DataFrame, keys, valid: Column, tie_break, parents: DataFrame | None = None) -> DataFrame:
    """Rows with their `occurrence` within their key and, if given, what they take from their parent order."""
    # A date has one current load, so its instant parts no rows; with it, rows lie as the parents do already.
    order = ["business_date", "order_id", "loaded_at"]

    def with_parent(part: DataFrame) -> DataFrame:
        return part if parents is None else part.join(parents, order, "left")

    small, large = split_by_size(rows, order)
    copies = number_copies(collapse_copies(large, large.columns), keys, rank_key(valid, tie_break))
    numbered = number_rows(with_parent(small), [*keys, "loaded_at"], valid, tie_break)
    return numbered.unionByName(with_parent(copies.select(*rows.columns, "occurrence")))


def _checked(numbered: DataFrame, missing, repeat_reason: str, rules, columns) -> DataFrame:
    own = F.when(F.col("occurrence") == 1, first_failure(rules)).otherwise(F.lit(repeat_reason))
    reason = F.coalesce(first_failure(missing), own)
    return numbered.withColumn("failure_reason", reason).select(*columns, "occurrence", "failure_reason")


def _checked_parents(shop: Shop, start, end) -> DataFrame:
    parents = _winner_parents(order_winners(shop, start, end))
    return parents.select("business_date", "order_id", "loaded_at", "_has_parent", "_parent_reason")


def orders_checked(shop: Shop, start=None, end=None) -> DataFrame:
    """Every current-load order row, typed, numbered within its key and labelled."""
    rows = typed_orders(_current(shop.landed_orders, shop.shop_loads, start, end))
    return _checked(
        _numbered(rows, ORDER_KEY, valid_order(), ORDER_TIE_BREAK),
        missing_key(),
        "duplicate order_id",
        order_rules(),
        [
            "business_date",
            "order_id",
            "customer_id",
            "order_status",
            "purchased_at",
            "estimated_delivery_at",
            "delivered_at",
            "loaded_at",
        ],
    )


def order_items_checked(shop: Shop, start=None, end=None) -> DataFrame:
    """Every current-load item row, typed, numbered within its key and labelled."""
    rows = typed_items(_current(shop.landed_order_items, shop.shop_loads, start, end))
    numbered = _numbered(rows, ORDER_ITEM_KEY, valid_item(), ORDER_ITEM_TIE_BREAK, _checked_parents(shop, start, end))
    known = silver_products(shop).select("product_id", F.lit(True).alias("_known_product"))
    return _checked(
        numbered.join(known, "product_id", "left"),
        missing_key("item_number", "order_item_id"),
        "duplicate order item",
        item_rules(),
        [
            "business_date",
            "order_id",
            "order_item_id",
            "item_number",
            "product_id",
            "seller_id",
            "price_amount",
            "freight_amount",
            "loaded_at",
        ],
    )


def payments_checked(shop: Shop, start=None, end=None) -> DataFrame:
    """Every current-load payment row, typed, numbered within its key and labelled."""
    rows = typed_payments(_current(shop.landed_payments, shop.shop_loads, start, end))
    return _checked(
        _numbered(rows, PAYMENT_KEY, F.col("amount") >= 0, PAYMENT_TIE_BREAK, _checked_parents(shop, start, end)),
        missing_key("sequence_number", "payment_sequential"),
        "duplicate payment",
        payment_rules(),
        [
            "business_date",
            "order_id",
            "payment_sequential",
            "sequence_number",
            "payment_type",
            "installments",
            "amount",
            "loaded_at",
        ],
    )


# --- Silver tables -----------------------------------------------------------------------


def _accepted(judged: DataFrame) -> DataFrame:
    return judged.where(F.col(IS_WINNER) & F.col(FIRST_REASON).isNull())


def silver_orders_from(judged_orders: DataFrame) -> DataFrame:
    return _accepted(judged_orders).select(
        "business_date",
        "order_id",
        "customer_id",
        "order_status",
        "purchased_at",
        "estimated_delivery_at",
        "delivered_at",
    )


def silver_order_items_from(judged_items: DataFrame, *more: str) -> DataFrame:
    return _accepted(judged_items).select(
        "business_date",
        "order_id",
        F.col("item_number").alias("order_item_id"),
        "product_id",
        "seller_id",
        F.col("price_amount").alias("price"),
        F.col("freight_amount").alias("freight"),
        *more,
    )


def silver_payments_from(judged_payments: DataFrame) -> DataFrame:
    return _accepted(judged_payments).select(
        "business_date",
        "order_id",
        F.col("sequence_number").alias("payment_sequential"),
        "payment_type",
        F.col("installments").alias("payment_installments"),
        F.col("amount").alias("payment_value"),
    )


QUARANTINE_COLUMNS = ("business_date", "entity", "record_key", "failure_reason", "loaded_at")


# --- catalog -----------------------------------------------------------------------------


def silver_products(shop: Shop) -> DataFrame:
    """One row per product of the newest committed catalog file, category trimmed.

    The kept copy is the one whose raw category sorts first with NULL last, which is what
    ``min`` over the raw text returns; as an aggregate it combines map-side.
    """
    snap = latest_snapshot(shop.catalog_products, shop.catalog_loads).where(F.col("product_id").isNotNull())
    kept = snap.groupBy("product_id").agg(F.min("product_category_name").alias("_raw"))
    return kept.select("product_id", blank_to_null("_raw").alias("product_category_name"))


def silver_product_categories(shop: Shop) -> DataFrame:
    """One English name per raw (untrimmed) category name of the newest catalog file."""
    snap = latest_snapshot(shop.catalog_translations, shop.catalog_loads).where(
        F.col("product_category_name").isNotNull()
    )
    kept = snap.groupBy("product_category_name").agg(F.min("product_category_name_english").alias("_raw"))
    return kept.select("product_category_name", blank_to_null("_raw").alias("product_category_name_english"))


# --- catalog history -----------------------------------------------------------------------


def products_by_file(shop: Shop) -> DataFrame:
    """Silver products as each committed catalog file alone would build them, with its _loaded_at."""
    committed = shop.catalog_loads.select("_loaded_at").distinct()
    listed = shop.catalog_products.join(committed, "_loaded_at", "left_semi").where(F.col("product_id").isNotNull())
    kept = listed.groupBy("_loaded_at", "product_id").agg(F.min("product_category_name").alias("_raw"))
    return kept.select("_loaded_at", "product_id", blank_to_null("_raw").alias("product_category_name"))


def _catalog_dimension_by_file(shop: Shop) -> DataFrame:
    """The product dimension as each committed catalog file alone would build it:
    (_loaded_at, product_id, product_category)."""
    committed = shop.catalog_loads.select("_loaded_at").distinct()
    products = products_by_file(shop)
    names = (
        shop.catalog_translations.join(committed, "_loaded_at", "left_semi")
        .where(F.col("product_category_name").isNotNull())
        .groupBy("_loaded_at", F.col("product_category_name").alias("_key"))
        .agg(blank_to_null(F.min("product_category_name_english")).alias("_english"))
    )
    joined = products.join(
        names,
        (products["_loaded_at"] == names["_loaded_at"]) & (products["product_category_name"] == names["_key"]),
        "left",
    )
    return joined.select(
        products["_loaded_at"],
        "product_id",
        "product_category_name",
        F.coalesce("_english", "product_category_name", F.lit(C.UNCATEGORIZED)).alias("product_category"),
    )


def _file_sequence(shop: Shop) -> DataFrame:
    """Distinct committed catalog instants with the previous one (one row per file)."""
    from pyspark.sql import Window

    instants = shop.catalog_loads.select("_loaded_at").distinct()
    return instants.withColumn("_previous", F.lag("_loaded_at").over(Window.orderBy("_loaded_at")))


def catalog_dimension_before_newest(shop: Shop) -> DataFrame:
    """The product dimension built from the second-newest committed catalog file."""
    seq = _file_sequence(shop)
    prev = seq.agg(F.max_by("_previous", "_loaded_at").alias("_loaded_at")).where(F.col("_loaded_at").isNotNull())
    dims = _catalog_dimension_by_file(shop)
    return dims.join(F.broadcast(prev), "_loaded_at", "left_semi").drop("_loaded_at")


def catalog_diff(shop: Shop) -> DataFrame:
    """Products whose resolved category changed, appeared or vanished between consecutive
    committed catalog files, keyed by the later file's instant."""
    dims = _catalog_dimension_by_file(shop)
    pairs = _file_sequence(shop).where(F.col("_previous").isNotNull())
    new = dims.join(pairs, "_loaded_at").select(
        "_loaded_at", "_previous", "product_id", F.col("product_category").alias("new_category")
    )
    old = dims.join(pairs.withColumnRenamed("_loaded_at", "_later"), dims["_loaded_at"] == F.col("_previous")).select(
        F.col("_later").alias("_loaded_at"), "product_id", F.col("product_category").alias("old_category")
    )
    both = new.drop("_previous").join(old, ["_loaded_at", "product_id"], "full")
    changed = ~F.col("old_category").eqNullSafe(F.col("new_category"))
    return both.where(changed).select(
        F.col("_loaded_at").alias("loaded_at"), "product_id", "old_category", "new_category"
    )


# --- newest committed row per key ------------------------------------------------------------


def latest_row_per_key(shop: Shop) -> DataFrame:
    """The newest committed landed row per order id, whatever load or date it came in.

    Greatest load instant wins; inside one load the order ranking decides (a valid copy
    first, then raw text ascending with NULL last), then the later business date. The pick
    is one ``min`` aggregate over a sort struct, so it combines map-side per key.
    """
    return best_row_per_order(committed_rows(shop.landed_orders, shop.shop_loads))


def newest_first(rank: Column) -> Column:
    """Sort key of landed rows: the newest load first, then a rank, then the later business date."""
    return F.struct(
        (-F.unix_micros("_loaded_at")).alias("newest"), rank.alias("rank"), (-F.unix_date("_business_date")).alias("latest_date")
    )


def best_row_per_order(landed: DataFrame) -> DataFrame:
    """The newest of the landed rows per order id; reading a row twice cannot change it."""
    rows = typed_orders(landed.where(F.col("order_id").isNotNull()))
    order = newest_first(rank_key(valid_order(), ORDER_TIE_BREAK))
    payload = F.struct(
        F.col("_business_date").alias("business_date"),
        F.col("_loaded_at").alias("loaded_at"),
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
    )
    best = rows.groupBy("order_id").agg(F.min(F.struct(order.alias("o"), payload.alias("p"))).alias("_w"))
    return best.select(
        "order_id",
        "_w.p.business_date",
        "_w.p.loaded_at",
        "_w.p.customer_id",
        "_w.p.order_status",
        "_w.p.order_purchase_timestamp",
    )


# --- winners only: the Silver path ----------------------------------------------------------
#
# Silver needs only each key's rank-1 copy. Ranking ignores the lookups (parent order,
# catalog), so the winner is one ``min(struct(rank, row))`` aggregate over the key - it
# combines map-side, so a hot key shrinks to one row per task before the shuffle - and the
# lookups and remaining rules are applied to winners only. Rows with a NULL key part are
# rejected whatever their rank, so they never reach this path.
#
# Loads are judged apart from each other, by their instant. Usually only each date's current
# load is read; with every_load all committed ones are, side by side.


def _winners(rows: DataFrame, keys, valid: Column, tie_break, payload) -> DataFrame:
    best = rows.groupBy(*keys).agg(
        F.min(F.struct(rank_key(valid, tie_break).alias("r"), F.struct(*payload).alias("p"))).alias("_w")
    )
    return best.select(*keys, *[F.col(f"_w.p.{c}").alias(c) for c in payload])


def _current(landed: DataFrame, shop_loads: DataFrame, start, end, every_load: bool = False) -> DataFrame:
    visible = committed_rows if every_load else current_load_rows
    rows = visible(landed, shop_loads, start, end)
    return rows.withColumnRenamed("_business_date", "business_date").withColumnRenamed("_loaded_at", "loaded_at")


def order_winners(shop: Shop, start=None, end=None, every_load: bool = False) -> DataFrame:
    """The rank-1 copy of every (date, order id) of a load with its reason (NULL when valid)."""
    rows = _current(shop.landed_orders, shop.shop_loads, start, end, every_load).where(F.col("order_id").isNotNull())
    payload = ["customer_id", "order_status", "purchased_at", "estimated_delivery_at", "delivered_at"]
    w = _winners(typed_orders(rows), [*ORDER_KEY, "loaded_at"], valid_order(), ORDER_TIE_BREAK, payload)
    return w.withColumn(FIRST_REASON, first_failure(order_rules()))


def _winner_parents(orders: DataFrame) -> DataFrame:
    """What items and payments take from their order: whether it is valid, and its own columns."""
    own = ["business_date", "loaded_at", "order_id", "order_status", "customer_id", "purchased_at"]
    return orders.select(*own, F.lit(True).alias("_has_parent"), F.col(FIRST_REASON).alias("_parent_reason"))


def item_winners(
    shop: Shop, start=None, end=None, orders: DataFrame | None = None, products: DataFrame | None = None, every_load: bool = False
) -> DataFrame:
    """The rank-1 copy of every (date, order id, item number) of a load with its reason."""
    orders = order_winners(shop, start, end, every_load) if orders is None else orders
    products = silver_products(shop) if products is None else products
    rows = typed_items(_current(shop.landed_order_items, shop.shop_loads, start, end, every_load))
    rows = rows.where(F.col("order_id").isNotNull() & F.col("item_number").isNotNull())
    payload = ["order_item_id", "product_id", "seller_id", "price_amount", "freight_amount"]
    w = _winners(rows, [*ORDER_ITEM_KEY, "loaded_at"], valid_item(), ORDER_ITEM_TIE_BREAK, payload)
    w = w.join(_winner_parents(orders), ["business_date", "loaded_at", "order_id"], "left")
    w = w.join(products.select("product_id", F.lit(True).alias("_known_product")), "product_id", "left")
    return w.withColumn(FIRST_REASON, first_failure(item_rules()))


def payment_winners(shop: Shop, start=None, end=None, orders: DataFrame | None = None) -> DataFrame:
    """The rank-1 copy of every (date, order id, payment sequence) with its reason."""
    orders = order_winners(shop, start, end) if orders is None else orders
    rows = typed_payments(_current(shop.landed_payments, shop.shop_loads, start, end))
    rows = rows.where(F.col("order_id").isNotNull() & F.col("sequence_number").isNotNull())
    payload = ["payment_sequential", "payment_type", "installments", "amount"]
    w = _winners(rows, [*PAYMENT_KEY, "loaded_at"], F.col("amount") >= 0, PAYMENT_TIE_BREAK, payload)
    w = w.join(_winner_parents(orders), ["business_date", "loaded_at", "order_id"], "left")
    return w.withColumn(FIRST_REASON, first_failure(payment_rules()))


def valid_only(winners: DataFrame) -> DataFrame:
    """Winners without a reason; the same column set the judged copies give."""
    return winners.where(F.col(FIRST_REASON).isNull()).withColumn(IS_WINNER, F.lit(True))


# --- Quarantine from winners ---------------------------------------------------------------
#
# Every rejected row is either (a) a row whose key is missing or unparseable (rejected
# whatever its rank), (b) a copy that lost to its key's winner (a duplicate), or (c) a
# winner with a reason. (a) and (b) only need row counts per key and raw text; the
# winner's raw text tells which group holds the one copy that won. So the Quarantine
# shares the winner aggregates with Silver and never ranks rows one by one.


def _entity_rejects(rows: DataFrame, winners: DataFrame, entity: str, key, raw: str | None, pre_rules, repeat: str):
    """Quarantine pointer counts (business_date, entity, record_key, failure_reason, loaded_at, _n)."""
    pre = first_failure(pre_rules)
    pointer = (
        F.coalesce(F.col("order_id"), F.lit("(missing)")) if raw is None else record_key("order_id", raw)
    )
    raw_cols = [raw] if raw else []
    counted = rows.groupBy("business_date", *key[1:], *raw_cols, "loaded_at").agg(F.count(F.lit(1)).alias("_n"))
    counted = counted.withColumn("_pre", pre)
    missing = counted.where(F.col("_pre").isNotNull()).select(
        "business_date", pointer.alias("record_key"), F.col("_pre").alias("failure_reason"), "loaded_at", "_n"
    )
    won = winners.select(*key, *[F.col(c).alias(f"_won_{c}") for c in raw_cols], F.lit(True).alias("_has_winner"))
    keyed = counted.where(F.col("_pre").isNull()).join(won, list(key), "left")
    is_winner_text = F.lit(True) if raw is None else F.col(raw).eqNullSafe(F.col(f"_won_{raw}"))
    winner_copy = F.when(F.col("_has_winner") & is_winner_text, F.lit(1)).otherwise(F.lit(0))
    repeats = keyed.select(
        "business_date", pointer.alias("record_key"), F.lit(repeat).alias("failure_reason"), "loaded_at",
        (F.col("_n") - winner_copy).alias("_n"),
    ).where(F.col("_n") > 0)
    first = winners.where(F.col(FIRST_REASON).isNotNull()).select(
        "business_date", pointer.alias("record_key"), F.col(FIRST_REASON).alias("failure_reason"), "loaded_at",
        F.lit(1).cast("long").alias("_n"),
    )
    return missing.unionByName(repeats).unionByName(first).withColumn("entity", F.lit(entity))


def quarantine_counts_from_winners(
    shop: Shop, start, end, orders: DataFrame, items: DataFrame, payments: DataFrame
) -> DataFrame:
    """Quarantine pointers with multiplicity ``_n``, built from the Silver winners."""
    o = _current(shop.landed_orders, shop.shop_loads, start, end).select("business_date", "order_id", "loaded_at")
    i = _current(shop.landed_order_items, shop.shop_loads, start, end).select(
        "business_date", "order_id", "order_item_id", parse_int("order_item_id").alias("item_number"), "loaded_at"
    )
    p = _current(shop.landed_payments, shop.shop_loads, start, end).select(
        "business_date", "order_id", "payment_sequential",
        parse_int("payment_sequential").alias("sequence_number"), "loaded_at",
    )
    missing_id = (F.col("order_id").isNull(), "missing order_id")
    rejects = (
        _entity_rejects(o, orders, "order", ORDER_KEY, None, [missing_id], "duplicate order_id")
        .unionByName(
            _entity_rejects(
                i, items, "order_item", ORDER_ITEM_KEY, "order_item_id",
                [missing_id, (F.col("item_number").isNull(), "invalid order_item_id")], "duplicate order item",
            )
        )
        .unionByName(
            _entity_rejects(
                p, payments, "payment", PAYMENT_KEY, "payment_sequential",
                [missing_id, (F.col("sequence_number").isNull(), "invalid payment_sequential")], "duplicate payment",
            )
        )
    )
    return rejects.groupBy(*QUARANTINE_COLUMNS).agg(F.sum("_n").alias("_n"))

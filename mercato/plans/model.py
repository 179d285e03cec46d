"""The whole star schema for a date range as lazy DataFrames, with nothing written.

Reports and checks that only read build on this: Catalyst sees one plan from the landed
tables to the result, prunes columns and pushes the date range into every scan. Silver and
the Quarantine come from the per-key winners (the order winners also serve the item and
payment parent checks); the judged copies serve only the exact-occurrence audit outputs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame

from mercato.plans import gold, silver
from mercato.sources.shop import Shop


class StarModel:
    """Lazily derived Silver and Gold relations of `shop` over an inclusive date range."""

    def __init__(self, shop: Shop, start=None, end=None):
        self.shop = shop
        self.start = start
        self.end = end

    @cached_property
    def judged_orders(self) -> DataFrame:
        return silver.judge_orders(self.shop, self.start, self.end)

    @cached_property
    def products(self) -> DataFrame:
        return silver.silver_products(self.shop)

    @cached_property
    def categories(self) -> DataFrame:
        return silver.silver_product_categories(self.shop)

    @cached_property
    def judged_items(self) -> DataFrame:
        return silver.judge_order_items(self.shop, self.start, self.end, self.judged_orders, self.products)

    @cached_property
    def judged_payments(self) -> DataFrame:
        return silver.judge_payments(self.shop, self.start, self.end, self.judged_orders)

    # Silver reads the winners-only path: one aggregate per key, lookups on winners only.

    @cached_property
    def order_winners(self) -> DataFrame:
        return silver.order_winners(self.shop, self.start, self.end)

    @cached_property
    def silver_orders(self) -> DataFrame:
        return silver.silver_orders_from(silver.valid_only(self.order_winners))

    @cached_property
    def item_winners(self) -> DataFrame:
        return silver.item_winners(self.shop, self.start, self.end, self.order_winners, self.products)

    @cached_property
    def payment_winners(self) -> DataFrame:
        return silver.payment_winners(self.shop, self.start, self.end, self.order_winners)

    @cached_property
    def silver_order_items(self) -> DataFrame:
        return silver.silver_order_items_from(silver.valid_only(self.item_winners))

    @cached_property
    def silver_payments(self) -> DataFrame:
        return silver.silver_payments_from(silver.valid_only(self.payment_winners))

    @cached_property
    def quarantine_counts(self) -> DataFrame:
        """Quarantine pointers with their multiplicity ``_n`` (not expanded)."""
        return silver.quarantine_counts_from_winners(
            self.shop, self.start, self.end, self.order_winners, self.item_winners, self.payment_winners
        )

    @cached_property
    def quarantine(self) -> DataFrame:
        from mercato.operators.copies import expand_copies

        return expand_copies(self.quarantine_counts, "_n").select(*silver.QUARANTINE_COLUMNS)

    @cached_property
    def dim_product(self) -> DataFrame:
        return gold.dim_product_from(self.products, self.categories)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        """Valid items know their order's status from the parent check, so no second join is needed."""
        return gold.fact_rows(silver.silver_order_items_from(silver.valid_only(self.item_winners), "order_status"))

    @cached_property
    def revenue_sales(self) -> DataFrame:
        """Revenue items of the range with their order's customer_id and purchased_at."""
        items = silver.silver_order_items_from(silver.valid_only(self.item_winners), "order_status", "customer_id", "purchased_at")
        return items.where(gold.revenue_flag())

    @cached_property
    def revenue_items(self) -> DataFrame:
        """Revenue items of the range with their resolved current category."""
        return gold.revenue_items(self.fact_order_items, self.dim_product)

    @cached_property
    def daily_revenue_by_category(self) -> DataFrame:
        return gold.daily_revenue_by_category_from(self.fact_order_items, self.dim_product)

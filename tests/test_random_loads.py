"""Random landed loads, made up for the test, checked against the DuckDB statements of the same rules."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import duckdb
import pytest

from mercato.operators import copies
from mercato.plans import silver
from tests.random_shop import random_shop


def _norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v.normalize()
    return v


def _rows(values):
    return Counter(tuple(_norm(v) for v in r) for r in values)


def _duck(shop, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in ("landed_orders", "landed_order_items", "landed_payments", "shop_loads",
                 "catalog_products", "catalog_translations", "catalog_loads"):
        pdf = getattr(shop, name).toPandas()
        con.register(f"_{name}", pdf)
        if name == "shop_loads":
            con.execute(f"CREATE VIEW {name} AS SELECT _business_date, CAST(_loaded_at AS TIMESTAMP) AS _loaded_at FROM _{name}")
        else:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM _{name}")
    return con.execute(sql).fetchall()


def test_checked_items_are_shuffled_for_their_order_and_their_product_only(spark):
    """Numbers and parents need the rows of an order in one place, once."""
    checked = silver.order_items_checked(random_shop(2).shop(spark))
    assert checked.collect()
    ran = checked._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert 0 < ran.count("Exchange hashpartitioning") <= 8

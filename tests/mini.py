"""A small shop for homeware, landed as text and built in code for tests with known results.

D is Friday 2018-03-09 and D2 the next day. All ids and values are made up for the tests.
On D: a basket of two equal lamps and a bulb, a sofa that arrives late, and a canceled mug.
On D2: a mug and a cheaper lamp ordered at midnight, and an order that nothing could be sent for.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from mercato.sources.shop import Shop, TABLE_SCHEMAS

D = dt.date(2018, 3, 9)
D2 = dt.date(2018, 3, 10)
T1 = dt.datetime(2018, 3, 11, 4, 30, 0)
T2 = dt.datetime(2018, 4, 2, 21, 15, 0)
CATALOG_T = dt.datetime(2018, 2, 1, 8, 0, 0)

# order, customer, status, purchased, delivered, estimated
ORDERS = [
    ("A100", "k11", "shipped", "2018-03-09 08:15:30", None, "2018-03-20 00:00:00"),
    ("B200", "k12", "delivered", "2018-03-09 13:40:00", "2018-03-25 09:00:00", "2018-03-22 00:00:00"),
    ("C300", "k13", "canceled", "2018-03-09 23:59:59", None, "2018-03-19 00:00:00"),
    ("D400", "k14", "delivered", "2018-03-10 00:00:00", "2018-03-14 17:20:00", "2018-03-21 00:00:00"),
    ("E500", "k15", "unavailable", "2018-03-10 09:30:00", None, "2018-03-28 00:00:00"),
]
# order, number, product, seller, price, freight
ITEMS = [
    ("A100", "1", "lamp", "v1", "89.90", "12.10"),
    ("A100", "2", "lamp", "v1", "89.90", "12.10"),
    ("A100", "3", "bulb", "v2", "4.50", "0.00"),
    ("B200", "1", "sofa", "v3", "1250.00", "180.00"),
    ("C300", "1", "mug", "v2", "15.25", "7.75"),
    ("D400", "1", "mug", "v2", "15.25", "7.75"),
    ("D400", "2", "lamp", "v1", "85.00", "12.10"),
]
# order, sequence, type, installments, value
PAYMENTS = [
    ("A100", "1", "credit_card", "10", "208.50"),
    ("B200", "1", "boleto", "1", "1430.00"),
    ("C300", "1", "debit_card", "1", "23.00"),
    ("D400", "1", "credit_card", "3", "100.00"),
    ("D400", "2", "voucher", "1", "20.10"),
]
PRODUCTS = [("lamp", "luminaria"), ("bulb", None), ("sofa", "moveis"), ("mug", "cozinha")]
TRANSLATIONS = [("luminaria", "lighting"), ("cozinha", "kitchen")]


def _date_of(ts: str) -> dt.date:
    return dt.date.fromisoformat(ts[:10])


def bought(day: dt.date) -> tuple[list, list, list]:
    """The shop's orders of a day, with their items and payments."""
    orders = [o for o in ORDERS if _date_of(o[3]) == day]
    ids = {o[0] for o in orders}
    return orders, [i for i in ITEMS if i[0] in ids], [p for p in PAYMENTS if p[0] in ids]


def order_row(o, date, loaded_at):
    oid, cust, status, purchased, delivered, estimated = o
    return (oid, cust, status, purchased, None, None, delivered, estimated, date, loaded_at)


def item_row(i, date, loaded_at):
    oid, num, prod, seller, price, freight = i
    return (oid, num, prod, seller, None, price, freight, date, loaded_at)


def payment_row(p, date, loaded_at):
    return (*p, date, loaded_at)


class MiniShop:
    """Mutable lists of landed rows; `shop(spark)` turns them into DataFrames."""

    def __init__(self):
        self.orders, self.items, self.payments, self.loads = [], [], [], []
        self.products = [
            (pid, cat, None, None, None, None, None, None, None, "sum1", CATALOG_T) for pid, cat in PRODUCTS
        ]
        self.translations = [(k, v, "sum1", CATALOG_T) for k, v in TRANSLATIONS]
        self.catalog_loads = [("sum1", CATALOG_T, {"products": 4, "category_translation": 2})]

    def land(self, date, loaded_at, orders=(), items=(), payments=(), commit=True):
        """Append a load of raw rows for `date` and (optionally) its manifest row."""
        self.orders += [order_row(o, date, loaded_at) for o in orders]
        self.items += [item_row(i, date, loaded_at) for i in items]
        self.payments += [payment_row(p, date, loaded_at) for p in payments]
        if commit:
            counts = {"orders": len(orders), "order_items": len(items), "order_payments": len(payments)}
            self.loads.append((date, loaded_at, counts))
        return self

    def land_extract(self, date, loaded_at):
        """Land the source rows purchased on `date` with their children, as an extract would."""
        return self.land(date, loaded_at, *bought(date))

    def shop(self, spark: SparkSession) -> Shop:
        s = TABLE_SCHEMAS
        return Shop(
            landed_orders=spark.createDataFrame(self.orders, s["landed_orders"]),
            landed_order_items=spark.createDataFrame(self.items, s["landed_order_items"]),
            landed_payments=spark.createDataFrame(self.payments, s["landed_payments"]),
            shop_loads=spark.createDataFrame(self.loads, s["shop_loads"]),
            catalog_products=spark.createDataFrame(self.products, s["catalog_products"]),
            catalog_translations=spark.createDataFrame(self.translations, s["catalog_translations"]),
            catalog_loads=spark.createDataFrame(self.catalog_loads, s["catalog_loads"]),
        )


def standard() -> MiniShop:
    """D and D2 extracted once each."""
    return MiniShop().land_extract(D, T1).land_extract(D2, T1)

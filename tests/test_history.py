"""Revisions, past statuses and categories, records at checkout and companions, against plain versions
worked out in Python from the Silver rows of small shops that are made up for the tests."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from mercato.operators.timeline import stretches, totals_before
from mercato.plans import baskets, history
from mercato.plans.model import StarModel
from tests.mini import D, D2, T1, T2, bought, standard
from tests.random_shop import random_shop

#: Purchases, deliveries and estimates close together, so that some deliveries come before purchases.
CLOSE = (["2017-11-24 10:00:00", "2017-11-24 10:00:01", "2017-11-25 08:00:00", "2017-11-26"], ["N/A", None])
LOAD = ["_business_date", "_loaded_at"]


def loads_of(shop):
    """The committed loads of each date, in order."""
    rows = sorted({tuple(r) for r in shop.shop_loads.select(*LOAD).collect()})
    return {day: [at for _, at in own] for day, own in groupby(rows, lambda r: r[0])}


def replayed(spark, shop):
    """For each committed load, the model of the shop when that load was its date's current one."""
    for day, instants in loads_of(shop).items():
        for at in instants:
            only = shop.shop_loads.where((F.col("_business_date") == day) & (F.col("_loaded_at") == at))
            yield day, at, StarModel(shop.with_tables(shop_loads=only))


@pytest.fixture(scope="module", params=[1, 5])
def shop(request, spark):
    shop = random_shop(request.param).shop(spark)
    return shop.with_tables(**{t: getattr(shop, t).cache() for t in ("landed_orders", "landed_order_items", "shop_loads", "catalog_products")})


def test_revisions_and_statuses_match_a_replay_of_the_loads(spark, shop):
    revenue, status = {}, defaultdict(dict)
    for day, at, model in replayed(spark, shop):
        row = model.revenue_sales.agg(F.sum("price"), F.count_distinct("order_id")).first()
        revenue[day, at] = (row[0] or 0, row[1])
        for order in model.silver_orders.collect():
            status[day, order.order_id][at] = order.order_status
    got = {(r.business_date, r.loaded_at): r for r in history.revenue_revisions(shop).collect()}
    assert {k: (r.revenue, r.order_count) for k, r in got.items()} == revenue
    want = set()
    for day, instants in loads_of(shop).items():
        for before, at in zip([None, *instants], instants):
            change = revenue[day, at][0] - revenue[day, before][0] if before else None
            assert (got[day, at].change, got[day, at].is_current) == (change, at == instants[-1])
        for (own, order), known in status.items():
            if own == day:
                since = instants[instants.index(min(known)) :]
                runs = [(s, list(g)) for s, g in groupby(since, known.get)]
                ends = [g[0] for _, g in runs[1:]] + [None]
                want |= {(day, order, s, g[0], end, len(g)) for (s, g), end in zip(runs, ends)}
    assert {tuple(r) for r in history.order_status_history(shop).collect()} == want and want


def test_checkout_history_matches_counting_by_hand(spark):
    shop = random_shop(7, CLOSE).land(D, T1, *bought(D)).land(D2, T1, *bought(D2)).shop(spark)
    customers = spark.createDataFrame([("c1", " sp"), ("c2", "SP"), ("k11", "RJ"), ("k12", None)], "customer_id string, customer_state string")
    states = {"c1": "SP", "c2": "SP", "k11": "RJ"}
    model = StarModel(shop)
    sellers = defaultdict(set)
    for i in model.silver_order_items.collect():
        sellers[i.business_date, i.order_id] |= {i.seller_id} - {None}
    orders = model.silver_orders.collect()

    def counts(order, parties, parties_of):
        past = [
            o.delivered_at.date() > o.estimated_delivery_at.date()
            for p in parties for o in orders
            if o is not order and o.delivered_at and o.estimated_delivery_at and o.delivered_at < order.purchased_at and p in parties_of(o)
        ]
        return len(past), sum(past)

    def own_state(o):
        return {states.get(o.customer_id)} - {None}

    def own_sellers(o):
        return sellers[o.business_date, o.order_id]

    want = {(o.business_date, o.order_id, *counts(o, own_sellers(o), own_sellers), *counts(o, own_state(o), own_state)) for o in orders}
    assert {tuple(r) for r in history.checkout_history(shop, customers).collect()} == want
    assert sum(w[2] + w[4] for w in want) > 0
    last = max(o.business_date for o in orders)
    assert {tuple(r) for r in history.checkout_history(shop, customers, last, last).collect()} == {w for w in want if w[0] == last}


def test_totals_before_instants_of_a_busy_key(spark):
    events = spark.range(2000).select(
        F.when(F.col("id") % 3 == 0, "rare").otherwise("busy").alias("who"),
        F.expr("timestamp_ntz'2020-01-01 00:00:00' + make_dt_interval(0, 0, 0, id * 97 % 500 * 1000)").alias("at"),
        F.lit(1).cast("long").alias("n"),
    )
    got = totals_before(events, events, "who", "at", ["n"]).collect()
    rows = events.collect()
    assert len(got) == len({(r.who, r["at"]) for r in rows})
    assert all(g.n == sum(r.who == g.who and r["at"] < g["at"] for r in rows) for g in got[::37])


def test_stretches_fill_gaps(spark):
    rows = spark.createDataFrame([("a", 1, "x"), ("a", 2, "x"), ("a", 5, "x"), ("a", 6, "y"), ("b", 3, None), ("b", 4, None)], "k string, at long, v string")
    got = {tuple(r) for r in stretches(rows, ["k"], "at", "v").collect()}
    assert got == {("a", "x", 1, 2), ("a", None, 3, 4), ("a", "x", 5, 5), ("a", "y", 6, 6), ("b", None, 3, 4)}


def test_category_at_sale(spark):
    """The mug was sold on D2 at 23:10 in São Paulo, which is after midnight in UTC."""
    mini = standard()
    sold = {o[0]: o[3] for o in bought(D2)[0]}
    late = dt.datetime.combine(D2, dt.time(23)) + dt.timedelta(hours=3)
    moved = [("mug", "garden", "sum2", late), ("lamp", "luminaria", "sum2", late), ("lamp", " ", "sum3", late + dt.timedelta(days=900))]
    mini.products += [(p, c, *[None] * 7, checksum, at) for p, c, checksum, at in moved]
    mini.catalog_loads += [("sum2", late, {}), ("sum3", late + dt.timedelta(days=900), {})]
    mini.products += [(p, "new", *[None] * 7, "sum3", late + dt.timedelta(days=900)) for p in ("mug", "sofa", "bulb")]
    mini.translations.append(("garden", "outdoors", "sum3", late + dt.timedelta(days=900)))
    shop = mini.shop(spark)
    got = {(r.business_date, r.product_category): r.revenue for r in history.revenue_by_category_at_sale(shop).collect()}
    mugs = {"outdoors" if t >= f"{D2} 23:00:00" else "cozinha" for o, t in sold.items() if any(i[0] == o and i[2] == "mug" for i in bought(D2)[1])}
    assert {c for d, c in got if d == D2} >= mugs and "new" not in {c for _, c in got}
    totals = {r.business_date: r.total for r in StarModel(shop).daily_revenue_by_category.groupBy("business_date").agg(F.sum("revenue").alias("total")).collect()}
    assert totals == {day: sum(v for (d, _), v in got.items() if d == day) for day in totals}


@pytest.mark.parametrize("block", [1, 2, 256])
def test_companions_match_counting_by_hand(spark, block):
    model = StarModel(standard().land(D, T2, *bought(D)).shop(spark))
    people = {"k11": "u1", "k12": "u1", "k13": "u2", "k14": "u2", "k15": "u3"}
    customers = spark.createDataFrame(list(people.items()), "customer_id string, customer_unique_id string")
    buyers = defaultdict(set)
    for r in model.revenue_sales.collect():
        if r.customer_id in people:
            buyers[r.product_id].add(people[r.customer_id])
    want = set()
    for p, own in buyers.items():
        others = sorted((-len(own & theirs), q) for q, theirs in buyers.items() if q != p and own & theirs)
        want |= {(p, i, q, -n, -n / len(own)) for i, (n, q) in enumerate(others[:2], 1)}
    assert {tuple(r) for r in baskets.also_bought(model, customers, 2, block).collect()} == want and want

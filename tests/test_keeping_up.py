"""Catching up with late loads and catalogs, scores at checkout, forecasts and words, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from mercato import contracts as C
from mercato.operators.sinks import replace_partitions
from mercato.plans import features, forecast, jobs, reviews
from mercato.plans.catch_up import catch_up
from mercato.plans.model import StarModel
from mercato.plans.warehouse import PARTITIONED, Warehouse
from mercato.sources.shop import TABLE_SCHEMAS
from mercato.streaming.checkout import CheckoutScores
from tests.mini import CATALOG_T, D, D2, T1, T2, bought, standard
from tests.random_shop import random_shop

LATER = dt.date(2018, 3, 12)
LAMP_ONLY = ([("F600", "k16", "shipped", "2018-03-12 10:00:00", None, None)], [("F600", "1", "lamp", "v1", "80.00", "9.00")])


def _files(wh: Warehouse) -> set[str]:
    root = Path(wh.root.removeprefix("file:"))
    return {str(f) for t in PARTITIONED for f in (root / t).glob("business_date=*/*.parquet")}


def _tables(wh: Warehouse) -> dict[str, Counter]:
    return {t: Counter(map(tuple, wh.read(t).collect())) for t in (*PARTITIONED, "dim_product")}


def _without_product(mini, product: str, at: dt.datetime):
    """Commits another catalog file, which lists one product less."""
    mini.products += [(*p[:9], "sum2", at) for p in mini.products if p[0] != product]
    mini.translations += [(*t[:2], "sum2", at) for t in mini.translations]
    mini.catalog_loads.append(("sum2", at, {"products": 3, "category_translation": 2}))


def test_catching_up_rebuilds_only_what_changed(spark, scratch):
    wh = Warehouse(spark, scratch)
    mini = standard().land(LATER, T1, *LAMP_ONLY)
    first = catch_up(mini.shop(spark), wh)
    assert {(r.business_date, r.revenue_before, r.has_new_load) for r in first.collect()} == {(d, 0, True) for d in (D, D2, LATER)}
    before = _files(wh)

    # No date's rows change by a reload of the same rows, as long as none of them is quarantined.
    mini.land(LATER, T2, *LAMP_ONLY)
    assert catch_up(mini.shop(spark), wh).count() == 0
    assert {f for f in _files(wh) ^ before if f"={LATER}/" not in f} == set()

    # D2 sold a mug, and D has a canceled one, which goes to Quarantine without changing Revenue.
    before = _files(wh)
    _without_product(mini, "mug", T2)
    changed = {r.business_date: (float(r.revenue_before), float(r.revenue_after), r.has_new_load) for r in catch_up(mini.shop(spark), wh).collect()}
    assert changed == {D: (1434.30, 1434.30, False), D2: (100.25, 85.00, False)}
    assert not [f for f in _files(wh) ^ before if f"={LATER}/" in f]

    # An empty reload clears its date.
    mini.land(D2, T2)
    assert [(r.business_date, float(r.revenue_after), r.has_new_load) for r in catch_up(mini.shop(spark), wh).collect()] == [(D2, 0.0, True)]
    before = _files(wh)
    assert catch_up(mini.shop(spark), wh).count() == 0 and _files(wh) == before
    assert {r.business_date for r in first.collect()} == {D, D2, LATER}  # an earlier result stays as it was


def test_a_new_catalog_leaves_orders_and_payments_unwritten(spark, scratch):
    wh, mini = Warehouse(spark, scratch), standard()
    catch_up(mini.shop(spark), wh)
    before = _files(wh)
    _without_product(mini, "mug", T2)
    assert catch_up(mini.shop(spark), wh).count() == 2
    assert {Path(f).parent.parent.name for f in _files(wh) ^ before} == {"silver_order_items", "quarantine", "fact_order_items"}


def test_replaced_dates_are_cleared_once(spark, scratch):
    rows = spark.createDataFrame([(D, 1), (D2, 2)], "business_date date, n int")
    assert replace_partitions(rows, scratch, [D, D2]) == []
    assert replace_partitions(rows.where("n = 1"), scratch, [D, D2]) == [D2]
    cleared = set(Path(scratch).glob(f"business_date={D2}/*.parquet"))
    assert replace_partitions(rows.where("n = 1"), scratch, [D2]) == [D2]
    assert set(Path(scratch).glob(f"business_date={D2}/*.parquet")) == cleared
    assert [r.n for r in spark.read.parquet(scratch).collect()] == [1]


@pytest.mark.parametrize("seed", [4, 5])
def test_caught_up_tables_equal_a_build_at_once(spark, scratch, seed):
    mini = random_shop(seed)
    _without_product(mini, "lamp", dt.datetime(2017, 12, 2, 12))
    mini.catalog_loads = [(s, dt.datetime(2017, 12, 1, 3) if at == CATALOG_T else at, n) for s, at, n in mini.catalog_loads]
    mini.products = [(*p[:10], dt.datetime(2017, 12, 1, 3) if p[10] == CATALOG_T else p[10]) for p in mini.products]
    mini.translations = [(*t[:3], dt.datetime(2017, 12, 1, 3) if t[3] == CATALOG_T else t[3]) for t in mini.translations]
    shop, wh = mini.shop(spark), Warehouse(spark, scratch)
    # Before the first load, before the first catalog file, between the files, and at the end.
    for at in (dt.datetime(2017, 11, 1), dt.datetime(2017, 12, 1, 2), dt.datetime(2017, 12, 1, 3), dt.datetime(2017, 12, 2, 5), dt.datetime(2018, 1, 1)):
        seen = F.col("_loaded_at") <= F.lit(at)
        earlier = _tables(wh)
        told = {r.business_date for r in catch_up(shop.with_tables(shop_loads=shop.shop_loads.where(seen), catalog_loads=shop.catalog_loads.where(seen)), wh).collect()}
        now = _tables(wh)
        differing = {row[0] for t in PARTITIONED for row in (now[t] - earlier[t]) + (earlier[t] - now[t])}
        assert told == differing
    whole = Warehouse(spark, f"{scratch}-at-once")
    days = [r[0] for r in shop.shop_loads.select("_business_date").distinct().collect()]
    jobs.rebuild_dates(shop, whole, days)
    jobs.build_dimensions(shop, whole)
    assert _tables(wh) == _tables(whole)


@pytest.fixture(scope="module")
def lateness_model(spark, tmp_path_factory):
    """Learned from made-up orders, of which those with a short estimate are late."""
    rows = [(D, str(i), i % 24, i % 7 + 1, i % 20, 1, 10, 1, 1, "SP", i % 20 < 5) for i in range(200)]
    columns = "business_date date, order_id string, purchase_hour int, purchase_dow int, estimated_days int, items long, price_total int, freight_total int, sellers long, customer_state string, label boolean"
    path = str(tmp_path_factory.mktemp("model") / "late")
    features.train_late_delivery(spark.createDataFrame(rows, columns), D).write().save(path)
    return path


@pytest.mark.parametrize("runs", [1, 3])
def test_orders_are_scored_once_by_their_first_valid_load(spark, scratch, lateness_model, runs):
    orders, items, payments = bought(D)
    unknown = [(orders[0][0], orders[0][1], "teleported", *orders[0][3:]), *orders[1:]]
    sooner = [(*o[:5], "2018-03-11 00:00:00") for o in orders]
    t0, t3 = T1 - dt.timedelta(days=1), T2 + dt.timedelta(days=1)
    loads = [(t0, unknown, True), (T1, orders, True), (T2, sooner, True), (t3, [("N1", *orders[1][1:])], False)]
    mini = standard()
    mini.orders, mini.items, mini.loads = [], [], []
    for at, rows, commit in loads:
        mini.land(D, at, rows, items, commit=commit)
    shop = mini.shop(spark).with_tables(shop_customers=spark.createDataFrame([("k11", "u1", None, None, "sp ")], C.SHOP_CUSTOMERS))
    tables = ("landed_orders", "landed_order_items", "shop_loads")
    sources = [f"{scratch}/{t}" for t in tables]
    cuts = [dt.datetime(2000, 1, 1), *([t0, T1] if runs == 3 else []), t3]
    for low, high in zip(cuts, cuts[1:]):
        for t, path in zip(tables, sources):
            getattr(shop, t).where((F.col("_loaded_at") > F.lit(low)) & (F.col("_loaded_at") <= F.lit(high))).write.mode("append").parquet(path)
        # Every run starts anew from the checkpoint.
        scores = CheckoutScores(shop, lateness_model, f"{scratch}/scores")
        scores.follow(*(spark.readStream.schema(TABLE_SCHEMAS[t]).option("maxFilesPerTrigger", 1).parquet(p) for t, p in zip(tables, sources)))
    got = {r.order_id: (r.scored_load, r.probability < 0.5) for r in scores.read().collect()}
    # The estimates that came later would have made a delay likely.
    assert got == {"A100": (T1, True), "B200": (t0, True), "C300": (t0, True)} and scores.read().count() == 3


def test_forecast_learns_level_and_week_from_the_past_only(spark):
    first, end = dt.date(2018, 1, 1), dt.date(2018, 4, 29)
    days = [first + dt.timedelta(days=i) for i in range(150)]
    # Nothing is sold on Sundays; toys sell half as much as books.
    rows = [(d, c, 70 * share) for d in days for c, share in (("books", 2), ("toys", 1)) if d.weekday() != 6]
    revenue = spark.createDataFrame(rows, "business_date date, product_category string, revenue int")
    got = forecast.forecast(forecast.train_forecast(revenue, end, 14), revenue, end, 14).collect()
    assert len(got) == 28 and all(r.forecast == pytest.approx(float(r.actual), abs=1e-6) for r in got)
    changed = revenue.withColumn("revenue", F.when(F.col("business_date") > end, 1).otherwise(F.col("revenue")))
    again = forecast.forecast(forecast.train_forecast(changed, end, 14), changed, end, 14).collect()
    assert {(r[0], r[1]): r.forecast for r in again} == pytest.approx({(r[0], r[1]): r.forecast for r in got})
    nothing = revenue.limit(0)
    assert forecast.forecast(forecast.train_forecast(nothing, end), nothing, end).count() == 0


def test_complaint_words_match_counting_by_hand(spark):
    draw = random.Random(5)
    texts = [None, "", "12!", "Não chegou", "nao CHEGOU, não", "ótimo-ótimo", "veio quebrado 2x", "quebrado"]
    rows = [(str(i), draw.choice(["A100", "B200", "C300", "D400", "Z9"]), draw.randint(1, 5), draw.choice(texts), draw.choice(texts), None, None) for i in range(80)]
    model = StarModel(standard().shop(spark))
    sold = {(r.order_id, r.product_category) for r in model.revenue_items.collect()}
    held = defaultdict(list)
    for _, order, score, title, message, *_ in rows:
        found = set(re.findall(r"[^\W\d_]+", f"{title or ''} {message or ''}".lower()))
        for o, category in sold:
            if o == order and found:
                held[category].append((score <= 2, found))
    want = set()
    for category, told in held.items():
        low, marks = sum(bad for bad, _ in told), []
        for word in set().union(*(found for _, found in told)):
            having = [bad for bad, found in told if word in found]
            marks.append((-(sum(having) * len(told) - len(having) * low), word, len(having), sum(having)))
        for place, (excess, word, n, bad) in enumerate(sorted(m for m in marks if m[0] < 0)[:3], 1):
            want.add((category, place, word, n, bad, round(-excess / len(told), 9)))
    got = reviews.complaint_words(model, spark.createDataFrame(rows, C.SHOP_REVIEWS), 3).collect()
    assert {(*r[:5], round(r.excess, 9)) for r in got} == want and len(got) == len(want) > 3

"""Reviews for Silver, stored summaries, promises and versions of tables, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mercato import contracts as C
from mercato.operators.sinks import VERSION, publish_version, read_newest_version
from mercato.plans import promises, reviews
from mercato.plans.model import StarModel
from mercato.plans.warehouse import Warehouse
from tests.mini import D, T2, bought, standard


def test_reviews_match_judging_by_hand(spark, scratch):
    draw, day = random.Random(3), dt.datetime(2018, 4, 1)
    # Z1 has no customer, so that it is quarantined; Z9 never landed.
    shop = standard().land(D, T2, [*bought(D)[0], ("Z1", None, "shipped", "2018-03-09 10:00:00", None, None)]).shop(spark)
    texts = [None, "", "Bom!", "ok"]
    rows = [
        (draw.choice("rs"), draw.choice(["A100", "B200", "Z1", "Z9"]), draw.choice([None, 0, 1, 5, 5]), draw.choice(texts), draw.choice(texts),
         draw.choice([None, day, day + dt.timedelta(days=1)]), draw.choice([None, day]))
        for _ in range(60)
    ]
    rows += rows[:20]
    valid = {o.order_id for o in StarModel(shop).silver_orders.collect()}

    def place(r):
        score, title, message, created, answered = r[2:]
        newest = [(t is None, -t.timestamp() if t else 0) for t in (created, answered)]
        return (score not in range(1, 6) if score is not None else True, newest, [(v is None, v or 0) for v in (score,)], [(v is None, v or "") for v in (title, message)])

    groups, want = defaultdict(list), Counter()
    for r in rows:
        groups[r[:2]].append(r)
    for (_, order), own in groups.items():
        own.sort(key=place)
        first = own[0]
        reason = "unknown order" if order == "Z9" else "parent order quarantined" if order not in valid else None
        want[(*first, reason or ("invalid review_score" if first[2] not in range(1, 6) else None))] += 1
        want.update((*r, "duplicate review") for r in own[1:])
    wh = Warehouse(spark, scratch)
    for _ in range(2):  # a rerun replaces the result
        reviews.build_reviews(shop.with_tables(shop_reviews=spark.createDataFrame(rows, C.SHOP_REVIEWS)), wh)
    silver, rejected = wh.read("silver_reviews").collect(), wh.read("quarantined_reviews").collect()
    assert Counter([(*r, None) for r in silver] + [tuple(r) for r in rejected]) == want and silver


def test_promises_are_earlier_and_as_reliable(spark):
    """Deliveries take 2 to 9 days, by the customer's state; the shop always says 12, and is late one time in twenty."""
    days = spark.range(4000).select("id", F.date_add(F.lit(dt.date(2018, 1, 1)), (F.col("id") / 40).cast("int")).alias("business_date"))
    state, chance = F.col("id") % 4, F.pmod(F.xxhash64("id"), 100)
    took = F.when(chance < 5, 14).otherwise(2 + 2 * state + chance % 2).cast("int")
    orders = days.select(
        "business_date", F.col("id").cast("string").alias("order_id"), F.lit(10).alias("purchase_hour"), F.lit(1).alias("purchase_dow"), F.lit(12).alias("estimated_days"),
        F.lit(1).alias("items"), F.lit(5).alias("price_total"), F.lit(1).alias("freight_total"), F.lit(1).alias("sellers"), state.cast("string").alias("customer_state"),
        F.col("business_date").alias("purchase_date"), F.date_add("business_date", 12).alias("estimated_date"), F.date_add("business_date", took).alias("delivered_date"), (took > 12).alias("is_late"),
    )
    fitted = promises.train_promise(orders, dt.date(2018, 2, 28))
    got = promises.promised_dates(fitted, orders, dt.date(2018, 2, 28))
    row = got.agg(F.avg(F.col("missed").cast("int")), F.avg(F.datediff("estimated_date", "promised_date")), F.count_if(F.col("promised_date").isNull()), F.min("business_date")).first()
    assert row[0] <= 0.05 + 0.02 + 0.03 and row[1] > 2 and row[2] == 0 and row[3] == dt.date(2018, 3, 1)


def test_a_failed_rebuild_leaves_the_old_table(spark, scratch):
    old = spark.range(3)
    publish_version(old, scratch)
    table = read_newest_version(spark, scratch, old.schema)
    broken = spark.range(8).select(F.when(F.col("id") < 7, F.col("id")).otherwise(F.raise_error("made to fail")).cast("long").alias("id"))
    with pytest.raises(Exception, match="made to fail"):
        publish_version(broken, scratch)
    assert table.count() == 3 and VERSION not in table.columns
    # Rows of a version that was never noted as whole stay unseen.
    spark.range(9).write.parquet(f"{scratch}/{VERSION}=9999999999999999999".replace("9999999999999999999", "9000000000000000000"))
    assert read_newest_version(spark, scratch, old.schema).count() == 3
    publish_version(spark.range(5), scratch)
    assert read_newest_version(spark, scratch, old.schema).count() == 5

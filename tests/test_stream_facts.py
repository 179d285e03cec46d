"""The streaming fact and the load alerts against plain versions, for either order of arrival and after restarts.
All loads are made up for the tests."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_DOWN, Decimal

import pytest
from pyspark.sql import functions as F

from mercato.contracts import KNOWN_ORDER_STATUSES, LOST_ORDER_STATUSES
from mercato.plans import silver
from mercato.sources.shop import TABLE_SCHEMAS
from mercato.streaming import alerts, facts, latest
from mercato.streaming.changes import Changes
from tests.random_shop import random_shop


def money(text):
    return Decimal(text).quantize(Decimal("0.01"), ROUND_DOWN) if re.fullmatch(r"-?\d+(\.\d+)?", text or "") else None


def number(text):
    return int(text) if re.fullmatch(r"[+-]?\d+", text or "") else None


def purchased(text):
    try:
        return dt.datetime.fromisoformat(text) if text else None
    except ValueError:
        return None


def last_first(values):
    return tuple((v is None, v or "") for v in values)


def expected(mini, known_products):
    """Fact rows and quarantined (entity, record key, reason), from the newest committed row of each key."""
    committed = {(day, at) for day, at, _ in mini.loads}
    newest = {}
    for row in mini.orders:
        order_id, customer, status, bought, approved, carrier, delivered, estimated, day, at = row
        good = customer is not None and purchased(bought) is not None and status in KNOWN_ORDER_STATUSES
        rank = (at, not good, last_first((status, bought, customer, approved, carrier, delivered, estimated)), -day.toordinal())
        if (day, at) in committed and order_id is not None:
            newest.setdefault((order_id, None), []).append((rank, row))
    for row in mini.items:
        order_id, no, product, seller, limit, price, freight, day, at = row
        good = product is not None and (money(price) or 0) >= 0 and (money(freight) or 0) >= 0 and None not in (money(price), money(freight))
        rank = (at, not good, last_first((product, price, freight, seller, limit, no)), -day.toordinal())
        if (day, at) in committed and order_id is not None and number(no) is not None:
            newest.setdefault((order_id, number(no)), []).append((rank, row))
    best = {k: min((r for r in rows if r[0][0] == max(x[0][0] for x in rows)), key=lambda r: r[0][1:])[1] for k, rows in newest.items()}
    bad, fact = {}, set()
    for (order_id, no), row in best.items():
        if no is None:
            checks = [(row[1] is None, "missing customer_id"), (purchased(row[3]) is None, "invalid order_purchase_timestamp"),
                      (row[2] is None, "missing order_status"), (row[2] not in KNOWN_ORDER_STATUSES, "unknown order_status")]
            bad[order_id] = next((reason for wrong, reason in checks if wrong), None)
    rejected = {("order", o, reason) for o, reason in bad.items() if reason}
    for (order_id, no), row in best.items():
        if no is not None:
            price, freight = money(row[5]), money(row[6])
            checks = [(order_id not in bad, "unknown order"), (bad.get(order_id), "parent order quarantined"), (row[2] is None, "missing product_id"),
                      (row[2] not in known_products, "unknown product"), (price is None, "invalid price"), ((price or 0) < 0, "negative price"),
                      (freight is None, "invalid freight_value"), ((freight or 0) < 0, "negative freight_value")]
            reason = next((reason for wrong, reason in checks if wrong), None)
            if reason:
                rejected.add(("order_item", f"{order_id}/{row[1]}", reason))
            else:
                order = best[order_id, None]
                fact.add((order[-2], order_id, no, row[2], row[3], order[2], price, freight, order[2] not in LOST_ORDER_STATUSES))
    return fact, rejected


@pytest.mark.parametrize(("seed", "manifest_first"), [(11, True), (12, False)])
def test_streamed_fact_matches_the_newest_rows(spark, scratch, seed, manifest_first):
    mini = random_shop(seed)
    shop = mini.shop(spark)
    tables = ["shop_loads", "landed_orders", "landed_order_items"]

    def arrive(table, half):
        rows = getattr(shop, table)
        columns = [c for c in rows.columns if c != "row_counts"]
        rows.where(F.pmod(F.xxhash64(*columns), 2) == half).coalesce(1).write.mode("append").parquet(f"{scratch}/in/{table}")

    def follow():
        stream = {t: spark.readStream.schema(TABLE_SCHEMAS[t]).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in/{t}") for t in tables}
        for t in tables[1:]:
            latest.start_release(stream[t], stream["shop_loads"], f"{scratch}/arrived-{t}", f"{scratch}/released-{t}", f"{scratch}/ckpt-{t}").awaitTermination()
        released = [spark.readStream.schema(TABLE_SCHEMAS[t]).parquet(f"{scratch}/released-{t}") for t in tables[1:]]
        facts.start_facts(*released, f"{scratch}/newest", f"{scratch}/ckpt").awaitTermination()

    for t in tables:
        arrive(t, int(t == "shop_loads" and not manifest_first))
    follow()
    for t in tables:  # the other half comes after a restart
        arrive(t, int(t != "shop_loads" or manifest_first))
    follow()
    products = silver.silver_products(shop)
    fact, rejected = expected(mini, {r.product_id for r in products.collect()})
    assert {tuple(r) for r in facts.read_facts(spark, f"{scratch}/newest", products).collect()} == fact and fact
    got = facts.read_quarantine(spark, f"{scratch}/newest", products).collect()
    assert {(r.entity, r.record_key, r.failure_reason) for r in got} == rejected and len(got) == len(rejected) > 0


def test_changes_merge_to_the_last_of_each_key(spark, scratch, monkeypatch):
    monkeypatch.setattr("mercato.streaming.changes.MERGED", 2)
    schema = "k long, v long"
    changes, want = Changes(spark, scratch, schema, ["k"]), {}
    for batch in range(7):
        rows = [(k, 10 * batch + k) for k in range(batch % 4, 5)]
        for _ in range(2):  # a repeated batch changes nothing
            changes.add(spark.createDataFrame(rows, schema), batch)
        want |= dict(rows)
        if batch in (0, 3, 6):
            assert {tuple(r) for r in changes.newest().collect()} == set(want.items())


def test_missing_loads_alert_once_also_after_a_restart(spark, scratch):
    day = dt.date(2018, 1, 1)
    days = [day + dt.timedelta(days=i) for i in range(6)]
    due = [dt.datetime.combine(d, dt.time()) + alerts.DUE_AFTER for d in days]
    second = dt.timedelta(seconds=1)
    batches = [
        [(days[0], due[0])],  # just in time
        [(days[1], due[1] + second), (days[2], due[2])],  # late, and the next in time, in one batch
        [(days[2], due[2] + second), (days[3], due[3])],  # again
        [(days[1], due[4]), (days[0], due[4])],  # the stream's time is the deadline itself
        [(days[5], due[4] + second)],  # no load of the fifth date ever comes
    ]
    seen = []
    for rows in batches:
        spark.createDataFrame([(*r, {}) for r in rows], TABLE_SCHEMAS["shop_loads"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        manifest = spark.readStream.schema(TABLE_SCHEMAS["shop_loads"]).parquet(f"{scratch}/in")
        alerts.start_alerts(manifest, days[0], days[5], f"{scratch}/alerts", f"{scratch}/ckpt").awaitTermination()
        seen.append(sorted(r.business_date for r in alerts.read_alerts(spark, f"{scratch}/alerts").collect()))
    assert seen == [[], [days[1]], [days[1]], [days[1]], [days[1], days[4]]]
    assert {r.due_at for r in alerts.read_alerts(spark, f"{scratch}/alerts").collect()} == {due[1], due[4]}


def test_landed_rows_stay_where_they_are_when_loads_are_committed(spark):
    """Commits are broadcast whatever the size of the table that they are read from."""
    schema = "_business_date date, _loaded_at timestamp, order_id string, _commit boolean, _batch long, _month string"
    day, at = dt.date(2018, 3, 9), dt.datetime(2018, 3, 10)
    rows = [(day, at, "a", False, 0, "2018-03"), (day, at, None, True, 1, "2018-03"), (day, at, "b", False, 1, "2018-03")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        released = latest.release_batch(spark.createDataFrame(rows, schema), 1)
        assert sorted(r.order_id for r in released.collect()) == ["a", "b"]
        assert "SortMergeJoin" not in released._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)

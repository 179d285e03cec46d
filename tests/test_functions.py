"""Lenient parsers and the copy operators, on rows built here (including odd ones)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from mercato.functions.parsing import normalise_state, parse_int, parse_money, parse_timestamp
from mercato.operators.copies import EXPAND_CHUNK, collapse_copies, expand_copies, mark_winners, number_copies, rank_key


def _one(spark, expr, values, kind="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {kind}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_parse_int(spark):
    got = _one(spark, parse_int, ["1", "01", "+3", "-2", " 2", "1.0", "x", "", None, "2147483648", "2147483647", "1\n"])
    assert got == [1, 1, 3, -2, None, None, None, None, None, None, 2147483647, None]


def test_parse_money_cuts_to_two_decimals(spark):
    got = _one(
        spark,
        parse_money,
        ["117.15", "7.5", "19.999", "-5.00", "abc", "12,50", "R$ 10.00", "NaN", "1e3", "  42.10 ", "", None, "0", "5."],
    )
    assert got == [
        Decimal("117.15"), Decimal("7.50"), Decimal("19.99"), Decimal("-5.00"), None, None, None, None, None,
        None, None, None, Decimal("0.00"), None,
    ]


def test_parse_timestamp(spark):
    got = _one(
        spark,
        parse_timestamp,
        ["2017-11-24 10:31:00", "2017-11-24T10:31:00", "2017-13-45 10:00:00", "N/A", "24/11/2017 10:31", "",
         "2017-02-29 10:00:00", "2017-11-24", "2017", "2017-11-24 24:00:00", None],
    )
    assert got == [
        dt.datetime(2017, 11, 24, 10, 31), dt.datetime(2017, 11, 24, 10, 31), None, None, None, None, None,
        dt.datetime(2017, 11, 24), None, None, None,
    ]


def test_normalise_state(spark):
    assert _one(spark, normalise_state, ["sp", " SP", "Sp ", "", None]) == ["SP", "SP", "SP", None, None]


def test_expand_copies_splits_large_counts(spark):
    df = spark.createDataFrame([("a", EXPAND_CHUNK * 3 + 5), ("b", 2), ("c", 0)], "k string, n long")
    out = expand_copies(df, "n", "i")
    counts = {r.k: (r.c, r.lo, r.hi) for r in out.groupBy("k").agg(
        F.count(F.lit(1)).alias("c"), F.min("i").alias("lo"), F.max("i").alias("hi")).collect()}
    assert counts == {"a": (EXPAND_CHUNK * 3 + 5, 1, EXPAND_CHUNK * 3 + 5), "b": (2, 1, 2)}


def test_winner_and_numbering_match_row_number(spark):
    from pyspark.sql import Window

    rows = [("k1", "b", 1), ("k1", "a", 0), ("k1", "a", 0), ("k1", None, 1), ("k2", None, 0),
            (None, "z", 1), (None, "y", 1), ("k3", "c", 1)]
    df = spark.createDataFrame(rows, "k string, v string, ok int")
    valid = F.col("ok") == 1
    rank = rank_key(valid, ["v"])
    collapsed = collapse_copies(df, ["k", "v", "ok"])
    winners = {(r.k, r.v, r.ok) for r in mark_winners(collapsed, ["k"], rank).where("is_winner").collect()}
    w = Window.partitionBy("k").orderBy(F.when(valid, 0).otherwise(1), F.col("v").asc_nulls_last())
    expected = df.withColumn("o", F.row_number().over(w))
    assert winners == {(r.k, r.v, r.ok) for r in expected.where("o = 1").collect()}
    numbered = sorted((r.k or "", r.v or "", r.ok, r.occurrence) for r in number_copies(collapsed, ["k"], rank).collect())
    assert numbered == sorted((r.k or "", r.v or "", r.ok, r.o) for r in expected.collect())


def test_numbering_spread_over_partitions_matches_window(spark):
    from pyspark.sql import Window

    # One hot key with many distinct copies and repeats, plus a NULL key and small keys.
    rows = [("hot", f"v{i % 37:03d}", i % 3) for i in range(400)] + [(None, "a", 1), (None, "b", 0), ("k", "z", 1)]
    df = spark.createDataFrame(rows, "k string, v string, ok int")
    valid = F.col("ok") == 1
    rank = rank_key(valid, ["v", "ok"])
    collapsed = collapse_copies(df, ["k", "v", "ok"])
    spread = number_copies(collapsed, ["k"], rank)
    w = Window.partitionBy("k").orderBy(F.when(valid, 0).otherwise(1), F.col("v").asc_nulls_last(), "ok")
    expected = df.withColumn("o", F.row_number().over(w))
    got = sorted((r.k or "", r.v, r.ok, r.occurrence) for r in spread.collect())
    assert got == sorted((r.k or "", r.v, r.ok, r.o) for r in expected.collect())

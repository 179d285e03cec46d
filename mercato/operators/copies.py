"""Ranking of repeated copies without hot windows.

Landed tables hold exact repeats and conflicting copies of one key. Each key keeps one
winner: valid copies first, then the raw columns ascending with NULL last. Any single key
(or the NULL key) may hold a large share of all rows, so nothing here puts a whole key
group into one task:

* ``collapse_copies`` turns identical rows into one row with a ``copies`` count; the
  aggregation combines map-side, so a hot group of identical copies shrinks before the
  shuffle.
* ``mark_winners`` finds each key's best row with a ``min(struct)`` aggregate (again
  partial-aggregated) and joins it back; a key with many *distinct* copies is a skewed
  join side, which adaptive execution splits.
* ``expand_copies`` turns counts back into rows, in chunks that are spread over tasks.
* ``number_copies`` gives exact 1-based ranks for audit outputs: windows over stretches of
  the *collapsed* rows (each distinct copy once) compute offsets, then copies expand.
* ``split_by_size`` tells the few keys that need this from all others, whose rows
  ``number_rows`` numbers where they meet.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

COPIES = "copies"
RANK = "_rank"
BEST = "_best"
IS_WINNER = "is_winner"

# Copies that one row unfolds into within a task.
EXPAND_CHUNK = 4096
# Rows of one key that a task may put in order.
KEY_ROWS = 10_000


def rank_key(valid: Column, columns: Sequence[str]) -> Column:
    """Sort key as one struct: valid copies first, then each column ascending, NULL last.

    Structs compare field by field; a NULL field would sort first, so every column is
    preceded by its own is-NULL flag (false sorts before true).
    """
    fields = [F.when(F.coalesce(valid, F.lit(False)), F.lit(0)).otherwise(F.lit(1)).alias("invalid")]
    for i, c in enumerate(columns):
        fields.append(F.col(c).isNull().alias(f"n{i}"))
        fields.append(F.col(c).alias(f"v{i}"))
    return F.struct(*fields)


def collapse_copies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per distinct value of `columns`, with the number of identical rows."""
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias(COPIES))


def mark_winners(collapsed: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Add ``is_winner``: true on the distinct row that ranks first within its key.

    NULL key parts form their own group, as in SQL grouping.
    """
    ranked = collapsed.withColumn(RANK, rank)
    best = ranked.groupBy(*keys).agg(F.min(RANK).alias(BEST))
    best = best.select(*[F.col(k).alias(f"_k_{k}") for k in keys], BEST)
    cond = None
    for k in keys:
        c = ranked[k].eqNullSafe(best[f"_k_{k}"])
        cond = c if cond is None else cond & c
    joined = ranked.join(best, cond, "left")
    return joined.withColumn(IS_WINNER, F.col(RANK) == F.col(BEST)).drop(BEST, *[f"_k_{k}" for k in keys])


def expand_copies(df: DataFrame, count: str | Column, index: str = "_copy") -> DataFrame:
    """Repeat each row `count` times, adding a 1-based ``index`` column; zero drops the row.

    Counts are cut into chunks of ``EXPAND_CHUNK``, which are dealt over the tasks by row and
    chunk, so that a huge count unfolds over many tasks.
    """
    n = F.col(count) if isinstance(count, str) else count
    first, size = F.col("_chunk") * EXPAND_CHUNK, F.lit(EXPAND_CHUNK)
    last_chunk = F.floor((F.col("_n") - 1) / EXPAND_CHUNK).cast("long")
    chunks = (
        df.withColumn("_n", n.cast("long"))
        .where(F.col("_n") > 0)
        .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), last_chunk)))
        .repartition(F.xxhash64("_chunk", *df.columns))
    )
    copies = F.sequence(first + 1, F.least(F.col("_n"), first + size))
    return chunks.withColumn(index, F.explode(copies)).drop("_chunk", "_n")


def split_by_size(rows: DataFrame, keys: Sequence[str], most: int | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows of keys with at most `most` rows (KEY_ROWS), and those of larger keys.

    There is at most one larger key for every `most` rows, so these keys are broadcast.
    """
    larger = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > (most or KEY_ROWS))
    larger = F.broadcast(larger.select(*(F.col(k).alias(f"_k_{k}") for k in keys)))
    same = reduce(Column.__and__, (rows[k].eqNullSafe(larger[f"_k_{k}"]) for k in keys))
    return rows.join(larger, same, "left_anti"), rows.join(larger, same, "left_semi")


def number_rows(rows: DataFrame, keys: Sequence[str], valid: Column, columns: Sequence[str], name: str = "occurrence") -> DataFrame:
    """Rows numbered 1.. within their key, in the order of ``rank_key``. All rows of a key meet in one task."""
    first = F.when(F.coalesce(valid, F.lit(False)), F.lit(0)).otherwise(F.lit(1))
    order = Window.partitionBy(*keys).orderBy(first, *(F.col(c).asc_nulls_last() for c in columns))
    return rows.withColumn(name, F.row_number().over(order))


def _met(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """An inner join in which NULL keys meet."""
    right = right.withColumnsRenamed({k: f"_k_{k}" for k in keys})
    same = reduce(Column.__and__, (left[k].eqNullSafe(right[f"_k_{k}"]) for k in keys))
    return left.join(right, same).drop(*(f"_k_{k}" for k in keys))


def number_copies(collapsed: DataFrame, keys: Sequence[str], rank: Column, name: str = "occurrence") -> DataFrame:
    """Expand collapsed rows into individual rows numbered 1.. within their key by rank.

    `rank` comes from ``rank_key``. A key that holds a large share of all
    rows is cut into stretches by how its rank starts, and these into shorter ones by how it goes on:
    an order's copies by status and then by purchase hour, say. A row's number is its place in its
    short stretch, plus the copies in earlier ones, plus those in earlier long ones. So no task
    orders all copies of a key.
    """
    ranked = collapsed.withColumn(RANK, rank)
    second = int("v1" in ranked.schema[RANK].dataType.fieldNames())
    v0, v1 = (F.coalesce(F.col(f"{RANK}.v{i}").cast("string"), F.lit("")) for i in (0, second))
    start = F.struct(f"{RANK}.invalid", f"{RANK}.n0", v0.substr(1, 2))
    ranked = ranked.withColumns({"_long": start, "_short": F.struct(v0, f"{RANK}.n{second}", v1.substr(1, 13))})
    long, short = [*keys, "_long"], [*keys, "_long", "_short"]

    def earlier(within: Sequence[str], order: str, count: str) -> Column:
        before = Window.partitionBy(*within).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum(count).over(before), F.lit(0))

    shorts = ranked.groupBy(*short).agg(F.sum(COPIES).alias("_n"))
    longs = shorts.groupBy(*long).agg(F.sum("_n").alias("_n")).select(*long, earlier(keys, "_long", "_n").alias("_before_long"))
    shorts = shorts.select(*short, earlier(long, "_short", "_n").alias("_before_short"))
    placed = ranked.withColumn("_before", earlier(short, RANK, COPIES))
    offsets = _met(placed, _met(shorts, longs, long), short)
    expanded = expand_copies(offsets.drop("_long", "_short", RANK), COPIES, "_i")
    number = F.col("_before") + F.col("_before_short") + F.col("_before_long") + F.col("_i")
    return expanded.withColumn(name, number.cast("int")).drop("_before", "_before_short", "_before_long", "_i")

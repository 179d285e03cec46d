"""Exact ranks of all rows by parallel sorting with regular sampling.

Each task sorts its rows into a run. Rows at regular steps of every run, as many as there are runs,
give the splitters, which cut all rows into segments of at most about twice the mean size. Segments
are exchanged and merged each in its own task. A row's rank is its place in its segment plus the rows
of the segments before. Equal keys are told apart by a row's place in its run, so that they too
spread over segments.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.common import saved

#: Runs at most, so that the samples, which the driver sorts, are a million at most.
MOST_RUNS = 1000
#: Bits of a row's place that count rows; the others number its task.
PLACE_BITS = 33


def _sorted_parts(rows: DataFrame, keys: list[str], place: str) -> tuple[DataFrame, list[int]]:
    """The rows, sorted and written by each task, with their place in it; and how many rows each task had."""
    parts = saved(rows.sortWithinPartitions(*keys).withColumn(place, F.monotonically_increasing_id()), "sorted-parts")
    sizes = dict(parts.groupBy(F.shiftright(place, PLACE_BITS)).count().collect())
    return parts, [sizes.get(i, 0) for i in range(max(sizes, default=-1) + 1)]


def _of_part(values: list[int], place: str) -> Column:
    """The value for the task that a row's place names."""
    return F.lit(values)[F.shiftright(place, PLACE_BITS).cast("int")]


def numbered(rows: DataFrame, keys: list[str], number: str) -> DataFrame:
    """The rows with consecutive numbers from 1, by task and within a task by the keys.

    Rows that come dealt to the tasks by ranges of the keys are thus numbered in the order of the keys.
    """
    parts, sizes = _sorted_parts(rows, keys, "_place")
    place = F.col("_place").bitwiseAND((1 << PLACE_BITS) - 1)
    before = _of_part(list(accumulate(sizes, initial=0)), "_place")
    return parts.withColumn(number, (before + place + 1).cast("long")).drop("_place")


def splitters(runs: DataFrame, keys: list[str], sizes: list[int]) -> list[tuple[int, ...]]:
    """The keys at which the segments after the first begin: one segment for each run."""
    p = len(sizes)
    step = _of_part([max(1, -(-n // p)) for n in sizes], keys[-1])
    sampled = runs.filter(F.col(keys[-1]).bitwiseAND((1 << PLACE_BITS) - 1) % step == 0)
    samples = sorted(tuple(r) for r in sampled.select(*keys).collect())
    return [samples[len(samples) * i // p] for i in range(1, p)]


def with_ranks(rows: DataFrame, keys: list[str], rank: str = "rank") -> DataFrame:
    """The rows with their rank (from 1) in ascending order of the keys, which are whole numbers and never null."""
    runs, sizes = _sorted_parts(rows.coalesce(MOST_RUNS), keys, "_run_place")
    if not sizes:
        return rows.withColumn(rank, F.lit(None).cast("long"))
    keys = [*keys, "_run_place"]
    cuts = runs.sparkSession.sparkContext.broadcast(splitters(runs, keys, sizes))

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [batch.column(k).to_numpy() for k in keys]
            order = np.lexsort(values[::-1])
            ends = [bisect_right(order, cut, key=lambda i: tuple(v[i] for v in values)) for cut in cuts.value]
            segment = np.empty(len(order), np.int32)
            segment[order] = np.searchsorted(ends, np.arange(len(order)), side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(segment)], [*batch.schema.names, "_segment"])

    dealt = runs.mapInArrow(segments, T.StructType([*runs.schema.fields, T.StructField("_segment", T.IntegerType())]))
    merged = numbered(dealt.repartitionById(len(sizes), F.col("_segment")), keys, rank)
    return merged.drop("_run_place", "_segment")

"""Approximate nearest neighbours by cosine, through balanced posting lists.

A bounded sample of the vectors is halved again and again at the median between two centres, which
gives lists of equal size. Every vector goes to the list of its nearest centroid and, near a
boundary, to all lists whose centroid is hardly farther. Centroids are found by walking a graph of
their neighbours in memory. A query reads the lists whose centroid is within a ratio of its nearest
distance. The ratio is measured on each table: so wide that these lists hold nearly all true neighbours
of a sample of queries, which a search of all vectors finds. Scores are exact cosines in double precision.

Lists that hold more vectors than planned are cut into parts that are searched side by side. Of
equal vectors only the k + 1 with the smallest ids are listed: ties go to smaller ids, so others
can't be among the k nearest. Vectors that are null, zero, or hold null or non-finite components
take no part. Of rows that share an id the one with the smallest vector counts. Vectors must have one length; others take no part either.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.llm.common import saved

MOST_LISTS = 4096
PART = 8192
#: Cosines that a task holds at once.
CELLS = 4_000_000


def _scaled(x: np.ndarray) -> np.ndarray:
    """Vectors times a power of two that brings their largest component near one.

    No square then overflows or vanishes, and cosines stay the same to the last bit.
    """
    return np.ldexp(x, -np.frexp(np.abs(x).max(axis=-1, keepdims=True, initial=0))[1])


def _unit(x: np.ndarray) -> np.ndarray:
    x = _scaled(x)
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-30)


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as rows."""
    return pc.list_flatten(column).to_numpy().reshape(len(column), -1)


def _closest(cosines: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest values of each row, the first of equal ones first; overwrites them."""
    row, found = np.arange(len(cosines)), []
    for _ in range(min(k, cosines.shape[1])):
        found.append(cosines.argmax(axis=1))
        cosines[row, found[-1]] = -3
    return np.stack(found, axis=1)


@dataclass
class Lists:
    """Unit centroids and, for each, its nearest others."""

    centroids: np.ndarray
    neighbours: np.ndarray

    def near(self, x: np.ndarray, ratio: float, most: int) -> list[np.ndarray]:
        """For each unit vector the lists whose centroid is within a ratio of the nearest distance."""
        found = []
        for start in range(0, len(x), 512):
            part = x[start : start + 512]
            row = np.arange(len(part))[:, None]
            beam = np.broadcast_to(np.linspace(0, len(self.centroids) - 1, 2 * most).astype(int), (len(part), 2 * most))
            before = None
            while before is None or (beam != before).any():
                before = beam
                reach = np.sort(np.concatenate([beam, self.neighbours[beam[:, :most]].reshape(len(part), -1)], axis=1), axis=1)
                cosine = np.einsum("ijk,ik->ij", self.centroids[reach], part)
                cosine[:, 1:][reach[:, 1:] == reach[:, :-1]] = -2
                order = np.argsort(-cosine, axis=1, kind="stable")[:, : 2 * most]
                beam, best = reach[row, order], cosine[row, order]
            distance = np.sqrt(np.clip(2 - 2 * best, 0, None))
            kept = (best > -2) & (distance <= ratio * distance[:, :1] + 1e-6)
            found += [b[k][:most] for b, k in zip(beam, kept, strict=True)]
        return found

    def distances(self, x: np.ndarray) -> np.ndarray:
        return np.sqrt(np.clip(2 - 2 * (x @ self.centroids.T), 0, None))

    def within(self, x: np.ndarray, ratio: float) -> list[np.ndarray]:
        """For each unit vector the lists that a walk finds within a ratio of the nearest distance.

        The walk spreads from a few centroids to the neighbours of all that lie within the ratio of the
        nearest one so far, and measures each centroid once.
        """
        starts = np.unique(np.linspace(0, len(self.centroids) - 1, 16).astype(int))
        found = []
        for one in x:
            distance, front = np.full(len(self.centroids), np.inf), starts
            while len(front):
                distance[front] = np.sqrt(np.clip(2 - 2 * (self.centroids[front] @ one), 0, None))
                near = front[distance[front] <= ratio * distance.min() + 1e-6]
                reached = np.unique(self.neighbours[near])
                front = reached[np.isinf(distance[reached])]
            found.append(np.flatnonzero(distance <= ratio * distance.min() + 1e-6))
        return found


def _halves(x: np.ndarray, lists: int) -> list[np.ndarray]:
    """Centroids of equal parts of unit vectors; lists is a power of two."""
    if lists == 1 or len(x) < 2:
        return [_unit(x.mean(0))]
    ends = x[[0, int((x @ x[0]).argmin())]]
    for _ in range(5):
        lead = x @ (ends[0] - ends[1])
        first = lead >= np.median(lead)
        if first.all() or not first.any():
            first = np.arange(len(x)) % 2 == 0
        ends = _unit(np.stack([x[first].mean(0), x[~first].mean(0)]))
    return _halves(x[first], lists // 2) + _halves(x[~first], lists // 2)


def fit(vectors: DataFrame, vector: str, list_size: int = 256, sample: int = 40_000, degree: int = 12) -> Lists:
    """Balanced lists of about list_size vectors each (more beyond MOST_LISTS lists), from a sample."""
    n = vectors.count()
    drawn = F.pmod(F.xxhash64(vector, F.lit("sample")), 1_000_000) / 1e6 < sample / max(1, n)
    rows = [r[0] for r in vectors.filter(drawn).select(vector).collect()]
    if not rows:
        return Lists(np.zeros((1, 1)), np.zeros((1, 1), int))
    lists = 1 << int(np.log2(np.clip(n / list_size, 1, min(MOST_LISTS, max(1, len(rows) // 4)))))
    centroids = np.stack(_halves(_unit(np.array(rows, np.float64)), lists))
    nearest = np.argsort(-(centroids @ centroids.T), axis=1, kind="stable")[:, : degree + 1]
    return Lists(centroids, nearest)


def usable(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector is non-empty, finite, and not zero."""
    values = F.col(vector).cast("array<double>")
    finite = F.forall(values, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return df.filter(F.coalesce(finite & F.exists(values, lambda v: v != 0), F.lit(False)))


def _listed(df: DataFrame, key: str, vector: str, model: Lists, near: Callable[[Lists, np.ndarray], list[np.ndarray]], rows: int) -> DataFrame:
    """id, vector and list, one row for each list that near names for the vector; takes so many rows at once."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                some = batch.slice(start, rows)
                lists = near(shared.value, _unit(_matrix(some.column("vector"))))
                part = some.take(pa.array(np.repeat(np.arange(len(lists)), [len(a) for a in lists])))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.concatenate(lists).astype(np.int32))], ["id", "vector", "list"])

    source = df.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return source.mapInArrow(run, "id long, vector array<double>, list int")


def reading_ratio(
    vectors: DataFrame, queries: DataFrame, key: str, vector: str, model: Lists, k: int, near: Callable[[Lists, np.ndarray], list[np.ndarray]], recall: float, sample: int = 200
) -> float:
    """Up to which distance ratio a query must read lists to meet that share of its k nearest vectors.

    Measured on a sample of different queries against all vectors; near names a vector's lists.
    """
    drawn = queries.dropDuplicates([vector]).orderBy(F.xxhash64(vector), key).limit(sample).select(F.col(key).cast("long"), F.col(vector).cast("array<double>")).collect()
    if not drawn:
        return 1.0
    asked, asks = np.array([r[0] for r in drawn]), _unit(np.array([r[1] for r in drawn]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, held = np.full((len(asks), k), -2.0), np.zeros((len(asks), k, asks.shape[1]))
        row = np.arange(len(asks))[:, None]
        for batch in batches:
            for start in range(0, batch.num_rows, CELLS // sample):
                part = batch.slice(start, CELLS // sample)
                x = _unit(_matrix(part.column("vector")))
                cosines = asks @ x.T
                cosines[asked[:, None] == part.column("id").to_numpy()[None, :]] = -2
                cosines = np.concatenate([best, cosines], axis=1)
                place = _closest(cosines.copy(), k)
                best, held = cosines[row, place], np.where((place < k)[:, :, None], held[row, np.minimum(place, k - 1)], x[np.maximum(place - k, 0)])
        query, at = np.nonzero(best > -2)
        yield pa.RecordBatch.from_pydict({"query": query, "cosine": best[query, at], "vector": pa.array(list(held[query, at]), pa.list_(pa.float64()))})

    source = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    found = source.mapInArrow(run, "query long, cosine double, vector array<double>")
    order = Window.partitionBy("query").orderBy(F.desc("cosine"))
    true = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query", "vector").collect()
    if not true:
        return 1.0
    held = [(r.query, own) for r, own in zip(true, near(model, np.array([r.vector for r in true])), strict=True)]
    distance = model.distances(asks)
    least = np.maximum(distance.min(axis=1), 1e-6)
    ratio = float(np.quantile([distance[q, own].min() / least[q] for q, own in held], recall, method="higher"))
    # The walk may miss lists that lie within the ratio; a wider one then makes up for them.
    while True:
        read = model.within(asks, ratio)
        if np.mean([np.isin(own, read[q]).any() for q, own in held]) >= recall or min(map(len, read)) == len(model.centroids):
            return ratio
        ratio = 1.05 * ratio + 0.01


def nearest(
    vectors: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", k: int = 5, copies: int = 4, overlap: float = 1.1, recall: float = 0.96
) -> DataFrame:
    """query_id, rank, key and score of the k nearest vectors found for each query, itself left out.

    copies and overlap bound how often, and up to which distance ratio, a vector is listed. recall is
    the share of true neighbours that the lists read by a query should hold.
    """
    known = usable(vectors, vector).select(key, vector)
    width = known.select(F.size(vector).alias("n")).groupBy("n").count().orderBy(F.desc("count"), "n").first()
    known = known.filter(F.size(vector) == (width["n"] if width else 0))
    queries = usable(queries, vector).filter(F.size(vector) == (width["n"] if width else 0)).groupBy(key).agg(F.min(vector).alias(vector))
    equal = Window.partitionBy(vector).orderBy(key)
    first = known.groupBy(key).agg(F.min(vector).alias(vector)).withColumn("_n", F.row_number().over(equal)).filter(F.col("_n") <= k + 1).drop("_n")
    first = saved(first, "vectors")
    model = fit(first, vector)

    def near(lists: Lists, x: np.ndarray) -> list[np.ndarray]:
        return lists.near(x, overlap, copies)

    postings = saved(_listed(first, key, vector, model, near, 8192), "posting-lists")
    ratio = reading_ratio(first, queries, key, vector, model, k, near, recall)
    parts = F.broadcast(postings.groupBy("list").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts")))
    members = postings.join(parts, "list").select("list", F.pmod("id", "parts").cast("int").alias("part"), F.lit(False).alias("asks"), "id", "vector")
    asked = _listed(queries, key, vector, model, lambda lists, x: lists.within(x, ratio), max(1, 40_000 // len(model.centroids))).join(parts, "list")
    asked = asked.select("list", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.lit(True).alias("asks"), "id", "vector")

    def search(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        ids, x = table.column("id").to_numpy(), _matrix(table.column("vector"))
        x = _scaled(x)
        own, other, id_own, id_other = x[asks], x[~asks], ids[asks], ids[~asks]
        found = []
        if len(own) and len(other):
            order = np.argsort(id_other)
            other, id_other = other[order], id_other[order]
            unit, rows = _unit(other).T, max(1, CELLS // len(other))
            for start in range(0, len(own), rows):
                asking, id_asking = own[start : start + rows], id_own[start : start + rows]
                rough = np.round(_unit(asking) @ unit, 12)
                rough[id_asking[:, None] == id_other[None, :]] = -2
                best = _closest(rough, k)
                norms = np.sqrt((asking**2).sum(axis=1))[:, None] * np.sqrt((other[best] ** 2).sum(axis=2))
                cosine = (other[best] * asking[:, None, :]).sum(axis=2) / norms
                kept = id_other[best] != id_asking[:, None]
                found.append((np.repeat(id_asking, kept.sum(axis=1)), id_other[best][kept], cosine[kept]))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] or [[], [], []]
        return pa.table({n: pa.array(c, t) for n, c, t in zip(("query_id", "id", "score"), columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)})

    hits = members.union(asked).groupBy("list", "part").applyInArrow(search, "query_id long, id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc(F.round("score", 12)), "id")
    once = hits.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")

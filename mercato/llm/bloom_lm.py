"""Language-model scores from n-gram counts held in a log-frequency Bloom filter.

Training counts every word and word pair of the training texts on Spark. A count is quantised to
its power of two, and an n-gram of level q enters the filter q times, once for each level up to
its own. Scoring asks for level 1, 2, ... until a level is missing, which gives the count back
within its power of two. A word's probability mixes its share after the word before with its share
overall; the mixing weights depend on how frequent the word before is, and are fitted to all
training texts with each pair left out of its own count.

The filter is broadcast. It holds every word and pair, so its size grows with them.

Next to the model's score stands an exact one from single words with add-0.1 smoothing. Counts of
the most frequent words (a bounded table) are broadcast; the other words of each text meet their
counts in a join.

Words are cut at ASCII white space and lower-cased in A-Z only; each text ends with an end token.
Null and empty texts consist of the end token. Repeated rows count as often as they occur. Words
and pairs are known by 64-bit hashes.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import saved, text_blocks

#: The end token's hash; a space is in no word.
END = np.uint64(xxhash.xxh64_intdigest(b" "))
SHARDS_LOG2 = 8
BITS_PER_ENTRY, PROBES = 10, 4
FLUSH = 2_000_000
LEVELS = 40
#: Ratios of two shares are counted in so many steps for each doubling, from 2**-64 to 2**64.
STEPS = 64
RATIOS = 128 * STEPS
#: Count of a pair or word, given its level: the middle of the powers of two.
VALUE = np.array([0.0, 1.0, *(1.4 * 2.0**q for q in range(1, LEVELS))])
ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))


def words_of(text: str) -> np.ndarray:
    """Hashes of a text's words and its end token."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    return np.append(np.array(list(map(xxhash.xxh64_intdigest, words)), np.uint64), END)


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * ODD[0]
    x = (x ^ (x >> np.uint64(29))) * ODD[1]
    return x ^ (x >> np.uint64(32))


def pairs_of(words: np.ndarray) -> np.ndarray:
    """Keys of each word with the one before; the end token comes before the first."""
    before = np.append(END, words[:-1])
    return mixed(before * ODD[1] + words)


def packed(values: np.ndarray) -> bytes:
    """Sorted keys or small counts as compressed byte planes."""
    return zlib.compress(values.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(8, -1).T.copy().view(np.uint64).ravel()


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[first], np.add.reduceat(counts, first)


COUNTS = "size int, shard int, keys binary, counts binary"
NAMES = ["size", "shard", "keys", "counts"]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    columns = zip(*rows, strict=True) if rows else ([], [], [], [])
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], NAMES)


def _sharded(size: int, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    cuts = np.searchsorted(keys >> np.uint64(64 - SHARDS_LOG2), np.arange(1, 1 << SHARDS_LOG2))
    parts = zip(np.split(keys, cuts), np.split(counts, cuts), strict=True)
    return _batch([(size, i, packed(np.diff(k, prepend=np.uint64(0))), packed(c)) for i, (k, c) in enumerate(parts) if len(k)])


def ngram_counts(texts: DataFrame, text: str = "text") -> DataFrame:
    """Counts of all words (size 1) and pairs (size 2), in one row for each size and shard of keys."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def flush() -> Iterator[pa.RecordBatch]:
            for size, make in ((1, mixed), (2, None)):
                keys = np.concatenate([make(w) if make else pairs_of(w) for w in held])
                yield _sharded(size, *np.unique(keys, return_counts=True))
            held.clear()

        for _, block in text_blocks(batches, text):
            held += map(words_of, block)
            if sum(map(len, held)) > FLUSH:
                yield from flush()
        if held:
            yield from flush()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []

        def out() -> pa.RecordBatch:
            keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
            keys, counts = _summed(keys, counts)
            return _batch([(*at, packed(np.diff(keys, prepend=np.uint64(0))), packed(counts))])

        for batch in batches:
            for size, shard, keys, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and at != (size, shard):
                    yield out()
                    held = []
                at = size, shard
                held.append((np.cumsum(unpacked(keys), dtype=np.uint64), unpacked(counts)))
        if held:
            yield out()

    counted = texts.select(text).mapInArrow(count, COUNTS)
    return counted.repartition("size", "shard").sortWithinPartitions("size", "shard").mapInArrow(merge, COUNTS)


def levels_of(counts: np.ndarray) -> np.ndarray:
    """1 for a count of 1, 2 for 2 and 3, 3 for 4 to 7, and so on."""
    return np.minimum(np.frexp(counts.astype(np.float64))[1], LEVELS)


def _histogram(counts: DataFrame) -> dict[int, np.ndarray]:
    """By size: how many n-grams there are of each level, and their total count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for size, data in zip(batch.column("size").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                c = unpacked(data)
                level = levels_of(c)
                n, total = np.bincount(level, minlength=LEVELS + 1), np.bincount(level, weights=c, minlength=LEVELS + 1)
                yield pa.RecordBatch.from_pydict({"size": [size] * len(n), "level": range(len(n)), "n": n, "total": total.astype(np.int64)})

    rows = counts.select("size", "counts").mapInArrow(run, "size long, level long, n long, total long")
    found = {size: np.zeros((2, LEVELS + 1), np.int64) for size in (1, 2)}
    for r in rows.groupBy("size", "level").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
        found[r.size][:, r.level] = r.n, r.total
    return found


class CountFilter:
    """Log-frequency Bloom filter: one run of 64-bit blocks for each shard of keys.

    All probes of an entry fall into one block, so that asking for it reads memory once.
    """

    def __init__(self, shards: dict[int, bytes]):
        empty = bytes(8)
        parts = [shards.pop(i, empty) for i in range(1 << SHARDS_LOG2)]
        sizes = np.array([len(p) // 8 for p in parts], np.uint64)
        self.blocks = np.frombuffer(b"".join(parts), np.uint64)
        self.first, self.sizes = np.cumsum(sizes) - sizes, sizes

    @staticmethod
    def places(keys: np.ndarray, level: int, size: np.ndarray | np.uint64) -> tuple[np.ndarray, list[np.ndarray]]:
        """The block of each entry within its shard, and its bits there."""
        a = mixed(keys + np.uint64(level * int(ODD[0]) % 2**64))
        block = ((a >> np.uint64(32)) * size) >> np.uint64(32)
        return block, [(a >> np.uint64(6 * i)) & np.uint64(63) for i in range(PROBES)]

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key: how many levels in a row the filter holds."""
        found, left = np.zeros(len(keys), np.int64), np.arange(len(keys))
        shard = (keys >> np.uint64(64 - SHARDS_LOG2)).astype(np.int64)
        first, size = self.first[shard], self.sizes[shard]
        for level in range(1, LEVELS + 1):
            block, bits = self.places(keys, level, size)
            wanted = np.zeros(len(keys), np.uint64)
            for bit in bits:
                wanted |= np.uint64(1) << bit
            held = self.blocks[first + block] & wanted == wanted
            keys, first, size, left = keys[held], first[held], size[held], left[held]
            if not len(left):
                break
            found[left] = level
        return found


def _filter_shards(counts: DataFrame) -> dict[int, bytes]:
    """The bits of each shard, from all words and pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, held = None, []

        def out() -> pa.RecordBatch:
            keys, levels = (np.concatenate(x) for x in zip(*held, strict=True))
            blocks = max(1, math.ceil(int(levels.sum()) * BITS_PER_ENTRY / 64))
            bits = np.zeros(64 * blocks, np.uint8)
            for level in range(1, int(levels.max(initial=0)) + 1):
                block, places = CountFilter.places(keys[levels >= level], level, np.uint64(blocks))
                for place in places:
                    bits[block * np.uint64(64) + place] = 1
            return pa.RecordBatch.from_pydict({"shard": pa.array([at], pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})

        for batch in batches:
            for shard, keys, found in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and at != shard:
                    yield out()
                    held = []
                at = shard
                held.append((np.cumsum(unpacked(keys), dtype=np.uint64), levels_of(unpacked(found))))
        if held:
            yield out()

    dealt = counts.select("shard", "keys", "counts").repartition("shard").sortWithinPartitions("shard")
    built = saved(dealt.mapInArrow(run, "shard int, bits binary"), "filter")
    return {r.shard: bytes(r.bits) for r in built.toLocalIterator()}  # in parts: the whole may exceed what one job may return


@dataclass
class Model:
    """What scoring needs: the filter, frequent words' exact counts, totals and mixing weights."""

    filter: CountFilter
    frequent: np.ndarray
    frequent_counts: np.ndarray
    tokens: int
    distinct: int
    weights: np.ndarray

    def exact(self, keys: np.ndarray) -> np.ndarray:
        """Counts of frequent words; -1 for all others."""
        if not len(self.frequent):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.frequent, keys), len(self.frequent) - 1)
        return np.where(self.frequent[at] == keys, self.frequent_counts[at], -1)

    def shares(self, words: np.ndarray, exact: np.ndarray, left_out: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Of each word: its share after the word before, its share overall, the earlier word's level.

        words may hold several texts; each follows the end token of the one before. exact has the
        words' exact counts, or -1.
        """
        counts, rare = exact.astype(np.float64), exact < 0
        counts[rare] = VALUE[self.filter.levels(mixed(words[rare]))]
        before = np.append(counts[-1], counts[:-1])
        pairs = VALUE[self.filter.levels(pairs_of(words))]
        after = np.clip(pairs - left_out, 0, None) / np.maximum(np.maximum(before, pairs) - left_out, 1)
        single = (np.clip(counts - left_out, 0, None) + 0.1) / (self.tokens + 0.1 * (self.distinct + 1))
        return after, single, levels_of(before)

    def log_probabilities(self, words: np.ndarray, exact: np.ndarray) -> np.ndarray:
        after, single, level = self.shares(words, exact)
        weight = self.weights[level]
        return np.log10(weight * after + (1 - weight) * single)


def fitted_weights(texts: DataFrame, model: Model, text: str = "text") -> np.ndarray:
    """Mixing weights that make all texts likeliest, each pair left out of its count, by EM.

    EM needs no more of a word than its level and the ratio of its two shares, so one pass over
    the texts counts the words by these, and the rounds work on the counts.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, counts = shared.value, np.zeros((LEVELS + 1) * RATIOS, np.int64)
        for _, block in text_blocks(batches, text):
            words = np.concatenate([words_of(t) for t in block])
            after, single, level = own.shares(words, own.exact(mixed(words)), 1)
            step = np.rint(np.log2(np.where(after > 0, after, 1) / single) * STEPS) + RATIOS // 2
            step = np.where(after > 0, np.clip(step, 1, RATIOS - 1), 0).astype(np.int64)  # 0: never seen after the word before
            counts += np.bincount(level * RATIOS + step, minlength=len(counts))
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_pydict({"cell": cells, "n": counts[cells]})

    cells = texts.select(text).mapInArrow(run, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    shared.destroy()
    weights = model.weights
    if not len(cells):
        return weights
    level, step = np.divmod(cells["cell"].to_numpy(np.int64), RATIOS)
    n = cells["n"].to_numpy(np.float64)
    ratio = np.where(step > 0, 2.0 ** ((step - RATIOS // 2) / STEPS), 0)
    total = np.bincount(level, n, LEVELS + 1) + 2
    for _ in range(25):
        weight = weights[level]
        owed = n * weight * ratio / (weight * ratio + 1 - weight)
        weights = np.clip((np.bincount(level, owed, LEVELS + 1) + 0.2) / total, 1e-4, 0.99)
    return weights


def _unpacked_words(counts: DataFrame, low: int, high: float) -> DataFrame:
    """word (a signed key) and count of the single words whose count is within [low, high)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k, c in zip(batch.column("keys").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                keys, found = np.cumsum(unpacked(k), dtype=np.uint64).view(np.int64), unpacked(c).astype(np.int64)
                kept = (found >= low) & (found < high)
                yield pa.RecordBatch.from_pydict({"word": keys[kept], "count": found[kept]})

    return counts.filter("size = 1").select("keys", "counts").mapInArrow(run, "word long, count long")


def train(texts: DataFrame, text: str = "text", frequent_words: int = 500_000) -> tuple[Model, DataFrame]:
    """The model of the texts, and word and count of all words that it doesn't count exactly.

    frequent_words bounds the table of exact counts.
    """
    counts = saved(ngram_counts(texts, text), "ngram-counts")
    found = _histogram(counts.filter("size = 1"))
    common = next(q for q in range(1, LEVELS + 2) if found[1][0][q:].sum() <= frequent_words)
    low = 1 << (common - 1)
    table = _unpacked_words(counts, low, math.inf).toPandas().sort_values("word", key=lambda s: s.to_numpy().view(np.uint64))
    model = Model(
        CountFilter(_filter_shards(counts)),
        table["word"].to_numpy(np.int64).view(np.uint64),
        table["count"].to_numpy(np.int64),
        int(found[1][1].sum()),
        int(found[1][0].sum()),
        np.full(LEVELS + 1, 0.3),
    )
    model.weights = fitted_weights(texts, model, text)
    return model, _unpacked_words(counts, 1, low)


def score(docs: DataFrame, model: Model, rare: DataFrame, key: Column, text: str = "text") -> DataFrame:
    """Scores of every whole text, beside the columns of the struct key.

    n_tokens; n_known, tokens seen in training; base_score from single words, exact; score, the
    model's log10 probability of the text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    unit = model.tokens + 0.1 * (model.distinct + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64())
        for part, texts in text_blocks(batches, text):
            each = [words_of(t) for t in texts]
            words, sizes = np.concatenate(each), np.array([len(w) for w in each])
            keys, place = np.unique(mixed(words), return_inverse=True)
            exact = own.exact(keys)[place]
            known = exact >= 0
            first = np.cumsum(sizes) - sizes
            base = np.where(known, np.log10((np.maximum(exact, 0) + 0.1) / unit), 0)
            sums = [sizes, *(np.add.reduceat(x, first) for x in (known.astype(np.int64), base, own.log_probabilities(words, exact)))]
            others = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes - sums[1])), pa.int32()), pa.array(keys[place[~known]].view(np.int64)))
            columns = [pa.array(c, k) for c, k in zip(sums, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays([part.column("row"), part.column("key"), *columns, others], ["row", "key", "n_tokens", "n_known", "base", "score", "others"])

    source = docs.select(F.monotonically_increasing_id().alias("row"), key.alias("key"), text)
    kind = source.schema["key"].dataType.simpleString()
    scored = saved(
        source.mapInArrow(run, f"row long, key {kind}, n_tokens long, n_known long, base double, score double, others array<long>"), "scored"
    )
    others = scored.select("row", F.explode("others").alias("word")).groupBy("row", "word").agg(F.count("*").alias("n"))
    counted = others.join(rare, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("count").isNotNull(), F.col("n")).otherwise(0)).alias("more"),
        F.sum(F.col("n") * F.log10((F.coalesce("count", F.lit(0)) + 0.1) / F.lit(unit))).alias("rest"),
    )
    return scored.drop("others").join(counted, "row", "left").select(
        "key.*",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        (F.col("base") + F.coalesce("rest", F.lit(0.0))).alias("base_score"),
        "score",
    )

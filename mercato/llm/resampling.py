"""Drawing documents so that they resemble a target text: importance resampling on hashed word runs.

All runs of one to `longest` words are hashed into buckets. A bucket's gain says how much commoner it
is in the target than in the documents, and a document's weight is the mean gain of its runs. Weights
plus Gumbel noise from a hash of the document's id give scores, of which the highest are drawn: this
draws without replacement in proportion to the weights' exponentials. Scores are ranked exactly, by
sorting in parallel (see regular_sampling).

Only the buckets' counts pass through the driver; documents are scored where they are. Null and empty
texts have no runs and a weight of 0. Documents without an id share one noise value and come last among
equal scores. Repeated documents are scored and ranked one by one. An empty target or table gives a
result all the same. Other columns play no part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.llm.common import saved, text_blocks
from mercato.llm.regular_sampling import with_ranks
from mercato.llm.word_runs import numbered_words

#: Characters of text whose runs are hashed at once.
HASHED_CHARS = 4_000_000
LAST = (1 << 63) - 1


def run_buckets(texts: list[str | None], buckets: int, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every run of words, the text it belongs to, and how many words each text has."""
    codes, sizes, vocabulary = numbered_words(texts)
    own = np.repeat(np.arange(len(texts)), sizes)
    names = [w.as_buffer().to_pybytes() for w in vocabulary]
    found, texts_of = [np.array([crc32(w) % buckets for w in names], np.int64)[codes]], [own]
    for n in range(2, longest + 1):
        if len(codes) < n:
            break
        runs = np.stack([codes[i : len(codes) - n + 1 + i] for i in range(n)], axis=1)
        whole = own[: len(runs)] == own[n - 1 :]
        different, place = np.unique(runs[whole], axis=0, return_inverse=True)
        hashed = np.array([crc32(b" ".join([names[i] for i in run])) % buckets for run in different.tolist()], np.int64)
        found.append(hashed[place.reshape(-1)])
        texts_of.append(own[: len(runs)][whole])
    return np.concatenate(found), np.concatenate(texts_of), sizes


def bucket_counts(docs: DataFrame, text: str = "text", buckets: int = 10_000, longest: int = 1) -> list[int]:
    """How many runs of words fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, texts in text_blocks(batches, text, HASHED_CHARS):
            total += np.bincount(run_buckets(texts, buckets, longest)[0], minlength=buckets)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], ["bucket", "n"])

    counts = [0] * buckets
    for bucket, n in docs.select(text).mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def gains(documents: list[int], target: list[int]) -> np.ndarray:
    """For each bucket, in thousandths, the logarithm of its share in the target over that in the documents."""
    smooth = float(len(documents))
    s_all, t_all = sum(documents) + smooth, sum(target) + smooth
    return np.array([math.floor(1000 * math.log((t + 1.0) * s_all / ((s + 1.0) * t_all))) for s, t in zip(documents, target, strict=True)], np.int64)


def noise(seed: int, key: int | None) -> int:
    """Gumbel noise in thousandths, the same for a key at all times."""
    h = int(sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(docs: DataFrame, gain: np.ndarray, seed: int, key: str = "doc_id", text: str = "text", longest: int = 1) -> DataFrame:
    """key, n_words, n_features, weight and score of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text, HASHED_CHARS):
            found, own, words = run_buckets(texts, len(shared.value), longest)
            n = np.bincount(own, minlength=len(texts))
            total = np.zeros(len(texts), np.int64)
            np.add.at(total, own, shared.value[found])
            weight = total // np.maximum(n, 1)
            score = weight + np.array([noise(seed, k) for k in part.column(key).to_pylist()], np.int64)
            yield pa.RecordBatch.from_arrays([part.column(key), *map(pa.array, (words, n, weight, score))], ["key", "n_words", "n_features", "weight", "score"])

    rows = docs.select(F.col(key).cast("long").alias(key), text)
    return rows.mapInArrow(run, "key long, n_words long, n_features long, weight long, score long")


def resample(
    docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, buckets: int = 10_000, longest: int = 1, seed: int = 2024, key: str = "doc_id", text: str = "text", target_text: str = "text"
) -> DataFrame:
    """key, n_features, weight, score and rank of every document; the rank is null if it isn't drawn.

    Of the documents with at least least_words words, so many percent are drawn. The key is a whole
    number; of equal scores the one with the smaller key comes first.
    """
    gain = gains(bucket_counts(docs, text, buckets, longest), bucket_counts(target, target_text, buckets, longest))
    rows = saved(scored(docs, gain, seed, key, text, longest), "document-scores")
    order = {"_short": (F.col("n_words") < least_words).cast("long"), "_down": -F.col("score"), "_key": F.coalesce("key", F.lit(LAST))}
    drawn = rows.filter(F.col("n_words") >= least_words).count() * percent // 100
    ranked = with_ranks(rows.withColumns(order), list(order))
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return ranked.select(F.col("key").alias(key), "n_features", "weight", "score", rank)

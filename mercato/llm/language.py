"""Language identification by the nearest centroid of TF-IDF character n-grams.

Each language has several centroids, found by clustering the vectors of labelled texts. A text
gets the language of the centroid with the largest cosine. It is rejected if that cosine is far
below what the centroid's own training texts reach, if it is null, or if it has no letter.

The classifier is fitted by the driver to a bounded sample of labelled texts (texts_per_language
of each language, copies counting once) and broadcast; every text is then classified whole. Rows
without a text or a label are not learned from. Without any labelled text every text is
undetermined and rejected. Input columns with the names of results are replaced by them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.common import other_fields, text_blocks
from mercato.llm.grams import grams, letter_codes

UNDETERMINED = "und"
BITS = 13
#: Texts with fewer different n-grams reach smaller cosines, by the root of the ratio.
FULL = 300


def _counts(text: str) -> np.ndarray:
    """Damped counts of a text's letter triples and pairs."""
    codes = letter_codes(text)
    both = np.concatenate([grams(codes, 3, BITS), grams(codes, 2, BITS)])
    return np.log1p(np.bincount(both, minlength=1 << BITS)).astype(np.float32)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-9)


def _reach(cosine: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Cosines as texts with many n-grams would have them."""
    return cosine / np.sqrt(np.minimum((counts > 0).sum(-1), FULL) / FULL)


@dataclass
class Centroids:
    """Unit centroids with their languages, least accepted reach, and the n-gram weights."""

    vectors: np.ndarray
    languages: list[str]
    least: np.ndarray
    weights: np.ndarray

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, cosine (0 to 1) and whether the text is accepted."""
        counts = _counts(text) if len(self.languages) else np.zeros(1)
        if not counts.any():
            return UNDETERMINED, 0.0, False
        near = self.vectors @ _unit(counts * self.weights)
        best = int(near.argmax())
        return self.languages[best], float(np.clip(near[best], 0, 1)), bool(_reach(near[best], counts) >= self.least[best])


def _clustered(x: np.ndarray, k: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Unit centroids of unit vectors by spherical k-means, and each vector's centroid."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(rounds):
        own = (x @ centres.T).argmax(1)
        centres = _unit(np.stack([x[own == i].sum(0) if (own == i).any() else c for i, c in enumerate(centres)]))
    return centres, (x @ centres.T).argmax(1)


def fit(labelled: DataFrame, text: str = "text", label: str = "lang", texts_per_language: int = 800, clusters: int = 4, tolerance: float = 0.3) -> Centroids:
    """Centroids of each label's texts, from about texts_per_language different texts each.

    A text is rejected below tolerance times the reach of the farthest training text.
    """
    rows = labelled.filter(F.col(text).isNotNull() & F.col(label).isNotNull()).select(F.col(text).alias("text"), F.col(label).alias("label"))
    sizes = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.approx_count_distinct("text").alias("n")).collect()}
    chance = F.lit(0.0)
    for name, n in sizes.items():
        chance = F.when(F.col("label") == name, texts_per_language / n).otherwise(chance)
    drawn = F.pmod(F.xxhash64("text", F.lit("sample")), 1_000_000) / 1e6
    # A text has few of all n-grams: their places and counts are kept, and one language at a time is made whole.
    sample: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    holders = np.zeros(1 << BITS, np.int64)
    for r in rows.filter(drawn < chance).distinct().toLocalIterator():
        counts = _counts(r["text"])
        places = np.flatnonzero(counts)
        if len(places):
            sample.setdefault(r["label"], []).append((places, counts[places]))
            holders[places] += 1
    if not sample:
        return Centroids(np.zeros((0, 1)), [], np.zeros(0), np.zeros(1))
    weights = np.log((1 + sum(map(len, sample.values()))) / (1 + holders)).astype(np.float32) + 0.1
    vectors, languages, least = [], [], []
    for name, texts in sorted(sample.items()):
        own = np.zeros((len(texts), 1 << BITS), np.float32)
        for row, (places, counts) in zip(own, texts, strict=True):
            row[places] = counts
        own = _unit(own * weights)
        centres, nearest = _clustered(own, clusters)
        reach = _reach((own * centres[nearest]).sum(1), own)
        vectors.append(centres)
        languages += [str(name)] * len(centres)
        least += [tolerance * float(reach.min())] * len(centres)
    return Centroids(np.concatenate(vectors), languages, np.array(least), weights)


def identify(docs: DataFrame, model: Centroids, text: str = "text") -> DataFrame:
    """The rows, their text left out, with lang_pred, score and accepted."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("accepted", T.BooleanType())]
    kept = other_fields(docs, text, *(f.name for f in added))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            found = zip(*map(shared.value.predict, texts), strict=True)
            columns = [pa.array(c, k) for c, k in zip(found, (pa.string(), pa.float64(), pa.bool_()), strict=True)]
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), *columns], [f.name for f in kept + added])

    return docs.mapInArrow(run, T.StructType(kept + added))

"""Toxicity scores learned from confirmed toxic texts and unlabelled text only.

Non-negative positive-unlabelled learning: a linear classifier over words and their beginnings minimises
    prior * loss(toxic as toxic) + max(0, loss(unlabelled as clean) - prior * loss(toxic as clean)),
which corrects for the toxic texts among the unlabelled ones. When the second part falls below
zero, the step goes the other way, so that the classifier can't overfit to it.

The driver fits it with numpy to bounded samples (toxic_texts, unlabelled_texts) and broadcasts
it; every text is then scored whole. Copies of a text count once in a sample, so that a passage
that was copied often is no evidence. Null and empty texts get the score of a text without any
known word. Without toxic examples every score is the prior. An input column named score is
replaced by the result.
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
from mercato.llm.grams import beginnings, letter_codes

BITS = 20
#: Word beginnings that tell toxic from unlabelled texts best.
FEATURES = 4096


def _present(text: str) -> np.ndarray:
    """Hashes of the first three to eight letters of each word, which stems share."""
    return beginnings(letter_codes(text), 3, 8, BITS)


@dataclass
class Classifier:
    """place: for each hash its feature, or -1; weights and bias of the features."""

    place: np.ndarray
    weights: np.ndarray
    bias: float

    def features(self, text: str) -> np.ndarray:
        found = self.place[_present(text)]
        return np.unique(found[found >= 0])

    def score(self, text: str) -> float:
        return float(1 / (1 + np.exp(-self.bias - self.weights[self.features(text)].sum())))


def _fit(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 200, rate: float = 0.05, decay: float = 1e-3) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative risk of two 0/1 matrices, by Adam."""
    w = np.zeros(toxic.shape[1] + 1, np.float32)
    w[-1] = np.log(prior / (1 - prior))
    first, second = np.zeros_like(w), np.zeros_like(w)

    def push(x: np.ndarray, sign: int) -> tuple[float, np.ndarray]:
        """Mean logistic loss of the rows as toxic (1) or clean (-1), and its gradient."""
        z = sign * (x @ w[:-1] + w[-1])
        slope = -sign / (1 + np.exp(np.clip(z, -30, 30))) / len(x)
        return float(np.logaddexp(0, -z).mean()), np.append(slope @ x, slope.sum()).astype(np.float32)

    for t in range(1, steps + 1):
        _, as_toxic = push(toxic, 1)
        wrong, toxic_as_clean = push(toxic, -1)
        rest, as_clean = push(unlabelled, -1)
        clean = as_clean - prior * toxic_as_clean
        gradient = prior * as_toxic + clean if rest - prior * wrong >= 0 else -clean
        gradient[:-1] += decay * prior * w[:-1]
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        w -= rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


def fit(
    toxic: DataFrame, unlabelled: DataFrame, prior: float, text: str = "text", toxic_texts: int = 3000, unlabelled_texts: int = 9000, evidence: float = 11.0
) -> Classifier:
    """A classifier from toxic texts, unlabelled texts, and the share of toxic ones among the latter.

    At most about toxic_texts and unlabelled_texts different ones are used, drawn by a hash of the text. Words
    whose lead among toxic texts is weaker than the evidence (in nats) are not used.
    """
    prior = float(np.clip(prior, 1e-4, 0.9))

    def drawn(df: DataFrame, most: int) -> list[str]:
        df = df.filter(F.col(text).isNotNull()).select(text)
        part = F.pmod(F.xxhash64(text, F.lit("sample")), 1_000_000) / 1e6
        different = df.agg(F.approx_count_distinct(text)).first()[0]
        return [r[0] for r in df.filter(part < most / max(1, different)).distinct().toLocalIterator()]

    return learned(drawn(toxic, toxic_texts), drawn(unlabelled, unlabelled_texts), prior, evidence)


def marked_texts(docs: DataFrame, marks: DataFrame, key: str = "doc_id", text: str = "text", most: int = 3000) -> DataFrame:
    """Rows of docs whose key is in marks, one for each different text; of more than most, about as many.

    Digests of the texts are looked up first, so that only the drawn rows' texts are ever moved.
    """
    digests = docs.filter(F.col(text).isNotNull()).select(key, F.xxhash64(text, F.lit("sample")).alias("digest"))
    different = digests.join(marks.select(key), key, "left_semi").groupBy("digest").agg(F.min(key).alias(key))
    part = F.pmod("digest", F.lit(1_000_000)) / 1e6
    drawn = different.filter(part < most / max(1, different.count())).select(key)
    return docs.join(F.broadcast(drawn), key, "left_semi")


def learned(positive: list[str], other: list[str], prior: float, evidence: float) -> Classifier:
    """The classifier of some toxic and some unlabelled texts."""
    if not positive or not other:
        return Classifier(np.full(1 << BITS, -1), np.zeros(1, np.float32), float(np.log(prior / (1 - prior))))

    def holders(texts: list[str]) -> np.ndarray:
        """How many of the texts hold each word beginning."""
        total = np.zeros(1 << BITS, np.int32)
        for t in texts:
            total[np.unique(_present(t))] += 1
        return total

    p, u = holders(positive), holders(other)
    share, base = (p + 0.5) / (len(positive) + 1), (u + 0.5) / (len(other) + 1)
    # How surely a beginning favours toxic texts; chance alone reaches evidence for few of them.
    gain = np.where(share > base, p * np.log(share / base), 0)
    best = np.argsort(-gain, kind="stable")[:FEATURES]
    best = best[gain[best] > evidence]
    place = np.full(1 << BITS, -1, np.int32)
    place[best] = np.arange(len(best))

    def matrix(texts: list[str]) -> np.ndarray:
        x = np.zeros((len(texts), len(best)), np.float32)
        for i, t in enumerate(texts):
            found = place[_present(t)]
            x[i, found[found >= 0]] = 1
        return x

    return Classifier(place, *_fit(matrix(positive), matrix(other), prior))


def score(docs: DataFrame, model: Classifier, text: str = "text") -> DataFrame:
    """The rows, their text left out, with the toxicity score of each whole text (0 to 1)."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = other_fields(docs, text, "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            scores = pa.array(list(map(shared.value.score, texts)), pa.float64())
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), scores], [*(f.name for f in kept), "score"])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("score", T.DoubleType())]))

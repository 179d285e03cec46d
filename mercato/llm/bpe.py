"""Byte-pair encoding and decoding of whole texts with a public word-level vocabulary.

The vocabulary file is read once by the driver and broadcast (a few MB, fixed by the file). Tasks
look up each distinct word once: unknown words of a block are merged together, their symbols in
one flat array. Each round finds every adjacent pair's rank by binary search over the sorted pair
keys and merges the lowest-ranked pair of every word at once.

Null and empty texts give an empty list of ids; an empty or null list decodes to an empty text.
Repeated rows are encoded like any others. Extra columns pass through unchanged, but for one with
the name of the result, which the result replaces.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from mercato.llm.common import other_fields, text_blocks

# White space as Unicode defines it; \s of Python's engines also holds some control characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
NONE = np.iinfo(np.int64).max
#: Distinct chunks (words with their punctuation) that a worker remembers before it starts afresh.
REMEMBERED_CHUNKS = 300_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(spare)) for b in range(256)]


def gathered(flat: np.ndarray, starts: np.ndarray, counts: np.ndarray, order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs of a flat array in the given order, one after the other, and their lengths."""
    lengths = counts[order]
    shift = starts[order] - np.cumsum(lengths) + lengths
    return flat[np.repeat(shift, lengths) + np.arange(lengths.sum())], lengths


class WordBpe:
    """Encoder and decoder for a vocabulary whose tokens end words with a suffix."""

    def __init__(self, text: str):
        spec = json.loads(text)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        chars = byte_characters()
        self.inner = np.array([vocab[c] for c in chars], np.int64)
        self.final = np.array([vocab[c + suffix] for c in chars], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.size = 1 + max(vocab.values())
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)[order]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | special).items()}
        self.special = special
        self.specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None
        self.words = regex.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|\p{{L}}+|\p{{N}}|[^{SPACE}\p{{L}}\p{{N}}]+")
        self.solid, self.separators = regex.compile(f"[^{SPACE}]+"), frozenset("\x1c\x1d\x1e\x1f")
        self._forget()

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.flat, self.starts, self.counts = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64)
        for token, i in self.special.items():
            self._remember(["\n" + token], np.array([i], np.int32), np.array([1]))

    def _remember(self, words: list[str], flat: np.ndarray, counts: np.ndarray) -> None:
        starts = len(self.flat) + np.cumsum(counts) - counts
        flat = flat.astype(np.int32)
        self.known.update(zip(words, range(len(self.counts), len(self.counts) + len(words)), strict=True))
        self.flat = np.concatenate([self.flat, flat])
        self.starts, self.counts = np.concatenate([self.starts, starts]), np.concatenate([self.counts, counts])

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty words, one after the other, and how many each word has."""
        if not words:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        raw = [w.encode() for w in words]
        lengths = np.array([len(b) for b in raw])
        data, ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum(lengths) - 1
        symbols, word = self.inner[data], np.repeat(np.arange(len(words)), lengths)
        symbols[ends] = self.final[data[ends]]
        done = []
        while len(symbols):
            key = symbols[:-1] * self.size + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            found = (self.keys[at] == key) & (word[:-1] == word[1:])
            rank = np.append(np.where(found, self.ranks[at], NONE), NONE)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            whole = lowest == NONE
            done.append((word[whole], symbols[whole]))
            here = np.flatnonzero((rank == lowest) & ~whole)
            # A repeated symbol (aaa) gives overlapping pairs: take every other one of a run.
            run = np.maximum.accumulate(np.where(np.append(True, np.diff(here) != 1)[: len(here)], here, 0))
            here = here[(here - run) % 2 == 0]
            symbols[here] = self.merged[at[here]]
            keep = ~whole
            keep[here + 1] = False
            symbols, word = symbols[keep], word[keep]
        word, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def chunks(self, text: str) -> list[str]:
        """The normalised text cut at white space, which no word crosses.

        A special token is one chunk, marked by a line feed, which no other chunk can hold.
        """
        parts = self.specials.split(text) if self.specials and "<" in text else [text]
        out: list[str] = []
        for i, part in enumerate(parts):
            if i % 2:
                out.append("\n" + part)
            elif part:
                plain = part.isascii()
                part = (part if plain else unicodedata.normalize("NFC", part).replace("Σ", "σ")).lower()
                # str.split also cuts at four control characters that are no white space here.
                out += part.split() if self.separators.isdisjoint(part) else self.solid.findall(part)
        return out

    def learn(self, chunks: list[str]) -> None:
        """Encode chunks not seen before and remember their ids."""
        words = [self.words.findall(c) for c in chunks]
        flat, counts = self.merge_words(distinct := list(set().union(*words)))
        place = dict(zip(distinct, range(len(distinct)), strict=True))
        order = np.array([place[w] for ws in words for w in ws], np.int64)
        flat, counts = gathered(flat, np.cumsum(counts) - counts, counts, order)
        upto = np.append(0, np.cumsum(counts))[np.cumsum([0, *map(len, words)])]
        self._remember(chunks, flat, np.diff(upto))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, one after the other, and how many each text has."""
        if len(self.known) > REMEMBERED_CHUNKS:
            self._forget()
        split = [self.chunks(t) for t in texts]
        if new := list(set().union(*split).difference(self.known)):
            self.learn(new)
        known = self.known
        order = np.array([known[c] for cs in split for c in cs], np.int64)
        ids, counts = gathered(self.flat, self.starts, self.counts, order)
        upto = np.append(0, np.cumsum(counts))[np.cumsum([0, *map(len, split)])]
        return ids, np.diff(upto)

    def decode(self, ids: list[int]) -> str:
        """The tokens of the ids, joined by spaces, as the vocabulary (which has no decoder) gives them."""
        tokens = self.tokens
        return " ".join([tokens[i] for i in ids])


_loaded: dict[int, WordBpe] = {}


def _coder(shared) -> WordBpe:
    """One coder for each worker process and broadcast vocabulary."""
    if shared not in _loaded:
        _loaded.clear()
        _loaded[shared] = WordBpe(shared.value)
    return _loaded[shared]


def _vocabulary(df: DataFrame, path: str):
    with open(path, encoding="utf-8") as f:
        return df.sparkSession.sparkContext.broadcast(f.read())


def _added(fields: list[T.StructField], name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([*fields, T.StructField(name, kind)])


def encode(df: DataFrame, vocabulary: str, text: str = "text", ids: str = "ids", keep_text: bool = True) -> DataFrame:
    """The rows with the token ids of each whole text; keep_text=False drops the text column."""
    shared = _vocabulary(df, vocabulary)
    kept = other_fields(df, ids) if keep_text else other_fields(df, ids, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared)
        for part, texts in text_blocks(batches, text):
            flat, counts = coder.encode(texts)
            offsets = pa.array(np.append(0, np.cumsum(counts)), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), lists], [*(f.name for f in kept), ids])

    return df.mapInArrow(run, _added(kept, ids, T.ArrayType(T.IntegerType(), False)))


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """The rows with the text that each list of token ids decodes to."""
    shared = _vocabulary(df, vocabulary)
    kept = other_fields(df, text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared)
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                texts = pa.array([coder.decode(x.values.to_numpy().tolist()) if x.is_valid else "" for x in part.column(ids)], pa.string())
                yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), texts], [*(f.name for f in kept), text])

    return df.mapInArrow(run, _added(kept, text, T.StringType()))

"""Finding and removing documents that hold passages of a benchmark, with suffix arrays of the documents.

Each task sorts the suffixes of its documents' words, one shard of texts at a time. Every suffix of
every benchmark item is then looked up in the shard by binary search, which gives all places that
share its first words (`window` of them, or the whole item if that is shorter). Matches are extended
as far as the words agree, so that each verbatim passage is found once, whole, with its place.

Documents are neither shuffled nor collected, so it doesn't matter how many copies of a text or how
common a passage there is. The benchmark is the query: it goes to the tasks in blocks of at most
ITEM_CHARS characters, and each further block is one more pass.

Null and empty texts have no words and no matches, in documents as in items. Items without an id are
looked up too and listed as an empty text; items that share an id count as one. Repeated documents are
judged one by one. Input columns with the names of results are replaced by them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.common import text_blocks
from mercato.llm.word_runs import numbered_words

ITEM_CHARS = 16_000_000
#: Characters of text in a shard; a longer text is a shard of its own.
SHARD_CHARS = 8_000_000
#: Places that are compared at once.
PLACES = 2_000_000

RESULTS = "n_words long, spans array<struct<start: long, words: long>>, longest long, items array<string>"


class Items:
    """Benchmark items as numbered words, and the suffixes to look up with the words each must share."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.codes, size, self.vocabulary = numbered_words([text for _, text in items])
        self.names = np.array([name for name, _ in items], object)
        end, need = np.cumsum(size), np.minimum(size, window)
        suffixes = np.where(size, size - need + 1, 0)
        own = np.repeat(np.arange(len(size)), suffixes)
        first = np.cumsum(suffixes) - suffixes
        self.item = own
        self.start = (end - size)[own] + np.arange(len(own)) - first[own]
        self.need, self.begin, self.end = need[own], (end - size)[own], end[own]


class Shard:
    """The words of some texts in one array, a zero after each text, and their suffixes in order."""

    def __init__(self, texts: list[str | None], depth: int):
        found, self.sizes, self.vocabulary = numbered_words(texts)
        self.starts = np.cumsum(self.sizes + 1) - self.sizes - 1
        self.codes = np.insert(found + 1, np.cumsum(self.sizes), 0)
        self.order = ordered_suffixes(self.codes, depth)

    def places(self, items: Items) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each suffix of the items the part of the order that shares its words, and the items' own words."""
        known = pc.index_in(items.vocabulary, self.vocabulary).fill_null(-2).to_numpy().astype(np.int64) + 1
        wanted = known[items.codes]
        low, high = np.zeros(len(items.start), np.int64), np.full(len(items.start), len(self.order))
        open_, depth = np.arange(len(items.start)), 0
        while len(open_ := open_[(items.need[open_] > depth) & (low[open_] < high[open_])]):
            word = wanted[items.start[open_] + depth]
            first = self._bound(low[open_], high[open_], depth, word)
            low[open_], high[open_] = first, self._bound(first, high[open_], depth, word + 1)
            depth += 1
        return low, high, wanted

    def _bound(self, low: np.ndarray, high: np.ndarray, depth: int, word: np.ndarray) -> np.ndarray:
        """The first place of each part of the order whose word at a depth is not below the given one."""
        low, high = low.copy(), high.copy()
        while (wide := np.flatnonzero(low < high)).size:
            middle = (low[wide] + high[wide]) // 2
            at = np.minimum(self.order[middle] + depth, len(self.codes) - 1)
            below = self.codes[at] < word[wide]
            low[wide[below]] = middle[below] + 1
            high[wide[~below]] = middle[~below]
        return low

    def matches(self, items: Items) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """First word, length and item of all verbatim passages, none of which lies within a longer one of its item."""
        low, high, wanted = self.places(items)
        held = np.flatnonzero(low < high)
        many = np.cumsum(high[held] - low[held])
        for part in np.split(held, np.searchsorted(many, np.arange(PLACES, many[-1] if len(many) else 0, PLACES))):
            n = high[part] - low[part]
            suffix = np.repeat(part, n)
            at = self.order[np.repeat(low[part] - np.cumsum(n) + n, n) + np.arange(n.sum())]
            before = items.start[suffix] - 1
            inner = (before >= items.begin[suffix]) & (at > 0) & (self.codes[at - 1] == wanted[before])
            suffix, at = suffix[~inner], at[~inner]
            length = items.need[suffix].copy()
            longer = np.arange(len(at))
            while len(longer := longer[items.start[suffix[longer]] + length[longer] < items.end[suffix[longer]]]):
                same = self.codes[at[longer] + length[longer]] == wanted[items.start[suffix[longer]] + length[longer]]
                longer = longer[same]
                length[longer] += 1
            yield at, length, items.item[suffix]


def ordered_suffixes(codes: np.ndarray, depth: int) -> np.ndarray:
    """All places, in the order of the `depth` codes (at least) that follow each.

    The first sort takes as many codes as fit into one number; each further one doubles them, and
    moves only places that still share all codes so far.
    """
    n, bits = len(codes), max(1, int(codes.max(initial=0)).bit_length())
    known = max(1, min(depth, 63 // bits))
    padded = np.append(codes, np.zeros(known, np.int64))
    key = np.zeros(n, np.int64)
    for i in range(known):
        key = (key << bits) | padded[i : i + n]
    order = np.argsort(key)
    group = np.zeros(n, np.int64)  # of each slot of the order: the first slot with the same codes
    slots, key = np.arange(n), key[order]
    rank = np.empty(n, np.int64)
    while True:
        new = np.append(True, key[1:] != key[:-1])[: len(slots)]
        group[slots] = np.maximum.accumulate(np.where(new, slots, 0))
        rank[order[slots]] = group[slots]
        shared = ~new | np.append(~new[1:], False)[: len(slots)]
        slots = slots[shared]
        if known >= depth or not len(slots):
            return order
        after = order[slots] + known
        key = group[slots] * (n + 1) + np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        move = np.argsort(key)
        order[slots], key = order[slots][move], key[move]
        known *= 2


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[list[tuple[str, str]]]:
    block, chars = [], 0
    rows = benchmark.filter(F.col(text).isNotNull()).select(F.coalesce(F.col(item).cast("string"), F.lit("")), text)
    for name, passage in rows.toLocalIterator():
        if block and chars + len(passage) > ITEM_CHARS:
            yield block
            block, chars = [], 0
        block.append((name, passage))
        chars += len(passage)
    yield block


def _judged(texts: list[str | None], before: list[dict], items: Items, window: int) -> list[dict]:
    """The results of each text, with those of earlier blocks of items."""
    shard = Shard(texts, window)
    edges = np.zeros(len(shard.codes) + 1, np.int64)
    longest, pairs = np.zeros(len(texts), np.int64), [np.empty(0, np.int64)]
    for i, old in enumerate(before):
        for span in old["spans"]:
            edges[shard.starts[i] + span["start"]] += 1
            edges[shard.starts[i] + span["start"] + span["words"]] -= 1
    for at, length, item in shard.matches(items):
        np.add.at(edges, at, 1)
        np.add.at(edges, at + length, -1)
        own = np.searchsorted(shard.starts, at, side="right") - 1
        np.maximum.at(longest, own, length)
        pairs.append(np.unique(own * len(items.names) + item))
    hit = np.append(np.cumsum(edges) > 0, False).astype(np.int8)
    turns = np.flatnonzero(np.diff(hit, prepend=0)).reshape(-1, 2)
    spans: list[list[dict]] = [[] for _ in texts]
    for i, (start, end) in zip((np.searchsorted(shard.starts, turns[:, 0], side="right") - 1).tolist(), turns.tolist(), strict=True):
        spans[i].append({"start": start - int(shard.starts[i]), "words": end - start})
    found = [set(old["items"]) for old in before]
    for pair in np.concatenate(pairs).tolist():
        found[pair // len(items.names)].add(items.names[pair % len(items.names)])
    return [
        {"n_words": int(n), "spans": s, "longest": max(int(most), old["longest"]), "items": sorted(f)}
        for n, s, most, old, f in zip(shard.sizes, spans, longest, before, found, strict=True)
    ]


def overlaps(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents with n_words, spans, longest and items.

    spans: the stretches of words (their first word, counted from 0, and how many) that lie in a
    verbatim passage of some item, of `window` words or more or the whole item. longest: words of the
    longest such passage. items: ids of the items with such passages, in order.
    """
    result = T.StructType.fromDDL(RESULTS)
    added = result.fieldNames()
    none = F.struct(F.lit(0).cast("long").alias("n_words"), F.array().cast(result["spans"].dataType).alias("spans"), F.lit(0).cast("long").alias("longest"), F.array().cast("array<string>").alias("items"))
    rows = docs.select(F.struct("*").alias("doc"), none.alias("found"))
    schema = T.StructType([rows.schema["doc"], T.StructField("found", result)])
    kind = pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("start", pa.int64()), ("words", pa.int64())]))), ("longest", pa.int64()), ("items", pa.list_(pa.string()))])

    def searching(shared):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                whole = pa.RecordBatch.from_arrays([*batch.columns, pc.struct_field(batch.column("doc"), text)], ["doc", "found", "text"])
                for part, texts in text_blocks([whole], "text", SHARD_CHARS):
                    found = _judged(texts, part.column("found").to_pylist(), shared.value, window)
                    yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(found, kind)], ["doc", "found"])

        return run

    for block in _blocks(benchmark, item, item_text):
        rows = rows.mapInArrow(searching(docs.sparkSession.sparkContext.broadcast(Items(block, window))), schema)
    return rows.select(F.col("doc").dropFields(*added).alias("doc"), "found").select("doc.*", "found.*")


def uncontaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text: str = "text", item: str = "item_id", item_text: str = "text") -> DataFrame:
    """The documents that hold no passage of the benchmark, as they are."""
    whole = docs.select(F.struct("*").alias("doc"), F.col(text).alias("text"))
    judged = overlaps(whole, benchmark, window, "text", item, item_text)
    return judged.filter(F.size("spans") == 0).select("doc.*")

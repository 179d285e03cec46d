"""Near-duplicate groups: documents whose SimHash fingerprints link within a bit distance.

The 64 bits form five segments in a ring. By the pigeonring principle, two fingerprints that
differ in at most four bits have a segment from which every chain of consecutive segments keeps
its total of differing bits within its share of the four: none in the first segment, at most one
in the first two, two in three, three in four. The first two conditions become join keys (a
segment, and its successor with one bit left out), so that candidates meet without comparing all
pairs; the longer chains prune candidates before the full distance decides.

Equal fingerprints are folded into one before the search. Fingerprints under one key are searched
as a graph that keeps only links that connect something new, so the output grows with the members
of a group and not with its pairs. Keys held by many fingerprints are cut into blocks, each pair
of which is a task's own work. Groups are then the connected components of the links.

Null and empty texts have the fingerprint zero and link like any other. Equal rows form one group.
A null document id never becomes a group's id unless the group has no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.common import saved, text_blocks
from mercato.llm.components import connected_components

DISTANCE = 4
#: First bit and width of each segment.
SEGMENTS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
#: Fingerprints under one key that one search takes; more are cut into blocks.
BLOCK = 4096
#: Shingles whose bits are counted at once.
COUNTED = 16_384


def simhash(text: str, words: int = 4, seed: int = 42) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles."""
    parts = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: ASCII letters and white space only
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts]) - 1
    starts = np.append(0, ends[:-1] + 1)
    n = max(1, len(parts) - words + 1)
    stops = ends[len(parts) - n :].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], seed) for a, b in zip(starts[:n].tolist(), stops, strict=True)], "<u8")
    votes = np.zeros(64, np.int64)
    for i in range(0, n, COUNTED):
        block = hashes[i : i + COUNTED]
        bits = np.unpackbits(block.view(np.uint8).reshape(len(block), 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.uint32)
    return int.from_bytes(np.packbits(2 * votes > n, bitorder="little").tobytes(), "little")


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4) -> DataFrame:
    """key and fingerprint (as a signed long) of every whole text."""
    schema = T.StructType([docs.schema[key], T.StructField("fingerprint", T.LongType(), False)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_blocks(batches, text):
            found = np.array([simhash(t, words) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([part.column(key), pa.array(found)], [key, "fingerprint"])

    return docs.select(key, text).mapInArrow(run, schema)


def _chain_keys(fingerprint: Column) -> Column:
    """All keys of a fingerprint: ring position, segment, and the next segment with one bit left out."""

    def part(first: int, width: int) -> Column:
        return F.shiftrightunsigned(fingerprint, first).bitwiseAND((1 << width) - 1)

    keys = []
    for i, (first, width) in enumerate(SEGMENTS):
        after, wide = SEGMENTS[(i + 1) % len(SEGMENTS)]
        own = F.shiftleft(part(first, width), 13).bitwiseOR(F.lit(i << 40))
        for bit in range(wide):
            rest = part(after, wide).bitwiseAND(((1 << wide) - 1) ^ (1 << bit))
            keys.append(own.bitwiseOR(rest).bitwiseOR(F.lit(bit << 32)))
    return F.array(*keys)


def within_chains(a: np.ndarray, b: np.ndarray | np.uint64, start: int, distance: int = DISTANCE) -> np.ndarray:
    """Whether pairs keep every chain from a segment within its share, and so the distance overall."""
    differ = a ^ b
    total = np.zeros(len(differ), np.int64)
    good = np.ones(len(differ), bool)
    for length in range(1, len(SEGMENTS) + 1):
        first, width = SEGMENTS[(start + length - 1) % len(SEGMENTS)]
        total += np.bitwise_count((differ >> np.uint64(first)) & np.uint64((1 << width) - 1))
        good &= total * len(SEGMENTS) <= length * distance
    return good


def spanning_links(left: np.ndarray, right: np.ndarray, start: int) -> list[tuple[int, int]]:
    """Links that connect all that chain-wise links between two blocks (or within one) connect.

    A search visits each fingerprint once and compares it with those not reached yet.
    """
    links = []
    same = left is right
    rest = [left, right]
    while len(rest[0]) and len(rest[1]):
        queue = [(0, rest[0][0])]
        rest[0] = rest[0][1:]
        if same:
            rest[1] = rest[0]
        while queue:
            side, x = queue.pop()
            other = rest[1 - side]
            hit = within_chains(other, x, start)
            if hit.any():
                links += [(int(x), int(y)) for y in other[hit]]
                queue += [(1 - side, y) for y in other[hit]]
                rest[1 - side] = other[~hit]
                if same:
                    rest[side] = rest[1 - side]
    return links


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among fingerprints of each (key, low, high), whose rows come sorted and together."""
    kept: list[np.ndarray] = []

    def found(rows: np.ndarray) -> list[tuple[int, int]]:
        prints, low, high, block = rows["fingerprint"].astype(np.int64).view(np.uint64), rows["low"][0], rows["high"][0], rows["block"]
        start = int(rows["key"][0]) >> 40
        if low == high:
            return spanning_links(prints, prints, start)
        return spanning_links(prints[block == low], prints[block == high], start)

    def out(links: list[tuple[int, int]]) -> pa.RecordBatch:
        ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[:, 0].copy()), pa.array(ends[:, 1].copy())], ["a", "b"])

    kinds = np.dtype([(n, np.int64) for n in ("key", "low", "high", "block", "fingerprint")])
    for batch in batches:
        rows = np.empty(batch.num_rows, kinds)
        for n in kinds.names:
            rows[n] = batch.column(n).to_numpy(zero_copy_only=False)
        if kept:
            rows = np.concatenate([*kept, rows])
            kept = []
        if not len(rows):
            continue
        new = np.flatnonzero(np.any([rows[n][1:] != rows[n][:-1] for n in ("key", "low", "high")], axis=0)) + 1
        *groups, last = np.split(rows, new)
        kept = [last]
        yield out([x for g in groups for x in found(g)])
    if kept:
        yield out(found(kept[0]))


def links(prints: DataFrame) -> DataFrame:
    """Links a, b between distinct fingerprints (column fingerprint) that join all near ones."""
    keyed = prints.select("fingerprint", F.explode(_chain_keys(F.col("fingerprint"))).alias("key"))
    # Counts are summed up before they move, and a key that very many share is split by the join.
    # Shared keys are many more than fingerprints, too many to broadcast.
    shared = keyed.groupBy("key").agg(F.count("*").alias("n")).filter("n > 1")
    counted = keyed.join(shared.hint("merge"), "key")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), blocks).cast("long")
    met = (
        counted.withColumn("block", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("key", F.least("block", "other").cast("long").alias("low"), F.greatest("block", "other").cast("long").alias("high"), "block", "fingerprint")
    )
    dealt = met.repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
    return dealt.mapInArrow(_search, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 4) -> DataFrame:
    """key, fingerprint (signed long) and component_id, the smallest key that near links reach.

    All joined tables grow with the documents, so they are merged and never broadcast.
    """
    prints = saved(fingerprints(docs, key, text, words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    found = connected_components(links(distinct))
    groups = distinct.join(found.withColumnRenamed("node", "fingerprint").hint("merge"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    named = groups.join(smallest.hint("merge"), "component").select("fingerprint", "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select(key, "fingerprint", "component_id")

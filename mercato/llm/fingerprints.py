"""SimHash fingerprints of documents, and the search for near ones.

Each distinct word of a text votes with its two 64-bit hashes for or against each of 128 bits.
A vote weighs a quarter of the square of the word's length (up to eight letters), as long words are rarer and
say more about a text. A bit is set if more than half of the weight is for it. Votes for two bits
are summed in one number, which holds for texts of up to four million different words.

near_fingerprints() finds all pairs within a Hamming radius. The bits are cut into two blocks more
than the radius, so that near fingerprints agree in at least two whole blocks. For each choice of
two blocks, a table permuted to start with them brings together what agrees there.

Null, empty and blank texts share one fingerprint. Equal texts have equal fingerprints.
Only DataFrame functions are used.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 128
#: Two counters of a sum: one from bit 0, one from bit 26. A double holds both exactly.
SECOND = 26
LANES = 1 | 1 << SECOND


def fingerprints(docs: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """keys and fingerprint (32 hex digits), one row for each row of docs."""
    # A word is a long: its hash, with its length (less one, up to seven) in the last three bits.
    words = F.array_distinct(
        F.transform(
            F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"),
            lambda w: F.xxhash64(w).bitwiseAND(F.lit(-8)).bitwiseOR(F.least(F.greatest(F.length(w), F.lit(1)), F.lit(8)).cast("long") - 1),
        )
    )
    rows = docs.select(F.monotonically_increasing_id().alias("_row"), *keys, words.alias("words"))
    voters = rows.select("_row", *keys, F.explode("words").alias("word"))
    length = F.col("word").bitwiseAND(7) + 1
    weight = F.ceil(length * length / 4).cast("double")
    hashes = [F.xxhash64("word"), F.xxhash64("word", F.lit(1))]
    # 32 bits of a hash, 16 of them for each counter.
    spread = [F.shiftrightunsigned(h, at).bitwiseAND(0xFFFF).bitwiseOR(F.shiftleft(F.shiftrightunsigned(h, at + 16).bitwiseAND(0xFFFF), SECOND)) for h in hashes for at in (0, 32)]
    ballots = voters.select("_row", *keys, weight.alias("weight"), F.posexplode(F.array(*spread)).alias("part", "bits"))
    votes = [F.sum(F.shiftrightunsigned("bits", i).bitwiseAND(F.lit(LANES)).cast("double") * F.col("weight")).alias(f"v{i}") for i in range(16)]
    counted = ballots.groupBy("_row", *keys, "part").agg(F.sum("weight").alias("weight"), *votes)
    bits = F.lit(0).cast("long")
    for i in range(16):
        for lane, bit in ((F.col(f"v{i}").cast("long").bitwiseAND((1 << SECOND) - 1), i), (F.shiftrightunsigned(F.col(f"v{i}").cast("long"), SECOND), i + 16)):
            bits = bits + F.when(lane * 2 > F.col("weight"), F.lit(1 << bit)).otherwise(F.lit(0))
    digits = counted.select("_row", *keys, F.struct("part", F.lpad(F.lower(F.hex(bits)), 8, "0").alias("digits")).alias("digits"))
    whole = digits.groupBy("_row", *keys).agg(F.sort_array(F.collect_list("digits")).alias("digits"))
    return whole.select(*keys, F.array_join("digits.digits", "").alias("fingerprint"))


def _quarters(fingerprint: Column) -> list[Column]:
    return [F.conv(F.substring(fingerprint, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(BITS // 32)]


def differing_bits(a: Column, b: Column) -> Column:
    """Hamming distance of two fingerprints."""
    pairs = zip(_quarters(a), _quarters(b), strict=True)
    return sum((F.bit_count(x.bitwiseXOR(y)) for x, y in pairs), F.lit(0))


def likeness(a: Column, b: Column) -> Column:
    """Share of bits in which two fingerprints agree, from 0 to 1."""
    return 1 - differing_bits(a, b) / F.lit(float(BITS))


def near_fingerprints(prints: DataFrame, radius: int) -> DataFrame:
    """All pairs a < b of distinct fingerprints that differ in 1 to radius bits, and how many.

    prints: column fingerprint; equal ones count once.
    """
    blocks = radius + 2
    bits = F.concat(*(F.lpad(F.bin(q), 32, "0") for q in _quarters(F.col("fingerprint"))))
    cuts = [BITS * i // blocks for i in range(blocks + 1)]
    pieces = [F.substring(bits, a + 1, b - a) for a, b in zip(cuts, cuts[1:], strict=False)]
    tables = F.array(*(F.concat(F.lit(f"{i},{j}:"), pieces[i], pieces[j]) for i, j in combinations(range(blocks), 2)))
    keyed = prints.select("fingerprint").filter("fingerprint IS NOT NULL").distinct().select("fingerprint", F.explode(tables).alias("key"))
    other = keyed.select(F.col("fingerprint").alias("b"), "key")
    pairs = keyed.withColumnRenamed("fingerprint", "a").join(other, "key").filter("a < b")
    return pairs.withColumn("distance", differing_bits(F.col("a"), F.col("b"))).filter(F.col("distance") <= radius).select("a", "b", "distance").distinct()

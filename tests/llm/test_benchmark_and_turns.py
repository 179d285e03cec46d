"""Resampling, benchmark passages and turn repair against plain versions, on small rows made up for the tests."""

import random
import re
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from mercato.llm import decontamination, regular_sampling, resampling, turn_repair
from tests.llm.test_text_operators import frame


def plain_words(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def passages(seed, counts, letters="abc"):
    """Made-up texts of few different words, so that passages recur; with nulls and odd characters."""
    draw = random.Random(seed)
    texts = [" ".join(draw.choice(letters) * draw.choice([1, 1, 2]) for _ in range(n)) for n in counts]
    return [*texts, None, "", "...", texts[0], texts[0].upper() + " é", "x\ty\n" + texts[-1]]


@pytest.mark.parametrize("window", [1, 4, 10])
def test_benchmark_passages_match_plain_search(spark, monkeypatch, window):
    monkeypatch.setattr(decontamination, "ITEM_CHARS", 40)  # several blocks of items
    texts, items = passages(window, [40, 0, 3, 60, 25]), passages(window + 50, [2, 5, 12, 30])
    want = []
    for text in texts:
        own, hit, found = plain_words(text), set(), set()
        for i, item in enumerate(items):
            words = plain_words(item)
            n = min(window, len(words))
            for k in range(len(words) - n + 1 if n else 0):
                for at in (p for p in range(len(own) - n + 1) if own[p : p + n] == words[k : k + n]):
                    hit |= set(range(at, at + n))
                    found.add(str(i))
        want.append((len(own), hit, sorted(found)))
    docs = frame(spark, texts).withColumn("spans", F.lit("old"))
    benchmark = frame(spark, items).withColumnRenamed("doc_id", "item_id")
    rows = decontamination.overlaps(docs, benchmark, window).orderBy("doc_id").collect()
    assert [(r.n_words, {w for s in r.spans for w in range(s.start, s.start + s.words)}, r["items"]) for r in rows] == want
    kept = decontamination.uncontaminated(docs, benchmark, window)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, w in enumerate(want) if not w[1]}


def test_longest_passage_is_whole_and_items_without_id_count(spark):
    docs = frame(spark, ["zero one two three four five six seven", "one two three"])
    benchmark = spark.createDataFrame([(None, "One two, three four five!"), (7, "two three four nine"), (7, "six seven eight nine")], "item_id long, text string")
    first, second = decontamination.overlaps(docs, benchmark, 3).orderBy("doc_id").collect()
    assert (first.longest, first["items"], [tuple(s) for s in first.spans]) == (5, ["", "7"], [(1, 5)])
    assert (second.longest, second["items"]) == (3, [""])
    nothing = benchmark.limit(0)
    assert decontamination.uncontaminated(docs, nothing).count() == 2 and decontamination.overlaps(docs.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_matches_plain_version(spark, longest):
    docs, target = passages(3, [*range(1, 60)], "abcdefgh"), passages(4, [30, 9], "abcd")

    def runs(text):
        words = plain_words(text)
        return [crc32(" ".join(words[i : i + n]).encode()) % 50 for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    counts = [[sum(runs(t).count(b) for t in texts) for b in range(50)] for texts in (docs, target)]
    gain = resampling.gains(*counts)
    rows = []
    for i, text in enumerate(docs):
        found = runs(text)
        weight = int(sum(gain[b] for b in found)) // len(found) if found else 0
        rows.append((i, len(found), weight, weight + resampling.noise(2024, i)))
    drawn = sorted((-r[3], r[0]) for r in rows if len(plain_words(docs[r[0]])) >= 20)
    rank = {i: n for n, (_, i) in enumerate(drawn[: 30 * len(drawn) // 100], 1)}
    got = resampling.resample(frame(spark, docs), frame(spark, target), percent=30, buckets=50, longest=longest)
    assert {tuple(r) for r in got.collect()} == {(*r, rank.get(r[0])) for r in rows}


def test_resampling_of_nothing_and_without_ids(spark):
    docs = frame(spark, ["some words"] * 3)
    assert resampling.resample(docs.limit(0), docs).count() == 0
    nameless = docs.select(F.lit(None).cast("long").alias("doc_id"), "text")
    assert sorted(r["rank"] for r in resampling.resample(nameless, docs.limit(0), 100, 1).collect()) == [1, 2, 3]


def test_ranks_are_exact_where_a_third_of_the_rows_are_equal(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 5).otherwise(F.xxhash64("id") % 100).cast("long").alias("a"), (F.col("id") % 2).alias("b"))
    ranked = regular_sampling.with_ranks(rows.repartition(7), ["a", "b"])
    got = [tuple(r) for r in ranked.orderBy("rank").collect()]
    assert [r[2] for r in got] == list(range(1, 3001)) and [r[:2] for r in got] == sorted(r[:2] for r in got)
    numbers = ranked.groupBy(F.spark_partition_id()).count().collect()
    assert len(numbers) > 1 and max(r["count"] for r in numbers) < 1500


# --- turns: all made up for the tests ---


def cheapest(turns):
    """Least (cost, edits) over all repairs of a conversation, found by trying them in that order."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].strip(" \t\n\r\f\v")
        faults.append("gone" if not text or turn in seen else "cut" if text[-1] not in ".!?" else "")
        seen.add(turn)
    open_, reached = [(0, "", 0, "", ())], set()
    while open_:
        open_.sort()
        cost, edits, i, last, out = open_.pop(0)
        if i == len(turns) and last in ("", "a"):
            return cost, edits, "\n".join(out)
        if (i, last) in reached:
            continue
        reached.add((i, last))
        fit = "assistant" if last == "u" else "user"
        open_.append((cost + 5, edits + "I", i, fit[0], (*out, f"{fit}:")))
        if i == len(turns):
            continue
        role, text = turns[i]
        open_.append((cost + 2, edits + "D", i + 1, last, out))
        if faults[i] != "gone":
            more = 5 * (faults[i] == "cut")
            open_.append((cost + more + 1, edits + "R", i + 1, fit[0], (*out, f"{fit}:{text}")))
            if last + role[:1] in ("s", "u", "su", "ua", "au"):
                open_.append((cost + more, edits + "K", i + 1, role[:1], (*out, f"{role}:{text}")))


@pytest.mark.parametrize("chunk_bits", [14, 2])
def test_repairs_are_the_cheapest_whatever_the_chunks(spark, monkeypatch, chunk_bits):
    monkeypatch.setattr(turn_repair, "CHUNK_BITS", chunk_bits)
    draw = random.Random(chunk_bits)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", " "], ["Yes.", "No!", "and then", " ", "", "Why?\n", "a", "b."]
    talks = {c: [(draw.choice(roles), draw.choice(texts) + draw.choice(["", str(i) + "."])) for i in range(draw.choice([1, 3, 9, 40]))] for c in range(25)}
    talks[25] = [("user", f"cut off {i}") for i in range(50)] + [("assistant", "End.")]
    rows = [(c, i, role, text, "old") for c, talk in talks.items() for i, (role, text) in enumerate(talk)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, number string").repartition(3)
    got = {r.conv_id: r for r in turn_repair.summaries(turn_repair.repairs(turns)).collect()}
    for c, talk in talks.items():
        cost, edits, text = cheapest(talk)
        assert (got[c].cost, got[c].audit, got[c].repaired_sha256) == (cost, edits, sha256(text.encode()).hexdigest()), talk


def test_turns_with_nulls_gaps_and_repeats(spark):
    rows = [("a", None, "user", "Hello."), ("a", 2, "assistant", "Hi."), ("a", 5, None, None), ("a", 5, "user", "Hello."), (None, 1, "user", "So?"), (None, 1, "assistant", "So.")]
    turns = spark.createDataFrame(rows, "conv_id string, turn int, role string, text string")
    got = {r.conv_id: r for r in turn_repair.summaries(turn_repair.repairs(turns)).collect()}
    assert tuple(got["a"])[1:8] == (2, 1, 1, 0, 2, 4, "KKDD")
    # Rows of one turn are taken by role, so that the answer comes first.
    assert (got[None].audit, got[None].cost, got[None].illegal) == ("RR", 2, 0)
    assert turn_repair.summaries(turn_repair.repairs(turns.limit(0))).count() == 0

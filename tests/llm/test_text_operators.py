"""Corpus operators on small made-up texts, against brute force, libraries and known labels."""

import math
import os
import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from mercato.llm import bloom_lm, bpe, components, fingerprints, language, mixing, simhash_groups, toxicity
from mercato.llm.components import connected_components

ODD = [None, "", " \n\t", "a", "aaaa aaaa", "It's <|endoftext|> ÇA 12345", "x" * 5000, "word " * 3000, "漢字 😀", "a", "a"]


def frame(spark, texts, **more):
    rows = [(i, t, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, extra string").repartition(3)


def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def made_up(seed, n, syllables):
    rnd = random.Random(seed)
    return [" ".join("".join(rnd.choices(syllables, k=rnd.randint(1, 3))) for _ in range(rnd.randint(30, 60))) for _ in range(n)]


def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path, texts = vocabulary(), ODD + made_up(1, 20, ["th", "er", "on", "a", "qu", "zz"])
    known = Tokenizer.from_file(path)
    got = bpe.decode(bpe.encode(frame(spark, texts), path), path).collect()
    assert len(got) == len(texts)
    for r in got:
        expected = known.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == expected and r.extra == "kept"
        assert r.decoded == known.decode(expected, skip_special_tokens=False)
    assert bpe.encode(frame(spark, ["a"]).limit(0), path).count() == 0
    replaced = bpe.encode(frame(spark, ["a"]), path, ids="extra").first()
    assert replaced.extra == known.encode("a", add_special_tokens=False).ids


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_all_pairs(spark):
    rnd = random.Random(2)
    texts = list(ODD)
    for t in made_up(3, 6, ["ka", "lo", "mi", "ne", "su"]):
        words = (t + " " + t[::-1]).split() * 4
        for _ in range(8):
            copy = list(words)
            copy[rnd.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    prints = [brute_fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        group = [min(group[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash_groups.near_duplicate_groups(frame(spark, texts)).collect()}
    assert got == {i: (prints[i], group[i]) for i in range(len(texts))}
    assert len(set(group)) < len(set(prints))


def test_blocks_of_a_crowded_key_find_the_same_links(spark, monkeypatch):
    rnd = random.Random(4)
    base = rnd.getrandbits(64)
    prints = {base} | {base ^ sum(1 << b for b in rnd.sample(range(64), 2)) for _ in range(60)}
    rows = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    monkeypatch.setattr(simhash_groups, "BLOCK", 7)
    found = connected_components(simhash_groups.links(rows))
    assert found.select("component").distinct().count() == 1 and found.count() == len(prints) - 1


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(5, 5)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 21)} | {i: 100 for i in range(101, 120)}


def test_language_model_counts_equal_brute_force(spark):
    texts = ODD + made_up(5, 30, ["ba", "do", "fi"])
    docs = frame(spark, texts)
    model, rare = bloom_lm.train(docs, frequent_words=10)
    tokens = [(t or "").encode().lower().split() + [b" "] for t in texts]
    counts = Counter(w for ws in tokens for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    assert (model.tokens, model.distinct) == (total, distinct)
    got = bloom_lm.score(docs, model, rare, F.struct("doc_id")).collect()
    assert len(got) == len(texts)
    for r in got:
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in tokens[r.doc_id])
        assert (r.n_tokens, r.n_known) == (len(tokens[r.doc_id]),) * 2
        assert r.base_score == pytest.approx(base) and r.score < 0


def test_a_large_filter_holds_every_word_pair(spark, monkeypatch):
    monkeypatch.setattr(bloom_lm, "BITS_PER_ENTRY", 1_500_000)  # few words make a filter of over 128 MB
    texts = made_up(6, 20, ["ba", "do", "fi"])
    model, _ = bloom_lm.train(frame(spark, texts))
    assert model.filter.blocks.nbytes > 128 << 20
    assert all(model.filter.levels(bloom_lm.pairs_of(bloom_lm.words_of(t))).all() for t in texts)


def test_mixing_weights_come_from_all_texts(spark):
    texts = made_up(7, 40, ["ba", "do", "fi"])
    first, last = (
        bloom_lm.train(spark.createDataFrame([(t,) for t in rows], "text string").coalesce(1))[0].weights
        for rows in ([""] * 600 + texts, texts + [""] * 600)
    )
    assert first == pytest.approx(last)


def test_languages_are_told_apart_and_strangers_rejected(spark):
    kinds = {"north": ["sk", "jo", "rn", "å", "ve"], "south": ["la", "mo", "ci", "ò", "za"]}
    rows = [(k, t) for k, s in kinds.items() for t in made_up(len(k) + ord(k[0]), 60, s)]
    model = language.fit(spark.createDataFrame([*rows, (None, "x"), ("north", None)], "lang string, text string"))
    new = made_up(7, 10, kinds["north"]) + made_up(8, 10, kinds["south"]) + [None, "", "123 !", "привет как дела сегодня"]
    got = {r.doc_id: r for r in language.identify(frame(spark, new), model).collect()}
    assert [got[i].lang_pred for i in range(20)] == ["north"] * 10 + ["south"] * 10
    assert all(got[i].accepted for i in range(20)) and not any(got[i].accepted for i in range(20, 24))
    assert [got[i].lang_pred for i in range(20, 23)] == ["und"] * 3


def test_toxic_texts_are_found_from_positive_and_unlabelled_ones(spark):
    # "grubble" stands for an insult; it is made up for the test.
    clean, toxic = made_up(9, 240, ["ra", "to", "ni", "se"]), [t + " you grubbler" for t in made_up(10, 80, ["ra", "to", "ni", "se"])]
    model = toxicity.fit(frame(spark, toxic[:50]), frame(spark, clean[:180] + toxic[50:70]), 0.1)
    got = {r.doc_id: r.score for r in toxicity.score(frame(spark, clean[180:] + toxic[70:] + [None, ""]), model).collect()}
    assert all(got[i] < 0.5 for i in range(60)) and all(got[i] >= 0.5 for i in range(60, 70))
    assert got[70] == got[71] < 0.5


def test_fingerprint_likeness_and_radius_search(spark):
    texts = made_up(11, 12, ["ka", "lo", "mi", "ne", "su", "tor"])
    texts += [t + " end" for t in texts] + ODD
    got = {r.doc_id: r.fingerprint for r in fingerprints.fingerprints(frame(spark, texts), ["doc_id"]).collect()}
    assert len(got) == len(texts) and got[24] == got[25] and got[27] == got[33]
    values = sorted(set(got.values()))
    near = {(a, b) for a in values for b in values if a < b and (int(a, 16) ^ int(b, 16)).bit_count() <= 12}
    pairs = fingerprints.near_fingerprints(spark.createDataFrame([(v,) for v in got.values()], "fingerprint string"), 12)
    assert {(r.a, r.b) for r in pairs.collect()} == near and near


def test_rates_reach_the_target_shares(spark):
    kinds = {"north": ["sk", "jo", "rn", "ve"], "south": ["la", "mo", "ci", "za"]}
    texts = made_up(12, 60, kinds["north"]) + made_up(13, 20, kinds["south"])
    labelled = spark.createDataFrame([(t, "north" if i < 60 else "south") for i, t in enumerate(texts)] + [("x", None), (None, "north")], "text string, domain string")
    docs = frame(spark, texts + [None, ""])
    rated = mixing.rates(docs, labelled, {"north": 0.5, "south": 0.5}, ["doc_id"]).cache()
    totals = rated.agg(F.sum(F.col("tokens") * F.col("rate") * F.col("p0")), F.sum(F.col("tokens") * F.col("rate") * F.col("p1"))).first()
    assert totals[0] == pytest.approx(totals[1], rel=0.01) and rated.agg(F.min("rate")).first()[0] >= 0
    mixed = mixing.mixed(docs, rated, "doc_id")
    assert mixed.columns == docs.columns and mixed.select("doc_id").distinct().count() >= 80


def test_near_duplicate_groups_broadcast_no_table(spark, monkeypatch, capsys):
    """Tables that grow with the documents would fill the driver's memory."""
    write = components.saved

    def explained(df, name):
        df.explain()
        return write(df, name)

    monkeypatch.setattr(components, "saved", explained)
    simhash_groups.near_duplicate_groups(frame(spark, made_up(60, 30, ["ra", "to", "ni"]) * 2)).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin" in plans and "Broadcast" not in plans


def test_marked_texts_are_drawn_once_and_only_if_marked(spark):
    docs = frame(spark, ["a b", "a b", "c", None, "d", "c"])
    marks = spark.createDataFrame([(0,), (1,), (2,), (3,), (7,)], "doc_id long")
    assert sorted(r.doc_id for r in toxicity.marked_texts(docs, marks).collect()) == [0, 2]

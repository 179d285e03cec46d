"""Token totals, URL rules and vector search on small made-up tables."""

import numpy as np

from mercato.llm import url_rules, vector_lists
from mercato.llm.token_rollup import TokenRollup

CHANGES = "source string, lang string, tokenizer string, change string, n_tokens long, old_tokens long"


def test_totals_follow_changes_and_a_repeated_batch_counts_once(spark, scratch):
    rollup = TokenRollup(spark, scratch)
    first = [("s", "en", "v1", "insert", 10, None), ("s", "en", "v1", "insert", 5, None), (None, None, "v1", "insert", None, None), ("t", "de", "v1", "insert", 7, None)]
    second = [("s", "en", "v1", "revise", 12, 10), ("t", "de", "v1", "delete", 7, None)]
    assert rollup.apply("1", spark.createDataFrame(first, CHANGES))
    assert rollup.apply("2", spark.createDataFrame(second, CHANGES))
    assert not rollup.apply("2", spark.createDataFrame(second, CHANGES))
    assert rollup.apply("3", spark.createDataFrame([], CHANGES))
    got = {(r.source, r.lang, r.tokenizer): (r.texts, r.tokens) for r in rollup.totals().collect()}
    assert got == {("s", "en", "v1"): (2, 17), (None, None, "v1"): (1, 0)}


def test_longest_rule_of_a_host_or_its_parents_wins(spark, monkeypatch):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.net", "/en/ads/", "block"), ("ample.net", "/", "allow")]
    urls = {
        "http://Shop.Example.NET/en/x?y#z": ("shop.example.net", "/en/x", "example.net/en/", "allow"),
        "https://example.net/en/ads/1": ("example.net", "/en/ads/1", "example.net/en/ads/", "block"),
        "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
        "https://a.ample.net/": ("a.ample.net", "/", "ample.net/", "allow"),
        "https://example.org/en/": ("example.org", "/en/", None, "allow"),
        "https://example.net?q=/en/": ("example.net", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = spark.createDataFrame([(u, "kept") for u in [*urls, None]], "url string, extra string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for at_once in (100, 1):  # all rules in one sweep, and one sweep for each
        monkeypatch.setattr(url_rules, "RULES_AT_ONCE", at_once)
        got = url_rules.judge(pages, table).collect()
        assert len(got) == len(urls) + 1
        for r in got:
            assert (r.host, r.path, r.rule, r.verdict) == urls[r.url], r.url


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(1)
    x = np.round(rng.normal(size=(1500, 8)), 3)
    x[100:400] = x[100]  # a large group of equal vectors
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(9001, None), (9002, [0.0] * 8), (9003, [float("nan")] * 8), (9004, [None] * 8), (9005, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in vector_lists.nearest(table, table.filter("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for i in range(0, 1500, 50):
        cosine = np.round(unit @ unit[i], 12)
        cosine[i] = -2
        hits += len(set(np.argsort(-cosine, kind="stable")[:5].tolist()) & set(got[i]))
    assert set(got) == set(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert got[150] == [100, 101, 102, 103, 104]
    assert vector_lists.nearest(table.limit(0), table.limit(0)).count() == 0


def test_recall_holds_with_over_a_thousand_lists(spark, monkeypatch):
    x = np.random.default_rng(2).normal(size=(20_000, 64))
    fit = vector_lists.fit
    monkeypatch.setattr(vector_lists, "fit", lambda vectors, vector: fit(vectors, vector, list_size=16))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert len(vector_lists.fit(table, "embedding").centroids) >= 1000
    got = {}
    for r in vector_lists.nearest(table, table.filter("vec_id % 100 = 0")).collect():
        got.setdefault(r.query_id, set()).add(r.vec_id)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = sum(len(got[i] & set(np.argsort(-(unit @ unit[i]))[1:6].tolist())) for i in range(0, 20_000, 100))
    assert hits >= 0.9 * 1000, hits


def test_very_long_and_very_short_parallel_vectors_are_nearest(spark):
    x = np.random.default_rng(3).normal(size=(300, 6))
    x[7], x[8] = x[0] * 1e200, x[0] * 1e-200
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = vector_lists.nearest(table, table.filter("vec_id IN (0, 7)")).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r.vec_id, round(r.score, 12)) for r in got if r["rank"] <= 2] == [(0, 7, 1.0), (0, 8, 1.0), (7, 0, 1.0), (7, 8, 1.0)]


def test_hosts_with_commas_and_ties_between_rules(spark, monkeypatch):
    rules = [("net", "/abcd", "block"), ("a.net", "/ab", "allow"), ("a.net", "/ab", "block")]
    pages = spark.createDataFrame([("http://net,a/abcd",), ("http://a.net/abcde",)], "url string")
    for at_once in (100, 1):
        monkeypatch.setattr(url_rules, "RULES_AT_ONCE", at_once)
        got = {r.url: (r.rule, r.verdict) for r in url_rules.judge(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()}
        assert got == {"http://net,a/abcd": (None, "allow"), "http://a.net/abcde": ("a.net/ab", "block")}

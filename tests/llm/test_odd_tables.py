"""Empty tables and clashing column names for every corpus operator that meets them."""

from pyspark.sql import functions as F

from mercato.llm import bloom_lm, bpe, fingerprints, language, mixing, simhash_groups, toxicity, url_rules
from mercato.llm.token_rollup import count_tokens
from tests.llm.test_text_operators import frame, made_up, vocabulary


def test_empty_tables_give_empty_results(spark):
    none = frame(spark, ["a"]).limit(0)
    labelled = none.withColumn("domain", F.lit("north"))
    assert simhash_groups.near_duplicate_groups(none).count() == 0
    assert fingerprints.fingerprints(none, ["doc_id"]).count() == 0
    assert mixing.rates(none, labelled, {"north": 1.0}, ["doc_id"]).count() == 0
    model, rare = bloom_lm.train(none)
    assert model.tokens == 0 and bloom_lm.score(none, model, rare, F.struct("doc_id")).count() == 0
    assert language.identify(none, language.fit(none.withColumn("lang", F.lit("north")))).count() == 0
    assert toxicity.score(none, toxicity.fit(none, none, 0.1)).count() == 0


def test_models_without_training_texts_still_answer(spark):
    docs, none = frame(spark, ["some words", None]), frame(spark, ["a"]).limit(0)
    languages = language.identify(docs, language.fit(none.withColumn("lang", F.lit("north")))).collect()
    assert {(r.lang_pred, r.accepted) for r in languages} == {("und", False)}
    assert {round(r.score, 6) for r in toxicity.score(docs, toxicity.fit(none, docs, 0.1)).collect()} == {0.1}
    model, rare = bloom_lm.train(none)
    scored = bloom_lm.score(docs, model, rare, F.struct("doc_id")).collect()
    assert {(r.doc_id, r.n_tokens, r.n_known) for r in scored} == {(0, 3, 0), (1, 1, 0)}


def test_results_replace_columns_of_the_same_name(spark):
    texts = made_up(21, 8, ["ra", "to", "ni"])
    docs = frame(spark, texts).select("*", *(F.lit("old").alias(c) for c in ("score", "lang_pred", "Accepted", "n_tokens", "ids", "copies", "key", "rated")))
    scored = toxicity.score(docs, toxicity.fit(docs, docs, 0.1))
    assert dict(scored.dtypes)["score"] == "double" and scored.first().lang_pred == "old"
    judged = language.identify(docs, language.fit(docs.withColumn("lang", F.lit("north")))).first()
    assert (judged.lang_pred, judged.accepted, judged.ids) == ("north", True, "old")
    assert count_tokens(docs, vocabulary()).agg(F.min("n_tokens")).first()[0] > 0
    assert dict(bpe.encode(docs, vocabulary()).dtypes)["ids"] == "array<int>"
    mixed = mixing.mixed(docs, docs.select("doc_id", F.lit(2.0).alias("rate")), "doc_id")
    assert mixed.columns == docs.columns and mixed.count() == 2 * len(texts)
    pages = spark.createDataFrame([("https://a.net/x", "old", "old", "old")], "url string, host string, key string, length string")
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    assert url_rules.judge(pages, rules).first().asDict() == {
        "url": "https://a.net/x", "key": "old", "length": "old", "host": "a.net", "path": "/x", "rule": "net/", "verdict": "block"
    }


def test_copies_of_a_text_are_drawn_once(spark):
    # "grubble" stands for an insult; it is made up for the test.
    toxic = [t + " you grubbler" for t in made_up(22, 40, ["ra", "to", "ni", "se"])]
    copied = made_up(23, 1, ["mo", "ka"])[0]
    clean = made_up(24, 200, ["ra", "to", "ni", "se"])
    model = toxicity.fit(frame(spark, toxic + [copied + " grubble"] * 400), frame(spark, clean + toxic[:20]), 0.1)
    got = {r.doc_id: r.score for r in toxicity.score(frame(spark, [copied, toxic[30]]), model).collect()}
    assert got[0] < 0.5 <= got[1]


def test_a_language_of_copies_of_one_text_is_learned(spark):
    """Both languages are made up; one has a single text, more often than texts are drawn."""
    copied, others = made_up(31, 1, ["xu", "zy", "qo"])[0], made_up(32, 60, ["ra", "to", "ni", "se"])
    rows = [(copied, "south")] * 900 + [(t, "north") for t in others]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), texts_per_language=40)
    judged = language.identify(frame(spark, [copied, others[0]]), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in judged] == ["south", "north"]

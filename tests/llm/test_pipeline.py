"""The corpus pipeline, stage by stage, on documents made up for the test."""

import random

import corpus_pipeline
from mercato.llm import queries
from tests.llm.test_text_operators import made_up, vocabulary

SYLLABLES = {"en": ["th", "er", "on", "ing"], "de": ["sch", "ung", "ei", "ch"], "fr": ["eau", "oi", "qu", "é"], "es": ["ción", "ll", "ñ", "os"]}
DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, score string, doc string, place string"


def test_every_stage_acts_and_keeps_clean_documents(spark, scratch):
    vocabulary()
    rows, toxic = [], []

    def add(text, lang, doc_id=None):
        rows.append((doc_id, text, lang, None, None, "kept", "kept", "kept"))

    for i, (lang, syllables) in enumerate(SYLLABLES.items()):
        for j, text in enumerate(made_up(30 + i, 90, syllables)):
            if j % 9 == 0:  # "grubble" stands for an insult.
                toxic.append(len(rows))
                text += " you grubbler"
            add(text, lang, len(rows))
    clean = len(rows) - len(toxic)
    words = made_up(40, 1, SYLLABLES["en"])[0].split() * 20
    for i in range(12):  # near copies; two share an id, two have none
        copy = list(words)
        copy[random.Random(i).randrange(len(copy))] = "changed"
        add(" ".join(copy), "en", {0: 1000, 1: 1000, 2: None, 3: None}.get(i, 1000 + i))
    add(made_up(41, 1, SYLLABLES["de"])[0], None)  # clean, without an id or a language
    for text in (None, "", "123 !", "привет как дела сегодня"):
        add(text, None, len(rows) + 5000)
    documents = spark.createDataFrame(rows, DOCUMENT).repartition(5)
    documents.write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i in toxic)) for i in range(clean + len(toxic))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, scratch)
        assert name == "encoding" or result.schema.simpleString() == documents.schema.simpleString()
        result.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        left[name] = docs.count()
        if name == "language":
            assert docs.filter("lang IS NULL").count() == 0 and docs.filter("score = 'kept' AND doc = 'kept'").count() == left[name]
        if name == "near-duplicates":
            assert docs.filter("doc_id = 1000").count() == 1 and docs.filter("doc_id IS NULL").count() == 1
    assert left["language"] == len(rows) - 4
    assert left["toxicity"] == clean + 13
    assert left["near-duplicates"] == clean + 2
    assert left["mixing"] >= clean + 2 and docs.select("doc_id").distinct().count() == clean + 2
    assert docs.filter("size(ids) = 0").count() == 0
    assert set(queries.LANGUAGE_SHARES) == set(SYLLABLES)


def test_unique_documents_stay_when_files_are_cut_otherwise(spark, scratch):
    texts = made_up(50, 40, SYLLABLES["en"])
    rows = [(i, t) for i, t in enumerate(texts + texts[:20])]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(6).write.parquet(scratch)
    kept = corpus_pipeline.one_of_each_group(spark, spark.read.parquet(scratch), scratch)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        assert sorted(r.doc_id for r in kept.collect()) == list(range(40))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)

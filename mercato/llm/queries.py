"""The corpus operators applied to whole tables of a folder, one function for each result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import bloom_lm, bpe, decontamination, language, mixing, resampling, simhash_groups, toxicity, url_rules, vector_lists
from mercato.llm.common import fold, read_table

#: Share of tokens that each language should have in a mixed corpus.
LANGUAGE_SHARES = {"en": 0.55, "de": 0.16, "fr": 0.16, "es": 0.13}
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def vocabulary_path() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of each document, and digests of its ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _digests(bpe.decode(bpe.encode(docs, vocabulary_path(), keep_text=False), vocabulary_path()))


def _digests(coded: DataFrame) -> DataFrame:
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document should occur for the languages to reach their target shares."""
    docs = read_table(spark, folder, "documents")
    labelled = docs.select("text", F.col("lang").alias("domain"))
    return mixing.rates(docs, labelled, LANGUAGE_SHARES, ["doc_id"])


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.Classifier:
    """A classifier learned from four fifths of the documents; the others are held out."""
    docs = read_table(spark, folder, "documents").filter(fold("doc_id", 5) != 0).select("doc_id", "text")
    labels = read_table(spark, folder, "labels").filter(fold("doc_id", 5) != 0)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return toxicity.fit(toxicity.marked_texts(docs, labels.filter("toxic = 1")), docs, prior)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, and whether it was held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "text")
    scored = toxicity.score(docs, toxicity_model(spark, folder))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def language_model(spark: SparkSession, folder: str) -> language.Centroids:
    """Language centroids learned from two thirds of the documents; the others are held out."""
    return language.fit(read_table(spark, folder, "documents").filter(fold("doc_id", 3) != 1))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document, and whether it was held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "text")
    return language.identify(docs, language_model(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest other vectors of every vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings").select("vec_id", "embedding")
    return vector_lists.nearest(vectors, vectors.filter("vec_id % 50 = 0"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge(pages, rules).drop("url")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of each document under a model of nine tenths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model, rare = bloom_lm.train(docs.filter(fold("doc_id", 10) != 0))
    key = F.struct("doc_id", (fold("doc_id", 10) == 0).alias("held_out"))
    return bloom_lm.score(docs, model, rare, key).withColumn("train_tokens", F.lit(model.tokens).cast("long"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the smallest id among those that near links reach."""
    groups = simhash_groups.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """How much each document resembles the benchmark, and the rank of the tenth drawn to resemble it."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    return resampling.resample(docs.select("doc_id", "text"), benchmark)


def documents_holding_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat benchmark items, and a digest of those items' ids."""
    docs, benchmark = read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    found = decontamination.overlaps(docs.select("doc_id", "text"), benchmark)
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["words"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
        "longest",
    )

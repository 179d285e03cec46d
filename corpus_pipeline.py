"""Prepares a text corpus for training: language, toxicity, near-duplicates, mixing, encoding.

STAGES lists the stages in order. Each takes the session, the documents that its predecessor kept
and the folder of the input tables, from which classifiers learn. run() writes each stage's result
to the shared folder and hands it on, so that a failed stage starts from its predecessor's table.

Stages keep a document's row whole, as one value next to what they add, so that no column of the
documents can clash with theirs. Documents without an id are kept like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import bpe, language, mixing, queries, simhash_groups, toxicity
from mercato.llm.common import read_table, saved


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled documents teach; a missing lang is filled in."""
    judged = language.identify(docs.select(F.struct("*").alias("doc"), "text"), queries.language_model(spark, sf_dir))
    named = F.col("doc").withField("lang", F.coalesce("doc.lang", "lang_pred"))
    return judged.filter("accepted").select(named.alias("doc")).select("doc.*")


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below one half for toxicity."""
    scored = toxicity.score(docs.select(F.struct("*").alias("doc"), "text"), queries.toxicity_model(spark, sf_dir))
    return scored.filter("score < 0.5").select("doc.*")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Rows are told apart by a number, as ids may be missing or repeated. The numbers are written with
    the rows, because a second reading may number them otherwise.
    """
    placed = saved(docs.select(F.monotonically_increasing_id().alias("place"), F.struct("*").alias("doc")), "placed")
    own = F.struct(F.col("doc.doc_id").isNull().alias("nameless"), "doc.doc_id", "place")
    rows = placed.select(own.alias("own"), "doc", "doc.text")
    groups = simhash_groups.near_duplicate_groups(rows, "own")
    first = groups.filter("own.place = component_id.place").select("own.place")
    return rows.select("own.place", "doc").join(first.hint("merge"), "place", "left_semi").select("doc.*")


def mixed_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated so that the languages reach their target shares; none is lost."""
    labelled = read_table(spark, sf_dir, "documents").select("text", F.col("lang").alias("domain"))
    return mixing.mixed(docs, mixing.rates(docs, labelled, queries.LANGUAGE_SHARES, ["doc_id"]), "doc_id")


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document."""
    return bpe.encode(docs.select("doc_id", "lang", "source", "text"), queries.vocabulary_path(), keep_text=False)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near-duplicates", one_of_each_group),
    ("mixing", mixed_languages),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the corpus that all stages leave of the documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name)
    return docs

"""Reviews judged for Silver, one valid row per review and order and every other row with its reason, and their words."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mercato.operators.copies import COPIES, IS_WINNER, RANK, collapse_copies, expand_copies, mark_winners, rank_key
from mercato.operators.rules import first_failure
from mercato.operators.sinks import publish_version
from mercato.plans import silver
from mercato.plans.model import StarModel
from mercato.plans.warehouse import Warehouse
from mercato.sources.shop import Shop

KEY = ("review_id", "order_id")


def judged_reviews(shop: Shop) -> DataFrame:
    """Every review row as given, repeats kept, with the first rule that it fails.

    Of a review's copies the one with a valid score wins, then the latest by creation and by answer.
    Equal rows are judged once and unfolded at the end, so that many copies don't meet in one task.
    """
    columns = shop.shop_reviews.columns
    score = F.col("review_score")
    valid = score.between(1, 5)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    recent = {name: -F.timestamp_diff("MICROSECOND", epoch, F.col(c)) for name, c in (("_created", "review_creation_date"), ("_answered", "review_answer_timestamp"))}
    copies = collapse_copies(shop.shop_reviews, columns).withColumns(recent)
    order = [*recent, "review_score", "review_comment_title", "review_comment_message"]
    marked = mark_winners(copies, KEY, rank_key(valid, order)).drop(RANK, *recent)
    # An order id may be valid under one date and quarantined under another.
    parents = silver.order_winners(shop).groupBy("order_id").agg(F.bool_or(F.col(silver.FIRST_REASON).isNull()).alias("_valid_order"))
    met = marked.join(parents, "order_id", "left")
    rules = [
        (~F.col(IS_WINNER) | (F.col("_copy") > 1), "duplicate review"),
        (F.col("_valid_order").isNull(), "unknown order"),
        (~F.col("_valid_order"), "parent order quarantined"),
        (~F.coalesce(valid, F.lit(False)), "invalid review_score"),
    ]
    return expand_copies(met, COPIES).select(*columns, first_failure(rules).alias("failure_reason"))


def build_reviews(shop: Shop, wh: Warehouse) -> None:
    """Write the valid reviews to Silver and the others, with their reason, to the reviews' Quarantine."""
    judged = judged_reviews(shop).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_version(judged.where("failure_reason IS NULL").drop("failure_reason"), wh.path("silver_reviews"), KEY)
        publish_version(judged.where("failure_reason IS NOT NULL"), wh.path("quarantined_reviews"), KEY)
    finally:
        judged.unpersist()


def words(text: str) -> Column:
    """The different words of a text: its longest runs of letters, lower-cased."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(r"(\p{L}+)")))


def complaint_words(model: StarModel, valid_reviews: DataFrame, words_shown: int = 10) -> DataFrame:
    """The words that mark low scores (1 or 2) in each category, by how many more low reviews hold them than expected.

    Expected is the category's share of low reviews. A review counts once in each category of its
    order's Revenue items, and a word once in a review. Reviews without words don't count.
    """
    held = F.array_union(words("review_comment_title"), words("review_comment_message"))
    told = valid_reviews.select("order_id", (F.col("review_score") <= 2).cast("long").alias("_low"), held.alias("_words")).where(F.size("_words") > 0)
    met = told.join(model.revenue_items.select("order_id", "product_category").distinct(), "order_id")
    totals = met.groupBy("product_category").agg(F.count(F.lit(1)).alias("_all"), F.sum("_low").alias("_all_low"))
    counts = met.select("product_category", "_low", F.explode("_words").alias("word")).groupBy("product_category", "word")
    counts = counts.agg(F.count(F.lit(1)).alias("reviews"), F.sum("_low").alias("low_reviews")).join(totals, "product_category")
    # The excess times all reviews is a whole number, so that equal ones compare as equal.
    whole = [F.col(c).cast("decimal(18,0)") for c in ("low_reviews", "_all", "reviews", "_all_low")]
    scaled = counts.withColumn("_excess", whole[0] * whole[1] - whole[2] * whole[3]).where("_excess > 0")
    place = F.row_number().over(Window.partitionBy("product_category").orderBy(F.desc("_excess"), "word"))
    return scaled.withColumn("word_rank", place).where(F.col("word_rank") <= words_shown).select(
        "product_category",
        "word_rank",
        "word",
        "reviews",
        "low_reviews",
        (F.col("low_reviews") - F.col("reviews") * F.col("_all_low") / F.col("_all")).alias("excess"),
    )

"""Products bought by the same customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.plans.model import StarModel

#: Products of one customer that a join task compares with as many others.
BLOCK = 256


def also_bought(model: StarModel, customers: DataFrame, companions: int = 5, block: int = BLOCK) -> DataFrame:
    """For each product, the others that most of its customers also bought in the range.

    A customer who bought very many products is cut into blocks of them, and each pair of blocks is
    joined on its own, so that one customer's pairs spread over tasks. Each pair is counted once and
    then read from both sides.
    """
    people = customers.select("customer_id", "customer_unique_id")
    bought = model.revenue_sales.select("customer_id", "product_id").distinct().join(people, "customer_id")
    bought = bought.select(F.col("customer_unique_id").alias("customer"), F.col("product_id").alias("product")).distinct()
    sizes = bought.groupBy("customer").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    dealt = bought.join(sizes.where("n > 1"), "customer").withColumn("own", F.pmod(F.xxhash64("product"), "blocks").cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "customer", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "product"
    )
    a, b = met.alias("a"), met.alias("b")
    once = (F.col("a.product") < F.col("b.product")) & ((F.col("a.own") != F.col("b.own")) | (F.col("a.low") == F.col("a.high")))
    same = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("customer", "low", "high")]
    pairs = a.join(b, [*same, once]).groupBy(F.col("a.product").alias("one"), F.col("b.product").alias("two")).agg(F.count(F.lit(1)).alias("shared"))
    sides = F.explode(F.array(F.struct(F.col("one").alias("of"), F.col("two").alias("with")), F.struct(F.col("two").alias("of"), F.col("one").alias("with"))))
    both = pairs.select("shared", sides.alias("s")).select("shared", "s.of", "s.with")
    best = Window.partitionBy("of").orderBy(F.desc("shared"), "with")
    ranked = both.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= companions)
    buyers = bought.groupBy(F.col("product").alias("of")).agg(F.count(F.lit(1)).alias("buyers"))
    return ranked.join(buyers, "of").select(
        F.col("of").alias("product_id"),
        F.col("rank").cast("int").alias("companion_rank"),
        F.col("with").alias("companion_id"),
        F.col("shared").alias("shared_customers"),
        (F.col("shared") / F.col("buyers")).alias("share"),
    )

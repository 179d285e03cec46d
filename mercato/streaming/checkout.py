"""Score each new order for Late Delivery once, by the first committed load that makes it valid.

Loads arrive as three streams: landed orders, landed items, and the manifest rows that commit them. A run
takes in the manifest rows first and the landed rows after them. A load's landed rows arrive before its
manifest rows, so every load that is then scored is complete, however the streams are cut into
batches. Each step goes on from its own checkpoint, and a repeated batch of scores overwrites itself.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.operators.sinks import on_dates, read_table
from mercato.plans import silver
from mercato.plans.features import known_at_checkout, numeric
from mercato.sources.shop import TABLE_SCHEMAS, Shop

SCORE = "business_date date, order_id string, scored_load timestamp, probability double"
KEY = ["business_date", "order_id"]
LOAD = ["_business_date", "_loaded_at"]


class CheckoutScores:
    """Scores under one path, given by a stored model.

    shop: gives the catalog and the customers; its landed tables aren't read.
    """

    def __init__(self, shop: Shop, model_path: str, path: str):
        self.shop, self.path = shop, path
        self.spark = shop.catalog_loads.sparkSession
        self.model = PipelineModel.load(model_path)

    def follow(self, landed_orders: DataFrame, landed_order_items: DataFrame, manifest: DataFrame) -> None:
        """Score what the streams hold by now, from where the last run stopped."""
        self._take_in(manifest.select(*LOAD), "commits")
        self._take_in(landed_orders, "landed_orders")
        self._take_in(landed_order_items, "landed_order_items")
        # All commits taken in so far make up one batch, so that the first load of an order is among them.
        commits = self.spark.readStream.schema(self._schema(manifest.select(*LOAD).schema)).parquet(f"{self.path}/commits")
        self._run(commits.writeStream.foreachBatch(self.score), "scores")

    def _run(self, writer, step: str) -> None:
        writer.option("checkpointLocation", f"{self.path}/checkpoints/{step}").trigger(availableNow=True).start().awaitTermination()

    def _take_in(self, stream: DataFrame, table: str) -> None:
        rows = stream.withColumn("_month", F.date_format("_business_date", "yyyy-MM"))
        self._run(rows.writeStream.format("parquet").partitionBy("_month").option("path", f"{self.path}/{table}"), table)

    @staticmethod
    def _schema(schema: T.StructType) -> T.StructType:
        return T.StructType([*schema.fields, T.StructField("_month", T.StringType())])

    def _landed(self, table: str, dates: list) -> DataFrame:
        """Landed rows of some dates; only the files of their months are read."""
        rows = read_table(self.spark, f"{self.path}/{table}", self._schema(TABLE_SCHEMAS[table]))
        months = sorted({f"{d:%Y-%m}" for d in dates})
        return rows.where(F.col("_month").isin(*months) & on_dates("_business_date", dates)).drop("_month")

    def score(self, commits: DataFrame, batch_id: int) -> None:
        """Score the orders that the committed loads hold and no earlier batch has scored."""
        loads = commits.select(*LOAD).distinct()
        dates = [r[0] for r in loads.select("_business_date").distinct().collect()]
        landed = {t: self._landed(t, dates) for t in ("landed_orders", "landed_order_items")}
        shop = self.shop.with_tables(shop_loads=loads, **landed)
        winners = silver.order_winners(shop, every_load=True)
        scored = self._scores().where((F.col("_batch") < batch_id) & on_dates("business_date", dates))
        valid = silver.valid_only(winners).join(scored, KEY, "left_anti")
        first = valid.groupBy(*KEY).agg(F.min("loaded_at").alias("loaded_at"))
        key = [*KEY, "loaded_at"]
        items = silver.silver_order_items_from(silver.valid_only(silver.item_winners(shop, orders=winners, every_load=True)), "loaded_at")
        known = known_at_checkout(valid.join(first, key, "left_semi"), items, self.shop.shop_customers, key)
        judged = self.model.transform(numeric(known.withColumn("label", F.lit(None).cast("boolean"))))
        judged.select(
            *KEY, F.col("loaded_at").alias("scored_load"), vector_to_array("probability")[1].cast("double").alias("probability")
        ).write.mode("overwrite").parquet(f"{self.path}/scores/_batch={batch_id}")

    def _scores(self) -> DataFrame:
        schema = T.StructType([*T.StructType.fromDDL(SCORE).fields, T.StructField("_batch", T.LongType())])
        return read_table(self.spark, f"{self.path}/scores", schema)

    def read(self) -> DataFrame:
        """Every score given so far."""
        return self._scores().drop("_batch")

"""Maintain the newest committed landed row per order from two file streams.

Landed rows and manifest rows arrive independently and in any order. One query writes both to a table
of arrivals, by month and batch, and releases a landed row as soon as both it and a manifest row
committing its load have arrived, whichever came first. It keeps no state: what waits for its commit
waits in the table, of which a batch reads only the months that it touches. A repeated batch overwrites
itself. A second query keeps per-order state with a streaming aggregation: the best row under the
newest-load ordering (see ``mercato.plans.silver.best_row_per_order``). Both queries checkpoint, so a
restart resumes without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.plans.silver import best_row_per_order
from mercato.streaming.changes import Changes

LOAD = ["_business_date", "_loaded_at"]
LATEST = "order_id string, business_date date, loaded_at timestamp, customer_id string, order_status string, order_purchase_timestamp string"


def release_batch(arrived: DataFrame, batch_id: int) -> DataFrame:
    """Landed rows that a batch makes visible.

    arrived: rows so far with their `_batch`, at least those of the dates that the batch holds;
    `_commit` marks manifest rows. A batch releases its own rows of committed loads, and earlier
    rows of loads first committed now.

    There is one commit for each load, however many rows it has, so commits are broadcast and landed rows stay where they are.
    """
    commits = arrived.where("_commit").groupBy(*LOAD).agg(F.min("_batch").alias("_first"))
    new = commits.where(F.col("_first") == batch_id).drop("_first")
    rows = arrived.where("NOT _commit")
    own = rows.where(F.col("_batch") == batch_id).join(F.broadcast(commits), LOAD, "left_semi")
    earlier = rows.where(F.col("_batch") < batch_id).join(F.broadcast(new), LOAD, "left_semi")
    return own.unionByName(earlier).drop("_commit", "_batch", "_month")


def start_release(landed: DataFrame, manifest: DataFrame, arrived_path: str, released_path: str, checkpoint: str):
    """Query 1: both streams to a table of arrivals, and committed landed rows to another."""
    commits = manifest.select(*LOAD, F.lit(True).alias("_commit"))
    both = landed.withColumn("_commit", F.lit(False)).unionByName(commits, allowMissingColumns=True)
    added = [T.StructField("_month", T.StringType()), T.StructField("_batch", T.LongType())]
    schema = T.StructType([*both.schema.fields, *added])

    def handle(batch: DataFrame, batch_id: int) -> None:
        month = F.date_format("_business_date", "yyyy-MM").alias("_month")
        rows = batch.select("*", month, F.lit(batch_id).cast("long").alias("_batch")).sortWithinPartitions("_month", "_commit", "_business_date")
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_month", "_batch").parquet(arrived_path)
        months = [r[0] for r in batch.select(month).distinct().collect()]
        # A commit may be of any row of its month, and of no other.
        read = batch.sparkSession.read.schema(schema).option("basePath", arrived_path)
        arrived = read.parquet(*(f"{arrived_path}/_month={m}" for m in months)) if months else rows
        release_batch(arrived, batch_id).write.mode("overwrite").parquet(f"{released_path}/_batch={batch_id}")

    return both.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_latest(released: DataFrame, updates_path: str, checkpoint: str):
    """Query 2: per-order state as a streaming aggregation; the orders that a batch changed are kept."""
    changes = Changes(released.sparkSession, updates_path, LATEST, ["order_id"])
    stream = best_row_per_order(released).writeStream.outputMode("update").foreachBatch(changes.add)
    return stream.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_latest(spark: SparkSession, updates_path: str) -> DataFrame:
    """Every order's newest row."""
    return Changes(spark, updates_path, LATEST, ["order_id"]).newest()

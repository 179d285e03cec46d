"""Land a stream of files into an append-only landed table, committing each micro-batch.

Each micro-batch gets one load instant. Its rows are written first, then one manifest row
per business date it touched (or one per batch for undated sources) with the count
landed. Both writes go to folders keyed by the batch id and replace what is there, so a
batch replayed after a failure or restart overwrites its own earlier attempt instead of
landing twice; the checkpoint makes a restarted query resume after the last committed
batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH_COLUMN = "_batch_id"


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")


def land_batch(
    batch: DataFrame,
    batch_id: int,
    landed_path: str,
    manifest_path: str,
    count_key: str,
    date_column: str | None = "_business_date",
) -> None:
    """Land one micro-batch: rows with one new instant, then its manifest row(s)."""
    spark = batch.sparkSession
    instant = spark.range(1).select(F.current_timestamp().alias("t")).first().t
    rows = batch.withColumn("_loaded_at", F.lit(instant).cast("timestamp"))
    rows = rows.persist()
    try:
        _write_batch(rows, landed_path, batch_id)
        if date_column is not None:
            counts = rows.groupBy(date_column).agg(F.count(F.lit(1)).alias("n"))
            manifest = counts.select(
                date_column,
                F.lit(instant).cast("timestamp").alias("_loaded_at"),
                F.create_map(F.lit(count_key), F.col("n")).alias("row_counts"),
            )
        else:
            manifest = rows.agg(F.count(F.lit(1)).alias("n")).select(
                F.lit(instant).cast("timestamp").alias("_loaded_at"),
                F.create_map(F.lit(count_key), F.col("n")).alias("row_counts"),
            )
        _write_batch(manifest, manifest_path, batch_id)
    finally:
        rows.unpersist()


def start_landing(
    stream: DataFrame,
    landed_path: str,
    manifest_path: str,
    checkpoint: str,
    count_key: str,
    date_column: str | None = "_business_date",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    available_now: bool = True,
):
    """Start the landing query; `prepare` shapes each batch before it is landed."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        shaped = prepare(batch) if prepare is not None else batch
        land_batch(shaped, batch_id, landed_path, manifest_path, count_key, date_column)

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_landed(spark: SparkSession, landed_path: str, columns) -> DataFrame:
    """The landed rows of all batches, contract columns only."""
    return spark.read.parquet(landed_path).select(*columns)


def reviews_as_text(batch: DataFrame) -> DataFrame:
    """Every review column as text: timestamps 'YYYY-MM-DD HH:MM:SS', scores as digits;
    NULL stays NULL and message text is kept byte for byte."""
    out = []
    for field in batch.schema.fields:
        c = F.col(field.name)
        if field.dataType.typeName() in ("timestamp", "timestamp_ntz"):
            out.append(c.cast("string").substr(1, 19).alias(field.name))
        else:
            out.append(c.cast("string").alias(field.name))
    return batch.select(*out)

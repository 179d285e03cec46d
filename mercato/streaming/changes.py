"""The last value of every key from a stream of changes, in folders that are merged as they pile up.

A streaming aggregation puts out the keys that a batch changed. Each batch is a folder of its own,
and every MERGED folders of one size are merged into the next larger one, which keeps each key's last
change. Readers take the largest folders that make up all batches so far: a number that grows with the
logarithm of the batches, and rows that grow with the keys. A repeated batch writes the same folders again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGED = 8
BATCH = "_batch"


class Changes:
    """Changes to rows with some keys, under one path."""

    def __init__(self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]):
        """schema: the rows' columns and types, as in SQL."""
        self.spark, self.path, self.schema, self.keys = spark, path, T.StructType.fromDDL(schema), list(keys)

    def _folder(self, size: int, first: int) -> str:
        return f"{self.path}/batches={size}/first={first}"

    def _last(self, folders: list[str]) -> DataFrame:
        values = [f for f in self.schema.fieldNames() if f not in self.keys]
        rows = self.spark.read.schema(T.StructType([*self.schema.fields, T.StructField(BATCH, T.LongType())])).parquet(*folders)
        last = rows.groupBy(*self.keys).agg(F.max_by(F.struct(BATCH, *values), BATCH).alias("_v"))
        return last.select(*self.keys, "_v.*").select(*self.schema.fieldNames(), BATCH)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Keep a batch's changes, at most one for each key. Batches are numbered from 0."""
        batch.select(*self.schema.fieldNames(), F.lit(batch_id).cast("long").alias(BATCH)).write.mode("overwrite").parquet(self._folder(1, batch_id))
        size = 1
        while (batch_id + 1) % (size * MERGED) == 0:
            first = batch_id + 1 - size * MERGED
            merged = self._last([self._folder(size, first + i * size) for i in range(MERGED)])
            size *= MERGED
            merged.write.mode("overwrite").parquet(self._folder(size, first))
        self.spark.range(batch_id + 1, batch_id + 2).coalesce(1).write.mode("overwrite").parquet(f"{self.path}-done/batch={batch_id}")

    def newest(self) -> DataFrame:
        """Every key's last change."""
        batches = self.spark.read.schema("id long, batch long").parquet(f"{self.path}-done").agg(F.max("id")).first()[0]
        folders, first, size = [], 0, 1
        while size * MERGED <= batches:
            size *= MERGED
        while first < batches:
            while first + size > batches:
                size //= MERGED
            folders.append(self._folder(size, first))
            first += size
        return self._last(folders).drop(BATCH)

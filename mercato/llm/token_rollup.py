"""Token counts by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes inserts, deletes or revises documents' counts. It is summed into one signed
delta for each group and appended, then committed by one row of a manifest. Totals are the sums of
all committed deltas. A batch id counts once: applying it again changes nothing, and what a failed
or repeated attempt has written is never read.

Null sources, languages and versions are groups of their own; null counts are zero. Applying an
empty batch commits it. Groups whose documents are all deleted leave the totals.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.llm.bpe import _coder, _vocabulary
from mercato.llm.common import other_fields, text_blocks

GROUP = ("source", "lang", "tokenizer")
DELTA = "batch string, attempt string, source string, lang string, tokenizer string, texts long, tokens long"
COMMIT = "batch string, attempt string, committed timestamp"


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """The rows, their text left out, with the n_tokens of each whole text (in place of an older column)."""
    shared = _vocabulary(docs, vocabulary)
    kept = other_fields(docs, text, "n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = _coder(shared)
        for part, texts in text_blocks(batches, text):
            counts = pa.array(coder.encode(texts)[1].astype(np.int64))
            yield pa.RecordBatch.from_arrays([*(part.column(f.name) for f in kept), counts], [*(f.name for f in kept), "n_tokens"])

    return docs.mapInArrow(run, T.StructType([*kept, T.StructField("n_tokens", T.LongType())]))


class TokenRollup:
    """The totals kept in a folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.deltas, self.commits = spark, f"{folder}/deltas", f"{folder}/commits"
        spark.createDataFrame([], DELTA).write.mode("append").parquet(self.deltas)
        spark.createDataFrame([], COMMIT).write.mode("append").parquet(self.commits)

    def _committed(self) -> DataFrame:
        """The first committed attempt of each batch."""
        return self.spark.read.schema(COMMIT).parquet(self.commits).groupBy("batch").agg(F.min_by("attempt", F.struct("committed", "attempt")).alias("attempt"))

    def apply(self, batch: str, changes: DataFrame) -> bool:
        """Add a batch of changes; False if the batch was committed before.

        changes: source, lang, tokenizer, change (insert, delete or revise), n_tokens, and for
        revisions the count it replaces, old_tokens.
        """
        if self._committed().filter(F.col("batch") == batch).count():
            return False
        new, old = F.coalesce("n_tokens", F.lit(0)), F.coalesce("old_tokens", F.lit(0))
        sign = F.when(F.col("change") == "insert", 1).when(F.col("change") == "delete", -1).when(F.col("change") == "revise", 0)
        tokens = F.when(F.col("change") == "revise", new - old).otherwise(sign * new)
        checked = F.when(sign.isNull(), F.raise_error(F.concat(F.lit("unknown change: "), F.coalesce("change", F.lit("null"))))).otherwise(sign)
        summed = changes.groupBy(*GROUP).agg(F.sum(checked.cast("long")).alias("texts"), F.sum(tokens).cast("long").alias("tokens"))
        attempt = uuid.uuid4().hex
        summed.select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), *GROUP, "texts", "tokens").write.mode("append").parquet(self.deltas)
        done = self.spark.range(1).select(F.lit(batch).alias("batch"), F.lit(attempt).alias("attempt"), F.current_timestamp().alias("committed"))
        done.write.mode("append").parquet(self.commits)
        return True

    def totals(self) -> DataFrame:
        """source, lang, tokenizer, texts and tokens of all committed batches."""
        read = self.spark.read.schema(DELTA).parquet(self.deltas).join(self._committed(), ["batch", "attempt"], "left_semi")
        return read.groupBy(*GROUP).agg(F.sum("texts").alias("texts"), F.sum("tokens").alias("tokens")).filter("texts != 0 OR tokens != 0")

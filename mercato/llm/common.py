"""Helpers shared by the corpus operators: text blocks for Python tasks, folds, shared tables."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.session import fresh_dir

BLOCK_CHARS = 500_000


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, chars: int = BLOCK_CHARS) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """Slices of the batches with about so many chars of text each (one row at least), and their texts.

    Null texts come back empty. Slicing bounds the memory that a task needs for the words of a
    block, however long the documents are.
    """
    for batch in batches:
        sizes = [len(b) if (b := v.as_buffer()) else 0 for v in batch.column(column)]
        start = total = 0
        for i, n in enumerate(sizes):
            if total and total + n > chars:
                part = batch.slice(start, i - start)
                yield part, [t or "" for t in part.column(column).to_pylist()]
                start, total = i, 0
            total += n
        if start < batch.num_rows:
            part = batch.slice(start)
            yield part, [t or "" for t in part.column(column).to_pylist()]


def other_fields(df: DataFrame, *names: str) -> list[T.StructField]:
    """The fields of a table without those of the given names, upper and lower case being one."""
    left_out = {n.lower() for n in names}
    return [f for f in df.schema.fields if f.name.lower() not in left_out]


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def saved(df: DataFrame, name: str) -> DataFrame:
    """The rows written as a table in the session's shared folder and read back.

    Cuts the lineage with files that outlive an executor, and keeps column pruning and filters.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")

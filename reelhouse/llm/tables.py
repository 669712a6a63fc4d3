"""Reading the corpus tables, and joins whose small side is checked first."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Rows that a table of a few numbers per row may have to be sent to every task.
_BROADCAST_ROWS = 100_000

# Rows whose texts a task holds as Python objects at once.
_ROWS_AT_ONCE = 500


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches: Spark's hold up to 10,000 texts, of which a task would make copies."""
    for batch in batches:
        for row in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield batch.slice(row, _ROWS_AT_ONCE)


def join_small(rows: DataFrame, small: DataFrame, on: list[str], how: str = "inner") -> DataFrame:
    """Join a written table of a few numbers per row: sent to every task if it is small, shuffled if not."""
    if small.count() <= _BROADCAST_ROWS:
        small = F.broadcast(small)
    return rows.join(small, on, how)


def one_per_id(rows: DataFrame, key: str = "doc_id") -> DataFrame:
    """``rows`` without those that have no id, and with one row for each id: the one with the smallest other values.

    Ids are counted first, without the other columns; only if some repeat are whole rows grouped.
    """
    rows = rows.where(F.col(key).isNotNull())
    if rows.groupBy(key).count().where("count > 1").isEmpty():
        return rows
    others = [c for c in rows.columns if c != key]
    return rows.groupBy(key).agg(F.min(F.struct(*others)).alias("least")).select(key, *(F.col("least")[c].alias(c) for c in others))

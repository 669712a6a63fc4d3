"""Parallel reads of whole relations from a relational database over JDBC.

Each relation is split into key ranges read by separate tasks.  The bounds come
from one small ``min``/``max`` query pushed to the database, so no rows pass
through the driver.  Parallel range reads do not share one snapshot: the
source must be quiet while it is extracted.  Views need a caller-chosen
partition column; relations without a numeric key are read by one task.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Lists the base tables and views of one schema (ANSI information_schema).
LIST_RELATIONS_QUERY = (
    "(SELECT table_name, table_type FROM information_schema.tables "
    "WHERE table_schema = '{schema}') AS relations"
)


def list_relations(spark: SparkSession, url: str, schema: str = "public",
                   properties: Mapping[str, str] | None = None) -> DataFrame:
    """(table_name, table_type) of every table and view in ``schema``."""
    return spark.read.jdbc(url, LIST_RELATIONS_QUERY.format(schema=schema), properties=dict(properties or {}))


def key_bounds(spark: SparkSession, url: str, table: str, key: str,
               properties: Mapping[str, str] | None = None) -> tuple[int | None, int | None]:
    """(min, max) of ``key`` in ``table``, computed by the database."""
    q = f"(SELECT min({key}) AS lo, max({key}) AS hi FROM {table}) AS bounds"
    row = spark.read.jdbc(url, q, properties=dict(properties or {})).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def read_relation(spark: SparkSession, url: str, table: str, key: str | None = None,
                  num_partitions: int = 64, fetch_size: int = 10000,
                  properties: Mapping[str, str] | None = None) -> DataFrame:
    """A whole relation, read in ``num_partitions`` key ranges when ``key`` is given."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    if key is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = key_bounds(spark, url, table, key, props)
    if lo is None:
        return spark.read.jdbc(url, table, properties=props)
    parts = max(1, min(num_partitions, int(hi) - int(lo) + 1))
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=parts, properties=props)


def extract_relations(spark: SparkSession, url: str, keys: Mapping[str, str | None],
                      num_partitions: int = 64, properties: Mapping[str, str] | None = None) -> dict[str, DataFrame]:
    """Every named relation as a lazily read DataFrame (relation -> partition key or None)."""
    return {t: read_relation(spark, url, t, k, num_partitions, properties=properties) for t, k in keys.items()}

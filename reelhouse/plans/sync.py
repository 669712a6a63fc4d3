"""Bringing migrated collections up to date with a changed source.

A second migration would write every document again.  Here the stored
collections are compared with the source, and only documents that were
inserted, updated or removed are written beside them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schema as S
from reelhouse.operators.differences import keyed_changes
from reelhouse.plans.migration import relation_frames
from reelhouse.sources.documents import read_collection, write_changes
from reelhouse.sources.tables import Tables

# What identifies a document: a table's primary key, and the keys of those views whose rows have one.
DOCUMENT_KEYS: dict[str, Sequence[str]] = {
    **{table: next(k for t, k in S.UNIQUE_KEYS if t == table) for table in S.RENTAL_TABLES},
    "customer_list": ("id",),
    "staff_list": ("id",),
    "actor_info": ("actor_id",),
    "sales_by_film_category": ("category",),
    "sales_by_store": ("store_id",),
}


def sync_collections(spark: SparkSession, sources: Mapping[str, DataFrame], target: str,
                     keys: Mapping[str, Sequence[str]] | None = None, parallel: int = 8) -> DataFrame:
    """Make the collections in ``target`` equal ``sources``; return (relation, key, change) per changed document.

    Stored files stay as they are.  A second run finds no change, and one that
    was stopped is completed by running it again: each collection's changes
    take effect at once, when all are written.  ``key`` joins a key's values
    by commas.
    """
    keys = DOCUMENT_KEYS if keys is None else keys

    def sync(name: str) -> DataFrame | None:
        changes = keyed_changes(read_collection(spark, target, name), sources[name], keys[name])
        written = write_changes(changes, target, name, keys[name])
        return written and written.select(
            F.lit(name).alias("relation"), F.concat_ws(",", *(F.col(k).cast("string") for k in keys[name])).alias("key"),
            F.col("_change").alias("change"))

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        changed = [c for c in pool.map(sync, sources) if c is not None]
    none = spark.createDataFrame([], "relation string, key string, change string")
    return reduce(DataFrame.unionByName, changed, none)


def sync_database(spark: SparkSession, source, target: str) -> DataFrame:
    """Bring a finished migration up to date: the tables, and those derived views whose rows have a key.

    Of repeated extract rows the current version is stored once.
    """
    t = Tables.of(spark, source)
    t = t.with_tables(rental=t.current("rental"), payment=t.current("payment"))
    frames = relation_frames(spark, t)
    return sync_collections(spark, {name: frames[name] for name in DOCUMENT_KEYS}, target)

"""Relational-to-document migration.

Every source table and the seven derived views become one collection each.
Tables get their clean-up rule (chosen per table, applied per column type);
views are evaluated over the raw tables and written as frozen copies.  Each
relation is one Spark job that reads, cleans and writes in a single pass and
counts the documents while writing; no row passes through the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse import schema as S
from reelhouse.plans import views
from reelhouse.sources.documents import exists, manifest, migration_start, read_collection, start_migration, write_collection
from reelhouse.sources.store import materialize
from reelhouse.sources.tables import Tables


def dates_to_timestamps(df: DataFrame) -> DataFrame:
    """Every date column becomes a timestamp at midnight."""
    return df.withColumns({
        f.name: F.col(f.name).cast("timestamp_ntz")
        for f in df.schema.fields if isinstance(f.dataType, T.DateType)
    })


def fill_null_timestamps(df: DataFrame, value: str = S.MIGRATION_NULL_TIMESTAMP) -> DataFrame:
    """Every null timestamp becomes ``value``."""
    return df.withColumns({
        f.name: F.coalesce(F.col(f.name), F.lit(value).cast(f.dataType))
        for f in df.schema.fields if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType))
    })


def strip_time_zone(df: DataFrame) -> DataFrame:
    """Zoned timestamps become wall-clock timestamps without a zone (session zone applied)."""
    return df.withColumns({
        f.name: F.col(f.name).cast("timestamp_ntz")
        for f in df.schema.fields if isinstance(f.dataType, T.TimestampType)
    })


# Clean-up applied to each table on its way into the document store.
DEFAULT_CLEANUP: dict[str, Callable[[DataFrame], DataFrame]] = {
    "renter": dates_to_timestamps,
    "rental": fill_null_timestamps,
}

# The derived views that are migrated as frozen copies.
VIEWS: dict[str, Callable] = {
    "customer_list": views.customer_list,
    "staff_list": views.staff_list,
    "film_list": views.film_list,
    "nicer_but_slower_film_list": views.nicer_but_slower_film_list,
    "actor_info": views.actor_info,
    "sales_by_film_category": views.sales_by_film_category,
    "sales_by_store": views.sales_by_store,
}


def list_relations(tables=S.RENTAL_TABLES, view_names=tuple(VIEWS)) -> list[tuple[str, str]]:
    """(relation, kind) for every relation to migrate, tables first."""
    return [(t, "table") for t in tables] + [(v, "view") for v in view_names]


def relation_frames(spark: SparkSession, source, cleanup: Mapping[str, Callable] | None = None) -> dict[str, DataFrame]:
    """The DataFrame written for each relation (lazy; nothing runs yet)."""
    t = Tables.of(spark, source)
    rules = DEFAULT_CLEANUP if cleanup is None else cleanup
    out = {}
    for name, kind in list_relations():
        if kind == "table":
            df = t[name]
            out[name] = rules[name](df) if name in rules else df
        else:
            out[name] = VIEWS[name](spark, t)
    return out


def migrate_database(spark: SparkSession, source, target: str | None = None, overwrite: bool = False,
                     cleanup: Mapping[str, Callable] | None = None, parallel: int = 8) -> DataFrame:
    """Copy every table and view into collections under ``target``; report documents per relation.

    A target holding a finished migration is an error unless ``overwrite``
    (which starts a fresh set of attempts beside the old ones).  An unfinished
    one, an overwrite included, is resumed, redoing only relations that were
    not completely written.  Up to ``parallel`` relations are written at once as
    concurrent Spark jobs, so small relations do not leave the cluster idle.
    Returns (relation, rows, status).
    """
    from reelhouse.session import new_run_dir

    target = target or new_run_dir(spark, "migrate_database")
    started, pending = migration_start(spark, target), unfinished(spark, target)
    if started is None or not pending:
        if exists(spark, target) and not overwrite:
            held = "is not a migration target" if started is None else "already holds a finished migration"
            raise FileExistsError(f"{target} {held}; pass overwrite=True")
        start_migration(spark, target)
        pending = [name for name, _ in list_relations()]
    t = Tables.of(spark, source)
    if {"sales_by_film_category", "sales_by_store"} <= set(pending):
        # Both views add up the same payments: a few rows per copy, for which the two largest tables are read once.
        t = t.with_current(copy_revenue=materialize(t.current("copy_revenue"), "copy-revenue"))
    frames = relation_frames(spark, t, cleanup)
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        list(pool.map(lambda n: write_collection(frames[n], target, n), pending))
    report = manifest(spark, target).groupBy("relation").agg(
        F.max_by("rows", "attempt").alias("rows"), F.max_by("status", "attempt").alias("status"))
    return report.select("relation", F.col("rows").cast("bigint"), "status")


def unfinished(spark: SparkSession, target: str) -> list[str]:
    """Relations that the newest migration into ``target`` has not completely written."""
    written, started = set(), migration_start(spark, target)
    if started is not None:
        done = manifest(spark, target).where(F.col("attempt") >= started)
        written = {r["relation"] for r in done.select("relation").collect()}
    return [name for name, _ in list_relations() if name not in written]


def migrated_tables(spark: SparkSession, target: str) -> Tables:
    """The migrated collections as a :class:`Tables` (read back with their schemas)."""
    frames = {name: read_collection(spark, target, name) for name, _ in list_relations()}
    return Tables(spark, frames=frames)

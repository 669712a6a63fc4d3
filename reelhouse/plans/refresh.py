"""Keeping the two stored sales views up to date as extracts of rentals and payments arrive.

A full recomputation reads every payment ever made.  Here the rentals and
payments taken in so far are kept in ranges of rental_id.  A new extract
rewrites only the ranges it touches, and what these ranges sold before and
after gives the change of every copy's sales: a payment that came before its
rental counts now, and sales of a rental whose newer version names another
copy move there.

Layout::

    <state>/rental, <state>/payment     bucketed tables of all that was taken in
    <state>/views-<tag>/<view>          the views as of one refresh
    <state>/refreshes                   versions of one row: which views are current,
                                        and the table versions they hold

A refresh that was stopped leaves no row in ``refreshes``; the next one takes
in what it had already stored.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions.expressions import MONEY
from reelhouse.operators.rentals import revenue_per_copy
from reelhouse.plans.views import labelled_stores
from reelhouse.schema import TABLE_SCHEMAS
from reelhouse.session import join
from reelhouse.sources import bucketed
from reelhouse.sources.store import materialize, read_parquet, write_parquet
from reelhouse.sources.tables import Tables
from reelhouse.sources.versioned import latest_version_path, next_version_path

# The stored views and what names their rows.
SALES_VIEWS = {"sales_by_store": "store_id", "sales_by_film_category": "category"}


def _sales_changes(spark: SparkSession, state: str, since: dict[str, int]) -> DataFrame:
    """(inventory_id, payments, revenue): how every copy's sales changed since these versions of the tables."""
    old = {name: bucketed.current_buckets(spark, join(state, name), upto=version) for name, version in since.items()}
    new = {name: bucketed.current_buckets(spark, join(state, name)) for name in since}
    changed = {b for name in since for b, path in new[name].items() if old[name].get(b) != path}

    def sales(folders: dict[str, dict[int, str]]) -> DataFrame:
        rows = {}
        for name, schema in ((n, TABLE_SCHEMAS[n]) for n in since):
            paths = [path for b, path in folders[name].items() if b in changed]
            rows[name] = spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
        return revenue_per_copy(rows["payment"], rows["rental"])

    before = sales(old).select("inventory_id", (-F.col("payments")).alias("payments"), (-F.col("revenue")).alias("revenue"))
    return sales(new).unionByName(before).groupBy("inventory_id").agg(
        F.sum("payments").alias("payments"), F.sum("revenue").cast(MONEY).alias("revenue")).where("payments <> 0 OR revenue <> 0")


def _per_view(t: Tables, per_copy: DataFrame) -> dict[str, DataFrame]:
    """Sales of copies summed for the rows of each view."""
    per_copy = per_copy.join(t["inventory"].select("inventory_id", "film_id", "store_id"), "inventory_id")
    per_film = per_copy.groupBy("film_id").agg(F.sum("payments").alias("payments"), F.sum("revenue").alias("revenue")).join(
        t["film"].select("film_id"), "film_id", "left_semi")
    categories = t["film_category"].select("film_id", "category_id").join(
        F.broadcast(t["category"].select("category_id", F.col("name").alias("category"))), "category_id")
    return {"sales_by_store": per_copy, "sales_by_film_category": per_film.join(categories, "film_id")}


def read_sales_view(spark: SparkSession, state: str, name: str) -> DataFrame:
    """A stored view, as of the last finished refresh, with the rows' number of ``payments``."""
    path = latest_version_path(spark, join(state, "refreshes"))
    if path is None:
        raise FileNotFoundError(f"no sales views in {state}")
    return read_parquet(spark, join(state, read_parquet(spark, path).first()["views"], name))


def refresh_sales_views(spark: SparkSession, source, state: str, rentals: DataFrame, payments: DataFrame,
                        width: int = bucketed.DEFAULT_WIDTH) -> DataFrame:
    """Take in new extract rows, write both views anew and return how every row changed.

    ``source`` gives the other tables; they must not have changed since the
    first refresh into ``state``.  Returns (view, name, sales_before,
    sales_after) for rows that exist before or after, with null where a view
    has no such row.  Taking in the same rows again changes nothing.
    """
    t = Tables.of(spark, source)
    last = latest_version_path(spark, join(state, "refreshes"))
    done = read_parquet(spark, last).first().asDict() if last else {"rental": -1, "payment": -1, "views": None}
    bucketed.upsert(spark, join(state, "rental"), rentals, "rental_id", "last_update", width)
    # A payment that names no rental is never a sale.
    bucketed.upsert(spark, join(state, "payment"), payments.where("rental_id IS NOT NULL"), "payment_id", "payment_date", width, "rental_id")
    versions = {name: bucketed.latest_version_number(spark, join(state, name)) for name in ("rental", "payment")}
    changes = materialize(_sales_changes(spark, state, {name: done[name] for name in versions}), "sales-changes")

    views, report = f"views-{uuid.uuid4().hex[:12]}", []
    labels = {"sales_by_store": labelled_stores(t).select("store_id", "store", "manager"), "sales_by_film_category": None}
    for view, change in _per_view(t, changes).items():
        name = SALES_VIEWS[view]
        change = change.select(name, "payments", F.col("revenue").alias("total_sales"))
        stored = read_sales_view(spark, state, view).select(change.columns) if last else change.limit(0)
        rows = stored.unionByName(change).groupBy(name).agg(
            F.sum("payments").alias("payments"), F.sum("total_sales").cast(MONEY).alias("total_sales")).where("payments > 0")
        if labels[view] is not None:
            rows = rows.join(labels[view], name)
        write_parquet(rows, join(state, views, view))
        written = read_parquet(spark, join(state, views, view), rows.schema)
        sides = [side.select(F.lit(label).alias("view"), F.col(name).cast("string").alias("name"), *(
            (F.col("total_sales") if own else F.lit(None)).cast(MONEY).alias(c) for c, own in (("sales_before", old), ("sales_after", not old))))
            for label in [view.removeprefix("sales_by_").removeprefix("film_")] for side, old in ((stored, True), (written, False))]
        report.append(sides[0].unionByName(sides[1]).groupBy("view", "name").agg(
            F.max("sales_before").alias("sales_before"), F.max("sales_after").alias("sales_after")))
    entry = spark.createDataFrame([(versions["rental"], versions["payment"], views)], "rental long, payment long, views string")
    write_parquet(entry, next_version_path(spark, join(state, "refreshes")))
    return report[0].unionByName(report[1])

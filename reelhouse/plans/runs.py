"""The whole job chain: migrate, report, update, purge.

Each step writes its output under one run folder and records completion
there; running the chain again with the same folder skips finished steps, so
a stopped run restarts where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.operators.relational import page_rows
from reelhouse.plans import maintenance, migration, reports
from reelhouse.session import join, new_run_dir
from reelhouse.sources.store import is_complete, materialize, read_parquet, write_parquet
from reelhouse.sources.tables import Tables

SAMPLE_STORE = maintenance.SAMPLE_STORE

# What the reports read of the two large extracts.
REPORTED = {"rental": ["inventory_id", "customer_id"], "payment": ["staff_id", "customer_id", "amount"]}


def report_frames(spark: SparkSession, t: Tables) -> dict[str, DataFrame]:
    """The nine reports over a set of (migrated) tables, lazily."""
    preview = page_rows(t["customer_list"], [F.asc("id")], 0, 10) if "customer_list" in t else \
        reports.customer_preview(spark, t)
    return {
        "catalog_totals": reports.catalog_totals(spark, t),
        "films_per_store": reports.films_per_store(spark, t),
        "top_actors": reports.top_actors(spark, t),
        "revenue_per_staff": reports.revenue_per_staff(spark, t),
        "top_customers_by_rentals": reports.top_customers_by_rentals(spark, t),
        "top_customers_by_spending": reports.top_customers_by_spending(spark, t),
        "most_rented_films": reports.most_rented_films(spark, t),
        "top_categories": reports.top_categories(spark, t),
        "customer_preview": preview,
    }


def with_shared_extracts(t: Tables) -> Tables:
    """``t`` with its current rentals and unique payments written once, for many reports to share.

    Each report would otherwise reduce the two largest tables again (one
    full shuffle each); written once, every later report reads the reduced
    copies.  These hold the columns in :data:`REPORTED` only.
    """
    return t.with_current(**{name: materialize(t.current(name).select(columns), f"reported-{name}") for name, columns in REPORTED.items()})


def print_reports(frames: dict[str, DataFrame], show: bool = True) -> DataFrame:
    """Print each report (they are small by construction) and return (report, rows)."""
    spark = next(iter(frames.values())).sparkSession
    counts = []
    for name, df in frames.items():
        rows = df.collect()
        if show:
            print(f"== {name}")
            df.sparkSession.createDataFrame(rows, df.schema).show(len(rows), truncate=False)
        counts.append((name, len(rows)))
    return spark.createDataFrame(counts, "report string, rows bigint")


def run_reports(spark: SparkSession, source, documents: str | None = None, show: bool = True) -> DataFrame:
    """Migrate ``source`` (unless ``documents`` already holds a migration), run the nine reports
    over the collections and print them.  Returns (report, rows)."""
    if documents is None:
        documents = join(new_run_dir(spark, "run_reports"), "documents")
        migration.migrate_database(spark, source, documents)
    t = with_shared_extracts(migration.migrated_tables(spark, documents))
    return print_reports(report_frames(spark, t), show)


def write_updates(t: Tables, target: str, seed: str = maintenance.DEFAULT_SEED) -> DataFrame:
    """Write staff, store and inventory after rotating passwords and opening a store with all copies.

    Then read them back and write the audit of both changes, before and after,
    as (audit, stage, subject, value, detail); so it tells what was stored.
    """
    new_id, store_after = maintenance.open_store(t["store"], SAMPLE_STORE)
    written = {}
    for name, df in {"staff": maintenance.rotate_staff_passwords(t["staff"], seed), "store": store_after,
                     "inventory": maintenance.transfer_inventory(t["inventory"], new_id)}.items():
        write_parquet(df, join(target, name))
        written[name] = read_parquet(t.spark, join(target, name), df.schema)
    staff_after, store_after, inventory_after = written["staff"], written["store"], written["inventory"]
    pw = maintenance.audit_passwords(t["staff"], staff_after).agg(
        F.count(F.lit(1)).alias("staff"), F.count_if("had_password").alias("had"),
        F.count_if("has_password").alias("has"), F.count_if("changed").alias("changed"))
    pw_rows = pw.select(F.lit("passwords").alias("audit"), F.lit("after").alias("stage"),
                        F.lit("staff").alias("subject"), F.col("changed").cast("bigint").alias("value"),
                        F.concat_ws(" ", F.lit("had"), F.col("had").cast("string"), F.lit("has"),
                                    F.col("has").cast("string"), F.lit("of"), F.col("staff").cast("string"))
                        .alias("detail"))
    store_before = t["store"].withColumn("address", F.lit(None).cast("string"))
    before = maintenance.audit_transfer(store_before, t["inventory"]).withColumn("stage", F.lit("before"))
    after = maintenance.audit_transfer(store_after, inventory_after).withColumn("stage", F.lit("after"))
    tr_rows = before.unionByName(after).select(
        F.lit("transfer").alias("audit"), "stage", F.col("store_id").cast("string").alias("subject"),
        F.col("copies").alias("value"), F.col("status").alias("detail"))
    write_parquet(pw_rows.unionByName(tr_rows), join(target, "audit"))
    return read_parquet(t.spark, join(target, "audit"))


def apply_updates(spark: SparkSession, source, target: str | None = None) -> DataFrame:
    """Rotate passwords, open a store, move all copies to it, write the three tables and audit both."""
    t = Tables.of(spark, source)
    target = target or new_run_dir(spark, "apply_updates")
    return write_updates(t, target)


_STEP_SCHEMA = "step string, detail string, output string"


def _step_output(spark: SparkSession, run_dir: str, step: str) -> str | None:
    """The output folder recorded by a finished step, or None if the step has not finished."""
    marker = join(run_dir, "_steps", step)
    if not is_complete(spark, marker):
        return None
    return spark.read.schema(_STEP_SCHEMA).json(marker).first()["output"]


def _finish(spark: SparkSession, run_dir: str, step: str, detail: str, output: str) -> None:
    spark.createDataFrame([(step, detail, output)], _STEP_SCHEMA).coalesce(1).write.json(
        join(run_dir, "_steps", step))


def end_to_end_run(spark: SparkSession, source, run_dir: str | None = None, show: bool = False) -> DataFrame:
    """Migrate, report, update and purge in order under ``run_dir``; restartable.

    A step that finished is skipped on restart; a step cut short is redone in
    a fresh folder (the migration resumes relation by relation).  Returns
    (step, detail, output) for every finished step.
    """
    run_dir = run_dir or new_run_dir(spark, "end_to_end_run")
    documents = _step_output(spark, run_dir, "migrate")
    if documents is None:
        documents = join(run_dir, "documents")
        if migration.unfinished(spark, documents):
            migration.migrate_database(spark, source, documents)
        _finish(spark, run_dir, "migrate", f"{len(migration.list_relations())} relations", documents)
    migrated = migration.migrated_tables(spark, documents)
    if _step_output(spark, run_dir, "reports") is None:
        counts = print_reports(report_frames(spark, with_shared_extracts(migrated)), show)
        _finish(spark, run_dir, "reports", f"{counts.count()} reports", documents)
    updates = _step_output(spark, run_dir, "updates")
    if updates is None:
        updates = new_folder(run_dir, "updates")
        write_updates(migrated, updates)
        _finish(spark, run_dir, "updates", "staff, store and inventory written", updates)
    updated = migrated.with_tables(**{
        n: read_parquet(spark, join(updates, n)) for n in ("staff", "store", "inventory")})
    if _step_output(spark, run_dir, "purge") is None:
        purge = new_folder(run_dir, "purge")
        counts = maintenance.purge_short_films(spark, updated, purge)
        write_parquet(counts, join(purge, "counts"))
        _finish(spark, run_dir, "purge", "film and rental written", purge)
    return spark.read.schema(_STEP_SCHEMA).json(join(run_dir, "_steps", "*"))


def new_folder(base: str, name: str) -> str:
    """A fresh folder name for one attempt of a step."""
    import uuid

    return join(base, f"{name}-{uuid.uuid4().hex[:8]}")

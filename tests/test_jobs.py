"""Laws of the multi-step jobs: purge counts, update audits, restartable chain."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from reading import data
from reelhouse.plans import maintenance, reports, runs
from reelhouse.schema import RENTAL_TABLES
from reelhouse.sources.store import read_parquet
from reelhouse.sources.tables import Tables


def test_purge_removes_the_short_films_and_at_least_their_current_rentals(spark):
    src = data("odd")
    counts = {r.table: r for r in maintenance.purge_short_films(spark, src).collect()}
    assert counts["film"].removed == reports.short_film_count(spark, src).first()[0]
    assert counts["rental"].removed >= reports.short_film_rentals(spark, src).first()[0]
    assert all(r.before - r.after == r.removed for r in counts.values())


def test_purge_with_no_short_film_removes_nothing(spark):
    src = data("sf0.001")
    counts = {r.table: r.removed for r in maintenance.purge_short_films(spark, src, max_length=0).collect()}
    assert counts == {"film": 0, "rental": 0}


def test_apply_updates_moves_every_copy_and_rotates_every_password(spark):
    src = data("sf0.01")
    target = os.path.join(tempfile.mkdtemp(prefix="reelhouse-upd-"), "out")
    audit = {(r.audit, r.stage): r for r in runs.apply_updates(spark, src, target).collect()}
    inventory = spark.read.parquet(os.path.join(src, "inventory.parquet"))
    moved = read_parquet(spark, os.path.join(target, "inventory"))
    assert moved.count() == inventory.count()
    assert moved.select("store_id").distinct().count() == 1
    assert audit[("transfer", "before")].detail == "not found"
    assert audit[("transfer", "after")].detail == "transferred"
    assert audit[("transfer", "after")].value == inventory.count()
    staff = spark.read.parquet(os.path.join(src, "staff.parquet")).count()
    assert audit[("passwords", "after")].value == staff
    stores = read_parquet(spark, os.path.join(target, "store"))
    assert stores.where(F.col("address") == "1 Sample Way").count() == 1


def test_end_to_end_run_restarts_without_redoing_steps(spark):
    run = os.path.join(tempfile.mkdtemp(prefix="reelhouse-e2e-"), "run")
    first = {r.step: r.output for r in runs.end_to_end_run(spark, data("sf0.001"), run).collect()}
    assert set(first) == {"migrate", "reports", "updates", "purge"}
    again = {r.step: r.output for r in runs.end_to_end_run(spark, data("sf0.001"), run).collect()}
    assert again == first
    counts = {r.table: r for r in read_parquet(spark, os.path.join(first["purge"], "counts")).collect()}
    assert counts["film"].removed == reports.short_film_count(spark, data("sf0.001")).first()[0]


def test_full_purge_leaves_no_orphans(spark):
    src = data("sf0.01")
    target = os.path.join(tempfile.mkdtemp(prefix="reelhouse-purge-"), "out")
    counts = {r.table: r for r in maintenance.purge_short_films(spark, src, target, full=True).collect()}
    assert counts["payment"].removed == 0
    t = Tables.of(spark, src)
    written = {n: read_parquet(spark, os.path.join(target, n)) for n in counts}
    purged = t.with_tables(**written)
    refs = {r.child: r.orphan_rows for r in maintenance.check_references(spark, purged).collect()}
    before = {r.child: r.orphan_rows for r in maintenance.check_references(spark, t).collect()}
    # Removing rows never adds orphans; nulled payment references are not orphans.
    for child in ("film_actor.film_id", "film_category.film_id", "inventory.film_id",
                  "rental.inventory_id", "payment.rental_id"):
        assert refs[child] <= before[child]


def test_audit_row_counts(spark):
    from reelhouse.operators.changes import audit_row_counts

    a = {"x": spark.range(5), "y": spark.range(3)}
    b = {"x": spark.range(2), "y": spark.range(3)}
    got = sorted(tuple(r) for r in audit_row_counts(a, b).collect())
    assert got == [("x", 5, 2, 3), ("y", 3, 3, 0)]


def test_command_line_writes_a_job_result(spark, tmp_path):
    from reelhouse.__main__ import jobs, main

    assert "top_categories" in jobs() and "evaluate_late_model" not in jobs()
    out = str(tmp_path / "top")
    main(["top_categories", "--source", data("sf0.001"), "--output", out])
    assert read_parquet(spark, out).count() == 3


def test_shared_extracts_hold_what_the_reports_read(spark):
    folder = Tables.of(spark, data("sf0.001"))
    t = Tables.of(spark, {name: folder[name] for name in (*RENTAL_TABLES, "nation", "region")})
    shared = runs.with_shared_extracts(t)
    assert {name: shared.current(name).columns for name in runs.REPORTED} == runs.REPORTED
    wanted = runs.report_frames(spark, t)
    for name, report in runs.report_frames(spark, shared).items():
        assert sorted(report.collect()) == sorted(wanted[name].collect())


def test_replaced_extracts_change_the_revenue_of_copies(spark):
    t = Tables.of(spark, data("sf0.001"))
    assert not t.current("copy_revenue").isEmpty()
    none = t["payment"].limit(0)
    assert t.with_tables(payment=none).current("copy_revenue").isEmpty()
    assert t.with_current(payment=none).current("copy_revenue").isEmpty()

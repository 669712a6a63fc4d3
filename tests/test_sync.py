"""Changed documents are found, written beside the stored collections, and read in their place."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reading import data, rows_of
from reelhouse.operators.differences import keyed_changes
from reelhouse.plans.migration import migrate_database, relation_frames
from reelhouse.plans.sync import DOCUMENT_KEYS, sync_collections, sync_database
from reelhouse.sources.documents import read_collection, write_collection
from reelhouse.sources.tables import Tables


def _files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


def test_changes_of_rows(spark):
    columns = "a int, b string, v array<int>"
    stored = spark.createDataFrame([(1, None, [1]), (2, "x", None), (3, "x", [3]), (4, "x", []), (4, "x", []), (5, "x", None)], columns)
    wanted = spark.createDataFrame([(1, None, [2]), (2, "x", None), (4, "x", []), (5, None, None), (6, "x", None), (6, "x", None)], columns)
    found = {(r.a, r.b): (r._change, r.v) for r in keyed_changes(stored, wanted, ["a", "b"]).collect()}
    assert found == {(1, None): ("updated", [2]), (3, "x"): ("removed", None), (4, "x"): ("updated", []),
                     (5, "x"): ("removed", None), (5, None): ("inserted", None), (6, "x"): ("inserted", None)}


def test_rows_are_not_sorted_before_they_move(spark):
    rows = spark.range(20).select("id", F.col("id").cast("string").alias("name"))
    plan = keyed_changes(rows, rows, ["id"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
    assert "Sort" not in plan[plan.index("Exchange"):]


def test_collections_follow_the_source(spark, tmp_path):
    target = str(tmp_path / "docs")
    first = spark.range(20).select("id", F.col("id").cast("string").alias("name"))
    write_collection(first, target, "things")
    before = _files(target)
    versions = [
        first.where("id <> 3").withColumn("name", F.when(F.col("id") != 4, F.col("name"))),
        first.where("id > 1").withColumn("size", F.when(F.col("id") == 7, 1.5)),
        first.where("id < 0").withColumn("size", F.lit(1.5)),
        first.withColumn("size", F.lit(None).cast("double")),
    ]
    changes = []
    for wanted in versions:
        changes.append(sync_collections(spark, {"things": wanted}, target, {"things": ["id"]}).count())
        assert rows_of(read_collection(spark, target, "things")) == rows_of(wanted)
        assert sync_collections(spark, {"things": wanted}, target, {"things": ["id"]}).count() == 0
    assert changes == [2, 5, 18, 20]
    after = _files(target)
    assert all(after[path] == when for path, when in before.items())
    write_collection(read_collection(spark, target, "things"), target, "things")
    assert rows_of(read_collection(spark, target, "things")) == rows_of(versions[-1])


def test_unfinished_changes_are_not_read(spark, tmp_path, monkeypatch):
    target, docs = str(tmp_path / "docs"), spark.range(5)
    write_collection(docs, target, "things")
    with monkeypatch.context() as stopped:
        stopped.setattr("reelhouse.sources.documents._DONE", "-stopped")
        sync_collections(spark, {"things": docs.where("id > 2")}, target, {"things": ["id"]})
    assert read_collection(spark, target, "things").count() == 5
    assert sync_collections(spark, {"things": docs.where("id > 2")}, target, {"things": ["id"]}).count() == 3
    assert read_collection(spark, target, "things").count() == 2


def test_migration_is_brought_up_to_date(spark, tmp_path):
    target, t = str(tmp_path / "docs"), Tables.of(spark, data("odd"))
    migrate_database(spark, t, target)
    changed = t.with_tables(
        film=t["film"].where("film_id % 7 <> 0"), renter=t["renter"].withColumn("email", F.lower("email")))
    assert sync_database(spark, changed, target).count() > 0
    assert sync_database(spark, changed, target).count() == 0
    frames = relation_frames(spark, changed.with_tables(rental=changed.current("rental"), payment=changed.current("payment")))
    for name in DOCUMENT_KEYS:
        assert rows_of(read_collection(spark, target, name)) == rows_of(frames[name].distinct()), name


def test_stored_files_are_compressed(spark, tmp_path):
    target = str(tmp_path / "docs")
    rows = spark.range(1000).select("id", F.lit("the same in every document").alias("name"))
    write_collection(rows, target, "things")
    sync_collections(spark, {"things": rows.withColumn("name", F.lit("changed"))}, target, {"things": ["id"]})
    for folder in ("things", "_changes"):
        stored = [f for f in _files(os.path.join(target, folder)) if os.path.basename(f).startswith("part-") and "-done" not in f]
        assert stored and all(f.endswith(".json.gz") for f in stored)
    assert {r.name for r in read_collection(spark, target, "things").collect()} == {"changed"}

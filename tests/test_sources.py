"""Dump loading, document migration and safe writes: exact round trips."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reading import data
from reelhouse.plans import migration
from reelhouse.schema import TABLE_SCHEMAS
from reelhouse.sources.documents import read_collection
from reelhouse.sources.dump import load_dump
from reelhouse.sources.store import write_parquet


def _tmp() -> str:
    return tempfile.mkdtemp(prefix="reelhouse-test-")


def test_dump_decodes_escapes_nulls_binary_arrays(spark):
    schema = T.StructType([
        T.StructField("id", T.LongType()), T.StructField("txt", T.StringType()),
        T.StructField("flag", T.BooleanType()), T.StructField("pic", T.BinaryType()),
        T.StructField("tags", T.ArrayType(T.StringType())), T.StructField("ts", T.TimestampNTZType()),
    ])
    # Made-up dump lines, including deliberately malformed ones.
    lines = [
        "1\t\\N\tt\t\\\\x0aff\t{a,\"b c\",NULL}\t2006-02-15 09:34:33",
        "2\t\\\\N\tf\t\\N\t{}\t2006-02-15 09:34:33.5",
        "3\tpad  \tt\t\\N\t{\"x\\\\\"y\"}\t2006-02-15 09:34:33.123456",
        "4\tshort",
        "x5\tbad id\tt\t\\N\t\\N\t2006-02-15 09:34:33",
        "\\.",
        "",
        "",
    ]
    folder = _tmp()
    with open(os.path.join(folder, "t.dat"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    good, bad = load_dump(spark, folder, schema)
    got = {r.id: r for r in good.collect()}
    assert set(got) == {1, 2, 3}
    assert got[1].txt is None and got[1].flag is True and got[1].pic == bytearray(b"\x0a\xff")
    assert got[1].tags == ["a", "b c", None]
    assert got[2].txt == "\\N" and got[2].flag is False and got[2].tags == []
    assert got[2].ts == dt.datetime(2006, 2, 15, 9, 34, 33, 500000)
    assert got[3].txt == "pad  " and got[3].tags == ['x"y']
    assert got[3].ts.microsecond == 123456
    bad_rows = {r.line_no: r.reason for r in bad.collect()}
    assert set(bad_rows) == {4, 5}
    assert "fields" in bad_rows[4] and "id" in bad_rows[5]


def test_dump_escaped_text_round_trip(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("txt", T.StringType())])
    folder = _tmp()
    with open(os.path.join(folder, "t.dat"), "w", encoding="utf-8") as fh:
        fh.write("1\ta\\tb\\nc\\\\d\\re\n2\t\\\\t\n\\.\n")
    good, _ = load_dump(spark, folder, schema)
    got = {r.id: r.txt for r in good.collect()}
    assert got == {1: "a\tb\nc\\d\re", 2: "\\t"}


def test_migration_round_trip_refusal_and_resume(spark):
    src = data("odd")
    target = os.path.join(_tmp(), "docs")
    report = {r.relation: (r.rows, r.status) for r in migration.migrate_database(spark, src, target).collect()}
    assert len(report) == 19
    for name in ("film", "staff", "payment", "film_actor"):
        original = spark.read.schema(TABLE_SCHEMAS[name]).parquet(os.path.join(src, f"{name}.parquet"))
        back = read_collection(spark, target, name)
        assert report[name][0] == original.count()
        assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    renter = read_collection(spark, target, "renter")
    assert dict(renter.dtypes)["create_date"] == "timestamp_ntz"
    rental = read_collection(spark, target, "rental")
    assert rental.where(F.col("return_date").isNull()).count() == 0
    assert rental.where(F.col("return_date") == F.lit("2005-05-24 00:00:00").cast("timestamp_ntz")).count() > 0
    with pytest.raises(FileExistsError):
        migration.migrate_database(spark, src, target)
    again = migration.migrate_database(spark, src, target, overwrite=True).collect()
    assert {r.relation: (r.rows, r.status) for r in again} == report


def test_migration_resumes_unfinished_target(spark):
    src = data("sf0.001")
    target = os.path.join(_tmp(), "docs")
    frames = migration.relation_frames(spark, src)
    from reelhouse.sources.documents import write_collection

    write_collection(frames["film"], target, "film")
    report = {r.relation: r.rows for r in migration.migrate_database(spark, src, target).collect()}
    assert len(report) == 19 and report["film"] == frames["film"].count()


def test_writer_refuses_its_own_input(spark):
    folder = os.path.join(_tmp(), "t")
    spark.range(5).write.parquet(folder)
    df = spark.read.parquet(folder)
    with pytest.raises(ValueError, match="input"):
        write_parquet(df.where("id > 1"), folder, mode="overwrite")
    assert spark.read.parquet(folder).count() == 5


def test_migration_reports_empty_relations_as_skipped(spark):
    from reelhouse.sources.tables import Tables

    src = Tables.of(spark, data("sf0.001"))
    empty = src.with_tables(film_actor=src["film_actor"].limit(0))
    target = os.path.join(_tmp(), "docs")
    report = {r.relation: (r.rows, r.status) for r in migration.migrate_database(spark, empty, target).collect()}
    assert report["film_actor"] == (0, "skipped")
    assert report["film"][1] == "written"


def test_dump_keeps_empty_strings_apart_from_nulls(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()),
                           T.StructField("b", T.StringType())])
    folder = _tmp()
    with open(os.path.join(folder, "t.dat"), "w", encoding="utf-8") as fh:
        fh.write("1\t\t\\N\n\\.\n")
    good, bad = load_dump(spark, folder, schema)
    assert [tuple(r) for r in good.collect()] == [(1, "", None)] and bad.count() == 0

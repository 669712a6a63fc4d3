"""A folder of document collections: one JSON Lines collection per relation.

Documents are flat rows written with options that keep every value: null
fields are written (not dropped), timestamps keep microseconds, decimals stay
exact and binary values are base64 text.  Files are compressed, as field names
and dates repeat in every document.  Collections are always read back with
their declared schema, never inferred.

Layout of a target folder::

    <target>/<relation>/<attempt>/part-*.json.gz one complete write per attempt
    <target>/_manifest/<relation>-<attempt>/    one row: rows, status, schema
    <target>/_changes/<relation>-<attempt>/     documents changed since, and the keys of removed ones
    <target>/_changes/<relation>-<attempt>-done one row: key, schema

A relation is done when its manifest entry is complete; an attempt cut short
by a stop leaves no manifest and is simply redone in a new attempt folder, so
nothing is ever deleted or overwritten.

Later changes are written beside a collection, which stays as it is; readers
put the newest changed documents in place of the stored ones.  Writing what
was read as a new attempt folds them in.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.observation import Observation

from reelhouse.session import join
from reelhouse.sources.store import ensure_not_input

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
    "compression": "gzip",
}

# Upper bound on documents per output file.  One task reads a compressed file
# whole, so very large collections come out as many bounded files.
MAX_DOCUMENTS_PER_FILE = 500_000

MANIFEST = "_manifest"
STARTS = "_starts"
CHANGES = "_changes"
_DONE = "-done"
_MANIFEST_SCHEMA = "relation string, rows bigint, status string, attempt string, schema string"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def start_migration(spark: SparkSession, target: str) -> None:
    """Mark that a migration into ``target`` starts now; collections written before don't belong to it."""
    fs, hpath = _fs(spark, join(target, STARTS, f"{time.time_ns():020d}"))
    fs.create(hpath, False).close()


def migration_start(spark: SparkSession, target: str) -> str | None:
    """When the newest migration into ``target`` started, comparable with attempts; None if none did.

    Collections written without a migration count as the work of one that began before them.
    """
    fs, hpath = _fs(spark, join(target, STARTS))
    if fs.exists(hpath):
        return max(st.getPath().getName() for st in fs.listStatus(hpath))
    return "" if exists(spark, join(target, MANIFEST)) else None


def manifest(spark: SparkSession, target: str) -> DataFrame:
    """(relation, rows, status, attempt, schema) of every completely written relation."""
    fs, hpath = _fs(spark, join(target, MANIFEST))
    done = []
    if fs.exists(hpath):
        for st in fs.listStatus(hpath):
            if st.isDirectory() and fs.exists(st.getPath().suffix("/_SUCCESS")):
                done.append(join(target, MANIFEST, st.getPath().getName()))
    if not done:
        return spark.createDataFrame([], _MANIFEST_SCHEMA)
    return spark.read.schema(_MANIFEST_SCHEMA).json(done)


def _new_attempt() -> str:
    """Attempts sort by start time, so the newest complete one wins."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:6]}"


def write_collection(df: DataFrame, target: str, relation: str) -> tuple[int, str]:
    """Write one collection in a new attempt folder; return (documents written, attempt)."""
    spark = df.sparkSession
    attempt = _new_attempt()
    path = join(target, relation, attempt)
    ensure_not_input(df, path)
    obs = Observation()
    (df.observe(obs, F.count(F.lit(1)).alias("rows")).write.options(**JSON_OPTIONS)
     .option("maxRecordsPerFile", MAX_DOCUMENTS_PER_FILE).json(path))
    rows = int(obs.get["rows"])
    status = "written" if rows > 0 else "skipped"
    entry = spark.createDataFrame(
        [(relation, rows, status, attempt, df.schema.json())], _MANIFEST_SCHEMA)
    entry.coalesce(1).write.json(join(target, MANIFEST, f"{relation}-{attempt}"))
    return rows, attempt


def write_changes(changes: DataFrame, target: str, relation: str, key: Sequence[str]) -> DataFrame | None:
    """Add changed documents to a collection; return them as written, or None if there are none.

    ``changes`` holds a document's new fields and ``_change``, which is
    "removed" for a document that goes (then only its key counts).
    """
    spark = changes.sparkSession
    path = join(target, CHANGES, f"{relation}-{_new_attempt()}")
    ensure_not_input(changes, path)
    obs = Observation()
    (changes.observe(obs, F.count(F.lit(1)).alias("rows")).write.options(**JSON_OPTIONS)
     .option("maxRecordsPerFile", MAX_DOCUMENTS_PER_FILE).json(path))
    if not obs.get["rows"]:
        return None
    entry = spark.createDataFrame([(list(key), changes.schema.json())], "key array<string>, schema string")
    entry.coalesce(1).write.json(path + _DONE)
    return spark.read.schema(changes.schema).options(**JSON_OPTIONS).json(path)


def _changes_since(spark: SparkSession, target: str, relation: str, attempt: str) -> list[tuple[str, list[str], T.StructType]]:
    """(folder, key, schema) of finished changes to a collection's ``attempt``, oldest first."""
    fs, hpath = _fs(spark, join(target, CHANGES))
    if not fs.exists(hpath):
        return []
    names = {st.getPath().getName() for st in fs.listStatus(hpath)}
    out = []
    for name in sorted(n.removesuffix(_DONE) for n in names if n.endswith(_DONE)):
        changed, _, when = name.partition("-")
        if changed == relation and when > attempt and exists(spark, join(target, CHANGES, name + _DONE, "_SUCCESS")):
            entry = spark.read.schema("key array<string>, schema string").json(join(target, CHANGES, name + _DONE)).first()
            out.append((join(target, CHANGES, name), entry["key"], T.StructType.fromJson(json.loads(entry["schema"]))))
    return out


def read_collection(spark: SparkSession, target: str, relation: str) -> DataFrame:
    """A collection with all its changes, read back with the schema recorded when it was written."""
    row = manifest(spark, target).where(F.col("relation") == relation).orderBy(F.desc("attempt")).limit(1).collect()
    if not row:
        raise FileNotFoundError(f"{relation} is not completely written in {target}")
    attempt, schema = row[0]["attempt"], T.StructType.fromJson(json.loads(row[0]["schema"]))
    stored = spark.read.schema(schema).options(**JSON_OPTIONS).json(join(target, relation, attempt))
    since = _changes_since(spark, target, relation, attempt)
    if not since:
        return stored
    changes = None
    for number, (path, key, fields) in enumerate(since):
        part = spark.read.schema(fields).options(**JSON_OPTIONS).json(path).withColumn("_number", F.lit(number))
        changes = part if changes is None else changes.unionByName(part, allowMissingColumns=True)
    # The newest change gives the fields.
    columns = [f.name for f in fields if f.name != "_change"]
    latest = changes.groupBy(*key).agg(F.max_by(F.struct("_change", *columns), "_number").alias("_latest"))
    replaced = latest.select(*(F.col(k).alias("_" + k) for k in key))
    same = [F.col(k).eqNullSafe(F.col("_" + k)) for k in key]
    kept = stored.join(replaced, same, "left_anti")
    return kept.unionByName(
        latest.where("_latest._change <> 'removed'").select("_latest.*").select(columns), allowMissingColumns=True).select(columns)

"""A keyed table kept as key-range buckets that are rewritten one at a time.

Rows change close to when they were created (a rental is opened, then
returned days later), so the rows of one arriving batch fall into a few
ranges of the key.  The table is split into buckets of ``width`` consecutive
keys; an upsert rewrites only the buckets its rows fall into and leaves the
rest untouched, so its cost follows the batch, not the table.

Layout::

    <table>/v<version>-<tag>/bucket=<n>/part-*.parquet   buckets rewritten by one upsert
    <table>/v<version>-<tag>/_SUCCESS                      the upsert finished

The current table is, for every bucket, its copy in the newest finished
version that holds it.  An upsert that stops half way leaves a version
without ``_SUCCESS`` that readers ignore; nothing is deleted or overwritten.

Each upsert adds a version, so a long-running stream gathers many of them.
:func:`compact` writes every current bucket into one full version (marked
``_FULL``); readers start from the newest full version and never look at
older ones, so finding the current buckets costs the versions written since
the last compaction, not the table's whole history.  The versions before a
full one are no longer read and may be removed by whoever keeps the storage.

A table has one writer at a time (one stream, or one batch upsert): two
upserts running together would take the same version number and one could
hide the other's copy of a shared bucket.  A compaction may run beside the
writer.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.operators.versions import latest_version
from reelhouse.session import join
from reelhouse.sources.store import materialize

_VERSION = re.compile(r"^v(\d+)-[0-9a-f]+$")
_BUCKET = re.compile(r"^bucket=(-?\d+)$")

# Keys per bucket when none is given.
DEFAULT_WIDTH = 1_000_000

# Marker of a version that holds every bucket of the table.
_FULL = "_FULL"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _finished_versions(spark: SparkSession, table: str, upto: int | None = None) -> list[tuple[int, str]]:
    """Finished versions (up to number ``upto``), oldest first, from the newest full version on."""
    fs, hpath = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    named = []
    for st in fs.listStatus(hpath):
        m = _VERSION.match(st.getPath().getName())
        if m and st.isDirectory() and (upto is None or int(m.group(1)) <= upto):
            named.append((int(m.group(1)), st.getPath().getName()))
    by_number: dict[int, list[str]] = {}
    for number, name in named:
        by_number.setdefault(number, []).append(name)
    out = []
    # Newest first, stopping at the first full version.  A full version
    # covers every version with its number: it is written after they finish.
    for number in sorted(by_number, reverse=True):
        finished = [n for n in sorted(by_number[number]) if fs.exists(hpath.suffix(f"/{n}/_SUCCESS"))]
        full = [n for n in finished if fs.exists(hpath.suffix(f"/{n}/{_FULL}"))]
        if full:
            out.append((number, join(table, full[0])))
            break
        out.extend((number, join(table, n)) for n in reversed(finished))
    return out[::-1]


def latest_version_number(spark: SparkSession, table: str) -> int:
    """Number of the newest finished upsert (-1 for a new table)."""
    done = _finished_versions(spark, table)
    return done[-1][0] if done else -1


def current_buckets(spark: SparkSession, table: str, upto: int | None = None) -> dict[int, str]:
    """bucket -> folder of its newest finished copy, now or as of version ``upto``."""
    out: dict[int, str] = {}
    for _, vpath in _finished_versions(spark, table, upto):
        fs, hpath = _fs(spark, vpath)
        for st in fs.listStatus(hpath):
            m = _BUCKET.match(st.getPath().getName())
            if m and st.isDirectory():
                out[int(m.group(1))] = join(vpath, st.getPath().getName())
    return out


def read_current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The current table (every bucket's newest copy), read with ``schema``."""
    paths = list(current_buckets(spark, table).values())
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)


def bucket_of(key: str, width: int):
    return F.floor(F.col(key) / F.lit(width)).cast("bigint")


def upsert(spark: SparkSession, table: str, updates: DataFrame, key: str, order_col: str,
           width: int = DEFAULT_WIDTH, bucket_by: str | None = None) -> bool:
    """Merge ``updates`` into ``table``: per key, the row with the greatest ``order_col`` wins.

    Buckets are ranges of ``bucket_by`` (by default the key), which must not
    change while the key stays the same.

    Only buckets that receive rows are read and rewritten, each by one task
    into one file.  Applying the same updates again changes no row, so a
    replayed micro-batch is harmless.  Returns True if it wrote.
    """
    schema = updates.schema

    def newest(rows: DataFrame) -> DataFrame:
        # Shuffled by bucket alone, which also serves the aggregate per key and the write.
        return latest_version(rows.withColumn("bucket", bucket_of(bucket_by or key, width)).repartition("bucket"), [key, "bucket"], order_col)

    reduced = materialize(newest(updates), "updates")
    # The set of touched buckets is small: a few key ranges per batch.
    touched = [r.bucket for r in reduced.select("bucket").distinct().collect()]
    if not touched:
        return False
    existing = current_buckets(spark, table)
    prev_paths = [existing[b] for b in touched if b in existing]
    merged = reduced.select(*schema.names)
    if prev_paths:
        merged = merged.unionByName(spark.read.schema(schema).parquet(*prev_paths))
    out = join(table, f"v{latest_version_number(spark, table) + 1:08d}-{uuid.uuid4().hex[:8]}")
    newest(merged).select(*schema.names, "bucket").write.partitionBy("bucket").parquet(out)
    return True


def compact(spark: SparkSession, table: str, schema: T.StructType) -> bool:
    """Write every current bucket into one full version; return False for a new table.

    The full version takes the number of the newest finished version, so an upsert
    finishing during the compaction (a higher number) is still applied over
    it by readers.  Rows keep the bucket they were read from; the copy is a
    scan and a write with no shuffle.  Nothing is deleted.
    """
    last = latest_version_number(spark, table)
    buckets = current_buckets(spark, table)
    if not buckets:
        return False
    rows = spark.read.schema(schema).parquet(*buckets.values()).withColumn(
        "bucket", F.regexp_extract(F.col("_metadata.file_path"), r"/bucket=(-?\d+)/", 1).cast("bigint"))
    out = join(table, f"v{last:08d}-{uuid.uuid4().hex[:8]}")
    rows.select(*schema.names, "bucket").write.partitionBy("bucket").parquet(out)
    fs, hpath = _fs(spark, out)
    fs.create(hpath.suffix(f"/{_FULL}"), False).close()
    return True

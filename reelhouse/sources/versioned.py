"""Tables kept as a sequence of complete version folders.

Plain Parquet cannot be updated in place, and overwriting a folder that the
same job reads would destroy it.  A versioned table is a folder of
``v<number>-<tag>`` subfolders; each write adds a new one and the newest one
with a ``_SUCCESS`` marker is the table.  A write that stopped half way leaves
an incomplete folder that readers ignore.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from reelhouse.session import join

_VERSION = re.compile(r"^v(\d+)-[0-9a-f]+$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _versions(spark: SparkSession, table: str) -> list[tuple[int, str, bool]]:
    fs, hpath = _fs(spark, table)
    if not fs.exists(hpath):
        return []
    out = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        m = _VERSION.match(name)
        if m and st.isDirectory():
            path = join(table, name)
            done = fs.exists(st.getPath().suffix("/_SUCCESS"))
            out.append((int(m.group(1)), path, bool(done)))
    return sorted(out)


def latest_version_path(spark: SparkSession, table: str) -> str | None:
    """Folder of the newest complete version, or None for a new table."""
    done = [v for v in _versions(spark, table) if v[2]]
    return done[-1][1] if done else None


def latest_version_number(spark: SparkSession, table: str) -> int:
    """Number of the newest complete version (-1 for a new table)."""
    done = [v for v in _versions(spark, table) if v[2]]
    return done[-1][0] if done else -1


def next_version_path(spark: SparkSession, table: str, number: int | None = None) -> str:
    """A fresh folder for the next version (or for version ``number``)."""
    if number is None:
        existing = _versions(spark, table)
        number = existing[-1][0] + 1 if existing else 0
    return join(table, f"v{number:08d}-{uuid.uuid4().hex[:8]}")

"""Finding the relations of a source folder, and profiling their columns before a migration."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from reelhouse.operators.discovery import inclusions, minimal_keys
from reelhouse.schema import RENTAL_TABLES
from reelhouse.session import join
from reelhouse.sources.store import materialize
from reelhouse.sources.tables import Tables

_SUFFIX = ".parquet"


def relations_in(spark: SparkSession, folder: str) -> dict[str, str]:
    """Relation -> path of every Parquet table that lies in ``folder``, by name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
    names = sorted(f.getPath().getName() for f in files)
    return {n.removesuffix(_SUFFIX): join(folder, n) for n in names if n.endswith(_SUFFIX)}


def profile_columns(df: DataFrame) -> DataFrame:
    """(column, position, rows, nulls, distinct_values) of every column, exact, in one aggregate over the table."""
    names = [f"c{i}" for i in range(len(df.columns))]
    counted = df.toDF(*names).agg(
        F.count(F.lit(1)).alias("rows"), *(F.count(c).alias(f"{c}_known") for c in names),
        *(F.count_distinct(c).alias(f"{c}_distinct") for c in names))
    return counted.select(F.inline(F.array(*(F.struct(
        F.lit(name).alias("column"), F.lit(i + 1).alias("position"), F.col("rows"),
        (F.col("rows") - F.col(f"{c}_known")).alias("nulls"), F.col(f"{c}_distinct").alias("distinct_values"))
        for i, (c, name) in enumerate(zip(names, df.columns, strict=True))))))


def profile_source(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of every relation that ``folder`` holds, whichever they are."""
    profiles = [
        profile_columns(spark.read.parquet(path)).select(F.lit(name).alias("relation"), "*")
        for name, path in relations_in(spark, folder).items()]
    if not profiles:
        return spark.createDataFrame(
            [], "relation string, column string, position int, rows bigint, nulls bigint, distinct_values bigint")
    return reduce(DataFrame.unionByName, profiles)


def discover_keys(spark: SparkSession, source, relations: Sequence[str] = RENTAL_TABLES, max_columns: int = 3,
                  max_missing: float = 0.02, parallel: int = 4) -> DataFrame:
    """(kind, relation, columns, target, missing): which columns identify a row, and which refer to another table.

    Keys are the smallest sets of up to ``max_columns`` columns without nulls
    or repeats.  A whole-number column refers to a column that is a key alone,
    lies in another relation and ends its name, if that lacks at most
    ``max_missing`` of its values.  All that hold are listed, also by chance.
    """
    t = Tables.of(spark, source)
    distinct = {r: (t.current(r) if r == "rental" else t[r]).distinct() for r in relations}

    def search(relation: str) -> tuple[DataFrame, list[tuple[str, ...]]]:
        rows = materialize(distinct[relation], f"distinct-{relation}")
        return rows, minimal_keys(rows, max_columns)

    # Relations are independent, so small ones fill the gaps that large ones leave on the cluster.
    with ThreadPoolExecutor(parallel) as pool:
        searched = dict(zip(relations, pool.map(search, relations), strict=True))
    rows = {r: df for r, (df, _) in searched.items()}
    keys = [(r, k) for r, (_, found) in searched.items() for k in found]
    out = spark.createDataFrame(
        [("key", r, ",".join(k), "", 0) for r, k in keys], "kind string, relation string, columns string, target string, missing bigint")
    numbers = [(r, f.name) for r in relations for f in rows[r].schema if f.dataType == LongType()]
    targets = [(r, k[0]) for r, k in keys if len(k) == 1 and (r, k[0]) in numbers]
    pairs = [(r, c, u, d) for r, c in numbers for u, d in targets if r != u and c.endswith(d)]
    if not pairs:
        return out
    held = inclusions(rows, pairs).where(F.col("missing") <= F.col("total") * max_missing)
    return out.unionByName(held.select(
        F.lit("reference").alias("kind"), "relation", F.col("column").alias("columns"),
        F.concat_ws(".", "target", "target_column").alias("target"), "missing"))

"""Writing tables safely.

Overwriting a path that the same plan reads destroys the input before it is
read, so every writer here refuses a target that holds one of the plan's
input files.  Written tables are read back with their schema, which also cuts
the lineage for later steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.observation import Observation


def _qualified(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as the file system names it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return str(fs.makeQualified(hpath).toString()).rstrip("/")


def ensure_not_input(df: DataFrame, target: str) -> None:
    """Raise if ``target`` is, or contains, a file that ``df`` reads."""
    spark = df.sparkSession
    t = _qualified(spark, target)
    for f in df.inputFiles():
        f = _qualified(spark, f)
        if f == t or f.startswith(t + "/"):
            raise ValueError(f"refusing to write {target}: it is an input of the plan")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds a finished Spark write (its _SUCCESS marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def write_parquet(df: DataFrame, path: str, mode: str = "errorifexists", count: bool = False) -> int | None:
    """Write ``df`` as Parquet; with ``count``, return the rows written (same pass)."""
    ensure_not_input(df, path)
    obs = None
    if count:
        obs = Observation()
        df = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    df.write.mode(mode).parquet(path)
    return int(obs.get["rows"]) if obs is not None else None


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and read it back.

    This cuts the lineage like a reliable checkpoint, but computes the input
    only once (an uncached ``checkpoint()`` computes it twice) and stores it
    compressed and columnar.  The folder is new for every call.
    """
    from reelhouse.session import new_run_dir

    spark = df.sparkSession
    path = new_run_dir(spark, f"materialized-{label}")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

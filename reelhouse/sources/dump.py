"""Loading tab-separated database dump files into typed tables.

The text format: one line per row, fields separated by one tab, ``\\N`` for
null, backslash escapes in text (``\\\\``, ``\\t``, ``\\n``, ``\\r`` and
friends), booleans ``t``/``f``, binary as ``\\x`` + hex, arrays as
``{a,"b c"}``, and a ``\\.`` line that ends the data.  Lines are read with
``spark.read.text`` (splittable, so a large dump is read by many tasks) and
decoded with column expressions; ``read.csv`` cannot be used because it
would treat ``t``/``f`` and empty strings as nulls and keep the escapes.

Each data line keeps its file name and line number, computed without a
driver-side pass: rows are numbered within each file split and the splits'
line counts are summed in order.  Lines that do not parse (wrong field count,
a value that does not convert) go to a quarantine with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

# NUL never occurs in database text, so it can stand for an escaped backslash
# while the other escapes are decoded.
_HOLD = "\u0000"

# Single-character escapes of the dump text format and what they stand for.
_ESCAPES = (("\\t", "\t"), ("\\n", "\n"), ("\\r", "\r"), ("\\b", "\b"), ("\\f", "\f"), ("\\v", "\v"))


def unescape(c: Column) -> Column:
    """Decode backslash escapes; an escaped backslash is decoded last."""
    out = F.replace(c, F.lit("\\\\"), F.lit(_HOLD))
    for esc, ch in _ESCAPES:
        out = F.replace(out, F.lit(esc), F.lit(ch))
    return F.replace(out, F.lit(_HOLD), F.lit("\\"))


def _array_elements(raw: Column) -> Column:
    """Split a ``{a,"b c",NULL}`` literal into decoded string elements."""
    inner = F.regexp_extract(raw, r"^\{(.*)\}$", 1)
    # An element is a double-quoted string with backslash escapes, or bare text up to a comma.
    items = F.regexp_extract_all(inner, F.lit(r'"(?:[^"\\]|\\.)*"|[^,]+'), 0)

    def decode(x: Column) -> Column:
        body = F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), r"\\(.)", "$1")
        return F.when(x.startswith('"'), body).when(x == "NULL", F.lit(None)).otherwise(x)

    return F.when(inner == "", F.array().cast("array<string>")).otherwise(F.transform(items, decode))


def _convert(field: Column, dtype: T.DataType) -> tuple[Column, Column]:
    """(typed value, ok flag) for one decoded text field; null stays null and is ok."""
    is_null = field.isNull()
    if isinstance(dtype, T.StringType):
        return field, F.lit(True)
    if isinstance(dtype, T.BooleanType):
        val = F.when(field == "t", F.lit(True)).when(field == "f", F.lit(False))
    elif isinstance(dtype, T.BinaryType):
        hexpart = F.regexp_extract(field, r"^\\x([0-9a-fA-F]*)$", 1)
        good = field.rlike(r"^\\x([0-9a-fA-F]{2})*$")
        val = F.when(good, F.unhex(hexpart))
    elif isinstance(dtype, T.ArrayType):
        val = F.when(field.rlike(r"^\{.*\}$"), _array_elements(field))
    else:
        val = field.try_cast(dtype)
    return val, is_null | val.isNotNull()


def numbered_lines(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """(file, line_no, value) for every line of the text files, numbered from 1."""
    raw = (
        spark.read.text(paths)
        .select("value", F.col("_metadata.file_path").alias("file"),
                F.col("_metadata.file_block_start").alias("_block"),
                F.monotonically_increasing_id().alias("_mono"))
    )
    # Rows of one split keep their order; a split's first row has the least id.
    per_block = raw.groupBy("file", "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mono").alias("_first"))
    w = Window.partitionBy("file").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return raw.join(offsets.select("file", "_block", "_before", "_first"), ["file", "_block"]).select(
        "file", (F.col("_before") + F.col("_mono") - F.col("_first") + 1).alias("line_no"), "value")


def parse_dump(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Decode numbered dump lines into typed columns plus an ``_error`` reason (null when fine).

    The end marker and everything after it, and blank lines, give no row.
    """
    ends = lines.where(F.col("value") == "\\.").groupBy("file").agg(F.min("line_no").alias("_end"))
    # One row per file, and the file list itself passes through the driver; so a large file is no hot join key.
    data = lines.join(F.broadcast(ends), "file", "left").where(
        (F.col("_end").isNull() | (F.col("line_no") < F.col("_end"))) & (F.col("value") != ""))
    n = len(schema.fields)
    fields = F.split(F.col("value"), "\t", -1)
    data = data.withColumn("_f", fields)
    typed, oks = [], []
    for i, f in enumerate(schema.fields):
        raw = F.get(F.col("_f"), i)
        text = F.when(raw == "\\N", F.lit(None)).otherwise(unescape(raw))
        val, ok = _convert(text, f.dataType)
        typed.append(val.cast(f.dataType).alias(f.name))
        oks.append(F.when(~ok, F.lit(f.name)))
    bad_fields = F.filter(F.array(*oks), lambda x: x.isNotNull())
    error = (F.when(F.size("_f") != n, F.concat(F.lit("expected %d fields, found " % n), F.size("_f").cast("string")))
             .when(F.size(bad_fields) > 0, F.concat(F.lit("unparsable value in "), F.array_join(bad_fields, ","))))
    return data.select("file", "line_no", "value", *typed, error.alias("_error"))


def load_dump(spark: SparkSession, paths: list[str] | str, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """(typed rows, quarantine) from dump files with a declared target schema.

    The quarantine has (file, line_no, line, reason) for every line that does
    not parse.
    """
    parsed = parse_dump(numbered_lines(spark, paths), schema)
    good = parsed.where(F.col("_error").isNull()).select(*[f.name for f in schema.fields])
    bad = parsed.where(F.col("_error").isNotNull()).select(
        "file", "line_no", F.col("value").alias("line"), F.col("_error").alias("reason"))
    return good, bad

"""Generic relational building blocks.

These know nothing about films; the plans in :mod:`reelhouse.plans` compose
them.  Rankings are global sort + limit, which Spark plans as a distributed
top-k (each task keeps k rows, one merge), never a full sort.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int | None, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in ``order``; every row, sorted, when ``k`` is None."""
    ordered = df.orderBy(*order)
    return ordered if k is None else ordered.limit(k)


def page_rows(df: DataFrame, order: Sequence[Column], offset: int = 0, limit: int = 10) -> DataFrame:
    """A page of a sorted result: skip ``offset`` rows, then take ``limit``."""
    return df.orderBy(*order).offset(offset).limit(limit)


def lookup_nested(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  as_field: str, fields: Sequence[str] | None = None,
                  chunk_width: int | None = None) -> DataFrame:
    """Embed all matching right rows as an array of structs in each left row.

    Left rows with no match get an empty array, never null.  The array is
    sorted by the struct's first field.  The right side is grouped before the
    join, so the join is one-to-one on the key.  A whole group ends up in one
    value: use a flat join when groups can be very large.

    With ``chunk_width`` (the first field must then be numeric), the arrays
    are built in two steps: sorted pieces per key and range of ``chunk_width``
    values of the first field, spread over many tasks even for a hot key,
    then each key's pieces joined in range order.  The final step of a hot
    key only concatenates sorted pieces instead of sorting the whole array.
    """
    fields = list(fields) if fields is not None else [c for c in right.columns if c != right_key]
    if chunk_width:
        pieces = (
            right.groupBy(F.col(right_key).alias("_lk"),
                          F.floor(F.col(fields[0]) / F.lit(chunk_width)).alias("_chunk"))
            .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_piece"))
        )
        # Range order, the null range first (as a null first field sorts first within a piece).
        ordered = F.array_sort(F.collect_list(F.struct("_chunk", "_piece")),
                               lambda a, b: F.when(a["_chunk"].eqNullSafe(b["_chunk"]), 0)
                               .when(a["_chunk"].isNull(), -1).when(b["_chunk"].isNull(), 1)
                               .when(a["_chunk"] < b["_chunk"], -1).otherwise(1))
        nested = pieces.groupBy("_lk").agg(F.flatten(F.transform(ordered, lambda p: p["_piece"])).alias(as_field))
    else:
        nested = (
            right.groupBy(F.col(right_key).alias("_lk"))
            .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias(as_field))
        )
    joined = left.join(nested, left[left_key] == nested["_lk"], "left").drop("_lk")
    empty = F.array().cast(nested.schema[as_field].dataType)
    return joined.withColumn(as_field, F.coalesce(F.col(as_field), empty))


def unwind(df: DataFrame, field: str) -> DataFrame:
    """One row per array element; rows with an empty or null array drop out."""
    return df.withColumn(field, F.explode(field))


def semi_join(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``."""
    return df.join(keys, on, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs nowhere in ``keys``."""
    return df.join(keys, on, "left_anti")


def scalar(df: DataFrame, expr: Column):
    """One aggregate value of a DataFrame, brought to the driver (a single value)."""
    return df.agg(expr.alias("v")).first()["v"]

"""Finding keys and references from the rows alone, for sources that declare none."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructType

# Column sets are first tried on this many rows, on the driver; a repeat among them rules a set out.
TRIAL_ROWS = 50_000
# Columns that one whole number marks.
_BITS = 62


def _trial(rows: DataFrame, columns: list[str], most: int) -> pd.DataFrame:
    """Up to ``most`` rows to try column sets on; texts and lists, which may be long, stand as their SHA-256."""
    def short(c: str) -> Column:
        kind = rows.schema[c].dataType
        if isinstance(kind, StringType | BinaryType):
            return F.sha2(c, 256).alias(c)
        return F.sha2(F.to_json(F.struct(c)), 256).alias(c) if isinstance(kind, ArrayType | StructType) else F.col(c)

    return rows.select(*map(short, columns)).limit(most).toPandas()


def _with_repeats(rows: DataFrame, sets: list[tuple[str, ...]]) -> set[int]:
    """Positions of the column sets in which some rows agree, over all rows; each set reads only its own columns."""
    repeats = [
        rows.groupBy(*s).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").limit(1).select(F.lit(i).alias("set"))
        for i, s in enumerate(sets)]
    return {r.set for r in reduce(DataFrame.union, repeats).collect()} if repeats else set()


def minimal_keys(rows: DataFrame, max_columns: int = 3, trial_rows: int = TRIAL_ROWS) -> list[tuple[str, ...]]:
    """Sets of up to ``max_columns`` columns that identify a row and hold no null, without those that contain a smaller one.

    ``rows`` are distinct.  Sets grow level by level, and a set that contains a
    key is never tried.  Two rows that agree among the first ``trial_rows``
    settle that a set is no key; only the sets left are grouped over all rows.
    An empty table has no keys.
    """
    counts = rows.agg(F.count(F.lit(1)).alias("_rows"), *(F.count(c).alias(c) for c in rows.columns)).first()
    n_rows = counts["_rows"]
    if not n_rows:
        return []
    filled = [c for c in rows.columns if counts[c] == n_rows]
    trial = _trial(rows, filled, trial_rows)
    keys: list[tuple[str, ...]] = []
    for size in range(1, max_columns + 1):
        sets = [s for s in combinations(filled, size) if not any(set(k) <= set(s) for k in keys)]
        sets = [s for s in sets if not trial.duplicated(list(s)).any()]
        if n_rows > trial_rows:
            repeated = _with_repeats(rows, sets)
            sets = [s for i, s in enumerate(sets) if i not in repeated]
        keys += sets
    return keys


def inclusions(tables: Mapping[str, DataFrame], pairs: Iterable[tuple[str, str, str, str]]) -> DataFrame:
    """(relation, column, target, target_column, total, missing) for pairs of columns of one type.

    ``total`` counts the column's different values, ``missing`` those that the
    target lacks; pairs without values are left out.  All pairs are answered
    from one index that tells for each value which columns hold it, so every
    table is read once however many pairs name it.
    """
    pairs = list(dict.fromkeys(pairs))
    columns = sorted({(t, c) for t, c, _, _ in pairs} | {(t, c) for _, _, t, c in pairs})
    number = {column: i for i, column in enumerate(columns)}
    held = []
    for table in sorted({t for t, _ in columns}):
        own = [c for t, c in columns if t == table]
        held.append(tables[table].select(F.explode(F.array(*(
            F.struct(F.lit(number[table, c]).alias("column"), F.col(c).alias("value")) for c in own))).alias("held")).select("held.*"))
    # One bit for each column that holds a value, so that each task sends a value once, whichever columns hold it.
    words = range(-(-len(columns) // _BITS))
    masks = [F.bit_or(F.when(F.floor(F.col("column") / _BITS) == w, F.expr(f"shiftleft(1L, column % {_BITS})")).otherwise(F.lit(0).cast("long")))
             .alias(f"mask{w}") for w in words]
    index = reduce(DataFrame.unionByName, held).where("value IS NOT NULL").groupBy("value").agg(*masks)
    # Values held by the same columns are counted together: a few rows for any number of values.
    alike = index.groupBy(*(f"mask{w}" for w in words)).agg(F.count(F.lit(1)).alias("values")).select("values", F.array_compact(F.array(*(
        F.when(F.col(f"mask{i // _BITS}").bitwiseAND(F.lit(1 << i % _BITS)) != 0, F.lit(i)) for i in range(len(columns))))).alias("columns"))
    asked = F.array(*(F.struct(
        F.lit(t).alias("relation"), F.lit(c).alias("column"), F.lit(u).alias("target"), F.lit(d).alias("target_column"),
        F.lit(number[t, c]).alias("from"), F.lit(number[u, d]).alias("to")) for t, c, u, d in pairs))
    return (
        alike.select("columns", "values", F.explode(asked).alias("pair")).select("columns", "values", "pair.*")
        .where(F.array_contains("columns", F.col("from")))
        .groupBy("relation", "column", "target", "target_column")
        .agg(F.sum("values").alias("total"),
             F.sum(F.when(F.array_contains("columns", F.col("to")), 0).otherwise(F.col("values"))).alias("missing"))
    )

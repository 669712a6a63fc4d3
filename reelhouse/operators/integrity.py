"""Key, reference and domain checks as batch jobs.

A relational database enforces these row by row on write; here they run over
whole tables after the fact and report counts.  Each check is one aggregate
per rule; checks on the same table share one scan where they can.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row: distinct key values held by more than one row, and the surplus rows.

    Rows whose key contains a null are not counted.
    """
    present = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key]))
    per_key = present.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.count_if(F.col("_n") > 1).alias("duplicate_keys"),
        F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("extra_rows"),
    )


def check_unique(tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, Sequence[str]]]) -> DataFrame:
    """(table, key_columns, duplicate_keys, extra_rows) for every declared key."""
    rows = [
        key_violations(tables[t], list(k)).select(
            F.lit(t).alias("table"), F.lit(",".join(k)).alias("key_columns"), "duplicate_keys", "extra_rows")
        for t, k in keys
    ]
    return _union(rows)


def unknown_keys(child: DataFrame, column: str, parent: DataFrame, parent_column: str) -> DataFrame:
    """Distinct non-null values of ``child.column`` that no parent row holds.

    Computed from the child's distinct values, so the result is small when the
    references mostly resolve and hot keys never travel as individual rows.
    """
    values = child.select(column).where(F.col(column).isNotNull()).distinct()
    parent_keys = parent.select(F.col(parent_column).cast(child.schema[column].dataType).alias(column))
    return values.join(parent_keys, column, "left_anti")


def _key_values(tables: Mapping[str, DataFrame], columns: Sequence[tuple[int, str, str]]) -> DataFrame:
    """(key, value) of every non-null value of (key, table, column), each table read once for all its columns."""
    by_table: dict[str, list[Column]] = {}
    for key, table, column in columns:
        by_table.setdefault(table, []).append(F.struct(F.lit(key).alias("key"), F.col(column).cast("bigint").alias("value")))
    return _union([
        tables[t].select(F.explode(F.array(*values)).alias("held")).select("held.*") for t, values in by_table.items()
    ]).where("value IS NOT NULL")


def check_references(tables: Mapping[str, DataFrame], foreign_keys: Sequence[tuple[str, str, str, str]]) -> DataFrame:
    """(child, parent, orphan_rows, orphan_values) for every declared foreign key over whole numbers.

    Child rows and their distinct values are counted whose non-null key has no
    parent.  All keys are checked together: rows are counted per key and value
    first, so a value held by a large share of the rows is combined map-side
    and the anti join sees it once.
    """
    children = _key_values(tables, [(i, c, cc) for i, (c, cc, _, _) in enumerate(foreign_keys)])
    parents = _key_values(tables, [(i, p, pc) for i, (_, _, p, pc) in enumerate(foreign_keys)])
    counted = children.groupBy("key", "value").agg(F.count(F.lit(1)).alias("rows"))
    missing = counted.join(parents, ["key", "value"], "left_anti").groupBy("key").agg(
        F.sum("rows").alias("orphan_rows"), F.count(F.lit(1)).alias("orphan_values"))
    declared = missing.sparkSession.createDataFrame(
        [(i, f"{c}.{cc}", p) for i, (c, cc, p, _) in enumerate(foreign_keys)], "key int, child string, parent string")
    return declared.join(missing, "key", "left").select("child", "parent", *(
        F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("orphan_rows", "orphan_values")))


def check_domains(tables: Mapping[str, DataFrame], max_lengths: Sequence[tuple[str, str, int]],
                  rules: Sequence[tuple[str, str, str, object]]) -> DataFrame:
    """(table, column, rule, violations) for length, enum, range and not-null rules.

    All rules of one table are counted in a single pass over it, then turned
    into rows with ``stack``.
    """
    by_table: dict[str, list[tuple[str, str, object]]] = {}
    for t, c, n in max_lengths:
        by_table.setdefault(t, []).append((c, f"max_length {n}", F.count_if(F.char_length(c) > n)))
    for t, c, rule, arg in rules:
        if rule == "enum":
            cond = F.col(c).isNotNull() & ~F.col(c).isin(*arg)
        elif rule == "range":
            lo, hi = arg
            cond = F.col(c).isNotNull() & ~F.col(c).between(lo, hi)
        elif rule == "not_null":
            cond = F.col(c).isNull()
        else:
            raise ValueError(f"unknown rule {rule}")
        by_table.setdefault(t, []).append((c, rule, F.count_if(cond)))
    frames = []
    for t, checks in by_table.items():
        counts = tables[t].agg(*[expr.alias(f"_v{i}") for i, (_, _, expr) in enumerate(checks)])
        stacked = ", ".join(
            f"'{c}', '{rule}', _v{i}" for i, (c, rule, _) in enumerate(checks))
        frames.append(counts.selectExpr(
            f"'{t}' AS table", f"stack({len(checks)}, {stacked}) AS (column, rule, violations)"))
    return _union(frames).select("table", "column", "rule", F.col("violations").cast("bigint"))


def restrict_blockers(children: Mapping[str, DataFrame], key: str, doomed: DataFrame) -> DataFrame:
    """(child, key, blocking_rows): child rows that reference a parent about to be deleted."""
    keys = doomed.select(key).distinct()
    rows = [
        df.select(key).join(keys, key, "left_semi").groupBy(key)
        .agg(F.count(F.lit(1)).alias("blocking_rows")).select(F.lit(name).alias("child"), key, "blocking_rows")
        for name, df in children.items()
    ]
    return _union(rows)

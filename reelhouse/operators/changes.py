"""Bulk changes as DataFrame transformations.

Parquet files cannot be updated in place, so every change returns a new
DataFrame; :mod:`reelhouse.sources.store` writes it to a new location.  The
operators are generic: they take key and column names, not table names.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from reelhouse.operators.relational import scalar
from reelhouse.sources.store import materialize


def _keys(key: str | Sequence[str]) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def checked_unique(changes: DataFrame, key: str | Sequence[str], what: str = "changes") -> DataFrame:
    """``changes`` grouped by key; a key given twice fails the job when it runs."""
    keys = _keys(key)
    values = [c for c in changes.columns if c not in keys]
    grouped = changes.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), *[F.first(c).alias(c) for c in values])
    guard = F.when(F.col("_n") > 1, F.raise_error(F.concat(
        F.lit(f"duplicate key in {what}: "), F.to_json(F.struct(*keys)))))
    return grouped.where(guard.isNull()).drop("_n")


def update_by_key(df: DataFrame, changes: DataFrame, key: str | Sequence[str],
                  stamp_column: str | None = None, stamp: Column | None = None) -> DataFrame:
    """Set columns of ``df`` to per-key values from ``changes``; never inserts.

    Every non-key column of ``changes`` replaces the column of the same name on
    matching rows (a null change sets null).  Keys absent from ``df`` add
    nothing.  With ``stamp_column``, matching rows also get ``stamp`` there.
    """
    keys = _keys(key)
    cols = [c for c in changes.columns if c not in keys]
    unknown = [c for c in cols if c not in df.columns]
    if unknown:
        raise ValueError(f"changes name columns the table lacks: {unknown}")
    ch = checked_unique(changes, keys).select(
        *keys, *[F.col(c).alias("_new_" + c) for c in cols], F.lit(True).alias("_matched"))
    joined = df.join(ch, keys, "left")
    matched = F.col("_matched").isNotNull()
    out = []
    for c in df.columns:
        if c in cols:
            out.append(F.when(matched, F.col("_new_" + c)).otherwise(F.col(c)).alias(c))
        elif stamp_column is not None and c == stamp_column:
            out.append(F.when(matched, stamp).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def update_where(df: DataFrame, assignments: Mapping[str, object], condition: Column | None = None,
                 stamp_column: str | None = None, stamp: Column | None = None) -> DataFrame:
    """Set columns on every row where ``condition`` is true (all rows when None).

    Rows where the condition is false or unknown keep their values.  With
    ``stamp_column``, the other rows also get ``stamp`` there.
    """
    if stamp_column is not None:
        assignments = {**assignments, stamp_column: stamp}
    hit = F.lit(True) if condition is None else F.coalesce(condition, F.lit(False))
    new = {}
    for c, v in assignments.items():
        value = v if isinstance(v, Column) else F.lit(v)
        new[c] = F.when(hit, value.cast(df.schema[c].dataType)).otherwise(F.col(c))
    return df.withColumns(new)


def insert_evolving(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows whose fields differ from the table's; missing fields are null."""
    return df.unionByName(rows, allowMissingColumns=True)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is unknown stay."""
    return df.where(~F.coalesce(condition, F.lit(False)))


def delete_keys(df: DataFrame, keys: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Remove rows whose key occurs in ``keys`` (anti join, no key list on the driver)."""
    return df.join(keys, on, "left_anti")


def next_key(df: DataFrame, key: str) -> int:
    """1 + the largest key (1 for an empty table): the id of the next new row."""
    top = scalar(df, F.max(key))
    return 1 if top is None else int(top) + 1


def dense_ids(rows: DataFrame, order_col: str, id_col: str, start: int) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_col`` order without a global window.

    Rows are range-partitioned and sorted within each partition; the rows of
    each partition are counted, and the counts' running sum (one small row per
    partition) gives each partition its first id.  The numbered rows are
    written out first so every later step sees the same partitioning.
    """
    sorted_rows = rows.repartitionByRange(order_col).sortWithinPartitions(order_col)
    marked = materialize(sorted_rows.withColumn("_mono", F.monotonically_increasing_id()), "numbered")
    mask = (1 << 33) - 1
    marked = marked.withColumn("_part", F.shiftright("_mono", 33)).withColumn(
        "_pos", F.col("_mono").bitwiseAND(F.lit(mask)))
    counts = marked.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a running sum over that tiny table is cheap.
    offsets = counts.withColumn(
        "_offset", F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_part", F.coalesce("_offset", F.lit(0)).alias("_offset"))
    numbered = marked.join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        id_col, (F.lit(start) + F.col("_offset") + F.col("_pos")).cast("bigint")
    ).drop("_mono", "_part", "_pos", "_offset")


def fill_defaults(df: DataFrame, defaults: Mapping[str, object], types: Mapping[str, object] | None = None) -> DataFrame:
    """Replace nulls by declared column defaults, keeping each column's type."""
    out = {}
    for c, v in defaults.items():
        t = (types or {}).get(c) or df.schema[c].dataType
        out[c] = F.coalesce(F.col(c).cast(t), F.lit(v).cast(t))
    return df.withColumns(out)


def remap_keys(df: DataFrame, column: str, mapping: DataFrame, old: str = "old", new: str = "new") -> DataFrame:
    """Replace ``column`` values found in ``mapping`` (old -> new); others stay."""
    m = checked_unique(mapping.select(F.col(old).alias("_old"), F.col(new).alias("_new")), "_old", "key map")
    joined = df.join(m, df[column] == m["_old"], "left")
    return joined.select(*[
        (F.coalesce(F.col("_new"), F.col(column)).cast(df.schema[column].dataType).alias(column)
         if c == column else df[c]) for c in df.columns
    ])


def null_keys(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Set ``column`` to null on rows whose value occurs in ``keys`` (ON DELETE SET NULL)."""
    k = keys.select(F.col(key).alias("_k")).distinct().withColumn("_hit", F.lit(True))
    joined = df.join(k, df[column] == k["_k"], "left")
    return joined.select(*[
        (F.when(F.col("_hit").isNotNull(), F.lit(None)).otherwise(df[c]).cast(df.schema[c].dataType).alias(c)
         if c == column else df[c]) for c in df.columns
    ])


def upsert_latest(current: DataFrame, updates: DataFrame, key: str | Sequence[str], order_col: str) -> DataFrame:
    """Merge ``updates`` into ``current``: per key, keep the row with the greatest ``order_col``.

    Rows with equal key and ``order_col`` must be identical, so merging the
    same updates again, or in another order, gives the same table.
    """
    from reelhouse.operators.versions import latest_version

    return latest_version(current.unionByName(updates.select(*current.columns)), key, order_col)


def row_counts(tables: Mapping[str, DataFrame], label: str) -> DataFrame:
    """(table, <label>): the row count of every table, one aggregate per table."""
    frames = [df.agg(F.count(F.lit(1)).alias(label)).select(F.lit(name).alias("table"), label)
              for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def audit_row_counts(before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]) -> DataFrame:
    """(table, before, after, removed) for tables present before and after a change."""
    b = row_counts(before, "before")
    a = row_counts(after, "after")
    return b.join(a, "table").withColumn("removed", F.col("before") - F.col("after"))

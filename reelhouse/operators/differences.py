"""What has to change in a stored table to make it equal another one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keyed_changes(stored: DataFrame, wanted: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row per key whose row differs: ``_change`` and the wanted row (only the key of a removed one).

    ``_change`` is "inserted", "removed" or "updated".  Nulls equal each other,
    in keys as well.  A column that ``stored`` lacks counts as null there.  A
    key that ``stored`` holds several times counts as updated.  Of several
    wanted rows with one key the greatest counts.

    Both tables move once, by key, and are grouped only then: keys hardly ever
    repeat on one side, and grouping whole rows before they move would sort,
    and spill, all that a task reads.
    """
    others = [c for c in wanted.columns if c not in key]
    missing = {c: F.lit(None).cast(wanted.schema[c].dataType) for c in others if c not in stored.columns}
    sides = [
        side.select(*key, F.struct(*(F.col(c).cast(wanted.schema[c].dataType).alias(c) for c in others)).alias("row"), F.lit(new).alias("new"))
        for side, new in ((stored.withColumns(missing) if missing else stored, False), (wanted, True))]
    is_new, row = F.col("new"), F.col("row")
    per_key = sides[0].unionByName(sides[1]).repartition(*key).groupBy(*key).agg(
        F.count_if(~is_new).alias("held"), F.count_if(is_new).alias("given"),
        F.max(F.when(~is_new, row)).alias("old"), F.max(F.when(is_new, row)).alias("row"))
    change = (F.when(F.col("given") == 0, "removed").when(F.col("held") == 0, "inserted")
              .when((F.col("held") > 1) | ~F.col("old").eqNullSafe(F.col("row")), "updated"))
    return per_key.withColumn("_change", change).where("_change IS NOT NULL").select(
        "_change", *(F.col(c) if c in key else F.col("row")[c].alias(c) for c in wanted.columns))

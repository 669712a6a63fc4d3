"""Running sums per key when a few keys hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.sources.store import materialize

# A key with more rows than this is cut into slices of time that are summed by separate tasks.
SLICE_ROWS = 1_000_000


def running_sum(rows: DataFrame, key: str, time: str, ties: Sequence[str], amount: str, out: str,
                slice_rows: int = SLICE_ROWS) -> DataFrame:
    """``rows`` with ``out``: the sum of ``amount`` over the key's rows up to and including this one.

    Rows are ordered by the timestamp ``time``, which is not null, then by
    ``ties``.  A window over a key sorts all its rows in one task, so the time
    span of a key with more than ``slice_rows`` rows is cut into equal slices,
    about one for each ``slice_rows``.  Every slice is summed on its own and
    starts from the total of the slices before it.  Only slices of such keys
    are sent to every task: fewer than two for each ``slice_rows`` rows of the table.
    """
    rows = materialize(rows, "running-sum")
    # Differences of wall-clock times don't depend on the session's time zone.
    micros = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), F.col(time))
    large = (
        rows.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), F.min(micros).alias("_from"), F.max(micros).alias("_to"))
        .where(F.col("_rows") > slice_rows)
        .select(key, "_from", (F.floor((F.col("_to") - F.col("_from")) / F.ceil(F.col("_rows") / slice_rows)) + 1).alias("_width"))
    )
    sliced = rows.join(F.broadcast(large), key, "left").withColumn(
        "_slice", F.coalesce(F.floor((micros - F.col("_from")) / F.col("_width")), F.lit(0)))
    money = rows.schema[amount].dataType
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        sliced.where(F.col("_width").isNotNull()).groupBy(key, "_slice").agg(F.sum(amount).alias("_sum"))
        .select(key, "_slice", F.sum("_sum").over(earlier).cast(money).alias("_before"))
    )
    within = Window.partitionBy(key, "_slice").orderBy(time, *ties).rowsBetween(Window.unboundedPreceding, 0)
    summed = sliced.withColumn("_within", F.sum(amount).over(within).cast(money))
    return summed.join(F.broadcast(before), [key, "_slice"], "left").select(
        *rows.columns, (F.col("_within") + F.coalesce("_before", F.lit(0).cast(money))).cast(money).alias(out))

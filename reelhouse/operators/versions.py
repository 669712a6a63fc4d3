"""Current versions of raw extracts.

The rental and payment extracts arrive as change logs: a rental can appear
once open and later returned, and rows can repeat.  These operators reduce an
extract to one row per key with hash aggregation, so the map side combines
repeats before the shuffle and no sort is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str | list[str], order_col: str) -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Rows sharing key and ``order_col`` must be identical copies (then which
    one is taken does not matter).  Each column is its own ``max_by`` over
    ``order_col``: with fixed-width columns the aggregate runs as a hash
    aggregate that combines map-side before the shuffle, and columns a later
    step does not use are pruned all the way down to the scan.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(*[
        (F.max(c) if c == order_col else F.max_by(c, order_col)).alias(c) for c in others
    ])
    return latest.select(*df.columns)


def distinct_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key from an extract in which equal keys are identical rows."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def current_rentals(rental: DataFrame) -> DataFrame:
    """The current version of every rental: greatest ``last_update`` per rental_id."""
    return latest_version(rental, "rental_id", "last_update")


def unique_payments(payment: DataFrame) -> DataFrame:
    """Every payment once; repeated rows of one payment_id are identical."""
    return distinct_by_key(payment, "payment_id")

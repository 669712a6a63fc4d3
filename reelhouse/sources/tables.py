"""Typed access to the rental tables.

A :class:`Tables` maps table names to DataFrames.  It is built either from a
folder holding one Parquet file (or directory) per table, read with the
declared schema so that types never depend on inference, or from DataFrames
that a caller already has (tests, other jobs' outputs).
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelhouse.schema import TABLE_SCHEMAS


class Tables(Mapping):
    """Lazy name -> DataFrame mapping over a folder of Parquet tables."""

    def __init__(self, spark: SparkSession, root: str | None = None,
                 frames: Mapping[str, DataFrame] | None = None,
                 current: Mapping[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._current: dict[str, DataFrame] = dict(current or {})

    @classmethod
    def of(cls, spark: SparkSession, source: "str | Tables | Mapping[str, DataFrame]") -> "Tables":
        if isinstance(source, Tables):
            return source
        if isinstance(source, str):
            return cls(spark, root=source)
        return cls(spark, frames=source)

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(name)
        return os.path.join(self.root, f"{name}.parquet")

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(name)
            reader = self.spark.read
            if name in TABLE_SCHEMAS:
                reader = reader.schema(TABLE_SCHEMAS[name])
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def __iter__(self):
        return iter(self._frames)

    def __len__(self) -> int:
        return len(self._frames)

    def with_tables(self, **frames: DataFrame) -> "Tables":
        """A copy in which the given tables replace (or add to) the current ones."""
        kept = {k: v for k, v in self._current.items() if k not in frames and k != "copy_revenue"}
        out = Tables(self.spark, self.root, self._frames, kept)
        out._frames.update(frames)
        return out

    def current(self, name: str) -> DataFrame:
        """The current form of an extract: one row per rental_id, or per payment_id.

        "copy_revenue" is what both tell together: the payments for each copy.
        Derived once per :class:`Tables` (the same DataFrame is handed out
        again, so one plan can reuse its exchange), unless a precomputed one
        was given with :meth:`with_current`.
        """
        if name not in self._current:
            from reelhouse.operators.rentals import revenue_per_copy
            from reelhouse.operators.versions import current_rentals, unique_payments

            if name == "copy_revenue":
                self._current[name] = revenue_per_copy(self.current("payment"), self.current("rental"))
            else:
                derive = {"rental": current_rentals, "payment": unique_payments}[name]
                self._current[name] = derive(self[name])
        return self._current[name]

    def with_current(self, **frames: DataFrame) -> "Tables":
        """A copy that uses the given, already reduced extracts as their current form."""
        kept = {k: v for k, v in self._current.items() if k != "copy_revenue"}
        out = Tables(self.spark, self.root, self._frames, kept)
        out._current.update(frames)
        return out

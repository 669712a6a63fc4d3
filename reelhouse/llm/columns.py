"""Helpers for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, add: Callable[[Column, Column], Column]) -> Column:
    """What ``add``, which must take 0 as nothing, makes of the first 1, 2, ... integers of an array.

    Grown one by one, an array would be copied for every element; here pieces
    as long as there are pieces are added up on their own and then combined.
    """
    def last(done: Column) -> Column:
        return F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0))

    def added(piece: Column) -> Column:
        return F.aggregate(piece, F.array().cast("array<int>"), lambda done, x: F.concat(done, F.array(add(last(done), x))))

    def pieced(v: Column) -> Column:
        size = F.greatest(F.ceil(F.sqrt(F.size(v))).cast("int"), F.lit(1))
        pieces = F.transform(F.sequence(F.lit(0), F.floor(F.size(v) / size).cast("int")), lambda i: added(F.slice(v, i * size + 1, size)))
        return let(pieces, combined)

    def combined(pieces: Column) -> Column:
        before = F.concat(F.array(F.lit(0)), added(F.transform(pieces, last)))
        return F.flatten(F.zip_with(pieces, F.slice(before, F.lit(1), F.size(pieces)), lambda piece, b: F.transform(piece, lambda x: add(b, x))))

    return let(values, pieced)

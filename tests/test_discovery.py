"""Keys and references found in the rows equal a search through every column set and pair."""

from __future__ import annotations

from itertools import combinations

import pytest

from reading import data
from reelhouse.operators import discovery
from reelhouse.operators.discovery import minimal_keys
from reelhouse.plans.profile import discover_keys
from reelhouse.schema import RENTAL_TABLES
from reelhouse.sources.tables import Tables
from tables import build, film, rental


def _searched(t: Tables) -> set[tuple]:
    """Every key and reference, by trying all of them on the driver."""
    rows, found, single = {}, set(), []
    for name in RENTAL_TABLES:
        df = t.current(name) if name == "rental" else t[name]
        types = {f.name: f.dataType.simpleString() for f in df.schema}
        held = {tuple(tuple(v) if isinstance(v, list) else bytes(v) if isinstance(v, bytearray) else v for v in r) for r in df.collect()}
        rows[name] = (types, {c: [r[i] for r in held] for i, c in enumerate(df.columns)})
        keys = []
        for size in (1, 2, 3) if held else ():
            for s in combinations(df.columns, size):
                values = list(zip(*(rows[name][1][c] for c in s), strict=True))
                if not any(set(k) <= set(s) for k in keys) and None not in {v for r in values for v in r} and len(set(values)) == len(held):
                    keys.append(s)
        found |= {("key", name, ",".join(k), "", 0) for k in keys}
        single += [(name, k[0]) for k in keys if len(k) == 1 and types[k[0]] == "bigint"]
    for name, (types, columns) in rows.items():
        for c, values in columns.items():
            for target, key in single:
                if types[c] == "bigint" and target != name and c.endswith(key):
                    values = set(values) - {None}
                    missing = len(values - set(rows[target][1][key]))
                    if values and missing <= 0.02 * len(values):
                        found.add(("reference", name, c, f"{target}.{key}", missing))
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_key_and_reference_is_found(spark, folder):
    t = Tables.of(spark, data(folder))
    got = [tuple(r) for r in discover_keys(spark, t).collect()]
    assert len(got) == len(set(got)) and set(got) == _searched(t)


def test_declared_keys_are_found(spark):
    got = {(r.relation, r.columns, r.target) for r in discover_keys(spark, data("sf0.01")).collect()}
    assert {("rental", "rental_id", ""), ("film_actor", "actor_id,film_id", ""), ("payment", "rental_id", "rental.rental_id"),
            ("store", "manager_staff_id", "staff.staff_id"), ("inventory", "film_id", "film.film_id")} <= got


def test_a_repeat_outside_the_trial_rows_counts(spark):
    rows = spark.range(1000).selectExpr("id", "id DIV 2 AS half", "id % 2 AS odd", "least(id, 998) AS last", "nullif(id, 5) AS gap")
    for trial in (10, 10_000):
        assert set(minimal_keys(rows, 3, trial)) == {("id",), ("half", "odd"), ("odd", "last")}


def test_any_number_of_columns_is_compared(spark, monkeypatch):
    tables = {"a": spark.range(10).selectExpr("id AS x", "id + 5 AS y", "nullif(id, 3) AS z"), "b": spark.range(8).selectExpr("id AS k", "id * 2 AS m")}
    pairs = [("a", c, "b", k) for c in "xyz" for k in "km"]
    for bits in (2, 62):
        monkeypatch.setattr(discovery, "_BITS", bits)
        found = discovery.inclusions(tables, pairs)
        got = {(r.column, r.target_column): (r.total, r.missing) for r in found.collect()}
        assert got == {("x", "k"): (10, 2), ("x", "m"): (10, 5), ("y", "k"): (10, 7), ("y", "m"): (10, 5), ("z", "k"): (9, 2), ("z", "m"): (9, 4)}
        # Values move once, and again only as a few counts.
        moved = found._jdf.queryExecution().optimizedPlan().toString()
        assert moved.count("Aggregate [value") == 1


def test_empty_and_single_row_tables(spark):
    t = build(spark, film=[film(1)], rental=[rental(1, 1, 1, 1), rental(1, 1, 1, 1)])
    got = {tuple(r) for r in discover_keys(spark, t).collect()}
    assert got == _searched(t) and {r[1] for r in got} == {"film", "rental"}
    assert discover_keys(spark, build(spark)).isEmpty()

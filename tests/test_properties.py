"""Invariants between queries, and property tests over generated inputs."""

from __future__ import annotations

import os
import tempfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reading import data
from reelhouse.operators.changes import upsert_latest
from reelhouse.operators.relational import lookup_nested, unwind
from reelhouse.plans import ledger, maintenance
from reelhouse.sources.dump import load_dump
from reelhouse.sources.tables import Tables

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def test_nested_lookup_then_unwind_equals_flat_join(spark):
    t = Tables.of(spark, data("odd"))
    renter = t["renter"].select("customer_id")
    cur = t.current("rental").select("customer_id", "rental_id", "inventory_id")
    nested = lookup_nested(renter, cur, "customer_id", "customer_id", "rentals", ["rental_id", "inventory_id"])
    flat_from_nested = unwind(nested, "rentals").select("customer_id", "rentals.rental_id", "rentals.inventory_id")
    flat = renter.join(cur, "customer_id").select("customer_id", "rental_id", "inventory_id")
    assert flat_from_nested.exceptAll(flat).count() == 0 and flat.exceptAll(flat_from_nested).count() == 0


def test_chunked_nested_lookup_equals_single_step(spark):
    t = Tables.of(spark, data("odd"))
    renter = t["renter"].select("customer_id")
    cur = t.current("rental").select("customer_id", "rental_id", "inventory_id", "return_date")
    fields = ["rental_id", "inventory_id", "return_date"]
    whole = lookup_nested(renter, cur, "customer_id", "customer_id", "rentals", fields)
    # Narrow ranges, so that most customers' arrays are joined from several pieces.
    chunked = lookup_nested(renter, cur, "customer_id", "customer_id", "rentals", fields, chunk_width=7)
    assert chunked.schema == whole.schema
    got = {r.customer_id: r.rentals for r in chunked.collect()}
    want = {r.customer_id: r.rentals for r in whole.collect()}
    assert got == want and any(len(v) > 7 for v in want.values())


def test_chunked_nested_lookup_orders_pieces_with_nulls_and_negatives(spark):
    renter = spark.createDataFrame([(1,), (2,)], "customer_id bigint")
    rows = [(1, 30, "c"), (1, -4, "a"), (1, None, "n"), (1, 3, "b"), (1, 31, "d")]
    right = spark.createDataFrame(rows, "customer_id bigint, k bigint, v string")
    got = {r.customer_id: [(x.k, x.v) for x in r.items]
           for r in lookup_nested(renter, right, "customer_id", "customer_id", "items", ["k", "v"],
                                  chunk_width=10).collect()}
    assert got == {1: [(None, "n"), (-4, "a"), (3, "b"), (30, "c"), (31, "d")], 2: []}


def test_clean_and_quarantined_rentals_partition_the_extract(spark):
    src = data("odd")
    target = os.path.join(tempfile.mkdtemp(prefix="validate-"), "out")
    quarantined = maintenance.validate_rentals(spark, src, target)
    clean = maintenance.clean_rentals(spark, target)
    rental = Tables.of(spark, src)["rental"]
    assert clean.columns == rental.columns
    keys = ["rental_id", "last_update"]
    # Repeats stay in the clean table; the report of failing rows lists them once.
    assert clean.count() + rental.join(quarantined.select(*keys), keys, "left_semi").count() == rental.count()
    assert clean.select(*keys).intersect(quarantined.select(*keys)).count() == 0
    assert quarantined.where(F.size("reasons") == 0).count() == 0


def test_in_stock_and_out_partition_inventory(spark):
    src = data("odd")
    inn = ledger.film_in_stock(spark, src).select("inventory_id")
    out = ledger.film_not_in_stock(spark, src).select("inventory_id")
    inventory = Tables.of(spark, src)["inventory"].select("inventory_id")
    assert inn.intersect(out).count() == 0
    both = inn.unionByName(out)
    assert both.count() == inventory.count()
    assert both.exceptAll(inventory).count() == 0


# Text without NUL (which database text cannot hold), with the characters the dump format escapes.
dump_text = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_characters="\x00",
                                                                   blacklist_categories=("Cs",)), max_size=30)
                      | st.sampled_from(["\\N", "\\", "\t", "a\\tb", "\r\n", "", " padded "]))


def _encode(value: str | None) -> str:
    """Dump text form of one value, written independently of the loader under test."""
    if value is None:
        return "\\N"
    out = []
    for ch in value:
        out.append({"\\": "\\\\", "\t": "\\t", "\n": "\\n", "\r": "\\r"}.get(ch, ch))
    return "".join(out)


@SETTINGS
@given(st.lists(st.tuples(dump_text, dump_text), min_size=1, max_size=8))
def test_dump_text_round_trip(spark, rows):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("a", T.StringType()),
                           T.StructField("b", T.StringType())])
    folder = tempfile.mkdtemp(prefix="reelhouse-dump-")
    with open(os.path.join(folder, "t.dat"), "w", encoding="utf-8", newline="\n") as fh:
        for i, (a, b) in enumerate(rows):
            fh.write(f"{i}\t{_encode(a)}\t{_encode(b)}\n")
        fh.write("\\.\n")
    good, bad = load_dump(spark, folder, schema)
    assert bad.count() == 0
    assert sorted(tuple(r) for r in good.collect()) == [(i, a, b) for i, (a, b) in enumerate(rows)]


def _versioned_rows(pairs):
    """(key, version, value) rows; the value follows from (key, version), as copies must agree."""
    return [(k, u, f"{k}-{u}") for k, u in pairs]


versions = st.lists(st.tuples(st.integers(1, 6), st.integers(0, 4)), min_size=1, max_size=25)


@SETTINGS
@given(versions, versions)
def test_upsert_is_order_free_and_idempotent(spark, first, second):
    schema = "k bigint, u int, v string"
    a = spark.createDataFrame(_versioned_rows(first), schema)
    b = spark.createDataFrame(_versioned_rows(second), schema)
    empty = a.limit(0)
    ab = upsert_latest(upsert_latest(empty, a, "k", "u"), b, "k", "u")
    ba = upsert_latest(upsert_latest(empty, b, "k", "u"), a, "k", "u")
    again = upsert_latest(ab, b, "k", "u")
    expected = {}
    for k, u in first + second:
        expected[k] = max(expected.get(k, -1), u)
    got = sorted(tuple(r) for r in ab.collect())
    assert got == sorted((k, u, f"{k}-{u}") for k, u in expected.items())
    assert sorted(tuple(r) for r in ba.collect()) == got
    assert sorted(tuple(r) for r in again.collect()) == got
    assert ab.where(F.col("k").isNull()).count() == 0

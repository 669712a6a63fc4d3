"""Statements, films rented together and duplicate customers, against plain versions."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reading import data, duck_for, rows_of, sql_rows
from reelhouse.plans import ledger, pairs, statements
from reelhouse.plans.duplicates import match_duplicate_customers
from tables import build, film, payment, rental, renter


@pytest.mark.parametrize("slice_rows", [1, 7, 500])
def test_cutting_large_customers_changes_no_balance(spark, slice_rows):
    got = rows_of(statements.customer_statement(spark, data("odd"), slice_rows))
    assert got == sql_rows(duck_for(data("odd")), statements.CUSTOMER_STATEMENT_SQL)


def test_last_balances_equal_the_customer_balances(spark):
    lines = statements.customer_statement(spark, data("sf0.01"), 1000)
    last = lines.groupBy("customer_id").agg(F.max_by("balance", F.struct("time", "kind", "id")).alias("last"))
    balances = ledger.customer_balance(spark, data("sf0.01"), "2100-01-01 00:00:00").select("customer_id", "balance")
    wrong = balances.join(last, "customer_id", "left").where(F.coalesce("last", F.lit(0)) != F.col("balance"))
    assert wrong.isEmpty() and last.count() > 100


def test_entries_of_one_moment_are_ordered_by_kind_and_id(spark):
    t = build(spark, film=[film(1, duration=3, rate="2.00")], renter=[renter(1)], inventory=[{"inventory_id": 1, "film_id": 1, "store_id": 1}],
              rental=[rental(5, 1, 1, 0, 5), rental(4, 1, 1, 5), rental(6, 1, 2, 5), rental(7, 9, 1, 5)],
              payment=[payment(2, 5, 1, "3.00", 5), payment(1, 99, 1, "-1.00", 5), payment(1, 99, 1, "-1.00", 5)])
    got = [(r.kind, r.id, float(r.balance)) for r in statements.customer_statement(spark, t).orderBy("time", "kind", "id").collect()]
    assert got == [("fee", 5, 2.0), ("fee", 4, 4.0), ("late fee", 5, 6.0), ("payment", 1, 7.0), ("payment", 2, 4.0)]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_films_rented_together_equal_sql(spark, folder):
    expected = {r[:2]: r[2:] for r in duck_for(data(folder)).execute(pairs.CO_RENTED_FILMS_SQL).fetchall()}
    got = {tuple(r)[:2]: tuple(r)[2:] for r in pairs.co_rented_films(spark, data(folder)).collect()}
    assert set(got) == set(expected)
    assert all(got[k] == pytest.approx(expected[k]) for k in got)


@pytest.mark.parametrize("min_both", [1, 2, 3, 4])
def test_owners_set_apart_still_count(spark, min_both):
    held = {(o, i) for o in range(12) for i in range(30) if o < 2 or (i * 7 + o) % (o + 2) == 0}
    owners = defaultdict(set)
    for o, i in held:
        owners[i].add(o)
    expected = {(a, b, n) for a in owners for b in owners if a < b and (n := len(owners[a] & owners[b])) >= min_both}
    got = pairs.shared_owners(spark.createDataFrame(sorted(held), "o long, i long"), "o", "i", min_both)
    assert {tuple(r) for r in got.collect()} == expected


def _edits(a: str, b: str) -> int:
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
        before = row
    return before[-1]


def test_duplicate_customers_equal_all_pairs_compared(spark):
    """Made-up names: misspelt, repeated, accented, very short, empty and in other places."""
    names = ["Ann Lee", "ANN  Lee ", "An Lee", "Ana Leé", "Anne Leee", "Bob Stone", "Bbo Stone", "Bob Stonier", " ", "A B", "B A",
             "Ünal Çelik", "Unal Celik", "Ann Lee", "Lee Ann", "Stone Bob"]
    people = [(i, *name.split(" ", 1), 1 + i % 3) for i, name in enumerate(names)] + [(90, "Ann", "Lee", 9), (91, "Ann", None, 1)]
    places = {1: (7, "North"), 2: (7, "North"), 3: (7, "South")}
    t = build(spark, renter=[renter(i, first, last, address=a) for i, first, last, a in people],
              address=[{"address_id": a, "city_id": c, "district": d} for a, (c, d) in places.items()])
    plain = [(i, " ".join(f"{first} {last}".lower().split()), places[a]) for i, first, last, a in people if a in places and last is not None]
    expected = {(i, j, n) for i, x, p in plain for j, y, q in plain if i < j and p == q and (n := _edits(x, y)) <= 2}
    got = [tuple(r) for r in match_duplicate_customers(t["renter"], t["address"]).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_forms_of_names_are_never_sent_whole(spark):
    t = build(spark, renter=[renter(1), renter(2)])
    plan = match_duplicate_customers(t["renter"], t["address"])._jdf.queryExecution().toString()
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan


def test_pairs_are_dealt_by_their_number(spark, monkeypatch):
    monkeypatch.setattr(pairs, "_PAIRS_PER_TASK", 10)
    held = spark.createDataFrame([(o, i) for o in range(5) for i in range(o, o + 6)], "o long, i long")
    got = pairs.shared_owners(held, "o", "i", 1)
    assert "REPARTITION_BY_NUM" in got._jdf.queryExecution().toString()
    assert {(r.a, r.b): r.both for r in got.collect()} == {
        (a, b): n for a in range(10) for b in range(a + 1, 10) if (n := sum(o <= a and b < o + 6 for o in range(5)))}

"""Hand-built edge cases for the reports, views, stock and balance queries."""

from __future__ import annotations

from decimal import Decimal

from tables import build, film, payment, rental, renter, ts
from reelhouse.plans import ledger, reports


def test_top_k_ties_break_by_smaller_key(spark):
    fa = [{"actor_id": a, "film_id": f} for a in (5, 3, 9) for f in (1, 2)] + [{"actor_id": 7, "film_id": 1}]
    t = build(spark, film_actor=fa, actor=[{"actor_id": 3, "first_name": "A", "last_name": "B"}])
    got = [tuple(r) for r in reports.top_actors(spark, t, k=2).collect()]
    assert got == [(3, "A", "B", 2), (5, None, None, 2)]


def test_actors_sharing_a_name_stay_apart(spark):
    fa = [{"actor_id": 1, "film_id": 1}, {"actor_id": 2, "film_id": 1}, {"actor_id": 2, "film_id": 2}]
    actors = [{"actor_id": i, "first_name": "SAM", "last_name": "ROE"} for i in (1, 2)]
    t = build(spark, film_actor=fa, actor=actors)
    assert [r.actor_id for r in reports.top_actors(spark, t).collect()] == [2, 1]


def test_films_per_store_counts_titles_exactly(spark):
    films = [film(1, "X"), film(2, "X"), film(3, "X "), film(4, "x")]
    inv = [{"inventory_id": i, "film_id": f, "store_id": 1} for i, f in enumerate([1, 2, 3, 4, 99], 1)]
    t = build(spark, film=films, inventory=inv)
    by_title = reports.films_per_store(spark, t).collect()
    by_id = reports.films_per_store(spark, t, by="film_id").collect()
    assert [tuple(r) for r in by_title] == [(1, 3)]
    assert [tuple(r) for r in by_id] == [(1, 4)]


def test_current_version_and_repeats(spark):
    rows = [rental(1, 10, 1, 0, None, upd=0), rental(1, 10, 1, 0, 2, upd=5), rental(1, 10, 1, 0, 2, upd=5),
            rental(2, 10, 2, 1, None, upd=1)]
    t = build(spark, rental=rows, inventory=[{"inventory_id": 10, "film_id": 1, "store_id": 1}], film=[film(1)])
    got = {r.customer_id: r.rental_count for r in reports.top_customers_by_rentals(spark, t).collect()}
    assert got == {1: 1, 2: 1}
    stock = {r.inventory_id: r.in_stock for r in ledger.inventory_in_stock(spark, t).collect()}
    assert stock == {10: False}


def test_stock_never_rented_returned_and_out_twice(spark):
    inv = [{"inventory_id": i, "film_id": 1, "store_id": 1} for i in (1, 2, 3)]
    rents = [rental(1, 2, 7, 0, 3), rental(2, 3, 8, 1), rental(3, 3, 9, 2)]
    t = build(spark, inventory=inv, rental=rents, film=[film(1)])
    stock = {r.inventory_id: r.in_stock for r in ledger.inventory_in_stock(spark, t).collect()}
    assert stock == {1: True, 2: True, 3: False}
    inn = {r.inventory_id for r in ledger.film_in_stock(spark, t).collect()}
    out = [r.inventory_id for r in ledger.film_not_in_stock(spark, t).collect()]
    assert inn == {1, 2} and out == [3]
    held = {r.inventory_id: r.customer_id for r in ledger.inventory_held_by_customer(spark, t).collect()}
    assert held == {1: None, 2: None, 3: 9}
    avail = [tuple(r) for r in ledger.store_film_availability(spark, t).collect()]
    assert avail == [(1, 1, 3, 1, 2)]


def test_late_fees_whole_days(spark):
    films = [film(1, duration=3)]
    inv = [{"inventory_id": 1, "film_id": 1, "store_id": 1}]
    rents = [
        rental(1, 1, 1, 0, 3),             # on time: exactly 3 days
        rental(2, 1, 1, 0, 3, ret_hour=23),  # 23 hours over: not a whole day
        rental(3, 1, 1, 0, 4, ret_hour=1),   # 25 hours over: one day late
        rental(4, 1, 1, 0, None),          # never returned
    ]
    t = build(spark, film=films, inventory=inv, rental=rents, renter=[renter(1), renter(2)])
    fees = [tuple(r) for r in ledger.late_fees(spark, t).collect()]
    assert fees == [(3, 1, 4, 1, Decimal("1.00"))]
    bal = {r.customer_id: tuple(r)[1:] for r in ledger.customer_balance(spark, t).collect()}
    assert bal[1] == (Decimal("11.96"), Decimal("1.00"), Decimal("0.00"), Decimal("12.96"))
    assert bal[2] == (Decimal("0.00"),) * 4


def test_rewards_thresholds_are_strict(spark):
    pays = [payment(i, i, 1, "5.00", 0) for i in range(1, 5)]          # 4 payments, 20.00: not > 20
    pays += [payment(10 + i, 10 + i, 2, "6.00", 30) for i in range(4)]  # Jan 31: 4 payments, 24.00
    t = build(spark, payment=pays, renter=[renter(1), renter(2)])
    got = [r.customer_id for r in ledger.rewards_report(spark, t, as_of="2024-04-10").collect()]
    assert got == [2]


def test_rewards_rejects_non_positive_thresholds(spark):
    import pytest

    t = build(spark)
    with pytest.raises(ValueError):
        ledger.rewards_report(spark, t, min_monthly_purchases=0)


def test_top_spender_missing_from_renter_is_dropped(spark):
    pays = [payment(1, 1, 1, "9.00", 0), payment(2, 2, 2, "5.00", 0)]
    t = build(spark, payment=pays, renter=[renter(2)])
    got = [r.customer_id for r in reports.top_customers_by_spending(spark, t, k=1).collect()]
    assert got == []
    got = [r.customer_id for r in reports.top_customers_by_spending(spark, t, k=1, join_first=True).collect()]
    assert got == [2]


def test_lookup_nested_empty_array_and_order(spark):
    from reelhouse.plans.ledger import customer_rentals_nested

    rents = [rental(5, 1, 1, 0), rental(3, 1, 1, 1, 2), rental(4, 1, 9, 0)]
    t = build(spark, rental=rents, renter=[renter(1), renter(2)])
    got = {r.customer_id: [x.rental_id for x in r.rentals] for r in customer_rentals_nested(spark, t).collect()}
    assert got == {1: [3, 5], 2: []}


def test_short_films_exclude_null_and_sixty(spark):
    films = [film(1, length=59), film(2, length=60), film(3, length=None)]
    inv = [{"inventory_id": i, "film_id": i, "store_id": 1} for i in (1, 2, 3)]
    rents = [rental(1, 1, 1, 0), rental(2, 1, 1, 1), rental(3, 2, 1, 2), rental(4, 3, 1, 3)]
    t = build(spark, film=films, inventory=inv, rental=rents)
    assert reports.short_film_count(spark, t).first()[0] == 1
    assert reports.short_film_rentals(spark, t).first()[0] == 2


def test_category_rentals_include_empty_categories(spark):
    cats = [{"category_id": 1, "name": "A"}, {"category_id": 2, "name": "B"}]
    t = build(spark, category=cats, film=[film(1)], film_category=[{"film_id": 1, "category_id": 1}],
              inventory=[{"inventory_id": 1, "film_id": 1, "store_id": 1}],
              rental=[rental(1, 1, 1, 0, 1)], payment=[payment(1, 1, 1, "3.50", 1), payment(1, 1, 1, "3.50", 1)])
    got = {r.category_id: (r.total_rentals, r.total_sales) for r in ledger.category_rentals_and_sales(spark, t).collect()}
    assert got == {1: (1, Decimal("3.50")), 2: (0, Decimal("0.00"))}


def test_overdue_uses_due_date(spark):
    t = build(spark, film=[film(1, duration=3)], inventory=[{"inventory_id": 1, "film_id": 1, "store_id": 1}],
              rental=[rental(1, 1, 1, 0), rental(2, 1, 2, 10)], renter=[renter(1)])
    got = [tuple(r) for r in ledger.overdue_rentals(spark, t, as_of="2024-01-12 00:00:00").collect()]
    assert got == [(1, 1, "Ann Lee", None, "T", ts(0), ts(3), 8)]


def test_month_three_back_wraps_years_and_leap_february():
    import datetime as dt

    from reelhouse.functions.expressions import month_three_back

    assert month_three_back(dt.date(2024, 5, 31)) == (dt.date(2024, 2, 1), dt.date(2024, 2, 29))
    assert month_three_back(dt.date(2025, 2, 10)) == (dt.date(2024, 11, 1), dt.date(2024, 11, 30))
    assert month_three_back(dt.date(2025, 3, 1)) == (dt.date(2024, 12, 1), dt.date(2024, 12, 31))


def test_rewards_month_includes_its_last_second(spark):
    import datetime as dt

    last = dt.datetime(2024, 2, 29, 23, 59, 59)
    pays = [payment(i, i, 1, "6.00", 0) for i in range(1, 5)]
    pays = [dict(p, payment_date=last) for p in pays]
    t = build(spark, payment=pays, renter=[renter(1)])
    got = [r.customer_id for r in ledger.rewards_report(spark, t, as_of="2024-05-02").collect()]
    assert got == [1]

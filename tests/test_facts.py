"""Nested documents, source profiles, sign-ups and erasure on small tables made up for the tests."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from reading import data, duck_for, rows_of, sql_rows
from reelhouse.plans import facts, privacy, profile, signups
from reelhouse.streaming import rentals as streams
from tables import build, film, rental, renter, ts


def test_film_documents_unwind_to_the_flat_joins(spark):
    docs = facts.film_documents(spark, data("odd"))
    con = duck_for(data("odd"))
    assert docs.count() == con.execute("SELECT count(*) FROM film").fetchone()[0]
    assert docs.where("categories IS NULL OR actors IS NULL OR stock IS NULL").isEmpty()
    for column, flat in (
        ("categories", "SELECT film_id, category_id, name FROM film_category JOIN category USING (category_id) SEMI JOIN film USING (film_id)"),
        ("actors", "SELECT film_id, actor_id, first_name, last_name FROM film_actor JOIN actor USING (actor_id) SEMI JOIN film USING (film_id)"),
        ("stock", "SELECT film_id, store_id, count(*) FROM inventory SEMI JOIN film USING (film_id) GROUP BY ALL"),
    ):
        assert rows_of(docs.select("film_id", F.inline(column))) == sql_rows(con, flat)


def test_rental_documents_stay_within_their_range(spark):
    t = build(spark, renter=[renter(1), renter(2)], rental=[rental(i, 5, 1, i, i + 1) for i in range(25)] + [rental(99, 5, 3, 1)])
    docs = facts.customer_rental_documents(spark, t, width=10).collect()
    assert sorted((d.customer_id, d.id_range, [r.rental_id for r in d.rentals]) for d in docs if d.rentals) == [
        (1, 0, list(range(10))), (1, 1, list(range(10, 20))), (1, 2, list(range(20, 25)))]
    assert [(d.customer_id, d.id_range) for d in docs if not d.rentals] == [(2, None)]


def test_a_copy_rented_twice_at_once_is_out_once(spark):
    # Out for days 1-3 and 2-5; returned before it began; open from day 8.
    rents = [rental(1, 5, 1, 1, 4), rental(2, 5, 1, 2, 6), rental(3, 6, 1, 5, 3), rental(4, 6, 1, 8)]
    t = build(spark, rental=rents, inventory=[{"inventory_id": i, "film_id": 1, "store_id": 1} for i in (5, 6)])
    days = facts.daily_copies_out(spark, t, "2024-01-01", "2024-01-10").orderBy("day").collect()
    assert [d.copies_out for d in days] == [0, 1, 1, 1, 1, 1, 0, 0, 1, 1] and {d.copies for d in days} == {2}


def test_profile_finds_added_relations(spark, tmp_path):
    rows = [(1, "a", [1, 2]), (2, "A", [2, 1]), (2, "", []), (None, None, None)]
    spark.createDataFrame(rows, "id long, `na.me` string, list array<int>").write.parquet(str(tmp_path / "added.parquet"))
    spark.createDataFrame([], "x int").write.parquet(str(tmp_path / "empty.parquet"))
    (tmp_path / "notes.txt").write_text("no relation")
    assert rows_of(profile.profile_source(spark, str(tmp_path))) == [
        ("added", "id", 1, 4, 1, 2), ("added", "list", 3, 4, 1, 3), ("added", "na.me", 2, 4, 1, 3), ("empty", "x", 1, 0, 0, 0)]


def test_incomplete_signups_are_turned_away(spark, tmp_path):
    t = build(spark, renter=[renter(7)], address=[{"address_id": 40, "address": "1 Road"}])
    asked = spark.createDataFrame(
        [(3, 1, "Bo", "", None, "2 Road", "D", 1, None, ""), (1, 1, "Cy", "Ash", "c@x.test", "3 Road", "D", 1, "12345", "5"),
         (2, 1, "Di", None, None, None, "D", 1, None, "5")],
        "src_id long, store_id long, first_name string, last_name string, email string, address string, district string,"
        " city_id long, postal_code string, phone string")
    target = str(tmp_path / "out")
    new = signups.import_customers(spark, t, asked, target).orderBy("src_id").collect()
    assert [(r.src_id, r.customer_id, r.address_id, r.activebool, r.active) for r in new] == [(1, 8, 41, True, None), (3, 9, 42, True, None)]
    assert spark.read.parquet(os.path.join(target, "renter")).count() == spark.read.parquet(os.path.join(target, "address")).count() == 3
    assert [r.missing for r in spark.read.parquet(os.path.join(target, "quarantine")).collect()] == [["last_name", "address"]]


def test_shared_addresses_outlive_erased_customers(spark, tmp_path):
    gone = [renter(1, address=1) | {"activebool": False}, renter(2, address=2) | {"activebool": False}]
    t = build(spark, renter=[*gone, renter(3, address=2), renter(4, address=3) | {"activebool": False}],
              rental=[rental(1, 5, 4, 1), rental(2, 5, 1, 1, 2)],
              address=[{"address_id": i, "address": f"{i} Road", "phone": "5"} for i in (1, 2, 3)])
    target = str(tmp_path / "out")
    assert {r.customer_id for r in privacy.erase_inactive_customers(spark, t, target).where("first_name = 'erased'").collect()} == {1, 2}
    kept = {r.address_id: r.address for r in spark.read.parquet(os.path.join(target, "address")).collect()}
    assert kept == {1: "", 2: "2 Road", 3: "3 Road"}


def test_payments_match_whichever_stream_is_ahead(spark, tmp_path):
    source, run = str(tmp_path / "source"), str(tmp_path / "run")
    t = build(spark, rental=[rental(1, 5, 1, 1), rental(2, 5, 1, 2), rental(1, 5, 1, 1, 2, upd=3)])
    paid = spark.createDataFrame([(1, 1, 1, 1, 2, ts(1)), (2, 1, 1, 9, 3, ts(2)), (1, 1, 1, 1, 2, ts(1))],
                                 "payment_id long, customer_id long, staff_id long, rental_id long, amount int, payment_date timestamp_ntz")
    paid = paid.withColumn("amount", F.col("amount").cast("decimal(5,2)"))
    t["rental"].where("rental_id = 2").write.parquet(f"{source}/rental.parquet")
    paid.write.parquet(f"{source}/payment.parquet")
    first = streams.stream_reconcile_payments(spark, source, run)
    assert {r.rental_id: r.status for r in first.collect()} == {1: "unknown rental", 2: "unpaid", 9: "unknown rental"}
    t["rental"].where("rental_id = 1").write.mode("append").parquet(f"{source}/rental.parquet")
    second = streams.stream_reconcile_payments(spark, source, run)
    assert {r.rental_id: (r.payments, int(r.paid), r.status) for r in second.collect()} == {
        1: (1, 2, "paid"), 2: (0, 0, "unpaid"), 9: (1, 3, "unknown rental")}

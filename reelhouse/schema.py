"""Declared schemas, keys and rules of the film-rental model.

Everything here is data: the source tables' StructTypes, their primary and
unique keys, foreign keys, column defaults and domain rules.  Operators in
:mod:`reelhouse.operators` take these declarations as arguments, so the same
code checks or changes any table that is described the same way.
"""

from __future__ import annotations

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
B = T.BooleanType()
TS = T.TimestampNTZType()
D = T.DateType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Source tables of the rental chain, as the jobs receive them.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "film": _struct(
        ("film_id", L), ("title", S), ("description", S), ("release_year", I),
        ("language_id", L), ("rental_duration", I), ("rental_rate", T.DecimalType(4, 2)),
        ("length", I), ("replacement_cost", T.DecimalType(5, 2)), ("rating", S),
        ("special_features", T.ArrayType(S)), ("fulltext", S), ("last_update", TS),
    ),
    "actor": _struct(("actor_id", L), ("first_name", S), ("last_name", S), ("last_update", TS)),
    "film_actor": _struct(("actor_id", L), ("film_id", L), ("last_update", TS)),
    "category": _struct(("category_id", L), ("name", S), ("last_update", TS)),
    "film_category": _struct(("film_id", L), ("category_id", L), ("last_update", TS)),
    "inventory": _struct(("inventory_id", L), ("film_id", L), ("store_id", L), ("last_update", TS)),
    "store": _struct(("store_id", L), ("manager_staff_id", L), ("address_id", L), ("last_update", TS)),
    "staff": _struct(
        ("staff_id", L), ("first_name", S), ("last_name", S), ("address_id", L), ("email", S),
        ("store_id", L), ("active", B), ("username", S), ("password", S),
        ("picture", T.BinaryType()), ("last_update", TS),
    ),
    "renter": _struct(
        ("customer_id", L), ("store_id", L), ("first_name", S), ("last_name", S), ("email", S),
        ("address_id", L), ("activebool", B), ("create_date", D), ("last_update", TS), ("active", I),
    ),
    "address": _struct(
        ("address_id", L), ("address", S), ("address2", S), ("district", S), ("city_id", L),
        ("postal_code", S), ("phone", S), ("last_update", TS),
    ),
    "rental": _struct(
        ("rental_id", L), ("rental_date", TS), ("inventory_id", L), ("customer_id", L),
        ("return_date", TS), ("staff_id", L), ("last_update", TS),
    ),
    "payment": _struct(
        ("payment_id", L), ("customer_id", L), ("staff_id", L), ("rental_id", L),
        ("amount", T.DecimalType(5, 2)), ("payment_date", TS),
    ),
    # Cities and countries come from these two shared reference tables.
    "nation": _struct(("n_nationkey", I), ("n_name", S), ("n_regionkey", I)),
    "region": _struct(("r_regionkey", I), ("r_name", S)),
}

RENTAL_TABLES = (
    "film", "actor", "film_actor", "category", "film_category", "inventory",
    "store", "staff", "renter", "address", "rental", "payment",
)

# Primary keys and unique constraints: (table, key columns).
UNIQUE_KEYS: list[tuple[str, tuple[str, ...]]] = [
    ("film", ("film_id",)),
    ("actor", ("actor_id",)),
    ("category", ("category_id",)),
    ("inventory", ("inventory_id",)),
    ("store", ("store_id",)),
    ("staff", ("staff_id",)),
    ("renter", ("customer_id",)),
    ("address", ("address_id",)),
    ("rental", ("rental_id",)),
    ("payment", ("payment_id",)),
    ("film_actor", ("actor_id", "film_id")),
    ("film_category", ("film_id", "category_id")),
    ("store", ("manager_staff_id",)),
    ("rental", ("rental_date", "inventory_id", "customer_id")),
]

# Foreign keys: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("film_actor", "actor_id", "actor", "actor_id"),
    ("film_actor", "film_id", "film", "film_id"),
    ("film_category", "film_id", "film", "film_id"),
    ("inventory", "film_id", "film", "film_id"),
    ("film_category", "category_id", "category", "category_id"),
    ("rental", "inventory_id", "inventory", "inventory_id"),
    ("rental", "customer_id", "renter", "customer_id"),
    ("payment", "customer_id", "renter", "customer_id"),
    ("rental", "staff_id", "staff", "staff_id"),
    ("payment", "staff_id", "staff", "staff_id"),
    ("store", "manager_staff_id", "staff", "staff_id"),
    ("payment", "rental_id", "rental", "rental_id"),
    ("renter", "address_id", "address", "address_id"),
    ("staff", "address_id", "address", "address_id"),
    ("store", "address_id", "address", "address_id"),
    ("address", "city_id", "nation", "n_nationkey"),
]

# Declared string lengths: varchar(n) columns whose length is checked.
MAX_LENGTHS: list[tuple[str, str, int]] = [
    ("film", "title", 255),
    ("actor", "first_name", 45),
    ("actor", "last_name", 45),
    ("renter", "first_name", 45),
    ("renter", "last_name", 45),
    ("category", "name", 25),
    ("renter", "email", 50),
    ("address", "address", 50),
    ("address", "address2", 50),
    ("address", "district", 20),
    ("address", "postal_code", 10),
    ("address", "phone", 20),
    ("staff", "username", 16),
    ("staff", "password", 40),
]

# The mpaa_rating enumeration, in declared order.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")

# The year domain: release years from 1901 to 2155 inclusive.
YEAR_RANGE = (1901, 2155)

# Enumeration, range and not-null rules: (table, column, rule, argument).
DOMAIN_RULES: list[tuple[str, str, str, object]] = [
    ("film", "rating", "enum", RATINGS),
    ("film", "release_year", "range", YEAR_RANGE),
    ("film", "title", "not_null", None),
    ("rental", "rental_date", "not_null", None),
]

# Column defaults of the film table, applied to new rows.
FILM_DEFAULTS: dict[str, object] = {
    "rental_duration": 3,
    "rental_rate": "4.99",
    "replacement_cost": "19.99",
    "rating": "G",
}

# Column defaults of new renter rows; their dates are the load time's.
RENTER_DEFAULTS: dict[str, object] = {"activebool": True}

# Tables whose store_id refers to store.store_id (no declared foreign key, but
# the same meaning), used when store keys change.
STORE_CHILDREN = (("inventory", "store_id"), ("staff", "store_id"), ("renter", "store_id"))

# Value written into null rental timestamps during migration.
MIGRATION_NULL_TIMESTAMP = "2005-05-24 00:00:00"

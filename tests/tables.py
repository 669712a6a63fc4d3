"""Small hand-built rental tables for edge cases.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from reelhouse.schema import TABLE_SCHEMAS
from reelhouse.sources.tables import Tables

TS = dt.datetime(2024, 1, 1)


def ts(day: int, hour: int = 0) -> dt.datetime:
    return TS + dt.timedelta(days=day, hours=hour)


def frame(spark: SparkSession, name: str, rows: list[dict]):
    schema = TABLE_SCHEMAS[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def film(fid, title="T", length=90, duration=3, rate="2.99"):
    return {"film_id": fid, "title": title, "description": None, "release_year": 2000, "language_id": 1,
            "rental_duration": duration, "rental_rate": Decimal(rate), "length": length,
            "replacement_cost": Decimal("19.99"), "rating": "G", "special_features": None,
            "fulltext": "", "last_update": TS}


def rental(rid, inv, cust, day, ret_day=None, staff=1, upd=0, ret_hour=0):
    return {"rental_id": rid, "rental_date": ts(day), "inventory_id": inv, "customer_id": cust,
            "return_date": None if ret_day is None else ts(ret_day, ret_hour), "staff_id": staff,
            "last_update": ts(day, upd)}


def payment(pid, rid, cust, amount, day, staff=1):
    return {"payment_id": pid, "customer_id": cust, "staff_id": staff, "rental_id": rid,
            "amount": Decimal(amount), "payment_date": ts(day)}


def renter(cid, first="Ann", last="Lee", store=1, address=1):
    return {"customer_id": cid, "store_id": store, "first_name": first, "last_name": last,
            "email": None, "address_id": address, "activebool": True, "create_date": dt.date(2020, 1, 1),
            "last_update": TS, "active": 1}


def build(spark: SparkSession, **tables: list[dict]) -> Tables:
    """A Tables with the given rows; tables not named are empty."""
    frames = {name: frame(spark, name, tables.get(name, [])) for name in TABLE_SCHEMAS}
    return Tables(spark, frames=frames)

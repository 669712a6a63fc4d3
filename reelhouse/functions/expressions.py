"""Column expressions used across the jobs.

All are built from Spark's own functions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"


def col_or(c: "str | Column") -> Column:
    return F.col(c) if isinstance(c, str) else c


def capitalize_first(c: "str | Column") -> Column:
    """Upper-case the first character and lower-case the rest (unlike initcap,
    which changes every word)."""
    c = col_or(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def full_name(first: "str | Column", last: "str | Column", sep: str = " ") -> Column:
    """first + sep + last; null when either part is null (concat, not concat_ws)."""
    return F.concat(col_or(first), F.lit(sep), col_or(last))


def format_currency(c: "str | Column") -> Column:
    """'$' followed by the amount with two decimals and no thousands separator."""
    return F.concat(F.lit("$"), col_or(c).cast("decimal(18,2)").cast("string"))


def whole_days(start: "str | Column", end: "str | Column") -> Column:
    """Whole 24-hour periods from start to end (elapsed time, not date boundaries)."""
    return F.timestamp_diff("DAY", col_or(start), col_or(end))


def add_days(ts: "str | Column", days: "str | Column") -> Column:
    """Timestamp plus a whole number of days."""
    return F.timestamp_add("DAY", col_or(days), col_or(ts))


def month_end(ts: "str | Column") -> Column:
    """Last day of the timestamp's month, as a date; null stays null."""
    return F.last_day(col_or(ts))


def month_three_back(as_of: dt.date) -> tuple[dt.date, dt.date]:
    """First and last day of the calendar month three months before as_of's month."""
    y, m = as_of.year, as_of.month - 3
    while m <= 0:
        m += 12
        y -= 1
    first = dt.date(y, m, 1)
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def secret_text(seed: "str | Column", key: "str | Column", length: int = 12) -> Column:
    """A reproducible secret of ``length`` printable characters per row.

    Character i (1-based) has code 33 + (n mod 94), where n is the first eight
    hex digits of the SHA-256 of ``seed:key:i``.  Deterministic, so retried
    tasks agree; it is a parity feature, not a safe way to mint passwords.
    """
    seed_c = F.lit(seed) if isinstance(seed, str) else seed
    key_s = col_or(key).cast("string")

    def char_at(i: Column) -> Column:
        digest = F.sha2(F.concat(seed_c, F.lit(":"), key_s, F.lit(":"), i.cast("string")), 256)
        n = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
        return F.chr(F.lit(33) + F.pmod(n, F.lit(94)))

    return F.array_join(F.transform(F.sequence(F.lit(1), F.lit(length)), char_at), "")


def sha256_hex(c: "str | Column") -> Column:
    """Lower-case hex SHA-256 of the UTF-8 text."""
    return F.sha2(col_or(c), 256)


def sorted_join(values: Column, sep: str = ", ") -> Column:
    """Join an array of strings in ascending binary order."""
    return F.array_join(F.array_sort(values), sep)

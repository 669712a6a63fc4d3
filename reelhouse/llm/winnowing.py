"""Document fingerprints by winnowing, in column expressions only.

White space is left out, and every run of ``GRAM`` characters is hashed; of
each ``WINDOW`` neighbouring hashes the smallest is kept, the rightmost if
there are several, with its position.  Two texts that share ``GRAM + WINDOW - 1``
characters in a row share a fingerprint entry for them, in any script and
however the texts are spaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse.llm.columns import let

GRAM = 8
WINDOW = 8

# A hash and its position are kept in one number: the smallest then has the smallest hash and, among equal
# hashes, the largest position.
_POSITION_BITS = 30
_LAST = (1 << _POSITION_BITS) - 1

# Texts are cut as UTF-32, where the place of a character follows from its number.
_WIDTH = 4


def _grams(data: Column) -> Column:
    """Hash of every ``GRAM`` characters in a row with its place in bytes; of all characters if there are fewer."""
    size = _WIDTH * GRAM
    starts = F.sequence(F.lit(1), F.greatest(F.length(data) - (size - 1), F.lit(1)), F.lit(_WIDTH))
    return F.transform(starts, lambda at: F.xxhash64(F.substring(data, at, F.lit(size))).bitwiseAND(
        F.lit(~_LAST)).bitwiseOR((F.lit(_LAST) - at).cast("long")))


def _window_minima(values: Column, width: int = 1) -> Column:
    """The smallest of each ``WINDOW`` neighbours, from ``values`` that are the smallest of ``width`` each."""
    if width == WINDOW:
        return F.slice(values, 1, F.greatest(F.size(values) - (WINDOW - 1), F.lit(1)))
    step = min(width, WINDOW - width)
    wider = F.zip_with(values, F.slice(values, step + 1, F.size(values)), lambda a, b: F.least(a, b))
    return let(wider, lambda v: _window_minima(v, width + step))


def fingerprint(text: Column) -> Column:
    """The packed fingerprint entries of a text, in order; empty if it is null or only white space."""

    def of_characters(data: Column) -> Column:
        return F.when(F.length(data) > 0, let(_grams(data), lambda g: F.array_distinct(_window_minima(g)))).otherwise(
            F.array().cast("array<long>"))

    return let(F.encode(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", ""), "UTF-32"), of_characters)


def entries(packed: Column) -> Column:
    """array<struct<hash, position>> of packed entries; the position counts characters but white space from 0."""
    return F.transform(packed, lambda v: F.struct(
        F.shiftright(v, _POSITION_BITS).alias("hash"), F.shiftright(_LAST - v.bitwiseAND(F.lit(_LAST)), 2).cast("int").alias("position")))


def likeness(a: Column, b: Column) -> Column:
    """Shared hashes of two packed fingerprints among all of theirs, 0 to 1; 1 if both are empty."""

    def hashes(packed: Column) -> Column:
        return F.array_distinct(F.transform(packed, lambda v: F.shiftright(v, _POSITION_BITS)))

    def share(pair: Column) -> Column:
        both, sizes = F.size(F.array_intersect(pair["a"], pair["b"])), F.size(pair["a"]) + F.size(pair["b"])
        return F.when(sizes == 0, 1.0).otherwise(both / (sizes - both))

    return let(F.struct(hashes(a).alias("a"), hashes(b).alias("b")), share)


def fingerprints(docs: DataFrame) -> DataFrame:
    """``docs`` with ``fingerprint``, an array of (hash, position); a null text has an empty one.

    Rows are independent; a column named fingerprint is replaced.
    """
    return docs.withColumn("fingerprint", entries(fingerprint(F.col("text"))))


def _digest(packed: Column) -> Column:
    return F.sha2(F.array_join(packed.cast("array<string>"), ","), 256)


def compared_fingerprints(texts: DataFrame) -> DataFrame:
    """Fingerprint an ``edited`` form of ``text`` and tell how alike it and the next text are to the text.

    ``packed`` and ``next_packed`` are the fingerprints of the text and the next one.
    """
    packed = texts.select("doc_id", "text", "edited", F.struct(
        F.col("packed").alias("text"), fingerprint(F.col("edited")).alias("edited"),
        F.coalesce("next_packed", F.array().cast("array<long>")).alias("next")).alias("f"))
    return packed.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        let(F.col("f"), lambda f: F.struct(
            _digest(f["text"]).alias("fingerprint"), _digest(f["edited"]).alias("edited_fingerprint"),
            likeness(f["text"], f["edited"]).alias("near_edited"), likeness(f["text"], f["next"]).alias("near_next"))).alias("r")
    ).select("doc_id", "n_chars", "edited_sha256", "r.*")

"""Finding secrets in texts, in column expressions only.

Three patterns find assigned passwords and keys, cloud access keys and long
hexadecimal strings.  Beyond them, every long token is put to a battery of
randomness tests for the encoding it seems to be in: whether vowels, other
letters of either case, digits and signs are as frequent as the encoding's
symbols make them (chi-squared), whether they alternate as often as by chance
(runs), and whether neighbouring symbols are uncorrelated.  Words and
identifiers fail these tests, joined by separators or not; keys don't.

How well a token must pass is decided over the whole corpus, separately for
each length band.  Random tokens pass evenly well and badly; where more pass
badly, the surplus is ordinary tokens.  The limit is the lowest that keeps their
share among the reported tokens at ``FALSE_REPORTS`` or, if none does, the one that
loses ``LOST_KEYS`` of the random ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.columns import let, running
from reelhouse.llm.tables import one_per_id, read_table
from reelhouse.sources.store import materialize

# kind -> pattern and the group whose length counts.
PATTERNS = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
RANDOM = "random"
_TOKEN = r"[A-Za-z0-9+/_-]{20,}"

FALSE_REPORTS, LOST_KEYS = 0.05, 0.07
# Lower ends of the length bands.
BANDS = (20, 28, 40, 64, 128)

_DIGITS, _LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# The symbols of each encoding; a token is taken to be in the first that has all of its own, or in base64.
_ALPHABETS = {
    "^[0-9a-f]+$": _DIGITS + "abcdef",
    "^[0-9A-F]+$": _DIGITS + "ABCDEF",
    "^[A-Z2-7]+$": _LETTERS.upper() + "234567",
    "^[a-z2-7]+$": _LETTERS + "234567",
    "^[A-Z0-9]+$": _DIGITS + _LETTERS.upper(),
    "^[a-z0-9]+$": _DIGITS + _LETTERS,
    "": _LETTERS.upper() + _LETTERS + _DIGITS + "+/",
}
# Kinds of symbols, each with a sign that stands for it.
_KINDS = {"v": "aeiou", "c": "bcdfghjklmnpqrstvwxyz", "V": "AEIOU", "C": "BCDFGHJKLMNPQRSTVWXYZ", "0": _DIGITS, "+": "+/"}


def _matches(text: Column, pattern: str, group: int, least: int) -> Column:
    """array<struct<start, end, value>> of the leftmost matches, in characters, whose group is long enough."""
    found = F.struct(
        F.transform(F.split(text, pattern, -1), lambda p: F.length(p)).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))

    def placed(f: Column) -> Column:
        # Where each match ends: all gaps and matches up to it.
        sizes = F.zip_with(F.slice(f["gap"], 1, F.size(f["match"])), f["match"], lambda g, m: g + F.length(m))
        ends = running(sizes, lambda a, b: a + b)
        rows = F.zip_with(ends, F.arrays_zip(f["match"].alias("match"), f["value"].alias("value")), lambda end, m: F.struct(
            (end - F.length(m["match"])).alias("start"), end.alias("end"), m["value"].alias("value")))
        return F.filter(rows, lambda r: F.length(r["value"]) >= least)

    return F.when(text.rlike(pattern), let(found, placed)).otherwise(
        F.array().cast("array<struct<start: int, end: int, value: string>>"))


def _tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z`` (an approximation good to a few per cent)."""
    far = 0.5 * F.exp(-0.717 * F.abs(z) - 0.416 * z * z)
    return F.when(z > 0, far).otherwise(1 - far)


def _expected(alphabet: str) -> Column:
    """What random tokens of an alphabet look like: shares of the kinds, and how often neighbours differ in kind."""
    shares = [sum(c in symbols for c in alphabet) / len(alphabet) for symbols in _KINDS.values()]
    same, cubes = sum(q ** 2 for q in shares), sum(q ** 3 for q in shares)
    return F.struct(
        F.lit(alphabet).alias("alphabet"), F.array(*map(F.lit, shares)).alias("shares"),
        F.lit(float(sum(q > 0 for q in shares) - 1)).alias("free"), F.lit(1 - same).alias("changes"),
        F.lit(same * (1 - same) + 2 * (cubes - same ** 2)).alias("spread"))


def randomness(token: Column) -> Column:
    """Probability that a random string of the same encoding looks as orderly as this one; small for words."""
    expected = F.coalesce(*(F.when(token.rlike(p), _expected(symbols)) for p, symbols in _ALPHABETS.items()))
    plain = F.translate(token, "-_", "+/")
    kinds = F.translate(plain, "".join(_KINDS.values()), "".join(sign * len(symbols) for sign, symbols in _KINDS.items()))

    def tested(t: Column) -> Column:
        k, n, e = F.length(t["e"]["alphabet"]), F.length(t["token"]).cast("double"), t["e"]
        counts = F.array(*(F.length(t["kinds"]) - F.length(F.replace(t["kinds"], F.lit(sign), F.lit(""))) for sign in _KINDS))
        chi = F.aggregate(F.zip_with(counts, e["shares"], lambda seen, share: F.when(
            share > 0, F.pow(seen - n * share, F.lit(2.0)) / (n * share)).otherwise(0.0)), F.lit(0.0), lambda s, x: s + x)
        # The cube root of chi-squared is almost normal.
        spread = 2 / (9 * e["free"])
        runs = F.length(F.regexp_replace(t["kinds"], r"(.)\1*", "x")) - 1
        ranks = F.transform(F.filter(F.split(t["token"], ""), lambda c: c != ""), lambda c: F.instr(e["alphabet"], c) - (k + 1) / 2)
        return let(F.struct(
            ((F.cbrt(chi / e["free"]) - (1 - spread)) / F.sqrt(spread)).alias("chi"),
            ((runs - (n - 1) * e["changes"]) / F.sqrt((n - 1) * e["spread"])).alias("runs"),
            ranks.alias("x"), n.alias("n")), battery)

    def battery(t: Column) -> Column:
        products = F.zip_with(F.slice(t["x"], 1, F.size(t["x"]) - 1), F.slice(t["x"], 2, F.size(t["x"]) - 1), lambda a, b: a * b)
        squares = F.aggregate(t["x"], F.lit(0.0), lambda s, x: s + x * x)
        serial = F.aggregate(products, F.lit(0.0), lambda s, x: s + x) / squares * F.sqrt(t["n"])
        least = F.least(_tail(t["chi"]), 2 * _tail(F.abs(t["runs"])), 2 * _tail(F.abs(serial)))
        # How often the smallest of three such probabilities is as small.
        return 1 - F.pow(1 - F.least(least, F.lit(1.0)), F.lit(3.0))

    return let(F.struct(plain.alias("token"), kinds.alias("kinds"), expected.alias("e")), tested)


def _limits(tokens: DataFrame) -> dict[int, float]:
    """Length band -> probability from which a token is reported; from counts over all tokens."""
    steps = 100
    counts: dict[int, list[int]] = {}
    for r in tokens.groupBy("band", F.least(F.floor(F.col("p") * steps), F.lit(steps - 1)).cast("int").alias("step")).count().collect():
        counts.setdefault(r["band"], [0] * steps)[r["step"]] = r["count"]
    limits = {}
    for band, seen in counts.items():
        # Ordinary tokens are rarely in the upper half, so it tells how many random ones a step holds.
        random = 2 * sum(seen[steps // 2:]) / steps
        passing = (s for s in range(round(LOST_KEYS * steps)) if sum(seen[s:]) * (1 - FALSE_REPORTS) <= random * (steps - s))
        limits[band] = next(passing, LOST_KEYS * steps) / steps
    return limits


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the secrets of every text, as (start, kind_order, kind, end) in characters, end exclusive.

    ``docs`` needs doc_id and text (null: empty); other columns are left out,
    and so are rows without an id.  Rows that share an id are one document,
    with the smallest of their texts.  Spans stand in order of start, then kind.  Tokens that overlap a
    pattern's match are not reported again.
    """
    docs = one_per_id(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
    text = F.col("text")
    found = materialize(docs.select("doc_id", *(
        _matches(text, *rule).alias(kind) for kind, rule in {**PATTERNS, RANDOM: (_TOKEN, 0, BANDS[0])}.items())), "secret-candidates")

    def spans(kind: str, order: int) -> Column:
        return F.transform(kind, lambda m: F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    base = F.concat(*(spans(kind, i) for i, kind in enumerate(PATTERNS)))
    tokens = found.where(F.size(RANDOM) > 0).select("doc_id", F.explode(F.concat(
        F.transform(base, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(None).cast("string").alias("value"))),
        RANDOM)).alias("m")).select("doc_id", "m.*")
    # A token is left out if a pattern's match that starts no later ends after its start, or one that starts later does so before its end.
    is_base, order = F.col("value").isNull(), Window.partitionBy("doc_id")
    tokens = tokens.withColumn("before", F.max(F.when(is_base, F.col("end"))).over(order.orderBy("start", is_base.desc()))).withColumn(
        "after", F.min(F.when(is_base, F.col("start"))).over(order.orderBy(F.desc("start"), is_base.desc())))
    tokens = tokens.where(~is_base & ~F.coalesce(F.col("before") > F.col("start"), F.lit(False))
                          & ~F.coalesce(F.col("after") < F.col("end"), F.lit(False))).select(
        "doc_id", "start", "end", F.length("value").alias("n"), randomness(F.col("value")).alias("p"))
    band = F.lit(BANDS[0])
    for b in BANDS[1:]:
        band = F.when(F.col("n") >= b, b).otherwise(band)
    tokens = materialize(tokens.withColumn("band", band), "random-tokens")
    limit = F.lit(1.0)
    for b, lower in _limits(tokens).items():
        limit = F.when(F.col("band") == b, lower).otherwise(limit)
    random = tokens.where(F.col("p") >= limit).groupBy("doc_id").agg(F.collect_list(F.struct(
        "start", F.lit(len(PATTERNS)).alias("order"), F.lit(RANDOM).alias("kind"), "end")).alias("random_spans"))
    none = F.array().cast("array<struct<start: int, order: int, kind: string, end: int>>")
    return found.withColumn("base", base).select("doc_id", "base").join(random, "doc_id", "left").select(
        "doc_id", F.array_sort(F.concat("base", F.coalesce("random_spans", none))).alias("spans"))


def redact(text: Column, spans: Column, mark: str = "[SECRET]") -> Column:
    """The text with every span, overlapping ones taken together, replaced by ``mark``."""
    def replaced(ends: Column) -> Column:
        # For each span, up to where the text is dealt with before it.
        before = F.concat(F.array(F.lit(0)), ends)
        parts = F.transform(F.arrays_zip(spans.alias("span"), F.slice(before, F.lit(1), F.size(spans)).alias("at"), ends.alias("end")), lambda p: F.struct(
            p["span"]["start"].alias("start"), p["at"].alias("at"), p["end"].alias("end")))
        return F.concat(let(parts, pieced), F.substring(text, F.element_at(ends, -1) + 1, F.length(text)))

    def pieced(parts: Column) -> Column:
        # A place in a long text is found by walking there, so some spans at a time are cut out of a part of it.
        size = F.ceil(F.sqrt(F.size(parts))).cast("int")
        pieces = F.transform(F.sequence(F.lit(0), F.floor((F.size(parts) - 1) / size).cast("int")), lambda i: let(
            F.slice(parts, i * size + 1, size), lambda own: let(F.substring(
                text, own[0]["at"] + 1, F.element_at(own, -1)["end"] - own[0]["at"]), lambda region: F.array_join(F.transform(
                    own, lambda p: F.when(p["start"] >= p["at"], F.concat(F.substring(
                        region, p["at"] - own[0]["at"] + 1, p["start"] - p["at"]), F.lit(mark))).otherwise("")), ""))))
        return F.array_join(pieces, "")

    return F.when(F.size(spans) > 0, let(running(F.transform(spans, lambda s: s["end"]), F.greatest), replaced)).otherwise(text)


def secrets_in_documents(spark: SparkSession, source: str) -> DataFrame:
    """Count the secrets of each document by kind and list where they are."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    spans = F.col("spans")
    return find_secrets(read_table(spark, source, "documents")).select(
        "doc_id", *map(count, PATTERNS),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] != RANDOM)), 256).alias("base_sha256"), listed(spans).alias("spans"))

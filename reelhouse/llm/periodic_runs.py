"""Finding stretches of text that repeat with a period, such as looping or templated output.

Every document is laid out in overlapping tiles, once for each octave of
periods: the longer the periods, the larger the tiles.  Whatever repeats with a
period of the octave runs over the boundary in the middle of some tile.  There
the Z-function tells, for every period, how far the words to both sides agree
with those one period on.  These fragments are gathered by document and period
and stitched together where tiles cut them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.tables import one_per_id

find_words = re.compile(r"[^\x20\x09-\x0D]+").findall

# Words in a row of tiles, unless a single tile is longer.
_ROW_WORDS = 1 << 16
# Characters from which a document's tiles are dealt to other tasks.
_LONG_TEXT = 1 << 20
# Pairs of words that are compared at once.
_COMPARED = 1 << 19


def octaves(n_words: int, min_length: int = 24) -> Iterator[tuple[int, int, int]]:
    """(lowest period, highest period, distance of tile boundaries) for a text of ``n_words``.

    A run's words agree with those one period on over at least ``min_length``
    less the period, and over two periods: that far apart are the boundaries.
    """
    low, high = 1, max(1, min_length // 3)
    step = max(min_length - high, 2)
    while 3 * low <= n_words and n_words >= min_length:
        yield low, high, step
        low, high = high + 1, 2 * high + 1
        step = 2 * low


def z_function(words: list[int]) -> list[int]:
    """For every position, how many words from there on equal those at the start."""
    n, left, right = len(words), 0, 0
    out = [0] * n
    for i in range(1, n):
        k = min(right - i, out[i - left]) if i < right else 0
        while i + k < n and words[i + k] == words[k]:
            k += 1
        if i + k > right:
            left, right = i, i + k
        out[i] = k
    return out


def _tiles(docs: DataFrame, min_length: int) -> DataFrame:
    """(doc_id, low, high, step, first, boundary, upto, words): rows of neighbouring tiles, words as numbers."""

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc, text in enumerate(batch.column(1)):
                number: dict[str, int] = {}
                words = np.array([number.setdefault(w, len(number)) for w in find_words(text.as_py() or "")], np.int32)
                for low, high, step in octaves(len(words), min_length):
                    width = max(_ROW_WORDS // step, 1) * step
                    for boundary in range(0, len(words), width):
                        first, upto = max(boundary - step, 0), min(boundary + width, len(words))
                        own = words[first:upto + step + high]
                        rows.append((doc, low, high, step, first, boundary, upto, own.tobytes()))
                        size += len(own)
                if size > 4 * _ROW_WORDS:
                    yield as_batch(batch, rows)
                    rows, size = [], 0
            yield as_batch(batch, rows)

    def as_batch(batch: pa.RecordBatch, rows: list[tuple]) -> pa.RecordBatch:
        doc, *columns = zip(*rows, strict=True) if rows else [[]] * 8
        return pa.RecordBatch.from_arrays(
            [batch.column(0).take(pa.array(doc, pa.int64())), *(pa.array(c, pa.int64()) for c in columns[:-1]),
             pa.array(columns[-1], pa.binary())], names=["doc_id", "low", "high", "step", "first", "boundary", "upto", "words"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        lay_out, f"doc_id {kind}, low long, high long, step long, first long, boundary long, upto long, words binary")


def _agreeing(words: np.ndarray, at: np.ndarray, period: np.ndarray, move: int, most: int) -> np.ndarray:
    """How many words from ``at`` on, stepping by ``move``, equal those one period on; counts up to ``most``."""
    out, left = np.zeros(len(at), np.int64), np.arange(len(at))
    for i in range(most):
        here = at[left] + move * i
        left = left[words[here] == words[here + period[left]]]
        if not len(left):
            break
        out[left] += 1
    return out


def solve_tiles(rows: list[np.ndarray], boundaries: list[np.ndarray], low: int, high: int, step: int,
                min_length: int) -> Iterator[tuple[int, int, int, int]]:
    """(row, period, start, end): where words equal those one period on, around the boundaries of each row's tiles.

    Fragments are left out if they lie within their tile and are too short for a run.
    """
    gap = np.full(1, -1, np.int32)
    # A gap before, between and after the rows ends every comparison.
    words = np.concatenate([gap, *(part for row in rows for part in (row, gap)), np.repeat(gap, min_length)])
    ends = np.cumsum([len(r) + 1 for r in rows])
    starts = ends - [len(r) for r in rows]
    row_of = np.repeat(np.arange(len(rows)), [len(b) for b in boundaries])
    at = np.concatenate([b + s for b, s in zip(boundaries, starts, strict=True)])
    periods, least = np.arange(low, high + 1), min_length - min_length // 3
    part = max(_COMPARED // len(periods), 1)
    for chunk in range(0, len(at), part):
        place = at[chunk:chunk + part]
        other = place[:, None] + periods
        inside = other < ends[row_of[chunk:chunk + part]][:, None]
        tile, period = np.nonzero(inside & (words[np.where(inside, other, 0)] == words[place][:, None]))
        period = period + low
        near = _agreeing(words, place[tile], period, 1, least) + _agreeing(words, place[tile] - 1, period, -1, least)
        tile, period = tile[near >= least], period[near >= least]
        for t, own in zip(*_grouped(tile, period), strict=True):
            row, middle = row_of[chunk + t], place[t]
            first, last = max(starts[row], middle - step), min(ends[row], middle + step + high)
            tile_words = words[first:last].tolist()
            half = middle - first
            ahead = z_function(tile_words[half:])
            reach = min(high, len(tile_words) - half)
            behind = z_function([*tile_words[:half][::-1], -1, *tile_words[:half + reach][::-1]])
            for q in own.tolist():
                after, before = ahead[q], behind[half + 1 + reach - q]
                if after + before >= max(min_length - q, 2 * q) or after >= step or before >= step:
                    yield int(row), q, int(middle - before - starts[row]), int(middle + after - starts[row])


def _grouped(keys: np.ndarray, values: np.ndarray) -> tuple[list[int], list[np.ndarray]]:
    """Ascending ``keys`` once each, and their values."""
    firsts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[firsts].tolist(), np.split(values, firsts[1:]) if len(firsts) else []


def _fragments(tiles: DataFrame, min_length: int) -> DataFrame:
    """(doc_id, period, start, end) from independent tiles; those of one row are joined already."""

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            low, high, step, first, boundary, upto = (batch.column(c).to_numpy() for c in range(1, 7))
            words = [np.frombuffer(w, np.int32) for w in batch.column(7).to_pylist()]
            found: list[tuple[int, int, int, int]] = []
            for octave in np.unique(low).tolist():
                own = np.flatnonzero(low == octave)
                one = own[0]
                latest: dict[tuple[int, int], tuple[int, int]] = {}
                for i, q, start, end in solve_tiles(
                        [words[r] for r in own], [np.arange(boundary[r], upto[r], step[r]) - first[r] for r in own],
                        octave, int(high[one]), int(step[one]), min_length):
                    row = int(own[i])
                    start, end, before = start + int(first[row]), end + int(first[row]), latest.get((row, q))
                    if before and start <= before[1]:
                        start = before[0]
                    elif before:
                        found.append((row, q, *before))
                    latest[row, q] = start, end
                found.extend((*key, *span) for key, span in latest.items())
            row, *columns = zip(*found, strict=True) if found else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                names=["doc_id", "period", "start", "end"])

    return tiles.mapInArrow(solve, f"doc_id {tiles.schema['doc_id'].dataType.simpleString()}, period long, start long, end long")


def find_runs(docs: DataFrame, min_length: int = 24) -> DataFrame:
    """(doc_id, start, length, period): every run of words in the texts.

    Words are what white space (ASCII) separates, numbered from 0.  A run is a
    stretch of at least ``min_length`` words and three periods whose words
    equal those one period on, that can't be extended on either side, listed
    with its smallest period.  Null and empty texts have none.  Of rows with
    the same doc_id one counts, and rows without one are left out; other
    columns are ignored.
    """
    texts = one_per_id(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    is_long = F.coalesce(F.length("text") > _LONG_TEXT, F.lit(False))
    tiles = _tiles(texts.where(~is_long), min_length).unionByName(
        _tiles(texts.where(is_long), min_length).repartition("doc_id", "low", "boundary"))
    order = Window.partitionBy("doc_id", "period").orderBy("start", "end")
    earlier = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = _fragments(tiles, min_length).withColumn("new", F.coalesce(F.col("start") > earlier, F.lit(True)).cast("int"))
    stitched = pieces.withColumn("stretch", F.sum("new").over(order)).groupBy("doc_id", "period", "stretch").agg(
        F.min("start").alias("start"), F.max("end").alias("end"))
    runs = stitched.withColumn("length", F.col("end") - F.col("start") + F.col("period"))
    # A multiple of the smallest period gives the same stretch.
    return runs.where(F.col("length") >= F.greatest(F.lit(min_length), 3 * F.col("period"))).groupBy(
        "doc_id", "start", "length").agg(F.min("period").alias("period"))


def collapse_runs(docs: DataFrame, min_length: int = 24) -> DataFrame:
    """(doc_id, runs, text): every document's runs in order, and its words without those that only repeat.

    Of every run the first period stays; what is left is joined by single
    spaces.  Rows are treated as in :func:`find_runs`.
    """
    texts = one_per_id(docs.select("doc_id", F.col("text").cast("string").alias("text")))
    runs = find_runs(texts, min_length).groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, own in zip(batch.column(2), batch.column(1).to_pylist(), strict=True):
                words = find_words(text.as_py() or "")
                if own:
                    kept = np.ones(len(words), bool)
                    for run in own:
                        kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
                    words = [words[i] for i in np.flatnonzero(kept).tolist()]
                texts.append(" ".join(words))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], names=["doc_id", "runs", "text"])

    none = F.array().cast("array<struct<start:bigint,period:bigint,length:bigint>>")
    rows = texts.join(runs, "doc_id", "left").select("doc_id", F.coalesce("runs", none).alias("runs"), "text")
    return rows.mapInArrow(
        collapse, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, "
                  "runs array<struct<start:bigint,period:bigint,length:bigint>>, text string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: its number of runs, the one with the most periods (the first of equal ones), and digests.

    ``runs_sha256`` digests all runs as ``start,length,period`` lines and
    ``collapsed_sha256`` the text without what only repeats.
    """
    def line(run: Column) -> Column:
        return F.concat_ws(",", run["start"], run["length"], run["period"])

    # Fractions of word counts differ by more than doubles round.
    most = F.array_max(F.transform("runs", lambda r: F.struct(
        (r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"), (-r["period"]).alias("period"), r["length"].alias("length"))))
    return collapse_runs(docs).withColumn("most", most).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("most.start")).alias("start"), F.col("most.length").alias("length"),
        (-F.col("most.period")).alias("period"),
        F.expr("(1000 * most.length) div -most.period").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform("runs", lambda r: F.concat(line(r), F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))

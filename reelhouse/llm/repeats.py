"""Removing passages that occur earlier in the corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts
earlier: in a document with a smaller id, or before it in the same one.

Suffixes are sorted in blocks, so all copies of a string must meet in one
block.  Every string is filed under its anchor, the smallest hash of its
``GRAM``-byte parts: equal strings have equal anchors, and neighbouring ones
mostly share theirs, so a document falls into runs of some forty strings.

1.  Each task cuts its documents into runs.  Of equal runs the earliest stays;
    the strings of all others are repeats.  This happens once within each
    task's chunks and once among all runs with the same anchor.
2.  Runs whose anchor is shared by other, different runs are fetched as text,
    filed by anchor and suffix-sorted block by block
    (:mod:`reelhouse.llm.suffix_array`).  Neighbours with a common prefix of
    ``length`` bytes are copies; all but the earliest are repeats.
3.  The repeats are cut out of their documents.

An anchor with very many different runs (the edge of a very common passage)
is split: its strings are filed one by one under hashes of their own.  Equal
ones then follow each other, and a task holds only the earliest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelhouse.llm.suffix_array import byte_words, equal_neighbours, suffix_order
from reelhouse.llm.tables import few_rows, join_small, one_per_id, read_table
from reelhouse.sources.store import materialize

GRAM = 24

# Bytes that a task hashes, or sorts, at once.
_CHUNK = 1 << 19
_BLOCK = 1 << 21

# Different runs of one anchor from which on its strings are filed one by one.
_CROWDED = 2000

_POSITION = np.uint64((1 << 20) - 1)
_rng = np.random.default_rng(20)
_BYTE_CODES = _rng.integers(0, 2**64, 256, np.uint64)
_FACTORS = _rng.integers(0, 2**63, 6, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = int(_FACTORS[5])


def _powers(base: int, count: int) -> np.ndarray:
    out = np.ones(count, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


_UP = _powers(_BASE, 2 * _CHUNK)
_DOWN = _powers(pow(_BASE, -1, 2**64), 2 * _CHUNK)


def _window_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` neighbours."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[:len(values) - (size - width)], values[size - width:]) if size > width else values


def _least_grams(codes: np.ndarray, length: int) -> np.ndarray:
    """The smallest hash of the parts of every string, with the part's place in the low bits."""
    grams, width = codes, 1
    for factor in _FACTORS[:4]:
        half, grams = grams, grams[:-width] * factor + grams[width:]
        width *= 2
    grams = grams[:len(codes) - GRAM + 1] * _FACTORS[4]
    grams += half[16:]
    grams ^= grams >> np.uint64(29)
    grams *= _FACTORS[3]
    grams ^= grams >> np.uint64(32)
    grams &= ~_POSITION
    grams |= np.arange(len(grams), dtype=np.uint64) & _POSITION
    return _window_minimum(grams, length - GRAM + 1)


def anchor_runs(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings with one anchor: (position, strings, anchor, hash of the run, repetitive).

    ``ends`` are the ends of the texts in ``data``; no string crosses them.  A
    run is repetitive if its anchor occurs in it twice, as only then can it
    hold two equal strings.
    """
    codes = _BYTE_CODES[data]
    least = _least_grams(codes, length)
    anchor = least >> np.uint64(20)
    inside = np.zeros(len(least) + 1, np.int8)
    starts = np.append(0, ends[:-1])
    long_enough = ends - starts >= length
    np.add.at(inside, starts[long_enough], 1)
    np.add.at(inside, ends[long_enough] - length + 1, -1)
    inside = np.cumsum(inside[:-1], dtype=np.int8) > 0
    fresh = inside.copy()
    fresh[1:] &= (anchor[1:] != anchor[:-1]) | ~inside[:-1]
    text_starts = starts[long_enough]
    fresh[text_starts] = True
    first = np.flatnonzero(fresh)
    # A run ends where the next one starts or where the strings of its text end.
    last_string = ends[np.searchsorted(ends, first, "right")] - length + 1
    until = np.minimum(np.append(first[1:], len(least)), last_string)
    moves = np.cumsum(np.append(False, least[1:] != least[:-1]), dtype=np.int32)
    codes *= _UP[:len(codes)]
    sums = np.append(np.uint64(0), np.cumsum(codes, out=codes))
    run_hash = (sums[until + length - 1] - sums[first]) * _DOWN[first]
    return first, until - first, anchor[first], run_hash, moves[until - 1] > moves[first]


def _joined(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
    """Neighbouring runs of a document taken together; the input is in document order."""
    if not len(doc):
        return doc, start, count
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + count[:-1])))
    return doc[first], start[first], np.add.reduceat(count, first)


def _chunks(offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Stretches of the batch's bytes, with the ends, row and place in the row of the texts in them.

    A text longer than a chunk is cut into parts that overlap by ``length - 1`` bytes.
    """
    row, rows = 0, len(offsets) - 1
    while row < rows:
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CHUNK, "right")) - 1)
        if offsets[upto] - offsets[row] <= _CHUNK:
            yield offsets[row], offsets[upto], offsets[row + 1:upto + 1] - offsets[row], np.arange(row, upto), np.zeros(upto - row, np.int64)
        else:
            for at in range(offsets[row], offsets[upto] - length + 1, _CHUNK - length + 1):
                end = min(at + _CHUNK, offsets[upto])
                yield at, end, np.array([end - at]), np.array([row]), np.array([at - offsets[row]])
        row = upto


def _text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of a batch, one after the other, and where each begins."""
    column = column.cast(pa.binary())
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    return np.frombuffer(column.buffers()[2] or b"", np.uint8), offsets


_RUNS = "anchor long, run_hash long, doc_id long, start long, count int, repetitive boolean"


def _find_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs of all documents; those that repeat an earlier run of the same chunk come without an anchor."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = _text_bytes(batch.column(1))
            ids = batch.column(0).to_numpy()
            for a, b, ends, rows, places in _chunks(offsets, length):
                if b - a < length:
                    continue
                first, count, anchor, run_hash, repetitive = anchor_runs(data[a:b], ends, length)
                text = np.searchsorted(ends, first, "right")
                start = first - np.append(0, ends)[text] + places[text]
                doc = ids[rows[text]]
                order = np.lexsort((start, doc, count, run_hash, anchor))
                again = np.append(False, (np.diff(anchor[order]) == 0) & (np.diff(run_hash[order]) == 0) & (np.diff(count[order]) == 0))[:len(order)]
                stay, gone = order[~again], np.sort(order[again])
                gone = gone[np.lexsort((start[gone], doc[gone]))]
                gone_doc, gone_start, gone_count = _joined(doc[gone], start[gone], count[gone])
                nothing = pa.nulls(len(gone_doc), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    pa.array(anchor[stay].astype(np.int64)), pa.array(run_hash[stay].view(np.int64)), pa.array(doc[stay]),
                    pa.array(start[stay]), pa.array(count[stay].astype(np.int32)), pa.array(repetitive[stay])], names=names)
                yield pa.RecordBatch.from_arrays([
                    nothing, nothing, pa.array(gone_doc), pa.array(gone_start), pa.array(gone_count.astype(np.int32)),
                    pa.nulls(len(gone_doc), pa.bool_())], names=names)

    names = [f.split()[0] for f in _RUNS.split(", ")]
    return docs.mapInArrow(find, _RUNS)


def _settle_equal_runs(runs: DataFrame) -> DataFrame:
    """Of equal runs keep the earliest, if other runs share its anchor; the rest come without an anchor.

    Rows arrive sorted by anchor, run and document.  Between batches a task holds the last row and, while its
    anchor has shown one kind of run only, the first row of that anchor.
    """

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, waiting = (None, None, None), None
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, run_hash, count = (batch.column(i).to_numpy() for i in (0, 1, 4))
            goes_on = anchor[0] == last[0]
            same_anchor = np.append(goes_on, anchor[1:] == anchor[:-1])
            again = same_anchor & np.append((run_hash[0], count[0]) == last[1:],
                                            (run_hash[1:] == run_hash[:-1]) & (count[1:] == count[:-1]))
            last = anchor[-1], run_hash[-1], count[-1]
            group = np.cumsum(~same_anchor) - (not goes_on)
            different = np.bincount(group, ~again).astype(int)
            if waiting is not None and different[0]:
                yield from chosen(waiting, np.array([0]), waiting.column(0))
            if goes_on:
                different[0] += 1
            asked = ~again & ((different[group] > 1) | batch.column(5).to_numpy(zero_copy_only=False))
            only = np.flatnonzero(~again & ~asked & (group == group[-1]))
            if len(only):
                waiting = batch.slice(only[0], 1)
            elif group[-1] or different[0] > 1 or not goes_on:
                waiting = None
            yield from chosen(batch, np.flatnonzero(asked), batch.column(0))
            yield from chosen(batch, np.flatnonzero(again), pa.nulls(len(anchor), pa.int64()))

    def chosen(rows: pa.RecordBatch, at: np.ndarray, anchor: pa.Array) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([anchor.take(pa.array(at)), *(rows.column(i).take(pa.array(at)) for i in (2, 3, 4))],
                                         names=["anchor", "doc_id", "start", "count"])

    filed = runs.where("anchor IS NOT NULL").repartition("anchor").sortWithinPartitions(
        "anchor", "run_hash", "count", "doc_id", "start")
    return filed.mapInArrow(settle, "anchor long, doc_id long, start long, count int")


def _fetch_strings(docs: DataFrame, asked: DataFrame, length: int) -> DataFrame:
    """(filed, doc_id, start, count, content): the text of runs that share their anchor with different ones."""

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            data, offsets = _text_bytes(batch.column(1))
            for row, (doc, runs) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True)):
                text = data[offsets[row]:offsets[row + 1]].tobytes()
                out = []
                for r in runs:
                    if r["crowded"]:
                        out += [(hash_of(text[i:i + length]), doc, i, 1, text[i:i + length])
                                for i in range(r["start"], r["start"] + r["count"])]
                    else:
                        out.append((r["anchor"], doc, r["start"], r["count"],
                                    text[r["start"]:r["start"] + r["count"] + length - 1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out, strict=True), types, strict=True)], names=names)

    def hash_of(content: bytes) -> int:
        import xxhash

        return xxhash.xxh64_intdigest(content) >> 1

    names, types = ["filed", "doc_id", "start", "count", "content"], [pa.int64()] * 3 + [pa.int32(), pa.binary()]
    crowded = materialize(asked.groupBy("anchor").count().where(F.col("count") > _CROWDED)
                          .select("anchor", F.lit(True).alias("crowded")), "crowded-anchors")
    wanted = join_small(asked, crowded, ["anchor"], "left").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "count", "crowded")).alias("runs"))
    return docs.join(wanted, "doc_id").select("doc_id", "text", "runs").mapInArrow(
        fetch, "filed long, doc_id long, start long, count int, content binary")


def repeated_in_block(doc: np.ndarray, start: np.ndarray, count: np.ndarray, content: list[bytes],
                      length: int) -> tuple[np.ndarray, ...]:
    """Which strings of these runs repeat an earlier one: (document, start, count) of whole stretches."""
    data = np.frombuffer(b"".join(content), np.uint8)
    words = byte_words(data, length + 8)
    begins = np.cumsum([0, *map(len, content)])[:-1]
    run = np.repeat(np.arange(len(count)), count)
    within = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    string_at = np.full(len(data), -1, np.int64)
    string_at[begins[run] + within] = np.arange(len(run))
    order = suffix_order(data, words, length)
    order = order[string_at[order] >= 0]
    copies = equal_neighbours(order, words, length)
    groups = np.flatnonzero(~copies)
    age = np.empty(len(run), np.int64)
    age[np.lexsort((start[run] + within, doc[run]))] = np.arange(len(run))
    ages = age[string_at[order]]
    earliest = np.repeat(np.minimum.reduceat(ages, groups), np.diff(np.append(groups, len(order))))
    gone = string_at[order[ages != earliest]]
    gone = gone[np.argsort(age[gone])]
    return _joined(doc[run[gone]], (start[run] + within)[gone], np.ones(len(gone), np.int64))


def repeats_in_sorted(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Repeated strings of runs that arrive sorted by filed, content, doc_id and start.

    Of runs with equal text only the earliest is held for the suffix sort; the strings of all others are repeats.
    """
    held: list[tuple] = []
    size = 0
    for batch in batches:
        again = []
        for row in zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True):
            if held and row[0] == held[-1][0]:
                if row[4] == held[-1][4]:
                    again.append(row[1:4])
                    continue
            elif size >= _BLOCK:
                yield _stretches(*_repeated(held, length))
                held, size = [], 0
            held.append(row)
            size += len(row[4])
        if again:
            yield _stretches(*map(np.array, zip(*again, strict=True)))
    if held:
        yield _stretches(*_repeated(held, length))


def _repeated(rows: list[tuple], length: int) -> tuple[np.ndarray, ...]:
    _, doc, start, count, content = zip(*rows, strict=True)
    return repeated_in_block(np.array(doc), np.array(start), np.array(count), list(content), length)


def _stretches(doc: np.ndarray, start: np.ndarray, count: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(doc), pa.array(start), pa.array(count.astype(np.int32))],
                                      names=["doc_id", "start", "count"])


def _sort_blocks(strings: DataFrame, length: int) -> DataFrame:
    return strings.repartition("filed").sortWithinPartitions("filed", "content", "doc_id", "start").mapInArrow(
        lambda batches: repeats_in_sorted(batches, length), "doc_id long, start long, count int")


def remove_repeats(docs: DataFrame, length: int = 100, whole_characters: bool = False, with_others: bool = False) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every document without the bytes of repeated strings.

    ``docs`` needs an integer doc_id and text (null: empty); rows without an id
    are left out.  So are other columns, unless ``with_others`` adds them at the
    end; they join before the cut, so the texts do not move again for them.
    Rows that share an id are one document, with the smallest of their texts
    and the smallest of their other values.  The strings are judged on the
    input, not on what is left of it.  ``kept`` holds the remaining UTF-8
    bytes; a cut may fall inside a character, unless ``whole_characters`` keeps
    every character of which a byte remains.
    """
    if length < GRAM + 8:
        raise ValueError(f"length must be at least {GRAM + 8}")
    texts = one_per_id(docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    runs = materialize(_find_runs(texts, length), "runs")
    settled = materialize(_settle_equal_runs(runs), "settled-runs")
    asked = settled.where("anchor IS NOT NULL")
    found = _sort_blocks(_fetch_strings(texts, asked, length), length)
    gone = runs.where("anchor IS NULL").select("doc_id", "start", "count").unionByName(
        settled.where("anchor IS NULL").drop("anchor")).unionByName(found)
    # A document has no more stretches than bytes.
    gone = gone.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            data, offsets = _text_bytes(batch.column(1))
            removed, spans, kept = [], [], []
            for row in range(len(batch)):
                text = data[offsets[row]:offsets[row + 1]]
                if not batch.column(2)[row].is_valid:
                    removed.append(0), spans.append(0), kept.append(text.tobytes())
                    continue
                starts = batch.column(2)[row].values.to_numpy()
                edges = np.zeros(len(text) + 1, np.int32)
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + batch.column(3)[row].values.to_numpy() + length - 1, -1)
                covered = np.cumsum(edges[:-1]) > 0
                if whole_characters:
                    first = (text & 0xC0) != 0x80
                    covered = np.logical_and.reduceat(covered, np.flatnonzero(first))[np.cumsum(first) - 1]
                removed.append(int(covered.sum()))
                spans.append(int(covered[0]) + int((covered[1:] & ~covered[:-1]).sum()))
                kept.append(text[~covered].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary()), *batch.columns[4:]], names=schema.names)

    rows = texts.join(gone, "doc_id", "left")
    schema = T.StructType.fromDDL("doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    if with_others and len(docs.columns) > 2:
        others = one_per_id(docs.drop("text").withColumn("doc_id", F.col("doc_id").cast("long")))
        rows = rows.join(others, "doc_id")
        schema = T.StructType([*schema, *(f for f in others.schema if f.name != "doc_id")])
    return rows.mapInArrow(cut, schema)


def unrepeated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Cut every passage of 100 bytes or more that occurs earlier in the corpus."""
    return remove_repeats(read_table(spark, source, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

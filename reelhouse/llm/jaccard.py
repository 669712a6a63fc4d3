"""Similarity join of documents on their word shingles.

Two documents link when the Jaccard similarity of their sets of five-word
shingles is at least 0.75.  The join counts how many shingles of a document
fall into each of ``GROUPS`` hash groups.  The counts are a point; the summed
minima of two points bound the overlap of the sets from above.  Points are
packed into a tree whose nodes hold the largest count of each group, so whole
nodes are passed over at once.  The pairs that survive are verified on the
sets.

For long documents the counts of unrelated texts look alike, so one tree over
the whole corpus would let nearly all pairs through.  The points are therefore
filed into blocks first, each with a tree of its own: documents meet in a block
when three of their smallest shingle hashes agree.  Of two documents with
similarity 0.75, fewer than one pair in a million meets nowhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import few_rows, one_per_id, read_table
from reelhouse.operators.links import components
from reelhouse.sources.store import materialize

WORDS = 5
GROUPS = 64
BLOCKINGS, AGREEING = 28, 3

# Documents link when NUMERATOR * (sizes of both sets) <= DENOMINATOR * overlap: a similarity of 0.75.
NUMERATOR, DENOMINATOR = 3, 7

# Bytes of text hashed at once, entries of a tree node, documents and shingles of a block compared in one task.
_CHUNK = 1 << 19
_NODE = 32
_BLOCK = 4096
_BLOCK_SHINGLES = 4_000_000
# Partners that a document is compared with in one task.
_PARTNERS = 500

_rng = np.random.default_rng(10)
_ODD = np.uint64(1)
_CODES = _rng.integers(0, 2**64, 256, np.uint64)
_CODES[ord("A"):ord("Z") + 1] = _CODES[ord("a"):ord("z") + 1]
_PLACES = _rng.integers(0, 2**63, WORDS, np.uint64) * np.uint64(2) + _ODD
_MIXES = _rng.integers(0, 2**63, BLOCKINGS * AGREEING + 1, np.uint64) * np.uint64(2) + _ODD
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _mix(values: np.ndarray, factor: np.uint64) -> np.ndarray:
    values = values * factor
    values ^= values >> np.uint64(32)
    return values


def shingle_sets(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of the texts that end at ``ends`` in ``data``: (text, hash), sorted."""
    space = np.append(_SPACE[data], True)
    before = np.append(True, space[:-1])
    starts = np.append(0, ends[:-1])
    before[starts[starts < len(data)]] = True
    begins = np.flatnonzero(~space & before)
    # A word ends at white space or where its text ends.
    stop = space.copy()
    stop[ends] = True
    stops = np.flatnonzero(stop)
    stops = stops[np.searchsorted(stops, begins, "right")]
    # Hash of a word: its bytes as digits of a number, summed from the front.
    factor = _PLACES[0]
    up = np.full(len(data) + 1, factor)
    up[0] = 1
    up = np.multiply.accumulate(up)
    sums = np.append(np.uint64(0), np.cumsum(_CODES[data] * up[:-1]))
    down = np.full(len(data) + 1, np.uint64(pow(int(factor), -1, 2**64)))
    down[0] = 1
    down = np.multiply.accumulate(down)
    words = _mix((sums[stops] - sums[begins]) * down[begins], _MIXES[-1])
    text = np.searchsorted(ends, begins, "right")
    count = np.bincount(text, minlength=len(ends))
    first = np.cumsum(count) - count
    size = np.minimum(count, WORDS)[text]
    at = np.arange(len(words))
    # Shingles start at every word with enough words after it; a short text is one shingle.
    is_start = at - first[text] <= count[text] - size
    at, size, text = at[is_start], size[is_start], text[is_start]
    hashes = size.astype(np.uint64)
    padded = np.append(words, np.zeros(WORDS, np.uint64))
    for i in range(WORDS):
        hashes += np.where(size > i, _mix(padded[at + i], _PLACES[i]), np.uint64(0)) * _PLACES[i - 1]
    hashes = _mix(hashes, _MIXES[-1])
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    new = np.append(True, (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1]))[:len(text)]
    return text[new], hashes[new]


def _text_chunks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, bytes and ends of stretches of neighbouring texts; a long text stands alone."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(column):
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CHUNK, "right")) - 1)
        yield row, data[offsets[row]:offsets[upto]], offsets[row + 1:upto + 1] - offsets[row]
        row = upto


def group_counts(text: np.ndarray, hashes: np.ndarray, texts: int) -> np.ndarray:
    """The point of every text: how many of its shingles fall into each hash group."""
    group = ((hashes >> np.uint64(40)) % np.uint64(GROUPS)).astype(np.int64)
    return np.bincount(text * GROUPS + group, minlength=texts * GROUPS).reshape(texts, GROUPS)


def signatures(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, set_a, set_b, blocks): size, fingerprints and blocks of every set.

    Two sets are equal when n_shingles, set_a and set_b are.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, ends in _text_chunks(batch.column(1)):
                text, hashes = shingle_sets(data, ends)
                rows = len(ends)
                size = np.bincount(text, minlength=rows)
                full = np.flatnonzero(size)
                first = (np.cumsum(size) - size)[full]
                blocks = np.zeros((rows, BLOCKINGS), np.uint64)
                sums = np.zeros((2, rows), np.uint64)
                if len(full):
                    for i in range(BLOCKINGS):
                        for j in range(AGREEING):
                            least = np.minimum.reduceat(_mix(hashes, _MIXES[i * AGREEING + j]), first)
                            blocks[full, i] = _mix(blocks[full, i] + least + np.uint64(i), _PLACES[j])
                    sums[0, full] = np.add.reduceat(hashes, first)
                    sums[1, full] = np.add.reduceat(_mix(hashes, _MIXES[0]), first)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, rows), pa.array(size), pa.array(sums[0].view(np.int64)), pa.array(sums[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * BLOCKINGS), pa.array(blocks.ravel().view(np.int64)))],
                    names=["doc_id", "n_shingles", "set_a", "set_b", "blocks"])

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_a long, set_b long, blocks array<long>")


def _minima(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Summed coordinate minima of all rows of ``a`` with all rows of ``b``."""
    out = np.zeros((len(a), len(b)), np.int64)
    for i in range(a.shape[1]):
        out += np.minimum(a[:, i, None], b[None, :, i])
    return out


def tree_pairs(points: np.ndarray, others: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``points``, row of ``others``) whose counts allow a similarity of 0.75.

    ``others`` are packed by size into nodes of ``_NODE`` entries.  A node's
    corner holds the largest count of each group, so its summed minima bound
    those of all its entries.
    """
    size, other_size = points.sum(1), others.sum(1)
    order = np.argsort(other_size, kind="stable")
    starts = np.arange(0, len(order), _NODE)
    corners = np.maximum.reduceat(others[order], starts)
    smallest = other_size[order][starts]
    for row in range(0, len(points), 256):
        own, own_size = points[row:row + 256], size[row:row + 256]
        nodes = DENOMINATOR * _minima(own, corners) >= NUMERATOR * (own_size[:, None] + smallest[None, :])
        for node in np.flatnonzero(nodes.any(0)):
            entries = order[starts[node]:starts[node] + _NODE]
            near = np.flatnonzero(nodes[:, node])
            fits = DENOMINATOR * _minima(own[near], others[entries]) >= NUMERATOR * (own_size[near, None] + other_size[None, entries])
            a, b = np.nonzero(fits)
            yield row + near[a], entries[b]


def _shared(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many members each of the ``others`` shares with ``own``; all are sorted and none is empty."""
    every = np.concatenate(others)
    found = own[np.minimum(np.searchsorted(own, every), len(own) - 1)] == every
    return np.add.reduceat(found.astype(np.int64), np.cumsum([0, *map(len, others[:-1])]))


def linked_in_block(sets: list[np.ndarray], points: np.ndarray, groups: np.ndarray,
                    left: np.ndarray, right: np.ndarray) -> list[tuple[int, int]]:
    """Similar pairs between the rows ``left`` and ``right`` that join different groups; the rest would add nothing."""
    groups, out = groups.copy(), []
    for a, b in tree_pairs(points[left], points[right]):
        a, b = left[a], right[b]
        open_pairs = groups[a] != groups[b]
        a, b = a[open_pairs], b[open_pairs]
        for i in np.unique(a):
            near = b[a == i]
            near = near[groups[near] != groups[i]]
            if not len(near):
                continue
            sizes = np.array([len(sets[j]) for j in near])
            similar = DENOMINATOR * _shared(sets[i], [sets[j] for j in near]) >= NUMERATOR * (len(sets[i]) + sizes)
            for j in near[similar]:
                if groups[j] != groups[i]:
                    out.append((i, j))
                    groups[groups == groups[j]] = groups[i]
    return out


def _linked_in_blocks(members: DataFrame, texts: DataFrame) -> DataFrame:
    """(a, b): similar documents of one block that stood in different groups; at most one pair for each document.

    ``members`` has block, doc_id, root and n_shingles.  A block with more
    than ``_BLOCK`` documents or ``_BLOCK_SHINGLES`` shingles is dealt into
    parts, and every two parts meet in a task of their own.
    """
    sizes = members.groupBy("block").agg(F.ceil(F.greatest(
        F.count(F.lit(1)) / _BLOCK, F.sum("n_shingles") / _BLOCK_SHINGLES)).cast("int").alias("parts"))
    dealt = members.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).join(texts, "doc_id").select(
        "block", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "doc_id", "root", "text")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key, size = [], None, 0
        for batch in few_rows(batches):
            for row in zip(*(batch.column(i).to_pylist() for i in range(7)), strict=True):
                if row[:3] != key:
                    if size > _CHUNK:
                        yield links(held)
                        held, size = [], 0
                    key = row[:3]
                held.append(row)
                size += len(row[6])
        if held:
            yield links(held)

    def links(rows: list[tuple]) -> pa.RecordBatch:
        sets, points = [], []
        for _, data, ends in _text_chunks(pa.array([r[6] for r in rows], pa.large_string())):
            text, hashes = shingle_sets(data, ends)
            sets += np.split(hashes, np.searchsorted(text, np.arange(1, len(ends))))
            points.append(group_counts(text, hashes, len(ends)))
        points = np.concatenate(points)
        part, doc, root = (np.array([r[i] for r in rows]) for i in (3, 4, 5))
        firsts = [i for i, r in enumerate(rows) if not i or r[:3] != rows[i - 1][:3]]
        found = []
        for a, b in zip(firsts, [*firsts[1:], len(rows)], strict=True):
            own = np.arange(a, b)
            found += linked_in_block(sets, points, root, own[part[a:b] == rows[a][1]], own[part[a:b] == rows[a][2]])
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.RecordBatch.from_arrays([pa.array(doc[pairs[:, 0]]), pa.array(doc[pairs[:, 1]])], names=["a", "b"])

    return dealt.repartition("block", "low", "high").sortWithinPartitions("block", "low", "high").mapInArrow(search, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs whose shingle sets have a similarity of 0.75 or more.

    A document's partners are spread over tasks, ``_PARTNERS`` at a time, with a copy of its text for each.
    """
    tasks = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / _PARTNERS).cast("int").alias("tasks"))
    wanted = pairs.join(tasks, "a").select(
        "a", F.pmod(F.xxhash64("b"), F.col("tasks")).cast("int").alias("task"), F.lit(1).alias("partner"), F.col("b").alias("doc_id"))
    wanted = wanted.unionByName(tasks.select(
        "a", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1)).alias("task"), F.lit(0).alias("partner"), F.col("a").alias("doc_id")))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = np.zeros(0, np.uint64)
        for batch in batches:
            a, partner, doc = (batch.column(i).to_numpy() for i in (0, 2, 3))
            links = []
            for row, data, ends in _text_chunks(batch.column(4)):
                text, hashes = shingle_sets(data, ends)
                bounds = np.searchsorted(text, np.arange(len(ends) + 1))
                for i in range(len(ends)):
                    other = hashes[bounds[i]:bounds[i + 1]]
                    if not partner[row + i]:
                        own = other
                        continue
                    at = np.minimum(np.searchsorted(own, other), max(len(own) - 1, 0))
                    shared = int((own[at] == other).sum()) if len(own) else 0
                    if shared and DENOMINATOR * shared >= NUMERATOR * (len(own) + len(other)):
                        links.append(row + i)
            yield pa.RecordBatch.from_arrays([pa.array(a[links]), pa.array(doc[links])], names=["a", "b"])

    return wanted.join(texts, "doc_id").select("a", "task", "partner", "doc_id", "text").repartition(
        "a", "task").sortWithinPartitions("a", "task", "partner").mapInArrow(verify, "a long, b long")


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id that each document is linked with, directly or not.

    ``docs`` needs an integer doc_id and text; other columns are left out, and
    so are rows without an id.  Rows that share an id are one document, with
    the smallest of their texts.  A text that is null, empty or white space has no shingles and links
    with nothing; one of fewer than five words is a single shingle.

    Documents with equal sets are one from the start.  Each of the others is
    first compared with the document it shares most blocks with, which joins
    nearly all near copies; then every pair of a block that still stands in
    different groups and that the block's tree lets through is compared.
    """
    texts = one_per_id(docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")))
    signed = materialize(signatures(texts), "signatures")
    same = ["n_shingles", "set_a", "set_b"]
    firsts = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first"))
    members = signed.join(firsts.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select(
        "doc_id", "n_shingles", F.explode("blocks").alias("block"))
    shared = members.groupBy("block").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = materialize(members.join(shared, "block"), "blocks")
    texts = materialize(texts.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), "block-texts")
    nearest = members.where("least < doc_id").groupBy("doc_id", "least").count().groupBy("doc_id").agg(
        F.max_by("least", F.struct("count", -F.col("least"))).alias("a")).select("a", F.col("doc_id").alias("b"))
    links = materialize(_verified(nearest, texts), "similar")
    groups = components(links, "a", "b").select(F.col("node").alias("doc_id"), "root")
    open_members = members.join(groups, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    mixed = open_members.groupBy("block").agg(F.min("root").alias("r"), F.max("root").alias("s")).where("r < s").select("block")
    links = links.unionByName(_linked_in_blocks(open_members.join(mixed, "block", "left_semi"), texts))
    groups = components(links, "a", "b").select(F.col("node").alias("first"), "root")
    return signed.join(firsts, same, "left").join(groups, "first", "left").select(
        "doc_id", "n_shingles", F.coalesce("root", "first", "doc_id").alias("component_id"))


def near_copy_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group all documents of the corpus that are near copies of each other."""
    return similar_documents(read_table(spark, source, "documents"))

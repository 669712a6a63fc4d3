"""Packing documents into fixed-length training sequences with a controlled mixture.

Every source is a queue of tokens.  Each sequence is filled by one turn of a
deficit round-robin: a queue earns its quantum (its target share of the
sequence), hands over the whole tokens it has earned, and carries the rest to
the next sequence.  What a queue has handed over after ``w`` sequences follows
from ``w`` alone, so every task works out the pieces of its own documents,
with all deficits carried over from sequences that other tasks fill.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.bpe import default_tokenizer, encoder, read_tokenizer
from reelhouse.llm.tables import few_rows, join_small, read_table
from reelhouse.sources.store import materialize

# Sources with a queue of their own, besides those with a weight.  The documents of all smaller ones
# are mixed in one more queue, so that each of these sources is spread over all sequences.
_MAX_QUEUES = 1000


class MixtureSchedule:
    """How many tokens each queue has handed over after any number of sequences.

    ``totals`` are the queues' tokens and ``weights`` their target shares (by
    default, their shares of the corpus, so that all run dry together).  When
    a queue runs dry the others share its part, which starts a new phase; there
    are at most two phases per queue.
    """

    def __init__(self, totals: list[int], length: int, weights: list[float] | None = None):
        left = np.array(totals, np.int64)
        wanted = np.array(totals if weights is None else weights, float)
        given, first, bases, quanta = np.zeros_like(left), [0], [], []
        while left.sum():
            quantum = self._quanta(np.where(left > 0, np.maximum(wanted, 1e-12), 0), length)
            turns = int((left[left > 0] / quantum[left > 0]).min())
            if turns == 0:
                # The last tokens of some queue: fill this one sequence with what there is.
                quantum = np.minimum(left, np.floor(quantum).astype(np.int64))
                for i in np.flatnonzero(left > quantum):
                    quantum[i] += min(left[i] - quantum[i], length - quantum.sum())
                turns = 1
            upto = np.concatenate([[0], np.cumsum(quantum)])
            if upto[-1] > length - 0.5:
                upto[np.flatnonzero(quantum)[-1] + 1:] = length
            bases.append(given.copy())
            quanta.append(upto)
            first.append(first[-1] + turns)
            got = np.diff(np.floor(turns * upto)).astype(np.int64)
            given, left = given + got, left - got
        self.first, self.length = np.array(first, np.int64), length
        self.bases = np.array(bases, np.int64).reshape(-1, len(totals))
        self.quanta = np.array(quanta, float).reshape(-1, len(totals) + 1)

    @staticmethod
    def _quanta(weights: np.ndarray, length: int) -> np.ndarray:
        """Tokens per sequence: in proportion to the weights, at least one for every queue with tokens."""
        low = np.zeros(len(weights), bool)
        while True:
            rest = np.where(low, 0, weights)
            out = np.where(low, 1.0, rest * (length - low.sum()) / max(rest.sum(), 1e-300))
            if not (more := (out < 1) & (weights > 0)).any():
                return np.where(weights > 0, out, 0)
            low |= more

    @property
    def sequences(self) -> int:
        return int(self.first[-1])

    def _place(self, sequence: np.ndarray):
        phase = np.clip(np.searchsorted(self.first, sequence, "right") - 1, 0, len(self.bases) - 1)
        return phase, sequence - self.first[phase]

    def handed_over(self, queue: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """Tokens that ``queue`` has given to the sequences before ``sequence``."""
        phase, turns = self._place(sequence)
        upto = np.floor(turns * self.quanta[phase, queue + 1]) - np.floor(turns * self.quanta[phase, queue])
        return self.bases[phase, queue] + upto.astype(np.int64)

    def offset(self, queue: np.ndarray, sequence: np.ndarray) -> np.ndarray:
        """Where the tokens of ``queue`` begin in ``sequence``: after those of the queues before it."""
        phase, turns = self._place(sequence)
        upto = self.quanta[phase, queue]
        return (np.floor((turns + 1) * upto) - np.floor(turns * upto)).astype(np.int64)

    def pieces(self, queue: np.ndarray, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, ...]:
        """Cut documents at ``start`` in their queues: (document, start in it, length, sequence, offset)."""
        ends = start + count
        low, high = self._sequence_of(queue, start), self._sequence_of(queue, ends - 1)
        times = high - low + 1
        doc = np.repeat(np.arange(len(start)), times)
        sequence = np.arange(len(doc)) - np.repeat(np.cumsum(times) - times, times) + low[doc]
        given = self.handed_over(queue[doc], sequence)
        a = np.maximum(start[doc], given)
        b = np.minimum(ends[doc], self.handed_over(queue[doc], sequence + 1))
        keep = b > a
        doc, sequence, a, b, given = doc[keep], sequence[keep], a[keep], b[keep], given[keep]
        return doc, a - start[doc], b - a, sequence, self.offset(queue[doc], sequence) + a - given

    def _sequence_of(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """The sequence that takes the token at ``position`` of the queue, by bisection."""
        low, high = np.zeros(len(position), np.int64), np.full(len(position), self.sequences, np.int64)
        while (high - low > 1).any():
            middle = (low + high) // 2
            before = self.handed_over(queue, middle) <= position
            low, high = np.where(before, middle, low), np.where(before, high, middle)
        return low


def _source() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit(""))


def tokenized_queues(docs: DataFrame, queues: DataFrame, shared: int, tokenizer_path: str, end_id: int) -> DataFrame:
    """(shard, queue, source, doc_id, start_in_shard, n, ids): documents in queue order, encoded and written once.

    ``queues`` (source, queue) is small; sources that it lacks are mixed in the queue ``shared``.
    """
    definition = read_tokenizer(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, shard, total, last = encoder(definition), TaskContext.get().partitionId(), 0, None
        for batch in few_rows(batches):
            ids = [enc.encode(t) + end for t in batch.column(3).to_pylist()]
            starts = []
            for queue, own in zip(batch.column(0).to_pylist(), ids, strict=True):
                total = total if queue == last else 0
                last = queue
                starts.append(total)
                total += len(own) // 4
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ids), shard, np.int32)), *batch.columns[:3], pa.array(starts, pa.int64()),
                pa.array([len(i) // 4 for i in ids], pa.int64()), pa.array(ids, pa.binary())],
                names=["shard", "queue", "source", "doc_id", "start_in_shard", "n", "ids"])

    rows = docs.select(_source().alias("source"), "doc_id", F.col("text").cast("string").alias("text")).join(
        F.broadcast(queues), "source", "left").fillna({"queue": shared}).withColumn(
        "mixed", F.when(F.col("queue") == shared, F.xxhash64("source", "doc_id")).otherwise(0))
    kind = rows.schema["doc_id"].dataType.simpleString()
    order = ["queue", "mixed", "doc_id"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order, "source", "text").select("queue", "source", "doc_id", "text")
    return materialize(ordered.mapInArrow(
        encode, f"shard int, queue int, source string, doc_id {kind}, start_in_shard long, n long, ids binary"), "queues")


def pack(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 4096,
         weights: dict[str, float] | None = None, with_ids: bool = False) -> DataFrame:
    """Pack every token of every document into sequences of ``length`` tokens.

    Returns one row per piece: doc_id, source, start (the document's tokens
    before it), length, ids_crc32 (of its ids as little-endian unsigned 32-bit
    integers), doc_tokens, sequence_id, offset and, on request, its ids.  All
    sequences but the last are full unless ``weights`` (source -> target share;
    a source without one keeps its share of the corpus) let queues run dry.

    A null or empty text has the end id alone.  A null source counts as the
    empty string.  Repeated rows are packed as often as they occur.
    """
    weights = weights or {}
    if len(weights) + _MAX_QUEUES >= length:
        raise ValueError(f"a sequence of {length} tokens can't hold {len(weights)} weighted sources")
    sources = docs.groupBy(_source().alias("source")).agg(F.count(F.lit(1)).alias("n"))
    own = [r.source for r in sources.orderBy(F.col("source").isin(list(weights)).desc(), F.desc("n"), "source").limit(
        len(weights) + _MAX_QUEUES).collect()]
    queues = docs.sparkSession.createDataFrame(pa.table({"source": pa.array(own, pa.string()), "queue": pa.array(range(len(own)), pa.int32())}))
    tokens = tokenized_queues(docs, queues, len(own), tokenizer_path, end_id)
    parts = materialize(tokens.groupBy("shard", "queue").agg(F.sum("n").alias("tokens")), "queue-parts")
    sizes = dict(parts.groupBy("queue").agg(F.sum("tokens")).collect())
    totals = [sizes.get(i, 0) for i in range(len(own) + 1)]
    corpus = sum(totals) or 1
    shares = [weights.get(s, n / corpus) for s, n in zip([*own, None], totals, strict=True)] if weights else None
    schedule = MixtureSchedule(totals, length, shares)
    before = Window.partitionBy("queue").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("shard", "queue", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in few_rows(batches):
            count = batch.column(4).to_numpy()
            doc, start, size, sequence, offset = schedule.pieces(
                batch.column(2).to_numpy().astype(np.int64), batch.column(3).to_numpy(), count)
            ids = [memoryview(i) for i in batch.column(5).to_pylist()]
            own = [ids[d][4 * a:4 * (a + n)] for d, a, n in zip(doc.tolist(), start.tolist(), size.tolist(), strict=True)]
            columns = [batch.column(0).take(pa.array(doc)), batch.column(1).take(pa.array(doc)), pa.array(start),
                       pa.array(size), pa.array([zlib.crc32(i) for i in own], pa.int64()), pa.array(count[doc]),
                       pa.array(sequence), pa.array(offset)]
            if with_ids:
                columns.append(pa.array([np.frombuffer(i, "<i4") for i in own], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "source", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", *["ids"] * with_ids]
    kind = tokens.schema["doc_id"].dataType.simpleString()
    placed = join_small(tokens, materialize(starts, "queue-starts"), ["shard", "queue"]).select(
        "doc_id", "source", "queue", (F.col("before") + F.col("start_in_shard")).alias("start"), "n", "ids")
    return placed.mapInArrow(
        cut, f"doc_id {kind}, source string, " + ", ".join(f"{n} long" for n in names[2:8]) + ", ids array<int>" * with_ids)


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pack the corpus into sequences of 4096 tokens that each hold the corpus's mixture of sources."""
    return pack(read_table(spark, source, "documents"), default_tokenizer("word_bpe_49k.json"), end_id=2).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source")

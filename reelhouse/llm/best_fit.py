"""Packing whole documents into fixed-length sequences with as few sequences as possible.

Documents are placed from the longest to the shortest by the sum-of-squares
rule: of all open sequences with room, a document takes the one after which
the squared numbers of open sequences per size of gap add up to the least.
That keeps gaps of many sizes open, so that later documents find one that fits
exactly.  Only a document that fits nowhere opens a new sequence.

Documents are dealt by a hash into shares of bounded size, each packed by one
task.  A share leaves about one sequence partly empty.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.bpe import default_tokenizer, encoder, read_tokenizer
from reelhouse.llm.tables import read_table
from reelhouse.sources.store import materialize

# Pieces that one task packs together, on average.
_SHARE_PIECES = 20_000


def place(sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(sequence, offset) of every piece; sequences are numbered from 0."""
    sequence, offset = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64)
    # Open sequences by gap, and how many there are.  Full ones are not open.
    opened: list[list[int]] = [[] for _ in range(length + 1)]
    count, used = np.zeros(length + 1, np.int64), 0
    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        # What half the sum of squares grows by if the gap is 0, 1, ... larger than the piece.
        growth = np.where(count[size:], count[:length + 1 - size] - count[size:] + 1.0, np.inf)
        growth[0] -= 0.5
        gap = size + int(growth.argmin())
        if count[gap]:
            count[gap] -= 1
            chosen = opened[gap].pop()
        else:
            gap, chosen, used = length, used, used + 1
        sequence[piece], offset[piece] = chosen, length - gap
        if gap > size:
            opened[gap - size].append(chosen)
            count[gap - size] += 1
    return sequence, offset


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, length: int, with_ids: bool = False) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32[, ids], row): every text's ids and the end id, cut only where longer than ``length``."""
    definition = read_tokenizer(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc = encoder(definition)
        for batch in batches:
            ids = [enc.encode(t) + end for t in batch.column(1).to_pylist()]
            places = [(doc, at) for doc, own in enumerate(ids) for at in range(0, len(own), 4 * length)]
            doc, at = np.array(places, np.int64).reshape(-1, 2).T
            pieces = [ids[d][a:a + 4 * length] for d, a in places]
            columns = [batch.column(0).take(pa.array(doc)), pa.array(at // (4 * length), pa.int32()), pa.array(at // 4),
                       pa.array([len(p) // 4 for p in pieces], pa.int64()), pa.array([zlib.crc32(p) for p in pieces], pa.int64())]
            if with_ids:
                columns.append(pa.array([np.frombuffer(p, "<i4") for p in pieces], pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    kind = rows.schema["doc_id"].dataType.simpleString()
    return materialize(rows.mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)
        .withColumn("row", F.monotonically_increasing_id()), "pieces")


def pack_best_fit(docs: DataFrame, tokenizer_path: str, end_id: int, length: int = 2048, with_ids: bool = False) -> DataFrame:
    """Pack every document whole into sequences of at most ``length`` tokens.

    Returns one row per piece: doc_id, piece (from 0), start (the document's
    tokens before it), length, ids_crc32 (of its ids as little-endian unsigned
    32-bit integers), sequence_id, offset and, on request, its ids.  Only a
    document longer than a sequence is cut, into full sequences and a rest.
    A null or empty text has the end id alone.  Repeated rows are packed as
    often as they occur; other columns are ignored.
    """
    pieces = token_pieces(docs, tokenizer_path, end_id, length, with_ids)
    shares = -(-pieces.count() // _SHARE_PIECES)
    dealt = pieces.withColumn("share", F.pmod(F.xxhash64("row"), F.lit(max(shares, 1)))).drop("row")

    def pack_share(share: pa.Table) -> pa.Table:
        sequence, offset = place(share["length"].to_numpy(), length)
        first = share["share"][0].as_py() << 32
        return share.drop_columns("share").append_column("sequence_id", pa.array(first + sequence)).append_column(
            "offset", pa.array(offset))

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in dealt.drop("share").schema)
    return dealt.groupBy("share").applyInArrow(pack_share, f"{columns}, sequence_id long, offset long")


def tightly_packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Pack the corpus into as few sequences of 2048 tokens as possible."""
    return pack_best_fit(read_table(spark, source, "documents"), default_tokenizer("word_bpe_49k.json"), end_id=0)

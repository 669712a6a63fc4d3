"""Token ids stored in Parquet list columns that can be read selectively.

A folder of token files holds one row per document, in ascending document
order over all files::

    shard int, doc_id, start_in_shard long, n_tokens long, ids array<int>

Ids are dictionary-encoded (a vocabulary fits in one dictionary page and its
references in 16 bits), the counters delta-encoded.  Row groups and pages are
kept small enough that the page index leads a reader to a few documents, and
a query on counts alone never reads the ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelhouse.llm.bpe import default_tokenizer, encoder, read_tokenizer
from reelhouse.llm.tables import join_small, read_table
from reelhouse.session import new_run_dir
from reelhouse.sources.store import materialize

FILE_OPTIONS = {
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "1000",
    "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false",
    "parquet.enable.dictionary#start_in_shard": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text, append ``end_id``, and write the ids in ascending ``doc_id`` order.

    A null or empty text has the end id alone.  Rows with the same doc_id all
    stay, ordered by text.  Other columns are left out.
    """
    definition = read_tokenizer(tokenizer_path)
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        enc, shard, total = encoder(definition), TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [enc.encode(t) + end for t in batch.column(1).to_pylist()]
            ends = np.cumsum([len(i) // 4 for i in ids], dtype=np.int64)
            starts = np.concatenate([[0], ends])
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(ids), shard, np.int32)), batch.column(0), pa.array(total + starts[:-1]),
                pa.array(np.diff(starts)),
                pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(np.frombuffer(b"".join(ids), "<i4"))),
            ], names=["shard", "doc_id", "start_in_shard", "n_tokens", "ids"])
            total += int(starts[-1])

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    (rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, f"shard int, doc_id {kind}, start_in_shard long, n_tokens long, ids array<int>")
     .write.options(**FILE_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str, ids: bool = True) -> DataFrame:
    """(doc_id, start, n_tokens[, ids]): ``start`` counts the ids of all documents before this one."""
    rows = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row per shard.
    shards = rows.groupBy("shard").agg(F.sum("n_tokens").alias("tokens")).select(
        "shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return join_small(rows, materialize(shards, "shard-starts"), ["shard"]).select(
        "doc_id", (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", *["ids"] * ids)


def token_checksums(tokens: DataFrame) -> DataFrame:
    """Per document, CRC-32 of its ids as little-endian unsigned 32-bit integers."""

    def checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            data = lists.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            at = lists.offsets.to_numpy()
            crc = [zlib.crc32(data[a:b]) for a, b in zip(at, at[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(crc, pa.int64())], names=names)

    rows = tokens.select("doc_id", "start", "n_tokens", "ids")
    names = ["doc_id", "start", "n_tokens", "ids_crc32"]
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(checksums, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def stored_token_checksums(spark: SparkSession, source: str) -> DataFrame:
    """Write the corpus as token files and return what is read back from them, as checksums."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, source, "documents"), path, default_tokenizer("word_bpe_49k.json"), end_id=1)
    return token_checksums(read_token_files(spark, path))

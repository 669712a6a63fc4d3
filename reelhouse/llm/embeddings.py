"""Near-duplicate vectors, one representative kept per group.

Spherical k-means assigns every vector to a cell; cosines are computed inside
cells, block by block.  A vector close to the border of its cell also visits
the cells on the other side, so no pair is missed: a vector within the linking
distance of ``x`` can lie in cell ``c`` only if ``x`` itself is no farther than
that distance from the plane halfway between ``c`` and its own cell.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.tables import one_per_id, read_table
from reelhouse.operators.links import components
from reelhouse.sources.store import materialize

# The cells are fitted on at most this many vectors for each of at most MAX_CELLS cells.
SAMPLE_PER_CELL = 20
MAX_CELLS = 4096
VECTORS_PER_CELL = 5000

# Vectors on each side of a block product.
_BLOCK = 1024


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares from overflowing or vanishing.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(rows, -1)


def fit_cells(vectors: np.ndarray, cells: int, rounds: int = 10) -> np.ndarray:
    """Centres of a spherical k-means, from spread-out vectors of the sample."""
    vectors = _unit(vectors)
    cells = min(cells, len(vectors))
    centres = vectors[np.linspace(0, len(vectors) - 1, cells).astype(int)].copy()
    for _ in range(rounds if cells > 1 else 1):
        own = np.concatenate([(v @ centres.T).argmax(1) for v in np.array_split(vectors, len(vectors) // 4096 + 1)])
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres


def _in_cells(distinct: DataFrame, centres: dict[int, np.ndarray], similarity: float) -> DataFrame:
    """Each vector once for its own cell and once, as a visitor, for every cell within reach."""
    reach = math.sqrt(2 - 2 * similarity) + 1e-9

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            for size in np.unique(sizes):
                rows = batch.filter(pa.array(sizes == size))
                cells = centres[int(size)]
                near = _unit(_matrix(rows.column("embedding"), len(rows))) @ cells.T
                own = near.argmax(1)
                gaps = np.linalg.norm(cells[own][:, None, :] - cells[None], axis=2) if len(cells) * len(rows) < 1 << 20 else \
                    np.sqrt(np.maximum(2 - 2 * (cells @ cells.T)[own], 0))
                vector, cell = np.nonzero(near[np.arange(len(rows)), own][:, None] - near <= reach * gaps + 1e-9)
                yield pa.RecordBatch.from_arrays(
                    [*rows.take(pa.array(vector)).columns, pa.array(cell.astype(np.int32)), pa.array(own[vector] == cell)],
                    names=[*rows.schema.names, "cell", "home"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in distinct.schema)
    return distinct.mapInArrow(assign, f"{fields}, cell int, home boolean")


def _linked_in_block(vectors: np.ndarray, others: np.ndarray, ids: np.ndarray, other_ids: np.ndarray,
                     copies: np.ndarray, similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Copies linked with each vector; and for all ids here, the smallest id they reach inside the block."""
    links = _unit(vectors) @ _unit(others).T >= similarity
    count = links @ copies
    a, b = np.nonzero(links)
    names, place = np.unique(np.concatenate([ids, other_ids]), return_inverse=True)
    a, b = place[a], place[len(ids) + b]
    root = np.arange(len(names))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == root).all():
            return count, names, names[root]
        root = new


def near_duplicates(vectors: DataFrame, similarity: float = 0.98) -> DataFrame:
    """(vec_id, n_links, component_id, kept): vectors of one label linked by their cosine, in double precision.

    ``vectors`` needs an integer vec_id, label and embedding; other columns are
    left out, and so are rows without an id.  Rows that share an id are one vector.
    A vector links with nothing if its label is null or it is null, empty,
    zero or holds a null or non-finite component; it is kept.  Vectors of
    different lengths don't link.  Equal vectors are compared once and count
    as often as they occur.
    """
    rows = one_per_id(vectors.select(
        F.col("vec_id").cast("long"), "label", F.col("embedding").cast("array<double>").alias("embedding")), "vec_id")
    usable = rows.where(
        "label IS NOT NULL AND embedding IS NOT NULL AND exists(embedding, x -> x <> 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    distinct = materialize(usable.groupBy("label", "embedding").agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first(F.size("embedding")).alias("size")), "vectors")
    centres = {}
    for size, n in [tuple(r) for r in distinct.groupBy("size").count().collect()]:
        cells = min(MAX_CELLS, n // VECTORS_PER_CELL + 1)
        sample = distinct.where(F.col("size") == size).orderBy(F.xxhash64("first")).limit(cells * SAMPLE_PER_CELL)
        centres[size] = fit_cells(np.array([r.embedding for r in sample.select("embedding").collect()]), cells)
    placed = materialize(_in_cells(distinct, centres, similarity), "cells")

    # A cell with more vectors than a block is dealt into parts, and every part meets every part.
    cell = ["label", "size", "cell"]
    parts = placed.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("parts"))
    dealt = placed.join(parts, cell).withColumn("part", F.pmod(F.xxhash64("first"), F.col("parts")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    own = dealt.where("home").withColumn("with", every).withColumn("mine", F.lit(True))
    seen = dealt.withColumnRenamed("part", "with").withColumn("part", every).withColumn("mine", F.lit(False))
    block = [*cell, "part", "with"]
    blocks = own.select(*block, "mine", "first", "copies", "embedding").unionByName(
        seen.select(*block, "mine", "first", "copies", "embedding"))

    def compare(table: pa.Table) -> pa.Table:
        mine = table.column("mine").to_numpy()
        first, copies = table.column("first").to_numpy(), table.column("copies").to_numpy()
        matrix = _matrix(table.column("embedding").combine_chunks(), len(table))
        if not mine.any():
            return pa.table({"first": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        count, names, roots = _linked_in_block(matrix[mine], matrix[~mine], first[mine], first[~mine], copies[~mine], similarity)
        links = np.zeros(len(names), np.int64)
        links[np.searchsorted(names, first[mine])] = count
        return pa.table({"first": names, "links": links, "root": roots})

    found = materialize(blocks.groupBy(*block).applyInArrow(compare, "first long, links long, root long"), "vector-links")
    groups = components(found, "first", "root").select(F.col("node").alias("first"), "root")
    firsts = distinct.select("label", "embedding", "first").join(
        found.groupBy("first").agg(F.sum("links").alias("links")), "first").join(groups, "first", "left")
    known = usable.join(firsts, ["label", "embedding"]).select(
        "vec_id", (F.col("links") - 1).alias("n_links"), F.coalesce("root", "first").alias("component_id"))
    return rows.select("vec_id").join(known, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id")).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def near_duplicate_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Group the vectors of each label that point almost the same way."""
    return near_duplicates(read_table(spark, source, "embeddings"))

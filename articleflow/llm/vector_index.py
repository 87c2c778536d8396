"""Approximate nearest neighbours with an inverted multi-index.

Both halves of every vector are quantised by a codebook of their own, so a pair
of centroids names a cell.  A query visits cells in the order of its summed
centroid products, found with a heap, until enough vectors are covered, and the
vectors of those cells are ranked by their exact inner product.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import hash_sample, written

LEAST_BLOCK, LARGEST_BLOCK = 1024, 65_536  # vectors that a task holds at once
TASK_QUERIES = 256
PRODUCTS = 1 << 22  # inner products computed at once
NO_ID = np.iinfo(np.int64).min


def usable(vector: Column) -> Column:
    """Not null, not zero, and every component a finite number."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, bad) & F.exists(vector, lambda x: x != 0)


@dataclass
class Codebooks:
    """Centroids of the first and the second half of the vectors."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, centroids: int, rounds: int = 15) -> Codebooks:
        half = x.shape[1] // 2
        return cls(_k_means(x[:, :half], centroids, rounds), _k_means(x[:, half:], centroids, rounds))

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of each vector: its nearest centroid pair as one number."""
        half = self.first.shape[1]
        near = [_nearest(part, book) for part, book in ((x[:, :half], self.first), (x[:, half:], self.second))]
        return near[0] * len(self.second) + near[1]

    def visit(self, query: np.ndarray, counts: list[int], wanted: int) -> list[int]:
        """Cells by falling summed product, until they hold ``wanted`` vectors."""
        half = self.first.shape[1]
        a, b = self.first @ query[:half], self.second @ query[half:]
        by_a, by_b = np.argsort(-a, kind="stable"), np.argsort(-b, kind="stable")
        # plain lists, since the heap takes one pair of centroids at a time
        a, b, rows, columns = (-a[by_a]).tolist(), (-b[by_b]).tolist(), (by_a * len(b)).tolist(), by_b.tolist()
        heap, found, covered = [(a[0] + b[0], 0, 0)], [], 0
        while heap and covered < wanted:
            _, i, j = heap[0]
            cell = rows[i] + columns[j]
            if counts[cell]:
                found.append(cell)
                covered += counts[cell]
            if j + 1 < len(b):
                heapq.heapreplace(heap, (a[i] + b[j + 1], i, j + 1))
            else:
                heapq.heappop(heap)
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))
        return found


def _nearest(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    return ((book**2).sum(1) - 2 * x @ book.T).argmin(1)


def _k_means(x: np.ndarray, k: int, rounds: int) -> np.ndarray:
    rng = np.random.default_rng(11)
    book = np.unique(x, axis=0)
    book = book[rng.permutation(len(book))[:k]].copy()
    for _ in range(rounds):
        near = _nearest(x, book)
        for i in range(len(book)):
            own = x[near == i]
            if len(own):
                book[i] = own.mean(0)
    return book


def _matrix(lists: pa.ListArray) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(lists), -1)


@dataclass
class Block:
    """The vectors of some neighbouring cells."""

    ids: np.ndarray
    cells: np.ndarray
    x: np.ndarray

    @classmethod
    def of(cls, parts: list[pa.RecordBatch]) -> Block:
        ids = [p.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False) for p in parts]
        cells = [p.column("cell").to_numpy(zero_copy_only=False) for p in parts]
        return cls(np.concatenate(ids), np.concatenate(cells), np.concatenate([_matrix(p.column("embedding")) for p in parts]))

    def best(self, queries: pa.RecordBatch, k: int) -> Iterator[pa.RecordBatch]:
        """The ``k`` best vectors of each query among those in the cells that it visits."""
        held, cell_of = np.unique(self.cells, return_inverse=True)
        step = max(PRODUCTS // len(self.ids), 1)
        for at in range(0, len(queries), step):
            part = queries.slice(at, step)
            asking, q = part.column("id").fill_null(NO_ID).to_numpy(zero_copy_only=False), _matrix(part.column("embedding"))
            visits = part.column("cells")
            cells = visits.flatten().to_numpy(zero_copy_only=False)
            owner = np.repeat(np.arange(len(part)), pc.list_value_length(visits).to_numpy(zero_copy_only=False))
            place = np.minimum(np.searchsorted(held, cells), len(held) - 1)
            visited = np.zeros((len(part), len(held)), bool)
            visited[owner, place] = held[place] == cells
            rough = q @ self.x.T
            rough[~visited[:, cell_of] | (asking[:, None] == self.ids[None])] = -np.inf
            top = min(k, len(self.ids))
            bar = np.partition(rough, len(self.ids) - top, axis=1)[:, len(self.ids) - top] - 1e-9
            row, near = np.nonzero((rough >= bar[:, None]) & (rough > -np.inf))
            score = (self.x[near] * q[row]).sum(1)
            order = np.lexsort((self.ids[near], -score, row))
            row, near, score = row[order], near[order], score[order]
            kept = np.arange(len(row)) - np.searchsorted(row, row) < k
            ids = [pa.array(i, mask=i == NO_ID) for i in (asking[row[kept]], self.ids[near[kept]])]
            yield pa.RecordBatch.from_arrays([*ids, pa.array(score[kept])], ["query_id", "vec_id", "score"])


def rank_blocks(rows: DataFrame, blocks: int, k: int) -> DataFrame:
    """The ``k`` best vectors of each query within each block: ``(query_id, vec_id, score)``.

    A block's vectors arrive before its queries, which are then answered as a stream.
    So every vector is sent once, and a task holds one block however many queries visit it.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, stored, ready = None, [], None
        for batch in batches:
            block, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asks"))
            cuts = np.flatnonzero((block[1:] != block[:-1]) | (asks[1:] != asks[:-1])) + 1
            for part_start, part_end in zip([0, *cuts], [*cuts, len(batch)]):
                if part_start == part_end:
                    continue
                if block[part_start] != current:
                    current, stored, ready = block[part_start], [], None
                part = batch.slice(part_start, part_end - part_start)
                if not asks[part_start]:
                    stored.append(part)
                elif stored or ready:
                    ready, stored = ready or Block.of(stored), []
                    yield from ready.best(part, k)

    placed = rows.repartition(blocks, "block").sortWithinPartitions("block", "asks")
    return placed.mapInArrow(run, "query_id bigint, vec_id bigint, score double")


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 20, centroids: int = 64, share: float = 0.38, sample: int = 20_000
) -> DataFrame:
    """The ``k`` nearest rows of ``vectors`` for every row of ``queries``.

    Both have ``vec_id`` and ``embedding``.  Returns ``(query_id, rank, vec_id,
    score)`` with the inner product in double precision; ties go to the smaller
    vec_id, and rows with the query's own id are no candidates.  Unusable vectors
    and those of another length than most take no part.  Rows that repeat a vec_id are
    candidates of their own; queries that share one have one common result.  A query looks
    at cells until they hold ``share`` of the n vectors and ten times the square root of n
    more, since few vectors fill their cells less evenly.  The codebooks are fitted on at
    most ``sample`` vectors picked by hash; all vectors are indexed.
    """
    real = vectors.where(usable(F.col("embedding"))).select("vec_id", "embedding")
    empty = vectors.sparkSession.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size = real.groupBy(F.size("embedding").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if size is None:
        return empty
    same = F.size("embedding") == size["d"]
    real = real.where(same)
    drawn = np.array([r["embedding"] for r in hash_sample(real, sample, "vec_id").collect()], float)
    books = Codebooks.fit(drawn, centroids)

    @F.pandas_udf("int")
    def cell(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(books.cells(np.array(x.tolist(), float)) if len(x) else [], dtype="int32")

    # rows are numbered as they are written, so that a crowded cell can be cut evenly
    numbered = real.withColumn("cell", cell("embedding")).withColumn("row", F.monotonically_increasing_id())
    index = written(numbered, "vector-index")
    counts = np.zeros(len(books.first) * len(books.second), np.int64)
    for r in index.groupBy("cell").count().collect():
        counts[r["cell"]] = r["count"]
    total = int(counts.sum())
    wanted = int(share * total + 10 * math.sqrt(total))
    # neighbouring cells share a block of vectors; a crowded cell is cut into several blocks
    size_of_block = min(max(total // (4 * vectors.sparkSession.sparkContext.defaultParallelism), LEAST_BLOCK), LARGEST_BLOCK)
    pieces = np.maximum(-(-counts // size_of_block), 1)
    start = np.where(pieces > 1, 0, np.cumsum(np.where(pieces > 1, 0, counts)) // size_of_block)
    crowded = np.flatnonzero(pieces > 1)
    start[crowded] = start.max() + 1 + np.cumsum(pieces[crowded]) - pieces[crowded]

    held = counts.tolist()

    @F.pandas_udf("array<struct<block:int,cells:array<int>>>")
    def visit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for x in batches:
            out = []
            for query in x:
                cells = np.array(books.visit(np.asarray(query, float), held, wanted), np.int64)
                n = pieces[cells]
                nth = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                block, cells = np.repeat(start[cells], n) + nth, np.repeat(cells, n)
                order = np.argsort(block, kind="stable")
                blocks, first = np.unique(block[order], return_index=True)
                out.append([{"block": b, "cells": c} for b, c in zip(blocks.tolist(), np.split(cells[order], first[1:]))])
            yield pd.Series(out, dtype=object)

    @F.pandas_udf("int")
    def block_of(cells: pd.Series, rows: pd.Series) -> pd.Series:
        c = cells.to_numpy()
        return pd.Series(start[c] + rows.to_numpy() % pieces[c], dtype="int32")

    asked = queries.where(usable(F.col("embedding")) & same).select(F.col("vec_id").alias("id"), "embedding").distinct()
    asked = written(asked.repartition(asked.count() // TASK_QUERIES + 1).withColumn("visits", visit("embedding")), "vector-queries")
    asking = asked.select("id", "embedding", F.inline("visits")).withColumn("asks", F.lit(True))
    stored = index.select(F.col("vec_id").alias("id"), "embedding", "cell", block_of("cell", "row").alias("block"), F.lit(False).alias("asks"))
    blocks = int((start + pieces).max())
    found = rank_blocks(stored.unionByName(asking, allowMissingColumns=True), blocks, k)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

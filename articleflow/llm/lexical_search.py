"""Ranked keyword search of many documents for a set of query texts.

Documents are read once and reduced to how often they hold the queries' terms.
Scores then come from dense matrix products: a tile of queries over its own
compact vocabulary times a tile of documents with the impact of each term.  All
values are whole numbers and every partial sum stays below 2^53, so the float64
products are exact and ties are real ties.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import written

# What each byte of a UTF-8 text becomes: A-Z lower case, other letters and digits themselves, the rest a space.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
EXACT, TOP_IMPACT = 1 << 53, 10**6
TILE_QUERIES, TILE_TERMS, TILE_CELLS = 64, 4096, 1 << 22
SCHEMA = "item_id bigint, doc_id bigint, score bigint"


def terms(text: bytes | None) -> list[bytes]:
    """Runs of letters and digits of a UTF-8 text; only A-Z are lower-cased."""
    return text.translate(TERM_BYTES).split() if text else []


def impacts(tf: np.ndarray, n: np.ndarray, documents: int, total: int) -> np.ndarray:
    """What an occurrence count is worth in a document of ``n`` terms, below a million."""
    return 10**9 * tf // (1000 * tf + 8 * (25 + 75 * n * documents // total))


@dataclass
class Tile:
    """Some queries over some terms: term weight times occurrences in the query."""

    queries: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


def tiles(wanted: list[dict[int, int]], weight: np.ndarray) -> list[Tile]:
    """Cut the queries (occurrences by term) into tiles whose products stay exact."""
    out = []
    for at in range(0, len(wanted), TILE_QUERIES):
        part = wanted[at : at + TILE_QUERIES]
        columns, used, reach = [], [], 0
        for term in sorted({t for q in part for t in q if weight[t]}):
            left = np.array([q.get(term, 0) for q in part], np.int64)
            most = max((EXACT - 1) // (TOP_IMPACT * int(weight[term])), 1)
            while left.any():  # a term repeated beyond that bound takes several columns
                own = np.minimum(left, most)
                size = int(own.max()) * int(weight[term]) * TOP_IMPACT
                if columns and (reach + size >= EXACT or len(columns) == TILE_TERMS):
                    out.append(Tile(np.arange(at, at + len(part)), np.array(used), np.array(columns, float).T))
                    columns, used, reach = [], [], 0
                columns.append(own * weight[term])
                used.append(term)
                reach += size
                left = left - own
        if columns:
            out.append(Tile(np.arange(at, at + len(part)), np.array(used), np.array(columns, float).T))
    return out


class Leaders:
    """The ``k`` best documents of every query so far; equal scores by smaller doc_id."""

    def __init__(self, queries: int, k: int) -> None:
        self.k, self.bar = k, np.ones(queries, np.int64)
        self.rows = np.zeros((3, 0), np.int64)  # query, score, doc_id

    def offer(self, scores: np.ndarray, ids: np.ndarray) -> None:
        q, d = np.nonzero(scores >= self.bar[:, None])
        if len(q):
            rows = np.concatenate([self.rows, np.stack([q, scores[q, d], ids[d]])], 1)
            rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
            first = np.searchsorted(rows[0], rows[0])
            place = np.arange(rows.shape[1]) - first
            self.rows = rows[:, place < self.k]
            last = rows[:, place == self.k - 1]
            self.bar[last[0]] = last[1]


def _occurrences(docs: DataFrame, codes: dict[bytes, int]) -> DataFrame:
    """``(doc_id, n, terms, counts)``: a document's number of terms, and the known ones with their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, ends, found, times = [], [0], [], []
            for text in batch.column("text"):
                words = terms(text.as_py())
                own = Counter(filter(None, map(codes.get, words)))
                n.append(len(words))
                found.extend(own.keys())
                times.extend(own.values())
                ends.append(len(found))
            lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(x, pa.int32())) for x in (found, times)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    rows = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id bigint, n bigint, terms array<int>, counts array<int>")


def _best(held: DataFrame, parts: list[Tile], items: list[int], vocabulary: int, documents: int, total: int, k: int) -> DataFrame:
    """The leaders of every task."""
    step = max(TILE_CELLS // vocabulary, 16)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leaders = Leaders(len(items), k)
        for batch in batches:
            ids, n = batch.column("doc_id").to_numpy(), batch.column("n").to_numpy()
            codes, counts = batch.column("terms"), batch.column("counts").flatten().to_numpy().astype(np.int64)
            size = np.diff(codes.offsets.to_numpy())
            row, codes = np.repeat(np.arange(len(ids)), size), codes.flatten().to_numpy()
            worth = impacts(counts, n[row], documents, total)
            for at in range(0, len(ids), step):
                a, b = np.searchsorted(row, [at, at + step])
                table = np.zeros((vocabulary, min(step, len(ids) - at)))
                table[codes[a:b], row[a:b] - at] = worth[a:b]
                scores = np.zeros((len(items), table.shape[1]), np.int64)
                for tile in parts:
                    scores[tile.queries] += (tile.weights @ table[tile.terms]).astype(np.int64)
                leaders.offer(scores, ids[at : at + step])
        q, score, doc = leaders.rows
        yield pa.RecordBatch.from_arrays([pa.array(np.array(items, np.int64)[q]), pa.array(doc), pa.array(score)], ["item_id", "doc_id", "score"])

    return held.where(F.col("doc_id").isNotNull() & (F.size("terms") > 0)).mapInArrow(run, SCHEMA)


def search(docs: DataFrame, items: DataFrame, k: int = 10, block_terms: int = 1 << 18) -> DataFrame:
    """The ``k`` highest-scoring documents of every item: ``(item_id, rank, doc_id, score)``.

    Only scores above 0 count; equal scores go by ascending doc_id.  ``docs`` has
    ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.  A null text has no
    terms.  A document without a doc_id counts in the statistics, but is not
    returned; rows that share a doc_id are documents of their own.  Items without
    an item_id take no part, and different texts of one item_id are read as one.

    Items are searched in blocks of about ``block_terms`` terms, so what every task
    must hold does not grow with their number; each block reads the documents anew.
    """
    own = items.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(F.col("item_id").cast("bigint"), "text").distinct()
    words = _item_terms(own)
    blocks = words.count() // block_terms + 1
    found = [_search_block(docs, words.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == b), k) for b in range(blocks)]
    rows = found[0]
    for more in found[1:]:
        rows = rows.unionByName(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _item_terms(items: DataFrame) -> DataFrame:
    """``(item_id, term, times)``: how often each item holds each of its terms."""

    @F.pandas_udf("array<binary>")
    def split(texts):
        return texts.map(terms)

    each = items.select("item_id", F.explode(split(F.col("text").cast("binary"))).alias("term"))
    return written(each.groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("times")), "search-items")


def _search_block(docs: DataFrame, words: DataFrame, k: int) -> DataFrame:
    rows = words.orderBy("item_id", "term").collect()
    codes: dict[bytes, int] = {}
    wanted: dict[int, dict[int, int]] = {}
    for r in rows:
        code = codes.setdefault(bytes(r["term"]), len(codes) + 1)  # 0 stands for no term
        wanted.setdefault(r["item_id"], {})[code] = r["times"]
    held = written(_occurrences(docs, codes), "search-documents")
    totals = held.agg(F.count_if(F.col("n") > 0).alias("documents"), F.sum("n").alias("total")).first()
    documents, total = totals["documents"], totals["total"] or 1
    weight = np.zeros(len(codes) + 1, np.int64)
    for r in held.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[r["term"]] = math.floor(1000 * math.log((2 * documents + 2) / (2 * r["count"] + 1)))
    return _best(held, tiles(list(wanted.values()), weight), list(wanted), len(weight), documents, total, k)


def _terms_sql(table: str, key: str) -> str:
    lower = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    return rf"""SELECT {key}, term, COUNT(*) AS times FROM (
        SELECT {key}, unnest(regexp_extract_all({lower}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM {table}) GROUP BY ALL"""


# Reference SQL (DuckDB) for the ten best documents of each benchmark item.
BEST_DOCUMENTS_SQL = f"""
WITH d AS ({_terms_sql('documents', 'doc_id')}), q AS ({_terms_sql('benchmark', 'item_id')}),
size AS (SELECT doc_id, SUM(times)::BIGINT AS n FROM d GROUP BY doc_id),
corpus AS (SELECT COUNT(*) AS docs, SUM(n)::BIGINT AS total FROM size),
weight AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * COUNT(*) + 1)))::BIGINT AS w FROM d, corpus GROUP BY term),
scored AS (
    SELECT item_id, doc_id, SUM(q.times * w * ((1000000000 * d.times) // (1000 * d.times + 8 * (25 + (75 * n * docs) // total))))::BIGINT AS score
    FROM q JOIN d USING (term) JOIN weight USING (term) JOIN size USING (doc_id), corpus GROUP BY item_id, doc_id)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
"""

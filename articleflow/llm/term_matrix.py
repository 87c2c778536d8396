"""Sparse document-term matrices in shards, over one dictionary for all documents.

A shard holds some documents in compressed rows: where each row ends, the column
of every distinct word in it and how often it occurs there.  Its columns are named
by term ids that are the same in all shards.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import written

SHARD_BYTES = 1 << 25  # a shard never spans two Arrow batches, and large batches are cut


def _shard(rows: pa.StructArray, texts: list[bytes | None]) -> dict[str, pa.Array]:
    """One row: the labels of the texts, and their words in compressed rows with columns of their own."""
    columns: defaultdict[bytes, int] = defaultdict()
    columns.default_factory = columns.__len__
    ends, codes, counts = [], [], []
    for text in texts:
        own = Counter((text or b"").split())  # bytes are split at the space and at 0x09 to 0x0D
        codes.extend(map(columns.__getitem__, own))
        counts.extend(own.values())
        ends.append(len(codes))
    whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    return {
        "labels": whole(rows), "ends": whole(pa.array(ends, pa.int32())), "columns": whole(pa.array(codes, pa.int32())),
        "counts": whole(pa.array(counts, pa.int32())), "words": whole(pa.array(list(columns), pa.binary())),
    }


def _shards(docs: DataFrame, text: str) -> DataFrame:
    labels = docs.drop(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        for batch in batches:
            texts = batch.column(batch.num_columns - 1)
            rows = pa.StructArray.from_arrays(batch.columns[:-1], names=batch.schema.names[:-1])
            part = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // SHARD_BYTES
            cuts = [*np.flatnonzero(np.diff(part, prepend=-1)).tolist(), len(texts)]
            for a, b in zip(cuts, cuts[1:]):
                made = _shard(rows[a:b], texts[a:b].to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array([number]), *made.values()], ["shard", *made])
                number += 1

    fields = ", ".join(f"`{f.name}`: {f.dataType.simpleString()}" for f in labels.schema)
    schema = f"shard bigint, labels array<struct<{fields}>>, ends array<int>, columns array<int>, counts array<int>, words array<binary>"
    return docs.select(*labels.columns, F.col(text).cast("binary").alias("_text")).mapInArrow(run, schema)


def term_id(word: Column, apart: dict[bytes, int], bits: int = 63) -> Column:
    """The id of a word: its hash, or its own number if it shares the hash with another word."""
    hashed = F.shiftrightunsigned(F.xxhash64(word), 64 - bits)
    if not apart:
        return hashed
    own = F.create_map(*[F.lit(x) for word, i in apart.items() for x in (word, i)])
    return F.coalesce(F.try_element_at(own, word), hashed)


def term_matrix(docs: DataFrame, text: str = "text", bits: int = 63) -> tuple[DataFrame, DataFrame]:
    """The matrix of ``docs`` in shards, and its dictionary ``(term, word)``.

    Words are maximal runs without space, tab, line feed, or 0x0B to 0x0D; a null text
    has none.  All other columns of ``docs`` stay with their rows as ``labels``.  A
    shard row has ``shard``, ``labels``, ``ends`` (where each document's entries end),
    ``columns`` and ``counts`` (one entry per distinct word of a document) and ``terms``
    (the term id of each column).  No table gives a shard without rows.

    A term id is the word's hash of ``bits`` bits.  Words that share one are found by
    grouping the dictionary and get negative numbers instead, so ids are exact.  With 63
    bits, a billion words hold about one such pair in 20 corpora, so that their list
    stays tiny.
    """
    shards = written(_shards(docs, text), "term-matrix")
    words = shards.select(F.explode("words").alias("word"))
    hashed = term_id(F.col("word"), {}, bits)
    by_hash = words.groupBy(hashed.alias("term")).agg(F.min("word").alias("a"), F.max("word").alias("b"))
    shared = [r["term"] for r in by_hash.where(F.col("a") != F.col("b")).select("term").collect()]
    apart = {}
    if shared:
        clashing = words.where(hashed.isin(shared)).distinct().orderBy("word").collect()
        apart = {bytes(r["word"]): -i for i, r in enumerate(clashing, 1)}
    matrix = shards.withColumn("terms", F.transform("words", lambda w: term_id(w, apart, bits))).drop("words")
    return matrix, words.distinct().select(term_id(F.col("word"), apart, bits).alias("term"), "word")


def row_sums(matrix: DataFrame) -> DataFrame:
    """The labels of every document with ``n_words`` (row sum) and ``n_distinct`` (nonzero entries)."""
    fields = matrix.schema["labels"].dataType.elementType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                labels, ends, counts = (batch.column(c)[i].values for c in ("labels", "ends", "counts"))
                ends = ends.to_numpy()
                upto = np.concatenate([[0], np.cumsum(counts.to_numpy(), dtype=np.int64)])[ends]
                sums = [pa.array(np.diff(x, prepend=0).astype(np.int64)) for x in (upto, ends)]
                yield pa.RecordBatch.from_arrays([*labels.flatten(), *sums], [*fields.names, "n_words", "n_distinct"])

    schema = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in fields], "n_words bigint", "n_distinct bigint"])
    return matrix.select("labels", "ends", "counts").mapInArrow(run, schema)

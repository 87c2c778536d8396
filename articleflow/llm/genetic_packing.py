"""Token sequences packed by a grouping genetic algorithm.

Documents stay whole unless they are longer than a sequence.  Only the lengths of
their pieces matter for packing, so the problem is how often each length occurs,
whatever the size of the corpus.  A solution is a set of bins; its offspring take
over well-filled bins whole, and best fit places what they displace.  Islands
evolve solutions side by side and pass their best to a neighbour.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..runtime import bounded_broadcast
from .byte_tokens import byte_level_encoder
from .common import written

Bins = list[list[int]]
PIECES = "doc_id bigint, piece int, start bigint, length int, ids binary, task int, nth bigint"
SOLUTIONS = "island int, place int, n_bins int, bins array<int>"


def best_fit(lengths: list[int], bins: Bins, capacity: int) -> Bins:
    """Add each length to the fullest bin that has room for it, or to a new one."""
    rooms: defaultdict[int, list[int]] = defaultdict(list)
    some = 0  # bit r is set if a bin has room r
    for i, own in enumerate(bins):
        room = capacity - sum(own)
        if room:
            rooms[room].append(i)
            some |= 1 << room
    for x in lengths:
        fits = some >> x
        if fits:
            room = x + (fits & -fits).bit_length() - 1
            i = rooms[room].pop()
            if not rooms[room]:
                some ^= 1 << room
        else:
            i, room = len(bins), capacity
            bins.append([])
        bins[i].append(x)
        if room > x:
            rooms[room - x].append(i)
            some |= 1 << room - x
    return bins


def fewest_bins(counts: dict[int, int], capacity: int) -> int:
    """A number of bins that no packing can go below.

    Of pieces over half a bin, no two share one.  For each limit, pieces from that
    limit up to half a bin only fit beside those that leave them room.
    """
    n, size = np.zeros(capacity + 1, np.int64), np.arange(capacity + 1)
    n[list(counts)] = list(counts.values())
    half = capacity // 2
    large, total, best = n[half + 1 :].sum(), np.append(np.cumsum((n * size)[::-1])[::-1], 0), 0
    for limit in range(1, half + 1):
        beside = slice(half + 1, capacity - limit + 1)
        room = n[beside].sum() * capacity - (n * size)[beside].sum()
        best = max(best, -(-(int(total[limit] - total[half + 1]) - int(room)) // capacity))
    return int(large) + max(best, 0)


def crossed(one: Bins, other: Bins, counts: dict[int, int], capacity: int, rng: Random) -> Bins:
    """``one`` with well-filled bins of ``other``.

    Bins of ``one`` that hold a piece which the injected ones use up are broken up,
    and so are a few of its emptiest bins.  Their other pieces are displaced.
    """
    fullest = sorted(other, key=sum, reverse=True)[: max(len(other) * 3 // 4, 1)]
    bins = [list(b) for b in rng.sample(fullest, max(len(fullest) // 3, 1))]
    left = Counter(counts)
    for own in bins:
        left.subtract(own)
    kept = sorted(one, key=sum, reverse=True)
    for own in kept[: len(kept) - 1 - rng.randrange(len(kept) // 20 + 1)]:
        for i, x in enumerate(own):
            if not left[x]:
                left.update(own[:i])
                break
            left[x] -= 1
        else:
            bins.append(list(own))
    displaced = sorted(left.elements(), reverse=True)
    return best_fit(displaced, bins, capacity)


def fitness(bins: Bins) -> tuple[int, int]:
    """Fewer bins first, then more full ones."""
    return len(bins), -sum(sum(b) ** 2 for b in bins)


def _flat(bins: Bins) -> list[int]:
    return [x for own in bins for x in (*own, 0)]


def _nested(flat: Iterator[int]) -> Bins:
    bins: Bins = [[]]
    for x in flat:
        if x:
            bins[-1].append(int(x))
        else:
            bins.append([])
    return bins[:-1]


def evolve(spark: SparkSession, counts: dict[int, int], capacity: int, islands: int = 6, size: int = 5, rounds: int = 20, epochs: int = 4) -> Bins:
    """The best packing found for a bounded number of pieces.

    Each island starts from best fit by falling length and from noisy versions of that
    order.  After each epoch, the best solution of an island also goes to the next one.
    The search ends early once no packing can be better.
    """
    bound = fewest_bins(counts, capacity)

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        island, epoch = int(rows["island"].iloc[0]), int(rows["epoch"].iloc[0])
        rng = Random(island << 8 | epoch)
        herd = [_nested(b) for b in rows["bins"] if b is not None]
        while len(herd) < size:
            noise = 0.1 * len(herd) * (island + 1) / islands
            order = sorted(Counter(counts).elements(), key=lambda x: -x * (1 + noise * rng.random()))
            herd.append(best_fit(order, [], capacity))
        herd.sort(key=fitness)
        for _ in range(rounds):
            one, other = sorted(rng.sample(range(len(herd)), 2))
            herd.append(crossed(herd[one], herd[other], counts, capacity, rng))
            herd = sorted(herd, key=fitness)[:size]
        return pd.DataFrame({"island": island, "place": range(len(herd)), "n_bins": [len(b) for b in herd], "bins": [_flat(b) for b in herd]})

    herds = spark.range(islands).select(F.col("id").cast("int").alias("island"), F.lit(None).cast("array<int>").alias("bins"))
    for epoch in range(epochs):
        own = herds.withColumn("epoch", F.lit(epoch)).groupBy("island").applyInPandas(settle, SOLUTIONS)
        solved = written(own, "packing-islands")
        if solved.agg(F.min("n_bins")).first()[0] <= bound:
            break
        guests = solved.where(F.col("place") == 0).withColumn("island", (F.col("island") + 1) % islands)
        herds = solved.unionByName(guests).select("island", "bins")
    return _nested(solved.orderBy("n_bins", "place", "island").first()["bins"])


def packed_lengths(spark: SparkSession, counts: dict[int, int], capacity: int, instance: int = 8000) -> list[tuple[list[int], int]]:
    """Bins as lists of lengths, each with the number of times it is used.

    A large corpus holds every length many times.  So about ``instance`` pieces with the
    same mix of lengths are packed, and that packing is used over and over.  What is
    left, and the pieces of the emptiest bin, are packed in the same way.
    """
    found = [([capacity], counts[capacity])] if counts.get(capacity) else []
    left = {x: n for x, n in counts.items() if x < capacity}
    while left:
        copies = max(sum(left.values()) // instance, 1)
        part = {x: n // copies for x, n in left.items() if n >= copies}
        left = Counter({x: n % copies for x, n in left.items() if n % copies})
        bins = sorted(evolve(spark, part, capacity), key=sum)
        if copies > 1:
            left.update({x: n * copies for x, n in Counter(bins.pop(0)).items()})
        found += [(b, copies) for b in bins]
    return found


def _pieces(docs: DataFrame, config: str, capacity: int, end_id: int) -> DataFrame:
    """Documents as pieces of ids; ``nth`` counts earlier pieces of that length in the same task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, seen = byte_level_encoder(config), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text")):
                ids = np.append(encoder.ids(text.as_py()), np.uint32(end_id))
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(end - capacity, 0) if piece else 0
                    rows.append((i, piece, start, end - start, ids[start:end].tobytes(), task, seen[end - start]))
                    seen[end - start] += 1
                if len(rows) >= 2000 or i == batch.num_rows - 1:
                    of, *columns = zip(*rows)
                    kinds = (pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64())
                    arrays = [batch.column("doc_id").take(pa.array(of)), *map(pa.array, columns, kinds)]
                    yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "piece", "start", "length", "ids", "task", "nth"])
                    rows = []

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, PIECES)


def pack_whole_documents(docs: DataFrame, config: str, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Pieces of documents with their place in as few sequences of ``capacity`` ids as can be found.

    ``config`` is the content of the tokenizer's JSON file.  A null text counts as empty
    and has the end mark alone.  A document of more than ``capacity`` ids is cut into
    full pieces, of which only the first may be shorter; every other one stays whole.
    Returns ``(doc_id, piece, start, length, ids, sequence_id, offset)`` with ids as
    little-endian unsigned 32-bit numbers.  Rows without a doc_id or with a repeated one
    are documents of their own.
    """
    spark = docs.sparkSession
    pieces = written(_pieces(docs, config, capacity, end_id), "packing-pieces")
    by_task = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = written(by_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first")), "packing-counts")
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}

    # Every place in a bin takes the next pieces of its length, one for each copy of the bin.
    used, places, sequence = Counter(), [], 0
    for own, copies in packed_lengths(spark, counts, capacity):
        offset = 0
        for x in own:
            places.append((x, used[x], sequence, offset))
            used[x] += copies
            offset += x
        sequence += copies
    places.sort()
    table = np.array(places, np.int64).reshape(-1, 4)

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at, rank = np.zeros(len(length), np.int64), rank.to_numpy()
        for x, rows in length.groupby(length).indices.items():
            a, b = np.searchsorted(table[:, 0], [x, x + 1])
            at[rows] = a + np.searchsorted(table[a:b, 1], rank[rows], "right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + rank - table[at, 1], "offset": table[at, 3]})

    ranked = pieces.join(bounded_broadcast(firsts), ["length", "task"])
    found = ranked.select("doc_id", "piece", "start", "length", "ids", place("length", F.col("nth") + F.col("first")).alias("at"))
    return found.select("doc_id", "piece", "start", F.col("length").cast("bigint").alias("length"), "ids", "at.*")

"""Token sequences of fixed capacity, packed by minimum bin slack.

Each document becomes token ids with an end mark.  Full windows are cut off as
sequences of their own.  For the remaining pieces, a subset-sum dynamic program
over the multiset of their lengths, held as bits of one integer, finds the
lengths that fill a sequence closest to its capacity.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from .byte_tokens import byte_level_encoder
from .common import bound_batches

SCHEMA = "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def best_filling(counts: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` with the least slack.

    ``counts`` is the multiset of lengths.  A length that occurs c times enters in
    groups of 1, 2, 4, ... pieces, so it takes few steps.  Bit s of ``reach`` is
    set when some pieces sum to s; going back over the steps gives the counts.
    """
    mask, reach, steps = (1 << capacity + 1) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, group = min(counts[length], capacity // length), 1
        while left:
            group = min(group, left)
            steps.append((reach, length, group))
            reach |= reach << length * group & mask
            left -= group
            group *= 2
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, {}
    for before, length, group in reversed(steps):
        if not before >> total & 1:
            total -= length * group
            chosen[length] = chosen.get(length, 0) + group
    return chosen


@dataclass
class Packer:
    """Pieces waiting for a sequence, by length, and the rows of finished sequences."""

    capacity: int
    next_id: int
    waiting: dict[int, deque] = field(default_factory=dict)
    pieces: int = 0
    rows: list[tuple] = field(default_factory=list)

    def add(self, doc_id, ids: np.ndarray) -> None:
        """Cut off full windows and keep the rest of the document waiting."""
        full = len(ids) // self.capacity * self.capacity
        for at in range(0, full, self.capacity):
            self._close([(doc_id, at, ids[at : at + self.capacity], len(ids))])
        if full < len(ids):
            self._wait((doc_id, full, ids[full:], len(ids)))

    def _wait(self, piece: tuple) -> None:
        self.waiting.setdefault(len(piece[2]), deque()).append(piece)
        self.pieces += 1

    def _take(self, length: int) -> tuple:
        queue = self.waiting[length]
        piece = queue.popleft()
        if not queue:
            del self.waiting[length]
        self.pieces -= 1
        return piece

    def pack(self, keep: int = 0) -> None:
        """Fill sequences until at most ``keep`` pieces wait.

        Each starts with the longest piece.  When everything must go, a piece is
        cut to fill the slack that whole pieces leave.
        """
        while self.pieces > keep:
            chosen = [self._take(max(self.waiting))]
            slack = self.capacity - len(chosen[0][2])
            for length, count in best_filling({k: len(q) for k, q in self.waiting.items()}, slack).items():
                chosen += [self._take(length) for _ in range(count)]
                slack -= length * count
            if slack and self.pieces and not keep:
                doc_id, start, ids, total = self._take(min(k for k in self.waiting if k > slack))
                chosen.append((doc_id, start, ids[:slack], total))
                self._wait((doc_id, start + slack, ids[slack:], total))
            self._close(chosen)

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in pieces:
            self.rows.append((doc_id, start, len(ids), ids.tobytes(), total, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def drain(self) -> pd.DataFrame:
        rows, self.rows = self.rows, []
        return pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, config: str, capacity: int = 2048, end_id: int = 1, window: int = 2000) -> DataFrame:
    """Pieces of documents with their place in sequences of at most ``capacity`` ids.

    ``config`` is the content of the tokenizer's JSON file.  A null text counts as
    empty and has the end mark alone.  Every task packs the documents it reads, at
    most ``window`` pieces at a time, so nothing is shuffled and a task that runs
    again gives the same sequences.  ``ids`` holds little-endian unsigned 32-bit ids.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = byte_level_encoder(config)
        packer = Packer(capacity, TaskContext.get().partitionId() << 32)
        for rows in batches:
            for doc_id, text in zip(rows["doc_id"], rows["text"]):
                packer.add(doc_id, np.append(encoder.ids(text), np.uint32(end_id)))
                if packer.pieces > window:
                    packer.pack(window // 2)
                if len(packer.rows) > 2000:
                    yield packer.drain()
        packer.pack()
        yield packer.drain()

    return bound_batches(docs).select("doc_id", "text").mapInPandas(run, SCHEMA)

"""SentencePiece models on the tokenizers library.

The model file is read without its own library: its protobuf gives the pieces with
their scores and kinds and the normaliser's settings.  From these the same encoder
is rebuilt as unigram or byte-pair model.  Text is cut where no piece can reach
across, so that every distinct unit is encoded once.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = "▁"  # marks a space inside pieces
NORMAL, UNKNOWN, CONTROL, USER, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The fields of one protobuf message: number and value."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
            continue
        size = varint() if kind == 2 else 8 if kind == 1 else 4
        yield tag >> 3, data[at : at + size]
        at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]]
    kind: int = UNIGRAM
    unknown: int = 0
    byte_fallback: bool = False
    charsmap: bytes = b""
    add_prefix: bool = True
    trim_spaces: bool = True

    @classmethod
    def read(cls, data: bytes) -> PieceModel:
        model = cls([])
        for number, value in _fields(data):
            if number == 1:
                part = dict(_fields(value))
                score = struct.unpack("<f", part[2])[0] if 2 in part else 0.0
                model.pieces.append((part.get(1, b"").decode(), score, part.get(3, NORMAL)))
            elif number == 2:
                part = dict(_fields(value))
                model.kind, model.unknown, model.byte_fallback = part.get(3, UNIGRAM), part.get(40, 0), bool(part.get(35, 0))
            elif number == 3:
                part = dict(_fields(value))
                model.charsmap, model.add_prefix, model.trim_spaces = part.get(2, b""), bool(part.get(3, 1)), bool(part.get(4, 1))
        return model


@dataclass
class PieceEncoder:
    """Encodes and decodes batches of texts.

    ``units`` remembers the ids of units as bytes, and ``differing`` and ``lossy``
    those units that SentencePiece encodes otherwise or that do not decode to themselves.
    """

    data: bytes
    threads: int = 2
    check: bool = True
    memory: int = 500_000
    units: dict[str, bytes] = field(default_factory=dict)
    differing: set[str] = field(default_factory=set)
    lossy: set[str] = field(default_factory=set)

    def __post_init__(self) -> None:
        os.environ["RAYON_NUM_THREADS"] = str(self.threads)
        os.environ["TOKENIZERS_PARALLELISM"] = "true"  # also in a worker that was forked
        from tokenizers import Regex, Tokenizer, decoders, models, normalizers

        m = self.model = PieceModel.read(self.data)
        vocab = {p: i for i, (p, _, _) in enumerate(m.pieces)}
        if m.kind == UNIGRAM:
            core = models.Unigram([(p, s) for p, s, _ in m.pieces], m.unknown, m.byte_fallback)
        elif m.kind == BPE:
            core = models.BPE(vocab, self._merges(vocab), unk_token=m.pieces[m.unknown][0], fuse_unk=True, byte_fallback=m.byte_fallback)
        else:
            raise ValueError("only unigram and byte-pair models can be rebuilt")
        self.tokenizer = Tokenizer(core)
        steps = [normalizers.Precompiled(m.charsmap)] if m.charsmap else []
        if m.trim_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        self.normalizer = normalizers.Sequence(steps) if steps else None
        self.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
        across = any(SPACE in p.lstrip(SPACE) for p, _, _ in m.pieces)
        self.unit = re.compile(r".+" if across else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", re.S)
        self.reference = None
        if self.check:
            import sentencepiece

            self.reference = sentencepiece.SentencePieceProcessor(model_proto=self.data)

    def _merges(self, vocab: dict[str, int]) -> list[tuple[str, str]]:
        """Every way to build a piece from two others, best result first."""
        usable = {p for p, _, k in self.model.pieces if k in (NORMAL, USER)}
        found = []
        for p in usable:
            for cut in range(1, len(p)):
                a, b = p[:cut], p[cut:]
                if a in usable and b in usable:
                    found.append((-self.model.pieces[vocab[p]][1], vocab[a], vocab[b], a, b))
        return [(a, b) for *_, a, b in sorted(found)]

    def normalised(self, text: str) -> str:
        """``text`` as the pieces see it, spaces as marks."""
        if self.normalizer is not None:
            text = self.normalizer.normalize_str(text)
        text = text.replace(" ", SPACE)
        return SPACE + text if text and self.model.add_prefix else text

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, bool, bool]]:
        """Per text its ids, whether SentencePiece gives the same ones, and whether they decode to the normalised text.

        SentencePiece normalises every raw text for the comparison, and encodes each unit once.
        """
        seen = [self.normalised(t) for t in texts]
        same = [True] * len(texts) if self.reference is None else [self.reference.normalize(t) == own for t, own in zip(texts, seen)]
        cut = [self.unit.findall(t) for t in seen]
        if len(self.units) > self.memory:
            self.units.clear()
        new = list({u for units in cut for u in units}.difference(self.units))
        done = [e.ids for e in self.tokenizer.encode_batch_fast(new, add_special_tokens=False)]
        self.units.update(zip(new, (np.array(ids, np.uint32).tobytes() for ids in done)))
        pieces = self.model.pieces
        for u, ids in zip(new, done):
            if "".join([pieces[i][0] for i in ids]) != u and self._spelled(ids) != u.replace(SPACE, " "):
                self.lossy.add(u)
        if self.reference is not None and new:
            prefix = self.model.add_prefix
            # a lone mark has no text of its own, so there is nothing to compare
            plain = [(u, ids) for u, ids in zip(new, done) if u != SPACE and (u[0] == SPACE or not prefix)]
            raw = [(u[1:] if prefix else u).replace(SPACE, " ") for u, _ in plain]
            self.differing.update(u for (u, own), ids in zip(plain, self.reference.encode(raw, num_threads=self.threads)) if own != ids)
        known, out = self.units.__getitem__, []
        for units, alike in zip(cut, same):
            ids = np.frombuffer(b"".join(map(known, units)), np.uint32)
            out.append((ids, alike and (self.differing.isdisjoint(units) if self.differing else True), self.lossy.isdisjoint(units) if self.lossy else True))
        return out

    def _spelled(self, ids) -> str:
        return self.decoder.decode([self.model.pieces[i][0] for i in ids])

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding put before it."""
        text = self._spelled(ids)
        return text[1:] if self.model.add_prefix and text.startswith(" ") else text


def encode_pieces(model: bytes, text: Column, threads: int = 2) -> Column:
    """Struct column ``(ids, parity, round_trip)``; null counts as empty.

    ``ids`` are little-endian unsigned 32-bit numbers.  ``parity`` tells whether
    SentencePiece itself gives the same ids, and ``round_trip`` whether decoding
    returns the normalised text.
    """

    @F.pandas_udf("ids binary, parity boolean, round_trip boolean")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = PieceEncoder(model, threads)
        for texts in batches:
            texts = [t or "" for t in texts]
            done = [x for at in range(0, len(texts), 500) for x in encoder.encode(texts[at : at + 500])]
            yield pd.DataFrame({"ids": [i.tobytes() for i, _, _ in done], "parity": [p for _, p, _ in done], "round_trip": [r for *_, r in done]})

    return run(text)

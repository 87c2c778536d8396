"""Language identification by cross-parsing entropy.

Each language has a suffix automaton of sample text.  A document is cut into the
longest phrases that occur in the sample.  The language whose sample explains the
document in the fewest phrases, normalised by its length, wins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import fold

WIDTH = 128  # characters of a text that are parsed side by side
PAD, GAP, OTHER, FIRST = 0, 1, 2, 3  # codes: end of row, non-letters, letters of no sample, frequent letters


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``codes``; state 0 is the start."""
    moves, link, length = [{}], [-1], [0]
    last = 0
    for c in codes:
        new, p = len(moves), last
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] != length[p] + 1:
                twin = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                link[q] = twin
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
                q = twin
            link[new] = q
        last = new
    return moves


@dataclass
class PhraseParser:
    """Automata of all languages in one transition table.

    An entry is the next state times the alphabet size.  Where a phrase ends, it
    is the complement of the state that a new phrase reaches, so that one step
    for all texts and languages is a few array operations.

    The most frequent letters have one code each.  All others, numbered from
    ``near``, are written as two codes, like digits to the base ``base``.  So the
    table stays narrow, and no letter of the samples is lost in any script.
    """

    languages: list[str]
    letters: dict[str, int]
    table: np.ndarray
    roots: np.ndarray
    scale: np.ndarray
    near: int
    base: int

    @classmethod
    def fit(cls, samples: dict[str, str], single: int = 60) -> PhraseParser:
        count: dict[str, int] = {}
        for text in samples.values():
            for ch in text.lower():
                if ch.isalpha():
                    count[ch] = count.get(ch, 0) + 1
        known = sorted(count, key=lambda ch: (-count[ch], ch))
        letters = {ch: i + FIRST for i, ch in enumerate(known)}
        near, digits = min(len(known), single) + FIRST, math.ceil(math.sqrt(max(len(known) - single, 0)))
        size, tables, roots, base = near + 2 * digits, [], [], 0
        parser = cls(sorted(samples), letters, np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0), near, digits)
        for lang in parser.languages:
            codes = parser.encode(samples[lang])
            moves = suffix_automaton(codes.tolist())
            start = np.full(size, base * size, np.int32)
            for c, to in moves[0].items():
                start[c] = (base + to) * size
            rows = np.repeat(~start[None], len(moves), 0)
            for state, row in enumerate(moves):
                for c, to in row.items():
                    rows[state, c] = (base + to) * size
            rows[:, PAD] = (base + np.arange(len(moves))) * size
            tables.append(rows)
            roots.append(base * size)
            base += len(moves)
        # a phrase costs its place in the sample, or the letter itself where the sample is tiny
        scale = np.array([math.log2(len(samples[x]) + len(letters) + 2) for x in parser.languages])
        table = np.concatenate(tables).ravel() if tables else np.zeros(0, np.int32)
        return cls(parser.languages, letters, table, np.array(roots, np.int32), scale, near, digits)

    def encode(self, text: str) -> np.ndarray:
        """Letter codes of ``text``; every run of other characters is one gap."""
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        low = getattr(self, "_low", None)
        if low is None:
            low = np.array([self.letters.get(chr(i), OTHER if chr(i).isalpha() else GAP) for i in range(0x3000)], np.int32)
            self._low = low
        codes, high = low[np.minimum(points, 0x2FFF)], points > 0x2FFF
        if high.any():
            kinds, which = np.unique(points[high], return_inverse=True)
            codes[high] = np.array([self.letters.get(chr(i), OTHER if chr(i).isalpha() else GAP) for i in kinds], np.int32)[which]
        gap = codes == GAP
        gap[1:] &= gap[:-1]
        codes = codes[~gap]
        far = codes >= self.near
        if far.any():
            number = codes[far] - self.near
            codes = np.repeat(codes, 1 + far)
            at = np.flatnonzero(far) + np.arange(len(number))
            codes[at], codes[at + 1] = self.near + number // self.base, self.near + self.base + number % self.base
        return codes

    def phrases(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Entropy estimates (texts x languages), and which texts have a letter.

        Texts are parsed in rows of ``WIDTH`` letters; a row's end also ends a
        phrase, for every language alike.
        """
        rows, owner, size = [], [], np.zeros(len(texts))
        for i, text in enumerate(texts):
            codes = self.encode(text)
            if (codes > GAP).any():
                size[i] = len(codes)
                k = -(-len(codes) // WIDTH)
                padded = np.zeros(k * WIDTH, np.int32)
                padded[: len(codes)] = codes
                rows.append(padded.reshape(k, WIDTH))
                owner.append(np.full(k, i))
        total = np.zeros((len(texts), len(self.languages)))
        if rows and len(self.languages):
            steps, who = np.ascontiguousarray(np.concatenate(rows).T), np.concatenate(owner)
            for at in range(0, len(who), 8192):
                part = steps[:, at : at + 8192]
                state = np.repeat(self.roots[:, None], part.shape[1], 1)
                ended = np.ones_like(state)
                for codes in part:
                    state = self.table[state + codes]
                    sign = state >> 31
                    ended -= sign
                    state ^= sign
                for k in range(len(self.languages)):
                    total[:, k] += np.bincount(who[at : at + 8192], ended[k], len(texts))
        return total * self.scale / np.maximum(size, 1)[:, None], size > 0


def fit_languages(docs: DataFrame, rows_per_language: int = 200, passages: int = 100, letters: int = 200) -> PhraseParser:
    """Fit on documents with a language outside the held-out fold.

    Per language, at most ``rows_per_language`` documents are looked at, and
    ``passages`` of their passages of ``letters`` characters form the sample.
    Both are picked by hash, so every run takes the same ones.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold(F.col("doc_id"), 3) != 1))
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (
        known.select("doc_id", "lang").withColumn("r", F.row_number().over(by_hash)).where(F.col("r") <= rows_per_language)
        .select("doc_id", F.col("lang").alias("language")).distinct()
    )
    rows = known.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    starts = F.sequence(F.lit(1), F.greatest(F.length("text"), F.lit(1)), F.lit(letters))
    cut = rows.select("language", F.explode(F.transform(starts, lambda s: F.substring("text", s, F.lit(letters)))).alias("passage"))
    order = Window.partitionBy("language").orderBy(F.xxhash64("passage"), "passage")
    chosen = cut.distinct().withColumn("r", F.row_number().over(order)).where(F.col("r") <= passages).orderBy("language", "r")
    samples: dict[str, str] = {}
    for row in chosen.collect():
        samples[row["language"]] = samples.get(row["language"], "") + " " + row["passage"]
    return PhraseParser.fit(samples)


def language(parser: PhraseParser, text: Column) -> Column:
    """Struct column ``(lang_pred, score)``.

    ``und`` with score 0 if the text is null or has no letter.  The score is the
    winner's share when languages are weighted by the inverse of their entropy
    to the eighth power, so it lies between 0 and 1.
    """

    @F.pandas_udf("lang_pred string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            entropy, real = parser.phrases([t or "" for t in texts])
            if not parser.languages:
                entropy, real = np.ones((len(texts), 1)), np.zeros(len(texts), bool)
            weight = (entropy.min(1, keepdims=True) / np.maximum(entropy, 1e-9)) ** 8
            names = np.array([*parser.languages, "und"], object)
            best = np.where(real, entropy.argmin(1), len(parser.languages))
            yield pd.DataFrame({"lang_pred": names[best], "score": np.where(real, weight.max(1) / np.maximum(weight.sum(1), 1e-9), 0.0)})

    return run(text)

"""Toxic passages by maximum-scoring segments of token log-odds.

Tokens get the log-odds of occurring in toxic rather than clean documents.  The
estimate of a word has a Dirichlet prior centred on words with the same first
letters, so rare spellings borrow strength from their relatives.  One linear
scan finds every maximal segment, and extreme-value statistics of clean text
tell which segments are significant and how strong the whole document is.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import computed_once
from .common import bound_batches, labelled_sample, written

TOKEN = re.compile(r"[^\W\d_]+")
STEMS = (7, 6, 5, 4)


def maximal_segments(scores: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments ``(first, last, score)`` in one linear pass.

    ``scores`` holds the positions and scores of the positive tokens in order;
    every other token scores ``-gap``.  Each candidate keeps the running totals
    before and after it, and joins an earlier one whenever both gain by it.
    """
    found: list[list] = []  # first, last, total before, total after
    total, at = 0.0, -1
    for position, score in scores:
        total -= gap * (position - at - 1)
        segment, at = [position, position, total, total + score], position
        total += score
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= segment[2]:
                j -= 1
            if j < 0 or found[j][3] >= segment[3]:
                break
            segment[0], segment[2] = found[j][0], found[j][2]
            del found[j:]
        found.append(segment)
    return [(a, b, right - left) for a, b, left, right in found]


@dataclass
class ToxicLexicon:
    """Log-odds of marked words and stems, and the tail of segment scores in clean text."""

    words: dict[str, float]
    heads: frozenset[str]
    gap: float = 0.3
    decay: float = 1.0
    slope: float = 1.0
    offset: float = 2.0

    @classmethod
    def of(cls, words: dict[str, float]) -> ToxicLexicon:
        return cls(words, frozenset(w.rstrip("*")[:4] for w in words))

    def scored(self, text: str | None) -> tuple[list[tuple[int, float]], int]:
        """Positions and scores of the marked tokens, and the number of tokens."""
        tokens = TOKEN.findall((text or "").lower())
        heads, words, out = self.heads, self.words, []
        for i, w in enumerate(tokens):
            if w[:4] in heads:
                s = words.get(w) or next((words[w[:k] + "*"] for k in STEMS if w[:k] + "*" in words), 0)
                if s > 0:
                    out.append((i, s))
        return out, len(tokens)

    def passages(self, text: str | None) -> list[tuple[int, int, float]]:
        """Significant segments ``(first token, last token, evidence)``.

        Evidence is the log of how rarely clean text of this length holds a
        segment as strong; only positive evidence counts.
        """
        scores, n = self.scored(text)
        rated = ((a, b, self.decay * s - math.log(n + 1)) for a, b, s in maximal_segments(scores, self.gap))
        return [x for x in rated if x[2] > 0]

    def evidence(self, text: str | None) -> float:
        return sum(e for _, _, e in self.passages(text))

    def probability(self, evidence):
        return 1 / (1 + np.exp(-np.clip(self.slope * (np.asarray(evidence, float) - self.offset), -50, 50)))


def build_lexicon(counts: pd.DataFrame, prior: float = 6.0, strength: float = 2.5) -> dict[str, float]:
    """Log-odds of words and stems that stand out in toxic documents.

    ``counts`` has ``word``, ``toxic`` and ``clean``: after how many different
    words it occurs in each class.  Copies of a text repeat these uses and add
    nothing.  ``prior`` is the weight of the Dirichlet prior in uses; entries
    need log-odds of ``strength`` standard errors.
    """
    n_toxic, n_clean = counts["toxic"].sum(), counts["clean"].sum()
    w = counts["word"]
    t = counts["toxic"].to_numpy(float) / max(n_toxic, 1)
    c = counts["clean"].to_numpy(float) / max(n_clean, 1)
    size = min(n_toxic, n_clean)
    parent, out = np.full(len(counts), 0.5), {}
    for k in (*reversed(STEMS), None):
        key = w if k is None else w.str[:k] + "*"
        sums = pd.DataFrame({"key": key, "t": t * size, "c": c * size, "parent": parent}).groupby("key")
        a, b, p = sums["t"].transform("sum").to_numpy(), sums["c"].transform("sum").to_numpy(), sums["parent"].transform("mean").to_numpy()
        up, down = a + prior * p, b + prior * (1 - p)
        odds, error = np.log(up / down), np.sqrt(1 / up + 1 / down)
        parent = up / (up + down)
        strong = (odds > 1.5) & (odds > strength * error) & (a >= 2)
        out.update(zip(key[strong], odds[strong]))
    return out


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = 3000) -> ToxicLexicon:
    """Fit on at most ``per_class`` labelled documents of each class, outside the held-out fold.

    One half of the sample gives a trial lexicon, and the other half, unseen by
    it, gives the score tail of clean text and the evidence from which a document
    counts as toxic.  The final lexicon comes from the whole sample.  Without
    toxic examples nothing scores above 0.5.
    """
    sample = labelled_sample(bound_batches(docs), labels, "toxic", per_class, 5, 0)
    sample = written(sample.withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2))), "toxicity-sample")
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), 0)
    placed = F.transform("words", lambda w, i: F.struct(w.alias("word"), F.get("words", i - 1).alias("before")))
    uses = computed_once(sample, words=words).select("label", "half", F.inline(placed)).distinct()
    trial, toxic, clean = F.col("half") == 0, F.col("label") == 1, F.col("label") == 0
    counts = uses.groupBy("word").agg(
        F.count_if(toxic).alias("toxic"), F.count_if(clean).alias("clean"),
        F.count_if(trial & toxic).alias("trial_toxic"), F.count_if(trial & clean).alias("trial_clean"),
    ).orderBy("word").toPandas()
    first = counts[["word", "trial_toxic", "trial_clean"]].set_axis(["word", "toxic", "clean"], axis=1)
    model = ToxicLexicon.of(build_lexicon(first))

    @F.pandas_udf("array<double>")
    def clean_scores(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [float(len(TOKEN.findall(t.lower()))), *(s for _, s in model.scored(t)[0])])

    seen = sample.where("label = 0 and half = 1").select(clean_scores("text").alias("x")).toPandas()["x"]
    model.decay = _tail_decay([s for x in seen for s in x[1:]] or [3.0], sum(x[0] for x in seen) + 1, model.gap)
    rated = sample.where("half = 1").select("label", _evidence(model, F.col("text")).alias("e")).toPandas()
    offset = _best_split(rated["e"].to_numpy(), rated["label"].to_numpy())
    final = ToxicLexicon.of(build_lexicon(counts))
    final.decay, final.offset, final.slope = model.decay, offset, 4 / max(offset, 1.0)
    return final


def _best_split(evidence: np.ndarray, toxic: np.ndarray) -> float:
    """The evidence that best parts toxic from clean documents: the middle of the best gap."""
    order = np.argsort(-evidence, kind="stable")
    e, y = np.append(evidence[order], 0.0), toxic[order]
    gain = np.cumsum(np.where(y == 1, 1 / max((y == 1).sum(), 1), -1 / max((y == 0).sum(), 1)))
    gain[e[:-1] == e[1:]] = -np.inf
    if not len(gain) or gain.max() <= 0:
        return 2.0
    best = int(np.argmax(gain))
    return max(float(e[best] + e[best + 1]) / 2, 0.05)


def _tail_decay(positive: list[float], tokens: float, gap: float) -> float:
    """The decay rate of segment scores in clean text: where the mean of ``exp(rate * score)`` is 1."""
    s = np.array(positive)
    low, high = 1e-3, 20.0
    for _ in range(60):
        mid = (low + high) / 2
        mean = (np.exp(np.minimum(mid * s, 700)).sum() + (tokens - len(s)) * math.exp(-mid * gap)) / tokens
        low, high = (mid, high) if mean < 1 else (low, mid)
    return low


def _evidence(model: ToxicLexicon, text: Column) -> Column:
    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.evidence(t) for t in texts], dtype=float)

    return run(text)


def toxicity_score(model: ToxicLexicon, text: Column) -> Column:
    """Column with the probability that a text is toxic; null counts as empty."""

    @F.pandas_udf("double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.probability([model.evidence(t) for t in texts]), dtype=float)

    return run(text)

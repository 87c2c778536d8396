"""Secrets in text: fixed patterns plus a linear-chain conditional random field.

The patterns always count.  The field learns from them what secrets look like
and tags tokens as the begin, inside or outside of a secret by their shape, the
words around them and traits of the whole text.  So it also finds secrets that no
pattern names, such as a mixed-case key after an unusual word.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from random import Random
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import bound_batches, hash_sample, hash_share, written

NAMED = (
    r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])"""
    r"""["']?\x20*[:=]\x20*["']?"""
)
ASSIGN = re.compile(NAMED + "([A-Za-z0-9+/_.=-]+)")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
MATCH = NAMED + "[A-Za-z0-9+/_.=-]{12}|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"  # a text with any pattern match
LONGEST = 60
ALNUM = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
OTHER_NAMES = ("", "", "", "passphrase: ", "pwd=", "auth = ", "bearer ", "credentials: ", 'key: "', "ACCESS_PAT=", "private ", "login ")
KINDS = ("assign", "access", "hex", "tagged")

RUN = re.compile(r"[!#-&(-;=?-~]{12,}")  # where a secret may begin: any run as long as the shortest secret, up to a space, quote or bracket
TOKEN = re.compile(r"[A-Za-z0-9]+|[^\sA-Za-z0-9]")
NAMES = re.compile(r"pass|pwd|secret|token|key|auth|credential|bearer|private", re.I)
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
FEATURES = (
    "always", "up to 3", "up to 7", "up to 15", "up to 31", "longer", "letters only", "digits only", "hex", "upper and digits",
    "mixed case and digits", "mark", "not in a run", "name before", "sign before", "quote before", "mark before", "word before", "word after",
    "mark after", "few signs in text", "many runs in text", "first in run", "mixed case letters",
)


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all pattern matches, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _context(text: str, start: int, end: int) -> list[tuple[int, int, bool]]:
    """Tokens of a run and its neighbours: start, end, and whether it lies in the run."""
    left, right = max(0, start - 60), end + 30
    before = [(left + m.start(), left + m.end(), False) for m in TOKEN.finditer(text[left:start])][-5:]
    own = [(start + m.start(), start + m.end(), True) for m in TOKEN.finditer(text[start:end])]
    return before + own + [(end + m.start(), end + m.end(), False) for m in TOKEN.finditer(text[end:right])][:2]


@lru_cache(1 << 16)
def _traits(w: str) -> tuple[list[int], bool]:
    """The features of a token by itself, and whether it names a secret."""
    alnum, digit, alpha = w[0].isalnum(), any(c.isdigit() for c in w), any(c.isalpha() for c in w)
    mixed = not w.isupper() and not w.islower()
    on = {
        "always": True, "up to 3": alnum and len(w) <= 3, "up to 7": 3 < len(w) <= 7, "up to 15": 7 < len(w) <= 15,
        "up to 31": 15 < len(w) <= 31, "longer": len(w) > 31, "letters only": alpha and not digit, "digits only": digit and not alpha,
        "hex": digit and alpha and not w.strip("0123456789abcdef"), "upper and digits": digit and alpha and w.isupper(),
        "mixed case and digits": digit and alpha and mixed, "mark": not alnum,
        "mixed case letters": alpha and not digit and mixed and not w.istitle(),
    }
    return [FEATURES.index(k) for k, x in on.items() if x], bool(NAMES.search(w))


def candidates(text: str) -> Iterator[tuple[list[tuple[int, int, bool]], list[list[int]]]]:
    """For every run that may hold a secret, its tokens and the features each one has."""
    runs = [m.span() for m in RUN.finditer(text)]
    signs = (text.count("=") + text.count(":")) * 200 < len(text)
    whole = [FEATURES.index("few signs in text")] * signs
    if sum(bool(re.search("[0-9]", text[a:b]) and re.search("[A-Za-z]", text[a:b])) for a, b in runs) > 5:
        whole.append(FEATURES.index("many runs in text"))
    out, named, sign, quote, mark, word, word_after, mark_after, first = map(FEATURES.index, (
        "not in a run", "name before", "sign before", "quote before", "mark before", "word before", "word after", "mark after", "first in run"
    ))
    for a, b in runs:
        tokens = _context(text, a, b)
        words = [text[s:e] for s, e, _ in tokens]
        traits = [_traits(w) for w in words]
        rows = []
        for i, (own, _) in enumerate(traits):
            on = own + whole
            if not tokens[i][2]:
                on.append(out)
            elif i == 0 or not tokens[i - 1][2]:
                on.append(first)
            if any(name for _, name in traits[max(0, i - 4) : i]):
                on.append(named)
            if i:
                last = words[i - 1]
                on.append(word if last[0].isalnum() else mark)
                if last in "=:":
                    on.append(sign)
                elif last in "'\"":
                    on.append(quote)
            if i + 1 < len(words):
                on.append(word_after if words[i + 1][0].isalnum() else mark_after)
            rows.append(on)
        yield tokens, rows


@dataclass
class ChainField:
    """Weights of a linear-chain conditional random field over three tags."""

    weights: np.ndarray  # features x tags
    moves: np.ndarray  # tag x next tag

    @classmethod
    def fit(cls, chains: list[tuple[list[list[int]], list[int]]], rounds: int = 150, rate: float = 0.3, decay: float = 1e-3) -> ChainField:
        """Maximise the penalised likelihood by adaptive gradient steps."""
        n, t, f = len(chains), max(len(y) for _, y in chains), len(FEATURES)
        x, tags, real = np.zeros((n, t, f)), np.zeros((n, t), int), np.zeros((n, t), bool)
        for i, (rows, y) in enumerate(chains):
            for j, on in enumerate(rows):
                x[i, j, on] = 1
            tags[i, : len(y)], real[i, : len(y)] = y, True
        truth = np.eye(3)[tags] * real[..., None]
        pairs = real[:, 1:]
        wanted_moves = np.einsum("nta,ntb,nt->ab", truth[:, :-1], truth[:, 1:], pairs.astype(float))
        w, m = np.zeros((f, 3)), np.zeros((3, 3))
        seen_w, seen_m = np.full_like(w, 1e-8), np.full_like(m, 1e-8)
        for _ in range(rounds):
            node, move = np.exp(np.clip(x @ w, -30, 30)), np.exp(m) * cls.allowed()
            node[~real] = 1.0
            ahead, back = np.empty_like(node), np.ones_like(node)
            ahead[:, 0] = node[:, 0] * [1, 1, 0]
            ahead[:, 0] /= ahead[:, 0].sum(1, keepdims=True)
            for j in range(1, t):
                step = (ahead[:, j - 1] @ move) * node[:, j]
                ahead[:, j] = np.where(real[:, j, None], step / step.sum(1, keepdims=True), ahead[:, j - 1])
            for j in range(t - 2, -1, -1):
                step = (node[:, j + 1] * back[:, j + 1]) @ move.T
                back[:, j] = np.where(real[:, j + 1, None], step / step.sum(1, keepdims=True), 1.0)
            share = ahead * back
            share *= real[..., None] / share.sum(2, keepdims=True)
            both = ahead[:, :-1, :, None] * move * (node * back)[:, 1:, None, :]
            both *= (pairs / both.sum((2, 3)))[..., None, None]
            for value, seen, slope in ((w, seen_w, np.einsum("ntf,nta->fa", x, truth - share)), (m, seen_m, wanted_moves - both.sum((0, 1)))):
                slope = slope / n - decay * value
                seen += slope**2
                value += rate * slope / np.sqrt(seen)
        return cls(w, m)

    @staticmethod
    def allowed() -> np.ndarray:
        """Nothing goes from outside straight to inside."""
        ok = np.ones((3, 3))
        ok[OUTSIDE, INSIDE] = 0
        return ok

    def tags(self, rows: list[list[int]], may_hold: list[bool]) -> list[int]:
        """The best tags by Viterbi; tokens that cannot hold a secret stay outside."""
        move = [[m if ok else -math.inf for m, ok in zip(*x)] for x in zip(self.moves.tolist(), self.allowed().tolist())]
        weights, best, came = self.weights.tolist(), [], []
        for on, may in zip(rows, may_hold):
            node = [sum(x) for x in zip(*[weights[k] for k in on])] if may else [sum(weights[k][OUTSIDE] for k in on), -math.inf, -math.inf]
            if best:
                back = [max(range(3), key=lambda a: best[a] + move[a][b]) for b in range(3)]
                came.append(back)
                best = [best[a] + move[a][b] + node[b] for b, a in enumerate(back)]
            else:
                best = [node[OUTSIDE], node[BEGIN], -math.inf]
        if not best:
            return []
        path = [best.index(max(best))]
        for back in reversed(came):
            path.append(back[path[-1]])
        return path[::-1]


def value_spans(text: str) -> list[tuple[int, int]]:
    """Where the secret values of all pattern matches lie, without the names before them."""
    spans = [m.span(1) for m in ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    return spans + [m.span() for p in (ACCESS, HEX) for m in p.finditer(text)]


def made_up_secret(rng: Random) -> str:
    """A value in one of the shapes that keys, tokens and passwords have."""
    part = lambda letters, low, high: "".join(rng.choices(letters, k=rng.randint(low, high)))
    return rng.choice([
        lambda: part(ALNUM, 12, 44), lambda: part(ALNUM, 12, 20), lambda: part("0123456789abcdef", 16, 48),
        lambda: part(ALNUM[:36], 16, 24), lambda: part(ALNUM[10:36].lower(), 2, 4) + "_" + part(ALNUM, 20, 40),
        lambda: "-".join([part(ALNUM[10:36].lower(), 3, 5), part(ALNUM[:10], 8, 13), part(ALNUM[:10], 8, 13), part(ALNUM, 20, 32)]),
        lambda: ".".join(part(ALNUM + "_-", 16, 44) for _ in range(3)), lambda: part(ALNUM + "+/", 24, 44) + "=" * rng.randint(0, 2),
    ])()


def with_other_secrets(text: str, rng: Random) -> tuple[str, list[tuple[int, int]]]:
    """``text`` with a made-up secret under another name in place of each match, and where the new ones lie."""
    out, spans, size, at = [], [], 0, 0
    for start, _, end in base_spans(text):
        if start >= at:
            value = made_up_secret(rng)
            before = text[at:start] + rng.choice(OTHER_NAMES)
            size += len(before)
            spans.append((size, size + len(value)))
            out += [before, value]
            size += len(value)
            at = end
    return "".join([*out, text[at:]]), spans


def examples_of(text: str, variants: int = 2) -> list[dict]:
    """Features and tags of the runs of ``text``, and of runs with other secrets in place of its own."""
    rng, spans = Random(crc32(text.encode("utf-8", "replace"))), value_spans(text)
    out = [{"features": rows, "tags": _tags(tokens, spans)} for tokens, rows in candidates(text)]
    for _ in range(variants if spans else 0):
        other, spans = with_other_secrets(text, rng)
        found = [{"features": rows, "tags": _tags(tokens, spans)} for tokens, rows in candidates(other)]
        out += [x for x in found if BEGIN in x["tags"]]
    return out


def _tags(tokens: list[tuple[int, int, bool]], spans: list[tuple[int, int]]) -> list[int]:
    """Tags of a run's tokens, given where secrets lie."""
    tags, open_ = [], False
    for a, b, inside in tokens:
        hit = inside and any(s <= a and b <= e for s, e in spans)
        tags.append(INSIDE if hit and open_ else BEGIN if hit else OUTSIDE)
        open_ = hit
    return tags


def fit_field(docs: DataFrame, max_docs: int = 5_000, max_chains: int = 4_000) -> ChainField | None:
    """Learn from runs that hold a secret and from three times as many that hold none.

    Pattern matches show where secrets stand in texts.  Other shapes and names are put in
    their place, so that the field also learns secrets that no pattern names.  Matches are
    looked for in all documents.  Each part comes from about ``max_docs`` documents and
    has at most ``max_chains`` runs, picked by hash; a run counts up to its first
    ``LONGEST`` tokens.  Rows without a doc_id are not learned from.  None if no document holds a match.
    """

    @F.pandas_udf("array<struct<features:array<array<int>>,tags:array<int>>>")
    def examples(texts: pd.Series) -> pd.Series:
        return texts.map(examples_of)

    def sample(source: DataFrame, match: bool) -> list:
        picked = hash_share(source.select("doc_id").distinct(), max_docs, "doc_id")
        rows = texts.join(F.broadcast(picked), "doc_id")
        found = rows.select("doc_id", F.posexplode(examples("text")).alias("n", "x")).select("doc_id", "n", "x.*")
        found = written(found.where(F.array_contains("tags", BEGIN) == match), "secret-examples")
        return hash_sample(found, max_chains // 4 if match else max_chains * 3 // 4, "doc_id", "n").collect()

    texts = bound_batches(docs).select("doc_id", "text").where(F.col("text").isNotNull())
    # patterns are looked for once; only the ids of their documents are kept
    with_match = sample(written(texts.where(F.col("text").rlike(MATCH)).select("doc_id"), "secret-documents"), True)
    if not with_match:
        return None
    return ChainField.fit([(r["features"][:LONGEST], r["tags"][:LONGEST]) for r in with_match + sample(texts, False)])


def secret_spans(field: ChainField | None, text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all secrets: every pattern match, and tagged spans that touch none."""
    text = text or ""
    spans = base_spans(text)
    if field is not None:
        more = []
        for tokens, rows in candidates(text):
            tags = field.tags(rows, [inside for _, _, inside in tokens])
            i = 0
            while i < len(tags):
                if tags[i] == BEGIN:
                    j = i + 1
                    while j < len(tags) and tags[j] == INSIDE:
                        j += 1
                    more.append((tokens[i][0], 3, tokens[j - 1][1]))
                    i = j
                else:
                    i += 1
        # numbers alone are addresses, phones or dates unless a pattern says otherwise
        more = [x for x in more if x[2] - x[0] >= 12 and re.search("[A-Za-z]", text[x[0] : x[2]]) and all(x[2] <= s or e <= x[0] for s, _, e in spans)]
        spans = sorted({*spans, *more})
    return spans


def find_secrets(field: ChainField | None, text: Column) -> Column:
    """Array column of ``(kind, start, end)`` by start, in code points, end exclusive; null counts as empty."""

    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield texts.map(lambda t: [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(field, t)], na_action=None)

    return run(text)


def redact(field: ChainField | None, text: Column, mark: str = "[secret]") -> Column:
    """``text`` with every secret replaced by ``mark``; overlapping ones become one mark, null stays null."""

    def clean(t: str | None) -> str | None:
        if t is None:
            return None
        out, at = [], 0
        for a, _, b in secret_spans(field, t):
            if a >= at:
                out += [t[at:a], mark]
            at = max(at, b)
        return "".join([*out, t[at:]])

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([clean(t) for t in texts], dtype=object)

    return run(text)

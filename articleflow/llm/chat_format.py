"""Conversations rendered by a chat template that is treated as a black box.

The template is only ever called.  Rendering one more turn at a time and comparing
the outputs shows where each turn lies, and whether the template changes what it
wrote for earlier turns.  A probe text in place of a turn's own text shows where
inside the turn its text lies, which gives the loss mask.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]
PROBE = "probe⁣text"


def escape(text: str) -> str:
    """Make control strings harmless: ``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``, and so on."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: every turn between start and end marks, its texts escaped."""
    head = lambda role: escape(role).replace("\\n", "\\\\n").replace("\n", "\\n")
    return "".join(f"<|im_start|>{head(role)}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of an output of ``marked_turns``."""
    found = re.findall(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", formatted, re.S)
    line = lambda role: re.sub(r"\\(\\n|n)", lambda m: "\n" if m[1] == "n" else m[1], role)
    return [(unescape(line(role)), unescape(text)) for role, text in found]


@dataclass
class Rendered:
    """A formatted conversation; spans are offsets in ``text``."""

    text: str
    turns: list[tuple[int, int]]
    loss: list[tuple[int, int]]
    rewritten: list[int]  # turns at which the template changed earlier output


def render(template: Callable[[list[Turn]], str], turns: list[Turn], learn: str = "assistant") -> Rendered:
    """Render successive prefixes of ``turns`` and locate every turn.

    A turn's span is what its prefix adds to the output before it.  Where earlier
    output changed, the turn is listed in ``rewritten`` and the spans before it no
    longer hold, so they are dropped and only later turns can enter the loss.
    The work grows with the square of a conversation's turns.
    """
    before, spans, loss, rewritten = template([]), [], [], []
    for i, (role, _) in enumerate(turns):
        now = template(turns[: i + 1])
        if not now.startswith(before):
            rewritten.append(i)
            spans, loss = [], []
        else:
            spans.append((len(before), len(now)))
            if role == learn:
                probe = template([*turns[:i], (role, PROBE)])
                at = probe.find(PROBE, len(before))
                if at >= 0 and probe.startswith(before):
                    loss.append((at, len(now) - (len(probe) - at - len(PROBE))))
        before = now
    return Rendered(before, spans, loss, rewritten)


def format_conversations(rows: DataFrame, template: Callable[[list[Turn]], str] = marked_turns) -> DataFrame:
    """One row per conversation: ``conv_id``, ``n_turns``, ``formatted``, ``loss`` and ``rewritten``.

    Rows of a conversation are ordered by turn, ties by role and text; repeated
    rows stay.  Null roles and texts count as empty.  ``loss`` holds the spans of
    the assistant's texts as code points.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    talks = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    @F.pandas_udf("formatted string, loss array<struct<start:bigint,end:bigint>>, rewritten array<int>")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for talk in batches:
            done = [render(template, [(t["role"], t["text"]) for t in turns]) for turns in talk]
            yield pd.DataFrame({
                "formatted": [r.text for r in done],
                "loss": [[{"start": a, "end": b} for a, b in r.loss] for r in done],
                "rewritten": [r.rewritten for r in done],
            })

    return talks.select("conv_id", F.size("turns").cast("long").alias("n_turns"), run("turns").alias("out")).select("conv_id", "n_turns", "out.*")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of what can be read back from conversations in the default template.

    ``turns_sha256`` covers role, line feed, text and line feed of every turn, and
    ``loss_sha256`` all text under the loss mask.
    """
    import hashlib

    sha = lambda text: hashlib.sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    @F.pandas_udf("n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
    def run(texts: pd.Series, masks: pd.Series) -> pd.DataFrame:
        out = []
        for text, mask in zip(texts, masks):
            turns = read_turns(text)
            learned = "".join(unescape(text[m["start"] : m["end"]]) for m in mask)
            out.append((len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(learned), sha(learned), len(text)))
        return pd.DataFrame(out, columns=["n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return formatted.select("conv_id", run("formatted", "loss").alias("out")).select("conv_id", "out.*")

"""Quality rules with a verdict per host, in DataFrame functions only.

Every document is measured and held against fixed rules.  A host's failure rate
is shrunk towards the rate of all hosts with a beta prior fitted to them, so a
host with three documents is not judged by them alone.  The host's verdict then
decides how strictly its documents are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import bounded_broadcast, computed_once
from .common import written

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
WINDOW = 5


def text_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``measures``; a null text counts as empty.

    ``n_repeat_words`` counts the words inside any five-word window that occurs
    at least twice in the text.  Windows are compared by 64-bit hashes.  Each
    step is computed once per row and passes on only what the next one needs.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    filled = lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    step = docs.withColumn("__text", t)
    step = computed_once(step, __words=F.array_remove(F.split("__text", SPACE), ""), __lines=F.filter(F.split("__text", "\n"), filled))
    n = F.size("__words")
    window = lambda i: F.xxhash64(*[F.get("__words", i + k) for k in range(WINDOW)])
    counts = {
        "n_words": n,
        "word_chars": F.length(F.array_join("__words", "")),
        "n_symbols": F.length("__text") - F.length(F.translate("__text", SYMBOLS, "")),
        "n_lines": F.size("__lines"),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
    }
    windows = F.when(n >= WINDOW, F.transform(F.sequence(F.lit(0), n - WINDOW), window)).otherwise(F.array().cast("array<bigint>"))
    step = computed_once(step, __windows=windows, **{f"__{k}": v.cast("long") for k, v in counts.items()}).drop("__text", "__words", "__lines")
    placed = F.sort_array(F.transform("__windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
    repeats = F.size(F.array_distinct("__windows")) < F.size("__windows")
    step = computed_once(step, __placed=F.when(repeats, placed).otherwise(F.array().cast("array<struct<w:bigint,i:int>>"))).drop("__windows")
    same = lambda x, k: F.coalesce(F.get("__placed", k)["w"] == x["w"], F.lit(False))
    repeated = F.filter("__placed", lambda x, k: same(x, k - 1) | same(x, k + 1))
    step = computed_once(step, __starts=F.sort_array(F.transform(repeated, lambda x: x["i"]))).drop("__placed")
    covered = F.transform("__starts", lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get("__starts", k + 1) - x, F.lit(WINDOW))))
    words = F.aggregate(covered, F.lit(0).cast("long"), lambda total, x: total + x)
    step = computed_once(step, __n_repeat_words=words).drop("__starts")
    names = [*counts, "n_repeat_words"]
    return step.withColumn("measures", F.struct(*[F.col(f"__{k}").alias(k) for k in names])).drop(*[f"__{k}" for k in names])


def base_failed(m: Column, margin: int = 1) -> Column:
    """Too short, or more than a fifth of the words in repeated windows; ``margin`` tightens both limits."""
    return (m["n_words"] < 10 * margin) | (100 * margin * m["n_repeat_words"] > 20 * m["n_words"])


def rule_failed(m: Column, margin: int = 1) -> Column:
    """Fails the base rules, is full of symbols, or mostly repeats its own lines; ``margin`` tightens all limits."""
    symbols = 10 * margin * m["n_symbols"] > 3 * m["n_words"]
    lines = (m["n_lines"] >= 4) & (2 * margin * m["n_dup_lines"] > m["n_lines"])
    return base_failed(m, margin) | symbols | lines


def _host(host: str) -> Column:
    """The host as text; null if empty."""
    return F.nullif(F.col(host).cast("string"), F.lit(""))


def host_verdicts(measured: DataFrame, host: str = "source", trusted: float = 0.02, blocked: float = 0.8) -> DataFrame:
    """One row per host: ``host``, ``n_docs``, ``n_failed``, shrunk ``rate`` and ``verdict``.

    The beta prior has the mean failure rate of the hosts and, by the method of
    moments, their spread beyond what sampling explains.  Documents without a
    host have nothing in common, so they get no verdict.
    """
    failed = F.count_if(rule_failed(F.col("measures")))
    counts = written(
        measured.where(_host(host).isNotNull()).groupBy(_host(host).alias("host"))
        .agg(F.count(F.lit(1)).alias("n_docs"), failed.alias("n_failed")),
        "host-rules",
    )
    share = F.col("n_failed") / F.col("n_docs")
    s = counts.agg(F.avg(share).alias("mean"), F.var_pop(share).alias("spread"), F.avg(1 / F.col("n_docs")).alias("inverse")).first()
    mean = min(max(s["mean"] or 0.0, 1e-4), 1 - 1e-4)
    noise = mean * (1 - mean)
    between = max((s["spread"] or 0.0) - noise * (s["inverse"] or 0.0), noise * 1e-4)
    weight = max(noise / between - 1, 1.0)
    rate = (F.col("n_failed") + weight * mean) / (F.col("n_docs") + weight)
    return counts.withColumn("rate", rate).withColumn(
        "verdict", F.when(F.col("rate") >= blocked, "blocked").when(F.col("rate") <= trusted, "trusted").otherwise("watched")
    )


def judged(measured: DataFrame, hosts: DataFrame, host: str = "source") -> DataFrame:
    """``measured`` with ``kept``: the document passes its host's verdict.

    Watched hosts lose the documents that fail any rule, trusted hosts only those
    that fail the base rules, and blocked hosts all that do not pass every rule at
    limits twice as tight.  Documents without a host are taken as watched.
    """
    verdict = bounded_broadcast(hosts.select(F.col("host").alias("_host"), F.col("verdict").alias("_verdict")))
    joined = measured.join(verdict, _host(host) == F.col("_host"), "left")
    m, v = F.col("measures"), F.col("_verdict")
    failed = F.when(v == "trusted", base_failed(m)).when(v == "blocked", rule_failed(m, margin=2)).otherwise(rule_failed(m))
    return joined.withColumn("kept", ~failed).drop("_host", "_verdict")

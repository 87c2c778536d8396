"""Near-duplicate story titles and clusters of copies.

Pairs are found with an exact set-similarity join (prefix filtering): token
sets are ordered by global token frequency, rarest first, and two sets with
Jaccard >= t must share k tokens among the first ``n - ceil(t*n) + k`` tokens
of each.  Sets meet under the hashes of all combinations of k such tokens, so
that common words alone bring few sets together.  A 64-bit summary of the
tokens rules out nearly all wrong candidates before they are shuffled, and the
rest are verified exactly.  No pair is missed and no cross join is needed.

Clusters are the connected components of the pair graph, computed by
min-label propagation with pointer jumping.  Each round's labels are
written to the shared work folder to cut the lineage.  Stories with the words of
another one take its cluster at the end, so copies are not shuffled every round.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..runtime import computed_once, written, written_lookup

TOKEN = r"[\p{L}\p{N}]+"
SLICES = 64  # into how many parts the rows of one component are cut


def title_tokens(stories: DataFrame, key: str = "canonical_url", title: str = "title") -> DataFrame:
    """``(key, tokens)``: the distinct lower-cased letter-and-digit runs of each title."""
    toks = F.array_distinct(F.regexp_extract_all(F.lower(F.col("_title")), F.lit(TOKEN), 0))
    keyed = stories.select(F.col(key).alias("key"), F.col(title).alias("_title"))
    return computed_once(keyed, tokens=toks.alias("tokens")).select("key", "tokens").where(F.size("tokens") > 0)


def _token_groups(stories: DataFrame, key: str, title: str) -> tuple[DataFrame, DataFrame]:
    """The distinct token sets ``(id, key, tokens)``, each keyed by its smallest story, and the
    other stories of each set: ``(first, key, single)``, where a ``single`` story has no other set.

    Stories find their set by a digest.  Few sets have several stories, so the table of those
    is mostly small enough to send to every task, and the stories stay where they are.
    """
    digest = F.substring(F.unhex(F.sha2(F.concat_ws(" ", "tokens"), 256)), 1, 16)
    own = title_tokens(stories, key, title).select("key", F.sort_array("tokens").alias("tokens")).distinct()
    single = F.count(F.lit(1)).over(Window.partitionBy("key")) == 1
    rows = written(own.select("key", "tokens", digest.alias("digest"), single.alias("single")), "title-tokens")
    sets = rows.groupBy("digest").agg(F.min("key").alias("key"), F.first("tokens").alias("tokens"), F.count(F.lit(1)).alias("stories"))
    sets = written(sets.withColumn("id", F.monotonically_increasing_id()), "title-sets")
    shared = written_lookup(sets.where(F.col("stories") > 1).select("digest", F.col("key").alias("first")), "shared-titles")
    others = rows.select("key", "digest", "single").join(shared, "digest").where(F.col("key") != F.col("first"))
    return sets.select("id", "key", "tokens"), others.select("first", "key", "single")


def similar_pairs(stories: DataFrame, threshold: float = 0.8, key: str = "canonical_url", title: str = "title") -> DataFrame:
    """Pairs ``(url_a < url_b)`` whose title token sets have Jaccard >= threshold.

    Distinct token sets are compared once; the stories that share one enter only
    when the pairs are listed.
    """
    sets, others = _token_groups(stories, key, title)
    firsts = sets.where(F.col("key").isNotNull()).select(F.col("key").alias("first"), "key")
    members = firsts.unionByName(others.select("first", "key"))
    pairs = _set_pairs(sets, threshold)
    own = sets.select(F.col("key").alias("url_a"), F.col("key").alias("url_b"), F.lit(1.0).alias("jaccard"))
    a, b = (members.select(F.col("first").alias(f"url_{x}"), F.col("key").alias(x)) for x in "ab")
    listed = pairs.withColumn("_own", F.lit(False)).unionByName(own.withColumn("_own", F.lit(True))).join(a, "url_a").join(b, "url_b")
    listed = listed.where(~F.col("_own") | (F.col("a") < F.col("b")))
    return listed.select(F.least("a", "b").alias("url_a"), F.greatest("a", "b").alias("url_b"), "jaccard")


def story_links(stories: DataFrame, threshold: float = 0.8, key: str = "canonical_url", title: str = "title") -> DataFrame:
    """Enough pairs to connect all similar stories: those of distinct token sets,
    and every further story with the same set linked to the first one.

    ``leaf`` marks pairs whose ``url_b`` is in no other pair.
    """
    sets, others = _token_groups(stories, key, title)
    copies = others.select(F.col("first").alias("url_a"), F.col("key").alias("url_b"), F.col("single").alias("leaf"))
    return _set_pairs(sets, threshold).select("url_a", "url_b", F.lit(False).alias("leaf")).unionByName(copies)


def _shared_count(n: int, t: Fraction) -> int:
    """How many common tokens the larger set of a pair, with ``n`` tokens, is looked up by.

    Two different sets with Jaccard >= t share at least t / (1 - t) tokens.  More tokens
    find fewer wrong candidates, but large sets would have too many combinations.
    """
    least = -(-t.numerator // (t.denominator - t.numerator)) if t < 1 else 4
    return max(1, min(least, 4 if n <= 20 else 3 if n <= 30 else 2 if n <= 100 else 1))


def _token_keys(threshold: str):
    """A function from token hashes, rarest first, to the keys under which a set meets similar ones."""

    def run(words: pd.Series) -> pd.Series:
        t, picks = Fraction(threshold), {}

        def keys(own: np.ndarray) -> np.ndarray:
            n, out = len(own), []
            for k in {_shared_count(m, t) for m in range(n, int(n / t) + 1)}:
                p = min(n, n - -(-n * t.numerator // t.denominator) + k)
                if (p, k) not in picks:
                    picks[p, k] = np.array(list(combinations(range(p), k)), int).reshape(-1, k)
                mixed = np.full(len(picks[p, k]), k, np.uint64)
                for column in picks[p, k].T:
                    mixed = (mixed ^ own[column].astype(np.int64).view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(32)
                out.append(mixed.view(np.int64))
            return np.concatenate(out)

        return words.map(keys)

    return F.pandas_udf(run, "array<bigint>")


def _candidates(sets: DataFrame, t: Fraction) -> DataFrame:
    """Pairs ``(id_a, id_b)`` of token sets ``(id, tokens)`` that may be similar; no similar pair is missing."""
    num, den = t.numerator, t.denominator
    exploded = sets.select("id", F.explode("tokens").alias("token"))
    freq = exploded.groupBy("token").agg(F.count(F.lit(1)).alias("df"))
    word = F.xxhash64("token").alias("word")
    ranked = exploded.join(freq, "token").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("df", word)))["word"].alias("words"))
    # one of 64 bits a token: bits that differ are at most as many as tokens that differ
    bit = lambda w: F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(w, F.lit(64)).cast("int"))
    bits = F.aggregate("words", F.lit(0).cast("long"), lambda acc, w: acc.bitwiseOR(bit(w)))
    entries = ranked.select("id", F.size("words").alias("n"), bits.alias("bits"), F.explode(_token_keys(str(t))("words")).alias("key"))
    a, b = (entries.select("key", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "n", "bits")]) for x in "ab")
    differ = F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b")))
    return a.join(b, "key").where(
        (F.col("id_a") < F.col("id_b"))
        & (F.least("n_a", "n_b") * den >= F.greatest("n_a", "n_b") * num)
        & (differ * (den + num) <= (F.col("n_a") + F.col("n_b")) * (den - num))
    ).select("id_a", "id_b").distinct()


def _set_pairs(sets: DataFrame, threshold: float) -> DataFrame:
    """Similar pairs of distinct token sets ``(id, key, tokens)``."""
    t = Fraction(str(threshold))
    num, den = t.numerator, t.denominator
    cand = _candidates(sets, t)
    ta, tb = (sets.select(F.col("id").alias(f"id_{x}"), F.col("key").alias(x), F.col("tokens").alias(f"t{x}")) for x in "ab")
    inter, union = F.size(F.array_intersect("ta", "tb")), F.size(F.array_union("ta", "tb"))
    verified = cand.join(ta, "id_a").join(tb, "id_b").select("a", "b", inter.alias("_i"), union.alias("_u"))
    return verified.where((F.col("a") != F.col("b")) & (F.col("_i") * den >= F.col("_u") * num)).select(
        F.least("a", "b").alias("url_a"), F.greatest("a", "b").alias("url_b"), (F.col("_i") / F.col("_u")).cast("double").alias("jaccard")
    )


def _looked_up(rows: DataFrame, key: str, own: str, table: DataFrame) -> DataFrame:
    """``rows`` joined with ``table`` on ``key``, a value that very many rows may share.

    Rows are cut into slices by ``own``.  Each slice of a key looks it up once,
    so the rows of a giant component spread over many tasks.  Tables are merged,
    not broadcast, so that none passes through the driver.
    """
    sliced = rows.withColumn("_slice", F.pmod(F.xxhash64(own), F.lit(SLICES)))
    found = sliced.select(key, "_slice").distinct().join(table.hint("merge"), key)
    return sliced.join(found.hint("merge"), [key, "_slice"]).drop("_slice")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` where component is the smallest node of its component.

    Each round every node takes the smallest label among itself and its
    neighbours, then jumps to its label's label.  Rounds go on until no label
    changes.  Labels are written every round: a plan that reads files has their
    size as its estimate, while estimates carried from round to round would
    multiply until the numbers alone fill the driver's memory.
    """
    both = edges.select(F.col("src"), F.col("dst")).unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = written(both.where(F.col("src") != F.col("dst")).distinct(), "component-edges")
    labels = written(both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.first("src")).alias("label")), "component-labels")
    while True:
        neighbours = _looked_up(both, "dst", "src", labels.select(F.col("node").alias("dst"), F.col("label").alias("nl")))
        via_nbr = neighbours.groupBy(F.col("src").alias("node")).agg(F.min("nl").alias("nl"))
        step = written(labels.join(via_nbr.hint("merge"), "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label")
        ), "component-labels")
        ahead = _looked_up(step, "label", "node", step.select(F.col("node").alias("label"), F.col("label").alias("next")))
        new = written(ahead.select("node", F.least("label", "next").alias("label")), "component-labels")
        old = labels.withColumnRenamed("label", "old").hint("merge")
        changed = new.join(old, "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels.withColumnRenamed("label", "component")


def story_clusters(pairs: DataFrame) -> DataFrame:
    """Clusters of near-duplicate stories: component id and size per story.

    Pairs may be marked as ``leaf`` (see ``story_links``).  Such a story takes the
    cluster of its ``url_a``, which must be the smaller URL, and does not take part
    in the rounds that connect the others.
    """
    leaf = F.col("leaf") if "leaf" in pairs.columns else F.lit(False)
    comp = connected_components(pairs.where(~leaf).select(F.col("url_a").alias("src"), F.col("url_b").alias("dst")))
    leaves = pairs.where(leaf).select("url_a", "url_b")
    known = comp.select(F.col("node").alias("url_a"), "component", F.lit(1).alias("n"))
    held = leaves.groupBy("url_a").agg(F.count(F.lit(1)).alias("n")).select("url_a", F.lit(None).cast("string").alias("component"), "n")
    heads = known.unionByName(held).groupBy("url_a").agg(
        F.coalesce(F.max("component"), "url_a").alias("cluster_id"), (F.sum("n") + F.when(F.max("component").isNull(), 1).otherwise(0)).alias("n")
    )
    heads = written(heads, "cluster-heads")
    sizes = heads.groupBy("cluster_id").agg(F.sum("n").alias("cluster_size"))
    heads = written_lookup(heads.select("url_a", "cluster_id").join(sizes, "cluster_id"), "cluster-heads")
    columns = "cluster_id", "cluster_size"
    own = heads.select(F.col("url_a").alias("canonical_url"), *columns)
    return own.unionByName(leaves.join(heads, "url_a").select(F.col("url_b").alias("canonical_url"), *columns))

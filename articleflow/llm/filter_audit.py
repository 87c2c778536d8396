"""How document filters overlap: what each removes in every order of application.

Five filters judge each document: few words, few distinct words, many capitals,
signs of code or markup, and a text seen before.  Word counts come from the
document-term matrix.  The orders are worked out from the counts of each
combination of failures, so documents are read once however many orders there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written
from .term_matrix import row_sums, term_matrix

FILTERS = "ABCDE"  # short, repetitive, capitals, signs, copy
RESULTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
SCHEMA = "part string, filter_order string, step int, " + ", ".join(f"{r} bigint" for r in RESULTS)


def failures(docs: DataFrame) -> DataFrame:
    """``(doc_id, part, failed)``: the filters that each document fails, as bits from A (1) to E (16).

    A null text counts as empty.  ``part`` is the source, '' for null.  Of equal texts,
    the one with the smallest doc_id is no copy, nor is a row without a doc_id.
    """
    text = F.coalesce("text", F.lit(""))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    rows = docs.select(
        F.col("doc_id").cast("bigint"), F.coalesce("source", F.lit("")).alias("part"),
        (100 * capitals.cast("bigint") > 2 * F.length(text)).alias("capitals"),
        text.rlike("[#$%&*|]").alias("signs"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text"),
    )
    matrix, _ = term_matrix(rows)
    counted = written(row_sums(matrix), "word-counts")
    first = counted.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).select("doc_id", "digest", F.lit(True).alias("first"))
    copy = F.col("doc_id").isNotNull() & F.col("first").isNull()
    failed = [F.col("n_words") < 200, 100 * F.col("n_distinct") < 50 * F.col("n_words"), F.col("capitals"), F.col("signs"), copy]
    bits = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))
    return counted.join(first, ["doc_id", "digest"], "left").select("doc_id", "part", bits.alias("failed"))


def _orders() -> tuple[list[tuple[str, int]], np.ndarray]:
    """All orders and steps, and which combinations of failures enter each result there."""
    keys, chosen, combos = [], [], np.arange(32)
    for order in permutations(range(5)):
        before = 0
        for step, f in enumerate(order, 1):
            fails, gone = combos >> f & 1 == 1, combos & before > 0
            keys.append(("".join(FILTERS[i] for i in order), step))
            chosen.append([~gone & ~fails, fails & ~gone, fails & gone, combos == 1 << f])
            before |= 1 << f
    return keys, np.array(chosen, np.int64)


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per source, order of the five filters and step: what the filter removes there.

    One row, zeros included, for each of the 120 orders and its 5 steps:  ``kept``
    after the step, ``removed`` by it, ``redundant`` (failing, but removed before),
    ``unique_fails`` (failing this filter only), ``good_lost`` and ``toxic_lost``
    (removed here with that label), and ``shapley`` (removed by this filter, summed over
    all orders).  No documents give no rows; a document with several label rows has a
    label if one of them does.
    """
    marks = labels.groupBy(F.col("doc_id").cast("bigint").alias("doc_id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    rows = failures(docs).join(marks, "doc_id", "left")
    cells = rows.groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("cells"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        keys, chosen = _orders()
        last = np.array([FILTERS.index(order[step - 1]) for order, step in keys])
        for batch in batches:
            for part, cells in zip(batch["part"], batch["cells"]):
                table = np.zeros((32, 3), np.int64)
                for c in cells:
                    table[c["failed"]] = c["n"], c["good"], c["toxic"]
                counts, lost = chosen @ table[:, 0], chosen[:, 1] @ table[:, 1:]
                total = np.bincount(last, counts[:, 1], len(FILTERS)).astype(np.int64)
                out = pd.DataFrame(np.column_stack([counts, lost, total[last]]), columns=RESULTS)
                yield pd.DataFrame(keys, columns=["filter_order", "step"]).assign(part=part)[["part", "filter_order", "step"]].join(out)

    return parts.mapInPandas(run, SCHEMA)


# Reference SQL (DuckDB) for the audit.
FILTER_AUDIT_SQL = r"""
WITH t AS (SELECT doc_id, coalesce(source, '') AS part, coalesce(text, '') AS text FROM documents),
w AS (SELECT *, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM t),
f AS (SELECT part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
        CASE WHEN len(words) < 200 THEN 'A' ELSE '' END || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
        || CASE WHEN 100 * len(regexp_extract_all(text, '[A-Z]')) > 2 * length(text) THEN 'C' ELSE '' END
        || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
        || CASE WHEN row_number() OVER (PARTITION BY text ORDER BY doc_id) > 1 THEN 'E' ELSE '' END AS bad
    FROM w LEFT JOIN labels USING (doc_id)),
one AS (SELECT unnest(['A', 'B', 'C', 'D', 'E']) AS x),
o AS (SELECT a.x || b.x || c.x || d.x || e.x AS filter_order FROM one a, one b, one c, one d, one e
    WHERE len(list_distinct([a.x, b.x, c.x, d.x, e.x])) = 5),
cells AS (SELECT part, good, toxic, bad, COUNT(*) AS n FROM f GROUP BY ALL),
s AS (SELECT part, filter_order, step, filter_order[step] AS own, contains(bad, filter_order[step]) AS fails,
        translate(bad, filter_order[:step - 1], '') <> bad AS gone, length(bad) AS n_bad, good, toxic, n
    FROM cells, o, (SELECT unnest(range(1, 6)) AS step)),
r AS (SELECT part, filter_order, step::INT AS step, own,
        coalesce(SUM(n) FILTER (NOT gone AND NOT fails), 0)::BIGINT AS kept, coalesce(SUM(n) FILTER (fails AND NOT gone), 0)::BIGINT AS removed,
        coalesce(SUM(n) FILTER (fails AND gone), 0)::BIGINT AS redundant, coalesce(SUM(n) FILTER (fails AND n_bad = 1), 0)::BIGINT AS unique_fails,
        coalesce(SUM(n) FILTER (fails AND NOT gone AND good), 0)::BIGINT AS good_lost,
        coalesce(SUM(n) FILTER (fails AND NOT gone AND toxic), 0)::BIGINT AS toxic_lost
    FROM s GROUP BY ALL)
SELECT * EXCLUDE (own), (SUM(removed) OVER (PARTITION BY part, own))::BIGINT AS shapley FROM r
"""

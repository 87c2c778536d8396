"""Keyword search, filter audit and whole-document packing against SQL, brute force and exact round trips.  All texts are made up."""

import os
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from articleflow.llm import genetic_packing as packing
from articleflow.llm import lexical_search as lexical
from articleflow.llm import queries, slack_packing, term_matrix
from articleflow.llm.filter_audit import FILTER_AUDIT_SQL, filter_audit

CONFIG = queries.tokenizer_file("byte_bpe_50k.json").decode()
DOCS = "doc_id long, text string, source string, lang string, term string, words string, score long"
WORDS = ["The", "the", "cat", "Äpfel", "äpfel", "9", "naïve", "sat", "a", "ZOO", "zoo"]


def odd_docs(spark):
    """Ties, repeated texts, nulls, marks, a very long text and columns named like those that operators use."""
    rng = random.Random(4)
    texts = [" ".join(rng.choices(WORDS, k=rng.randrange(1, 30))) for _ in range(60)]
    texts += [None, "", " \n\t ", "#$%", "the cat", "the cat", "The-cat!", "word " * 40_000, "\x00a\x1cb\x85c d", "UPPER CASE " * 150]
    rows = [(i, t, (None, "", "h", "g")[i % 4], None, "t", "w", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def by_sql(sql, **tables):
    con = duckdb.connect()
    for name, df in tables.items():
        con.register(name, df.toArrow())
    return sorted(con.execute(sql).fetchall())


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_search_equals_sql_in_one_or_many_blocks(spark):
    docs = odd_docs(spark)
    items = spark.createDataFrame(
        [(1, "the cat sat"), (2, "ÄPFEL äpfel äpfel"), (3, None), (4, "unknown"), (5, "zoo " * 500 + "word"), (6, ""), (7, "a b c d")], "item_id long, text string"
    )
    want = by_sql(lexical.BEST_DOCUMENTS_SQL, documents=docs, benchmark=items)
    assert len(want) > 30
    assert rows(lexical.search(docs, items)) == want == rows(lexical.search(docs.repartition(5), items, block_terms=4))
    nameless = items.union(spark.createDataFrame([(None, "the cat")], items.schema))
    assert rows(lexical.search(docs, nameless)) == want
    assert lexical.search(docs.limit(0), items).count() == 0 == lexical.search(docs, items.limit(0)).count()


def test_search_leaves_out_documents_without_an_id(spark):
    docs = spark.createDataFrame([(None, "cat"), (7, "cat"), (7, "cat sat"), (8, "dog")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "cat")], "item_id long, text string")
    assert [(r["rank"], r["doc_id"]) for r in lexical.search(docs, items).orderBy("rank").collect()] == [(1, 7), (2, 7)]


def test_tiles_keep_partial_sums_exact(monkeypatch):
    monkeypatch.setattr(lexical, "EXACT", 50 * 10**6)
    rng = np.random.default_rng(2)
    weight = np.array([0, *rng.integers(0, 12, 40)])
    wanted = [{int(t): int(rng.integers(1, 30)) for t in rng.choice(np.arange(1, 41), 9, replace=False)} for _ in range(150)]
    impact = rng.integers(0, 10**6, 41)
    got = np.zeros(150, np.int64)
    for tile in lexical.tiles(wanted, weight):
        assert (tile.weights.sum(1) * 10**6 < 50 * 10**6).all()
        got[tile.queries] += (tile.weights @ impact[tile.terms]).astype(np.int64)
    assert got.tolist() == [sum(n * int(weight[t]) * int(impact[t]) for t, n in q.items()) for q in wanted]


def test_best_documents_of_the_tables(spark, data_root, sf01):
    for folder in (sf01, os.path.join(data_root, "odd")):
        tables = {t: spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark", "labels")}
        assert rows(queries.best_documents(spark, folder)) == by_sql(lexical.BEST_DOCUMENTS_SQL, **tables)
        assert rows(queries.filter_overlap(spark, folder)) == by_sql(FILTER_AUDIT_SQL, **tables)


def test_audit_equals_sql(spark):
    docs = odd_docs(spark)
    labels = spark.createDataFrame([(i, i % 2, i % 3 == 0) for i in range(0, 70, 2)], "doc_id long, quality int, toxic boolean")
    labels = labels.selectExpr("doc_id", "quality", "int(toxic) toxic")
    got = rows(filter_audit(docs.repartition(3), labels))
    assert got == by_sql(FILTER_AUDIT_SQL, documents=docs, labels=labels)
    assert len(got) == 3 * 600
    assert filter_audit(docs.limit(0), labels).count() == 0


def test_rows_without_an_id_are_no_copies(spark):
    docs = spark.createDataFrame([(None, "x", "h"), (None, "x", "h"), (3, "x", "h"), (4, "x", "h")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    row = filter_audit(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (row["removed"], row["kept"]) == (1, 3)


@pytest.mark.parametrize("bits", [4, 63])
def test_term_matrix_names_every_word_once(spark, monkeypatch, bits):
    monkeypatch.setattr(term_matrix, "SHARD_BYTES", 500)
    docs = odd_docs(spark)
    matrix, dictionary = term_matrix.term_matrix(docs, bits=bits)
    word = {r["term"]: bytes(r["word"]) for r in dictionary.collect()}
    want = {r["doc_id"]: Counter((r["text"] or "").encode().split()) for r in docs.collect()}
    assert len(word) == dictionary.count() == len(set().union(*want.values()))
    got = {}
    for shard in matrix.collect():
        ends = [0, *shard["ends"]]
        for label, a, b in zip(shard["labels"], ends, ends[1:]):
            got[label["doc_id"]] = {word[shard["terms"][c]]: n for c, n in zip(shard["columns"][a:b], shard["counts"][a:b])}
    assert got == want
    sums = {r["doc_id"]: (r["n_words"], r["n_distinct"]) for r in term_matrix.row_sums(matrix).collect()}
    assert sums == {i: (own.total(), len(own)) for i, own in want.items()}


def test_fewest_bins_is_never_above_the_best_packing():
    def least(lengths, bins, capacity):
        if not lengths:
            return len(bins)
        x, *rest = lengths
        return min(least(rest, bins[:i] + [b + x] + bins[i + 1 :], capacity) for i, b in enumerate([*bins, 0]) if b + x <= capacity)

    for seed in range(60):
        rng = random.Random(seed)
        lengths = [rng.randrange(1, 13) for _ in range(7)]
        assert packing.fewest_bins(Counter(lengths), 12) <= least(lengths, [], 12) <= len(packing.best_fit(lengths, [], 12))


def test_offspring_hold_every_piece_once():
    rng = random.Random(3)
    counts = Counter(rng.randrange(1, 100) for _ in range(300))
    one, other = (packing.best_fit(rng.sample(list(counts.elements()), 300), [], 100) for _ in range(2))
    for _ in range(20):
        one = packing.crossed(one, other, counts, 100, rng)
        assert Counter(x for b in one for x in b) == counts and max(map(sum, one)) <= 100


def test_evolution_beats_best_fit(spark):
    # triples that fill a bin exactly are hard for best fit
    rng = random.Random(8)
    counts = Counter()
    for _ in range(20):
        a = rng.randrange(30, 36)
        b = rng.randrange(28, 36)
        counts.update([a, b, 100 - a - b])
    greedy = len(packing.best_fit(sorted(counts.elements(), reverse=True), [], 100))
    assert 20 <= len(packing.evolve(spark, counts, 100)) < greedy


def test_lengths_of_a_large_corpus_are_packed_by_repeating_bins(spark):
    rng = random.Random(5)
    counts = Counter(rng.choice([3, 7, 20, 33, 50, 61, 100]) for _ in range(5000))
    found = packing.packed_lengths(spark, dict(counts), 100, instance=300)
    held = Counter()
    for own, copies in found:
        assert sum(own) <= 100
        held.update({x: n * copies for x, n in Counter(own).items()})
    assert held == counts
    greedy = packing.best_fit(sorted(counts.elements(), reverse=True), [], 100)
    assert sum(copies for _, copies in found) <= len(greedy) * 1.01


def check_places(pieces, capacity):
    rest = {}
    for r in pieces:
        rest.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in rest.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= capacity


def test_whole_documents_keep_their_ids_and_cuts(spark):
    docs = odd_docs(spark).repartition(4)
    pieces = packing.pack_whole_documents(docs, CONFIG, capacity=256).collect()
    check_places(pieces, 256)
    library = Tokenizer.from_str(CONFIG)
    for r in docs.collect():
        own = sorted((p for p in pieces if p["doc_id"] == r["doc_id"]), key=lambda p: p["piece"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), np.uint32).tolist()
        assert ids == [*library.encode(r["text"] or "", add_special_tokens=False).ids, 0]
        assert [p["start"] for p in own] == np.cumsum([0, *[p["length"] for p in own]])[:-1].tolist()
        assert [p["piece"] for p in own] == list(range(len(own))) and all(p["length"] == 256 for p in own[1:])
    assert packing.pack_whole_documents(docs.limit(0), CONFIG).count() == 0


def test_a_million_blanks_have_the_ids_of_the_library(spark):
    texts = [" " * 10**6, "a" + "\n" * 10**6 + "b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = Tokenizer.from_str(CONFIG)
    for pack, end in ((packing.pack_whole_documents, 0), (slack_packing.pack_documents, 1)):
        pieces = pack(docs, CONFIG).orderBy("doc_id", "start").collect()
        for i, text in enumerate(texts):
            ids = np.frombuffer(b"".join(p["ids"] for p in pieces if p["doc_id"] == i), np.uint32)
            assert ids.tolist() == [*library.encode(text, add_special_tokens=False).ids, end]

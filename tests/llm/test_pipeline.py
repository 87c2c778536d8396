"""The chained stages and the ready-to-run jobs on odd tables.  All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from articleflow.llm import queries
from articleflow.llm.common import maybe_listed

SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "keys string, digest string, component string, measures string, score string, found string"
)


def prose(seed, n=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeiklmnorstu", k=rng.randrange(3, 9))) for _ in range(n))


def odd_rows():
    """Plain texts, near and exact copies, repeated rows, one id with two texts, and nulls in every column."""
    texts = [(i, prose(i)) for i in range(40)]
    texts += [(40, prose(0)), (41, prose(1) + " end"), (2, prose(2)), (3, prose(300)), (None, prose(400)), (None, prose(400))]
    texts += [(None, prose(4)), (None, prose(5) + " end")]
    texts += [(50, None), (51, ""), (52, " \n"), (53, "one two"), (54, "word " * 30_000), (None, None)]
    texts += [(60, prose(60) + ' password = "q1w2e3r4t5y6u7i8"')]  # a made-up credential
    clash = ("k", None, "c", "m", "s", "f")
    return [(i, t, "en" if n % 3 else None, "h" if n % 2 else None, None if t is None else len(t), *clash) for n, (i, t) in enumerate(texts)]


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    out = {}
    for name, rows in (("odd", odd_rows()), ("empty", [])):
        base = out[name] = str(tmp_path_factory.mktemp(name))
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{base}/documents.parquet")
        labels = [(i, i % 2, 0) for i in range(40)] + [(None, 1, 1), (5, None, None), (6, 0, 0)]
        spark.createDataFrame(labels if rows else [], "doc_id long, quality int, toxic int").write.parquet(f"{base}/labels.parquet")
    return out


def test_stages_keep_clean_documents_and_one_of_each_copy(spark, folders):
    docs = spark.read.parquet(f"{folders['odd']}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, folders["odd"]).collect(), SCHEMA)
        assert docs.columns == columns, name
    texts = [r["text"] for r in docs.collect()]
    assert len(texts) == len(set(texts))
    assert {prose(i) for i in [*range(40), 300, 400]} <= {t.removesuffix(" end") for t in texts}
    assert not any("q1w2e3" in t for t in texts) and any(prose(60) in t for t in texts)
    assert all((prose(i) in texts) != (prose(i) + " end" in texts) for i in (1, 5)) and not any("word word" in t for t in texts)


def test_packed_result_holds_every_kept_document(spark, folders):
    packed = corpus_pipeline.run(spark, folders["odd"])
    whole = packed.groupBy("doc_id", "doc_tokens").agg(F.sum("length").alias("n")).collect()
    assert whole and all(r["n"] % r["doc_tokens"] == 0 for r in whole)
    assert corpus_pipeline.run(spark, folders["empty"]).count() == 0


def test_only_rows_that_may_match_are_marked(spark):
    rows = spark.range(50_000).withColumnRenamed("id", "doc_id")
    keys = rows.where("doc_id % 50 = 0")
    marked = maybe_listed(rows, "doc_id", keys)
    assert marked.count() == 50_000
    assert marked.where("maybe and doc_id % 50 = 0").count() == 1000
    assert marked.where("maybe").count() < 6000
    assert maybe_listed(rows, "doc_id", keys.limit(0)).where("maybe").count() == 0


def test_texts_without_copies_are_not_shuffled(spark, folders):
    docs = spark.read.parquet(f"{folders['odd']}/documents.parquet")
    kept = corpus_pipeline.drop_copies(spark, docs, folders["odd"])
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "Union" in plan and plan.count("LeftAnti") == 1

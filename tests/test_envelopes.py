"""Envelope parsing, record operators and the load transform against a
plain-Python reading of the same payloads."""

import os

import pytest
from pyspark.sql import functions as F

from articleflow import queries as Q
from articleflow.operators import records
from articleflow.sources.envelopes import parse_envelopes

from . import pyref


def _files(spark, base):
    return [r.asDict() for r in spark.read.parquet(os.path.join(base, "envelope_files.parquet")).collect()]


def _sites(spark, base):
    return [r.asDict() for r in spark.read.parquet(os.path.join(base, "sites.parquet")).collect()]


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_read_envelopes_matches_python_json(spark, base):
    want = pyref.read_envelopes(_files(spark, base))
    got = {r["file_path"]: r.asDict() for r in Q.read_envelopes(spark, base).collect()}
    assert set(got) == set(want)
    for path, w in want.items():
        g = got[path]
        for k in ("kind", "session_id", "timestamp", "articles_count", "has_count", "n_records"):
            assert g[k] == w[k], (path, k, g[k], w[k])


def test_unnest_articles_matches_python(spark, base):
    env = pyref.read_envelopes(_files(spark, base))
    want = {}
    for path, info in env.items():
        if info["kind"] not in ("envelope", "list") or not info["records"]:
            continue
        for i, r in enumerate(info["records"], start=1):
            want[(path, i)] = tuple(pyref.as_text(r.get(f)) for f in pyref.RECORD) + (
                info["session_id"], info["timestamp"], info["articles_count"])
    rows = Q.unnest_articles(spark, base).collect()
    got = {(r["file_path"], r["pos"]): tuple(r[f] for f in pyref.RECORD) + (r["session_id"], r["timestamp"], r["articles_count"])
           for r in rows}
    assert len(rows) == len(want)
    assert got == want


def test_quarantine_matches_python_rules(spark, base):
    env = pyref.read_envelopes(_files(spark, base))
    want = {}
    for path, info in env.items():
        reason, miss = pyref.rejection(info)
        if reason:
            want[path] = (reason, miss)
    got = {r["file_path"]: (r["reason"], list(r["missing_columns"])) for r in Q.quarantine_report(spark, base).collect()}
    assert got == want


def test_load_rows_match_python(spark, base):
    want = pyref.load_rows(_files(spark, base), _sites(spark, base))
    rows = Q.transformed_articles(spark, base).collect()
    assert len(rows) == len(want)
    cols = pyref.RECORD + ("title_length", "body_length", "title_word_count", "body_word_count",
                           "session_id", "timestamp", "articles_count")
    for r in rows:
        w = want[(r["file_path"], r["pos"])]
        for c in cols:
            assert r[c] == w[c], (r["file_path"], r["pos"], c, r[c], w[c])
    assert len({r["processed_at"] for r in rows}) <= 1


def test_checks_and_audit_match_python(spark, base):
    env = pyref.read_envelopes(_files(spark, base))
    with_recs = {p: i for p, i in env.items() if i["kind"] in ("envelope", "list")}
    contract = {r["file_path"]: r.asDict() for r in Q.check_contract(spark, base).collect()}
    assert set(contract) == {p for p, i in with_recs.items() if i["records"]}
    for p, r in contract.items():
        ks = pyref.keys_of(with_recs[p]["records"])
        miss = [f for f in pyref.REQUIRED if f not in ks]
        assert list(r["missing"]) == miss and r["ok"] == (not miss)
        assert r["error"] == (f"Missing required column: {miss[0]}" if miss else None)
    valid = {r["file_path"]: r.asDict() for r in Q.validate_batch(spark, base).collect()}
    assert set(valid) == set(with_recs)
    for p, r in valid.items():
        recs = with_recs[p]["records"] or []
        ks = pyref.keys_of(recs)
        miss = [] if not recs else [f for f in pyref.REQUIRED + pyref.CRITICAL if f not in ks]
        assert (r["records"], r["empty"], list(r["missing"]), r["valid"]) == (len(recs), not recs, miss, bool(recs) and not miss)
    audit = Q.null_audit(spark, base).collect()
    assert len(audit) == 6 * len(with_recs)
    for r in audit:
        recs = with_recs[r["file_path"]]["records"] or []
        assert r["records"] == len(recs)
        assert r["nulls"] == sum(1 for x in recs if x.get(r["field"]) is None)


def test_record_key_profile(spark, base):
    env = pyref.read_envelopes(_files(spark, base))
    recs = [(p, r) for p, i in env.items() if i["kind"] in ("envelope", "list") for r in (i["records"] or [])]
    got = {r["key_name"]: r for r in Q.record_key_profile(spark, base).collect()}
    keys = {k for _, r in recs for k in r}
    assert set(got) == keys
    for k in keys:
        g = got[k]
        assert g["records_with_key"] == sum(1 for _, r in recs if k in r)
        assert g["null_values"] == sum(1 for _, r in recs if k in r and r[k] is None)
        assert g["files"] == len({p for p, r in recs if k in r})
        assert g["records_total"] == len(recs)


def test_limit_keeps_declared_count(spark, sf1):
    parsed = parse_envelopes(spark.read.parquet(os.path.join(sf1, "envelope_files.parquet")))
    limited = records.limit_records(parsed, 3)
    per_file = limited.groupBy("file_path").agg(F.max("pos").alias("m"), F.count(F.lit(1)).alias("n")).collect()
    assert all(r["m"] <= 3 and r["n"] == r["m"] for r in per_file)
    with pytest.raises(ValueError):
        records.limit_records(parsed, 0)
    assert records.limit_records(parsed, None).count() == records.unnest_articles(parsed).count()


def test_stray_elements_become_null_records(spark):
    payload = '{"session_id": "s", "articles": [{"title": "a"}, "stray", 5, {"title": "b"}]}'
    parsed = parse_envelopes(spark.createDataFrame([("f", payload)], "file_path string, payload string"))
    row = parsed.select("n_records", "records").first()
    assert row["n_records"] == 4 and row["records"] == [{"title": "a"}, None, None, {"title": "b"}]

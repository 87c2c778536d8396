"""Raising forms of the contract checks, the key-union table and file scans."""

import json
import os
import tempfile

import pytest

from articleflow.operators import records
from articleflow.sources.envelopes import envelope_files_from_path, parse_envelopes


def _files(spark, payloads):
    return spark.createDataFrame([(f"f{i}.json", p) for i, p in enumerate(payloads)], "file_path string, payload string")


def test_records_to_table_union_of_keys(spark):
    # Made-up records: keys in other orders, a key holding null, an extra key.
    df = records.records_to_table(parse_envelopes(_files(spark, [
        '{"articles": [{"url": "a", "title": null}, {"title": "t", "tags": ["x"]}]}',
        '[{"url": "b", "author": "By Z"}]',
        '{"session_id": "s"}',
    ])))
    assert df.columns == ["file_path", "pos", "author", "tags", "title", "url"]
    got = sorted(tuple(r) for r in df.collect())
    assert got == [("f0.json", 1, None, None, None, "a"), ("f0.json", 2, None, '["x"]', "t", None), ("f1.json", 1, "By Z", None, None, "b")]
    empty = records.records_to_table(parse_envelopes(_files(spark, ['{"articles": []}'])))
    assert empty.count() == 0 and empty.columns == ["file_path", "pos"]


def test_records_to_table_takes_any_keys(spark):
    # Made-up records: keys named like the table's own columns, or differing only in case.
    rows = ['[{"pos": "p", "file_path": "f", "url": "a"}, {"url": "b", "URL": "c", "url_2": "d"}]', '[{"Url": "e"}]']
    df = records.records_to_table(parse_envelopes(_files(spark, rows)))
    path = f"{tempfile.mkdtemp()}/table"
    df.write.parquet(path)
    assert df.columns == ["file_path", "pos", "URL_3", "Url_4", "file_path_2", "pos_2", "url", "url_2"]
    got = {(r["file_path"], r["pos"]): tuple(r)[2:] for r in spark.read.parquet(path).collect()}
    assert got == {
        ("f0.json", 1): (None, None, "f", "p", "a", None), ("f0.json", 2): ("c", None, None, None, "b", "d"),
        ("f1.json", 1): (None, "e", None, None, None, None),
    }


def test_rare_keys_share_one_column(spark):
    # Made-up records keyed by an id: a column for each would never end.
    rows = [json.dumps([{"url": f"u{i}", "title": "t", f"id{i}": str(i)} for i in range(j, j + 50)]) for j in range(0, 500, 50)]
    df = records.records_to_table(parse_envelopes(_files(spark, rows)), max_columns=2)
    assert df.columns == ["file_path", "pos", "title", "url", "other_keys"]
    path = f"{tempfile.mkdtemp()}/table"
    df.write.parquet(path)
    back = spark.read.parquet(path).selectExpr("url", "variant_get(other_keys, '$.id7', 'string') AS id7", "to_json(other_keys) AS rest")
    got = {r["url"]: (r["id7"], r["rest"]) for r in back.collect()}
    assert got["u7"] == ("7", '{"id7":"7"}') and got["u499"] == (None, '{"id499":"499"}') and len(got) == 500


def test_the_longest_prefix_names_a_file_s_site(spark):
    sites = spark.createDataFrame(
        [(1, "news_", "News"), (2, "news_session_", "Sessions"), (4, "blog_", "Later"), (3, "blog_", "Blog"), (5, None, "None")],
        "site_id long, session_prefix string, source_name string",
    )
    names = ["a/b/news_session_latest.json", "news_20250101.json", "x/blog_1.json", "blog.json", "news_session_/other.json", ""]
    got = records.site_source(spark.createDataFrame([(n,) for n in names], "file_path string"), sites)
    assert {r["file_path"]: r["site_source"] for r in got.collect()} == dict(zip(names, ["Sessions", "News", "Blog", None, None, None]))
    assert records.site_source(got.drop("site_source"), sites.limit(0)).where("site_source IS NULL").count() == len(names)


def test_require_and_validate(spark):
    ok = spark.createDataFrame([("u", "t", "a")], "url string, title string, author string")
    assert records.require_columns(ok) is ok
    with pytest.raises(ValueError, match="Missing required column: author"):
        records.require_columns(ok.drop("author"))
    with pytest.raises(ValueError, match="Missing required column: url"):
        records.require_columns(ok.withColumnRenamed("url", "URL"))
    with pytest.raises(ValueError, match="empty"):
        records.validate_table(ok.limit(0), ("url",))
    with pytest.raises(ValueError, match=r"\['description', 'source'\]"):
        records.validate_table(ok, ("url", "description", "source"))
    with pytest.raises(ValueError, match="userId"):
        records.validate_table(ok)
    assert records.validate_table(ok, ("url", "title")) is True


def test_scan_whole_files_from_storage(spark):
    d = tempfile.mkdtemp(prefix="envelopes-")
    docs = {
        "s1.json": '{\n  "session_id": "crawl_session_20240101_120005",\n  "articles_count": 1,\n  "articles": [{"url": "u", "title": "Tide’s"}]\n}\n',
        "s2.json": '{"session_id": "x", "articles": [',
    }
    for name, text in docs.items():
        with open(os.path.join(d, name), "w", encoding="utf-8") as fh:
            fh.write(text)
    got = {os.path.basename(r["file_path"]): (r["kind"], r["n_records"]) for r in
           parse_envelopes(envelope_files_from_path(spark, d)).collect()}
    assert got == {"s1.json": ("envelope", 1), "s2.json": ("malformed", None)}
    with pytest.raises(Exception):
        envelope_files_from_path(spark, os.path.join(d, "missing")).collect()


def test_kinds_follow_a_strict_json_reading(spark):
    import json

    payloads = ['{"a":1} {"b":2}', '{"a":1}, {"b":2}', ' {"articles":[]} \n', "[1,2]  ", '{"x":', "42", "", '"text"',
                '{"articles": [{"url": "u"}], "articles_count": null}']

    def python_kind(p):
        try:
            d = json.loads(p)
        except ValueError:
            return "malformed"
        if isinstance(d, dict):
            return "envelope" if "articles" in d else "header_only"
        return "list" if isinstance(d, list) else "malformed"

    got = [r["kind"] for r in parse_envelopes(_files(spark, payloads)).orderBy("file_path").collect()]
    assert got == [python_kind(p) for p in payloads]

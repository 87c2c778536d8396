"""Brute-force checks of the remaining reports, including the error bounds
of the approximate ones."""

import math
import os
from collections import defaultdict

import pandas as pd
import pytest

from articleflow import queries as Q

from . import pyref


def _rows(spark, base, name):
    return [r.asDict() for r in spark.read.parquet(os.path.join(base, f"{name}.parquet")).collect()]


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_fill_defaults_and_absent_fields(spark, base):
    files, sites = _rows(spark, base, "envelope_files"), _rows(spark, base, "sites")
    env = pyref.read_envelopes(files)
    got = {(r["file_path"], r["pos"]): r for r in Q.fill_defaults(spark, base).collect()}
    n = 0
    for path, info in env.items():
        if info["kind"] not in ("envelope", "list") or not info["records"]:
            continue
        name = path.rsplit("/", 1)[-1]
        src = next((s["source_name"] for s in sites if name.startswith(s["session_prefix"])), None)
        ks = pyref.keys_of(info["records"])
        absent = [f for f in ("url", "title", "author", "description", "source") if f not in ks]
        for i, rec in enumerate(info["records"], start=1):
            n += 1
            g = got[(path, i)]
            for f in ("url", "title", "author", "description"):
                v = pyref.as_text(rec.get(f))
                assert g[f] == (v if v is not None or f not in ks else "")
            v = pyref.as_text(rec.get("source"))
            assert g["source"] == (v if v is not None or "source" not in ks else src)
            assert g["scraped_at"] == pyref.as_text(rec.get("scraped_at"))
            assert list(g["absent_fields"]) == absent
    assert n == len(got)


def test_author_style_report(spark, base):
    env = pyref.read_envelopes(_rows(spark, base, "envelope_files"))
    want = defaultdict(lambda: [0, 0, 0, 0, 0])
    for info in env.values():
        for rec in (info["records"] or []) if info["kind"] in ("envelope", "list") else []:
            a, s = pyref.as_text(rec.get("author")), pyref.as_text(rec.get("source"))
            w = want[s]
            w[0] += 1
            if a == "By Unknown":
                w[1] += 1
            elif a is not None and a.startswith("By "):
                w[2] += 1
            elif a is not None and len(a) > 2 and a.startswith("By") and not a[2].isspace():
                w[3] += 1
            else:
                w[4] += 1
    got = {r["source"]: [r["records"], r["unknown"], r["spaced"], r["unspaced"], r["other"]] for r in Q.author_style_report(spark, base).collect()}
    assert got == dict(want)


def test_title_metrics_and_quantiles(spark, base):
    rows = pyref.load_rows(_rows(spark, base, "envelope_files"), _rows(spark, base, "sites"))
    by_src = defaultdict(list)
    for r in rows.values():
        by_src[r["source"]].append(r)
    got = {r["source"]: r for r in Q.title_metrics_by_source(spark, base).collect()}
    assert set(got) == set(by_src)
    for s, rs in by_src.items():
        g = got[s]
        assert g["rows"] == len(rs)
        assert math.isclose(g["avg_title_length"], sum(r["title_length"] for r in rs) / len(rs))
        assert math.isclose(g["avg_title_word_count"], sum(r["title_word_count"] for r in rs) / len(rs))
        assert g["max_title_length"] == max(r["title_length"] for r in rs)
        assert g["non_ascii_titles"] == sum(1 for r in rs if any(ord(c) > 127 for c in r["title"]))
    q = {r["source"]: r for r in Q.approx_title_length_quantiles(spark, base).collect()}
    for s, rs in by_src.items():
        vals = sorted(r["title_length"] for r in rs)
        n = len(vals)
        assert q[s]["n"] == n
        for p, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            k = math.ceil(p * n)
            lo, hi = k - 0.01 * n, k + 0.01 * n
            v = q[s][col]
            first = vals.index(v) + 1
            last = n - vals[::-1].index(v)
            assert first <= hi and last >= lo, (s, col, v)


def test_approximate_warehouse_counts(spark, base):
    wh = pd.read_parquet(os.path.join(base, "warehouse_articles.parquet"))
    wh["canon"] = wh["url"].str.split("#").str[0]
    got = {r["source"]: r for r in Q.approx_distinct_stories(spark, base).collect()}
    for s, g in wh.groupby("source", dropna=False):
        exact = g["canon"].nunique()
        r = got[None if pd.isna(s) else s]
        assert r["exact_rows"] == len(g)
        assert abs(r["approx_stories"] - exact) <= 0.05 * exact
    named = wh[~wh["author"].isin(["By Unknown", ""])]
    share = named.groupby("author").size() / len(named)
    got = {r["author"]: r["approx_share"] for r in Q.approx_top_authors(spark, base).collect()}
    assert set(share[share >= 0.01].index) <= set(got)
    assert all(share[a] >= 0.008 and abs(share[a] - v) <= 0.002 for a, v in got.items())


def test_load_reconciliation(spark, base):
    env = pyref.read_envelopes(_rows(spark, base, "envelope_files"))
    wh = _rows(spark, base, "warehouse_articles")
    files, urls = defaultdict(int), defaultdict(set)
    for info in env.values():
        if info["kind"] == "envelope" and info["session_id"] is not None:
            files[info["session_id"]] += 1
            urls[info["session_id"]] |= {pyref.as_text(r.get("url")) for r in info["records"] or []} - {None}
    whu = defaultdict(set)
    for r in wh:
        if r["session_id"] is not None:
            whu[r["session_id"]].add(r["url"])
    got = {r["session_id"]: r for r in Q.load_reconciliation(spark, base).collect()}
    assert set(got) == set(files)
    for s in files:
        missing = len(urls[s] - whu[s])
        state = "not_loaded" if not whu[s] else ("partial" if missing else "loaded")
        g = got[s]
        assert (g["files"], g["file_urls"], g["warehouse_urls"], g["missing_urls"], g["state"]) == (
            files[s], len(urls[s]), len(whu[s]), missing, state)


def test_pack_envelopes(spark, base):
    wh = [r for r in _rows(spark, base, "warehouse_articles") if r["session_id"] is not None]
    by = defaultdict(list)
    for r in wh:
        by[r["session_id"]].append(r)
    got = {r["session_id"]: r for r in Q.pack_envelopes(spark, base).collect()}
    assert set(got) == set(by)
    for s, rs in by.items():
        rs.sort(key=lambda r: (r["scraped_at"] is None, r["scraped_at"] or "", r["url"], r["title"], r["author"], r["description"], r["source"]))
        g = got[s]
        stamps = [r["timestamp"] for r in rs if r["timestamp"] is not None]
        assert g["timestamp"] == (min(stamps) if stamps else None)
        assert g["articles_count"] == len(rs)
        assert [a.asDict() for a in g["articles"]] == [{f: r[f] for f in pyref.FIELDS} for r in rs]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_links_derived_reports(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    links, envs = pyref.crawl_pipeline(*(_rows(spark, base, n) for n in ("listing_html", "story_html", "crawls", "sites")))
    crawls = {r["crawl_id"]: r for r in _rows(spark, base, "crawls")}
    story = {r["fetch_id"]: r for r in _rows(spark, base, "story_html")}
    linked = {(cid, pyref.canonical(k[0])) for cid, ks in links.items() for k in ks}
    want = {f["fetch_id"] for f in story.values() if f["crawl_id"] is not None and (f["crawl_id"], pyref.canonical(f["url"])) not in linked}
    assert {r["fetch_id"] for r in Q.orphan_story_fetches(spark, base).collect()} == want
    seen = defaultdict(lambda: {"t": [], "c": set(), "h": set(), "p": []})
    for cid, ks in links.items():
        for pos, k in enumerate(ks, start=1):
            s = seen[pyref.canonical(k[0])]
            s["t"].append(crawls[cid]["started_at"])
            s["c"].add(cid)
            s["p"].append(pos)
            if k[2] == 0:
                s["h"].add(cid)
    got = {r["canonical_url"]: (r["first_seen"], r["last_seen"], r["crawls"], r["home_crawls"], r["best_pos"])
           for r in Q.story_first_last_seen(spark, base).collect()}
    assert got == {u: (min(s["t"]), max(s["t"]), len(s["c"]), len(s["h"]), min(s["p"])) for u, s in seen.items()}
    enriched = {(r["crawl_id"], r["pos"]): r for r in Q.enrich_links(spark, base).collect()}
    for cid, env in envs.items():
        for pos, art in enumerate(env["articles"][: crawls[cid]["max_fetch"]], start=1):
            r = enriched[(cid, pos)]
            assert (r["url"], r["author"], r["description"], r["fetch_id"]) == (art["url"], art["author"], art["description"], art["fetch_id"])


def test_quarantine_job_copies_rejected_files(spark, sf1):
    got = sorted(tuple(map(str, r)) for r in Q.quarantine_bad_envelopes(spark, sf1).collect())
    want = sorted(tuple(map(str, r)) for r in Q.quarantine_report(spark, sf1).collect())
    assert got == want and got

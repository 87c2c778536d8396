"""Crawl pages to envelopes, against a plain per-crawl loop."""

import os

import pytest

from articleflow import queries as Q
from articleflow.functions.html import page_anchors, page_metas

from . import pyref


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def crawl_case(request, spark, data_root):
    base = os.path.join(data_root, request.param)

    def rows(name):
        return [r.asDict() for r in spark.read.parquet(os.path.join(base, f"{name}.parquet")).collect()]

    links, envs = pyref.crawl_pipeline(rows("listing_html"), rows("story_html"), rows("crawls"), rows("sites"))
    return base, links, envs


def test_crawl_links_match_loop(spark, crawl_case):
    base, links, _ = crawl_case
    got = {}
    for r in Q.crawl_links(spark, base).collect():
        got.setdefault(r["crawl_id"], []).append(r)
    for cid, kept in links.items():
        rows = sorted(got.get(cid, []), key=lambda r: r["pos"])
        assert [r["pos"] for r in rows] == list(range(1, len(kept) + 1))
        assert [(r["url"], r["title"], r["page_rank"], r["selector_rank"], r["dom_pos"]) for r in rows] == kept


def test_envelopes_match_loop(spark, crawl_case):
    base, _, envs = crawl_case
    got = {r["crawl_id"]: r for r in Q.crawl_to_envelopes(spark, base).collect()}
    assert set(got) == set(envs)
    for cid, want in envs.items():
        g = got[cid]
        assert g["session_id"] == want["session_id"]
        assert g["timestamp"] == want["timestamp"]
        assert g["articles_count"] == len(want["articles"])
        assert [a.asDict() for a in g["articles"]] == [
            {k: v for k, v in a.items() if k != "fetch_id"} for a in want["articles"]
        ]


def test_yield_laws_and_coverage(spark, crawl_case):
    base, _, envs = crawl_case
    for r in Q.crawl_yield_report(spark, base).collect():
        assert r["enriched"] + r["placeholders"] == r["articles"]
        assert r["articles"] <= r["links"] <= r["candidates"] <= r["anchors"]
        assert r["articles"] == len(envs[r["crawl_id"]]["articles"])
    for r in Q.author_coverage(spark, base).collect():
        arts = envs[r["crawl_id"]]["articles"]
        assert r["known_authors"] == sum(1 for a in arts if a["author"] != "By Unknown")


def test_backfill_and_fallback(spark, crawl_case):
    base, links, _ = crawl_case
    crawls = {r["crawl_id"]: r for r in spark.read.parquet(os.path.join(base, "crawls.parquet")).collect()}
    back = Q.backfill_links(spark, base).collect()
    for r in back:
        c = crawls[r["crawl_id"]]
        assert c["max_fetch"] < r["pos"] <= c["min_articles"]
        assert (r["author"], r["description"]) == ("By Unknown", "")
    for r in Q.fallback_usage(spark, base).collect():
        kept = links[r["crawl_id"]]
        assert r["total_links"] == len(kept)
        assert r["home_links"] == sum(1 for k in kept if k[2] == 0)
        assert r["needed"] == (r["home_links"] < r["min_articles"])


def test_anchor_reader_edge_cases():
    # A made-up listing page with the anchor forms stored pages use.
    html = (
        '<a href="/story/a/">Read</a>'
        '<a class="x summary-item__href" href="/story/b/#frag"> <span>Tide &amp; Time</span>\n  here </a>'
        '<a DATA-TESTID="SummaryItemWrapper" href="https://other.example/?u=news.example/story/z"><img alt="no"></a>'
        '<a data-testid="summaryitemwrapper" href="/about">About us</a>'
        '<a>no href</a>'
    )
    got = page_anchors(html, "https://news.example/")
    assert [(a[0], a[1]) for a in got] == [(1, 3), (2, 2), (3, 1), (4, None), (5, None)]
    assert got[1][3] == "https://news.example/story/b/#frag"
    assert got[1][4] == "Tide & Time here"
    assert got[2][4] == ""
    assert got[4][2] is None and got[4][3] is None


def test_meta_rules():
    # Made-up article heads covering the author-tag variants.
    cases = {
        '<meta name="author" content=" Ann Lee ">': ("By Ann Lee", ""),
        '<meta property="article:author" content="Bo">': ("By Bo", ""),
        '<meta name="author" content=""><meta property="article:author" content="X">': ("By Unknown", ""),
        '<meta content="Cy &amp; Di" name="author">': ("By Cy & Di", ""),
        '<meta name="author" content="  ">': ("By ", ""),
        '<meta name="description" content=" x "><meta property="og:description" content="y">': ("By Unknown", " x "),
        "": ("By Unknown", ""),
    }
    for head, want in cases.items():
        assert pyref.page_meta(page_metas(f"<html><head>{head}</head></html>")) == want


def test_extract_anchors_match_reader(spark, crawl_case):
    base, _, _ = crawl_case
    pages = {}
    for r in spark.read.parquet(os.path.join(base, "listing_html.parquet")).collect():
        if r["html"] is not None:
            pages[(r["crawl_id"], r["page_rank"])] = r
    want = {
        (cid, rank, a[0]): a[1:]
        for (cid, rank), r in pages.items()
        for a in page_anchors(r["html"], r["page_url"])
    }
    got = {(r["crawl_id"], r["page_rank"], r["dom_pos"]): (r["selector_rank"], r["href"], r["url"], r["text"])
           for r in Q.extract_anchors(spark, base).collect()}
    assert got == want

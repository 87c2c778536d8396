"""Fetch-log reports against pandas computations over the same rows."""

import datetime as dt
import math
import os
import random

import pandas as pd
import pytest

from articleflow import queries as Q
from articleflow.functions.html import page_metas
from articleflow.operators import fetches


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def story(request, spark, data_root):
    base = os.path.join(data_root, request.param)
    pdf = spark.read.parquet(os.path.join(base, "story_html.parquet")).toPandas()
    return base, pdf.drop_duplicates("fetch_id").reset_index(drop=True)


def _host(url):
    from urllib.parse import urlsplit

    return (urlsplit(url).hostname or "").lower() or None


def _delay(r):
    return (r["stored_at"] - r["fetched_at"]) / pd.Timedelta(microseconds=1) / 1e6


def test_failure_report(spark, story):
    base, df = story

    def outcome(r):
        s = r["status"]
        if pd.isna(s):
            return "timeout"
        if s == 200 and r["html"] is not None:
            return "ok"
        if s == 404:
            return "not_found"
        if 500 <= s <= 599:
            return "server_error"
        return "other"

    want = df.assign(host=df["url"].map(_host), outcome=df.apply(outcome, axis=1)).groupby(["host", "outcome"]).size()
    got = {(r["host"], r["outcome"]): r["fetches"] for r in Q.fetch_failure_report(spark, base).collect()}
    assert got == {k: int(v) for k, v in want.items()}


def test_late_and_daily_reports(spark, story):
    base, df = story
    df = df.assign(host=df["url"].map(_host), day=df["fetched_at"].dt.date, delay=df.apply(_delay, axis=1))
    got = {(r["host"], r["day"]): r for r in Q.late_fetch_report(spark, base).collect()}
    want = df.groupby(["host", "day"])
    assert len(got) == want.ngroups
    for (h, d), g in want:
        r = got[(h, d)]
        assert r["fetches"] == len(g) and r["late"] == int((g["delay"] > 3600).sum())
        assert math.isclose(r["max_delay_seconds"], g["delay"].max(), abs_tol=1e-6)
    df = df.assign(canon=df["url"].str.split("#").str[0], ok=(df["status"] == 200) & df["html"].notna())
    daily = {(r["canonical_url"], r["day"]): r for r in Q.url_fetch_daily(spark, base).collect()}
    grouped = df.groupby(["canon", "day"])
    assert len(daily) == grouped.ngroups
    for (c, d), g in grouped:
        r = daily[(c, d)]
        assert (r["fetches"], r["ok_fetches"], r["crawl_fetches"]) == (len(g), int(g["ok"].sum()), int(g["crawl_id"].notna().sum()))


def test_page_change_count(spark, story):
    base, df = story
    ok = df[(df["status"] == 200) & df["html"].notna()].copy()
    ok["canon"] = ok["url"].str.split("#").str[0]
    got = {r["canonical_url"]: r for r in Q.page_change_count(spark, base).collect()}
    assert set(got) == set(ok["canon"])
    for c, g in ok.groupby("canon"):
        g = g.sort_values(["fetched_at", "fetch_id"])
        bodies = list(g["html"])
        changes = sum(1 for a, b in zip(bodies, bodies[1:]) if a != b)
        r = got[c]
        assert (r["ok_fetches"], r["distinct_bodies"], r["changes"]) == (len(g), len(set(bodies)), changes)
        assert r["distinct_bodies"] - 1 <= r["changes"] <= r["ok_fetches"] - 1


def test_delay_quantiles_within_rank_tolerance(spark, story):
    base, df = story
    df = df.assign(host=df["url"].map(_host), delay=df.apply(_delay, axis=1))
    got = {r["host"]: r for r in Q.approx_fetch_delay_quantiles(spark, base).collect()}
    for h, g in df.groupby("host"):
        vals = sorted(g["delay"])
        n = len(vals)
        assert got[h]["n"] == n
        for q, col in ((0.5, "p50_seconds"), (0.95, "p95_seconds"), (0.99, "p99_seconds")):
            k = math.ceil(q * n)
            lo, hi = max(1, math.floor(k - 0.01 * n)), min(n, math.ceil(k + 0.01 * n))
            assert vals[lo - 1] - 1e-6 <= got[h][col] <= vals[hi - 1] + 1e-6


def test_latest_page_per_url(spark, story):
    base, df = story
    meta = fetches.page_metadata(spark.read.parquet(os.path.join(base, "story_html.parquet"))).toPandas()
    meta["canon"] = meta["url"].str.split("#").str[0]
    best = meta.sort_values(["fetched_at", "fetch_id"]).groupby("canon").tail(1).set_index("canon")
    got = {r["canonical_url"]: r for r in Q.latest_page_per_url(spark, base).collect()}
    assert set(got) == set(best.index)
    for c, r in got.items():
        assert r["fetch_id"] == best.loc[c, "fetch_id"] and r["author"] == best.loc[c, "author"]
    streamed = {r["canonical_url"]: r["fetch_id"] for r in Q.stream_latest_pages(spark, base).collect()}
    assert streamed == {c: r["fetch_id"] for c, r in got.items()}


def test_page_metadata_on_made_up_pages(spark):
    # Made-up fetch records: author-tag variants, a failed fetch and a repeated delivery.
    t = dt.datetime(2025, 1, 1, 12, 0, 0)
    pages = [
        (1, "https://n.example/story/a", '<head><meta name="author" content=" Ann "></head>', 200),
        (2, "https://n.example/story/b", '<meta name="author" content=""><meta property="article:author" content="X">', 200),
        (3, "https://n.example/story/c", '<meta property="article:author" content="Bo"><meta name="description" content=" d ">', 200),
        (4, "https://n.example/story/d", None, 200),
        (5, "https://n.example/story/e", "<p>gone</p>", 404),
        (1, "https://n.example/story/a", '<head><meta name="author" content=" Ann "></head>', 200),
    ]
    df = spark.createDataFrame(
        [(i, u, None, t, t, s, h) for i, u, h, s in pages],
        "fetch_id long, url string, crawl_id long, fetched_at timestamp_ntz, stored_at timestamp_ntz, status int, html string",
    )
    got = {r["fetch_id"]: (r["author"], r["description"]) for r in fetches.page_metadata(df).collect()}
    assert got == {1: ("By Ann", ""), 2: ("By Unknown", ""), 3: ("By Bo", " d ")}


# Made-up tags with careless markup: stray quotes, apostrophes, "=" in odd places, spaces around it.
CARELESS = [
    "<meta name=description content=Don't>",
    """<meta name="description" content="a 5" tall man">""",
    """<meta name='author' content="Ann O'Neil" ">""",
    """<meta name = "author"  content = 'B > C'>""",
    """<meta content="x" name=author'>""",
    """<meta name=author content==x>""",
    """<meta name=author content= "y">""",
    "<p title=it's>", '<a href="x>y" b">', "<br/>", "<i x = >", "text ' and \"", "<!-- it's -->", "<script a='>'>'<meta name=author>'</script >",
]


def test_tags_with_stray_quotes_read_like_the_whole_page(spark):
    pages = CARELESS + ["".join(random.Random(i).choices(CARELESS, k=6)) for i in range(300)]
    df = spark.createDataFrame(list(enumerate(pages)), "i int, html string")
    cut = {r["i"]: r["m"] for r in df.select("i", fetches.meta_markup("html").alias("m")).collect()}
    for i, html in enumerate(pages):
        assert page_metas(cut[i]) == page_metas(html), html
    assert page_metas(cut[0]) == [("description", None, "Don't")] and page_metas(cut[1])[0][2] == "a 5"

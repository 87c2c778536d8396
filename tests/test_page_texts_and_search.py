"""Texts of pages and stories, salvaged files and withdrawn stories, against plain Python.

Texts, pages and broken files written out here are made up for the tests.
"""

import datetime as dt
import json
import math
import os
import re
from collections import Counter, defaultdict

import pytest

from articleflow import queries as Q
from articleflow.functions.html import page_texts
from articleflow.operators import page_texts as texts
from articleflow.operators import records, stories
from articleflow.sources.envelopes import complete_part, parse_envelopes

T0 = dt.datetime(2025, 3, 1)


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def table(spark, base, name):
    return spark.read.parquet(os.path.join(base, f"{name}.parquet")).collect()


def canon(url):
    return url.split("#")[0]


def when(text):
    try:
        return dt.datetime.fromisoformat(text) if text else None
    except ValueError:
        return None


def test_texts_of_careless_pages():
    page = """<h1>Site</h1><p>menu<article class=a><h1> A &amp; B <i>c</i></h1><p>one<br>two<p>three <b>x</b></div> tail<p> </p>
        <div><p>four</div>out<article><p>inner</p></article><h1>later</h1></article><p>after</p>"""
    assert page_texts(page, article=True) == ("A & B c", ["onetwo", "three x", "four", "inner"])
    assert page_texts(page) == ("Site", ["menu", "onetwo", "three x", "four", "inner", "after"])
    assert page_texts("<p>x", article=True) is None and page_texts("<article><p>x", article=True) == ("", ["x"])
    assert page_texts("") == ("", []) and page_texts(None) is None


def test_revisions_are_the_edits_between_polls(spark, base):
    pages = defaultdict(list)
    for r in table(spark, base, "page_polls"):
        found = page_texts(r["html"], article=True) if r["status"] == 200 and r["html"] is not None else None
        if found:
            pages[canon(r["url"])].append((r["polled_at"], r["poll_id"], *found))
    want = {}
    for url, polls in pages.items():
        polls.sort()
        for (_, before, old_head, old), (at, poll, head, new) in zip(polls, polls[1:]):
            if (head, new) != (old_head, old):
                more, less = (sorted((Counter(a) - Counter(b)).elements()) for a, b in ((new, old), (old, new)))
                want[poll] = (poll, url, at, before, old_head, head, more, less)
    got = Q.article_revisions(spark, base).collect()
    assert len(got) == len(want) > 0 and {r["poll_id"]: tuple(r) for r in got} == want


def test_bodies_are_those_of_the_last_page_before(spark, base):
    pages = defaultdict(set)
    for r in table(spark, base, "story_html"):
        if r["status"] == 200 and r["html"] is not None:
            pages[canon(r["url"])].add((r["fetched_at"], r["fetch_id"], r["html"]))
    want = Counter()
    for r in table(spark, base, "warehouse_articles"):
        at = when(r["scraped_at"])
        best = max((p for p in pages[canon(r["url"])] if at and p[0] <= at), default=None)
        body = "\n".join(page_texts(best[2])[1]) if best else None
        want[(*r, *((best[1], body, len(body), len(body.split())) if best else (None,) * 4))] += 1
    assert Counter(map(tuple, Q.attach_article_bodies(spark, base).collect())) == want
    assert any(row[-4] is not None for row in want)


def test_catalogue_takes_the_newest_usable_values(spark, base):
    parts = [Q.crawl_pages_to_warehouse(spark, base), Q.transformed_articles(spark, base), spark.read.parquet(f"{base}/warehouse_articles.parquet")]
    rows = defaultdict(list)
    for i, part in enumerate(parts):
        for r in part.select("url", "title", "author", "description", "scraped_at").collect():
            if canon(r["url"] or ""):
                rows[canon(r["url"])].append((i, r["title"], r["author"], r["description"], when(r["scraped_at"])))
    usable = [lambda t: bool(t and t.strip()), lambda a: bool(a and a.strip() and a != "By Unknown" and not re.fullmatch(r"By\s*", a))]
    want = {}
    for url, own in rows.items():
        best = []
        for k, ok, none in ((1, usable[0], ""), (2, usable[1], "By Unknown"), (3, usable[0], "")):
            held = [(-(r[4] - dt.datetime(1, 1, 1)).total_seconds() if r[4] else math.inf, r[k]) for r in own if ok(r[k])]
            best.append(min(held)[1] if held else none)
        times = [r[4] for r in own if r[4]]
        want[url] = (url, *best, min(times, default=None), max(times, default=None), *[any(r[0] == i for r in own) for i in range(3)])
    got = stories.story_catalogue(*parts).collect()
    assert len(got) == len(want) and {r["canonical_url"]: tuple(r) for r in got} == want


def test_broken_files_give_their_complete_records():
    whole = '{"session_id": "s", "articles_count": 2, "articles": [{"url": "a", "x": [1, {"y": null}]}, 7, {"url": "b"}], "timestamp": "t"}'
    records_upto = [whole.index(end) + len(end) for end in ("null}]}", " 7", '"b"}')]
    for cut in range(len(whole) + 1):
        header, found = complete_part(whole[:cut])
        assert len([r for r in found if isinstance(r, dict)]) == (cut >= records_upto[0]) + (cut >= records_upto[2]), cut
        assert header.get("session_id") == ("s" if cut >= whole.index('"s"') + 3 else None)
        assert ("timestamp" in header) == (cut >= len(whole) - 1)
    assert complete_part('[{"a": 1} {"a": 2}]')[1] == [{"a": 1}] and complete_part('[{"a": 1}, {"a": NaN}]')[1] == [{"a": 1}]
    assert complete_part("[]x") == ({}, []) == complete_part("") == complete_part("x{}") and complete_part("{} []") == ({}, [])


def test_salvage_covers_exactly_the_rejected_files(spark, base):
    files = {r["file_path"]: r["payload"] for r in table(spark, base, "envelope_files")}
    reasons = {r["file_path"]: r["reason"] for r in Q.quarantine_report(spark, base).collect()}
    want = {(f, i) for f in reasons for i, r in enumerate(complete_part(files[f])[1], 1) if isinstance(r, dict)}
    got = Q.salvage_rejected_envelopes(spark, base).collect()
    assert len(got) == len(want) and {(r["file_path"], r["pos"]) for r in got} == want
    assert all(r["reason"] == reasons[r["file_path"]] and None not in (r["url"], r["title"], r["author"], r["description"]) for r in got)


def test_salvage_finds_fields_in_any_case(spark):
    rows = [("a/news_1.json", '[{"URL": "u", "Title": "t", "title": null, "AUTHOR": "x"}, null, {"url": "v", "URL": "w", "scraped_at": "s", "source": ""}'),
            ("a/news_2.json", json.dumps([{f: "x" for f in ("url", "title", "author", "description", "scraped_at", "source")}]))]
    sites = spark.createDataFrame([(1, "news_", "News")], "site_id long, session_prefix string, source_name string")
    parsed = parse_envelopes(spark.createDataFrame(rows, "file_path string, payload string"))
    got = sorted(tuple(r)[1:9] for r in records.salvage_articles(parsed, sites).collect())
    assert got == [(1, "malformed", "u", "", "x", "", None, "News"), (3, "malformed", "v", "", "", "", "s", "")]


def words(text):
    return re.findall(r"[^\W_]+", text.lower())


def test_search_index_weights(spark, base):
    held = {r["canonical_url"]: (Counter(words(r["title"])), Counter(words(r["description"]))) for r in Q.latest_story_version(spark, base).collect()}
    size = {u: t.total() + d.total() for u, (t, d) in held.items()}
    mean, n = sum(size.values()) / len(size), Counter(w for t, d in held.values() for w in t | d)
    got = {(r["word"], r["canonical_url"]): tuple(r)[2:] for r in Q.story_search_index(spark, base).collect()}
    assert len(got) == sum(n.values())
    for (word, url), (in_title, in_text, weight) in got.items():
        t = in_title + in_text
        assert (in_title, in_text) == (held[url][0][word], held[url][1][word])
        rare = math.log(1 + (len(held) - n[word] + 0.5) / (n[word] + 0.5))
        assert weight == pytest.approx(rare * 2.2 * t / (t + 1.2 * (0.25 + 0.75 * size[url] / mean)))


def test_trends_compare_with_the_four_weeks_before(spark, base):
    seen = defaultdict(lambda: defaultdict(set))
    for r in table(spark, base, "warehouse_articles"):
        if at := when(r["scraped_at"]):
            week = at.date() - dt.timedelta(days=at.weekday())
            for w in {None, *words(r["title"])}:
                seen[week][w].add(canon(r["url"]))
    want = []
    for week, own in seen.items():
        past = [seen[p] for k in range(1, 5) if (p := week - dt.timedelta(weeks=k)) in seen]
        before = {w: sum(len(p.get(w, ())) for p in past) for w in own}
        rise = {w: len(s) * before[None] - before[w] * len(own[None]) for w, s in own.items() if w}
        top = sorted((-x, w) for w, x in rise.items() if x > 0)[:20]
        want += [(week, i, w, len(own[w]), len(own[None]), before[w], before[None]) for i, (_, w) in enumerate(top, 1)]
    assert sorted(map(tuple, Q.weekly_trending_words(spark, base).collect())) == sorted(want) and want

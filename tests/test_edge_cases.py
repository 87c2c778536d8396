"""Edge cases of link selection, backfill, defaults and checks on small
made-up pages and envelopes (all URLs, names and texts are invented)."""

import datetime as dt

from pyspark.sql import functions as F

from articleflow.operators import crawl, records
from articleflow.sources.envelopes import parse_envelopes

T0 = dt.datetime(2025, 1, 1, 8, 0, 0)
SITE = [(1, "news.example/story/", "News.example")]


def _info(spark, min_articles=50, max_fetch=55):
    crawls = spark.createDataFrame(
        [(10, 1, "news_session_20250101_080000", T0, T0 + dt.timedelta(minutes=5), min_articles, max_fetch)],
        "crawl_id long, site_id long, session_id string, started_at timestamp_ntz, finished_at timestamp_ntz, "
        "min_articles int, max_fetch int",
    )
    sites = spark.createDataFrame(SITE, "site_id long, url_marker string, source_name string")
    return crawls, sites, crawl.crawl_info(crawls, sites)


def _listing(spark, home, fallback=None):
    rows = [(10, 0, "https://news.example/", T0, home)]
    if fallback is not None:
        rows.append((10, 1, "https://news.example/category/story/", T0, fallback))
    return spark.createDataFrame(rows, "crawl_id long, page_rank int, page_url string, fetched_at timestamp_ntz, html string")


def _links(spark, listing, info):
    return [tuple(r) for r in crawl.crawl_links(crawl.extract_anchors(listing), info).orderBy("pos").collect()]


def test_filters_titles_and_first_wins(spark):
    _, _, info = _info(spark)
    long_title = "x" * 199 + " " + "y" * 50
    html = (
        '<a href="/story/five/">12345</a>'
        '<a href="/story/six/">123456</a>'
        '<a href="https://other.example/?u=news.example/story/x">Shared elsewhere</a>'
        f'<a href="/story/long/">{long_title}</a>'
        '<a class="summary-item__href" href="/story/img/"><img src="a.jpg"></a>'
        '<a href="/story/img/">Image then text</a>'
        '<a href="/story/late/">Story path first</a>'
        '<a href="/story/frag/">Fragment twin one</a>'
        '<a href="/story/frag/#x">Fragment twin two</a>'
        '<a data-testid="SummaryItemWrapper" href="/story/late/">Card wins late</a>'
    )
    got = _links(spark, _listing(spark, html), info)
    urls = [r[2] for r in got]
    assert "https://news.example/story/five/" not in urls
    assert urls[0] == "https://news.example/story/late/" and got[0][3] == "Card wins late"
    assert "https://news.example/story/six/" in urls
    assert "https://other.example/?u=news.example/story/x" in urls
    titles = {r[2]: r[3] for r in got}
    assert titles["https://news.example/story/long/"] == ("x" * 199 + " ")
    assert titles["https://news.example/story/img/"] == "Image then text"
    assert "https://news.example/story/frag/" in urls and "https://news.example/story/frag/#x" in urls


def _many(prefix, n):
    return "".join(f'<a href="/story/{prefix}-{i}/">Headline number {i}</a>' for i in range(n))


def test_fallback_boundary(spark):
    _, _, info = _info(spark, min_articles=50)
    fb = _many("fb", 10)
    short = _links(spark, _listing(spark, _many("h", 49), fb), info)
    assert len(short) == 59 and {r[4] for r in short} == {0, 1}
    full = _links(spark, _listing(spark, _many("h", 50), fb), info)
    assert len(full) == 50 and {r[4] for r in full} == {0}


def test_first_links_and_placeholders(spark):
    story = spark.createDataFrame(
        [], "fetch_id long, url string, crawl_id long, fetched_at timestamp_ntz, stored_at timestamp_ntz, status int, html string"
    )
    crawls, sites, _ = _info(spark)
    env = crawl.crawl_envelopes(_listing(spark, _many("h", 70)), story, crawls, sites).first()
    assert env["articles_count"] == 55
    crawls, sites, _ = _info(spark, min_articles=60)
    env = crawl.crawl_envelopes(_listing(spark, _many("h", 70)), story, crawls, sites).first()
    assert env["articles_count"] == 60
    assert all(a["author"] == "By Unknown" and a["description"] == "" for a in env["articles"])
    assert env["articles"][0]["scraped_at"] == "2025-01-01T08:00:00"
    assert env["timestamp"] == "2025-01-01T08:05:00"


def _parsed(spark, *payloads):
    rows = [(f"news_session_20250101_08000{i}_{i}.json", p) for i, p in enumerate(payloads)]
    return parse_envelopes(spark.createDataFrame(rows, "file_path string, payload string"))


def test_defaults_never_add_fields(spark):
    sites = spark.createDataFrame([("news_session_", "News.example")], "session_prefix string, source_name string")
    parsed = _parsed(
        spark,
        '{"articles": [{"url": "u1", "title": "t", "author": "a", "source": null}, {"url": "u2", "title": "t", "author": "a", "source": ""}]}',
        '{"articles": [{"url": "u3", "title": null, "author": "a"}]}',
    )
    parsed = records.site_source(parsed.withColumn("keys", records.file_keys()), sites)
    rows = {r["url"]: r for r in records.fill_defaults(records.unnest_articles(parsed, keep=("keys", "site_source"))).collect()}
    assert rows["u1"]["source"] == "News.example" and rows["u2"]["source"] == ""
    assert rows["u3"]["source"] is None and rows["u3"]["title"] == ""
    assert rows["u3"]["description"] is None and list(rows["u3"]["absent_fields"]) == ["description", "source"]


def test_contract_and_validation_keys(spark):
    parsed = _parsed(
        spark,
        '{"articles": [{"url": "u", "title": "t"}]}',
        '{"articles": [{"url": "u", "title": "t"}, {"author": null}]}',
        '{"articles": [{"url": "u", "title": "t", "author": "a", "scraped_at": "x", "source": "s"}]}',
        '{"articles": []}',
    )
    contract = {r["file_path"][-6:]: (r["ok"], list(r["missing"])) for r in records.check_contract(parsed).collect()}
    assert contract == {"0.json": (False, ["author"]), "1.json": (True, []), "2.json": (True, [])}
    valid = {r["file_path"][-6:]: (r["empty"], list(r["missing"]), r["valid"]) for r in records.validate_batch(parsed).collect()}
    assert valid["2.json"] == (False, ["description"], False)
    assert valid["3.json"] == (True, [], False)
    reasons = {r["file_path"][-6:]: r["reason"] for r in records.quarantine_report(parsed).collect()}
    assert reasons == {"0.json": "missing_required", "1.json": "missing_critical", "2.json": "missing_critical", "3.json": "empty"}
    assert records.transform_articles(parsed, spark.createDataFrame([], "session_prefix string, source_name string")).where(
        F.col("file_path").endswith("3.json")).count() == 0

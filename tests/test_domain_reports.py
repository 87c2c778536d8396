"""Domain reports against pandas, and the title history maintained by merge."""

import os
import re

import pandas as pd
from pyspark.sql import functions as F

from articleflow import queries as Q
from articleflow.operators import warehouse

WS = r"[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"


def test_author_alias_candidates(spark, sf1):
    wh = pd.read_parquet(os.path.join(sf1, "warehouse_articles.parquet"))
    wh = wh[~wh["author"].isin(["By Unknown", ""])]
    names = wh["author"].map(lambda a: re.sub(WS + "+", " ", re.sub("^[Bb][Yy]" + WS + "*", "", a)).lower().strip(" "))
    wh = wh.assign(name=names)
    wh = wh[wh["name"] != ""]
    want = {}
    for n, g in wh.groupby("name"):
        spellings = g.groupby("author").size()
        if len(spellings) >= 2:
            want[n] = (len(spellings), sorted((a, int(c)) for a, c in spellings.items()), len(g))
    got = {r["name"]: (r["spellings"], [(v["author"], v["rows"]) for v in r["variants"]], r["rows"])
           for r in Q.author_alias_candidates(spark, sf1).collect()}
    assert got == want and got


def test_crawl_health_by_site_sums(spark, sf01):
    env = Q.crawl_envelopes(spark, sf01)
    health = Q.crawl_health_by_site(spark, sf01)
    totals = health.agg(F.sum("crawls"), F.sum("articles"), F.sum("aborted")).first()
    crawls = spark.read.parquet(os.path.join(sf01, "crawls.parquet"))
    assert totals[0] == crawls.count()
    assert totals[1] == env.agg(F.sum("articles_count")).first()[0]
    assert totals[2] == crawls.where(F.col("finished_at").isNull()).count()
    assert health.where((F.col("known_share") < 0) | (F.col("known_share") > 1)).count() == 0


def test_title_history_across_days(spark):
    # Made-up sightings of one story: a title carried over midnight, a change,
    # a repeated load of the same sighting, and an old title that returns.
    rows = [
        ("https://n.example/story/a", "A", "2025-01-01T23:00:00"),
        ("https://n.example/story/a#top", "A", "2025-01-02T01:00:00"),
        ("https://n.example/story/a", "B", "2025-01-02T05:00:00"),
        ("https://n.example/story/a", "B", "2025-01-02T05:00:00"),
        ("https://n.example/story/a", "B", "2025-01-03T05:00:00"),
        ("https://n.example/story/a", "A", "2025-01-05T00:00:00"),
        ("https://n.example/story/b", "C", None),
    ]
    df = spark.createDataFrame(rows, "url string, title string, scraped_at string")
    got = [
        (r["valid_from"].isoformat(), r["valid_to"].isoformat() if r["valid_to"] else None, r["title"], r["is_current"], r["sightings"])
        for r in warehouse.title_history(df).orderBy("valid_from").collect()
    ]
    assert got == [
        ("2025-01-01T23:00:00", "2025-01-02T05:00:00", "A", False, 2),
        ("2025-01-02T05:00:00", "2025-01-05T00:00:00", "B", False, 3),
        ("2025-01-05T00:00:00", None, "A", True, 1),
    ]


def test_selector_drift_shares(spark, sf01):

    anchors = Q.extract_anchors(spark, sf01)
    drift = Q.selector_drift(spark, sf01)
    assert drift.agg(F.sum("anchors")).first()[0] == anchors.count()
    for r in drift.collect():
        total = r["card_wrapper_share"] + r["card_link_share"] + r["story_path_share"] + r["unmatched_share"]
        assert abs(total - 1.0) < 1e-9
    per_rank = {r["selector_rank"]: r["count"] for r in anchors.groupBy("selector_rank").count().collect()}
    got = drift.agg(F.sum(F.col("card_wrapper_share") * F.col("anchors"))).first()[0]
    assert round(got) == per_rank.get(1, 0)

"""From stored crawl pages to article envelopes.

A crawl reads its site's home page (rank 0) and, when that is short of links,
a fallback category page (rank 1); it keeps story links in page, selector and
document order, reads author and description from the crawl's own article
fetches for the first ``max_fetch`` links, adds placeholders up to
``min_articles``, and packs everything into one envelope.

Every step is keyed by ``crawl_id``, so one job handles any number of crawls.
Link candidates are hash-partitioned by crawl once; the URL dedup, the
fallback rule and the position ranking all reuse that partitioning.  A crawl's
links are bounded by its thresholds, so packing an envelope collects at most
``max(max_fetch, min_articles)`` articles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..contract import ARTICLE_FIELDS, UNKNOWN_AUTHOR
from ..functions import html as H
from ..functions.text import canonical_url, iso_text
from ..runtime import bound_batches, bounded_broadcast
from .fetches import distinct_fetches

ANCHOR_COLUMNS = ("crawl_id", "page_rank", "dom_pos", "selector_rank", "href", "url", "text")
LINK_COLUMNS = ("crawl_id", "pos", "url", "title", "page_rank", "selector_rank", "dom_pos")
ENVELOPE_COLUMNS = ("crawl_id", "session_id", "timestamp", "articles_count", "articles")


def crawl_info(crawls: DataFrame, sites: DataFrame) -> DataFrame:
    """Per crawl: its thresholds, times and its site's marker and source name."""
    site_cols = bounded_broadcast(sites.select("site_id", "url_marker", "source_name"))
    return crawls.select(
        "crawl_id", "site_id", "session_id", "started_at", "finished_at", "min_articles", "max_fetch"
    ).join(site_cols, "site_id", "left")


def raw_anchors(listing: DataFrame) -> DataFrame:
    """Anchors of every stored listing row (copies of a page included)."""
    return H.extract_anchors(bound_batches(listing.where(F.col("html").isNotNull())))


def extract_anchors(listing: DataFrame) -> DataFrame:
    """Every anchor of every distinct listing page, in document order.

    Copies of a stored page give identical anchors, removed here.  The result
    is hash-partitioned by ``crawl_id``: the dedup, the joins with the crawl
    table and every per-crawl window downstream reuse this one shuffle.
    """
    anchors = raw_anchors(listing).repartition("crawl_id")
    return anchors.dropDuplicates(["crawl_id", "page_rank", "dom_pos"]).select(*ANCHOR_COLUMNS)


def candidate_test(min_text: int = 5):
    """Story-selector match, site marker in the URL and enough anchor text."""
    return (
        F.col("selector_rank").isNotNull()
        & F.col("url").contains(F.col("url_marker"))
        & (F.length("text") > min_text)
    )


def crawl_links(anchors: DataFrame, info: DataFrame, max_title: int = 200) -> DataFrame:
    """Ordered, filtered, deduplicated story links of each crawl.

    ``anchors`` is the output of ``extract_anchors``.  Candidates are ordered
    by (page_rank, selector_rank, dom_pos) and the first of each exact URL is
    kept; page 1 links count only when page 0 gave fewer than the crawl's
    ``min_articles``.
    """
    cand = anchors.where(F.col("selector_rank").isNotNull() & (F.length("text") > 5))
    cand = cand.join(
        bounded_broadcast(info.select("crawl_id", "url_marker", "min_articles")),
        "crawl_id",
    ).where(candidate_test())
    order = ["page_rank", "selector_rank", "dom_pos"]
    first = Window.partitionBy("crawl_id", "url").orderBy(*order)
    per_crawl = Window.partitionBy("crawl_id")
    ranked = Window.partitionBy("crawl_id").orderBy(*order)
    kept = cand.withColumn("_first", F.row_number().over(first)).where(F.col("_first") == 1)
    kept = kept.withColumn("_home", F.count_if(F.col("page_rank") == 0).over(per_crawl))
    kept = kept.where((F.col("page_rank") == 0) | (F.col("_home") < F.col("min_articles")))
    kept = kept.withColumn("pos", F.row_number().over(ranked).cast("int"))
    return kept.select(
        "crawl_id", "pos", "url", F.substring("text", 1, max_title).alias("title"), "page_rank", "selector_rank", "dom_pos"
    )


def fallback_usage(links: DataFrame, info: DataFrame) -> DataFrame:
    """Per crawl: home-page links, whether the fallback page was needed and what it added."""
    counts = links.groupBy("crawl_id").agg(
        F.count_if(F.col("page_rank") == 0).alias("_home"), F.count_if(F.col("page_rank") == 1).alias("_fb")
    )
    out = info.select("crawl_id", "min_articles").join(counts, "crawl_id", "left")
    home = F.coalesce("_home", F.lit(0)).cast("long")
    fb = F.coalesce("_fb", F.lit(0)).cast("long")
    return out.select(
        "crawl_id",
        "min_articles",
        home.alias("home_links"),
        (home < F.col("min_articles")).alias("needed"),
        fb.alias("fallback_links"),
        (home + fb).alias("total_links"),
    )


def crawl_fetches(story: DataFrame) -> DataFrame:
    """Fetches made by crawls (refresher fetches have no crawl id).

    Applied before the HTML reader: copies of a fetch are identical, so the
    filter may run before the per-fetch dedup, and the polled live page's
    refresher fetches never reach Python.
    """
    return story.where(F.col("crawl_id").isNotNull())


def best_fetch_per_link(meta: DataFrame) -> DataFrame:
    """Per (crawl, story URL): the crawl's latest successful fetch, then highest id."""
    own = meta.where(F.col("crawl_id").isNotNull())
    best = own.groupBy("crawl_id", canonical_url("url").alias("_canon")).agg(
        F.max(F.struct("fetched_at", "fetch_id", "author", "description")).alias("_m")
    )
    return best.select(
        "crawl_id",
        "_canon",
        F.col("_m.fetch_id").alias("fetch_id"),
        F.col("_m.fetched_at").alias("fetched_at"),
        F.col("_m.author").alias("author"),
        F.col("_m.description").alias("description"),
    )


def enrich_links(links: DataFrame, info: DataFrame, meta: DataFrame, keep_time: bool = False) -> DataFrame:
    """Author and description for each crawl's first ``max_fetch`` links.

    A link matches a fetch of the same crawl whose URL equals it once both
    lose their fragment; unmatched links get ``By Unknown`` and ''.
    """
    first = links.join(
        bounded_broadcast(info.select("crawl_id", "max_fetch")), "crawl_id"
    ).where(F.col("pos") <= F.col("max_fetch"))
    first = first.withColumn("_canon", canonical_url("url"))
    joined = first.join(best_fetch_per_link(meta), ["crawl_id", "_canon"], "left")
    cols = [
        "crawl_id",
        "pos",
        "url",
        "title",
        F.coalesce("author", F.lit(UNKNOWN_AUTHOR)).alias("author"),
        F.coalesce("description", F.lit("")).alias("description"),
        "fetch_id",
    ]
    if keep_time:
        cols.append("fetched_at")
    return joined.select(*cols)


def backfill_links(links: DataFrame, info: DataFrame) -> DataFrame:
    """Placeholder articles for links past ``max_fetch`` up to ``min_articles``."""
    bounds = bounded_broadcast(info.select("crawl_id", "max_fetch", "min_articles"))
    return (
        links.join(bounds, "crawl_id")
        .where((F.col("pos") > F.col("max_fetch")) & (F.col("pos") <= F.col("min_articles")))
        .select(
            "crawl_id",
            "pos",
            "url",
            "title",
            F.lit(UNKNOWN_AUTHOR).alias("author"),
            F.lit("").alias("description"),
        )
    )


def envelope_articles(links: DataFrame, info: DataFrame, meta: DataFrame) -> DataFrame:
    """All articles of every crawl, one row each, with the matched fetch id.

    One pass over the links: those up to ``max(max_fetch, min_articles)`` are
    articles, and only those up to ``max_fetch`` look up a page (the others
    are placeholders).
    """
    dims = bounded_broadcast(info.select("crawl_id", "max_fetch", "min_articles", "started_at", "source_name"))
    arts = links.join(dims, "crawl_id").where(F.col("pos") <= F.greatest("max_fetch", "min_articles"))
    arts = arts.withColumn("_canon", F.when(F.col("pos") <= F.col("max_fetch"), canonical_url("url")))
    joined = arts.join(best_fetch_per_link(meta), ["crawl_id", "_canon"], "left")
    return joined.select(
        "crawl_id",
        "pos",
        "fetch_id",
        "url",
        "title",
        F.coalesce("author", F.lit(UNKNOWN_AUTHOR)).alias("author"),
        F.coalesce("description", F.lit("")).alias("description"),
        iso_text(F.coalesce("fetched_at", "started_at")).alias("scraped_at"),
        F.col("source_name").alias("source"),
    )


def pack_crawl_envelopes(articles: DataFrame, info: DataFrame) -> DataFrame:
    """One envelope per crawl (also for crawls without articles), articles in pos order."""
    item = F.struct(F.col("pos"), F.struct(*[F.col(c) for c in ARTICLE_FIELDS]).alias("a"))
    grouped = articles.groupBy("crawl_id").agg(F.sort_array(F.collect_list(item)).alias("_items"))
    empty = F.array().cast(f"array<struct<{','.join(f'{c}:string' for c in ARTICLE_FIELDS)}>>")
    env = info.select("crawl_id", "session_id", "started_at", "finished_at").join(grouped, "crawl_id", "left")
    arts = F.coalesce(F.transform("_items", lambda x: x["a"]), empty)
    return env.select(
        "crawl_id",
        "session_id",
        iso_text(F.coalesce("finished_at", "started_at")).alias("timestamp"),
        F.size(arts).cast("long").alias("articles_count"),
        arts.alias("articles"),
    )


def crawl_envelopes(listing: DataFrame, story: DataFrame, crawls: DataFrame, sites: DataFrame,
                    meta: DataFrame | None = None) -> DataFrame:
    """Stored pages to one envelope per crawl."""
    from .fetches import page_metadata

    info = crawl_info(crawls, sites)
    links = crawl_links(extract_anchors(listing), info)
    meta = meta if meta is not None else page_metadata(crawl_fetches(story))
    return pack_crawl_envelopes(envelope_articles(links, info, meta), info)


def author_coverage(envelopes: DataFrame) -> DataFrame:
    """Per crawl: articles and articles whose author is known."""
    return envelopes.select(
        "crawl_id",
        "session_id",
        F.col("articles_count").alias("articles"),
        F.size(F.filter("articles", lambda a: ~a["author"].eqNullSafe(F.lit(UNKNOWN_AUTHOR)))).cast("long").alias(
            "known_authors"
        ),
    )


def crawl_yield(listing: DataFrame, story: DataFrame, crawls: DataFrame, sites: DataFrame) -> DataFrame:
    """Per crawl: anchors, candidates, links, enriched and placeholder articles, known authors."""
    from .fetches import page_metadata

    info = crawl_info(crawls, sites)
    anchors = extract_anchors(listing)
    marked = anchors.join(
        bounded_broadcast(info.select("crawl_id", "url_marker")), "crawl_id", "left"
    )
    anchor_counts = marked.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("anchors"), F.count_if(F.coalesce(candidate_test(), F.lit(False))).alias("candidates")
    )
    links = crawl_links(anchors, info)
    link_counts = links.groupBy("crawl_id").agg(F.count(F.lit(1)).alias("links"))
    meta = page_metadata(crawl_fetches(story))
    arts = envelope_articles(links, info, meta)
    art_counts = arts.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("articles"),
        F.count_if(F.col("fetch_id").isNotNull()).alias("enriched"),
        F.count_if(F.col("fetch_id").isNull()).alias("placeholders"),
        F.count_if(F.col("author") != UNKNOWN_AUTHOR).alias("known_authors"),
    )
    out = (
        info.select("crawl_id")
        .join(anchor_counts, "crawl_id", "left")
        .join(link_counts, "crawl_id", "left")
        .join(art_counts, "crawl_id", "left")
    )
    cols = ["anchors", "candidates", "links", "enriched", "placeholders", "articles", "known_authors"]
    return out.select("crawl_id", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols])


def orphan_fetches(story: DataFrame, links: DataFrame) -> DataFrame:
    """Crawl fetches whose page none of that crawl's links point to."""
    fetches = distinct_fetches(story.where(F.col("crawl_id").isNotNull()), "crawl_id", "url", "status")
    linked = links.select("crawl_id", canonical_url("url").alias("_canon")).distinct()
    return (
        fetches.withColumn("_canon", canonical_url("url"))
        .join(linked, ["crawl_id", "_canon"], "left_anti")
        .select("fetch_id", "crawl_id", "url", "status")
    )


def story_first_last_seen(links: DataFrame, info: DataFrame) -> DataFrame:
    """Per story linked from listing pages: first and last crawl time, crawls, best position."""
    started = bounded_broadcast(info.select("crawl_id", "started_at"))
    return (
        links.join(started, "crawl_id")
        .groupBy(canonical_url("url").alias("canonical_url"))
        .agg(
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
            F.countDistinct("crawl_id").alias("crawls"),
            F.countDistinct(F.when(F.col("page_rank") == 0, F.col("crawl_id"))).alias("home_crawls"),
            F.min("pos").cast("int").alias("best_pos"),
        )
    )


def crawl_health_by_site(envelopes: DataFrame, info: DataFrame) -> DataFrame:
    """Per site and week of crawl start: crawls, aborted runs, mean articles per
    envelope and the share of articles with a known author.

    A sudden drop in articles or known authors for one site usually means its
    page markup changed and the selectors or meta tags no longer match.
    """
    known = F.size(F.filter("articles", lambda a: ~a["author"].eqNullSafe(F.lit(UNKNOWN_AUTHOR))))
    per_crawl = envelopes.select("crawl_id", "articles_count", known.alias("_known")).join(
        info.select("crawl_id", "site_id", "started_at", "finished_at"), "crawl_id"
    )
    week = F.date_trunc("week", F.col("started_at")).cast("date")
    return (
        per_crawl.groupBy("site_id", week.alias("week"))
        .agg(
            F.count(F.lit(1)).alias("crawls"),
            F.count_if(F.col("finished_at").isNull()).alias("aborted"),
            F.avg("articles_count").alias("avg_articles"),
            F.sum("articles_count").cast("long").alias("articles"),
            F.sum("_known").cast("long").alias("known_authors"),
        )
        .withColumn(
            "known_share", F.when(F.col("articles") > 0, F.col("known_authors") / F.col("articles"))
        )
    )


def selector_drift(anchors: DataFrame, info: DataFrame) -> DataFrame:
    """Per site and week of crawl start: anchors on listing pages and the share
    matched by each story selector (card wrapper, card link class, story path,
    none).

    A site whose markup changes shows a falling share for its usual selector
    before its envelopes lose articles.
    """
    week = F.date_trunc("week", F.col("started_at")).cast("date")
    keyed = anchors.join(bounded_broadcast(info.select("crawl_id", "site_id", "started_at")), "crawl_id")
    counts = keyed.groupBy("site_id", week.alias("week")).agg(
        F.countDistinct("crawl_id").alias("crawls"),
        F.count(F.lit(1)).alias("anchors"),
        *[F.count_if(F.col("selector_rank") == r).alias(f"_s{r}") for r in (1, 2, 3)],
        F.count_if(F.col("selector_rank").isNull()).alias("_none"),
    )
    names = {"_s1": "card_wrapper_share", "_s2": "card_link_share", "_s3": "story_path_share", "_none": "unmatched_share"}
    return counts.select(
        "site_id", "week", "crawls", "anchors", *[(F.col(c) / F.col("anchors")).alias(n) for c, n in names.items()]
    )

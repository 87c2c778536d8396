"""Jobs that follow stories and their authors across crawls, pages and loads.

A story is a URL without its ``#fragment``.  Busy stories (a live page is fetched
all day) are reduced by aggregations that combine before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..contract import UNKNOWN_AUTHOR
from ..functions.text import PY_WHITESPACE, canonical_url, has_text, iso_to_timestamp, seconds_between
from ..runtime import written, written_lookup
from .fetches import distinct_fetches, is_ok, page_metadata
from .warehouse import WAREHOUSE_COLUMNS, latest_story_version, micros_desc


def previous_crawls(crawls: DataFrame) -> DataFrame:
    """``(site_id, crawl_id, previous_crawl_id)`` by start time, then id, within each site.

    Crawls are ordered day by day; only the last crawl of each day is carried over
    to the next one, so a site with most of the crawls does not end up in one task.
    """
    dated = crawls.select("site_id", "crawl_id", "started_at", F.to_date("started_at").alias("_day"))
    within = Window.partitionBy("site_id", "_day").orderBy("started_at", "crawl_id")
    across = Window.partitionBy("site_id").orderBy("_day")
    last = dated.groupBy("site_id", "_day").agg(F.max(F.struct("started_at", "crawl_id"))["crawl_id"].alias("_last"))
    last = last.select("site_id", "_day", F.lag("_last").over(across).alias("_carried"))
    ordered = dated.withColumn("_before", F.lag("crawl_id").over(within)).join(last, ["site_id", "_day"])
    return ordered.select("site_id", "crawl_id", F.coalesce("_before", "_carried").alias("previous_crawl_id"))


def front_page_changes(links: DataFrame, info: DataFrame) -> DataFrame:
    """Stories that entered, left or moved on a site's home page since its previous crawl.

    ``links`` and ``info`` are the outputs of ``crawl_links`` and ``crawl_info``.
    Crawls without links on the home page are skipped.
    """
    page = links.where(F.col("page_rank") == 0).groupBy("crawl_id", canonical_url("url").alias("canonical_url")).agg(
        F.min("pos").alias("pos")
    )
    order = previous_crawls(info.join(page.select("crawl_id").distinct(), "crawl_id", "left_semi"))
    steps = order.where(F.col("previous_crawl_id").isNotNull())
    nothing = F.lit(None).cast("int")
    new = page.join(steps.select("crawl_id"), "crawl_id").select("crawl_id", "canonical_url", nothing.alias("old_pos"), F.col("pos").alias("new_pos"))
    old = page.withColumnRenamed("crawl_id", "previous_crawl_id").join(steps, "previous_crawl_id").select(
        "crawl_id", "canonical_url", F.col("pos").alias("old_pos"), nothing.alias("new_pos")
    )
    both = new.unionByName(old).groupBy("crawl_id", "canonical_url").agg(F.max("old_pos").alias("old_pos"), F.max("new_pos").alias("new_pos"))
    change = F.when(F.col("old_pos").isNull(), "entered").when(F.col("new_pos").isNull(), "left").otherwise("moved")
    return both.where(~F.col("old_pos").eqNullSafe(F.col("new_pos"))).join(steps, "crawl_id").select(
        "crawl_id", "canonical_url", "site_id", "previous_crawl_id", change.alias("change"), "old_pos", "new_pos"
    )


def page_refetch_queue(links: DataFrame, info: DataFrame, story: DataFrame) -> DataFrame:
    """Linked stories without any successful fetch, with what was tried so far."""
    linked = links.select("crawl_id", canonical_url("url").alias("canonical_url")).distinct()
    wanted = linked.join(info.select("crawl_id", "started_at"), "crawl_id").groupBy("canonical_url").agg(
        F.count(F.lit(1)).alias("crawls"), F.max("started_at").alias("last_linked_at")
    )
    ok = F.coalesce(is_ok(), F.lit(False)).alias("_ok")
    tries = distinct_fetches(story, canonical_url("url").alias("canonical_url"), "fetched_at", "status", ok).groupBy("canonical_url").agg(
        F.count(F.lit(1)).alias("_tries"), F.max(F.struct("fetched_at", "fetch_id", "status")).alias("_last"), F.bool_or("_ok").alias("_read")
    )
    return wanted.join(tries, "canonical_url", "left").where(~F.coalesce("_read", F.lit(False))).select(
        "canonical_url", "crawls", "last_linked_at", F.coalesce("_tries", F.lit(0)).cast("long").alias("attempts"),
        F.col("_last.fetched_at").alias("last_fetched_at"), F.col("_last.status").alias("last_status"),
    )


def syndication_origins(wh: DataFrame, clusters: DataFrame) -> DataFrame:
    """Per story of a cluster of copies: the story that appeared first, and the delay since.

    ``clusters`` has ``canonical_url`` and ``cluster_id``.  Stories without a scrape
    time come last; equal times go to the smallest URL.  Only stories whose rows name
    different sources need the whole rows compared to find the newest.
    """
    story, unnamed = canonical_url("url").alias("canonical_url"), F.col("source").isNull()
    seen = wh.groupBy(story).agg(
        F.min(iso_to_timestamp("scraped_at")).alias("first_scraped_at"), F.min("source").alias("_source"),
        (~F.min("source").eqNullSafe(F.max("source")) | (F.bool_or(unnamed) & ~F.bool_and(unnamed))).alias("_mixed"),
    )
    rows = written(clusters.select("canonical_url", "cluster_id").join(seen, "canonical_url"), "clustered-stories")
    mixed = written_lookup(rows.where("_mixed").select("canonical_url"), "stories-of-several-sources")
    newest = latest_story_version(wh.withColumn("canonical_url", story).join(mixed, "canonical_url", "left_semi").drop("canonical_url"))
    rows = rows.join(written_lookup(newest.select("canonical_url", "source"), "newest-sources"), "canonical_url", "left")
    rows = rows.withColumn("source", F.when(F.col("_mixed"), F.col("source")).otherwise(F.col("_source")))
    at = F.col("first_scraped_at")
    first = rows.groupBy("cluster_id").agg(F.min(F.struct(at.isNull().alias("late"), at.alias("at"), F.col("canonical_url").alias("url"))).alias("_o"))
    first = written_lookup(first, "cluster-origins")
    return rows.join(first, "cluster_id").select(
        "canonical_url", "cluster_id", "source", "first_scraped_at", F.col("_o.url").alias("origin_url"),
        seconds_between("first_scraped_at", "_o.at").alias("lag_seconds"),
    )


def author_names(author: Column) -> Column:
    """The different people named in an author line: "ByAnn Lee and Bo Ek" gives both names.

    A leading "By" goes unless a lower-case letter follows it, as in "Byron".
    """
    line = F.trim(F.regexp_replace(author, f"[{PY_WHITESPACE}]+", " "))
    parts = F.transform(F.split(F.regexp_replace(line, r"^By(?!\p{Ll})", ""), " and "), lambda name: F.trim(name))
    return F.array_distinct(F.filter(parts, lambda name: ~name.isin("", "Unknown")))


def author_directory(wh: DataFrame) -> DataFrame:
    """One row per author: stories, joint stories, sources and the time they span."""
    at = iso_to_timestamp("scraped_at")
    lines = wh.select(canonical_url("url").alias("_story"), "source", at.alias("_at"), author_names(F.col("author")).alias("_names"))
    named = lines.select("_story", "source", "_at", (F.size("_names") > 1).alias("_joint"), F.explode("_names").alias("author_name"))
    stories = named.groupBy("author_name", "_story").agg(
        F.bool_or("_joint").alias("_joint"), F.array_sort(F.collect_set("source")).alias("_sources"), F.min("_at").alias("_from"), F.max("_at").alias("_to")
    )
    return stories.groupBy("author_name").agg(
        F.count(F.lit(1)).alias("stories"), F.count_if("_joint").alias("joint_stories"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("_sources")))).alias("sources"),
        F.min("_from").alias("first_scraped_at"), F.max("_to").alias("last_scraped_at"),
    )


def unknown_author(author: Column) -> Column:
    """The unknown marker, blank, or "By" with nothing after it."""
    return ~has_text(author) | (author == UNKNOWN_AUTHOR) | author.rlike(f"^By[{PY_WHITESPACE}]*\\z")


def repair_metadata(wh: DataFrame, story: DataFrame) -> DataFrame:
    """Warehouse rows with unknown authors and blank descriptions filled from stored pages.

    The latest page that names an author gives the author, and the latest one with a
    description gives that.  Only pages of stories that lack something are read.
    """
    lacks_author, lacks_text = unknown_author(F.col("author")), ~has_text("description")
    broken = wh.where(lacks_author | lacks_text).select(canonical_url("url").alias("_story")).distinct()
    pages = story.withColumn("_story", canonical_url("url")).join(broken, "_story", "left_semi").drop("_story")
    newest = lambda ok, value: F.max(F.when(ok, F.struct("fetched_at", "fetch_id", value)))[value]
    best = page_metadata(pages).groupBy(canonical_url("url").alias("_story")).agg(
        newest(~unknown_author(F.col("author")), "author").alias("_author"), newest(has_text("description"), "description").alias("_description")
    )
    rows = wh.select(*WAREHOUSE_COLUMNS, canonical_url("url").alias("_story")).join(best, "_story", "left")
    author_repaired, text_repaired = lacks_author & F.col("_author").isNotNull(), lacks_text & F.col("_description").isNotNull()
    fixed = {"author": F.when(author_repaired, F.col("_author")).otherwise(F.col("author")),
             "description": F.when(text_repaired, F.col("_description")).otherwise(F.col("description"))}
    return rows.select(
        *[fixed[c].alias(c) if c in fixed else F.col(c) for c in WAREHOUSE_COLUMNS],
        author_repaired.alias("author_repaired"), text_repaired.alias("description_repaired"),
    )


def story_catalogue(pages: DataFrame, archive: DataFrame, wh: DataFrame) -> DataFrame:
    """One complete record per story from stored pages, archived envelopes and the warehouse.

    All three have the article columns.  Title, author and description each come from the
    story's newest row where that field is usable; of equal times, the smallest text wins.
    """
    fields = {"title": has_text("title"), "author": ~unknown_author(F.col("author")), "description": has_text("description")}
    held = {"in_pages": pages, "in_archive": archive, "in_warehouse": wh}
    rows = None
    for name, part in held.items():
        own = part.select(
            canonical_url("url").alias("canonical_url"), *fields, iso_to_timestamp("scraped_at").alias("_at"),
            *[F.lit(n == name).alias(n) for n in held],
        )
        rows = own if rows is None else rows.unionByName(own)
    at = F.col("_at")
    newest = lambda f, ok: F.min(F.when(ok, F.struct(at.isNull().alias("late"), micros_desc(at).alias("at"), F.col(f))))[f]
    none = {"title": "", "author": UNKNOWN_AUTHOR, "description": ""}
    return rows.where(F.col("canonical_url") != "").groupBy("canonical_url").agg(
        *[F.coalesce(newest(f, ok), F.lit(none[f])).alias(f) for f, ok in fields.items()],
        F.min("_at").alias("first_scraped_at"), F.max("_at").alias("last_scraped_at"), *[F.bool_or(n).alias(n) for n in held],
    )


def removed_stories(wh: DataFrame, story: DataFrame) -> DataFrame:
    """Warehouse stories whose page last answered 404 or 410: since when, and how many rows they have.

    Only answers 200, 404 and 410 tell whether a page exists.
    """
    told = story.where(F.col("status").isin(200, 404, 410)).select(
        canonical_url("url").alias("canonical_url"), F.struct("fetched_at", "fetch_id").alias("_at"), (F.col("status") == 200).alias("_ok")
    )
    last = told.groupBy("canonical_url").agg(F.max(F.when(F.col("_ok"), F.col("_at"))).alias("_last_ok"), F.max("_at").alias("_last"))
    gone = last.where(F.col("_last_ok").isNull() | (F.col("_last_ok") < F.col("_last"))).select("canonical_url", "_last_ok")
    since = told.where(~F.col("_ok")).join(gone, "canonical_url").where(F.col("_last_ok").isNull() | (F.col("_at") > F.col("_last_ok")))
    since = since.groupBy("canonical_url").agg(F.min("_at.fetched_at").alias("removed_at"), F.max("_last_ok.fetched_at").alias("last_ok_at"))
    rows = wh.groupBy(canonical_url("url").alias("canonical_url")).agg(F.count(F.lit(1)).alias("rows"))
    return since.join(rows, "canonical_url").select("canonical_url", "removed_at", "last_ok_at", "rows")

"""The text of article pages: edits from poll to poll, and the text a row was scraped from.

Both jobs look for the last earlier event of a story.  A watched page has very many,
so events are ordered within each day, and only a day's last one is carried on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.html import article_text, paragraph_texts
from ..functions.text import canonical_url, code_points, iso_to_timestamp, word_count
from ..runtime import spread
from .fetches import is_ok


def with_earlier(rows: DataFrame, key: str, at: str, order: list[str], value: str) -> DataFrame:
    """Add ``earlier``: the last non-null ``value`` before each row of the same ``key``.

    Rows are ordered by ``at`` and then ``order``; a row without a time has none.
    """
    days = rows.withColumn("_day", F.to_date(at))
    within = Window.partitionBy(key, "_day").orderBy(at, *order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    last = days.groupBy(key, "_day").agg(F.max(F.when(F.col(value).isNotNull(), F.struct(at, *order, F.col(value).alias("_value"))))["_value"].alias("_last"))
    carried = last.select(key, "_day", F.last("_last", ignorenulls=True).over(across).alias("_carried"))
    found = days.withColumn("_own", F.last(value, ignorenulls=True).over(within)).join(carried, [key, "_day"], "left")
    return found.withColumn("earlier", F.coalesce("_own", "_carried")).drop("_day", "_own", "_carried")


def surplus(more: Column, less: Column) -> Column:
    """Texts that ``more`` holds more often than ``less``, once per extra occurrence, in order."""
    count = lambda texts, x: F.size(F.filter(texts, lambda t: t == x))
    extra = lambda x: F.array_repeat(x, F.greatest(count(more, x) - count(less, x), F.lit(0)))
    return F.array_sort(F.flatten(F.transform(F.array_distinct(more), extra)))


def article_revisions(polls: DataFrame) -> DataFrame:
    """One row per poll whose headline or paragraphs differ from the story's poll before it.

    Polls without an article element in a successful page are skipped, so changes of
    markup and pages that stand in for the article give no row.  Only digests of the
    texts are ordered; the texts of the few edits are looked up afterwards.
    """
    ok = spread(polls.where(is_ok()).select("poll_id", canonical_url("url").alias("canonical_url"), "polled_at", "html"))
    read = ok.select("poll_id", "canonical_url", "polled_at", F.inline(F.array(article_text("html")))).where(F.col("headline").isNotNull())
    digest = F.sha2(F.to_json(F.struct("headline", "paragraphs")), 256)
    seen = read.select("poll_id", "canonical_url", "polled_at", F.struct("poll_id", digest.alias("digest")).alias("state"))
    steps = with_earlier(seen, "canonical_url", "polled_at", ["poll_id"], "state")
    edits = steps.where(F.col("earlier.digest") != F.col("state.digest"))
    edits = edits.select("poll_id", "canonical_url", "polled_at", F.col("earlier.poll_id").alias("previous_poll_id"))
    new = read.select("poll_id", F.col("headline").alias("new_headline"), F.col("paragraphs").alias("_new"))
    old = read.select(F.col("poll_id").alias("previous_poll_id"), F.col("headline").alias("old_headline"), F.col("paragraphs").alias("_old"))
    return edits.join(new, "poll_id").join(old, "previous_poll_id").select(
        "poll_id", "canonical_url", "polled_at", "previous_poll_id", "old_headline", "new_headline",
        surplus(F.col("_new"), F.col("_old")).alias("added"), surplus(F.col("_old"), F.col("_new")).alias("removed"),
    )


def attach_bodies(wh: DataFrame, story: DataFrame) -> DataFrame:
    """Warehouse rows with the text of their page as it was when they were scraped.

    That is the story's latest successful fetch at or before ``scraped_at``, by any crawl.
    ``body`` joins its non-empty paragraphs with line feeds.  Without such a fetch or a
    readable time, ``fetch_id``, ``body`` and its metrics are null.  Only the pages that
    rows refer to are read.
    """
    at = iso_to_timestamp("scraped_at")
    rows = wh.select(F.struct(*wh.columns).alias("_row"), canonical_url("url").alias("_story"), at.alias("_at"))
    nothing = F.lit(None).cast("bigint")
    fetched = story.where(is_ok()).select(
        F.lit(None).cast(rows.schema["_row"].dataType).alias("_row"), canonical_url("url").alias("_story"), F.col("fetched_at").alias("_at"),
        F.lit(0).alias("_kind"), F.col("fetch_id").alias("_id"),
    )
    events = fetched.unionByName(rows.withColumn("_kind", F.lit(1)).withColumn("_id", nothing))
    placed = with_earlier(events, "_story", "_at", ["_kind", "_id"], "_id").where(F.col("_kind") == 1)
    placed = placed.select("_row.*", F.when(F.col("_at").isNotNull(), F.col("earlier")).alias("fetch_id"))
    pages = story.where(is_ok()).join(placed.select("fetch_id").distinct(), "fetch_id", "left_semi").select("fetch_id", "html").dropDuplicates(["fetch_id"])
    bodies = spread(pages).select("fetch_id", F.array_join(paragraph_texts("html"), "\n").alias("body"))
    return placed.join(bodies, "fetch_id", "left").select(
        *wh.columns, "fetch_id", "body", code_points("body").alias("body_length"), word_count("body").alias("body_word_count")
    )

"""Reports and maintenance views over the warehouse article table.

The warehouse has no key: retried inserts and reruns repeat rows, and a story
appears under several URLs that differ only in their ``#fragment``.  A *story*
is therefore the canonical URL (fragment removed).  Every report here is a
grouped aggregation or a bounded top-k, so partial aggregation runs before
each shuffle and a story or source that holds a large share of rows does not
land whole on one task, except where the output itself nests a whole group.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..contract import ARTICLE_FIELDS, UNKNOWN_AUTHOR
from ..functions.text import PY_WHITESPACE, canonical_url, code_points, has_text, iso_to_timestamp, word_count

WAREHOUSE_COLUMNS = ARTICLE_FIELDS + ("processed_at", "session_id", "timestamp", "articles_count")

_EPOCH = _dt.datetime(1970, 1, 1).isoformat(sep=" ")


def micros_desc(ts: Column) -> Column:
    """A sort key that orders timestamps latest first under ascending order."""
    return F.timestamp_diff("MICROSECOND", ts, F.lit(_EPOCH).cast("timestamp_ntz"))


def known_author(c: Column | str = "author") -> Column:
    """Author is neither the unknown marker nor empty."""
    a = F.col(c) if isinstance(c, str) else c
    return (a != UNKNOWN_AUTHOR) & (a != "")


def scrape_day(c: Column | str = "scraped_at") -> Column:
    """Calendar date of ISO-8601 scrape text read as local time."""
    return F.to_date(iso_to_timestamp(c))


def site_daily_volume(wh: DataFrame) -> DataFrame:
    """Per source and scrape day: rows and distinct stories."""
    return (
        wh.where(F.col("scraped_at").isNotNull())
        .select("source", scrape_day().alias("day"), canonical_url("url").alias("_story"))
        .groupBy("source", "day")
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("_story").alias("stories"))
    )


def author_leaderboard(wh: DataFrame, top: int = 10) -> DataFrame:
    """Per source, the ``top`` authors by distinct stories (ties by author)."""
    named = (
        wh.where(F.col("source").isNotNull())
        .where(known_author() & ~F.col("author").rlike(f"^By[{PY_WHITESPACE}]*\\z"))
        .select("source", "author", canonical_url("url").alias("_story"))
    )
    per_author = named.groupBy("source", "author").agg(F.countDistinct("_story").alias("stories"))
    w = Window.partitionBy("source").orderBy(F.col("stories").desc(), F.col("author").asc())
    return (
        per_author.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("source", F.col("rank").cast("int").alias("rank"), "author", "stories")
    )


def approx_distinct_stories(wh: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per source: exact rows and a HyperLogLog++ estimate of distinct stories."""
    return wh.groupBy("source").agg(
        F.count(F.lit(1)).alias("exact_rows"),
        F.approx_count_distinct(canonical_url("url"), rsd).cast("double").alias("approx_stories"),
    )


def top_authors(wh: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Authors holding at least ``min_share`` of rows with a known author.

    One scan: a grouped count per author (combined map-side), whose sum gives
    the total; the per-author counts are exact, so the shares are too.
    """
    counts = wh.where(known_author()).groupBy("author").agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n").alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select("author", (F.col("_n") / F.col("_total")).alias("approx_share"))
        .where(F.col("approx_share") >= min_share)
    )


def description_coverage(wh: DataFrame) -> DataFrame:
    """Per source: rows and the share whose description has visible text."""
    return (
        wh.groupBy("source")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(has_text("description")).alias("with_description"))
        .withColumn("share", F.col("with_description") / F.col("rows"))
    )


def fragment_twins(wh: DataFrame) -> DataFrame:
    """Stories stored under two or more URLs differing only in the fragment."""
    return (
        wh.select(canonical_url("url").alias("canonical_url"), "url")
        .groupBy("canonical_url")
        .agg(
            F.countDistinct("url").alias("variants"),
            F.sort_array(F.collect_set("url")).alias("urls"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("variants") >= 2)
    )


def dedup_reruns(wh: DataFrame) -> DataFrame:
    """One row per group of rows equal in everything but ``processed_at``,
    keeping the earliest load time and the number of copies."""
    keys = [c for c in WAREHOUSE_COLUMNS if c != "processed_at"]
    out = wh.groupBy(*keys).agg(F.min("processed_at").alias("processed_at"), F.count(F.lit(1)).alias("copies"))
    return out.select(*WAREHOUSE_COLUMNS, "copies")


def _newest_title() -> list[Column]:
    """Sort keys of a story's rows, newest first; equal times go to the smallest title."""
    ts = iso_to_timestamp("scraped_at")
    return [ts.isNull().alias("k0"), micros_desc(ts).alias("k1"), micros_desc(F.col("processed_at")).alias("k2"), F.col("title").alias("title")]


def latest_titles(wh: DataFrame) -> DataFrame:
    """``(canonical_url, title)`` of ``latest_story_version``; authors and descriptions are not shuffled."""
    newest = wh.groupBy(canonical_url("url").alias("canonical_url")).agg(F.min(F.struct(*_newest_title())).alias("_w"))
    return newest.select("canonical_url", "_w.title")


def latest_story_version(wh: DataFrame) -> DataFrame:
    """One current row per story.

    The winner has the latest scraped_at (null last), then the latest
    processed_at, then the smallest title, author, description and url.  A
    ``min`` over a struct of sort keys does this as an aggregation, which is
    combined map-side, instead of a window that would put a story's rows on
    one task.
    """
    key = F.struct(
        *_newest_title(),
        F.col("author").alias("author"),
        F.col("description").alias("description"),
        F.col("url").alias("url"),
        F.col("source").alias("source"),
        F.col("scraped_at").alias("scraped_at"),
        F.col("session_id").alias("session_id"),
    )
    agg = wh.groupBy(canonical_url("url").alias("canonical_url")).agg(
        F.min(key).alias("_w"),
        F.countDistinct("session_id").alias("sessions"),
        F.count(F.lit(1)).alias("rows"),
    )
    return agg.select(
        "canonical_url",
        *[F.col(f"_w.{c}").alias(c) for c in ("url", "title", "author", "description", "source", "scraped_at", "session_id")],
        "sessions",
        "rows",
    )


def title_history(wh: DataFrame) -> DataFrame:
    """Type-2 history of story titles: one row per run of an unchanged title.

    Identical sightings (same story, time and title) are combined first.  Runs
    are then found within (story, day) slices, so a story seen all year is
    spread over many tasks; a small per-story pass over the slice summaries
    joins runs that continue from one slice into the next and numbers the
    periods.  ``valid_to`` is the next period's start, found by an equi-join
    on consecutive period numbers instead of a per-story window.
    """
    sightings = (
        wh.select(canonical_url("url").alias("canonical_url"), iso_to_timestamp("scraped_at").alias("ts"), "title")
        .where(F.col("ts").isNotNull())
        .groupBy("canonical_url", "ts", "title")
        .agg(F.count(F.lit(1)).alias("_n"))
        .withColumn("_day", F.to_date("ts"))
    )
    in_slice = Window.partitionBy("canonical_url", "_day").orderBy("ts", "title")
    same_as_prev = F.lag("title").over(in_slice).eqNullSafe(F.col("title")) & (F.row_number().over(in_slice) > 1)
    marked = sightings.withColumn("_new", F.when(same_as_prev, F.lit(0)).otherwise(F.lit(1)))
    marked = marked.withColumn("_run", F.sum("_new").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    slices = marked.groupBy("canonical_url", "_day").agg(
        F.min(F.struct("ts", "title")).alias("_first"),
        F.max(F.struct("ts", "title")).alias("_last"),
        F.max("_run").alias("_runs"),
    )
    by_day = Window.partitionBy("canonical_url").orderBy("_day")
    carry = F.when(F.lag("_last.title").over(by_day).eqNullSafe(F.col("_first.title")), 1).otherwise(0)
    slices = slices.withColumn("_carry", carry)
    slices = slices.withColumn(
        "_offset",
        F.coalesce(F.sum(F.col("_runs") - F.col("_carry")).over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    )
    numbered = marked.join(slices.select("canonical_url", "_day", "_carry", "_offset"), ["canonical_url", "_day"])
    numbered = numbered.withColumn("_period", F.col("_offset") + F.col("_run") - F.col("_carry"))
    periods = numbered.groupBy("canonical_url", "_period").agg(
        F.min("ts").alias("valid_from"),
        F.first("title").alias("title"),
        F.sum("_n").cast("long").alias("sightings"),
    )
    following = periods.select(
        "canonical_url", (F.col("_period") - 1).alias("_period"), F.col("valid_from").alias("valid_to")
    )
    return periods.join(following, ["canonical_url", "_period"], "left").select(
        "canonical_url",
        "valid_from",
        "valid_to",
        "title",
        F.col("valid_to").isNull().alias("is_current"),
        "sightings",
    )


def session_summary(wh: DataFrame) -> DataFrame:
    """Per session: rows, distinct URLs, loads, known authors and load times."""
    return (
        wh.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("url").alias("distinct_urls"),
            F.countDistinct("processed_at").alias("loads"),
            F.count_if(known_author()).alias("known_authors"),
            F.min("processed_at").alias("first_processed_at"),
            F.max("processed_at").alias("last_processed_at"),
        )
    )


def title_metrics_backfill(wh: DataFrame) -> DataFrame:
    """Every warehouse row with ``title_length`` and ``title_word_count`` added."""
    return wh.select(
        *WAREHOUSE_COLUMNS,
        code_points("title").alias("title_length"),
        word_count("title").alias("title_word_count"),
    )


def pack_envelopes(wh: DataFrame) -> DataFrame:
    """Nest each session's rows back into one envelope.

    Elements are ordered by scraped_at (nulls last), then url, title, author,
    description and source; the count is the number of elements.
    """
    article = F.struct(*[F.col(c) for c in ARTICLE_FIELDS])
    sort_key = F.struct(
        F.col("scraped_at").isNull().alias("k0"),
        F.col("scraped_at").alias("k1"),
        *[F.col(c).alias(f"k_{c}") for c in ("url", "title", "author", "description", "source")],
        article.alias("a"),
    )
    grouped = (
        wh.where(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(F.min("timestamp").alias("timestamp"), F.sort_array(F.collect_list(sort_key)).alias("_items"))
    )
    return grouped.select(
        "session_id",
        "timestamp",
        F.size("_items").cast("long").alias("articles_count"),
        F.transform("_items", lambda x: x["a"]).alias("articles"),
    )


# Reference SQL (DuckDB, tables registered as views) for the reports above.
# ``WS`` stands for the Python whitespace class and is substituted on import.

SITE_DAILY_VOLUME_SQL = """
SELECT source, CAST(TRY_CAST(scraped_at AS TIMESTAMP) AS DATE) AS day,
       COUNT(*) AS rows, COUNT(DISTINCT split_part(url, '#', 1)) AS stories
FROM warehouse_articles WHERE scraped_at IS NOT NULL
GROUP BY 1, 2
"""

AUTHOR_LEADERBOARD_SQL = """
WITH named AS (
  SELECT source, author, split_part(url, '#', 1) AS story FROM warehouse_articles
  WHERE source IS NOT NULL AND author NOT IN ('By Unknown', '')
    AND NOT regexp_full_match(author, 'By[WS]*')),
per AS (SELECT source, author, COUNT(DISTINCT story) AS stories FROM named GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY source ORDER BY stories DESC, author ASC) AS rank FROM per)
SELECT source, CAST(rank AS INTEGER) AS rank, author, stories FROM ranked WHERE rank <= 10
"""

DESCRIPTION_COVERAGE_SQL = """
SELECT source, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE description IS NOT NULL AND regexp_matches(description, '[^WS]')) AS with_description,
       (COUNT(*) FILTER (WHERE description IS NOT NULL AND regexp_matches(description, '[^WS]')))::DOUBLE / COUNT(*) AS share
FROM warehouse_articles GROUP BY 1
"""

FRAGMENT_TWINS_SQL = """
SELECT split_part(url, '#', 1) AS canonical_url, COUNT(DISTINCT url) AS variants,
       list_sort(list_distinct(list(url))) AS urls, COUNT(*) AS rows
FROM warehouse_articles GROUP BY 1 HAVING COUNT(DISTINCT url) >= 2
"""

DEDUP_RERUNS_SQL = """
SELECT url, title, author, description, scraped_at, source, MIN(processed_at) AS processed_at,
       session_id, timestamp, articles_count, COUNT(*) AS copies
FROM warehouse_articles
GROUP BY url, title, author, description, scraped_at, source, session_id, timestamp, articles_count
"""

SESSION_SUMMARY_SQL = """
SELECT session_id, COUNT(*) AS rows, COUNT(DISTINCT url) AS distinct_urls, COUNT(DISTINCT processed_at) AS loads,
       COUNT(*) FILTER (WHERE author NOT IN ('By Unknown', '')) AS known_authors,
       MIN(processed_at) AS first_processed_at, MAX(processed_at) AS last_processed_at
FROM warehouse_articles WHERE session_id IS NOT NULL GROUP BY 1
"""

TITLE_METRICS_BACKFILL_SQL = """
SELECT url, title, author, description, scraped_at, source, processed_at, session_id, timestamp, articles_count,
       CAST(length(title) AS BIGINT) AS title_length,
       CAST(len(regexp_extract_all(title, '[^WS]+')) AS BIGINT) AS title_word_count
FROM warehouse_articles
"""

LATEST_STORY_VERSION_SQL = """
WITH r AS (
  SELECT *, split_part(url, '#', 1) AS canonical_url,
         row_number() OVER (PARTITION BY split_part(url, '#', 1)
           ORDER BY TRY_CAST(scraped_at AS TIMESTAMP) DESC NULLS LAST, processed_at DESC,
                    title ASC, author ASC, description ASC, url ASC) AS rn,
         COUNT(DISTINCT session_id) OVER (PARTITION BY split_part(url, '#', 1)) AS sessions,
         COUNT(*) OVER (PARTITION BY split_part(url, '#', 1)) AS rows
  FROM warehouse_articles)
SELECT canonical_url, url, title, author, description, source, scraped_at, session_id, sessions, rows
FROM r WHERE rn = 1
"""

TITLE_HISTORY_SQL = """
WITH s AS (
  SELECT split_part(url, '#', 1) AS c, TRY_CAST(scraped_at AS TIMESTAMP) AS ts, title, COUNT(*) AS n
  FROM warehouse_articles WHERE TRY_CAST(scraped_at AS TIMESTAMP) IS NOT NULL GROUP BY 1, 2, 3),
m AS (
  SELECT *, CASE WHEN row_number() OVER w > 1 AND (lag(title) OVER w IS NOT DISTINCT FROM title) THEN 0 ELSE 1 END AS new
  FROM s WINDOW w AS (PARTITION BY c ORDER BY ts, title)),
p AS (SELECT *, SUM(new) OVER (PARTITION BY c ORDER BY ts, title ROWS UNBOUNDED PRECEDING) AS pid FROM m),
g AS (SELECT c, pid, MIN(ts) AS valid_from, arg_min(title, ts) AS title, SUM(n) AS sightings FROM p GROUP BY 1, 2)
SELECT c AS canonical_url, valid_from, lead(valid_from) OVER (PARTITION BY c ORDER BY pid) AS valid_to, title,
       lead(valid_from) OVER (PARTITION BY c ORDER BY pid) IS NULL AS is_current, CAST(sightings AS BIGINT) AS sightings
FROM g
"""


def author_alias_candidates(wh: DataFrame) -> DataFrame:
    """Author lines that name the same person in different spellings.

    The name is the author line without its leading "By" and whitespace,
    lower-cased with runs of whitespace collapsed; "ByAnn Lee", "By Ann Lee"
    and "by ann  lee" share the name "ann lee".  One row per name written in
    two or more ways, with every spelling and the rows of each.
    """
    ws = f"[{PY_WHITESPACE}]"
    name = F.lower(
        F.regexp_replace(F.regexp_replace(F.col("author"), f"^(?i:by){ws}*", ""), f"{ws}+", " ")
    )
    named = wh.where(known_author()).select(F.trim(name).alias("name"), "author")
    per_spelling = named.where(F.col("name") != "").groupBy("name", "author").agg(F.count(F.lit(1)).alias("rows"))
    return (
        per_spelling.groupBy("name")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sort_array(F.collect_list(F.struct("author", "rows"))).alias("variants"),
            F.sum("rows").cast("long").alias("rows"),
        )
        .where(F.col("spellings") >= 2)
    )


def story_lifetime(story: DataFrame, wh: DataFrame) -> DataFrame:
    """Per story: first and last fetch, first and last warehouse load, and the
    seconds from its first fetch to its first load.

    Both sides are reduced to one row per story by aggregations that combine
    map-side before they are joined, so the polled live page is no hot key.
    A story seen on one side only keeps nulls for the other.
    """
    from ..functions.text import seconds_between

    fetched = story.groupBy(canonical_url("url").alias("canonical_url")).agg(
        F.countDistinct("fetch_id").alias("fetches"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    loaded = wh.groupBy(canonical_url("url").alias("canonical_url")).agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.min("processed_at").alias("first_loaded_at"),
        F.max("processed_at").alias("last_loaded_at"),
    )
    both = fetched.join(loaded, "canonical_url", "full")
    return both.select(
        "canonical_url",
        F.coalesce("fetches", F.lit(0)).cast("long").alias("fetches"),
        "first_fetched_at",
        "last_fetched_at",
        F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
        "first_loaded_at",
        "last_loaded_at",
        seconds_between("first_loaded_at", "first_fetched_at").alias("fetch_to_load_seconds"),
    )


# Reference SQL (DuckDB) for ``story_lifetime``.
STORY_LIFETIME_SQL = """
WITH f AS (SELECT split_part(url, '#', 1) AS canonical_url, COUNT(DISTINCT fetch_id) AS fetches,
                  MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
           FROM story_html GROUP BY 1),
w AS (SELECT split_part(url, '#', 1) AS canonical_url, COUNT(*) AS loaded_rows,
             MIN(processed_at) AS first_loaded_at, MAX(processed_at) AS last_loaded_at
      FROM warehouse_articles GROUP BY 1)
SELECT COALESCE(f.canonical_url, w.canonical_url) AS canonical_url, COALESCE(fetches, 0) AS fetches,
       first_fetched_at, last_fetched_at, COALESCE(loaded_rows, 0) AS loaded_rows, first_loaded_at, last_loaded_at,
       (epoch_us(first_loaded_at) - epoch_us(first_fetched_at)) / 1e6 AS fetch_to_load_seconds
FROM f FULL OUTER JOIN w ON f.canonical_url = w.canonical_url
"""

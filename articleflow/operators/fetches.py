"""Operators over the article-page fetch log (``story_html``).

The log is delivered at least once: a record can arrive twice with the same
``fetch_id``.  Every report first reduces to one row per ``fetch_id``, but on
narrow columns only, so page bodies are never shuffled.  The polled live page
is a hot key (about a tenth of all fetches): per-URL results are built from
aggregations that combine map-side, and the ordered comparison in
``page_change_count`` is split by day before the per-URL step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..contract import UNKNOWN_AUTHOR
from ..functions.html import meta_tags
from ..functions.text import canonical_url, py_strip, seconds_between, url_host
from ..runtime import spread


def is_ok(status: Column | str = "status", html: Column | str = "html") -> Column:
    """A successful fetch: status 200 with a stored body."""
    s = F.col(status) if isinstance(status, str) else status
    h = F.col(html) if isinstance(html, str) else html
    return (s == 200) & h.isNotNull()


def distinct_fetches(story: DataFrame, *cols: str | Column) -> DataFrame:
    """One row per ``fetch_id`` over the given (narrow) columns.

    Copies of a fetch are identical, so equal rows collapse in hash aggregates.
    """
    return story.select("fetch_id", *cols).distinct()


# Comments, elements whose content is plain text, <meta> tags (group 2) and all other
# tags, in document order.  So a tag quoted in a script, or a comment mark inside an
# attribute, is never taken for the real thing.  A quote mark opens a value only right
# after "="; elsewhere it is a character like any other.  Possessive quantifiers keep long
# tags from exhausting the stack.
_ATTRIBUTES = r"""(?:[^>"'=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+|["'])*+>"""
MARKUP = (
    r"(?is)<!--.*?(?:-->|\z)"
    r"|<(script|style|textarea|title)\b" + _ATTRIBUTES + r".*?(?:</\1\s*+>|\z)"
    r"|(<meta\b" + _ATTRIBUTES + r")|</?[a-z]" + _ATTRIBUTES
)


def meta_markup(html: Column | str) -> Column:
    """Only the real ``<meta>`` tags of a page, cut out JVM-side.

    The HTML reader then parses a few hundred bytes per page instead of the
    whole body, which keeps the Python step small on the largest table.
    """
    h = F.col(html) if isinstance(html, str) else html
    return F.array_join(F.regexp_extract_all(h, F.lit(MARKUP), 2), "")


def page_metadata(story: DataFrame) -> DataFrame:
    """Author line and description of every successful page fetch.

    Author: the first ``name="author"`` meta; only when there is none, the
    first ``property="article:author"``.  Non-empty content gives ``"By "`` +
    stripped content, otherwise ``"By Unknown"``.  Description: the content of
    the first ``name="description"`` meta, untrimmed, else ''.

    Tags are read on every delivered copy and the result is reduced to one row
    per fetch afterwards, so only the small result is shuffled.
    """
    metas = F.col("_metas")
    by_name = F.get(F.filter(metas, lambda m: m["name"] == "author"), 0)
    by_property = F.get(F.filter(metas, lambda m: m["property"] == "article:author"), 0)
    tag = F.coalesce(by_name, by_property)
    content = tag["content"]
    author = F.when(content.isNotNull() & (content != ""), F.concat(F.lit("By "), py_strip(content))).otherwise(
        F.lit(UNKNOWN_AUTHOR)
    )
    desc = F.coalesce(F.get(F.filter(metas, lambda m: m["name"] == "description"), 0)["content"], F.lit(""))
    ok = spread(story.where(is_ok()).select("fetch_id", "url", "crawl_id", "fetched_at", "html"))
    read = ok.select("fetch_id", "url", "crawl_id", "fetched_at", meta_tags(meta_markup("html")).alias("_metas"))
    return read.select(
        "fetch_id", "url", "crawl_id", "fetched_at", author.alias("author"), desc.alias("description")
    ).distinct()


def fetch_failure_report(story: DataFrame) -> DataFrame:
    """Fetch outcomes per host."""
    f = distinct_fetches(story, "url", "status", F.col("html").isNotNull().alias("has_html"))
    s = F.col("status")
    outcome = (
        F.when((s == 200) & F.col("has_html"), F.lit("ok"))
        .when(s == 404, F.lit("not_found"))
        .when((s >= 500) & (s <= 599), F.lit("server_error"))
        .when(s.isNull(), F.lit("timeout"))
        .otherwise(F.lit("other"))
    )
    return f.groupBy(url_host("url").alias("host"), outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("fetches"))


def late_fetch_report(story: DataFrame, late_after_seconds: float = 3600.0) -> DataFrame:
    """Per host and fetch day: fetches, late arrivals and the largest delay."""
    f = distinct_fetches(story, "url", "fetched_at", "stored_at")
    delay = seconds_between("stored_at", "fetched_at")
    return (
        f.select(url_host("url").alias("host"), F.to_date("fetched_at").alias("day"), delay.alias("_d"))
        .groupBy("host", "day")
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if(F.col("_d") > late_after_seconds).alias("late"),
            F.max("_d").alias("max_delay_seconds"),
        )
    )


def url_fetch_daily(story: DataFrame) -> DataFrame:
    """Per story URL and day: fetches, successful fetches and crawl fetches."""
    f = distinct_fetches(story, "url", "crawl_id", "fetched_at", is_ok().alias("_ok"))
    return (
        f.groupBy(canonical_url("url").alias("canonical_url"), F.to_date("fetched_at").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("fetches"),
            F.count_if("_ok").alias("ok_fetches"),
            F.count_if(F.col("crawl_id").isNotNull()).alias("crawl_fetches"),
        )
    )


def fetch_delay_quantiles(story: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per host: approximate 50th, 95th and 99th percentile of storage delay."""
    f = distinct_fetches(story, "url", "fetched_at", "stored_at")
    d = seconds_between("stored_at", "fetched_at")
    q = F.percentile_approx(d, [0.5, 0.95, 0.99], accuracy)
    return (
        f.groupBy(url_host("url").alias("host"))
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "host",
            "n",
            F.col("_q")[0].alias("p50_seconds"),
            F.col("_q")[1].alias("p95_seconds"),
            F.col("_q")[2].alias("p99_seconds"),
        )
    )


def page_change_count(story: DataFrame) -> DataFrame:
    """Per story URL: how often the stored body changed between consecutive
    successful fetches (ordered by fetched_at, then fetch_id).

    Bodies are compared by SHA-256 digest so only 32-byte digests move.  The
    ordered comparison runs within (story, day) slices, so a story polled all
    year is spread over many tasks; each slice's first body is then compared
    with the previous slice's last body in a small per-story pass.
    """
    ok = (
        story.where(is_ok())
        .select("fetch_id", "url", "fetched_at", F.sha2("html", 256).alias("_h"))
        .dropDuplicates(["fetch_id"])
        .select(
            canonical_url("url").alias("canonical_url"),
            F.to_date("fetched_at").alias("_day"),
            "fetched_at",
            "fetch_id",
            "_h",
        )
    )
    order = Window.partitionBy("canonical_url", "_day").orderBy("fetched_at", "fetch_id")
    prev = F.lag("_h").over(order)
    flagged = ok.withColumn("_chg", F.when(prev.isNotNull() & (prev != F.col("_h")), 1).otherwise(0))
    slices = flagged.groupBy("canonical_url", "_day").agg(
        F.sum("_chg").alias("_inner"),
        F.min(F.struct("fetched_at", "fetch_id", "_h")).alias("_first"),
        F.max(F.struct("fetched_at", "fetch_id", "_h")).alias("_last"),
        F.count(F.lit(1)).alias("_n"),
    )
    by_day = Window.partitionBy("canonical_url").orderBy("_day")
    prev_last = F.lag(F.col("_last._h")).over(by_day)
    slices = slices.withColumn(
        "_edge", F.when(prev_last.isNotNull() & (prev_last != F.col("_first._h")), 1).otherwise(0)
    )
    changes = slices.groupBy("canonical_url").agg(
        F.sum("_n").cast("long").alias("ok_fetches"),
        (F.sum("_inner") + F.sum("_edge")).cast("long").alias("changes"),
        F.min("_first.fetched_at").alias("first_fetched_at"),
        F.max("_last.fetched_at").alias("last_fetched_at"),
    )
    bodies = ok.groupBy("canonical_url").agg(F.countDistinct("_h").alias("distinct_bodies"))
    return changes.join(bodies, "canonical_url").select(
        "canonical_url", "ok_fetches", "distinct_bodies", "changes", "first_fetched_at", "last_fetched_at"
    )


def latest_page_per_url(meta: DataFrame) -> DataFrame:
    """One page per story URL: the latest fetch (then the highest fetch_id).

    ``max`` over a struct is an aggregation combined map-side, so the polled
    live page does not gather its fetches on one task.
    """
    best = meta.groupBy(canonical_url("url").alias("canonical_url")).agg(
        F.max(F.struct("fetched_at", "fetch_id", "author", "description")).alias("_b")
    )
    return best.select(
        "canonical_url",
        F.col("_b.fetch_id").alias("fetch_id"),
        F.col("_b.fetched_at").alias("fetched_at"),
        F.col("_b.author").alias("author"),
        F.col("_b.description").alias("description"),
    )


# Reference SQL (DuckDB, tables registered as views) for the reports above.
_HOST_SQL = "lower(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)', 1))"
_ONE_PER_FETCH_SQL = "(SELECT * FROM story_html QUALIFY row_number() OVER (PARTITION BY fetch_id) = 1)"

FETCH_FAILURE_REPORT_SQL = f"""
SELECT {_HOST_SQL} AS host,
       CASE WHEN status = 200 AND html IS NOT NULL THEN 'ok' WHEN status = 404 THEN 'not_found'
            WHEN status BETWEEN 500 AND 599 THEN 'server_error' WHEN status IS NULL THEN 'timeout'
            ELSE 'other' END AS outcome,
       COUNT(*) AS fetches
FROM {_ONE_PER_FETCH_SQL} GROUP BY 1, 2
"""

LATE_FETCH_REPORT_SQL = f"""
SELECT {_HOST_SQL} AS host, CAST(fetched_at AS DATE) AS day, COUNT(*) AS fetches,
       COUNT(*) FILTER (WHERE epoch_us(stored_at) - epoch_us(fetched_at) > 3600000000) AS late,
       MAX(epoch_us(stored_at) - epoch_us(fetched_at)) / 1e6 AS max_delay_seconds
FROM {_ONE_PER_FETCH_SQL} GROUP BY 1, 2
"""

URL_FETCH_DAILY_SQL = f"""
SELECT split_part(url, '#', 1) AS canonical_url, CAST(fetched_at AS DATE) AS day, COUNT(*) AS fetches,
       COUNT(*) FILTER (WHERE status = 200 AND html IS NOT NULL) AS ok_fetches,
       COUNT(crawl_id) AS crawl_fetches
FROM {_ONE_PER_FETCH_SQL} GROUP BY 1, 2
"""

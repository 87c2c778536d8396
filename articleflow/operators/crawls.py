"""Reports over the crawl run table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import seconds_between


def max_consecutive_gap(events: DataFrame, key: str, ts: str) -> DataFrame:
    """Per ``key``: the largest gap in seconds between consecutive ``ts`` values.

    Computed in (key, day) slices first, so a key holding a large share of
    the rows is spread over many tasks; a second, small per-key pass over the
    slice summaries adds the gaps that cross from one slice to the next.
    Equal times give a gap of 0; fewer than two events give null.
    """
    sliced = events.select(key, ts, F.to_date(ts).alias("_day"))
    order = Window.partitionBy(key, "_day").orderBy(ts)
    inner = sliced.withColumn("_gap", seconds_between(F.col(ts), F.lag(ts).over(order)))
    slices = inner.groupBy(key, "_day").agg(
        F.max("_gap").alias("_inner"), F.min(ts).alias("_first"), F.max(ts).alias("_last")
    )
    by_day = Window.partitionBy(key).orderBy("_day")
    edges = slices.withColumn("_edge", seconds_between(F.col("_first"), F.lag("_last").over(by_day)))
    return edges.groupBy(key).agg(F.greatest(F.max("_inner"), F.max("_edge")).alias("max_gap_seconds"))


def crawl_schedule_gaps(crawls: DataFrame, sites: DataFrame) -> DataFrame:
    """Per site (also without crawls): crawls, time range, longest gap, aborted runs."""
    stats = crawls.groupBy("site_id").agg(
        F.count(F.lit(1)).alias("crawls"),
        F.min("started_at").alias("first_started_at"),
        F.max("started_at").alias("last_started_at"),
        F.count_if(F.col("finished_at").isNull()).alias("aborted"),
    )
    gaps = max_consecutive_gap(crawls.where(F.col("started_at").isNotNull()), "site_id", "started_at")
    out = sites.select("site_id", "site_name").join(stats, "site_id", "left").join(gaps, "site_id", "left")
    return out.select(
        "site_id",
        "site_name",
        F.coalesce("crawls", F.lit(0)).cast("long").alias("crawls"),
        "first_started_at",
        "last_started_at",
        "max_gap_seconds",
        F.coalesce("aborted", F.lit(0)).cast("long").alias("aborted"),
    )


def session_id_collisions(crawls: DataFrame) -> DataFrame:
    """Session ids shared by two or more crawls (ids have one-second resolution)."""
    return (
        crawls.groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("crawls"),
            F.sort_array(F.collect_list("crawl_id")).alias("crawl_ids"),
            F.countDistinct("site_id").alias("sites"),
            F.min("started_at").alias("first_started_at"),
            F.max("started_at").alias("last_started_at"),
        )
        .where(F.col("crawls") >= 2)
    )


# Reference SQL (DuckDB, tables registered as views) for the reports above.

SESSION_ID_COLLISIONS_SQL = """
SELECT session_id, COUNT(*) AS crawls, list_sort(list(crawl_id)) AS crawl_ids, COUNT(DISTINCT site_id) AS sites,
       MIN(started_at) AS first_started_at, MAX(started_at) AS last_started_at
FROM crawls GROUP BY 1 HAVING COUNT(*) >= 2
"""

CRAWL_SCHEDULE_GAPS_SQL = """
WITH g AS (
  SELECT site_id, started_at, finished_at,
         (epoch_us(started_at) - epoch_us(lag(started_at) OVER (PARTITION BY site_id ORDER BY started_at))) / 1e6 AS gap
  FROM crawls)
SELECT s.site_id, s.site_name, COUNT(g.site_id) AS crawls, MIN(g.started_at) AS first_started_at,
       MAX(g.started_at) AS last_started_at, MAX(g.gap) AS max_gap_seconds,
       COUNT(g.site_id) FILTER (WHERE g.finished_at IS NULL) AS aborted
FROM sites s LEFT JOIN g ON g.site_id = s.site_id GROUP BY 1, 2
"""

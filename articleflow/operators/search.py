"""Words of the warehouse's stories: a ranked search index and weekly trends."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import canonical_url
from ..runtime import bounded_broadcast
from .similarity import TOKEN
from .warehouse import latest_story_version, scrape_day


def words(text: Column | str) -> Column:
    """Lower-cased runs of letters and digits, in order, with repeats."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), 0)


def story_search_index(wh: DataFrame, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """One row per word and story that holds it, with the weight it adds to the story's rank.

    The weight is BM25 over title and description: rare words count more, and so do words
    that a short story repeats.  A search adds up the weights of its words.
    """
    stories = latest_story_version(wh).select("canonical_url", words("title").alias("_title"), words("description").alias("_text"))
    stories = stories.withColumn("_size", F.coalesce(F.size("_title"), F.lit(0)) + F.coalesce(F.size("_text"), F.lit(0)))
    totals = stories.agg(F.count(F.lit(1)).alias("n"), F.avg("_size").alias("mean")).first()
    marked = lambda own, title: F.transform(own, lambda w: F.struct(w.alias("word"), F.lit(title).alias("title")))
    tagged = F.concat(marked("_title", True), marked("_text", False))
    hits = stories.select("canonical_url", "_size", F.explode(tagged).alias("w")).groupBy(F.col("w.word").alias("word"), "canonical_url", "_size").agg(
        F.count_if("w.title").alias("title_hits"), F.count_if(~F.col("w.title")).alias("description_hits")
    )
    held = bounded_broadcast(hits.groupBy("word").agg(F.count(F.lit(1)).alias("_n")))
    n, t = F.col("_n"), F.col("title_hits") + F.col("description_hits")
    rare = F.log(1 + (F.lit(totals["n"]) - n + 0.5) / (n + 0.5))
    weight = rare * (k1 + 1) * t / (t + k1 * (1 - b + b * F.col("_size") / F.lit(totals["mean"])))
    return hits.join(held, "word").select("word", "canonical_url", "title_hits", "description_hits", weight.alias("weight"))


def weekly_trending_words(wh: DataFrame, top: int = 20, weeks_before: int = 4) -> DataFrame:
    """Per week, the words whose share of story titles rose most against the weeks before.

    A story counts once in each week in which it has a row.  Each week's counts are also
    handed on to the following weeks, so no week is joined with the others.
    """
    week = F.date_trunc("week", scrape_day()).cast("date")
    rows = wh.select(week.alias("week"), canonical_url("url").alias("_story"), F.array_distinct(words("title")).alias("_words")).where("week IS NOT NULL")

    def with_past(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
        ahead = F.explode(F.sequence(F.lit(0), F.lit(weeks_before)))
        handed = counts.select("*", ahead.alias("_k")).withColumn("week", F.date_add("week", F.col("_k") * 7))
        now = F.when(F.col("_k") == 0, F.col("n")).otherwise(0)
        sums = handed.groupBy("week", *keys).agg(F.sum(now).alias(name), F.sum(F.col("n") - now).alias(f"previous_{name}"))
        return sums.where(F.col(name) > 0)

    stories = with_past(rows.groupBy("week").agg(F.countDistinct("_story").alias("n")), [], "week_stories")
    held = rows.select("week", "_story", F.explode("_words").alias("word")).distinct()
    counts = with_past(held.groupBy("week", "word").agg(F.count(F.lit(1)).alias("n")), ["word"], "stories")
    rise = F.col("stories") * F.col("previous_week_stories") - F.col("previous_stories") * F.col("week_stories")
    ranked = counts.join(bounded_broadcast(stories), "week").withColumn("_rise", rise).where(F.col("_rise") > 0)
    order = Window.partitionBy("week").orderBy(F.desc("_rise"), "word")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select(
        "week", "rank", "word", "stories", "week_stories", "previous_stories", "previous_week_stories"
    )

"""Ready-to-run jobs over a folder of crawl tables.

Every function takes a ``SparkSession`` and the folder that holds the tables
as ``<name>.parquet`` (``sites``, ``crawls``, ``listing_html``,
``story_html``, ``envelope_files``, ``warehouse_articles``) and returns a
DataFrame.  Jobs that write (loads, exports, snapshots, streams) put their
output under the session's shared work folder (``spark.checkpoint.dir``) in a
folder of their own run, and return what they wrote as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .contract import ARTICLE_FIELDS
from .operators import archive, crawl, fetches, page_texts, records, search, similarity, stories, warehouse
from .operators import crawls as crawls_ops
from .plans import crawl as crawl_plan
from .plans import load
from .runtime import Tables, new_run_dir
from .sources.envelopes import parse_envelopes, read_envelopes as _read_envelopes
from .sources.sinks import TableTarget, load_snapshot, save_snapshot, write_json_lines, write_table
from .streaming import jobs as streams
from .streaming.jobs import StreamPaths


def _parsed(spark: SparkSession, base: str) -> DataFrame:
    return parse_envelopes(Tables(spark, base)("envelope_files"))


def _warehouse(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base)("warehouse_articles")


# --- envelope files -------------------------------------------------------


def read_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Kind and typed header of every archived envelope file."""
    return _read_envelopes(Tables(spark, base)("envelope_files"))


def unnest_articles(spark: SparkSession, base: str) -> DataFrame:
    """One row per article record with the envelope header copied on."""
    return records.unnest_articles(_parsed(spark, base))


def limit_records(spark: SparkSession, base: str, limit: int | None = 10) -> DataFrame:
    """The first ``limit`` records of every envelope."""
    return records.limit_records(_parsed(spark, base), limit)


def fill_defaults(spark: SparkSession, base: str) -> DataFrame:
    """Raw records with the contract defaults applied per file."""
    t = Tables(spark, base)
    parsed = records.site_source(_parsed(spark, base).withColumn("keys", records.file_keys()), t("sites"))
    rows = records.unnest_articles(parsed, keep=("keys", "site_source"))
    return records.fill_defaults(rows).select(
        "file_path", "pos", "url", "title", "author", "description", "scraped_at", "source", "absent_fields"
    )


def check_contract(spark: SparkSession, base: str) -> DataFrame:
    """Per file: required fields that are a key of no record."""
    return records.check_contract(_parsed(spark, base))


def validate_batch(spark: SparkSession, base: str) -> DataFrame:
    """Per file: emptiness and missing critical fields."""
    return records.validate_batch(_parsed(spark, base))


def null_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per file and critical field: null counts of the raw records."""
    return records.null_audit(_parsed(spark, base))


def quarantine_report(spark: SparkSession, base: str) -> DataFrame:
    """Files a load rejects, with the first rule each breaks."""
    return records.quarantine_report(_parsed(spark, base))


def record_key_profile(spark: SparkSession, base: str) -> DataFrame:
    """Per key name over all records: how often it occurs and holds null."""
    return records.record_key_profile(_parsed(spark, base))


def declared_vs_actual_count(spark: SparkSession, base: str) -> DataFrame:
    """Per envelope: declared count against records present."""
    return records.declared_vs_actual(_parsed(spark, base))


def author_style_report(spark: SparkSession, base: str) -> DataFrame:
    """Per source: how author lines are written in raw records."""
    return records.author_style_report(records.unnest_articles(_parsed(spark, base)))


def duplicate_envelope_files(spark: SparkSession, base: str) -> DataFrame:
    """Groups of files with byte-identical payloads."""
    return archive.duplicate_envelope_files(Tables(spark, base)("envelope_files"))


def load_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Per archived session: loaded, partly loaded or not loaded."""
    return archive.load_reconciliation(_parsed(spark, base), _warehouse(spark, base))


def transformed_articles(spark: SparkSession, base: str) -> DataFrame:
    """The rows a load produces, without writing them."""
    t = Tables(spark, base)
    return records.transform_articles(_parsed(spark, base), t("sites"))


# --- warehouse table ------------------------------------------------------


def site_daily_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per source and scrape day: loaded rows and distinct stories."""
    return warehouse.site_daily_volume(_warehouse(spark, base))


def author_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    """Per source: the ten authors with the most distinct stories."""
    return warehouse.author_leaderboard(_warehouse(spark, base))


def approx_distinct_stories(spark: SparkSession, base: str) -> DataFrame:
    """Per source: rows and an estimate of distinct stories."""
    return warehouse.approx_distinct_stories(_warehouse(spark, base))


def approx_top_authors(spark: SparkSession, base: str) -> DataFrame:
    """Authors holding at least one percent of rows with a known author."""
    return warehouse.top_authors(_warehouse(spark, base))


def description_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per source: the share of rows with a usable description."""
    return warehouse.description_coverage(_warehouse(spark, base))


def fragment_twins(spark: SparkSession, base: str) -> DataFrame:
    """Stories stored under URLs that differ only in their fragment."""
    return warehouse.fragment_twins(_warehouse(spark, base))


def latest_story_version(spark: SparkSession, base: str) -> DataFrame:
    """One current row per story."""
    return warehouse.latest_story_version(_warehouse(spark, base))


def warehouse_session_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per session: rows, distinct URLs, loads and known authors."""
    return warehouse.session_summary(_warehouse(spark, base))


def title_metrics_backfill(spark: SparkSession, base: str) -> DataFrame:
    """Every warehouse row with its title length and word count."""
    return warehouse.title_metrics_backfill(_warehouse(spark, base))


def pack_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse rows nested back into one envelope per session."""
    return warehouse.pack_envelopes(_warehouse(spark, base))


# --- fetch log ------------------------------------------------------------


def _story(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base)("story_html")


def page_metadata(spark: SparkSession, base: str) -> DataFrame:
    """Author line and description of every successful page fetch."""
    return fetches.page_metadata(_story(spark, base)).select("fetch_id", "url", "author", "description")


def fetch_failure_report(spark: SparkSession, base: str) -> DataFrame:
    """Fetch outcomes per host."""
    return fetches.fetch_failure_report(_story(spark, base))


def late_fetch_report(spark: SparkSession, base: str) -> DataFrame:
    """Per host and day: fetches that reached storage over an hour late."""
    return fetches.late_fetch_report(_story(spark, base))


def url_fetch_daily(spark: SparkSession, base: str) -> DataFrame:
    """Per story URL and day: fetches, successful and crawl fetches."""
    return fetches.url_fetch_daily(_story(spark, base))


def approx_fetch_delay_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per host: approximate storage-delay percentiles."""
    return fetches.fetch_delay_quantiles(_story(spark, base))


def page_change_count(spark: SparkSession, base: str) -> DataFrame:
    """Per story URL: how often the stored page changed."""
    return fetches.page_change_count(_story(spark, base))


def latest_page_per_url(spark: SparkSession, base: str) -> DataFrame:
    """The latest successful page per story URL (see ``plans.maintain`` for the merged table)."""
    return fetches.latest_page_per_url(fetches.page_metadata(_story(spark, base)))


# --- crawl pages ----------------------------------------------------------


def _crawl_inputs(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return t("listing_html"), t("story_html"), t("crawls"), t("sites")


def extract_anchors(spark: SparkSession, base: str) -> DataFrame:
    """Every anchor of every stored listing page."""
    return crawl.extract_anchors(Tables(spark, base)("listing_html"))


def crawl_links(spark: SparkSession, base: str) -> DataFrame:
    """Ordered, deduplicated story links per crawl."""
    listing, _, crawls, sites = _crawl_inputs(spark, base)
    return crawl.crawl_links(crawl.extract_anchors(listing), crawl.crawl_info(crawls, sites))


def fallback_usage(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl: home-page links and what the fallback page added."""
    listing, _, crawls, sites = _crawl_inputs(spark, base)
    info = crawl.crawl_info(crawls, sites)
    return crawl.fallback_usage(crawl.crawl_links(crawl.extract_anchors(listing), info), info)


def enrich_links(spark: SparkSession, base: str) -> DataFrame:
    """Author and description of each crawl's first links."""
    listing, story, crawls, sites = _crawl_inputs(spark, base)
    info = crawl.crawl_info(crawls, sites)
    links = crawl.crawl_links(crawl.extract_anchors(listing), info)
    return crawl.enrich_links(links, info, fetches.page_metadata(crawl.crawl_fetches(story)))


def backfill_links(spark: SparkSession, base: str) -> DataFrame:
    """Placeholder articles added up to a crawl's minimum."""
    listing, _, crawls, sites = _crawl_inputs(spark, base)
    info = crawl.crawl_info(crawls, sites)
    return crawl.backfill_links(crawl.crawl_links(crawl.extract_anchors(listing), info), info)


def crawl_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """One envelope per crawl, without writing it."""
    listing, story, crawls, sites = _crawl_inputs(spark, base)
    return crawl.crawl_envelopes(listing, story, crawls, sites)


def author_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl: articles and articles with a known author."""
    return crawl.author_coverage(crawl_envelopes(spark, base))


def crawl_yield_report(spark: SparkSession, base: str) -> DataFrame:
    """Per crawl: the funnel from anchors to known authors."""
    listing, story, crawls, sites = _crawl_inputs(spark, base)
    return crawl.crawl_yield(listing, story, crawls, sites)


def orphan_story_fetches(spark: SparkSession, base: str) -> DataFrame:
    """Crawl fetches for pages none of the crawl's links point to."""
    return crawl.orphan_fetches(_story(spark, base), crawl_links(spark, base))


def story_first_last_seen(spark: SparkSession, base: str) -> DataFrame:
    """Per linked story: first and last crawl, crawls and best position."""
    listing, _, crawls, sites = _crawl_inputs(spark, base)
    info = crawl.crawl_info(crawls, sites)
    return crawl.story_first_last_seen(crawl.crawl_links(crawl.extract_anchors(listing), info), info)


# --- loads, writes and maintained tables ----------------------------------

# Watermark used by the incremental jobs when none is stored yet.
INITIAL_WATERMARK = "2025-07-01 00:00:00"


def _files_sites(spark: SparkSession, base: str):
    t = Tables(spark, base)
    return t("envelope_files"), t("sites")


def load_articles(spark: SparkSession, base: str) -> DataFrame:
    """Run the full load into a fresh target and return the rows it appended."""
    files, sites = _files_sites(spark, base)
    run = new_run_dir(spark, "load_articles")
    target = TableTarget(path=f"{run}/warehouse")
    load.load_articles(files, sites, target, quarantine_dir=f"{run}/quarantine")
    return target.read(spark)


def run_metrics(spark: SparkSession, base: str) -> DataFrame:
    """The metrics row of one full load."""
    files, sites = _files_sites(spark, base)
    run = new_run_dir(spark, "run_metrics")
    report = load.load_articles(files, sites, TableTarget(path=f"{run}/warehouse"), quarantine_dir=f"{run}/quarantine")
    return report.metrics_frame(spark)


def load_articles_simple(spark: SparkSession, base: str) -> DataFrame:
    """Append records with metrics only; return the rows written, read back."""
    files, _ = _files_sites(spark, base)
    target = TableTarget(path=f"{new_run_dir(spark, 'load_articles_simple')}/warehouse")
    load.load_articles_simple(files, target)
    return target.read(spark)


def table_count(spark: SparkSession, base: str) -> DataFrame:
    """Rows of a copy of the warehouse before and after one appended load."""
    files, sites = _files_sites(spark, base)
    target = TableTarget(path=f"{new_run_dir(spark, 'table_count')}/warehouse")
    before = write_table(_warehouse(spark, base), target, mode="replace")
    report = load.load_articles(files, sites, target)
    after = target.count(spark)
    return spark.createDataFrame(
        [(before, report.metrics["records_inserted"], after)], "rows_before long, rows_appended long, rows_after long"
    )


def write_table_modes(spark: SparkSession, base: str) -> DataFrame:
    """Replace, then append, then a refused fail-mode write; the table read back."""
    rows = transformed_articles(spark, base)
    run = new_run_dir(spark, "write_table_modes")
    ns = "articleflow_" + run.rsplit("-", 1)[-1]
    target = TableTarget(table=f"{ns}.articles", location=f"{run}/articles")
    rows = rows.persist()
    try:
        write_table(rows, target, mode="replace")
        write_table(rows, target, mode="append")
        try:
            write_table(rows, target, mode="fail")
        except Exception as exc:  # the fail mode must refuse an existing table
            if "already exists" not in str(exc).lower() and "TABLE_OR_VIEW_ALREADY_EXISTS" not in str(exc):
                raise
        else:
            raise RuntimeError("fail mode wrote to an existing table")
    finally:
        rows.unpersist()
    return spark.read.parquet(f"{run}/articles")


def write_table_batched(spark: SparkSession, base: str, batch_size: int = 500) -> DataFrame:
    """Append the loaded rows in slices of at most ``batch_size``; the total written."""
    rows = transformed_articles(spark, base)
    target = TableTarget(path=f"{new_run_dir(spark, 'write_table_batched')}/warehouse")
    n = write_table(rows, target, mode="append", batch_size=batch_size)
    return spark.createDataFrame([(n,)], "rows_written long")


def snapshot_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Snapshot the raw records with their schema and read the snapshot back."""
    path = save_snapshot(unnest_articles(spark, base), new_run_dir(spark, "snapshots"), "raw_articles")
    return load_snapshot(spark, path)


def incremental_load_new_files(spark: SparkSession, base: str) -> DataFrame:
    """Load files newer than the stored watermark whose session is not loaded yet."""
    files, sites = _files_sites(spark, base)
    run = new_run_dir(spark, "incremental_load")
    batch, _ = load.load_new_files(
        files, _warehouse(spark, base), sites, f"{run}/warehouse", f"{run}/state", INITIAL_WATERMARK
    )
    return spark.read.parquet(batch)


def merge_articles_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge loaded rows into a copy of the warehouse keyed by session and URL.

    Rows without a session id cannot be keyed; they are written to a report
    folder of the run instead of being merged.
    """
    files, sites = _files_sites(spark, base)
    run = new_run_dir(spark, "merge_articles")
    table = load.article_table(f"{run}/warehouse")
    table.update(_warehouse(spark, base), lambda old, new: new)
    load.merge_articles(table, files, sites, quarantine_dir=f"{run}/quarantine", unkeyed_dir=f"{run}/unkeyed_rows")
    return table.read(spark)


def crawl_to_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Write one JSON envelope per crawl with its author coverage; return the envelopes."""
    listing, story, crawls, sites = _crawl_inputs(spark, base)
    env = crawl.crawl_envelopes(listing, story, crawls, sites)
    result = crawl_plan.export_envelopes(env, new_run_dir(spark, "crawl_envelopes"))
    return crawl_plan.read_envelope_lines(spark, result.envelopes_path)


def write_envelopes_jsonl(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes written as JSON Lines and read back with the envelope schema."""
    path = f"{new_run_dir(spark, 'envelopes_jsonl')}/envelopes"
    write_json_lines(crawl_envelopes(spark, base).select(*crawl.ENVELOPE_COLUMNS), path)
    return crawl_plan.read_envelope_lines(spark, path)


def crawl_to_envelopes_incremental(spark: SparkSession, base: str) -> DataFrame:
    """Envelopes of crawls started after the stored watermark."""
    listing, story, crawls, sites = _crawl_inputs(spark, base)
    run = new_run_dir(spark, "crawl_envelopes_incremental")
    batch, _ = crawl_plan.export_new_envelopes(
        listing, story, crawls, sites, f"{run}/envelopes", f"{run}/state", INITIAL_WATERMARK
    )
    return crawl_plan.read_envelope_lines(spark, batch)


# --- crawl table, load rows and similarity --------------------------------


def crawl_schedule_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per site: crawls, time range and the longest gap between starts."""
    t = Tables(spark, base)
    return crawls_ops.crawl_schedule_gaps(t("crawls"), t("sites"))


def session_id_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Session ids shared by two or more crawls."""
    return crawls_ops.session_id_collisions(Tables(spark, base)("crawls"))


def title_metrics_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Per source: title length and word statistics of the rows a load produces."""
    return records.title_metrics_by_source(transformed_articles(spark, base))


def approx_title_length_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Per source: approximate title-length percentiles of the rows a load produces."""
    return records.title_length_quantiles(transformed_articles(spark, base))


def near_duplicate_titles(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of stories whose current titles share almost all words."""
    return similarity.similar_pairs(warehouse.latest_titles(_warehouse(spark, base)))


def story_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Connected components of the near-duplicate title relation."""
    return similarity.story_clusters(similarity.story_links(warehouse.latest_titles(_warehouse(spark, base))))


# --- streaming jobs over the stored tables ----------------------------------


def _stream_paths(spark: SparkSession, base: str, table: str, job: str, side: bool = False) -> StreamPaths:
    run = new_run_dir(spark, job)
    return StreamPaths(
        source=Tables(spark, base).stream_source(table),
        output=f"{run}/output",
        checkpoint=f"{run}/checkpoint",
        side_output=f"{run}/late" if side else None,
    )


def stream_dedup_fetches(spark: SparkSession, base: str) -> DataFrame:
    """Stream the fetch log and write each fetch once; the clean table read back."""
    t = Tables(spark, base)
    paths = _stream_paths(spark, base, "story_html", "stream_dedup_fetches")
    streams.dedup_fetches(spark, paths, t("story_html").schema)
    return streams.read_batches(spark, paths.output)


def stream_fetch_windows(spark: SparkSession, base: str) -> DataFrame:
    """Hourly per-host fetch counts from the fetch stream, late records set aside."""
    paths = _stream_paths(spark, base, "story_html", "stream_fetch_windows", side=True)
    streams.fetch_windows(spark, paths, Tables(spark, base)("story_html").schema)
    final = f"{paths.output}_final"
    streams.close_fetch_windows(spark, paths.output, final, finish=True)
    return streams.read_batches(spark, final)


def stream_fetch_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per-host activity sessions from the fetch stream, late records set aside."""
    paths = _stream_paths(spark, base, "story_html", "stream_fetch_sessions", side=True)
    streams.fetch_sessions(spark, paths, Tables(spark, base)("story_html").schema)
    return streams.read_fetch_sessions(spark, paths.output)


def stream_latest_pages(spark: SparkSession, base: str) -> DataFrame:
    """Latest successful page per story URL, upserted as fetch records stream in."""
    t = Tables(spark, base)
    paths = _stream_paths(spark, base, "story_html", "stream_latest_pages")
    streams.latest_pages(spark, paths, t("story_html").schema)
    return streams.read_latest_pages(spark, paths.output)


def stream_load_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Envelope files loaded as they arrive, with the full load's rules."""
    t = Tables(spark, base)
    paths = _stream_paths(spark, base, "envelope_files", "stream_load_envelopes")
    run = paths.output.rsplit("/", 1)[0]
    streams.load_envelopes(
        spark, paths, t("envelope_files").schema, t("sites"), quarantine=f"{run}/quarantine", metrics=f"{run}/metrics"
    )
    return streams.read_batches(spark, paths.output)


# --- further reports of the crawl domain ------------------------------------


def crawl_health_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Per site and week: crawls, aborted runs, articles per envelope, known-author share."""
    listing, story, crawls, sites = _crawl_inputs(spark, base)
    env = crawl.crawl_envelopes(listing, story, crawls, sites)
    return crawl.crawl_health_by_site(env, crawl.crawl_info(crawls, sites))


def author_alias_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Author names written in more than one way in the warehouse."""
    return warehouse.author_alias_candidates(_warehouse(spark, base))


def story_lifetime(spark: SparkSession, base: str) -> DataFrame:
    """Per story: first and last fetch and load, and the delay from fetch to load."""
    return warehouse.story_lifetime(_story(spark, base), _warehouse(spark, base))


def selector_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per site and week: listing anchors and the share each story selector matches."""
    listing, _, crawls, sites = _crawl_inputs(spark, base)
    return crawl.selector_drift(crawl.extract_anchors(listing), crawl.crawl_info(crawls, sites))


def quarantine_bad_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Copy every rejected file with its reason to a quarantine folder of the
    run, and return the rejection report read back from those copies."""
    judged = records.rejection(_parsed(spark, base))
    folder = f"{new_run_dir(spark, 'quarantine')}/files"
    load.quarantine(judged.where(judged["reason"].isNotNull()), folder)
    if not _exists(spark, folder):
        return judged.where("false").select("file_path", "reason", "missing_columns")
    return spark.read.parquet(folder).select("file_path", "reason", "missing_columns")


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


# --- stories and authors across tables ----------------------------------------


def records_to_table(spark: SparkSession, base: str) -> DataFrame:
    """All article records as one table whose columns are the union of their keys."""
    return records.records_to_table(_parsed(spark, base))


def front_page_changes(spark: SparkSession, base: str) -> DataFrame:
    """Stories that entered, left or moved on each site's home page from crawl to crawl."""
    listing, _, crawls, sites = _crawl_inputs(spark, base)
    info = crawl.crawl_info(crawls, sites)
    return stories.front_page_changes(crawl.crawl_links(crawl.extract_anchors(listing), info), info)


def page_refetch_queue(spark: SparkSession, base: str) -> DataFrame:
    """Linked story pages that were never read successfully, to fetch them again."""
    listing, story, crawls, sites = _crawl_inputs(spark, base)
    info = crawl.crawl_info(crawls, sites)
    return stories.page_refetch_queue(crawl.crawl_links(crawl.extract_anchors(listing), info), info, story)


def syndication_origins(spark: SparkSession, base: str) -> DataFrame:
    """Per copied story: which copy appeared first, and how much later this one came."""
    return stories.syndication_origins(_warehouse(spark, base), story_clusters(spark, base))


def author_directory(spark: SparkSession, base: str) -> DataFrame:
    """One entry per author, with joint bylines split and spellings merged."""
    return stories.author_directory(_warehouse(spark, base))


def crawl_pages_to_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Stored pages to warehouse rows: envelopes written as JSON, then loaded from those files."""
    run = new_run_dir(spark, "crawl_pages_to_warehouse")
    target = TableTarget(path=f"{run}/warehouse")
    write_json_lines(crawl_envelopes(spark, base).select(*crawl.ENVELOPE_COLUMNS), f"{run}/envelopes")
    crawl_plan.load_envelope_lines(spark, f"{run}/envelopes", Tables(spark, base)("sites"), target, quarantine_dir=f"{run}/quarantine")
    return target.read(spark).select(
        F.col("file_path").cast("long").alias("crawl_id"), "pos", *ARTICLE_FIELDS, "processed_at", "title_length", "title_word_count",
        "session_id", "timestamp", "articles_count",
    )


# --- texts of pages and stories ------------------------------------------------


def article_revisions(spark: SparkSession, base: str) -> DataFrame:
    """Edits to the text of watched article pages, with the paragraphs added and removed."""
    return page_texts.article_revisions(Tables(spark, base)("page_polls"))


def attach_article_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse rows with the text that their page showed when they were scraped."""
    return page_texts.attach_bodies(_warehouse(spark, base), _story(spark, base))


def story_catalogue(spark: SparkSession, base: str) -> DataFrame:
    """One complete record per story from pages, archive and warehouse together."""
    return stories.story_catalogue(crawl_pages_to_warehouse(spark, base), transformed_articles(spark, base), _warehouse(spark, base))


def salvage_rejected_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Append what rejected envelope files still hold to a table, and return those rows."""
    target = TableTarget(path=f"{new_run_dir(spark, 'salvaged_articles')}/warehouse")
    write_table(records.salvage_articles(_parsed(spark, base), Tables(spark, base)("sites")), target)
    return target.read(spark)


def story_search_index(spark: SparkSession, base: str) -> DataFrame:
    """Ranked word index over the titles and descriptions of all warehouse stories."""
    return search.story_search_index(_warehouse(spark, base))


def weekly_trending_words(spark: SparkSession, base: str) -> DataFrame:
    """Per week, the twenty words whose share of story titles rose most."""
    return search.weekly_trending_words(_warehouse(spark, base))

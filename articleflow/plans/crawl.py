"""Crawl export jobs: stored pages to envelope files.

``export_envelopes`` writes one JSON object per crawl (JSON Lines, nulls kept,
non-ASCII unescaped) and the per-crawl author coverage beside it.
``export_new_envelopes`` does the same only for crawls started after a stored
watermark, so a stopped export resumes without writing a crawl twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ..contract import ENVELOPE_SCHEMA
from ..operators import crawl
from ..runtime import run_clock
from ..sources.sinks import TableTarget, write_json_lines
from .load import LoadReport, load_articles
from .tables import read_watermark, store_watermark

ENVELOPE_FILE_SCHEMA = StructType([StructField("crawl_id", LongType(), True), *ENVELOPE_SCHEMA.fields])


@dataclass
class ExportResult:
    envelopes_path: str
    coverage_path: str


def export_envelopes(envelopes: DataFrame, folder: str) -> ExportResult:
    """Write envelopes as JSON Lines under ``folder/envelopes`` and the author
    coverage under ``folder/author_coverage``; existing output is an error."""
    env = envelopes.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        out = f"{folder.rstrip('/')}/envelopes"
        cov = f"{folder.rstrip('/')}/author_coverage"
        write_json_lines(env.select(*crawl.ENVELOPE_COLUMNS), out)
        crawl.author_coverage(env).write.mode("errorifexists").parquet(cov)
    finally:
        env.unpersist()
    return ExportResult(out, cov)


def read_envelope_lines(spark, path: str) -> DataFrame:
    """Read JSON Lines envelopes back with the envelope schema."""
    return spark.read.schema(ENVELOPE_FILE_SCHEMA).json(path)


def load_envelope_lines(spark, path: str, sites: DataFrame, target: TableTarget, **options) -> LoadReport:
    """Load written envelopes into ``target``, each line as a file of its own named by its crawl id."""
    lines = spark.read.text(path)
    files = lines.select(F.get_json_object("value", "$.crawl_id").alias("file_path"), run_clock().alias("modified_at"), F.col("value").alias("payload"))
    return load_articles(files, sites, target, **options)


def export_new_envelopes(
    listing: DataFrame,
    story: DataFrame,
    crawls: DataFrame,
    sites: DataFrame,
    folder: str,
    state_path: str,
    initial_watermark: str,
) -> tuple[str, str]:
    """Envelopes for crawls started after the stored watermark.

    The batch goes to ``<folder>/from=<watermark>``, replaced as a whole, and
    the new watermark (latest ``started_at`` exported) is stored only after
    the batch is written; a rerun from the same watermark rewrites the same
    folder, so no crawl is written twice.  Returns the batch folder and the
    new watermark.
    """
    spark = crawls.sparkSession
    wm = read_watermark(spark, state_path, initial_watermark)
    new_crawls = crawls.where(F.col("started_at") > F.lit(wm).cast("timestamp_ntz"))
    # pages of other crawls never reach the HTML readers
    ids = new_crawls.select("crawl_id")
    listing, story = (pages.join(ids, "crawl_id", "left_semi") for pages in (listing, story))
    env = crawl.crawl_envelopes(listing, story, new_crawls, sites)
    token = wm.replace(" ", "T").replace(":", "")
    batch = f"{folder.rstrip('/')}/from={token}"
    write_json_lines(env.select(*crawl.ENVELOPE_COLUMNS), batch, mode="overwrite")
    latest = new_crawls.agg(F.max("started_at").alias("m")).first()["m"]
    new_wm = latest.isoformat(sep=" ") if latest is not None else wm
    if new_wm != wm:
        store_watermark(spark, state_path, new_wm)
    return batch, new_wm

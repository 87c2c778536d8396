"""Structured Streaming versions of the loads and fetch-log reports.

Sources are file streams: a folder where new Parquet files of fetch records
or envelope files arrive (or a glob naming stored files).  Every job keeps its
progress and state in a checkpoint folder, so a restart resumes where the
last committed micro-batch ended.

Sinks are idempotent: ``foreachBatch`` writes each micro-batch to a folder
named after its batch id in overwrite mode, or commits a new table version.
A batch that is replayed after a failure rewrites the same folder instead of
adding to it, which gives exactly-once output on top of Spark's
at-least-once batch execution.

Event-time windows need ``TIMESTAMP``; the stored times are naive, so they
are carried as instants with the same UTC wall-clock reading
(``ntz_to_instant``) and converted back on output.  A fetch record whose
storage delay exceeds ``late_after`` is set aside as late.  That depends on the
record alone, never on the order in which files are read.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.text import instant_to_ntz, ntz_to_instant, seconds_between, url_host
from ..operators import fetches, records
from ..operators.warehouse import known_author
from ..plans.load import folder_exists, load_articles
from ..plans.maintain import newest_pages
from ..plans.tables import KeyedTable, VersionedTable, read_watermark, store_watermark
from ..sources.envelopes import parse_envelopes
from ..sources.sinks import TableTarget


BEFORE_ALL = "0001-01-01 00:00:00"
FILES_PER_TRIGGER = 1000  # the first batch over a full folder stays bounded; later batches take the rest


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job reads from and keeps its output and progress."""

    source: str
    output: str
    checkpoint: str
    side_output: str | None = None


def read_stream(spark: SparkSession, source: str, schema, max_files: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """A file stream of Parquet files at ``source`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(source)


def _batch_folder_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={batch_id:09d}")

    return write


def _run(query: StreamingQuery, timeout: float | None = None) -> StreamingQuery:
    query.awaitTermination(timeout)
    if query.exception() is not None:
        raise query.exception()
    return query


def _start(df: DataFrame, fn, checkpoint: str, once: bool, mode: str = "append") -> StreamingQuery:
    w = df.writeStream.outputMode(mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if once else w.trigger(processingTime="30 seconds")
    return w.start()


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the batch folders a job wrote, without the columns that name folders."""
    return spark.read.parquet(folder).drop("batch", "fetch_day")


def _late_split(stream: DataFrame, late_after_seconds: float) -> tuple[DataFrame, DataFrame]:
    delay = seconds_between("stored_at", "fetched_at")
    late = stream.where(delay > late_after_seconds)
    on_time = stream.where(~(delay > late_after_seconds))
    return on_time, late


def _write_unseen(batch: DataFrame, batch_id: int, table: str) -> str:
    """Write the fetches of a batch that ``table`` does not hold yet; returns the batch's own folder.

    Copies of a record are identical, so they share the day of ``fetched_at``.  Each
    batch is held against the ids that the table has for the batch's days.  So files
    may arrive in any order and however late, and no state grows in memory.  A
    repeated batch leaves out its own folder and writes it anew.
    """
    session, days = batch.sparkSession, F.to_date("fetched_at").alias("fetch_day")
    rows = batch.select("*", days).dropDuplicates(["fetch_id"])
    if folder_exists(session, table):
        touched = [r[0] for r in batch.select(days).distinct().collect()]
        there = session.read.schema("fetch_id bigint, fetch_day date, batch bigint").parquet(table)
        there = there.where((F.col("batch") != batch_id) & F.col("fetch_day").isin(touched))
        rows = rows.join(there.select("fetch_id"), "fetch_id", "left_anti")
    folder = f"{table.rstrip('/')}/batch={batch_id:09d}"
    rows.hint("rebalance", "fetch_day").write.mode("overwrite").partitionBy("fetch_day").parquet(folder)
    return folder


def dedup_fetches(spark: SparkSession, paths: StreamPaths, schema, *, max_files: int | None = FILES_PER_TRIGGER,
                  once: bool = True) -> StreamingQuery:
    """Write each fetch record once to a clean table."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_unseen(batch, batch_id, paths.output)

    return _run(_start(read_stream(spark, paths.source, schema, max_files), write, paths.checkpoint, once))


def _count_fetches(spark, paths: StreamPaths, schema, max_files, once, late_after_seconds, counts) -> StreamingQuery:
    """Write the ``counts`` of each batch's new on-time fetches, and its late records to the side output.

    Every fetch is counted in exactly one batch, so the counts of all batches add up
    to those of the whole log, in whatever order the files are read.  The clean table
    that tells new fetches from copies lies beside the output.
    """
    write_counts = _batch_folder_writer(paths.output)

    def write(batch: DataFrame, batch_id: int) -> None:
        on_time, late = _late_split(batch, late_after_seconds)
        closed = F.lit(read_watermark(batch.sparkSession, f"{paths.output.rstrip('/')}_closed", BEFORE_ALL)).cast("timestamp_ntz")
        late = late.unionByName(on_time.where(F.col("fetched_at") < closed))
        on_time = on_time.where(F.col("fetched_at") >= closed)
        if paths.side_output:
            _batch_folder_writer(paths.side_output)(late, batch_id)
        slim = on_time.select("fetch_id", "fetched_at", "stored_at", url_host("url").alias("host"), "crawl_id", fetches.is_ok().alias("ok"))
        folder = _write_unseen(slim, batch_id, f"{paths.output.rstrip('/')}_fetches")
        write_counts(counts(batch.sparkSession.read.schema(slim.schema).parquet(folder)), batch_id)

    return _run(_start(read_stream(spark, paths.source, schema, max_files), write, paths.checkpoint, once))


def fetch_windows(spark: SparkSession, paths: StreamPaths, schema, *, max_files: int | None = FILES_PER_TRIGGER,
                  once: bool = True, late_after_seconds: float = 6 * 3600) -> StreamingQuery:
    """Per host and hourly window: on-time fetches and successful ones; ``read_fetch_windows`` reads them.

    Late records go to the side output.
    """

    def counts(new: DataFrame) -> DataFrame:
        hour = F.window(ntz_to_instant("fetched_at"), "1 hour").alias("_w")
        return (
            new.groupBy("host", hour)
            .agg(F.count(F.lit(1)).alias("fetches"), F.count_if("ok").alias("ok_fetches"))
            .select("host", instant_to_ntz("_w.start").alias("window_start"), instant_to_ntz("_w.end").alias("window_end"),
                    "fetches", "ok_fetches")
        )

    return _count_fetches(spark, paths, schema, max_files, once, late_after_seconds, counts)


def close_fetch_windows(spark: SparkSession, folder: str, final: str, *, late_after_seconds: float = 6 * 3600, finish: bool = False) -> None:
    """Append the windows that can no longer change to the table ``final``, each of them once.

    ``folder`` is the output of ``fetch_windows``, and this runs between its runs, when all
    files that had arrived are counted, in whatever order they came.  A window is final
    once a fetch was stored so long after its end that any fetch still to come is late;
    with ``finish``, the log is complete and all windows are.  ``fetch_windows`` sets later
    records of closed windows aside.  A run that was stopped writes its folder anew.
    """
    state = f"{folder.rstrip('/')}_closed"
    since = read_watermark(spark, state, BEFORE_ALL)
    counts = read_fetch_windows(spark, folder)
    if finish:
        until = counts.agg(F.max("window_end")).first()[0]
    else:
        last = read_batches(spark, f"{folder.rstrip('/')}_fetches").agg(F.max("stored_at")).first()[0]
        until = last and (last - timedelta(seconds=late_after_seconds)).replace(minute=0, second=0, microsecond=0)
    bounds = [F.lit(str(t)).cast("timestamp_ntz") for t in (since, until or since)]
    ready = counts.where((F.col("window_end") > bounds[0]) & (F.col("window_end") <= bounds[1]))
    ready.write.mode("overwrite").parquet(f"{final.rstrip('/')}/batch={since.replace(' ', 'T').replace(':', '')}")
    if until and str(until) > since:
        store_watermark(spark, state, str(until))


def read_fetch_windows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per host and hour over all batches, including hours that may still change."""
    return read_batches(spark, folder).groupBy("host", "window_start", "window_end").agg(
        F.sum("fetches").alias("fetches"), F.sum("ok_fetches").alias("ok_fetches")
    )


def fetch_sessions(spark: SparkSession, paths: StreamPaths, schema, *, max_files: int | None = FILES_PER_TRIGGER,
                   once: bool = True, late_after_seconds: float = 6 * 3600, gap_seconds: int = 1800) -> StreamingQuery:
    """Per host: activity sessions separated by more than ``gap_seconds`` of silence; ``read_fetch_sessions`` reads them.

    The log is counted in slots as long as the gap.  A host's fetches of one slot always
    belong to one session, so a busy host is spread over as many tasks as it has slots,
    and a fetch that comes later only adds to its slot.
    """

    def counts(new: DataFrame) -> DataFrame:
        slot = F.floor(F.unix_micros(ntz_to_instant("fetched_at")) / F.lit(gap_seconds * 1_000_000))
        return new.groupBy("host", slot.alias("slot"), "crawl_id").agg(
            F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"), F.count(F.lit(1)).alias("fetches")
        )

    return _count_fetches(spark, paths, schema, max_files, once, late_after_seconds, counts)


def read_fetch_sessions(spark: SparkSession, folder: str, gap_seconds: int = 1800) -> DataFrame:
    """One row per host and session over all batches; ``gap_seconds`` is that of ``fetch_sessions``.

    Only slots are put in order, at most one row per host and gap of time, however many
    fetches they hold.
    """
    counts, gap = read_batches(spark, folder), F.make_dt_interval(secs=F.lit(gap_seconds))
    slots = counts.groupBy("host", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    order = Window.partitionBy("host").orderBy("slot")
    opens = F.coalesce(F.col("first") > F.lag("last").over(order) + gap, F.lit(True))
    opened = slots.withColumn("_start", F.when(opens, F.col("first")))
    sessions = opened.select(F.col("host").alias("_host"), F.col("slot").alias("_slot"), F.last("_start", ignorenulls=True).over(order).alias("session_start"))
    own = F.col("host").eqNullSafe(F.col("_host")) & (F.col("slot") == F.col("_slot"))
    return counts.join(sessions, own).groupBy("host", "session_start").agg(
        (F.max("last") + gap).alias("session_end"), F.sum("fetches").alias("fetches"), F.count_distinct("crawl_id").alias("crawls")
    )


def latest_pages(spark: SparkSession, paths: StreamPaths, schema, *, max_files: int | None = FILES_PER_TRIGGER,
                 once: bool = True) -> StreamingQuery:
    """Keep the latest successful page per story URL in a table keyed by it; ``read_latest_pages`` reads it.

    A batch updates only the parts of the table that hold its stories.  A late fetch
    never wins, and a repeated batch changes nothing.
    """
    table = latest_pages_table(paths.output)

    def newest(batch: DataFrame, batch_id: int) -> None:
        pages = fetches.latest_page_per_url(fetches.page_metadata(batch)).persist()
        table.update(pages, lambda old, new: newest_pages(old.unionByName(new)))
        pages.unpersist()

    s = read_stream(spark, paths.source, schema, max_files)
    return _run(_start(s, newest, paths.checkpoint, once))


def latest_pages_table(folder: str) -> KeyedTable:
    return KeyedTable(folder, ("canonical_url",))


def read_latest_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The newest page of every story."""
    return latest_pages_table(folder).read(spark)


def load_envelopes(spark: SparkSession, paths: StreamPaths, schema, sites: DataFrame, *,
                   max_files: int | None = FILES_PER_TRIGGER, once: bool = True, quarantine: str | None = None,
                   metrics: str | None = None) -> StreamingQuery:
    """Load arriving envelope files with the full load's rules, batch by batch."""

    def load(batch: DataFrame, batch_id: int) -> None:
        tag = f"batch={batch_id:09d}"
        report = load_articles(
            batch,
            sites,
            TableTarget(path=f"{paths.output.rstrip('/')}/{tag}"),
            mode="replace",
            quarantine_dir=f"{quarantine.rstrip('/')}/{tag}" if quarantine else None,
        )
        if metrics:
            report.metrics_frame(spark).write.mode("overwrite").parquet(f"{metrics.rstrip('/')}/{tag}")

    s = read_stream(spark, paths.source, schema, max_files)
    return _run(_start(s, load, paths.checkpoint, once))


def author_coverage(spark: SparkSession, paths: StreamPaths, schema, sites: DataFrame, *,
                    max_files: int | None = FILES_PER_TRIGGER, once: bool = True) -> StreamingQuery:
    """Running per-source counts of loaded rows and known authors.

    The aggregation runs in complete mode (one row per source, a small
    result) and each batch's full result is committed as a table version.
    """
    table = VersionedTable(paths.output)

    def publish(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch.coalesce(1))

    s = read_stream(spark, paths.source, schema, max_files)
    rows = records.transform_articles(parse_envelopes(s), sites)
    counts = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(known_author()).alias("known_authors")
    )
    return _run(_start(counts, publish, paths.checkpoint, once, mode="complete"))

"""Loading envelope files into the warehouse.

``load_articles`` is the full load: parse every file, set aside the files the
contract rejects (with their reason), audit nulls in the raw records, fill
defaults, add text metrics, attach the session header and append the rows to
the target.  Each file is one batch: a rejected file writes nothing, the
other files still load.  Metrics are collected during the write.

Loads append without a key, so a rerun appends the same rows again; the
``merge_articles`` plan is the idempotent alternative.
"""

from __future__ import annotations

import datetime as _dt
import logging
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..contract import DEFAULT_CONTRACT, ArticleContract
from ..operators import records
from ..operators.archive import payload_digest
from ..operators.warehouse import WAREHOUSE_COLUMNS, micros_desc
from ..runtime import run_clock
from ..sources.envelopes import ENVELOPE, LIST, envelope_files_from_path, parse_envelopes
from ..sources.sinks import TableTarget, save_snapshot, write_table
from .tables import KeyedTable, read_watermark, store_watermark

LOG = logging.getLogger("articleflow.load")

METRIC_COLUMNS = "records_fetched long, records_transformed long, records_inserted long, files_rejected long, success boolean"


@dataclass
class LoadReport:
    """What a load did: its metrics, where rejected files went, and the null audit."""

    metrics: dict[str, object]
    quarantine_path: str | None = None
    null_audit: DataFrame | None = None
    snapshots: dict[str, str] = field(default_factory=dict)

    def metrics_frame(self, spark: SparkSession) -> DataFrame:
        m = self.metrics
        row = (m["records_fetched"], m["records_transformed"], m["records_inserted"], m["files_rejected"], m["success"])
        return spark.createDataFrame([row], METRIC_COLUMNS)


def quarantine(rejected: DataFrame, folder: str) -> None:
    """Copy rejected files with their reason to ``folder``; files that are there already are not copied again."""
    cols = [c for c in ("file_path", "reason", "missing_columns", "modified_at", "payload") if c in rejected.columns]
    append_new(rejected.select(*cols), folder, [c for c in ("file_path", "modified_at") if c in cols])


def append_new(rows: DataFrame, folder: str, keys: list[str]) -> None:
    """Append the rows whose ``keys`` are not in ``folder`` yet, so that a rerun adds nothing."""
    if folder_exists(rows.sparkSession, folder):
        there = rows.sparkSession.read.parquet(folder).select(*keys).distinct()
        rows = rows.join(there, keys, "left_anti").select(*rows.columns)
    rows.write.mode("append").parquet(folder)


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` was ever committed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return files.exists(path) and bool(files.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "{_SUCCESS,*/_SUCCESS}")))


def _warn_about_nulls(audit: DataFrame) -> None:
    """Log, as a warning, the fields whose raw values hold nulls (one small aggregate)."""
    totals = audit.groupBy("field").agg(F.sum("nulls").alias("nulls")).where(F.col("nulls") > 0).collect()
    for row in sorted(totals, key=lambda r: r["field"]):
        LOG.warning("null values in raw field %s: %d (filled where the contract has a default)", row["field"], row["nulls"])


def _batch_counts(judged: DataFrame) -> tuple[int, int]:
    """Records in files with records, and rejected files: one small aggregate."""
    row = judged.agg(
        F.coalesce(F.sum(F.when(F.col("kind").isin(ENVELOPE, LIST), F.col("n_records"))), F.lit(0)).alias("fetched"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    ).first()
    return int(row["fetched"]), int(row["rejected"])


def load_articles(
    files: DataFrame,
    sites: DataFrame,
    target: TableTarget,
    *,
    quarantine_dir: str | None = None,
    snapshot_dir: str | None = None,
    processed_at: _dt.datetime | None = None,
    contract: ArticleContract = DEFAULT_CONTRACT,
    mode: str = "append",
    batch_size: int | None = None,
    limit: int | None = None,
    warn_nulls: bool = True,
) -> LoadReport:
    """Load envelope files ``(file_path, modified_at, payload)`` into ``target``.

    The files may also come from ``sources.fetch.fetch_json`` (a fetched feed
    with ``url`` renamed to ``file_path``).  ``limit`` keeps at most that many
    records per envelope; by default every record loads.

    The parsed files are persisted for the run, since the quarantine, the
    counts and the load all read them (payload text is kept for rejected
    files only); the run clock is fixed once so every row of the run shares
    one ``processed_at``.
    """
    clock = run_clock(processed_at)
    judged = records.rejection(parse_envelopes(files), contract)
    # Only rejected files need their text again (for the quarantine copy), so
    # the cached rows keep the payload of those alone.
    judged = judged.withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
    parsed = judged.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        fetched, rejected = _batch_counts(judged)
        qpath = None
        if quarantine_dir and rejected:
            quarantine(judged.where(F.col("reason").isNotNull()), quarantine_dir)
            qpath = quarantine_dir
        audit = records.null_audit(parsed, contract)
        if warn_nulls:
            _warn_about_nulls(audit)
        rows = records.transform_articles(parsed, sites, clock, contract, limit)
        snaps: dict[str, str] = {}
        if snapshot_dir:
            snaps["raw"] = save_snapshot(records.unnest_articles(parsed), snapshot_dir, "raw_articles")
            snaps["transformed"] = save_snapshot(rows, snapshot_dir, "transformed_articles")
        inserted = write_table(rows, target, mode=mode, batch_size=batch_size)
    finally:
        parsed.unpersist()
    metrics = {
        "records_fetched": fetched,
        "records_transformed": inserted,
        "records_inserted": inserted,
        "files_rejected": rejected,
        "success": inserted > 0,
    }
    return LoadReport(metrics, qpath, audit, snaps)


def load_json_folder(
    spark: SparkSession, folder: str, sites: DataFrame, target: TableTarget, *, name: Callable[[Column], Column] | None = None, **options
) -> LoadReport:
    """Load every JSON file below ``folder`` into ``target`` with the rules of ``load_articles``.

    ``name`` turns a file's location into the ``file_path`` of its rows, for archives
    that encode names.  ``options`` go to ``load_articles``.
    """
    files = envelope_files_from_path(spark, folder)
    if name:
        files = files.withColumn("file_path", name(F.col("file_path")))
    return load_articles(files, sites, target, **options)


def load_articles_simple(
    files: DataFrame, target: TableTarget, *, processed_at: _dt.datetime | None = None
) -> int:
    """Append records with title and body metrics only; return the rows written."""
    rows = records.transform_articles_simple(parse_envelopes(files), run_clock(processed_at))
    return write_table(rows, target, mode="append")


def new_files_since(files: DataFrame, watermark: str) -> DataFrame:
    """Files modified after ``watermark``, keeping one of each identical payload
    (the earliest ``modified_at``, then the smallest path)."""
    new = files.where(F.col("modified_at") > F.lit(watermark).cast("timestamp_ntz"))
    firsts = new.groupBy(payload_digest().alias("_d")).agg(
        F.min(F.struct("modified_at", "file_path"))["file_path"].alias("file_path")
    )
    return new.join(firsts.select("file_path"), "file_path", "left_semi")


def load_new_files(
    files: DataFrame,
    warehouse: DataFrame,
    sites: DataFrame,
    target_root: str,
    state_path: str,
    initial_watermark: str,
    *,
    processed_at: _dt.datetime | None = None,
) -> tuple[str, str]:
    """Incremental load: only files newer than the stored watermark whose
    session is not yet in the warehouse.

    Rows of one run go to ``<target_root>/from=<watermark>``, overwritten as a
    whole, so a rerun after a stop (same stored watermark) rewrites the same
    folder instead of adding to it.  The new watermark, the latest
    ``modified_at`` among the new files, is stored only after the rows are
    written.  Returns the batch folder and the new watermark.
    """
    spark = files.sparkSession
    wm = read_watermark(spark, state_path, initial_watermark)
    new = new_files_since(files, wm)
    parsed = parse_envelopes(new)
    token = wm.replace(" ", "T").replace(":", "")
    known = warehouse.select("session_id")
    if folder_exists(spark, target_root):
        # sessions of earlier runs are loaded too; this run's own folder is written anew
        earlier = spark.read.parquet(target_root).where(~F.col("_metadata.file_path").contains(f"/from={token}/"))
        known = known.unionByName(earlier.select("session_id"))
    loaded_sessions = known.where(F.col("session_id").isNotNull()).distinct()
    fresh = parsed.join(loaded_sessions, "session_id", "left_anti")
    rows = records.transform_articles(fresh, sites, run_clock(processed_at))
    batch = f"{target_root.rstrip('/')}/from={token}"
    write_table(rows, TableTarget(path=batch), mode="replace")
    latest = new.agg(F.max("modified_at").alias("m")).first()["m"]
    new_wm = latest.isoformat(sep=" ") if latest is not None else wm
    if new_wm != wm:
        store_watermark(spark, state_path, new_wm)
    return batch, new_wm


def article_table(path: str) -> KeyedTable:
    """The warehouse as a table that merges can update by session and URL."""
    return KeyedTable(path, ("session_id", "url"))


def merge_articles(
    table: KeyedTable,
    files: DataFrame,
    sites: DataFrame,
    *,
    processed_at: _dt.datetime | None = None,
    quarantine_dir: str | None = None,
    unkeyed_dir: str | None = None,
) -> int:
    """Upsert loaded rows into the warehouse keyed by (session_id, url).

    Per key one source row wins (latest file ``modified_at``, then smallest
    path, then highest ``pos``); it replaces every target row of that key,
    new keys are inserted, and other target rows stay as they are.  The
    winner is chosen by an aggregation, not a window, so a hot key does not
    gather on one task.  Only the parts of the table that hold a source key are
    rewritten, and a rerun gives the same rows.

    Source rows with a null ``session_id`` cannot be keyed; they are written
    to ``unkeyed_dir`` (when given) instead of being merged.  The parsed rows
    are persisted for the run, since the merge and the report both read them.
    Returns the number of table parts written.
    """
    spark = files.sparkSession
    parsed = parse_envelopes(files).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        judged = records.rejection(parsed)
        if quarantine_dir:
            quarantine(judged.where(F.col("reason").isNotNull()), quarantine_dir)
        rows = records.transform_articles(parsed, sites, run_clock(processed_at))
        rows = rows.join(files.select("file_path", "modified_at"), "file_path")
        if unkeyed_dir:
            append_new(rows.where(F.col("session_id").isNull()), unkeyed_dir, ["file_path", "pos"])
        keyed = rows.where(F.col("session_id").isNotNull())
        pick = F.struct(
            micros_desc(F.col("modified_at")).alias("k1"),
            F.col("file_path").alias("k2"),
            (-F.col("pos")).alias("k3"),
            *[F.col(c) for c in WAREHOUSE_COLUMNS if c not in ("session_id", "url")],
        )
        winners = keyed.groupBy("session_id", "url").agg(F.min(pick).alias("_w")).select(
            "session_id", "url", *[F.col(f"_w.{c}").alias(c) for c in WAREHOUSE_COLUMNS if c not in ("session_id", "url")]
        )

        def merged(old: DataFrame, new: DataFrame) -> DataFrame:
            kept = old.join(new.select("session_id", "url"), ["session_id", "url"], "left_anti")
            return kept.select(*WAREHOUSE_COLUMNS).unionByName(new)

        return len(table.update(winners.select(*WAREHOUSE_COLUMNS), merged))
    finally:
        parsed.unpersist()

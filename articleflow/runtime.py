"""Run-time helpers shared by the jobs: work folders, the run clock, table loading
and size-checked broadcasts.

Jobs that write (sinks, snapshots, streaming checkpoints, quarantine copies) put
their output under the shared folder that the cluster names in
``spark.checkpoint.dir``.  Only a local session without that setting gets a
private scratch folder, so tests and laptop runs work out of the box while a
cluster run never writes to a machine-local disk.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared work folder of this session.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder).  When it
    is unset and the master is local, a fresh scratch folder is created and
    registered, as a test session would do; on a cluster an unset value is an
    error rather than a silent write to executor-local disk.
    """
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if not value:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        value = jdir.get() if jdir.isDefined() else None
    if not value:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; point it at a folder every executor can reach"
            )
        value = tempfile.mkdtemp(prefix="articleflow-")
        spark.conf.set(CHECKPOINT_KEY, value)
    if not spark.sparkContext._jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(os.path.join(value, "rdd-checkpoints"))
    return value


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that belongs to one run of one job: ``<shared>/<job>/<stamp>-<id>``."""
    stamp = _dt.datetime.now().strftime("%Y%m%d_%H%M%S")
    return os.path.join(shared_dir(spark), job, f"{stamp}-{uuid.uuid4().hex[:8]}")


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the files instead of computing the plan again, also after
    an executor is lost, and the optimizer knows their true size.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_clock(now: _dt.datetime | None = None) -> Column:
    """One naive timestamp for a whole run, as a ``TIMESTAMP_NTZ`` literal.

    The value is taken once on the driver, so every action of the run sees the
    same time (``localtimestamp()`` would be re-evaluated per action).
    """
    now = now or _dt.datetime.now()
    return F.lit(now.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


@dataclass(frozen=True)
class Tables:
    """Loads the crawl tables from a folder holding ``<name>.parquet`` files."""

    spark: SparkSession
    base: str

    def __call__(self, name: str) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.base, f"{name}.parquet"))

    def path(self, name: str) -> str:
        return os.path.join(self.base, f"{name}.parquet")

    def stream_source(self, name: str) -> str:
        """A path a file stream can read the stored table from.

        A file stream source lists a folder or a glob; a table stored as a
        single file is named through a glob that matches exactly that file.
        """
        p = self.path(name)
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(p)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return p if fs.getFileStatus(hpath).isDirectory() else p[:-1] + "[" + p[-1] + "]"


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` in bytes (no job is run)."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = 32 * 1024 * 1024) -> DataFrame:
    """Broadcast ``df`` only when the optimizer's size estimate proves it small.

    Scans are estimated from their file sizes, so the check costs no job.  The
    default bound leaves room for compressed files growing in memory.  A
    larger side is returned unchanged and the join shuffles instead (AQE may
    still switch to a broadcast at run time under its own size threshold).
    """
    try:
        small = estimated_bytes(df) <= max_bytes
    except Exception:  # no plan statistics available: let the planner decide
        small = False
    return F.broadcast(df) if small else df


def written_lookup(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once, for a join that sends it to every task if it turns out small (8 MB).

    The other side of the join then stays where it is instead of being shuffled.
    """
    return bounded_broadcast(written(df, job), 8 << 20)


# Settings for large runs: adaptive execution with skew splitting, partitions
# sized for executor memory, and small Arrow batches for HTML pages.
SCALE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
}


def apply_scale_settings(spark: SparkSession) -> dict[str, str]:
    """Apply ``SCALE_SETTINGS`` for every key the application did not set itself.

    Returns the settings that were applied.
    """
    launched = spark.sparkContext.getConf()
    applied = {}
    for key, value in SCALE_SETTINGS.items():
        if not launched.contains(key):
            spark.conf.set(key, value)
            applied[key] = value
    return applied


BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def bound_batches(df: DataFrame) -> DataFrame:
    """``df``, whose session sends Python at most 1 MB at a time unless it has a limit of its own.

    Without one a batch has 10,000 rows, which is hundreds of MB of pages or
    payloads and several times that once they are parsed.
    """
    if df.sparkSession.conf.get(BATCH_BYTES, None) is None:
        df.sparkSession.conf.set(BATCH_BYTES, str(1 << 20))
    return df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin ``df`` over at least ``min_partitions`` tasks when its input
    has fewer partitions (a small table stored in one or two row groups).

    Used before per-row Python work so that every core takes part; on large
    inputs, which already have many partitions, it only bounds the batches.
    """
    bound_batches(df)
    if df.isStreaming:
        return df
    want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(want) if df.rdd.getNumPartitions() < want else df


def computed_once(df: DataFrame, **exprs: Column) -> DataFrame:
    """Add ``exprs`` as columns that are evaluated exactly once per row.

    Catalyst pushes filters below projections by copying the projected
    expressions into the filter, so a filter on a column derived from an
    expensive expression (a JSON parse) would evaluate it again.  Columns
    produced by a generator are not copied: they come out of a one-row
    ``inline`` here, which costs nothing beyond the expressions themselves.
    """
    packed = F.struct(*[e.alias(k) for k, e in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))

"""Writers: warehouse tables, snapshots, JSON Lines envelopes and partitioned exports.

Row counts of a write are taken from the write itself with ``DataFrame.observe``
(the metric is collected by the same job that writes), never by scanning the
target again.
"""

from __future__ import annotations

import datetime as _dt
import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

# Write modes of the loader and their Spark save modes.
SAVE_MODES = {"append": "append", "replace": "overwrite", "fail": "errorifexists"}
ATTEMPT_COLUMNS = ("load_task", "load_attempt")


@dataclass(frozen=True)
class TableTarget:
    """Where rows go: a Parquet folder, a catalog table, or a JDBC table.

    Exactly one of ``path``, ``table`` or ``jdbc_url`` is set.  A catalog
    ``table`` may be ``namespace.name``; the namespace is created if missing,
    and ``location`` (optional) makes the table external at that folder.
    """

    path: str | None = None
    table: str | None = None
    location: str | None = None
    jdbc_url: str | None = None
    jdbc_table: str | None = None
    jdbc_properties: dict[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        if self.path:
            return spark.read.parquet(self.path)
        if self.table:
            return spark.table(self.table)
        return spark.read.jdbc(self.jdbc_url, self.jdbc_table, properties=dict(self.jdbc_properties))

    def count(self, spark: SparkSession) -> int:
        """The number of rows; a database counts them itself and sends one number."""
        if not self.jdbc_url:
            return self.read(spark).count()
        query = f"SELECT COUNT(*) AS n FROM {self.jdbc_table}"
        return int(spark.read.format("jdbc").options(url=self.jdbc_url, query=query, **self.jdbc_properties).load().first()[0])


def _ensure_namespace(spark: SparkSession, table: str, location: str | None) -> None:
    parts = table.split(".")
    if len(parts) < 2:
        return
    ns = ".".join(parts[:-1])
    where = ""
    if location:
        where = f" LOCATION '{location.rstrip('/').rsplit('/', 1)[0]}/{parts[-2]}.db'"
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {ns}{where}")


def write_table(df: DataFrame, target: TableTarget, mode: str = "append", batch_size: int | None = None) -> int:
    """Write ``df`` to ``target`` in mode ``append``, ``replace`` or ``fail``.

    Creates the table (and a catalog namespace) when needed and returns the
    number of rows written, observed during the write.  ``batch_size`` caps
    the rows of every single write unit: rows per file for folders and
    tables, rows per ``INSERT`` batch for JDBC.  ``fail`` raises if the target
    exists and writes nothing.  Rows reach a JDBC table all at once (see ``_write_jdbc``).
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"mode must be one of {sorted(SAVE_MODES)}")
    obs = Observation(f"rows_written_{uuid.uuid4().hex}")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if target.jdbc_url:
        _write_jdbc(observed, target, SAVE_MODES[mode], batch_size or 1000)
    else:
        writer = observed.write.mode(SAVE_MODES[mode])
        if batch_size:
            writer = writer.option("maxRecordsPerFile", int(batch_size))
        if target.path:
            writer.parquet(target.path)
        else:
            spark = df.sparkSession
            _ensure_namespace(spark, target.table, target.location)
            if target.location:
                writer = writer.option("path", target.location)
            writer.format("parquet").saveAsTable(target.table)
    return int(obs.get.get("rows", 0))


def _with_attempt(df: DataFrame) -> DataFrame:
    """Rows with the task and the attempt that wrote them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        task, attempt = context.partitionId(), context.taskAttemptId()
        for batch in batches:
            marks = [pa.array([x] * batch.num_rows, pa.int64()) for x in (task, attempt)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *marks], [*batch.schema.names, *ATTEMPT_COLUMNS])

    schema = StructType([*df.schema.fields, *[StructField(c, LongType()) for c in ATTEMPT_COLUMNS]])
    return df.mapInArrow(run, schema)


def _write_jdbc(df: DataFrame, target: TableTarget, save_mode: str, batch_size: int) -> None:
    """Write to a staging table of this run, then move all rows with one ``INSERT ... SELECT``.

    Spark repeats a task that fails, also after its rows were committed.  Staged rows name
    the attempt that wrote them, and only one attempt of each task is moved.  So every
    row arrives once, and a stopped load leaves the target as it was.  The database must
    keep a task's rows together (a transaction), as Spark asks it to.
    """
    spark, props = df.sparkSession, dict(target.jdbc_properties)
    props.setdefault("batchsize", str(batch_size))
    staging = f"{target.jdbc_table}_load_{uuid.uuid4().hex[:12]}"
    empty = spark.createDataFrame([], df.schema).write
    if save_mode != "overwrite":  # the target is made first, so that "fail" stops before anything is written
        empty.jdbc(target.jdbc_url, target.jdbc_table, mode=save_mode, properties=props)
    _with_attempt(df).write.jdbc(target.jdbc_url, staging, mode="errorifexists", properties=props)
    if save_mode == "overwrite":
        empty.jdbc(target.jdbc_url, target.jdbc_table, mode=save_mode, properties=props)
    quote = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(target.jdbc_url).quoteIdentifier
    columns, (task, attempt) = ", ".join(map(quote, df.columns)), map(quote, ATTEMPT_COLUMNS)
    move = (
        f"INSERT INTO {target.jdbc_table} ({columns}) SELECT {columns} FROM {staging} s "
        f"WHERE s.{attempt} = (SELECT MAX(o.{attempt}) FROM {staging} o WHERE o.{task} = s.{task})"
    )
    _execute(spark, target, [move, f"DROP TABLE {staging}"])


def _execute(spark: SparkSession, target: TableTarget, statements: list[str]) -> None:
    """Run statements on the target's database in one transaction."""
    jvm, props = spark._jvm, spark._jvm.java.util.Properties()
    for k, v in target.jdbc_properties.items():
        props.setProperty(k, v)
    if "driver" in target.jdbc_properties:
        jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(target.jdbc_properties["driver"])
    connection = jvm.java.sql.DriverManager.getConnection(target.jdbc_url, props)
    try:
        connection.setAutoCommit(False)
        for text in statements:
            connection.createStatement().executeUpdate(text)
        connection.commit()
    finally:
        connection.close()


def snapshot_path(folder: str, name: str, now: _dt.datetime | None = None) -> str:
    """``<folder>/<name>_<yyyyMMdd_HHmmss>.json``."""
    stamp = (now or _dt.datetime.now()).strftime("%Y%m%d_%H%M%S")
    return f"{folder.rstrip('/')}/{name}_{stamp}.json"


def save_snapshot(df: DataFrame, folder: str, name: str, now: _dt.datetime | None = None) -> str:
    """Write ``df`` as a timestamped JSON snapshot (nulls kept) with its schema beside it.

    Returns the snapshot path; the schema is at ``<path>.schema``.
    """
    path = snapshot_path(folder, name, now)
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)
    spark = df.sparkSession
    spark.createDataFrame([(df.schema.json(),)], "schema string").coalesce(1).write.mode("errorifexists").text(
        path + ".schema"
    )
    return path


def load_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot back with its saved schema.

    A path not ending in ``.json`` is read as raw text: one row whose single
    column ``data`` holds the whole file.
    """
    if not path.endswith(".json"):
        return spark.read.text(path, wholetext=True).toDF("data")
    schema = StructType.fromJson(json.loads(spark.read.text(path + ".schema").first()[0]))
    return spark.read.schema(schema).json(path)


def write_json_lines(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """JSON Lines, one object per row; null fields written as explicit nulls,
    non-ASCII text written as itself.  By default an existing folder is an
    error rather than being replaced."""
    df.write.mode(mode).option("ignoreNullFields", False).json(path)


def export_partitioned(df: DataFrame, path: str, partition_by: tuple[str, ...]) -> str:
    """Export ``df`` under ``path`` as files partitioned by ``partition_by``.

    Each export is committed as a new version folder (see
    ``plans.tables.VersionedTable``), which replaces the previous export for
    readers without deleting it.  Returns the folder of this export.  Hive-style
    folders store null and '' alike as the default partition, so an
    empty-string partition value reads back as null.

    Rows are rebalanced by partition first: small partitions become one file each,
    and large ones are split into files of the advisory size.
    """
    from ..plans.tables import VersionedTable

    table = VersionedTable(path)
    version = table.commit(df.hint("rebalance", *partition_by), partition_by)
    return table.version_path(version)

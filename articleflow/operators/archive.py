"""Reports over the envelope archive as a whole: redelivered files and how far
each archived session made it into the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.envelopes import ENVELOPE


def payload_digest(payload: str = "payload"):
    """A fixed-size identity for a payload text: SHA-256 plus the length.

    Grouping on the digest instead of the text keeps whole payloads out of
    the shuffle; two different texts sharing both is not a practical concern.
    """
    return F.concat_ws(":", F.sha2(F.col(payload), 256), F.length(F.col(payload)).cast("string"))


def duplicate_envelope_files(files: DataFrame) -> DataFrame:
    """Groups of two or more files whose payload text is byte-identical.

    The canonical file is the earliest ``modified_at``, then the smallest path.
    """
    keyed = files.select("file_path", "modified_at", payload_digest().alias("_digest"))
    groups = keyed.groupBy("_digest").agg(
        F.min(F.struct("modified_at", "file_path")).alias("_first"),
        F.count(F.lit(1)).alias("files"),
        F.sort_array(F.collect_list("file_path")).alias("paths"),
        F.min("modified_at").alias("first_modified_at"),
        F.max("modified_at").alias("last_modified_at"),
    )
    return groups.where(F.col("files") >= 2).select(
        F.col("_first.file_path").alias("canonical_path"),
        "files",
        "paths",
        "first_modified_at",
        "last_modified_at",
    )


def load_reconciliation(parsed: DataFrame, warehouse: DataFrame) -> DataFrame:
    """Per archived session: are its record URLs fully, partly or not in the warehouse?"""
    env = parsed.where((F.col("kind") == ENVELOPE) & F.col("session_id").isNotNull())
    files = env.groupBy("session_id").agg(F.count(F.lit(1)).alias("files"))
    file_urls = (
        env.select("session_id", F.explode("records").alias("_rec"))
        .select("session_id", F.try_element_at("_rec", F.lit("url")).alias("url"))
        .where(F.col("url").isNotNull())
        .distinct()
    )
    wh_urls = warehouse.where(F.col("session_id").isNotNull()).select("session_id", "url").distinct()
    wh_count = wh_urls.groupBy("session_id").agg(F.count(F.lit(1)).alias("warehouse_urls"))
    matched = (
        file_urls.join(wh_urls.withColumn("_in", F.lit(True)), ["session_id", "url"], "left")
        .groupBy("session_id")
        .agg(
            F.count(F.lit(1)).alias("file_urls"),
            F.count_if(F.col("_in").isNull()).alias("missing_urls"),
        )
    )
    out = (
        files.join(matched, "session_id", "left")
        .join(wh_count, "session_id", "left")
        .select(
            "session_id",
            "files",
            F.coalesce("file_urls", F.lit(0)).cast("long").alias("file_urls"),
            F.coalesce("warehouse_urls", F.lit(0)).cast("long").alias("warehouse_urls"),
            F.coalesce("missing_urls", F.lit(0)).cast("long").alias("missing_urls"),
        )
    )
    state = (
        F.when(F.col("warehouse_urls") == 0, F.lit("not_loaded"))
        .when(F.col("missing_urls") > 0, F.lit("partial"))
        .otherwise(F.lit("loaded"))
    )
    return out.withColumn("state", state)


# Reference SQL (DuckDB, tables registered as views) for ``duplicate_envelope_files``.
DUPLICATE_ENVELOPE_FILES_SQL = """
SELECT arg_min(file_path, (modified_at, file_path)) AS canonical_path, COUNT(*) AS files,
       list_sort(list(file_path)) AS paths, MIN(modified_at) AS first_modified_at, MAX(modified_at) AS last_modified_at
FROM envelope_files GROUP BY payload HAVING COUNT(*) >= 2
"""

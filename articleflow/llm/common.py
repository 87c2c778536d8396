"""Helpers shared by the operators of this package."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..runtime import bound_batches, written

__all__ = ["bound_batches", "fold", "hash_sample", "hash_share", "labelled", "labelled_sample", "maybe_listed", "written"]

PAGE = 8 * 4096  # bits in one row of a bitmap
MOST_PAGES = 4096


def maybe_listed(rows: DataFrame, key: str, keys: DataFrame) -> DataFrame:
    """``rows`` with a column ``maybe``: false only where ``key`` is surely not in ``keys``.

    Each key sets one bit of a bitmap with 16 bits a key (16 MB at most), which every
    task gets.  A join that needs few of many long texts then shuffles only those.
    """
    pages = min(-(-16 * max(keys.count(), 1) // PAGE), MOST_PAGES)
    slot = F.pmod(F.xxhash64(key), F.lit(pages * PAGE)) + 1
    at = F.bitmap_bit_position(slot)
    bits = keys.groupBy(F.bitmap_bucket_number(slot).alias("_page")).agg(F.bitmap_construct_agg(at).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("_page", F.bitmap_bucket_number(slot)).join(F.broadcast(bits), "_page", "left")
    return found.withColumn("maybe", F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))).drop("_page", "_bits")


def hash_share(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """About ``rows`` rows of ``df``, or all if there are fewer: those with the smallest hash of ``keys``.

    The rows are counted first, so each task knows by itself which ones stay.  ``keys``
    should tell rows apart, since of equal keys all stay or none does.
    """
    share = (rows + 6 * rows**0.5 + 20) / max(df.count(), 1)
    return df if share >= 1 else df.where(_order(*keys) < int(share * 2**63))


def hash_sample(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """At most ``rows`` rows with the smallest hash, few enough to collect.

    Tasks send on little more than that, however many there are.
    """
    return hash_share(df, rows, *keys).orderBy(_order(*keys), *keys).limit(rows)


def _order(*keys: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 1)


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds


def labelled(labels: DataFrame, label: str, folds: int, held_out: int) -> DataFrame:
    """``(doc_id, label)``: one row per document of class 0 or 1 outside the held-out fold."""
    own = labels.where(F.col(label).isin(0, 1) & (fold(F.col("doc_id"), folds) != held_out))
    return own.groupBy("doc_id").agg(F.max(label).alias("label"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, folds: int, held_out: int) -> DataFrame:
    """``(text, label)`` of at most ``per_class`` labelled documents of each class 0 and 1.

    Rows of the held-out fold never enter.  The rows with the smallest hash of
    their id are taken, so the sample is the same in every run.
    """
    own = labelled(labels, label, folds, held_out)
    picked = None
    for value in (0, 1):
        part = own.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        picked = part if picked is None else picked.unionByName(part)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    return rows.select(F.coalesce("text", F.lit("")).alias("text"), "label")

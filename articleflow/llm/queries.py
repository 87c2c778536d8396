"""One ready-to-run job per operator over a folder of tables.

Every function takes the session and the folder that holds ``documents``,
``labels``, ``benchmark`` and ``embeddings`` as ``<name>.parquet``, and returns a DataFrame.
Tokenizer files come from ``tokenizers``, by default the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..runtime import Tables
from .common import fold, written
from .filter_audit import filter_audit
from .genetic_packing import pack_whole_documents
from .host_rules import base_failed, host_verdicts, judged, text_measures
from .language_parsing import fit_languages, language
from .lexical_search import search
from .piece_encoding import encode_pieces
from .quality_discriminant import fit_quality, quality_score
from .secret_tagging import find_secrets, fit_field
from .slack_packing import pack_documents
from .toxic_segments import fit_toxicity, toxicity_score
from .vector_index import nearest


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """The content of a tokenizer file, read once here and sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every embedding whose vec_id is divisible by 20."""
    vectors = Tables(spark, folder)("embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; 1 from a score of 0.3."""
    read = Tables(spark, folder)
    docs = read("documents")
    scored = docs.select("doc_id", quality_score(fit_quality(docs, read("labels")), F.col("text")).alias("score"))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; 1 from a score of 0.5."""
    read = Tables(spark, folder)
    docs = read("documents")
    scored = docs.select("doc_id", toxicity_score(fit_toxicity(docs, read("labels")), F.col("text")).alias("score"))
    return scored.select("doc_id", (fold(F.col("doc_id"), 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    docs = Tables(spark, folder)("documents")
    found = docs.select("doc_id", language(fit_languages(docs), F.col("text")).alias("found"))
    return found.select("doc_id", (fold(F.col("doc_id"), 3) == 1).alias("held_out"), "found.*")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and spans of the secrets in every document."""
    docs = Tables(spark, folder)("documents")
    found = docs.select("doc_id", find_secrets(fit_field(docs), F.col("text")).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    base = F.filter("found", lambda x: x["kind"] != "tagged")
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(base), 256).alias("base_sha256"), joined("found").alias("spans")
    )


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """SentencePiece ids of every document: their number and checksum, and whether both checks hold."""
    model = tokenizer_file("piece_bpe_32k.model", tokenizers)
    done = Tables(spark, folder)("documents").select("doc_id", encode_pieces(model, F.col("text")).alias("out")).select("doc_id", "out.*")
    return done.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"), "parity", "round_trip")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures of every document, and whether it passes its host's verdict."""
    docs = Tables(spark, folder)("documents").select("doc_id", "source", "text")
    measured = written(text_measures(docs).drop("text"), "text-measures")
    m = F.col("measures")
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged(measured, host_verdicts(measured)).select("doc_id", *[m[n].alias(n) for n in names], base_failed(m).alias("base_failed"), "kept")


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens, one row per piece."""
    config = tokenizer_file("byte_bpe_50k.json", tokenizers).decode()
    pieces = pack_documents(Tables(spark, folder)("documents"), config)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best by its words."""
    read = Tables(spark, folder)
    return search(read("documents"), read("benchmark"), k=10)


def filter_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five document filters removes in every order of application, per source."""
    read = Tables(spark, folder)
    return filter_audit(read("documents"), read("labels"))


def whole_document_sequences(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents in as few sequences of 2048 tokens as can be found, cut only if longer."""
    config = tokenizer_file("byte_bpe_50k.json", tokenizers).decode()
    pieces = pack_whole_documents(Tables(spark, folder)("documents"), config)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")

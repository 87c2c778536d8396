"""From raw documents to packed training sequences.

Every stage takes the session, the documents that the stage before it kept, and
the folder of tables.  All but the last return documents with the columns they
came with; the last returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from articleflow.llm.common import maybe_listed, written
from articleflow.llm.host_rules import host_verdicts, judged, text_measures
from articleflow.llm.queries import tokenizer_file
from articleflow.llm.secret_tagging import fit_field, redact
from articleflow.llm.shingle_join import similar_groups
from articleflow.llm.slack_packing import pack_documents
from articleflow.llm.toxic_segments import fit_toxicity, toxicity_score
from articleflow.runtime import Tables


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity score under 0.5, learned from the folder's labels."""
    model = fit_toxicity(docs, Tables(spark, folder)("labels"))
    return docs.where(toxicity_score(model, F.col("text")) < 0.5)


def drop_poor(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules under their host's verdict."""
    measured = written(text_measures(docs), "measured-documents")
    return judged(measured, host_verdicts(measured)).where("kept").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the first, of each group that shares 80 % of its five-word shingles.

    Rows are told apart by a number of their own, since a doc_id may be null or repeated.
    Only texts that may be copies are shuffled to be looked up.
    """
    numbered = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    groups = similar_groups(numbered.select(F.col("_row").alias("doc_id"), "text"), percent=80, width=5)
    copies = written(groups.where(F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_row")), "copied-documents")
    marked = maybe_listed(numbered, "_row", copies)
    unsure = marked.where("maybe").join(copies, "_row", "left_anti")
    return marked.where(~F.col("maybe")).unionByName(unsure).select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and ``n_chars`` counted anew."""
    clean = docs.withColumn("text", redact(fit_field(docs), F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns) if "n_chars" in docs.columns else clean


def pack_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents in sequences of at most 2048."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json").decode())


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_poor),
    ("near duplicates", drop_copies),
    ("secrets", mask_secrets),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written and read back."""
    docs = Tables(spark, folder)("documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), f"corpus/{name.replace(' ', '-')}")
    return docs

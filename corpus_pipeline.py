"""Convert raw documents to training token ids: filter, deduplicate, decontaminate, redact and tokenize.

Each stage consumes the previous stage's output. All but the last preserve the ``documents`` schema. Null and empty
texts never match as near-duplicates, benchmark overlaps or secrets, and produce no token ids. Duplicate rows are
deduplicated, null ids are retained, extra columns pass through regardless of name, and empty input gives empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddhours.llm.decontamination import drop_contaminated
from oddhours.llm.near_duplicates import drop_near_duplicates
from oddhours.llm.queries import PIECE_MODEL
from oddhours.llm.secret_scan import redact_secrets
from oddhours.llm.sentence_pieces import encode_documents
from oddhours.llm.toxicity import ToxicityModel, drop_toxic
from oddhours.llm.vocabulary_files import vocabulary_path
from oddhours.sources.scratch import drop_materialized, materialize
from oddhours.sources.tables import read_table, ensure_min_partitions


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the documents in ``labels`` and drop all documents that score 0.7 or higher."""
    return drop_toxic(
        ensure_min_partitions(docs),
        ToxicityModel.fit(docs, read_table(spark, sf_dir, "labels")),
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% covered by word 13-grams from ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` if present. No documents are dropped."""
    redacted = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn(
        "n_chars",
        F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and return ``doc_id``, ``n_tokens`` and ``token_ids``."""
    return encode_documents(docs, vocabulary_path(PIECE_MODEL))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secret_scan", remove_secrets),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    previous_docs = None
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        if previous_docs is not None:
            drop_materialized(previous_docs)
        previous_docs = docs
    return docs

"""Predefined reports over a directory of Parquet tables, one per operator.

The tables are ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``toxic``), ``benchmark`` (``item_id``,
``text``) and ``pages`` (``page_id``, ``url``). Long values are returned as digests, which are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddhours.llm.decontamination import find_contamination
from oddhours.llm.language_model import score_documents
from oddhours.llm.licenses import find_licenses
from oddhours.llm.near_duplicates import find_near_duplicates
from oddhours.llm.quality import BASE_THRESHOLDS, judge_quality
from oddhours.llm.secret_scan import GENERIC_RULES, find_secrets
from oddhours.llm.sentence_pieces import PieceTokenizer
from oddhours.llm.token_counts import count_prefix_tokens
from oddhours.llm.toxicity import ToxicityModel, score_toxicity
from oddhours.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from oddhours.llm.vocabulary_files import vocabulary_path
from oddhours.sources.tables import (
    read_table,
    create_small_dataframe,
    ensure_min_partitions,
)

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
URL_RULES = (
    ("net", "/", BLOCK),
    ("example.net", "/en/", ALLOW),
    ("example.com", "/de/", BLOCK),
    ("org", "/fr/", ALLOW),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 13-grams, and which items match."""
    return find_contamination(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        _size("item_ids").alias("n_items"),
        _digest("item_ids").alias("items_sha256"),
        "contaminated",
    )


def sentence_piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document to SentencePiece ids and decode it again, reporting the token count and digests."""
    tokenizer = PieceTokenizer(spark, vocabulary_path(PIECE_MODEL))
    return (
        _read_documents(spark, data_dir)
        .select("doc_id", tokenizer.round_trip("text").alias("trip"))
        .select(
            "doc_id",
            _size("trip.ids").alias("n_tokens"),
            _digest(F.col("trip.ids").cast("array<string>")).alias("ids_sha256"),
            F.sha2("trip.decoded", 256).alias("decoded_sha256"),
        )
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking those whose word bigrams have a Jaccard similarity of at least 0.8."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), shingle_words=2, threshold=0.8
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a third of the documents are held out for evaluation."""
    held_out = _in_fold(1, of=3)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = ToxicityModel.fit(read_table(spark, data_dir, "documents"), train_labels)
    scores_df = score_toxicity(_read_documents(spark, data_dir), model)
    return scores_df.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's probability under language models trained on the corpus, with a seventh held out."""
    return score_documents(_read_documents(spark, data_dir), _in_fold(2, of=7))


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document as ``kind:start:end``, with counts and a digest for the generic kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(_size(filter_spans(kind)).alias(f"n_{kind}") for kind in generic_kinds),
        _digest(format_spans(filter_spans(*generic_kinds))).alias("base_sha256"),
        F.array_join(format_spans("spans"), ",").alias("spans"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = count_prefix_tokens(
        _read_documents(spark, data_dir), vocabulary_path(WORD_TOKENIZER)
    )
    return counts_df.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule in ``URL_RULES``."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, action string"
    )
    return apply_url_rules(read_table(spark, data_dir, "pages"), rules)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main counts, whether it is too short or repetitive, and its overall quality result."""
    base_measures = F.lit([threshold.measure for threshold in BASE_THRESHOLDS])
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        F.arrays_overlap("failed", base_measures).alias("base_failed"),
        "kept",
        F.array_join("failed", ",").alias("failed"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's primary license and all license matches as ``license:start:end``."""
    formatted = F.transform(
        "matches",
        lambda match: F.concat_ws(":", match["license"], match["start"], match["end"]),
    )
    return find_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        "license",
        "category",
        "dice",
        _size("matches").alias("n_matches"),
        F.array_join(formatted, ",").alias("matches"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def _in_fold(fold: int, of: int) -> Column:
    """Return whether a document is in ``fold``, using the CRC32 of its id modulo ``of``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _size(items: Column | str) -> Column:
    return F.size(items).cast("bigint")


def _digest(strings: Column | str) -> Column:
    return F.sha2(F.array_join(strings, ","), 256)

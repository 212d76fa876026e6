"""Edge-case tests for every operator and pipeline stage.

Covers nulls, empty and long texts, duplicate rows, empty DataFrames and conflicting column names.
"""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from oddhours.llm.decontamination import find_contamination
from oddhours.llm.language_model import score_documents
from oddhours.llm.licenses import find_licenses
from oddhours.llm.near_duplicates import find_near_duplicates
from oddhours.llm.quality import drop_low_quality, judge_quality
from oddhours.llm.queries import PIECE_MODEL, WORD_TOKENIZER
from oddhours.llm.secret_scan import find_secrets
from oddhours.llm.sentence_pieces import encode_documents
from oddhours.llm.token_counts import count_prefix_tokens
from oddhours.llm.toxicity import ToxicityModel, score_toxicity
from oddhours.llm.vocabulary_files import vocabulary_path
from oddhours.sources.tables import create_small_dataframe
from tests.helpers import assert_same_table, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

CONFLICTING_COLUMN_NAMES = "score kept n_words n_tokens doc overlap found digest sketch root counted spans matches words row held_out"
ROWS = [
    *enumerate([*EDGE_CASE_TEXTS, generate_text(60_000, 1), "xy" * 20_000]),
    (50, "twice"),
    (50, "twice"),
    (None, "no id"),
]


def items(docs):
    return create_small_dataframe(
        docs.sparkSession,
        [(1, "words that no document has")],
        "item_id int, text string",
    )


def create_labels(docs):
    return create_small_dataframe(
        docs.sparkSession,
        [(0, 0), (3, 1), (4, 0), (5, None), (None, 1)],
        "doc_id bigint, toxic int",
    )


OPERATORS = {
    "contamination": lambda docs: find_contamination(docs, items(docs)),
    "contamination_by_shuffle": lambda docs: find_contamination(
        docs, items(docs), max_broadcast_bytes=0
    ),
    "pieces": lambda docs: encode_documents(docs, vocabulary_path(PIECE_MODEL)),
    "near_duplicates": lambda docs: find_near_duplicates(docs).drop("component_id"),
    "toxicity": lambda docs: score_toxicity(
        docs, ToxicityModel.fit(docs, create_labels(docs))
    ),
    "language_model": score_documents,
    "secrets": find_secrets,
    "token_counts": lambda docs: count_prefix_tokens(
        docs, vocabulary_path(WORD_TOKENIZER)
    ),
    "quality": judge_quality,
    "licenses": find_licenses,
}


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs = create_small_dataframe(spark, ROWS, "doc_id bigint, text string").coalesce(2)
    return docs.withColumns(
        {
            name: F.lit("unrelated")
            for name in [*CONFLICTING_COLUMN_NAMES.split(), "dotted.name"]
        }
    )


@pytest.fixture(scope="module")
def side_tables(odd_docs, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("side_tables")
    items(odd_docs).write.parquet(f"{data_dir}/benchmark.parquet")
    create_labels(odd_docs).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_and_treats_null_text_as_empty(odd_docs, name):
    results = {}
    for row in OPERATORS[name](odd_docs).toArrow().to_pylist():
        assert "unrelated" not in row.values()
        results.setdefault(row.pop("doc_id"), []).append(row)
    assert sum(map(len, results.values())) == len(ROWS) and set(results) == {
        doc_id for doc_id, _ in ROWS
    }
    assert results[0] == results[1] and results[50][0] == results[50][1]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_input_returns_empty_result(odd_docs, name):
    assert OPERATORS[name](odd_docs.limit(0)).toArrow().num_rows == 0


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_filter_stage_preserves_valid_edge_case_rows(
    spark, odd_docs, side_tables, stage
):
    expected = (
        odd_docs.distinct()
        if stage is corpus_pipeline.remove_near_duplicates
        else odd_docs
    )
    assert_same_table(stage(spark, odd_docs, side_tables), expected)
    assert_same_table(stage(spark, odd_docs.limit(0), side_tables), odd_docs.limit(0))


def test_encode_stage_handles_edge_case_rows(spark, odd_docs, side_tables):
    encoded = collect_sorted_rows(
        corpus_pipeline.encode(spark, odd_docs, side_tables), "doc_id", "n_tokens"
    )
    assert len(encoded) == len(ROWS) and encoded[1:3] == [(0, 0), (1, 0)]
    assert corpus_pipeline.encode(spark, odd_docs.limit(0), side_tables).isEmpty()


def test_quality_filter_preserves_extra_columns(odd_docs):
    assert_same_table(drop_low_quality(odd_docs, thresholds=()), odd_docs)

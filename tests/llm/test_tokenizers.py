"""Compare both tokenizers with their reference libraries on sample documents and synthetic edge-case strings."""

import hashlib
import random
import unicodedata
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from oddhours.llm import queries, sentence_pieces
from oddhours.llm.sentence_pieces import PieceTokenizer, PieceVocabulary
from oddhours.llm.token_counts import (
    PrefixCounter,
    count_prefix_tokens,
    tokens_in_prefix,
    truncate_to_budget,
)
from oddhours.llm.vocabulary_files import read_vocabulary_file, vocabulary_path
from oddhours.sources.tables import create_small_dataframe
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, create_documents

FRAGMENTS = [
    *"a e r v l A 1 ² ! the ing ' 're 'll 's İ Σ é e\u0301 \u0338 日本 😀 \u1100\u1161 \U000323b0".split(),
    *"▁ \ufffd <s> <0x41> <|endoftext|> <|startoftext|> <|".split(),
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\t",
        "\x00",
        "\x1c",
        "\x85",
        "\xa0",
        "\u180e",
        "a" * 61,
        " " * 53,
    ],
]


def generate_edge_case_texts(count):
    rng = random.Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(12))) for _ in range(count)]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def pieces():
    return PieceVocabulary(Path(vocabulary_path(queries.PIECE_MODEL)).read_bytes())


@pytest.fixture(scope="module")
def counter():
    return PrefixCounter(Path(vocabulary_path(queries.WORD_TOKENIZER)).read_bytes())


@pytest.fixture(scope="module")
def n_tokens():
    reference_tokenizer = Tokenizer.from_file(vocabulary_path(queries.WORD_TOKENIZER))
    return lambda text: len(reference_tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("count", [1, 20, 1500])
def test_encode_matches_sentencepiece(pieces, count):
    texts = generate_edge_case_texts(count)
    assert pieces.encode(pa.array(texts)).to_pylist() == pieces.library.encode(texts)


@settings(deadline=None, max_examples=60)
@given(
    texts=st.lists(
        st.text(st.characters(codec="utf-8", exclude_characters="▁")),
        min_size=1,
        max_size=5,
    )
)
def test_arbitrary_text_round_trips(pieces, texts):
    ids = pieces.encode(pa.array(texts))
    assert (
        ids.to_pylist() == pieces.library.encode(texts)
        and pieces.decode(ids).to_pylist() == texts
    )


def test_decode_matches_sentencepiece_on_random_ids(pieces):
    rng = random.Random(0)
    upper_bounds = [3, 270, 270, 32_000]
    id_sequences = [
        [rng.randrange(rng.choice(upper_bounds)) for _ in range(rng.randrange(7))]
        for _ in range(9000)
    ]
    decoded = pieces.decode(pa.array(id_sequences, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [pieces.library.decode(ids) for ids in id_sequences]


def test_encodes_and_decodes_dataframe_columns(spark):
    tokenizer = PieceTokenizer(
        spark, vocabulary_path(queries.PIECE_MODEL), check_every=1
    )
    docs_df = create_documents(spark, EDGE_CASE_TEXTS).withColumn(
        "ids", tokenizer.encode("text")
    )
    assert collect_by_id(
        docs_df.withColumn("back", tokenizer.decode("ids")), "back"
    ) == [text or "" for text in EDGE_CASE_TEXTS]

    ids_df = create_small_dataframe(
        spark,
        enumerate([None, [], [None, 272], [32_000]]),
        "doc_id int, ids array<bigint>",
    )
    assert collect_by_id(
        ids_df.limit(3).withColumn("text", tokenizer.decode("ids")), "text"
    ) == ["", "", "the"]
    with pytest.raises(PythonException, match="between 0 and 31999"):
        ids_df.select(tokenizer.decode("ids")).collect()


def test_detects_incorrect_merge_anywhere_in_batch():
    vocabulary = PieceVocabulary(
        Path(vocabulary_path(queries.PIECE_MODEL)).read_bytes()
    )
    vocabulary.rank_of_pair[:-1] = 40_000 - vocabulary.rank_of_pair[:-1]
    assert vocabulary.encode(
        pa.array(["a", "", "b "])
    ).to_pylist() == vocabulary.library.encode(["a", "", "b "])
    with pytest.raises(RuntimeError, match="ids of a word differ"):
        vocabulary.encode(
            pa.array(
                ["a", "", "b ", "Unquestionably interdisciplinary thermodynamicists"]
            )
        )


@pytest.mark.parametrize("texts", [[""], ["", ""], [" "], [" ", "  ", "a  ", "."]])
def test_empty_and_whitespace_batches_match_sentencepiece(pieces, texts):
    assert pieces.encode(pa.array(texts)).to_pylist() == pieces.library.encode(texts)


def test_sentencepiece_mismatch_fails_job(spark, monkeypatch):
    def load_with_reversed_merge_ranks(model_bytes):
        vocabulary = PieceVocabulary(model_bytes)
        vocabulary.rank_of_pair[:-1] = 40_000 - vocabulary.rank_of_pair[:-1]
        return vocabulary

    monkeypatch.setattr(
        sentence_pieces, "PieceVocabulary", load_with_reversed_merge_ranks
    )
    docs_df = create_documents(
        spark, ["Unquestionably interdisciplinary thermodynamicists"]
    )
    with pytest.raises(
        PythonException, match="differ from those of the sentencepiece library"
    ):
        sentence_pieces.encode_documents(
            docs_df, vocabulary_path(queries.PIECE_MODEL)
        ).collect()


def test_round_trip_report_matches_sentencepiece(
    spark, sample_dir, sample_texts, pieces
):
    report_df = queries.sentence_piece_round_trip(spark, sample_dir)
    assert collect_by_id(report_df, "n_tokens", "ids_sha256", "decoded_sha256") == [
        (len(ids), sha256(",".join(map(str, ids))), sha256(pieces.library.decode(ids)))
        for ids in pieces.library.encode(sample_texts)
    ]


@pytest.mark.parametrize("count", [20, 700], ids=["word by word", "words in step"])
def test_prefix_counts_match_encoding_each_prefix_separately(
    counter, n_tokens, sample_texts, count
):
    texts = generate_edge_case_texts(count) + [
        text[:120] for text in sample_texts[: count // 10]
    ]
    for text, result in zip(texts, counter.count(pa.array(texts)).to_pylist()):
        composed = result["composed"] or text
        assert result["prefix_tokens"][-1] == n_tokens(text)
        assert result["prefix_tokens"] == [
            n_tokens(composed[:end]) for end in range(len(composed) + 1)
        ]


def test_token_counts_match_reference_across_unicode(counter, n_tokens):
    characters = [
        chr(code_point)
        for code_point in range(0, 0x33000, 7)
        if unicodedata.category(chr(code_point)) != "Cs"
    ]
    texts = [
        " ".join(f"a{char}b" for char in characters[start : start + 50])
        for start in range(0, len(characters), 50)
    ]
    results = counter.count(pa.array(texts)).to_pylist()
    assert [row["prefix_tokens"][-1] for row in results] == list(map(n_tokens, texts))


def test_truncation_keeps_longest_prefix_within_token_budget(
    spark, n_tokens, sample_texts
):
    texts = [
        "",
        "short",
        "an <|endoftext|> inside of it, and more",
        *(text[:150] for text in sample_texts[:20]),
    ]
    counts_df = count_prefix_tokens(
        create_documents(spark, texts), vocabulary_path(queries.WORD_TOKENIZER)
    )
    longest_prefixes = [
        text[: max(end for end in range(len(text) + 1) if n_tokens(text[:end]) <= 7)]
        for text in texts
    ]
    assert collect_by_id(
        truncate_to_budget(counts_df, 7), "text", "n_tokens", "truncated"
    ) == [
        (prefix, n_tokens(prefix), prefix != text)
        for prefix, text in zip(longest_prefixes, texts)
    ]
    selected_counts_df = counts_df.withColumn(
        "asked", F.array(tokens_in_prefix(-1), tokens_in_prefix(40))
    )
    assert collect_by_id(selected_counts_df, "asked") == [
        [0, n_tokens(text[:40])] for text in texts
    ]


def test_token_count_report_matches_reference(
    spark, sample_dir, sample_texts, n_tokens
):
    assert collect_by_id(
        queries.token_counts(spark, sample_dir), "n_bytes", "n_tokens", "over_limit"
    ) == [
        (len(text.encode()), count, count > 2048)
        for text, count in zip(sample_texts, map(n_tokens, sample_texts))
    ]


def test_rejects_unsupported_or_missing_vocabulary_files(spark, tmp_path):
    with pytest.raises(ValueError, match="word ends"):
        PrefixCounter(read_vocabulary_file(spark, vocabulary_path("byte_bpe_50k.json")))
    with pytest.raises(FileNotFoundError):
        read_vocabulary_file(spark, vocabulary_path("absent.model", str(tmp_path)))

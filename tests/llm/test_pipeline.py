"""End-to-end tests that each stage is reflected in the final token IDs.

The corpus, including its toxic word and password, is synthetic.
"""

from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from oddhours.llm.queries import PIECE_MODEL
from oddhours.llm.vocabulary_files import vocabulary_path
from oddhours.sources.tables import create_small_dataframe
from tests.llm.corpus import collect_by_id, create_documents, generate_text


def test_drops_injected_bad_documents_and_keeps_clean_ones(spark, tmp_path):
    benchmark_text = generate_text(30, 999)
    clean = [generate_text(120, seed) for seed in range(150)]
    toxic = [f"{generate_text(120, seed)} grumblewort" for seed in range(200, 230)]
    duplicates = [clean[0], clean[1].upper(), f"{clean[2]} and so on"]
    # The toxic original is dropped before deduplication, so its non-toxic near-duplicate is retained.
    retained = [
        generate_text(120, 200),
        f"{generate_text(2000, 301)} {benchmark_text}",
        f"{generate_text(50, 302)} password = hunter22 end",
    ]
    texts = [
        *clean,
        *toxic,
        *duplicates,
        f"{generate_text(100, 300)} {benchmark_text}",
        *retained,
    ]
    create_documents(spark, texts).withColumn(
        "n_chars", F.length("text")
    ).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(doc_id, int(doc_id >= 150)) for doc_id in range(175)]
    create_small_dataframe(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    create_small_dataframe(
        spark, [(1, benchmark_text)], "item_id bigint, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")

    tokenizer = SentencePieceProcessor(model_file=vocabulary_path(PIECE_MODEL))
    decoded = tokenizer.decode(
        collect_by_id(corpus_pipeline.run(spark, str(tmp_path)), "token_ids")
    )
    assert decoded == [
        text.replace("hunter22", "[REDACTED]") for text in clean + retained
    ]


def test_redaction_updates_n_chars(spark):
    docs = create_documents(spark, ["secret: made-up-for-this-test", None]).withColumn(
        "n_chars", F.lit(29).cast("bigint")
    )
    redacted_df = corpus_pipeline.remove_secrets(spark, docs, "")
    assert redacted_df.dtypes == docs.dtypes
    assert collect_by_id(redacted_df, "text", "n_chars") == [
        ("secret: [REDACTED]", 18),
        (None, 29),
    ]

"""Tests for Arrow batch size limits and position-independent word hashing. All texts are synthetic."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from oddhours.llm.batches import BATCH_BYTES, limit_arrow_batch_size, map_texts
from oddhours.llm.words import NON_SPACE, hash_words


def test_limits_arrow_batch_size_for_long_documents(spark):
    docs = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    batch_size = map_texts(
        "text",
        lambda texts: pa.array([len(texts)] * len(texts)),
        "bigint",
        slice_bytes=2**30,
    )
    assert (
        max(row[0] for row in docs.select(batch_size).collect())
        <= BATCH_BYTES // 100_000 + 1
    )


def test_preserves_user_configured_batch_size(spark):
    session = spark.newSession()
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(conf_key, "32m")
    limit_arrow_batch_size(session)
    assert session.conf.get(conf_key) == "32m"


@settings(deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a", "B", "b", "\0", "é", " ", "\n", "seven77", "x" * 57])
        ).map("".join)
    )
)
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string()), NON_SPACE)
    words = [text.encode().lower().split() for text in texts]
    assert list(offsets[1:] - offsets[:-1]) == list(map(len, words))
    pairs = set(zip(sum(words, []), hashes.tolist(), strict=True))
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )

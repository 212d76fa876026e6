"""A toxicity classifier on character n-grams scaled by naive Bayes log-count ratios (Wang and Manning, 2012).

Features are the character n-grams of a text's lowercased words, with each word padded by a space on both sides. A
feature that is present takes the value ``log(fraction of toxic texts with it / fraction of clean texts with it)``,
and a logistic regression is fitted on those values.

Only n-grams that are significantly more frequent in toxic texts are selected. This keeps thousands of spurious
correlations in the training set from adding up in long texts, and keeps clean text around a toxic passage from
lowering the score.

See :mod:`oddhours.llm` for how edge-case rows are handled. A text with no features is scored by the intercept alone.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddhours.llm.batches import (
    distinct,
    flatten_code_points,
    limit_arrow_batch_size,
    list_array,
    map_texts,
    lengths_to_offsets,
    slice_by_bytes,
    sanitize_text,
)
from oddhours.llm.words import ALPHANUMERIC, split_words
from oddhours.sources.scratch import drop_materialized, materialize
from oddhours.sources.tables import ensure_min_partitions

THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
MAX_FEATURES = 8192
SHORTEST_GRAM, LONGEST_GRAM = 4, 10

# Candidate features are the n-grams with the highest document frequency in toxic texts, subject to this minimum.
_MIN_TOXIC_TEXTS = 2
_MAX_CANDIDATES = 500_000
# Feature selection thresholds: the G-test critical value at p = 0.001, and the minimum log-count ratio.
_MIN_G_STATISTIC = 10.83
_MIN_LOG_RATIO = 2.0
_L2_PENALTY = 1.0
_TRAINING_STEPS = 400
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier: the hashes of the selected n-grams, their log-odds weights, and the intercept."""

    grams: np.ndarray
    weights: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = MAX_TRAINING_ROWS,
    ) -> "ToxicityModel":
        """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

        At most ``max_training_rows`` documents are sampled, by a hash of the id. Null ids and other label values are
        ignored, rows are deduplicated, and a document with conflicting labels is treated as toxic. If either class is
        missing, no n-grams are selected and every text scores the smoothed fraction of toxic labels, which is 0.5 if
        there are no labels.
        """
        limit_arrow_batch_size(docs.sparkSession)
        sample = materialize(_sample_labelled_docs(docs, labels, max_training_rows))
        class_counts = dict(sample.groupBy("toxic").count().collect())
        grams, log_ratios = _select_discriminative_ngrams(
            ensure_min_partitions(sample),
            class_counts.get(1, 0),
            class_counts.get(0, 0),
        )
        features = map_texts(
            "text", partial(_extract_features, grams=pd.Index(grams)), "array<int>"
        )
        train = ensure_min_partitions(sample).select(
            "doc_id", "toxic", features.cast("array<smallint>").alias("features")
        )
        train = train.toArrow().sort_by("doc_id")
        drop_materialized(sample)
        coefficients, intercept = _fit_logistic(
            train["features"].combine_chunks(), log_ratios, train["toxic"].to_numpy()
        )
        return cls(grams, coefficients * log_ratios, intercept)

    def score(self, text: Column | str) -> Column:
        """Return the probability that a text is toxic."""
        grams = pd.Index(self.grams)
        weights = self.weights
        intercept = self.intercept

        def score_batch(texts):
            features = _extract_features(texts, grams)
            feature_weights = weights[features.values.to_numpy()]
            log_odds = np.bincount(
                features.value_parent_indices().to_numpy(), feature_weights, len(texts)
            )
            return pa.array(_sigmoid(log_odds + intercept))

        return map_texts(text, score_batch, "double")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a new single-row Parquet table."""
        fields = {
            "grams": [self.grams],
            "weights": [self.weights],
            "intercept": [self.intercept],
        }
        spark.createDataFrame(pa.table(fields)).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by :meth:`save`."""
        row = spark.read.parquet(path).first()
        return cls(np.array(row.grams, np.int64), np.array(row.weights), row.intercept)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's ``score`` and ``predicted`` label: 1 if the score is at least ``threshold``, else 0.

    Null or empty text gets the model's minimum score, as does any text that contains none of the selected n-grams.
    """
    scored = docs.select("doc_id", model.score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``."""
    return docs.where(model.score("text") < threshold)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("int")).where(
        F.col("toxic").isin(0, 1)
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct().hint("merge"), "doc_id"
    )
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sampled_docs = docs.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return sampled_docs.groupBy("doc_id", "toxic").agg(
        F.max(sanitize_text("text")).alias("text")
    )


def _select_discriminative_ngrams(
    sample: DataFrame, n_toxic: int, n_clean: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams that best separate toxic from clean texts, and their log-count ratios."""
    frequent_grams = _count_document_frequencies(sample.where("toxic = 1")).where(
        F.col("texts") >= _MIN_TOXIC_TEXTS
    )
    candidates = (
        frequent_grams.orderBy(F.desc("texts"), "gram").limit(_MAX_CANDIDATES).toArrow()
    )
    grams = pd.Index(candidates["gram"].to_numpy())
    toxic_freq = candidates["texts"].to_numpy()
    clean_counts = _count_document_frequencies(
        sample.where("toxic = 0"), grams
    ).toArrow()
    clean_freq = np.zeros(len(grams), np.int64)
    clean_freq[grams.get_indexer(clean_counts["gram"].to_numpy())] = clean_counts[
        "texts"
    ].to_numpy()

    # Additive smoothing: each n-gram gets a pseudocount of 1, split between the classes in proportion to their size.
    toxic_prior = (n_toxic + 1) / (n_toxic + n_clean + 2)
    log_ratios = np.log(
        (toxic_freq / toxic_prior + 1) / (clean_freq / (1 - toxic_prior) + 1)
    )
    split_loglik = _log_likelihood(toxic_freq, clean_freq) + _log_likelihood(
        n_toxic - toxic_freq, n_clean - clean_freq
    )
    g_statistic = 2 * (split_loglik - _log_likelihood(n_toxic, n_clean))
    significant_idx = np.flatnonzero(
        (log_ratios >= _MIN_LOG_RATIO) & (g_statistic >= _MIN_G_STATISTIC)
    )
    top_idx = significant_idx[
        np.argsort(-g_statistic[significant_idx], kind="stable")[:MAX_FEATURES]
    ]
    return grams.to_numpy()[top_idx], log_ratios[top_idx]


def _log_likelihood(n_toxic, n_clean):
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(n_toxic + n_clean, 1))
        for count in (n_toxic, n_clean)
    )


def _count_document_frequencies(
    docs: DataFrame, vocabulary: pd.Index | None = None
) -> DataFrame:
    """Count the texts that contain each ``gram``. Counts are pre-aggregated within each task before the shuffle."""

    def count_batches(batches):
        for batch in batches:
            chunk_counts = []
            for chunk in slice_by_bytes(batch["text"]):
                texts = batch["text"][chunk]
                grams = _distinct_ngrams(texts) if vocabulary is None else vocabulary
                doc_freq = np.bincount(
                    _extract_features(texts, grams).values.to_numpy(),
                    minlength=len(grams),
                )
                chunk_counts.append(
                    pa.table(
                        {
                            "gram": grams[doc_freq > 0].to_numpy(),
                            "texts": doc_freq[doc_freq > 0],
                        }
                    )
                )
            totals = (
                pa.concat_tables(chunk_counts)
                .group_by("gram", use_threads=False)
                .aggregate([("texts", "sum")])
            )
            yield from totals.rename_columns({"texts_sum": "texts"}).select(
                ["gram", "texts"]
            ).to_batches()

    partial_counts = docs.select("text").mapInArrow(
        count_batches, "gram bigint, texts bigint"
    )
    return partial_counts.groupBy("gram").agg(F.sum("texts").alias("texts"))


def _hash_char_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the n-gram hashes of the space-padded words and the word index of each hash."""
    code_points, offsets = flatten_code_points(words)
    padded = np.insert(code_points, np.repeat(offsets, 2)[1:-1], ord(" "))
    word_idx = np.repeat(np.arange(len(words)), np.diff(offsets) + 2)
    hashes = padded.astype(np.uint64)
    for shift in range(1, LONGEST_GRAM):
        hashes = hashes[:-1] * _HASH_FACTOR + padded[shift:]
        if shift + 1 >= SHORTEST_GRAM:
            within_word = np.flatnonzero(word_idx[: len(hashes)] == word_idx[shift:])
            yield hashes[within_word].view(np.int64), word_idx[within_word]


def _distinct_ngrams(texts: pa.Array) -> pd.Index:
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    return pd.Index(
        distinct(
            np.concatenate([hashes for hashes, _ in _hash_char_ngrams(words.distinct)])
        )
    )


def _extract_features(texts: pa.Array, grams: pd.Index) -> pa.Array:
    """Return, for each text, the indices into ``grams`` of the n-grams it contains."""
    words = split_words(pc.utf8_lower(texts), ALPHANUMERIC)
    word_feature_pairs = []
    for hashes, word_idx in _hash_char_ngrams(words.distinct):
        feature_idx = grams.get_indexer(hashes)
        word_feature_pairs.append(
            word_idx[feature_idx >= 0] << 32 | feature_idx[feature_idx >= 0]
        )
    features_by_word = _group_values_by_row(
        np.concatenate(word_feature_pairs), len(words.distinct)
    )

    occurrences = np.flatnonzero(
        features_by_word.value_lengths().to_numpy()[words.codes]
    )
    row_idx = np.searchsorted(words.offsets, occurrences, side="right") - 1
    row_word_pairs = distinct(row_idx << 32 | words.codes[occurrences])
    features_by_pair = features_by_word.take(row_word_pairs & 0xFFFFFFFF)
    row_idx = np.repeat(
        row_word_pairs >> 32, features_by_pair.value_lengths().to_numpy()
    )
    return _group_values_by_row(
        row_idx << 32 | features_by_pair.values.to_numpy(), len(texts)
    )


def _group_values_by_row(pairs: np.ndarray, n_rows: int) -> pa.Array:
    """Return the distinct values for each row, given pairs packed as ``row << 32 | value``."""
    pairs = distinct(pairs)
    return list_array(
        (pairs & 0xFFFFFFFF).astype(np.int32),
        lengths_to_offsets(np.bincount(pairs >> 32, minlength=n_rows)),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(
    features: pa.Array, scale: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression with Rprop, returning non-negative coefficients and the intercept."""
    row_idx = features.value_parent_indices().to_numpy()
    feature_idx = features.flatten().to_numpy().astype(np.intp)
    n_features = len(scale)
    params = np.zeros(n_features + 1)
    step_size = np.full(n_features + 1, 0.01)
    prev_sign = np.zeros(n_features + 1)
    for _ in range(_TRAINING_STEPS):
        coefficients, intercept = params[:-1], params[-1]
        log_odds = (
            np.bincount(row_idx, (coefficients * scale)[feature_idx], len(labels))
            + intercept
        )
        error = _sigmoid(log_odds) - labels
        gradient = (
            scale * np.bincount(feature_idx, error[row_idx], n_features)
            + _L2_PENALTY * coefficients
        )
        # A pseudocount of 0.5 per class keeps the intercept finite.
        grad_sign = np.sign(
            np.append(gradient, error.sum() + _sigmoid(intercept) - 0.5)
        )
        grad_sign[:-1][(coefficients == 0) & (gradient > 0)] = 0
        step_size = np.minimum(
            step_size
            * np.choose((grad_sign * prev_sign).astype(int) + 1, [0.5, 1, 1.2]),
            1,
        )
        prev_sign = np.where(grad_sign * prev_sign < 0, 0, grad_sign)
        params = params - step_size * prev_sign
        params[:-1] = np.maximum(params[:-1], 0)
    return params[:-1], float(params[-1])

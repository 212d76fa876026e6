"""Evaluate the toxicity classifier on held-out labels. The small corpus and its toxic words are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from oddhours.llm import queries, toxicity
from oddhours.llm.toxicity import ToxicityModel, drop_toxic, score_toxicity
from oddhours.sources.tables import read_table, create_small_dataframe
from tests.helpers import compute_roc_auc
from tests.llm.corpus import collect_by_id, create_documents, generate_text

TOXIC_WORDS = ["grumblewort", "zwick", "übelkrähe"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def training(spark):
    texts = [
        f"{generate_text(80, seed)} {TOXIC_WORDS[seed % 3] if seed % 5 == 0 else ''}"
        for seed in range(400)
    ]
    return create_documents(spark, texts), create_small_dataframe(
        spark, [(seed, int(seed % 5 == 0)) for seed in range(400)], LABELS_SCHEMA
    )


@pytest.fixture(scope="module")
def model(training):
    return ToxicityModel.fit(*training)


def test_classifies_held_out_documents(spark, sample_dir):
    larger_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels_df = read_table(spark, larger_dir, "labels")
    scored_pdf = (
        queries.toxicity_scores(spark, larger_dir)
        .where("held_out")
        .join(labels_df, "doc_id")
        .toPandas()
    )
    assert (
        scored_pdf["score"].between(0, 1).all()
        and (scored_pdf["predicted"] == (scored_pdf["score"] >= 0.7)).all()
    )
    assert (
        compute_roc_auc(scored_pdf.rename(columns={"toxic": "anomaly_label"}), "score")
        > 0.95
    )
    positive_rate = scored_pdf.groupby("toxic")["predicted"].mean()
    assert positive_rate[1] > 0.8 and positive_rate[0] < 0.01


def test_detects_toxic_words_regardless_of_case_inflection_or_context(spark, model):
    clean_texts = [None, "", generate_text(5, 900), generate_text(30_000, 901)]
    toxic_texts = [
        "ZWICK!",
        "ÜBELKRÄHE",
        "ungrumbleworthy",
        f"{generate_text(30_000, 901)} grumblewort",
    ]
    assert (
        collect_by_id(
            drop_toxic(create_documents(spark, clean_texts + toxic_texts), model),
            "text",
        )
        == clean_texts
    )


def test_fit_is_invariant_to_row_order_and_duplicates(training, model):
    docs_df, labels_df = training
    refitted_model = ToxicityModel.fit(
        docs_df.union(docs_df).repartition(5), labels_df.union(labels_df)
    )
    assert np.array_equal(refitted_model.grams, model.grams) and np.array_equal(
        refitted_model.weights, model.weights
    )


def test_save_and_load_preserves_scores(spark, training, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    loaded_model = ToxicityModel.load(spark, f"{tmp_path}/model")
    assert collect_by_id(
        score_toxicity(training[0], loaded_model), "score"
    ) == collect_by_id(score_toxicity(training[0], model), "score")


def test_single_class_fit_predicts_smoothed_prior_of_capped_sample(training):
    docs_df, labels_df = training
    model = ToxicityModel.fit(
        docs_df, labels_df.where("toxic = 0"), max_training_rows=9
    )
    assert collect_by_id(score_toxicity(docs_df, model), "score") == pytest.approx(
        [0.5 / 10] * 400
    )


def test_logistic_regression_converges_to_optimum():
    rng = np.random.default_rng(0)
    feature_matrix = rng.random((500, 12)) < 0.3
    scale = rng.uniform(2, 5, 12)
    labels = (
        rng.random(500) < 1 / (1 + np.exp(2 - feature_matrix[:, :6].sum(1)))
    ).astype(int)
    feature_indices = pa.array([np.flatnonzero(row) for row in feature_matrix])
    coefficients, intercept = toxicity._fit_logistic(feature_indices, scale, labels)
    residuals = (
        1 / (1 + np.exp(-(feature_matrix @ (coefficients * scale) + intercept)))
        - labels
    )
    gradient = (
        scale * (residuals @ feature_matrix) + toxicity._L2_PENALTY * coefficients
    )
    assert (
        np.abs(gradient[coefficients > 0]).max() < 1e-3
        and (gradient[coefficients == 0] >= 0).all()
    )

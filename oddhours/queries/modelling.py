"""Queries for feature preprocessing, Isolation Forest training and scoring with a pretrained forest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddhours.operators import preprocess
from oddhours.operators.baselines import attach_baselines
from oddhours.operators.features import add_derived_features, device_or_unknown
from oddhours.operators.forest import Forest
from oddhours.plans import saved_forest as with_saved_forest
from oddhours.plans.experiments import grow_until_stable
from oddhours.plans.ingest import roll_up_log
from oddhours.plans.model import FeatureTable, Vectorizer, read_forest_nodes
from oddhours.queries.inputs import (
    RECORD_KEY,
    resolve_output_dir,
    records,
    saved_forest,
)
from oddhours.schema import MEASURES, NUMERIC_FEATURES, USER_DAY_KEY
from oddhours.sources.scratch import materialize
from oddhours.sources.tables import read_table


def select_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the records used to train the model on normal activity."""
    return preprocess.training_rows(records(spark, data_dir)).select(
        "record_id", *USER_DAY_KEY, "anomaly_label"
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing measures with the training set medians."""
    activity_df = records(spark, data_dir)
    medians = preprocess.fit_medians(preprocess.training_rows(activity_df), MEASURES)
    return preprocess.impute_medians(activity_df, medians).select(
        "record_id", *MEASURES
    )


def approx_training_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's training median, used for imputation, in a single pass."""
    activity_df = records(spark, data_dir)
    training_df = attach_baselines(activity_df).filter(
        preprocess.build_training_filter(activity_df)
    )
    return preprocess.estimate_medians(
        add_derived_features(training_df), NUMERIC_FEATURES
    )


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and standardize the measures using training set statistics."""
    activity_df = records(spark, data_dir)
    scaler_params = preprocess.fit_scaler_params(
        preprocess.training_rows(activity_df), MEASURES
    )
    return preprocess.standard_scale(activity_df, MEASURES, scaler_params).select(
        "record_id", *MEASURES
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing devices with the most frequent device in the training set."""
    activity_df = records(spark, data_dir)
    device_col = F.col("device_used")
    imputed_col = preprocess.impute_mode(
        device_col,
        preprocess.fit_mode(preprocess.training_rows(activity_df), "device_used"),
    )
    was_imputed = (device_col.isNull() & imputed_col.isNotNull()).cast("int")
    return activity_df.select(
        "record_id", imputed_col.alias("device_used"), was_imputed.alias("was_filled")
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each record's device using at most 25 categories fitted on the training set."""
    activity_df = records(spark, data_dir)
    device_col = device_or_unknown()
    vocabulary = preprocess.Vocabulary.fit(
        preprocess.training_rows(activity_df), device_col
    )
    hot_index = vocabulary.position(device_col)
    encoded = vocabulary.encode(device_col)
    return activity_df.select(
        "record_id", hot_index.alias("hot_index"), encoded.alias("encoded")
    )


def fit_preprocessor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload the preprocessor, then return its per-feature imputation and scaling statistics."""
    return _save_and_reload_vectorizer(spark, data_dir, output).preprocessor.statistics(
        spark
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble each record's feature vector and flag whether the record is in the training set."""
    feature_table = FeatureTable.build(records(spark, data_dir))
    is_training = (
        F.when(F.expr(feature_table.is_training), 1).otherwise(0).alias("is_training")
    )
    return feature_table.rows.select(
        "record_id",
        is_training,
        feature_table.fit_vectorizer().vector.alias("features"),
    )


def transform_incoming(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Transform new records with a vectorizer fitted on historical data, and flag users seen during fitting."""
    vectors_df = _save_and_reload_vectorizer(spark, data_dir, output).transform(
        records(spark, data_dir, "incoming_activity")
    )
    has_baseline = F.col("user_activity_days").isNotNull()
    return vectors_df.select(
        "record_id", has_baseline.cast("int").alias("known_user"), "features"
    )


def fit_isolation_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit an Isolation Forest on the training set, save it with its vectorizer and return its nodes."""
    model_path = f"{resolve_output_dir(spark, output)}/model"
    feature_table = FeatureTable.build(records(spark, data_dir))
    vectorizer = feature_table.fit_vectorizer()
    vectorizer.save(
        model_path, Forest.fit(feature_table.training, vectorizer.vector, RECORD_KEY)
    )
    return read_forest_nodes(spark, model_path)


def score_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every record with the saved forest."""
    activity_df = records(spark, data_dir).select(
        "record_id", "anomaly_label", *MEASURES
    )
    return with_saved_forest.score_records(
        activity_df, saved_forest(spark, data_dir)
    ).drop("anomaly_label")


def rank_users_with_saved_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most suspicious users in the endpoint log, as scored by the saved forest."""
    user_days_df = materialize(
        roll_up_log(read_table(spark, data_dir, "endpoint_log")).select(
            *USER_DAY_KEY, *MEASURES
        )
    )
    return with_saved_forest.find_suspicious_users(
        user_days_df, saved_forest(spark, data_dir)
    )


def explain_flagged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's score contribution (Shapley value) for records flagged by the saved forest."""
    return with_saved_forest.explain_flagged(
        records(spark, data_dir), saved_forest(spark, data_dir), RECORD_KEY
    )


def forest_size_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how anomaly flags converge as more of the saved forest's trees are used, to help choose a tree count."""
    return grow_until_stable(records(spark, data_dir), saved_forest(spark, data_dir))


def _save_and_reload_vectorizer(
    spark: SparkSession, data_dir: str, output: str | None
) -> Vectorizer:
    model_path = f"{resolve_output_dir(spark, output)}/model"
    FeatureTable.build(records(spark, data_dir)).fit_vectorizer().save(model_path)
    return Vectorizer.load(spark, model_path)

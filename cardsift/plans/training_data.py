"""Training data preparation for the card feed, as individual steps and as a full pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardsift.functions.labels import FRAUD, fraud_label
from cardsift.functions.numbers import all_not_null
from cardsift.modelling.matrix import select_complete_inputs, build_feed_inputs
from cardsift.modelling.neighbours import find_nearest_neighbours
from cardsift.modelling.oversampling import generate_smote_samples
from cardsift.modelling.scaling import Scaler
from cardsift.modelling.splitting import split_name, build_stratified_test_filter
from cardsift.modelling.training_set import TrainingSet
from cardsift.operators.cleaning import deduplicate_payments
from cardsift.operators.features import build_card_features
from cardsift.operators.long_form import as_array
from cardsift.schema import COMPONENTS, MODEL_FEATURES, NUMERIC_COLUMNS
from cardsift.sources.scratch import materialize
from cardsift.sources.tables import read_card_feed


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the 33 model features and the label for each payment with no missing features."""
    inputs = select_complete_inputs(
        build_card_features(read_card_feed(spark, data_dir))
    )
    return inputs.select("id", as_array(MODEL_FEATURES).alias("features"), "label")


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign payments to a reproducible 75/25 train/test split, stratified by fraud label."""
    payments = deduplicate_payments(read_card_feed(spark, data_dir), "class")
    labels = materialize(payments.select("id", fraud_label().alias("label")))
    return labels.withColumn("split", split_name(build_stratified_test_filter(labels)))


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardise all payments with a scaler fitted on the labelled rows."""
    payments = deduplicate_payments(
        read_card_feed(spark, data_dir), *NUMERIC_COLUMNS, "class"
    )
    features = materialize(
        payments.select(
            "id", col("class").isNotNull().alias("is_train"), *NUMERIC_COLUMNS
        )
    )
    return Scaler.fit(features.filter("is_train"), NUMERIC_COLUMNS).transform(features)


def fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest fraud neighbours of each fraudulent payment, for use in oversampling."""
    return find_nearest_neighbours(_load_fraud_points(spark, data_dir))


def approx_fraud_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each fraud's five nearest fraud neighbours, within 5% of the exact total distance."""
    return find_nearest_neighbours(_load_fraud_points(spark, data_dir), tolerance=0.05)


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balance the classes with SMOTE, interpolating between minority samples and their nearest neighbours."""
    points = _points(read_card_feed(spark, data_dir))
    return points.unionByName(generate_smote_samples(points), allowMissingColumns=True)


def training_set_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset shared by all models: split, scale with training statistics, and balance the training split."""
    return TrainingSet.build(
        build_feed_inputs(read_card_feed(spark, data_dir))
    ).all_rows()


def _load_fraud_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return _points(read_card_feed(spark, data_dir).filter(col("class") == FRAUD))


def _points(feed: DataFrame) -> DataFrame:
    """Return labelled feature vectors for deduplicated payments with no null components."""
    payments = deduplicate_payments(feed, *COMPONENTS, "class").filter(
        all_not_null(COMPONENTS)
    )
    return materialize(
        payments.select(
            "id", fraud_label().alias("label"), as_array(COMPONENTS).alias("features")
        )
    )

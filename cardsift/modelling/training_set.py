"""The split, scaled and class-balanced dataset shared by all models."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from cardsift.modelling.matrix import to_training_examples
from cardsift.modelling.oversampling import generate_smote_samples
from cardsift.modelling.scaling import Scaler
from cardsift.modelling.settings import DEFAULT_SETTINGS, ModelSettings
from cardsift.modelling.splitting import split_name, build_stratified_test_filter
from cardsift.schema import MODEL_FEATURES


@dataclass(frozen=True)
class TrainingSet:
    """Train and test data. Test rows do not leak into scaling or oversampling, and keep their original fraud rate.

    Attributes:
        originals: ``id``, ``split``, ``label`` and scaled ``features`` of every input row.
        synthetic: The SMOTE samples that balance the training split.
        scaler: The scaler fitted on the training split.
        is_test: The predicate that selected the test rows.
    """

    originals: DataFrame
    synthetic: DataFrame
    scaler: Scaler
    is_test: Column

    @classmethod
    def build(
        cls,
        inputs: DataFrame,
        settings: ModelSettings = DEFAULT_SETTINGS,
        is_test: Column | None = None,
    ) -> TrainingSet:
        """Build the dataset from materialized model inputs. The split is stratified unless ``is_test`` is given."""
        if is_test is None:
            is_test = build_stratified_test_filter(
                inputs, settings.test_share, settings.seed
            )
        scaler = Scaler.fit(inputs.filter(~is_test), MODEL_FEATURES)
        original_df = inputs.select(
            "id",
            split_name(is_test).alias("split"),
            "label",
            scaler.vector().alias("features"),
        )
        train_df = original_df.filter(col("split") == "train")
        synthetic_df = generate_smote_samples(
            train_df, settings.neighbours, settings.seed, settings.neighbour_tolerance
        )
        return cls(original_df, synthetic_df, scaler, is_test)

    def training_rows(self, oversampled: bool = True) -> DataFrame:
        """Return the training rows in the format produced by ``to_training_examples``."""
        train_df = to_training_examples(self.originals.filter(col("split") == "train"))
        return (
            train_df.unionByName(to_training_examples(self.synthetic, identity="step"))
            if oversampled
            else train_df
        )

    def test_rows(self) -> DataFrame:
        return self.originals.filter(col("split") == "test")

    def all_rows(self) -> DataFrame:
        """Union the original and synthetic rows. Synthetic rows have lineage columns but no ``id``."""
        synthetic_df = self.synthetic.withColumn("split", lit("train"))
        return self.originals.unionByName(synthetic_df, allowMissingColumns=True)

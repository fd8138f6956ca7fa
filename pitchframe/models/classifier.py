"""Probabilistic classifier shared by the shot, match and action models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit

# Default train/test split: train on matches before this date and test on the rest.
TEST_FROM = date(2024, 1, 1)

_MIN_PROBABILITY = 1e-9


@dataclass(frozen=True)
class Classifier:
    """A multinomial logistic regression on feature expressions."""

    features: Sequence[Column]
    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[Column],
        classes: int,
        penalty: float = 1e-4,
    ) -> Classifier:
        """Fit the model on rows with a `label` from 0 to `classes` - 1 and a `weight`.

        One all-zero example is added per class so that unseen classes get a nonzero probability.
        """
        observed = examples.select(
            _assemble_features(features), expr("double(label)"), expr("double(weight)")
        )
        prior = examples.sparkSession.range(classes, numPartitions=1).select(
            _assemble_features([lit(0)] * len(features)), expr("double(id)"), lit(0.5)
        )
        estimator = LogisticRegression(
            family="multinomial",
            weightCol="weight",
            regParam=penalty,
            maxIter=100,
            tol=1e-5,
        )
        training = observed.union(prior).toDF("features", "label", "weight")
        # Each iteration runs one task per partition, so rebalance to avoid near-empty partitions.
        return cls(features, estimator.fit(training.hint("rebalance")))

    def predict(self, df: DataFrame, *output_cols: str) -> DataFrame:
        """Add a probability column per class. Values are strictly between 0 and 1 and sum to 1."""
        scored = self.model.transform(
            df.withColumn("features", _assemble_features(self.features))
        )
        probabilities = vector_to_array(col("probability"))
        scale = 1 - len(output_cols) * _MIN_PROBABILITY
        smoothed = (
            (probabilities[i] * scale + _MIN_PROBABILITY).alias(n)
            for i, n in enumerate(output_cols)
        )
        return scored.select(*df.columns, *smoothed)


def _assemble_features(features: Sequence[Column]) -> Column:
    return array_to_vector(array(*features).cast("array<double>"))

"""Logistic regression model that predicts a pair's match probability from its similarity features."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp

from twinsift.functions.scores import total
from twinsift.session import create_small_dataframe

REGULARIZATION = 0.001
TOLERANCE = 1e-3


@dataclass(frozen=True)
class PairClassifier:
    """Binary match classifier. ``features`` names columns in [0, 1], where higher means more similar."""

    features: Sequence[str]
    model: LogisticRegressionModel

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Sequence[str],
        regularization: float = REGULARIZATION,
    ) -> Self:
        """Train on rows labelled by ``is_same``.

        Two synthetic examples are always added: an all-ones match and an all-zeros non-match. They keep the
        fit well defined when the training set is empty or contains only one class.
        """
        synthetic_rows = [([0.0] * len(features), False), ([1.0] * len(features), True)]
        synthetic_examples = create_small_dataframe(
            examples.sparkSession,
            synthetic_rows,
            "evidence array<double>, is_same boolean",
        )
        training_data = examples.select(
            array(*features).alias("evidence"), "is_same"
        ).unionByName(synthetic_examples)
        # Every training iteration scans every partition, so rebalance them to suit the data size.
        vectors = training_data.hint("rebalance").select(
            array_to_vector(col("evidence")), col("is_same").cast("double")
        )
        estimator = LogisticRegression(
            regParam=regularization, tol=TOLERANCE, family="binomial"
        )
        return cls(features, estimator.fit(vectors.toDF("features", "label")))

    @classmethod
    def load(cls, path: str, features: Sequence[str]) -> Self:
        """Load a saved model. ``features`` must be the columns it was trained on."""
        model = LogisticRegressionModel.load(path)
        if model.numFeatures != len(features):
            raise ValueError(
                f"The model at {path} takes {model.numFeatures} features, not {len(features)}."
            )
        return cls(features, model)

    def save(self, path: str) -> None:
        """Save the model to a directory, which must not already exist."""
        self.model.save(path)

    @property
    def weights(self) -> dict[str, float]:
        """Log-odds coefficients, keyed by feature name."""
        return dict(zip(self.features, self.model.coefficients.toArray().tolist()))

    def probability(self) -> Column:
        """Return the match probability as a native Column expression, so it stays in whole-stage codegen."""
        margin = (
            total(col(feature) * weight for feature, weight in self.weights.items())
            + self.model.intercept
        )
        return 1 / (1 + exp(-margin))

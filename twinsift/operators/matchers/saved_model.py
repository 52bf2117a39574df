"""The learned matcher as a Spark ML pipeline that persists feature definitions alongside the model weights."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from twinsift.functions import similarity
from twinsift.operators.classifier import PairClassifier
from twinsift.operators.pairs import get_pair_columns
from twinsift.settings import ALGORITHMS
from twinsift.sources import files
from twinsift.workspace import materialize


class PairFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds one similarity column per field and algorithm to a paired table, and assembles them into ``features``."""

    fields = Param(
        Params._dummy(), "fields", "the compared columns", TypeConverters.toListString
    )
    algorithms = Param(
        Params._dummy(),
        "algorithms",
        "the names of the similarities",
        TypeConverters.toListString,
    )

    def __init__(
        self, fields: Sequence[str] = (), algorithms: Sequence[str] = ALGORITHMS
    ):
        super().__init__()
        self._set(fields=list(fields), algorithms=list(algorithms))

    def definition(self) -> dict[str, tuple[str, str]]:
        """Map each feature column name to its field and algorithm."""
        fields = self.getOrDefault(self.fields)
        algorithms = self.getOrDefault(self.algorithms)
        return {
            f"{field}_{name.removesuffix('_ratio')}": (field, name)
            for field in fields
            for name in algorithms
        }

    def _transform(self, pairs: DataFrame) -> DataFrame:
        unknown_algorithms = [
            name
            for name in self.getOrDefault(self.algorithms)
            if name not in similarity.MEASURES
        ]
        if unknown_algorithms:
            raise ValueError(
                f"The learned matcher needs the similarities {unknown_algorithms}, which are not registered."
            )
        feature_columns = {
            column: similarity.MEASURES[algorithm].compare(*get_pair_columns(field))
            for column, (field, algorithm) in self.definition().items()
        }
        return pairs.withColumns(feature_columns).withColumn(
            "features", array_to_vector(array(*feature_columns))
        )


@dataclass(frozen=True)
class LearnedMatcher:
    """A pipeline of :class:`PairFeatures` and logistic regression. Any Spark job can load it as a ``PipelineModel``."""

    pipeline: PipelineModel

    @classmethod
    def train(
        cls,
        labelled_pairs: DataFrame,
        fields: Sequence[str],
        algorithms: Sequence[str] = ALGORITHMS,
    ) -> Self:
        """Fit the matcher to pairs of cleaned records, using ``is_same`` as the label."""
        transformer = PairFeatures(fields, algorithms)
        feature_names = list(transformer.definition())
        training_data = materialize(
            transformer.transform(labelled_pairs).select("is_same", *feature_names),
            "examples",
        )
        return cls(
            PipelineModel(
                [transformer, PairClassifier.fit(training_data, feature_names).model]
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved matcher from ``path``."""
        if not files.exists(spark, f"{path}/stages/0_{PairFeatures.__name__}_*"):
            raise FileNotFoundError(f"No saved matcher model at {path}")
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the matcher to ``path``, which must not already exist."""
        self.pipeline.save(path)

    @property
    def fields(self) -> list[str]:
        """The columns that the model was trained on."""
        return self.pipeline.stages[0].getOrDefault("fields")

    @property
    def classifier(self) -> PairClassifier:
        """The logistic regression model with its feature column names."""
        transformer, model = self.pipeline.stages
        return PairClassifier(list(transformer.definition()), model)

    def require_fields(self, records: DataFrame) -> None:
        """Raise a ``ValueError`` listing any training fields that are missing from ``records``."""
        missing = [field for field in self.fields if field not in records.columns]
        if missing:
            raise ValueError(
                f"The model was trained on the fields {missing}, which are not among {records.columns}."
            )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add each pair's match probability to a paired table as ``ml_score``."""
        scored = (
            self.pipeline.stages[0]
            .transform(pairs)
            .withColumn("ml_score", self.classifier.probability())
        )
        return scored.drop("features", *self.classifier.features)

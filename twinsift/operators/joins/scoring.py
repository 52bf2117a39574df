"""Prefilter joined pairs using sketch bounds, then compute exact scores for the remaining candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, inline, lit, struct

from twinsift.functions.scores import meets_threshold, min_passing_score
from twinsift.functions.similarity import Comparison, SimilarityMeasure

# Extra loss tolerated by bounds and join keys, so that rounding errors never drop a matching pair.
MARGIN = 1e-9


class PairScorer:
    """Filters and scores row pairs for one comparison and any number of measures, reusing identical sketches."""

    def __init__(self, comparison: Comparison, measures: Sequence[SimilarityMeasure]):
        self.comparison = comparison
        self.measures = list(measures)
        self._columns: dict[str, str] = {}

        def register_sketch(measure: SimilarityMeasure, field: str) -> dict[str, str]:
            sketch = measure.bound.sketch(f"coalesce(`{field}`, '')")
            return {
                part: self._columns.setdefault(
                    sketch[part], f"_{part}{len(self._columns)}"
                )
                for part in sketch
            }

        self._sketches = {
            m: [register_sketch(m, field) for field in comparison.fields]
            for m in measures
            if m.bound
        }

    @property
    def sketches(self) -> list[str]:
        """Names of the columns added by :meth:`sketched`."""
        return list(self._columns.values())

    def sketches_of(self, measure: SimilarityMeasure) -> list[dict[str, str]]:
        """Return the measure's mapping from sketch component to column name for each field."""
        return self._sketches[measure]

    def sketched(self, df: DataFrame) -> DataFrame:
        """Add sketch columns for the compared fields. Call this before replicating rows across blocks."""
        return df.selectExpr(
            "*", *[f"{sketch} AS {name}" for sketch, name in self._columns.items()]
        )

    def for_join(self, sketched_df: DataFrame) -> DataFrame:
        """Make the sketch columns non-nullable, so the code generated for a join condition runs several times faster."""
        return sketched_df.fillna(0, self.sketches)

    def may_pass(self, measure: SimilarityMeasure | None = None) -> str:
        """Build a join condition that checks if ``a`` and ``b`` can reach the threshold under ``measure`` (default: any)."""
        if measure is None:
            return " OR ".join(map(self.may_pass, self.measures))
        if measure.bound is None:
            return "true"
        comparison, losses = self.comparison, []
        for i, columns in enumerate(self._sketches[measure]):
            loss = measure.bound.least_loss(
                *[
                    {part: f"{side}.{columns[part]}" for part in columns}
                    for side in "ab"
                ]
            )
            if comparison.floors:
                loss = f"if({loss} > {1 - comparison.floors[i] + MARGIN}D, 1, {loss})"
            losses.append(f"({loss}) * {comparison.weights[i]}D")
        return f"{' + '.join(losses)} <= {comparison.allowed_loss + MARGIN}D"

    def passing(
        self, pairs_df: DataFrame, measure: SimilarityMeasure | None = None
    ) -> DataFrame:
        """Score the structs ``a`` and ``b`` with ``measure`` (default: all), returning one row per passing pair and measure.

        Adds ``score_type``, the per-field ``similarities`` and their mean as ``score``. Null values never match.
        """
        comparison = self.comparison

        def compute_similarities(m: SimilarityMeasure) -> Column:
            similarities = [
                m.compare(col(f"a.`{field}`"), col(f"b.`{field}`"))
                for field in comparison.fields
            ]
            return struct(
                lit(m.score_type).alias("score_type"),
                array(*similarities).alias("_exact"),
            )

        # The generator blocks predicate pushdown, so each similarity is computed only once.
        scored_df = pairs_df.select(
            "*",
            inline(
                array(
                    *map(compute_similarities, [measure] if measure else self.measures)
                )
            ),
        )
        floors = enumerate(comparison.floors or [0.0] * len(comparison.fields))
        similarity_exprs = [
            f"if(_exact[{i}] >= {min_passing_score(floor)}D, _exact[{i}], 0D)"
            for i, floor in floors
        ]
        thresholded_df = scored_df.selectExpr(
            "* EXCEPT (_exact)", f"array({', '.join(similarity_exprs)}) AS similarities"
        )
        mean_score_df = thresholded_df.withColumn(
            "score", comparison.mean(col("similarities"))
        )
        return mean_score_df.filter(meets_threshold(col("score"), comparison.cut))

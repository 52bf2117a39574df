"""Aggregate human pair labels and evaluate match scores against them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    floor,
    lit,
    sequence,
    when,
)

from twinsift.functions.scores import PAIR_COLUMNS, ordered_pair, round_for_comparison
from twinsift.operators.pairs import join_pair_records
from twinsift.session import create_small_dataframe
from twinsift.workspace import materialize

CURVE_STEPS = 10_000


def label_counts() -> list[Column]:
    """Return aggregate expressions that count the rows labelled ``same`` and ``different``."""
    return [
        count_if("is_same").alias("same"),
        count_if(~col("is_same")).alias("different"),
    ]


def aggregate_pair_labels(labels_df: DataFrame) -> DataFrame:
    """Return one row per labelled pair, with the majority vote in ``is_same`` or the reason there is none in ``problem``."""
    problem = (
        when(expr("record1_id = record2_id"), "self_pair")
        .when(expr("same + different = 0"), "unsure")
        .when(expr("same = different"), "tied")
    )
    majority = when(problem.isNull(), expr("same > different"))
    votes_df = labels_df.groupBy(*ordered_pair()).agg(*label_counts())
    return votes_df.select(
        *PAIR_COLUMNS, majority.alias("is_same"), problem.alias("problem")
    )


def majority_labels(labels_df: DataFrame) -> DataFrame:
    """Return the pairs that have a majority label, as ``is_same``. Unsure votes are ignored."""
    return aggregate_pair_labels(labels_df).filter("problem IS NULL").drop("problem")


def labelled_records(
    labels_df: DataFrame, records: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Join labelled pairs to the ``columns`` of both records, dropping pairs with unknown record ids."""
    return join_pair_records(majority_labels(labels_df), records, columns)


def with_precision_and_recall(confusion_df: DataFrame) -> DataFrame:
    """Add precision, recall and F1, computed from ``true_positives``, ``false_positives`` and ``false_negatives``."""
    return confusion_df.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS match_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS match_recall",
        "try_divide(2 * true_positives, 2 * true_positives + false_positives + false_negatives) AS f1",
    )


def threshold_sweep(
    scored_df: DataFrame, labels_df: DataFrame, lowest_pct: int = 50
) -> DataFrame:
    """Compute precision, recall and F1 at each whole-percent ``final_score`` threshold from ``lowest_pct`` to 100.

    Labelled pairs without a score default to 0. Pairs are pre-aggregated by percentage point, so the
    thresholds are applied to only about a hundred rows.
    """
    score = round_for_comparison(coalesce("final_score", lit(0.0)))
    score_pct = floor(round_for_comparison(score * 100)).alias("reached")
    counts_df = (
        majority_labels(labels_df)
        .join(scored_df, PAIR_COLUMNS, "left")
        .groupBy(score_pct)
        .agg(*label_counts())
    )
    # A row of zeros keeps every threshold in the result when there are no labels.
    zeros_df = create_small_dataframe(
        scored_df.sparkSession, [(0, 0, 0)], counts_df.schema.toDDL()
    )
    confusion_df = (
        counts_df.unionByName(zeros_df)
        .withColumn("threshold_pct", explode(sequence(lit(lowest_pct), lit(100))))
        .groupBy("threshold_pct")
        .agg(
            expr("sum(if(reached >= threshold_pct, same, 0)) AS true_positives"),
            expr("sum(if(reached >= threshold_pct, different, 0)) AS false_positives"),
            expr("sum(if(reached < threshold_pct, same, 0)) AS false_negatives"),
        )
    )
    return with_precision_and_recall(confusion_df)


def score_quality(
    scored_df: DataFrame, score_column: str, group_column: str
) -> DataFrame:
    """Evaluate a predicted probability per group: precision and recall at 0.5, mean squared error and ROC AUC.

    The AUC is exact. Lower-scoring negatives are counted in two stages, within each score bucket and across
    the lower buckets, so that no window partition has to hold a whole group.
    """
    squared_error = F.sum(
        (col(score_column) - col("is_same").cast("double")) ** 2
    ).alias("error")
    counts_df = scored_df.groupBy(group_column, col(score_column).alias("level")).agg(
        *label_counts(), squared_error
    )
    counts_df = materialize(
        counts_df.withColumn("step", floor(col("level") * CURVE_STEPS)), "levels"
    )
    buckets_df = counts_df.groupBy(group_column, "step").agg(
        F.sum("different").alias("in_step")
    )
    negatives_below = F.sum("in_step").over(
        Window.partitionBy(group_column).orderBy("step")
    ) - col("in_step")
    negatives_within = (
        F.sum("different").over(
            Window.partitionBy(group_column, "step").orderBy("level")
        )
        - col("different") / 2
    )
    return (
        counts_df.join(
            buckets_df.withColumn("below", negatives_below), [group_column, "step"]
        )
        .withColumns(
            {
                "outscored": col("below") + negatives_within,
                "accepted": (col("level") >= 0.5).cast("int"),
            }
        )
        .groupBy(group_column)
        .agg(
            expr("sum(same + different) AS pairs"),
            expr(
                "try_divide(sum(accepted * same), sum(accepted * (same + different))) AS precision"
            ),
            expr("try_divide(sum(accepted * same), sum(same)) AS recall"),
            expr("sum(error) / sum(same + different) AS mean_squared_error"),
            expr(
                "try_divide(sum(same * outscored), double(sum(same)) * sum(different)) AS area_under_roc"
            ),
        )
    )

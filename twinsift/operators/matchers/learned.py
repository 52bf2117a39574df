"""Learned matcher: a classifier trained on labelled pairs, using per-field similarities as features."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, struct, when

from twinsift.functions.scores import PAIR_COLUMNS, total
from twinsift.operators.blocking import candidate_pairs
from twinsift.operators.classifier import PairClassifier
from twinsift.operators.cleaning import normalize_match_columns
from twinsift.operators.labels import labelled_records
from twinsift.operators.matchers.fuzzy import fuzzy_pairs
from twinsift.operators.matchers.saved_model import LearnedMatcher, PairFeatures
from twinsift.operators.pairs import join_pair_records, cast_pair_ids
from twinsift.session import run_concurrently
from twinsift.settings import MatchSettings
from twinsift.sources import files
from twinsift.workspace import materialize

NUM_FOLDS = 5
FEW_LABELS_REGULARIZATION = 0.02


def feature_names(columns: Sequence[str]) -> list[str]:
    """Return the names of the columns added by :func:`with_features`."""
    return list(PairFeatures(columns).definition())


def with_features(pairs_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add all similarity features for ``columns`` to pairs of cleaned records."""
    return PairFeatures(columns).transform(pairs_df).drop("features")


def pair_fold() -> Column:
    """Deterministically assign each pair to one of ``NUM_FOLDS`` folds. Requires numeric ids; fold 0 is the holdout set."""
    return pmod("record2_id", lit(NUM_FOLDS)).cast("int")


def train_on_labels(records: DataFrame, settings: MatchSettings) -> LearnedMatcher:
    """Train the matcher on the fuzzy fields, using the labelled pairs at ``settings.labels_path``."""
    spark = records.sparkSession
    columns = settings.columns_for("fuzzy")
    if not settings.labels_path:
        raise ValueError(
            "The learned matcher needs a labels_path to train on, or the model_path of a saved model."
        )
    labels_df = cast_pair_ids(
        spark.read.parquet(files.require_path(spark, settings.labels_path)), records
    )
    training_df = labelled_records(
        labels_df, normalize_match_columns(records, columns), columns
    )
    return LearnedMatcher.train(training_df, columns, settings.learned_algorithms)


def learned_pairs(records: DataFrame, settings: MatchSettings) -> DataFrame:
    """Score blocking candidates (or fuzzy matches if there are no blocking rules) with a saved or newly trained model."""
    if settings.scope:
        raise ValueError(
            "The learned matcher needs record ids that are unique without a scope."
        )
    records = materialize(records, "records")
    model_path = settings.model_path
    matcher = (
        LearnedMatcher.load(records.sparkSession, model_path)
        if model_path
        else train_on_labels(records, settings)
    )
    matcher.require_fields(records)
    records = normalize_match_columns(records, matcher.fields)
    if settings.blocking_rules:
        candidates_df = candidate_pairs(
            records, settings.blocking_rules, matcher.fields
        )
    else:
        candidates_df = join_pair_records(
            fuzzy_pairs(records, settings).select(*PAIR_COLUMNS).distinct(),
            records,
            matcher.fields,
        )
    return matcher.score(candidates_df).selectExpr(*PAIR_COLUMNS, "ml_score AS score")


def cross_validate(examples_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add each example's ``fold`` and its out-of-fold prediction as ``ml_score``."""
    folds_df = materialize(examples_df.withColumn("fold", pair_fold()), "folds")
    fit_jobs = [
        partial(PairClassifier.fit, folds_df.filter(col("fold") != fold), features)
        for fold in range(NUM_FOLDS)
    ]
    models = run_concurrently(examples_df.sparkSession, *fit_jobs)
    scores = [
        when(col("fold") == fold, model.probability())
        for fold, model in enumerate(models)
    ]
    return folds_df.withColumn("ml_score", coalesce(*scores))


def run_active_learning(
    candidates_df: DataFrame,
    features: Sequence[str],
    request_labels: Callable[[DataFrame], DataFrame],
    iterations: int,
    questions: int,
) -> tuple[DataFrame, PairClassifier]:
    """Run uncertainty sampling: repeatedly request labels for the least certain candidates and refit the model.

    ``request_labels`` takes pairs and returns those it can label, with ``is_same``. Candidates are
    deduplicated by feature vector first. Returns all queried pairs (with their ``iteration``, their
    ``ml_score`` at query time and their label) and the final model.
    """
    distinct_df = (
        candidates_df.groupBy(*features)
        .agg(F.min(struct(*PAIR_COLUMNS)).alias("pair"))
        .select("pair.*", *features)
    )
    pool_df = materialize(distinct_df, "pool")
    queried_df = pool_df.selectExpr(
        "*", "0D AS ml_score", "false AS is_same", "0 AS iteration"
    ).limit(0)
    # Cold start: use the mean similarity as the score until there are labels to train on.
    match_score = total(map(col, features)) / len(features)
    for iteration in range(1, iterations + 1):
        scored_df = pool_df.join(queried_df, PAIR_COLUMNS, "left_anti").withColumn(
            "ml_score", match_score
        )
        uncertain_df = materialize(
            scored_df.orderBy(F.abs(col("ml_score") - 0.5), *PAIR_COLUMNS).limit(
                questions
            ),
            "questions",
        )
        labelled_df = uncertain_df.join(
            request_labels(uncertain_df.select(*PAIR_COLUMNS)), PAIR_COLUMNS, "left"
        ).withColumn("iteration", lit(iteration))
        queried_df = materialize(queried_df.unionByName(labelled_df), "answers")
        model = PairClassifier.fit(
            queried_df.filter("is_same IS NOT NULL"),
            features,
            FEW_LABELS_REGULARIZATION,
        )
        match_score = model.probability()
    return queried_df.select("iteration", *PAIR_COLUMNS, "ml_score", "is_same"), model

"""Jobs for supervised and unsupervised estimation of match probabilities."""

from dataclasses import asdict, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from twinsift.functions.scores import PAIR_COLUMNS, ordered_pair
from twinsift.jobs.inputs import load_cleaned_vendors, load_labelled_vendor_pairs
from twinsift.operators import probabilities
from twinsift.operators.blocking import candidate_pairs
from twinsift.operators.classifier import PairClassifier
from twinsift.operators.ensemble import SCORE_TYPES, apply_ensemble, merge_scores
from twinsift.operators.labels import (
    aggregate_pair_labels,
    majority_labels,
    score_quality,
)
from twinsift.operators.matchers import learned
from twinsift.operators.matchers.saved_model import LearnedMatcher
from twinsift.operators.pairs import join_pair_records, parse_pair_decisions
from twinsift.plans.learned_runs import score_feed, train_model
from twinsift.plans.steps import count_by
from twinsift.session import run_concurrently
from twinsift.settings import (
    MATCH_COLUMNS,
    VENDOR_BLOCKING_RULES,
    EnsembleSettings,
    MatchSettings,
)
from twinsift.settings_file import packaged_settings
from twinsift.sources.outputs import Outputs, publishing
from twinsift.sources.tables import read_table
from twinsift.workspace import materialize

FEATURES = learned.feature_names(MATCH_COLUMNS)


@publishing
def labelled_pair_features(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Compute similarity features per field and algorithm for each labelled pair, and report dropped labels."""
    labels = aggregate_pair_labels(read_table(spark, data_dir, "pair_labels"))
    pairs = join_pair_records(
        labels, load_cleaned_vendors(spark, data_dir), MATCH_COLUMNS, "left"
    )
    drop_reason = coalesce(
        "problem", when(isnull("record1") | isnull("record2"), "no_cleaned_record")
    )
    pairs = materialize(pairs.withColumn("problem", drop_reason), "labels")
    dropped_counts = count_by(
        pairs, "problem", ("tied", "unsure", "self_pair", "no_cleaned_record")
    )
    outputs.report(dropped_labels=dropped_counts)
    return learned.with_features(pairs.filter("problem IS NULL"), MATCH_COLUMNS).select(
        *PAIR_COLUMNS, "is_same", *FEATURES
    )


@publishing
def ml_match_pairs(spark: SparkSession, data_dir: str, outputs: Outputs) -> DataFrame:
    """Train the learned matcher on four of the five label folds, save it, and score all candidate pairs."""
    columns = MatchSettings().columns_for("fuzzy")
    vendors = materialize(
        load_cleaned_vendors(spark, data_dir).select("record_id", *columns), "cleaned"
    )
    training_pairs = load_labelled_vendor_pairs(spark, data_dir, vendors).filter(
        learned.pair_fold() != 0
    )

    def train_matcher() -> LearnedMatcher:
        return LearnedMatcher.load(
            spark, _save(LearnedMatcher.train(training_pairs, columns), outputs)
        )

    matcher, candidates = run_concurrently(
        spark,
        train_matcher,
        lambda: candidate_pairs(vendors, VENDOR_BLOCKING_RULES, columns),
    )
    name_columns = [col(f"record{side}.name").alias(f"name{side}") for side in (1, 2)]
    scored = materialize(
        matcher.score(candidates).select(*PAIR_COLUMNS, *name_columns, "ml_score"),
        "scored",
    )
    outputs.report(
        pairs_scored=outputs.csv(scored, "pairs"), weights=matcher.classifier.weights
    )
    return scored


def score_feed_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the learned matcher, then score the feed in a separate inference run without labels."""
    training_settings = packaged_settings("train_model.toml", data_dir=data_dir)
    model_path = train_model(
        spark, replace(training_settings, output_folder=output_dir)
    )
    scoring_settings = packaged_settings(
        "score_feed.toml", data_dir=data_dir, model_path=model_path
    )
    return score_feed(spark, replace(scoring_settings, output_folder=output_dir))[0]


@publishing
def cross_validate_pair_classifier(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Compute out-of-fold predictions for the labelled pairs and report evaluation metrics per fold."""
    labelled = load_labelled_vendor_pairs(
        spark, data_dir, load_cleaned_vendors(spark, data_dir)
    )
    examples = learned.with_features(labelled, MATCH_COLUMNS).select(
        *PAIR_COLUMNS, "is_same", *FEATURES
    )
    scored = learned.cross_validate(examples, FEATURES)
    fold_metrics = sorted(score_quality(scored, "ml_score", "fold").collect())
    outputs.report(folds=[row.asDict() for row in fold_metrics])
    return scored.selectExpr(
        *PAIR_COLUMNS, "fold", "is_same", "ml_score", "ml_score >= 0.5 AS predicted"
    )


@publishing
def learn_ensemble_weights(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Fit weights for the matcher scores on labelled pairs and compare the model with the default ensemble."""
    score_features = probabilities.build_score_features(SCORE_TYPES)
    decisions = apply_ensemble(
        merge_scores(read_table(spark, data_dir, "matcher_scores")), EnsembleSettings()
    )
    split = (
        when(isnull("is_same"), "unlabelled")
        .when(learned.pair_fold() == 0, "held_out")
        .otherwise("training")
    )
    labelled = decisions.join(
        majority_labels(read_table(spark, data_dir, "pair_labels")),
        PAIR_COLUMNS,
        "left",
    )
    pairs = materialize(labelled.withColumn("role", split), "pairs").withColumns(
        score_features
    )

    model = PairClassifier.fit(
        pairs.filter("role = 'training'"), [*score_features, "final_score"]
    )
    scored = pairs.withColumn("match_probability", model.probability())
    held_out = scored.filter("role = 'held_out'")
    unpivoted_scores = held_out.unpivot(
        "is_same", ["match_probability", "final_score"], "score", "value"
    )
    metrics, model_path = run_concurrently(
        spark,
        score_quality(unpivoted_scores, "value", "score").collect,
        lambda: _save(model, outputs),
    )
    outputs.report(
        model=model_path,
        weights=model.weights,
        held_out=[row.asDict() for row in metrics],
    )
    return scored.select(*PAIR_COLUMNS, "role", "match_probability")


@publishing
def calibrate_final_scores(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Fit and write a calibration curve from final score to match probability, for tuning the review bands."""
    pairs = parse_pair_decisions(read_table(spark, data_dir, "prior_results")).select(
        *ordered_pair(), "final_score"
    )
    curve = probabilities.calibrate(
        pairs, majority_labels(read_table(spark, data_dir, "pair_labels"))
    )
    return outputs.table(curve, "score_to_probability")


@publishing
def unsupervised_match_probabilities(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Estimate match probabilities from field agreement patterns and report the fitted model parameters."""
    fields = [*MATCH_COLUMNS, "phone"]
    pairs = (
        read_table(spark, data_dir, "prior_results")
        .filter("record1_id != record2_id")
        .select(*ordered_pair())
    )
    pair_records = join_pair_records(
        pairs.distinct(), load_cleaned_vendors(spark, data_dir), fields
    )
    pattern = probabilities.build_agreement_pattern(
        MATCH_COLUMNS, ["phone"], threshold=0.8
    )
    patterns = materialize(
        pair_records.select(*PAIR_COLUMNS, pattern.alias("pattern")), "patterns"
    )
    estimates, model = probabilities.estimate_probabilities_unsupervised(
        patterns, len(fields)
    )
    outputs.report(fields=fields, **asdict(model))
    return estimates


@publishing
def active_learning(spark: SparkSession, data_dir: str, outputs: Outputs) -> DataFrame:
    """Select the most informative candidates over four iterations, retraining with the label table as the oracle.

    Unlabelled pairs are returned with a null ``is_same`` and should be labelled next.
    Vendors are deduplicated on the match columns, keeping the lowest ID, to avoid redundant label queries.
    """
    labels = majority_labels(read_table(spark, data_dir, "pair_labels"))
    unique_vendors = (
        load_cleaned_vendors(spark, data_dir)
        .groupBy(*MATCH_COLUMNS)
        .agg(F.min("record_id").alias("record_id"))
    )
    candidates = _build_candidate_features(unique_vendors)
    queried_pairs, model = learned.run_active_learning(
        candidates,
        FEATURES,
        lambda pairs: labels.join(pairs, PAIR_COLUMNS, "left_semi"),
        iterations=4,
        questions=200,
    )
    outputs.report(model=_save(model, outputs), weights=model.weights)
    return queried_pairs


def _build_candidate_features(vendors: DataFrame) -> DataFrame:
    """Generate candidate pairs by blocking and compute their similarity features."""
    return learned.with_features(
        candidate_pairs(vendors, VENDOR_BLOCKING_RULES, MATCH_COLUMNS), MATCH_COLUMNS
    )


def _save(model: PairClassifier | LearnedMatcher, outputs: Outputs) -> str:
    model.save(outputs.path("model"))
    outputs.record("model")
    return outputs.path("model")

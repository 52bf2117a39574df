"""Jobs that combine matcher scores into match decisions and analyse those scores."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.jobs.inputs import compute_default_decisions
from twinsift.operators import ensemble
from twinsift.operators.labels import threshold_sweep
from twinsift.operators.pairs import parse_pair_decisions, with_boolean_match
from twinsift.operators.upserts import changed_decisions, merge_decisions
from twinsift.plans.steps import count_by, write_final_pairs
from twinsift.session import run_concurrently
from twinsift.settings import EnsembleSettings
from twinsift.sources.outputs import Outputs, publishing
from twinsift.sources.tables import read_table
from twinsift.sources.versioned_table import VersionedTable
from twinsift.workspace import materialize

SUB_WEIGHTS = {"levenshtein": 0.13, "jaro_winkler": 0.13, "token_set_ratio": 0.14}


def merge_matcher_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the matcher scores into one row per pair with one column per score type."""
    return ensemble.merge_all_scores(_read_matcher_scores(spark, data_dir)).drop(
        "lowest_other", "highest_other"
    )


@publishing
def ensemble_simple(spark: SparkSession, data_dir: str, outputs: Outputs) -> DataFrame:
    """Classify each pair by the mean of its fuzzy scores, and write the pair file and its summary."""
    scores_df = ensemble.merge_scores(_read_matcher_scores(spark, data_dir))
    decisions_df = ensemble.final_pairs(
        scores_df, EnsembleSettings(), ensemble.SCORE_TYPES
    )
    return write_final_pairs(decisions_df, outputs)[0]


@publishing
def ensemble_weighted_average(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Classify each pair by a weighted mean with a separate weight for each fuzzy algorithm."""
    settings = EnsembleSettings("weighted_average", sub_weights=SUB_WEIGHTS)
    return _write_pairs(
        ensemble.merge_scores(_read_matcher_scores(spark, data_dir)), settings, outputs
    )


@publishing
def ensemble_all_matchers(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Classify each pair by a weighted mean of its fuzzy, graph and ML scores."""
    settings = EnsembleSettings(score_weights=ensemble.GRAPH_AND_ML_WEIGHTS)
    return _write_pairs(
        ensemble.merge_scores(_read_matcher_scores(spark, data_dir)), settings, outputs
    )


@publishing
def ensemble_majority_vote(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Classify each pair by a majority vote (two of three) of the fuzzy, graph and ML matchers."""
    settings = EnsembleSettings(
        "majority_vote", score_weights=ensemble.GRAPH_AND_ML_WEIGHTS, required_votes=2
    )
    return _write_pairs(
        ensemble.merge_scores(_read_matcher_scores(spark, data_dir)), settings, outputs
    )


@publishing
def ensemble_max_score(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Classify each pair by its maximum score, so only one matcher needs to meet the threshold."""
    return _write_pairs(
        ensemble.merge_all_scores(_read_matcher_scores(spark, data_dir)),
        EnsembleSettings("max_score"),
        outputs,
    )


@publishing
def ensemble_min_score(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Classify each pair by its minimum score, so every matcher that scored it must meet the threshold."""
    return _write_pairs(
        ensemble.merge_all_scores(_read_matcher_scores(spark, data_dir)),
        EnsembleSettings("min_score"),
        outputs,
    )


def compare_ensemble_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every stored ensemble configuration on the same scores, marking invalid ones as rejected."""
    scores_df = ensemble.merge_all_scores(_read_matcher_scores(spark, data_dir))
    return ensemble.compare_settings(
        scores_df, read_table(spark, data_dir, "ensemble_settings")
    )


def matcher_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure pairwise agreement between matchers on the record pairs that both scored."""
    return ensemble.agreement_between_types(
        _read_matcher_scores(spark, data_dir), EnsembleSettings.threshold
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of each matcher's scores to guide threshold tuning."""
    return ensemble.score_quantiles(
        _read_matcher_scores(spark, data_dir), [5, 25, 50, 75, 95, 99]
    )


def ensemble_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the default ensemble's precision and recall against the labels at each threshold from 50%."""
    decisions_df = ensemble.apply_ensemble(
        ensemble.merge_scores(_read_matcher_scores(spark, data_dir)), EnsembleSettings()
    )
    return threshold_sweep(
        decisions_df, read_table(spark, data_dir, "pair_labels"), lowest_pct=50
    )


def diff_against_prior_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs whose match decision differs between the prior run and the new scores."""
    prior_df = parse_pair_decisions(read_table(spark, data_dir, "prior_results"))
    return changed_decisions(prior_df, compute_default_decisions(spark, data_dir))


@publishing
def upsert_resolved_pairs(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Upsert the new decisions into the published pairs, and remove pairs that reference deleted vendors."""
    table = VersionedTable(spark, f"{outputs.root}/pairs")
    published_df = (
        read_table(spark, data_dir, "prior_results")
        if table.version is None
        else table.read()
    )
    vendors_df = read_table(spark, data_dir, "vendor_records")
    merged_df = merge_decisions(
        with_boolean_match(published_df),
        compute_default_decisions(spark, data_dir),
        vendors_df,
    )
    merged_df = materialize(merged_df, "merged")
    result_df, outcome_counts = run_concurrently(
        spark,
        lambda: table.replace(merged_df.filter("outcome != 'removed'")),
        lambda: count_by(
            merged_df, "outcome", ("inserted", "updated", "kept", "removed")
        ),
    )
    outputs.report(**outcome_counts)
    return result_df


def _read_matcher_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "matcher_scores")


def _write_pairs(
    scores_df: DataFrame, settings: EnsembleSettings, outputs: Outputs
) -> DataFrame:
    return outputs.csv_and_read(
        ensemble.final_pairs(scores_df, settings), "final_pairs"
    )[0]

"""Test the ensemble scoring rules against hand-computed results for a few pairs."""

from math import nan

import pytest

from tests.support import read_csv_rows, collect_by_key, latest
from twinsift.functions.scores import round_score
from twinsift.jobs.ensemble import ensemble_simple
from twinsift.operators.ensemble import (
    GRAPH_AND_ML_WEIGHTS,
    compare_settings,
    final_pairs,
    merge_all_scores,
)
from twinsift.session import create_small_dataframe
from twinsift.settings import EnsembleSettings
from twinsift.sources.tables import read_table

SCORES = [
    (1, 2, "levenshtein_score", 0.9),
    (2, 1, "levenshtein_score", 0.5),
    (2, 1, "jaro_winkler_score", 0.6),
    (1, 2, "token_set_ratio_score", nan),
    (1, 2, "graph_score", 0.8),
    (9, 10, "exact_score", 1.0),
    (10, 9, "levenshtein_score", 0.1),
    (3, 4, "graph_score", 0.95),
    (3, 4, "geo_score", 0.2),
    (3, 4, "geo_score", 0.3),
    (5, 5, "ml_score", None),
]
PAIRS = [(1, 2), (9, 10), (3, 4), (5, 5)]


@pytest.mark.parametrize(
    "settings, scores, matches",
    [
        (EnsembleSettings(), [0.75, 1, 0, 0], [True, True, False, False]),
        (
            EnsembleSettings(score_weights=GRAPH_AND_ML_WEIGHTS),
            [0.7765, 1, 0.95, 0],
            [True, True, True, False],
        ),
        (EnsembleSettings(fuzzy_weight=0), [0, 1, 0, 0], [False, True, False, False]),
        (
            EnsembleSettings(
                "weighted_average",
                sub_weights={"levenshtein": 0.1, "jaro_winkler": 0.3},
            ),
            [0.675, 1, 0, 0],
            [False, True, False, False],
        ),
        (EnsembleSettings("max_score"), [0.9, 1, 0.95, 0], [True, True, True, False]),
        (EnsembleSettings("min_score"), [0.6, 1, 0.3, 0], [False, True, False, False]),
        (
            EnsembleSettings("majority_vote", required_votes=2),
            [1, 1, 0, 0],
            [False, True, False, False],
        ),
        (
            EnsembleSettings(
                "majority_vote", score_weights=GRAPH_AND_ML_WEIGHTS, required_votes=2
            ),
            [2, 1, 1, 0],
            [True, True, False, False],
        ),
    ],
)
def test_aggregation_methods(spark, settings, scores, matches):
    scores_df = create_small_dataframe(
        spark,
        SCORES,
        "record1_id long, record2_id long, score_type string, score double",
    )
    actual = collect_by_key(final_pairs(merge_all_scores(scores_df), settings))
    assert actual.keys() == set(PAIRS)
    assert [actual[pair]["final_score"] for pair in PAIRS] == scores
    assert [actual[pair]["is_match"] for pair in PAIRS] == matches


def test_compare_settings_handles_many_settings(spark, sample_dir):
    scores_df = create_small_dataframe(
        spark,
        SCORES,
        "record1_id long, record2_id long, score_type string, score double",
    )
    base_df = spark.range(1100).selectExpr(
        "id AS setting_id", "id < 1070 AS use_advanced", "'x' AS aggregation_method"
    )
    schema_df = read_table(spark, sample_dir, "ensemble_settings").limit(0)
    settings_df = base_df.selectExpr("*", "0.4D AS fuzzy_weight").unionByName(
        schema_df, allowMissingColumns=True
    )
    match_counts = collect_by_key(
        compare_settings(merge_all_scores(scores_df), settings_df),
        "setting_id",
        "matched_pairs",
    )
    assert match_counts == {
        setting_id: None if setting_id < 1070 else 2 for setting_id in range(1100)
    }


def test_round_score_matches_python_on_halfway_values(spark):
    values = [(i + 0.5) / 10_000 for i in range(10_000)] + [
        0.0,
        0.03125,
        0.09375,
        1.0,
        3.0,
        0.99999,
    ]
    df = create_small_dataframe(spark, [(value,) for value in values], "score double")
    assert dict(df.select("score", round_score("score")).collect()) == {
        value: round(value, 4) for value in values
    }


def test_rerun_replaces_final_pairs_output(spark, sample_dir, generated_dir, tmp_path):
    ensemble_simple(spark, generated_dir, str(tmp_path))
    total = ensemble_simple(spark, sample_dir, str(tmp_path)).count()
    assert len(read_csv_rows(latest(tmp_path, "final_pairs"))) == total
    assert (
        latest(tmp_path, "summary.txt")
        .read_text()
        .startswith(f"Total final pairs: {total}\n")
    )

"""Tests for settings validation and loading settings from files."""

import pytest

from twinsift.settings import (
    BlockingRule,
    EnsembleSettings,
    Field,
    GraphSettings,
    InputSettings,
    ModelSettings,
)

INPUT_SETTINGS = {"input": {"path": "records.csv"}}


@pytest.mark.parametrize(
    "build",
    [
        lambda: InputSettings("records.xml", "xml"),
        lambda: InputSettings("records.csv", encoding="morse"),
        lambda: ModelSettings("", "KEY"),
        lambda: Field("name", weight=-1),
        lambda: BlockingRule.parse("name.sound"),
        lambda: GraphSettings(match_types=("fuzzy", "fuzzy")),
        lambda: GraphSettings(match_types=("fuzzy", "fuzzy", "close")),
        lambda: GraphSettings(fuzzy_thresholds=(0.8,)),
        lambda: GraphSettings(fuzzy_thresholds=(0.8, 0.8, 80)),
        lambda: EnsembleSettings("max_wins"),
    ],
)
def test_invalid_settings_are_rejected(build):
    with pytest.raises(ValueError):
        build()


def test_sub_weights_fall_back_to_equal_split_on_sum_mismatch(caplog):
    sub_weights = {"levenshtein": 0.1, "jaro_winkler": 0.2}
    assert list(
        EnsembleSettings("weighted_average", fuzzy_weight=0.3, sub_weights=sub_weights)
        .weights()
        .values()
    ) == [0.1, 0.2]
    assert (
        list(
            EnsembleSettings(fuzzy_weight=0.75, sub_weights=sub_weights)
            .weights()
            .values()
        )
        == [0.25] * 3
    )
    assert not caplog.text
    assert (
        list(
            EnsembleSettings(
                "weighted_average", fuzzy_weight=0.75, sub_weights=sub_weights
            )
            .weights()
            .values()
        )
        == [0.25] * 3
    )
    assert "splitting equally" in caplog.text

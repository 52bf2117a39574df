"""Test the matching and blocking jobs against a brute-force comparison of all sample record pairs."""

import logging
import re
import unicodedata
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import combinations, groupby

import pytest
from pyspark.sql.functions import length

from tests import brute_force
from tests.brute_force import (
    MATCH_FIELDS,
    SIMILARITIES,
    iter_record_pairs,
    levenshtein,
    passing,
)
from tests.support import (
    PAIR_COLUMNS,
    ROUNDING_TOLERANCE,
    read_csv_rows,
    figures,
    collect_by_key,
    latest,
    read_rows,
)
from twinsift.functions import similarity
from twinsift.jobs import blocking, records
from twinsift.jobs.inputs import load_cleaned_vendors
from twinsift.jobs.records_sql import UPDATED_MASTER_SQL
from twinsift.jobs.streams_sql import VALIDATED_CHANGES_SQL
from twinsift.operators.matchers import registry
from twinsift.operators.matchers.fuzzy import fuzzy_pairs
from twinsift.settings import VENDOR_BLOCKING_RULES, GraphSettings, MatchSettings

PAIR_SCORE_KEY = (*PAIR_COLUMNS, "score_type")


def approx_4_decimals(expected):
    return pytest.approx(expected, abs=ROUNDING_TOLERANCE)


def expected_scores_by_type(vendors, score_types):
    scores = {
        score_type: brute_force.find_fuzzy_pairs(vendors, SIMILARITIES[score_type])
        for score_type in score_types
    }
    return {
        (*pair, score_type): score
        for score_type in scores
        for pair, score in scores[score_type].items()
    }


def expected_graph_scores(vendors, global_threshold=0.8):
    scores = {
        pair: sum(passing(a, b, field) for field in MATCH_FIELDS) / 3
        for pair, a, b in iter_record_pairs(vendors)
    }
    return {
        pair: score
        for pair, score in scores.items()
        if score and round(score, 12) >= global_threshold
    }


def to_ascii_letters(text):
    return re.sub("[^a-z]", "", unicodedata.normalize("NFD", text))


def test_per_field_thresholds(spark, sample_dir, vendors):
    settings = MatchSettings(algorithms=("levenshtein",), per_field_thresholds=True)
    expected = (
        expected_graph_scores(vendors).keys()
        & brute_force.find_fuzzy_pairs(vendors, levenshtein).keys()
    )
    assert (
        collect_by_key(
            fuzzy_pairs(load_cleaned_vendors(spark, sample_dir), settings)
        ).keys()
        == expected
    )


def test_exact_deduplication_keeps_lowest_record_id(
    spark, sample_dir, vendors, tmp_path
):
    vendors_by_id_desc = sorted(vendors, key=lambda vendor: -vendor["record_id"])
    records.exact_duplicate_groups(spark, sample_dir, str(tmp_path))
    actual = collect_by_key(
        spark.read.parquet(str(latest(tmp_path, "kept_records"))),
        MATCH_FIELDS,
        "record_id",
    )
    assert actual == {
        tuple(map(vendor.get, MATCH_FIELDS)): vendor["record_id"]
        for vendor in vendors_by_id_desc
    }


def test_approx_distinct_counts_by_city(spark, generated_dir):
    by_city = defaultdict(list)
    for vendor in brute_force.cleaned(read_rows(generated_dir, "vendor_records")):
        by_city[vendor["city"]].append(
            (vendor["name"], vendor["address"], (vendor["name"], vendor["address"]))
        )
    actual = {
        city: counts
        for city, *counts in records.approx_distinct_vendors_by_city(
            spark, generated_dir
        ).collect()
    }
    assert actual.keys() == by_city.keys()
    for city, (row_count, *estimates) in actual.items():
        assert row_count == len(by_city[city]) >= max(estimates)
        assert estimates == pytest.approx(
            [len(set(values)) for values in zip(*by_city[city])], rel=0.05
        )


def test_sorted_neighbourhood(spark, sample_dir, vendors):
    ranks_by_pass = []
    for sort_columns in (MATCH_FIELDS, MATCH_FIELDS[::-1]):
        sorted_rows = sorted(
            [vendor[column] for column in (*sort_columns, "record_id")]
            for vendor in vendors
        )
        ranks_by_pass.append({row[-1]: rank for rank, row in enumerate(sorted_rows)})
    scores = brute_force.find_fuzzy_pairs(vendors, levenshtein)
    gaps = {
        (a, b): min(abs(ranks[a] - ranks[b]) for ranks in ranks_by_pass)
        for a, b in scores
    }
    actual = collect_by_key(
        blocking.sorted_neighbourhood_matches(spark, sample_dir),
        (*PAIR_COLUMNS, "gap"),
        "levenshtein_score",
    )
    assert actual == approx_4_decimals(
        {(*pair, gap): scores[pair] for pair, gap in gaps.items() if gap <= 5}
    )


def test_learned_blocking_rules(spark, sample, sample_dir, vendors):
    key_funcs = {
        "whole": lambda text: text,
        "word": lambda text: brute_force.words(text)[0],
        "stem": lambda text: text[:3],
    }
    pairs_by_key = {
        f"{field}.{name}": {
            pair
            for pair, a, b in iter_record_pairs(vendors)
            if key_func(a[field]) == key_func(b[field])
        }
        for field in MATCH_FIELDS
        for name, key_func in key_funcs.items()
    }
    pairs_by_rule = {
        f"{a}+{b}": pairs_by_key[a] & pairs_by_key[b]
        for a, b in combinations(pairs_by_key, 2)
        if a[:4] != b[:4]
    }
    pairs_by_rule = {
        rule: pairs
        for rule, pairs in pairs_by_rule.items()
        if len(pairs) <= 10 * len(vendors)
    }
    labels = brute_force.majority_labels(sample["pair_labels"])
    true_matches = {
        pair for pair, _, _ in iter_record_pairs(vendors) if labels.get(pair)
    }
    uncovered, expected = set(true_matches), []
    for step in range(1, 5):
        neg_gain, cost, rule = min(
            (-len(pairs & uncovered), len(pairs), rule)
            for rule, pairs in pairs_by_rule.items()
        )
        uncovered -= pairs_by_rule[rule]
        if neg_gain:
            expected.append(
                (
                    step,
                    rule,
                    cost,
                    -neg_gain,
                    pytest.approx(1 - len(uncovered) / len(true_matches)),
                )
            )
    assert (
        list(map(tuple, blocking.learn_blocking_rules(spark, sample_dir).collect()))
        == expected
    )


def test_purged_blocks_are_reported(spark, generated_dir, tmp_path):
    cleaned = brute_force.cleaned(read_rows(generated_dir, "vendor_records"))
    block_sizes = Counter(
        (field, word)
        for v in cleaned
        for field in MATCH_FIELDS[:2]
        for word in set(brute_force.words(v[field]))
    )
    blocking.blocking_purge_hot_words(spark, generated_dir, str(tmp_path))
    dropped_blocks = {
        (row["column_name"], row["word"]): int(row["block_size"])
        for row in read_csv_rows(latest(tmp_path, "dropped_blocks"))
    }
    assert dropped_blocks == {
        block: size for block, size in block_sizes.items() if size > 50
    }


def test_custom_similarity_scores_blocked_candidates(
    spark, sample_dir, vendors, monkeypatch
):
    monkeypatch.setattr(similarity, "MEASURES", dict(similarity.MEASURES))
    similarity.register_measure(
        "same_length", lambda a, b: (length(a) == length(b)).cast("double")
    )
    settings = MatchSettings(
        algorithms=("same_length",), blocking_rules=VENDOR_BLOCKING_RULES
    )
    expected = {
        pair: "same_length_score"
        for pair, a, b in iter_record_pairs(vendors)
        if brute_force.matching_blocking_rules(a, b)
        and all(len(a[field]) == len(b[field]) for field in MATCH_FIELDS)
    }
    assert (
        collect_by_key(
            fuzzy_pairs(load_cleaned_vendors(spark, sample_dir), settings),
            value="score_type",
        )
        == expected
    )


@pytest.mark.parametrize(
    "name, settings, message",
    [
        ("exact", MatchSettings(), "marked for exact"),
        ("fuzzy", MatchSettings(algorithms=("cosine",)), "No known fuzzy algorithm"),
        (
            "graph",
            MatchSettings(graph=GraphSettings(("email",), ("exact",), ())),
            "email",
        ),
    ],
)
def test_matchers_reject_settings_without_usable_fields_or_algorithms(
    spark, sample_dir, name, settings, message
):
    with pytest.raises(ValueError, match=message):
        registry.run_matcher(name, load_cleaned_vendors(spark, sample_dir), settings)

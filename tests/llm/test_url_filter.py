"""Tests for URL filtering. All URLs and labels are synthetic."""

import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    with_conflicting_columns,
)
from tests.support import collect_by_key, read_rows, collect_rows
from twinsift.llm import queries
from twinsift.llm.boosting import BoostingParams, fit_trees
from twinsift.llm.url_filter import (
    LEXICAL_FEATURES,
    SuffixStatistics,
    UrlRule,
    filter_urls,
    seed_labels,
    train_url_classifier,
    url_features,
)
from twinsift.session import create_small_dataframe

LABELLED_URL_SCHEMA = "url string, blocked boolean"
EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "://",
    "http://example.org",
    "http://example.org?x=/es/",
    "HTTP://WWW.ÉXAMPLE.Org/ES/#/es/",
    "http://a.example.org/es/x://b.com/de/",
    "http://notexample.org/es/",
    "http://example.org:80/es/",
    "http://org/",
    "http://xorg/",
    "http://example.org/en/19\nmore",
    "http://a.com/de/" + "x" * 200_000,
]


def reference_rule_verdict(url):
    host_and_path = (url or "").partition("://")[2].partition("#")[0].partition("?")[0]
    host, slash, path = host_and_path.partition("/")
    host, path = host.encode().lower().decode(), slash + path
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda match: len(match[0]), default=(None, None)),
    )


def assert_rules_take_precedence(row, url):
    host, path, rule, rule_verdict = reference_rule_verdict(url)
    classifier_verdict = "block" if row["block_score"] > 0.5 else "allow"
    assert (row["host"], row["path"], row["rule"], row["verdict"]) == (
        host,
        path,
        rule,
        rule_verdict or classifier_verdict,
    )


def generate_labelled_urls(n_urls, seed):
    """Yield (url, blocked) pairs, where each blocked URL has one feature that distinguishes it from benign URLs."""
    rng = random.Random(seed)

    def generate_word():
        return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 5)))

    for _ in range(n_urls):
        kind = rng.choice(
            ["ordinary"] * 4 + ["generated", "tracking", "trap", "suffix"]
        )
        subdomain = (
            "".join(rng.choices(string.hexdigits[:16], k=12))
            if kind == "generated"
            else generate_word()
        )
        suffix = (
            "bad.test" if kind == "suffix" else rng.choice(["one.test", "two.test"])
        )
        path_segments = [
            generate_word()
            for _ in range(rng.randint(7, 12) if kind == "trap" else rng.randint(0, 4))
        ]
        query_params = [
            f"{generate_word()}=1"
            for _ in range(
                rng.randint(5, 9) if kind == "tracking" else rng.randint(0, 2)
            )
        ]
        yield f"https://{subdomain}.{suffix}/{'/'.join(path_segments)}?{'&'.join(query_params)}", kind != "ordinary"


def reference_boosting_probabilities(features, labels, params):
    """Return predicted probabilities from gradient boosting with exact greedy splits on the unbinned features."""
    margins = np.full(len(labels), math.log((labels.sum() + 1) / ((~labels).sum() + 1)))
    for _ in range(params.trees):
        p = 1 / (1 + np.exp(-margins))

        def compute_leaf_weight(mask):
            return (labels - p)[mask].sum() / ((p * (1 - p))[mask].sum() + params.ridge)

        def compute_gain(*masks):
            return sum(
                compute_leaf_weight(mask) * (labels - p)[mask].sum() / 2
                for mask in masks
            )

        def split_node(mask):
            candidate_splits = [
                (mask & (feature <= threshold), mask & (feature > threshold))
                for feature in features.T
                for threshold in np.unique(feature)
            ]
            best_split = max(candidate_splits, key=lambda masks: compute_gain(*masks))
            return (
                best_split
                if compute_gain(*best_split) - compute_gain(mask) > params.min_gain
                else [mask]
            )

        leaves = [np.ones(len(labels), bool)]
        for _ in range(params.depth):
            leaves = [child for mask in leaves for child in split_node(mask)]
        margins = margins + sum(
            params.learning_rate * compute_leaf_weight(mask) * mask for mask in leaves
        )
    return 1 / (1 + np.exp(-margins))


def test_histogram_boosting_matches_exact_greedy_reference(spark):
    rng = np.random.default_rng(0)
    params = BoostingParams(trees=3, min_gain=2)
    features = rng.integers(0, 8, (600, 3)).astype(float)
    labels = ((features[:, 0] > 2) & (features[:, 1] + features[:, 2] > 6)) ^ (
        rng.random(600) < 0.1
    )
    rows = list(zip(features.tolist(), labels.tolist()))
    train_df = create_small_dataframe(
        spark, rows, "features array<double>, label boolean"
    )
    actual = train_df.select(
        fit_trees(train_df, params).probability("features")
    ).collect()
    np.testing.assert_allclose(
        np.ravel(actual),
        reference_boosting_probabilities(features, labels, params),
        atol=1e-4,
    )


def test_held_out_accuracy_on_unseen_hosts(spark):
    train_df, test_df = [
        create_small_dataframe(
            spark, list(generate_labelled_urls(1500, seed)), LABELLED_URL_SCHEMA
        )
        for seed in (0, 1)
    ]
    actual = collect_rows(
        filter_urls(test_df, train_url_classifier(train_df, BoostingParams(trees=6)))
    )
    assert (
        np.mean([(row["verdict"] == "block") == row["blocked"] for row in actual])
        > 0.98
    )


def test_features_match_known_values_without_target_leakage(spark):
    url = "http://a-1.b.test/x/22/?k=1&m#n=2"
    labelled_df = create_small_dataframe(
        spark,
        [(url, True)] * 50 + [(f"http://h{n}.test/", False) for n in range(7)],
        LABELLED_URL_SCHEMA,
    )
    row = collect_rows(
        url_features(labelled_df.where("blocked"), SuffixStatistics.of(labelled_df))
    )[0]
    char_distributions = [
        [count / len(text) for count in Counter(text).values()]
        for text in (url, "a-1.b.test")
    ]
    entropies = [
        -sum(prob * math.log2(prob) for prob in distribution)
        for distribution in char_distributions
    ]
    assert [row[name] for name in LEXICAL_FEATURES] == pytest.approx(
        [33, 10, 3, 2, 5 / 33, 0.1, 1, *entropies, 2, 5]
    )
    assert row["suffix1_risk"] < row["suffix2_risk"] == row["suffix3_risk"] == 2 / 10


def test_query_applies_rules_blocks_spam_hosts_and_stays_in_jvm(
    spark, generated_dir, capsys
):
    verdicts_df = queries.url_verdicts(spark, generated_dir)
    pages = read_rows(generated_dir, "pages")
    actual = collect_by_key(verdicts_df, "page_id")
    assert len(actual) == len(pages) and verdicts_df.columns[:5] == [
        "page_id",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    for page in pages:
        assert_rules_take_precedence(actual[page["page_id"]], page["url"])
    unmatched_rows = [row for row in actual.values() if row["rule"] is None]
    outcomes = {
        (bool(re.search("casino|bets|pills|ads", row["host"])), row["verdict"])
        for row in unmatched_rows
    }
    assert outcomes == {(True, "block"), (False, "allow")}
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Pandas|RDD", capsys.readouterr().out)


def test_handles_edge_case_urls_duplicates_and_conflicting_columns(spark):
    pages_df = create_small_dataframe(
        spark, [(None, url) for url in EDGE_CASE_URLS * 2], "page_id bigint, url string"
    )
    pages_df = with_conflicting_columns(
        pages_df, "host", "verdict", "page", "suffix", "blocked", "length"
    )
    classifier = train_url_classifier(seed_labels(pages_df, queries.URL_RULES))
    actual = collect_rows(filter_urls(pages_df, classifier, queries.URL_RULES))
    assert Counter(row["url"] for row in actual) == Counter(EDGE_CASE_URLS * 2)
    for row in actual:
        assert_rules_take_precedence(row, row["url"])
    assert_conflicting_columns_preserved(actual, "host", "verdict")


def test_handles_empty_tables_and_tied_rules(spark):
    empty_df = create_small_dataframe(spark, [], LABELLED_URL_SCHEMA)
    classifier = train_url_classifier(empty_df)
    assert filter_urls(empty_df, classifier).select("verdict").collect() == []
    pages_df = create_small_dataframe(
        spark, [("http://a.test/b", None), ("http://other/", None)], LABELLED_URL_SCHEMA
    )
    verdicts_df = filter_urls(
        pages_df,
        classifier,
        [UrlRule("block", "test", "/b"), UrlRule("allow", "a.test")],
    )
    assert collect_by_key(verdicts_df, "rule", "verdict") == {
        "test/b": "block",
        None: "allow",
    }
    with pytest.raises(ValueError, match="verdict"):
        UrlRule("deny", "test")

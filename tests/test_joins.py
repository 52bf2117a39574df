"""Test that block joins emit each pair once and handle skew, and that the similarity join has full recall."""

import math
import random
import re
import string
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    pmod,
    substring,
    xxhash64,
)

from tests import brute_force
from tests.support import collect_by_key, collect_rows
from twinsift.functions.similarity import (
    JARO_WINKLER,
    LEVENSHTEIN,
    TOKEN_SET,
    Comparison,
    SimilarityMeasure,
)
from twinsift.jobs.inputs import load_cleaned_vendors
from twinsift.operators.joins import key_join, near_values, similar_records, skew
from twinsift.operators.joins.blocks import (
    TILE,
    split_into_tiles,
    pair_rows,
    with_join_sides,
)
from twinsift.operators.joins.keyed_search import KeyPlan
from twinsift.operators.joins.scoring import PairScorer
from twinsift.operators.joins.similar_records import (
    count_comparisons,
    similar_pairs,
    similar_pairs_by_value_blocks,
)
from twinsift.operators.ordering import get_top_n_per_group, with_row_number
from twinsift.session import create_small_dataframe

FIELDS = brute_force.MATCH_FIELDS
MEAN_COMPARISON = Comparison.unweighted(FIELDS, 0.8)


@pytest.fixture(scope="module")
def records(spark, vendors):
    rows = [
        (vendor["record_id"], *[vendor[field] for field in FIELDS])
        for vendor in vendors
    ]
    return create_small_dataframe(
        spark, rows, "record_id bigint, name string, address string, city string"
    )


def make_skewed_df(spark, num_rows):
    """Create a DataFrame in which a third of the rows share the hot key 0."""
    return spark.range(num_rows).selectExpr(
        "id AS record_id", "if(id % 3 = 0, 0, id DIV 5 + 1) AS key"
    )


def test_self_join_with_hot_block_emits_each_pair_once(spark):
    df = make_skewed_df(spark, 150)
    pairs = (
        pair_rows(with_join_sides(df), ["key"], rows_per_slice=7)
        .select("a.record_id", "b.record_id")
        .collect()
    )
    expected = [
        (a.record_id, b.record_id)
        for a, b in combinations(df.collect(), 2)
        if a.key == b.key
    ]
    assert sorted(tuple(sorted(pair)) for pair in pairs) == expected


def test_two_table_join_emits_each_pair_once(spark):
    left_df = make_skewed_df(spark, 40)
    right_df = make_skewed_df(spark, 150)
    pairs = (
        pair_rows(with_join_sides(left_df, right_df), ["key"], rows_per_slice=7)
        .select("a.record_id", "b.record_id")
        .collect()
    )
    expected = [
        (a.record_id, b.record_id)
        for a, b in product(left_df.collect(), right_df.collect())
        if a.key == b.key
    ]
    assert sorted(map(tuple, pairs)) == expected


def test_hot_block_is_split_across_tiles(spark):
    tiles_df = split_into_tiles(
        with_join_sides(make_skewed_df(spark, 9000)),
        ["key"],
        xxhash64("record_id"),
        200,
    )
    assert tiles_df.groupBy("key", TILE).count().agg(F.max("count")).first()[0] < 500


def test_hot_keys_are_split_without_losing_pairs_when_broadcast_is_disabled(
    spark, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = with_join_sides(
        spark.range(100).selectExpr("id AS record_id", "id % 5 AS key")
    )
    assert pair_rows(df, ["key"], rows_per_slice=4).count() == 5 * 190
    tiles_df = split_into_tiles(df, ["key"], xxhash64("record_id"), 4)
    assert tiles_df.groupBy("key", TILE).count().agg(F.max("count")).first()[0] < 20


def test_salted_lookup_distributes_hot_key_and_preserves_rows(spark):
    df = make_skewed_df(spark, 3000)
    salted_df = skew.Salter(df, ["key"], 100).deal(df)
    assert (
        salted_df.groupBy("key", "_salt").count().agg(F.max("count")).first()[0] < 150
    )
    lookup_df = df.filter("key != 1").groupBy("key").count()
    joined_df = skew.salted_lookup(df, lookup_df, ["key"], "left", rows_per_salt=100)
    assert collect_by_key(joined_df, "record_id") == collect_by_key(
        df.join(lookup_df, "key", "left"), "record_id"
    )


def test_row_numbers_are_consecutive_across_range_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = with_row_number(
        make_skewed_df(spark, 500), ["key", "record_id"], "position"
    ).collect()
    assert [
        row.position for row in sorted(rows, key=lambda row: (row.key, row.record_id))
    ] == list(range(1, 501))


def test_group_limits_apply_before_the_shuffle(spark, capsys):
    get_top_n_per_group(
        make_skewed_df(spark, 10), ["key"], ["record_id"], 3, "rank"
    ).explain()
    assert "Partial" in capsys.readouterr().out


@pytest.mark.parametrize(
    "measure", [LEVENSHTEIN, JARO_WINKLER, TOKEN_SET], ids=lambda measure: measure.name
)
def test_similarity_join_matches_brute_force(records, vendors, measure):
    expected = brute_force.find_fuzzy_pairs(
        vendors, brute_force.SIMILARITIES[measure.score_type], cut=0.8
    )
    assert collect_by_key(
        similar_pairs(records, MEAN_COMPARISON, [measure]), value="score"
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "weights, cut", [((3.0, 0.0, 1.0), 0.75), ((1.0,), 0.8), ((1.0, 1.0, 1.0), 0.5)]
)
def test_similarity_join_with_custom_weights_and_thresholds(
    records, vendors, weights, cut
):
    comparison = Comparison(FIELDS[: len(weights)], weights, cut)
    expected = brute_force.find_fuzzy_pairs(
        vendors, brute_force.levenshtein, dict(zip(FIELDS, weights)), cut
    )
    assert collect_by_key(
        similar_pairs(records, comparison, [LEVENSHTEIN]), value="score"
    ) == pytest.approx(expected)


def test_two_table_similarity_join_respects_scope(records, vendors):
    scoped_df = records.withColumn("part", pmod("record_id", lit(2)))
    pairs_df = similar_pairs(
        scoped_df.filter("record_id > 400"),
        MEAN_COMPARISON,
        [TOKEN_SET],
        others=scoped_df,
        scope=["part"],
    )
    means = {
        (a["record_id"], b["record_id"]): brute_force.mean_similarity(
            brute_force.token_set, a, b
        )
        for a, b in product(vendors, vendors)
        if a["record_id"] > 400 and (a["record_id"] - b["record_id"]) % 2 == 0
    }
    assert collect_by_key(pairs_df, value="score") == pytest.approx(
        {pair: m for pair, m in means.items() if round(m, 12) >= 0.8}
    )


@pytest.mark.parametrize(
    "measure, thresholds",
    [(LEVENSHTEIN, (0.8, 0.7, 0.5)), (TOKEN_SET, (0.9, 0.85, 0.6))],
)
def test_find_similar_values_matches_brute_force(
    records, vendors, monkeypatch, measure, thresholds
):
    monkeypatch.setattr(key_join, "SEEKERS_PER_SALT", 8)
    values_df = near_values.count_values(
        near_values.explode_field_values(with_join_sides(records), FIELDS)
    )
    rows = collect_rows(
        near_values.find_similar_values(
            values_df, measure, dict(zip(FIELDS, thresholds))
        )
    )
    expected = [
        (field, a, b)
        for field, threshold in zip(FIELDS, thresholds)
        for a, b in combinations(sorted({vendor[field] for vendor in vendors}), 2)
        if round(brute_force.SIMILARITIES[measure.score_type](a, b), 12) >= threshold
    ]
    pairs = [
        (row["_field"], *sorted([row["host"]["_value"], row["guest"]["_value"]]))
        for row in rows
    ]
    assert sorted(pairs) == sorted(expected)


@pytest.mark.parametrize(
    "measure", [LEVENSHTEIN, TOKEN_SET], ids=lambda measure: measure.name
)
def test_keyed_search_matches_full_scan_on_generated_vendors(
    spark, generated_dir, monkeypatch, measure
):
    vendors_df = load_cleaned_vendors(spark, generated_dir)
    keyed_scores = collect_by_key(
        similar_pairs(vendors_df, MEAN_COMPARISON, [measure]), value="score"
    )
    monkeypatch.setattr(KeyPlan, "of", lambda *args: None)
    assert keyed_scores == pytest.approx(
        collect_by_key(
            similar_pairs(vendors_df, MEAN_COMPARISON, [measure]), value="score"
        )
    )


@pytest.mark.parametrize(
    "measure, weights, cut",
    [
        (LEVENSHTEIN, (1, 1, 1), 0.8),
        (LEVENSHTEIN, (1, 2, 4), 0.62),
        (TOKEN_SET, (1, 1, 1), 0.8),
        (TOKEN_SET, (2, 1, 1), 0.93),
    ],
    ids=lambda value: getattr(value, "name", str(value)),
)
def test_keyed_search_matches_full_scan_on_short_and_repetitive_values(
    spark, monkeypatch, measure, weights, cut
):
    rng = random.Random(cut)

    def apply_random_edits(text):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice(["", *"ab 🫠"])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    originals = [
        ["".join(rng.choices("aabc ", k=rng.randint(0, n))) for n in (90, 16, 5)]
        for _ in range(60)
    ]
    rows = [(i, *map(apply_random_edits, originals[i % 60])) for i in range(900)]
    df = create_small_dataframe(
        spark, rows, "record_id bigint, name string, address string, city string"
    )
    comparison = Comparison(FIELDS, weights, cut)
    assert KeyPlan.of(comparison, measure, {"name": 3, "address": 2, "city": 1})
    keyed_scores = collect_by_key(
        similar_pairs(df, comparison, [measure]), value="score"
    )
    monkeypatch.setattr(KeyPlan, "of", lambda *args: None)
    assert keyed_scores and keyed_scores == pytest.approx(
        collect_by_key(similar_pairs(df, comparison, [measure]), value="score")
    )


def test_single_city_comparison_counts_with_and_without_blocking_keys(spark):
    rng = random.Random(0)
    rows = [
        (n, *["".join(rng.choices(string.ascii_lowercase, k=18)) for _ in "na"], "oslo")
        for n in range(3000)
    ]
    city_df = create_small_dataframe(
        spark, rows, "record_id bigint, name string, address string, city string"
    )
    total_pairs = 3000 * 2999 // 2
    assert count_comparisons(city_df, MEAN_COMPARISON, LEVENSHTEIN) < total_pairs / 20
    assert (
        count_comparisons(
            city_df, Comparison.unweighted(FIELDS, 0.8, [0.8] * 3), LEVENSHTEIN
        )
        < total_pairs / 200
    )
    assert (
        count_comparisons(city_df, Comparison.unweighted(FIELDS, 0.95), TOKEN_SET)
        < total_pairs / 20
    )
    assert count_comparisons(city_df, MEAN_COMPARISON, TOKEN_SET) < total_pairs * 1.01
    assert count_comparisons(city_df, MEAN_COMPARISON, JARO_WINKLER) == total_pairs


def test_position_and_length_filters_prune_segment_matches(spark):
    def count_cross_group_comparisons(*groups):
        tables = [
            [(i, name) for i, name in enumerate(names)]
            for names in (*groups, sum(groups, []))
        ]
        dfs = [
            create_small_dataframe(spark, rows, "record_id bigint, name string")
            for rows in tables
        ]
        *per_group, combined = [
            count_comparisons(df, Comparison.unweighted(["name"], 0.8), LEVENSHTEIN)
            for df in dfs
        ]
        return combined - sum(per_group)

    def make_unique_padding(index, length):
        return "".join(chr(0x4E00 + 40 * index + offset) for offset in range(length))

    leading = ["mill" + make_unique_padding(i, 16) for i in range(20)]
    trailing = [make_unique_padding(i, 16) + "mill" for i in range(20, 40)]
    longer = ["mill" + make_unique_padding(i, 36) for i in range(40, 60)]
    assert count_cross_group_comparisons(leading, trailing + longer) == 0


def test_hot_probe_key_is_salted_without_losing_pairs(spark, monkeypatch):
    monkeypatch.setattr(key_join, "SEEKERS_PER_SALT", 200)
    entries_df = with_join_sides(
        spark.range(2000).selectExpr("id AS _entry", "0 AS _lane", "'same' AS _text")
    )
    joined_df = key_join.join_on_keys(
        [key_join.JoinLanes(entries_df, 0.0)], LEVENSHTEIN.keys, [], 2000
    )
    pair_counts = list(
        collect_by_key(joined_df.groupBy("_key").count(), "_key", "count").values()
    )
    assert sum(pair_counts) == 2000**2 and max(pair_counts) < 2000 * 400


def test_duplicates_of_two_similar_tuples_are_paired_once(spark):
    duplicates_df = spark.range(700).selectExpr(
        "id AS record_id", "if(id < 400, 'old mill', 'old mills') AS name"
    )
    pairs_df = similar_pairs(
        duplicates_df, Comparison.unweighted(["name"], 0.8), [LEVENSHTEIN]
    )
    counts_df = pairs_df.agg(
        count("*"),
        count_distinct("record1_id", "record2_id"),
        count_if(pairs_df.score < 1),
    )
    assert tuple(counts_df.first()) == (math.comb(700, 2), math.comb(700, 2), 400 * 300)


def test_value_blocking_deduplicates_tuples_and_emits_each_pair_once(spark):
    name_expr = "CASE WHEN id < 400 THEN 'old mill' WHEN id < 700 THEN 'old mills' ELSE 'cold mill' END AS name"
    duplicates_df = spark.range(703).selectExpr("id AS record_id", name_expr)
    input_counts = []

    def block_by_prefix(tuples_df):
        input_counts.append(tuples_df.count())
        return tuples_df.withColumn(
            "_block",
            expr("explode(transform(array(1, 2, 3), n -> xxhash64(left(name, n))))"),
        )

    scorer = PairScorer(Comparison.unweighted(["name"], 0.8), [LEVENSHTEIN])
    pairs_df = similar_pairs_by_value_blocks(duplicates_df, scorer, block_by_prefix)
    counts_df = pairs_df.agg(
        count("*"),
        count_distinct("record1_id", "record2_id"),
        count_if(pairs_df.score < 1),
    )
    assert input_counts == [3]
    assert tuple(counts_df.first()) == (
        math.comb(700, 2) + 3,
        math.comb(700, 2) + 3,
        400 * 300,
    )


def test_towns_similar_to_same_city_are_not_cross_compared_in_its_block(spark):
    rng = random.Random(0)
    towns = ["aaaa", "bbbb", "cccc", "dddd", "eeee"]
    cities = [" ".join(towns)] * 101 + towns * 100
    texts = [
        ["".join(rng.choices(string.ascii_lowercase, k=18)) for _ in "na"]
        for _ in cities
    ]
    rows = [(i, *texts[i], city) for i, city in enumerate(cities)]
    df = create_small_dataframe(
        spark, rows, "record_id bigint, name string, address string, city string"
    )
    same_city_pairs = 101**2 + 5 * 100**2
    similar_city_pairs = 101 * 500
    other_pairs = 10 * len(rows)
    assert (
        count_comparisons(df, MEAN_COMPARISON, TOKEN_SET)
        <= same_city_pairs + similar_city_pairs + other_pairs
    )


@pytest.mark.parametrize(
    "measure", [LEVENSHTEIN, TOKEN_SET], ids=lambda measure: measure.name
)
def test_keyed_search_prunes_90_percent_of_generated_vendor_pairs(
    spark, generated_dir, measure
):
    vendors_df = load_cleaned_vendors(spark, generated_dir)
    assert (
        count_comparisons(vendors_df, MEAN_COMPARISON, measure)
        < math.comb(vendors_df.count(), 2) / 10
    )


def test_levenshtein_comparisons_scale_subquadratically(spark, generated_dir):
    data_dirs = generated_dir, generated_dir.replace("sf0.01", "sf0.1")
    small_count, large_count = [
        count_comparisons(
            load_cleaned_vendors(spark, path), MEAN_COMPARISON, LEVENSHTEIN
        )
        for path in data_dirs
    ]
    assert large_count < 27 * small_count


def test_choice_of_keyed_search_or_full_scan_is_independent_of_size():
    for num_values in (3, 10**12):
        cardinalities = {
            "name": num_values,
            "address": num_values,
            "city": num_values - 1,
        }
        assert all(
            KeyPlan.of(MEAN_COMPARISON, measure, cardinalities)
            for measure in (LEVENSHTEIN, TOKEN_SET)
        )
        assert not KeyPlan.of(MEAN_COMPARISON, JARO_WINKLER, cardinalities)
        assert not KeyPlan.of(
            Comparison.unweighted(FIELDS, 0.5), LEVENSHTEIN, cardinalities
        )


@pytest.mark.parametrize("rows_per_slice", [10, 60])
def test_tiled_full_scan_emits_each_pair_once(
    records, vendors, configure, monkeypatch, rows_per_slice
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    monkeypatch.setattr(similar_records, "MAX_ROWS_PER_SLICE", rows_per_slice)
    pairs_df = similar_pairs(
        records.withColumn("city", substring("city", 1, 1)),
        MEAN_COMPARISON,
        [JARO_WINKLER],
    )
    truncated_vendors = [vendor | {"city": vendor["city"][0]} for vendor in vendors]
    expected = brute_force.find_fuzzy_pairs(
        truncated_vendors, brute_force.jaro_winkler, cut=0.8
    )
    assert collect_by_key(pairs_df, value="score") == pytest.approx(expected)


def test_join_applies_similarity_bound_before_python_udf_scoring(records, capsys):
    similar_pairs(records, MEAN_COMPARISON, [JARO_WINKLER]).explain()
    plan = capsys.readouterr().out
    assert re.search("ArrowEvalPython(?s:.*)SortMergeJoin.*bit_count", plan)
    assert not re.search("MapInArrow|CartesianProduct|NestedLoop", plan)


def test_measure_without_keys_or_bound_falls_back_to_all_pairs(records, vendors):
    pairs_df = similar_pairs(
        records, MEAN_COMPARISON, [SimilarityMeasure("plain", LEVENSHTEIN.compare)]
    )
    expected = brute_force.find_fuzzy_pairs(vendors, brute_force.levenshtein, cut=0.8)
    assert collect_by_key(pairs_df, value="score") == pytest.approx(expected)

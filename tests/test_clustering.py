"""Test that the graph algorithms match sequential references, regardless of how much work runs in parallel passes."""

from collections import Counter

import pytest

from tests import brute_force
from tests.support import assert_same_table, collect_by_key, run_sql
from twinsift.jobs import clustering
from twinsift.jobs.clustering_sql import CLUSTER_LEVELS_SQL
from twinsift.operators.clustering import greedy, paths
from twinsift.operators.clustering.components import connected_components
from twinsift.operators.clustering.shrinking import LINKS_PER_GROUP, shrink_components
from twinsift.session import create_small_dataframe

ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


@pytest.fixture(scope="module")
def links(sample):
    return brute_force.build_match_edges(
        sample["prior_results"], {row["record_id"] for row in sample["vendor_records"]}
    )


def strength(edges, a, b):
    return edges[min(a, b), max(a, b)]


def make_test_edges(chain_length):
    """Build a chain where each greedy choice depends on the previous one, a hub with two-hop spokes, and many triangles."""
    edges = {(n, n + 1): 0.99 - n / 1000 for n in range(chain_length)}
    edges |= {(1000, n): 0.8 + n % 7 / 100 for n in range(1001, 1100)} | {
        (n, n + 100): 0.85 for n in range(1001, 1100)
    }
    return edges | {
        (n + a, n + b): 0.9
        for n in range(2000, 2150, 3)
        for a, b in [(0, 1), (0, 2), (1, 2)]
    }


def make_edges_df(spark, edges):
    rows = [(*pair, weight) for pair, weight in edges.items()]
    return create_small_dataframe(
        spark, rows, "record1_id bigint, record2_id bigint, strength double"
    )


def expected_chains(edges):
    roots_and_depths = brute_force.find_component_roots_and_depths(edges)
    adjacency = brute_force.build_adjacency(edges)
    expected = Counter()
    for record, (root, hops) in roots_and_depths.items():
        parent = min(
            (
                neighbor
                for neighbor in adjacency[record]
                if roots_and_depths[neighbor][1] == hops - 1
            ),
            default=None,
        )
        expected[
            record,
            root,
            hops,
            parent,
            None if parent is None else strength(edges, record, parent),
        ] += 1
    return expected


def expected_matches(edges):
    expected, matched_ids = {}, set()
    for pair in sorted(edges, key=lambda pair: (-edges[pair], pair)):
        if matched_ids.isdisjoint(pair):
            matched_ids.update(pair)
            expected[pair] = edges[pair]
    return expected


def expected_star_clusters(ids, edges):
    adjacency = brute_force.build_adjacency(edges)
    centers = set()
    for record in sorted(ids, key=lambda record: (-len(adjacency[record]), record)):
        if not adjacency[record] & centers:
            centers.add(record)
    candidates = {
        r: [(-strength(edges, r, center), center) for center in adjacency[r] & centers]
        for r in ids
    }
    center_by_id = {
        record: min(candidates[record], default=(0, record))[1] for record in ids
    }
    sizes = Counter(center_by_id.values())
    return Counter(
        (
            r,
            center_by_id[r],
            None if r in centers else strength(edges, r, center_by_id[r]),
            sizes[center_by_id[r]],
        )
        for r in ids
    )


def tuples(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("edges_per_batch", [1, 7, 10_000])
def test_connected_components_on_long_chain_and_hub(spark, configure, edges_per_batch):
    configure(ARROW_BATCH_SIZE_KEY, edges_per_batch)
    chain_df = spark.range(200).selectExpr("id AS record1_id", "id + 1 AS record2_id")
    hub_df = spark.range(1000, 1100).selectExpr("5000L", "id")
    result_df = connected_components(chain_df.union(hub_df))
    assert Counter(
        (row.cluster_id, row.cluster_size) for row in result_df.collect()
    ) == {(0, 201): 201, (1000, 101): 101}


def test_connected_components_supports_string_ids(spark, configure):
    configure(ARROW_BATCH_SIZE_KEY, 1)
    edges_df = spark.sql(
        "FROM VALUES ('b', 'c'), ('a', 'c'), ('x', 'y') AS links (record1_id, record2_id)"
    )
    assert collect_by_key(
        connected_components(edges_df), "record_id", "cluster_id"
    ) == dict(zip("abcxy", "aaaxx"))


def test_threshold_levels_stay_independent_across_passes(spark, sample_dir, configure):
    configure(ARROW_BATCH_SIZE_KEY, 40)
    levels_df = clustering.cluster_threshold_levels(spark, sample_dir)
    assert_same_table(levels_df.toArrow(), run_sql(CLUSTER_LEVELS_SQL, sample_dir))


def test_shortest_paths_match_reference(spark, sample_dir, links):
    assert tuples(
        clustering.explain_cluster_membership(spark, sample_dir)
    ) == expected_chains(links)


def test_one_to_one_pairs_match_reference(spark, sample_dir, links):
    assert collect_by_key(
        clustering.one_to_one_matches(spark, sample_dir), value="strength"
    ) == expected_matches(links)


def test_star_clusters_match_reference(spark, sample, sample_dir, links):
    ids = [row["record_id"] for row in sample["vendor_records"]]
    assert tuples(
        clustering.star_clusters(spark, sample_dir)
    ) == expected_star_clusters(ids, links)


@pytest.mark.parametrize(
    "chain, links_per_group",
    [(300, LINKS_PER_GROUP), (7, 3)],
    ids=["groups", "large components"],
)
def test_algorithms_match_reference_on_hub_chain_and_small_components(
    spark, chain, links_per_group
):
    edges = make_test_edges(chain)
    edges_df = make_edges_df(spark, edges)
    components_df = connected_components(edges_df)
    assert collect_by_key(
        greedy.match_one_to_one(edges_df, links_per_group), value="strength"
    ) == expected_matches(edges)
    assert tuples(
        paths.shortest_paths(components_df, edges_df, links_per_group)
    ) == expected_chains(edges)
    stars_df = greedy.stars(
        components_df.select("record_id"), edges_df, links_per_group
    )
    assert tuples(stars_df) == expected_star_clusters(
        {record for pair in edges for record in pair}, edges
    )


def test_shrink_components_yields_one_group_per_component(spark):
    groups_df = (
        shrink_components(make_edges_df(spark, make_test_edges(300)), lambda df: df)
        .groupBy("label")
        .count()
    )
    assert Counter(row["count"] for row in groups_df.collect()) == {
        300: 1,
        198: 1,
        3: 50,
    }

"""Test clustering constrained by data steward decisions, and entity id stability across runs."""

import random
from collections import Counter

import pytest

from tests import brute_force
from tests.support import (
    PAIR_COLUMNS,
    read_csv_rows,
    figures,
    collect_by_key,
    latest,
    read_rows,
)
from twinsift.jobs import clustering
from twinsift.operators.clustering.constrained import cluster_with_constraints
from twinsift.operators.clustering.shrinking import LINKS_PER_GROUP
from twinsift.operators.clustering.stable_ids import LARGEST_ID, carry_over_ids
from twinsift.session import create_small_dataframe


def reference_constrained_clusters(ids, strengths, labels):
    """Return each record's (cluster id, cluster size, rejected edge count), and the list of rejected pairs."""
    must_link = sorted(pair for pair in labels if labels[pair])
    clusters, rejected = {record: {record} for record in ids}, []
    cannot_link = brute_force.build_adjacency(
        [pair for pair in labels if not labels[pair]]
    )
    for a, b in must_link + sorted(
        strengths.keys() - must_link, key=lambda pair: (-strengths[pair], pair)
    ):
        if any(cannot_link[member] & clusters[b] for member in clusters[a]):
            rejected.append((a, b))
        else:
            merged = clusters[a] | clusters[b]
            clusters |= dict.fromkeys(merged, merged)
    rejected_counts = Counter(record for pair in rejected for record in pair)
    return {
        record: (min(clusters[record]), len(clusters[record]), rejected_counts[record])
        for record in ids
    }, rejected


def make_pairs_df(spark, values_by_pair, column_ddl):
    rows = [(*pair, value) for pair, value in values_by_pair.items()]
    return create_small_dataframe(
        spark, rows, f"record1_id bigint, record2_id bigint, {column_ddl}"
    )


@pytest.mark.parametrize("tables", ["sample_dir", "generated_dir"])
def test_enforce_steward_decisions_matches_sequential_reference(
    spark, request, tmp_path, tables
):
    data_dir = request.getfixturevalue(tables)
    ids = {row["record_id"] for row in read_rows(data_dir, "vendor_records")}
    all_labels = brute_force.majority_labels(read_rows(data_dir, "pair_labels"))
    labels = {pair: is_same for pair, is_same in all_labels.items() if ids >= set(pair)}
    strengths = brute_force.build_match_edges(read_rows(data_dir, "prior_results"), ids)
    expected, rejected = reference_constrained_clusters(ids, strengths, labels)

    actual = clustering.enforce_steward_decisions(
        spark, data_dir, str(tmp_path)
    ).collect()
    assert len(actual) == len(ids) and {row[0]: row[1:] for row in actual} == expected
    conflicts = sorted(
        tuple(int(row[col]) for col in PAIR_COLUMNS)
        for row in read_csv_rows(latest(tmp_path, "kept_apart"))
    )
    assert conflicts == [pair for pair in rejected if labels.get(pair)]
    assert figures(tmp_path) == {"kept_apart": len(conflicts)}


@pytest.mark.parametrize("links_per_group", [22, LINKS_PER_GROUP])
def test_dense_cannot_link_constraints_in_groups_and_parallel_passes(
    spark, links_per_group
):
    rng = random.Random(0)

    def sample_pairs(per_subgraph):
        return [
            tuple(sorted(rng.sample(range(n, n + 12), 2)))
            for n in range(0, 720, 12)
            for _ in range(per_subgraph)
        ]

    strengths = {pair: rng.choice([0.8, 0.9, 1.0]) for pair in sample_pairs(25)}
    labels = {pair: rng.random() < 0.4 for pair in sample_pairs(14)}
    expected, rejected = reference_constrained_clusters(range(720), strengths, labels)
    input_dfs = make_pairs_df(spark, strengths, "strength double"), make_pairs_df(
        spark, labels, "is_same boolean"
    )
    clusters_df, rejected_df = cluster_with_constraints(
        spark.range(720).toDF("record_id"), *input_dfs, links_per_group
    )
    assert {row[0]: row[1:] for row in clusters_df.collect()} == expected
    assert collect_by_key(rejected_df, value="is_same") == {
        pair: labels.get(pair, False) for pair in rejected
    }


@pytest.mark.parametrize("last", [11, LARGEST_ID])
def test_carry_over_ids_handles_split_merge_delete_and_insert(spark, last):
    old_entities = {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 5, 7: 7, 8: 7, last: last}
    new_clusters = {1: 1, 2: 2, 3: 2, 4: 4, 5: 4, 6: 4, 7: 7, 8: 8, 10: 10}
    result = carry_over_ids(
        create_small_dataframe(
            spark, old_entities.items(), "record_id bigint, entity_id bigint"
        ),
        create_small_dataframe(
            spark, new_clusters.items(), "record_id bigint, cluster_id bigint"
        ),
    )
    actual = collect_by_key(result.records, "record_id")
    assert {
        record: (row["inherited_id"], row["change"]) for record, row in actual.items()
    } == {
        1: (None, "moved"),
        2: (1, "kept"),
        3: (1, "kept"),
        4: (5, "moved"),
        5: (5, "kept"),
        6: (5, "kept"),
        7: (7, "kept"),
        8: (None, "moved"),
        10: (None, "inserted"),
        last: (None, "deleted"),
    }
    assert (
        len(
            {actual[record]["entity_id"] for record in (1, 8, 10)}
            - {None, *old_entities.values()}
        )
        == 3
    )
    assert result.redirects.collect() == [(4, 5)] and result.retired.collect() == [
        (last,)
    ]


@pytest.mark.parametrize("highest", [2, LARGEST_ID])
def test_later_refreshes_never_reuse_retired_ids(spark, highest):
    entities_df, issued_df = (
        create_small_dataframe(
            spark, [(1, 1), (2, highest)], "record_id bigint, entity_id bigint"
        ),
        None,
    )
    assigned_ids = [1, highest]
    for new_ids in ([], [3], [], [4]):
        clusters_df = create_small_dataframe(
            spark,
            [(n, n) for n in [1, *new_ids]],
            "record_id bigint, cluster_id bigint",
        )
        result = carry_over_ids(entities_df, clusters_df, issued_df)
        entities_df, issued_df = (
            result.records.filter("change != 'deleted'"),
            result.issued,
        )
        assigned_ids += [
            row.entity_id for row in entities_df.filter("change = 'inserted'").collect()
        ]
    assert len(assigned_ids) == 4 and sorted(assigned_ids) == sorted(
        collect_by_key(issued_df, "entity_id")
    )

"""Constrained clustering from manual labels: no cluster may contain two records labelled as a non-match.

Candidate links merge clusters in priority order, unless a cannot-link constraint separates them. In a component
with no such constraint, the order does not matter and all candidates are accepted. Otherwise, a cluster's top
candidate is safe to accept if it precedes every candidate of the clusters it conflicts with, because none of those
can have merged before it. Applying this rule in parallel passes gives the same result as sequential processing.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, coalesce, count, struct, when

from twinsift.functions.scores import PAIR_COLUMNS, ordered_pair
from twinsift.operators.clustering.components import (
    component_labels,
    connected_components,
    with_clusters,
)
from twinsift.operators.clustering.shrinking import (
    LINKS_PER_GROUP,
    shrink_components,
    solve_components,
)
from twinsift.operators.pairs import (
    filter_pairs_by_records,
    join_pair_records,
    symmetrize_pairs,
)
from twinsift.workspace import materialize


def cluster_with_constraints(
    records: DataFrame,
    links: DataFrame,
    labels: DataFrame,
    links_per_group: int = LINKS_PER_GROUP,
) -> tuple[DataFrame, DataFrame]:
    """Return the records with ``cluster_id``, ``cluster_size`` and ``refused_links``, and the rejected pairs.

    Pairs labelled ``is_same`` are processed first, then the other ``links`` by descending ``strength``, with ties
    broken by id. A rejected pair has ``is_same`` set if it was rejected despite being labelled a match.
    """
    all_links = labels.filter("is_same").selectExpr(
        *PAIR_COLUMNS, "double('-inf') AS weakness"
    )
    all_links = all_links.unionByName(
        links.selectExpr(*PAIR_COLUMNS, "0 - strength AS weakness")
    )
    priority = struct(F.min("weakness").alias("weakness"), *PAIR_COLUMNS).alias("turn")
    candidates = materialize(
        all_links.groupBy(*PAIR_COLUMNS).agg(priority), "proposals"
    )

    components = connected_components(
        _resolve_constrained_links(
            candidates,
            labels.filter("NOT is_same").select(*PAIR_COLUMNS),
            links_per_group,
        )
    )
    clustered_pairs = join_pair_records(candidates, components, ["cluster_id"], "left")
    cross_cluster_pairs = clustered_pairs.filter("(record1 = record2) IS NOT TRUE")
    rejected = materialize(
        cross_cluster_pairs.selectExpr(
            *PAIR_COLUMNS, "turn.weakness = double('-inf') AS is_same"
        ),
        "refused",
    )
    rejected_counts = (
        symmetrize_pairs(rejected)
        .groupBy("record_id")
        .agg(count("*").alias("refused_links"))
    )
    return (
        with_clusters(records, components)
        .join(rejected_counts, "record_id", "left")
        .fillna({"refused_links": 0}),
        rejected,
    )


def _resolve_constrained_links(
    candidates: DataFrame, cannot_links: DataFrame, links_per_group: int
) -> DataFrame:
    """Return pairs that form the same connected components as the accepted candidates.

    Among the unresolved links, a null ``turn`` marks a cannot-link constraint.
    """
    labels = component_labels(candidates)
    conflicts = (
        join_pair_records(cannot_links, labels, ["label"])
        .filter("record1 = record2")
        .select(*PAIR_COLUMNS, "record1.label")
    )
    conflicts = materialize(conflicts, "vetoes")
    constrained_components = materialize(
        conflicts.select("label").distinct(), "contested"
    )
    labelled = candidates.join(
        labels.withColumnRenamed("record_id", "record1_id"), "record1_id"
    )
    accepted = [
        labelled.join(constrained_components, "label", "left_anti").select(
            *PAIR_COLUMNS
        )
    ]

    def merge_safe_links(unresolved_links: DataFrame) -> DataFrame:
        merges = component_labels(_select_safe_links(unresolved_links))
        accepted.append(merges.toDF(*PAIR_COLUMNS))
        return _contract_unresolved_links(unresolved_links, merges)

    unresolved_links = labelled.join(
        constrained_components, "label", "left_semi"
    ).unionByName(conflicts, allowMissingColumns=True)
    remaining = shrink_components(
        materialize(unresolved_links.drop("label"), "open"),
        merge_safe_links,
        links_per_group,
    )
    accepted.append(
        solve_components(
            remaining, [asc_nulls_first("turn")], _merge_in_order, cannot_links.schema
        )
    )
    return reduce(DataFrame.unionByName, accepted)


def _select_safe_links(unresolved_links: DataFrame) -> DataFrame:
    """Select each cluster's top candidate link if it precedes those of all conflicting clusters."""
    symmetric_links = symmetrize_pairs(unresolved_links)
    top_candidate = F.min(struct("turn", *PAIR_COLUMNS)).alias("first")
    top_candidates = materialize(
        symmetric_links.filter("turn IS NOT NULL")
        .groupBy("record_id")
        .agg(top_candidate),
        "firsts",
    )
    conflicts = symmetric_links.filter("turn IS NULL").join(
        top_candidates.toDF("partner_id", "rival"), "partner_id"
    )
    earliest_conflicts = conflicts.groupBy("record_id").agg(
        F.min("rival").alias("rival")
    )
    safe_links = top_candidates.join(earliest_conflicts, "record_id", "left").filter(
        "rival IS NULL OR first < rival"
    )
    return safe_links.select("first.record1_id", "first.record2_id")


def _contract_unresolved_links(
    unresolved_links: DataFrame, merges: DataFrame
) -> DataFrame:
    """Keep one link per pair of merged clusters: a cannot-link constraint if present, otherwise the top candidate."""
    for id_column in PAIR_COLUMNS:
        joined = unresolved_links.join(
            merges.withColumnRenamed("record_id", id_column), id_column, "left"
        )
        unresolved_links = joined.withColumn(
            id_column, coalesce("label", id_column)
        ).drop("label")
    priority = when(count("turn") == count("*"), F.min("turn")).alias("turn")
    contracted = materialize(
        unresolved_links.filter("record1_id != record2_id")
        .groupBy(*ordered_pair())
        .agg(priority),
        "between",
    )

    # A constraint can be dropped once either of its clusters has no candidate links left.
    candidates = contracted.filter("turn IS NOT NULL")
    cannot_links = contracted.filter("turn IS NULL")
    active_clusters = materialize(
        symmetrize_pairs(candidates).select("record_id").distinct(), "active"
    )
    return candidates.unionByName(
        filter_pairs_by_records(cannot_links, active_clusters)
    )


def _merge_in_order(links: Iterator) -> Iterator[tuple]:
    """Yield the accepted links of one component. Cannot-link constraints must come first in ``links``."""
    parents, conflicts = {}, defaultdict(set)

    def find_root(node: object) -> object:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    for link in links:
        small, large = sorted(
            [find_root(link.record1_id), find_root(link.record2_id)],
            key=lambda node: len(conflicts[node]),
        )
        if link.turn is None:
            conflicts[small].add(large)
            conflicts[large].add(small)
        elif small != large and small not in conflicts[large]:
            parents[small] = large
            for conflicting_root in conflicts.pop(small):
                conflicts[conflicting_root].remove(small)
                conflicts[conflicting_root].add(large)
                conflicts[large].add(conflicting_root)
            yield link.record1_id, link.record2_id

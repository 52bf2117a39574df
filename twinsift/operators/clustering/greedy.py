"""Non-transitive clustering: one-to-one matching and star clustering.

Both are defined by a sequential greedy order. A choice that ranks first among its neighbours is independent of
all others, so each pass makes all such choices in parallel with the same result (Blelloch et al. 2012).
"""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, desc, expr

from twinsift.functions.scores import PAIR_COLUMNS
from twinsift.operators.clustering.shrinking import (
    LINKS_PER_GROUP,
    shrink_components,
    solve_components,
)
from twinsift.operators.joins.skew import with_group_aggregates
from twinsift.operators.pairs import join_pair_records, symmetrize_pairs
from twinsift.workspace import materialize


def match_one_to_one(
    links: DataFrame, links_per_group: int = LINKS_PER_GROUP
) -> DataFrame:
    """Greedily select links by descending ``strength``, then by id, skipping any with an already matched record."""
    matches: list[DataFrame] = []

    def match_mutual_best(unresolved_links: DataFrame) -> DataFrame:
        best_link = expr(
            "min(struct(-strength AS weakness, record1_id, record2_id, strength)) AS link"
        )
        best_links = (
            symmetrize_pairs(unresolved_links).groupBy("record_id").agg(best_link)
        )
        mutual_best = (
            best_links.groupBy("link")
            .count()
            .filter("count = 2")
            .select("link.*")
            .drop("weakness")
        )
        matches.append(materialize(mutual_best, "chosen"))
        return _drop_incident_links(unresolved_links, symmetrize_pairs(matches[-1]))

    remaining = shrink_components(
        links.select(*PAIR_COLUMNS, "strength"), match_mutual_best, links_per_group
    )
    matches.append(
        solve_components(
            remaining,
            [desc("strength"), *PAIR_COLUMNS],
            _match_in_order,
            matches[0].schema,
        )
    )
    return reduce(DataFrame.unionByName, matches)


def stars(
    records: DataFrame, links: DataFrame, links_per_group: int = LINKS_PER_GROUP
) -> DataFrame:
    """Assign each record to a star cluster, with its ``representative_id``, link ``strength`` and ``cluster_size``.

    Records are processed by descending degree. A record becomes a representative unless it is linked to an earlier
    representative; every other record is assigned to the representative to which its link is strongest.
    """
    non_representatives = _find_non_representatives(
        links, links_per_group
    ).withColumnRenamed("record_id", "partner_id")
    representative_links = symmetrize_pairs(links).join(
        non_representatives, "partner_id", "left_anti"
    )
    best_links = representative_links.groupBy("record_id").agg(
        expr("min(struct(-strength, partner_id, strength)) AS best")
    )
    assignments = records.join(best_links, "record_id", "left").selectExpr(
        "record_id",
        "coalesce(best.partner_id, record_id) AS representative_id",
        "best.strength",
    )
    assignments = materialize(assignments, "stars")
    with_sizes = with_group_aggregates(
        assignments, ["representative_id"], count("*").alias("cluster_size")
    )
    return with_sizes.select(*assignments.columns, "cluster_size")


def _find_non_representatives(links: DataFrame, links_per_group: int) -> DataFrame:
    """Return the ``record_id`` of every record that is not a representative."""
    degrees = (
        symmetrize_pairs(links).groupBy("record_id").agg((-count("*")).alias("order"))
    )
    ranked = join_pair_records(
        links, materialize(degrees, "degrees"), ["order", "record_id"]
    )
    arcs_by_rank = ranked.selectExpr(
        "least(record1, record2).order AS order",
        "least(record1, record2).record_id AS record1_id",
        "greatest(record1, record2).record_id AS record2_id",
    )
    non_representatives: list[DataFrame] = []

    def resolve_source_nodes(arcs: DataFrame) -> DataFrame:
        destination_nodes = arcs.selectExpr("record2_id AS record1_id").distinct()
        representative_arcs = arcs.join(
            materialize(destination_nodes, "rivalled"), "record1_id", "left_anti"
        )
        non_representatives.append(
            materialize(
                representative_arcs.selectExpr("record2_id AS record_id").distinct(),
                "followers",
            )
        )
        return _drop_incident_links(arcs, non_representatives[-1])

    remaining = shrink_components(
        materialize(arcs_by_rank, "arcs"), resolve_source_nodes, links_per_group
    )
    non_representatives.append(
        solve_components(
            remaining,
            ["order", "record1_id"],
            _non_representatives_in_order,
            non_representatives[0].schema,
        )
    )
    return reduce(DataFrame.unionByName, non_representatives)


def _drop_incident_links(links: DataFrame, records: DataFrame) -> DataFrame:
    for id_column in PAIR_COLUMNS:
        links = links.join(
            records.select(col("record_id").alias(id_column)), id_column, "left_anti"
        )
    return links


def _match_in_order(links: Iterator) -> Iterator[tuple]:
    matched_ids = set()
    for link in links:
        pair = (link.record1_id, link.record2_id)
        if matched_ids.isdisjoint(pair):
            matched_ids.update(pair)
            yield *pair, link.strength


def _non_representatives_in_order(arcs: Iterator) -> list[tuple]:
    non_representatives = set()
    for arc in arcs:
        if arc.record1_id not in non_representatives:
            non_representatives.add(arc.record2_id)
    return [(record_id,) for record_id in non_representatives]

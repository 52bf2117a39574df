"""Explain cluster membership by the shortest path of matches to the cluster's root record."""

from collections.abc import Iterator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, min_by

from twinsift.functions.scores import PAIR_COLUMNS
from twinsift.operators.clustering.shrinking import (
    LINKS_PER_GROUP,
    shrink_components,
    solve_components,
)
from twinsift.operators.pairs import symmetrize_pairs
from twinsift.workspace import materialize


def shortest_paths(
    components: DataFrame, links: DataFrame, links_per_group: int = LINKS_PER_GROUP
) -> DataFrame:
    """Return each clustered record's ``hops`` to its ``cluster_id``, and the next hop (``via_id``, ``via_strength``).

    Runs a multi-source breadth-first search from all cluster roots. Ties for the next hop go to the smallest id.
    """
    steps = symmetrize_pairs(links).selectExpr(
        *PAIR_COLUMNS, "record_id", "partner_id AS via_id", "strength AS via_strength"
    )
    roots = components.filter("record_id = cluster_id").selectExpr(
        "record_id",
        "if(false, record_id, NULL) AS via_id",
        "double(NULL) AS via_strength",
        "0 AS hops",
    )
    levels = [roots]

    def expand_frontier(pending_steps: DataFrame) -> DataFrame:
        frontier_steps = pending_steps.join(
            levels[-1].selectExpr("record_id AS via_id"), "via_id", "left_semi"
        )
        next_frontier = frontier_steps.groupBy("record_id").agg(
            F.min("via_id").alias("via_id"),
            min_by("via_strength", "via_id").alias("via_strength"),
        )
        levels.append(
            materialize(next_frontier.withColumn("hops", lit(len(levels))), "level")
        )
        return pending_steps.join(levels[-1], "record_id", "left_anti")

    remaining = shrink_components(
        steps.join(roots, "record_id", "left_anti"), expand_frontier, links_per_group
    )
    levels.append(solve_components(remaining, [], _breadth_first_search, roots.schema))
    paths = reduce(DataFrame.unionByName, levels).join(components, "record_id")
    return paths.select("record_id", "cluster_id", "hops", "via_id", "via_strength")


def _breadth_first_search(steps: Iterator) -> Iterator[tuple]:
    """Resume the search from nodes with no incoming edges, which the distributed passes have already visited."""
    adjacency, unvisited = {}, set()
    for step in steps:
        adjacency.setdefault(step.via_id, []).append(step)
        unvisited.add(step.record_id)
    frontier, depth = adjacency.keys() - unvisited, 1
    while frontier:
        next_frontier = set()
        for step in (
            step for node in sorted(frontier) for step in adjacency.get(node, ())
        ):
            if step.record_id in unvisited:
                unvisited.remove(step.record_id)
                next_frontier.add(step.record_id)
                yield step.record_id, step.via_id, step.via_strength, step.passes + depth
        frontier, depth = next_frontier, depth + 1

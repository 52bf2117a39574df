"""Deduplicate a raw master table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, when

from twinsift.functions.evaluation import named
from twinsift.operators.cleaning import normalize_match_columns, require_unique_ids
from twinsift.operators.clustering.components import connected_components
from twinsift.operators.clustering.linkage import find_spanning_links
from twinsift.operators.clustering.survivors import canonical_records
from twinsift.operators.ensemble import final_pairs, merge_scores
from twinsift.operators.joins.skew import salted_lookup
from twinsift.operators.matchers.equality import with_exact_duplicate_groups
from twinsift.operators.matchers.fuzzy import fuzzy_comparison, fuzzy_measures
from twinsift.operators.matchers.registry import (
    get_active_matchers,
    get_reported_score_types,
    run_matchers,
)
from twinsift.plans.steps import clean_for_matching, count_by
from twinsift.session import run_concurrently, repartition_if_needed
from twinsift.settings import EnsembleSettings, MatchSettings
from twinsift.sources.outputs import Outputs
from twinsift.workspace import materialize

STATUSES = ("survivor", "duplicate", "unmatchable")


def deduplicate(
    records: DataFrame,
    columns: Sequence[str],
    matching: MatchSettings,
    ensemble: EnsembleSettings,
    outputs: Outputs,
) -> DataFrame:
    """Write ``master`` with one raw record per cluster and return the ``id_map`` from original to canonical ids.

    The survivor of each cluster is the record with the most populated ``columns``. Records dropped during
    cleaning are marked "unmatchable" and remain in the master as singleton clusters.
    """
    require_unique_ids(records)
    clustered = materialize(
        with_entity_clusters(records, matching, ensemble), "clustered"
    )
    survivors = canonical_records(clustered, columns).select(
        "cluster_id", "cluster_size", "canonical_id"
    )
    survivors = materialize(survivors, "survivors")

    status = (
        when(~col("matchable"), "unmatchable")
        .when(col("record_id") == col("canonical_id"), "survivor")
        .otherwise("duplicate")
    )
    members = salted_lookup(
        clustered.select("record_id", "cluster_id", "matchable"),
        survivors,
        ["cluster_id"],
    )
    members_with_status = members.select(
        "record_id", *survivors.columns, status.alias("status")
    )
    master = records.join(
        survivors.selectExpr("canonical_id AS record_id"), "record_id", "left_semi"
    )
    id_map, _ = run_concurrently(
        outputs.spark,
        lambda: outputs.table(members_with_status, "id_map"),
        lambda: outputs.table(master, "master"),
    )
    outputs.report(**count_by(id_map, "status", STATUSES))
    return id_map


def with_entity_clusters(
    records: DataFrame, matching: MatchSettings, ensemble: EnsembleSettings
) -> DataFrame:
    """Add the ``cluster_id`` and ``matchable`` columns.

    Records with identical match fields are the same entity and have the same matches, so only the first
    of each group is passed to the matchers. Exact duplicates therefore add no matching cost.
    """
    match_columns = [field.name for field in matching.fields]
    cleaned = normalize_match_columns(
        clean_for_matching(records, matching), match_columns
    )
    grouped = materialize(with_exact_duplicate_groups(cleaned, match_columns), "copies")
    links = materialize(
        _find_cluster_links(
            repartition_if_needed(grouped.filter("record_id = kept_id"), "record_id"),
            matching,
            ensemble,
        ),
        "links",
    )
    clusters = connected_components(links).selectExpr(
        "record_id AS kept_id", "cluster_id"
    )

    cluster_assignments = salted_lookup(
        grouped.select("record_id", "kept_id"), clusters, ["kept_id"], "left"
    )
    return records.join(cluster_assignments, "record_id", "left").select(
        *map(named, records.columns),
        coalesce("cluster_id", "kept_id", "record_id").alias("cluster_id"),
        isnotnull("kept_id").alias("matchable"),
    )


def _find_cluster_links(
    records: DataFrame, matching: MatchSettings, ensemble: EnsembleSettings
) -> DataFrame:
    """Return matched pairs, or only spanning links if blocking is enabled and any fuzzy score implies a match."""
    if matching.blocking_rules and _any_fuzzy_score_implies_match(matching, ensemble):
        return find_spanning_links(
            records,
            matching.blocking_rules,
            fuzzy_comparison(matching),
            fuzzy_measures(matching),
        )
    scores = run_matchers(records, matching).scores
    return final_pairs(
        merge_scores(scores, get_reported_score_types(matching)), ensemble
    ).filter("is_match")


def _any_fuzzy_score_implies_match(
    matching: MatchSettings, ensemble: EnsembleSettings
) -> bool:
    """Return whether the final score is a mean of fuzzy scores that each already meet the ensemble threshold."""
    if (
        get_active_matchers(matching) != ["fuzzy"]
        or matching.per_field_thresholds
        or matching.scope
    ):
        return False
    weights = ensemble.weights()
    all_weighted = all(
        weights.get(measure.score_type, 0) > 0 for measure in fuzzy_measures(matching)
    )
    return (
        ensemble.method == "simple"
        and all_weighted
        and round(fuzzy_comparison(matching).cut, 4) >= ensemble.threshold
    )

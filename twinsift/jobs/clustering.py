"""Jobs that cluster the prior run's matched pairs into entities."""

from pyspark.sql import DataFrame, SparkSession

from twinsift.functions.scores import PAIR_COLUMNS
from twinsift.jobs.inputs import compute_default_decisions, load_raw_replies
from twinsift.operators import review
from twinsift.operators.clustering import (
    audits,
    components,
    constrained,
    greedy,
    paths,
    survivors,
)
from twinsift.operators.labels import majority_labels
from twinsift.operators.pairs import (
    filter_pairs_by_records,
    parse_pair_decisions,
    deduplicate_links,
)
from twinsift.session import run_concurrently
from twinsift.settings import VENDOR_COLUMNS, ReviewBands
from twinsift.sources.outputs import Outputs, publishing
from twinsift.sources.tables import read_table
from twinsift.workspace import materialize


@publishing
def cluster_matched_records(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Assign a cluster ID to each connected component of the vendor match graph and write the assignments."""
    vendors_df, edges_df = _load_match_graph(spark, data_dir)
    clusters_df = components.cluster_records(vendors_df.select("record_id"), edges_df)
    return outputs.table(clusters_df, "clusters")


@publishing
def select_canonical_records(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Select and write the most complete vendor record in each cluster."""
    canonical_df = survivors.canonical_records(
        components.cluster_records(*_load_match_graph(spark, data_dir)), VENDOR_COLUMNS
    )
    return outputs.table(canonical_df, "canonical_records")


@publishing
def merge_golden_records(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Build and write one golden record per cluster from each field's most frequent value."""
    golden_df = survivors.golden_records(
        components.cluster_records(*_load_match_graph(spark, data_dir)), VENDOR_COLUMNS
    )
    return outputs.table(golden_df, "golden_records")


def flag_low_confidence_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag clusters with low edge density or a low mean match score."""
    _, edges_df = _load_match_graph(spark, data_dir)
    return audits.cluster_confidence(
        components.connected_components(edges_df), edges_df
    )


def cluster_threshold_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster at score thresholds of 75%, 85% and 95%, so that users can choose how aggressively to merge."""
    vendors_df, edges_df = _load_match_graph(spark, data_dir)
    return components.clusters_by_threshold(
        vendors_df.select("record_id"), edges_df, [75, 85, 95]
    )


def cluster_level_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the clusters at each threshold against the labels to show how transitive merges affect accuracy."""
    labels_df = majority_labels(read_table(spark, data_dir, "pair_labels"))
    return audits.cluster_accuracy(
        cluster_threshold_levels(spark, data_dir), labels_df, ["threshold_pct"]
    )


def contradicted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label conflicts: pairs labelled as non-matches that are transitively connected by match labels."""
    labels_df = majority_labels(read_table(spark, data_dir, "pair_labels"))
    components_df = components.connected_components(labels_df.filter("is_same"))
    return audits.pairs_inside_clusters(
        labels_df.filter("NOT is_same").select(*PAIR_COLUMNS), components_df
    )


def explain_cluster_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain each vendor's cluster membership with the shortest match path to the cluster's root record."""
    _, edges_df = _load_match_graph(spark, data_dir)
    return paths.shortest_paths(components.connected_components(edges_df), edges_df)


def star_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build star clusters, in which every vendor is either the representative or matched directly to it."""
    return greedy.stars(*_load_match_graph(spark, data_dir))


def one_to_one_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily match each vendor to at most one other, in descending score order."""
    _, edges_df = _load_match_graph(spark, data_dir)
    return greedy.match_one_to_one(edges_df)


@publishing
def cluster_reviewed_pairs(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Cluster on automatic and confirmed matches only, and write the rejected pairs that still share a cluster."""
    ids_df = read_table(spark, data_dir, "vendor_records").select("record_id")
    pairs_df = filter_pairs_by_records(
        deduplicate_links(
            parse_pair_decisions(read_table(spark, data_dir, "prior_results"))
        ),
        ids_df,
    )
    banded_df = review.with_bands(
        pairs_df.withColumnRenamed("strength", "final_score"), ReviewBands()
    )
    verdicts_df = review.get_valid_pair_verdicts(load_raw_replies(spark, data_dir))
    adjudicated_df = materialize(
        review.adjudicate(banded_df, verdicts_df, PAIR_COLUMNS).drop("llm_explanation"),
        "judged",
    )

    components_df = components.connected_components(
        adjudicated_df.filter("band = 'auto_match' OR llm_verdict = 'match'")
    )
    conflicts_df = audits.pairs_inside_clusters(
        adjudicated_df.filter("llm_verdict = 'no_match'"), components_df
    )
    conflicts_df = outputs.table(conflicts_df, "conflicting_pairs")
    return audits.with_conflict_counts(
        components.with_clusters(ids_df, components_df), conflicts_df
    )


@publishing
def enforce_steward_decisions(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Cluster vendors with data steward labels overriding the matchers, and write the assignments.

    Pairs that were labelled as matches but could not be merged are written to ``kept_apart``.
    """
    vendors_df, edges_df = _load_match_graph(spark, data_dir)
    labels_df = materialize(
        filter_pairs_by_records(
            majority_labels(read_table(spark, data_dir, "pair_labels")), vendors_df
        ),
        "labels",
    )
    clusters_df, rejected_df = constrained.cluster_with_constraints(
        vendors_df.select("record_id"), edges_df, labels_df
    )
    outputs.report(
        kept_apart=outputs.csv(
            rejected_df.filter("is_same").select(*PAIR_COLUMNS), "kept_apart"
        )
    )
    return outputs.table(clusters_df, "clusters")


def cluster_changes_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cluster merges and splits between the prior run and the new scores."""
    vendors_df, prior_edges_df = _load_match_graph(spark, data_dir)
    prior_clusters_df, new_clusters_df = run_concurrently(
        spark,
        lambda: components.cluster_records(vendors_df, prior_edges_df),
        lambda: components.cluster_records(
            vendors_df,
            components.match_links(
                compute_default_decisions(spark, data_dir), vendors_df
            ),
        ),
    )
    return audits.cluster_changes(prior_clusters_df, new_clusters_df)


def _load_match_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the raw vendor records and the prior run's match edges between them."""
    vendors_df = read_table(spark, data_dir, "vendor_records")
    return vendors_df, components.match_links(
        read_table(spark, data_dir, "prior_results"), vendors_df
    )

"""Find connected components of the match graph by randomised contraction (Bögeholz et al. 2020)."""

from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, explode, expr, lit

from twinsift.functions.scores import PAIR_COLUMNS, ordered_pair
from twinsift.operators.clustering.union_find import UnionFind
from twinsift.operators.joins.skew import with_group_aggregates
from twinsift.operators.pairs import (
    filter_pairs_by_records,
    matched_pairs,
    deduplicate_links,
)
from twinsift.workspace import materialize


def match_links(pairs: DataFrame, records: DataFrame) -> DataFrame:
    """Materialize the deduplicated matches with their ``strength``, excluding self-pairs and unknown records."""
    return materialize(
        filter_pairs_by_records(deduplicate_links(matched_pairs(pairs)), records),
        "links",
    )


def connected_components(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return each linked ``record_id`` with its ``cluster_id`` (the component's minimum id) and ``cluster_size``."""
    aggregates = [
        F.min("record_id").alias("cluster_id"),
        F.count("*").alias("cluster_size"),
    ]
    members = with_group_aggregates(
        component_labels(links, scope), [*scope, "label"], *aggregates
    )
    return materialize(members.drop("label"), "clusters")


def component_labels(links: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Materialize each linked ``record_id`` with a ``label``, the id of an arbitrary member of its component.

    Each iteration merges every node into the lowest-hash node among itself and its neighbours. This shrinks the
    graph by a constant factor regardless of its diameter. Each scope is treated as a separate graph.
    """
    edges = links.select(*scope, *PAIR_COLUMNS)
    merges = []
    for seed in count():
        stars = materialize(_contract_to_stars(edges, scope, seed), "stars")
        observation = Observation()
        targets = stars.groupBy(*scope, col("record2_id").alias("record_id")).agg(
            expr(f"min_by(record1_id, xxhash64(record1_id, {seed})) AS target"),
            expr("min(record1_id) != max(record1_id) AS joins_stars"),
        )
        observed = targets.observe(observation, count_if("joins_stars").alias("open"))
        merges.append(materialize(observed.drop("joins_stars"), "merges"))
        if not observation.get["open"]:
            return materialize(_propagate_labels(merges, scope), "members")
        edges = _contract_edges(stars, merges[-1], scope)


def with_clusters(
    records: DataFrame, components: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Add ``cluster_id`` and ``cluster_size`` to every record. Unlinked records become singleton clusters."""
    joined = records.join(components, ["record_id", *scope], "left")
    return joined.withColumn("cluster_id", coalesce("cluster_id", "record_id")).fillna(
        {"cluster_size": 1}
    )


def cluster_records(records: DataFrame, links: DataFrame) -> DataFrame:
    """Assign every record to a cluster using the connected components of ``links``."""
    return with_clusters(records, connected_components(links))


def clusters_by_threshold(
    records: DataFrame, links: DataFrame, threshold_pcts: Sequence[int]
) -> DataFrame:
    """Cluster the records at each link strength threshold (``threshold_pct``) in a single run."""
    threshold = explode(lit(list(threshold_pcts))).alias("threshold_pct")
    filtered_links = links.select("*", threshold).where(
        "strength >= threshold_pct / 100"
    )
    components = connected_components(filtered_links, ["threshold_pct"])
    return with_clusters(records.select("*", threshold), components, ["threshold_pct"])


def _contract_to_stars(edges: DataFrame, scope: Sequence[str], seed: int) -> DataFrame:
    """Pre-aggregate edges per batch: link each node (``record2_id``) to the lowest-hash node of its local component."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = [*scope, "record2_id", "hash"]
            endpoints = pa.concat_batches(
                [
                    batch.select(
                        [*scope, id_column, f"{id_column}_hash"]
                    ).rename_columns(names)
                    for id_column in PAIR_COLUMNS
                ]
            )
            # Index the nodes in hash order, so that the root of each set is its lowest-hash node.
            node_indices = (
                endpoints.to_pandas()
                .groupby(names[::-1], dropna=False)
                .ngroup()
                .to_numpy()
            )
            union_find = UnionFind(node_indices.max() + 1)
            union_find.unite(*np.split(node_indices, 2))
            nodes = endpoints.take(
                np.unique(node_indices, return_index=True)[1]
            ).drop_columns("hash")
            yield nodes.add_column(
                len(scope), "record1_id", nodes["record2_id"].take(union_find.root)
            )

    hashed = edges.withColumns(
        {
            f"{id_column}_hash": expr(f"xxhash64({id_column}, {seed})")
            for id_column in PAIR_COLUMNS
        }
    )
    return hashed.mapInArrow(contract_batches, edges.schema.toNullable())


def _contract_edges(
    edges: DataFrame, targets: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Map edge endpoints to their merge targets, dropping self-loops and duplicates.

    Both join inputs are materialized, so adaptive query execution can split the skewed partitions of hub nodes.
    """
    for id_column in PAIR_COLUMNS:
        lookup = targets.withColumnRenamed("record_id", id_column)
        edges = (
            edges.join(lookup, [*scope, id_column])
            .withColumn(id_column, col("target"))
            .drop("target")
        )
    return (
        edges.where("record1_id != record2_id")
        .select(*scope, *ordered_pair())
        .distinct()
    )


def _propagate_labels(merges: Sequence[DataFrame], scope: Sequence[str]) -> DataFrame:
    """Assign each original node its final merge target as ``label``."""
    labels = merges[-1].withColumnRenamed("target", "label")
    for targets in reversed(merges[:-1]):
        joined = targets.join(
            labels.withColumnRenamed("record_id", "target"), [*scope, "target"], "left"
        )
        labels = joined.selectExpr(
            *scope, "record_id", "coalesce(label, target) AS label"
        )
    return labels

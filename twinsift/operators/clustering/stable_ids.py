"""Keep published entity ids stable when records are reclustered."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnull, when

from twinsift.operators.ordering import get_top_n_per_group, with_row_number
from twinsift.workspace import materialize

LARGEST_ID = 2**63 - 1


@dataclass(frozen=True)
class EntityIdMapping:
    """Entity id changes after reclustering, per record and per old id.

    ``records`` has ``record_id``, ``old_entity_id``, ``cluster_id``, ``inherited_id``, ``entity_id`` and
    ``change``. ``redirects`` maps each merged ``old_entity_id`` to the surviving ``entity_id``, and
    ``retired`` lists the old ids with no remaining records. ``issued`` has every ``entity_id`` ever assigned.
    """

    records: DataFrame
    redirects: DataFrame
    retired: DataFrame
    issued: DataFrame


def carry_over_ids(
    entities: DataFrame, clusters: DataFrame, issued: DataFrame | None = None
) -> EntityIdMapping:
    """Map new ``clusters`` (``record_id``, ``cluster_id``) to old ``entities`` (``record_id``, ``entity_id``).

    An entity's successor is the cluster with the most of its records. A cluster inherits the id of its predecessor
    with the largest overlap, or gets an unused id if it has none. Ties go to the smaller id. Pass the
    ``issued`` ids from the previous refresh so that retired or merged ids are never reused.
    """
    previous = entities.selectExpr("record_id", "entity_id AS old_entity_id")
    records = materialize(
        previous.join(clusters.select("record_id", "cluster_id"), "record_id", "full"),
        "records",
    )
    overlaps = records.dropna().groupBy("old_entity_id", "cluster_id").count()
    successors = materialize(
        get_top_n_per_group(
            overlaps, ["old_entity_id"], [desc("count"), "cluster_id"], 1, "rank"
        ),
        "heirs",
    )
    inherited = get_top_n_per_group(
        successors, ["cluster_id"], [desc("count"), "old_entity_id"], 1, "rank"
    )

    old_ids = materialize(previous.select("old_entity_id").distinct(), "ids")
    used_ids = (
        old_ids
        if issued is None
        else materialize(old_ids.union(issued.select("entity_id")).distinct(), "taken")
    )
    new_clusters = (
        clusters.select("cluster_id")
        .distinct()
        .join(inherited, "cluster_id", "left_anti")
    )
    id_map = inherited.selectExpr(
        "cluster_id", "old_entity_id AS inherited_id", "old_entity_id AS entity_id"
    )
    id_map = materialize(
        id_map.unionByName(
            _assign_unused_ids(new_clusters, used_ids), allowMissingColumns=True
        ),
        "named",
    )

    change = (
        when(isnull("old_entity_id"), "inserted")
        .when(isnull("cluster_id"), "deleted")
        .when(col("entity_id") == col("old_entity_id"), "kept")
        .otherwise("moved")
    )
    mapped = records.join(id_map, "cluster_id", "left")
    merged = successors.join(id_map, "cluster_id").filter("entity_id != old_entity_id")
    return EntityIdMapping(
        records=mapped.select(
            *records.columns, "inherited_id", "entity_id", change.alias("change")
        ),
        redirects=merged.select("old_entity_id", "entity_id"),
        retired=old_ids.join(successors, "old_entity_id", "left_anti"),
        issued=id_map.filter("inherited_id IS NULL")
        .select("entity_id")
        .union(used_ids),
    )


def _assign_unused_ids(new_clusters: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Assign sequential ids after the highest used id or, if that would overflow, fill the gaps starting at 0."""
    numbered = with_row_number(new_clusters, ["cluster_id"], "place")
    num_new, (max_id, num_used) = (
        numbered.count(),
        used_ids.agg(F.max("old_entity_id"), count("*")).first(),
    )
    if (max_id or 0) + num_new <= LARGEST_ID:
        return numbered.select(
            "cluster_id", (col("place") + (max_id or 0)).alias("entity_id")
        )
    free_ids = (
        numbered.sparkSession.range(num_new + num_used)
        .toDF("old_entity_id")
        .subtract(used_ids)
        .toDF("entity_id")
    )
    return numbered.join(
        with_row_number(free_ids, ["entity_id"], "place"), "place"
    ).drop("place")

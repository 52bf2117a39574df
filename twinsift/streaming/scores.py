"""Streaming jobs that consume matcher scores."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    lit,
    nanvl,
    pmod,
    size,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from twinsift.functions.scores import (
    PAIR_COLUMNS,
    ordered_pair,
    round_score,
    nan_to_null,
)
from twinsift.operators.clustering.components import connected_components
from twinsift.operators.ensemble import max_score_aggregates, apply_ensemble
from twinsift.operators.joins.skew import with_group_aggregates
from twinsift.operators.pairs import symmetrize_pairs
from twinsift.settings import EnsembleSettings
from twinsift.streaming.copies import deduplicate_stream
from twinsift.streaming.runner import StreamJob
from twinsift.workspace import materialize

MICROSECONDS_PER_HOUR = 3_600_000_000


class EnsembleScores(StreamJob):
    """Maintains each pair's final score and match decision; a batch upserts only the pairs it has scores for."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, settings: EnsembleSettings):
        super().__init__(spark, folder)
        self.settings = settings
        self.pairs = self.table("pairs", PAIR_COLUMNS)

    def transform(self, scores: DataFrame) -> DataFrame:
        scored_types = collect_set(
            when(nan_to_null("score").isNotNull(), col("score_type"))
        )
        pair_scores = scores.groupBy(*ordered_pair()).agg(
            *max_score_aggregates(),
            size(scored_types).alias("score_types"),
            F.max("scored_at").alias("last_scored_at"),
        )
        final_score = round_score("final_score").alias("final_score")
        return apply_ensemble(pair_scores, self.settings).select(
            *PAIR_COLUMNS, final_score, "is_match", "score_types", "last_scored_at"
        )

    def write_batch(self, batch: DataFrame, version: int) -> None:
        self.pairs.add(batch, version)

    def result(self) -> DataFrame:
        return self.pairs.read()


class MatcherHourly(StreamJob):
    """Counts total, null or NaN, and accepted scores per score type and UTC hour, after deduplicating rows."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, accept_from: float):
        super().__init__(spark, folder)
        self.accept_from = accept_from
        self.hours = self.table("hours", ["hour_start", "score_type"])

    def transform(self, scores: DataFrame) -> DataFrame:
        # State keys are compared as bytes, so normalize NaN and signed zero.
        deduplicated = deduplicate_stream(
            scores.withColumn("score", nanvl(col("score") + 0.0, lit(float("nan"))))
        )
        micros = unix_micros("scored_at")
        score = nan_to_null("score")
        hour_start = timestamp_micros(micros - pmod(micros, lit(MICROSECONDS_PER_HOUR)))
        return deduplicated.groupBy(hour_start.alias("hour_start"), "score_type").agg(
            count("*").alias("reported"),
            count_if(score.isNull()).alias("unusable"),
            count_if(score >= self.accept_from).alias("accepted"),
            avg(score).alias("mean_score"),
        )

    def write_batch(self, batch: DataFrame, version: int) -> None:
        self.hours.add(batch, version)

    def result(self) -> DataFrame:
        return self.hours.read()


class ClusterUpdates(StreamJob):
    """Updates clusters incrementally as links arrive, without rereading earlier links or cluster members.

    A record's initial label (``home``) is the minimum id among itself and its neighbors in the first batch that links
    it. The label never changes, so it is held in keyed state and written to ``members`` once. It is also the cluster id
    unless ``merges`` remaps it. Clusters only merge, so the minimum id stored for a label is the current one. A batch
    finds connected components over the links between its labels, and a merge rewrites the affected labels but not their
    records. ``merges`` is compacted to one row per label, so scan size does not grow with repeated remapping.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str, link_from: float):
        super().__init__(spark, folder)
        self.link_from = link_from
        self.members = self.table("members")
        self.merges = self.table("merges", ["home"])

    def transform(self, scores: DataFrame) -> DataFrame:
        matches = scores.filter(nan_to_null("score") >= self.link_from).filter(
            "record1_id != record2_id"
        )
        links = matches.select(*ordered_pair())
        candidate_labels = symmetrize_pairs(links).selectExpr(
            "record_id", "record1_id AS home"
        )
        batch_labels = candidate_labels.mapInArrow(
            _min_labels_per_batch,
            candidate_labels.withColumn("batch", lit(0).cast("bigint")).schema,
        )
        state = batch_labels.groupBy("record_id").agg(
            F.min(struct("batch", "home")).alias("earliest"),
            F.max("batch").alias("latest"),
        )
        labels = state.selectExpr(
            "record_id", "earliest.home", "earliest.batch = latest AS is_new"
        )
        return labels.unionByName(links, allowMissingColumns=True)

    def write_batch(self, batch: DataFrame, version: int) -> None:
        labels = batch.filter("home IS NOT NULL").select("record_id", "home")
        label_links = _relabel_links(
            batch.filter("home IS NULL").select(*PAIR_COLUMNS), labels
        )
        # Commit merges first, so a member is never visible before the merges of its label.
        self.merges.add(self._merges(materialize(label_links, "bridges")), version)
        self.members.add(batch.filter("is_new").select("record_id", "home"), version)

    def _merges(self, label_links: DataFrame) -> DataFrame:
        """Return the ``home`` and new ``cluster_id`` of every label that ``label_links`` remaps."""

        def find_merged_labels(links: DataFrame) -> DataFrame:
            reassigned = connected_components(links).filter("record_id != cluster_id")
            return reassigned.selectExpr("record_id AS home", "cluster_id")

        if not self.merges.next_version:
            return find_merged_labels(label_links)
        previous_merges = self.merges.read_with_replaced()
        affected = previous_merges.join(
            symmetrize_pairs(label_links).selectExpr("record_id AS home"),
            "home",
            "left_semi",
        )
        new_merges = find_merged_labels(
            _relabel_links(
                label_links,
                materialize(
                    affected.groupBy("home").agg(F.min("cluster_id")), "current"
                ),
            )
        )
        transitive_merges = previous_merges.join(
            new_merges.toDF("cluster_id", "new_id"), "cluster_id"
        )
        return new_merges.union(transitive_merges.select("home", "new_id"))

    def result(self) -> DataFrame:
        current_merges = materialize(
            self.merges.read().withColumnRenamed("cluster_id", "merged"), "current"
        )
        joined = self.members.read().join(current_merges, "home", "left")
        members = materialize(
            joined.selectExpr("record_id", "coalesce(merged, home) AS cluster_id"),
            "members",
        )
        with_sizes = with_group_aggregates(
            members, ["cluster_id"], count("*").alias("cluster_size")
        )
        return with_sizes.select("record_id", "cluster_id", "cluster_size")


def _min_labels_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each record's minimum label per Arrow batch, with the micro-batch id, which is stable across replays."""
    batch_id = pa.scalar(
        int(TaskContext.get().getLocalProperty("streaming.sql.batchId")), pa.int64()
    )
    for batch in batches:
        min_labels = pa.table(batch).group_by("record_id").aggregate([("home", "min")])
        columns = [
            min_labels["record_id"],
            min_labels["home_min"],
            pa.repeat(batch_id, len(min_labels)),
        ]
        yield from pa.table(columns, [*batch.schema.names, "batch"]).to_batches()


def _relabel_links(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Relabel the endpoints that have a mapping in ``labels``, then drop self-loops and duplicate links."""
    for endpoint in PAIR_COLUMNS:
        labeled = links.join(labels.toDF(endpoint, "_name"), endpoint, "left")
        links = labeled.withColumn(endpoint, coalesce("_name", endpoint)).drop("_name")
    return links.filter("record1_id != record2_id").select(*ordered_pair()).distinct()

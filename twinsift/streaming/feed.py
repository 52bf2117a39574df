"""Streaming jobs that consume the vendor change feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    floor,
    lit,
    monotonically_increasing_id,
    struct,
    unix_micros,
)

from twinsift.functions.scores import weighted_mean_ignore_nulls, round_score
from twinsift.operators.blocking import BLOCK_KEYS, assign_blocks
from twinsift.operators.cleaning import clean_columns, clean_records
from twinsift.operators.ensemble import max_score_aggregates
from twinsift.operators.joins.blocks import ROWS_PER_SLICE, pair_rows, with_join_sides
from twinsift.operators.joins.scoring import PairScorer
from twinsift.operators.matchers.fuzzy import (
    fuzzy_comparison,
    fuzzy_measures,
    filter_passing_pairs,
)
from twinsift.operators.pairs import pair_by_keys
from twinsift.operators.upserts import (
    MASTER_COLUMNS,
    invalid_changes,
    winning_changes,
    with_change_status,
)
from twinsift.session import run_concurrently
from twinsift.settings import MATCH_COLUMNS, MatchSettings
from twinsift.streaming.copies import deduplicate_stream
from twinsift.streaming.runner import StreamJob
from twinsift.workspace import materialize

MICROSECONDS_PER_SECOND = 1_000_000


def _clean_changes(feed: DataFrame) -> DataFrame:
    clean = with_change_status(feed).filter("status = 'clean'")
    return deduplicate_stream(
        clean.select("change_id", "record_id", "changed_at", *MATCH_COLUMNS),
        ["change_id"],
    )


class CleanFeed(StreamJob):
    """Validates, cleans and deduplicates changes; valid ones go to ``changes``, the rest to ``quarantine``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.changes = self.table("changes")
        self.quarantine = self.table("quarantine")

    def transform(self, feed: DataFrame) -> DataFrame:
        validated = with_change_status(feed).select(
            "change_id", "record_id", "changed_at", "status", *MATCH_COLUMNS
        )
        return deduplicate_stream(validated, ["change_id"])

    def write_batch(self, batch: DataFrame, version: int) -> None:
        is_valid = col("status").isin("clean", "delete")
        run_concurrently(
            self.spark,
            lambda: self.changes.add(batch.filter(is_valid), version),
            lambda: self.quarantine.add(batch.filter(~is_valid), version),
        )

    def result(self) -> DataFrame:
        return self.changes.read().unionByName(self.quarantine.read())


class UpsertRecords(StreamJob):
    """Upserts changes into the cleaned master table. Each batch writes only the affected records.

    Record versions are ordered by event time rather than arrival time, and deletes are kept as tombstones. A
    late-arriving older change therefore neither overwrites a newer one nor restores a deleted record.
    """

    def __init__(self, spark: SparkSession, folder: str, master: DataFrame):
        super().__init__(spark, folder)
        self.quarantine = self.table("quarantine", ["change_id"])
        self.records = self.table(
            "records", ["record_id"], [desc("updated_at"), desc("change_id")]
        )
        initial = master.selectExpr(
            *MASTER_COLUMNS, "bigint(NULL) AS change_id", "false AS deleted"
        )
        self.records.add(clean_columns(initial, MATCH_COLUMNS), 0)

    def transform(self, feed: DataFrame) -> DataFrame:
        return feed

    def write_batch(self, batch: DataFrame, version: int) -> None:
        latest_changes = winning_changes(batch).withColumnRenamed(
            "changed_at", "updated_at"
        )
        updates = latest_changes.selectExpr(
            *MASTER_COLUMNS, "change_id", "change_type = 'delete' AS deleted"
        )
        run_concurrently(
            self.spark,
            lambda: self.records.add(clean_columns(updates, MATCH_COLUMNS), version),
            lambda: self.quarantine.add(invalid_changes(batch), version),
        )

    def result(self) -> DataFrame:
        return (
            self.records.read()
            .filter("NOT deleted")
            .dropna(subset=list(MATCH_COLUMNS))
            .select(*MASTER_COLUMNS)
        )


class ScreenNewVendors(StreamJob):
    """Emits an alert for each master record that shares a block with a change and meets a fuzzy match threshold.

    The master table is read once, as a second stream, and is then held in the stream-stream join state. A batch looks
    up only the blocks of its own changes. Large blocks are salted, and each change is replicated to every salt.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        master: DataFrame,
        settings: MatchSettings,
    ):
        super().__init__(spark, folder)
        if not settings.blocking_rules:
            raise ValueError("Screening needs blocking rules.")
        self.settings = settings
        self.scorer = PairScorer(fuzzy_comparison(settings), fuzzy_measures(settings))
        self.alerts, self.salts, self.blocks = (
            self.table("alerts"),
            self.table("salts"),
            self.table("blocks"),
        )
        clean_master = clean_records(master).select("record_id", *MATCH_COLUMNS)
        large_blocks = (
            assign_blocks(clean_master, settings.blocking_rules)
            .groupBy(*BLOCK_KEYS)
            .count()
            .filter(f"count > {ROWS_PER_SLICE}")
        )
        self.salts.add(
            large_blocks.selectExpr(
                *BLOCK_KEYS, f"ceil(count / {ROWS_PER_SLICE}) AS _salts"
            ),
            0,
        )
        self.blocks.add(
            self._salted(clean_master, "pmod(xxhash64(record_id), _salts)"), 0
        )

    def _salted(self, records: DataFrame, salt_expr: str) -> DataFrame:
        blocked = assign_blocks(
            self.scorer.sketched(records), self.settings.blocking_rules
        )
        with_salt_counts = blocked.join(self.salts.read(), BLOCK_KEYS, "left").fillna(
            {"_salts": 1}
        )
        return with_salt_counts.selectExpr(
            "* EXCEPT (_blocks, _salts)", f"{salt_expr} AS _salt"
        )

    def transform(self, feed: DataFrame) -> DataFrame:
        changes = self._salted(_clean_changes(feed), "explode(sequence(0, _salts - 1))")
        candidates = changes.alias("a").join(
            self.blocks.stream().alias("b"), [*BLOCK_KEYS, "_salt"]
        )
        return candidates.filter(
            f"a.record_id != b.record_id AND ({self.scorer.may_pass()})"
        ).select(
            "change_id",
            col("b.record_id").alias("master_id"),
            "a.record_id",
            *[
                struct(*[f"{side}.{column}" for column in MATCH_COLUMNS]).alias(side)
                for side in "ab"
            ],
        )

    def write_batch(self, batch: DataFrame, version: int) -> None:
        scores = filter_passing_pairs(
            self.scorer.passing(batch.distinct()), self.settings
        )
        score_types = [measure.score_type for measure in self.scorer.measures]
        alerts = (
            scores.groupBy("change_id", "master_id", "record_id")
            .agg(*max_score_aggregates(score_types))
            .withColumn(
                "final_score",
                weighted_mean_ignore_nulls(
                    [col(score_type) for score_type in score_types]
                ),
            )
            .withColumn("final_score", round_score("final_score"))
        )
        self.alerts.add(alerts, version)

    def result(self) -> DataFrame:
        return self.alerts.read()


class DoubleEntries(StreamJob):
    """Finds changes with identical values but different record ids within ``window_seconds`` of each other.

    Event time is bucketed into periods of that length, so a change is joined only to its own and adjacent periods.
    Records are paired before their changes are, which avoids self-joining a frequently updated record.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window_seconds: int = 7 * 24 * 3600
    ):
        super().__init__(spark, folder)
        self.window = window_seconds * MICROSECONDS_PER_SECOND
        self.seen = self.table("seen")
        self.pairs = self.table("pairs")

    def transform(self, feed: DataFrame) -> DataFrame:
        return _clean_changes(feed).select(
            "change_id",
            "record_id",
            array(*MATCH_COLUMNS).alias("vendor"),
            unix_micros("changed_at").alias("micros"),
            floor(unix_micros("changed_at") / self.window).alias("period"),
        )

    def write_batch(self, batch: DataFrame, version: int) -> None:
        self.seen.add(batch.withColumn("version", lit(version)), version)
        # Filter by period so the scan skips stored batches outside the relevant time range.
        min_period, max_period = batch.agg(
            F.min("period") - 1, F.max("period") + 1
        ).first()
        history = self.seen.read().filter(col("period").between(min_period, max_period))
        candidates = self._rival_changes(
            history.filter(col("version") == version), history
        )
        pairs = (
            candidates.filter(
                f"other.version < {version} OR new.change_id < other.change_id"
            )
            .filter(f"abs(new.micros - other.micros) <= {self.window}")
            .selectExpr("least(new, other) AS a", "greatest(new, other) AS b")
            .selectExpr(
                "a.change_id AS change1_id",
                "b.change_id AS change2_id",
                "a.record_id AS record1_id",
                "b.record_id AS record2_id",
                f"abs(a.micros - b.micros) DIV {MICROSECONDS_PER_SECOND} AS seconds_apart",
            )
        )
        self.pairs.add(pairs, version)

    @staticmethod
    def _rival_changes(new_changes: DataFrame, history: DataFrame) -> DataFrame:
        """Pair ``new`` and ``other`` changes to different records with equal values in the same or adjacent periods."""
        record_keys = ["vendor", "period", "record_id"]
        join_keys = ["vendor", "nearby"]
        probes = (
            new_changes.select(*record_keys)
            .distinct()
            .selectExpr("*", "explode(sequence(period - 1, period + 1)) nearby")
        )
        probe_keys = materialize(probes.select(*join_keys).distinct(), "meetings")
        matched_history = (
            history.selectExpr(*record_keys, "period AS nearby")
            .join(probe_keys, join_keys, "left_semi")
            .distinct()
        )
        record_pairs = pair_by_keys(
            probes, join_keys, ["period"], others=matched_history
        ).filter("record1_id != record2_id")
        record_pairs = materialize(
            record_pairs.withColumn("rivalry", monotonically_increasing_id()), "rivals"
        )

        def join_changes(side: str, changes: DataFrame) -> DataFrame:
            keyed = record_pairs.selectExpr(
                "rivalry", "vendor", f"{side}.period", f"{side}_id AS record_id"
            )
            change_struct = struct("change_id", "record_id", "micros", "version").alias(
                "change"
            )
            return keyed.join(changes, record_keys).select(
                "rivalry", "change_id", change_struct
            )

        # Treat each record pair's changes as one block, so the join is tiled even for frequently updated records.
        both_sides = materialize(
            with_join_sides(
                join_changes("record1", new_changes), join_changes("record2", history)
            ),
            "changes",
        )
        return pair_rows(both_sides, ["rivalry"], "change_id").selectExpr(
            "a.change AS new", "b.change AS other"
        )

    def result(self) -> DataFrame:
        return self.pairs.read()

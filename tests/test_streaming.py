"""Test that streaming results are unaffected by out-of-order input or recovery from a mid-batch crash."""

import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count, count_if, explode, isnull, lit

from tests import brute_force, sample_tables
from tests.support import ROUNDING_TOLERANCE, assert_same_table, collect_by_key, run_sql
from twinsift.jobs import streams, streams_sql
from twinsift.settings import (
    VENDOR_BLOCKING_RULES,
    EnsembleSettings,
    MatchSettings,
    ReviewBands,
)
from twinsift.sources import tables
from twinsift.sources.versioned_table import VersionedTable
from twinsift.streaming.copies import deduplicate_stream, deduplicate_best_effort
from twinsift.streaming.feed import (
    CleanFeed,
    DoubleEntries,
    ScreenNewVendors,
    UpsertRecords,
)
from twinsift.streaming.reviews import ReviewVerdicts
from twinsift.streaming.runner import Replay
from twinsift.streaming.scores import ClusterUpdates, EnsembleScores, MatcherHourly

FEED, SCORES = ["vendor_feed"], ["matcher_scores"]
JOBS = {
    CleanFeed: (FEED, [], streams_sql.VALIDATED_CHANGES_SQL),
    UpsertRecords: (FEED, None, streams_sql.CURRENT_MASTER_SQL),
    DoubleEntries: (FEED, [], streams_sql.DUPLICATE_ENTRIES_SQL),
    EnsembleScores: (SCORES, [EnsembleSettings()], streams_sql.CURRENT_DECISIONS_SQL),
    MatcherHourly: (SCORES, [0.75], streams_sql.HOURLY_METRICS_SQL),
    ClusterUpdates: (SCORES, [0.95], streams_sql.CURRENT_CLUSTERS_SQL),
    ReviewVerdicts: (
        ["payload_lines", "review_replies"],
        [ReviewBands()],
        streams_sql.TIMELY_VERDICTS_SQL,
    ),
}


def run_with_crash_recovery(spark, sample, tmp_path, job_class, sources, job_args):
    """Run a job on three batches of randomly ordered input; the second batch crashes once, after its writes."""

    class CrashingJob(job_class):
        def write_batch(self, batch_df, version):
            super().write_batch(batch_df, version)
            raise RuntimeError("lost power")

    def write_input_batch(batch_index):
        for name in sources:
            shuffled_rows = random.Random(name).sample(sample[name], len(sample[name]))
            (tmp_path / name).mkdir(exist_ok=True)
            sample_tables.write_table(
                name,
                shuffled_rows[batch_index::3],
                tmp_path / name / f"{batch_index}.parquet",
            )

    def run_job(cls):
        job = cls(spark, str(tmp_path / "job"), *job_args)
        input_streams = [
            spark.readStream.schema(getattr(tables, name.upper())).parquet(
                str(tmp_path / name)
            )
            for name in sources
        ]
        job.start(*input_streams).awaitTermination()
        return job

    write_input_batch(0)
    assert not run_job(job_class).result().isEmpty()
    write_input_batch(1)
    with pytest.raises(StreamingQueryException, match="lost power"):
        run_job(CrashingJob)
    write_input_batch(2)
    return run_job(job_class)


@pytest.mark.parametrize("kind", JOBS, ids=lambda job_class: job_class.__name__)
def test_recovers_from_crash_before_commit_with_out_of_order_input(
    spark, sample, sample_dir, tmp_path, kind
):
    sources, job_args, sql = JOBS[kind]
    job_args = (
        [tables.read_table(spark, sample_dir, "vendor_records")]
        if job_args is None
        else job_args
    )
    job = run_with_crash_recovery(spark, sample, tmp_path, kind, sources, job_args)
    assert_same_table(job.result().toArrow(), run_sql(sql, sample_dir))
    if hasattr(job, "quarantine"):
        quarantined_df = job.quarantine.read()
        assert 0 < quarantined_df.count() == quarantined_df.distinct().count()


@pytest.fixture(params=["backfill", "crash"])
def alerts(request, spark, sample, sample_dir, tmp_path):
    if request.param == "backfill":
        return streams.stream_screen_new_vendors(spark, sample_dir)
    master_df = tables.read_table(spark, sample_dir, "vendor_records")
    job_args = [master_df, MatchSettings(blocking_rules=VENDOR_BLOCKING_RULES)]
    return run_with_crash_recovery(
        spark, sample, tmp_path, ScreenNewVendors, FEED, job_args
    ).result()


def test_screening_matches_brute_force(alerts, sample_dir, vendors):
    changes = [
        row
        for row in run_sql(streams_sql.VALIDATED_CHANGES_SQL, sample_dir).to_pylist()
        if row["status"] == "clean"
    ]
    expected = {}
    for change in changes:
        for vendor in vendors:
            if vendor["record_id"] != change[
                "record_id"
            ] and brute_force.matching_blocking_rules(change, vendor):
                scores = brute_force.compute_rule_scores(change, vendor)
                if brute_force.fuzzy_mean(scores):
                    expected[
                        change["change_id"], vendor["record_id"], change["record_id"]
                    ] = scores
    actual = collect_by_key(alerts, ("change_id", "master_id", "record_id"))
    assert actual.keys() == expected.keys()
    for key, row in actual.items():
        assert all(
            row[score_type]
            == pytest.approx(expected[key].get(score_type), abs=2 * ROUNDING_TOLERANCE)
            for score_type in brute_force.SIMILARITIES
        )
        assert row["final_score"] == pytest.approx(
            brute_force.fuzzy_mean(row), abs=ROUNDING_TOLERANCE
        )


def test_replay_delivers_each_row_exactly_once(spark, sample_dir):
    feed_df = tables.read_table(spark, sample_dir, "vendor_feed")
    replay = Replay(feed_df, tables.VENDOR_FEED, "changed_at")
    row_counts = []
    for batch_index in range(replay.deliveries):
        replay.deliver(batch_index)
        row_counts.append(spark.read.parquet(replay.inbox).count())
    assert 0 < row_counts[0] < row_counts[1] < row_counts[2]
    assert_same_table(spark.read.parquet(replay.inbox).toArrow(), feed_df.toArrow())


def test_hot_key_is_deduplicated_per_arrow_batch_before_shuffle(spark, tmp_path):
    skewed_df = spark.range(0, 120_000, 1, 2).selectExpr(
        "if(id % 3 = 0, NULL, id) AS change_id"
    )
    skewed_df.write.parquet(str(tmp_path / "inbox"))
    deduplicated_df = deduplicate_best_effort(
        spark.readStream.load(str(tmp_path / "inbox"), schema=skewed_df.schema)
    )
    count_exprs = count_if(isnull("change_id")).alias("hot"), count("change_id").alias(
        "rest"
    )
    writer = deduplicated_df.observe("sent", *count_exprs).writeStream.trigger(
        availableNow=True
    )
    query = writer.start(format="noop", checkpointLocation=str(tmp_path / "job"))
    query.awaitTermination()
    metrics = query.lastProgress.observedMetrics["sent"]
    assert 1 <= metrics.hot <= 12 and metrics.rest == 80_000


@pytest.mark.parametrize(
    "table, keys", [("vendor_feed", ["change_id"]), ("matcher_scores", [])]
)
def test_deduplication_preserves_all_distinct_rows(
    spark, sample_dir, configure, table, keys
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    source_df = tables.read_table(spark, sample_dir, table)
    tripled_df = source_df.withColumn("copy", explode(lit([1, 2, 3]))).drop("copy")
    assert_same_table(
        *[
            df.sort(source_df.columns).toArrow()
            for df in (deduplicate_stream(tripled_df, keys), source_df.distinct())
        ]
    )
    assert deduplicate_stream(source_df.limit(0), keys).isEmpty()


@pytest.fixture
def second_batch(spark, tmp_path, monkeypatch):
    """Provide a function that runs two batches and returns the second's progress and rows scanned per table."""

    def run_batches(job, initial_dfs, incremental_dfs):
        rows_scanned = {}
        original_scan = VersionedTable._scan

        def counting_scan(table, writes):
            rows_scanned[table.path.rpartition("/")[2]] = original_scan(
                table, writes
            ).count()
            return original_scan(table, writes)

        for batch_dfs in (initial_dfs, incremental_dfs):
            input_dirs = [
                str(tmp_path / f"inbox{source_index}")
                for source_index in range(len(batch_dfs))
            ]
            for df, input_dir in zip(batch_dfs, input_dirs):
                df.write.mode("append").parquet(input_dir)
            with monkeypatch.context() as patch:
                rows_scanned.clear()
                patch.setattr(VersionedTable, "_scan", counting_scan)
                sources = [
                    spark.readStream.load(input_dir, schema=df.schema)
                    for df, input_dir in zip(batch_dfs, input_dirs)
                ]
                query = job.start(*sources)
                query.awaitTermination()
        return query.lastProgress, rows_scanned

    return run_batches


def test_reply_batch_updates_state_only_for_affected_payloads(
    spark, tmp_path, second_batch
):
    def make_replies_df(ids_df):
        reply_metadata_df = ids_df.selectExpr(
            "id AS payload_id",
            "id AS reply_id",
            "timestamp_seconds(id + 60) AS replied_at",
        )
        return reply_metadata_df.withColumn(
            "reply_text", lit(sample_tables.VALID_REPLY)
        )

    queued_df = spark.range(8000).selectExpr(
        "id AS payload_id", "timestamp_seconds(id) AS queued_at"
    )
    lines_df = queued_df.withColumn("line", lit('{"scores": {"final_score": 0.8}}'))
    job = ReviewVerdicts(spark, str(tmp_path / "job"), ReviewBands())
    initial_dfs = [lines_df, make_replies_df(spark.range(0))]
    incremental_dfs = [lines_df.limit(0), make_replies_df(spark.range(0, 8000, 4))]
    progress, rows_scanned = second_batch(job, initial_dfs, incremental_dfs)
    (state,) = progress.stateOperators
    assert (
        rows_scanned,
        progress.numInputRows,
        state.numRowsUpdated,
        state.numRowsTotal,
    ) == ({}, 2000, 2000, 16_000)
    assert collect_by_key(
        job.result().groupBy("status").count(), "status", "count"
    ) == {"answered": 2000, "overdue": 6000}


def test_edge_batch_scans_merges_but_not_members(spark, tmp_path, second_batch):
    def make_edges_df(ids_df, record2_expr):
        return ids_df.selectExpr(
            "id AS record1_id", f"{record2_expr} AS record2_id", "1D AS score"
        )

    initial_df = make_edges_df(spark.range(8000), "id - id % 4").union(
        make_edges_df(spark.range(0, 8000, 80), "id + 8")
    )
    job = ClusterUpdates(spark, str(tmp_path / "job"), 0.95)
    _, rows_scanned = second_batch(
        job, [initial_df], [make_edges_df(spark.range(1, 8000, 8), "id + 4")]
    )
    assert rows_scanned == {"merges": 100}
    counts_by_cluster_size = collect_by_key(
        job.result().groupBy("cluster_size").count(), "cluster_size", "count"
    )
    assert counts_by_cluster_size == {16: 1600, 8: 6400}


def test_repeated_cluster_id_changes_do_not_accumulate_stale_merges(spark, tmp_path):
    job = ClusterUpdates(spark, str(tmp_path / "job"), 0.95)
    input_dir = str(tmp_path / "inbox")
    job.merges.compact_after, merge_row_counts = 1, []
    # Connect records 10 to 50 in a chain, then add two edges that each lower the cluster ID.
    for id_range, record2_expr in (
        (range(10, 50), "id + 1"),
        (range(2, 3), "30L"),
        (range(1, 2), "50L"),
    ):
        edges_df = spark.range(id_range.start, id_range.stop, 1, 1)
        edges_df = edges_df.selectExpr(
            "id AS record1_id", f"{record2_expr} AS record2_id", "1D AS score"
        )
        edges_df.write.mode("append").parquet(input_dir)
        job.start(
            spark.readStream.load(input_dir, schema=edges_df.schema)
        ).awaitTermination()
        merge_row_counts.append(job.merges.read_with_replaced().count())
    assert merge_row_counts == [39, 40, 41]
    assert collect_by_key(job.result(), "record_id", "cluster_id") == dict.fromkeys(
        [1, 2, *range(10, 51)], 1
    )


def test_change_batch_matches_entire_skewed_block_without_scanning_master(
    spark, tmp_path, second_batch
):
    def make_vendors_df(ids_df, record_id_expr):
        field_exprs = [
            "if(id < 3000, 'chain', md5(string(id))) AS name",
            "id || ' mill road' AS address",
            "'oslo' AS city",
        ]
        timestamp_expr = "timestamp_seconds(id) AS changed_at"
        return ids_df.selectExpr(
            "id AS change_id",
            f"{record_id_expr} AS record_id",
            "'upsert' AS change_type",
            timestamp_expr,
            *field_exprs,
        )

    settings = MatchSettings(
        blocking_rules=VENDOR_BLOCKING_RULES, algorithms=("levenshtein",)
    )
    job = ScreenNewVendors(
        spark,
        str(tmp_path / "job"),
        make_vendors_df(spark.range(20_000), "id"),
        settings,
    )
    progress, _ = second_batch(
        job,
        [make_vendors_df(spark.range(0), "-id")],
        [make_vendors_df(spark.range(2999, 4999), "-id")],
    )
    assert sorted(source.numInputRows for source in progress.sources) == [0, 2000]
    assert job.result().count() == 3000 + 1999 and job.salts.read().count() == 1


def test_review_verdicts_use_native_state_operator(spark, tmp_path, second_batch):
    queued_df = spark.range(1).selectExpr(
        "id AS payload_id", "timestamp_seconds(100) AS queued_at"
    )
    lines_df = queued_df.withColumn("line", lit('{"scores": {"final_score": 0.8}}'))
    lines_df = lines_df.union(
        lines_df.selectExpr("1L", "queued_at", "'{ made up to be malformed'")
    )
    reply_metadata_df = spark.range(98, 104).selectExpr(
        "id % 2 payload_id", "id reply_id", "timestamp_seconds(id) replied_at"
    )
    replies_df = reply_metadata_df.withColumn(
        "reply_text", lit(sample_tables.VALID_REPLY)
    )
    job = ReviewVerdicts(spark, str(tmp_path / "job"), ReviewBands())
    progress, _ = second_batch(
        job,
        [lines_df, replies_df.filter("reply_id > 101")],
        [lines_df.limit(0), replies_df],
    )
    assert [state.operatorName for state in progress.stateOperators] == [
        "stateStoreSave"
    ]
    assert (
        collect_by_key(job.result(), "payload_id", "reply_id") == {0: 100}
        and job.quarantine.read().count() == 1
    )


def test_initial_cluster_assignments_use_native_state_operator_and_are_immutable(
    spark, tmp_path, second_batch
):
    def make_edge_df(record1_id, record2_id):
        return spark.range(1).selectExpr(
            f"{record1_id}L AS record1_id",
            f"{record2_id}L AS record2_id",
            "1D AS score",
        )

    job = ClusterUpdates(spark, str(tmp_path / "job"), 0.95)
    progress, _ = second_batch(job, [make_edge_df(5, 9)], [make_edge_df(1, 9)])
    assert [state.operatorName for state in progress.stateOperators] == [
        "stateStoreSave"
    ]
    assert sorted(job.members.read().collect()) == [(1, 1), (5, 5), (9, 5)]
    assert collect_by_key(job.result(), "record_id", "cluster_id") == {1: 1, 5: 1, 9: 1}

"""Jobs that report on past runs from their logs and their final pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from twinsift.operators import logs, summaries
from twinsift.operators.pairs import matched_pairs, with_boolean_match
from twinsift.plans.report import build_report, narrate, read_pair_file, render_report
from twinsift.session import create_small_dataframe
from twinsift.settings import ReviewBands
from twinsift.sources.language_model import LanguageModel, get_configured_model
from twinsift.sources.outputs import Outputs, publishing
from twinsift.sources.tables import read_table, read_table_if_present

PAIR_FILE = (
    "record1_id bigint, record2_id bigint, final_score double, is_match boolean, levenshtein_score double, "
    "jaro_winkler_score double, token_set_ratio_score double, graph_score double, exact_score double"
)
REPORT_SCHEMA = (
    "total_records bigint, record_pairs_evaluated bigint, matched_pairs bigint, clusters_formed bigint, "
    "total_final_pairs bigint, total_matched_pairs bigint, average_final_score double, llm_review_required bigint, "
    "top_record_ids array<bigint>"
)


@publishing
def run_report(spark: SparkSession, data_dir: str, outputs: Outputs) -> DataFrame:
    """Export the prior run's pairs as CSV, write a text report from that file and the log, and return its metrics.

    Metrics that depend on a missing table are shown as N/A.
    """
    pairs = read_table_if_present(spark, data_dir, "prior_results")
    if pairs is not None:
        outputs.csv(
            with_boolean_match(pairs).to(StructType.fromDDL(PAIR_FILE)), "final_pairs"
        )
    exported_pairs = read_pair_file(spark, outputs.path("final_pairs"), PAIR_FILE)
    report = build_report(
        spark,
        read_table_if_present(spark, data_dir, "run_log_lines"),
        exported_pairs,
        ReviewBands(),
    )
    outputs.text(render_report(report), "report.txt")
    top_ids = [record["representative_id"] for record in report.top_records]
    return create_small_dataframe(
        spark, [(*report.figures.values(), top_ids)], REPORT_SCHEMA
    )


@publishing
def narrative_run_report(
    spark: SparkSession,
    data_dir: str,
    outputs: Outputs,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Write an executive summary with recommendations, using an LLM if available and a template otherwise."""
    log_lines = read_table(spark, data_dir, "run_log_lines")
    pairs = read_table(spark, data_dir, "prior_results")
    narrative, author = narrate(
        build_report(spark, log_lines, pairs, ReviewBands()),
        model or get_configured_model(spark),
    )
    outputs.text(narrative, "narrative.txt")
    return create_small_dataframe(
        spark, [(author, narrative)], "written_by string, narrative string"
    )


def matched_score_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each score over the matched pairs."""
    return summaries.score_statistics(_load_matched_pairs(spark, data_dir))


def top_scoring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five matched pairs with the highest final score."""
    return summaries.top_pairs(_load_matched_pairs(spark, data_dir))


def top_record_neighbourhoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the five records that appear in the most matched pairs."""
    return summaries.top_neighbourhoods(_load_matched_pairs(spark, data_dir))


def top_matches_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three matches per record with their names, as suggestions for a data steward."""
    vendor_names = read_table(spark, data_dir, "vendor_records").selectExpr(
        "record_id AS partner_id", "name AS partner_name"
    )
    top_matches = summaries.best_partners(_load_matched_pairs(spark, data_dir)).join(
        vendor_names, "partner_id", "left"
    )
    return top_matches.select(
        "record_id",
        "match_rank",
        "partner_id",
        "partner_name",
        "final_score",
        "partners",
    )


def run_log_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each run's record, comparison and match counts from its log."""
    return logs.figures_by_run(read_table(spark, data_dir, "run_log_lines"))


def run_stage_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's start and end times, stage durations, and warning and error counts."""
    return logs.timings_by_run(read_table(spark, data_dir, "run_log_lines"))


def _load_matched_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return matched_pairs(read_table(spark, data_dir, "prior_results"))

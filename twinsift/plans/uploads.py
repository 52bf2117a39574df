"""Load uploaded CSV files and run entity resolution within each file."""

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit

from twinsift.operators.ensemble import final_pairs, merge_scores
from twinsift.operators.matchers.registry import get_reported_score_types, run_matchers
from twinsift.plans.steps import clean_for_matching
from twinsift.session import run_concurrently
from twinsift.settings import EnsembleSettings, MatchSettings
from twinsift.sources.csv_uploads import parse_uploads
from twinsift.sources.outputs import Outputs

logger = logging.getLogger(__name__)

FILE_KEYS = ("file_id",)


def load_uploads(
    lines: DataFrame,
    columns: Sequence[str],
    required_columns: Sequence[str],
    outputs: Outputs,
) -> DataFrame:
    """Write and return the numbered ``records``, report ``rejected_files`` and quarantine ``broken_lines``."""
    uploads = parse_uploads(lines, columns, required_columns)
    records, rejected_count, malformed_count = run_concurrently(
        outputs.spark,
        lambda: outputs.table(uploads.records, "records"),
        lambda: outputs.json_lines(uploads.rejected_files, "rejected_files"),
        lambda: outputs.json_lines(uploads.broken_lines, "broken_lines"),
    )
    if rejected_count or malformed_count:
        logger.warning(
            "Rejected %d files and quarantined %d lines; see %s",
            rejected_count,
            malformed_count,
            outputs.folder,
        )
    return records


def resolve_uploads(
    lines: DataFrame,
    columns: Sequence[str],
    matching: MatchSettings,
    ensemble: EnsembleSettings,
    outputs: Outputs,
) -> DataFrame:
    """Return the final pairs within each file. All files share one query plan, with ``file_id`` in every key."""
    matching = replace(matching, scope=FILE_KEYS)
    records = load_uploads(
        lines, columns, [field.name for field in matching.fields], outputs
    )
    cleaned = outputs.table(clean_for_matching(records, matching), "cleaned_records")
    score_types = get_reported_score_types(matching)
    merged_scores = merge_scores(
        run_matchers(cleaned, matching).scores, score_types, FILE_KEYS
    )
    pairs, _ = outputs.csv_and_read(
        final_pairs(merged_scores, ensemble, score_types, FILE_KEYS), "final_pairs"
    )

    stages = {"rows_loaded": records, "rows_kept": cleaned, "pairs_found": pairs}
    stage_dfs = [
        df.select(*FILE_KEYS, lit(name).alias("stage")) for name, df in stages.items()
    ]
    counts = [count_if(col("stage") == name).alias(name) for name in stages]
    outputs.csv(
        reduce(DataFrame.unionByName, stage_dfs).groupBy(*FILE_KEYS).agg(*counts),
        "figures_per_file",
    )
    return pairs

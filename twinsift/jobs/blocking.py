"""Jobs that generate candidate pairs and that evaluate and learn blocking rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from twinsift.functions.scores import ordered_pair
from twinsift.jobs.inputs import load_cleaned_vendors, load_labelled_vendor_pairs
from twinsift.operators.blocking import (
    candidate_pairs,
    sorted_neighbourhood_pairs,
    token_blocking_pairs,
)
from twinsift.operators.blocking_quality import learn_rules, rule_quality
from twinsift.operators.matchers.fuzzy import score_fuzzy
from twinsift.settings import MATCH_COLUMNS, VENDOR_BLOCKING_RULES, MatchSettings
from twinsift.sources.outputs import Outputs, publishing


def blocking_candidate_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate pairs that satisfy at least one blocking rule, with the rules they satisfy."""
    return candidate_pairs(load_cleaned_vendors(spark, data_dir), VENDOR_BLOCKING_RULES)


def blocking_rule_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the blocking rules before a run: block sizes, candidate counts, reduction ratio and pair recall."""
    vendors_df = load_cleaned_vendors(spark, data_dir)
    return rule_quality(
        vendors_df,
        VENDOR_BLOCKING_RULES,
        load_labelled_vendor_pairs(spark, data_dir, vendors_df).filter("is_same"),
    )


def learn_blocking_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn up to four low-cost blocking rules that together cover most of the labelled duplicates."""
    vendors_df = load_cleaned_vendors(spark, data_dir)
    return learn_rules(
        vendors_df,
        load_labelled_vendor_pairs(spark, data_dir, vendors_df).filter("is_same"),
        MATCH_COLUMNS,
    )


@publishing
def blocking_purge_hot_words(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """Return candidate pairs that share at least two tokens, and write the oversized blocks that were dropped."""
    vendors_df = load_cleaned_vendors(spark, data_dir)
    pairs_df, dropped_blocks_df = token_blocking_pairs(
        vendors_df, ["name", "address"], max_block_size=50, min_shared=2
    )
    outputs.csv(dropped_blocks_df, "dropped_blocks")
    return pairs_df


def sorted_neighbourhood_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match by edit distance within a sorted-neighbourhood window, which bounds the comparisons per vendor."""
    candidates_df = sorted_neighbourhood_pairs(
        load_cleaned_vendors(spark, data_dir),
        [MATCH_COLUMNS, MATCH_COLUMNS[::-1]],
        reach=5,
    )
    matches_df = score_fuzzy(candidates_df, MatchSettings(algorithms=("levenshtein",)))
    return matches_df.groupBy(*ordered_pair()).agg(
        F.min("gap").alias("gap"), F.max("score").alias("levenshtein_score")
    )

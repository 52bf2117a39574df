"""Train the learned matcher in one run, and score incoming records with the saved model in later runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from twinsift.operators.blocking import candidate_pairs
from twinsift.operators.cleaning import normalize_match_columns
from twinsift.operators.matchers.learned import train_on_labels
from twinsift.operators.matchers.saved_model import LearnedMatcher
from twinsift.operators.upserts import valid_changes
from twinsift.plans.steps import clean_for_matching
from twinsift.session import run_concurrently, repartition_if_needed
from twinsift.settings import RunSettings
from twinsift.sources.outputs import Outputs
from twinsift.sources.records import load_inputs
from twinsift.workspace import materialize, temporary_tables


def train_model(spark: SparkSession, settings: RunSettings) -> str:
    """Train on all labelled pairs in the input, publish the ``model``, and return its path."""
    outputs = Outputs(spark, "training", settings.output_folder)
    with temporary_tables(spark):
        records = load_inputs(
            spark,
            settings.inputs,
            settings.id_column,
            settings.matching.columns_for("fuzzy"),
        )
        cleaned = materialize(
            clean_for_matching(
                repartition_if_needed(records, "record_id"), settings.matching
            ),
            "cleaned",
        )
        matcher = train_on_labels(cleaned, settings.matching)
    matcher.save(outputs.path("model"))
    outputs.record("model")
    outputs.report(fields=matcher.fields, weights=matcher.classifier.weights)
    outputs.publish()
    return outputs.path("model")


def score_feed(spark: SparkSession, settings: RunSettings) -> tuple[DataFrame, str]:
    """Score each valid upsert in the feed against the other master records that share a blocking key with it.

    No labels are read; the saved model defines which fields are compared and how. Publishes ``change_id``,
    ``master_id``, the change's ``record_id`` and ``ml_score`` without applying a score threshold, and returns
    those rows and the output folder.
    """
    matching = settings.matching
    if not (matching.model_path and settings.feed and matching.blocking_rules):
        raise ValueError(
            "Scoring a feed needs learned_matcher.model_path, a feed and blocking_rules in the settings."
        )
    matcher = LearnedMatcher.load(spark, matching.model_path)
    blocking_columns = [
        key.rpartition(".")[0] for rule in matching.blocking_rules for key in rule.keys
    ]
    columns = list(dict.fromkeys([*matcher.fields, *blocking_columns]))

    def prepare_records(records: DataFrame, id_column: str) -> DataFrame:
        matcher.require_fields(records)
        cleaned = normalize_match_columns(
            clean_for_matching(repartition_if_needed(records, id_column), matching),
            matcher.fields,
        )
        return cleaned.select(
            col(id_column).alias("record_id"),
            col("record_id").alias("_own_id"),
            *columns
        )

    outputs = Outputs(
        spark, "feed_scoring", settings.output_folder, settings.output_paths
    )
    with temporary_tables(spark) as results:
        feed = load_inputs(spark, [settings.feed], settings.id_column, columns)
        upserts = prepare_records(
            valid_changes(feed).filter("change_type = 'upsert'"), "change_id"
        ).distinct()
        master = prepare_records(
            load_inputs(spark, settings.inputs, settings.id_column, columns),
            "record_id",
        )
        upserts, master = run_concurrently(
            spark,
            lambda: materialize(upserts, "feed"),
            lambda: materialize(master, "master"),
        )
        candidates = candidate_pairs(
            upserts,
            matching.blocking_rules,
            ["_own_id", *matcher.fields],
            others=master,
        )
        scored = matcher.score(
            candidates.filter("record1._own_id != record2._own_id")
        ).selectExpr(
            "record1_id AS change_id",
            "record2_id AS master_id",
            "record1._own_id AS record_id",
            "ml_score",
        )
        results.append(materialize(scored, "scored"))
        outputs.report(
            pairs_scored=outputs.csv(results[0], "ml_matcher"),
            model=matching.model_path,
        )
    outputs.publish()
    return results[0], outputs.folder

"""Run entity resolution on a large master table using blocking, with checkpointed stages for resuming a run."""

import hashlib
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, xxhash64

from twinsift.functions.evaluation import named
from twinsift.operators.blocking import candidate_pairs
from twinsift.operators.ensemble import final_pairs, merge_scores
from twinsift.operators.matchers.registry import (
    get_active_matchers,
    get_reported_score_types,
    score_candidates,
)
from twinsift.plans.steps import clean_for_matching
from twinsift.settings import EnsembleSettings, MatchSettings
from twinsift.sources.versioned_table import VersionedTable

logger = logging.getLogger(__name__)


class BlockedRun:
    """A resumable run that checkpoints each stage under a fingerprint of the input data and the relevant settings.

    Requesting a stage computes only what has no checkpoint yet. A checkpoint is valid only once its write
    completes, so a partially written stage is recomputed. ``computed`` lists the stages that this run wrote.
    """

    def __init__(
        self,
        records: DataFrame,
        output_dir: str,
        match_settings: MatchSettings,
        ensemble_settings: EnsembleSettings,
    ):
        if not match_settings.blocking_rules:
            raise ValueError("A blocked run needs blocking rules.")
        self.spark = records.sparkSession
        self.records = records
        self.folder = output_dir
        self.matching = match_settings
        self.ensemble = ensemble_settings
        graph_columns = (
            match_settings.graph.columns
            if "graph" in get_active_matchers(match_settings)
            else ()
        )
        self.columns = list(
            dict.fromkeys(
                [*[field.name for field in match_settings.fields], *graph_columns]
            )
        )
        required_columns = [
            field.name for field in match_settings.fields if field.required
        ]
        self._cleaning = (
            _compute_content_digest(records),
            required_columns,
            match_settings.missing_tokens,
        )
        self.computed: list[str] = []

    def cleaned(self) -> DataFrame:
        """Return the cleaned records that are eligible for matching."""
        return self._stage(
            "cleaned", (), lambda: clean_for_matching(self.records, self.matching)
        )

    def candidates(self) -> DataFrame:
        """Return the candidate pairs that share a block, with the values that the matchers compare."""
        blocking_args = (
            self.matching.blocking_rules,
            self.columns,
            self.matching.scope,
        )
        return self._stage(
            "candidates",
            blocking_args,
            lambda: candidate_pairs(self.cleaned(), *blocking_args),
        )

    def scores(self) -> DataFrame:
        """Return the candidate pairs' scores from all active matchers."""
        return self._stage(
            "scores",
            self.matching,
            lambda: score_candidates(self.candidates(), self.matching),
        )

    def publish(self) -> DataFrame:
        """Atomically replace the published table of final pairs and return it."""
        score_types = get_reported_score_types(self.matching)
        scope = self.matching.scope
        result = final_pairs(
            merge_scores(self.scores(), score_types, scope),
            self.ensemble,
            score_types,
            scope,
        )
        return VersionedTable(self.spark, f"{self.folder}/final_pairs").replace(result)

    def _stage(
        self, name: str, stage_settings: object, build_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        fingerprint = hashlib.sha256(
            repr((self._cleaning, stage_settings)).encode()
        ).hexdigest()[:16]
        table = VersionedTable(self.spark, f"{self.folder}/stages/{name}-{fingerprint}")
        if table.version is not None:
            logger.info("Reusing stage '%s'", name)
            return table.read()
        checkpointed = table.replace(build_fn())
        self.computed.append(name)
        return checkpointed


def _compute_content_digest(records: DataFrame) -> tuple:
    """Return the schema, row count and sum of row hashes as a digest independent of row order and file layout."""
    columns = [named(name) for name in records.columns]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*columns, *[column.isNull() for column in columns]).cast(
        "decimal(20, 0)"
    )
    return (
        records.schema.simpleString(),
        *records.agg(count("*"), F.sum(row_hash)).first(),
    )

"""Typed settings for an entity resolution run, validated on construction."""

import codecs
import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from twinsift.functions.text import MISSING_TOKENS

logger = logging.getLogger(__name__)

MATCH_COLUMNS = ("name", "address", "city")
VENDOR_COLUMNS = (*MATCH_COLUMNS, "phone", "category")
ALGORITHMS = ("levenshtein", "jaro_winkler", "token_set_ratio")
INPUT_FORMATS = ("csv", "excel", "delta", "parquet", "json")
ENSEMBLE_METHODS = (
    "simple",
    "weighted_average",
    "max_score",
    "min_score",
    "majority_vote",
)
KEY_FORMS = ("whole", "word", "stem")
SUB_WEIGHT_TOLERANCE = 1e-6


@dataclass(frozen=True)
class InputSettings:
    """Input location and reader options.

    ``multiline`` allows line breaks inside quoted CSV values, but limits reads to one task per file. Without a
    ``sheet_name``, the first sheet of each workbook is read. ``column_types`` maps columns to Spark types,
    overriding schema inference. If ``source`` is set, it is added to each record as a column.
    """

    path: str
    format: str = "csv"
    delimiter: str = ","
    header: bool = True
    multiline: bool = False
    encoding: str = "utf-8"
    sheet_name: str | None = None
    column_types: Mapping[str, str] = field(default_factory=dict)
    source: str | None = None

    def __post_init__(self):
        object.__setattr__(self, "format", self.format.lower())
        if self.format not in INPUT_FORMATS:
            raise ValueError(
                f"Unknown input format '{self.format}'; use one of {INPUT_FORMATS}."
            )
        try:
            object.__setattr__(self, "encoding", codecs.lookup(self.encoding).name)
        except LookupError as error:
            raise ValueError(f"Unknown input encoding '{self.encoding}'.") from error


@dataclass(frozen=True)
class Field:
    """A column to match on. Records missing a ``required`` field are dropped during cleaning."""

    name: str
    weight: float = 1.0
    threshold: float | None = None
    techniques: tuple[str, ...] = ("fuzzy",)
    required: bool = True

    def __post_init__(self):
        if self.weight < 0:
            raise ValueError(f"The weight of field '{self.name}' is negative.")


@dataclass(frozen=True)
class BlockingRule:
    """Two records form a candidate pair if they agree on all blocking ``keys``, each written as ``column.form``.

    The form is ``whole`` (the full value), ``word`` (the first word) or ``stem`` (a three-character prefix).
    """

    name: str
    keys: tuple[str, ...]

    def __post_init__(self):
        if not self.keys or any(
            key.rpartition(".")[2] not in KEY_FORMS for key in self.keys
        ):
            raise ValueError(
                f"The keys of blocking rule '{self.name}' must be column.form, form among {KEY_FORMS}."
            )

    @classmethod
    def parse(cls, text: str) -> "BlockingRule":
        """Parse a rule such as ``name.stem+city.whole``."""
        return cls(text, tuple(text.split("+")))


VENDOR_BLOCKING_RULES = (
    BlockingRule("name_city", ("name.whole", "city.whole")),
    BlockingRule("address_city", ("address.whole", "city.whole")),
    BlockingRule("stem_number", ("name.stem", "address.word")),
)


@dataclass(frozen=True)
class GraphSettings:
    """Columns that link records, each ``exact`` or ``fuzzy``, with one threshold per fuzzy column."""

    columns: tuple[str, ...] = MATCH_COLUMNS
    match_types: tuple[str, ...] = ("fuzzy", "fuzzy", "fuzzy")
    fuzzy_thresholds: tuple[float, ...] = (0.8, 0.8, 0.8)
    global_threshold: float = 0.8

    def __post_init__(self):
        if not self.columns or len(set(self.columns)) != len(self.columns):
            raise ValueError(
                "The graph matcher needs at least one column, and none twice."
            )
        if len(self.match_types) != len(self.columns) or not set(self.match_types) <= {
            "exact",
            "fuzzy",
        }:
            raise ValueError(
                "The graph matcher needs one match type, 'exact' or 'fuzzy', per column."
            )
        if len(self.fuzzy_thresholds) != len(self.fuzzy_columns):
            raise ValueError("The graph matcher needs one threshold per fuzzy column.")
        if (
            not all(0 < threshold <= 1 for threshold in self.fuzzy_thresholds)
            or self.global_threshold > 1
        ):
            raise ValueError("The graph matcher's thresholds must lie between 0 and 1.")

    @property
    def fuzzy_columns(self) -> list[str]:
        """The columns compared by edit distance."""
        return [
            column
            for column, match_type in zip(self.columns, self.match_types)
            if match_type == "fuzzy"
        ]

    @property
    def thresholds(self) -> dict[str, float]:
        """The minimum similarity required to link two records, per column."""
        return dict.fromkeys(self.columns, 1.0) | dict(
            zip(self.fuzzy_columns, self.fuzzy_thresholds)
        )


@dataclass(frozen=True)
class MatchSettings:
    """Fields to match on and the matchers to run.

    With ``blocking_rules``, the fuzzy and graph matchers score only candidate pairs. Records are paired
    only if their ``scope`` columns are equal. With ``per_field_thresholds``, each field must meet its own
    threshold, in addition to the mean score meeting the mean threshold. The learned matcher loads
    the model at ``model_path`` if set, and otherwise trains on ``labels_path`` using ``learned_algorithms``.
    """

    fields: tuple[Field, ...] = tuple(Field(column) for column in MATCH_COLUMNS)
    switched_on: tuple[str, ...] = ("exact", "fuzzy", "graph")
    algorithms: tuple[str, ...] = ALGORITHMS
    default_threshold: float = 0.8
    per_field_thresholds: bool = False
    phonetic_algorithm: str = "soundex"
    graph: GraphSettings = GraphSettings()
    blocking_rules: tuple[BlockingRule, ...] = ()
    scope: tuple[str, ...] = ()
    missing_tokens: tuple[str, ...] = MISSING_TOKENS
    labels_path: str | None = None
    model_path: str | None = None
    learned_algorithms: tuple[str, ...] = ALGORITHMS

    def fields_for(self, technique: str) -> list[Field]:
        """Return the fields configured for a technique, or raise ``ValueError`` if there are none."""
        match_fields = [
            match_field
            for match_field in self.fields
            if technique in match_field.techniques
        ]
        if not match_fields:
            raise ValueError(f"No field is marked for {technique} matching.")
        return match_fields

    def columns_for(self, technique: str) -> list[str]:
        """Return the names of the fields configured for a technique."""
        return [match_field.name for match_field in self.fields_for(technique)]


@dataclass(frozen=True)
class EnsembleSettings:
    """Settings for aggregating a pair's scores into a match decision.

    ``fuzzy_weight`` is split across the fuzzy ``algorithms``. ``score_weights`` lists the other score types
    included in weighting or voting, such as ``graph_score``; none are included by default.
    """

    method: str = "simple"
    threshold: float = 0.75
    algorithms: tuple[str, ...] = ALGORITHMS
    fuzzy_weight: float = 0.4
    sub_weights: Mapping[str, float] = field(default_factory=dict)
    score_weights: Mapping[str, float] = field(default_factory=dict)
    required_votes: int = 1

    def __post_init__(self):
        if self.method not in ENSEMBLE_METHODS:
            raise ValueError(
                f"Unknown aggregation method '{self.method}'; use one of {ENSEMBLE_METHODS}."
            )
        if not math.isfinite(self.threshold + self.fuzzy_weight):
            raise ValueError(
                "The ensemble's threshold and fuzzy weight must be numbers."
            )

    def weights(self) -> dict[str, float]:
        """Return the weight of each score type.

        Sub-weights apply only if the method is not ``simple`` and they sum to ``fuzzy_weight``.
        """
        algorithm_weights = {
            algorithm: self.fuzzy_weight / len(self.algorithms)
            for algorithm in self.algorithms
        }
        if self.sub_weights and self.method != "simple":
            sub_weight_sum = sum(self.sub_weights.values())
            if abs(sub_weight_sum - self.fuzzy_weight) <= SUB_WEIGHT_TOLERANCE:
                algorithm_weights = self.sub_weights
            else:
                logger.warning(
                    "Sub-weights add up to %g, not %g; splitting equally",
                    sub_weight_sum,
                    self.fuzzy_weight,
                )
        return {
            f"{algorithm}_score": weight
            for algorithm, weight in algorithm_weights.items()
        } | dict(self.score_weights)


def resolve_ensemble_method(advanced: bool | None, method: str | None) -> str:
    """Return the ensemble method to use. ``method`` is ignored unless ``advanced`` is set."""
    if not advanced:
        return "simple"
    if method == "simple":
        raise ValueError(
            "Unknown aggregation method 'simple' for the advanced ensemble."
        )
    return "weighted_average" if method is None else method


@dataclass(frozen=True)
class ReviewBands:
    """Final score thresholds: the auto-match minimum, the auto-reject maximum and the review minimum for the rest."""

    auto_match: float = 0.95
    auto_no_match: float = 0.2
    review_from: float = 0.7


@dataclass(frozen=True)
class ModelSettings:
    """A hosted chat-completions endpoint. The API key is read from ``api_key_env_var`` in the calling process."""

    url: str
    api_key_env_var: str
    model: str | None = None
    api_key_header: str = "Authorization"
    temperature: float = 0.0
    max_tokens: int | None = None
    timeout_seconds: float = 60.0
    calls_per_minute: float | None = None

    def __post_init__(self):
        if not self.url or not self.api_key_env_var:
            raise ValueError(
                "A language model needs the url of its endpoint and the variable that holds its key."
            )


@dataclass(frozen=True)
class RunSettings:
    """Top-level run configuration. ``output_paths`` maps output names to locations outside ``output_folder``.

    ``feed`` is read only by scoring runs, and ``payloads_path`` only when reviewing an existing file.
    """

    inputs: tuple[InputSettings, ...]
    output_folder: str | None = None
    output_paths: Mapping[str, str] = field(default_factory=dict)
    id_column: str = "record_id"
    matching: MatchSettings = MatchSettings()
    ensemble: EnsembleSettings = EnsembleSettings()
    bands: ReviewBands = ReviewBands()
    model: ModelSettings | None = None
    replies_path: str | None = None
    feed: InputSettings | None = None
    payloads_path: str | None = None
    payload_columns: tuple[str, ...] = VENDOR_COLUMNS
    skip_failed_matchers: bool = False
    review: bool = True
    report: bool = True
    cluster: bool = False
    canonical_selection: bool = False
    entities: bool = False
    logging_level: str = "INFO"

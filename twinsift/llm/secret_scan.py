"""Detect and redact credentials using three fixed rules and formats learned from labelled examples.

The rules require a known variable name or an exact pattern. Learned formats also detect credentials without
context: every token at least as long as the shortest credential is scored by all automata, and is flagged if
it is much more likely under a credential format than under any harmless one.
"""

import logging
import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    xxhash64,
)

from twinsift.llm.automata import Automaton, infer_automaton
from twinsift.llm.format_examples import build_format_examples
from twinsift.llm.frames import text_bytes, with_computed_columns
from twinsift.llm.spans import merge_spans
from twinsift.operators.ordering import get_top_n_per_group

logger = logging.getLogger(__name__)

ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Fixed rules, as (pattern, capture group that holds the secret, minimum secret length).
RULES = {
    "assign": (re.compile(ASSIGNMENT_PATTERN, re.ASCII), 2, 6),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile("[0-9a-f]{24,}"), 0, 24),
}
LEARNED_KIND = "format"
FINDINGS_SCHEMA = "secrets array<struct<kind: string, start: int, end: int, format: string, score: double, match_start: int>>"


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using automata for ``secret`` and ``harmless`` formats and a log-likelihood ratio threshold."""

    secret: dict[str, Automaton]
    harmless: dict[str, Automaton]
    min_score: float = 6.0

    def find(self, text: str) -> list[tuple]:
        """Return the findings in a text (see ``FINDINGS_SCHEMA``), sorted by start offset and then by rule order."""
        findings = [
            (kind, *match.span(group), *self.rate(match[group]), match.start())
            for kind, (pattern, group, min_length) in RULES.items()
            for match in pattern.finditer(text)
            if len(match[group]) >= min_length
        ]
        rule_spans = {(start, end) for _, start, end, *_ in findings}
        for match in self._tokens.finditer(text):
            findings += [
                finding
                for finding in self._learned(match[0], match.start())
                if finding[1:3] not in rule_spans
            ]
        return sorted(findings, key=lambda finding: finding[1])

    def rate(self, value: str) -> tuple[str | None, float | None]:
        """Return the most likely secret format, if any, and its log-likelihood ratio to the best harmless format."""
        candidates = (
            (a.log_likelihood(value), kind)
            for kind, a in self.secret.items()
            if len(value) >= a.shortest
        )
        log_likelihood, kind = max(candidates, default=(-math.inf, None))
        if log_likelihood == -math.inf:
            return None, None
        return kind, log_likelihood - max(
            automaton.log_likelihood(value) for automaton in self.harmless.values()
        )

    @cached_property
    def _tokens(self) -> re.Pattern:
        return self._runs_of("[A-Za-z0-9+/_.-]")

    @cached_property
    def _path_steps(self) -> re.Pattern:
        return self._runs_of("[^/.]")

    def _runs_of(self, char_class: str) -> re.Pattern:
        """Compile a regex for runs of ``char_class``, skipping those too short to match any secret format."""
        min_length = min(
            (automaton.shortest for automaton in self.secret.values()), default=1
        )
        return re.compile(f"{char_class}{{{max(min_length, 1)},}}")

    def _learned(self, token: str, start: int) -> Iterator[tuple]:
        """Strip surrounding dots and yield a finding if the token is a secret; otherwise check its path segments."""
        start = start + len(token) - len(token.lstrip("."))
        token = token.strip(".")
        kind, score = self.rate(token)
        if kind and score >= self.min_score:
            yield LEARNED_KIND, start, start + len(token), kind, score, start
            return
        for segment in self._path_steps.finditer(token):
            if segment[0] != token:
                yield from self._learned(segment[0], start + segment.start())


def learn_formats(
    labelled: DataFrame, max_examples: int = 500, min_examples: int = 8
) -> SecretScanner:
    """Infer one automaton for each kind in ``labelled`` (``kind``, ``is_secret``, ``value``).

    Each kind is fitted on at most ``max_examples`` distinct values, sampled by hash regardless of length. Kinds with
    fewer than ``min_examples`` values are skipped with a warning. Rows containing a null are ignored.
    """
    valid_examples = labelled.select("kind", "is_secret", "value").dropna().distinct()
    sample = get_top_n_per_group(
        valid_examples,
        ["kind", "is_secret"],
        [xxhash64("value"), "value"],
        max_examples,
        "rank",
    )
    examples = defaultdict(list)
    for kind, is_secret, value, _ in sorted(sample.collect()):
        examples[kind, is_secret].append(value)
    formats: dict[bool, dict[str, Automaton]] = {True: {}, False: {}}
    for (kind, is_secret), values in examples.items():
        if len(values) >= min_examples:
            formats[is_secret][kind] = infer_automaton(values)
        else:
            logger.warning(
                "Not learning the format '%s' from only %d examples", kind, len(values)
            )
    if not formats[False]:
        raise ValueError(
            "Secrets are scored against harmless strings, so at least one kind must be harmless."
        )
    return SecretScanner(formats[True], formats[False])


def label_assigned_values(docs: DataFrame, min_length: int = 16) -> DataFrame:
    """Extract labelled examples from the corpus: values with letters and digits assigned to a secret-like name.

    Values shorter than ``min_length`` are mostly user-chosen passwords. The rules detect them, but they have no
    format to learn.
    """
    matches = docs.select(
        explode(regexp_extract_all("text", lit(ASSIGNMENT_PATTERN), 0)).alias("match")
    )
    name, value = [
        regexp_extract("match", ASSIGNMENT_PATTERN, group) for group in (1, 2)
    ]
    labelled = matches.select(
        concat(lit("assigned_"), lower(name)).alias("kind"),
        lit(True).alias("is_secret"),
        value.alias("value"),
    )
    return labelled.filter(
        f"length(value) >= {min_length} AND value RLIKE '[0-9]' AND value RLIKE '[A-Za-z]'"
    )


def build_corpus_scanner(docs: DataFrame) -> SecretScanner:
    """Train a scanner on the common formats and the corpus examples from :func:`label_assigned_values`."""
    return learn_formats(
        build_format_examples(docs.sparkSession).unionByName(
            label_assigned_values(docs)
        )
    )


def scan_secrets(docs: DataFrame, scanner: SecretScanner) -> DataFrame:
    """Add ``secrets``: each finding's ``kind``, ``start`` and ``end`` (in code points), ``format`` and ``score``.

    The full match begins at ``match_start``: for an assignment it points to the name, and ``start`` to the value.
    ``kind`` is either a key of ``RULES``, whose matches are always reported, or ``LEARNED_KIND``. Findings of
    different kinds may overlap; ties on ``start`` follow rule order. Null and empty texts have no findings.
    Duplicate rows are preserved, an existing ``secrets`` column is overwritten, and empty input gives empty output.
    """
    return with_computed_columns(
        docs,
        lambda text: (scanner.find(text.decode(errors="replace")),),
        FINDINGS_SCHEMA,
        text_bytes(),
    )


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Redact each span of ``text`` reported by :func:`scan_secrets`. Nulls and all other data are unchanged."""

    def redact(raw_text: bytes | None) -> tuple[str | None]:
        if raw_text is None:
            return (None,)
        text = raw_text.decode(errors="replace")
        spans = merge_spans([finding[1:3] for finding in scanner.find(text)])
        boundaries = [0, *[offset for span in spans for offset in span], len(text)]
        return (
            placeholder.join(
                text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
            ),
        )

    return with_computed_columns(
        docs, redact, "text string", col("text").cast("binary")
    ).to(docs.schema.toNullable())

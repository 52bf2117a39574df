"""Allow or block URLs using explicit rules, falling back to boosted trees over features of the URL string.

Parsing, feature extraction, training and scoring all use DataFrame functions, so rows never leave the JVM.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    pmod,
    regexp_extract,
    split,
    struct,
    substring_index,
    translate,
    when,
)

from twinsift.llm.boosting import BoostedTrees, BoostingParams, fit_trees
from twinsift.llm.frames import columns_except
from twinsift.workspace import store

ALLOW, BLOCK = "allow", "block"
URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
OUTPUT_COLUMNS = ["host", "path", "rule", "verdict", "block_score"]
# Keywords found in the hostnames of gambling, drug-selling, adult and advertising sites.
BLOCKLIST_WORDS = "casino poker slots bets betting pills viagra porn xxx ads adserver track tracker".split()

# Reputation features are computed for the last one, two and three DNS labels of a host.
SUFFIX_LABELS = (1, 2, 3)
NUM_FOLDS = 5


def _regexp_count_sql(pattern: str, column: str) -> str:
    return f"regexp_count({column}, '{pattern}')"


def _digit_ratio_sql(column: str) -> str:
    return f"{_regexp_count_sql('[0-9]', column)} / greatest(length({column}), 1)"


def _entropy_sql(column: str) -> str:
    """Build a SQL expression for the character-level Shannon entropy of ``column``, in bits."""
    probability = f"(length({column}) - length(replace({column}, c))) / greatest(length({column}), 1)"
    probabilities = (
        f"transform(array_distinct(split({column}, '')), c -> {probability})"
    )
    return (
        f"aggregate({probabilities}, 0D, (bits, p) -> bits - if(p > 0, p * log2(p), 0))"
    )


LEXICAL_FEATURES = {
    "length": "length(url)",
    "host_length": "length(host)",
    "host_depth": _regexp_count_sql("[^.]+", "host"),
    "path_depth": _regexp_count_sql("[^/]+", "path"),
    "digit_ratio": _digit_ratio_sql("url"),
    "host_digit_ratio": _digit_ratio_sql("host"),
    "host_hyphens": _regexp_count_sql("-", "host"),
    "entropy": _entropy_sql("url"),
    "host_entropy": _entropy_sql("host"),
    "parameters": _regexp_count_sql("[^&]+", "query"),
    "query_length": "length(query)",
}
FEATURES = [
    *LEXICAL_FEATURES,
    *[f"suffix{num_labels}_risk" for num_labels in SUFFIX_LABELS],
]


@dataclass(frozen=True)
class UrlRule:
    """Applies ``verdict`` to URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK) or not self.host:
            raise ValueError(
                f"A rule needs a host, and '{ALLOW}' or '{BLOCK}' as its verdict."
            )


@dataclass(frozen=True)
class SuffixStatistics:
    """Smoothed host block rates per domain ``suffix`` and DNS label count (``labels``), plus the global prior.

    Uses out-of-fold target encoding: hosts are assigned to folds, and entry ``f`` of ``risks`` excludes fold ``f``.
    A host's own targets therefore never leak into its features, and the trees learn to generalize to unseen hosts.
    """

    table: DataFrame
    prior: float

    @classmethod
    def of(cls, labelled_urls: DataFrame) -> "SuffixStatistics":
        """Compute the rates. Each host counts once, as blocked if most of its URLs are, so no large site dominates."""
        mostly_blocked = expr("2 * count_if(blocked) > count(*) AS blocked")
        hosts = store(
            _parse_urls(labelled_urls, "blocked").groupBy("host").agg(mostly_blocked),
            "hosts",
        )
        num_hosts, num_blocked = hosts.agg(count("*"), count_if("blocked")).first()
        prior = (num_blocked + 1) / (num_hosts + 2)
        out_of_fold_masks = [_host_fold() != fold for fold in range(NUM_FOLDS)]
        risks = [
            (count_if(mask & col("blocked")) + prior) / (count_if(mask) + 1)
            for mask in out_of_fold_masks
        ]
        exploded_hosts = hosts.withColumn("labels", explode(lit(list(SUFFIX_LABELS))))
        suffix = expr("substring_index(host, '.', -labels) AS suffix")
        return cls(
            store(
                exploded_hosts.groupBy("labels", suffix).agg(
                    array(*risks).alias("risks")
                ),
                "suffixes",
            ),
            prior,
        )


@dataclass(frozen=True)
class UrlClassifier:
    """Boosted ``trees`` trained on ``FEATURES``, with the ``suffixes`` statistics used for the suffix risk features."""

    suffixes: SuffixStatistics
    trees: BoostedTrees


def train_url_classifier(
    labelled_urls: DataFrame, params: BoostingParams = BoostingParams()
) -> UrlClassifier:
    """Train a classifier on all rows, using ``url`` and the boolean label ``blocked``.

    Rows with a null in either column are dropped; duplicates count each time. With no rows, the model blocks nothing.
    """
    labelled_urls = labelled_urls.select("url", "blocked").dropna()
    suffix_stats = SuffixStatistics.of(labelled_urls)
    examples = url_features(labelled_urls, suffix_stats, "blocked")
    trees = fit_trees(
        examples.select(
            array(*FEATURES).alias("features"), col("blocked").alias("label")
        ),
        params,
    )
    return UrlClassifier(suffix_stats, trees)


def seed_labels(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    keywords: Sequence[str] = BLOCKLIST_WORDS,
) -> DataFrame:
    """Weakly label a crawl: ``blocked`` is true if the host contains a keyword, else false if a rule allows the URL.

    Block rules produce no labels because they mostly target site sections, which lexical features cannot predict.
    """
    has_keyword = arrays_overlap(split("host", "[^a-z]+"), lit(list(keywords)))
    blocked = when(has_keyword, True).when(
        _longest_matching_rule(rules)["verdict"] == ALLOW, False
    )
    return _parse_urls(pages).select("url", blocked.alias("blocked")).dropna()


def url_features(
    pages: DataFrame, suffix_stats: SuffixStatistics, *passthrough_cols: Column | str
) -> DataFrame:
    """Return ``passthrough_cols``, ``url``, ``host``, ``path`` and the ``FEATURES`` columns for each row.

    The planner broadcasts the suffix table if its measured size is small, and otherwise splits skewed suffix keys.
    """
    urls = _parse_urls(pages, *passthrough_cols)
    for num_labels in SUFFIX_LABELS:
        suffix_risks = suffix_stats.table.filter(col("labels") == num_labels).drop(
            "labels"
        )
        joined = urls.withColumn(
            "suffix", substring_index("host", ".", -num_labels)
        ).join(suffix_risks, "suffix", "left")
        risk = coalesce(get("risks", _host_fold()), lit(suffix_stats.prior))
        urls = joined.withColumn(f"suffix{num_labels}_risk", risk).drop(
            "suffix", "risks"
        )
    return urls.selectExpr(
        "* EXCEPT (query)",
        *[f"double({sql}) AS {name}" for name, sql in LEXICAL_FEATURES.items()],
    )


def filter_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add the ``host``, ``path``, matching ``rule``, ``verdict`` and ``block_score`` for each ``url``.

    The host follows the first ``://`` and has its ASCII letters lowercased. If the URL is null or has no ``://``, host
    and path are empty. The longest matching rule takes precedence, with ties going to the first. If no rule matches,
    a URL is blocked when its score exceeds ``threshold``. URLs are never truncated, duplicate rows get the same
    verdict, existing columns with these names are overwritten, and empty input produces empty output.
    """
    features = url_features(
        pages,
        classifier.suffixes,
        struct(*columns_except(pages, OUTPUT_COLUMNS)).alias("page"),
    )
    score = classifier.trees.probability(f"array({', '.join(FEATURES)})").alias(
        "block_score"
    )
    rule_and_score = struct(_longest_matching_rule(rules).alias("fit"), score)
    # The generator blocks predicate pushdown, so filtering on the verdict does not re-evaluate the trees.
    scored = features.select("page", "host", "path", inline(array(rule_and_score)))
    verdict = coalesce(
        "fit.verdict", when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    )
    return scored.select(
        "page.*", "host", "path", "fit.rule", verdict.alias("verdict"), "block_score"
    )


def _parse_urls(pages: DataFrame, *passthrough_cols: Column | str) -> DataFrame:
    """Return ``passthrough_cols`` plus non-null ``url``, ``host``, ``path`` and ``query`` columns."""
    url = coalesce("url", lit(""))
    host, path, query = [
        regexp_extract(url, URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    ]
    parts = {
        "url": url,
        "host": translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
        "query": query,
    }
    return pages.select(
        *passthrough_cols,
        inline(array(struct(*[part.alias(name) for name, part in parts.items()]))),
    )


def _host_fold() -> Column:
    return pmod(F.hash("host"), lit(NUM_FOLDS))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the ``rule`` name and ``verdict`` of the longest rule matching a parsed URL, or null if none matches."""
    rule_matches = [
        when(
            concat(lit("."), "host").endswith(f".{rule.host}")
            & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )

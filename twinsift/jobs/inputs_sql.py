"""CTEs and SQL expressions shared by the DuckDB reference queries."""

from twinsift.functions.text import WHITE_SPACE
from twinsift.operators.ensemble import FUZZY_SCORES

_WHITESPACE_ESCAPES = "".join(rf"\x{{{ord(character):x}}}" for character in WHITE_SPACE)
WORD_PATTERN_SQL = f"'[^{_WHITESPACE_ESCAPES}]+'"


def strip_sql(text: str) -> str:
    """Return SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{_WHITESPACE_ESCAPES}]+|[{_WHITESPACE_ESCAPES}]+$', '', 'g')"


def canonical(text: str) -> str:
    """Return SQL that trims and lowercases text, mapping missing-value placeholders to null."""
    return f"nullif(nullif(nullif(lower({strip_sql(text)}), ''), 'nan'), 'none')"


def nan_to_null_sql(score_expr: str) -> str:
    """Return SQL that maps NaN to null. It compares strings because Parquet statistics hide NaN from ``isnan``."""
    return f"if({score_expr}::VARCHAR LIKE '%nan', NULL, {score_expr})"


def round_score_sql(score_expr: str) -> str:
    """Return SQL that rounds to 4 decimals. Avoids ``round``, which multiplies first and can misround near ties."""
    return f"printf('%.4f', {score_expr})::DOUBLE"


def weighted_mean_sql(weights: dict[str, float | str]) -> str:
    """Return SQL for the weighted mean of the non-null scores."""
    weights = {
        score: f"{weight!r}e0" if isinstance(weight, float) else weight
        for score, weight in weights.items()
    }
    weighted_sum = " + ".join(
        f"coalesce({score} * {weight}, 0)" for score, weight in weights.items()
    )
    total_weight = " + ".join(
        f"if({score} IS NULL, 0, {weight})" for score, weight in weights.items()
    )
    return f"CASE WHEN {total_weight} > 0 THEN ({weighted_sum}) / ({total_weight}) END"


def final_score_sql(score_expr: str) -> str:
    """Return SQL for the final score: 1 for an exact match, otherwise the combined score, or 0 if that is null."""
    return f"if(exact_score = 1, 1, coalesce({score_expr}, 0))"


ORDERED_PAIR = "least(record1_id, record2_id) AS record1_id, greatest(record1_id, record2_id) AS record2_id"
FUZZY_MEAN = weighted_mean_sql(dict.fromkeys(FUZZY_SCORES, 0.4 / 3))

PRECISION_AND_RECALL = """
    true_positives / nullif(true_positives + false_positives, 0) AS match_precision,
    true_positives / nullif(true_positives + false_negatives, 0) AS match_recall,
    2 * true_positives / nullif(2 * true_positives + false_positives + false_negatives, 0) AS f1"""

CLEANED_CTE = f"""cleaned AS (
    SELECT * FROM (
        SELECT record_id, {canonical("name")} AS name, {canonical("address")} AS address,
               {canonical("city")} AS city, phone, category, updated_at
        FROM vendor_records)
    WHERE name IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL)"""

PRIOR_RESULTS_CTE = f"""prior AS (
    SELECT * REPLACE (coalesce({nan_to_null_sql("final_score")}, 0) AS final_score,
                      coalesce(lower(is_match) = 'true', false) AS is_match)
    FROM prior_results)"""

LABELS_CTE = f"""judged AS (
    SELECT {ORDERED_PAIR}, sum(if(is_same, 1, -1)) > 0 AS label
    FROM pair_labels WHERE is_same IS NOT NULL AND record1_id <> record2_id
    GROUP BY 1, 2 HAVING sum(if(is_same, 1, -1)) <> 0)"""

MERGED_SCORES_CTES = f"""best AS (
    SELECT {ORDERED_PAIR}, score_type, max({nan_to_null_sql("score")}) AS score
    FROM matcher_scores GROUP BY 1, 2, 3),
merged AS (
    SELECT record1_id, record2_id,
           max(score) FILTER (score_type = 'levenshtein_score') AS levenshtein_score,
           max(score) FILTER (score_type = 'jaro_winkler_score') AS jaro_winkler_score,
           max(score) FILTER (score_type = 'token_set_ratio_score') AS token_set_ratio_score,
           max(score) FILTER (score_type = 'graph_score') AS graph_score,
           max(score) FILTER (score_type = 'exact_score') AS exact_score,
           max(score) FILTER (score_type = 'ml_score') AS ml_score,
           count(score)::INT AS score_types,
           min(score) FILTER (score_type <> 'exact_score') AS lowest,
           max(score) FILTER (score_type <> 'exact_score') AS highest
    FROM best GROUP BY 1, 2),
decided AS (
    SELECT *, {final_score_sql(FUZZY_MEAN)} AS value, {round_score_sql("value")} AS final_score,
           round(value, 12) >= 0.75 AS is_match
    FROM merged)"""

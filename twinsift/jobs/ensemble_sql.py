"""DuckDB reference queries for the ``ensemble`` jobs."""

from twinsift.jobs.inputs_sql import (
    FUZZY_MEAN,
    LABELS_CTE,
    MERGED_SCORES_CTES,
    ORDERED_PAIR,
    PRECISION_AND_RECALL,
    PRIOR_RESULTS_CTE,
    final_score_sql,
    weighted_mean_sql,
    round_score_sql,
)
from twinsift.operators.ensemble import FUZZY_SCORES, SCORE_TYPES


def _decisions_sql(score_expr: str) -> str:
    return f"""
WITH {MERGED_SCORES_CTES}
SELECT record1_id, record2_id, {round_score_sql("value")} AS final_score, round(value, 12) >= 0.75 AS is_match
FROM (SELECT *, {final_score_sql(score_expr)} AS value FROM merged)
"""


def _vote_count_sql(threshold: str) -> str:
    score_exprs = (FUZZY_MEAN, "graph_score", "ml_score")
    return " + ".join(
        f"if(round({score_expr}, 12) >= {threshold}, 1, 0)"
        for score_expr in score_exprs
    )


MERGED_SCORES_SQL = (
    f"WITH {MERGED_SCORES_CTES} SELECT * EXCLUDE (lowest, highest) FROM merged"
)

MEAN_DECISIONS_SQL = f"""
WITH {MERGED_SCORES_CTES}
SELECT record1_id, record2_id, final_score, is_match, {", ".join(f"{round_score_sql(column)} AS {column}" for column in SCORE_TYPES)}
FROM decided
"""

_ALL_WEIGHTS = dict.fromkeys(FUZZY_SCORES, 0.4 / 3) | {
    "graph_score": 0.3,
    "ml_score": 0.3,
}

SUB_WEIGHTED_DECISIONS_SQL = _decisions_sql(
    weighted_mean_sql(dict(zip(FUZZY_SCORES, (0.13, 0.13, 0.14))))
)
ALL_MATCHER_DECISIONS_SQL = _decisions_sql(weighted_mean_sql(_ALL_WEIGHTS))
BEST_SCORE_DECISIONS_SQL = _decisions_sql("highest")
WORST_SCORE_DECISIONS_SQL = _decisions_sql("lowest")

VOTED_DECISIONS_SQL = f"""
WITH {MERGED_SCORES_CTES},
counted AS (SELECT *, {_vote_count_sql("0.75")} AS votes FROM merged)
SELECT record1_id, record2_id, votes, {final_score_sql("votes")}::DOUBLE AS final_score,
       coalesce(exact_score = 1, false) OR votes >= 2 AS is_match
FROM counted
"""

SETTING_OUTCOMES_SQL = f"""
WITH {MERGED_SCORES_CTES},
filled AS (
    SELECT setting_id, if(use_advanced, coalesce(aggregation_method, 'weighted_average'), 'weighted_average') AS method,
           coalesce(ensemble_threshold, 0.75) AS threshold, coalesce(required_votes, 1) AS needed,
           coalesce(fuzzy_weight, 0) AS whole,
           [coalesce(given, 0) FOR given IN [levenshtein_weight, jaro_winkler_weight, token_set_ratio_weight]] AS parts,
           use_advanced
    FROM ensemble_settings),
settings AS (
    SELECT *, if(use_advanced AND abs(list_sum(parts) - whole) <= 1e-6, parts, [whole / 3, whole / 3, whole / 3]) AS w,
           method IN ('weighted_average', 'max_score', 'min_score', 'majority_vote') AS known
    FROM filled),
tried AS (
    SELECT setting_id, exact_score, if(method = 'majority_vote', needed, threshold) AS bar,
           CASE method
               WHEN 'max_score' THEN highest
               WHEN 'min_score' THEN lowest
               WHEN 'majority_vote' THEN {_vote_count_sql("threshold")}
               ELSE {weighted_mean_sql(dict(zip(FUZZY_SCORES, ("w[1]", "w[2]", "w[3]"))))}
           END AS combined
    FROM settings JOIN merged ON known),
outcomes AS (
    SELECT setting_id, count(*) FILTER (exact_score = 1 OR round(coalesce(combined, 0), 12) >= bar) AS matches,
           avg({final_score_sql("combined")}) AS mean_final_score
    FROM tried GROUP BY 1)
SELECT setting_id, if(known, 'ok', 'rejected') AS status, if(known, coalesce(matches, 0), NULL) AS matched_pairs,
       mean_final_score
FROM settings LEFT JOIN outcomes USING (setting_id)
"""

AGREEMENT_SQL = f"""
WITH {MERGED_SCORES_CTES}
SELECT a.score_type AS type1, b.score_type AS type2, count(*) AS shared_pairs,
       count(*) FILTER (a.score >= 0.75 AND b.score >= 0.75) AS both_accept,
       count(*) FILTER (a.score >= 0.75 AND b.score < 0.75) AS only_first,
       count(*) FILTER (a.score < 0.75 AND b.score >= 0.75) AS only_second,
       count(*) FILTER (a.score < 0.75 AND b.score < 0.75) AS neither,
       avg(abs(a.score - b.score)) AS mean_gap
FROM best a JOIN best b USING (record1_id, record2_id)
WHERE a.score_type < b.score_type AND a.score IS NOT NULL AND b.score IS NOT NULL
GROUP BY 1, 2
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {MERGED_SCORES_CTES}, {LABELS_CTE},
tried AS (
    SELECT label, round(coalesce(value, 0), 12) AS reached, unnest(range(50, 101))::INT AS threshold_pct
    FROM judged LEFT JOIN decided USING (record1_id, record2_id)),
tallies AS (
    SELECT threshold_pct,
           count(*) FILTER (label AND reached >= threshold_pct / 100) AS true_positives,
           count(*) FILTER (NOT label AND reached >= threshold_pct / 100) AS false_positives,
           count(*) FILTER (label AND reached < threshold_pct / 100) AS false_negatives
    FROM tried GROUP BY 1)
SELECT *, {PRECISION_AND_RECALL} FROM tallies
"""

CHANGED_DECISIONS_SQL = f"""
WITH {MERGED_SCORES_CTES}, {PRIOR_RESULTS_CTE},
earlier AS (SELECT {ORDERED_PAIR}, bool_or(is_match) AS was, max(final_score) AS old_score FROM prior GROUP BY 1, 2)
SELECT record1_id, record2_id, if(is_match, 'gained', 'lost') AS change, old_score, final_score AS new_score
FROM earlier FULL JOIN decided USING (record1_id, record2_id)
WHERE coalesce(was, false) <> coalesce(is_match, false)
"""

PUBLISHED_PAIRS_SQL = f"""
WITH {MERGED_SCORES_CTES},
combined AS (
    SELECT record1_id, record2_id, d.final_score, d.is_match,
           if(p.final_score IS NULL, 'inserted', 'updated') AS outcome
    FROM decided d LEFT JOIN prior_results p USING (record1_id, record2_id)
    UNION ALL
    SELECT record1_id, record2_id, final_score, coalesce(lower(is_match) = 'true', false), 'kept'
    FROM prior_results ANTI JOIN decided USING (record1_id, record2_id))
SELECT * FROM combined
WHERE record1_id IN (SELECT record_id FROM vendor_records) AND record2_id IN (SELECT record_id FROM vendor_records)
"""

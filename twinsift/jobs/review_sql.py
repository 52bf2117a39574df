"""DuckDB reference queries for the jobs in ``review``."""

from twinsift.jobs.inputs_sql import (
    CLEANED_CTE,
    LABELS_CTE,
    ORDERED_PAIR,
    PRIOR_RESULTS_CTE,
    strip_sql,
    nan_to_null_sql,
)
from twinsift.operators.payloads import PAYLOAD_SCORES
from twinsift.settings import VENDOR_COLUMNS


def _json_string_sql(parent_key: str, key: str, alias: str) -> str:
    return f"if(json_type(doc, '$.{parent_key}.{key}') = 'VARCHAR', doc ->> '$.{parent_key}.{key}', NULL) AS {alias}"


def _json_score_sql(key: str) -> str:
    is_numeric = f"json_type(doc, '$.scores.{key}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"nullif(if({is_numeric}, doc ->> '$.scores.{key}', NULL)::DOUBLE, 'NaN') AS {key}"


def _last_json_value_sql(key: str) -> str:
    return f"json_extract_string(doc, '$.*')[-list_position(list_reverse(json_keys(doc)), '{key}')]"


def _json_object_sql(expr: str) -> str:
    """Build SQL that nulls anything but a valid JSON object, also rejecting the trailing commas DuckDB accepts."""
    has_trailing_comma = rf"""regexp_matches(regexp_replace({expr}, '"(?:[^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}}]')"""
    return f"if(starts_with({expr}, '{{') AND json_valid({expr}) AND NOT {has_trailing_comma}, {expr}, NULL)"


_REVIEW_BAND_SQL = """CASE WHEN final_score >= 0.95 THEN 'auto_match' WHEN final_score <= 0.2 THEN 'auto_no_match'
                WHEN final_score >= 0.7 THEN 'review' ELSE 'skipped' END AS band,
           printf('Final score (%.4f) is ', final_score) || CASE band
                WHEN 'auto_match' THEN 'above auto-match threshold (0.95).'
                WHEN 'auto_no_match' THEN 'below auto-non-match threshold (0.20).'
                WHEN 'skipped' THEN 'below LLM call threshold (0.70).' END AS explanation"""

PAYLOADS_CTE = f"""payloads AS MATERIALIZED (
    SELECT payload_id, {", ".join(_json_string_sql("metadata", id_column, id_column) for id_column in ("record1_id", "record2_id"))},
           {", ".join(_json_string_sql(side, key, f"{side}_{key}") for side in ("record1", "record2") for key in VENDOR_COLUMNS)},
           {", ".join(map(_json_score_sql, PAYLOAD_SCORES))}
    FROM (SELECT payload_id, {strip_sql("line")} AS text, {_json_object_sql("text")} AS doc FROM payload_lines)
    WHERE doc IS NOT NULL)"""

REPLIES_CTES = f"""bodies AS MATERIALIZED (
    SELECT DISTINCT *, {strip_sql("coalesce(reply_text, '')")} AS text,
           regexp_extract(text, '(?s)```json(.*?)```', 1) AS fenced,
           if(regexp_matches(text, '(?s)```json.*```'), {strip_sql("fenced")}, text) AS body
    FROM review_replies),
replies AS MATERIALIZED (
    SELECT reply_id, payload_id, record1_id, record2_id, replied_at,
           coalesce(list_has_all(json_keys(doc), ['llm_verdict', 'llm_explanation']), false) AS is_valid,
           if(is_valid, {_last_json_value_sql("llm_verdict")}, 'error') AS llm_verdict,
           if(is_valid, {_last_json_value_sql("llm_explanation")}, substr(text, 1, 200)) AS llm_explanation
    FROM (SELECT *, {_json_object_sql("body")} AS doc FROM bodies)),
pair_verdicts AS (
    SELECT {ORDERED_PAIR}, first(llm_verdict ORDER BY replied_at DESC, reply_id DESC) AS llm_verdict
    FROM replies WHERE is_valid AND record1_id IS NOT NULL AND record2_id IS NOT NULL GROUP BY 1, 2)"""

_ADJUDICATED_CTES = f"""{PAYLOADS_CTE}, {REPLIES_CTES},
banded AS (SELECT *, {_REVIEW_BAND_SQL} FROM (SELECT * REPLACE (coalesce(final_score, 0) AS final_score) FROM payloads)),
latest AS (
    SELECT * FROM replies
    QUALIFY row_number() OVER (PARTITION BY payload_id ORDER BY replied_at DESC, reply_id DESC) = 1),
adjudicated AS (
    SELECT payload_id, b.record1_id, b.record2_id, final_score, band,
           CASE WHEN band <> 'review' THEN band WHEN reply_id IS NULL THEN 'error'
                ELSE r.llm_verdict END AS llm_verdict,
           CASE WHEN band <> 'review' THEN explanation WHEN reply_id IS NULL THEN ''
                ELSE r.llm_explanation END AS llm_explanation
    FROM banded b LEFT JOIN latest r USING (payload_id))"""

PAIR_PAYLOADS_SQL = f"""
WITH {CLEANED_CTE},
records AS (SELECT record_id, struct_pack(name, address, city, phone, category) AS record FROM cleaned)
SELECT record1_id, record2_id, a.record AS record1, b.record AS record2,
       struct_pack({", ".join(f"{score_type} := {nan_to_null_sql(score_type)}" for score_type in (*PAYLOAD_SCORES, "exact_score"))}) AS scores
FROM prior_results LEFT JOIN records a ON a.record_id = record1_id LEFT JOIN records b ON b.record_id = record2_id
"""

FLAT_PAYLOADS_SQL = f"WITH {PAYLOADS_CTE} SELECT * FROM payloads"

BANDED_PAIRS_SQL = f"WITH {PRIOR_RESULTS_CTE} SELECT record1_id, record2_id, final_score, {_REVIEW_BAND_SQL} FROM prior"

PARSED_REPLIES_SQL = f"WITH {REPLIES_CTES} SELECT reply_id, payload_id, is_valid, llm_verdict, llm_explanation FROM replies"

ADJUDICATED_PAYLOADS_SQL = (
    f"WITH {_ADJUDICATED_CTES} SELECT * EXCLUDE (band) FROM adjudicated"
)

VERDICT_COUNTS_SQL = f"""
WITH {_ADJUDICATED_CTES}
SELECT llm_verdict, count(*) AS pairs, count(*) / sum(count(*)) OVER () AS share, avg(final_score) AS mean_final_score,
       count(*) FILTER (band = 'review') AS sent_to_review
FROM adjudicated GROUP BY 1
"""

OPEN_REVIEWS_SQL = f"""
WITH {PAYLOADS_CTE}, {REPLIES_CTES}
SELECT payload_id, final_score, count(reply_id) AS attempts, max(replied_at) AS last_replied_at,
       if(attempts = 0, 'unanswered', 'failed') AS reason
FROM payloads LEFT JOIN replies USING (payload_id) WHERE final_score >= 0.7 AND final_score < 0.95
GROUP BY 1, 2 HAVING count(*) FILTER (is_valid) = 0
"""

VERDICT_ACCURACY_SQL = f"""
WITH {REPLIES_CTES}, {LABELS_CTE},
counts AS (
    SELECT if(llm_verdict IN ('match', 'no_match'), llm_verdict, 'other') AS verdict_class, count(*) AS pairs,
           count(*) FILTER (label) AS labelled_same, count(*) FILTER (NOT label) AS labelled_different
    FROM pair_verdicts LEFT JOIN judged USING (record1_id, record2_id) GROUP BY 1)
SELECT *, CASE verdict_class WHEN 'match' THEN labelled_same WHEN 'no_match' THEN labelled_different END
          / nullif(labelled_same + labelled_different, 0) AS accuracy
FROM counts
"""

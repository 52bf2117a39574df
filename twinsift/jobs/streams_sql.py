"""DuckDB reference queries for the stored output of the jobs in ``streams`` after all input is processed."""

from twinsift.jobs.clustering_sql import cluster_ctes
from twinsift.jobs.inputs_sql import (
    MERGED_SCORES_CTES,
    ORDERED_PAIR,
    canonical,
    nan_to_null_sql,
)
from twinsift.jobs.records_sql import UPDATED_MASTER_SQL
from twinsift.jobs.review_sql import PAYLOADS_CTE, REPLIES_CTES
from twinsift.settings import MATCH_COLUMNS

_NORMALIZED_COLUMNS_SQL = f"* REPLACE ({', '.join(f'{canonical(column)} AS {column}' for column in MATCH_COLUMNS)})"

VALIDATED_CHANGES_SQL = f"""
SELECT DISTINCT change_id, record_id, changed_at,
       CASE WHEN record_id IS NULL OR changed_at IS NULL OR coalesce(change_type, '') NOT IN ('upsert', 'delete')
                THEN 'invalid'
            WHEN change_type = 'delete' THEN 'delete'
            WHEN name || address || city IS NULL THEN 'incomplete'
            ELSE 'clean' END AS status,
       name, address, city
FROM (SELECT {_NORMALIZED_COLUMNS_SQL} FROM vendor_feed)
"""

CURRENT_MASTER_SQL = f"""
SELECT * EXCLUDE (outcome) FROM (SELECT {_NORMALIZED_COLUMNS_SQL} FROM ({UPDATED_MASTER_SQL}))
WHERE name || address || city IS NOT NULL
"""

DUPLICATE_ENTRIES_SQL = f"""
WITH entered AS (SELECT *, epoch_us(changed_at) AS micros FROM ({VALIDATED_CHANGES_SQL}) WHERE status = 'clean')
SELECT a.change_id AS change1_id, b.change_id AS change2_id, a.record_id AS record1_id, b.record_id AS record2_id,
       abs(a.micros - b.micros) // 1000000 AS seconds_apart
FROM entered a JOIN entered b USING (name, address, city)
WHERE a.change_id < b.change_id AND a.record_id <> b.record_id AND abs(a.micros - b.micros) <= 604800000000
"""

CURRENT_DECISIONS_SQL = f"""
WITH {MERGED_SCORES_CTES}, times AS (SELECT {ORDERED_PAIR}, max(scored_at) AS last_scored_at FROM matcher_scores GROUP BY 1, 2)
SELECT record1_id, record2_id, final_score, is_match, score_types, last_scored_at
FROM decided JOIN times USING (record1_id, record2_id)
"""

HOURLY_METRICS_SQL = f"""
SELECT date_trunc('hour', make_timestamp(epoch_us(scored_at))) AS hour_start, score_type, count(*) AS reported,
       count(*) - count(usable) AS unusable, count(*) FILTER (usable >= 0.75) AS accepted, avg(usable) AS mean_score
FROM (SELECT DISTINCT *, {nan_to_null_sql("score")} AS usable FROM matcher_scores) GROUP BY 1, 2
"""

CURRENT_CLUSTERS_SQL = f"""
WITH RECURSIVE links AS (SELECT * FROM matcher_scores WHERE {nan_to_null_sql("score")} >= 0.95 AND record1_id <> record2_id),
{cluster_ctes("clustered", "FROM links", "SELECT DISTINCT unnest([record1_id, record2_id]) AS record_id FROM links")}
SELECT * FROM clustered
"""

TIMELY_VERDICTS_SQL = f"""
WITH {PAYLOADS_CTE}, {REPLIES_CTES}
SELECT p.payload_id, queued_at, if(reply_id IS NULL, 'overdue', 'answered') AS status, reply_id, llm_verdict
FROM payloads p JOIN payload_lines l ON l.payload_id = p.payload_id
LEFT JOIN replies r
    ON r.payload_id = p.payload_id AND is_valid AND replied_at BETWEEN queued_at AND queued_at + INTERVAL 1 HOUR
WHERE final_score >= 0.7 AND final_score < 0.95
QUALIFY row_number() OVER (PARTITION BY p.payload_id ORDER BY replied_at, reply_id) = 1
"""

"""DuckDB reference queries for the jobs in ``reporting``."""

from twinsift.jobs.inputs_sql import PRIOR_RESULTS_CTE, round_score_sql, nan_to_null_sql

_MATCHES_CTES = f"{PRIOR_RESULTS_CTE}, matches AS (SELECT * FROM prior WHERE is_match)"

_TOP_RECORDS_CTES = f"""{_MATCHES_CTES},
leaders AS (
    SELECT row_number() OVER (ORDER BY count(*) DESC, id)::INT AS record_rank, id
    FROM (SELECT unnest([record1_id, record2_id]) AS id FROM matches) GROUP BY id QUALIFY record_rank <= 5)"""

_PARSED_LOGS_CTE = r"""logged AS (
    SELECT run_id, line_no,
           regexp_extract(line, '(?s)Loaded input .* -> ([0-9]+) rows,', 1) AS total_records,
           regexp_extract(line, 'Completed ([0-9]+) comparisons\.', 1) AS record_pairs_evaluated,
           regexp_extract(line, 'Fuzzy matcher found ([0-9]+) matched pairs;', 1) AS matched_pairs,
           regexp_extract(line, 'Generated ensemble output with ([0-9]+) rows\.', 1) AS clusters_formed
    FROM run_log_lines)"""

_LATEST_METRICS_SQL = ", ".join(
    f"try_cast(last({name} ORDER BY run_id, line_no) FILTER ({name} <> '') AS BIGINT) AS {name}"
    for name in (
        "total_records",
        "record_pairs_evaluated",
        "matched_pairs",
        "clusters_formed",
    )
)

RUN_METRICS_SQL = f"WITH {_PARSED_LOGS_CTE} SELECT run_id, {_LATEST_METRICS_SQL} FROM logged GROUP BY run_id"

REPORT_METRICS_SQL = f"""
WITH {_PARSED_LOGS_CTE}, {_TOP_RECORDS_CTES}
SELECT {_LATEST_METRICS_SQL},
       (SELECT count(*) FROM prior) AS total_final_pairs,
       (SELECT count(*) FROM matches) AS total_matched_pairs,
       (SELECT avg(final_score) FROM matches) AS average_final_score,
       (SELECT count(*) FROM prior WHERE final_score >= 0.7 AND final_score < 0.95) AS llm_review_required,
       (SELECT coalesce(list(id ORDER BY record_rank), []) FROM leaders) AS top_record_ids
FROM logged
"""

STAGE_TIMINGS_SQL = r"""
WITH split AS (
    SELECT DISTINCT run_id, line_no,
           regexp_extract(line, '(?s)^(\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d,\d{3}) - ([A-Z]+) - (.*)',
                          ['stamp', 'level', 'message']) AS entry
    FROM run_log_lines),
entries AS (
    SELECT run_id, line_no, try_strptime(entry.stamp, '%Y-%m-%d %H:%M:%S,%g') AS logged_at,
           if(logged_at IS NULL, NULL, entry.level) AS level,
           regexp_extract(if(logged_at IS NULL, '', entry.message), '^(.*) completed in (\d+(?:\.\d+)?)s$',
                          ['stage', 'elapsed']) AS done
    FROM split),
runs AS (
    SELECT run_id, min(logged_at) AS started_at, max(logged_at) AS ended_at,
           (arg_max(done.elapsed, line_no) FILTER (done.stage = 'Data load'))::DOUBLE AS loaded,
           (arg_max(done.elapsed, line_no) FILTER (done.stage = 'Preprocessing'))::DOUBLE AS prepared,
           (arg_max(done.elapsed, line_no) FILTER (done.stage = 'Matcher execution'))::DOUBLE AS searched,
           count(*) FILTER (level = 'WARNING') AS warnings, count(*) FILTER (level = 'ERROR') AS errors
    FROM entries GROUP BY run_id)
SELECT run_id, started_at, ended_at, loaded AS load_seconds, prepared - loaded AS preprocess_seconds,
       searched - prepared AS match_seconds, warnings, errors
FROM runs
"""

SCORE_STATISTICS_SQL = f"WITH {_MATCHES_CTES} " + " UNION ALL ".join(
    f"""SELECT '{name}' AS score_name, count(*) AS matched_pairs, count(score) AS scored_pairs,
               avg(score) AS mean_score, min(score) AS min_score, max(score) AS max_score
        FROM (SELECT {nan_to_null_sql(name)} AS score FROM matches)"""
    for name in (
        "final_score",
        "levenshtein_score",
        "jaro_winkler_score",
        "token_set_ratio_score",
        "exact_score",
    )
)

TOP_PAIRS_SQL = f"""
WITH {_MATCHES_CTES}
SELECT row_number() OVER (ORDER BY final_score DESC, record1_id, record2_id)::INT AS pair_rank,
       record1_id, record2_id, final_score
FROM matches QUALIFY pair_rank <= 5
"""

TOP_NEIGHBOURHOODS_SQL = f"""
WITH {_TOP_RECORDS_CTES}
SELECT record_rank, id AS representative_id, count(*) AS matched_pairs,
       {round_score_sql("avg(final_score)")} AS avg_match_score,
       list_sort(list_distinct(list(record1_id) || list(record2_id)))[:4]::VARCHAR[] AS members_sample
FROM leaders JOIN matches ON id IN (record1_id, record2_id) GROUP BY 1, 2
"""

TOP_MATCHES_PER_RECORD_SQL = f"""
WITH {_MATCHES_CTES},
ends AS (
    SELECT unnest([record1_id, record2_id]) AS id, unnest([record2_id, record1_id]) AS partner_id, final_score
    FROM matches WHERE record1_id <> record2_id),
partnered AS (SELECT id, partner_id, max(final_score) AS final_score FROM ends GROUP BY 1, 2)
SELECT id AS record_id, row_number() OVER (PARTITION BY id ORDER BY final_score DESC, partner_id)::INT AS match_rank,
       partner_id, name AS partner_name, final_score, count(*) OVER (PARTITION BY id) AS partners
FROM partnered LEFT JOIN vendor_records v ON v.record_id = partner_id QUALIFY match_rank <= 3
"""

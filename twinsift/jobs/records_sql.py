"""DuckDB reference queries for the jobs in ``records``."""

from twinsift.jobs.inputs_sql import CLEANED_CTE, canonical

CLEANED_RECORDS_SQL = f"WITH {CLEANED_CTE} SELECT * FROM cleaned"

COLUMN_PROFILE_SQL = f"""
WITH {CLEANED_CTE},
cells AS (
    SELECT column_name, raw, {canonical("raw")} AS value
    FROM vendor_records UNPIVOT INCLUDE NULLS (raw FOR column_name IN (name, address, city, phone, category))),
top AS (
    SELECT column_name, value AS top_value, count(*) AS top_count FROM cells WHERE value IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY column_name ORDER BY top_count DESC, top_value) = 1)
SELECT column_name, count(*) AS rows_loaded, (SELECT count(*) FROM cleaned) AS rows_kept,
       count(*) - count(raw) AS null_values, count(*) - count(value) AS missing_values,
       count(DISTINCT value) AS distinct_values, max(length(value))::INT AS max_length, top_value, top_count
FROM cells LEFT JOIN top USING (column_name)
GROUP BY column_name, top_value, top_count
"""

EXACT_GROUPS_SQL = f"""
WITH {CLEANED_CTE}
SELECT record_id, min(record_id) OVER equals AS kept_id, count(*) OVER equals AS group_size,
       record_id <> kept_id AS is_duplicate
FROM cleaned WINDOW equals AS (PARTITION BY name, address, city)
"""

UPDATED_MASTER_SQL = """
WITH winners AS (
    SELECT * FROM vendor_feed
    WHERE record_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY changed_at DESC, change_id DESC) = 1),
applied AS (
    SELECT w.*, v.record_id IS NULL AS is_new FROM winners w LEFT JOIN vendor_records v ON v.record_id = w.record_id
    WHERE v.updated_at IS NULL OR v.updated_at <= w.changed_at)
SELECT record_id, name, address, city, phone, category, changed_at AS updated_at,
       if(is_new, 'inserted', 'updated') AS outcome
FROM applied WHERE change_type = 'upsert'
UNION ALL
SELECT record_id, name, address, city, phone, category, updated_at, 'unchanged'
FROM vendor_records ANTI JOIN applied USING (record_id)
"""

"""DuckDB reference queries for the ``graph`` jobs that do not use edit distance."""

from twinsift.jobs.inputs_sql import CLEANED_CTE, strip_sql

VALUE_LINKS_SQL = f"""
WITH {CLEANED_CTE},
links AS (
    SELECT record_id, label, {strip_sql("raw")} AS node_value
    FROM (SELECT record_id, unnest(['Name', 'Address', 'City', 'Phone', 'Category']) AS label,
                 unnest([name, address, city, phone, category]) AS raw FROM cleaned))
SELECT record_id, label, 'HAS_' || upper(label) AS relationship, node_value,
       count(*) OVER (PARTITION BY label, node_value) AS node_degree
FROM links WHERE node_value <> ''
"""

SHARED_VALUE_PAIRS_SQL = f"""
WITH links AS (
    SELECT record_id, place, {strip_sql("[name, address, phone][place]")} AS value
    FROM (SELECT *, unnest([1, 2, 3]) AS place FROM vendor_records))
SELECT a.record_id AS record1_id, b.record_id AS record2_id, count(*) / 3 AS graph_score,
       list(['Name', 'Address', 'Phone'][place] ORDER BY place) AS reasons
FROM links a JOIN links b USING (place, value) WHERE a.record_id < b.record_id AND value <> ''
GROUP BY 1, 2 HAVING count(*) >= 2
"""

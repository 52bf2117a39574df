"""DuckDB reference queries for the ``clustering`` jobs. The greedy jobs are tested by brute force instead."""

from twinsift.jobs.inputs_sql import (
    LABELS_CTE,
    MERGED_SCORES_CTES,
    ORDERED_PAIR,
    PRECISION_AND_RECALL,
    PRIOR_RESULTS_CTE,
    canonical,
)
from twinsift.jobs.review_sql import REPLIES_CTES
from twinsift.settings import VENDOR_COLUMNS


def cluster_ctes(
    name: str, edges_sql: str, nodes_sql: str = "SELECT record_id FROM vendor_records"
) -> str:
    """Build CTEs that assign nodes to connected components, traversing from each node with no smaller neighbour."""
    return f"""{name}_steps AS MATERIALIZED (
    SELECT unnest([record1_id, record2_id]) AS here, unnest([record2_id, record1_id]) AS there FROM ({edges_sql})),
{name}_reach (record_id, root) AS (
    SELECT here, here FROM {name}_steps GROUP BY here HAVING here < min(there)
    UNION SELECT there, root FROM {name}_reach JOIN {name}_steps ON here = record_id WHERE there > root),
{name} AS (
    SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
    FROM (SELECT record_id, coalesce(min(root), record_id) AS cluster_id
          FROM ({nodes_sql}) LEFT JOIN {name}_reach USING (record_id) GROUP BY record_id))"""


def _edges_sql(pairs_sql: str) -> str:
    return f"""SELECT {ORDERED_PAIR}, max(final_score) AS strength FROM ({pairs_sql})
    WHERE record1_id <> record2_id AND record1_id IN (SELECT record_id FROM vendor_records)
      AND record2_id IN (SELECT record_id FROM vendor_records)
    GROUP BY 1, 2"""


_EDGE_CTES = f"RECURSIVE {PRIOR_RESULTS_CTE}, links AS MATERIALIZED ({_edges_sql('FROM prior WHERE is_match')})"
_CLUSTERED_CTES = f"{_EDGE_CTES}, {cluster_ctes('clustered', 'FROM links')}"
_THRESHOLD_LEVELS = (75, 85, 95)

CLUSTERS_SQL = f"WITH {_CLUSTERED_CTES} SELECT * FROM clustered"

CANONICAL_RECORDS_SQL = f"""
WITH {_CLUSTERED_CTES}
SELECT cluster_id, cluster_size, record_id AS canonical_id,
       list_count([{", ".join(map(canonical, VENDOR_COLUMNS))}])::INT AS filled_fields, {", ".join(VENDOR_COLUMNS)}
FROM clustered JOIN vendor_records USING (record_id)
QUALIFY row_number() OVER (PARTITION BY cluster_id ORDER BY filled_fields DESC, record_id) = 1
"""

GOLDEN_RECORDS_SQL = f"""
WITH {_CLUSTERED_CTES},
cells AS (
    SELECT record_id, updated_at, field, {canonical("raw")} AS value
    FROM vendor_records UNPIVOT INCLUDE NULLS (raw FOR field IN ({", ".join(VENDOR_COLUMNS)}))),
ranked AS (
    SELECT cluster_id, cluster_size, field, value, row_number() OVER (
               PARTITION BY cluster_id, field
               ORDER BY value IS NULL, count(*) DESC, max(updated_at) DESC NULLS LAST, value) AS place
    FROM clustered JOIN cells USING (record_id) GROUP BY 1, 2, 3, 4)
SELECT cluster_id, cluster_size,
       {", ".join(f"max(value) FILTER (field = '{column}' AND place = 1) AS {column}" for column in VENDOR_COLUMNS)},
       (count(value) FILTER (place = 2))::INT AS disputed_fields
FROM ranked GROUP BY 1, 2
"""

CLUSTER_CONFIDENCE_SQL = f"""
WITH {_CLUSTERED_CTES}
SELECT cluster_id, cluster_size, count(*) AS links, count(*) / (cluster_size * (cluster_size - 1) / 2) AS density,
       avg(strength) AS mean_strength, min(strength) AS min_strength,
       density < 0.5 OR round(mean_strength, 12) < 0.85 AS low_confidence
FROM links JOIN clustered ON record_id = record1_id GROUP BY 1, 2
"""

CLUSTER_LEVELS_SQL = f"""
WITH {_EDGE_CTES},
{", ".join(cluster_ctes(f"level{level}", f"FROM links WHERE strength >= {level} / 100") for level in _THRESHOLD_LEVELS)}
SELECT record_id, threshold_pct, cluster_id, cluster_size
FROM ({" UNION ALL ".join(f"SELECT *, {level} AS threshold_pct FROM level{level}" for level in _THRESHOLD_LEVELS)})
"""

REVIEWED_CLUSTERS_SQL = f"""
WITH RECURSIVE {PRIOR_RESULTS_CTE}, {REPLIES_CTES},
settled AS MATERIALIZED (
    SELECT record1_id, record2_id,
           CASE WHEN strength >= 0.95 THEN 'match' WHEN strength >= 0.7 THEN llm_verdict END AS verdict
    FROM ({_edges_sql("FROM prior")}) LEFT JOIN pair_verdicts USING (record1_id, record2_id)),
{cluster_ctes("clustered", "FROM settled WHERE verdict = 'match'")},
disputes AS (
    SELECT a.cluster_id, count(*) AS rejected
    FROM settled JOIN clustered a ON a.record_id = record1_id JOIN clustered b ON b.record_id = record2_id
    WHERE verdict = 'no_match' AND a.cluster_id = b.cluster_id GROUP BY 1)
SELECT record_id, cluster_id, cluster_size, coalesce(rejected, 0) AS conflicts
FROM clustered LEFT JOIN disputes USING (cluster_id)
"""

CLUSTER_CHANGES_SQL = f"""
WITH {_CLUSTERED_CTES}, {MERGED_SCORES_CTES}, {cluster_ctes("renewed", _edges_sql("FROM decided WHERE is_match"))}
SELECT a.cluster_id AS old_cluster_id, b.cluster_id AS new_cluster_id, count(*) AS shared_records,
       CASE WHEN count(*) = a.cluster_size THEN if(count(*) = b.cluster_size, 'same', 'merged')
            ELSE if(count(*) = b.cluster_size, 'split', 'regrouped') END AS change
FROM clustered a JOIN renewed b USING (record_id) GROUP BY a.cluster_id, b.cluster_id, a.cluster_size, b.cluster_size
"""

CLUSTER_ACCURACY_SQL = f"""
WITH levels AS ({CLUSTER_LEVELS_SQL}), {LABELS_CTE},
tallies AS (
    SELECT a.threshold_pct,
           count(*) FILTER (label AND a.cluster_id = b.cluster_id) AS true_positives,
           count(*) FILTER (NOT label AND a.cluster_id = b.cluster_id) AS false_positives,
           count(*) FILTER (label AND a.cluster_id <> b.cluster_id) AS false_negatives
    FROM judged JOIN levels a ON a.record_id = record1_id
    JOIN levels b ON b.record_id = record2_id AND b.threshold_pct = a.threshold_pct GROUP BY 1)
SELECT *, {PRECISION_AND_RECALL} FROM tallies
"""

CONTRADICTED_LABELS_SQL = f"""
WITH RECURSIVE {LABELS_CTE},
{cluster_ctes("same", "FROM judged WHERE label", "SELECT DISTINCT unnest([record1_id, record2_id]) record_id FROM judged")}
SELECT a.cluster_id, record1_id, record2_id
FROM judged JOIN same a ON a.record_id = record1_id JOIN same b ON b.record_id = record2_id
WHERE NOT label AND a.cluster_id = b.cluster_id
"""

"""DuckDB reference queries for the ``blocking`` jobs."""

from twinsift.jobs.inputs_sql import CLEANED_CTE, LABELS_CTE, WORD_PATTERN_SQL

_BLOCKING_CTES = f"""{CLEANED_CTE},
blocks AS (
    SELECT record_id, unnest([1, 2, 3]) AS place, unnest(['name_city', 'address_city', 'stem_number']) AS rule,
           unnest([[name, city], [address, city], [substr(name, 1, 3), regexp_extract(address, {WORD_PATTERN_SQL})]]) AS block
    FROM cleaned),
paired AS (
    SELECT a.record_id AS record1_id, b.record_id AS record2_id, place, rule
    FROM blocks a JOIN blocks b USING (place, rule, block) WHERE a.record_id < b.record_id)"""

CANDIDATE_PAIRS_SQL = f"""
WITH {_BLOCKING_CTES} SELECT record1_id, record2_id, list(rule ORDER BY place) AS rules FROM paired GROUP BY 1, 2
"""

RULE_QUALITY_SQL = f"""
WITH {_BLOCKING_CTES}, {LABELS_CTE},
known AS (
    SELECT * FROM judged
    WHERE label AND record1_id IN (SELECT record_id FROM cleaned) AND record2_id IN (SELECT record_id FROM cleaned)),
candidates AS (SELECT rule, record1_id, record2_id FROM paired UNION SELECT 'any', record1_id, record2_id FROM paired),
sizes AS (SELECT rule, count(*) AS size FROM blocks GROUP BY rule, block),
figures AS (
    SELECT rule,
           if(rule = 'any', NULL, (SELECT count(*) FROM sizes s WHERE s.rule = r.rule AND size > 1)) AS blocks,
           if(rule = 'any', NULL, (SELECT coalesce(max(size), 0) FROM sizes s WHERE s.rule = r.rule)) AS largest_block,
           (SELECT count(*) FROM candidates c WHERE c.rule = r.rule) AS candidate_pairs,
           (SELECT count(*) FROM known) AS true_pairs,
           (SELECT count(*) FROM candidates c JOIN known USING (record1_id, record2_id) WHERE c.rule = r.rule) AS found
    FROM (VALUES ('name_city'), ('address_city'), ('stem_number'), ('any')) r (rule))
SELECT rule, blocks, largest_block, candidate_pairs,
       1 - candidate_pairs / (SELECT nullif(count(*) * (count(*) - 1) / 2, 0) FROM cleaned) AS reduction,
       true_pairs, found AS true_found, found / nullif(true_pairs, 0) AS pair_recall
FROM figures
"""

SHARED_WORD_PAIRS_SQL = f"""
WITH {CLEANED_CTE},
words AS (
    SELECT record_id, 'name' AS field, unnest(regexp_extract_all(name, {WORD_PATTERN_SQL})) AS word FROM cleaned
    UNION SELECT record_id, 'address', unnest(regexp_extract_all(address, {WORD_PATTERN_SQL})) FROM cleaned),
kept AS (SELECT *, count(*) OVER (PARTITION BY field, word) AS size FROM words QUALIFY size <= 50)
SELECT a.record_id AS record1_id, b.record_id AS record2_id, count(*)::INT AS shared_blocks, sum(1 / a.size) AS weight
FROM kept a JOIN kept b USING (field, word) WHERE a.record_id < b.record_id
GROUP BY 1, 2 HAVING count(*) >= 2
"""

"""DuckDB reference queries for the equality matchers in ``matching``.

DuckDB's string distances count bytes rather than code points, so the fuzzy jobs are tested by brute force.
"""

from twinsift.jobs.inputs_sql import CLEANED_CTE

EXACT_PAIRS_SQL = f"""
WITH {CLEANED_CTE}
SELECT a.record_id AS record1_id, b.record_id AS record2_id, 1::DOUBLE AS exact_score,
       'exact_score' AS score_type, 'exact_matcher' AS source
FROM cleaned a JOIN cleaned b USING (name, address, city) WHERE a.record_id < b.record_id
"""

NORMALIZED_PAIRS_SQL = rf"""
WITH {CLEANED_CTE},
keyed AS (
    SELECT record_id, [name, address, city] AS texts,
           [regexp_replace(strip_accents(text), '[^\pL\p{{Nd}}]', '', 'g') FOR text IN [name, address, city]] AS letters
    FROM cleaned)
SELECT a.record_id AS record1_id, b.record_id AS record2_id, 1::DOUBLE AS normalized_score,
       a.texts = b.texts AS is_exact
FROM keyed a JOIN keyed b USING (letters) WHERE a.record_id < b.record_id AND NOT list_contains(letters, '')
"""

"""Reference SQL (DuckDB dialect) for the table checks and key matches.

Written independently of the DataFrame code, over tables registered under
their names, so tests can compare the two.
"""

from __future__ import annotations

from ..layout import FEED_COLUMNS

LOAD_SUMMARY_SQL = """
SELECT label, row_count, label || ': ' || row_count::VARCHAR AS line FROM (
    SELECT 1 AS pos, 'Students' AS label, (SELECT count(*) FROM sat_student) AS row_count
    UNION ALL SELECT 2, 'Demographics', (SELECT count(*) FROM sat_demographics)
    UNION ALL SELECT 3, 'Scores', (SELECT count(*) FROM sat_scores)
    UNION ALL SELECT 4, 'Schools', (SELECT count(*) FROM sat_schools)
) ORDER BY pos
"""

ORPHAN_CHECK_SQL = """
SELECT 'scores_student' AS relationship, sc.sat_score_id AS child_id, sc.student_id::VARCHAR AS parent_key
FROM sat_scores sc
WHERE sc.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sat_student s WHERE s.sat_student_id = sc.student_id)
UNION ALL
SELECT 'demographics_student', d.student_id, d.student_id::VARCHAR
FROM sat_demographics d
WHERE d.student_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sat_student s WHERE s.sat_student_id = d.student_id)
UNION ALL
SELECT 'demographics_school', d.student_id, d.school_id
FROM sat_demographics d
WHERE d.school_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sat_schools k WHERE k.sat_school_id = d.school_id)
"""

SHARED_VENDOR_IDS_SQL = """
SELECT cb_id, count(*) AS students,
       list_sort(list(student_id) FILTER (WHERE student_id IS NOT NULL)) AS school_codes
FROM sat_student WHERE cb_id IS NOT NULL GROUP BY cb_id HAVING count(*) >= 2
"""

# The feed's vendor ids and school codes: spaces trimmed, blank as NULL.
_FEED_KEYS = """
    SELECT nullif(trim(cb_id, ' '), '') AS c, nullif(trim(ai_code, ' '), '') AS a FROM sat_feed
"""

SURVIVING_STUDENTS_SQL = f"""
SELECT s.* FROM sat_student s
WHERE NOT EXISTS (SELECT 1 FROM ({_FEED_KEYS}) f WHERE f.c = s.cb_id)
  AND NOT EXISTS (SELECT 1 FROM ({_FEED_KEYS}) f WHERE f.a = s.student_id)
"""

ANY_KEY_MATCHES_SQL = f"""
WITH f AS ({_FEED_KEYS}),
by_c AS (SELECT c, count(*) AS n FROM f WHERE c IS NOT NULL GROUP BY c),
by_a AS (SELECT a, count(*) AS n FROM f WHERE a IS NOT NULL GROUP BY a),
both_keys AS (SELECT c, a, count(*) AS n FROM f WHERE c IS NOT NULL AND a IS NOT NULL GROUP BY c, a)
SELECT s.sat_student_id,
       coalesce(bc.n, 0) + coalesce(ba.n, 0) - coalesce(bb.n, 0) AS matched_rows,
       coalesce(bc.n, 0) AS cb_matches, coalesce(ba.n, 0) AS code_matches
FROM sat_student s
LEFT JOIN by_c bc ON bc.c = s.cb_id
LEFT JOIN by_a ba ON ba.a = s.student_id
LEFT JOIN both_keys bb ON bb.c = s.cb_id AND bb.a = s.student_id
WHERE coalesce(bc.n, 0) + coalesce(ba.n, 0) - coalesce(bb.n, 0) > 0
"""

REPLACED_SCORE_ROWS_SQL = f"""
WITH named AS (
    SELECT sat_student_id FROM sat_student JOIN ({_FEED_KEYS}) ON c = cb_id
    UNION SELECT sat_student_id FROM sat_student JOIN ({_FEED_KEYS}) ON a = student_id)
SELECT sat_score_id, student_id FROM sat_scores JOIN named ON sat_student_id = student_id
"""

LOAD_SCHOOLS_SQL = """
SELECT sat_school_id, school_name FROM sat_schools
UNION ALL
SELECT DISTINCT trim(ai_name, ' '), trim(ai_name, ' ') FROM sat_feed
WHERE trim(ai_name, ' ') <> '' AND trim(ai_name, ' ') NOT IN (SELECT sat_school_id FROM sat_schools)
"""

DELIVERY_GUARD_SQL = """
WITH csv_rows AS (SELECT delivery_id, count(*) AS n FROM sat_feed GROUP BY delivery_id),
tsv_rows AS (
    SELECT delivery_id, count(*) AS n FROM feed_lines
    WHERE line_no > 1 AND regexp_replace(line, '\\r$', '') <> '' GROUP BY delivery_id)
SELECT d.delivery_id, d.file_name, d.landed_at, d.file_format,
       CASE d.file_format WHEN 'csv' THEN coalesce(c.n, 0) WHEN 'tsv' THEN coalesce(t.n, 0) ELSE 0 END AS data_rows,
       CASE d.file_format WHEN 'csv' THEN coalesce(c.n, 0) WHEN 'tsv' THEN coalesce(t.n, 0) ELSE 0 END > 0 AS accepted
FROM feed_deliveries d
LEFT JOIN csv_rows c ON c.delivery_id = d.delivery_id
LEFT JOIN tsv_rows t ON t.delivery_id = d.delivery_id
"""

NORMALIZE_GENDERS_SQL = """
SELECT delivery_id, line_no,
       CASE WHEN lower(regexp_replace(coalesce(gender, ''),
                  '^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$',
                  '', 'g')) IN ('m', 'male') THEN 'M'
            WHEN lower(regexp_replace(coalesce(gender, ''),
                  '^[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+|[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+$',
                  '', 'g')) IN ('f', 'female') THEN 'F'
            ELSE '' END AS gender
FROM sat_feed
"""

_FEED_RECORD = ", ".join(f"f.{name}" for name in FEED_COLUMNS)

RESEND_REPORT_SQL = f"""
WITH r AS (
    SELECT * FROM (
        SELECT delivery_id, file_name, landed_at,
               lag(delivery_id) OVER w AS previous_delivery_id, lag(landed_at) OVER w AS previous_landed_at
        FROM feed_deliveries
        WINDOW w AS (PARTITION BY file_name ORDER BY landed_at ASC NULLS FIRST, delivery_id))
    WHERE previous_delivery_id IS NOT NULL),
new_rows AS (SELECT r.delivery_id AS pair, {_FEED_RECORD} FROM r JOIN sat_feed f ON f.delivery_id = r.delivery_id),
old_rows AS (SELECT r.delivery_id AS pair, {_FEED_RECORD} FROM r JOIN sat_feed f ON f.delivery_id = r.previous_delivery_id),
same AS (SELECT pair, count(*) AS n FROM (SELECT * FROM new_rows INTERSECT ALL SELECT * FROM old_rows) GROUP BY pair),
added AS (SELECT pair, count(*) AS n FROM (SELECT * FROM new_rows EXCEPT ALL SELECT * FROM old_rows) GROUP BY pair),
removed AS (SELECT pair, count(*) AS n FROM (SELECT * FROM old_rows EXCEPT ALL SELECT * FROM new_rows) GROUP BY pair),
total_new AS (SELECT pair, count(*) AS n FROM new_rows GROUP BY pair),
total_old AS (SELECT pair, count(*) AS n FROM old_rows GROUP BY pair)
SELECT r.delivery_id, r.file_name, r.landed_at, r.previous_delivery_id, r.previous_landed_at,
       coalesce(tn.n, 0) AS rows, coalesce(tp.n, 0) AS previous_rows, coalesce(s.n, 0) AS rows_same,
       coalesce(a.n, 0) AS rows_added, coalesce(d.n, 0) AS rows_removed
FROM r
LEFT JOIN total_new tn ON tn.pair = r.delivery_id
LEFT JOIN total_old tp ON tp.pair = r.delivery_id
LEFT JOIN same s ON s.pair = r.delivery_id
LEFT JOIN added a ON a.pair = r.delivery_id
LEFT JOIN removed d ON d.pair = r.delivery_id
ORDER BY r.landed_at NULLS FIRST, r.delivery_id
"""

UNIFY_SCHOOLS_SQL = """
WITH named AS (
    SELECT nullif(trim(ai_name, ' '), '') AS school_name, nullif(trim(ai_code, ' '), '') AS code, 1 AS fed FROM sat_feed
    UNION ALL SELECT nullif(trim(sat_school_id, ' '), ''), NULL, 0 FROM sat_schools),
coded AS (
    SELECT lower(school_name) AS spelling, code,
           row_number() OVER (PARTITION BY lower(school_name) ORDER BY count(*) DESC, code) AS place
    FROM named WHERE school_name IS NOT NULL AND code IS NOT NULL GROUP BY lower(school_name), code),
names AS (
    SELECT n.school_name, sum(n.fed) AS feed_rows, any_value(c.code) AS school_code
    FROM named n LEFT JOIN coded c ON c.spelling = lower(n.school_name) AND c.place = 1
    WHERE n.school_name IS NOT NULL GROUP BY n.school_name)
SELECT *, first_value(school_name) OVER (
    PARTITION BY school_code, CASE WHEN school_code IS NULL THEN lower(school_name) END ORDER BY feed_rows DESC, school_name) AS unified_name
FROM names
"""

-- Run date and number of duplicate pairs.
SELECT '2026-07-01' AS run_date, count(*) AS pair_count FROM ({{duplicate_candidates}}) AS pairs

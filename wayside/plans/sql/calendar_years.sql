-- Every year from the first to the last recorded death.
WITH ends AS (SELECT min(death_year) AS first, max(death_year) AS last FROM ({{death_periods}}) AS periods),
years AS (SELECT unnest(range(CAST(first AS BIGINT), CAST(last AS BIGINT) + 1)) AS y FROM ends WHERE first IS NOT NULL)
SELECT y AS calendar_year, y // 10 * 10 AS decade_start, y // 100 * 100 AS century_start,
       CAST(y // 10 * 10 AS VARCHAR) || '–' || CAST(y // 10 * 10 + 9 AS VARCHAR) AS decade_label
FROM years

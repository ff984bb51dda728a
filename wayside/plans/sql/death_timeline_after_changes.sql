-- Deaths per decade and age band over the records after the change feed is applied. The folded
-- records shadow the stored ones under the name objects for the timeline below.
WITH {{_object_day_fold}},
objects AS (SELECT * FROM folded)
SELECT * FROM ({{death_timeline}}) AS t
ORDER BY decade_year, age_bucket_sort

-- The whole change feed merged into the stored records.
WITH batch_rows AS (SELECT * EXCLUDE (GeoLocalization) FROM object_changes),
{{_object_merge}}
SELECT * FROM merged

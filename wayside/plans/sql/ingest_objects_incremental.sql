-- Change-feed rows newer than the watermark merged into the stored records.
WITH batch_rows AS (
    SELECT * EXCLUDE (GeoLocalization) FROM object_changes
    WHERE _updatedAt > (SELECT max(_updatedAt) FROM objects)
),
{{_object_merge}}
SELECT * FROM merged

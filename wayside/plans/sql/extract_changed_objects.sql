-- Change-feed rows newer than the stored records' watermark, without the dropped column.
SELECT * EXCLUDE (GeoLocalization) FROM object_changes
WHERE _updatedAt > (SELECT max(_updatedAt) FROM objects)

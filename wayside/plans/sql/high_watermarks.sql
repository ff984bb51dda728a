-- Latest update time held by each stored app table.
SELECT 'objects' AS table_name, max(_updatedAt) AS watermark FROM objects
UNION ALL
SELECT 'census', max(_updatedAt) FROM census

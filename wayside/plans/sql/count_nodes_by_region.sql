-- Selected wayside nodes per enabled fetch region, zeros included.
WITH a AS ({{assign_regions}})
SELECT b.voivodeship, b.ordinal, CAST(count(a.id) AS BIGINT) AS node_count
FROM region_boxes b LEFT JOIN a ON a.voivodeship = b.voivodeship
WHERE b.enabled
GROUP BY b.voivodeship, b.ordinal

-- Selected wayside nodes per enabled fetch region whose box contains them, edges included.
WITH pts AS ({{filter_wayside_nodes}})
SELECT p.id, p.lat, p.lon, b.voivodeship, b.ordinal
FROM pts p JOIN region_boxes b
  ON b.enabled AND p.lat BETWEEN b.south AND b.north AND p.lon BETWEEN b.west AND b.east

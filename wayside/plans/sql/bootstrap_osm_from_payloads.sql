-- First map load: one stored row per point, from its latest fetch.
WITH {{_payload_elements}}
SELECT * FROM point_batch

-- One row per element of the distinct, valid landed responses.
WITH {{_payload_elements}}
SELECT * EXCLUDE (pos) FROM flat

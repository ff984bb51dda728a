-- The stored map points after every fetch day of landed responses is merged in order.
{{ingest_osm_payloads}}

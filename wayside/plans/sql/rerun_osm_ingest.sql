-- A rerun of the payload load converges to the result of one uninterrupted run.
{{ingest_osm_payloads}}

"""Table scans, response parsing, relational extracts and table sinks."""

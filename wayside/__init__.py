"""wayside: Spark jobs for heritage records and map points.

The package loads genealogy records (app records with JSON person lists and
census records) and wayside shrine and cross points from an open map service,
keeps stored tables current with watermarked, keyed upserts, and derives
reports from them: deaths per decade and age band, likely duplicate shrine
records within a radius, one combined map layer, contributions per user and
data-quality audits.

Everything is expressed as DataFrame transformations built from Spark's own
expressions, so Catalyst can prune columns, push filters into the scans and
plan the shuffles.

Subpackages:

- ``functions``: ``Column -> Column`` helpers (safe parsing, trimming, JSON
  fields, periods, bands, distances, display text).
- ``sources``: table readers, payload parsing, JDBC extracts and the
  versioned table store used as a sink.
- ``operators``: reusable relational building blocks (radius joins, keyed
  upserts, region assignment, connected components, watermarks).
- ``plans``: the models and reports, each a function of DataFrames.
- ``streaming``: Structured Streaming forms of the loads.
- ``jobs``: runnable jobs that read a folder of tables and return a result.
"""

__version__ = "0.1.0"

"""Order-insensitive comparison of a Spark result with a DuckDB result."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("objects", "object_changes", "census", "osm_nodes", "osm_payloads", "osm_objects", "sync_log",
          "region_boxes", "key_exports", "imported_records")


def duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows(records, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in records), key=repr)


def spark_rows(df, digits=6):
    return rows([tuple(r) for r in df.collect()], digits)

"""The daily model build: every model rebuilt from the stored tables and published.

Models that do not depend on each other are built as concurrent Spark jobs
(one driver thread each), so small models do not wait for large ones and the
cluster stays busy; a model that reads another waits for that one's
published result.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from wayside.plans import models
from wayside.sources.store import materialize
from wayside.sources.tables import Tables

# How each model is published: staging-style views or fully rebuilt tables.
PUBLISHED_AS = {
    "clean_osm": "view",
    "shrines": "view",
    "persons": "table",
    "death_periods": "view",
    "death_timeline": "table",
    "duplicate_candidates": "table",
    "map_pins": "table",
    "user_record_stats": "table",
    "calendar_years": "table",
}


def rebuild_marts(tables: Tables, root: str, region: str, threads: int = 4) -> DataFrame:
    """Build and publish the nine models; one row per model with its row count.

    Tables are written under ``root`` and downstream models read the
    published ``persons`` table back, so the person lists are parsed once.
    """
    spark = tables.spark

    def publish(name: str, df: DataFrame) -> DataFrame:
        return materialize(df, name, PUBLISHED_AS[name], root)

    with ThreadPoolExecutor(max_workers=threads) as pool:
        osm = publish("clean_osm", models.clean_osm(tables.osm_objects))
        shr = publish("shrines", models.shrines(tables.objects))
        people = pool.submit(publish, "persons", models.persons(tables.objects))
        pairs = pool.submit(publish, "duplicate_candidates", models.duplicate_candidates(shr))
        pins = pool.submit(publish, "map_pins", models.map_pins(osm, shr, region))
        stats = pool.submit(publish, "user_record_stats", models.user_record_stats(tables.objects, tables.census))
        years = pool.submit(publish, "calendar_years", models.calendar_years(spark))
        periods = publish("death_periods", models.death_periods(people.result()))
        timeline = pool.submit(publish, "death_timeline", models.death_timeline(periods))
        built = {"clean_osm": osm, "shrines": shr, "persons": people.result(), "death_periods": periods,
                 "death_timeline": timeline.result(), "duplicate_candidates": pairs.result(),
                 "map_pins": pins.result(), "user_record_stats": stats.result(), "calendar_years": years.result()}
        counts = dict(zip(built, pool.map(lambda df: df.count(), built.values())))
    return spark.createDataFrame(list(counts.items()), "model string, row_count bigint")

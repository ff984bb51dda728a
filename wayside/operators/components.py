"""Connected components of an edge list, by iterated minimum-label propagation.

Every vertex starts with the smallest id of its closed neighbourhood. Each
round then (1) gives every vertex the smallest label among its neighbours
and itself and (2) jumps each label to its own label (``label[label[v]]``),
which halves chain lengths, so long chains converge in far fewer rounds than
plain propagation. A round that changes no label ends the loop; at that
point every vertex carries the smallest vertex id of its component.

Each round's labels are checkpointed to the session's checkpoint folder, so
the lineage stays one round deep and a lost executor recomputes at most one
round. Work per round is joins and a min aggregation keyed by vertex; no
component is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayside.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges``; component = smallest vertex id."""
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a") != F.col("b"))
    both = e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = (both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label"))
              .withColumnRenamed("a", "v").checkpoint())
    while True:  # labels only ever fall, so the rounds end
        incoming = (both.join(labels.withColumnRenamed("v", "b"), "b")
                    .groupBy("a").agg(F.min("label").alias("_in"))
                    .withColumnRenamed("a", "v"))
        spread = labels.join(incoming, "v", "left").select(
            "v", F.least(F.col("label"), F.coalesce(F.col("_in"), F.col("label"))).alias("label"))
        target = spread.select(F.col("v").alias("_t"), F.col("label").alias("_tl"))
        jumped = (spread.join(target, spread["label"] == target["_t"], "left")
                  .select("v", F.least(F.col("label"), F.coalesce(F.col("_tl"), F.col("label"))).alias("label"))
                  .checkpoint())
        changed = (jumped.join(labels.withColumnRenamed("label", "_old"), "v")
                   .where(F.col("label") != F.col("_old")).limit(1).count())
        labels = jumped
        if changed == 0:
            return labels.select(F.col("v").alias("vertex"), F.col("label").alias("component"))

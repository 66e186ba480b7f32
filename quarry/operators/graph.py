"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_root

LINKS_PER_TASK = 100_000       # rounds run in about as many tasks as this leaves, eight at least


def components(edges: DataFrame) -> DataFrame:
    """(node, comp): the smallest node reachable over edges (a, b), for every node with an edge.

    Each round takes the smallest label among neighbours and then the label's own label,
    so the rounds grow with the logarithm of the longest path. Edges are few and narrow next to
    the tables they come from, so a round runs in as many tasks as they need, not in one for each
    shuffle partition: the many small shuffle files of all rounds would take more disk than the edges.
    """
    checkpoint_root(edges.sparkSession)
    ends = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    both = edges.select(ends.alias("e")).select("e.a", "e.b").distinct().checkpoint()
    tasks = 8 + both.count() // LINKS_PER_TASK
    both = both.coalesce(tasks)
    labels = (both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("a", "m").alias("comp"))
              .coalesce(tasks).checkpoint())
    while True:
        heard = (both.join(labels.select(F.col("node").alias("b"), "comp"), "b").coalesce(tasks)
                 .groupBy("a").agg(F.min("comp").alias("heard")).select(F.col("a").alias("node"), "heard"))
        near = (labels.join(heard, "node").select("node", F.col("comp").alias("old"), F.least("comp", "heard").alias("comp"))
                .coalesce(tasks))
        jump = labels.select(F.col("node").alias("comp"), F.col("comp").alias("next"))
        moved = (near.join(jump, "comp").select("node", "old", F.least("comp", "next").alias("comp"))
                 .coalesce(tasks).checkpoint())
        labels = moved.select("node", "comp")
        if moved.where("comp <> old").isEmpty():
            return labels

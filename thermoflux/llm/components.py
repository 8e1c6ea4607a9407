"""Connected components of very large link tables by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermoflux.session import written


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Point neighbours of each node at the least id among them: the larger ones, or the smaller ones and the node."""
    if larger:
        near = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = near.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        moved = near.join(least, "a").where("b > a").select(F.col("root").alias("a"), "b")
    else:
        near = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        least = near.groupBy("a").agg(F.min("b").alias("root"))
        moved = near.join(least, "a").select(F.explode(F.array("a", "b")).alias("b"), F.col("root").alias("a"))
    return moved.where("a != b").select("a", "b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the least node of its component.

    ``links`` has the long columns ``a`` and ``b``; direction and repeats do not matter, links
    with a null end or to the node itself are ignored. Returns ``node`` and ``component`` for all
    nodes with a link but the least of each component (whose label is itself). The number of
    passes grows with the logarithm of the longest chain; each pass is written to the shared
    checkpoint folder, so a lost executor does not start the search again.
    """
    tree = links.select("a", "b").where("a != b").distinct()
    seen = None
    while True:
        tree = written(_star(_star(tree, True), False), "components")
        state = tree.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return tree.select(F.col("b").alias("node"), F.col("a").alias("component"))
        seen = state

"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablecraft.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node of its component: ``edges`` (a, b) gives (node, component).

    Each pass hangs the larger neighbours of every node on its smallest neighbour, then does the
    same with the smaller ones, which ends in one star for each component after about as many
    passes as the logarithm of the longest path.  Minima are combined before the shuffle and
    no node's neighbours are gathered, so a node of very many edges is no burden.  Nulls and
    loops are left out.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct().checkpoint()
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        down = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        root = down.groupBy("u").agg(F.min("v").alias("m"))
        moved = down.join(root, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = moved.union(root.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)

"""Connected components of a graph given by its edges.

Alternating large-star and small-star steps (Kiveris et al., "Connected
components in MapReduce and beyond") rewire every node to ever smaller
neighbours until each component is a star around its smallest node.  The number
of steps grows with the logarithm of the longest path, and no component is ever
gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.workspace import drop_cut, write_cut


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of all but the smallest nodes.

    A node without an edge to another one, or the smallest of its component, has
    no row: it is its own component.  Edges with a null end are ignored;
    loops and repeated edges do no harm.
    """
    spark = edges.sparkSession
    graph = _distinct(edges.where(F.col(a).isNotNull() & F.col(b).isNotNull()), F.col(a), F.col(b))
    current, path = write_cut(graph)
    while True:
        # Written, so that the rows of a node with very many neighbours can be
        # split in the joins below.
        smallest, smallest_path = write_cut(
            current.groupBy("node").agg(F.min("to").alias("smallest"), F.count("*").alias("n_smaller"))
        )
        # Merged, not broadcast: a compressed file of links is small, its rows are not.
        hop = smallest.select(F.col("node").alias("to"), "smallest").hint("merge")
        stars = smallest.agg(F.coalesce(F.max("n_smaller"), F.lit(0)).alias("n")).head().n <= 1
        if stars and current.join(hop, "to", "left_semi").isEmpty():
            drop_cut(spark, smallest_path)
            return current.select("node", F.col("to").alias("component"))
        # Large star: larger neighbours of a node move to its smallest one.
        large = current.join(hop, "to", "left").select("node", F.coalesce("smallest", "to").alias("to")).distinct()
        # Small star: smaller neighbours of a node move to the smallest of them.
        least = F.min("to").over(Window.partitionBy("node"))
        small = large.select("node", "to", least.alias("least")).select(
            F.explode(
                F.array(
                    F.struct(F.col("node").alias("x"), F.col("least").alias("y")),
                    F.struct(F.col("to").alias("x"), F.col("least").alias("y")),
                )
            ).alias("edge")
        )
        following, following_path = write_cut(_distinct(small, F.col("edge.x"), F.col("edge.y")))
        drop_cut(spark, smallest_path)
        drop_cut(spark, path)
        current, path = following, following_path


def _distinct(edges: DataFrame, a: Column, b: Column) -> DataFrame:
    """Each edge once, from its larger node to its smaller one."""
    return (
        edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).where("node != to").distinct()
    )

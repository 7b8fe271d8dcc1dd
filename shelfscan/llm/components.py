"""Connected components using joins and aggregations (Liu and Tarjan 2019: connect, shortcut, alter)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from shelfscan.operators.skew import lookup_join
from shelfscan.sources.scratch import materialize


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    ``pairs_df`` is a two-column edge list. In each iteration, a node's parent is its smallest neighbour. The edge
    to the parent is redirected to the grandparent, and every other edge to the parents of its endpoints. This halves
    path lengths until each component is a star. No step collects all of a node's edges in a single task.
    """
    src_col, dst_col = pairs_df.columns
    edges_df = pairs_df.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges_df = materialize(edges_df.filter("node > root").distinct())
    while True:
        parents_df = edges_df.groupBy("node").agg(F.min("root").alias("parent"))
        joined_df = lookup_join(
            lookup_join(edges_df, parents_df, ["node"]),
            parents_df.toDF("root", "above"),
            ["root"],
            "left",
        )
        new_src = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        new_dst = coalesce("above", "root")
        grouped_edges = joined_df.filter(new_src != new_dst).groupBy(
            greatest(new_src, new_dst).alias("node"),
            least(new_src, new_dst).alias("root"),
        )
        edges_df = materialize(
            grouped_edges.agg(
                bool_or((new_src != col("node")) | (new_dst != col("root"))).alias(
                    "moved"
                )
            )
        )
        if not edges_df.filter("moved").count():
            return edges_df.drop("moved")

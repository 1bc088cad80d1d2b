"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

The number of iterations is logarithmic in component size, even for long chains. A node's neighbours
are only ever aggregated to their minimum, so high-degree nodes do not become a bottleneck.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from notchwork.llm.scratch import store_coalesced


def connected_components(edges: DataFrame) -> DataFrame:
    """Return an edge from each node to the smallest node in its component, given edges with ``high`` > ``low``.

    The smallest node has no outgoing edge. The result can be unioned with new edges and passed in again.
    """
    while True:
        edges = store_coalesced(edges.select("high", "low").distinct())
        min_neighbours = store_coalesced(
            edges.groupBy("high").agg(F.min("low").alias("smallest"))
        )
        is_min_neighbour = F.col("low") == F.col("smallest")
        # Small-star: connect each node's other smaller neighbours to its minimum neighbour.
        small_star = edges.join(min_neighbours, "high", "left").select(
            F.when(is_min_neighbour, F.col("high"))
            .otherwise(F.col("low"))
            .alias("high"),
            F.col("smallest").alias("low"),
            (~is_min_neighbour).alias("has_moved"),
        )
        # Large-star: redirect each node's incoming edges to its minimum neighbour.
        large_star = small_star.join(
            min_neighbours.toDF("low", "onward"), "low", "left"
        )
        if large_star.where("has_moved OR onward IS NOT NULL").count() == 0:
            return edges
        edges = large_star.select("high", F.coalesce("onward", "low").alias("low"))

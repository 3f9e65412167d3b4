"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Both steps preserve connectivity and never increase the edge count. Together they reduce each
component to a star around its minimum node in a logarithmic number of steps. Neither step collects
a node's neighbours: it computes their minimum, which allows partial aggregation, and joins it back,
which lets Spark split skewed partitions. Every step is materialized to shared storage, so losing an
executor only requires recomputing part of one step.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickline.llm.documents import join_aggregate
from wickline.runtime import Store, materialize


def _find_branching_nodes(edges: DataFrame, node_col: str) -> DataFrame:
    """Return nodes (as ``node_col``) that have multiple neighbours and exceed the ``least`` one."""
    directed_edges = F.array(
        F.struct(F.col("high").alias("node"), F.col("low").alias("neighbour")),
        F.struct(F.col("low").alias("node"), F.col("high").alias("neighbour")),
    )
    return (
        edges.select(F.inline(directed_edges))
        .groupBy("node")
        .agg(F.min("neighbour").alias("least"), F.max("neighbour").alias("greatest"))
        .filter("least < node AND least < greatest")
        .select(F.col("node").alias(node_col), "least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    joined_df = join_aggregate(
        edges, _find_branching_nodes(edges, "low"), "low", "left"
    )
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its minimum neighbour."""
    joined_df = join_aggregate(
        edges, _find_branching_nodes(edges, "high"), "high", "left"
    )
    high = F.when(F.col("low") > F.col("least"), F.col("low")).otherwise(F.col("high"))
    return joined_df.select(
        high.alias("high"), F.coalesce("least", "low").alias("low")
    ).distinct()


def connected_components(
    input_edges: DataFrame, store: Store = materialize
) -> DataFrame:
    """Map each non-isolated ``node`` to its ``component``, identified by its minimum node.

    ``input_edges`` has the integer columns ``one`` and ``other``. Edge direction, duplicate edges,
    self-loops and edges with a null endpoint are ignored.
    """
    endpoints = F.greatest("one", "other").alias("high"), F.least("one", "other").alias(
        "low"
    )
    edges = input_edges.select(*endpoints).filter("high > low").distinct()
    for star_step in cycle((_large_star, _small_star)):
        edges = store(edges, "edges")
        if not _find_branching_nodes(edges, "node").count():
            break
        edges = star_step(edges)
    return edges.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()

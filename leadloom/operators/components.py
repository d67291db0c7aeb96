"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.groups import with_group_aggregates
from leadloom.operators.joins import skew_join
from leadloom.scratch import checkpoint_and_count, temporary_pins


def connected_components(edges: DataFrame) -> DataFrame:
    """Label nodes with the minimum node id in their connected component.

    `edges` has two columns of node ids. The result has `node` and `component` for every node except the
    minimum of each component. The number of iterations grows with the logarithm of the longest path, and a
    component is never collected in a single task.
    """
    node_cols = edges.columns
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")
    directed = edges.select(
        F.greatest(*node_cols).alias("high"), F.least(*node_cols).alias("low")
    )
    edges, change_count = checkpoint_and_count(directed.filter(high != low).distinct())
    checkpointed = edges
    while change_count:
        with temporary_pins() as checkpoints:
            checkpoints.append(checkpointed)
            # Large-star: connect each node's larger neighbours to its minimum neighbour.
            min_neighbours = edges.groupBy(high).agg(F.min(low)).toDF("low", "lowest")
            edges, large_star_changes = checkpoint_and_count(
                skew_join(edges, min_neighbours, ["low"]), lowest.isNotNull()
            )
            edges = edges.select(high, F.coalesce(lowest, low).alias("low")).distinct()

            # Small-star: connect each node's smaller neighbours to the smallest of them.
            checkpointed, small_star_changes = checkpoint_and_count(
                with_group_aggregates(edges, ["high"], lowest=F.min(low)), low != lowest
            )
            checkpoints.remove(checkpointed)
        edges = checkpointed.select(
            F.when(low == lowest, high).otherwise(low).alias("high"),
            lowest.alias("low"),
        )
        change_count = large_star_changes + small_star_changes
    return edges.toDF("node", "component")

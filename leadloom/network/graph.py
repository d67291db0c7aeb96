"""The bipartite reaction graph: one undirected edge between a person and each post they reacted to."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.leads.reactions import aggregate_touchpoints
from leadloom.operators.joins import skew_join
from leadloom.operators.skew import get_rows_per_slice
from leadloom.scratch import checkpoint_and_count, checkpoint_and_aggregate

PERSON, POST = "person", "post"


@dataclass(frozen=True)
class TouchGraph:
    """The reaction graph with integer node ids, so that iterations do not shuffle URLs."""

    nodes: DataFrame
    """`id`, `kind`, `node` (the URL) and `edges` (the degree)."""
    routes: DataFrame
    """Each edge in both directions, partitioned by source node. High-degree nodes are salted across several slices."""
    node_count: int
    edge_count: int

    def send(self, messages: DataFrame) -> DataFrame:
        """Send each (`id`, `edges`, ...) row to all adjacent nodes, replacing `id` and `edges` with the recipient's.

        Only `messages` is shuffled. `routes` keeps its partitioning.
        """
        join_keys, replicated = ["id"], messages
        if "slice" in self.routes.columns:
            join_keys.append("slice")
            replicated = messages.withColumn(
                "slice", F.explode(F.sequence(F.lit(0), _num_slices(messages) - 1))
            )
        delivered = self.routes.join(replicated.hint("merge"), join_keys)
        return delivered.withColumns(
            {"id": F.col("to"), "edges": F.col("to_edges")}
        ).select(messages.columns)


@contextmanager
def touch_graph(
    reactions: DataFrame, *, sorted_ids: bool = False
) -> Iterator[TouchGraph]:
    """Build the reaction graph and cache it until the context exits. With `sorted_ids`, ids follow URL order.

    The cache is derived from checkpointed tables, so partitions lost with an executor are recomputed with the same ids.
    """
    pairs, edge_count = checkpoint_and_count(
        aggregate_touchpoints(reactions).toDF(PERSON, POST)
    )
    degrees = (
        pairs.unpivot([], [PERSON, POST], "kind", "node")
        .groupBy("kind", "node")
        .agg(F.count("*").alias("edges"))
    )
    indexed_nodes = (degrees.orderBy("node") if sorted_ids else degrees).withColumn(
        "id", F.monotonically_increasing_id()
    )
    nodes, (node_count, max_degree) = checkpoint_and_aggregate(
        indexed_nodes, F.count("*"), F.coalesce(F.max("edges"), F.lit(0))
    )

    edges = pairs
    for kind in (POST, PERSON):
        id_lookup = (
            nodes.filter(F.col("kind") == kind)
            .select("node", "id", "edges")
            .toDF(kind, f"{kind}_id", f"{kind}_edges")
        )
        edges = skew_join(edges, id_lookup, [kind], drawn_from=pairs).drop(kind)
    both_directions = [
        f"{kind}_{suffix}"
        for kind in (PERSON, POST, POST, PERSON)
        for suffix in ("id", "edges")
    ]
    routes = edges.select(F.stack(F.lit(2), *both_directions)).toDF(
        "id", "edges", "to", "to_edges"
    )
    partition_keys = ["id"]
    if max_degree > get_rows_per_slice(routes):
        partition_keys.append("slice")
        routes = routes.withColumn("slice", F.pmod(F.hash("to"), _num_slices(routes)))
    routes = (
        routes.drop("edges")
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys)
        .persist()
    )
    try:
        # Spark only uses a cache's partitioning once the cache is materialized.
        routes.write.format("noop").mode("append").save()
        yield TouchGraph(nodes, routes, node_count, edge_count)
    finally:
        routes.unpersist()


def _num_slices(df: DataFrame) -> Column:
    return F.ceil(F.col("edges") / get_rows_per_slice(df)).cast("int")

"""Shortest-path distance from each person to the nearest customer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.network.graph import PERSON, touch_graph
from leadloom.network.state import MinValueState
from leadloom.operators.joins import skew_join
from leadloom.scratch import pin, checkpoint_and_count, release_checkpoints


def compute_distance_to_customers(
    reactions: DataFrame, customer_links: DataFrame
) -> DataFrame:
    """Return each person's nearest customer and weighted shortest-path distance, or nulls if no path exists.

    A hop between two people costs the audience size of their shared post, so niche posts give shorter distances.
    Uses multi-source Bellman-Ford. Paths go through post nodes, so person pairs are never materialized, and only
    people whose path just improved propagate it. Ties are broken by the lowest customer profile link.
    """
    path_via_post = _path_struct(
        F.col("path.distance") + F.col("edges"), F.col("path.source")
    )
    is_improvement = F.col("known").isNull() | (F.col("path") < F.col("known"))
    with touch_graph(reactions, sorted_ids=True) as graph:
        people = graph.nodes.filter(F.col("kind") == PERSON).select(
            "id", "edges", F.col("node").alias("profile_link")
        )
        customers = people.join(customer_links, "profile_link", "left_semi")
        frontier, frontier_size = checkpoint_and_count(
            customers.select("id", "edges", _path_struct(F.lit(0), F.col("id")))
        )
        path_state = MinValueState("path", frontier, frontier_size)
        while frontier_size:
            post_paths = _select_shortest_paths(graph.send(frontier))
            candidate_paths = pin(
                _select_shortest_paths(
                    graph.send(post_paths.select("id", "edges", path_via_post))
                )
            )
            joined_paths = candidate_paths.join(
                path_state.read(candidate_paths).toDF("id", "known"), "id", "left"
            )
            frontier, frontier_size = checkpoint_and_count(
                joined_paths.filter(is_improvement).drop("known")
            )
            release_checkpoints(candidate_paths)
            path_state.lower(frontier, frontier_size)

    sources = people.select(
        F.col("id").alias("source"), F.col("profile_link").alias("nearest_customer")
    )
    paths = skew_join(path_state.read().select("id", "path.*"), sources, ["source"])
    return people.join(paths, "id", "left").select(
        "profile_link", "distance", "nearest_customer"
    )


def _path_struct(distance: Column, source: Column) -> Column:
    return F.struct(
        distance.cast("bigint").alias("distance"), source.alias("source")
    ).alias("path")


def _select_shortest_paths(paths: DataFrame) -> DataFrame:
    return paths.groupBy("id").agg(
        F.max("edges").alias("edges"), F.min("path").alias("path")
    )

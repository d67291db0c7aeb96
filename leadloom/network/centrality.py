"""Centrality measures for people and posts in the reaction graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.network.graph import PERSON, touch_graph
from leadloom.network.state import MinValueState
from leadloom.scratch import pin, checkpoint_and_aggregate, release_checkpoints

CHECKPOINT_INTERVAL = 5


def compute_pagerank(
    reactions: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` of every person and post (Page et al., 1999). Scores sum to 1."""
    with touch_graph(reactions) as graph:
        uniform_score = 1 / max(graph.node_count, 1)
        scores = graph.nodes.select("id", "edges", F.lit(uniform_score).alias("score"))
        score_per_edge = F.col("score") / F.col("edges")
        agg_exprs = [
            F.count("*").alias("edges"),
            ((1 - damping) * uniform_score + damping * F.sum("score")).alias("score"),
        ]
        for remaining in reversed(range(iterations)):
            scores = (
                graph.send(scores.withColumn("score", score_per_edge))
                .groupBy("id")
                .agg(*agg_exprs)
            )
            if remaining % CHECKPOINT_INTERVAL == 0:
                scores = pin(scores)
    return graph.nodes.join(scores.drop("edges"), "id").select(
        "kind", "node", "edges", "score"
    )


def find_core_audience(
    reactions: DataFrame, posts_per_person: int = 3, people_per_post: int = 10
) -> DataFrame:
    """Find the bipartite k-core: the largest subgraph in which every person and post meets its minimum degree.

    Nodes below their minimum are removed iteratively until none remain. Only removed nodes send messages.
    """
    is_person = F.col("kind") == PERSON
    core_degree = F.col("core_touches")
    min_degree = F.when(F.col("is_person"), posts_per_person).otherwise(people_per_post)
    agg_exprs = F.count("*"), F.count_if(core_degree < min_degree)
    with touch_graph(reactions) as graph:
        nodes = graph.nodes.select(
            "id",
            "edges",
            is_person.alias("is_person"),
            F.col("edges").alias("core_touches"),
        )
        changed, (num_changed, num_removed) = checkpoint_and_aggregate(
            nodes, *agg_exprs
        )
        degree_state = MinValueState("core_touches", changed, num_changed)
        while num_removed:
            # The graph is bipartite, so negate `is_person` to describe the receiving node.
            removed = changed.filter(core_degree < min_degree).select(
                "id", "edges", (~F.col("is_person")).alias("is_person")
            )
            decrements = pin(graph.send(removed).groupBy(removed.columns).count())
            members = decrements.join(degree_state.read(decrements), "id").filter(
                core_degree >= min_degree
            )
            updated = members.withColumn("core_touches", core_degree - F.col("count"))
            changed, (num_changed, num_removed) = checkpoint_and_aggregate(
                updated, *agg_exprs
            )
            release_checkpoints(decrements)
            degree_state.lower(changed, num_changed)
    core = (
        graph.nodes.withColumn("is_person", is_person)
        .join(degree_state.read(), "id")
        .filter(core_degree >= min_degree)
    )
    return core.select(
        "kind", "node", "core_touches", F.col("edges").alias("all_touches")
    )

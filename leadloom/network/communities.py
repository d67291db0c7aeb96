"""Community detection: find densely connected groups of people and posts.

Each post starts in its own community. Each person is assigned to the community where their edge count most exceeds the
count expected at random. This increases bipartite modularity (Barber, 2007) and prevents a viral post from absorbing
the whole graph. Closely connected communities are then merged by the same criterion, and people are reassigned.
"""

import logging
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.network.graph import POST, TouchGraph, touch_graph
from leadloom.operators.dedupe import deduplicate_by_key
from leadloom.operators.groups import with_group_aggregates
from leadloom.operators.joins import skew_join
from leadloom.scratch import pin, checkpoint_and_aggregate

log = logging.getLogger(__name__)


class _CommunityAssignment(NamedTuple):
    posts: DataFrame
    """`id`, `edges` and `community` of each post."""
    people: DataFrame
    """The same columns for each person, plus their edge count (`ties`) into that community."""
    visits: DataFrame
    """Edge count (`ties`) from each post `id` to the people in each `community`."""
    modularity: float


def detect_communities(reactions: DataFrame, min_gain: float = 0.03) -> DataFrame:
    """Return one row per person and post with its `community`, named after the community's most popular post.

    `touches_inside` counts the node's `touches` within its community. Merging continues while both the estimated
    and the actual modularity gain exceed `min_gain`. Modularity is at most 1.
    """
    is_post = F.col("kind") == POST
    with touch_graph(reactions) as graph:
        posts = graph.nodes.filter(is_post).select(
            "id", "edges", F.xxhash64("node").alias("community")
        )
        best, gain = _assign_people(graph, posts), 1.0
        while gain > min_gain:
            merge_targets, (total_surplus,) = checkpoint_and_aggregate(
                _find_merge_targets(graph, best), F.sum("surplus")
            )
            if (total_surplus or 0) <= min_gain * graph.edge_count:
                break
            merged = _assign_people(
                graph, _merge_communities(best.posts, merge_targets.drop("surplus"))
            )
            gain = merged.modularity - best.modularity
            if gain > 0:
                best = merged
        members = pin(graph.nodes.join(_get_memberships(best), "id"))
    log.info("Found communities with a modularity of %.3f", best.modularity)

    communities = members.groupBy("community").agg(
        F.min_by("node", F.struct(~is_post, -F.col("edges"), "node")).alias("name"),
        F.count_if(~is_post).alias("community_people"),
        F.count_if(is_post).alias("community_posts"),
    )
    return skew_join(members, communities, ["community"]).select(
        "kind",
        "node",
        F.col("name").alias("community"),
        "community_people",
        "community_posts",
        F.col("edges").alias("touches"),
        F.col("ties").alias("touches_inside"),
    )


def _assign_people(graph: TouchGraph, posts: DataFrame) -> _CommunityAssignment:
    """Assign each person to the adjacent community with the highest modularity gain."""
    messages = with_group_aggregates(
        posts, ["community"], drawn_from=posts, volume=F.sum("edges")
    )
    candidates = (
        graph.send(messages)
        .groupBy("id", "edges", "community", "volume")
        .agg(F.count("*").alias("ties"))
    )
    scored = candidates.withColumn(
        "surplus", F.col("ties") - _expected_edges(graph, "edges", "volume")
    )
    assignments = deduplicate_by_key(scored, ["id"], [F.desc("surplus"), "community"])
    people, (total_surplus,) = checkpoint_and_aggregate(assignments, F.sum("surplus"))
    post_links = (
        graph.send(people.select(posts.columns))
        .groupBy("id", "community")
        .agg(F.count("*").alias("ties"))
    )
    return _CommunityAssignment(
        posts,
        people,
        pin(post_links),
        total_surplus / graph.edge_count if total_surplus else 0.0,
    )


def _find_merge_targets(
    graph: TouchGraph, assignment: _CommunityAssignment
) -> DataFrame:
    """For each `community`, find the `target` with the largest positive `surplus` over expected edges, if any."""
    post_links = skew_join(
        assignment.visits.withColumnRenamed("community", "target"),
        assignment.posts,
        ["id"],
    )
    both_directions = F.stack(
        F.lit(2), "community", "target", "target", "community"
    ).alias("community", "target")
    links = (
        post_links.filter(F.col("community") != F.col("target"))
        .select(both_directions, "ties")
        .groupBy("community", "target")
        .agg(F.sum("ties").alias("ties"))
    )
    volumes = pin(
        assignment.posts.select(
            "community", F.col("edges").alias("posts"), F.lit(0).alias("people")
        )
        .union(assignment.people.select("community", F.lit(0), "edges"))
        .groupBy("community")
        .agg(F.sum("posts").alias("posts"), F.sum("people").alias("people"))
    )
    for endpoint in ("community", "target"):
        endpoint_volumes = volumes.toDF(
            endpoint, f"{endpoint}_posts", f"{endpoint}_people"
        )
        endpoint_links = assignment.visits.toDF("id", endpoint, "ties")
        links = skew_join(
            links, endpoint_volumes, [endpoint], drawn_from=endpoint_links
        )
    expected_outgoing = _expected_edges(graph, "community_people", "target_posts")
    expected_incoming = _expected_edges(graph, "target_people", "community_posts")
    scored = links.select(
        "community",
        "target",
        (F.col("ties") - (expected_outgoing + expected_incoming)).alias("surplus"),
    )
    return deduplicate_by_key(
        scored.filter(F.col("surplus") > 0),
        ["community"],
        [F.desc("surplus"), "target"],
    )


def _expected_edges(graph: TouchGraph, degree_col: str, volume_col: str) -> Column:
    """Return how many of `degree_col` random edges are expected to end in nodes with total degree `volume_col`."""
    return F.col(degree_col) * (F.col(volume_col) / graph.edge_count)


def _merge_communities(posts: DataFrame, merge_targets: DataFrame) -> DataFrame:
    """Relabel posts by following each community's merge target for two hops.

    Two communities that target each other merge under the lower label instead of swapping labels.
    """
    community = F.col("community")
    target = F.col("target")
    resolved_target = F.when(
        F.col("next_target") == community, F.least(community, target)
    ).otherwise(target)
    merges = pin(
        _with_next_target(merge_targets, merge_targets).select(
            community, resolved_target.alias("target")
        )
    )
    posts_with_targets = _with_next_target(
        skew_join(posts, merges, ["community"]), merges
    )
    return pin(
        posts_with_targets.select(
            "id",
            "edges",
            F.coalesce("next_target", target, community).alias("community"),
        )
    )


def _with_next_target(df: DataFrame, merge_targets: DataFrame) -> DataFrame:
    return skew_join(df, merge_targets.toDF("target", "next_target"), ["target"])


def _get_memberships(assignment: _CommunityAssignment) -> DataFrame:
    """Return `id`, `community` and the intra-community edge count (`ties`) for every person and post."""
    posts = assignment.posts.join(
        assignment.visits, ["id", "community"], "left"
    ).fillna(0, ["ties"])
    return assignment.people.select("id", "community", "ties").union(
        posts.select("id", "community", "ties")
    )

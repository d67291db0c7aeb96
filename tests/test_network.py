"""Test graph algorithms that have no SQL equivalent against brute-force results and graphs of known structure."""

import heapq
import random
from collections import Counter, defaultdict

from leadloom.crm.pages import won_links
from leadloom.leads.reactions import aggregate_touchpoints
from leadloom.network.centrality import find_core_audience
from leadloom.network.communities import detect_communities
from leadloom.network.distance import compute_distance_to_customers
from leadloom.plans.network import distance_to_won_contacts
from leadloom.sources.datasets import load
from tests.support import (
    make_df,
    sort_rows,
    count_checkpoint_dirs,
    reactions,
    collect_rows,
    settings,
    make_touch,
    collect_values,
)


def dijkstra(edges, customers):
    people_by_post = defaultdict(set)
    posts_by_person = defaultdict(set)
    for person, post in edges:
        people_by_post[post].add(person)
        posts_by_person[person].add(post)
    queue = sorted(
        (0, customer, customer) for customer in customers if customer in posts_by_person
    )
    shortest_paths = {}
    while queue:
        distance, source, person = heapq.heappop(queue)
        if person not in shortest_paths:
            shortest_paths[person] = (distance, source)
            for post in posts_by_person[person]:
                audience = people_by_post.pop(post, ())
                for neighbor in audience:
                    heapq.heappush(queue, (distance + len(audience), source, neighbor))
    return sort_rows(
        (person, *shortest_paths.get(person, (None, None)))
        for person in posts_by_person
    )


def test_distances_match_dijkstra_on_sample(spark, medium_sample):
    edges = aggregate_touchpoints(load(spark, medium_sample, "engagements")).collect()
    customers = collect_values(
        won_links(load(spark, medium_sample, "crm_pages")), "profile_link"
    )
    assert collect_rows(distance_to_won_contacts(spark, medium_sample)) == dijkstra(
        edges, customers
    )


def test_shortest_path_prefers_niche_post_chain_over_viral_post(
    spark, large_data_plans
):
    chain_edges = [
        (f"u{step + offset:02d}", f"niche{step}")
        for step in range(8)
        for offset in (0, 1)
    ]
    viral_edges = [(f"u{i:02d}", "viral") for i in range(30)]
    tie_edges = [
        ("é", "left"),
        ("between", "left"),
        ("between", "right"),
        ("z", "right"),
    ]
    edges = [*chain_edges, *viral_edges, *tie_edges, ("alone", "u00")]
    invalid_touches = [
        make_touch(None, "viral"),
        make_touch("u01", None),
        make_touch("page", "niche0", company_url="c"),
    ]
    engagements_df = reactions(
        spark, [make_touch(*edge) for edge in edges + chain_edges] + invalid_touches
    )
    customers = ["u00", "é", "z", "never reacted"]
    result_df = compute_distance_to_customers(
        engagements_df,
        make_df(spark, "profile_link string", [(link,) for link in customers]),
    )
    assert collect_rows(result_df) == dijkstra(edges, customers)


def test_checkpoint_count_stays_bounded_on_long_path(spark):
    edges = [
        (f"u{step + offset:02d}", f"post{step}")
        for step in range(50)
        for offset in (0, 1)
    ]
    engagements_df = reactions(spark, [make_touch(*edge) for edge in edges])
    checkpoints_before = count_checkpoint_dirs(spark)
    with settings(
        spark,
        {"spark.sql.shuffle.partitions": "1", "spark.sql.adaptive.enabled": "false"},
    ):
        result_df = compute_distance_to_customers(
            engagements_df, make_df(spark, "profile_link string", [("u00",)])
        )
    assert collect_rows(result_df) == dijkstra(edges, ["u00"])
    assert count_checkpoint_dirs(spark) - checkpoints_before <= 10


def test_k_core_pruning_cascades(spark):
    core_edges = [(person, post) for person in "ab" for post in "pq"]
    tail_edges = [
        ("a", "t0"),
        *((f"v{step}", f"t{step + offset}") for step in range(4) for offset in (0, 1)),
    ]
    engagements_df = reactions(
        spark, [make_touch(*edge) for edge in core_edges + tail_edges]
    )
    core_df = find_core_audience(engagements_df, posts_per_person=2, people_per_post=2)
    assert collect_rows(core_df) == [
        ("person", "a", 2, 3),
        ("person", "b", 2, 2),
        ("post", "p", 2, 2),
        ("post", "q", 2, 2),
    ]


def test_detects_synthetic_communities_despite_viral_post(spark):
    rng, edges = random.Random(1), {("alone", "unseen")}
    for group in "abcd":
        for i in range(60):
            person = f"{group}-person{i}"
            edges |= {
                (person, f"{group}-post{post}") for post in rng.sample(range(6), 4)
            }
            if i % 2:
                edges.add((person, "viral"))
    members = detect_communities(
        reactions(spark, [make_touch(*edge) for edge in sorted(edges)])
    ).collect()
    community_by_node = {row.node: row.community for row in members}
    assert len(members) == len({node for edge in edges for node in edge})

    label_counts = [
        Counter(
            label
            for node, label in community_by_node.items()
            if node[:2] == f"{group}-"
        )
        for group in "abcd"
    ]
    majority_labels = [counts.most_common(1)[0] for counts in label_counts]
    assert len({label for label, _ in majority_labels}) == 4 and all(
        size >= 0.95 * 66 for _, size in majority_labels
    )
    assert community_by_node["alone"] == community_by_node["unseen"] == "unseen"

    internal_degree = Counter(
        node
        for edge in edges
        if community_by_node[edge[0]] == community_by_node[edge[1]]
        for node in edge
    )
    assert {row.node: row.touches_inside for row in members} == {
        node: internal_degree[node] for node in community_by_node
    }

"""Test recommendations built from rankings that are shuffled as arrays. All people and posts are synthetic."""

import random
import re
from collections import Counter
from itertools import pairwise

from leadloom.models import recommendations
from leadloom.scratch import pin
from tests.support import reactions, collect_rows, make_touch


def test_recommendations_match_brute_force_scoring(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "RUN_LENGTH", 5)
    rng = random.Random(1)
    posts = [f"p{i:02d}" for i in range(20)]
    histories = {f"u{i:02d}": rng.sample(posts, 1 + i % 12) for i in range(60)}
    audience_sizes = Counter(post for history in histories.values() for post in history)
    transition_counts = Counter(
        transition for history in histories.values() for transition in pairwise(history)
    )
    outgoing_counts = Counter(post for post, _ in transition_counts.elements())

    def get_sort_key(history, post):
        score = max(
            transition_counts[source, post]
            / (outgoing_counts[source] + recommendations.PRIOR_TRANSITIONS)
            for source in history
        )
        return -score, -audience_sizes[post], post

    expected = []
    for person, history in histories.items():
        ranking = sorted(
            get_sort_key(history, post)
            for post in audience_sizes
            if post not in history
        )
        expected += [
            (person, rank, post) for rank, (_, _, post) in enumerate(ranking[:2], 1)
        ]
    engagements_df = reactions(
        spark,
        [
            make_touch(person, post)
            for person, history in histories.items()
            for post in history
        ],
    )
    assert collect_rows(recommendations.recommend(engagements_df, count=2)) == expected


def test_individual_candidates_are_not_shuffled(
    spark, large_data_plans, monkeypatch, capsys
):
    def explain_and_pin(df):
        df.explain()
        return pin(df)

    monkeypatch.setattr(recommendations, "pin", explain_and_pin)
    engagements_df = reactions(
        spark, [make_touch("a", "p"), make_touch("a", "q"), make_touch("b", "p")]
    )
    assert collect_rows(recommendations.recommend(engagements_df)) == [("b", 1, "q")]
    assert not re.search(
        r"hashpartitioning\(person#\w+, post#", capsys.readouterr().out
    )

"""Audience overlap between posts and lookalike leads, based on Jaccard similarity."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.leads.reactions import filter_person_reactions, aggregate_touchpoints
from leadloom.operators.groups import with_group_aggregates
from leadloom.operators.joins import skew_join
from leadloom.operators.similar_sets import find_similar_sets
from leadloom.scratch import pin


def compute_audience_overlap(
    reactions: DataFrame, min_jaccard: Fraction = Fraction(1, 10), min_shared: int = 3
) -> DataFrame:
    """Return all post pairs with at least `min_shared` people in common and a similarity of at least `min_jaccard`."""
    pairs = find_similar_sets(
        aggregate_touchpoints(reactions).toDF("item", "owner"), min_jaccard, min_shared
    )
    small_sorts_first = F.col("small") < F.col("large")
    return pairs.select(
        _choose_column(small_sorts_first, "small", "large").alias("post_a"),
        _choose_column(small_sorts_first, "large", "small").alias("post_b"),
        _choose_column(small_sorts_first, "small_size", "large_size").alias("people_a"),
        _choose_column(small_sorts_first, "large_size", "small_size").alias("people_b"),
        F.col("shared").alias("shared_people"),
        "jaccard",
    )


def find_lookalike_leads(
    reactions: DataFrame,
    customer_links: DataFrame,
    min_jaccard: Fraction = Fraction(1, 2),
    min_touches: int = 3,
) -> DataFrame:
    """Return all (customer, non-customer) pairs who reacted to similar sets of at least `min_touches` posts each.

    The result is exact. Locality-sensitive hashing would be no cheaper, since a viral post would create a hot bucket.
    """
    person_reactions = filter_person_reactions(reactions)
    touchpoints = with_group_aggregates(
        aggregate_touchpoints(person_reactions),
        ["profile_link"],
        drawn_from=person_reactions,
        touches=F.count("*"),
    )
    eligible_touchpoints = touchpoints.filter(F.col("touches") >= min_touches).drop(
        "touches"
    )
    customers = pin(customer_links).withColumn("side", F.lit(True))
    memberships = skew_join(
        eligible_touchpoints, customers, ["profile_link"], drawn_from=person_reactions
    ).fillna(False)
    pairs = find_similar_sets(
        memberships.withColumnsRenamed({"profile_link": "owner", "post_url": "item"}),
        min_jaccard,
    )
    return pairs.select(
        _choose_column(F.col("small_side"), "small", "large").alias("customer_link"),
        _choose_column(F.col("small_side"), "large", "small").alias("lead_link"),
        F.col("shared").alias("shared_posts"),
        "jaccard",
    )


def _choose_column(condition: Column, true_col: str, false_col: str) -> Column:
    return F.when(condition, F.col(true_col)).otherwise(F.col(false_col))

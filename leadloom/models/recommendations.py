"""Post recommendations for outreach.

The model is a set of transition rules: "people who reacted to A reacted to B next". Rules are counted from consecutive
reactions, so training is linear in the input size, and no rule is pruned. A post's score is the highest confidence of
any rule leading to it from the person's history. The most popular posts are the fallback when rules yield too few.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.leads.reactions import filter_person_reactions, aggregate_touchpoints
from leadloom.models.cross_fitting import Predictions, report_predictions
from leadloom.operators import ordered
from leadloom.operators.dedupe import top_n_per_key
from leadloom.operators.groups import with_group_aggregates
from leadloom.operators.joins import skew_join
from leadloom.operators.sizing import with_join_hint, estimate_num_partitions
from leadloom.scratch import pin, checkpoint_and_count, checkpoint_and_aggregate

# Smoothing pseudocount added to each post's transition total, so rules seen only once or twice get low confidence.
PRIOR_TRANSITIONS = 10
# Rankings are chunked into arrays of at most this length, so row size does not grow with person or post activity.
RUN_LENGTH = 256


def recommend(reactions: DataFrame, count: int = 5) -> DataFrame:
    """Recommend up to `count` posts that each person has not reacted to, ranked best first."""
    sequences = _build_touch_sequences(reactions)
    return _resolve_ids_to_urls(*_generate_recommendations(sequences, count), sequences)


def recommend_with_holdout(reactions: DataFrame, count: int = 5) -> Predictions:
    """Hold out the last touchpoint of each person with at least three, recommend posts and report the hit rate."""
    sequences = _build_touch_sequences(reactions)
    is_holdout = (F.col("touches") >= 3) & (F.col("place") == F.col("last_place"))
    recommendations, posts = _generate_recommendations(
        sequences.filter(~is_holdout), count
    )

    holdout = skew_join(
        sequences.filter(is_holdout).select("person", "post_url"), posts, ["post_url"]
    )
    holdout = holdout.join(with_join_hint(recommendations), ["person", "post"], "left")
    is_hit = F.col("suggestion_no").isNotNull().cast("double")
    metrics = holdout.agg(
        F.count("*").alias("hidden_touches"), F.avg(is_hit).alias("hit_share")
    )
    return report_predictions(
        "post suggestions",
        _resolve_ids_to_urls(recommendations, posts, sequences),
        metrics.first().asDict(),
    )


def _build_touch_sequences(reactions: DataFrame) -> DataFrame:
    """Return touchpoints with their export position, `place`. A person's first position is their `person` id."""
    sequences = with_group_aggregates(
        aggregate_touchpoints(reactions, place=F.min("row_seq")),
        ["profile_link"],
        drawn_from=filter_person_reactions(reactions),
        person=F.min("place"),
        last_place=F.max("place"),
        touches=F.count("*"),
    )
    return pin(sequences)


def _generate_recommendations(
    sequences: DataFrame, count: int
) -> tuple[DataFrame, DataFrame]:
    """Return recommendations keyed by `person` and `post` id, and the post id lookup table."""
    posts, post_count = checkpoint_and_count(_rank_posts_by_popularity(sequences))
    history = pin(
        skew_join(sequences, posts, ["post_url"]).select("person", "post", "place")
    )
    rule_chunks = pin(_chunk_rules(_build_transition_rules(history)))

    # For a person with n touchpoints, the top n + `count` posts of any ranking include at least `count` new posts.
    # No lower-ranked post can be recommended, so truncating the rankings at that depth keeps the result exact.
    depth = F.col("depth")
    fits_one_chunk = depth <= RUN_LENGTH
    depths, (candidate_count, heavy_user_count) = checkpoint_and_aggregate(
        history.groupBy("person").agg((F.count("*") + count).alias("depth")),
        F.sum(F.when(fits_one_chunk, depth * (depth - count + 1))),
        F.count_if(~fits_one_chunk),
    )

    def build_candidate_lists(
        people: DataFrame, rule_counts: DataFrame | None = None
    ) -> DataFrame:
        person_history = sources = skew_join(
            history.drop("place"), people, ["person"], "inner"
        )
        if rule_counts is not None:
            sources = skew_join(
                person_history, rule_counts, ["post"], "inner", drawn_from=history
            )
            sources = sources.withColumn("depth", F.least("depth", "rules"))
        required_chunks = _explode_rank_chunks(sources, depth).select(
            "person", "post", "start", "length"
        )
        first_chunks = (
            history.withColumn("start", F.lit(1).cast("bigint"))
            if rule_counts is None
            else None
        )
        rule_candidates = skew_join(
            required_chunks,
            rule_chunks,
            ["post", "start"],
            "inner",
            drawn_from=first_chunks,
        ).select(
            "person",
            *(
                F.slice(name, 1, F.col("length")).alias(name)
                for name in ("posts", "confidences")
            )
        )
        ranks = F.sequence("start", F.col("start") + F.col("length") - 1)
        popular_posts = _explode_rank_chunks(
            people, F.least(depth, F.lit(post_count))
        ).select("person", ranks.alias("posts"))
        seen_posts = person_history.select(
            "person", F.array("post").alias("posts"), F.lit(True).alias("touched")
        )
        return rule_candidates.unionByName(
            popular_posts, allowMissingColumns=True
        ).unionByName(seen_posts, allowMissingColumns=True)

    # Repartition by person before exploding the arrays to avoid shuffling individual candidates.
    # Only heavy users' candidates are shuffled individually, since there could be too many for one task.
    num_partitions = estimate_num_partitions(
        sequences.sparkSession, candidate_count or 0
    )
    recommendations = pin(
        _select_top_candidates(
            build_candidate_lists(depths.filter(fits_one_chunk)).repartition(
                num_partitions, "person"
            ),
            count,
        )
    )
    if heavy_user_count:
        rule_counts = rule_chunks.groupBy("post").agg(
            F.sum(F.size("posts")).alias("rules")
        )
        recommendations = recommendations.unionByName(
            pin(
                _select_top_candidates(
                    build_candidate_lists(
                        pin(depths.filter(~fits_one_chunk)), rule_counts
                    ),
                    count,
                )
            )
        )
    return recommendations, posts


def _resolve_ids_to_urls(
    recommendations: DataFrame, posts: DataFrame, sequences: DataFrame
) -> DataFrame:
    profile_links = sequences.filter(F.col("place") == F.col("person")).select(
        "person", "profile_link"
    )
    return (
        skew_join(recommendations, posts, ["post"])
        .join(profile_links, "person")
        .select("profile_link", "suggestion_no", "post_url")
    )


def _select_top_candidates(candidate_lists: DataFrame, count: int) -> DataFrame:
    """Return the top `count` candidate `posts` per person, excluding those marked as `touched`."""
    candidates = (
        candidate_lists.select(
            "person",
            "confidences",
            "touched",
            F.posexplode("posts").alias("index", "post"),
        )
        .groupBy("person", "post")
        .agg(
            F.max(F.get("confidences", "index")).alias("score"),
            F.count("touched").alias("touched"),
        )
        .filter(F.col("touched") == 0)
    )
    top_candidates = top_n_per_key(
        candidates,
        ["person"],
        [F.desc_nulls_last("score"), "post"],
        count,
        "suggestion_no",
    )
    return top_candidates.select("person", "post", "suggestion_no")


def _rank_posts_by_popularity(touchpoints: DataFrame) -> DataFrame:
    """Rank posts from 1 by descending touchpoint count. The rank, `post`, is used as the post id downstream."""
    order_by = ["unpopularity", "post_url"]
    posts = ordered.range_partition_hot_keys(
        touchpoints.groupBy("post_url").agg((-F.count("*")).alias("unpopularity")),
        [],
        order_by,
    )
    return ordered.with_running_values(
        posts, [], order_by, post=ordered.total(F.lit(1))
    ).select("post", "post_url")


def _build_transition_rules(history: DataFrame) -> DataFrame:
    """Return each observed transition with its `confidence` and its `rank` among transitions from the same `post`."""
    person_keys, order_by = ["person"], ["place"]
    partitioned = ordered.range_partition_hot_keys(
        history, person_keys, order_by, drawn_from=history
    )
    transitions = ordered.with_running_values(
        partitioned, person_keys, order_by, next_post=ordered.lead_value(F.col("post"))
    )
    transition_counts = (
        transitions.filter(F.col("next_post").isNotNull())
        .groupBy("post", "next_post")
        .count()
    )
    rules = with_group_aggregates(
        transition_counts, ["post"], moves=F.sum("count")
    ).withColumn("rarity", -F.col("count"))
    post_keys = ["post"]
    order_by = ["rarity", "next_post"]
    ranked = ordered.with_running_values(
        ordered.range_partition_hot_keys(rules, post_keys, order_by),
        post_keys,
        order_by,
        rank=ordered.total(F.lit(1)),
    )
    confidence = F.col("count") / (F.col("moves") + PRIOR_TRANSITIONS)
    return ranked.select("post", "rank", "next_post", confidence.alias("confidence"))


def _chunk_rules(rules: DataFrame) -> DataFrame:
    """Chunk the rules of each `post` into rank-ordered `posts` and `confidences` arrays beginning at rank `start`."""
    start = F.col("rank") - (F.col("rank") - 1) % RUN_LENGTH
    chunk = F.sort_array(F.collect_list(F.struct("rank", "next_post", "confidence")))
    chunks = rules.groupBy("post", start.alias("start")).agg(chunk.alias("run"))
    return chunks.select("post", "start", "run.next_post", "run.confidence").toDF(
        "post", "start", "posts", "confidences"
    )


def _explode_rank_chunks(rows: DataFrame, last: Column) -> DataFrame:
    """Explode each row into one row per chunk of ranks 1 to `last`, with the chunk's `start` and `length`."""
    chunks = rows.withColumn(
        "start", F.explode(F.sequence(F.lit(1), last, F.lit(RUN_LENGTH)))
    )
    return chunks.withColumn(
        "length", F.least(last - F.col("start") + 1, F.lit(RUN_LENGTH)).cast("int")
    )

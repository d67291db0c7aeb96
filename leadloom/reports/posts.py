"""Post performance reports: attribution, reaction mix, lead funnel and top leads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.crm import pages as crm
from leadloom.functions.text import strip
from leadloom.leads import entities
from leadloom.leads.reactions import (
    TOUCHPOINT_KEY,
    filter_not_null,
    filter_person_reactions,
    aggregate_touchpoints,
)
from leadloom.operators.dedupe import deduplicate_by_key, top_n_per_key
from leadloom.operators.groups import with_group_aggregates
from leadloom.operators.joins import skew_join
from leadloom.operators.sizing import estimate_num_partitions
from leadloom.scratch import pin


def compute_attribution(reactions: DataFrame, post_links: DataFrame) -> DataFrame:
    """Attribute people to posts using first-touch, last-touch and linear attribution."""
    journeys = with_group_aggregates(
        aggregate_touchpoints(reactions, place=F.min("row_seq")),
        ["profile_link"],
        drawn_from=filter_person_reactions(reactions),
        first=F.min("place"),
        last=F.max("place"),
        touches=F.count("*"),
    )
    attribution = journeys.groupBy("post_url").agg(
        F.count("*").alias("people"),
        F.count_if(F.col("place") == F.col("first")).alias("first_touch"),
        F.count_if(F.col("place") == F.col("last")).alias("last_touch"),
        F.sum(1 / F.col("touches")).alias("shared_credit"),
    )
    with_post_names = attribution.join(
        entities.deduplicate_post_sheet(post_links), "post_url", "left"
    )
    return with_post_names.select(
        "post_url", "post_name", "people", "first_touch", "last_touch", "shared_credit"
    )


def summarize_reaction_mix(reactions: DataFrame) -> DataFrame:
    """Count reactions, profiles and posts by scraping account, reaction type and degree, with all subtotals.

    `summed_over` is a grouping ID bitmask: 4, 2 and 1 mark those dimensions, respectively, as aggregated.
    """
    dimensions = ["source_user_id", "reaction_type", "degree"]
    first_reactions = deduplicate_by_key(
        filter_not_null(reactions, *TOUCHPOINT_KEY), TOUCHPOINT_KEY, ["row_seq"]
    )
    first_reactions = first_reactions.withColumn(
        "reaction_type", F.upper("reaction_type")
    )
    # `cube` with two distinct counts would shuffle each reaction 24 times. Instead, co-locate the counts for each
    # profile or post (at most one per report row), then expand them into grouping sets within the partition.
    counts = (
        first_reactions.unpivot(dimensions, TOUCHPOINT_KEY, "kind", "value")
        .groupBy("kind", "value", *dimensions)
        .count()
    )
    masked_dimensions = {
        name: F.when(F.col("summed_over").bitwiseAND(bit) == 0, F.col(name))
        for name, bit in zip(dimensions, [4, 2, 1])
    }
    grouping_ids = list(range(8))
    num_partitions = estimate_num_partitions(
        reactions.sparkSession, len(grouping_ids) * reactions.count()
    )
    entity_subtotals = (
        counts.repartition(num_partitions, "kind", "value")
        .withColumn("summed_over", F.explode(F.lit(grouping_ids)))
        .withColumns(masked_dimensions)
        .groupBy("kind", "value", "summed_over", *dimensions)
        .agg(F.sum("count").alias("count"))
    )
    is_profile = F.col("kind") == "profile_link"
    return entity_subtotals.groupBy("summed_over", *dimensions).agg(
        F.sum(F.when(is_profile, F.col("count"))).alias("reactions"),
        F.count_if(is_profile).alias("profiles"),
        F.count_if(~is_profile).alias("posts"),
    )


def build_lead_funnel(
    reactions: DataFrame, contacts: DataFrame, pages: DataFrame
) -> DataFrame:
    """Count people at each funnel stage (stored, in the CRM, contacted, won) by first-touch post."""
    first_touches = deduplicate_by_key(
        filter_person_reactions(reactions), ["profile_link"], ["row_seq"]
    ).select(TOUCHPOINT_KEY)
    stored_profiles = contacts.select(
        "profile_link", F.lit(True).alias("stored")
    ).distinct()
    crm_status = (
        crm.current_contacts(
            pages, [crm.LINK_PROPERTY, "lead_outreached", "lead_stage"]
        )
        .groupBy(strip(crm.LINK_PROPERTY).alias("profile_link"))
        .agg(
            F.lit(True).alias("in_crm"),
            F.bool_or(F.col("lead_outreached") == "true").alias("outreached"),
            F.bool_or(F.col("lead_stage") == crm.WON).alias("won"),
        )
    )
    funnel = (
        first_touches.join(stored_profiles, "profile_link", "left")
        .join(crm_status, "profile_link", "left")
        .groupBy("post_url")
        .agg(
            F.count("*").alias("people"),
            *(
                F.count_if(stage).alias(stage)
                for stage in ("stored", "in_crm", "outreached", "won")
            ),
        )
    )
    return funnel.withColumn("win_rate", F.try_divide("won", "in_crm"))


def get_top_leads(
    reactions: DataFrame, excluded_links: DataFrame, per_post: int = 10
) -> DataFrame:
    """Return each post's top leads not in `excluded_links`, ranked by number of posts reacted to, then recency."""
    engagement = with_group_aggregates(
        aggregate_touchpoints(reactions, seen_at=F.max("scraped_at")),
        ["profile_link"],
        drawn_from=filter_person_reactions(reactions),
        posts_touched=F.count("*"),
        last_seen=F.max("seen_at"),
    )
    leads = skew_join(
        engagement,
        pin(excluded_links.distinct()),
        ["profile_link"],
        "left_anti",
        drawn_from=reactions,
    )
    order_by = [F.desc("posts_touched"), F.desc_nulls_last("last_seen"), "profile_link"]
    top_leads = top_n_per_key(leads, ["post_url"], order_by, per_post)
    return top_leads.select(
        "post_url", "place", "profile_link", "posts_touched", "last_seen"
    )

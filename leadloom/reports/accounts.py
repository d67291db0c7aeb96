"""Reports on companies and organizations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.crm import pages as crm
from leadloom.enrichment.organizations import known_organizations
from leadloom.functions.text import (
    email_domain,
    parse_follower_count,
    normalized_email_domain,
    strip,
)
from leadloom.leads.reactions import TOUCHPOINT_KEY, filter_not_null
from leadloom.operators.groups import with_group_aggregates
from leadloom.operators.joins import skew_join
from leadloom.scratch import pin


def compute_follower_growth(reactions: DataFrame) -> DataFrame:
    """Return each company page's first and last parseable follower counts and the relative growth between them."""
    snapshots = (
        filter_not_null(reactions, "company_url", "scraped_at")
        .withColumn("followers", parse_follower_count("followers_count"))
        .filter(F.col("followers").isNotNull())
        .groupBy("company_url", "scraped_at")
        .agg(F.max_by("followers", "row_seq").alias("followers"))
    )
    company_stats = snapshots.groupBy("company_url").agg(
        F.count("*").alias("readings"),
        F.min("scraped_at").alias("first_at"),
        F.min_by("followers", "scraped_at").alias("first_followers"),
        F.max("scraped_at").alias("last_at"),
        F.max_by("followers", "scraped_at").alias("last_followers"),
    )
    growth = F.try_divide(
        F.col("last_followers") - F.col("first_followers"), "first_followers"
    )
    return company_stats.withColumn("growth", F.when(F.col("readings") > 1, growth))


def summarize_account_engagement(
    pages: DataFrame, reactions: DataFrame, profiles: DataFrame
) -> DataFrame:
    """Aggregate CRM contacts, wins and post engagement by email domain."""
    contacts = pin(
        crm.current_contacts(pages, ["email", crm.LINK_PROPERTY, "lead_stage"]).select(
            normalized_email_domain("email").alias("domain"),
            strip(crm.LINK_PROPERTY).alias("profile_link"),
            (F.col("lead_stage") == crm.WON).alias("won"),
        )
    ).filter(F.col("domain").isNotNull())
    accounts = contacts.groupBy("domain").agg(
        F.count("*").alias("contacts"), F.count_if("won").alias("won")
    )

    domain_links = (
        filter_not_null(contacts, "profile_link")
        .select("domain", "profile_link")
        .distinct()
    )
    activity = _aggregate_account_activity(
        domain_links,
        pin(
            filter_not_null(reactions, *TOUCHPOINT_KEY)
            .select(TOUCHPOINT_KEY)
            .distinct()
        ),
    )
    organizations = known_organizations(profiles, ["company_name", "total_funding"])
    return (
        accounts.join(activity, "domain", "left")
        .fillna(0)
        .join(organizations, "domain", "left")
    )


def funding_segments(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Roll up contacts and wins by funding stage and state, by stage, and overall. Count each domain's funding once."""
    domain_counts = (
        crm.current_contacts(pages, ["email", "lead_stage"])
        .groupBy(email_domain("email").alias("domain"))
        .agg(
            F.count("*").alias("contacts"),
            F.count_if(F.col("lead_stage") == crm.WON).alias("won"),
        )
    )
    segment_cols = ["latest_funding_stage", "state"]
    grain = (
        F.when(F.grouping(segment_cols[0]) == 1, "all")
        .when(F.grouping(segment_cols[1]) == 1, "stage")
        .otherwise("state")
    )
    totals = (
        domain_counts.join(
            known_organizations(profiles, [*segment_cols, "total_funding"]), "domain"
        )
        .rollup(*segment_cols)
        .agg(
            grain.alias("grain"),
            F.sum("contacts").alias("contacts"),
            F.sum("won").alias("won"),
            F.count("*").alias("organizations"),
            F.sum("total_funding").alias("total_funding"),
        )
    )
    return totals.select(
        "grain", *segment_cols, "contacts", "won", "organizations", "total_funding"
    )


def _aggregate_account_activity(
    domain_links: DataFrame, touchpoints: DataFrame
) -> DataFrame:
    """Count `reactions`, `reacting_profiles` and distinct `posts` across each domain's profile links.

    A very active link may belong to many domains, so joining its posts to each would cause a large fan-out.
    Instead, use only the post count of each domain's most active link, and anti-join the other links' posts
    against its posts to find the rest.
    """
    link = F.col("profile_link")
    active_links = skew_join(
        domain_links, touchpoints.groupBy(link).count(), ["profile_link"], "inner"
    )
    active_links = pin(
        with_group_aggregates(
            active_links,
            ["domain"],
            most_active=F.max_by(link, F.struct("count", link)),
        )
    )
    is_most_active = link == F.col("most_active")

    other_posts = skew_join(
        touchpoints,
        active_links.filter(~is_most_active),
        ["profile_link"],
        "inner",
        many=True,
    )
    other_posts = pin(
        other_posts.select(
            "domain", F.col("most_active").alias("profile_link"), "post_url"
        ).distinct()
    )
    additional_posts = skew_join(
        other_posts, touchpoints, TOUCHPOINT_KEY, "left_anti"
    ).select("domain", F.lit(1).alias("posts"))
    link_counts = active_links.select(
        "domain", "count", F.when(is_most_active, F.col("count")).alias("posts")
    )
    return (
        link_counts.unionByName(additional_posts, allowMissingColumns=True)
        .groupBy("domain")
        .agg(F.sum("count"), F.count("count"), F.sum("posts"))
        .toDF("domain", "reactions", "reacting_profiles", "posts")
    )

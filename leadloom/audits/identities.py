"""Checks for companies and people that the ingest keys misidentify."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import canonical_link
from leadloom.leads import entities
from leadloom.leads.reactions import filter_not_null, is_company_reaction
from leadloom.operators.groups import with_group_aggregates


def find_slug_collisions(reactions: DataFrame, companies: DataFrame) -> DataFrame:
    """Find company pages that share a slug. `shut_out` flags unstored pages whose slug belongs to a stored page."""
    page_key = ["company_id", "company_url"]
    incoming = entities.build_companies(reactions).select(
        *page_key, F.lit(False).alias("is_stored")
    )
    stored = companies.select(*page_key, F.lit(True).alias("is_stored"))
    pages = (
        incoming.unionByName(stored)
        .groupBy(page_key)
        .agg(F.bool_or("is_stored").alias("is_stored"))
    )
    by_slug = with_group_aggregates(
        pages, ["company_id"], pages=F.count("*"), claimed=F.bool_or("is_stored")
    )
    collisions = by_slug.filter(F.col("pages") > 1)
    return collisions.select(
        *page_key,
        "pages",
        "is_stored",
        (F.col("claimed") & ~F.col("is_stored")).alias("shut_out")
    )


def companies_among_contacts(reactions: DataFrame) -> DataFrame:
    """Find company pages that a non-strict ingest stores as contacts, with the reason for each."""
    reason = (
        F.when(F.col("company_url").isNull(), "no_company_url")
        .when(F.col("company_name").isNull(), "no_company_name")
        .when(F.col("followers_count").isNull(), "no_followers")
        .otherwise("page_seen_before")
    )
    misclassified = entities.select_contact_rows(reactions).filter(
        is_company_reaction()
    )
    return misclassified.select(
        "profile_link", "row_seq", "company_name", "company_url", reason.alias("reason")
    )


def find_link_variants(reactions: DataFrame, contacts: DataFrame) -> DataFrame:
    """Find profile links that share a canonical URL, each paired with the most frequent variant."""
    links = filter_not_null(
        reactions.select("profile_link").union(contacts.select("profile_link")),
        "profile_link",
    )
    link_counts = links.groupBy("profile_link").agg(F.count("*").alias("uses"))
    link_stats = with_group_aggregates(
        link_counts.withColumn("canonical", canonical_link("profile_link")),
        ["canonical"],
        spellings=F.count("*"),
        preferred_link=F.min_by(
            "profile_link", F.struct(-F.col("uses"), "profile_link")
        ),
    )
    # A single predicate on both columns prevents pushdown below the aggregation, where it would run for every row.
    variants = link_stats.filter(
        F.when(F.col("spellings") > 1, F.col("canonical")) != ""
    )
    return variants.select(
        "profile_link", "canonical", "uses", "spellings", "preferred_link"
    )

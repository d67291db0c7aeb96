"""Queries over the landed CRM pages."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.crm import history, identity, listings, matching, outlook, properties
from leadloom.crm.pages import LINK_PROPERTY, latest_snapshot, parse_pages
from leadloom.plans.rehearsal import round_trip_table
from leadloom.sources.datasets import load, load_tables


def check_crm_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each listing's pages and entries, and whether a page is missing."""
    return listings.check_listing_completeness(
        parse_pages(load(spark, data_dir, "crm_pages"))
    )


def crm_pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page requests to retry before a sync can rely on its listings."""
    return listings.pages_to_refetch(parse_pages(load(spark, data_dir, "crm_pages")))


def walk_crm_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's pages in cursor order, with the reason pagination ended."""
    return listings.walk_page_chains(parse_pages(load(spark, data_dir, "crm_pages")))


def flatten_crm_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all parseable pages to one row per entry, with the standard properties as columns."""
    return properties.flatten_contacts(load(spark, data_dir, "crm_pages"))


def select_crm_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead list with only the properties that the sync and enrich jobs read: profile link and email."""
    return properties.flatten_contacts(
        latest_snapshot(load(spark, data_dir, "crm_pages")), [LINK_PROPERTY, "email"]
    )


def unwrap_crm_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead list in long format, with one row per contact and property."""
    return properties.unwrap_properties(
        latest_snapshot(load(spark, data_dir, "crm_pages"))
    )


def widen_crm_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the lead list to one column for every property present on any contact."""
    return properties.pivot_properties(
        latest_snapshot(load(spark, data_dir, "crm_pages"))
    )


def crm_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lead list contacts that were added, removed or updated between snapshots."""
    return history.snapshot_changes(load(spark, data_dir, "crm_pages"))


def crm_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each contact's sales stages and their validity intervals to a table, and return it."""
    return round_trip_table(
        history.stage_history(load(spark, data_dir, "crm_pages")), "stage-history"
    )


def stage_win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probabilities that a lead in each sales stage is won or lost within twelve snapshots."""
    return outlook.stage_win_probability(load(spark, data_dir, "crm_pages"))


def crm_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster CRM records into identities by shared profile links and email addresses."""
    return identity.build_identity_clusters(load(spark, data_dir, "crm_pages"))


def crm_merged_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each group of duplicate CRM records into one surviving record."""
    return identity.merge_duplicate_contacts(load(spark, data_dir, "crm_pages"))


def match_people_without_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the likely profile of each CRM contact that has no profile link."""
    return matching.match_people_without_links(
        *load_tables(spark, data_dir, "crm_pages", "engagements")
    )

"""Exact reports on posts, people and accounts."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.crm.pages import listed_links
from leadloom.reports import accounts, people, posts
from leadloom.sources.datasets import load, load_tables


def post_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch, last-touch and linear attribution for each post."""
    return posts.compute_attribution(
        *load_tables(spark, data_dir, "engagements", "post_links")
    )


def reaction_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reactions by scraping account, type and connection degree, with all subtotals."""
    return posts.summarize_reaction_mix(load(spark, data_dir, "engagements"))


def lead_funnel_by_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the funnel for the leads acquired through each post: warehouse, CRM, outreach, win."""
    return posts.build_lead_funnel(
        *load_tables(spark, data_dir, "engagements", "stored_contacts", "crm_pages")
    )


def top_leads_per_post(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's ten most engaged people who are not on the lead list."""
    reactions, pages = load_tables(spark, data_dir, "engagements", "crm_pages")
    return posts.get_top_leads(reactions, listed_links(pages))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of people first seen in the same week."""
    return people.compute_cohort_retention(load(spark, data_dir, "engagements"))


def occupation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each person's occupation history with validity intervals."""
    return people.occupation_history(load(spark, data_dir, "engagements"))


def returning_lost_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contacts who have reacted to additional posts since being marked as lost."""
    return people.find_returning_lost_leads(
        *load_tables(spark, data_dir, "crm_pages", "engagements")
    )


def company_follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute follower growth for each company page."""
    return accounts.compute_follower_growth(load(spark, data_dir, "engagements"))


def account_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate CRM contacts and their reactions by organization."""
    return accounts.summarize_account_engagement(
        *load_tables(spark, data_dir, "crm_pages", "engagements", "org_profiles")
    )


def funding_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count leads and wins by their organization's funding stage and state."""
    return accounts.funding_segments(
        *load_tables(spark, data_dir, "crm_pages", "org_profiles")
    )

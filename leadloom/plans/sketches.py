"""Approximate queries backed by data sketches."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.scratch import new_scratch_path
from leadloom.sketches import heavy_hitters, reach
from leadloom.sketches.membership import KeyFilter
from leadloom.sources.datasets import load


def approx_post_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct profiles reached per post and overall."""
    return reach.estimate_post_reach(load(spark, data_dir, "engagements"))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative reach per scraping account."""
    return reach.estimate_rolling_reach(load(spark, data_dir, "engagements"))


def approx_reaction_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate reaction delay quantiles per scraping account."""
    return reach.estimate_reaction_delay_quantiles(load(spark, data_dir, "engagements"))


def approx_heavy_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the posts that account for at least 0.1% of the export, with estimated row counts."""
    return heavy_hitters.estimate_frequent_posts(load(spark, data_dir, "engagements"))


def approx_stored_contact_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a persisted membership filter to check whether each exported profile may already be in the warehouse."""
    contact_filter = KeyFilter(spark, new_scratch_path(spark, "contact-filter"))
    contact_filter.build(load(spark, data_dir, "stored_contacts"), "profile_link")
    return contact_filter.screen(load(spark, data_dir, "engagements"), "profile_link")

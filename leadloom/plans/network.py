"""Graph analytics queries on the reaction network."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.crm.pages import won_links
from leadloom.network import centrality, communities, distance, overlap
from leadloom.sources.datasets import load, load_tables


def engagement_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the PageRank of each person and post."""
    return centrality.compute_pagerank(load(spark, data_dir, "engagements"))


def core_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the core audience: people who repeatedly react to posts that many other core members react to."""
    return centrality.find_core_audience(load(spark, data_dir, "engagements"))


def distance_to_won_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each person's nearest customer by shortest path through shared posts."""
    reactions, pages = load_tables(spark, data_dir, "engagements", "crm_pages")
    return distance.compute_distance_to_customers(reactions, won_links(pages))


def audience_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person and post to a community."""
    return communities.detect_communities(load(spark, data_dir, "engagements"))


def post_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of posts with high audience overlap."""
    return overlap.compute_audience_overlap(load(spark, data_dir, "engagements"))


def approx_lookalike_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who react to nearly the same posts as a customer."""
    reactions, pages = load_tables(spark, data_dir, "engagements", "crm_pages")
    return overlap.find_lookalike_leads(reactions, won_links(pages))

"""Previews of the next ingest and sync, computed without modifying or copying the warehouse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.crm.pages import listed_links
from leadloom.jobs.ingest import Batch, new_rows
from leadloom.leads.selection import new_leads
from leadloom.scratch import pin
from leadloom.sources.datasets import load, load_tables, open_stored_warehouse
from leadloom.sources.warehouse import TABLE_KEYS


def new_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people in the export whose profile link is not in the warehouse."""
    return _get_new_rows_by_target(spark, data_dir, "contacts")["contacts"]


def new_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company pages in the export whose slug is not in the warehouse."""
    return _get_new_rows_by_target(spark, data_dir, "companies")["companies"]


def new_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posts in the export whose URL is not in the warehouse."""
    return _get_new_rows_by_target(spark, data_dir, "posts")["posts"]


def leads_not_in_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored contacts missing from the lead list, deduplicated by profile link, with their post's name."""
    contacts, posts, pages = load_tables(
        spark, data_dir, "stored_contacts", "stored_posts", "crm_pages"
    )
    return new_leads(contacts, posts, listed_links(pages, blank_if_missing=True))


def run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows pending ingest and sync, and the lead list's entries, as a pre-run check."""
    crm_links = pin(
        listed_links(load(spark, data_dir, "crm_pages"), blank_if_missing=True)
    )
    dfs_by_metric = {
        **{
            f"new_{target}": df
            for target, df in _get_new_rows_by_target(
                spark, data_dir, *TABLE_KEYS
            ).items()
        },
        "crm_entries": crm_links,
        "leads_not_in_crm": new_leads(
            *load_tables(spark, data_dir, "stored_contacts", "stored_posts"), crm_links
        ),
    }
    counts = [
        df.agg(F.lit(name).alias("figure"), F.count("*").alias("rows"))
        for name, df in dfs_by_metric.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def _get_new_rows_by_target(
    spark: SparkSession, data_dir: str, *targets: str
) -> dict[str, DataFrame]:
    warehouse = open_stored_warehouse(spark, data_dir)
    batch = Batch.of(
        *load_tables(spark, data_dir, "engagements", "post_links"), warehouse
    )
    return {
        target: new_rows(target, batch, warehouse).drop("row_seq") for target in targets
    }

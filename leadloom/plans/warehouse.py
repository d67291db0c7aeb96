"""SQL queries and maintenance operations on the warehouse tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.crm import pages as crm
from leadloom.jobs import erasure, maintenance
from leadloom.jobs.ingest import ingest
from leadloom.plans.rehearsal import create_scratch_warehouse
from leadloom.sources.datasets import load, load_tables
from leadloom.sources.warehouse import SCHEMAS, run_sql

CONTACTS_WITH_POST_NAMES = """
    SELECT contacts.*, posts.post_name
    FROM contacts LEFT JOIN posts ON contacts.post_id = posts.post_id
"""


def warehouse_sql(
    spark: SparkSession, data_dir: str, statement: str = CONTACTS_WITH_POST_NAMES
) -> DataFrame:
    """Run SQL against `contacts`, `companies` and `posts`. By default, return every contact with its post name."""
    return run_sql(
        spark,
        statement,
        **{name: load(spark, data_dir, f"stored_{name}") for name in SCHEMAS},
    )


def upsert_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest names, occupations and degrees into the contacts table and return the result."""
    warehouse = create_scratch_warehouse(spark, data_dir, "contacts")
    merged = maintenance.upsert_contacts(
        warehouse, *load_tables(spark, data_dir, "engagements", "post_links")
    )
    return merged.select(
        "profile_link", *maintenance.UPSERT_COLUMNS, "post_id", "action"
    )


def backfill_post_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing post IDs from the post sheet and return the stored posts."""
    table = create_scratch_warehouse(spark, data_dir, "posts").table("posts")
    return maintenance.backfill_post_ids(table, load(spark, data_dir, "post_links"))


def compact_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates written by overlapping runs and return the remaining contacts."""
    return maintenance.compact_contacts(
        create_scratch_warehouse(spark, data_dir, "contacts").table("contacts")
    )


def erase_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase all lost contacts, ingest the cumulative export and return row counts per profile link."""
    pages, reactions, post_links, contacts, attempts = load_tables(
        spark,
        data_dir,
        "crm_pages",
        "engagements",
        "post_links",
        "stored_contacts",
        "delivery_log",
    )
    warehouse = create_scratch_warehouse(spark, data_dir)
    warehouse.delivery_log().append(attempts)
    lost_contacts = crm.current_contacts(
        pages, [crm.LINK_PROPERTY, "lead_stage"]
    ).filter(F.col("lead_stage") == crm.LOST)
    erasure.erase_people(crm.extract_profile_links(lost_contacts), warehouse)
    ingest(reactions, post_links, warehouse)

    metric_sources = [
        ("deleted_rows", contacts),
        ("deleted_rows", attempts),
        ("blocked_rows", reactions),
        ("contact_rows", warehouse.read("contacts")),
        ("log_rows", warehouse.delivery_log().read()),
    ]
    tagged_links = reduce(
        DataFrame.union,
        (
            df.select("profile_link", F.lit(name).alias("figure"))
            for name, df in metric_sources
        ),
    )
    metric_names = list(dict(metric_sources))
    counts = tagged_links.groupBy("profile_link").agg(
        *(F.count_if(F.col("figure") == name).alias(name) for name in metric_names)
    )
    flagged_counts = erasure.with_blocked(
        counts, warehouse, in_one_pass=True
    ).withColumnRenamed("blocked", "erased")
    erasure_metrics = {
        name: F.when(F.col("erased"), F.col(name)).otherwise(0)
        for name in ("deleted_rows", "blocked_rows")
    }
    return flagged_counts.withColumns(erasure_metrics).select(
        "profile_link", "erased", *metric_names
    )

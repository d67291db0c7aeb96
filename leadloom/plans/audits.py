"""Data quality audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.audits import exports, identities, sheet, warehouse
from leadloom.plans.rehearsal import round_trip_table
from leadloom.scratch import pin
from leadloom.sources.datasets import load, load_tables


def validate_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every landed export, and copy invalid files to a quarantine table."""
    export_files = load(spark, data_dir, "export_files")
    validation_results = pin(exports.validate_export_files(export_files))
    invalid_files = validation_results.filter(F.col("verdict") != "ok").select(
        "file_id", "verdict"
    )
    round_trip_table(export_files.join(invalid_files, "file_id"), "quarantine")
    return validation_results


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of every export."""
    return exports.column_profile(load(spark, data_dir, "engagements"))


def export_novelty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first-seen counts for each export."""
    return exports.count_first_seen_per_export(load(spark, data_dir, "engagements"))


def post_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues in the post sheet, with the reactions that each affects."""
    return sheet.audit_post_sheet(
        *load_tables(spark, data_dir, "post_links", "engagements")
    )


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null keys, duplicate keys and invalid post ids in the warehouse tables."""
    return warehouse.audit_integrity(
        *load_tables(
            spark, data_dir, "stored_contacts", "stored_companies", "stored_posts"
        )
    )


def reconcile_warehouse_crm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse, delivery log and lead list to find unsent, lost, duplicated or unknown leads."""
    return warehouse.reconcile_with_crm(
        *load_tables(spark, data_dir, "stored_contacts", "delivery_log", "crm_pages")
    )


def company_slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct company pages that share a slug."""
    return identities.find_slug_collisions(
        *load_tables(spark, data_dir, "engagements", "stored_companies")
    )


def companies_among_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find company pages that the default ingest rules misclassify as people."""
    return identities.companies_among_contacts(load(spark, data_dir, "engagements"))


def profile_link_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find profiles that appear under multiple variants of the same URL."""
    return identities.find_link_variants(
        *load_tables(spark, data_dir, "engagements", "stored_contacts")
    )

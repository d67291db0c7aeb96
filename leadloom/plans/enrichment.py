"""Queries that enrich contacts and companies with organization data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.enrichment import companies, contacts, organizations
from leadloom.jobs import enrich as job
from leadloom.jobs import lookup
from leadloom.operators.dedupe import top_n_per_key
from leadloom.plans.rehearsal import land_as_json, land_crm_pages
from leadloom.scratch import new_scratch_path
from leadloom.session import run_concurrently
from leadloom.sources.answers import read_org_profiles
from leadloom.sources.datasets import load, load_tables


def enrich_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each contact on the lead list with organization attributes and read back the job's CSV output."""
    pages_path, profiles_path = run_concurrently(
        spark,
        lambda: land_crm_pages(spark, data_dir),
        lambda: land_as_json(load(spark, data_dir, "org_profiles"), "org-profiles"),
    )
    return job.enrich(
        spark, pages_path, profiles_path, new_scratch_path(spark, "enriched")
    ).output.read()


def upsert_enriched_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every lead list snapshot into the enriched contacts table and return the result."""
    pages, profiles = load_tables(spark, data_dir, "crm_pages", "org_profiles")
    table = job.upsert_enriched_contacts(
        pages, profiles, new_scratch_path(spark, "enriched-contacts")
    )
    return table.read().drop("sightings")


def extract_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse directory responses into a typed table and flag the unusable ones."""
    return organizations.extract_organizations(load(spark, data_dir, "org_profiles"))


def domains_to_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email domains on the lead list that still need a directory lookup."""
    return contacts.domains_to_fetch(
        *load_tables(spark, data_dir, "crm_pages", "org_profiles")
    )


def look_up_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the lookup job twice and return the latest response and request count for each lead domain."""
    profiles, responses = load_tables(
        spark, data_dir, "org_profiles", "directory_replies"
    )
    pages_path, profiles_path = run_concurrently(
        spark,
        lambda: land_crm_pages(spark, data_dir),
        lambda: land_as_json(profiles, "org-profiles"),
    )
    # Only failed lookups are retried, so any request in the nth run is that domain's nth request.
    for run_no in (1, 2):
        run_responses = top_n_per_key(
            responses, ["domain"], ["reply_id"], run_no
        ).filter(F.col("place") == run_no)
        mock_responses = run_responses.select("domain", F.struct("body").alias("reply"))
        lookup.look_up_organizations(
            spark,
            pages_path,
            profiles_path,
            lookup.replaying_directory(),
            hints=mock_responses,
        )

    landed_domains = spark.read.json(profiles_path, schemas.ORG_PROFILES).select(
        "domain"
    )
    request_counts = (
        landed_domains.exceptAll(profiles.select("domain"))
        .groupBy("domain")
        .agg(F.count("*").alias("requests"))
    )
    lead_domains = contacts.listed_domains(load(spark, data_dir, "crm_pages"))
    latest_profiles = read_org_profiles(spark, profiles_path).join(
        lead_domains.select("domain").distinct(), "domain"
    )
    outcomes = (
        organizations.with_lookup_outcome(latest_profiles)
        .join(request_counts, "domain", "left")
        .fillna(0, ["requests"])
    )
    return outcomes.select("domain", "requests", "outcome", "body")


def enrichment_writeback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue and return the outbox updates that sync the CRM's funding properties with the directory."""
    pages, profiles = load_tables(spark, data_dir, "crm_pages", "org_profiles")
    return (
        job.queue_funding_updates(
            pages, profiles, new_scratch_path(spark, "update-outbox")
        )
        .read()
        .drop("payload")
    )


def link_contacts_to_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each contact to the stored company named as the employer in their headline."""
    return companies.link_contacts_to_employers(
        *load_tables(spark, data_dir, "stored_contacts", "stored_companies")
    )


def match_companies_to_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match stored companies to directory organizations by name, within an edit distance of one."""
    return companies.match_companies_to_organizations(
        *load_tables(spark, data_dir, "stored_companies", "org_profiles")
    )

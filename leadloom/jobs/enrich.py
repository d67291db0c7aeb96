"""Enrichment jobs that add organization attributes to CRM contacts based on their email domain."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DateType, DoubleType, LongType

from leadloom import schemas
from leadloom.crm import pages as crm
from leadloom.crm.history import snapshot_dates
from leadloom.crm.listings import Coverage, report_coverage
from leadloom.enrichment.contacts import (
    FUNDING_PROPERTIES,
    enrich_entries,
    funding_updates,
)
from leadloom.enrichment.organizations import known_organizations
from leadloom.functions.text import email_domain
from leadloom.operators.joins import skew_join
from leadloom.scratch import pin, temporary_pins
from leadloom.sources.answers import read_crm_pages, read_org_profiles
from leadloom.sources.csv_output import CsvFolder
from leadloom.sources.shared_tables import FolderTable
from leadloom.sources.tables import KeyedTable

log = logging.getLogger(__name__)

STORED_FIELDS = ["company_name", "total_funding", "latest_funding_stage"]
_PROGRESS_LABEL = "up-to-page_"
_OBSERVATION_SCHEMA = schemas.build_schema(("snapshot_date", DateType()), "domain")
ENRICHED_CONTACTS_SCHEMA = schemas.build_schema(
    ("vid", LongType()),
    ("first_snapshot", DateType()),
    ("last_snapshot", DateType()),
    "domain",
    "company_name",
    ("total_funding", DoubleType()),
    "latest_funding_stage",
    ("sightings", ArrayType(_OBSERVATION_SCHEMA)),
)


@dataclass(frozen=True)
class EnrichReport:
    """Input coverage, output location and row count of an enrichment run."""

    coverage: Coverage
    output: CsvFolder
    rows_written: int


def enrich(
    spark: SparkSession,
    pages_path: str,
    profiles_path: str,
    output_path: str,
    list_id: str = crm.LEAD_LIST,
    input_format: str = "json",
    normalize_domains: bool = False,
) -> EnrichReport:
    """Overwrite the CSV folder `output_path` with one enriched row per entry in a list's latest snapshot.

    Domains are matched as is by default. With `normalize_domains` they are trimmed and lowercased first, which is the
    form the lookup job uses in its requests.
    """
    pages = read_crm_pages(spark, pages_path, input_format)
    snapshot = pin(crm.decode_pages(crm.latest_snapshot(pages, list_id), ["email"]))
    coverage = report_coverage(snapshot)
    profiles = read_org_profiles(spark, profiles_path, input_format)
    enriched = enrich_entries(
        crm.explode_entries(snapshot, ["email"]), profiles, normalize_domains
    )
    output = CsvFolder(spark, output_path, enriched.schema)
    rows_written = output.overwrite(enriched)
    log.info("Wrote %d enriched contacts to %s", rows_written, output_path)
    return EnrichReport(coverage, output, rows_written)


def upsert_enriched_contacts(
    pages: DataFrame, profiles: DataFrame, table_path: str, list_id: str = crm.LEAD_LIST
) -> KeyedTable:
    """Upsert a list's snapshots, oldest first, into the enriched contacts table and return the table.

    Contacts are never deleted, and one whose email is removed keeps its last known domain. The load is incremental:
    only pages that arrived since the last run are read. They may belong to any snapshot, so `sightings` stores one
    observation per contact and snapshot, making the result independent of how pages are split across runs.
    """
    table = KeyedTable(
        pages.sparkSession, table_path, ENRICHED_CONTACTS_SCHEMA, ["vid"]
    )
    pending_pages = crm.filter_by_list(pages, list_id)
    if committed_labels := table.labels():
        pending_pages = pending_pages.filter(
            F.col("page_id") > int(committed_labels[-1].removeprefix(_PROGRESS_LABEL))
        )
    (max_page_id,) = pending_pages.agg(F.max("page_id")).first()
    with temporary_pins():
        organizations = pin(known_organizations(profiles, STORED_FIELDS))
        entries = crm.get_latest_entries(
            crm.entries(pending_pages, ["email"]), "snapshot_date"
        )
        observations = pin(
            entries.select(
                "vid", "snapshot_date", email_domain("email").alias("domain")
            )
        )
        dates = snapshot_dates(observations)
        for snapshot_date in dates:
            merged = pin(
                _merge_snapshot(
                    table, observations.filter(F.col("snapshot_date") == snapshot_date)
                )
            )
            label = (
                f"{_PROGRESS_LABEL}{max_page_id}" if snapshot_date == dates[-1] else ""
            )
            table.upsert(skew_join(merged, organizations, ["domain"]), label)
    return table


def queue_funding_updates(
    pages: DataFrame, profiles: DataFrame, outbox_path: str
) -> FolderTable:
    """Overwrite the outbox with the pending `funding_updates`, each with the `payload` to send for its `vid`.

    A payload contains only the changed properties. Updates already reflected in the CRM are dropped.
    """
    payload = F.to_json(
        F.struct(F.struct(*FUNDING_PROPERTIES).alias("properties")),
        {"ignoreNullFields": "true"},
    )
    updates = funding_updates(pages, profiles).withColumn("payload", payload)
    outbox = FolderTable(pages.sparkSession, outbox_path, updates.schema)
    queued_count = outbox.overwrite(updates)
    log.info("Queued %d contact updates in %s", queued_count, outbox.path)
    return outbox


def _merge_snapshot(table: KeyedTable, observations: DataFrame) -> DataFrame:
    """Merge one snapshot's observations with each contact's stored `sightings`.

    Incoming observations come from later pages, so they replace any stored observation for the same snapshot.
    """
    existing = table.read_keys(observations).select("vid", "sightings")
    retained = F.filter(
        F.coalesce("sightings", F.array()),
        lambda obs: obs["snapshot_date"] != F.col("snapshot_date"),
    )
    merged = F.sort_array(
        F.array_append(retained, F.struct(*_OBSERVATION_SCHEMA.names))
    ).alias("sightings")
    dates = F.col("sightings.snapshot_date")
    domains = F.array_compact("sightings.domain")
    derived_cols = {
        "first_snapshot": F.array_min(dates),
        "last_snapshot": F.array_max(dates),
        "domain": F.try_element_at(domains, F.lit(-1)),
    }
    return (
        observations.join(existing, "vid", "left")
        .select("vid", merged)
        .withColumns(derived_cols)
    )

"""Queries for lead selection, CRM delivery and delivery reporting."""

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.crm.pages import listed_links
from leadloom.jobs import sync as job
from leadloom.leads import payloads, selection, senders
from leadloom.leads.delivery import HTTP_CREATED, Outbox
from leadloom.leads.reactions import filter_not_null
from leadloom.operators.dedupe import deduplicate_by_key
from leadloom.operators.sizing import ensure_parallelism
from leadloom.plans.rehearsal import (
    SimulatedCrash,
    create_scratch_warehouse,
    land_crm_pages,
    round_trip_table,
    stop_here,
)
from leadloom.reports import deliveries
from leadloom.scratch import new_scratch_path, pin
from leadloom.session import map_concurrently, run_concurrently
from leadloom.sources.answers import read_crm_pages
from leadloom.sources.datasets import load, load_tables, open_stored_warehouse

# Simulated runs never write to a real CRM, so an incomplete listing is reported but does not fail the run.
SIMULATION_OPTIONS = job.SyncOptions(allow_partial=True)


def preview_new_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the people who reacted but are not yet in the CRM, each with their source post."""
    reactions, post_links, pages = load_tables(
        spark, data_dir, "engagements", "post_links", "crm_pages"
    )
    return selection.preview_new_leads(
        reactions, post_links, listed_links(pages, blank_if_missing=True)
    )


def sync_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync and return the CRM record and delivery receipt for each stored contact sent."""
    pages = _land_and_read_pages(spark, data_dir)
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"))
    job.sync(
        open_stored_warehouse(spark, data_dir),
        pages,
        outbox,
        senders.validating_crm(),
        SIMULATION_OPTIONS,
    )
    return _read_sent_records(outbox)


def sync_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unlisted contact's outcome in a sync that checks the delivery log, crashes halfway and resumes."""
    pages = _land_and_read_pages(spark, data_dir)
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"))
    sync_args = (
        open_stored_warehouse(spark, data_dir),
        pages,
        outbox,
        senders.accepting_crm(),
        replace(SIMULATION_OPTIONS, waves=2),
    )
    delivery_log = load(spark, data_dir, "delivery_log")
    with suppress(SimulatedCrash):
        job.sync(*sync_args, delivery_log=delivery_log, on_wave=stop_here)
    job.sync(*sync_args, delivery_log=delivery_log)

    receipt_counts = (
        outbox.receipts.read()
        .groupBy("request_key")
        .agg(F.count("*").alias("new_receipts"))
    )
    requests_with_counts = (
        outbox.requests.read()
        .join(receipt_counts, "request_key", "left")
        .fillna(0, ["new_receipts"])
    )
    return requests_with_counts.select(
        "profile_link", "earlier_attempts", "action", "new_receipts"
    )


def ingest_then_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingest and sync, and return the sent leads, flagging those first stored by this run."""
    reactions, post_links, stored_contacts = load_tables(
        spark, data_dir, "engagements", "post_links", "stored_contacts"
    )
    warehouse, pages = run_concurrently(
        spark,
        lambda: create_scratch_warehouse(spark, data_dir),
        lambda: _land_and_read_pages(spark, data_dir),
    )
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"))
    sender = senders.validating_crm()
    job.ingest_then_sync(
        reactions,
        post_links,
        warehouse,
        pages,
        outbox,
        sender,
        sync_options=SIMULATION_OPTIONS,
    )

    existing_links = stored_contacts.select(
        "profile_link", F.lit(False).alias("newly_stored")
    ).distinct()
    sent_records = _read_sent_records(outbox).join(
        existing_links,
        F.col("hs_linkedin_url").eqNullSafe(F.col("profile_link")),
        "left",
    )
    property_cols = [
        "hs_linkedin_url",
        "firstname",
        "lastname",
        "jobtitle",
        "post_id",
        "post_name",
    ]
    return sent_records.fillna(True, ["newly_stored"]).select(
        *property_cols, "status", "ok", "newly_stored"
    )


def encode_crm_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored contact as a create request and return the payload with its parsed properties."""
    contacts = ensure_parallelism(load(spark, data_dir, "stored_contacts"))
    encoded = contacts.select(payloads.payload(contacts).alias("payload"))
    properties = F.col("members")
    property_names = [
        "hs_linkedin_url",
        "firstname",
        "lastname",
        "jobtitle",
        "post_name",
        "company_id",
    ]
    return encoded.withColumn(
        "members", payloads.parse_payload_properties("payload")
    ).select(
        *(
            properties[name].alias(name)
            for name in [*property_names, "phantombuster_source_user_id"]
        ),
        (F.size(properties) - F.size(F.array_compact(F.map_values(properties)))).alias(
            "null_members"
        ),
        "payload",
    )


def deliver_outbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send each stored profile once to a mock CRM that replays its first logged response, and return the receipts."""
    contacts, delivery_log = load_tables(
        spark, data_dir, "stored_contacts", "delivery_log"
    )
    requests = payloads.create_requests(
        selection.deduplicate_by_link(filter_not_null(contacts, "profile_link"))
    )
    first_attempts = deduplicate_by_key(
        delivery_log, ["profile_link"], ["sent_at", "attempt_id"]
    )
    replay_requests = requests.join(first_attempts, "profile_link", "left").select(
        *requests.columns,
        F.when(F.col("attempt_id").isNull(), HTTP_CREATED)
        .otherwise(F.col("status"))
        .alias("logged_status"),
        F.col("response").alias("logged_response"),
    )
    outbox = Outbox(spark, new_scratch_path(spark, "outbox"), replay_requests.schema)
    outbox.fill(replay_requests)
    outbox.deliver(senders.replaying_crm())
    return outbox.receipts.read().select("profile_link", "status", "ok", "error")


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accepted and failed deliveries per day."""
    return deliveries.summarize_daily_outcomes(load(spark, data_dir, "delivery_log"))


def delivery_retry_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write leads that were never accepted to separate retry and manual review tables, and return their union."""
    queue = pin(deliveries.build_retry_queue(load(spark, data_dir, "delivery_log")))
    to_retry, to_review = map_concurrently(
        spark,
        lambda action: round_trip_table(
            queue.filter(F.col("action") == action), f"leads-to-{action}"
        ),
        ["retry", "review"],
    )
    return to_retry.unionByName(to_review)


def delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect periods in which the CRM throttled or dropped every delivery."""
    return deliveries.detect_outages(load(spark, data_dir, "delivery_log"))


def last_touch_before_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each lead's latest reaction as of the time the CRM accepted them."""
    return deliveries.get_last_touch_before_delivery(
        *load_tables(spark, data_dir, "delivery_log", "engagements")
    )


def lead_delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency from first reaction to CRM contact creation, per week."""
    return deliveries.compute_delivery_latency(
        *load_tables(spark, data_dir, "engagements", "delivery_log")
    )


def _land_and_read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_crm_pages(spark, land_crm_pages(spark, data_dir))


def _read_sent_records(outbox: Outbox) -> DataFrame:
    decoded = outbox.outcomes().withColumn(
        "members", payloads.parse_payload_properties("payload")
    )
    property_cols = [F.col("members")[name].alias(name) for name in payloads.PROPERTIES]
    return decoded.select(*property_cols, "status", "ok", "error")

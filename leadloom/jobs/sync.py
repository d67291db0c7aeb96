"""The sync job: create CRM contacts for stored contacts that are missing from a CRM list."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from leadloom.crm import pages as crm
from leadloom.crm.listings import Coverage, IncompleteListingError, report_coverage
from leadloom.jobs.ingest import IngestOptions, ingest
from leadloom.leads import payloads
from leadloom.leads.delivery import Outbox, Sender
from leadloom.leads.selection import new_leads
from leadloom.scratch import pin
from leadloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class SyncOptions:
    """The CRM list to compare against and the delivery settings for a sync."""

    list_id: str = crm.LEAD_LIST
    allow_partial: bool = False
    """Send even if the list snapshot is incomplete, at the risk of creating duplicate contacts."""
    properties: Mapping[str, payloads.PropertySource] = field(
        default_factory=payloads.PROPERTIES.copy
    )
    connections: int | None = None
    waves: int | None = None


@dataclass(frozen=True)
class SyncReport:
    """The snapshot coverage and number of leads sent for a sync."""

    coverage: Coverage
    leads_sent: int


def sync(
    warehouse: Warehouse,
    pages: DataFrame,
    outbox: Outbox,
    sender: Sender,
    options: SyncOptions = SyncOptions(),
    *,
    delivery_log: DataFrame | None = None,
    on_wave: Callable[[int], None] | None = None,
) -> SyncReport:
    """Send every stored contact missing from the list's latest snapshot, and store a receipt for each.

    CRM lists are eventually consistent, so leads that `delivery_log` shows as created are skipped.
    Calling this again with the same outbox sends only the requests that have no receipt yet.
    """
    snapshot = pin(
        crm.decode_pages(
            crm.latest_snapshot(pages, options.list_id), [crm.LINK_PROPERTY]
        )
    )
    coverage = report_coverage(snapshot)
    if not (coverage.complete or options.allow_partial):
        raise IncompleteListingError(
            f"List {options.list_id} was not fetched completely: {coverage.gaps()}"
        )

    if outbox.is_filled():
        log.info(
            "Resuming the run in %s; contacts stored since then need a new outbox",
            outbox.requests.path,
        )
    else:
        crm_links = crm.extract_profile_links(
            crm.explode_entries(snapshot, [crm.LINK_PROPERTY])
        )
        leads = new_leads(
            warehouse.read("contacts"), warehouse.read("posts"), crm_links
        )
        outbox.fill(payloads.create_requests(leads, options.properties), delivery_log)
    sent_count = outbox.deliver(
        sender, connections=options.connections, waves=options.waves, on_wave=on_wave
    )
    log.info(
        "Sent %d leads; their receipts are in %s", sent_count, outbox.receipts.path
    )
    return SyncReport(coverage, sent_count)


def sync_with_delivery_log(
    warehouse: Warehouse,
    pages: DataFrame,
    outbox: Outbox,
    sender: Sender,
    options: SyncOptions = SyncOptions(),
) -> SyncReport:
    """Run `sync` against the warehouse's delivery log and append each wave to it, making it safe to schedule."""
    delivery_log = warehouse.delivery_log()
    # A previous attempt may have stopped after committing a wave but before logging it.
    outbox.record_in(delivery_log)

    def record_wave(_sent_count: int) -> None:
        outbox.record_in(delivery_log)

    return sync(
        warehouse,
        pages,
        outbox,
        sender,
        options,
        delivery_log=delivery_log.read(),
        on_wave=record_wave,
    )


def ingest_then_sync(
    reactions: DataFrame,
    post_links: DataFrame,
    warehouse: Warehouse,
    pages: DataFrame,
    outbox: Outbox,
    sender: Sender,
    ingest_options: IngestOptions = IngestOptions(),
    sync_options: SyncOptions = SyncOptions(),
) -> tuple[dict[str, int], SyncReport]:
    """Run the full scheduled pipeline. The sync starts after all three appends and reads the updated tables."""
    row_counts = ingest(reactions, post_links, warehouse, ingest_options)
    return row_counts, sync_with_delivery_log(
        warehouse, pages, outbox, sender, sync_options
    )

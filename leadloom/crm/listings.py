"""Completeness checks for paginated CRM lists.

A *listing* is one cursor-paginated scan over a slice of a list. Contacts on a missing page look new,
so a sync would create duplicates of them.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.operators.chains import walk_chains
from leadloom.operators.dedupe import deduplicate_by_key

log = logging.getLogger(__name__)


class IncompleteListingError(RuntimeError):
    """Raised when a CRM snapshot is missing pages, so new contacts cannot be identified."""


@dataclass(frozen=True)
class Coverage:
    """Completeness metrics for a set of CRM pages."""

    listings: int
    incomplete_listings: int
    missing_pages: int
    entries: int

    @property
    def complete(self) -> bool:
        """Whether at least one listing exists and none is missing pages."""
        return self.listings > 0 and self.incomplete_listings == 0

    def gaps(self) -> str:
        """Return a human-readable summary of the missing pages."""
        if not self.listings:
            return "no page has landed"
        return f"{self.incomplete_listings} of {self.listings} listings are incomplete, by {self.missing_pages} pages"


def check_listing_completeness(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per listing, with the number of expected pages that are missing or unreadable.

    The expected pages are the first page and every `next_offset` referenced by a readable page.
    """
    listings = (
        _page_request_status(parsed_pages)
        .groupBy("listing_id")
        .agg(
            F.sum("landed").alias("landed_pages"),
            F.sum("read").alias("readable_pages"),
            F.sum("entries").alias("entries"),
            F.count_if("missing").alias("missing_pages"),
        )
    )
    return listings.withColumn("complete", F.col("missing_pages") == 0)


def pages_to_refetch(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages `check_listing_completeness` counts as missing, with their failure count and last status.

    A refetched page may reference another missing page, so repeat until the result is empty.
    """
    missing = (
        _page_request_status(parsed_pages)
        .filter("missing")
        .select("listing_id", "offset", "landed", "last_status")
    )
    return missing.withColumnsRenamed(
        {"offset": "request_offset", "landed": "failed_attempts"}
    )


def report_coverage(parsed_pages: DataFrame) -> Coverage:
    """Aggregate the results of `check_listing_completeness` and log a warning if any pages are missing."""
    totals = check_listing_completeness(parsed_pages).agg(
        F.count("*"),
        F.count_if(~F.col("complete")),
        F.sum("missing_pages"),
        F.sum("entries"),
    )
    coverage = Coverage(*(total or 0 for total in totals.first()))
    log.info("Read %d CRM entries in %d listings", coverage.entries, coverage.listings)
    if not coverage.complete:
        log.warning(
            "The CRM snapshot has gaps: %s; crm_pages_to_refetch lists them",
            coverage.gaps(),
        )
    return coverage


def walk_page_chains(parsed_pages: DataFrame) -> DataFrame:
    """Return each listing's pages in cursor order. The last page has the stop reason: 'done', 'gap' or 'loop'."""
    readable_pages = parsed_pages.filter("readable").select(
        F.col("listing_id").alias("chain"),
        F.col("page_id").alias("node"),
        F.col("request_offset").alias("address"),
        F.col("next_offset").alias("next_address"),
        _entry_count().alias("weight"),
    )
    page_chains = walk_chains(
        deduplicate_by_key(readable_pages, ["chain", "address"], ["node"])
    )
    return page_chains.toDF("listing_id", "step", "page_id", "entries_so_far", "ending")


def _page_request_status(parsed_pages: DataFrame) -> DataFrame:
    """Return one row per listing and fetched or expected `offset`, flagged `missing` if expected but never read."""
    offset_markers = F.array(
        F.struct(
            F.lit("landed").alias("mark"), F.col("request_offset").alias("offset")
        ),
        F.struct(
            F.lit("expected").alias("mark"), F.lit(None).cast("bigint").alias("offset")
        ),
        F.struct(F.lit("expected").alias("mark"), F.col("next_offset").alias("offset")),
    )
    is_landed = F.col("mark") == "landed"
    readable_count = F.count_if(is_landed & F.col("readable"))
    return (
        parsed_pages.withColumn("entries", _entry_count())
        .select(
            "listing_id",
            "page_id",
            "status",
            "readable",
            "entries",
            F.inline(offset_markers),
        )
        .groupBy("listing_id", "offset")
        .agg(
            F.count_if(is_landed).alias("landed"),
            readable_count.alias("read"),
            F.sum(F.when(is_landed, F.col("entries"))).alias("entries"),
            F.max_by("status", F.when(is_landed, F.col("page_id"))).alias(
                "last_status"
            ),
            (F.bool_or(~is_landed) & (readable_count == 0)).alias("missing"),
        )
    )


def _entry_count() -> Column:
    return F.coalesce(F.array_size("contacts"), F.lit(0)).cast("bigint")

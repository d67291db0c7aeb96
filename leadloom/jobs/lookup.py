"""Lookup job that queries the organization directory for domains the enrichment job has no response for.

Directories charge per request, so each domain is requested once per run, however many contacts share it.
"""

import datetime
import logging
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadloom.crm.pages import LEAD_LIST
from leadloom.enrichment.contacts import listed_domains
from leadloom.enrichment.organizations import with_lookup_outcome
from leadloom.sources import files
from leadloom.sources.answers import read_crm_pages, read_org_profiles

log = logging.getLogger(__name__)

DirectoryClient = Callable[..., str]
"""Takes a domain and optional hints and returns the response body. Raises if the request fails."""


def http_directory(
    url: str, headers: Mapping[str, str] | None = None, timeout_seconds: float = 30
) -> DirectoryClient:
    """Return a directory client that POSTs to `url`, a template with a `{domain}` placeholder."""

    def fetch(domain: str) -> str:
        request_url = url.format(domain=urllib.parse.quote(domain, safe=""))
        request = urllib.request.Request(
            request_url, headers=dict(headers or {}), method="POST"
        )
        with urllib.request.urlopen(request, timeout=timeout_seconds) as response:
            return response.read().decode(errors="replace")

    return fetch


def replaying_directory() -> DirectoryClient:
    """Return a stub client that replays the `body` of the `reply` hint.

    The client raises `TimeoutError` if the body is null, and returns an empty JSON object if `reply` is null.
    """

    def fetch(domain: str, reply: Mapping[str, str | None] | None) -> str:
        if reply is None:
            return "{}"
        if reply["body"] is None:
            raise TimeoutError(f"the recorded request for {domain} got no answer")
        return reply["body"]

    return fetch


def look_up_organizations(
    spark: SparkSession,
    pages_path: str,
    profiles_path: str,
    client: DirectoryClient,
    *,
    list_id: str = LEAD_LIST,
    file_format: str = "json",
    connections: int | None = None,
    recheck_after: datetime.timedelta | None = None,
    hints: DataFrame | None = None,
) -> int:
    """Look up each domain in a list whose latest response is missing or failed, and return the request count.

    Responses are appended to `profiles_path`, with a null body for failed requests. A domain with no match in the
    directory is retried only once that response is older than `recheck_after` (never, by default). `hints` may
    contain one row per `domain`; its other columns are passed to the client as keyword arguments.
    """
    files.make_dirs(spark, profiles_path)
    domains = (
        listed_domains(read_crm_pages(spark, pages_path, file_format), list_id)
        .select("domain")
        .distinct()
    )
    latest_responses = with_lookup_outcome(
        read_org_profiles(spark, profiles_path, file_format)
    )
    outcome = F.coalesce("outcome", F.lit("failed"))
    needs_lookup = outcome == "failed"
    if recheck_after is not None:
        cutoff = (datetime.datetime.now(datetime.UTC) - recheck_after).replace(
            tzinfo=None
        )
        needs_lookup |= (outcome == "none") & (
            F.col("fetched_at") <= F.lit(str(cutoff)).cast("timestamp_ntz")
        )
    pending = (
        domains.join(latest_responses, "domain", "left")
        .filter(needs_lookup)
        .select("domain", "fetched_at")
    )
    pending = pending if hints is None else pending.join(hints, "domain", "left")
    responses = _fetch_organizations(
        pending.repartition(
            connections or spark.sparkContext.defaultParallelism, "domain"
        ),
        client,
    )

    metrics = Observation()
    observed = responses.observe(
        metrics, F.count("*").alias("asked"), F.count("body").alias("answered")
    )
    observed.write.save(profiles_path, file_format, "append")
    log.info(
        "Asked the directory about %(asked)d domains and got %(answered)d answers",
        metrics.get,
    )
    return metrics.get["asked"]


def _fetch_organizations(pending: DataFrame, client: DirectoryClient) -> DataFrame:
    response_type = pa.struct({"asked_at": pa.timestamp("us"), "body": pa.string()})

    def fetch_domain(domain: str, **hints: Any) -> tuple[datetime.datetime, str | None]:
        requested_at = datetime.datetime.now(datetime.UTC)
        try:
            return requested_at, client(domain, **hints)
        except Exception as exc:
            log.info("The directory gave no answer about %s: %r", domain, exc)
            return requested_at, None

    def fetch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = [
                fetch_domain(**request)
                for request in batch.drop_columns("fetched_at").to_pylist()
            ]
            yield batch.select(["domain", "fetched_at"]).append_column(
                "answer", pa.array(responses, response_type)
            )

    schema = "domain string, fetched_at timestamp_ntz, answer struct<asked_at timestamp_ntz, body string>"
    # A new response must sort as its domain's latest, even if clock skew put the previous timestamp in the future.
    fetched_at = F.greatest(
        "answer.asked_at", F.col("fetched_at") + F.expr("INTERVAL 1 MILLISECOND")
    )
    return pending.mapInArrow(fetch_batches, schema).select(
        "domain", fetched_at.alias("fetched_at"), "answer.body"
    )

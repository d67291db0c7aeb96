"""Join CRM contacts to organizations on their email domain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.crm import pages as crm
from leadloom.enrichment.organizations import (
    DEFAULT_FIELDS,
    extract_organizations,
    known_organizations,
)
from leadloom.functions.text import email_domain, normalized_email_domain
from leadloom.operators.joins import skew_join
from leadloom.scratch import pin

FUNDING_PROPERTIES = ["total_funding", "latest_funding_stage", "latest_funding_date"]


def with_organization(
    df: DataFrame, profiles: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Left join the requested organization fields on `domain`. Rows with an unmatched domain get nulls."""
    return skew_join(df, known_organizations(profiles, fields), ["domain"]).select(
        *df.columns, *fields
    )


def enrich_entries(
    entries: DataFrame, profiles: DataFrame, normalize_domains: bool = False
) -> DataFrame:
    """Return each entry's `vid`, email `domain` (optionally normalized) and organization fields."""
    domain = (
        normalized_email_domain("email") if normalize_domains else email_domain("email")
    )
    return with_organization(entries.select("vid", domain.alias("domain")), profiles)


def listed_domains(pages: DataFrame, list_id: str = crm.LEAD_LIST) -> DataFrame:
    """Return `vid` and the normalized `domain` for each entry in a list's latest snapshot that has a domain."""
    entries = crm.entries(crm.latest_snapshot(pages, list_id), ["email"])
    return entries.select(
        "vid", normalized_email_domain("email").alias("domain")
    ).filter(F.col("domain").isNotNull())


def domains_to_fetch(
    pages: DataFrame, profiles: DataFrame, list_id: str = crm.LEAD_LIST
) -> DataFrame:
    """Return a list's email domains that have no usable directory response yet, with entry and contact counts."""
    domain_counts = (
        listed_domains(pages, list_id)
        .groupBy("domain")
        .agg(F.count("*").alias("entries"), F.count_distinct("vid").alias("contacts"))
    )
    outcome = F.col("outcome")
    reason = F.when(outcome.isNull(), "never_fetched").otherwise("no_organization")
    joined = domain_counts.join(extract_organizations(profiles, []), "domain", "left")
    return joined.filter(~outcome.eqNullSafe("found")).select(
        "domain", reason.alias("reason"), "entries", "contacts"
    )


def funding_updates(pages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return updates for contacts whose funding properties differ from the directory. Null means no change."""
    amount = F.col("total_funding")
    contacts = pin(
        crm.current_contacts(pages, ["email", *FUNDING_PROPERTIES])
        .withColumn(
            "total_funding",
            F.when(amount.rlike(r"\A[0-9]+(\.[0-9]+)?\z"), amount).cast("double"),
        )
        .select(
            "vid",
            email_domain("email").alias("domain"),
            F.struct(*FUNDING_PROPERTIES).alias("held"),
        )
    )
    joined = skew_join(
        contacts, known_organizations(profiles, FUNDING_PROPERTIES), ["domain"], "inner"
    )
    updates = [
        F.nullif(F.col(name), F.col("held")[name]).alias(name)
        for name in FUNDING_PROPERTIES
    ]
    return joined.select("vid", "domain", *updates).dropna(
        how="all", subset=FUNDING_PROPERTIES
    )

"""Parse organization directory responses, once per domain."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions import documents
from leadloom.functions.documents import as_number, as_string
from leadloom.operators.sizing import ensure_parallelism

# Maps each output column to its source field in `organization` and the converter for its JSON type.
FIELDS = {
    "company_name": ("name", as_string),
    "crunchbase_url": ("crunchbase_url", as_string),
    "total_funding": ("total_funding", as_number),
    "latest_funding_stage": ("latest_funding_stage", as_string),
    "annual_revenue": ("annual_revenue", as_number),
    "latest_funding_date": ("latest_funding_round_date", as_string),
    "state": ("state", as_string),
    "industry": ("industry", as_string),
    "employees": ("estimated_num_employees", as_number),
}

# The fields used to enrich a contact.
DEFAULT_FIELDS = [name for name in FIELDS if name not in ("industry", "employees")]


def extract_organizations(
    profiles: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Return one row per response: `domain`, `outcome` ('found', 'none' or 'invalid') and the requested fields."""
    parsed = documents.with_json_object(
        ensure_parallelism(profiles, "domain"), "answer", F.col("body")
    )
    response = F.col("answer")
    outcome = (
        F.when(~documents.is_valid_object(response), "invalid")
        .when(
            documents.get_field(
                response, "organization", as_type="struct<>"
            ).isNotNull(),
            "found",
        )
        .otherwise("none")
    )
    is_found = F.col("outcome") == "found"
    field_cols = []
    for name in fields:
        json_key, convert = FIELDS[name]
        field_cols.append(
            F.when(
                is_found,
                convert(documents.get_field(response, "organization", json_key)),
            ).alias(name)
        )
    return parsed.withColumn("outcome", outcome).select(
        "domain", "outcome", *field_cols
    )


def with_lookup_outcome(profiles: DataFrame) -> DataFrame:
    """Add `outcome`: 'found', 'none' if the directory has no match, or 'failed' for an invalid or error response."""
    response = F.col("answer")
    outcome = (
        F.when(~documents.is_valid_object(response), "failed")
        .when(
            documents.get_field(
                response, "organization", as_type="struct<>"
            ).isNotNull(),
            "found",
        )
        .when(
            F.schema_of_variant(documents.get_field(response, "error")) != "VOID",
            "failed",
        )
        .otherwise("none")
    )
    return documents.with_json_object(profiles, "answer", F.col("body")).select(
        *profiles.columns, outcome.alias("outcome")
    )


def known_organizations(
    profiles: DataFrame, fields: Sequence[str] = DEFAULT_FIELDS
) -> DataFrame:
    """Return `domain` and the requested fields for responses that contain an organization."""
    return (
        extract_organizations(profiles, fields)
        .filter(F.col("outcome") == "found")
        .drop("outcome")
    )

"""Serialize leads into the JSON requests that create CRM contacts."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.text import first_name, id_text, last_name


class PropertySource(NamedTuple):
    """The source column for a CRM property, with an optional conversion."""

    column: str
    convert: Callable[[Column], Column] | None = None


# The properties of a new CRM contact.
PROPERTIES = {
    "hs_linkedin_url": PropertySource("profile_link"),
    "lead_profile_url": PropertySource("profile_link"),
    "pb_linkedin_profile_url": PropertySource("profile_link"),
    "firstname": PropertySource("name", first_name),
    "lastname": PropertySource("name", last_name),
    "jobtitle": PropertySource("occupation"),
    "post_id": PropertySource("post_id"),
    "post_name": PropertySource("post_name"),
    "reaction_type": PropertySource("reaction_type"),
    "platform": PropertySource("platform"),
    "company_id": PropertySource("company_id", id_text),
    "phantombuster_source_user_id": PropertySource("source_user_id", id_text),
}


def payload(
    leads: DataFrame, properties: Mapping[str, PropertySource] = PROPERTIES
) -> Column:
    """Serialize each lead as `{"properties": {...}}`. Null values are sent as null, missing columns as ''."""
    fields = []
    for name, source in properties.items():
        value = F.col(source.column) if source.column in leads.columns else F.lit("")
        fields.append((source.convert(value) if source.convert else value).alias(name))
    return F.to_json(
        F.struct(F.struct(*fields).alias("properties")), {"ignoreNullFields": "false"}
    )


def parse_payload_properties(payload_json: Column | str) -> Column:
    """Parse a JSON payload and return its properties as a map."""
    return F.from_json(payload_json, "map<string, map<string, string>>")["properties"]


def request_key(profile_link: Column) -> Column:
    """Return a deterministic idempotency key, so the CRM can distinguish a retry from a new lead."""
    return F.coalesce(F.sha2(profile_link, 256), F.lit("no-link"))


def create_requests(
    leads: DataFrame, properties: Mapping[str, PropertySource] = PROPERTIES
) -> DataFrame:
    """Return `request_key`, `profile_link` and `payload` for each lead. Leads must be unique by profile link."""
    key = request_key(F.col("profile_link")).alias("request_key")
    return leads.select(
        key, "profile_link", payload(leads, properties).alias("payload")
    )

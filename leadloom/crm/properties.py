"""Reshape CRM contacts into flat, long and wide tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.crm.pages import decode_pages_fully, entries, explode_entries
from leadloom.scratch import pin

# The properties of the standard flat contact table.
FLAT_PROPERTIES = [
    "firstname",
    "lastname",
    "email",
    "company",
    "createdate",
    "lead_stage",
    "lead_outreached",
    "lead_profile_url",
    "latest_funding_date",
    "latest_funding_stage",
    "total_funding",
    "post_id",
    "post",
]

ENTRY_COLUMNS = ["page_id", "entry_no", "vid"]


def flatten_contacts(
    pages: DataFrame, properties: Sequence[str] = FLAT_PROPERTIES
) -> DataFrame:
    """Return one row per entry, with one string column per requested property."""
    return entries(pages, properties).drop("snapshot_date")


def property_maps(pages: DataFrame) -> DataFrame:
    """Return one row per entry, with all its `properties` as a map of unwrapped string values."""
    return explode_entries(decode_pages_fully(pages)).drop("snapshot_date")


def unwrap_properties(pages: DataFrame) -> DataFrame:
    """Return one row per entry and property, including custom properties."""
    exploded = property_maps(pages).select(
        *ENTRY_COLUMNS, F.explode_outer("properties").alias("property", "value")
    )
    return exploded.filter(F.col("property").isNotNull()).select(
        "page_id", "entry_no", "property", "vid", F.col("value").alias("property_value")
    )


def pivot_properties(pages: DataFrame) -> DataFrame:
    """Return one row per entry and one column per distinct property, with property columns sorted by name.

    Spark column names are case-insensitive, so a name that collides with an earlier column gets trailing underscores.
    """
    contacts = pin(property_maps(pages))
    key_rows = contacts.select(F.explode(F.map_keys("properties"))).distinct().collect()
    used_names, columns = set(ENTRY_COLUMNS), []
    property_names = sorted(name for (name,) in key_rows)
    for column in property_names:
        while column.lower() in used_names:
            column += "_"
        used_names.add(column.lower())
        columns.append(column)
    # SQL strings are much faster to send to the JVM than Column objects, and hex-encoded names need no escaping.
    value_exprs = [
        f"properties[CAST(X'{name.encode().hex()}' AS STRING)]"
        for name in property_names
    ]
    return contacts.selectExpr(*ENTRY_COLUMNS, *value_exprs).toDF(
        *ENTRY_COLUMNS, *columns
    )

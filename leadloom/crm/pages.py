"""Parse raw API pages of CRM contact lists.

A page is *readable* if its status is 200 and its entire body is a JSON object. An *entry* is one element of
a readable page's `contacts`. Lists are fetched repeatedly; each fetch is a *snapshot*.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions import documents
from leadloom.functions.text import strip
from leadloom.operators.dedupe import deduplicate_by_key
from leadloom.operators.sizing import ensure_parallelism

LEAD_LIST = "246"
LINK_PROPERTY = "hs_linkedin_url"
WON, LOST = "won", "lost"

# Sort keys, oldest to newest. Pages from an old snapshot can arrive late, so arrival order is secondary.
ENTRY_ORDER = ["snapshot_date", "page_id", "entry_no"]


def filter_by_list(pages: DataFrame, list_id: str = LEAD_LIST) -> DataFrame:
    """Return the pages that belong to the given list."""
    return pages.filter(F.col("list_id") == str(list_id))


def latest_snapshot(pages: DataFrame, list_id: str = LEAD_LIST) -> DataFrame:
    """Return the pages of a list's latest snapshot. Filtering on a literal date lets the scan prune the others."""
    list_pages = filter_by_list(pages, list_id)
    (latest_date,) = list_pages.agg(F.max("snapshot_date")).first()
    return list_pages.filter(F.col("snapshot_date") == F.lit(latest_date))


def parse_pages(pages: DataFrame, entry_type: str = "struct<>") -> DataFrame:
    """Add `readable`, the pagination cursor `next_offset`, and `contacts` (an array of `entry_type`, or null)."""
    body = F.when(F.col("status") == 200, F.col("body"))
    parsed = documents.with_json_object(
        ensure_parallelism(pages, "page_id"), "_page", body
    )
    page = F.col("_page")
    is_readable = documents.is_valid_object(page)
    has_more = is_readable & documents.is_true(documents.get_field(page, "has-more"))
    return parsed.withColumns(
        {
            "readable": is_readable,
            "contacts": F.when(
                is_readable,
                documents.get_field(page, "contacts", as_type=f"array<{entry_type}>"),
            ),
            "next_offset": F.when(
                has_more, documents.as_integer(documents.get_field(page, "vid-offset"))
            ),
        }
    ).drop("_page")


def decode_pages(pages: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Parse pages so that each of their `contacts` has a `vid` and a string map of the requested `properties`.

    Properties that are not strings, numbers or booleans become null. `body` is kept only for unreadable pages.
    """
    fields_ddl = ", ".join(
        "`{}`: variant".format(name.replace("`", "``")) for name in properties
    )

    def to_string_map(raw_properties: Column) -> Column:
        values = F.transform(
            F.array(*(raw_properties[name] for name in properties)),
            _unwrap_property_value,
        )
        return F.map_from_arrays(
            F.lit(list(properties)), F.transform(values, documents.scalar_text)
        )

    return _decode(pages, f"struct<{fields_ddl}>", to_string_map)


def decode_pages_fully(pages: DataFrame) -> DataFrame:
    """Decode pages like `decode_pages`, but include all properties. Arrays and objects become compact JSON."""

    def to_string_map(raw_properties: Column) -> Column:
        values = F.transform_values(
            raw_properties, lambda _, raw_value: _unwrap_property_value(raw_value)
        )
        return F.transform_values(values, lambda _, value: documents.as_text(value))

    return _decode(pages, "map<string, variant>", to_string_map)


def explode_entries(
    decoded_pages: DataFrame, properties: Sequence[str] | None = None
) -> DataFrame:
    """Explode decoded pages into one row per entry: `snapshot_date`, `page_id`, `entry_no` (1-based) and `vid`.

    Also selects one column per requested property, or the whole `properties` map if `properties` is None.
    """
    # A non-outer explode would add a filter on the array size, which decodes every page a second time.
    exploded = decoded_pages.select(
        "snapshot_date",
        "page_id",
        F.posexplode_outer("contacts").alias("index", "entry"),
    )
    property_map = F.col("entry.properties")
    values = (
        [property_map]
        if properties is None
        else [property_map[name].alias(name) for name in properties]
    )
    entry_no = (F.col("index") + 1).alias("entry_no")
    return exploded.filter(F.col("index").isNotNull()).select(
        "snapshot_date", "page_id", entry_no, "entry.vid", *values
    )


def entries(pages: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Return one row per entry in the readable pages, including duplicates."""
    return explode_entries(decode_pages(pages, properties), properties)


def get_latest_entries(df: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest entry per `vid` and any `group_cols`. Entries with a null `vid` are dropped."""
    newest_first = [F.desc(name) for name in ENTRY_ORDER if name not in group_cols]
    return deduplicate_by_key(
        df.filter(F.col("vid").isNotNull()), ["vid", *group_cols], newest_first
    )


def current_contacts(pages: DataFrame, properties: Sequence[str]) -> DataFrame:
    """Return the latest entry for each contact across all lists."""
    return get_latest_entries(entries(pages, properties))


def extract_profile_links(df: DataFrame) -> DataFrame:
    """Return each entry's trimmed link property as `profile_link`, or '' if it is missing."""
    return df.select(strip(F.coalesce(LINK_PROPERTY, F.lit(""))).alias("profile_link"))


def listed_links(
    pages: DataFrame, list_id: str = LEAD_LIST, *, blank_if_missing: bool = False
) -> DataFrame:
    """Return the `profile_link` of each entry in a list's latest snapshot."""
    contacts = entries(latest_snapshot(pages, list_id), [LINK_PROPERTY])
    return extract_profile_links(
        contacts
        if blank_if_missing
        else contacts.filter(F.col(LINK_PROPERTY).isNotNull())
    )


def won_links(pages: DataFrame) -> DataFrame:
    """Return the distinct `profile_link` values of current contacts that became customers."""
    contacts = current_contacts(pages, [LINK_PROPERTY, "lead_stage"])
    return extract_profile_links(
        contacts.filter((F.col("lead_stage") == WON) & F.col(LINK_PROPERTY).isNotNull())
    ).distinct()


def _unwrap_property_value(cell: Column) -> Column:
    """Return a property's nested `value` field if present, otherwise the property itself."""
    return F.coalesce(F.try_variant_get(cell, "$.value", "variant"), cell)


def _decode(
    pages: DataFrame, properties_type: str, to_string_map: Callable[[Column], Column]
) -> DataFrame:
    """Parse each entry's `properties` as `properties_type` and convert them with `to_string_map`."""

    def decode_entry(entry: Column) -> Column:
        return F.struct(
            documents.as_integer(entry["vid"]).alias("vid"),
            to_string_map(entry["properties"]).alias("properties"),
        )

    def is_reformatted(entry: Column) -> Column:
        return F.array_contains(
            F.map_values(entry["properties"]), documents.REFORMATTED_MARKER
        )

    contacts = F.col("contacts")
    parsed = parse_pages(pages, f"struct<vid: variant, properties: {properties_type}>")
    # Values must keep their source formatting, so the rare page with a reformatted value is reparsed as strings.
    raw_entries = F.from_json(
        documents.protect_fractions(F.col("body")), "contacts array<string>"
    )["contacts"]
    restored = F.when(
        F.exists(contacts, is_reformatted),
        F.zip_with(contacts, raw_entries, _restore_raw_values),
    ).otherwise(contacts)
    return parsed.withColumn(
        "contacts", F.transform(contacts, decode_entry)
    ).withColumns(
        {"contacts": restored, "body": F.when(~F.col("readable"), F.col("body"))}
    )


def _restore_raw_values(entry: Column, entry_text: Column) -> Column:
    """Replace each `REFORMATTED_MARKER` in a decoded entry with the original value from its raw JSON."""
    raw_properties = F.from_json(entry_text, "properties map<string, string>")[
        "properties"
    ]

    def restore_value(name: Column, value: Column) -> Column:
        raw_value = F.coalesce(
            F.from_json(raw_properties[name], "value string")["value"],
            raw_properties[name],
        )
        original_value = documents.unescape_surrogate_pairs(
            documents.restore_fractions(raw_value)
        )
        return F.when(value == documents.REFORMATTED_MARKER, original_value).otherwise(
            value
        )

    return entry.withField(
        "properties", F.transform_values(entry["properties"], restore_value)
    )

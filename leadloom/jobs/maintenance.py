"""Warehouse maintenance jobs for changes that the append-only ingest cannot make.

Each job overwrites one table and returns the new rows with a column describing the outcome for each row.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.leads import entities
from leadloom.leads.reactions import (
    filter_not_null,
    last_non_null,
    filter_person_reactions,
)
from leadloom.operators.dedupe import deduplicate_by_key, nulls_last
from leadloom.operators.hashing import aggregate_with_key_hash
from leadloom.operators.joins import skew_join
from leadloom.scratch import pin
from leadloom.sources.shared_tables import SharedTable
from leadloom.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

UPSERT_COLUMNS = ["name", "occupation", "degree"]


def upsert_contacts(
    warehouse: Warehouse, reactions: DataFrame, post_links: DataFrame
) -> DataFrame:
    """Quarantine contacts without a profile link, then overwrite the table with the result of `merge_contacts`."""
    table = warehouse.table("contacts")
    quarantine_table = warehouse.unlinked_contacts()
    unlinked_count = quarantine_table.append(
        table.read()
        .filter(F.col("profile_link").isNull())
        .exceptAll(quarantine_table.read())
    )
    if unlinked_count:
        log.warning(
            "Moved %d contacts without a profile link to %s",
            unlinked_count,
            quarantine_table.name,
        )
    return _replace(table, merge_contacts(table.read(), reactions, post_links))


def compact_contacts(table: SharedTable) -> DataFrame:
    """Overwrite the contact table with the result of `deduplicate_contacts`."""
    return _replace(table, deduplicate_contacts(table.read()))


def backfill_post_ids(table: SharedTable, post_links: DataFrame) -> DataFrame:
    """Overwrite the post table with the result of `fill_missing_post_ids`."""
    return _replace(table, fill_missing_post_ids(table.read(), post_links))


def merge_contacts(
    contacts: DataFrame, reactions: DataFrame, post_links: DataFrame
) -> DataFrame:
    """Return one contact per profile link, with the latest non-null name, occupation and degree.

    All other columns, notably the attributed post, keep their stored values. `action` is 'inserted', 'updated'
    or 'unchanged'. Stored rows without a profile link have no merge key and are dropped.
    """
    preserved_columns = [
        name
        for name in schemas.CONTACTS.names
        if name not in ("profile_link", *UPSERT_COLUMNS)
    ]
    order_by = nulls_last(
        *dict.fromkeys(["post_id", *UPSERT_COLUMNS, *preserved_columns])
    )
    existing = deduplicate_by_key(
        filter_not_null(contacts, "profile_link"), ["profile_link"], order_by
    )

    first_reaction = F.min(
        F.struct(
            "row_seq", "source_user_id", "company_url", "reaction_type", "post_url"
        )
    ).alias("first")
    latest_values = [last_non_null(name).alias(name) for name in UPSERT_COLUMNS]
    profiles = aggregate_with_key_hash(
        filter_person_reactions(reactions),
        ["profile_link"],
        first_reaction,
        *latest_values
    )
    enriched = entities.with_post(
        profiles.select("profile_link", "first.*", *UPSERT_COLUMNS),
        post_links,
        drawn_from=reactions,
    )
    incoming = entities.as_contacts(enriched)

    joined = existing.select(
        "profile_link", F.struct(*UPSERT_COLUMNS, *preserved_columns).alias("old")
    ).join(
        incoming.select(
            "profile_link", F.struct(*UPSERT_COLUMNS, *preserved_columns).alias("new")
        ),
        "profile_link",
        "full",
    )
    old, new = F.col("old"), F.col("new")
    updated_values = [
        F.coalesce(new[name], old[name]).alias(name) for name in UPSERT_COLUMNS
    ]
    is_unchanged = F.struct(*updated_values).eqNullSafe(
        old.dropFields(*preserved_columns)
    )
    action = (
        F.when(old.isNull(), "inserted")
        .when(is_unchanged, "unchanged")
        .otherwise("updated")
    )
    merged = joined.select(
        "profile_link",
        *updated_values,
        *(F.coalesce(old, new)[name].alias(name) for name in preserved_columns),
        action.alias("action")
    )
    return merged.select(*schemas.CONTACTS.names, "action")


def deduplicate_contacts(contacts: DataFrame) -> DataFrame:
    """Keep the row with the fewest nulls per profile link, with the source row count in `merged_rows`.

    Rows without a link may be different people, so they are merged only if they are exact duplicates.
    """
    columns = schemas.CONTACTS.names
    null_count = sum(F.col(name).isNull().cast("int") for name in columns)
    # Nulls sort first inside a struct, so prefix each value with an is-null flag to sort them last.
    sort_key = F.struct(
        null_count,
        *(part for name in columns for part in (F.col(name).isNull(), F.col(name)))
    )
    merged_rows = F.count("*").alias("merged_rows")
    most_complete = aggregate_with_key_hash(
        filter_not_null(contacts, "profile_link"),
        ["profile_link"],
        F.min(sort_key).alias("row"),
        merged_rows,
    )
    linked = most_complete.select(
        *(F.col("row")[name].alias(name) for name in columns), "merged_rows"
    )
    unlinked = (
        contacts.filter(F.col("profile_link").isNull())
        .groupBy(columns)
        .agg(merged_rows)
    )
    return linked.unionByName(unlinked)


def fill_missing_post_ids(posts: DataFrame, post_links: DataFrame) -> DataFrame:
    """Return all posts, backfilling id and name from the post sheet, where available, for those without an id.

    `action` is 'kept', 'filled' or 'unresolved'.
    """
    post_lookup = entities.deduplicate_post_sheet(
        post_links.filter(F.col("id") != "")
    ).select("post_url", F.struct("post_id", "post_name").alias("listed"))
    action = (
        F.when(F.col("post_id") != "", "kept")
        .when(F.col("listed").isNull(), "unresolved")
        .otherwise("filled")
    )
    updates = {
        name: F.when(F.col("action") == "filled", F.col("listed")[name]).otherwise(
            F.col(name)
        )
        for name in ("post_id", "post_name")
    }
    backfilled = (
        skew_join(posts, post_lookup, ["post_url"])
        .withColumn("action", action)
        .withColumns(updates)
    )
    return backfilled.select(*schemas.POSTS.names, "action")


def _replace(table: SharedTable, df: DataFrame) -> DataFrame:
    df = pin(df)
    rows_written = table.overwrite(df)
    log.info("Replaced %s by %d rows", table.name, rows_written)
    return df

"""Ingest job that derives contacts, companies and posts from reactions and appends the new ones.

Existing rows are never updated. Each append checks only its own table, so rerunning the same call after an
interruption completes the load.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.jobs.erasure import without_blocked
from leadloom.leads import entities
from leadloom.operators.joins import filter_new_rows, skew_join
from leadloom.scratch import pin, temporary_pins
from leadloom.session import run_concurrently
from leadloom.sources import exports
from leadloom.sources.post_sheet import read_post_sheet
from leadloom.sources.shared_tables import SharedTable
from leadloom.sources.warehouse import TABLE_KEYS, SCHEMAS, Warehouse

log = logging.getLogger(__name__)

BATCH_COLUMNS = ["row_seq", *schemas.EXPORT_COLUMNS]


@dataclass(frozen=True)
class IngestOptions:
    """Options for loading a batch."""

    platform: str = entities.PLATFORM
    strict: bool = False
    """Exclude every reaction with a company name or URL from the contacts."""
    null_key_once: bool = False
    """Skip a null-key row if the table already has one. By default every batch may add its own."""
    batch_id: str = ""
    """Labels the batch in the tables. Loading a labeled batch is idempotent, even for rows with a null key."""


@dataclass(frozen=True)
class Batch:
    """Reactions that are ready to be loaded."""

    reactions: DataFrame
    companies: DataFrame
    """The result of `select_company_rows` on the reactions, used to build both contacts and companies."""
    post_links: DataFrame

    @classmethod
    def of(
        cls, reactions: DataFrame, post_links: DataFrame, warehouse: Warehouse
    ) -> "Batch":
        """Validate the columns, exclude people erased from the warehouse, and select the company rows."""
        schemas.require_columns(reactions, BATCH_COLUMNS, "The export")
        reactions = without_blocked(reactions.select(BATCH_COLUMNS), warehouse)
        return cls(reactions, pin(entities.select_company_rows(reactions)), post_links)


def new_rows(
    target: str,
    batch: Batch,
    warehouse: Warehouse,
    options: IngestOptions = IngestOptions(),
) -> DataFrame:
    """Return the rows a batch would add to the `target` table. Only the table's key column is read."""
    table = warehouse.table(target)
    key = TABLE_KEYS[target]
    existing = table.read()
    if target == "companies":
        # A batch is deduplicated by URL but anti-joined on slug, which many URLs may share.
        existing_keys = existing.select(key).distinct()
        return skew_join(
            entities.as_companies(batch.companies),
            existing_keys,
            [key],
            "left_anti",
            per_batch=True,
        )

    if target == "posts":
        df = filter_new_rows(
            entities.build_posts(batch.reactions, batch.post_links, options.platform),
            existing,
            key,
        )
    else:
        df = entities.build_contacts(
            batch.reactions,
            batch.post_links,
            strict=options.strict,
            platform=options.platform,
            unless_in=existing,
            companies=batch.companies,
        )
    if options.null_key_once:
        return _deduplicate_null_key(df, existing, key)
    if options.batch_id:
        return _deduplicate_null_key(df, table.read_label(options.batch_id), key)
    return df


def load_table(
    target: str, batch: Batch, warehouse: Warehouse, options: IngestOptions
) -> int:
    """Append a batch's new rows to one table and return the number of rows appended."""
    row_count = warehouse.table(target).append(
        new_rows(target, batch, warehouse, options), options.batch_id
    )
    log.info("Appended %d rows to %s", row_count, target)
    return row_count


def ingest(
    reactions: DataFrame,
    post_links: DataFrame,
    warehouse: Warehouse,
    options: IngestOptions = IngestOptions(),
    on_loaded: Callable[[str], None] | None = None,
) -> dict[str, int]:
    """Append to contacts, companies and posts, in that order, and return the number of rows loaded per table.

    `on_loaded` is called with each table's name after its append is committed.
    """
    row_counts = {}
    with temporary_pins():
        batch = Batch.of(reactions, post_links, warehouse)
        for target in TABLE_KEYS:
            row_counts[target] = load_table(target, batch, warehouse, options)
            if on_loaded:
                on_loaded(target)
    return row_counts


def ingest_csv(
    spark: SparkSession,
    exports_path: str | list[str],
    sheet_path: str,
    warehouse_path: str,
    options: IngestOptions = IngestOptions(),
    sheet_line_end: str | None = None,
    only: DataFrame | None = None,
) -> dict[str, int]:
    """Ingest CSV exports, optionally limited to `only`. Rejected files are recorded in the `quarantine` table."""
    export_data, post_links = run_concurrently(
        spark,
        lambda: exports.read_exports(spark, exports_path, only=only),
        lambda: pin(read_post_sheet(spark, sheet_path, line_end=sheet_line_end)),
    )
    quarantine = quarantine_table(spark, warehouse_path)
    rejected_count = quarantine.append(
        filter_new_rows(export_data.rejected, quarantine.read(), "file")
    )
    if rejected_count:
        log.warning(
            "Rejected %d export files; %s gives the reasons",
            rejected_count,
            quarantine.name,
        )
    return ingest(
        export_data.reactions, post_links, Warehouse(spark, warehouse_path), options
    )


def ingest_parquet(
    spark: SparkSession,
    export_path: str,
    sheet_path: str,
    warehouse_path: str,
    options: IngestOptions = IngestOptions(),
) -> dict[str, int]:
    """Ingest an export and a post sheet from Parquet, ordered by `row_seq` and `link_seq` respectively."""
    # Infer the schemas from the files: with an explicit schema, a missing column would silently be read as nulls.
    reactions = spark.read.parquet(export_path)
    post_links = spark.read.parquet(sheet_path)
    schemas.require_columns(post_links, schemas.POST_LINKS.names, "The post sheet")
    return ingest(reactions, post_links, Warehouse(spark, warehouse_path), options)


def loaded_rows(warehouse: Warehouse) -> DataFrame:
    """Return the rows loaded by labeled batches, with `batch_id`, `target` and the columns of all three tables."""
    tables = [
        warehouse.table(target)
        .read_labelled()
        .select(
            F.col("label").alias("batch_id"),
            F.lit(target).alias("target"),
            *schema.names
        )
        for target, schema in SCHEMAS.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def quarantine_table(spark: SparkSession, warehouse_path: str) -> SharedTable:
    """Return the warehouse table of export files rejected during ingestion."""
    return Warehouse(spark, warehouse_path).open("quarantine", exports.QUARANTINE)


def _deduplicate_null_key(df: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Drop the null-key row from `df` if `existing` already contains one."""
    return (
        df
        if existing.filter(F.col(key).isNull()).isEmpty()
        else df.filter(F.col(key).isNotNull())
    )

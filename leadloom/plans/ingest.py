"""Queries that read exports and load them into the warehouse."""

import uuid
from contextlib import suppress
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.jobs.ingest import (
    IngestOptions,
    ingest,
    ingest_csv,
    ingest_parquet,
    loaded_rows,
    quarantine_table,
)
from leadloom.leads import entities
from leadloom.plans.rehearsal import SimulatedCrash, create_scratch_warehouse, stop_here
from leadloom.scratch import new_scratch_path
from leadloom.session import map_concurrently, run_concurrently
from leadloom.sources.datasets import load, load_tables, get_table_path
from leadloom.sources.exports import land_exports, read_exports
from leadloom.sources.post_sheet import land_post_sheet, read_post_sheet
from leadloom.sources.warehouse import CATALOG_PREFIX, TABLE_KEYS, SCHEMAS, Warehouse

SIMULATION_OPTIONS = IngestOptions(batch_id="rehearsal")


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and ingest the CSV exports, and return the rows appended to the warehouse."""
    exports_path = new_scratch_path(spark, "exports")
    sheet_path = new_scratch_path(spark, "post-sheet")
    warehouse, *_ = run_concurrently(
        spark,
        lambda: create_scratch_warehouse(spark, data_dir),
        lambda: land_exports(load(spark, data_dir, "export_files"), exports_path),
        lambda: land_post_sheet(load(spark, data_dir, "post_links"), sheet_path),
    )
    ingest_csv(
        spark,
        exports_path,
        sheet_path,
        warehouse.path,
        SIMULATION_OPTIONS,
        sheet_line_end="\n",
    )
    return loaded_rows(warehouse).drop("batch_id")


def ingest_engagements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the full cumulative export and return the rows appended to the warehouse."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    ingest_parquet(
        spark,
        get_table_path(data_dir, "engagements"),
        get_table_path(data_dir, "post_links"),
        warehouse.path,
        SIMULATION_OPTIONS,
    )
    return loaded_rows(warehouse).drop("batch_id")


def ingest_into_shared_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest twice into partitioned catalog tables, with an external append in between, and return all rows."""
    reactions, post_links = load_tables(spark, data_dir, "engagements", "post_links")
    namespace = f"leadloom_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {namespace} LOCATION {{folder}}",
        folder=new_scratch_path(spark, "catalog"),
    )
    for name, schema in SCHEMAS.items():
        partition_clause = (
            "PARTITIONED BY (platform)" if "platform" in schema.names else ""
        )
        spark.sql(
            f"CREATE TABLE {namespace}.{name} ({schema.toDDL()}) USING parquet {partition_clause}"
        )

    def simulate_external_append(name: str) -> None:
        table = f"{namespace}.{name}"
        load(spark, data_dir, f"stored_{name}").select(
            spark.table(table).columns
        ).write.insertInto(table)

    warehouse = Warehouse(spark, f"{CATALOG_PREFIX}{namespace}")
    (first_date,) = reactions.agg(F.min("export_date")).first()
    ingest(
        reactions.filter(F.col("export_date") == F.lit(first_date)),
        post_links,
        warehouse,
    )
    map_concurrently(spark, simulate_external_append, SCHEMAS)
    ingest(reactions, post_links, warehouse)

    tables = [
        spark.table(f"{namespace}.{name}").select(
            F.lit(name).alias("target"), *schema.names
        )
        for name, schema in SCHEMAS.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def ingest_first_run_and_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one export twice into a new warehouse and return loaded and stored row counts per run and table."""
    reactions, post_links = load_tables(spark, data_dir, "engagements", "post_links")
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    counts = [
        {
            "run_no": run_no,
            "target": target,
            "rows_loaded": loaded_count,
            "rows_stored": warehouse.read(target).count(),
        }
        for run_no in (1, 2)
        for target, loaded_count in ingest(reactions, post_links, warehouse).items()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(counts)).withColumn(
        "run_no", F.col("run_no").cast("int")
    )


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per key before and after an ingest that crashes once contacts are appended and is restarted."""
    reactions, post_links = load_tables(spark, data_dir, "engagements", "post_links")
    warehouse = create_scratch_warehouse(spark, data_dir)
    options = IngestOptions(null_key_once=True)
    initial_tables = {target: warehouse.read(target) for target in TABLE_KEYS}
    with suppress(SimulatedCrash):
        ingest(reactions, post_links, warehouse, options, on_loaded=stop_here)
    ingest(reactions, post_links, warehouse, options)

    key_dfs = [
        df.select(
            F.lit(target).alias("target"),
            F.col(key).alias("record_key"),
            F.lit(is_final).alias("is_final"),
        )
        for target, key in TABLE_KEYS.items()
        for is_final, df in (
            (False, initial_tables[target]),
            (True, warehouse.read(target)),
        )
    ]
    return (
        reduce(DataFrame.unionByName, key_dfs)
        .groupBy("target", "record_key")
        .agg(
            F.count_if(~F.col("is_final")).alias("rows_before"),
            F.count_if("is_final").alias("rows_after"),
        )
    )


def read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid CSV exports into one DataFrame and quarantine the invalid files."""
    base_path = new_scratch_path(spark, "exports")
    land_exports(load(spark, data_dir, "export_files"), f"{base_path}/landed")
    exports = read_exports(spark, f"{base_path}/landed")
    quarantine_table(spark, base_path).append(exports.rejected)
    return exports.reactions.drop("row_seq")


def attach_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the post ID and name from the post sheet CSV to each reaction."""
    reactions, post_links = load_tables(spark, data_dir, "engagements", "post_links")
    sheet_path = new_scratch_path(spark, "post-sheet")
    land_post_sheet(post_links, sheet_path, numbered=True)
    sheet = read_post_sheet(spark, sheet_path, numbered=True, line_end="\n")
    reactions_with_posts = entities.attach_posts(
        reactions.select("row_seq", "profile_link", "post_url"), sheet
    )
    return reactions_with_posts.select(
        "row_seq",
        "link_seq",
        "profile_link",
        "post_url",
        "post_id",
        "post_name",
        "platform",
    )


def build_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the companies table from the full export."""
    companies = entities.build_companies(load(spark, data_dir, "engagements"))
    return companies.select(
        "company_url", "company_id", "company_name", "followers_count", "row_seq"
    )


def build_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the contacts table from the full export using the default rules."""
    return entities.build_contacts(
        *load_tables(spark, data_dir, "engagements", "post_links")
    )


def build_contacts_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the contacts table from the full export, excluding all company pages."""
    contacts = entities.build_contacts(
        *load_tables(spark, data_dir, "engagements", "post_links"), strict=True
    )
    person_cols = ["source_user_id", "name", "occupation", "degree"]
    return contacts.select(
        "profile_link", "row_seq", *person_cols, "post_id", "reaction_type", "platform"
    )


def build_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the posts table from the full export."""
    return entities.build_posts(
        *load_tables(spark, data_dir, "engagements", "post_links")
    )

"""Helpers for simulating job runs: scratch copies of stored tables, landed inputs and fault injection."""

from pyspark.sql import DataFrame, SparkSession

from leadloom.scratch import new_scratch_path
from leadloom.session import map_concurrently
from leadloom.sources.datasets import load
from leadloom.sources.shared_tables import FolderTable
from leadloom.sources.warehouse import SCHEMAS, Warehouse


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a job."""


def stop_here(progress: object) -> None:
    """Raise `SimulatedCrash`. Use as a progress callback to abort a job at its first progress report."""
    raise SimulatedCrash(progress)


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Create a scratch warehouse seeded with the given stored tables from `data_dir` (all three by default)."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    source_tables = {
        name: load(spark, data_dir, f"stored_{name}") for name in table_names or SCHEMAS
    }
    map_concurrently(
        spark,
        lambda name: warehouse.table(name).append(source_tables[name]),
        source_tables,
    )
    return warehouse


def land_as_json(df: DataFrame, path_label: str, *partition_cols: str) -> str:
    """Write `df` as JSON Lines, the landing format for API responses, and return the output path."""
    output_path = new_scratch_path(df.sparkSession, path_label)
    df.write.partitionBy(*partition_cols).json(output_path)
    return output_path


def land_crm_pages(spark: SparkSession, data_dir: str) -> str:
    """Land all CRM pages, partitioned by list and snapshot date, and return the base path."""
    return land_as_json(
        load(spark, data_dir, "crm_pages"), "crm-pages", "list_id", "snapshot_date"
    )


def round_trip_table(df: DataFrame, path_label: str) -> DataFrame:
    """Write `df` to a new scratch table and read it back."""
    table = FolderTable(
        df.sparkSession, new_scratch_path(df.sparkSession, path_label), df.schema
    )
    table.append(df)
    return table.read()

"""Load input tables from a data directory that stores each one as `NAME.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from leadloom import schemas
from leadloom.sources.warehouse import Warehouse

TABLE_SCHEMAS = {
    "engagements": schemas.ENGAGEMENTS,
    "export_files": schemas.EXPORT_FILES,
    "post_links": schemas.POST_LINKS,
    "stored_contacts": schemas.CONTACTS,
    "stored_companies": schemas.COMPANIES,
    "stored_posts": schemas.POSTS,
    "crm_pages": schemas.CRM_PAGES,
    "org_profiles": schemas.ORG_PROFILES,
    "delivery_log": schemas.DELIVERY_LOG,
    "directory_replies": schemas.DIRECTORY_REPLIES,
    "post_sheet_versions": schemas.POST_SHEET_VERSIONS,
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's file or directory."""
    return f"{data_dir}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from `data_dir` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def load_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named tables from `data_dir`, in the order given."""
    return [load(spark, data_dir, name) for name in names]


def open_stored_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open the `stored_*` tables in `data_dir` as a warehouse, for read-only jobs."""
    return Warehouse(spark, data_dir, "stored_{table}.parquet")

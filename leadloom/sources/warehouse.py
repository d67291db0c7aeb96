"""Access to the warehouse tables for contacts, companies and posts."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadloom import schemas
from leadloom.sources.shared_tables import CatalogTable, FolderTable, SharedTable

CATALOG_PREFIX = "catalog:"

# Schema and key column of each table, in the order an ingest appends to them.
SCHEMAS = {
    "contacts": schemas.CONTACTS,
    "companies": schemas.COMPANIES,
    "posts": schemas.POSTS,
}
TABLE_KEYS = {
    "contacts": "profile_link",
    "companies": "company_id",
    "posts": "post_url",
}


@dataclass(frozen=True)
class Warehouse:
    """Standard tables that can be shared with other tools. A missing table is created on first append."""

    spark: SparkSession
    path: str
    """A directory with one Parquet subdirectory per table, or `catalog:NAMESPACE` for session catalog tables."""
    naming: str = "{table}"
    """Format string for physical table names."""

    def open(self, name: str, schema: StructType) -> SharedTable:
        """Open the warehouse table with the given name and schema."""
        name = self.naming.format(table=name)
        if self.path.startswith(CATALOG_PREFIX):
            return CatalogTable(
                self.spark, self.path.removeprefix(CATALOG_PREFIX), name, schema
            )
        return FolderTable(self.spark, f"{self.path}/{name}", schema)

    def table(self, name: str) -> SharedTable:
        """Open the `contacts`, `companies` or `posts` table."""
        return self.open(name, SCHEMAS[name])

    def delivery_log(self) -> SharedTable:
        """Open the table of delivery attempts from all recorded syncs."""
        return self.open("delivery_log", schemas.DELIVERY_LOG)

    def block_list(self) -> SharedTable:
        """Open the table of hashed profile links for people whose data was erased."""
        return self.open("block_list", schemas.build_schema("link_hash"))

    def unlinked_contacts(self) -> SharedTable:
        """Open the table of contacts without a profile link that merges removed from `contacts`."""
        return self.open("unlinked_contacts", schemas.CONTACTS)

    def read(self, name: str) -> DataFrame:
        """Read the current rows of a table."""
        return self.table(name).read()

    def sql(self, statement: str) -> DataFrame:
        """Run a SQL statement against the `contacts`, `companies` and `posts` views."""
        return run_sql(
            self.spark, statement, **{name: self.read(name) for name in SCHEMAS}
        )


def run_sql(spark: SparkSession, statement: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name and run a Spark SQL statement."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement)

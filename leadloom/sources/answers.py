"""Readers for raw CRM and organization directory responses, landed as JSON Lines or Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.operators.dedupe import deduplicate_by_key


def read_crm_pages(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read one row per requested page. A malformed envelope fails the read; a malformed `body` is passed through."""
    return spark.read.load(
        path, file_format, schemas.CRM_PAGES, mode="FAILFAST"
    ).select(schemas.CRM_PAGES.names)


def read_org_profiles(
    spark: SparkSession, path: str, file_format: str = "json"
) -> DataFrame:
    """Read the latest organization directory response for each requested domain."""
    responses = spark.read.load(
        path, file_format, schemas.ORG_PROFILES, mode="FAILFAST"
    )
    return deduplicate_by_key(
        responses, ["domain"], [F.desc("fetched_at"), F.desc("body")]
    )

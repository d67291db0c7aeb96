"""Explicit schemas for all data read from storage. Schema inference is not used."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def build_schema(*fields: str | tuple[str, DataType]) -> StructType:
    """Build a schema from column names or (name, type) pairs. The type defaults to string."""
    typed_fields = [
        (field, StringType()) if isinstance(field, str) else field for field in fields
    ]
    return StructType(
        [StructField(name, data_type) for name, data_type in typed_fields]
    )


def select_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema with only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match the order and types of `schema`."""
    return df.selectExpr(
        [f"CAST(`{field.name}` AS {field.dataType.simpleString()})" for field in schema]
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .select(
            [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
        )
        .limit(0)
    )


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(df: DataFrame, required: list[str], input_name: str) -> None:
    """Raise `MissingColumnsError` if `df` is missing a required column. Does not trigger a Spark job."""
    require_column_names(df.columns, required, input_name)


def require_column_names(
    columns: list[str], required: list[str], input_name: str
) -> None:
    """Raise `MissingColumnsError` if a required column is not in `columns`."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"{input_name} lacks the columns {', '.join(missing)}"
        )


# Maps the ten headers of a reaction export to column names.
EXPORT_HEADERS = {
    "sourceUserId": "source_user_id",
    "name": "name",
    "occupation": "occupation",
    "profileLink": "profile_link",
    "degree": "degree",
    "reactionType": "reaction_type",
    "postUrl": "post_url",
    "companyName": "company_name",
    "companyUrl": "company_url",
    "followersCount": "followers_count",
}
EXPORT_COLUMNS = list(EXPORT_HEADERS.values())

ENGAGEMENTS = build_schema(
    ("row_seq", LongType()),
    ("export_date", DateType()),
    ("scraped_at", TimestampNTZType()),
    *EXPORT_COLUMNS,
)
EXPORT_FILES = build_schema(
    ("file_id", LongType()), "file_name", ("landed_at", TimestampNTZType()), "content"
)
POST_LINKS = build_schema(("link_seq", LongType()), "link", "post", "id")
POST_SHEET_VERSIONS = build_schema(
    ("link_seq", LongType()), ("saved_on", DateType()), "link", "post", "id"
)

CONTACTS = build_schema(
    "source_user_id",
    "name",
    "occupation",
    "profile_link",
    "degree",
    "company_url",
    "post_id",
    "reaction_type",
    "platform",
    "company_id",
)
COMPANIES = build_schema("company_id", "company_name", "company_url", "followers_count")
POSTS = build_schema("post_url", "platform", "post_id", "post_name")

CRM_PAGES = build_schema(
    ("page_id", LongType()),
    ("listing_id", LongType()),
    "list_id",
    ("snapshot_date", DateType()),
    ("fetched_at", TimestampNTZType()),
    ("request_offset", LongType()),
    ("status", IntegerType()),
    "body",
)
ORG_PROFILES = build_schema("domain", ("fetched_at", TimestampNTZType()), "body")
DIRECTORY_REPLIES = build_schema(("reply_id", LongType()), "domain", "body")
DELIVERY_LOG = build_schema(
    ("attempt_id", LongType()),
    ("sent_at", TimestampNTZType()),
    "profile_link",
    ("status", IntegerType()),
    "response",
)

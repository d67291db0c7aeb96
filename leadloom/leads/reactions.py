"""Shared filters and aggregations for the reaction export."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TOUCHPOINT_KEY = ["profile_link", "post_url"]


def is_company_reaction() -> Column:
    """Return whether a reaction has a company name or URL, indicating a company page."""
    return F.col("company_name").isNotNull() | F.col("company_url").isNotNull()


def filter_person_reactions(reactions: DataFrame) -> DataFrame:
    """Keep reactions from identifiable people: those with a profile link and no company name or URL."""
    return reactions.filter(F.col("profile_link").isNotNull() & ~is_company_reaction())


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this supports predicate pushdown."""
    for name in columns:
        df = df.filter(F.col(name).isNotNull())
    return df


def aggregate_touchpoints(reactions: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per person and post with the named aggregates, deduplicating repeated scrapes."""
    person_reactions = filter_not_null(filter_person_reactions(reactions), "post_url")
    if not aggregates:
        return person_reactions.select(TOUCHPOINT_KEY).distinct()
    return person_reactions.groupBy(TOUCHPOINT_KEY).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )


def last_non_null(column: str) -> Column:
    """Aggregate a column to its last non-null value in the export's row order."""
    return F.max_by(column, F.when(F.col(column).isNotNull(), F.col("row_seq")))

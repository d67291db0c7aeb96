"""Data-quality checks on scraper exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.functions.text import strip
from leadloom.leads.reactions import TOUCHPOINT_KEY, filter_not_null
from leadloom.operators.groups import with_group_aggregates
from leadloom.operators.hashing import aggregate_with_key_hash
from leadloom.operators.sizing import ensure_parallelism
from leadloom.scratch import pin
from leadloom.sources import exports


def validate_export_files(export_files: DataFrame) -> DataFrame:
    """Validate each export's `content` against the ingest rules and flag duplicate files."""
    contents = ensure_parallelism(
        export_files.select(F.col("file_id").alias("file"), "content"), "file"
    )
    validation_results = exports.file_verdicts(
        exports.split_contents(contents)
    ).withColumnRenamed("file", "file_id")

    digests = export_files.select("file_id", F.sha2("content", 256).alias("digest"))
    duplicate_mapping = with_group_aggregates(
        digests, ["digest"], original=F.min("file_id")
    ).select("file_id", F.nullif("original", "file_id").alias("duplicate_of"))
    return validation_results.join(duplicate_mapping, "file_id")


def column_profile(reactions: DataFrame) -> DataFrame:
    """Profile each text column per export: nulls, whitespace padding, cardinality and maximum length.

    Identical values are pre-aggregated before the shuffle, so each distinct value is evaluated only once.
    """
    cells = reactions.unpivot(
        "export_date", schemas.EXPORT_COLUMNS, "column_name", "value"
    )
    value, count = F.col("value"), F.col("count")
    return (
        cells.groupBy("export_date", "column_name", "value")
        .count()
        .groupBy("export_date", "column_name")
        .agg(
            F.sum(count).alias("total_rows"),
            F.sum(F.when(value.isNull(), count).otherwise(0)).alias("null_cells"),
            F.sum(F.when(value != strip(value), count).otherwise(0)).alias(
                "padded_cells"
            ),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
        )
    )


def count_first_seen_per_export(reactions: DataFrame) -> DataFrame:
    """Count each export's reactions, plus the reactions, profiles and posts first seen in that export."""
    has_null_key = F.col("profile_link").isNull() | F.col("post_url").isNull()
    row_counts = reactions.groupBy("export_date").agg(
        F.count("*").alias("total_rows"), F.count_if(has_null_key).alias("keyless_rows")
    )
    # The collected set is bounded by the number of export dates, however often a reaction was scraped.
    reaction_dates = aggregate_with_key_hash(
        filter_not_null(reactions, *TOUCHPOINT_KEY),
        TOUCHPOINT_KEY,
        F.collect_set("export_date").alias("dates"),
    )
    reaction_dates = pin(reaction_dates.withColumn("export_date", F.array_min("dates")))

    occurrences = reaction_dates.select(
        F.col("export_date").alias("first"), F.explode("dates").alias("export_date")
    )
    reaction_counts = occurrences.groupBy("export_date").agg(
        F.count("*").alias("reactions"),
        F.count_if(F.col("first") == F.col("export_date")).alias("new_reactions"),
    )
    first_seen_counts = (
        reaction_dates.unpivot("export_date", TOUCHPOINT_KEY, "kind", "value")
        .groupBy("kind", "value")
        .agg(F.min("export_date").alias("export_date"))
        .groupBy("export_date")
        .agg(
            F.count_if(F.col("kind") == "profile_link").alias("new_profiles"),
            F.count_if(F.col("kind") == "post_url").alias("new_posts"),
        )
    )
    return (
        row_counts.join(reaction_counts, "export_date", "left")
        .join(first_seen_counts, "export_date", "left")
        .fillna(0)
    )

"""Find the most frequent posts with a frequent-items sketch (Misra and Gries, 1982)."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.leads.reactions import filter_not_null

# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def estimate_frequent_posts(
    reactions: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Estimate counts for all posts with at least `min_support` of the rows, excluding any below half of that.

    Only sketches are shuffled, regardless of post cardinality. They track 16/`min_support` posts, which bounds each
    count's error to `min_support`/4 of the total row count. The cutoff is midway between the two thresholds.
    """
    max_items_tracked = F.lit(math.ceil(16 / min_support))
    partial_sketches = (
        filter_not_null(reactions, "post_url")
        .withColumn("group", F.spark_partition_id() % MERGE_GROUPS)
        .groupBy("group")
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("post_url"), max_items_tracked
            ).alias("sketch"),
        )
    )
    # Group by a constant so that empty input yields no rows; a global merge of zero sketches would fail.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("rows").alias("total_rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_posts = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(math.ceil(2 / min_support))
    )
    return merged_sketch.select(
        F.inline(top_posts).alias("post_url", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= 0.75 * min_support * F.col("total_rows"))

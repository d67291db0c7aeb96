"""Estimate audience sizes and reaction timing with mergeable sketches."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.times import seconds_between
from leadloom.leads.reactions import TOUCHPOINT_KEY, filter_not_null
from leadloom.operators.dedupe import deduplicate_by_key
from leadloom.operators.groups import with_group_aggregates

# Sketches of 2**14 entries have a standard error of about 0.8%.
SKETCH_BITS = 14


def estimate_post_reach(reactions: DataFrame) -> DataFrame:
    """Estimate distinct profiles per post, plus a grand total row with a null `post_url`.

    A theta sketch keeps the smallest hashes, so its estimate is unaffected by row order or duplicates, and
    it stays compact for posts with few profiles.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("profile_link"), SKETCH_BITS)
    return (
        filter_not_null(reactions, *TOUCHPOINT_KEY)
        .rollup("post_url")
        .agg(
            F.count("*").alias("reaction_rows"),
            F.theta_sketch_estimate(sketch).alias("profiles"),
        )
    )


def estimate_rolling_reach(reactions: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative reach for each scraping account.

    A single scan builds one HyperLogLog sketch per account and day. Window functions then merge the sketches.
    """
    daily_sketches = (
        filter_not_null(reactions, "profile_link", "scraped_at")
        .groupBy("source_user_id", F.col("scraped_at").cast("date").alias("seen_date"))
        .agg(
            F.count("*").alias("reaction_rows"),
            F.hll_sketch_agg(F.xxhash64("profile_link"), SKETCH_BITS).alias("sketch"),
        )
    )
    account_window = Window.partitionBy("source_user_id").orderBy(
        F.unix_date("seen_date")
    )

    def estimate_reach_since(day_offset: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(account_window.rangeBetween(day_offset, 0))
        )

    return daily_sketches.select(
        "source_user_id",
        "seen_date",
        "reaction_rows",
        F.hll_sketch_estimate("sketch").alias("reach_day"),
        estimate_reach_since(-6).alias("reach_7_days"),
        estimate_reach_since(Window.unboundedPreceding).alias("reach_to_date"),
    )


def estimate_reaction_delay_quantiles(
    reactions: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Estimate quantiles of the delay from a post's first reaction to each reaction, per scraping account.

    The relative rank error is 1/`accuracy`.
    """
    valid_reactions = filter_not_null(reactions, *TOUCHPOINT_KEY, "scraped_at")
    first_reactions = deduplicate_by_key(
        valid_reactions, TOUCHPOINT_KEY, ["scraped_at", "row_seq"]
    )
    first_reactions = first_reactions.select("post_url", "source_user_id", "scraped_at")
    delay = seconds_between(F.col("start"), F.col("scraped_at"))
    percentiles = [50, 90, 99]
    account_stats = (
        with_group_aggregates(
            first_reactions,
            ["post_url"],
            drawn_from=valid_reactions,
            start=F.min("scraped_at"),
        )
        .groupBy("source_user_id")
        .agg(
            F.count("*").alias("reactions"),
            F.percentile_approx(
                delay, [percent / 100 for percent in percentiles], accuracy
            ).alias("quantiles"),
        )
    )
    quantiles = [
        F.col("quantiles")[index].alias(f"p{percent}_seconds")
        for index, percent in enumerate(percentiles)
    ]
    return account_stats.select("source_user_id", "reactions", *quantiles)

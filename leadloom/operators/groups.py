"""Skew-safe group aggregates, added to every row of the group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.operators.hashing import aggregate_with_key_hash, window_by_key
from leadloom.operators.skew import separate_hot_keys


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *,
    drawn_from: DataFrame | None = None,
    **aggregates: Column
) -> DataFrame:
    """Add the named aggregates, each computed over all rows with the same `keys`. Key equality is null-safe.

    A window sends all rows of a key to one task, so only non-hot keys use one. The rows of hot keys are not
    shuffled: they are partially aggregated in each task, and the results, one row per hot key, are broadcast
    back. For `drawn_from`, see `separate_hot_keys`.
    """
    regular_df, hot_df = separate_hot_keys(df, keys, drawn_from)
    windowed = regular_df.withColumns(
        {name: agg.over(window_by_key(keys)) for name, agg in aggregates.items()}
    )
    if hot_df is None:
        return windowed
    hot_aggregates = aggregate_with_key_hash(
        hot_df, keys, *(agg.alias(name) for name, agg in aggregates.items())
    )
    # Struct equality treats null fields as equal, which makes the join null-safe.
    join_key = F.struct(*keys).alias("_group")
    joined = hot_df.select("*", join_key).join(
        F.broadcast(hot_aggregates.select(join_key, *aggregates)), "_group"
    )
    return windowed.unionByName(joined.drop("_group"))

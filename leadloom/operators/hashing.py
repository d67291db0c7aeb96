"""Grouping and joining on hash-prefixed keys.

Spark sorts on the first eight bytes of a key and compares whole rows only where those tie. Every URL
begins with "https://", so all of them tie. A hash prefix does not change groups or join matches, since the key
itself still follows, and it cuts the runtime of windows, merge joins and sort-based aggregations by about a third.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

KEY_HASH = "_key_hash"


def with_key_hash(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prepend a `KEY_HASH` column containing the hash of `keys`."""
    return df.select(F.xxhash64(*keys).alias(KEY_HASH), "*")


def window_by_key(keys: Sequence[str]) -> WindowSpec:
    """Return a window partitioned by the hash-prefixed `keys`, or a global window if there are none."""
    return (
        Window.partitionBy(F.xxhash64(*keys), *keys) if keys else Window.partitionBy()
    )


def aggregate_with_key_hash(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute `df.groupBy(keys).agg(...)`, optimized for sort-based aggregates of strings, structs or sets."""
    return (
        with_key_hash(df, keys).groupBy(KEY_HASH, *keys).agg(*aggregates).drop(KEY_HASH)
    )


def join_with_key_hash(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Compute `left.join(right, keys, how)`. Key types must match, since a value's hash depends on its type."""
    for key in keys:
        left_type = left.schema[key].dataType
        right_type = right.schema[key].dataType
        if left_type != right_type:
            raise TypeError(
                f"The join key {key} is {left_type} on one side and {right_type} on the other"
            )
    return (
        with_key_hash(left, keys)
        .join(with_key_hash(right, keys), [KEY_HASH, *keys], how)
        .drop(KEY_HASH)
    )

"""Skew-safe equi-joins that distribute hot keys across tasks.

Adaptive execution splits a skewed join only if both sides come straight from a shuffle and nothing downstream
relies on the partitioning. A join with a freshly aggregated table, the usual case here, is not split.
`skew_join` therefore salts hot keys itself.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.hashing import join_with_key_hash
from leadloom.operators.sizing import (
    is_broadcastable,
    is_broadcastable_uncompressed,
    prefilter_stored_keys,
    with_join_hint,
)
from leadloom.operators.skew import SLICES, HotKeys, find_hot_keys


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    many: bool = False,
    per_batch: bool = False,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Compute `left.join(right, keys, how)` with skew handling, for an inner, left, semi or anti join.

    If `right` is small, Spark broadcasts it and skew is harmless. Otherwise the rows of each hot key are
    salted, and the matching rows of `right` are replicated for every salt value. Pass `many=True` (inner and left
    joins) if keys repeat in `right` too: its hot keys are then salted in the same way. Pass `per_batch=True`
    if every batch of a job repeats the join: `right` is then broadcast only if it `is_broadcastable_uncompressed`.

    Finding hot keys scans the key columns. If `left` is expensive to compute, checkpoint it with `pin`, or pass
    its source table as `drawn_from`, which is then scanned instead.
    """
    keys = list(keys)
    if per_batch and not is_broadcastable_uncompressed(right):
        right = right.hint("merge")
    elif is_broadcastable(right):
        return left.join(right, keys, how)

    left_hot_keys = find_hot_keys(
        left if drawn_from is None else drawn_from.select(keys), keys
    )
    right_hot_keys = find_hot_keys(right, keys) if many else None
    if right_hot_keys is None:
        return _salted_join(left, right, keys, how, left_hot_keys)

    replicated_left = _replicate_per_salt(left, right_hot_keys, "_other_salt")
    salted_right = _assign_salt(right, right_hot_keys, "_other_salt")
    matched = _salted_join(
        replicated_left, salted_right, [*keys, "_other_salt"], "inner", left_hot_keys
    ).drop("_other_salt")
    if how == "inner":
        return matched
    unmatched = _salted_join(
        left, right.select(keys).distinct(), keys, "left_anti", left_hot_keys
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def filter_new_rows(df: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """Return the rows of `df` (unique by `key`) whose key is not in `stored`. Null keys always count as new."""
    existing_keys = with_join_hint(prefilter_stored_keys(stored, [key], df).distinct())
    return df.join(existing_keys, key, "left_anti").select(df.columns)


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: HotKeys | None,
) -> DataFrame:
    if hot_keys is None:
        return join_with_key_hash(left, right, keys, how)
    return join_with_key_hash(
        _assign_salt(left, hot_keys, "_salt"),
        _replicate_per_salt(right, hot_keys, "_salt"),
        [*keys, "_salt"],
        how,
    ).drop("_salt")


def _assign_salt(df: DataFrame, hot_keys: HotKeys, salt_col: str) -> DataFrame:
    # The salt must be deterministic across task retries. The partition id spreads out exact duplicates.
    hashable_cols = [
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    ]
    salt = F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), SLICES)
    return (
        hot_keys.with_slices(df)
        .withColumn(salt_col, F.when(F.col(SLICES) > 1, salt).otherwise(0))
        .drop(SLICES)
    )


def _replicate_per_salt(df: DataFrame, hot_keys: HotKeys, salt_col: str) -> DataFrame:
    return (
        hot_keys.with_slices(df)
        .withColumn(salt_col, F.explode(F.sequence(F.lit(0), F.col(SLICES) - 1)))
        .drop(SLICES)
    )

"""Ordered deduplication and top-N selection per key.

`dropDuplicates` keeps an arbitrary row, so it cannot respect a sort order. A filter on a rank can, and Spark
applies that filter inside every task before the shuffle (`WindowGroupLimit ... Partial`). However many rows
share a key, each task shuffles at most `n` of them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.operators.hashing import KEY_HASH, with_key_hash
from leadloom.operators.sizing import prefilter_stored_keys, with_join_hint

SortOrder = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first `n` rows for each key, with their 1-based rank in `rank_col`."""
    return _rank_and_limit(df, keys, order, n, rank_col).drop(KEY_HASH)


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    unless_in: DataFrame | None = None,
) -> DataFrame:
    """Return the first row for each key. Null keys form one group.

    Keys present in `unless_in` are excluded; null keys never are. That anti-join reuses the shuffle
    and the sort of the ranking.
    """
    deduplicated = _rank_and_limit(df, keys, order, 1, "_place")
    if unless_in is not None:
        existing_keys = with_key_hash(
            prefilter_stored_keys(unless_in, keys, df), keys
        ).distinct()
        deduplicated = deduplicated.join(
            with_join_hint(existing_keys), [KEY_HASH, *keys], "left_anti"
        )
    return deduplicated.select(df.columns)


def nulls_last(*col_names: str) -> list[Column]:
    """Return ascending sort expressions for the given columns, with nulls last."""
    return [F.asc_nulls_last(name) for name in col_names]


def _rank_and_limit(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, rank_col: str
) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(KEY_HASH, *keys).orderBy(*order))
    return (
        with_key_hash(df, keys).withColumn(rank_col, rank).filter(F.col(rank_col) <= n)
    )

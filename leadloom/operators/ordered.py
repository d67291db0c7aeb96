"""Window functions over partitions too large for one task.

A plain window sorts all rows of a key in one task. Here the rows of hot keys are first range-partitioned into
ranges of similar size. Each range is then windowed independently and adjusted by a carry value that summarizes
the key's other ranges. Non-hot keys use a plain window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadloom.operators.hashing import window_by_key
from leadloom.operators.skew import checkpoint_if_large, separate_hot_keys
from leadloom.scratch import pin

RANGE = "_range"
UNSPLIT_RANGE = -1


@dataclass(frozen=True)
class RunningFunction:
    """A window function split into three phases, so that it can be evaluated across range partitions."""

    summarize: Callable[[Column], Column]
    """Aggregate a range into one summary value, given the rows' sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Compute a range's carry value, given the summaries and a window over the key's ranges."""
    finish: Callable[[Column, WindowSpec], Column]
    """Compute a row's result, given the carry value and a window over the rows of its range."""


def total(value: Column) -> RunningFunction:
    """Build the cumulative sum of `value`, including the current row."""
    return RunningFunction(
        lambda sort_key: F.sum(value),
        lambda summary, range_window: F.sum(summary).over(
            _cumulative_frame(range_window, -1)
        ),
        lambda carry, row_window: F.coalesce(carry, F.lit(0))
        + F.sum(value).over(_cumulative_frame(row_window, 0)),
    )


def last_non_null(value: Column) -> RunningFunction:
    """Build a forward fill: the last non-null `value` up to and including the current row."""
    return RunningFunction(
        lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        lambda summary, range_window: F.last(summary, ignorenulls=True).over(
            _cumulative_frame(range_window, -1)
        ),
        lambda carry, row_window: F.coalesce(
            F.last(value, ignorenulls=True).over(_cumulative_frame(row_window, 0)),
            carry,
        ),
    )


def lag_value(value: Column) -> RunningFunction:
    """Build a lag that returns the previous row's `value`, which must not be null."""
    return RunningFunction(
        lambda sort_key: F.max_by(value, sort_key),
        lambda summary, range_window: F.lag(summary).over(range_window),
        lambda carry, row_window: F.coalesce(F.lag(value).over(row_window), carry),
    )


def lead_value(value: Column) -> RunningFunction:
    """Build a lead that returns the next row's `value`, which must not be null."""
    return RunningFunction(
        lambda sort_key: F.min_by(value, sort_key),
        lambda summary, range_window: F.lead(summary).over(range_window),
        lambda carry, row_window: F.coalesce(F.lead(value).over(row_window), carry),
    )


def range_partition_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    drawn_from: DataFrame | None = None,
) -> DataFrame:
    """Prepare `df` for `with_running_values`, adding the `RANGE` column if `separate_hot_keys` finds hot keys."""

    def assign_ranges(input_df: DataFrame) -> DataFrame:
        # Checkpoint the ranges, because Spark picks different boundaries on every evaluation.
        return pin(
            input_df.repartitionByRange(*keys, *order).withColumn(
                RANGE, F.spark_partition_id()
            )
        )

    if not keys:
        df, is_large = checkpoint_if_large(df)
        return assign_ranges(df) if is_large else df
    regular_df, hot_df = separate_hot_keys(df, keys, drawn_from)
    return (
        regular_df
        if hot_df is None
        else regular_df.withColumn(RANGE, F.lit(UNSPLIT_RANGE)).unionByName(
            assign_ranges(hot_df)
        )
    )


def with_running_values(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], **funcs: RunningFunction
) -> DataFrame:
    """Add the named running values to `df`. Its `RANGE` column, if present, must be non-decreasing along `order`.

    `keys` must not be null, and `order` must be unique within a key. Empty `keys` means one global window,
    which `range_partition_hot_keys` leaves unsplit only if it fits in one slice.
    """
    if RANGE not in df.columns:
        # Partition by the unhashed key, so that later steps on that key avoid a second shuffle.
        partitioned = df.repartition(*keys) if keys else df
        row_window = window_by_key(keys).orderBy(*order)
        return partitioned.withColumns(
            {name: func.finish(F.lit(None), row_window) for name, func in funcs.items()}
        )

    sort_key = F.struct(*order)
    summaries = (
        df.filter(F.col(RANGE) != UNSPLIT_RANGE)
        .groupBy(*keys, RANGE)
        .agg(*(func.summarize(sort_key).alias(name) for name, func in funcs.items()))
    )
    range_window = Window.partitionBy(*keys).orderBy(RANGE)
    carry_values = summaries.select(
        *keys,
        RANGE,
        *(
            func.carry(F.col(name), range_window).alias(f"_carried_{name}")
            for name, func in funcs.items()
        ),
    )
    row_window = window_by_key([*keys, RANGE]).orderBy(*order)
    # The join shuffles the rows by key and range, and the window reuses that partitioning.
    return df.join(carry_values, [*keys, RANGE], "left").select(
        *df.columns,
        *(
            func.finish(F.col(f"_carried_{name}"), row_window).alias(name)
            for name, func in funcs.items()
        ),
    )


def _cumulative_frame(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)

"""Size checks that choose between a simple plan and one built for large data. None triggers a Spark job."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

# Spark does not create input splits below SMALLEST_SPLIT_BYTES, however expensive the rows are to process.
# Below MIN_REPARTITION_BYTES, parsing everything in one task is faster than shuffling it.
SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024
MIN_REPARTITION_BYTES = 256 * 1024
# Estimates come from compressed files. String rows grow by about this factor when loaded into a hash table.
DECOMPRESSION_FACTOR = 16
# A task groups or sorts this many short rows in a few hundred MB.
ROWS_PER_TASK = 1_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`, as printed by `explain("cost")`."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_broadcastable(df: DataFrame) -> bool:
    """Whether `rows` are within the session's `spark.sql.autoBroadcastJoinThreshold`."""
    return estimate_size_bytes(df) <= _broadcast_threshold(df)


def is_broadcastable_uncompressed(df: DataFrame) -> bool:
    """Return whether `df` fits the broadcast threshold even uncompressed, so every batch can rebroadcast it."""
    return DECOMPRESSION_FACTOR * estimate_size_bytes(df) <= _broadcast_threshold(df)


def with_join_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to keep `df` off the driver, unless it `is_broadcastable_uncompressed`."""
    return df if is_broadcastable_uncompressed(df) else df.hint("merge")


def prefilter_stored_keys(
    stored: DataFrame, keys: Sequence[str], batch: DataFrame
) -> DataFrame:
    """Return the key columns of `stored`, keeping at least the keys that are also in `batch`.

    If the batch's keys are small enough to broadcast, they filter the scan. A typical incremental load then
    reads the keys of a large table without shuffling them.
    """
    stored_keys = stored.select(*keys)
    batch_keys = batch.select(*keys)
    if is_broadcastable_uncompressed(stored_keys) or not is_broadcastable_uncompressed(
        batch_keys
    ):
        return stored_keys
    return stored_keys.join(batch_keys, list(keys), "left_semi")


def ensure_parallelism(df: DataFrame, unique_key: str | None = None) -> DataFrame:
    """Repartition a scan that would leave half the cores idle before expensive parsing. Large scans are unchanged."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        not MIN_REPARTITION_BYTES
        <= estimate_size_bytes(df)
        < cores * SMALLEST_SPLIT_BYTES / 2
    ):
        return df
    return df.repartition(cores, unique_key) if unique_key else df.repartition(cores)


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return the partition count for a shuffle whose output expands to `row_count` rows downstream.

    Adaptive execution sizes partitions by shuffle bytes, and would create far too few.
    """
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(row_count / ROWS_PER_TASK)
    )


def _broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )

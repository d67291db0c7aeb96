"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from leadloom.sources import files

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
MAX_FILE_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_SPLIT_COLUMN = "_meets"

# Only directories created and registered here by `pin` or `checkpoint_and_split` are ever deleted.
_CHECKPOINT_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_TEMPORARY_CHECKPOINTS: ContextVar[list[DataFrame]] = ContextVar("temporary_pins")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode falls back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="leadloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under `leadloom/APPLICATION_ID` in the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_dir(spark).rstrip('/')}/leadloom/{app_id}/{prefix}-{uuid.uuid4().hex}"


def pin(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` and return it with its lineage truncated.

    Uses Parquet instead of `checkpoint()`: the output is smaller, downstream reads benefit from column
    pruning, and the optimizer plans broadcast joins from the actual size instead of an estimate.
    """
    spark = df.sparkSession
    checkpoint_dir = new_scratch_path(spark, "pinned")
    df.write.parquet(checkpoint_dir)
    checkpointed = spark.read.schema(df.schema).parquet(checkpoint_dir)
    _CHECKPOINT_DIRS[checkpointed] = checkpoint_dir
    _TEMPORARY_CHECKPOINTS.get([]).append(checkpointed)
    return checkpointed


def checkpoint_and_split(
    df: DataFrame, condition: Column
) -> tuple[DataFrame, DataFrame]:
    """Checkpoint `df` in one pass and return the rows matching `condition` and the remainder.

    Reading one partition does not scan the other. The matching partition can be released early;
    releasing the remainder releases both.
    """
    spark = df.sparkSession
    base_dir = new_scratch_path(spark, "pinned")
    # A task falls back to a sort-based write once this many files are open. Two partitions never reach the limit.
    with _temporary_conf_default(spark, MAX_FILE_WRITERS_SETTING, "3"):
        df.withColumn(_SPLIT_COLUMN, condition.eqNullSafe(True)).write.partitionBy(
            _SPLIT_COLUMN
        ).parquet(base_dir)
    matching_dir = f"{base_dir}/{_SPLIT_COLUMN}=true"
    remainder_dir = f"{base_dir}/{_SPLIT_COLUMN}=false"
    return _read_checkpoint_partition(
        df, matching_dir, releases=matching_dir
    ), _read_checkpoint_partition(df, remainder_dir, releases=base_dir)


def append_to_remainder(remainder: DataFrame, df: DataFrame) -> DataFrame:
    """Append `df` to the remainder from `checkpoint_and_split` and return both as one scan with the schema of `df`."""
    base_dir = _CHECKPOINT_DIRS[remainder]
    remainder_dir = f"{base_dir}/{_SPLIT_COLUMN}=false"
    df.write.parquet(remainder_dir, "append")
    return _read_checkpoint_partition(df, remainder_dir, releases=base_dir)


def release_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete the files of the given checkpoints, which must not be read again. Other DataFrames are ignored."""
    for df in checkpoints:
        if checkpoint_dir := _CHECKPOINT_DIRS.pop(df, None):
            files.delete_working_dir(df.sparkSession, checkpoint_dir)


@contextmanager
def temporary_pins() -> Iterator[list[DataFrame]]:
    """On exit, release the checkpoints created in the block. Remove one from the yielded list to keep it."""
    checkpoints: list[DataFrame] = []
    token = _TEMPORARY_CHECKPOINTS.set(checkpoints)
    try:
        yield checkpoints
    finally:
        _TEMPORARY_CHECKPOINTS.reset(token)
        release_checkpoints(*checkpoints)


def checkpoint_and_aggregate(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list[Any]]:
    """Checkpoint `df` and compute the aggregates in the same pass."""
    observation = Observation()
    names = [f"measure_{index}" for index in range(len(aggregates))]
    checkpointed = pin(
        df.observe(
            observation,
            *(aggregate.alias(name) for aggregate, name in zip(aggregates, names)),
        )
    )
    metrics = observation.get
    return checkpointed, [metrics[name] for name in names]


def checkpoint_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint `df` and count the rows matching `condition`, or all rows by default."""
    checkpointed, (count,) = checkpoint_and_aggregate(
        df, F.count("*") if condition is None else F.count_if(condition)
    )
    return checkpointed, count


def _read_checkpoint_partition(
    template_df: DataFrame, partition_dir: str, releases: str
) -> DataFrame:
    """Read a checkpoint partition and register `releases` as the directory to delete on release.

    Creates the partition directory first, because Spark does not write one for an empty partition.
    """
    spark = template_df.sparkSession
    files.make_dirs(spark, partition_dir)
    checkpointed = spark.read.schema(template_df.schema).parquet(partition_dir)
    _CHECKPOINT_DIRS[checkpointed] = releases
    _TEMPORARY_CHECKPOINTS.get([]).append(checkpointed)
    return checkpointed


@contextmanager
def _temporary_conf_default(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    """Set a session config for the duration of the block, unless it is already set."""
    is_unset = spark.conf.get(key, None) is None
    if is_unset:
        spark.conf.set(key, value)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(key)

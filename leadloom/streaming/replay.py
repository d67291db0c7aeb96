"""Replay a stored table through a streaming job for a backfill or a test run."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.scratch import new_scratch_path
from leadloom.session import map_concurrently
from leadloom.sources import files
from leadloom.streaming.job import StreamJob

NUM_BATCHES = 3


def split_into_batches(
    df: DataFrame, split_col: str, num_batches: int = NUM_BATCHES
) -> list[DataFrame]:
    """Split `df` into similarly sized, consecutive ranges of a non-null column. Equal values stay in one batch."""
    (bounds,) = df.agg(
        F.percentile_approx(
            split_col, [i / num_batches for i in range(1, num_batches)], 100
        )
    ).first()
    batches = []
    for bound in bounds or []:
        batches.append(df.filter(F.col(split_col) <= F.lit(bound)))
        df = df.filter(F.col(split_col) > F.lit(bound))
    return [*batches, df]


def replay(
    job: StreamJob,
    batches_by_path: Mapping[str, Sequence[DataFrame]],
    partition_col: str | None = None,
) -> DataFrame:
    """Feed each input path its batches in order, optionally partitioned by `partition_col`, and return the job's result.

    Batches are staged up front and then moved into their input path one whole batch at a time, so the input paths
    must be on the same file system as the scratch directory. The job stops after each batch and restarts from its
    checkpoint, as it would under a scheduler.
    """
    spark = job.spark
    batches = {
        (batch_index, input_path): df
        for input_path, dfs in batches_by_path.items()
        for batch_index, df in enumerate(dfs)
    }
    staging_paths = {
        batch_key: new_scratch_path(spark, "wave") for batch_key in batches
    }
    map_concurrently(
        spark,
        lambda batch_key: _write(
            batches[batch_key], staging_paths[batch_key], partition_col
        ),
        batches,
    )
    for batch_index in range(max(map(len, batches_by_path.values()))):
        for input_path in batches_by_path:
            if (batch_index, input_path) in staging_paths:
                files.move_into(
                    spark, staging_paths[batch_index, input_path], input_path
                )
        job.catch_up()
    return job.read()


def _write(df: DataFrame, path: str, partition_col: str | None) -> None:
    if partition_col is None:
        df.write.parquet(path)
    else:
        # Spark omits partition columns from the data files, so partition by a copy of the column.
        df.withColumn("part", F.col(partition_col)).write.partitionBy("part").parquet(
            path
        )

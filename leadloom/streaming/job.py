"""Base class and helpers for streaming jobs that read incoming Parquet files and commit to tables.

Jobs never drop late rows, so they do not use watermarks. Each write is labelled with its micro-batch ID
and committed at most once, so retrying a batch after a restart is idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from leadloom.operators.hashing import aggregate_with_key_hash
from leadloom.scratch import temporary_pins
from leadloom.session import set_defaults

# State never expires, so store it on disk rather than on the executor heap.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_parquet_stream(
    spark: SparkSession,
    input_path: str,
    schema: StructType,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in `input_path` or its subdirectories.

    A backlog is read as one micro-batch, or split into batches of roughly `max_bytes_per_trigger` if set.
    """
    rate_limit_options = (
        {"maxBytesPerTrigger": max_bytes_per_trigger} if max_bytes_per_trigger else {}
    )
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, **rate_limit_options)
        .parquet(input_path)
    )


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str] = ()
) -> DataFrame:
    """Emit each key once, in the first micro-batch containing it, keeping the first row ordered by `value_cols`.

    `dropDuplicates` would shuffle every duplicate of a key to one task, while an aggregation combines them map-side.
    In a stream, `current_timestamp` is the checkpointed batch timestamp, so a key is new if it has only one timestamp.
    """
    timestamped_df = stream_df.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    if not value_cols:
        return timestamped_df.groupBy(*keys).agg(is_new).filter("_is_new").select(*keys)
    aggregated_df = aggregate_with_key_hash(
        timestamped_df, keys, is_new, F.min(F.struct(*value_cols)).alias("_first")
    )
    return aggregated_df.filter("_is_new").select(*keys, "_first.*")


class StreamJob(ABC):
    """Base class for jobs that read `input_path` and store their checkpoint, state and tables under `folder`."""

    INPUT: StructType
    """Required schema of the input files."""

    def __init__(self, spark: SparkSession, input_path: str, folder: str):
        self.spark = spark
        self.inbox = input_path
        self.folder = folder

    def stream(self) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to `apply`."""
        return read_parquet_stream(self.spark, self.inbox, self.INPUT)

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Apply one micro-batch to the job's tables. Must be idempotent for a given label."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Start a query that processes the available data and stops, or polls at an interval such as '5 minutes'."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_pins():
                self.apply(batch_df, f"batch-{batch_id}")

        set_defaults(self.spark, ROCKSDB_STATE_SETTINGS)
        return (
            self.stream()
            .writeStream.outputMode("update")
            .foreachBatch(process_batch)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(
                **(
                    {"processingTime": trigger_interval}
                    if trigger_interval
                    else {"availableNow": True}
                )
            )
            .start()
        )

    def catch_up(self) -> None:
        """Process all data that arrived since the last run, blocking until done."""
        self.start().awaitTermination()

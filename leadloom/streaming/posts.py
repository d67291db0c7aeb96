"""Streaming jobs that maintain per-post counts, using Spark's state store for deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, TimestampNTZType

from leadloom import schemas
from leadloom.leads.reactions import TOUCHPOINT_KEY, filter_not_null
from leadloom.operators.dedupe import top_n_per_key
from leadloom.scratch import pin
from leadloom.sources.tables import KeyedTable
from leadloom.streaming.job import StreamJob, deduplicate_stream, read_parquet_stream

# Each task holds its partition of a micro-batch in memory, and the number of stateful tasks is fixed.
BATCH_BYTES_PER_TASK = 16 * 1024 * 1024


class PostDailyCounts(StreamJob):
    """Counts reaction events per post and day. Duplicates count once, even if they arrive weeks apart."""

    INPUT = schemas.select_fields(
        schemas.ENGAGEMENTS, *TOUCHPOINT_KEY, "scraped_at", "company_url"
    )
    COUNTS = schemas.build_schema(
        "post_url",
        ("seen_date", DateType()),
        ("sightings", LongType()),
        ("company_sightings", LongType()),
        ("last_seen", TimestampNTZType()),
    )

    def __init__(self, spark: SparkSession, input_path: str, folder: str):
        super().__init__(spark, input_path, folder)
        self.counts = KeyedTable(
            spark,
            f"{folder}/counts",
            self.COUNTS,
            ["post_url", "seen_date"],
            zone="seen_date",
        )

    def stream(self) -> DataFrame:
        return deduplicate_stream(
            filter_not_null(super().stream(), "post_url", "scraped_at"),
            self.INPUT.names,
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        batch_counts_df = pin(
            batch_df.groupBy(
                "post_url", F.col("scraped_at").cast("date").alias("seen_date")
            ).agg(
                F.count("*").alias("sightings"),
                F.count("company_url").alias("company_sightings"),
                F.max("scraped_at").alias("last_seen"),
            )
        )
        totals_df = (
            self.counts.read_keys(batch_counts_df)
            .unionByName(batch_counts_df)
            .groupBy(self.counts.keys)
            .agg(
                F.sum("sightings").alias("sightings"),
                F.sum("company_sightings").alias("company_sightings"),
                F.max("last_seen").alias("last_seen"),
            )
        )
        self.counts.upsert_once(totals_df, label)

    def read(self) -> DataFrame:
        return self.counts.read()


class TrendingPosts(StreamJob):
    """Ranks the `top` posts by distinct profiles in 24-hour windows that slide every six hours."""

    INPUT = schemas.select_fields(schemas.ENGAGEMENTS, *TOUCHPOINT_KEY, "scraped_at")
    AUDIENCES = schemas.build_schema(
        ("window_start", TimestampNTZType()), "post_url", ("profiles", LongType())
    )

    def __init__(
        self, spark: SparkSession, input_path: str, folder: str, top: int = 10
    ):
        super().__init__(spark, input_path, folder)
        self.top = top
        keys = ["window_start", "post_url"]
        self.audiences = KeyedTable(
            spark, f"{folder}/audiences", self.AUDIENCES, keys, zone="window_start"
        )

    def stream(self) -> DataFrame:
        batch_bytes = BATCH_BYTES_PER_TASK * int(
            self.spark.conf.get("spark.sql.shuffle.partitions")
        )
        reactions_df = filter_not_null(
            read_parquet_stream(self.spark, self.inbox, self.INPUT, batch_bytes),
            *self.INPUT.names,
        )
        # Spread large files across all tasks before windowing multiplies the rows. The partition ID salts duplicate keys.
        repartitioned_df = reactions_df.repartition(
            F.spark_partition_id(), *TOUCHPOINT_KEY
        )
        window = F.window("scraped_at", "24 hours", "6 hours")
        return _deduplicate_per_window(
            repartitioned_df.select(
                *TOUCHPOINT_KEY, window["start"].alias("window_start")
            )
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        keys = self.audiences.keys
        batch_counts_df = pin(
            batch_df.groupBy(keys).agg(F.count("*").alias("profiles"))
        )
        combined_df = self.audiences.read_keys(batch_counts_df).unionByName(
            batch_counts_df
        )
        self.audiences.upsert_once(
            combined_df.groupBy(keys).agg(F.sum("profiles").alias("profiles")), label
        )

    def read(self) -> DataFrame:
        top_posts_df = top_n_per_key(
            self.audiences.read(),
            ["window_start"],
            [F.desc("profiles"), "post_url"],
            self.top,
        )
        return top_posts_df.select("window_start", "place", "post_url", "profiles")


def _deduplicate_per_window(windowed_df: DataFrame) -> DataFrame:
    """Deduplicate by touchpoint and `window_start`. Like `deduplicate_stream`, but a day's four windows share a state row."""
    batch_time = F.current_timestamp()
    day_start = F.col("day").cast("timestamp_ntz")
    window_start = F.col("window_start")
    batch_time_by_hour = {
        hour: F.when(F.hour(window_start) == hour, F.col("_batch_time"))
        for hour in range(0, 24, 6)
    }
    single_batch_aggs = [
        F.when(F.min(ts) == F.max(ts), F.min(ts)).alias(f"only_batch_{hour}")
        for hour, ts in batch_time_by_hour.items()
    ]
    daily_state_df = (
        windowed_df.withColumn("_batch_time", batch_time)
        .groupBy(*TOUCHPOINT_KEY, window_start.cast("date").alias("day"))
        .agg(*single_batch_aggs)
    )
    new_window_starts = [
        F.when(
            F.col(f"only_batch_{hour}") == batch_time,
            day_start + F.make_dt_interval(hours=F.lit(hour)),
        )
        for hour in batch_time_by_hour
    ]
    return filter_not_null(
        daily_state_df.select(
            *TOUCHPOINT_KEY,
            F.explode(F.array(*new_window_starts)).alias("window_start"),
        ),
        "window_start",
    )

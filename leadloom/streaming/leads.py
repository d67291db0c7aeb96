"""Streaming jobs that track lead activity from incoming reactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, TimestampNTZType

from leadloom import schemas
from leadloom.functions.times import days, explode_days
from leadloom.leads.entities import with_post
from leadloom.leads.reactions import (
    TOUCHPOINT_KEY,
    filter_not_null,
    filter_person_reactions,
)
from leadloom.operators import ordered
from leadloom.operators.dedupe import deduplicate_by_key, top_n_per_key
from leadloom.operators.hashing import aggregate_with_key_hash
from leadloom.operators.joins import filter_new_rows, skew_join
from leadloom.scratch import pin
from leadloom.sources.tables import KeyedTable, Table
from leadloom.streaming.job import StreamJob, deduplicate_stream

_LEAD_COLUMNS = [*TOUCHPOINT_KEY, "company_name", "company_url"]


class NewLeadOutbox(StreamJob):
    """Appends each person not in `known_links` to the outbox once, on their first reaction."""

    INPUT = schemas.select_fields(
        schemas.ENGAGEMENTS, "row_seq", "name", "reaction_type", *_LEAD_COLUMNS
    )
    LEADS = schemas.build_schema(
        "profile_link",
        ("row_seq", LongType()),
        "name",
        "reaction_type",
        "post_url",
        "post_id",
        "post_name",
    )

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        folder: str,
        post_links: DataFrame,
        known_links: DataFrame,
    ):
        super().__init__(spark, input_path, folder)
        self.post_links = post_links
        self.known_links = pin(known_links.select("profile_link").distinct())
        self.outbox = Table(spark, f"{folder}/outbox", self.LEADS)

    def stream(self) -> DataFrame:
        reactions_df = filter_person_reactions(super().stream())
        return deduplicate_stream(
            reactions_df,
            ["profile_link"],
            ["row_seq", "name", "reaction_type", "post_url"],
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        new_leads_df = filter_new_rows(pin(batch_df), self.known_links, "profile_link")
        self.outbox.append_once(with_post(new_leads_df, self.post_links), label)

    def read(self) -> DataFrame:
        return self.outbox.read()


class WarmLeadAlerts(StreamJob):
    """Emits one alert per person, in the batch where they react to their third distinct post.

    The state table holds only each person's first three posts, so it stays small regardless of activity. It is
    clustered by a hash bucket of the profile link, and each batch reads only the buckets for its own profiles.
    """

    INPUT = schemas.select_fields(
        schemas.ENGAGEMENTS, "row_seq", "export_date", "name", *_LEAD_COLUMNS
    )
    _POSTS = ["first_post", "second_post", "third_post"]
    _OCCASION = [("row_seq", LongType()), ("export_date", DateType()), "name"]
    ALERTS = schemas.build_schema("profile_link", *_OCCASION, *_POSTS)
    _FIRST_POSTS = schemas.build_schema(
        *TOUCHPOINT_KEY, *_OCCASION, ("place", IntegerType()), ("bucket", IntegerType())
    )
    BUCKETS = 1024

    def __init__(self, spark: SparkSession, input_path: str, folder: str):
        super().__init__(spark, input_path, folder)
        self.alerts = Table(spark, f"{folder}/alerts", self.ALERTS)
        self._first_posts = Table(
            spark, f"{folder}/first_posts", self._FIRST_POSTS, zone="bucket"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        reactions_df = filter_not_null(
            filter_person_reactions(batch_df), "post_url"
        ).drop("company_name", "company_url")
        reactions_df = reactions_df.withColumn(
            "bucket", F.pmod(F.hash("profile_link"), self.BUCKETS)
        )
        active_profiles_df = pin(
            reactions_df.select("profile_link", "bucket").distinct()
        )
        state_df = self._first_posts.read_zones(active_profiles_df).join(
            active_profiles_df, "profile_link", "left_semi"
        )
        combined_df = state_df.withColumnRenamed("place", "known_place").unionByName(
            reactions_df, allowMissingColumns=True
        )
        order_by = [F.asc_nulls_last("known_place"), "row_seq"]
        alert_threshold = len(self._POSTS)
        first_posts_df = pin(
            top_n_per_key(
                deduplicate_by_key(combined_df, TOUCHPOINT_KEY, order_by),
                ["profile_link"],
                order_by,
                alert_threshold,
            )
        )

        is_new = F.col("known_place").isNull()
        post_rank = F.col("place")
        profiles_df = aggregate_with_key_hash(
            first_posts_df,
            ["profile_link"],
            F.max(
                F.when(
                    is_new & (post_rank == alert_threshold),
                    F.struct("row_seq", "export_date", "name"),
                )
            ).alias("occasion"),
            *(
                F.max(F.when(post_rank == rank, F.col("post_url"))).alias(name)
                for rank, name in enumerate(self._POSTS, 1)
            ),
        )
        alerts_df = profiles_df.filter(F.col("occasion").isNotNull()).select(
            "profile_link", "occasion.*", *self._POSTS
        )
        # Write the state last, so a batch retried before that commit still produces its alerts.
        self.alerts.append_once(alerts_df, label)
        self._first_posts.append_once(first_posts_df.filter(is_new), label)

    def read(self) -> DataFrame:
        return self.alerts.read()


class EngagementBursts(StreamJob):
    """Incrementally sessionizes each person's activity into bursts. A late reaction can merge two bursts.

    A person's bursts each span consecutive calendar days and never share a day, so they are keyed by profile and day.
    Each batch looks up the days around its own rows and recomputes only the bursts stored under those days.
    """

    INPUT = schemas.select_fields(schemas.ENGAGEMENTS, "scraped_at", *_LEAD_COLUMNS)
    _PERSON_DAY = ["profile_link", "day"]
    _SIGHTINGS = schemas.build_schema(
        *TOUCHPOINT_KEY, ("scraped_at", TimestampNTZType()), ("day", DateType())
    )
    _BURST_DAYS = schemas.build_schema(
        "profile_link",
        ("started_at", TimestampNTZType()),
        ("ended_at", TimestampNTZType()),
        ("sightings", LongType()),
        ("posts", LongType()),
        ("day", DateType()),
    )

    def __init__(self, spark: SparkSession, input_path: str, folder: str):
        super().__init__(spark, input_path, folder)
        self._bursts = KeyedTable(
            spark, f"{folder}/bursts", self._BURST_DAYS, self._PERSON_DAY, zone="day"
        )
        self._sightings = Table(
            spark, f"{folder}/sightings", self._SIGHTINGS, zone="day"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        events_df = (
            filter_not_null(
                filter_person_reactions(batch_df), *TOUCHPOINT_KEY, "scraped_at"
            )
            .select(*TOUCHPOINT_KEY, "scraped_at")
            .distinct()
        )
        self._sightings.append_once(
            events_df.withColumn("day", F.col("scraped_at").cast("date")), label
        )
        affected_df = self._sightings.read_label(label)
        if self._bursts.labels():
            affected_df = affected_df.unionByName(self._in_bursts_near(affected_df))
        self._bursts.upsert_once(
            _explode_by_day(sessionize_bursts(affected_df.drop("day"))), label
        )

    def read(self) -> DataFrame:
        return (
            self._bursts.read()
            .filter(F.col("day") == F.col("started_at").cast("date"))
            .drop("day")
        )

    def _in_bursts_near(self, new_events_df: DataFrame) -> DataFrame:
        """Return the distinct events on the days of any stored bursts that `new_events_df` may extend."""
        day, keys = F.col("day"), self._PERSON_DAY
        lookup_keys_df = pin(new_events_df.select(keys).distinct()).withColumn(
            "day", explode_days(day - 1, day + 1)
        )
        affected_keys_df = pin(
            _explode_by_day(self._bursts.read_keys(lookup_keys_df))
            .select(keys)
            .distinct()
        )
        return pin(
            skew_join(
                self._sightings.read_zones(affected_keys_df),
                affected_keys_df,
                keys,
                "left_semi",
            ).distinct()
        )


def sessionize_bursts(events_df: DataFrame) -> DataFrame:
    """Sessionize each person's events into bursts, splitting on gaps over 24 hours. Duplicates count once.

    `events_df` is scanned for hot keys first, so it should be read from storage or materialized with `pin`.
    """
    keys = ["profile_link"]
    order_by = ["scraped_at", "post_url"]
    scraped_at = F.col("scraped_at")
    post_url = F.col("post_url")
    partitioned_df = ordered.range_partition_hot_keys(
        events_df, keys, order_by, drawn_from=events_df
    )
    lagged_df = ordered.with_running_values(
        partitioned_df,
        keys,
        order_by,
        before=ordered.lag_value(scraped_at),
        post_before=ordered.lag_value(post_url),
    )
    # Duplicates are adjacent after sorting, so dropping them here avoids a shuffle.
    deduplicated_df = lagged_df.filter(
        ~(
            scraped_at.eqNullSafe(F.col("before"))
            & post_url.eqNullSafe(F.col("post_before"))
        )
    )
    burst_start = F.when(
        F.col("before").isNull() | (scraped_at > F.col("before") + days(1)), scraped_at
    )
    sessionized_df = ordered.with_running_values(
        deduplicated_df, keys, order_by, started_at=ordered.last_non_null(burst_start)
    )
    return sessionized_df.groupBy("profile_link", "started_at").agg(
        F.max(scraped_at).alias("ended_at"),
        F.count("*").alias("sightings"),
        F.count_distinct("post_url").alias("posts"),
    )


def _explode_by_day(bursts_df: DataFrame) -> DataFrame:
    """Explode each burst into one row per `day` it spans."""
    return bursts_df.withColumn(
        "day", explode_days(F.col("started_at"), F.col("ended_at"))
    )

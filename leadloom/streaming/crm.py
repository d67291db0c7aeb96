"""Streaming jobs that process CRM pages and delivery logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from leadloom import schemas
from leadloom.crm import pages as crm
from leadloom.crm.history import TRACKED_PROPERTIES
from leadloom.functions.times import days, explode_days, week_start
from leadloom.leads.delivery import HTTP_CREATED
from leadloom.leads.reactions import TOUCHPOINT_KEY, filter_not_null
from leadloom.operators.joins import filter_new_rows, skew_join
from leadloom.scratch import pin
from leadloom.session import map_concurrently
from leadloom.sources.tables import KeyedTable, Table
from leadloom.streaming.job import StreamJob, read_parquet_stream


class CrmMirror(StreamJob):
    """Maintains a replica of the CRM contacts. Late pages from an older snapshot never overwrite newer values."""

    INPUT = schemas.CRM_PAGES
    CONTACTS = schemas.build_schema(
        ("vid", LongType()),
        ("snapshot_date", DateType()),
        ("page_id", LongType()),
        *TRACKED_PROPERTIES,
    )

    def __init__(self, spark: SparkSession, input_path: str, folder: str):
        super().__init__(spark, input_path, folder)
        self.contacts = KeyedTable(
            spark,
            f"{folder}/contacts",
            self.CONTACTS,
            ["vid"],
            ["snapshot_date", "page_id"],
        )
        self.quarantine = Table(spark, f"{folder}/quarantine", self.INPUT)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        decoded_df = pin(crm.decode_pages(batch_df, TRACKED_PROPERTIES))
        self.quarantine.append_once(decoded_df.filter(~F.col("readable")), label)
        self.contacts.upsert_once(
            crm.get_latest_entries(crm.explode_entries(decoded_df, TRACKED_PROPERTIES)),
            label,
        )

    def read(self) -> DataFrame:
        return self.contacts.read()


class ReactionDeliveryJoin(StreamJob):
    """Joins each reaction to CRM contact creations for the same person in the following seven days.

    Either side can arrive arbitrarily late, so state can never be evicted. A native stream-stream join would
    keep all rows in the state store and send a hot profile to a single task. Instead, both sides are persisted
    to tables, and each batch reads only the days its rows can match.
    """

    INPUT = schemas.select_fields(
        schemas.ENGAGEMENTS, "row_seq", *TOUCHPOINT_KEY, "scraped_at"
    )
    DELIVERIES = schemas.select_fields(
        schemas.DELIVERY_LOG, "attempt_id", "profile_link", "sent_at", "status"
    )
    MATCHES = schemas.build_schema(
        ("row_seq", LongType()),
        ("attempt_id", LongType()),
        *TOUCHPOINT_KEY,
        ("scraped_at", TimestampNTZType()),
        ("sent_at", TimestampNTZType()),
    )

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        folder: str,
        delivery_input_path: str,
    ):
        super().__init__(spark, input_path, folder)
        self.delivery_inbox = delivery_input_path
        self.matches = Table(spark, f"{folder}/matches", self.MATCHES)
        day_field = StructField("day", DateType())
        self._reactions = Table(
            spark,
            f"{folder}/reactions",
            StructType([*self.INPUT, day_field]),
            zone="day",
        )
        self._creations = Table(
            spark,
            f"{folder}/creations",
            StructType([*self.DELIVERIES, day_field]),
            zone="day",
        )

    def stream(self) -> DataFrame:
        reactions_df = filter_not_null(super().stream(), "scraped_at")
        creations_df = read_parquet_stream(
            self.spark, self.delivery_inbox, self.DELIVERIES
        ).filter(F.col("status") == HTTP_CREATED)
        return filter_not_null(
            reactions_df.unionByName(creations_df, allowMissingColumns=True),
            "profile_link",
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        batch_df = pin(
            batch_df.withColumn("day", F.coalesce("scraped_at", "sent_at").cast("date"))
        )
        day = F.col("day")

        def expand_date_range(df: DataFrame, start: Column, end: Column) -> DataFrame:
            return df.select(day).withColumn("day", explode_days(start, end))

        new_reactions_df = filter_not_null(batch_df, "row_seq").select(
            self._reactions.schema.names
        )
        creations_df = (
            filter_not_null(batch_df, "attempt_id")
            .select(self._creations.schema.names)
            .distinct()
        )
        new_creations_df = pin(
            filter_new_rows(
                creations_df, self._creations.read_zones(creations_df), "attempt_id"
            )
        )
        stored_reactions_df = self._reactions.read_zones(
            expand_date_range(new_creations_df, day - 7, day)
        )
        stored_creations_df = self._creations.read_zones(
            expand_date_range(new_reactions_df, day, day + 7)
        )

        matches_df = _join_within_week(
            stored_reactions_df, new_creations_df
        ).unionByName(
            _join_within_week(
                new_reactions_df, stored_creations_df.unionByName(new_creations_df)
            )
        )
        # Write the join state last, so a retried batch still treats its rows as new until the matches are committed.
        self.matches.append_once(matches_df, label)
        writes = {self._reactions: new_reactions_df, self._creations: new_creations_df}
        map_concurrently(
            self.spark, lambda table: table.append_once(writes[table], label), writes
        )

    def read(self) -> DataFrame:
        return self.matches.read()


def _join_within_week(reactions_df: DataFrame, creations_df: DataFrame) -> DataFrame:
    """Join reactions to creations for the same profile in the following seven days.

    The range join is binned by calendar week: a matching reaction falls in the creation's week or the previous one.
    """
    scraped_at = F.col("scraped_at")
    sent_at = F.col("sent_at")
    weeks = F.array(week_start(sent_at), week_start(sent_at - days(7)))
    candidates_df = skew_join(
        reactions_df.drop("day").withColumn("week", week_start(scraped_at)),
        creations_df.drop("day").withColumn("week", F.explode(weeks)),
        ["profile_link", "week"],
        "inner",
        many=True,
    )
    return candidates_df.filter(sent_at.between(scraped_at, scraped_at + days(7)))

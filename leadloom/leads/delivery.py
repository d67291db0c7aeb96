"""Deliver requests to the CRM in parallel and store a receipt for each.

Sending is a side effect, and Spark recomputes a DataFrame for every action. Requests are therefore written to
an outbox first, only writing the receipts triggers a send, and all reads use the persisted files.
Spark still resends the partitions of a lost executor: delivery is at least once, and `request_key` is the
idempotency key that lets the receiver deduplicate.
"""

import datetime
import math
import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StructType,
    TimestampNTZType,
)

from leadloom import schemas
from leadloom.scratch import pin, temporary_pins
from leadloom.sources import files
from leadloom.sources.shared_tables import SharedTable
from leadloom.sources.tables import Table

Sender = Callable[[Mapping[str, Any]], tuple[int, str | None]]
"""Takes one outbox row and returns the response status and body. Raises if no response is received."""

HTTP_CREATED = 201
NO_RESPONSE = "no answer"

REQUEST_SCHEMA = schemas.build_schema("request_key", "profile_link", "payload")
DECISION_SCHEMA = schemas.build_schema(("earlier_attempts", LongType()), "action")
RECEIPT_SCHEMA = schemas.build_schema(
    "request_key",
    "profile_link",
    ("sent_at", TimestampNTZType()),
    ("status", IntegerType()),
    "response",
    ("ok", BooleanType()),
    "error",
)

REQUESTS_PER_WAVE = 1_000_000
REQUESTS_PER_FILE = 125_000


def send_requests(requests: DataFrame, sender: Sender) -> DataFrame:
    """Return one receipt per request. Every action on the result resends, so prefer `Outbox.deliver`.

    Only status 201 is `ok`. If the sender raises, the status is null, `response` holds the exception's repr, and
    the remaining requests are still sent.
    """
    response_type = pa.struct(
        {"sent_at": pa.timestamp("us"), "status": pa.int32(), "response": pa.string()}
    )

    def try_send(
        request: Mapping[str, Any],
    ) -> tuple[datetime.datetime, int | None, str | None]:
        sent_at = datetime.datetime.now(datetime.UTC)
        try:
            return sent_at, *sender(request)
        except Exception as exc:
            return sent_at, None, repr(exc)

    def send_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = pa.array(
                [try_send(request) for request in batch.to_pylist()], response_type
            )
            yield batch.select(["request_key", "profile_link"]).append_column(
                "answer", responses
            )

    response_ddl = "struct<sent_at timestamp_ntz, status int, response string>"
    results = requests.mapInArrow(
        send_partition,
        f"request_key string, profile_link string, answer {response_ddl}",
    )
    ok = F.col("status").eqNullSafe(HTTP_CREATED)
    error = F.when(F.col("status").isNull(), NO_RESPONSE).when(
        ~ok, F.coalesce("response", F.lit(""))
    )
    return results.select("request_key", "profile_link", "answer.*").withColumns(
        {"ok": ok, "error": error}
    )


class Outbox:
    """Persistent store for one run's requests and receipts. Reopening the same folder resumes that run."""

    def __init__(
        self, spark: SparkSession, folder: str, schema: StructType = REQUEST_SCHEMA
    ):
        """`schema` may add columns to `REQUEST_SCHEMA`; all of them are passed to the sender."""
        self.requests = Table(
            spark, f"{folder}/requests", StructType([*schema, *DECISION_SCHEMA])
        )
        self.receipts = Table(spark, f"{folder}/receipts", RECEIPT_SCHEMA)
        self._recorded = f"{folder}/recorded"

    def is_filled(self) -> bool:
        """Return whether this run's requests have already been written."""
        return self.requests.version() > 0

    def fill(self, requests: DataFrame, delivery_log: DataFrame | None = None) -> None:
        """Write the run's requests idempotently, adding `earlier_attempts` from `delivery_log` and an `action`.

        The action is 'skip' if an earlier attempt created the contact, and 'send' otherwise.
        """
        self.requests.append_once(_with_action(requests, delivery_log), "requests")

    def pending(self) -> DataFrame:
        """Return the requests marked 'send' that have no receipt yet."""
        to_send = self.requests.read().filter(F.col("action") == "send")
        return to_send.join(
            self.receipts.read().select("request_key"), "request_key", "left_anti"
        )

    def deliver(
        self,
        sender: Sender,
        *,
        connections: int | None = None,
        waves: int | None = None,
        on_wave: Callable[[int], None] | None = None,
    ) -> int:
        """Send pending requests from at most `connections` concurrent tasks and return the number sent.

        Requests are split into `waves` sequential batches, by default of about `REQUESTS_PER_WAVE` each.
        Each wave commits its receipts, so an interrupted run resends at most one wave. `on_wave` is called
        after each commit with the number of receipts written.
        """
        pending = self.pending()
        pending_count = pending.count()
        if not pending_count:
            return 0
        spark = pending.sparkSession
        waves = waves or math.ceil(pending_count / REQUESTS_PER_WAVE)
        connections = connections or spark.sparkContext.defaultParallelism
        with temporary_pins():
            if waves > 1:
                # Materialize the requests by wave so the anti-join runs once and each wave reads only its own files.
                # The partition count is a multiple of `waves`, so no file spans two waves.
                key_hash = F.xxhash64("request_key")
                num_partitions = waves * math.ceil(
                    pending_count / waves / REQUESTS_PER_FILE
                )
                partitioned = pending.repartitionById(
                    num_partitions, F.pmod(key_hash, num_partitions).cast("int")
                )
                pending = pin(partitioned.withColumn("_wave", F.pmod(key_hash, waves)))
            for wave in range(waves):
                wave_requests = (
                    pending.filter(F.col("_wave") == wave).drop("_wave")
                    if waves > 1
                    else pending
                )
                receipts = send_requests(
                    wave_requests.repartition(connections, "request_key"), sender
                )
                rows_written = self.receipts.append(
                    receipts, f"wave-{uuid.uuid4().hex}"
                )
                if on_wave:
                    on_wave(rows_written)
        return pending_count

    def outcomes(self) -> DataFrame:
        """Join each sent request to its receipt. Evaluating the result does not send anything."""
        return self.requests.read().join(
            self.receipts.read().drop("profile_link"), "request_key"
        )

    def record_in(self, delivery_log: SharedTable) -> None:
        """Idempotently append each committed wave's receipts to the delivery log that later syncs check.

        Calling this after every wave prevents duplicate leads even if the run is never resumed.
        """
        spark = self.receipts.spark
        recorded_waves = files.find_subdirs_with_file(spark, self._recorded, "_SUCCESS")
        for wave in self.receipts.labels():
            if wave not in recorded_waves:
                attempts = self.receipts.read_label(wave).withColumn(
                    "attempt_id", F.xxhash64("request_key", "sent_at")
                )
                delivery_log.append(
                    attempts.join(
                        delivery_log.read_label(wave), "attempt_id", "left_anti"
                    ),
                    wave,
                )
                files.write_bytes(spark, f"{self._recorded}/{wave}/_SUCCESS", b"")


def _with_action(requests: DataFrame, delivery_log: DataFrame | None) -> DataFrame:
    if delivery_log is None:
        return requests.withColumns(
            {"earlier_attempts": F.lit(0), "action": F.lit("send")}
        )
    attempt_summary = delivery_log.groupBy("profile_link").agg(
        F.count_distinct("attempt_id").alias("earlier_attempts"),
        F.when(F.bool_or(F.col("status") == HTTP_CREATED), "skip").alias("action"),
    )
    return requests.join(attempt_summary, "profile_link", "left").fillna(
        {"earlier_attempts": 0, "action": "send"}
    )

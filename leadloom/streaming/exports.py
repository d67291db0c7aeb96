"""Streaming jobs that process the weekly exports. Exports are expected to arrive in date order."""

import datetime
import logging
import urllib.parse
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    DateType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from leadloom import schemas
from leadloom.functions.times import days
from leadloom.jobs.ingest import (
    Batch,
    IngestOptions,
    ingest_csv,
    load_table,
    loaded_rows,
)
from leadloom.leads.entities import get_referenced_posts
from leadloom.scratch import pin
from leadloom.session import set_defaults, map_concurrently
from leadloom.sources import files
from leadloom.sources.tables import Table
from leadloom.sources.warehouse import TABLE_KEYS, Warehouse
from leadloom.streaming.job import StreamJob

log = logging.getLogger(__name__)

_EXPORT_LABEL, _FILES_LABEL = "export-", "files-"

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class ScheduledIngest(StreamJob):
    """Ingests each export as a separate batch, against the warehouse state produced by earlier exports."""

    INPUT = schemas.select_fields(
        schemas.ENGAGEMENTS, "row_seq", "export_date", *schemas.EXPORT_COLUMNS
    )

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        folder: str,
        post_links: DataFrame,
        warehouse: Warehouse,
        options: IngestOptions = IngestOptions(),
    ):
        super().__init__(spark, input_path, folder)
        self.post_links = post_links
        self.warehouse = warehouse
        self.options = options
        self.loaded: dict[tuple[datetime.date, str], int] = {}
        """Number of rows loaded by this instance, per export date and table."""

    def stream(self) -> DataFrame:
        """Stream the export date and file path of each new row. The batch reader loads the other columns.

        Predicate pushdown and column pruning do not reach a micro-batch's scan, so every step of every export
        would otherwise decode the whole backlog.
        """
        _limit_listing_parallelism(self.spark)
        return (
            super()
            .stream()
            .select("export_date", F.col("_metadata.file_path").alias("file"))
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        files_by_date: dict[datetime.date, set[str]] = {}
        for export_date, file_uri in batch_df.distinct().collect():
            files_by_date.setdefault(export_date, set()).add(file_uri)
        if not files_by_date:
            return
        export_dates = sorted(files_by_date)
        # Each export joins the post links sheet twice, so filter it to the referenced posts once up front.
        referenced_posts_df = pin(
            get_referenced_posts(
                self._rows_in(set.union(*files_by_date.values())), self.post_links
            )
        )

        def prepare_batch(export_date: datetime.date) -> Batch:
            return Batch.of(
                self._rows_in(files_by_date[export_date]).filter(
                    F.col("export_date") == export_date
                ),
                referenced_posts_df,
                self.warehouse,
            )

        exports = dict(
            zip(export_dates, map_concurrently(self.spark, prepare_batch, export_dates))
        )

        # A table's new rows do not depend on the other tables, so all three can be loaded concurrently.
        def load_exports(target: str) -> None:
            for export_date, export in exports.items():
                options = replace(
                    self.options, batch_id=f"{_EXPORT_LABEL}{export_date}"
                )
                self.loaded[export_date, target] = load_table(
                    target, export, self.warehouse, options
                )

        map_concurrently(self.spark, load_exports, TABLE_KEYS)
        for export_date in export_dates:
            log.info(
                "Export of %s: %s",
                export_date,
                {target: self.loaded[export_date, target] for target in TABLE_KEYS},
            )

    def read(self) -> DataFrame:
        """Return all warehouse rows added by exports, with `export_date` and `target` as the first columns."""
        loaded_df = loaded_rows(self.warehouse).filter(
            F.col("batch_id").startswith(_EXPORT_LABEL)
        )
        export_date = F.substr("batch_id", F.lit(len(_EXPORT_LABEL) + 1)).cast("date")
        return loaded_df.withColumn("batch_id", export_date).withColumnRenamed(
            "batch_id", "export_date"
        )

    def _rows_in(self, uris: Iterable[str]) -> DataFrame:
        paths = sorted(
            files.without_patterns(urllib.parse.unquote(uri)) for uri in uris
        )
        return self.spark.read.schema(self.INPUT).parquet(
            *paths, recursiveFileLookup=True
        )


class CsvIngest(StreamJob):
    """Ingests all CSV exports that arrived since the last run as one batch, using the current post links sheet."""

    INPUT = schemas.build_schema(
        "path",
        ("modificationTime", TimestampType()),
        ("length", LongType()),
        ("content", BinaryType()),
    )

    def __init__(
        self,
        spark: SparkSession,
        input_path: str,
        folder: str,
        sheet_path: str,
        warehouse: Warehouse,
        options: IngestOptions = IngestOptions(),
        sheet_line_end: str | None = None,
    ):
        super().__init__(spark, input_path, folder)
        self.sheet_path = sheet_path
        self.sheet_line_end = sheet_line_end
        self.warehouse = warehouse
        self.options = options
        self.loaded: dict[str, dict[str, int]] = {}
        """Number of rows loaded by this instance, per `batch_id` and table."""

    def stream(self) -> DataFrame:
        """Stream the paths of new files. Their content is loaded by the batch reader, which can split large files."""
        _limit_listing_parallelism(self.spark)
        files_df = self.spark.readStream.load(
            self.inbox, "binaryFile", self.INPUT, recursiveFileLookup=True
        )
        return files_df.select(
            "_metadata.file_path", "_metadata.file_modification_time"
        ).toDF("file", "modified")

    def apply(self, batch_df: DataFrame, label: str) -> None:
        options = replace(self.options, batch_id=f"{_FILES_LABEL}{label}")
        self.loaded[options.batch_id] = ingest_csv(
            self.spark,
            self.inbox,
            self.sheet_path,
            self.warehouse.path,
            options,
            self.sheet_line_end,
            pin(batch_df),
        )
        log.info("%s: %s", options.batch_id, self.loaded[options.batch_id])

    def read(self) -> DataFrame:
        """Return all warehouse rows added by file batches, with `batch_id` and `target` as the first columns."""
        return loaded_rows(self.warehouse).filter(
            F.col("batch_id").startswith(_FILES_LABEL)
        )


class LateReactionRouter(StreamJob):
    """Routes each reaction to the `on_time` table, or to `late` if it predates its export's reporting cutoff.

    An export's cutoff is the latest `scraped_at` across all earlier exports minus `grace_days`.
    """

    INPUT = schemas.ENGAGEMENTS
    _ROUTED = StructType([*INPUT, StructField("cutoff", TimestampNTZType())])
    _NEWEST = schemas.build_schema(
        ("export_date", DateType()), ("newest", TimestampNTZType())
    )

    def __init__(
        self, spark: SparkSession, input_path: str, folder: str, grace_days: int = 3
    ):
        super().__init__(spark, input_path, folder)
        self.grace_days = grace_days
        self.late = Table(spark, f"{folder}/late", self._ROUTED)
        self.on_time = Table(spark, f"{folder}/on_time", self._ROUTED)
        self._newest = Table(spark, f"{folder}/newest", self._NEWEST)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        batch_max_times_df = pin(
            batch_df.groupBy("export_date").agg(F.max("scraped_at").alias("newest"))
        )
        max_times_df = (
            self._newest.read()
            .unionByName(batch_max_times_df)
            .groupBy("export_date")
            .agg(F.max("newest").alias("newest"))
        )
        # There is only one row per export date, so the unpartitioned window and the broadcast stay small.
        prior_exports_window = Window.orderBy("export_date").rowsBetween(
            Window.unboundedPreceding, -1
        )
        cutoffs_df = max_times_df.select(
            "export_date",
            (F.max("newest").over(prior_exports_window) - days(self.grace_days)).alias(
                "cutoff"
            ),
        )
        with_cutoff_df = batch_df.join(F.broadcast(pin(cutoffs_df)), "export_date")
        is_late = F.coalesce(F.col("scraped_at") < F.col("cutoff"), F.lit(False))
        writes = {
            self.late: with_cutoff_df.filter(is_late),
            self.on_time: with_cutoff_df.filter(~is_late),
            self._newest: batch_max_times_df,
        }
        map_concurrently(
            self.spark, lambda table: table.append_once(writes[table], label), writes
        )

    def read(self) -> DataFrame:
        """Return the late reactions, each with the cutoff it missed."""
        return self.late.read().select(
            "row_seq", "export_date", "post_url", "scraped_at", "cutoff"
        )


def _limit_listing_parallelism(spark: SparkSession) -> None:
    """Cap the number of file listing tasks. By default, Spark launches one task per new file."""
    set_defaults(
        spark, {LISTING_TASKS_SETTING: str(4 * spark.sparkContext.defaultParallelism)}
    )

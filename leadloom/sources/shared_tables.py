"""Parquet directories and session catalog tables that other tools can read and append to.

Appends add plain files and preserve the table's partitioning. A labelled append includes the label in its file names,
so a retried batch can find what it already wrote. An overwrite is first staged in full next to the table, which is
unchanged if staging fails. Once staging completes, the overwrite is committed: an interrupted copy into the table is
recovered by the next job that opens it. No other tool may write during an overwrite.
"""

import re
import urllib.parse
from abc import ABC, abstractmethod

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom import schemas
from leadloom.scratch import checkpoint_and_count, release_checkpoints
from leadloom.sources import files
from leadloom.sources.tables import LABEL_PATTERN, validate_label

_FILE_NAME_OPTION = "mapreduce.output.basename"
_LABELLED_FILE_PATTERN = re.compile(rf"^part\.({LABEL_PATTERN})\.")


class SharedTable(ABC):
    """A table with at least the columns of a declared schema. A missing table reads as empty."""

    def __init__(
        self, spark: SparkSession, name: str, schema: StructType, staging_dir: str
    ):
        self.spark = spark
        self.name = name
        self.schema = schema
        self._replacement = staging_dir
        self._has_its_columns = False

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists."""

    def read(self) -> DataFrame:
        """Read the declared columns of all rows, including those written by other tools."""
        df = self._open()
        return (
            schemas.create_empty_df(self.spark, self.schema)
            if df is None
            else schemas.conform_to_schema(df, self.schema)
        )

    def read_labelled(self) -> DataFrame:
        """Read the rows of all labelled appends since the last overwrite, with a `label` column."""
        df = self._open()
        if df is None:
            return schemas.create_empty_df(self.spark, self.schema).withColumn(
                "label", F.lit("")
            )
        label = F.regexp_extract(
            df.metadataColumn("_metadata")["file_name"],
            _LABELLED_FILE_PATTERN.pattern,
            1,
        )
        return df.select(*self.schema.names, label.alias("label")).filter(
            F.col("label") != ""
        )

    def read_label(self, label: str) -> DataFrame:
        """Read the rows appended under `label` without scanning other files."""
        return self.read_labelled().filter(F.col("label") == label).drop("label")

    def append(self, df: DataFrame, label: str = "") -> int:
        """Append `df`, creating the table if needed, and return the number of rows written."""
        self._finish_replacement()
        return self._add(
            schemas.conform_to_schema(df, self.schema),
            f"part.{validate_label(label)}." if label else "part",
        )

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with `df`, which may be derived from it, and return the number of rows written."""
        self._finish_replacement()
        if undeclared := set(self._stored_columns()) - set(self.schema.names):
            raise ValueError(
                f"Replacing {self.name} would lose its columns {', '.join(sorted(undeclared))}"
            )
        observation = Observation()
        observed_df = schemas.conform_to_schema(df, self.schema).observe(
            observation, F.count("*").alias("rows")
        )
        observed_df.write.parquet(self._replacement, "overwrite")
        files.write_bytes(self.spark, f"{self._replacement}/_COMPLETE", b"")
        self._finish_replacement()
        files.delete_working_dir(self.spark, self._replacement)
        return observation.get["rows"]

    def _open(self) -> DataFrame | None:
        self._finish_replacement()
        if not self._has_its_columns:
            columns = self._stored_columns()
            if not columns:
                return None
            # With an explicit schema, a missing key column would read as nulls and every row would look new.
            schemas.require_column_names(columns, self.schema.names, self.name)
            self._has_its_columns = True
        return self._scan()

    def _finish_replacement(self) -> None:
        complete_marker, copied_marker = (
            f"{self._replacement}/{marker}" for marker in ("_COMPLETE", "_COPIED")
        )
        if files.exists(self.spark, complete_marker) and not files.exists(
            self.spark, copied_marker
        ):
            self._replace(
                self.spark.read.schema(self.schema).parquet(
                    files.without_patterns(self._replacement)
                )
            )
            files.write_bytes(self.spark, copied_marker, b"")

    @abstractmethod
    def _stored_columns(self) -> list[str]:
        """Return all stored column names, or an empty list if the table does not exist."""

    @abstractmethod
    def _scan(self) -> DataFrame:
        """Return a DataFrame over the underlying table."""

    @abstractmethod
    def _add(self, df: DataFrame, file_prefix: str) -> int:
        """Append `df` and return the number of rows written."""

    @abstractmethod
    def _replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must not depend on it."""


class FolderTable(SharedTable):
    """A table stored as a directory of Parquet files, optionally partitioned."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.path = path.rstrip("/")
        super().__init__(spark, self.path, schema, f"{self.path}.replacement")

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def _stored_columns(self) -> list[str]:
        try:
            return (
                self.spark.read.parquet(files.without_patterns(self.path)).columns
                if self.exists()
                else []
            )
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                return []
            raise

    def _scan(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            files.without_patterns(self.path)
        )

    def _add(self, df: DataFrame, file_prefix: str) -> int:
        partition_cols = files.get_partition_columns(self.spark, self.path)
        observation = Observation()
        missing_partition_cols = {
            name: F.lit(None).cast("string")
            for name in partition_cols
            if name not in df.columns
        }
        observed_df = df.withColumns(missing_partition_cols).observe(
            observation, F.count("*").alias("rows")
        )
        observed_df.write.option(_FILE_NAME_OPTION, file_prefix).parquet(
            self.path, "append", partition_cols
        )
        return observation.get["rows"]

    def _replace(self, df: DataFrame) -> None:
        # Record the partition layout first: an interrupted copy leaves no directories to infer it from.
        layout_dir = f"{self._replacement}/_partitioning"
        partition_cols = files.get_partition_columns(
            self.spark, layout_dir
        ) or files.get_partition_columns(self.spark, self.path)
        files.make_dirs(
            self.spark,
            "/".join([layout_dir, *(f"{name}=any" for name in partition_cols)]),
        )
        df.write.option("partitionOverwriteMode", "static").parquet(
            self.path, "overwrite", partition_cols
        )


class CatalogTable(SharedTable):
    """A table in a namespace of the session catalog. Labels require a file-based table."""

    def __init__(
        self, spark: SparkSession, namespace: str, table: str, schema: StructType
    ):
        location = urllib.parse.unquote(
            spark.catalog.getDatabase(namespace).locationUri
        )
        super().__init__(
            spark, f"{namespace}.{table}", schema, f"{location}/{table}.replacement"
        )

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def _stored_columns(self) -> list[str]:
        return self.spark.table(self.name).columns if self.exists() else []

    def _scan(self) -> DataFrame:
        # Refresh the session's cached file listing to pick up files added by other tools.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _add(self, df: DataFrame, file_prefix: str) -> int:
        df, count = checkpoint_and_count(df)
        self._insert(df, "INTO", file_prefix)
        release_checkpoints(df)
        return count

    def _replace(self, df: DataFrame) -> None:
        self._insert(df, "OVERWRITE", "part")

    def _insert(self, df: DataFrame, mode: str, file_prefix: str) -> None:
        if not self.exists():
            self.spark.catalog.createTable(
                self.name, source="parquet", schema=self.schema
            )
        options = f"WITH ('{_FILE_NAME_OPTION}' = '{file_prefix}', 'partitionOverwriteMode' = 'static')"
        df.sparkSession.sql(
            f"INSERT {mode} {self.name} {options} BY NAME SELECT * FROM {{rows}}",
            rows=df,
        )

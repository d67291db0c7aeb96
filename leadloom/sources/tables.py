"""Job-internal tables with atomic writes, used for data such as streaming state.

Each write goes to a new subdirectory, `000007.append.LABEL.ATTEMPT`, and is committed once Spark writes its
`_SUCCESS` marker. Readers load the last committed overwrite and all later appends, so partial writes are never
visible and a retried batch can be detected by its label. See `shared_tables` for tables used by other tools.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from leadloom import schemas
from leadloom.operators.sizing import with_join_hint
from leadloom.sources import files

LABEL_PATTERN = r"[A-Za-z0-9_-]*"
_COMMIT_DIR_PATTERN = re.compile(
    rf"(\d+)\.(append|overwrite)\.({LABEL_PATTERN})\.[0-9a-f]{{8}}"
)


class _Commit(NamedTuple):
    number: int
    mode: str
    label: str
    path: str


def validate_label(label: str) -> str:
    """Return the label, or raise `ValueError` if it is not safe to use in a file name."""
    if not re.fullmatch(LABEL_PATTERN, label):
        raise ValueError(
            f"A label may hold letters, digits, '_' and '-', not {label!r}"
        )
    return label


class Table:
    """A Parquet table with a declared schema. A missing directory reads as an empty table.

    `zone` is an optional clustering column: a non-null, low-cardinality time or number, such as a day or a bucket.
    Files are sorted by it, so `read_zones` can use Parquet statistics to skip row groups and pages with other values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        zone: str | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.zone = zone

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._load(self.current_paths())

    def read_zones(self, zones_df: DataFrame) -> DataFrame:
        """Read the rows whose `zone` value appears in `zones_df`."""
        paths = self.current_paths()
        zones = (
            zones_df.select(F.col(self.zone).cast("string")).distinct().collect()
            if paths
            else []
        )
        zone_type = self.schema[self.zone].dataType.simpleString()
        values = ", ".join(f"CAST('{zone}' AS {zone_type})" for (zone,) in zones)
        return self._load(paths).filter(
            f"{self.zone} IN ({values})" if zones else "false"
        )

    def read_label(self, label: str) -> DataFrame:
        """Read the rows committed under `label`."""
        return self._load(
            [commit.path for commit in self._writes() if commit.label == label]
        )

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return list(
            dict.fromkeys(commit.label for commit in self._writes() if commit.label)
        )

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self._writes()), default=0)

    def current_paths(self) -> list[str]:
        """Return the directories that make up the current snapshot, oldest first."""
        commits = self._writes()
        base_version = max(
            (commit.number for commit in commits if commit.mode == "overwrite"),
            default=0,
        )
        return [commit.path for commit in commits if commit.number >= base_version]

    def append(self, df: DataFrame, label: str = "") -> int:
        """Append `df` and return the number of rows written."""
        return self._write(df, "append", label)

    def append_once(self, df: DataFrame, label: str) -> int:
        """Append `df` unless `label` is already committed, and return the number of rows written."""
        return 0 if label in self.labels() else self.append(df, label)

    def overwrite(self, df: DataFrame, label: str = "") -> int:
        """Overwrite the table with `df` and return the row count. Readers see the old rows until it commits."""
        return self._write(df, "overwrite", label)

    def _writes(self) -> list[_Commit]:
        matches = filter(
            None,
            map(
                _COMMIT_DIR_PATTERN.fullmatch,
                files.find_subdirs_with_file(self.spark, self.path, "_SUCCESS"),
            ),
        )
        return sorted(
            _Commit(int(match[1]), match[2], match[3], f"{self.path}/{match[0]}")
            for match in matches
        )

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return schemas.create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *map(files.without_patterns, paths)
        )

    def _write(self, df: DataFrame, mode: str, label: str) -> int:
        commit_path = f"{self.path}/{self.version() + 1:06d}.{mode}.{validate_label(label)}.{uuid.uuid4().hex[:8]}"
        conformed_df = schemas.conform_to_schema(df, self.schema)
        observation = Observation()
        clustered_df = (
            conformed_df.sortWithinPartitions(self.zone) if self.zone else conformed_df
        )
        observed_df = clustered_df.observe(observation, F.count("*").alias("rows"))
        observed_df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(commit_path)
        return observation.get["rows"]


class KeyedTable:
    """A merge-on-read table where an upsert replaces all existing rows for its keys.

    An upsert writes only the changed rows. The table is compacted once it has `FOLD_AFTER` commits and the deltas
    total at least half the size of the base commit, which keeps compaction cost proportional to the changes.
    The latest upsert wins, unless `order_by` names columns that take precedence. `zone` must be one of the `keys`.
    """

    FOLD_AFTER = 16

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
        zone: str | None = None,
    ):
        self.schema = schema
        self.keys = list(keys)
        self._precedence = [F.desc(name) for name in (*order_by, "_upsert")]
        self._changes = Table(
            spark, path, StructType([*schema, StructField("_upsert", LongType())]), zone
        )

    def read(self) -> DataFrame:
        """Read the current rows for every key."""
        return self._resolve(self._changes.read()).drop("_upsert")

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the given keys, scanning only their zones. `keys_df` should have few duplicates."""
        changes_df = (
            self._changes.read_zones(keys_df)
            if self._changes.zone
            else self._changes.read()
        )
        hinted_keys_df = with_join_hint(keys_df.select(self.keys))
        return self._resolve(
            changes_df.join(hinted_keys_df, self.keys, "left_semi")
        ).select(self.schema.names)

    def labels(self) -> list[str]:
        """Return the labels of all committed upserts, oldest first."""
        return self._changes.labels()

    def upsert(self, df: DataFrame, label: str = "") -> None:
        """Insert or replace the rows for each key in `df`."""
        versioned_df = df.select(
            *self.schema.names, F.lit(self._changes.version() + 1).alias("_upsert")
        )
        if self._is_worth_folding():
            self._changes.overwrite(
                self._resolve(self._changes.read().unionByName(versioned_df)), label
            )
        else:
            self._changes.append(versioned_df, label)

    def upsert_once(self, df: DataFrame, label: str) -> None:
        """Upsert `df` unless `label` is already committed."""
        if label not in self.labels():
            self.upsert(df, label)

    def _is_worth_folding(self) -> bool:
        paths = self._changes.current_paths()
        if len(paths) < self.FOLD_AFTER:
            return False
        base_size, *delta_sizes = (
            files.get_size_bytes(self._changes.spark, path) for path in paths
        )
        return 2 * sum(delta_sizes) >= base_size

    def _resolve(self, changes_df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(*self._precedence)
        )
        return (
            changes_df.withColumn("_age", version_rank)
            .filter(F.col("_age") == 1)
            .drop("_age")
        )

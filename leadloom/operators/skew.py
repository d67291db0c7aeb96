"""Detection of hot keys, which have too many rows for one task.

A slice is one task's share of a key's rows. Detection only affects partitioning: the operators that use it
process every row and return the same result whether or not a key is classified as hot.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.hashing import KEY_HASH, with_key_hash
from leadloom.operators.sizing import estimate_size_bytes
from leadloom.scratch import pin, checkpoint_and_count

ROWS_PER_SLICE_SETTING = "spark.leadloom.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 125_000
SLICES = "_slices"

# Bounds the hot key broadcast. Any further key has under 0.001% of the rows and is treated as non-hot.
MAX_HOT_KEYS = 100_000
# A key that just fills a slice yields this many sampled rows, so its size estimate is accurate to about 10%.
SAMPLES_PER_SLICE = 100
# Approximate minimum size of a row with a key, even when compressed.
MIN_ROW_BYTES = 10


@dataclass(frozen=True)
class HotKeys:
    """The hot values of the columns `keys`."""

    keys: Sequence[str]
    slices: DataFrame
    """`KEY_HASH` and `SLICES`, at most `MAX_HOT_KEYS` rows. Keys whose hashes collide are treated alike."""

    def with_slices(self, df: DataFrame) -> DataFrame:
        """Add `SLICES`, the number of tasks to split the row's key across."""
        return self._look_up(df, "left").fillna(1, [SLICES])

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows with non-hot keys and rows with hot keys."""
        return self._look_up(df, "left_anti"), self._look_up(df, "left_semi")

    def _look_up(self, df: DataFrame, how: str) -> DataFrame:
        return (
            with_key_hash(df, self.keys)
            .join(F.broadcast(self.slices), KEY_HASH, how)
            .drop(KEY_HASH)
        )


def get_rows_per_slice(df: DataFrame) -> int:
    """Return the target number of rows per task for a single key."""
    return int(
        df.sparkSession.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE))
    )


def may_have_hot_keys(df: DataFrame) -> bool:
    """Return whether `df` could exceed one slice. This does not trigger a Spark job."""
    return estimate_size_bytes(df) > MIN_ROW_BYTES * get_rows_per_slice(df)


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the keys that exceed one slice, or None if there are none. This scans the key columns."""
    if not may_have_hot_keys(df):
        return None
    rows_per_slice = get_rows_per_slice(df)
    samples_per_slice = min(SAMPLES_PER_SLICE, rows_per_slice)
    key_counts = (
        with_key_hash(
            df.select(*keys).sample(samples_per_slice / rows_per_slice, seed=1), keys
        )
        .groupBy(KEY_HASH)
        .count()
    )
    top_keys = (
        key_counts.filter(F.col("count") > samples_per_slice)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    # A few slices per shuffle partition balance the load. More would only replicate the other join side further.
    max_slices = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_slices = F.least(
        F.ceil(F.col("count") / samples_per_slice), F.lit(max_slices)
    ).cast("int")
    slices, hot_key_count = checkpoint_and_count(
        top_keys.select(KEY_HASH, num_slices.alias(SLICES))
    )
    return HotKeys(keys, slices) if hot_key_count else None


def separate_hot_keys(
    df: DataFrame, keys: Sequence[str], drawn_from: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into rows with non-hot keys and rows with hot keys (None if there are none).

    Detecting hot keys would compute `df` twice, so it is checkpointed first. To avoid that when no key is hot,
    pass a source table that is cheap to scan as `drawn_from`. That may be `df` itself.
    """
    if drawn_from is None:
        df, is_large = checkpoint_if_large(df)
        hot_keys = find_hot_keys(df, keys) if is_large else None
        return hot_keys.split(df) if hot_keys else (df, None)
    hot_keys = find_hot_keys(drawn_from.select(*keys), keys)
    return (
        hot_keys.split(df if df is drawn_from else pin(df)) if hot_keys else (df, None)
    )


def checkpoint_if_large(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return `df` and whether it exceeds one slice. If it might, it is checkpointed and counted."""
    if not may_have_hot_keys(df):
        return df, False
    df, row_count = checkpoint_and_count(df)
    return df, row_count > get_rows_per_slice(df)

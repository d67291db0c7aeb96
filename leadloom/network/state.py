"""Incremental node state for iterative graph algorithms. Cost per iteration scales with the number of changes."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.scratch import checkpoint_and_count, release_checkpoints


class MinValueState:
    """A monotonically decreasing value per node `id`, so the current value is the minimum of all values written.

    Each iteration appends a delta of changed nodes. Every `FOLD_AFTER` iterations the deltas are compacted, together
    with the base table once they have at least as many rows, and the replaced checkpoints are released.
    """

    FOLD_AFTER = 6

    def __init__(self, column: str, first: DataFrame, count: int):
        """Take ownership of the initial state `first`, a checkpointed DataFrame of `count` rows."""
        self.column = column
        self._tables = [(first, count)]

    def read(self, nodes: DataFrame | None = None) -> DataFrame:
        """Return `id` and the current value for the checkpointed `nodes`, or for all nodes if omitted.

        A small `nodes` DataFrame filters the scan without a shuffle.
        """
        versions = self._union(self._tables)
        return self._least(
            versions if nodes is None else versions.join(nodes, "id", "left_semi")
        )

    def lower(self, changes: DataFrame, count: int) -> None:
        """Append and take ownership of a checkpointed delta of `count` rows. It stays readable until the next call."""
        if len(self._tables) > self.FOLD_AFTER:
            (_, base_size), *deltas = self._tables
            start = int(sum(size for _, size in deltas) < base_size)
            to_compact = self._tables[start:]
            self._tables[start:] = [
                checkpoint_and_count(self._least(self._union(to_compact)))
            ]
            release_checkpoints(*(table for table, _ in to_compact))
        self._tables.append((changes, count))

    def _union(self, tables: list[tuple[DataFrame, int]]) -> DataFrame:
        return reduce(
            DataFrame.union, (table.select("id", self.column) for table, _ in tables)
        )

    def _least(self, versions: DataFrame) -> DataFrame:
        return versions.groupBy("id").agg(F.min(self.column).alias(self.column))

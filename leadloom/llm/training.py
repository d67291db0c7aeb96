"""Shared training utilities for the classifiers: bounded sampling and an optimizer."""

import pickle
from collections.abc import Callable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.llm.texts import prepare_workers
from leadloom.scratch import pin

Model = TypeVar("Model")


def deterministic_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a uniform value in [0, 1) that is stable across reruns and task retries."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(1 << 53)


def sample_by_key_hash(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample about `max_rows` rows, never more, by hashing `key`. Inputs within the limit are returned in full."""
    sample_value = deterministic_uniform(F.lit("sample"), key)
    # Filter first to keep the sort small regardless of the number of partitions.
    return (
        df.filter(sample_value < 1.1 * max_rows / max(df.count(), 1))
        .orderBy(sample_value)
        .limit(max_rows)
    )


def join_sample_text(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """Add `text` and the other `docs` columns to a `sample_by_key_hash` result, broadcasting it to avoid a shuffle."""
    return docs.join(F.broadcast(sample), "doc_id")


def limit_by_bytes(sample: DataFrame, max_bytes: int) -> DataFrame:
    """Take distinct rows of a bounded sample in deterministic hash order, up to `max_bytes` of untruncated text."""
    sort_keys = [F.xxhash64(F.lit("order"), "doc_id"), F.xxhash64("text")]
    text_bytes = F.coalesce(F.octet_length("text"), F.lit(0))
    eligible = pin(sample.filter(text_bytes <= max_bytes))
    cumulative_window = Window.orderBy(*sort_keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    with_running_total = (
        eligible.coalesce(1)
        .distinct()
        .withColumn("bytes", F.sum(text_bytes).over(cumulative_window))
    )
    return (
        with_running_total.filter(F.col("bytes") <= max_bytes)
        .drop("bytes")
        .fillna("", ["text"])
    )


def fit_in_single_task(
    sample: DataFrame, fit_fn: Callable[[pa.Table], Model]
) -> Model | None:
    """Run `fit_fn` on a bounded sample in one task and collect only the model. Return None for an empty sample."""
    prepare_workers(sample.sparkSession)

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if buffered_batches := list(batches):
            yield pa.record_batch(
                {
                    "model": [
                        pickle.dumps(fit_fn(pa.Table.from_batches(buffered_batches)))
                    ]
                }
            )
        # The Python worker is reused, and Arrow would otherwise retain the memory of the sample and its copies.
        buffered_batches.clear()
        pa.default_memory_pool().release_unused()

    model_rows = sample.coalesce(1).mapInArrow(fit_partition, "model binary").collect()
    return pickle.loads(model_rows[0].model) if model_rows else None


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the given parameter arrays in place."""

    def __init__(self, parameters: Sequence[np.ndarray], rate: float):
        self.parameters = parameters
        self.rate = rate
        self.steps = 0
        self.means = [np.zeros_like(parameter) for parameter in parameters]
        self.squares = [np.zeros_like(parameter) for parameter in parameters]

    def step(self, gradients: Sequence[np.ndarray]) -> None:
        """Perform one optimization step, given a gradient for each parameter."""
        self.steps += 1
        step_size = self.rate * (1 - 0.999**self.steps) ** 0.5 / (1 - 0.9**self.steps)
        for parameter, first_moment, second_moment, gradient in zip(
            self.parameters, self.means, self.squares, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

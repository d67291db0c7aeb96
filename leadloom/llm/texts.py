"""Utilities for processing texts as Arrow and NumPy arrays inside Spark tasks.

Texts are processed in chunks of about 1 MB and are never split, so a task's memory usage scales with its longest text
rather than its partition size.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.session import set_defaults
from leadloom.shipping import ship_library

# Word delimiters. Every other character is part of a word.
WHITESPACE = " \t\n\x0b\x0c\r"

CHUNK_BYTES = 1 << 20
# Per-row overhead, since even an empty text needs memory for its results.
BYTES_PER_ROW = 256


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to executors and cap Arrow batches at a few chunks, unless the session sets its own limit.

    Spark's default batch size assumes short rows. With full texts, the off-heap buffers take hundreds of megabytes.
    """
    ship_library(spark)
    set_defaults(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(6 * CHUNK_BYTES)}
    )


def apply_text_udf(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Return a column that applies `func` to chunks of `text` in an Arrow UDF, treating nulls as empty strings.

    `func` is broadcast, so any model it is bound to must be of bounded size.
    """
    prepare_workers(docs.sparkSession)
    broadcast_func = docs.sparkSession.sparkContext.broadcast(func)

    @F.arrow_udf(return_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(chunk) for chunk in iter_chunks(texts)]
        )

    return text_udf(F.make_valid_utf8("text"))


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `CHUNK_BYTES`, replacing nulls with empty strings."""
    texts = pc.fill_null(texts, "") if texts.null_count else texts
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + BYTES_PER_ROW
    )
    boundaries = np.flatnonzero(np.diff(cumulative_bytes // CHUNK_BYTES)) + 1
    for start, stop in pairwise([0, *boundaries, len(texts)]):
        yield texts.slice(start, stop - start)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts. Text `i` is `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on `WHITESPACE`."""
        tokens = pc.ascii_split_whitespace(texts)
        is_word = pc.binary_length(tokens.values).to_numpy() > 0
        words = (
            tokens.values if is_word.all() else tokens.values.filter(is_word)
        ).dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The 64-bit hash of each word in the vocabulary."""
        return hash_strings(self.vocabulary)

    def padded(self, pad_width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return codes and offsets with `pad_width` copies of the padding code `len(vocabulary)` after each text."""
        offsets = sizes_to_offsets(self.counts + pad_width)
        codes = np.full(offsets[-1], len(self.vocabulary), np.int32)
        codes[
            np.arange(len(self.codes)) + pad_width * sizes_to_segment_ids(self.counts)
        ] = self.codes
        return codes, offsets


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function, a pseudorandom bijection on unsigned 64-bit integers."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values

"""Byte-level prediction by partial matching (PPM) with escape method C, exclusion and static counts.

A byte is encoded in the longest context in which it was observed. Each longer context in the model first adds an escape
cost and excludes the bytes it would have predicted. Since the counts never change, both effects are precomputed as a
single cost per context, and the code length is exact without an arithmetic coder.

An n-gram is a context and its next byte, packed into one big-endian integer. Dropping an n-gram's first byte gives its
parent in the context tree, and dropping its last byte gives its context.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from leadloom.llm.texts import sizes_to_offsets

# This byte never occurs in UTF-8, so it is safe to use as start-of-text padding.
START_PADDING = b"\xff"
MAX_ORDER = 6


@dataclass(frozen=True)
class Level:
    """The sorted contexts and n-grams of one model order, with their costs in bits."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


class ContextTree:
    """A static PPM model for one language."""

    def __init__(self, ngram_counts: Sequence[tuple[np.ndarray, np.ndarray]]):
        """Build from sorted n-grams and their counts for orders 0, 1, ... Every n-gram's parent must be present."""
        self.levels = []
        # Order -1, below the empty context, is uniform over all bytes and has no escape.
        parents = np.arange(256)
        parent_counts = np.ones(256)
        parent_totals = np.full(256, 256)
        for order, (ngrams, counts) in enumerate(ngram_counts):
            contexts, first_idx, context_idx, num_symbols = np.unique(
                ngrams >> 8, return_index=True, return_inverse=True, return_counts=True
            )
            totals = np.bincount(context_idx, counts) + num_symbols
            parent_idx = np.searchsorted(parents, ngrams & ((1 << 8 * order) - 1))
            not_excluded = (
                1
                - np.bincount(context_idx, parent_counts[parent_idx])
                / parent_totals[parent_idx[first_idx]]
            )
            escape_bits = np.log2(totals / num_symbols * not_excluded)
            self.levels.append(
                Level(
                    ngrams, np.log2(totals[context_idx] / counts), contexts, escape_bits
                )
            )
            parents = ngrams
            parent_counts = counts
            parent_totals = totals[context_idx]

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the code length, in bits, of each n-gram's last byte."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for order, level in reversed(list(enumerate(self.levels))):
            suffixes = ngrams[pending] & ((1 << 8 * (order + 1)) - 1)
            is_seen, positions = _search_sorted(level.grams, suffixes)
            bits[pending[is_seen]] += level.gram_bits[positions]
            pending = pending[~is_seen]
            has_context, positions = _search_sorted(
                level.contexts, suffixes[~is_seen] >> 8
            )
            bits[pending[has_context]] += level.escape_bits[positions]
        bits[pending] += 8
        return bits


def extract_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram ending at each byte of the texts, and each text's offset into that array."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    padding = START_PADDING * order
    stream = np.frombuffer(padding + padding.join(encoded), np.uint8)
    length = len(stream) - order
    ngrams = stream[:length].astype(np.uint32 if order < 4 else np.int64)
    for offset in range(1, order + 1):
        ngrams <<= 8
        ngrams |= stream[offset : offset + length]
    return ngrams[stream[order:] != START_PADDING[0]], sizes_to_offsets(
        [len(text) for text in encoded]
    )


def _search_sorted(
    sorted_keys: np.ndarray, queries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    positions = np.minimum(np.searchsorted(sorted_keys, queries), len(sorted_keys) - 1)
    found = sorted_keys[positions] == queries
    return found, positions[found]

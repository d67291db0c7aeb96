"""A convolutional text classifier (Kim, 2014) in NumPy: hashed embeddings, filters of several widths, max pooling.

A word's vector is the sum of the embeddings of the hashed word and its hashed stems, which lets the model
generalize to other inflections. Only buckets of the 64-bit hash space that recur in the training data are stored.
All others map to the zero vector, so long benign texts do not collide with an abusive word's bucket by chance.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from leadloom.llm.texts import (
    Words,
    iter_chunks,
    hash_strings,
    sizes_to_offsets,
    sizes_to_segment_ids,
)
from leadloom.llm.training import Adam, sigmoid

STEM_LENGTHS = (5, 7)
# Punctuation stripped from both ends of a word before hashing.
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~¡¿«»„“”‘’…"
MIN_TEXTS_PER_BUCKET = 3
BATCH_SIZE = 32


@dataclass(frozen=True)
class ConvNetConfig:
    """Architecture and training hyperparameters."""

    dimensions: int = 8
    widths: Sequence[int] = (1, 2, 3)
    filters: int = 8
    """The number of filters of each width."""
    buckets: int = 1 << 18
    """The maximum number of stored embeddings, which bounds the model size."""
    steps: int = 600
    """The number of minibatches."""


class ConvNet:
    """A convolutional binary text classifier that is trained on construction."""

    def __init__(
        self,
        texts: pa.Array,
        labels: np.ndarray,
        shape: ConvNetConfig = ConvNetConfig(),
    ):
        """`labels` is true for the positive texts. Both classes must be present and are weighted equally."""
        rng = np.random.default_rng(0)
        self.shape, self.span = shape, max(shape.widths)
        buckets, log_ratios = _compute_log_count_ratios(texts, labels, shape.buckets)
        self.buckets = pd.Index(buckets)

        # Max pooling backpropagates through one window per filter and text, too few to learn rare words from a random
        # initialization. So initialize the first embedding dimension with each bucket's log-count ratio, and each
        # filter to respond to that dimension (Li et al., 2017).
        self.embeddings = np.zeros((len(buckets) + 1, shape.dimensions), np.float32)
        self.embeddings[:-1] = log_ratios[:, None] * rng.normal(
            0, 0.3, (len(buckets), shape.dimensions)
        )
        self.embeddings[:-1, 0] = log_ratios
        widths = np.repeat(shape.widths, shape.filters)
        self.taps = (np.arange(self.span) < widths[:, None])[:, :, None]
        self.kernels = (
            rng.normal(0, 0.1, (len(widths), self.span, shape.dimensions)) * self.taps
        ).astype("float32")
        self.kernels[:, :, 0] += self.taps[:, :, 0] / widths[:, None]
        self.weights = np.full(len(widths), 1 / len(widths), np.float32)
        self.bias = np.full(1, -1, np.float32)
        self._train(texts, labels, rng)

    def margins(self, texts: pa.Array) -> np.ndarray:
        """Return the log odds for each full text. A text with no words scores the bias."""
        margins = []
        for chunk in iter_chunks(texts):
            embedding_ids, token_ids, offsets = self._encode(chunk)
            activations = self._convolve(
                self.embeddings[embedding_ids].sum(axis=0)[token_ids]
            )
            pooled = np.maximum.reduceat(activations, offsets[:-1], axis=1)
            margins.append(self.weights.astype(np.float64) @ pooled + self.bias)
        return np.concatenate(margins)

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct word's embedding indices, the padded token ids and the text offsets.

        Each text is followed by a full window of padding. Its activation is zero, so max pooling also acts as a ReLU.
        """
        words = Words.of(texts)
        embedding_ids = self.buckets.get_indexer(
            _hash_vocabulary(words.vocabulary).ravel()
        ).reshape(1 + len(STEM_LENGTHS), -1)
        return np.pad(
            embedding_ids.astype(np.int32), ((0, 0), (0, 1)), constant_values=-1
        ), *words.padded(2 * self.span - 1)

    def _convolve(self, vectors: np.ndarray) -> np.ndarray:
        """Compute every filter's activation for the window ending at each position."""
        activations = self.kernels[:, 0] @ vectors.T
        for lag in range(1, self.span):
            activations[:, lag:] += self.kernels[:, lag] @ vectors[:-lag].T
        return activations

    def _train(
        self, texts: pa.Array, labels: np.ndarray, rng: np.random.Generator
    ) -> None:
        encoded = []
        for chunk in iter_chunks(texts):
            embedding_ids, token_ids, offsets = self._encode(chunk)
            encoded += np.split(embedding_ids[:, token_ids], offsets[1:-1], axis=1)
        class_indices = [np.flatnonzero(labels), np.flatnonzero(~labels)]
        optimizer = Adam([self.kernels, self.weights, self.bias], rate=0.01)
        for _ in range(self.shape.steps):
            batch = np.concatenate(
                [rng.choice(indices, BATCH_SIZE // 2) for indices in class_indices]
            )
            dense_grads, embedding_ids, embedding_grads = self._gradients(
                [encoded[index] for index in batch], labels[batch]
            )
            optimizer.step(dense_grads)
            np.subtract.at(self.embeddings, embedding_ids, embedding_grads)
            self.embeddings[-1] = 0

    def _gradients(
        self, encoded: list[np.ndarray], labels: np.ndarray
    ) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
        """Return mean log loss gradients for kernels, weights and bias, then embedding indices and their gradients."""
        embedding_ids = np.concatenate(encoded, axis=1)
        offsets = sizes_to_offsets([text.shape[1] for text in encoded])
        vectors = self.embeddings[embedding_ids].sum(axis=0)
        activations = self._convolve(vectors)
        max_positions = np.stack(
            [
                start + activations[:, start:stop].argmax(axis=1)
                for start, stop in zip(offsets, offsets[1:])
            ]
        )
        pooled = activations[np.arange(len(self.weights)), max_positions]
        logit_grads = (sigmoid(pooled @ self.weights + self.bias) - labels) / len(
            labels
        )

        pooled_grads = (logit_grads[:, None] * self.weights)[:, :, None, None]
        windows = max_positions[:, :, None] - np.arange(self.span)
        kernel_grads = (pooled_grads * vectors[windows]).sum(axis=0) * self.taps
        return (
            [kernel_grads, logit_grads @ pooled, logit_grads.sum(keepdims=True)],
            embedding_ids[:, windows],
            pooled_grads * self.kernels,
        )


def _hash_vocabulary(vocabulary: pa.Array) -> np.ndarray:
    """Return one row of hash buckets for the full words and one for each stem length."""
    words = pc.utf8_trim(pc.utf8_lower(vocabulary), PUNCTUATION)
    stem_hashes = [
        hash_strings(pc.utf8_slice_codeunits(words, 0, length)) + np.uint64(length)
        for length in STEM_LENGTHS
    ]
    return np.stack([hash_strings(words), *stem_hashes])


def _compute_log_count_ratios(
    texts: pa.Array, labels: np.ndarray, max_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the `max_buckets` most frequent buckets and a conservative positive/negative log-count ratio for each."""
    counts = pd.concat(
        [
            _document_frequencies(texts.filter(labels)),
            _document_frequencies(texts.filter(~labels)),
        ],
        axis=1,
    )
    totals = counts.sum(axis=1)
    counts = counts.loc[
        totals[totals >= MIN_TEXTS_PER_BUCKET].nlargest(max_buckets).index
    ].fillna(0)
    positive, negative = counts.to_numpy().T
    base_rate = (positive.sum() + 1) / (positive.sum() + negative.sum() + 2)
    # Lower bound of the Wilson interval for the positive rate. The interval is wide because many buckets are tested.
    total, z = positive + negative, 3.0
    lower_bound = (
        positive + z * z / 2 - z * np.sqrt(positive * negative / total + z * z / 4)
    ) / (total + z * z)
    lower_bound = np.maximum(lower_bound, base_rate)
    return counts.index.to_numpy(np.uint64), np.log(
        lower_bound / (1 - lower_bound) * (1 - base_rate) / base_rate
    )


def _document_frequencies(texts: pa.Array) -> pd.Series:
    counts = []
    for chunk in iter_chunks(texts):
        words = Words.of(chunk)
        for hashes in _hash_vocabulary(words.vocabulary):
            codes, buckets = pd.factorize(hashes)
            distinct_codes_per_doc = pd.unique(
                codes[words.codes] * len(chunk) + sizes_to_segment_ids(words.counts)
            ) // len(chunk)
            counts.append(
                pd.Series(
                    np.bincount(distinct_codes_per_doc, minlength=len(buckets)), buckets
                )
            )
    return pd.concat(counts).groupby(level=0).sum()

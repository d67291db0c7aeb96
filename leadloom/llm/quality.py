"""Text quality classifier trained on trusted documents and unlabelled web text. No negative labels are needed."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.positive_unlabelled import (
    FOLDS,
    LinearModel,
    PriorEstimator,
    minimise_risk,
)
from leadloom.llm.shingles import shingle_sets
from leadloom.llm.texts import Words, iter_chunks, apply_text_udf, sizes_to_segment_ids
from leadloom.llm.training import (
    fit_in_single_task,
    sample_by_key_hash,
    sigmoid,
    join_sample_text,
    limit_by_bytes,
)
from leadloom.scratch import checkpoint_and_aggregate, temporary_pins

WORD_BUCKETS = 128
MAX_WORD_LENGTH = 24
REPETITION_NGRAM_SIZES = (1, 2, 4)
NUM_FEATURES = 256 + WORD_BUCKETS + MAX_WORD_LENGTH + len(REPETITION_NGRAM_SIZES)


@dataclass(frozen=True)
class QualityModel:
    """A fitted linear classifier with `NUM_FEATURES` weights."""

    linear: LinearModel
    prior: float
    """Fraction of high-quality documents in the web text."""

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is high quality."""
        features = _extract_features(texts)
        has_words = features[:, 256:].any(axis=1)
        return pa.array(sigmoid(self.linear.margins(features)) * has_words)


def fit_quality_model(
    docs: DataFrame,
    trusted: DataFrame,
    *,
    prior: float | None = None,
    sample_size: int = 6000,
    sample_bytes: int = 24 << 20,
    penalty: float = 1e-3,
) -> QualityModel:
    """Fit a quality model on `docs`, using those whose `doc_id` is in `trusted` as positive examples.

    One sample is drawn from the trusted documents and one from all documents, each capped at `sample_size` full texts
    and `sample_bytes` bytes. If not provided, `prior` is estimated over all rows of `docs`. Duplicate texts count once
    per occurrence, but duplicate rows are sampled only once. With fewer than three trusted documents, training is
    skipped and every text with words scores 0.5.
    """
    docs = docs.select("doc_id", "text")
    positives = join_sample_text(
        docs, sample_by_key_hash(trusted.select("doc_id"), "doc_id", sample_size)
    )
    samples = {True: positives, False: sample_by_key_hash(docs, "doc_id", sample_size)}
    with temporary_pins():
        pos, unl = (
            limit_by_bytes(samples[key], sample_bytes).withColumn("trusted", F.lit(key))
            for key in samples
        )
        features = apply_text_udf(docs, _extract_feature_lists, "array<float>").alias(
            "features"
        )
        count_exprs = F.count_if("trusted"), F.count_if(~F.col("trusted"))
        train_df, counts = checkpoint_and_aggregate(
            pos.union(unl).select("doc_id", "trusted", features), *count_exprs
        )
        if min(counts) < FOLDS:
            return QualityModel(
                LinearModel(np.zeros(NUM_FEATURES), 0.0),
                0.5 if prior is None else prior,
            )
        if prior is None:
            prior = _estimate_prior(
                docs,
                fit_in_single_task(
                    train_df,
                    lambda rows: PriorEstimator.fit(*_split_features(rows), penalty),
                ),
            )
        return QualityModel(
            fit_in_single_task(
                train_df,
                lambda rows: minimise_risk(*_split_features(rows), prior, penalty),
            ),
            prior,
        )


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a quality `score` from 0 to 1, based only on each row's full text.

    Null texts and texts without words score 0, and identical texts get identical scores. Empty input gives empty
    output. An existing `score` column is replaced; other columns pass through.
    """
    return docs.withColumn("score", apply_text_udf(docs, model.score, "double"))


def _estimate_prior(docs: DataFrame, estimator: PriorEstimator) -> float:
    """Estimate the class prior. Only a rank histogram is collected, and the trusted sample size bounds its length."""
    rank = apply_text_udf(docs, partial(_compute_ranks, estimator), "long")
    ranks, counts = zip(
        *docs.select(rank.alias("rank")).groupBy("rank").count().collect()
    )
    return estimator.prior(np.bincount(ranks, counts, len(estimator.cuts) + 1))


def _compute_ranks(estimator: PriorEstimator, texts: pa.Array) -> pa.Array:
    return pa.array(estimator.ranks(_extract_features(texts)))


def _split_features(sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Split the sample into trusted and unlabelled feature matrices."""
    sample = sample.sort_by("doc_id")
    features = pc.list_flatten(sample["features"]).to_numpy().reshape(-1, NUM_FEATURES)
    is_trusted = sample["trusted"].to_numpy()
    return features[is_trusted], features[~is_trusted]


def _extract_feature_lists(texts: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * NUM_FEATURES, _extract_features(texts).ravel()
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    """Compute each text's byte, hashed-word and word-length distributions, and its repeated n-gram fractions."""
    words = Words.of(texts)
    encoded = texts.cast(pa.large_binary()).to_pylist()
    byte_hist = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    ).reshape(-1, 256)
    text_indices = sizes_to_segment_ids(words.counts)

    def count_words(vocab_bins: np.ndarray, num_bins: int) -> np.ndarray:
        flat_indices = (
            text_indices * num_bins + vocab_bins.astype(np.int64)[words.codes]
        )
        return np.bincount(flat_indices, minlength=len(texts) * num_bins).reshape(
            -1, num_bins
        )

    word_hist = count_words(words.hashes % np.uint64(WORD_BUCKETS), WORD_BUCKETS)
    length_hist = count_words(
        np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), MAX_WORD_LENGTH) - 1,
        MAX_WORD_LENGTH,
    )
    # The square roots of relative frequencies form a unit vector, regardless of text length.
    scaled = [
        np.sqrt(hist / np.maximum(hist.sum(axis=1)[:, None], 1))
        for hist in (byte_hist, word_hist, length_hist)
    ]
    return np.column_stack([*scaled, *_repeated_ngram_fractions(words)]).astype(
        np.float32
    )


def _repeated_ngram_fractions(words: Words) -> list[np.ndarray]:
    """For each size in `REPETITION_NGRAM_SIZES`, return the fraction of each text's word n-grams that are repeats."""
    fractions = []
    for ngram_size in REPETITION_NGRAM_SIZES:
        num_ngrams = np.maximum(words.counts - ngram_size + 1, 1)
        num_distinct = np.array(
            [max(len(shingles), 1) for shingles in shingle_sets(words, ngram_size)]
        )
        fractions.append(1 - num_distinct / num_ngrams)
    return fractions

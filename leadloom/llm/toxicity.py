"""Toxicity classification with a convolutional network and per-language decision thresholds.

The language is detected from the text, so scores never depend on document metadata, which is often missing or wrong
in crawled data. The network is trained on a bounded sample; thresholds are calibrated using all labelled texts.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.convnet import ConvNet, ConvNetConfig
from leadloom.llm.language import LanguageModel, fit_language_model
from leadloom.llm.selection import screen
from leadloom.llm.shingles import band_keys, shingle_sets, minhash_signatures
from leadloom.llm.texts import Words, iter_chunks, hash_strings, apply_text_udf
from leadloom.llm.training import (
    fit_in_single_task,
    sample_by_key_hash,
    sigmoid,
    join_sample_text,
    limit_by_bytes,
)
from leadloom.operators.joins import skew_join
from leadloom.scratch import pin, checkpoint_and_count, temporary_pins

# Hold out every Nth sampled text of each class from training, so that some always remain for threshold calibration.
CALIBRATION_STRIDE = 5
# Weight, in examples, of the pooled all-language prior, which stabilizes the thresholds of rare languages.
POOLED_EXAMPLES = 20
# Margins are clipped to +/- the limit and rounded to this step, which bounds the size of their histogram.
MARGIN_STEP = 1 / 8
MARGIN_LIMIT = 32
# LSH parameters. Texts whose signatures match in any band are treated as near-duplicates.
BANDS = 8
BAND_ROWS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity classifier. Its size is bounded by the network's `ConvNetConfig` and the language model."""

    network: ConvNet | None
    languages: LanguageModel
    thresholds: dict[str, float]
    """The minimum margin at which a text is classified as toxic, by language."""
    common_threshold: float
    """The fallback threshold for all other languages."""

    def score(self, texts: pa.Array) -> pa.Array:
        """Return a toxicity score for each text, where 0.5 corresponds to its language's threshold."""
        if self.network is None:
            return pa.array(np.zeros(len(texts)))
        thresholds = [
            self.thresholds.get(lang, self.common_threshold)
            for lang in _detect_languages(self.languages, texts)
        ]
        has_words = pc.match_substring_regex(texts, r"[^\x20\x09-\x0D]").to_numpy(
            zero_copy_only=False
        )
        return pa.array(sigmoid(self.network.margins(texts) - thresholds) * has_words)


@dataclass(frozen=True)
class UncalibratedModel:
    """A trained network before threshold calibration."""

    network: ConvNet
    languages: LanguageModel
    seen: np.ndarray
    """Hashes of the training texts."""

    def read(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's calibration inputs: `seen` (used in training), `lang`, rounded `margin`, LSH `bands`."""
        margins = self.network.margins(texts).clip(-MARGIN_LIMIT, MARGIN_LIMIT)
        columns = {
            "seen": pa.array(np.isin(hash_strings(texts), self.seen)),
            "lang": pa.array(_detect_languages(self.languages, texts), pa.string()),
            "margin": pa.array(np.round(margins / MARGIN_STEP) * MARGIN_STEP),
            "bands": pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * BANDS, _lsh_band_keys(texts).ravel()
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    sample_size: int = 5000,
    sample_bytes: int = 32 << 20,
    shape: ConvNetConfig = ConvNetConfig()
) -> ToxicityModel:
    """Fit a model on `docs` (`doc_id`, `text`, `lang`) and `labels` (`doc_id`, `toxic` as 1 or 0; null is unlabelled).

    The network is trained on at most `sample_size` full texts per class and `sample_bytes` in total. All other
    labelled texts are used to calibrate the thresholds. Duplicate rows and near-duplicates with the same label count
    once. If either class has no examples, no network is trained and every text scores 0.
    """
    with temporary_pins():
        labels, label_count = checkpoint_and_count(
            labels.select("doc_id", "toxic").where(F.col("toxic").isin(0, 1)).distinct()
        )
        toxic, non_toxic = (
            sample_by_key_hash(
                labels.where(F.col("toxic") == label), "doc_id", sample_size
            )
            for label in (1, 0)
        )
        sample = pin(
            join_sample_text(
                docs.select("doc_id", "text", "lang"), toxic.union(non_toxic)
            )
        )
        language_model = fit_language_model(sample, order=1)
        fit_fn = partial(_fit, languages=language_model, shape=shape)
        uncalibrated = fit_in_single_task(
            limit_by_bytes(sample.drop("lang"), sample_bytes), fit_fn
        )
        if uncalibrated is None:
            return ToxicityModel(None, language_model, {}, 0.0)

        candidates, _ = screen(docs.select("doc_id", "text"), labels, label_count)
        prediction = apply_text_udf(
            docs,
            uncalibrated.read,
            "struct<seen boolean, lang string, margin double, bands array<long>>",
        )
        predictions = pin(
            candidates.select("doc_id", prediction.alias("reading")).select(
                "doc_id", "reading.*"
            )
        )
        histogram = build_margin_histogram(
            skew_join(predictions, labels, ["doc_id"], "inner")
        )
        return ToxicityModel(
            uncalibrated.network,
            language_model,
            *calibrate(histogram.toArrow().to_pandas())
        )


def build_margin_histogram(predictions: DataFrame) -> DataFrame:
    """Count texts by `seen`, `lang`, `margin` and `toxic`, keeping only the first of any near-duplicates.

    Training texts sort first, so their near-duplicates do not leak into the held-out set. Bands are partially
    aggregated within each task, so a large duplicate cluster does not cause skew.
    """
    record = F.struct(
        (~F.col("seen")).alias("is_new"), "doc_id", "seen", "lang", "margin"
    ).alias("text")
    banded = predictions.select(F.explode("bands").alias("band"), "toxic", record)
    first_per_band = banded.groupBy("band", "toxic").agg(F.min("text").alias("text"))
    deduplicated = (
        first_per_band.groupBy("text", "toxic").count().where(F.col("count") >= BANDS)
    )
    return deduplicated.groupBy(
        "text.seen", "text.lang", "text.margin", "toxic"
    ).count()


def calibrate(histogram: pd.DataFrame) -> tuple[dict[str, float], float]:
    """Compute the per-language and fallback thresholds from the held-out texts in `build_margin_histogram` output."""
    held_out = histogram[~histogram["seen"]]
    if held_out.empty:
        return {}, 0.0
    # Training uses a larger share of the minority class, so reweight held-out counts to the original class balance.
    class_weights = (
        histogram.groupby("toxic")["count"].sum()
        / held_out.groupby("toxic")["count"].sum()
    )
    weighted = held_out.assign(
        weight=held_out["count"]
        * held_out["toxic"].map(class_weights / class_weights.min())
    )
    weights_by_lang = weighted.pivot_table(
        "weight", ["margin", "toxic"], "lang", aggfunc="sum", fill_value=0
    )
    margins, labels = (
        weights_by_lang.index.get_level_values(name).to_numpy()
        for name in ("margin", "toxic")
    )
    prior = (
        POOLED_EXAMPLES
        * weights_by_lang.sum(axis=1).to_numpy()
        / weighted["weight"].sum()
    )
    thresholds = {
        lang: best_threshold(margins, labels == 1, prior + weights.to_numpy())
        for lang, weights in weights_by_lang.items()
    }
    return thresholds, best_threshold(margins, labels == 1, prior)


def best_threshold(
    margins: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> float:
    """Return the threshold that minimizes the weighted classification error.

    Errors are smoothed with a sigmoid, which centers the threshold in a gap between the classes and caps the cost of
    a mislabelled example at one error. A small penalty breaks near-ties toward the network's default threshold of zero.
    """
    candidates = np.linspace(min(margins.min(), 0), max(margins.max(), 0), 512)
    errors = (
        sigmoid((margins - candidates[:, None]) * np.where(is_toxic, -2, 2)) @ weights
    )
    return float(candidates[np.argmin(errors + 1e-4 * np.abs(candidates))])


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` in [0, 1], computed only from each row's full text. Null and blank texts score 0.

    Identical texts get identical scores, and empty input gives empty output. An existing `score` column is
    overwritten; all other columns pass through.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below 0.5, preserving all columns. Null and blank texts are retained."""
    return docs.where(_score(docs, model) < 0.5)


def _fit(
    sample: pa.Table, languages: LanguageModel, shape: ConvNetConfig
) -> UncalibratedModel | None:
    texts, is_toxic = _drop_near_duplicates(
        sample["text"].combine_chunks(), sample["toxic"].to_numpy() == 1
    )
    if is_toxic.all() or not is_toxic.any():
        return None

    is_held_out = (
        np.where(is_toxic, np.cumsum(is_toxic), np.cumsum(~is_toxic))
        % CALIBRATION_STRIDE
        == 0
    )
    texts, is_toxic = texts.filter(~is_held_out), is_toxic[~is_held_out]
    train_hashes = np.concatenate([hash_strings(chunk) for chunk in iter_chunks(texts)])
    return UncalibratedModel(ConvNet(texts, is_toxic, shape), languages, train_hashes)


def _score(docs: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_udf(docs, model.score, "double")


def _detect_languages(languages: LanguageModel, texts: pa.Array) -> np.ndarray:
    predictions = pa.concat_arrays(
        [languages.identify(chunk) for chunk in iter_chunks(texts)]
    )
    return predictions.field("lang_pred").to_numpy(zero_copy_only=False)


def _lsh_band_keys(texts: pa.Array) -> np.ndarray:
    return band_keys(
        minhash_signatures(shingle_sets(Words.of(texts), 3), BANDS * BAND_ROWS),
        BAND_ROWS,
    )


def _drop_near_duplicates(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Drop near-duplicates with the same label from a training sample.

    Otherwise, every rare word in a heavily duplicated toxic text would be learned as a sign of toxicity.
    """
    keys = np.concatenate([_lsh_band_keys(chunk) for chunk in iter_chunks(texts)])
    is_first = ~np.any(
        [pd.Series(band ^ is_toxic).duplicated() for band in keys.T], axis=0
    )
    return texts.filter(is_first), is_toxic[is_first]

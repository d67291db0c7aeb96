"""Tests for the quality and toxicity classifiers on held-out rows. Low-quality text and toxic words are synthetic."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from leadloom.llm.convnet import ConvNet, ConvNetConfig
from leadloom.llm.positive_unlabelled import (
    PriorEstimator,
    minimise_risk,
    negative_risk,
)
from leadloom.llm.quality import fit_quality_model, with_quality
from leadloom.llm.toxicity import (
    BANDS,
    best_threshold,
    calibrate,
    build_margin_histogram,
    drop_toxic,
    fit_toxicity_model,
    with_toxicity,
)
from leadloom.llm.training import sample_by_key_hash, limit_by_bytes
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, collect_values

TOXIC_WORDS = {"aa": ["grawlix", "Quimp!"], "bb": ["nittle", "jarn,"]}
LABEL_SCHEMA = "doc_id long, toxic int"


def random_web_text(rng, is_good):
    text = random_text(rng, rng.randint(30, 120))
    low_quality_texts = [
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
        " ".join(text.split()[:2] * 30),
    ]
    return text if is_good else rng.choice(low_quality_texts)


def random_comment(rng, is_toxic, lang):
    words = random_text(rng, rng.randint(10, 60), lang).split()
    if is_toxic:
        words.insert(rng.randrange(len(words)), rng.choice(TOXIC_WORDS[lang]))
    return " ".join(words)


def collect_scores(df):
    return [score for _, score in collect_rows(df, "doc_id", "score")]


def estimate_prior(unlabelled, estimator):
    return estimator.prior(
        np.bincount(estimator.ranks(unlabelled), minlength=len(estimator.cuts) + 1)
    )


@pytest.fixture(scope="module")
def quality(spark):
    rng = random.Random(1)
    docs = make_corpus(
        spark,
        [*(random_web_text(rng, doc_id % 10 < 7) for doc_id in range(1000)), None, ""],
    )
    trusted_df = spark.range(1000).where("id % 10 < 3").toDF("doc_id")
    return fit_quality_model(
        with_conflicting_columns(docs, "bytes"), trusted_df.union(trusted_df)
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    rng = random.Random(2)
    langs = [*TOXIC_WORDS] * 300
    rows = [
        (doc_id, random_comment(rng, doc_id % 5 == 0, lang), lang)
        for doc_id, lang in enumerate(langs)
    ]
    rows += [rows[0], (600, None, None), (601, "", "aa"), (None, "nameless", "aa")]
    labels = [
        *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(602)),
        (0, 1),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        make_df(spark, DOCUMENT_SCHEMA, rows), "toxic", "bytes"
    )
    return fit_toxicity_model(
        docs, make_df(spark, LABEL_SCHEMA, labels), shape=ConvNetConfig(steps=150)
    )


def test_sample_respects_row_and_byte_limits_regardless_of_partitioning(spark):
    docs = make_corpus(spark, [*["ten bytes."] * 500, "too long" * 100])
    samples = [
        limit_by_bytes(sample_by_key_hash(df, "doc_id", 50), 300).collect()
        for df in (docs, docs.repartition(7))
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 30
    assert (
        40 <= sample_by_key_hash(docs, "doc_id", 50).count() <= 50
        and sample_by_key_hash(docs, "doc_id", 501).count() == 501
    )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_learns_prior_and_decision_boundary_without_negative_labels(prior):
    rng = np.random.default_rng(3)
    is_positive = rng.random(3000) < prior
    positives = rng.normal(1.5, 1, (1500, 4))
    unlabelled = rng.normal(np.where(is_positive, 1.5, -1.5)[:, None], 1, (3000, 4))
    estimate = estimate_prior(
        unlabelled, PriorEstimator.fit(positives, unlabelled, 1e-3)
    )
    assert estimate == pytest.approx(prior, abs=0.04)
    assert (
        (minimise_risk(positives, unlabelled, estimate, 1e-3).margins(unlabelled) > 0)
        == is_positive
    ).mean() > 0.97


def test_prior_reflects_full_dataset_not_training_sample():
    rng = np.random.default_rng(8)
    positives, good, bad = (
        rng.normal(centre, 1, (3000, 4)) for centre in (1.5, 1.5, -1.5)
    )
    estimator = PriorEstimator.fit(
        positives, np.concatenate([good[:200], bad[:200]]), 1e-3
    )
    assert estimate_prior(
        np.concatenate([good[:750], bad]), estimator
    ) == pytest.approx(0.2, abs=0.03)


def test_prior_is_one_for_identical_examples():
    examples = np.ones((5, 4))
    assert estimate_prior(examples, PriorEstimator.fit(examples, examples, 1e-3)) == 1


def test_overparameterised_model_does_not_push_negative_risk_below_zero():
    positives, unlabelled = np.random.default_rng(4).normal(0, 1, (2, 40, 300))
    model = minimise_risk(positives, unlabelled, 0.6, 1e-4)
    assert (
        negative_risk(model.margins(positives), model.margins(unlabelled), 0.6) > -0.02
    )


def test_unseen_low_quality_text_scores_low(spark, quality):
    rng, labels = random.Random(5), [True, False] * 50
    scores = collect_scores(
        with_quality(
            make_corpus(spark, [random_web_text(rng, is_good) for is_good in labels]),
            quality,
        )
    )
    assert quality.prior == pytest.approx(0.7, abs=0.06)
    assert (
        sum((score >= 0.7) == is_good for score, is_good in zip(scores, labels)) >= 98
    )


def test_detects_toxicity_in_each_language_and_at_end_of_long_text(spark, toxicity):
    rng = random.Random(6)
    cases = [
        (is_toxic, lang) for is_toxic in (True, False) for lang in TOXIC_WORDS
    ] * 20
    long_text = random_text(rng, 200_000)
    docs = make_corpus(
        spark,
        [
            *(random_comment(rng, *case) for case in cases),
            long_text,
            f"{long_text} GRAWLIX",
        ],
    )
    non_toxic_ids = [
        doc_id for doc_id, (is_toxic, _) in enumerate(cases) if not is_toxic
    ]
    assert collect_values(drop_toxic(docs, toxicity), "doc_id") == [
        *non_toxic_ids,
        len(cases),
    ]
    assert toxicity.thresholds.keys() >= TOXIC_WORDS.keys()


def test_threshold_separates_classes_despite_label_noise():
    margins = np.array([0, 1, 2, 2, 8, 8, 9, -9.0])
    is_toxic = np.arange(8) >= 4
    assert best_threshold(margins, is_toxic, np.ones(8)) == pytest.approx(5, abs=0.3)


def test_near_duplicates_count_once_and_as_seen_if_any_was_in_training(spark):
    def make_row(doc_id, seen, shared_band, margin):
        return (
            doc_id,
            seen,
            "aa",
            margin,
            [shared_band, *range(100 * doc_id + 1, 100 * doc_id + BANDS)],
            1,
        )

    rows = [make_row(doc_id, doc_id == 4, -1, 9.0) for doc_id in range(5)] + [
        make_row(doc_id, False, -2, 3.0) for doc_id in (5, 5, 6)
    ]
    schema = "doc_id long, seen boolean, lang string, margin double, bands array<long>, toxic int"
    histogram_df = build_margin_histogram(
        make_df(spark, schema, [*rows, make_row(7, False, -3, 3.0)])
    )
    assert collect_rows(histogram_df) == [
        (False, "aa", 3.0, 1, 2),
        (True, "aa", 9.0, 1, 1),
    ]


def test_calibrates_each_language_on_unseen_texts_at_true_class_proportions():
    def make_histogram(*rows):
        return pd.DataFrame(rows, columns=["seen", "lang", "margin", "toxic", "count"])

    centres = {"aa": 1, "bb": 6}
    separable_rows = [
        (False, lang, centre + 4.0 * label - 2, label, 5000)
        for lang, centre in centres.items()
        for label in (0, 1)
    ]
    assert calibrate(make_histogram(*separable_rows))[0] == pytest.approx(
        centres, abs=0.2
    )

    overlapping_rows = [
        (False, "aa", margin, label, 100 - 50 * label)
        for margin, label in [(0.0, 0), (5, 0), (5, 1), (10, 1)]
    ]
    seen_row = (True, "aa", 20.0, 1, 400)
    assert (
        calibrate(make_histogram(*overlapping_rows, seen_row))[0]["aa"]
        < 5
        < calibrate(make_histogram(*overlapping_rows))[0]["aa"]
    )
    assert calibrate(make_histogram(seen_row)) == ({}, 0)


def test_thresholds_use_labels_outside_training_sample(spark):
    rng = random.Random(9)
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, random_comment(rng, doc_id % 2, "aa"), "aa") for doc_id in range(40)],
    )
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, doc_id % 2) for doc_id in range(40)]
    )
    # Training consumes all of a sample this small, leaving none of it for calibration.
    assert fit_toxicity_model(
        docs, labels_df, sample_size=4, shape=ConvNetConfig(steps=3)
    ).thresholds.keys() == {"aa"}


def test_wide_filters_learn_word_order():
    rng = random.Random(7)
    labels = np.arange(400) % 2 == 0
    phrases = ["rude not", "not rude", "rude not", ""] * 100
    texts = pa.array(
        [f"{random_text(rng, 3)} {phrase} {random_text(rng, 3)}" for phrase in phrases]
    )
    assert (
        (ConvNet(texts[:300], labels[:300]).margins(texts[300:]) > 0) == labels[300:]
    ).mean() >= 0.95


@pytest.mark.parametrize(
    ("name", "with_score"), [("quality", with_quality), ("toxicity", with_toxicity)]
)
def test_scoring_handles_edge_cases_duplicate_rows_and_conflicting_columns(
    spark, request, name, with_score
):
    model = request.getfixturevalue(name)
    docs = make_corpus(spark, edge_case_texts())
    scored_df = with_score(with_conflicting_columns(docs.union(docs), "score"), model)
    scores = collect_scores(scored_df)
    assert (
        scores[:6] == [0] * 6
        and scores[::2] == scores[1::2]
        and all(0 <= score <= 1 for score in scores)
    )
    assert_conflicting_columns_preserved(scored_df)
    assert with_score(make_corpus(spark, []), model).collect() == []


def test_returns_default_scores_without_positive_examples(spark):
    empty_df = make_corpus(spark, [])
    docs = make_corpus(spark, ["some text", None])
    assert collect_scores(
        with_quality(docs, fit_quality_model(empty_df, empty_df))
    ) == [0.5, 0]
    assert collect_scores(
        with_toxicity(
            docs, fit_toxicity_model(empty_df, make_df(spark, LABEL_SCHEMA, []))
        )
    ) == [0, 0]
    assert collect_scores(
        with_toxicity(
            docs, fit_toxicity_model(docs, make_df(spark, LABEL_SCHEMA, [(0, 0)]))
        )
    ) == [0, 0]


def test_fits_with_one_example_per_class(spark):
    docs = make_corpus(spark, ["grawlix", None])
    model = fit_toxicity_model(
        docs,
        make_df(spark, LABEL_SCHEMA, [(0, 1), (1, 0)]),
        shape=ConvNetConfig(steps=3),
    )
    assert all(0 <= score <= 1 for score in collect_scores(with_toxicity(docs, model)))

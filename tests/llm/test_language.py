"""Tests for language identification, using a reference PPM coder and synthetic languages."""

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from leadloom.llm.language import fit_language_model, with_language
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows

NGRAM_ORDER = 3
RNG = random.Random(1)
TRAINING_ROWS = [
    (0, random_text(RNG, 60, lang), lang) for lang in SYLLABLES for _ in range(6)
]
TRAINING_ROWS += [
    TRAINING_ROWS[0],
    (1, None, "aa"),
    (2, "", "zz"),
    (None, "unlabelled", None),
]


def iter_contexts_and_bytes(text):
    padded = b"\xff" * NGRAM_ORDER + text.encode()
    for pos in range(NGRAM_ORDER, len(padded)):
        yield [
            padded[pos - length : pos] for length in range(NGRAM_ORDER, -1, -1)
        ], padded[pos]


def reference_bits(training_texts, text):
    counts = defaultdict(Counter)
    for example in training_texts:
        for contexts, byte in iter_contexts_and_bytes(example):
            for context in contexts:
                counts[context][byte] += 1
    bits = 0.0
    for contexts, byte in iter_contexts_and_bytes(text):
        excluded = set()
        for byte_counts in filter(None, map(counts.get, contexts)):
            total = sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            ) + len(byte_counts)
            bits -= math.log2(byte_counts.get(byte, len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_conflicting_columns(
            make_df(spark, DOCUMENT_SCHEMA, TRAINING_ROWS), "gram", "count"
        ),
        NGRAM_ORDER,
    )


def test_code_lengths_match_reference_coder(model):
    texts = [
        *(random_text(random.Random(2), 30, lang) for lang in SYLLABLES),
        "",
        "unseen 🌱 Bytes",
        "t",
        "",
    ]
    training_sets = [
        [text for _, text, lang in TRAINING_ROWS if text and lang == model_lang]
        for model_lang in model.trees
    ]
    expected = [
        [reference_bits(examples, text) for examples in training_sets] for text in texts
    ]
    assert list(model.trees) == list(SYLLABLES)
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


def test_pruned_tree_respects_size_limit_and_probabilities_sum_to_one(spark):
    tree = fit_language_model(
        make_df(spark, DOCUMENT_SCHEMA, TRAINING_ROWS), order=5, grams_per_order=150
    ).trees["aa"]
    assert all(len(level.grams) <= 150 for level in tree.levels)
    for context in (b"e the", b"\xff" * 5, b"QQQQQ", b"QQQin"):
        assert np.exp2(
            -tree.bits((int.from_bytes(context) << 8) + np.arange(256))
        ).sum() == pytest.approx(1)


def test_identifies_language_of_unseen_texts_regardless_of_metadata(spark, model):
    rng, langs = random.Random(3), [*SYLLABLES] * 10
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(doc_id, random_text(rng, 8, lang), "bb") for doc_id, lang in enumerate(langs)]
        * 2,
    )
    result_df = with_language(
        with_conflicting_columns(docs, "score", "lang_pred"), model
    )
    assert collect_rows(
        result_df.filter("score > 0.99"), "doc_id", "lang_pred"
    ) == sorted([*enumerate(langs)] * 2)
    assert_conflicting_columns_preserved(result_df)


def test_handles_edge_cases_and_language_switch_in_long_text(spark, model):
    rng = random.Random(4)
    mixed_text = random_text(rng, 20_000, "bb") + random_text(rng, 120_000, "cc")
    predictions = collect_rows(
        with_language(make_corpus(spark, [*edge_case_texts(), mixed_text]), model),
        "doc_id",
        "lang_pred",
        "score",
    )
    assert [
        doc_id for doc_id, lang, score in predictions if (lang, score) == ("und", 0)
    ] == [0, 1, 2, 4]
    assert [lang for _, lang, _ in predictions[-2:]] == ["aa", "cc"] and all(
        0 <= score <= 1 for *_, score in predictions
    )


def test_ties_and_empty_tables(spark, model):
    tied_model = fit_language_model(
        make_df(spark, DOCUMENT_SCHEMA, [(1, "same", "y"), (2, "same", "x")])
    )
    assert tied_model.identify(pa.array(["same"])).to_pylist() == [
        {"lang_pred": "x", "score": 0.5}
    ]
    untrained_model = fit_language_model(make_corpus(spark, []))
    assert collect_rows(
        with_language(make_corpus(spark, ["text"]), untrained_model),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert with_language(make_corpus(spark, []), model).collect() == []

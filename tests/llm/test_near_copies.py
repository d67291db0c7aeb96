"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from leadloom.llm import near_copies
from leadloom.llm.near_copies import SimilarityConfig, find_near_duplicates
from leadloom.llm.shingles import (
    EMPTY_BIN,
    exact_shingle_sets,
    cluster_similar_sets,
    minhash_signatures,
)
from leadloom.llm.texts import Words, mix64
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    make_corpus,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows


def brute_force_near_duplicates(texts, threshold_percent):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized
    ]
    cluster_ids = list(range(len(texts)))
    for (i, left), (j, right) in itertools.combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            min_id, max_id = sorted([cluster_ids[i], cluster_ids[j]])
            cluster_ids = [
                min_id if cluster_id == max_id else cluster_id
                for cluster_id in cluster_ids
            ]
    return [
        (doc_id, len(shingle_sets[doc_id]), cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in enumerate(cluster_ids)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def make_near_duplicate_texts(seed):
    """Generate variants on both sides of the threshold, a chain of edits, exact duplicates, and shared boilerplate."""
    rng = random.Random(seed)
    base = random_text(rng, 120)
    footer = random_text(rng, 80)
    chain = [random_text(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 1))
    texts = (
        [apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(50)]
        + chain
        + [random_text(rng, 20)] * 40
    )
    texts += [f"{random_text(rng, 16)} {footer}" for _ in range(20)]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize("size", [2, 20, 2000])
def test_signatures_have_no_empty_bins_and_estimate_jaccard_similarity(size):
    sets = mix64(np.arange(300 * 2 * size, dtype=np.uint64)).reshape(300, -1)
    left = minhash_signatures(list(sets[:, : 3 * size // 2]), 128)
    right = minhash_signatures(list(sets[:, size // 2 :]), 128)
    similarities = (left == right).mean(axis=1)
    assert (left != EMPTY_BIN).all() and similarities.mean() == pytest.approx(
        0.5, abs=0.01
    )
    assert similarities.std() <= 1.1 * np.sqrt(0.25 / 128)


def test_signature_of_union_is_elementwise_minimum():
    small_set = np.array([7], np.uint64)
    large_set = np.arange(100, 140, dtype=np.uint64)
    small_sig, large_sig, union_sig, empty_sig = minhash_signatures(
        [small_set, large_set, np.append(large_set, small_set), large_set[:0]], 64
    )
    assert (
        (small_sig != EMPTY_BIN).all()
        and (union_sig == np.minimum(small_sig, large_sig)).all()
        and (empty_sig == EMPTY_BIN).all()
    )


@pytest.mark.parametrize("seed", range(5))
def test_local_clustering_matches_brute_force(seed):
    texts = make_near_duplicate_texts(seed)
    cluster_ids = cluster_similar_sets(
        exact_shingle_sets(Words.of(pa.array(texts)), 5), 85
    )
    assert cluster_ids.tolist() == [
        row[2] for row in brute_force_near_duplicates(texts, 85)
    ]


def test_handles_edge_cases_and_pairs_at_and_below_threshold(spark):
    words = [f"w{i}" for i in range(104)]
    at_threshold = [" ".join(words[:count]) for count in (24, 21)]
    below_threshold = [" ".join(words[::-1][:count]) for count in (104, 88)]
    short_texts = ["A b", "a\tB\n", "a b c", "É", "é", "a a a a a a a", "a a a a a"]
    texts = [
        *edge_case_texts(),
        None,
        "",
        edge_case_texts()[-1] + " and more",
        *at_threshold,
        *below_threshold,
        *short_texts,
    ]
    result_df = find_near_duplicates(
        with_conflicting_columns(make_corpus(spark, texts), "kept", "digest", "pivot"),
        SimilarityConfig(85),
    )
    assert collect_rows(result_df) == brute_force_near_duplicates(texts, 85)


def test_candidate_groups_spanning_multiple_blocks_match_brute_force(
    spark, large_data_plans
):
    texts = make_near_duplicate_texts(7)
    assert collect_rows(
        find_near_duplicates(
            make_corpus(spark, texts), SimilarityConfig(85), block_words=700
        )
    ) == brute_force_near_duplicates(texts, 85)


def test_shared_boilerplate_does_not_trigger_block_pair_comparisons(spark, monkeypatch):
    rng = random.Random(8)
    original_remaining_cells = near_copies._remaining_cells
    return_values = []
    footer = random_text(rng, 80)
    monkeypatch.setattr(
        near_copies,
        "_remaining_cells",
        lambda *args: return_values.append(original_remaining_cells(*args)),
    )
    result_df = find_near_duplicates(
        make_corpus(spark, [f"{random_text(rng, 25)} {footer}" for _ in range(60)]),
        block_words=1000,
    )
    assert return_values == [None] and result_df.filter("kept").count() == 60


def test_handles_duplicate_rows_null_ids_and_empty_table(spark):
    rows = [
        (5, "one two"),
        (5, "one two"),
        (3, "one two"),
        (None, "one two"),
        (-(2**40), "other"),
    ]
    assert collect_rows(
        find_near_duplicates(make_df(spark, DOCUMENT_SCHEMA, rows)),
        "doc_id",
        "component_id",
        "kept",
    ) == [
        (-(2**40), -(2**40), True),
        (3, 3, True),
        (5, 3, False),
        (5, 3, False),
        (None, None, True),
    ]
    assert find_near_duplicates(make_corpus(spark, [])).collect() == []

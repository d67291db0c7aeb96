"""Tests for exact deduplication, its perfect hash index, and filtering documents by its results."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from leadloom.llm import exact_copies, selection
from leadloom.llm.exact_copies import (
    DigestIndex,
    find_exact_duplicates,
    compute_fingerprints,
    group_by_digest,
    match_against_history,
)
from leadloom.llm.perfect_hash import NO_SLOT, PerfectHash
from leadloom.llm.selection import filter_kept_documents, screen
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_texts,
    with_conflicting_columns,
)
from tests.support import make_df, sort_rows, collect_rows, collect_values


def brute_force_exact_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        digest = hashlib.sha256(b"".join((text or "").encode().split())).hexdigest()
        groups[digest].append((-len(text or ""), doc_id is None, doc_id))
    return sort_rows(
        (doc_id, min(group)[2], len(group), doc_id == min(group)[2], digest)
        for digest, group in groups.items()
        for *_, doc_id in group
    )


@pytest.mark.parametrize("count", [0, 1, 2, 1000, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys, unknown_keys = np.random.default_rng(1).integers(
        0, 2**64, (2, count, 4), np.uint64
    )
    keys[:, :3] = 0
    perfect_hash = PerfectHash.build(keys)
    assert sorted(perfect_hash.slots(keys)) == list(range(count))
    assert all(NO_SLOT <= slot < count for slot in perfect_hash.slots(unknown_keys))
    assert 8 * len(perfect_hash.bits) <= 3.6 * count + 64


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        PerfectHash.build(np.ones((2, 4), np.uint64))


@pytest.mark.parametrize("history_rows", [0, 45, 1000])
def test_deduplication_is_independent_of_history_split(spark, history_rows):
    whitespace_variants = [
        "a b",
        "ab",
        " a\x0bb\r\n",
        "a\u00a0b",
        "A b",
        "🌱 ",
        "🌱\t",
        "x\x1c",
    ]
    rows = [
        *enumerate(
            [
                *edge_case_texts() * 2,
                *whitespace_variants,
                *["hot copy"] * 30,
                *map(str, range(30)),
            ]
        )
    ]
    rows += [rows[-1], (None, "a b"), (None, "nameless"), (2**40, "hot  copy")]
    random.Random(2).shuffle(rows)
    history_df, incoming_df = (
        make_df(spark, DOCUMENT_SCHEMA, batch)
        for batch in (rows[:history_rows], rows[history_rows:])
    )
    result_df = find_exact_duplicates(
        with_conflicting_columns(incoming_df, "digest", "length", "kept"),
        with_conflicting_columns(history_df, "slot", "word"),
    )
    assert collect_rows(result_df) == brute_force_exact_duplicates(rows)


def test_persisted_index_is_reusable_and_ignores_stale_slots(
    spark, tmp_path, monkeypatch, large_data_plans
):
    monkeypatch.setattr(exact_copies, "DIGESTS_PER_SHARD", 1)
    original_index = DigestIndex.build(
        group_by_digest(
            compute_fingerprints(make_corpus(spark, ["a", "b", "c", "d", "a"]))
        ),
        shard_size=2,
    )
    original_index.shards.write.parquet(str(tmp_path / "index"))
    index = DigestIndex(spark.read.parquet(str(tmp_path / "index")))

    # Document 1 was updated and document 2 was deleted after the index was built.
    history_df = make_df(
        spark, DOCUMENT_SCHEMA, [(0, "a"), (1, "changed"), (3, "d"), (4, "a")]
    )
    incoming_df = make_df(
        spark,
        DOCUMENT_SCHEMA,
        list(enumerate(["b", "c", "new", "n e w", *["a"] * 20], 10)),
    )
    matched_df = match_against_history(incoming_df, index, history_df)
    expected = [(0, 22, True), (10, 1, False), (11, 1, False), (13, 2, False)]
    assert collect_rows(matched_df, "winner_id", "group_size", "is_repeat") == expected
    assert collect_values(index.extended(matched_df).groups(), "winner_id") == [
        0,
        3,
        10,
        11,
        13,
    ]


def test_empty_tables(spark):
    empty_df = make_corpus(spark, [])
    assert (
        filter_kept_documents(
            empty_df, find_exact_duplicates(empty_df, empty_df)
        ).collect()
        == []
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    docs = spark.range(20_000).toDF("doc_id")
    candidates_df, unmatched_df = screen(docs, docs.filter("doc_id % 10 = 0"), 2000)
    assert (
        unmatched_df.filter("doc_id % 10 = 0").count() == 0
        and 20_000 - unmatched_df.count() == candidates_df.count() < 3200
    )


@pytest.mark.parametrize(
    "most_words", [0, selection.MOST_WORDS], ids=["unscreened", "screened"]
)
def test_filter_kept_documents_deduplicates_and_preserves_columns(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(selection, "MOST_WORDS", most_words)
    rows = [
        (1, "kept", True),
        (1, "kept", True),
        (2, "gone", False),
        (None, "gone", False),
        (3, None, True),
    ]
    keep_flags_df = make_df(spark, "doc_id long, text string, kept boolean", rows)
    docs = with_conflicting_columns(
        keep_flags_df.drop("kept"), "kept", "word", "bits", "own", "dropped"
    )
    filtered_df = filter_kept_documents(docs, keep_flags_df)
    assert filtered_df.columns == docs.columns and collect_rows(
        filtered_df, "doc_id", "kept"
    ) == [(1, "mine"), (3, "mine")]
    assert_conflicting_columns_preserved(filtered_df)

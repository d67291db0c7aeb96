"""Tests for tokenization and sequence packing against the underlying tokenizer and a naive best-fit loop."""

import os
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from leadloom.llm import tokenizing
from leadloom.llm.packing import BestFitPacker, assemble_sequences, pack_pieces
from leadloom.llm.queries import load_word_vocabulary
from leadloom.llm.tokenizing import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    WordEncoder,
    tokenize_into_pieces,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    make_corpus,
    edge_case_texts,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, collect_rows, collect_values


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(load_word_vocabulary().path)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_packer_always_selects_best_fit_bin(capacity):
    rng, packer, free_space = random.Random(capacity), BestFitPacker(capacity), []
    for length in (rng.randint(1, capacity) for _ in range(500)):
        best_fit_space = min(
            (space for space in free_space if space >= length), default=capacity
        )
        bin_index, offset = packer.place(length)
        free_space += [capacity] * (bin_index == len(free_space))
        assert free_space[bin_index] == best_fit_space == capacity - offset
        free_space[bin_index] -= length
    with pytest.raises(ValueError):
        packer.place(capacity + 1)


@pytest.mark.parametrize(
    ("slots", "pool_bytes"), [(1 << 16, 1 << 20), (8, 2000)], ids=["roomy", "crowded"]
)
def test_cached_word_encoding_matches_full_text_encoding(
    tokenizer, monkeypatch, slots, pool_bytes
):
    monkeypatch.setattr(tokenizing, "CACHE_SLOTS", slots)
    monkeypatch.setattr(tokenizing, "POOL_BYTES", pool_bytes)
    rng = random.Random(1)
    encoder = WordEncoder(tokenizer)
    fragments = [
        *" \t\n\x0b\x1c\x85\u00a0\u0301`'.!ΣİJ\u030c7🌱\x00",
        "'s",
        "word",
        "<|endoftext|>",
        "  ",
    ]
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(10)
        ] + [random_text(rng, 400), ""]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids.tolist() for ids in encoder.encode(pa.array(texts))] == expected


def test_whitespace_preserving_tokenizer_requires_full_text_encoding(spark):
    vocabulary = Vocabulary(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=9
    )
    (ids,) = collect_values(
        tokenize_into_pieces(make_corpus(spark, ["two  words\n"]), vocabulary, 50),
        "ids",
    )
    assert (
        Tokenizer.from_file(vocabulary.path).encode("two  words\n").ids + [9]
        == np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()
    )
    with pytest.raises(ValueError, match="white space"):
        tokenize_into_pieces(
            make_corpus(spark, []), replace(vocabulary, by_word=True), 50
        )


def test_sequences_contain_every_token_exactly_once(spark, tokenizer, large_data_plans):
    rng, capacity = random.Random(2), 512
    boundary_texts = [
        "a " * count for count in (capacity - 1, capacity, 2 * capacity - 1)
    ]
    rows = [
        *enumerate(
            [
                *edge_case_texts(),
                *boundary_texts,
                *(random_text(rng, rng.randrange(150)) for _ in range(300)),
            ]
        )
    ]
    rows += [rows[-1], (None, "nameless")]
    pieces_df = tokenize_into_pieces(
        with_conflicting_columns(
            make_df(spark, DOCUMENT_SCHEMA, rows), "ids", "length"
        ),
        load_word_vocabulary(),
        capacity,
    )
    sequences = assemble_sequences(pack_pieces(pieces_df, capacity, shards=5)).collect()

    expected, actual = Counter(), Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.update(
            (doc_id, start // capacity, *ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )
    for sequence in sequences:
        ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE).tolist()
        assert len(ids) == sum(piece.length for piece in sequence.pieces) <= capacity
        actual.update(
            (doc_id, piece, *ids[offset : offset + length])
            for offset, length, doc_id, piece in sequence.pieces
        )
    assert actual == expected
    assert len(sequences) <= 1.01 * sum(len(sequence.ids) for sequence in sequences) / (
        capacity * TOKEN_ID_DTYPE.itemsize
    )


def test_packs_longest_first_breaks_ties_by_id_and_preserves_columns(spark):
    rows = [(doc_id, 0, length) for doc_id, length in enumerate([3, 6, 4, 6, 7, 1])]
    pieces_df = with_conflicting_columns(
        make_df(spark, "doc_id long, piece int, length long", rows),
        "shard",
        "offset",
        "sequence_id",
    )
    packed_df = pack_pieces(pieces_df.repartition(3), 10, shards=1)
    assert collect_rows(packed_df, "sequence_id", "offset", "doc_id") == [
        (0, 0, 4),
        (0, 7, 0),
        (1, 0, 1),
        (1, 6, 5),
        (2, 0, 3),
        (2, 6, 2),
    ]
    assert_conflicting_columns_preserved(packed_df)
    assert (
        pack_pieces(
            tokenize_into_pieces(make_corpus(spark, []), load_word_vocabulary(), 10),
            10,
            shards=1,
        ).collect()
        == []
    )

"""Word shingle sets and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017).

A text's shingles are its distinct n-grams of `width` words. A shorter text has a single shingle made of all its words,
and a text without words has none.
"""

import numpy as np
import pandas as pd

from leadloom.llm.texts import Words, sizes_to_segment_ids, mix64

# A signature entry stores its round number above this many random bits, so earlier rounds always compare lower.
FRACTION_BITS = np.uint64(48)
EMPTY_BIN = np.iinfo(np.uint64).max


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's shingles as sorted 64-bit hashes that are consistent across tasks."""
    codes, offsets = words.padded(width - 1)
    word_hashes = np.append(words.hashes, np.uint64(0))[codes]
    ngram_hashes = word_hashes
    for length in range(1, width):
        ngram_hashes = (
            ngram_hashes[:-1] * np.uint64(0x9FB21C651E98DF25) + word_hashes[length:]
        )
    return _build_shingle_sets(ngram_hashes, offsets, words.counts, width)


def exact_shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's shingles as small, collision-free integer ids, comparable only within this batch."""
    codes, offsets = words.padded(width - 1)
    ngram_ids = codes.astype(np.int64)
    for length in range(1, width):
        ngram_ids, _ = pd.factorize(
            ngram_ids[:-1] * (len(words.vocabulary) + 1) + codes[length:]
        )
    return _build_shingle_sets(ngram_ids, offsets, words.counts, width)


def minhash_signatures(sets: list[np.ndarray], num_bins: int) -> np.ndarray:
    """Compute a signature of `num_bins` entries for each set of hashes.

    Two signatures match in an entry with probability equal to the sets' Jaccard similarity, and the number of
    matching entries obeys Chernoff bounds.

    Each round hashes every element to a bin and a value, and each bin keeps its minimum (round, value). A set is done
    once all its bins are filled, which takes one round for large sets. From round `num_bins` onward, each round
    assigns all elements to one fixed bin, so a non-empty set never ends up with an empty bin.
    """
    signatures = np.full((len(sets), num_bins), EMPTY_BIN)
    elements = np.concatenate([np.empty(0, np.uint64), *sets])
    set_ids = sizes_to_segment_ids(
        np.array([len(members) for members in sets], np.int64)
    )
    next_round = 0
    while len(elements):
        # Later rounds cannot overwrite an entry, so batch several rounds for the small sets that remain.
        rounds = np.arange(
            next_round,
            min(next_round + next_round // 2 + 1, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(elements ^ mix64(rounds))
        hashed_bins = (
            (hashes & np.uint64(0xFFFFFFFF)) * np.uint64(num_bins)
        ) >> np.uint64(32)
        bins = np.where(
            rounds < num_bins, hashed_bins, rounds - np.uint64(num_bins)
        ).astype(np.int64)
        values = (rounds << FRACTION_BITS) | (hashes >> (np.uint64(64) - FRACTION_BITS))
        np.minimum.at(
            signatures.reshape(-1), (set_ids * num_bins + bins).ravel(), values.ravel()
        )
        has_empty_bins = (signatures == EMPTY_BIN).any(axis=1)[set_ids]
        elements = elements[has_empty_bins]
        set_ids = set_ids[has_empty_bins]
        next_round = next_round + len(rounds)
    return signatures


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """Hash each LSH band of `rows_per_band` entries to a 64-bit key, seeded so different bands get different keys."""
    bands = signatures.reshape(
        len(signatures), signatures.shape[1] // rows_per_band, rows_per_band
    )
    keys = mix64(np.arange(bands.shape[1], dtype=np.uint64))
    for row in range(rows_per_band):
        keys = mix64(keys ^ bands[:, :, row])
    return keys.view(np.int64)


def cluster_similar_sets(sets: list[np.ndarray], threshold_pct: int) -> np.ndarray:
    """Label each non-empty exact shingle set with the lowest set index in its connected component.

    Two sets are connected if 100 * intersection >= `threshold_pct` * union. Pairs are never materialized. Each set is
    compared only with unvisited sets, so a cluster of near-duplicates takes about one pass.
    """
    sizes = np.array([len(members) for members in sets])
    elements = np.concatenate(sets)
    set_ids = sizes_to_segment_ids(sizes)
    doc_freq = np.bincount(elements)
    component_ids = np.arange(len(sets))
    # Prune elements unique to one set, which are in no intersection, and sets with too many of them to match.
    is_shared = doc_freq[elements] > 1
    unvisited = (
        100 * np.bincount(set_ids[is_shared], minlength=len(sets))
        >= threshold_pct * sizes
    )
    elements = elements[is_shared]
    set_ids = set_ids[is_shared]
    in_current_set = np.zeros(len(doc_freq), bool)
    num_indexed = len(sets)

    for root in np.flatnonzero(unvisited):
        stack = [root] if unvisited[root] else []
        unvisited[root] = False
        while stack and (num_unvisited := np.count_nonzero(unvisited)):
            if 4 * num_unvisited <= 3 * num_indexed:
                elements = elements[unvisited[set_ids]]
                set_ids = set_ids[unvisited[set_ids]]
                num_indexed = num_unvisited
            members = sets[stack.pop()]
            in_current_set[members] = True
            overlap = np.bincount(
                set_ids[in_current_set[elements]], minlength=len(sets)
            )
            in_current_set[members] = False
            neighbors = np.flatnonzero(
                unvisited
                & (100 * overlap >= threshold_pct * (sizes + len(members) - overlap))
            )
            component_ids[neighbors], unvisited[neighbors] = root, False
            stack.extend(neighbors)
    return component_ids


def _build_shingle_sets(
    ngrams: np.ndarray, offsets: np.ndarray, word_counts: np.ndarray, width: int
) -> list[np.ndarray]:
    sets = []
    for start, count in zip(offsets.tolist(), word_counts.tolist()):
        sorted_ngrams = np.sort(
            ngrams[start : start + max(count - width + 1, min(count, 1))]
        )
        sets.append(
            np.concatenate(
                [
                    sorted_ngrams[:1],
                    sorted_ngrams[1:][sorted_ngrams[1:] != sorted_ngrams[:-1]],
                ]
            )
        )
    return sets

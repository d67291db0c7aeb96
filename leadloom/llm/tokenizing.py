"""Tokenize documents and split the token ids into pieces that fit a training sequence.

Token ids are stored as binary, four little-endian bytes each, which is the format the training code reads.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from leadloom.llm.texts import Words, iter_chunks, sizes_to_offsets, prepare_workers

TOKEN_ID_DTYPE = np.dtype("<u4")
PIECE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)

# The word cache uses at most about 100 MB per worker.
SLOT_DTYPE = np.dtype([("tag", np.int64), ("start", np.uint32), ("count", np.uint32)])
CACHE_SLOTS = 1 << 22
POOL_BYTES = 40 << 20
WORDS_PER_CALL = 256
# A rare single-token word, used as a delimiter when many words are encoded in one call.
SEPARATOR = "`"
SPACING_PROBE = " One  word,\tit's\n\n2 more. "


@dataclass(frozen=True)
class Vocabulary:
    """Tokenizer configuration."""

    path: str
    """Path to a local `tokenizers` file. It does not need to exist on the executors."""
    end_id: int
    """The token id appended to every document."""
    by_word: bool = False
    """Whether the tokenizer ignores whitespace, so that each distinct word only needs to be encoded once."""


class TextEncoder:
    """Encodes whole texts."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        return [self._ids(text) for text in texts.to_pylist()]

    def _ids(self, text: str) -> np.ndarray:
        (encoding,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


class WordEncoder(TextEncoder):
    """Produces the same ids as `TextEncoder` several times faster by caching words for the worker's lifetime."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        if self._ids(SPACING_PROBE).tolist() != [
            token_id for word in SPACING_PROBE.split() for token_id in self._ids(word)
        ]:
            raise ValueError(
                "This tokenizer encodes white space, so it cannot be applied by word"
            )
        self.separator = self._ids(SEPARATOR)
        self.slots, self.pool = None, bytearray()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text."""
        words = Words.of(texts)
        starts, counts = (
            column[words.codes] for column in self._locate(words.vocabulary)
        )
        offsets = sizes_to_offsets(counts)
        ids = np.frombuffer(self.pool, TOKEN_ID_DTYPE)[
            np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])
        ]
        return np.split(ids, offsets[words.offsets[1:-1]])

    def _locate(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's pool offset and token count, encoding and caching any missing words."""
        if self.slots is None or len(self.pool) > POOL_BYTES:
            self.slots, self.pool = np.zeros(CACHE_SLOTS, SLOT_DTYPE), bytearray()
        words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        # Direct-mapped cache: half of the 128-bit hash selects the slot, and the other half is a tag to confirm a hit.
        slot_hashes, tags = (
            np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, words)), np.int64)
            .reshape(-1, 2)
            .T
        )
        entries = self.slots[slot_hashes % CACHE_SLOTS]
        misses = np.flatnonzero(entries["tag"] != tags)
        for miss_batch in np.split(
            misses, range(WORDS_PER_CALL, len(misses), WORDS_PER_CALL)
        ):
            ids, counts = self._encode_words(words[miss_batch])
            entries["start"][miss_batch] = (
                len(self.pool) // TOKEN_ID_DTYPE.itemsize
                + sizes_to_offsets(counts)[:-1]
            )
            entries["count"][miss_batch], entries["tag"][miss_batch] = (
                counts,
                tags[miss_batch],
            )
            self.pool += ids.tobytes()
        self.slots[slot_hashes[misses] % CACHE_SLOTS] = entries[misses]
        return entries["start"].astype(np.int64), entries["count"].astype(np.int64)

    def _encode_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of `words` and the token count of each word."""
        ids = self._ids(f" {SEPARATOR} ".encode().join([*words, b""]).decode())
        if len(self.separator) == 1 and len(
            word_ends := np.flatnonzero(ids == self.separator)
        ) == len(words):
            return np.delete(ids, word_ends), np.diff(word_ends, prepend=-1) - 1
        ids_per_word = [self._ids(word.decode()) for word in words]
        return np.concatenate([ids[:0], *ids_per_word]), np.array(
            [len(token_ids) for token_ids in ids_per_word], np.int64
        )


def tokenize_into_pieces(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each full text, append the end token, and split the result only if it exceeds `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length` and
    `ids`. A null or empty text produces only the end token. Every row is tokenized independently, even if its id is
    null or duplicated. Other columns are dropped.
    """
    prepare_workers(docs.sparkSession)
    tokenizer = Tokenizer.from_str(Path(vocabulary.path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    encoder = docs.sparkSession.sparkContext.broadcast(
        (WordEncoder if vocabulary.by_word else TextEncoder)(tokenizer)
    )
    tokenize = partial(
        _tokenize_batches,
        encoder=encoder,
        end=np.array([vocabulary.end_id], TOKEN_ID_DTYPE).tobytes(),
        capacity=capacity,
    )
    texts = docs.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary"
    )


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], encoder: Broadcast, end: bytes, capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        doc_ids = iter(batch["doc_id"].to_pylist())
        for chunk in iter_chunks(batch["text"]):
            pieces = []
            for token_ids, doc_id in zip(encoder.value.encode(chunk), doc_ids):
                token_bytes = token_ids.tobytes() + end
                for piece_index, start in enumerate(
                    range(0, len(token_bytes) // TOKEN_ID_DTYPE.itemsize, capacity)
                ):
                    piece_bytes = token_bytes[
                        start
                        * TOKEN_ID_DTYPE.itemsize : (start + capacity)
                        * TOKEN_ID_DTYPE.itemsize
                    ]
                    pieces.append(
                        (
                            doc_id,
                            piece_index,
                            start,
                            len(piece_bytes) // TOKEN_ID_DTYPE.itemsize,
                            piece_bytes,
                        )
                    )
            yield pa.RecordBatch.from_struct_array(
                pa.array(pieces, pa.struct(PIECE_SCHEMA))
            )

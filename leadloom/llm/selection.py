"""Select documents by id without shuffling the full text corpus.

Deduplication runs on narrow rows and then needs the text of only a minority of documents. A Bloom filter on their
ids, applied during the scan, keeps most other rows out of the shuffle.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.scratch import checkpoint_and_count

IDS_PER_WORD = 8
BITS_PER_ID = 3
# Caps the broadcast size. A fuller filter has more false positives, which costs time but does not affect results.
MOST_WORDS = 1 << 21
# Above this many ids per 64-bit word, the filter is saturated and nearly every row would pass.
MAX_IDS_PER_WORD = 48


def screen(docs: DataFrame, ids: DataFrame, count: int) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into (possible matches, definite non-matches) using a Bloom filter on `doc_id`.

    The filter is built from `ids`, which has `count` rows. Null is treated as a regular id.
    """
    if count > MOST_WORDS * MAX_IDS_PER_WORD:
        return docs, docs.limit(0)
    num_words = min(math.ceil(max(count, 1) / IDS_PER_WORD), MOST_WORDS)
    word_index, bit_mask = _place(F.col("doc_id"), num_words)
    bloom_filter = ids.groupBy(word_index.alias("word")).agg(
        F.bit_or(bit_mask).alias("filled")
    )
    hashed_docs = docs.select(
        F.struct("*").alias("row"), word_index.alias("word"), bit_mask.alias("bits")
    )
    joined = hashed_docs.join(F.broadcast(bloom_filter), "word", "left")
    might_contain = F.col("filled").bitwiseAND(F.col("bits")).eqNullSafe(F.col("bits"))
    return joined.filter(might_contain).select("row.*"), joined.filter(
        ~might_contain
    ).select("row.*")


def filter_kept_documents(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose `doc_id` is marked `kept` in `decisions`, preserving all columns.

    `decisions` must have a row for each row of `docs`. An id with multiple decisions is retained if any of them is
    `kept`, and null is treated as a regular id. Rows are deduplicated on id and text.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    flagged_ids, flagged_count = checkpoint_and_count(
        decisions_by_id.filter(~F.col("kept") | (F.col("rows") > 1))
    )
    candidates, unaffected = screen(docs, flagged_ids, flagged_count)
    dropped_ids = flagged_ids.filter(~F.col("kept")).select("doc_id").alias("dropped")
    retained = candidates.alias("own").join(
        dropped_ids,
        F.col("own.doc_id").eqNullSafe(F.col("dropped.doc_id")),
        "left_anti",
    )
    return unaffected.union(retained.dropDuplicates(["doc_id", "text"]))


def _place(doc_id: Column, num_words: int) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bit mask for an id."""
    id_hash = F.xxhash64(doc_id.cast("long"))
    one = F.lit(1).cast("long")
    bit_positions = (
        F.shiftrightunsigned(id_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_ID)
    )
    bit_mask = reduce(
        lambda left, right: left.bitwiseOR(right),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    return F.shiftrightunsigned(id_hash, 32) % num_words, bit_mask

"""Exact deduplication of incoming documents against a historical corpus indexed by a minimal perfect hash.

Texts are duplicates if they match after removing ASCII whitespace; null counts as empty. Each group's winner is the row
with the most code points, then the smallest `doc_id`, nulls last. Partial aggregation leaves one row per digest in each
task before the shuffle, so even a text that makes up a third of the corpus causes no skew.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.perfect_hash import NO_SLOT, PerfectHash, digest_words
from leadloom.llm.selection import screen
from leadloom.llm.texts import WHITESPACE
from leadloom.operators.joins import skew_join
from leadloom.scratch import pin, checkpoint_and_count
from leadloom.shipping import ship_library

DIGESTS_PER_SHARD = 16_384

GROUP_SCHEMA = "digest binary, winner_id long, winner_length long, group_size long"
GROUP_ARROW_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "winner_id": pa.int64(),
        "winner_length": pa.int64(),
        "group_size": pa.int64(),
    }
)


def remove_whitespace(text: Column | str) -> Column:
    """Normalize text for comparison by removing ASCII whitespace."""
    return reduce(
        lambda acc, char: F.replace(acc, F.lit(char)),
        WHITESPACE,
        F.coalesce(text, F.lit("")),
    )


def compute_fingerprints(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, the SHA-256 `digest` of its normalized text and its original `length`."""
    digest = F.unhex(F.sha2(remove_whitespace("text"), 256))
    length = F.coalesce(F.length("text"), F.lit(0))
    return docs.select(
        F.col("doc_id").cast("long"),
        digest.alias("digest"),
        length.cast("long").alias("length"),
    )


def group_by_digest(fingerprints: DataFrame) -> DataFrame:
    """Aggregate the output of `compute_fingerprints` into one `GROUP_SCHEMA` row per digest."""
    winner_key = F.min(_winner_sort_key(F.col("doc_id"), F.col("length")))
    return fingerprints.groupBy("digest").agg(
        *_winner_columns(winner_key), F.count("*").alias("group_size")
    )


@dataclass(frozen=True)
class DigestIndex:
    """Index of distinct historical digests. Each slot stores a full digest, its winner's id and length, and a count."""

    shards: DataFrame
    """One row per digest shard. Write this table to reuse the index in later runs."""

    @classmethod
    def build(
        cls, groups: DataFrame, shard_size: int = DIGESTS_PER_SHARD
    ) -> "DigestIndex":
        """Build an index from the output of `group_by_digest`."""
        ship_library(groups.sparkSession)
        groups, group_count = checkpoint_and_count(groups)
        shard_count = max(1, math.ceil(group_count / shard_size))
        entries = groups.select(
            _shard_id(shard_count), F.struct(*GROUP_ARROW_TYPE.names).alias("entry")
        )
        schema = f"shard long, levels array<long>, bits binary, slots array<struct<{GROUP_SCHEMA}>>"
        shards = entries.groupBy("shard").applyInArrow(_build_shard, schema)
        return cls(pin(shards.withColumn("shard_count", F.lit(shard_count))))

    def groups(self) -> DataFrame:
        """Return the indexed groups, one row per slot."""
        return self.shards.select(F.inline("slots"))

    def look_up(self, groups: DataFrame, max_groups: int) -> DataFrame:
        """Return each group as an `entry` struct with its matching `slot`, which is null on a miss.

        `max_groups` is an upper bound on the number of rows in `groups`.
        """
        ship_library(groups.sparkSession)
        (shard_count,) = self.shards.select("shard_count").first() or (1,)
        # Spread each shard's lookups over several tasks when the input is much larger than the history.
        slice_count = max(
            1, math.ceil(max_groups / (shard_count * 4 * DIGESTS_PER_SHARD))
        )
        slice_id = F.pmod(F.hash("digest"), F.lit(slice_count)).alias("slice")
        probes = groups.select(
            _shard_id(shard_count),
            slice_id,
            F.struct(*GROUP_ARROW_TYPE.names).alias("entry"),
        )
        shards = self.shards.withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.lit(slice_count - 1)))
        )
        cogrouped = probes.groupBy("shard", "slice").cogroup(
            shards.groupBy("shard", "slice")
        )
        return cogrouped.applyInArrow(
            _probe_shard, f"entry struct<{GROUP_SCHEMA}>, slot struct<{GROUP_SCHEMA}>"
        )

    def extended(self, matched: DataFrame) -> "DigestIndex":
        """Return a new index with the `matched` groups from `match_against_history` upserted by digest."""
        unchanged = self.groups().join(matched, "digest", "left_anti")
        return DigestIndex.build(unchanged.unionByName(matched.drop("is_repeat")))


def match_against_history(
    new_docs: DataFrame,
    index: DigestIndex,
    history: DataFrame,
    fingerprints: DataFrame | None = None,
) -> DataFrame:
    """Return one `GROUP_SCHEMA` row per distinct text in `new_docs`, also counting its duplicates in `history`.

    `is_repeat` flags texts found in the history. An index hit is accepted only if the winner it points to is still in
    `history` with the same normalized text. All other texts form new groups, whose winners are the documents to add to
    the corpus. Pass `fingerprints` to reuse the checkpointed output of `compute_fingerprints` for `new_docs`.
    """
    fingerprints = (
        pin(compute_fingerprints(new_docs)) if fingerprints is None else fingerprints
    )
    is_hit = F.col("slot").isNotNull()
    lookups, hit_count = checkpoint_and_count(
        index.look_up(group_by_digest(fingerprints), fingerprints.count()), is_hit
    )
    hits = lookups.filter(is_hit).select(
        "slot.digest", F.col("slot.winner_id").alias("doc_id")
    )
    candidates, candidate_count = checkpoint_and_count(
        skew_join(fingerprints, hits.select("digest"), ["digest"], "left_semi")
    )

    def get_normalized_texts(
        docs: DataFrame, ids: DataFrame, id_count: int
    ) -> DataFrame:
        return screen(docs.select("doc_id", "text"), ids, id_count)[0].withColumn(
            "text", remove_whitespace("text")
        )

    candidate_texts = (
        get_normalized_texts(new_docs, candidates, candidate_count)
        .select("text")
        .distinct()
    )
    candidate_texts = candidate_texts.withColumn(
        "digest", F.unhex(F.sha2("text", 256))
    ).join(hits, "digest")
    history_texts = get_normalized_texts(history, hits, hit_count).toDF(
        "held_id", "held_text"
    )
    is_match = F.col("doc_id").eqNullSafe(F.col("held_id")) & (
        F.col("text") == F.col("held_text")
    )
    false_hits = (
        candidate_texts.join(history_texts, is_match, "left_anti")
        .select("digest", F.lit(True).alias("refuted"))
        .distinct()
    )

    checked = lookups.select("entry.*", "slot").join(false_hits, "digest", "left")
    slot = F.when(F.col("refuted").isNull(), F.col("slot"))
    history_key = F.when(
        slot.isNotNull(), _winner_sort_key(slot["winner_id"], slot["winner_length"])
    )
    winner_key = F.least(
        history_key, _winner_sort_key(F.col("winner_id"), F.col("winner_length"))
    )
    size = F.col("group_size") + F.coalesce(slot["group_size"], F.lit(0))
    return pin(
        checked.select(
            "digest",
            *_winner_columns(winner_key),
            size.alias("group_size"),
            slot.isNotNull().alias("is_repeat"),
        )
    )


def find_exact_duplicates(new_docs: DataFrame, history: DataFrame) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for every row of both tables.

    The result does not depend on how rows are split between the tables, since a new document with more code points
    replaces the previous winner. Duplicate rows are all counted and get the same result. Either table may be empty.
    Other columns are dropped.
    """
    history_fingerprints = pin(compute_fingerprints(history))
    new_fingerprints = pin(compute_fingerprints(new_docs))
    index = DigestIndex.build(group_by_digest(history_fingerprints))
    matched = match_against_history(new_docs, index, history, new_fingerprints)
    updated_groups = matched.filter("is_repeat").drop("is_repeat")
    history_groups = (
        index.groups()
        .join(updated_groups, "digest", "left_anti")
        .unionByName(updated_groups)
    )

    def union_with_is_new(history_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return history_df.withColumn("is_new", F.lit(False)).unionByName(
            new_df.withColumn("is_new", F.lit(True))
        )

    groups = union_with_is_new(history_groups, matched.drop("is_repeat"))
    return skew_join(
        union_with_is_new(history_fingerprints, new_fingerprints),
        groups,
        ["digest", "is_new"],
    ).select(
        "doc_id",
        F.col("winner_id").alias("keep_id"),
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("winner_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _winner_sort_key(doc_id: Column, length: Column) -> Column:
    """Build a key that sorts the winner first: length descending, then `doc_id` ascending with nulls last."""
    return F.struct(
        (-length).alias("shortness"),
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
    )


def _winner_columns(sort_key: Column) -> list[Column]:
    return [
        sort_key["doc_id"].alias("winner_id"),
        (-sort_key["shortness"]).alias("winner_length"),
    ]


def _shard_id(shard_count: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(shard_count)).alias("shard")


def _build_shard(rows: pa.Table) -> pa.Table:
    entries = rows["entry"].combine_chunks()
    keys = digest_words(entries.field("digest"))
    hash_fn = PerfectHash.build(keys)
    slots = pa.ListArray.from_arrays(
        [0, len(keys)], entries.take(np.argsort(hash_fn.slots(keys)))
    )
    return pa.table(
        {
            "shard": rows["shard"][:1],
            "levels": [hash_fn.levels],
            "bits": [hash_fn.bits],
            "slots": slots,
        }
    )


def _probe_shard(asked: pa.Table, shard: pa.Table) -> pa.Table:
    entries = asked["entry"].combine_chunks().cast(GROUP_ARROW_TYPE)
    if not len(shard):
        return pa.table(
            {"entry": entries, "slot": pa.nulls(len(entries), GROUP_ARROW_TYPE)}
        )
    keys = digest_words(entries.field("digest"))
    slots = shard["slots"][0].values
    slot_indices = PerfectHash(
        shard["levels"][0].as_py(), shard["bits"][0].as_py()
    ).slots(keys)
    is_member = (slot_indices != NO_SLOT) & (
        digest_words(slots.field("digest"))[slot_indices] == keys
    ).all(axis=1)
    return pa.table(
        {"entry": entries, "slot": slots.take(pa.array(slot_indices, mask=~is_member))}
    )

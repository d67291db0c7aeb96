"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification on full shingle sets.

Candidate pairs are never materialized. The minimum id in an LSH bucket is its pivot, and all buckets with the same
pivot form a neighbourhood, so any two documents that share a band also share a neighbourhood. A neighbourhood's texts
are sent to one task as a group (a cell), which compares them exactly and returns one edge per document. A cluster of
near-duplicates is therefore shuffled once or twice, rather than once per band or candidate pair.

A neighbourhood too large for one cell is split into blocks, with the pivot replicated to each. This connects a large
cluster in linear time. Documents still in different components are then resolved exactly: those that share too few
shingles with other components to match are pruned, which eliminates candidates caused by shared boilerplate, and the
rest are compared one pair of blocks at a time.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.selection import screen
from leadloom.llm.shingles import (
    band_keys,
    exact_shingle_sets,
    shingle_sets,
    cluster_similar_sets,
    minhash_signatures,
)
from leadloom.llm.texts import Words, sizes_to_offsets, apply_text_udf
from leadloom.operators.components import connected_components
from leadloom.operators.groups import with_group_aggregates
from leadloom.operators.joins import skew_join
from leadloom.scratch import pin, checkpoint_and_count, checkpoint_and_aggregate

# Per-row overhead added to a document's word count to get its weight. This also bounds the number of rows in a cell.
WORDS_PER_ROW = 128


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if, after ASCII lowercasing, their shingle sets have a Jaccard similarity >= `percent` / 100."""

    percent: int = 80
    width: int = 5
    """Number of words per shingle."""
    band_rows: int = 6
    miss_rate: float = 1e-6
    """Probability that a pair exactly at the threshold shares no band. It drops steeply for more similar pairs."""

    @property
    def bands(self) -> int:
        """Number of LSH bands needed to achieve `miss_rate`."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate) / math.log(band_miss_prob))
            if band_miss_prob
            else 1
        )

    def summarize(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's weight, shingle count, shingle set digest and LSH band keys."""
        words = Words.of(pc.ascii_lower(texts))
        sets = shingle_sets(words, self.width)
        keys = band_keys(
            minhash_signatures(sets, self.bands * self.band_rows), self.band_rows
        )
        columns = {
            "weight": pa.array(words.counts + WORDS_PER_ROW),
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "bands": pa.ListArray.from_arrays(
                np.arange(len(sets) + 1) * self.bands, keys.ravel()
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    def shingles(self, texts: pa.Array) -> pa.ListArray:
        """Return the set of hashed shingles for each text."""
        sets = shingle_sets(Words.of(pc.ascii_lower(texts)), self.width)
        return pa.ListArray.from_arrays(
            sizes_to_offsets(list(map(len, sets))), np.concatenate(sets).view(np.int64)
        )

    def link(self, cell: pa.Table) -> pa.Table:
        """Return a spanning forest of the exactly verified matches among the rows of a cell."""
        words = Words.of(pc.ascii_lower(cell["text"].combine_chunks()))
        ids = cell["doc_id"].to_numpy()
        partner_ids = ids[
            cluster_similar_sets(exact_shingle_sets(words, self.width), self.percent)
        ]
        return pa.table(
            {
                "doc_id": ids[partner_ids != ids],
                "partner": partner_ids[partner_ids != ids],
            }
        )


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_words: int = 500_000,
) -> DataFrame:
    """Cluster near-duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the minimum id in the row's connected component, and `kept` is true if that is the row's own id.

    Null texts and texts without words have no shingles and no matches. Rows with a null id have no matches either; they
    are kept, with a null component. Rows with the same id are treated as one node and share its result. Empty input
    gives empty output, and other columns are dropped. `block_words` bounds the size of a cell, which holds at most two
    blocks, and does not affect the result.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    doc_id = F.col("doc_id")
    summary_schema = (
        "struct<weight long, n_shingles long, digest binary, bands array<long>>"
    )
    summary = apply_text_udf(docs, similarity.summarize, summary_schema).alias(
        "summary"
    )
    summaries = pin(docs.select(doc_id, summary).select(doc_id, "summary.*"))
    is_eligible = doc_id.isNotNull() & (F.col("n_shingles") > 0)

    # Documents with identical shingle sets have the same matches, so the minimum id represents the group.
    eligible = summaries.filter(is_eligible)
    by_digest = pin(
        with_group_aggregates(
            eligible, ["digest"], drawn_from=eligible, first=F.min(doc_id)
        )
    )
    members, count, max_blocks = _build_neighbourhoods(
        by_digest.filter(doc_id == F.col("first")), block_words
    )
    texts = pin(
        screen(docs, members, count)[0].filter(F.col("text").rlike(r"[^\x20\x09-\x0D]"))
    )

    own_block = F.array(_block(F.col("blocks")))
    blocks = F.when(doc_id == F.col("pivot"), _index_range(F.col("blocks"))).otherwise(
        own_block
    )
    edges = _verify_candidates(
        members.select("pivot", F.explode(blocks).alias("cell"), doc_id),
        texts,
        similarity,
    )
    components = connected_components(edges.union(by_digest.select(doc_id, "first")))
    if max_blocks > 1:
        cells = _remaining_cells(
            members.filter(F.col("blocks") > 1),
            components,
            texts,
            similarity,
            block_words,
        )
        if cells is not None:
            components = connected_components(
                components.union(_verify_candidates(cells, texts, similarity))
            )

    labelled = _with_component(summaries.select(doc_id, "n_shingles"), components)
    flagged = labelled.withColumn("kept", doc_id.eqNullSafe(F.col("component")))
    return flagged.withColumnRenamed("component", "component_id")


def _build_neighbourhoods(
    summaries: DataFrame, block_words: int
) -> tuple[DataFrame, int, int]:
    """Group candidate documents into neighbourhoods by the pivots of their LSH buckets.

    Return the members (`pivot`, `doc_id`, `weight` and the neighbourhood's number of `blocks`), their row count and the
    maximum number of blocks.
    """
    banded = summaries.select("doc_id", F.explode("bands").alias("band"))
    buckets = with_group_aggregates(
        banded, ["band"], drawn_from=banded, pivot=F.min("doc_id"), last=F.max("doc_id")
    )
    pairs = (
        buckets.filter(F.col("pivot") < F.col("last"))
        .select("pivot", "doc_id")
        .distinct()
    )
    weighted = pin(pairs.join(summaries.select("doc_id", "weight"), "doc_id"))
    sized = with_group_aggregates(
        weighted,
        ["pivot"],
        drawn_from=weighted,
        total=F.sum("weight"),
        size=F.count("*"),
    )
    num_blocks = _block_count(F.col("total"), F.col("size") - 1, block_words)
    members, (count, max_blocks) = checkpoint_and_aggregate(
        sized.select("pivot", "doc_id", "weight", num_blocks.alias("blocks")),
        F.count("*"),
        F.max("blocks"),
    )
    return members, count, max_blocks or 0


def _remaining_cells(
    members: DataFrame,
    components: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_words: int,
) -> DataFrame | None:
    """Return cells covering all pairs of `members` that could still merge two components, or None if there are none."""
    pivot = F.col("pivot")
    component = F.col("component")
    weight = F.col("weight")

    def find_unresolved(rows: DataFrame) -> tuple[DataFrame, int]:
        """Select and count rows of multi-component neighbourhoods, flagging those `inside` the heaviest component."""
        totals = rows.groupBy(pivot, component).agg(F.sum(weight).alias("weight"))
        stats = totals.groupBy(pivot).agg(
            F.max(F.struct(weight, component)).alias("main"),
            F.count("*").alias("parts"),
        )
        joined = skew_join(
            rows,
            stats.filter(F.col("parts") > 1),
            ["pivot"],
            "inner",
            drawn_from=members,
        )
        in_main = component == F.col("main.component")
        return checkpoint_and_count(
            joined.select(pivot, "doc_id", weight, component, in_main.alias("inside"))
        )

    # The pivot has already been compared with every member.
    unresolved, count = find_unresolved(
        _with_component(members.filter(F.col("doc_id") != pivot), components)
    )
    if count:
        candidates = _filter_candidates(unresolved, texts, similarity)
        unresolved, count = find_unresolved(
            pin(unresolved.join(candidates, "doc_id", "left_semi"))
        )
    if not count:
        return None

    # Blocks outside the heaviest component are numbered first. Pairs of blocks inside it need no comparison.
    in_main = F.col("inside")
    outer = F.col("outer")
    inner = F.col("inner")
    blocks = (
        _block_count(F.sum(F.when(side, weight)), F.count_if(side), block_words)
        for side in (~in_main, in_main)
    )
    block_counts = (
        unresolved.groupBy(pivot).agg(*blocks).toDF("pivot", "outer", "inner")
    )
    block_pairs = skew_join(unresolved, block_counts, ["pivot"]).select(
        pivot,
        "doc_id",
        F.when(in_main, outer + _block(inner)).otherwise(_block(outer)).alias("own"),
        F.explode(_index_range(F.when(in_main, outer).otherwise(outer + inner))).alias(
            "other"
        ),
    )
    cell_id = F.least("own", "other") * (1 << 32) + F.greatest("own", "other")
    return pin(block_pairs.select(pivot, cell_id.alias("cell"), "doc_id"))


def _filter_candidates(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the members that share enough shingles with other components for a cross-component match to be possible."""
    docs = texts.join(members.select("doc_id", "component").distinct(), "doc_id")
    # The hash distinguishes different texts with the same id.
    keys = ["doc_id", F.xxhash64("text").alias("version"), "component"]
    shingles = docs.select(
        *keys,
        F.explode(apply_text_udf(docs, similarity.shingles, "array<long>")).alias(
            "shingle"
        ),
    )
    shingle_stats = with_group_aggregates(
        shingles, ["shingle"], lowest=F.min("component"), highest=F.max("component")
    )
    meets_threshold = 100 * F.count_if(
        F.col("lowest") < F.col("highest")
    ) >= similarity.percent * F.count("*")
    return (
        shingle_stats.groupBy("doc_id", "version")
        .agg(meets_threshold.alias("enough"))
        .filter("enough")
    )


def _verify_candidates(
    cells: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def verify_cell(cell: pa.Table) -> pa.Table:
        return similarity.link(cell)

    cell_texts = skew_join(cells, texts.distinct(), ["doc_id"], "inner")
    return cell_texts.groupBy("pivot", "cell").applyInArrow(
        verify_cell, "doc_id long, partner long"
    )


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(
        components.withColumnRenamed("node", "doc_id"), "doc_id", "left"
    )
    return labelled.withColumn("component", F.coalesce("component", "doc_id"))


def _block_count(weight: Column, rows: Column, block_words: int) -> Column:
    return F.least(F.ceil(weight / block_words), rows)


def _block(num_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("pivot", "doc_id"), num_blocks)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)

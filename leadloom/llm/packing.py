"""Pack pieces into training sequences using best-fit decreasing bin packing (Ding et al., 2024).

Pieces are hash-partitioned into shards that are packed independently. Each shard is a representative sample of piece
lengths, so sharding costs about one partially filled sequence per shard, and no source or group of duplicates can
cause skew.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.shipping import ship_library

# A sequence id stores the bin index in this many low bits and the shard number in the bits above.
SEQUENCE_BITS = 32


class BestFitPacker:
    """Best-fit bin packer that indexes open bins by free space, using a segment tree of bin counts."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.leaves = 1 << capacity.bit_length()
        self.counts = [0] * (2 * self.leaves)
        self.bins_by_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, or a new one if none fits. Return the bin id and the item's offset."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"A piece must have 1 to {self.capacity} tokens, not {length}"
            )
        free_space = self._least_room_from(length)
        if free_space is None:
            bin_id, free_space, self.opened = (
                self.opened,
                self.capacity,
                self.opened + 1,
            )
        else:
            bin_id = self.bins_by_room[free_space].pop()
            self._count(free_space, -1)
        if free_space > length:
            self.bins_by_room[free_space - length].append(bin_id)
            self._count(free_space - length, 1)
        return bin_id, self.capacity - free_space

    def _least_room_from(self, length: int) -> int | None:
        node = self.leaves + length
        while not self.counts[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.counts[2 * node] else 2 * node + 1
        return node - self.leaves

    def _count(self, free_space: int, delta: int) -> None:
        node = self.leaves + free_space
        while node:
            self.counts[node] += delta
            node >>= 1


def estimate_shard_count(docs: DataFrame, docs_per_shard: int = 40_000) -> int:
    """Estimate the number of shards needed to pack `docs`, without tokenizing them."""
    return max(1, math.ceil(docs.count() / docs_per_shard))


def pack_pieces(pieces: DataFrame, capacity: int, shards: int) -> DataFrame:
    """Add `sequence_id` and `offset` to rows with `doc_id`, `piece` and a `length` from 1 to `capacity`.

    Spark sorts each shard by descending length, breaking ties by id and piece, so a task keeps only the open bins in
    memory. Duplicate rows and rows with a null id are each packed as separate items. Empty input gives empty output.
    Existing `sequence_id` and `offset` columns are replaced; other columns pass through.
    """
    ship_library(pieces.sparkSession)
    num_partitions = min(
        shards, int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    shard = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shards)).cast("int")
    sharded = pieces.drop("sequence_id", "offset").select(
        shard.alias("shard"), F.struct("*").alias("row")
    )
    sorted_pieces = sharded.repartitionById(
        num_partitions, "shard"
    ).sortWithinPartitions("shard", F.desc("row.length"), "row.doc_id", "row.piece")

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def pack_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return _assign_bins(batches, capacity)

    # Each assignment depends on the preceding rows, so the optimizer must treat the UDF as nondeterministic.
    # The token ids never leave the JVM.
    packed = sorted_pieces.withColumn(
        "place", pack_batches.asNondeterministic()("shard", "row.length")
    )
    return packed.select("row.*", "place.*")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its concatenated `ids` and the `pieces` that mark attention boundaries."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return packed.groupBy("sequence_id").agg(
        F.aggregate(
            sorted_pieces, F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
        ).alias("ids"),
        F.transform(sorted_pieces, lambda piece: piece.dropFields("ids")).alias(
            "pieces"
        ),
    )


def _assign_bins(
    batches: Iterator[tuple[pa.Array, pa.Array]], capacity: int
) -> Iterator[pa.StructArray]:
    current_shard, packer = None, None
    for shards, lengths in batches:
        assignments = []
        for shard, length in zip(shards.to_pylist(), lengths.to_pylist()):
            if shard != current_shard:
                current_shard = shard
                packer = BestFitPacker(capacity)
            bin_id, offset = packer.place(length)
            assignments.append((shard << SEQUENCE_BITS | bin_id, offset))
        yield pa.array(
            assignments, pa.struct({"sequence_id": pa.int64(), "offset": pa.int64()})
        )

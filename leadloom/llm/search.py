"""Exact top-k search by inner product over a forest of KD-trees, one for each shard of the vectors.

Blocks of queries visit the shards in growing waves. After each wave the results are merged, and every query takes its
kth result along to the next one, where it prunes subtrees and keeps hopeless results out of the shuffle. A task holds
one shard and one block.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.kd_tree import NO_ID, NO_SCORE, KdTree, TopKResults
from leadloom.operators.dedupe import deduplicate_by_key, top_n_per_key
from leadloom.scratch import pin, checkpoint_and_count, checkpoint_and_aggregate
from leadloom.shipping import ship_library

WAVE_GROWTH = 16
# Queries that lie close together open the same nodes, so they walk a tree in groups of at most this many.
QUERIES_PER_TRAVERSAL = 512
RESULT_SCHEMA = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class Forest:
    """A searchable index of every vector."""

    trees: DataFrame
    """`shard` and `tree`."""
    shards: int
    dimensions: int


def quantise(embeddings: DataFrame, scale: int = 64) -> DataFrame:
    """`vec_id` and `vector`, each component x of `embedding` as floor(`scale` * x). Other columns are dropped.

    Rows whose id or embedding is null, or that hold a null or non-finite component, are left out.
    """
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = embeddings.filter(F.col("vec_id").isNotNull() & is_finite)
    return usable.select(F.col("vec_id").cast("long"), vector.alias("vector"))


def build_forest(
    vectors: DataFrame, shard_size: int = 16_384, leaf_size: int = 256
) -> Forest:
    """Index a result of `quantise`. Shards are dealt by id, so copies of one vector do not crowd any of them.

    Shorter vectors count as padded with zeros. Repeated rows are separate candidates.
    """
    ship_library(vectors.sparkSession)
    vectors, (count, longest) = checkpoint_and_aggregate(
        vectors, F.count("*"), F.max(F.size("vector"))
    )
    shards = max(1, math.ceil(count / shard_size))
    dimensions = longest or 1

    def plant(rows: pa.Table) -> pa.Table:
        tree = KdTree.build(
            _to_padded_matrix(rows["vector"], dimensions),
            rows["vec_id"].to_numpy(),
            leaf_size,
        )
        return pa.table({"shard": rows["shard"][:1], "tree": [tree.to_bytes()]})

    dealt = vectors.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    return Forest(
        pin(dealt.groupBy("shard").applyInArrow(plant, "shard long, tree binary")),
        shards,
        dimensions,
    )


def search_top_k(
    queries: DataFrame, forest: Forest, k: int, block_size: int = 4096
) -> DataFrame:
    """The `k` highest scores of each query, or all if there are fewer: `query_id`, `rank` from 1, `vec_id`, `score`.

    `queries` is a result of `quantise`; of rows with the same id, the least vector is asked. A query never finds its
    own id, and ties go to the smaller id. No queries or no vectors give no rows.
    """
    ship_library(queries.sparkSession)
    queries, count = checkpoint_and_count(
        deduplicate_by_key(queries, ["vec_id"], ["vector"]).toDF("query_id", "vector")
    )
    blocks = max(1, math.ceil(count / block_size))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)))
    unbounded = queries.withColumns(
        {"floor_id": F.lit(NO_ID), "floor_score": F.lit(NO_SCORE)}
    )

    def leading(results: DataFrame) -> DataFrame:
        return top_n_per_key(
            results, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )

    best = leading(_search_shards(unbounded, blocks, forest, range(1), k))
    visited = 1
    while visited < forest.shards:
        best = pin(best)
        wave = range(visited, min(visited * WAVE_GROWTH, forest.shards))
        floors = best.filter(F.col("rank") == k).selectExpr(
            "query_id", "vec_id AS floor_id", "score AS floor_score"
        )
        found = _search_shards(
            queries.join(floors, "query_id", "left"), blocks, forest, wave, k
        )
        best = leading(best.drop("rank").unionByName(found))
        visited = wave.stop
    return best.select("query_id", "rank", "vec_id", "score")


def _search_shards(
    queries: DataFrame, blocks: int, forest: Forest, wave: range, k: int
) -> DataFrame:
    """What the shards of a wave hold above each query's floor, at most `k` results from each."""
    dimensions = forest.dimensions

    def search(asked: pa.Table, trees: pa.Table) -> pa.Table:
        found = [np.empty((3, 0), np.int64)]
        if len(asked) and len(trees):
            found += _search_block(
                KdTree.from_bytes(trees["tree"][0].as_py()), asked, dimensions, k
            )
        return pa.table(
            list(np.concatenate(found, axis=1)), ["query_id", "vec_id", "score"]
        )

    def for_each(rows: DataFrame, name: str, numbers: range) -> DataFrame:
        return rows.withColumn(
            name,
            F.explode(F.sequence(F.lit(numbers[0]).cast("long"), F.lit(numbers[-1]))),
        )

    # A cell is small to read and long to compute, so the number of tasks must not be left to the size of the shuffle.
    tasks = min(
        blocks * len(wave), 16 * queries.sparkSession.sparkContext.defaultParallelism
    )
    trees = forest.trees.filter(F.col("shard").between(wave[0], wave[-1]))
    asked, planted = (
        side.repartition(tasks, "shard", "block").groupBy("shard", "block")
        for side in (
            for_each(queries, "shard", wave),
            for_each(trees, "block", range(blocks)),
        )
    )
    return asked.cogroup(planted).applyInArrow(search, RESULT_SCHEMA)


def _search_block(
    tree: KdTree, asked: pa.Table, dimensions: int, k: int
) -> list[np.ndarray]:
    vectors = _to_padded_matrix(asked["vector"], dimensions)
    ids = asked["query_id"].to_numpy()
    floor_scores = asked["floor_score"].fill_null(NO_SCORE).to_numpy()
    floor_ids = asked["floor_id"].fill_null(NO_ID).to_numpy()
    found = []
    for group in KdTree.build(
        vectors, np.arange(len(ids)), QUERIES_PER_TRAVERSAL
    ).leaves():
        leaders = TopKResults(floor_scores[group], floor_ids[group], k)
        tree.search(vectors[group], ids[group], leaders)
        is_new = (leaders.scores != floor_scores[group, None]) | (
            leaders.ids != floor_ids[group, None]
        )
        found.append(
            np.stack(
                [
                    ids[group][is_new.nonzero()[0]],
                    leaders.ids[is_new],
                    leaders.scores[is_new],
                ]
            )
        )
    return found


def _to_padded_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Vectors as rows, padded with zeros. Components beyond `dimensions` would meet only zeros, and are cut."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), max(dimensions, lengths.max())), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dimensions]

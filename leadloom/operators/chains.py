"""Traversal of linked lists of any length.

Short chains are collected into one row and traversed there. Long chains use pointer doubling
(Wyllie, 1979), which takes log2(n) joins for n nodes and never collects a chain in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.operators.joins import skew_join
from leadloom.scratch import pin, checkpoint_and_count

MAX_SHORT_CHAIN_LENGTH = 256


def walk_chains(
    nodes: DataFrame, max_short_length: int = MAX_SHORT_CHAIN_LENGTH
) -> DataFrame:
    """Traverse each chain from its head until it ends or would revisit a node.

    `nodes` has `chain`, a unique `node`, an `address` that is unique in the chain and null at its head, a
    nullable `next_address`, and a `weight`. The result has `chain`, a 1-based `step`, `node`, `weight_so_far`
    and, on the last node visited, the `ending`: 'done', 'gap' or 'loop'.
    """
    nodes = pin(nodes)
    long_chains, long_count = checkpoint_and_count(
        nodes.groupBy("chain").count().filter(F.col("count") > max_short_length)
    )
    if not long_count:
        return _walk_short_chains(nodes)
    short_df, long_df = (
        skew_join(nodes, long_chains, ["chain"], how)
        for how in ("left_anti", "left_semi")
    )
    return _walk_short_chains(short_df).unionByName(_walk_by_pointer_doubling(long_df))


def _termination_reason(has_next: Column) -> Column:
    return (
        F.when(F.col("next_address").isNull(), "done")
        .when(has_next, "loop")
        .otherwise("gap")
    )


def _walk_short_chains(nodes: DataFrame) -> DataFrame:
    node_struct = F.struct("node", "next_address", "weight")
    address = F.col("address")
    chains = nodes.groupBy("chain").agg(
        F.collect_list(F.when(address.isNull(), node_struct)).alias("start"),
        F.map_from_entries(
            F.collect_list(F.when(address.isNotNull(), F.struct(address, node_struct)))
        ).alias("at"),
    )
    nodes_by_address = F.col("at")

    def extend_path(path: Column, _: Column) -> Column:
        next_node = nodes_by_address[F.try_element_at(path, F.lit(-1))["next_address"]]
        return F.when(
            ~F.array_contains(path["node"], next_node["node"]),
            F.array_append(path, next_node),
        ).otherwise(path)

    path = F.col("path")
    steps = chains.withColumn(
        "path", F.aggregate(F.map_keys(nodes_by_address), "start", extend_path)
    ).select(
        "chain",
        F.size(path).alias("steps"),
        nodes_by_address[F.try_element_at(path, F.lit(-1))["next_address"]]
        .isNotNull()
        .alias("loops"),
        F.posexplode_outer(path).alias("index", "member"),
    )
    steps = steps.filter(F.col("index").isNotNull()).select(
        "*", (F.col("index") + 1).alias("step"), "member.*"
    )
    return steps.select(
        "chain",
        "step",
        "node",
        F.sum("weight")
        .over(Window.partitionBy("chain").orderBy("step"))
        .alias("weight_so_far"),
        F.when(
            F.col("step") == F.col("steps"), _termination_reason(F.col("loops"))
        ).alias("ending"),
    )


def _walk_by_pointer_doubling(nodes: DataFrame) -> DataFrame:
    """Traverse chains by doubling the visited prefix and jump length each iteration, skipping finished chains."""
    targets = nodes.select(
        "chain", F.col("address").alias("next_address"), F.col("node").alias("next")
    )
    nodes = pin(skew_join(nodes, targets, ["chain", "next_address"]))
    visited = nodes.filter(F.col("address").isNull()).select(
        "chain",
        "node",
        F.lit(1).alias("step"),
        F.lit(0).cast("bigint").alias("weight_before"),
    )
    pointers = nodes.filter(F.col("next").isNotNull()).select(
        "chain", "node", "next", "weight"
    )
    jump_length = 1
    while True:
        by_target = visited.join(pointers.drop("chain"), "node").groupBy(
            "chain", F.col("next").alias("node")
        )
        # A node in a cycle can be reached more than once; keep the earliest step.
        frontier = by_target.agg(
            (F.min("step") + jump_length).alias("step"),
            F.min_by(F.col("weight_before") + F.col("weight"), "step").alias(
                "weight_before"
            ),
        )
        is_active = F.col("step") == 2 * jump_length
        frontier, active_count = checkpoint_and_count(
            frontier.join(visited, "node", "left_anti"), is_active
        )
        visited = visited.unionByName(frontier)
        if not active_count:
            break
        pointers = pin(
            _double_pointers(
                skew_join(
                    pointers,
                    frontier.filter(is_active).select("chain"),
                    ["chain"],
                    "left_semi",
                )
            )
        )
        jump_length *= 2

    last_nodes = visited.groupBy("chain").agg(
        F.max_by("node", "step").alias("node"), F.lit(True).alias("is_last")
    )
    return (
        visited.join(nodes.drop("chain"), "node")
        .join(last_nodes.drop("chain"), "node", "left")
        .select(
            "chain",
            "step",
            "node",
            (F.col("weight_before") + F.col("weight")).alias("weight_so_far"),
            F.when(
                F.col("is_last"), _termination_reason(F.col("next").isNotNull())
            ).alias("ending"),
        )
    )


def _double_pointers(pointers: DataFrame) -> DataFrame:
    next_hops = pointers.select(
        F.col("node").alias("next"),
        F.col("next").alias("far"),
        F.col("weight").alias("added"),
    )
    return skew_join(pointers, next_hops, ["next"], "inner").select(
        "chain",
        "node",
        F.col("far").alias("next"),
        (F.col("weight") + F.col("added")).alias("weight"),
    )

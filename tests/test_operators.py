"""Test the generic operators against brute-force results, forcing the plans used for large, skewed data."""

import itertools
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from leadloom.operators import ordered
from leadloom.operators.chains import walk_chains
from leadloom.operators.components import connected_components
from leadloom.operators.dedupe import deduplicate_by_key, nulls_last
from leadloom.operators.groups import with_group_aggregates
from leadloom.operators.hashing import join_with_key_hash
from leadloom.operators.joins import filter_new_rows, skew_join
from leadloom.operators.similar_sets import find_similar_sets
from leadloom.operators.skew import ROWS_PER_SLICE_SETTING, SLICES, find_hot_keys
from leadloom.operators.spelling import match_within_one_edit
from tests.support import make_df, sort_rows, collect_rows, settings, collect_values

pytestmark = pytest.mark.usefixtures("large_data_plans")


def generate_skewed_keys(rng, count, hot_key):
    return [
        (
            hot_key
            if rng.random() < 0.4
            else rng.choice([None, *"abcdefghijklmnopqrstuvw"])
        )
        for _ in range(count)
    ]


def get_largest_partition_share(df):
    sizes = [
        size
        for _, size in df.withColumn("task", F.spark_partition_id())
        .groupBy("task")
        .count()
        .collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize(
    ("how", "many"),
    [
        ("inner", False),
        ("left", False),
        ("left_semi", False),
        ("left_anti", False),
        ("inner", True),
        ("left", True),
    ],
)
def test_skew_join_matches_standard_join(spark, how, many):
    rng = random.Random(1)
    left_keys = (
        generate_skewed_keys(rng, 90, "a") + [None] * 20 + ["hot and unmatched"] * 20
    )
    left_df = make_df(
        spark, "key string, x int", [(key, rng.randrange(3)) for key in left_keys]
    )
    right_keys = generate_skewed_keys(rng, 40, "b") + ["a"] * 12 + [None] * 12
    right_df = make_df(
        spark, "key string, y int", [(key, rng.randrange(3)) for key in right_keys]
    )
    joined_df = skew_join(left_df, right_df, ["key"], how, many=many)
    assert joined_df.columns == left_df.join(right_df, "key", how).columns
    assert collect_rows(joined_df) == collect_rows(left_df.join(right_df, "key", how))


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_skew_join_distributes_hot_key_across_partitions(spark, hot_side):
    skewed_df = spark.range(4000).select(
        (F.col("id") > 4000).cast("int").alias("key"), F.col("id").alias("x")
    )
    lookup_df = spark.range(5).select(F.col("id").cast("int").alias("key"))
    with settings(spark, {"spark.sql.shuffle.partitions": "8"}):
        left_df, right_df = (
            (skewed_df, lookup_df) if hot_side == "left" else (lookup_df, skewed_df)
        )
        assert get_largest_partition_share(left_df.join(right_df, "key")) == 1
        assert (
            get_largest_partition_share(
                skew_join(left_df, right_df, ["key"], "inner", many=True)
            )
            < 0.35
        )


def test_skew_join_is_correct_with_hot_keys_from_another_table(spark):
    source_df = make_df(
        spark,
        "key string, x int",
        [(key, x) for key in "aaab" for x in range(8)] + [("c", 99)] * 50,
    )
    left_df = source_df.filter("x < 99")
    right_df = make_df(spark, "key string, y int", [("a", 1), ("c", 2)])
    assert collect_rows(
        skew_join(left_df, right_df, ["key"], drawn_from=source_df)
    ) == collect_rows(left_df.join(right_df, "key", "left"))


def test_mismatched_join_key_types_raise_type_error(spark):
    with pytest.raises(TypeError, match="id"):
        join_with_key_hash(
            spark.range(3), make_df(spark, "id int", [(1,)]), ["id"], "inner"
        )


def test_detects_hot_key_among_many_low_frequency_keys(spark):
    df = spark.range(90_000).select(
        F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 5_000).alias("key")
    )
    with settings(spark, {ROWS_PER_SLICE_SETTING: "4000"}):
        hot_keys_df = (
            find_hot_keys(df, ["key"])
            .with_slices(df.distinct())
            .filter(F.col(SLICES) > 1)
        )
        assert collect_rows(hot_keys_df) == [(-1, pytest.approx(8, abs=1))]
        assert find_hot_keys(df.filter("key >= 0"), ["key"]) is None


def test_group_aggregates_match_window_without_partition_skew(spark):
    key = F.when(F.col("id") % 10 > 0, "hot").otherwise(
        (F.col("id") % 1000).cast("string")
    )
    df = spark.range(0, 4000, numPartitions=8).select(key.alias("key"), "id")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4m"}):
        result_df = with_group_aggregates(
            df, ["key"], size=F.count("*"), first=F.min("id")
        )
        assert get_largest_partition_share(result_df) < 0.2
    expected_df = df.selectExpr(
        "*", "count(*) OVER (PARTITION BY key)", "min(id) OVER (PARTITION BY key)"
    )
    assert result_df.columns == ["key", "id", "size", "first"] and collect_rows(
        result_df
    ) == collect_rows(expected_df)


def test_group_aggregates_preserve_rows_with_hot_null_key(spark):
    df = spark.range(400).select(F.when(F.col("id") % 2 == 0, F.col("id")).alias("key"))
    assert (
        collect_values(with_group_aggregates(df, ["key"], size=F.count("*")), "size")
        == [1] * 200 + [200] * 200
    )


def test_null_key_is_always_treated_as_new(spark):
    batch_df = make_df(spark, "key string", [("a",), ("A",), ("",), (None,)])
    stored_df = make_df(spark, "key string", [("a",), ("a",), (None,)])
    assert collect_values(filter_new_rows(batch_df, stored_df, "key"), "key") == [
        "",
        "A",
        None,
    ]
    assert collect_values(
        deduplicate_by_key(
            batch_df.union(batch_df), ["key"], ["key"], unless_in=stored_df
        ),
        "key",
    ) == ["", "A", None]


@pytest.mark.parametrize("partitions", [1, 5])
def test_deduplication_is_independent_of_partitioning(spark, partitions):
    df = make_df(
        spark,
        "key string, rank int",
        [("a", None), ("a", 2), ("a", 1), (None, 4), (None, 3), ("b", None)],
    )
    deduplicated_df = deduplicate_by_key(
        df.repartition(partitions), ["key"], nulls_last("rank")
    )
    assert collect_rows(deduplicated_df) == [("a", 1), ("b", None), (None, 3)]


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_values_carry_across_range_partitions(spark, keys):
    rng = random.Random(2)
    key_values = [
        key or "second hot"
        for key in generate_skewed_keys(rng, 120, "hot") + [None] * 50
    ]
    rows = [
        (key, position, rng.randrange(9), rng.choice([None] * 30 + [position]))
        for position, key in enumerate(key_values)
    ]
    partitioned_df = ordered.range_partition_hot_keys(
        make_df(spark, "key string, place int, amount int, rare int", rows),
        keys,
        ["place"],
    )
    assert (
        len(set(collect_values(partitioned_df.filter("key = 'hot'"), ordered.RANGE)))
        > 1
    )

    amount = F.col("amount")
    result_df = ordered.with_running_values(
        partitioned_df,
        keys,
        ["place"],
        total=ordered.total(amount),
        latest=ordered.last_non_null(F.col("rare")),
        before=ordered.lag_value(amount),
        after=ordered.lead_value(amount),
    )
    expected = []
    for key, position, _, _ in rows:
        group_rows = [row for row in rows if not keys or row[0] == key]
        window_rows = [row for row in group_rows if row[1] <= position]
        padded_amounts = [None, *(row[2] for row in group_rows), None]
        latest = next(
            (row[3] for row in reversed(window_rows) if row[3] is not None), None
        )
        lag_amount = padded_amounts[len(window_rows) - 1]
        lead_amount = padded_amounts[len(window_rows) + 1]
        expected.append(
            (
                position,
                sum(row[2] for row in window_rows),
                latest,
                lag_amount,
                lead_amount,
            )
        )
    assert (
        collect_rows(result_df, "place", "total", "latest", "before", "after")
        == expected
    )


def traverse_linked_lists(nodes):
    for chain in {row[0] for row in nodes}:
        by_address = {
            address: row for row in nodes if row[0] == chain for address in [row[2]]
        }
        visited, total, row = set(), 0, by_address.get(None)
        while row:
            _, node, address, next_address, weight = row
            visited.add(address)
            total += weight
            stop_reason = (
                "done"
                if next_address is None
                else (
                    "gap"
                    if next_address not in by_address
                    else "loop" if next_address in visited else None
                )
            )
            yield chain, len(visited), node, total, stop_reason
            row = None if stop_reason else by_address[next_address]


@pytest.mark.parametrize("short_chain", [0, 6, 1000])
def test_walk_chains_in_row_and_pointer_doubling_match_reference(spark, short_chain):
    rng = random.Random(3)
    ids = itertools.count()
    nodes = []
    chain_specs = itertools.product([1, 2, 3, 4, 8, 9, 37], [None, 999, 1, 2, "itself"])
    for chain, (length, last_target) in enumerate(chain_specs):
        targets = [
            *range(1, length),
            length - 1 if last_target == "itself" else last_target,
        ]
        nodes += [
            (chain, next(ids), position or None, next_address, rng.randrange(5))
            for position, next_address in enumerate(targets)
        ]
        nodes += [(chain, next(ids), 500, 1, 7), (chain, next(ids), 501, 501, 7)]
    nodes.append((-1, next(ids), 5, None, 1))
    nodes_df = make_df(
        spark,
        "chain bigint, node bigint, address bigint, next_address bigint, weight bigint",
        nodes,
    )
    assert collect_rows(walk_chains(nodes_df, short_chain)) == sort_rows(
        traverse_linked_lists(nodes)
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(4)
    path = rng.sample(range(1000), 120)
    edges = [
        *itertools.pairwise(path),
        *((1500, leaf) for leaf in range(1450, 1550)),
        (1600, 1600),
    ]
    edges += [(rng.randrange(2000, 2150), rng.randrange(2000, 2150)) for _ in range(90)]
    components = {node: {node} for edge in edges for node in edge}
    for left, right in edges:
        merged = components[left] | components[right]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert collect_rows(
        connected_components(make_df(spark, "a bigint, b bigint", edges))
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("jaccard", "min_shared", "sided"),
    [(Fraction(1, 10), 3, False), (Fraction(1, 2), 1, True), (Fraction(1), 1, False)],
)
def test_find_similar_sets_matches_brute_force(spark, jaccard, min_shared, sided):
    rng = random.Random(5)
    item_weights = [1 / rank for rank in range(1, 81)]
    sample_sizes = [1, 2, 4, 7, 20, 90]
    sets = {
        owner: set(rng.choices(range(80), item_weights, k=rng.choice(sample_sizes)))
        for owner in range(90)
    }
    members_df = make_df(
        spark,
        "owner int, item int",
        [(owner, item) for owner, items in sets.items() for item in items],
    )
    pairs_df = find_similar_sets(
        members_df.withColumn("side", F.col("owner") % 3 == 0) if sided else members_df,
        jaccard,
        min_shared,
    )
    expected = [
        (left, right, len(sets[left] & sets[right]))
        for left, right in itertools.combinations(sets, 2)
        if len(sets[left] & sets[right])
        >= max(min_shared, jaccard * len(sets[left] | sets[right]))
        and (not sided or (left % 3 == 0) != (right % 3 == 0))
    ]
    assert expected
    assert (
        collect_rows(
            pairs_df, F.least("small", "large"), F.greatest("small", "large"), "shared"
        )
        == expected
    )


def test_match_within_one_edit_counts_code_points(spark):
    left_df = make_df(
        spark, "a string", [("acmelabs",), ("acmelabs",), ("short",), ("🌱garden",)]
    )
    texts = [
        "acmelabs",
        "acmelab",
        "xacmelabs",
        "ácmelabs",
        "amcelabs",
        "short",
        "shorts",
        "garden",
        "🌳garden",
    ]
    assert collect_rows(
        match_within_one_edit(
            left_df, make_df(spark, "b string", [(text,) for text in texts]), shortest=6
        )
    ) == [
        ("acmelabs", "acmelab", 1),
        ("acmelabs", "acmelabs", 0),
        ("acmelabs", "xacmelabs", 1),
        ("acmelabs", "ácmelabs", 1),
        ("short", "short", 0),
        ("🌱garden", "garden", 1),
        ("🌱garden", "🌳garden", 1),
    ]

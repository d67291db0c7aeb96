"""Tests that compare sketch estimates with exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from leadloom.plans import sketches
from leadloom.sketches.heavy_hitters import estimate_frequent_posts
from leadloom.sketches.reach import (
    estimate_post_reach,
    estimate_reaction_delay_quantiles,
    estimate_rolling_reach,
)
from tests.support import connect_duckdb, at_hour, reactions, collect_rows, make_touch


@pytest.fixture(scope="module")
def exact(medium_sample):
    connection = connect_duckdb(medium_sample)
    return lambda query: connection.execute(query).fetchall()


def assert_close(pairs):
    errors = [(abs(estimate - expected), expected) for estimate, expected in pairs]
    assert all(error <= max(0.15 * expected, 5) for error, expected in errors)
    assert sum(
        error <= max(0.05 * expected, 2) for error, expected in errors
    ) >= 0.95 * len(errors)


def test_post_reach(spark, medium_sample, exact):
    expected = exact("""
        SELECT post_url, count(*), count(DISTINCT profile_link) FROM engagements
        WHERE post_url IS NOT NULL AND profile_link IS NOT NULL GROUP BY ROLLUP (post_url) ORDER BY ALL
    """)
    estimates = collect_rows(sketches.approx_post_reach(spark, medium_sample))
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    assert_close(
        (estimate[2], exact_row[2]) for estimate, exact_row in zip(estimates, expected)
    )


def test_high_cardinality_reach_is_unaffected_by_duplicates(spark):
    export_df = spark.range(300_000).select(
        F.col("id").cast("string").alias("profile_link"),
        (F.col("id") % 15 == 0).cast("string").alias("post_url"),
    )
    baseline = collect_rows(
        estimate_post_reach(export_df.coalesce(1)), "post_url", "profiles"
    )
    assert_close(
        zip([profiles for _, profiles in baseline], [280_000, 20_000, 300_000])
    )
    assert (
        collect_rows(
            estimate_post_reach(export_df.union(export_df).repartition(7)),
            "post_url",
            "profiles",
        )
        == baseline
    )


def test_rolling_reach(spark, medium_sample, exact):
    expected = exact("""
        WITH seen AS (
            SELECT source_user_id AS account, scraped_at::DATE AS day, profile_link FROM engagements
            WHERE profile_link IS NOT NULL AND scraped_at IS NOT NULL
        )
        SELECT d.account, d.day, count(*) FILTER (s.day = d.day), count(DISTINCT profile_link) FILTER (s.day = d.day),
            count(DISTINCT profile_link) FILTER (s.day > d.day - 7), count(DISTINCT profile_link)
        FROM (SELECT DISTINCT account, day FROM seen) d
        JOIN seen s ON s.account IS NOT DISTINCT FROM d.account AND s.day <= d.day
        GROUP BY d.account, d.day ORDER BY ALL
    """)
    estimates = collect_rows(sketches.approx_rolling_reach(spark, medium_sample))
    assert [row[:3] for row in estimates] == [row[:3] for row in expected]
    assert_close(
        pair
        for estimate, exact_row in zip(estimates, expected)
        for pair in zip(estimate[3:], exact_row[3:])
    )


def test_reaction_delay_quantiles(spark, medium_sample, exact):
    delays = defaultdict(list)
    for account, delay in exact("""
        SELECT source_user_id,
            (epoch_us(scraped_at) - min(epoch_us(scraped_at)) OVER (PARTITION BY post_url)) // 1000000
        FROM (
            SELECT * FROM engagements WHERE profile_link || post_url IS NOT NULL AND scraped_at IS NOT NULL
            QUALIFY row_number() OVER (PARTITION BY profile_link, post_url ORDER BY scraped_at, row_seq) = 1
        ) ORDER BY 2
    """):
        delays[account].append(delay)
    estimates = sketches.approx_reaction_delay_quantiles(spark, medium_sample).collect()
    assert {row.source_user_id: row.reactions for row in estimates} == {
        key: len(values) for key, values in delays.items()
    }
    for account, count, *quantiles in estimates:
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            ranks = [
                rank for rank, delay in enumerate(delays[account], 1) if delay == value
            ]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.005 * count + 1
            )


def test_low_cardinality_estimates_are_exact_with_null_and_empty_values(spark):
    events = [
        ("a", "p", 0),
        ("a", "p", 1),
        ("", "p", 24 * 6),
        ("A", None, 24 * 7),
        ("c", "q", 24 * 30),
        (None, "p", -5),
    ]
    rows = [
        make_touch(profile, post, scraped_at=at_hour(hour))
        for profile, post, hour in events
    ]
    export_df = reactions(
        spark, [*rows, make_touch("untimed", "p", source_user_id="007")]
    )
    assert collect_rows(estimate_post_reach(export_df)) == [
        ("p", 4, 3),
        ("q", 1, 1),
        (None, 5, 4),
    ]
    assert [row[2:] for row in collect_rows(estimate_rolling_reach(export_df))] == [
        (2, 1, 1, 1),
        (1, 1, 2, 2),
        (1, 1, 2, 3),
        (1, 1, 1, 4),
    ]
    six_days = 6 * 24 * 3600
    assert collect_rows(estimate_reaction_delay_quantiles(export_df)) == [
        (None, 3, 0, six_days, six_days)
    ]
    assert collect_rows(estimate_frequent_posts(export_df)) == [
        ("p", 5, 6),
        ("q", 1, 6),
    ]


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    total_rows, row_id = 400_000, F.col("id")
    post_col = (
        F.when(row_id % 3 == 0, "viral")
        .when(
            row_id % 3000 < 150,
            F.concat(F.lit("edge"), F.floor(F.sqrt(F.pmod(F.hash(row_id), 1600)))),
        )
        .otherwise(row_id.cast("string"))
    )
    export_df = spark.range(total_rows).select(post_col.alias("post_url"))
    exact_counts = dict(
        export_df.groupBy("post_url").count().filter("count > 1").collect()
    )
    estimates = estimate_frequent_posts(
        export_df.union(spark.sql("SELECT NULL"))
    ).collect()
    assert {
        post for post, count in exact_counts.items() if count >= 0.001 * total_rows
    } <= {row.post_url for row in estimates}
    for row in estimates:
        assert (
            exact_counts[row.post_url] >= 0.0005 * total_rows
            and row.total_rows == total_rows
        )
        assert abs(row.estimated_rows - exact_counts[row.post_url]) <= math.ceil(
            0.0005 * total_rows
        )

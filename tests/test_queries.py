"""Run every named query on the sample data, a deliberately dirty copy of it, and empty tables."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadloom.plans.catalog import get_named_queries
from leadloom.plans.sql import statement, list_statement_names
from leadloom.sources.datasets import TABLE_SCHEMAS
from tests.support import LARGE_DATA_PLANS, assert_same_rows, connect_duckdb, settings

# Table name -> (non-nullable columns, whether the first of them is a unique key, columns to skew).
TABLE_SPECS = {
    "engagements": (
        ["row_seq", "export_date"],
        True,
        ["profile_link", "post_url", "scraped_at", "export_date"],
    ),
    "export_files": (TABLE_SCHEMAS["export_files"].names, True, ["content"]),
    "post_links": (TABLE_SCHEMAS["post_links"].names, True, ["link", "id"]),
    "stored_contacts": (["platform"], False, ["profile_link", "post_id", "occupation"]),
    "stored_companies": (
        TABLE_SCHEMAS["stored_companies"].names,
        False,
        ["company_id"],
    ),
    "stored_posts": (["platform"], False, ["post_url", "post_id"]),
    "crm_pages": (
        ["page_id", "listing_id", "list_id", "snapshot_date", "fetched_at"],
        True,
        ["body", "listing_id"],
    ),
    "org_profiles": (["domain", "fetched_at"], True, ["body"]),
    "delivery_log": (["attempt_id", "sent_at"], False, ["profile_link", "sent_at"]),
    "directory_replies": (["reply_id", "domain"], True, ["domain"]),
    "post_sheet_versions": (
        TABLE_SCHEMAS["post_sheet_versions"].names,
        True,
        ["link", "id"],
    ),
}

# Data directory fixture name -> Spark session config used to query it.
CASES = {
    "small_sample": {},
    "rough_sample": {
        **LARGE_DATA_PLANS,
        "spark.sql.session.timeZone": "America/Los_Angeles",
    },
    "empty_tables": {},
}


@pytest.fixture(scope="module")
def rough_sample(small_sample, tmp_path_factory):
    """Copy the sample with nulls, duplicates, skew (one value in a third of the rows) and random row order."""
    data_dir = tmp_path_factory.mktemp("rough")
    rng = random.Random(7)
    hot_values = {}
    for name, (non_null_columns, has_unique_key, skewed_columns) in TABLE_SPECS.items():
        table = pq.read_table(f"{small_sample}/{name}.parquet")
        rows = table.to_pylist()
        for column in skewed_columns:
            longest_value = max(rows[:20], key=lambda row: len(str(row[column])))[
                column
            ]
            hot_value = hot_values.setdefault(
                name if column == "body" else column, longest_value
            )
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_value
        for row in rows:
            row.update(
                {
                    column: None
                    for column in row
                    if column not in non_null_columns and rng.random() < 0.06
                }
            )
        if not has_unique_key:
            rows += rng.choices(rows, k=len(rows) // 4)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_tables(small_sample, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{small_sample}/{name}.parquet").empty_table(),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, request):
    """Run every selected query on every dataset, concurrently because a single small query leaves cores idle."""
    selected_tests = [
        item for item in request.session.items if "results" in item.fixturenames
    ]
    query_names = sorted({item.callspec.params["name"] for item in selected_tests})

    def run_query(name, data_dir):
        df = get_named_queries()[name](spark, data_dir)
        return df.dtypes, df.collect()

    futures = {}
    for case, case_settings in CASES.items():
        data_dir = request.getfixturevalue(case)
        with settings(spark, case_settings), ThreadPoolExecutor(5) as pool:
            futures |= {
                (name, case): pool.submit(run_query, name, data_dir)
                for name in query_names
            }
    return lambda name, case: futures[name, case].result()


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("name", list_statement_names())
def test_query_matches_reference_sql(results, request, name, case):
    dtypes, rows = results(name, case)
    expected = connect_duckdb(request.getfixturevalue(case)).execute(statement(name))
    assert [column for column, _ in dtypes] == [
        column for column, *_ in expected.description
    ]
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize(
    "name", sorted(set(get_named_queries()) - set(list_statement_names()))
)
def test_query_without_reference_sql_handles_dirty_and_empty_tables(results, name):
    (_, sample_rows), (dirty_dtypes, dirty_rows), (empty_dtypes, empty_rows) = (
        results(name, case) for case in CASES
    )
    assert sample_rows and dirty_rows and empty_rows == []
    assert empty_dtypes == dirty_dtypes[: len(empty_dtypes)]


def test_every_query_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "queries.md").read_text("utf-8")
    assert [
        name
        for name, query in get_named_queries().items()
        if f"| `{name}` | {query.__doc__} |" not in guide
    ] == []

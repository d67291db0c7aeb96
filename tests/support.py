"""Test data builders and assertion helpers. All names and addresses in the tests are synthetic."""

import datetime
import json
import math
import uuid
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadloom import schemas
from leadloom.operators.skew import ROWS_PER_SLICE_SETTING
from leadloom.scratch import new_scratch_path
from leadloom.sources.datasets import TABLE_SCHEMAS

MONDAY = datetime.date(2025, 3, 10)

# Disable automatic broadcast joins and partition coalescing, and lower the skew threshold to a few rows per key.
LARGE_DATA_PLANS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    ROWS_PER_SLICE_SETTING: "8",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def at_hour(hours):
    """Return the timestamp `hours` hours after the start of `MONDAY`."""
    return datetime.datetime.combine(MONDAY, datetime.time()) + datetime.timedelta(
        hours=hours
    )


def at_week(weeks):
    return MONDAY + datetime.timedelta(weeks=weeks)


def make_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def reactions(spark, rows, first_seq=0):
    """Create a reactions DataFrame with `row_seq` assigned in input order."""
    records = [
        {"row_seq": row_seq, "export_date": MONDAY, **row}
        for row_seq, row in enumerate(rows, first_seq)
    ]
    return make_df(spark, schemas.ENGAGEMENTS, records)


def make_touch(person, post, **extra_columns):
    return {"profile_link": person, "post_url": post, **extra_columns}


def make_crm_entry(vid, **properties):
    return {
        "vid": vid,
        "properties": {name: {"value": value} for name, value in properties.items()},
    }


def make_crm_page(*entries, promises=None, **metadata):
    body = {
        "contacts": entries,
        "has-more": promises is not None,
        "vid-offset": promises,
    }
    return {"body": json.dumps(body), **metadata}


def pages(spark, rows, first_id=0):
    """Create a DataFrame of CRM pages in landing order, defaulting to HTTP 200 pages from one lead list listing."""
    defaults = {
        "listing_id": 1,
        "list_id": "246",
        "snapshot_date": MONDAY,
        "fetched_at": at_hour(0),
        "status": 200,
    }
    records = [
        {"page_id": page_id, **defaults, **row}
        for page_id, row in enumerate(rows, first_id)
    ]
    return make_df(spark, schemas.CRM_PAGES, records)


def sort_rows(rows):
    """Return the rows as sorted tuples, with nulls last."""

    def sort_key(row):
        return [
            (
                value is None,
                float(f"{value:.9g}") if isinstance(value, float) else value,
            )
            for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_rows(rows, *columns):
    return sort_rows(rows.select(*columns).collect() if columns else rows.collect())


def collect_values(rows, column):
    return [value for (value,) in collect_rows(rows, column)]


def assert_same_rows(actual, expected):
    """Assert that the rows are equal ignoring order, comparing floats with a relative tolerance of 1e-9."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        for left, right in zip(actual_row, expected_row, strict=True):
            both_floats = isinstance(left, float) and isinstance(right, float)
            assert (
                math.isclose(left, right, rel_tol=1e-9)
                if both_floats
                else left == right
            ), (actual_row, expected_row)
    assert len(actual) == len(expected)


def count_checkpoint_dirs(spark):
    """Count the intermediate results that this session has checkpointed on disk."""
    return sum(
        1
        for _ in Path(new_scratch_path(spark, "any").removeprefix("file:")).parent.glob(
            "pinned-*"
        )
    )


@contextmanager
def stage_sizes(spark, group=None):
    """Yield a list that is populated on exit with the task count of each stage run in the block or job `group`."""
    sc, task_counts, group = spark.sparkContext, [], group or uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    task_counts += [
        stage.numTasks
        for stage in map(tracker.getStageInfo, sorted(stage_ids))
        if stage
    ]


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each table in `data_dir`."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection

"""Tests that ingest limits driver load and redundant scans as tables grow. All rows are synthetic."""

import pytest

from leadloom import schemas
from leadloom.jobs.ingest import Batch, load_table, new_rows
from leadloom.operators.sizing import estimate_size_bytes
from leadloom.scratch import pin
from leadloom.sources.warehouse import TABLE_KEYS, SCHEMAS, Warehouse
from leadloom.streaming.exports import CsvIngest, ScheduledIngest
from tests.support import (
    make_df,
    reactions,
    collect_rows,
    settings,
    stage_sizes,
    make_touch,
    collect_values,
    at_week,
)


@pytest.mark.parametrize("target", TABLE_KEYS)
def test_tables_are_not_broadcast_based_on_compressed_size(
    spark, tmp_path, capsys, target
):
    warehouse = Warehouse(spark, str(tmp_path))
    key = TABLE_KEYS[target]
    warehouse.table(target).append(make_df(spark, SCHEMAS[target], [{key: "old"}]))
    sheet_df = pin(
        make_df(
            spark,
            schemas.POST_LINKS,
            [{"link_seq": 1, "link": "new", "post": "Launch", "id": "1"}],
        )
    )
    rows = [make_touch(name, name) for name in ("old", "new")]
    rows += [
        make_touch(
            "old", "old", company_name=name, company_url=name, followers_count="1"
        )
        for name in ("old", "new")
    ]
    threshold = 2 * max(
        estimate_size_bytes(sheet_df),
        estimate_size_bytes(warehouse.read(target).select(key)),
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": str(threshold)}):
        new_rows_df = new_rows(
            target,
            Batch.of(pin(reactions(spark, rows)), sheet_df, warehouse),
            warehouse,
        )
        new_rows_df.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert collect_values(new_rows_df, key) == ["new"]


def test_file_listing_does_not_launch_one_task_per_file(spark, tmp_path, monkeypatch):
    file_count = 8 * spark.sparkContext.defaultParallelism + 40
    batch_sizes = []
    (tmp_path / "inbox").mkdir()
    for i in range(file_count):
        (tmp_path / "inbox" / f"{i}.csv").write_text("name")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    job = CsvIngest(
        spark,
        str(tmp_path / "inbox"),
        str(tmp_path / "job"),
        str(tmp_path / "sheet"),
        warehouse,
    )
    monkeypatch.setattr(
        job, "apply", lambda batch, label: batch_sizes.append(batch.count())
    )
    query = job.start()
    with stage_sizes(spark, str(query.runId)) as task_counts:
        query.awaitTermination()
    assert batch_sizes == [file_count] and max(task_counts) < file_count / 2


def test_catch_up_reads_sheet_once(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows_read(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    sheet_rows = [
        {"link_seq": i, "link": f"p{i % 3}", "post": "Launch", "id": str(i)}
        for i in range(6)
    ]
    sheet_df = make_df(spark, schemas.POST_LINKS, sheet_rows).mapInArrow(
        count_rows_read, schemas.POST_LINKS
    )
    export_rows = [
        make_touch(f"u{week}", f"p{week}", export_date=at_week(week))
        for week in (0, 1, 7)
    ]
    reactions(spark, export_rows).write.parquet(str(tmp_path / "inbox"))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    ScheduledIngest(
        spark, str(tmp_path / "inbox"), str(tmp_path / "job"), sheet_df, warehouse
    ).catch_up()
    assert collect_rows(warehouse.read("contacts"), "profile_link", "post_id") == [
        ("u0", "0"),
        ("u1", "1"),
        ("u7", None),
    ]
    assert collect_rows(warehouse.read("posts"), "post_url", "post_id") == [
        ("p0", "0"),
        ("p1", "1"),
        ("p7", None),
    ]
    assert rows_read.value == len(sheet_rows)


def test_catch_up_prunes_input_files_per_export(spark, tmp_path, monkeypatch):
    scanned_dirs = {}

    def load_table_spy(target, batch, warehouse, options):
        scanned_dirs[options.batch_id, target] = {
            file.split("/")[-2] for file in batch.reactions.inputFiles()
        }
        return load_table(target, batch, warehouse, options)

    monkeypatch.setattr("leadloom.streaming.exports.load_table", load_table_spy)
    dates = [at_week(0), at_week(1)]
    for day in dates:
        reactions(spark, [make_touch("a", "p", export_date=day)]).write.parquet(
            str(tmp_path / "inbox" / str(day))
        )
    sheet_df = make_df(spark, schemas.POST_LINKS, [])
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    ScheduledIngest(
        spark, str(tmp_path / "inbox"), str(tmp_path / "job"), sheet_df, warehouse
    ).catch_up()
    assert scanned_dirs == {
        (f"export-{day}", target): {str(day)} for day in dates for target in TABLE_KEYS
    }

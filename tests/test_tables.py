"""Tests for table commits and the shared scratch directory."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType

from leadloom import schemas, scratch
from leadloom.operators.sizing import estimate_size_bytes
from leadloom.sources.csv_output import CsvFolder
from leadloom.sources.shared_tables import CatalogTable, FolderTable
from leadloom.sources.tables import KeyedTable, Table
from tests.support import (
    make_df,
    sort_rows,
    count_checkpoint_dirs,
    collect_rows,
    settings,
)

KEY_NUMBER_SCHEMA = schemas.build_schema("key", ("number", LongType()))


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"), KEY_NUMBER_SCHEMA)


def test_appends_overwrites_and_labels(spark, table):
    assert (
        table.read().collect() == []
        and table.read().schema.simpleString() == KEY_NUMBER_SCHEMA.simpleString()
    )
    assert table.append(make_df(spark, KEY_NUMBER_SCHEMA, [])) == 0
    assert (
        table.append_once(make_df(spark, KEY_NUMBER_SCHEMA, [("a", 1)]), "first") == 1
    )
    assert (
        table.append_once(make_df(spark, KEY_NUMBER_SCHEMA, [("b", 2)]), "first") == 0
    )
    snapshot_df = table.read()

    assert table.append(table.read().withColumn("number", F.lit(2))) == 1
    assert collect_rows(table.read()) == [("a", 1), ("a", 2)]
    assert collect_rows(table.read_label("first")) == [("a", 1)]
    assert table.overwrite(table.read().filter("number = 2")) == 1
    assert collect_rows(table.read()) == [("a", 2)]
    assert collect_rows(snapshot_df) == [("a", 1)]


def test_failed_overwrite_preserves_existing_rows(spark, table):
    table.append(make_df(spark, KEY_NUMBER_SCHEMA, [("a", 1)]))
    failing_col = F.when(F.col("id") < 99, F.col("id")).otherwise(
        F.raise_error("power cut")
    )
    with pytest.raises(Exception, match="power cut"):
        table.overwrite(
            spark.range(100).select(
                F.lit("new").alias("key"), failing_col.alias("number")
            )
        )
    assert collect_rows(table.read()) == [("a", 1)]


def test_uncommitted_files_are_ignored(spark, table):
    partial_df = make_df(spark, KEY_NUMBER_SCHEMA, [("half", 1)])
    writer_without_marker = partial_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer_without_marker.parquet(f"{table.path}/000001.append.load.0123abcd")
    assert (
        table.append_once(make_df(spark, KEY_NUMBER_SCHEMA, [("whole", 1)]), "load")
        == 1
    )
    assert collect_rows(table.read()) == [("whole", 1)]


@pytest.fixture(params=["folder", "partitioned folder", "catalog"])
def shared(spark, request, tmp_path, namespace):
    """Return an externally created table, with helpers that append to it and read its files as an external tool."""
    table_path = str(tmp_path / "catalog" / "pairs")
    partition_cols = [] if request.param == "folder" else ["key"]

    def append(*rows):
        writer = (
            make_df(spark, KEY_NUMBER_SCHEMA, rows)
            .write.mode("append")
            .partitionBy(partition_cols)
        )
        return (
            writer.saveAsTable(f"{namespace}.pairs")
            if request.param == "catalog"
            else writer.parquet(table_path)
        )

    append(("old", 1))
    in_catalog = request.param == "catalog"
    table = (
        CatalogTable(spark, namespace, "pairs", KEY_NUMBER_SCHEMA)
        if in_catalog
        else FolderTable(spark, table_path, KEY_NUMBER_SCHEMA)
    )
    return SimpleNamespace(
        table=table,
        append=append,
        read=lambda: collect_rows(
            spark.read.parquet(table_path), *KEY_NUMBER_SCHEMA.names
        ),
    )


def test_shared_table_writes_are_visible_to_internal_and_external_readers(
    spark, shared
):
    table = shared.table
    assert table.append(make_df(spark, KEY_NUMBER_SCHEMA, [("new", 2)]), "batch-1") == 1
    assert shared.read() == collect_rows(table.read()) == [("new", 2), ("old", 1)]
    assert (
        collect_rows(table.read_labelled()) == [("new", 2, "batch-1")]
        and collect_rows(table.read_label("batch")) == []
    )

    assert table.overwrite(table.read().filter("key = 'new'")) == 1
    shared.append(("theirs", 3))
    assert shared.read() == collect_rows(table.read()) == [("new", 2), ("theirs", 3)]


def test_interrupted_overwrite_preserves_existing_rows_or_rolls_forward(
    spark, shared, monkeypatch
):
    with pytest.raises(Exception, match="power cut"):
        shared.table.overwrite(
            shared.table.read().withColumn("number", F.raise_error("power cut"))
        )
    assert shared.read() == collect_rows(shared.table.read()) == [("old", 1)]

    original_replace = shared.table._replace
    monkeypatch.setattr(
        shared.table,
        "_replace",
        lambda df: original_replace(df.filter(F.raise_error("power cut").isNull())),
    )
    with pytest.raises(Exception, match="power cut"):
        shared.table.overwrite(make_df(spark, KEY_NUMBER_SCHEMA, [("new", 2)]))
    monkeypatch.undo()
    assert collect_rows(shared.table.read()) == [("new", 2)]
    shared.append(("theirs", 3))
    assert (
        collect_rows(shared.table.read())
        == shared.read()
        == [("new", 2), ("theirs", 3)]
    )


def test_overwrite_raises_instead_of_dropping_external_columns(spark, tmp_path):
    make_df(
        spark, "key string, number long, note string", [("a", 1, "theirs")]
    ).write.parquet(str(tmp_path / "wide"))
    table = FolderTable(spark, str(tmp_path / "wide"), KEY_NUMBER_SCHEMA)
    with pytest.raises(ValueError, match="note"):
        table.overwrite(table.read())


def test_csv_output_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.csv"):
        with pytest.raises(FileExistsError):
            CsvFolder(spark, str(path), KEY_NUMBER_SCHEMA).overwrite(
                make_df(spark, KEY_NUMBER_SCHEMA, [])
            )
    assert (tmp_path / "notes.csv").read_text() == "keep me"


def test_cleanup_releases_only_temporary_checkpoints(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "theirs"))
    external_df = spark.read.parquet(str(tmp_path / "theirs"))
    initial_dir_count = count_checkpoint_dirs(spark)
    with scratch.temporary_pins() as checkpoints:
        retained_df = scratch.pin(scratch.pin(external_df))
        checkpoints.remove(retained_df)
    scratch.release_checkpoints(external_df)
    assert (
        count_checkpoint_dirs(spark) == initial_dir_count + 1
        and retained_df.count() == external_df.count() == 3
    )


def test_read_raises_on_missing_columns_or_corrupt_files(spark, tmp_path):
    spark.range(1).write.parquet(str(tmp_path / "other"))
    with pytest.raises(schemas.MissingColumnsError):
        FolderTable(spark, str(tmp_path / "other"), KEY_NUMBER_SCHEMA).read()
    (tmp_path / "broken").mkdir()
    # Simulate a corrupt file: plain text with a .parquet extension.
    (tmp_path / "broken" / "part-0.parquet").write_text("not parquet at all")
    with pytest.raises(Exception, match="(?i)parquet"):
        FolderTable(spark, str(tmp_path / "broken"), KEY_NUMBER_SCHEMA).read()


def test_csv_round_trip_preserves_quotes_newlines_whitespace_and_nulls(spark, tmp_path):
    schema = schemas.build_schema("text", ("amount", DoubleType()))
    texts = ['say "hi"', "a\r\nb\nc\r", "  padded\t", "back\\", "#x", "", None]
    rows = [*((text, 1e21) for text in texts), (None, None)]
    table = CsvFolder(spark, str(tmp_path), schema)
    table.overwrite(make_df(spark, schema, rows))
    assert collect_rows(table.read()) == sort_rows(rows)


def test_upserts_replace_all_rows_per_key_and_trigger_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(KeyedTable, "FOLD_AFTER", 2)
    table = KeyedTable(spark, str(tmp_path), KEY_NUMBER_SCHEMA, ["key"])
    for label, rows in enumerate(
        [[("a", 1), ("a", 2), ("b", 1)], [("a", 3)], [("c", 1), ("c", 2)], [("b", 0)]]
    ):
        table.upsert_once(make_df(spark, KEY_NUMBER_SCHEMA, rows), str(label))
    table.upsert_once(make_df(spark, KEY_NUMBER_SCHEMA, [("a", 9)]), "0")
    assert collect_rows(table.read()) == [("a", 3), ("b", 0), ("c", 1), ("c", 2)]
    assert any(".overwrite." in path.name for path in tmp_path.iterdir())


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    scratch.get_shared_dir(spark)
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {scratch.CHECKPOINT_DIR_SETTING: str(tmp_path)}):
            assert scratch.new_scratch_path(spark, "work").startswith(str(tmp_path))


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_size_estimates_stay_bounded_across_iterative_self_joins(spark):
    df = spark.range(10)
    for _ in range(8):
        df, count = scratch.checkpoint_and_count(df.join(df, "id"))
        assert count == 10 and estimate_size_bytes(df) < 10_000

"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from leadloom.jobs.ingest import Batch, new_rows
from leadloom.leads.entities import select_contact_rows
from leadloom.network.graph import touch_graph
from leadloom.operators.dedupe import deduplicate_by_key
from leadloom.operators.joins import filter_new_rows
from leadloom.plans.catalog import get_named_queries
from leadloom.plans.rehearsal import create_scratch_warehouse
from leadloom.sources.datasets import load, load_tables
from tests.support import collect_values


@pytest.fixture
def explain(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def plan_of(spark, small_sample, explain):
    return lambda name: explain(get_named_queries()[name](spark, small_sample))


@pytest.mark.parametrize(
    "name",
    [
        "preview_new_leads",
        "unwrap_crm_properties",
        "encode_crm_payloads",
        "lead_funnel_by_post",
        "funding_segments",
    ],
)
def test_plan_has_no_python_udfs_or_cartesian_joins(plan_of, name):
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", plan_of(name))


def test_partial_window_group_limit_runs_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 1, Partial", plan_of("build_contacts_strict"))


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("build_companies")
    assert "IsNotNull(company_url)" in plan and "occupation" not in plan
    assert re.search(
        r"EqualTo\(list_id,246\), EqualTo\(snapshot_date,", plan_of("domains_to_fetch")
    )


def test_large_page_tables_are_flattened_without_a_shuffle(plan_of, monkeypatch):
    monkeypatch.setattr("leadloom.operators.sizing.SMALLEST_SPLIT_BYTES", 1)
    assert "Exchange" not in plan_of("flatten_crm_contacts")


def test_each_json_body_is_parsed_once(plan_of):
    assert len(re.findall(r"parseJson\(CASE WHEN", plan_of("funding_segments"))) == 2


def test_ingest_reads_only_key_column_of_stored_table(spark, small_sample, explain):
    warehouse = create_scratch_warehouse(spark, small_sample, "contacts")
    inputs = load_tables(spark, small_sample, "engagements", "post_links")
    plan = explain(new_rows("contacts", Batch.of(*inputs, warehouse), warehouse))
    assert plan.count("engagements.parquet") == 1
    assert "ReadSchema: struct<profile_link:string>" in plan


def test_excluding_stored_keys_does_not_reshuffle_engagements(
    spark, small_sample, large_data_plans, explain
):
    engagements_df, stored_df = load_tables(
        spark, small_sample, "engagements", "stored_contacts"
    )
    plan = explain(
        select_contact_rows(engagements_df, strict=True, unless_in=stored_df)
    )
    assert "SortMergeJoin" in plan and plan.count("ENSURE_REQUIREMENTS") == 2


def test_small_batch_filters_stored_keys_before_shuffle(spark, explain):
    stored_df = spark.range(5_000_000).selectExpr("string(id) AS key")
    batch_df = spark.range(-2, 3).selectExpr("string(nullif(id, 0)) AS key")
    for new_rows_df in (
        filter_new_rows(batch_df, stored_df, "key"),
        deduplicate_by_key(batch_df, ["key"], ["key"], unless_in=stored_df),
    ):
        plan = explain(new_rows_df)
        assert plan.index("HashAggregate") < plan.index("BroadcastHashJoin LeftSemi")
        assert collect_values(new_rows_df, "key") == ["-1", "-2", None]


def test_message_passing_does_not_reshuffle_edges(
    spark, small_sample, large_data_plans, explain
):
    with touch_graph(load(spark, small_sample, "engagements")) as graph:
        baseline_shuffles = explain(graph.routes.select("to")).count(
            "ENSURE_REQUIREMENTS"
        )
        assert (
            explain(graph.send(graph.nodes.select("id", "edges"))).count(
                "ENSURE_REQUIREMENTS"
            )
            == baseline_shuffles + 1
        )

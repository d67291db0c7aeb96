"""Tests that jobs can recover from executor loss."""

import pytest

from leadloom.network.graph import touch_graph
from leadloom.plans.catalog import get_named_queries
from leadloom.sources.datasets import load
from tests.support import assert_same_rows, collect_rows

pytestmark = pytest.mark.usefixtures("large_data_plans")


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks to simulate losing every executor."""
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@pytest.mark.parametrize(
    "name", ["attach_posts", "post_attribution", "occupation_history", "sync_leads"]
)
def test_query_recomputes_same_rows_after_executor_loss(spark, small_sample, name):
    result_df = get_named_queries()[name](spark, small_sample)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)


def test_graph_node_ids_are_stable_after_cache_loss(spark, small_sample):
    with touch_graph(load(spark, small_sample, "engagements")) as graph:
        senders_df = graph.nodes.select("id", "edges", "node")
        expected = collect_rows(graph.send(senders_df))
        simulate_executor_loss(spark)
        assert collect_rows(graph.send(senders_df)) == expected

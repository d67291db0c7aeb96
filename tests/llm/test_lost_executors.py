"""Tests that corpus operators recompute the same result after executor loss."""

import pytest

from leadloom.llm import queries
from tests.support import assert_same_rows
from tests.test_lost_executors import simulate_executor_loss


@pytest.mark.parametrize(
    "query", [queries.sequence_layout, queries.source_mix, queries.nearest_embeddings]
)
def test_result_is_unchanged_after_executor_loss(spark, small_sample, query):
    result_df = query(spark, small_sample)
    expected = result_df.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.collect(), expected)

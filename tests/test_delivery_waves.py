"""Tests for how the outbox partitions delivery waves into files. All requests are synthetic."""

from pyspark.sql import functions as F

from leadloom.leads import delivery, senders
from leadloom.scratch import pin
from tests.support import make_df, collect_values


def test_each_wave_is_written_by_multiple_tasks(spark, tmp_path, monkeypatch):
    file_stats = []

    def pin_spy(df):
        checkpointed_df = pin(df)
        file_stats_df = checkpointed_df.groupBy("_metadata.file_name").agg(
            F.count("*"), F.count_distinct("_wave")
        )
        file_stats.extend(file_stats_df.collect())
        return checkpointed_df

    monkeypatch.setattr(delivery, "pin", pin_spy)
    monkeypatch.setattr(delivery, "REQUESTS_PER_FILE", 50, raising=False)
    keys = [f"k{i:03d}" for i in range(400)]
    outbox = delivery.Outbox(spark, str(tmp_path))
    outbox.fill(
        make_df(spark, delivery.REQUEST_SCHEMA, [(key, key, "{}") for key in keys])
    )
    assert outbox.deliver(senders.accepting_crm(), waves=2) == 400
    assert collect_values(outbox.receipts.read(), "request_key") == keys
    assert len(file_stats) == 8 and all(
        num_requests < 80 and num_waves == 1
        for _, num_requests, num_waves in file_stats
    )

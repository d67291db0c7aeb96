"""Tests for streaming jobs, covering crash recovery, replays and late data."""

import itertools
import os
import threading

import pytest
from pyspark.errors import StreamingQueryException

from leadloom import schemas
from leadloom.jobs.ingest import quarantine_table
from leadloom.sources.tables import Table
from leadloom.sources.warehouse import Warehouse
from leadloom.streaming.crm import CrmMirror, ReactionDeliveryJoin
from leadloom.streaming.exports import CsvIngest, LateReactionRouter, ScheduledIngest
from leadloom.streaming.leads import EngagementBursts, NewLeadOutbox, WarmLeadAlerts
from leadloom.streaming.posts import PostDailyCounts, TrendingPosts
from tests.support import (
    LARGE_DATA_PLANS,
    MONDAY,
    make_crm_entry,
    make_df,
    at_hour,
    sort_rows,
    make_crm_page,
    pages,
    count_checkpoint_dirs,
    reactions,
    collect_rows,
    settings,
    make_touch,
    collect_values,
    at_week,
)


@pytest.fixture
def places(spark, tmp_path):
    return spark, str(tmp_path / "inbox"), str(tmp_path / "job")


@pytest.fixture
def feed(monkeypatch):
    """Write rows to the inbox and run the job. With `inject_crashes`, fail and restart after each append until done."""
    batch_ids = itertools.count()
    original_append = Table.append

    def write_and_run(job, df, inject_crashes=False):
        df.write.parquet(f"{job.inbox}/{next(batch_ids)}")
        if not inject_crashes:
            return job.catch_up()
        for crash_count in itertools.count():
            first_append_lock = threading.Lock()

            def append_then_fail(*args):
                if first_append_lock.acquire(blocking=False):
                    original_append(*args)
                raise OSError("power cut")

            monkeypatch.setattr(Table, "append", append_then_fail)
            try:
                job.catch_up()
            except StreamingQueryException as error:
                assert "power cut" in str(error) and crash_count < 5
            else:
                assert crash_count > 0
                return monkeypatch.undo()

    return write_and_run


def test_new_lead_is_written_to_outbox_once(spark, places, feed):
    post_links_df = make_df(spark, schemas.POST_LINKS, [(1, "p", "Launch", "7")])
    job = NewLeadOutbox(
        *places,
        post_links_df,
        make_df(spark, "profile_link string", [("known",), (None,)]),
    )
    first_batch = [
        make_touch("a", "p"),
        make_touch("a", "q"),
        make_touch("known", "p"),
        make_touch("co", "p", company_name="C"),
    ]
    feed(job, reactions(spark, first_batch))
    feed(
        job,
        reactions(
            spark,
            [make_touch("a", "r"), make_touch("b", None), make_touch("b", "p")],
            10,
        ),
        inject_crashes=True,
    )
    assert collect_rows(job.read(), "profile_link", "row_seq", "post_id") == [
        ("a", 0, "7"),
        ("b", 11, None),
    ]


def test_daily_counts_deduplicate_across_batches(spark, places, feed):
    job = PostDailyCounts(*places)
    events = [
        make_touch("a", "p", scraped_at=at_hour(1)),
        make_touch(None, "p", scraped_at=at_hour(2)),
    ]
    feed(
        job,
        reactions(
            spark, [*events, *events, make_touch("a", "p", scraped_at=at_hour(24 * 70))]
        ),
    )
    feed(
        job,
        reactions(
            spark,
            [*events, make_touch("a", "p", scraped_at=at_hour(1), company_url="c")],
            10,
        ),
        inject_crashes=True,
    )
    assert collect_rows(job.read()) == [
        ("p", MONDAY, 3, 1, at_hour(2)),
        ("p", at_week(10), 1, 0, at_hour(24 * 70)),
    ]


def test_trending_counts_distinct_profiles_per_window(spark, places, feed):
    job = TrendingPosts(*places, top=1)
    feed(
        job,
        reactions(
            spark,
            [
                make_touch("a", "q", scraped_at=at_hour(0)),
                make_touch("a", "p", scraped_at=at_hour(0)),
            ],
        ),
    )
    feed(
        job,
        reactions(
            spark,
            [make_touch(profile, "q", scraped_at=at_hour(18)) for profile in "ab"],
            10,
        ),
        inject_crashes=True,
    )
    early_windows = [(at_hour(start), 1, "p", 1) for start in (-18, -12, -6)]
    later_windows = [(at_hour(start), 1, "q", 2) for start in (0, 6, 12, 18)]
    assert collect_rows(job.read()) == early_windows + later_windows


def test_trending_processes_backlog_in_batches_with_daily_state(
    spark, places, monkeypatch
):
    monkeypatch.setattr(
        "leadloom.streaming.posts.BATCH_BYTES_PER_TASK", 1, raising=False
    )
    job = TrendingPosts(*places)
    for hour in (0, 7, 18):
        reactions(spark, [make_touch("a", "p", scraped_at=at_hour(hour))]).coalesce(
            1
        ).write.parquet(f"{job.inbox}/{hour}")
    query = job.start()
    query.awaitTermination()
    assert collect_rows(job.read()) == [
        (at_hour(start), 1, "p", 1) for start in range(-18, 19, 6)
    ]
    assert len(job.audiences.labels()) == 3
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_late_reaction_merges_two_bursts(spark, places, feed):
    job = EngagementBursts(*places)
    first_batch = [
        make_touch(profile, "p", scraped_at=at_hour(hour))
        for profile, hour in [("a", 0), ("a", 48), ("a", 72.5), ("b", 0)]
    ]
    feed(job, reactions(spark, first_batch))
    assert job.read().count() == 4
    feed(
        job,
        reactions(
            spark, [first_batch[0], make_touch("a", "q", scraped_at=at_hour(24))], 10
        ),
        inject_crashes=True,
    )
    assert collect_rows(job.read()) == [
        ("a", at_hour(0), at_hour(48), 3, 2),
        ("a", at_hour(72.5), at_hour(72.5), 1, 1),
        ("b", at_hour(0), at_hour(0), 1, 1),
    ]


@pytest.mark.parametrize("plans", [{}, LARGE_DATA_PLANS], ids=["small", "large"])
def test_bursts_deduplicate_and_skip_incomplete_rows(spark, places, feed, plans):
    job = EngagementBursts(*places)
    events = [
        make_touch("a", post, scraped_at=at_hour(hour))
        for hour in (*range(20), 100)
        for post in "pq"
    ]
    events += [
        make_touch(*keys, scraped_at=at_hour(50))
        for keys in [("", ""), (None, "p"), ("a", None)]
    ] + [make_touch("a", "p")]
    with settings(spark, plans):
        feed(job, reactions(spark, events * 2))
        feed(job, reactions(spark, []))
        feed(
            job,
            reactions(spark, [*events, make_touch("a", "r", scraped_at=at_hour(-24))]),
        )
    assert collect_rows(job.read()) == [
        ("", at_hour(50), at_hour(50), 1, 1),
        ("a", at_hour(-24), at_hour(19), 41, 3),
        ("a", at_hour(100), at_hour(100), 2, 2),
    ]


def test_stored_events_are_not_read_when_no_burst_is_extended(
    spark, places, feed, monkeypatch
):
    job, read_counts = EngagementBursts(*places), []

    def read_zones_spy(zone_filter):
        df = Table.read_zones(job._sightings, zone_filter)
        read_counts.append(df.count())
        return df

    monkeypatch.setattr(job._sightings, "read_zones", read_zones_spy)
    feed(job, reactions(spark, [make_touch("a", "p", scraped_at=at_hour(0))]))
    feed(
        job,
        reactions(
            spark,
            [
                make_touch("a", "p", scraped_at=at_hour(100)),
                make_touch("b", "p", scraped_at=at_hour(0)),
            ],
            10,
        ),
    )
    assert job.read().count() == 3 and sum(read_counts) == 0


def test_warm_lead_alert_is_emitted_once_on_third_distinct_post(spark, places, feed):
    job = WarmLeadAlerts(*places)
    feed(job, reactions(spark, [make_touch("a", post) for post in "zyz"]))
    assert job.read().count() == 0
    feed(
        job,
        reactions(
            spark, [make_touch("a", post, name=post.upper()) for post in "yxw"], 10
        ),
        inject_crashes=True,
    )
    assert job.read().count() == 1
    feed(job, reactions(spark, [make_touch("a", post) for post in "vut"], 20))
    assert collect_rows(job.read()) == [("a", 11, MONDAY, "X", "z", "y", "x")]


def test_each_reaction_is_routed_to_either_late_or_on_time_table(spark, places, feed):
    job = LateReactionRouter(*places)
    feed(
        job,
        reactions(spark, [{"scraped_at": at_hour(100)}, {"scraped_at": at_hour(-900)}]),
    )
    second_export = [
        {"export_date": at_week(1), "scraped_at": ts}
        for ts in (at_hour(27), at_hour(28), None, at_hour(200))
    ]
    feed(
        job,
        reactions(
            spark,
            [*second_export, {"export_date": at_week(2), "scraped_at": at_hour(100)}],
            10,
        ),
        inject_crashes=True,
    )
    assert collect_rows(job.read(), "row_seq", "cutoff") == [
        (10, at_hour(28)),
        (14, at_hour(128)),
    ]
    assert collect_values(job.on_time.read(), "row_seq") == [0, 1, 11, 12, 13]


def test_late_page_does_not_overwrite_newer_mirror_records(spark, places, feed):
    job = CrmMirror(*places)
    feed(
        job,
        pages(
            spark,
            [
                make_crm_page(
                    make_crm_entry(1, email="new"),
                    make_crm_entry(2, email="old"),
                    snapshot_date=at_week(2),
                )
            ],
        ),
    )
    late_pages = [
        make_crm_page(make_crm_entry(1, email="stale"), make_crm_entry(3)),
        make_crm_page(make_crm_entry(2), snapshot_date=at_week(2)),
    ]
    feed(
        job,
        pages(spark, [*late_pages, {"body": "{", "status": 502}], 10),
        inject_crashes=True,
    )
    assert collect_rows(job.read(), "vid", "page_id", "email") == [
        (1, 0, "new"),
        (2, 11, None),
        (3, 10, None),
    ]
    assert collect_rows(job.quarantine.read(), "page_id", "body") == [(12, "{")]


def test_reactions_join_deliveries_regardless_of_arrival_order(
    spark, places, feed, tmp_path
):
    job = ReactionDeliveryJoin(*places, str(tmp_path / "deliveries"))
    early_delivery = (1, at_hour(168), "a", 201, None)
    make_df(
        spark, schemas.DELIVERY_LOG, [early_delivery, early_delivery]
    ).write.parquet(f"{job.delivery_inbox}/0")
    feed(
        job,
        reactions(
            spark,
            [
                make_touch("b", "p", scraped_at=at_hour(5)),
                make_touch("a", "p", scraped_at=at_hour(9)),
            ],
        ),
    )
    later_deliveries = [
        early_delivery,
        (2, at_hour(5), "b", 201, None),
        (3, at_hour(6), "b", 200, None),
        (4, at_hour(174), "b", 201, None),
    ]
    make_df(spark, schemas.DELIVERY_LOG, later_deliveries).write.parquet(
        f"{job.delivery_inbox}/1"
    )
    feed(
        job,
        reactions(
            spark,
            [make_touch("a", "p", scraped_at=at_hour(hour)) for hour in (0, -1, 169)],
            10,
        ),
        inject_crashes=True,
    )
    assert collect_rows(job.read(), "row_seq", "attempt_id") == [
        (0, 2),
        (1, 1),
        (10, 1),
    ]


def test_export_replay_is_idempotent_and_keeps_late_rows(spark, places, feed, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    job = ScheduledIngest(*places, make_df(spark, schemas.POST_LINKS, []), warehouse)
    export_rows = [make_touch("a", "p"), make_touch(None, "p")]
    feed(job, reactions(spark, export_rows))
    assert job.loaded == {
        (MONDAY, "contacts"): 2,
        (MONDAY, "companies"): 0,
        (MONDAY, "posts"): 1,
    }
    feed(
        job,
        reactions(
            spark,
            [
                *export_rows,
                make_touch("b", "p"),
                *({**row, "export_date": at_week(1)} for row in export_rows),
            ],
        ),
    )
    contacts_df = job.read().filter("target = 'contacts'")
    inserted_rows = collect_rows(contacts_df, "export_date", "profile_link")
    assert inserted_rows == [
        (MONDAY, "a"),
        (MONDAY, "b"),
        (MONDAY, None),
        (at_week(1), None),
    ]
    assert warehouse.read("posts").count() == 1


def test_ingest_handles_mixed_and_empty_exports_special_paths_and_blank_keys(
    spark, places, feed, tmp_path
):
    job = ScheduledIngest(
        *places,
        make_df(spark, schemas.POST_LINKS, []),
        Warehouse(spark, str(tmp_path / "warehouse")),
    )
    feed(job, reactions(spark, []))
    assert job.loaded == {}
    first_export = [make_touch("a", "p"), make_touch(None, None), make_touch("", "")]
    mixed_df = reactions(
        spark,
        [*({**row, "export_date": at_week(1)} for row in first_export), *first_export],
    )
    mixed_df.union(mixed_df).coalesce(1).write.parquet(
        f"{job.inbox}/både [1] {{a,b}} 50%20+*/name=folder"
    )
    feed(job, reactions(spark, [make_touch("b", "q", export_date=at_week(1))], 10))
    contacts_df, posts_df = (
        job.read().filter(f"target = '{target}'") for target in ("contacts", "posts")
    )
    blank_key_rows = [(MONDAY, ""), (MONDAY, None), (at_week(1), None)]
    assert collect_rows(contacts_df, "export_date", "profile_link") == sort_rows(
        [*blank_key_rows, (MONDAY, "a"), (at_week(1), "b")]
    )
    assert collect_rows(posts_df, "export_date", "post_url") == sort_rows(
        [*blank_key_rows, (MONDAY, "p"), (at_week(1), "q")]
    )
    assert set(collect_values(contacts_df, "name")) == {None}


def test_csv_files_are_ingested_once_with_current_post_links(spark, places, tmp_path):
    inbox = tmp_path / "inbox"
    sheet_path = tmp_path / "sheet.csv"
    header = ",".join(schemas.EXPORT_HEADERS)
    inbox.mkdir()
    job = CsvIngest(
        *places, str(sheet_path), Warehouse(spark, str(tmp_path / "warehouse"))
    )
    for i, profile in enumerate(["in/a", "in/b"]):
        sheet_path.write_text(f"p,Launch,{i}\n")
        (inbox / f"export [{i}].csv").write_text(
            f"{header}\n1,A,,{profile},,,p\n1,A,,in/a,,,p\n"
        )
        job.catch_up()
    job.catch_up()
    assert collect_rows(
        job.read().filter("target = 'contacts'"), "profile_link", "post_id"
    ) == [("in/a", "0"), ("in/b", "1")]


def test_backlog_is_ingested_as_one_batch_in_file_order_regardless_of_mtime(
    spark, places, tmp_path
):
    inbox = tmp_path / "inbox"
    sheet_path = tmp_path / "sheet.csv"
    header = ",".join(schemas.EXPORT_HEADERS)
    inbox.mkdir()
    sheet_path.write_text("p,Launch,1\n")
    job = CsvIngest(
        *places, str(sheet_path), Warehouse(spark, str(tmp_path / "warehouse"))
    )

    def write_csv(file_id, content, age_seconds):
        (inbox / f"{file_id}.csv").write_text(content)
        os.utime(
            inbox / f"{file_id}.csv", (0, sheet_path.stat().st_mtime - age_seconds)
        )

    write_csv(1, f"{header}\n1,Keyless", 20)
    job.catch_up()
    write_csv(2, f"{header}\n1,First,,in/a", 10)
    write_csv(3, f"{header}\n1,Second,,in/a", 30)
    write_csv(4, "", 0)
    job.catch_up()
    assert [row_counts["contacts"] for row_counts in job.loaded.values()] == [1, 1]
    assert collect_values(job.warehouse.read("contacts"), "name") == [
        "First",
        "Keyless",
    ]
    assert collect_rows(
        quarantine_table(spark, job.warehouse.path).read(), "file_id", "verdict"
    ) == [(4, "empty")]


def test_new_session_uses_rocksdb_state_store_and_cleans_up_scratch_checkpoints(
    spark, places
):
    job = PostDailyCounts(spark.newSession(), *places[1:])
    initial_dir_count = count_checkpoint_dirs(spark)
    reactions(spark, [make_touch("a", "p", scraped_at=at_hour(0))]).write.parquet(
        f"{job.inbox}/0"
    )
    query = job.start()
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert count_checkpoint_dirs(spark) == initial_dir_count and job.read().count() == 1


@pytest.mark.parametrize(
    "job_type", [EngagementBursts, WarmLeadAlerts, ReactionDeliveryJoin]
)
def test_small_batch_scans_only_affected_state(
    spark, places, feed, tmp_path, monkeypatch, job_type
):
    deliveries_path = str(tmp_path / "deliveries")
    original_read_zones = Table.read_zones
    scan_counts = []
    job = job_type(*places, *[deliveries_path] * (job_type is ReactionDeliveryJoin))

    def read_zones_spy(table, zone_filter):
        """Call `read_zones` and record how many rows the Parquet reader decodes before filtering."""
        df = original_read_zones(table, zone_filter)
        df.collect()
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
        scan_counts.append(scan.metrics().apply("numOutputRows").value())
        return df

    make_df(spark, schemas.DELIVERY_LOG, []).write.parquet(f"{deliveries_path}/0")
    with settings(
        spark,
        {"parquet.page.row.count.limit": "20", "parquet.page.size.row.check.min": "10"},
    ):
        feed(
            job,
            reactions(
                spark,
                [make_touch(f"u{i}", "p", scraped_at=at_hour(i)) for i in range(8000)],
            ),
        )
    monkeypatch.setattr(Table, "read_zones", read_zones_spy)
    monkeypatch.delattr(Table, "read")
    make_df(
        spark, schemas.DELIVERY_LOG, [(1, at_hour(9), "u5", 201, None)]
    ).write.parquet(f"{deliveries_path}/1")
    feed(
        job,
        reactions(
            spark,
            [make_touch(f"u{i}", "q", scraped_at=at_hour(i)) for i in (5, 7990)],
            8000,
        ),
    )
    assert 0 < sum(scan_counts) < 800

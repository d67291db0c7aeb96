"""Tests for payloads, delivery and the sync job. All senders run in the test's own Spark session."""

import json
import uuid
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from leadloom import schemas
from leadloom.crm.listings import IncompleteListingError
from leadloom.jobs.sync import SyncOptions, ingest_then_sync, sync
from leadloom.leads import payloads, senders
from leadloom.leads.delivery import Outbox
from leadloom.plans.rehearsal import SimulatedCrash, stop_here
from leadloom.plans.sync import encode_crm_payloads
from leadloom.sources.datasets import load
from leadloom.sources.warehouse import Warehouse
from tests.support import (
    make_crm_entry,
    make_df,
    sort_rows,
    make_crm_page,
    pages,
    reactions,
    collect_rows,
    make_touch,
    collect_values,
)


class RecordingCrmClient:
    """Fake CRM client that accepts all requests and writes one file per request, so duplicates can be counted."""

    def __init__(self, folder):
        folder.mkdir()
        self.folder = folder

    def sender(self):
        folder = self.folder

        def send(request):
            (folder / uuid.uuid4().hex).write_text(str(request["profile_link"]))
            return 201, "{}"

        return send

    def received(self):
        return sorted(path.read_text() for path in self.folder.iterdir())


@pytest.fixture
def crm(tmp_path):
    return RecordingCrmClient(tmp_path / "received")


@pytest.fixture
def outbox(spark, tmp_path):
    return Outbox(spark, str(tmp_path / "outbox"))


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    contacts = [{"profile_link": f"in/{i:02d}", "name": "A B"} for i in range(20)]
    warehouse.table("contacts").append(make_df(spark, schemas.CONTACTS, contacts))
    return warehouse


def test_payload_preserves_nulls_and_defaults_missing_columns_to_empty_string(spark):
    schema = "profile_link string, name string, occupation string, source_user_id int"
    leads_df = make_df(spark, schema, [("in/a", 'A "B"\nC', None, 7)])
    (payload,) = collect_values(payloads.create_requests(leads_df), "payload")
    assert json.loads(payload) == {
        "properties": {
            **dict.fromkeys(
                ["hs_linkedin_url", "lead_profile_url", "pb_linkedin_profile_url"],
                "in/a",
            ),
            **dict.fromkeys(
                ["post_id", "post_name", "reaction_type", "platform", "company_id"], ""
            ),
            "firstname": "A",
            "lastname": '"B"\nC',
            "jobtitle": None,
            "phantombuster_source_user_id": "7",
        }
    }


def test_encoded_payloads_match_stored_contacts(spark, medium_sample):
    encoded_rows = encode_crm_payloads(spark, medium_sample).collect()
    for row in encoded_rows:
        properties = json.loads(row.payload)["properties"]
        assert len(properties) == 12 and row.null_members == list(
            properties.values()
        ).count(None)
        assert all(
            properties[name] == value
            for name, value in row.asDict().items()
            if name in properties
        )
    expected = [
        (
            row.profile_link,
            *(row.name or "").partition(" ")[::2],
            row.occupation,
            "",
            "",
            row.source_user_id or "",
        )
        for row in load(spark, medium_sample, "stored_contacts").collect()
    ]
    assert sort_rows(row[:7] for row in encoded_rows) == sort_rows(expected)


def test_rejections_and_connection_errors_are_recorded_as_receipts(spark, outbox):
    def send(request):
        if request["profile_link"] == "boom":
            raise ConnectionError("reset")
        return int(request["profile_link"]), (
            None if request["profile_link"] == "429" else "text"
        )

    links = [("200",), ("201",), ("409",), ("429",), ("boom",)]
    outbox.fill(payloads.create_requests(make_df(spark, "profile_link string", links)))
    assert outbox.deliver(send, connections=1) == 5
    assert collect_rows(
        outbox.receipts.read(), "status", "ok", "error", "response"
    ) == [
        (200, False, "text", "text"),
        (201, True, None, "text"),
        (409, False, "text", "text"),
        (429, False, "", None),
        (None, False, "no answer", "ConnectionError('reset')"),
    ]


def test_each_lead_is_sent_once_across_crash_restart_and_outcome_reads(
    spark, warehouse, outbox, crm
):
    listing_df = pages(
        spark,
        [
            make_crm_page(
                make_crm_entry(1, hs_linkedin_url="\u00a0in/00 "),
                make_crm_entry(2, hs_linkedin_url="IN/01"),
            )
        ],
    )
    sync_args = (warehouse, listing_df, outbox, crm.sender(), SyncOptions(waves=3))
    with pytest.raises(SimulatedCrash):
        sync(*sync_args, on_wave=stop_here)
    sent_before_crash = len(crm.received())
    assert 0 < sent_before_crash < 19

    report = sync(*sync_args)
    assert (report.coverage.entries, report.leads_sent) == (2, 19 - sent_before_crash)
    assert sync(*sync_args).leads_sent == 0
    assert outbox.outcomes().count() == outbox.outcomes().filter("ok").count() == 19
    assert crm.received() == [f"in/{i:02d}" for i in range(1, 20)]


def test_next_run_skips_leads_created_but_not_yet_listed(
    spark, warehouse, outbox, crm, tmp_path
):
    listing_df = pages(spark, [make_crm_page()])
    delivery_log = warehouse.delivery_log()
    sync(
        warehouse,
        listing_df,
        outbox,
        lambda request: (429 if request["profile_link"] == "in/07" else 201, ""),
    )
    outbox.record_in(delivery_log)
    outbox.record_in(delivery_log)
    assert delivery_log.read().agg(
        F.count("*"), F.count_distinct("attempt_id")
    ).first()[:] == (20, 20)
    sync(
        warehouse,
        listing_df,
        Outbox(spark, str(tmp_path / "next")),
        crm.sender(),
        delivery_log=delivery_log.read(),
    )
    assert crm.received() == ["in/07"]


def test_next_run_does_not_resend_leads_from_aborted_run(
    spark, warehouse, outbox, crm, tmp_path
):
    listing_df = pages(spark, [make_crm_page()])
    delivery_log = warehouse.delivery_log()

    def record_then_crash(sent):
        outbox.record_in(delivery_log)
        stop_here(sent)

    with pytest.raises(SimulatedCrash):
        sync(
            warehouse,
            listing_df,
            outbox,
            crm.sender(),
            SyncOptions(waves=2),
            on_wave=record_then_crash,
        )
    assert 0 < delivery_log.read().count() < 20
    sync(
        warehouse,
        listing_df,
        Outbox(spark, str(tmp_path / "next")),
        crm.sender(),
        delivery_log=delivery_log.read(),
    )
    assert crm.received() == [f"in/{i:02d}" for i in range(20)]


@pytest.mark.parametrize(
    "landed",
    [
        [],
        [make_crm_page(promises=5)],
        [make_crm_page(promises=5), make_crm_page(request_offset=5, status=502)],
        [{"body": '{"contacts":['}],
    ],
    ids=[
        "no pages",
        "promised page missing",
        "promised page failed",
        "first page cut off",
    ],
)
def test_incomplete_listing_aborts_sync(spark, warehouse, outbox, crm, landed):
    with pytest.raises(IncompleteListingError):
        sync(warehouse, pages(spark, landed), outbox, crm.sender())
    assert crm.received() == [] and outbox.requests.version() == 0


def test_sync_sends_nothing_without_new_leads(spark, warehouse, outbox, crm):
    existing_entries = [
        make_crm_entry(i, hs_linkedin_url=f"in/{i:02d}") for i in range(20)
    ]
    assert (
        sync(
            warehouse,
            pages(spark, [make_crm_page(*existing_entries)]),
            outbox,
            crm.sender(),
        ).leads_sent
        == 0
    )
    assert crm.received() == [] and outbox.outcomes().count() == 0


def test_full_rerun_with_unchanged_listing_sends_no_duplicates(
    spark, namespace, crm, tmp_path
):
    export_df = reactions(spark, [make_touch("in/a", "p"), make_touch("in/b", "p")])
    post_links_df = make_df(spark, schemas.POST_LINKS, [])
    warehouse = Warehouse(spark, f"catalog:{namespace}")
    listing_df = pages(spark, [make_crm_page()])
    for day in ("monday", "tuesday"):
        ingest_then_sync(
            export_df,
            post_links_df,
            warehouse,
            listing_df,
            Outbox(spark, str(tmp_path / day)),
            crm.sender(),
        )
    assert crm.received() == ["in/a", "in/b"]


def test_delivery_batch_size_stays_bounded_for_large_outbox(spark, outbox, monkeypatch):
    monkeypatch.setattr("leadloom.leads.delivery.REQUESTS_PER_WAVE", 20)
    outbox.fill(
        payloads.create_requests(
            spark.range(5000).selectExpr("string(id) AS profile_link")
        )
    )
    with pytest.raises(SimulatedCrash):
        outbox.deliver(senders.accepting_crm(), on_wave=stop_here)
    assert 0 < outbox.receipts.read().count() < 40


def test_http_sender_reuses_connection_and_retries_with_backoff(monkeypatch):
    def make_response(status, **headers):
        return SimpleNamespace(
            status=status, read=lambda: b"text", getheader=headers.get
        )

    responses = [
        make_response(409),
        make_response(429),
        make_response(429, **{"Retry-After": "7"}),
        make_response(201),
        *[make_response(429)] * 4,
    ]
    mock_connect = Mock(
        return_value=Mock(sock=None, getresponse=Mock(side_effect=responses))
    )
    sleep_durations = []
    monkeypatch.setattr("http.client.HTTPSConnection", mock_connect)
    monkeypatch.setattr(senders, "time", SimpleNamespace(sleep=sleep_durations.append))
    # Dummy token, not a real credential.
    send = senders.http_sender(
        "https://crm.example/contacts", {"Authorization": "Bearer made-up"}
    )
    outcomes = [send({"payload": '{"é":1}', "request_key": "k"}) for _ in range(3)]
    assert outcomes == [(409, "text"), (201, "text"), (429, "text")]
    assert mock_connect.call_count == 1 and sleep_durations == [1, 7, 1, 2, 4]
    method, target, body, headers = mock_connect.return_value.request.call_args.args
    assert (method, target, body.decode()) == ("POST", "/contacts", '{"é":1}')
    assert (headers["Idempotency-Key"], headers["Authorization"]) == (
        "k",
        "Bearer made-up",
    )

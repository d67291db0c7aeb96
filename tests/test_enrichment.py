"""Tests for organization parsing and the enrichment jobs. The malformed responses are synthetic."""

import datetime
import io
import json
import urllib.request

import pytest

from leadloom import schemas
from leadloom.enrichment.contacts import funding_updates
from leadloom.enrichment.organizations import extract_organizations
from leadloom.jobs.enrich import enrich, queue_funding_updates, upsert_enriched_contacts
from leadloom.jobs.lookup import http_directory, look_up_organizations
from tests.support import (
    make_crm_entry,
    make_df,
    at_hour,
    make_crm_page,
    pages,
    collect_rows,
    at_week,
)


def make_org_profiles(spark, **bodies):
    rows = [
        (
            domain,
            at_hour(0),
            json.dumps({"organization": body}) if isinstance(body, dict) else body,
        )
        for domain, body in bodies.items()
    ]
    return make_df(spark, schemas.ORG_PROFILES, rows)


def test_response_types_are_validated_per_field(spark):
    profiles_df = make_org_profiles(
        spark,
        a={"name": " A ", "total_funding": 1e6},
        b={"name": "B", "total_funding": "12"},
        c={"name": 7, "total_funding": True},
        d={},
        e='{"organization":null}',
        f='{"organization":["x"]}',
        g='{"organization":{"name":"cut off"}',
        h='{"organization":{"name":"trailing"}} x',
        i="[]",
        j=None,
    )
    assert collect_rows(
        extract_organizations(profiles_df, ["company_name", "total_funding"])
    ) == [
        ("a", "found", " A ", 1e6),
        ("b", "found", "B", None),
        *((domain, "found", None, None) for domain in "cd"),
        *((domain, "none", None, None) for domain in "ef"),
        *((domain, "invalid", None, None) for domain in "ghij"),
    ]


def test_funding_updates_compare_amounts_numerically_and_strings_exactly(spark):
    crm_amounts = ["1000.00", "01000", "1e3", " 1000", None]
    contacts = [
        make_crm_entry(
            vid, email="a@x", total_funding=amount, latest_funding_stage="Seed"
        )
        for vid, amount in enumerate(crm_amounts)
    ]
    contacts.append(
        make_crm_entry(
            5,
            email="a@x",
            total_funding=1000,
            latest_funding_stage="seed",
            latest_funding_date="old",
        )
    )
    updates_df = funding_updates(
        pages(spark, [make_crm_page(*contacts)]),
        make_org_profiles(
            spark, x={"total_funding": 1000, "latest_funding_stage": "Seed"}
        ),
    )
    assert collect_rows(updates_df) == [
        *((vid, "x", 1000.0, None, None) for vid in (2, 3, 4)),
        (5, "x", None, "Seed", None),
    ]


def test_update_contains_only_changed_fields_and_is_dequeued_once_applied(
    spark, tmp_path
):
    profiles_df = make_org_profiles(
        spark, x={"total_funding": 5, "latest_funding_stage": "Seed"}
    )
    stale_pages_df = pages(
        spark, [make_crm_page(make_crm_entry(1, email="a@x", total_funding="5"))]
    )
    outbox = queue_funding_updates(
        stale_pages_df, profiles_df, str(tmp_path / "outbox")
    )
    assert collect_rows(outbox.read(), "vid", "payload") == [
        (1, '{"properties":{"latest_funding_stage":"Seed"}}')
    ]
    updated_pages_df = pages(
        spark,
        [
            make_crm_page(
                make_crm_entry(
                    1, email="a@x", total_funding="5", latest_funding_stage="Seed"
                )
            )
        ],
    )
    assert (
        queue_funding_updates(updated_pages_df, profiles_df, str(tmp_path / "outbox"))
        .read()
        .count()
        == 0
    )


@pytest.mark.parametrize("file_format", ["json", "parquet"])
def test_lookup_deduplicates_domains_and_retries_only_failures(
    spark, tmp_path, file_format
):
    def flaky_directory(domain):
        if domain == "y":
            raise TimeoutError
        return json.dumps({"organization": {"name": domain.upper()}})

    emails = ["a@x", "b@x", "c@y", "no address", None]
    pages_path, profiles_path, output_path = (
        str(tmp_path / folder) for folder in ("pages", "orgs", "out")
    )
    page = make_crm_page(
        *(make_crm_entry(vid, email=email) for vid, email in enumerate(emails))
    )
    pages(spark, [page]).write.save(pages_path, file_format)

    directories = [
        flaky_directory,
        lambda domain: '{"organization":{"name":"Late"}}',
        flaky_directory,
    ]
    for directory, expected_lookups in zip(directories, [2, 1, 0]):
        assert (
            look_up_organizations(
                spark, pages_path, profiles_path, directory, file_format=file_format
            )
            == expected_lookups
        )
    enriched_df = enrich(
        spark, pages_path, profiles_path, output_path, input_format=file_format
    ).output.read()
    assert collect_rows(enriched_df, "vid", "company_name") == [
        (0, "X"),
        (1, "X"),
        (2, "Late"),
        (3, None),
        (4, None),
    ]


def test_http_directory_url_encodes_domain(monkeypatch):
    monkeypatch.setattr(
        urllib.request,
        "urlopen",
        lambda request, timeout: io.BytesIO(request.full_url.encode()),
    )
    look_up_domain = http_directory("https://directory.example/find?domain={domain}")
    assert (
        look_up_domain("a&b/c.example")
        == "https://directory.example/find?domain=a%26b%2Fc.example"
    )


def test_enrich_preserves_all_entries_and_overwrites_output(spark, tmp_path, caplog):
    company_name = ' "Some",\r\nLabs '
    make_org_profiles(spark, x={"name": company_name}).write.json(
        str(tmp_path / "orgs")
    )
    contacts = [
        make_crm_entry(1, email="a@x"),
        make_crm_entry(1, email="a@x"),
        make_crm_entry(2, email="a@X"),
        make_crm_entry(3, email="a@"),
        {},
    ]
    page_rows = [
        make_crm_page(*contacts, promises=9),
        make_crm_page(make_crm_entry(8), snapshot_date=at_week(-2)),
    ]
    page_rows.append(make_crm_page(make_crm_entry(9), list_id="310", listing_id=2))
    pages(spark, page_rows).write.partitionBy("list_id", "snapshot_date").json(
        str(tmp_path / "pages")
    )
    paths = [str(tmp_path / folder) for folder in ("pages", "orgs", "out")]

    assert enrich(spark, *paths, list_id="310").rows_written == 1
    report = enrich(spark, *paths)
    assert collect_rows(report.output.read(), "vid", "domain", "company_name") == [
        (1, "x", company_name),
        (1, "x", company_name),
        (2, "X", None),
        (3, "", None),
        (None, None, None),
    ]
    assert (
        spark.read.csv(paths[2], header=True, multiLine=True, escape='"').count() == 5
    )
    assert report.coverage.missing_pages == 1 and "incomplete" in caplog.text


def test_upsert_merges_snapshots_across_runs_idempotently(spark, tmp_path):
    profiles_df = make_org_profiles(spark, x={"name": "X"}, y={"name": "Y"})
    first_snapshot = make_crm_page(
        make_crm_entry(1, email="a@x"),
        make_crm_entry(2, email="b@x"),
        make_crm_entry(3, email="c@x"),
    )
    second_snapshot = make_crm_page(
        make_crm_entry(1, email="a@y"),
        make_crm_entry(2),
        make_crm_entry(4),
        snapshot_date=at_week(2),
    )
    upsert_enriched_contacts(pages(spark, [first_snapshot]), profiles_df, str(tmp_path))
    for _ in range(2):
        table = upsert_enriched_contacts(
            pages(spark, [first_snapshot, second_snapshot]), profiles_df, str(tmp_path)
        )
        assert [row[:5] for row in collect_rows(table.read())] == [
            (1, at_week(0), at_week(2), "y", "Y"),
            (2, at_week(0), at_week(2), "x", "X"),
            (3, at_week(0), at_week(0), "x", "X"),
            (4, at_week(2), at_week(2), None, None),
        ]


def test_upsert_with_late_arriving_pages_matches_full_load(spark, tmp_path):
    profiles_df = make_org_profiles(spark, x={"name": "X"}, y={"name": "Y"})
    initial_pages = [
        make_crm_page(
            make_crm_entry(1, email="a@y"),
            make_crm_entry(3, email="c@y"),
            snapshot_date=at_week(2),
        )
    ]
    late_pages = [
        make_crm_page(*(make_crm_entry(vid, email="a@x") for vid in (1, 2, 3))),
        make_crm_page(make_crm_entry(3), snapshot_date=at_week(2)),
    ]
    upsert_enriched_contacts(
        pages(spark, initial_pages), profiles_df, str(tmp_path / "twice")
    )
    for folder in ("twice", "once"):
        table = upsert_enriched_contacts(
            pages(spark, initial_pages + late_pages),
            profiles_df,
            str(tmp_path / folder),
        )
        assert [row[:5] for row in collect_rows(table.read())] == [
            (1, at_week(0), at_week(2), "y", "Y"),
            (2, at_week(0), at_week(0), "x", "X"),
            (3, at_week(0), at_week(2), "x", "X"),
        ]


def test_enrich_matches_normalized_domains_and_lookup_defers_unknown_domain_rechecks(
    spark, tmp_path
):
    def fake_directory(domain):
        return {
            "acme": '{"organization":{"name":"Acme"}}',
            "busy": '{"error":"later"}',
        }.get(domain, '{"error":null}')

    paths = [str(tmp_path / folder) for folder in ("pages", "orgs", "out")]
    page = make_crm_page(
        make_crm_entry(1, email="A@ACME "),
        make_crm_entry(2, email="b@unknown"),
        make_crm_entry(3, email="c@busy"),
    )
    pages(spark, [page]).write.json(paths[0])
    for recheck_after, expected_lookups in [
        (None, 3),
        (datetime.timedelta(days=1), 1),
        (datetime.timedelta(0), 2),
    ]:
        assert (
            look_up_organizations(
                spark, *paths[:2], fake_directory, recheck_after=recheck_after
            )
            == expected_lookups
        )
    enriched_df = enrich(spark, *paths, normalize_domains=True).output.read()
    assert collect_rows(enriched_df, "vid", "company_name") == [
        (1, "Acme"),
        (2, None),
        (3, None),
    ]

"""Test named queries on small synthetic tables against hand-computed results, covering ties, nulls and duplicates."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from leadloom import schemas
from leadloom.plans.catalog import get_named_queries
from leadloom.scratch import new_scratch_path
from leadloom.sources.datasets import TABLE_SCHEMAS
from tests.support import (
    MONDAY,
    assert_same_rows,
    make_crm_entry,
    at_hour,
    sort_rows,
    make_crm_page,
    collect_rows,
    make_touch,
    at_week,
)

DEFAULTS = {
    "engagements": {"export_date": MONDAY},
    "crm_pages": {
        "listing_id": 1,
        "list_id": "246",
        "snapshot_date": MONDAY,
        "status": 200,
    },
}


@pytest.fixture
def query(spark, tmp_path):
    """Run a named query on the given tables. Omitted tables are empty; dict rows are numbered from 0."""

    def run_query(query_name, **tables):
        for table_name, schema in TABLE_SCHEMAS.items():
            rows = [
                (
                    {
                        "row_seq": index,
                        "page_id": index,
                        **DEFAULTS.get(table_name, {}),
                        **row,
                    }
                    if isinstance(row, dict)
                    else dict(zip(schema.names, row))
                )
                for index, row in enumerate(tables.get(table_name, []))
            ]
            pq.write_table(
                pa.Table.from_pylist(rows, to_arrow_schema(schema)),
                tmp_path / f"{table_name}.parquet",
            )
        return collect_rows(get_named_queries()[query_name](spark, str(tmp_path)))

    return run_query


def read_side_output(spark, purpose):
    """Read the latest side output for the given purpose directly from Parquet, as an external consumer would."""
    scratch_dir = Path(new_scratch_path(spark, purpose).removeprefix("file:")).parent
    return spark.read.parquet(
        str(
            max(scratch_dir.glob(f"{purpose}-*"), key=lambda path: path.stat().st_mtime)
        )
    )


def make_company(name, url, followers="1 follower", **extra_fields):
    return {
        "company_name": name,
        "company_url": url,
        "followers_count": followers,
        **extra_fields,
    }


def test_delivery_outcomes(query):
    attempts = [
        ("a", 201),
        ("a", 201),
        (None, 201),
        ("b", 503),
        ("b", 200),
        ("c", None),
        ("c", None),
    ]
    log = [(index, at_hour(23), *attempt) for index, attempt in enumerate(attempts)]
    assert query(
        "delivery_outcomes", delivery_log=[*log, log[3], (9, at_hour(24), "d", None)]
    ) == [
        (MONDAY, 7, 3, 4, 2, 1, 200),
        (at_hour(24).date(), 1, 0, 1, 1, 0, None),
    ]


def test_delivery_retry_queue(spark, query):
    log = [
        (1, at_hour(1), "done", 201),
        (2, at_hour(2), "done", 503),
        (3, at_hour(1), None, 429),
    ]
    log += [
        (5, at_hour(1), "tied", 409, "exists"),
        (4, at_hour(1), "tied", 429),
        (4, at_hour(1), "tied", 429),
    ]
    log += [
        (6, at_hour(2), "silent", None),
        (7, at_hour(1), "silent", 400, "bad"),
        (8, at_hour(0), "down", 500, "oops"),
    ]
    assert query("delivery_retry_queue", delivery_log=log) == [
        ("down", 1, at_hour(0), 500, "oops", "retry"),
        ("silent", 2, at_hour(2), None, None, "retry"),
        ("tied", 2, at_hour(1), 409, "exists", "review"),
    ]
    assert collect_rows(read_side_output(spark, "leads-to-retry"), "profile_link") == [
        ("down",),
        ("silent",),
    ]
    assert collect_rows(read_side_output(spark, "leads-to-review"), "profile_link") == [
        ("tied",)
    ]


def test_export_column_profile(query):
    name_rows = [{"name": name} for name in ("Al", "Al", "al", " 🌱🌱", None)]
    rows = query(
        "export_column_profile",
        engagements=[*name_rows, {"export_date": at_week(1), "degree": ""}],
    )
    assert len(rows) == 20
    assert [row for row in rows if row[1] in ("name", "degree")] == [
        (MONDAY, "degree", 5, 5, 0, 0, None),
        (MONDAY, "name", 5, 1, 1, 3, 3),
        (at_week(1), "degree", 1, 0, 0, 1, 0),
        (at_week(1), "name", 1, 1, 0, 0, None),
    ]


def test_export_novelty(query):
    second_export = [
        make_touch(*pair, export_date=at_week(1))
        for pair in [("a", "p"), ("a", "q"), ("b", "p")]
    ]
    first_export = [
        make_touch("a", "p"),
        make_touch("a", "p"),
        make_touch("b", None),
        make_touch(None, "q"),
    ]
    assert query(
        "export_novelty",
        engagements=[*second_export, *first_export, {"export_date": at_week(2)}],
    ) == [
        (MONDAY, 4, 2, 1, 1, 1, 1),
        (at_week(1), 3, 0, 3, 2, 1, 1),
        (at_week(2), 1, 1, 0, 0, 0, 0),
    ]


def test_validate_export_files(spark, query):
    header = ",".join(schemas.EXPORT_HEADERS)
    valid_csv = f'\ufeff{header}\r\n\r\n1,"A\nB"\r\n{"," * 9}'
    contents = [
        valid_csv,
        "\r\n",
        'name\n"cut',
        "name\n",
        f"{header}\n{',' * 10}",
        valid_csv,
        "\r\n",
        valid_csv,
    ]
    rows = query(
        "validate_export_files",
        export_files=[
            (file_id, "x", at_hour(0), text) for file_id, text in enumerate(contents)
        ],
    )
    assert rows == [
        (0, "ok", 2, 1, None),
        (1, "empty", None, None, None),
        (2, "open_quote", None, None, None),
        (3, "missing_columns", None, None, None),
        (4, "long_record", None, None, None),
        (5, "ok", 2, 1, 0),
        (6, "empty", None, None, 1),
        (7, "ok", 2, 1, 0),
    ]
    quarantined = collect_rows(
        read_side_output(spark, "quarantine"), "file_id", "verdict", "content"
    )
    assert quarantined == [
        (file_id, verdict, contents[file_id])
        for file_id, verdict, *_ in rows
        if verdict != "ok"
    ]


def test_warehouse_integrity_audit(query):
    contacts = [("a", "1"), ("a", "1"), (None, "2"), (None, ""), ("b", None)]
    posts = [
        ("p", "", "1", "Launch"),
        ("q", "", "1", "Recap"),
        ("", "", "2", "Same"),
        ("", "", "2", None),
    ]
    assert query(
        "warehouse_integrity_audit",
        stored_contacts=[
            {"profile_link": link, "post_id": post_id} for link, post_id in contacts
        ],
        stored_companies=[("acme",), ("acme",), ("Acme",)],
        stored_posts=posts,
    ) == [
        ("companies", "repeated_key", "acme", 2),
        ("contacts", "ambiguous_post", "1", 2),
        ("contacts", "null_key", None, 2),
        ("contacts", "repeated_key", "a", 2),
        ("contacts", "unknown_post", "", 1),
        ("posts", "repeated_key", "", 2),
    ]


def test_company_slug_collisions(query):
    engagements = [
        make_company("Other", "u2", None),
        make_company(" A.cme", "u2"),
        make_company("Acme", "u1"),
        make_company("Solo", "u5"),
    ]
    engagements += [
        make_company("Beta, Co", "u3"),
        make_company("beta co", "u4"),
        make_company("Acme", "u5"),
    ]
    assert query(
        "company_slug_collisions",
        engagements=engagements,
        stored_companies=[("acme", "Acme", "u1")] * 2,
    ) == [
        ("acme", "u1", 2, True, False),
        ("acme", "u2", 2, False, True),
        ("betaco", "u3", 2, False, False),
        ("betaco", "u4", 2, False, False),
    ]


def test_find_misclassified_companies(query):
    engagements = [
        make_company("A", "u", None, profile_link="early"),
        make_company("A", "u", profile_link="chosen"),
        make_company("A", "u", profile_link="respelled"),
        make_company("B", None, None),
        make_company(None, "v", None, profile_link="nameless"),
        {"profile_link": "person"},
        make_company("C", None, profile_link="person"),
    ]
    assert query("companies_among_contacts", engagements=engagements) == [
        ("early", 0, "A", "u", "no_followers"),
        ("nameless", 4, None, "v", "no_company_name"),
        ("respelled", 2, "A", "u", "page_seen_before"),
        (None, 3, "B", None, "no_company_url"),
    ]


def test_lead_funnel_by_post(query):
    engagements = [
        make_touch("a", "p"),
        make_touch("a", "q"),
        make_touch("b", "p"),
        make_touch("c", None),
        make_touch("d", "p", company_url="u"),
    ]
    crm_entries = [
        make_crm_entry(1, hs_linkedin_url=" a ", lead_stage="won"),
        make_crm_entry(
            2, hs_linkedin_url="a", lead_stage="won", lead_outreached="true"
        ),
        make_crm_entry(3, hs_linkedin_url="b", lead_stage="won"),
        make_crm_entry(3, hs_linkedin_url="b", lead_stage="lost"),
    ]
    stored_contacts = [{"profile_link": "c"}] * 2
    assert query(
        "lead_funnel_by_post",
        engagements=engagements,
        crm_pages=[make_crm_page(*crm_entries)],
        stored_contacts=stored_contacts,
    ) == [
        ("p", 2, 0, 2, 1, 1, 0.5),
        (None, 1, 1, 0, 0, 0, None),
    ]


def test_top_leads_per_post(query):
    engagements = [
        make_touch(person, "p") for person in ["listed", "keen", *"kjihgfedcba", "a"]
    ]
    engagements += [
        make_touch("keen", "q"),
        make_touch("recent", "p", scraped_at=at_hour(2)),
        make_touch("a", None, scraped_at=at_hour(9)),
    ]
    assert query(
        "top_leads_per_post",
        engagements=engagements,
        crm_pages=[make_crm_page(make_crm_entry(1, hs_linkedin_url="listed "))],
    ) == [
        ("p", 1, "keen", 2, None),
        ("p", 2, "recent", 1, at_hour(2)),
        *(("p", rank, person, 1, None) for rank, person in enumerate("abcdefgh", 3)),
        ("q", 1, "keen", 2, None),
    ]


def test_weekly_cohort_retention(query):
    events = [
        ("a", "p", 0),
        ("a", "p", 200),
        ("a", "q", 336),
        ("a", "r", 337),
        ("b", "p", 167),
        ("c", "p", 168),
    ]
    engagements = [
        *(
            make_touch(person, post, scraped_at=at_hour(hour))
            for person, post, hour in events
        ),
        make_touch("timeless", "p"),
    ]
    assert query("weekly_cohort_retention", engagements=engagements) == [
        (MONDAY, 0, 2, 2, 1.0),
        (MONDAY, 2, 1, 2, 0.5),
        (at_week(1), 0, 1, 1, 1.0),
    ]


def test_company_follower_growth(query):
    observations = [
        ("u", 5, "1,500 followers"),
        ("u", 1, "9 followers"),
        ("u", 1, "1,000 followers"),
        ("u", 9, "2K followers"),
    ]
    observations += [
        ("zero", 1, "0 followers"),
        ("zero", 2, "1 follower"),
        ("once", 1, "7 followers"),
        ("no", 1, "7 Follower"),
    ]
    engagements = [
        make_company(None, url, followers, scraped_at=at_hour(hour))
        for url, hour, followers in observations
    ] + [make_company("A", "once")]
    assert query("company_follower_growth", engagements=engagements) == [
        ("once", 1, at_hour(1), 7, at_hour(1), 7, None),
        ("u", 2, at_hour(1), 1000, at_hour(5), 1500, 0.5),
        ("zero", 2, at_hour(1), 0, at_hour(2), 1, None),
    ]


def test_summarize_funding_segments(query):
    orgs_by_domain = {
        "x": {"latest_funding_stage": "Seed", "state": "North", "total_funding": 10},
        "y": {"latest_funding_stage": "Seed", "total_funding": 5},
        "z": {"total_funding": "a lot"},
    }
    profiles = [
        (domain, at_hour(0), json.dumps({"organization": org}))
        for domain, org in orgs_by_domain.items()
    ]
    contacts = [
        make_crm_entry(vid, email=f"a@{domain}") for vid, domain in enumerate("xxyzX")
    ]
    crm_page = make_crm_page(
        *contacts, make_crm_entry(0, email="a@x", lead_stage="won")
    )
    assert query("funding_segments", crm_pages=[crm_page], org_profiles=profiles) == [
        ("all", None, None, 4, 1, 3, 15),
        ("stage", "Seed", None, 3, 1, 2, 15),
        ("stage", None, None, 1, 0, 1, None),
        ("state", "Seed", "North", 2, 1, 1, 10),
        ("state", "Seed", None, 1, 0, 1, 5),
        ("state", None, None, 1, 0, 1, None),
    ]


def test_engagement_influence_rank(query):
    person_rank = post_rank = 1 / 3
    for _ in range(10):
        person_rank, post_rank = (
            0.05 + 0.85 * post_rank / 2,
            0.05 + 0.85 * 2 * person_rank,
        )
    rows = query(
        "engagement_influence_rank",
        engagements=[
            *[make_touch("a", "a")] * 2,
            make_touch("b", "a"),
            make_touch(None, "q"),
        ],
    )
    assert_same_rows(
        rows,
        [
            ("person", "a", 1, person_rank),
            ("person", "b", 1, person_rank),
            ("post", "a", 2, post_rank),
        ],
    )


def test_crm_snapshot_changes(query):
    before = make_crm_page(
        make_crm_entry(1, lead_stage="new"),
        make_crm_entry(2, lead_stage="new"),
        make_crm_entry(3, jobtitle="old"),
        make_crm_entry(3),
    )
    after = make_crm_page(
        make_crm_entry(1, lead_stage="won", email=""),
        make_crm_entry(3),
        make_crm_entry(4),
        {},
        snapshot_date=at_week(2),
    )
    crm_pages = [
        before,
        after,
        {"status": 502, "snapshot_date": at_week(4)},
        make_crm_page(make_crm_entry(9), list_id="310"),
    ]
    assert query("crm_snapshot_changes", crm_pages=crm_pages) == [
        (at_week(2), 1, "edited", "email,lead_stage", "new", "won"),
        (at_week(2), 2, "removed", None, "new", None),
        (at_week(2), 4, "added", None, None, None),
        *(
            (at_week(4), vid, "removed", None, stage, None)
            for vid, stage in [(1, "won"), (3, None), (4, None)]
        ),
    ]


def test_crm_stage_history(query):
    stages = [(0, "new"), (1, "won"), (2, "new"), (3, "lost"), (4, "new"), (1, "")]
    crm_pages = [
        make_crm_page(
            make_crm_entry(1, lead_stage=stage),
            make_crm_entry(2),
            snapshot_date=at_week(week),
        )
        for week, stage in stages
    ]
    assert query("crm_stage_history", crm_pages=crm_pages) == [
        (1, at_week(0), at_week(3), "new", 2),
        (1, at_week(3), at_week(4), "lost", 1),
        (1, at_week(4), None, "new", 1),
    ]


def test_link_contacts_to_employers(query):
    expected = [
        ("a", "CEO @ Acme, Inc. | ex at Beta", "Acme, Inc.", "acmeinc", 2),
        ("a", "CEO at Beta\nand more", "Beta", None, 0),
        ("b", "CEO AT Acme Inc", None, None, 0),
        ("b", "CEO at  | x", None, None, 0),
        ("c", None, None, None, 0),
    ]
    contacts = [
        {"profile_link": link, "occupation": occupation}
        for link, occupation, *_ in [*expected, (None, "x at Acme Inc")]
    ]
    companies = [("acmeinc", "Acme", url) for url in ("u", "u", "v")]
    actual = query(
        "link_contacts_to_employers",
        stored_contacts=contacts * 2,
        stored_companies=companies,
    )
    assert actual == sort_rows(expected)


PENDING_LEAD_INPUTS = {
    "engagements": [
        make_touch("in/new", "p", name="Nu Comer Jr", occupation="Cook"),
        make_touch("in/new", "q", name="Later"),
        make_touch("in/old", "p"),
        make_touch(None, "q", name="Private"),
        make_company("Acme", "u", profile_link="co/acme", post_url="p"),
    ],
    "post_links": [(2, "p", "Copy", "8"), (1, "p", "Launch", "7")],
    "stored_contacts": [
        {"profile_link": "in/old", "name": "Old", "post_id": "7"},
        {"profile_link": "in/listed"},
    ]
    * 2,
    "crm_pages": [
        make_crm_page(
            make_crm_entry(1, hs_linkedin_url=" in/listed"),
            make_crm_entry(1, hs_linkedin_url="IN/OLD"),
            {},
        )
    ],
}


def test_run_counts(query):
    expected = {
        "new_contacts": 2,
        "new_companies": 1,
        "new_posts": 2,
        "crm_entries": 3,
        "leads_not_in_crm": 1,
    }
    assert dict(query("run_counts", **PENDING_LEAD_INPUTS)) == expected


def test_ingest_then_sync(query):
    assert query("ingest_then_sync", **PENDING_LEAD_INPUTS) == [
        ("in/new", "Nu", "Comer Jr", "Cook", "7", "Launch", 201, True, True),
        ("in/old", "Old", "", None, "7", "Launch", 201, True, False),
        (None, "Private", "", None, None, None, 400, False, True),
    ]

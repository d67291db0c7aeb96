"""Tests for CRM page parsing. The malformed response bodies are synthetic."""

import json

from pyspark.sql import functions as F

from leadloom.crm import matching, properties
from leadloom.crm import pages as crm
from leadloom.crm.identity import build_identity_clusters, merge_duplicate_contacts
from leadloom.crm.listings import check_listing_completeness, pages_to_refetch
from leadloom.crm.outlook import stage_win_probability
from leadloom.functions.text import canonical_link
from leadloom.reports.people import find_returning_lost_leads
from leadloom.sources.datasets import load_tables
from tests.support import (
    assert_same_rows,
    make_crm_entry,
    at_hour,
    make_crm_page,
    pages,
    reactions,
    collect_rows,
    make_touch,
    collect_values,
    at_week,
)

VALID_PAGE_BODY = '{"contacts":[{"vid":1}]}'


def make_page_with_property(raw_json):
    return {
        "body": '{"contacts":[{"vid":1,"properties":{"other":"a 1.5, b","p":%s}}]}'
        % raw_json
    }


def test_readable_page_requires_single_json_object_and_status_200(spark):
    valid = [
        VALID_PAGE_BODY,
        f" \n{VALID_PAGE_BODY}\r\n",
        "{}",
        '{"contacts":{"vid":1}}',
    ]
    malformed = [
        None,
        "",
        VALID_PAGE_BODY[:-1],
        VALID_PAGE_BODY + "x",
        VALID_PAGE_BODY + "]",
        VALID_PAGE_BODY + VALID_PAGE_BODY,
        f"{VALID_PAGE_BODY},{VALID_PAGE_BODY}",
    ]
    malformed += [f"[{VALID_PAGE_BODY}]", "null", "{'a':1}"]
    page_rows = [{"body": body} for body in valid + malformed] + [
        {"body": VALID_PAGE_BODY, "status": code} for code in (429, None)
    ]
    parsed_df = crm.parse_pages(pages(spark, page_rows))
    assert collect_values(parsed_df.filter("readable"), "page_id") == [0, 1, 2, 3]
    assert parsed_df.filter("readable IS NULL").count() == 0
    assert collect_values(
        crm.entries(pages(spark, page_rows), ["email"]), "page_id"
    ) == [0, 1]


def test_fields_with_wrong_type_parse_as_null(spark):
    contacts = [
        7,
        None,
        [make_crm_entry(1, p="x")],
        make_crm_entry("2", p="kept"),
        make_crm_entry(2.5),
        {"vid": 2**62, "properties": ["p"]},
    ]
    entries_df = crm.entries(pages(spark, [make_crm_page(*contacts)]), ["p"])
    assert collect_rows(entries_df, "entry_no", "vid", "p") == [
        (1, None, None),
        (2, None, None),
        (3, None, None),
        (4, None, "kept"),
        (5, None, None),
        (6, 2**62, None),
    ]
    cursors = [(True, 5), ("true", 5), (1, 5), (True, "5"), (True, None), (False, 5)]
    page_rows = [
        {"body": json.dumps({"has-more": has_more, "vid-offset": offset})}
        for has_more, offset in cursors
    ]
    assert collect_values(crm.parse_pages(pages(spark, page_rows)), "next_offset") == [
        5,
        None,
        None,
        None,
        None,
        None,
    ]


PROPERTY_CASES = [
    # (raw JSON, expected flattened value, expected unwrapped value)
    (r'{"value":" a\né "}', " a\né ", " a\né "),
    ('"bare"', "bare", "bare"),
    (r'"{\"value\": 1}"', '{"value": 1}', '{"value": 1}'),
    ('{"value":""}', "", ""),
    ('{"value":true}', "true", "true"),
    ("12", "12", "12"),
    ('{"value": 12.50 }', "12.50", "12.50"),
    ("-1E+3", "-1E+3", "-1E+3"),
    ('{"value":25555000.0}', "25555000.0", "25555000.0"),
    (
        "123456789012345678901234",
        "123456789012345678901234",
        "123456789012345678901234",
    ),
    ('{"value":null}', None, None),
    ("null", None, None),
    ('{"z": [1.10, "a b"], "a": null}', None, '{"z":[1.10,"a b"],"a":null}'),
    ('{"value": {"value": 1}}', None, '{"value":1}'),
    ("[ ]", None, "[]"),
]


def test_flatten_and_unwrap_preserve_raw_property_values(spark):
    pages_df = pages(
        spark, [make_page_with_property(raw_json) for raw_json, _, _ in PROPERTY_CASES]
    )
    flattened = collect_rows(
        properties.flatten_contacts(pages_df, ["p", "other"]), "page_id", "p", "other"
    )
    assert flattened == [
        (page_id, value, "a 1.5, b")
        for page_id, (_, value, _) in enumerate(PROPERTY_CASES)
    ]
    unwrapped = collect_rows(
        properties.unwrap_properties(pages_df).filter("property = 'p'"),
        "page_id",
        "property_value",
    )
    assert unwrapped == [
        (page_id, value) for page_id, (_, _, value) in enumerate(PROPERTY_CASES)
    ]


def test_unwrap_skips_entries_without_properties_object(spark):
    contacts = [
        None,
        3,
        json.dumps(make_crm_entry(1, p="x")),
        [make_crm_entry(1, p="x")],
        {"vid": 2, "properties": [1]},
    ]
    contacts.append(make_crm_entry(None, p="y"))
    assert collect_rows(
        properties.unwrap_properties(pages(spark, [make_crm_page(*contacts)]))
    ) == [(0, 6, "p", None, "y")]


def test_property_names_with_special_characters_or_collisions_become_columns(spark):
    property_values = {"utm.source": "a", "Email": "b", "email": "c", "x`y": "d"}
    pages_df = pages(
        spark,
        [
            make_crm_page(
                make_crm_entry(1, **property_values),
                {"vid": 2, "properties": {"vid": "e"}},
                {"vid": 3},
            )
        ],
    )
    pivoted_df = properties.pivot_properties(pages_df)
    assert pivoted_df.columns == [
        "page_id",
        "entry_no",
        "vid",
        "Email",
        "email_",
        "utm.source",
        "vid_",
        "x`y",
    ]
    assert [row[2:] for row in collect_rows(pivoted_df)] == [
        (1, "b", "c", "a", None, "d"),
        (2, None, None, None, "e", None),
        (3, None, None, None, None, None),
    ]
    assert collect_rows(
        properties.flatten_contacts(pages_df, ["utm.source", "email", "x`y"])
    )[0][3:] == ("a", "c", "d")


def test_pivot_handles_thousands_of_properties(spark):
    pivoted_df = properties.pivot_properties(
        pages(
            spark,
            [make_crm_page(make_crm_entry(1, **{f"p{i}": "x" for i in range(5001)}))],
        )
    )
    assert len(pivoted_df.columns) == 5004 and collect_values(pivoted_df, "p5000") == [
        "x"
    ]


def test_json_validation_is_session_independent_and_rejects_injected_sentinel(spark):
    bodies = [
        '{"contacts":[{"vid":1,"vid":2}]}',
        '{"contacts":[{"vid":3}]},"end-of-document"] junk',
    ]
    assert collect_values(
        crm.entries(
            pages(spark.newSession(), [{"body": body} for body in bodies]), ["a"]
        ),
        "vid",
    ) == [2]


def test_negative_zero_and_emoji_are_preserved_verbatim(spark):
    raw_values = ["-0", "0", "[-0]", '["🌱"]', r'{"b":"🌱 \" \\uD83C \n","a":-0}']
    properties_json = ",".join(
        f'"p{i}":{{"value":{value}}}' for i, value in enumerate(raw_values)
    )
    pages_df = pages(
        spark,
        [{"body": '{"contacts":[{"vid":0,"properties":{' + properties_json + "}}]}"}],
    )
    assert [
        row[-1] for row in collect_rows(properties.unwrap_properties(pages_df))
    ] == raw_values
    assert collect_rows(
        properties.flatten_contacts(pages_df, ["p0", "p1"]), "vid", "p0", "p1"
    ) == [(0, "-0", "0")]


def test_successful_page_retry_completes_listing(spark):
    first_page = make_crm_page(make_crm_entry(1), promises=5)
    failed_page = make_crm_page(request_offset=5, status=502)
    incomplete_listing = [
        {**row, "listing_id": 2} for row in (first_page, first_page, failed_page)
    ]
    parsed_df = crm.parse_pages(
        pages(
            spark,
            [
                first_page,
                failed_page,
                make_crm_page(make_crm_entry(2), request_offset=5),
                *incomplete_listing,
            ],
        )
    )
    assert collect_rows(check_listing_completeness(parsed_df)) == [
        (1, 3, 2, 2, 0, True),
        (2, 3, 2, 2, 1, False),
    ]
    assert collect_rows(pages_to_refetch(parsed_df)) == [(2, 5, 1, 502)]


def test_missing_and_failed_pages_are_flagged_for_refetch(spark):
    page_rows = [
        make_crm_page(promises=7),
        make_crm_page(listing_id=2, status=429),
        make_crm_page(listing_id=2, status=None),
    ]
    page_rows.append(make_crm_page(request_offset=99, status=500))
    assert collect_rows(pages_to_refetch(crm.parse_pages(pages(spark, page_rows)))) == [
        (1, 7, 0, None),
        (2, None, 2, None),
    ]


def test_identity_clusters_are_transitive_and_ignore_placeholders(spark):
    connected = [
        make_crm_entry(3, hs_linkedin_url="in/a"),
        make_crm_entry(2, hs_linkedin_url=" in/a", email="A@x"),
        make_crm_entry(1, email="a@x "),
    ]
    unrelated = [
        make_crm_entry(4, hs_linkedin_url="a@x", email=""),
        make_crm_entry(5, hs_linkedin_url="IN/A", email=""),
    ]
    placeholders = [make_crm_entry(vid, email="none@x") for vid in range(10, 21)]
    clusters_df = build_identity_clusters(
        pages(spark, [make_crm_page(*connected, *unrelated, *placeholders)])
    )
    assert collect_rows(clusters_df) == [
        (1, 1, 3),
        (2, 1, 3),
        (3, 1, 3),
        *((vid, vid, 1) for vid in [4, 5, *range(10, 21)]),
    ]


def test_merged_contact_has_latest_values_and_highest_priority_stage(spark):
    old_entries = [
        make_crm_entry(
            5, email="a@x", firstname="Ada", jobtitle="Analyst", lead_stage="won"
        ),
        make_crm_entry(9, email="alone@x"),
    ]
    new_entry = make_crm_entry(
        7, email="A@x ", firstname=" ", jobtitle="Head of Data", lead_stage="new"
    )
    pages_df = pages(
        spark,
        [
            make_crm_page(new_entry, snapshot_date=at_week(2)),
            make_crm_page(
                *old_entries, make_crm_entry(8, email="a@x", lead_stage="parked")
            ),
        ],
    )
    assert collect_rows(merge_duplicate_contacts(pages_df)) == [
        (5, 3, "Ada", None, "Head of Data", "A@x", None, "won")
    ]


def test_returning_lost_leads_count_only_posts_first_touched_after_latest_loss(spark):
    stage_histories = {
        1: ["lost", "", "lost"],
        2: ["lost", "new", "lost"],
        3: ["lost", "lost", "won"],
    }
    page_rows = [
        make_crm_page(
            make_crm_entry(vid, lead_stage=stage, hs_linkedin_url="in/a"),
            snapshot_date=at_week(week),
        )
        for vid, history in stage_histories.items()
        for week, stage in enumerate(history)
    ]
    touch_hours = [
        ("old", 5),
        ("old", 900),
        ("between", 100),
        ("new", 800),
        ("untimed", None),
    ]
    reactions_df = reactions(
        spark,
        [
            make_touch("in/a", post, scraped_at=hour and at_hour(hour))
            for post, hour in touch_hours
        ],
    )
    assert collect_rows(
        find_returning_lost_leads(pages(spark, page_rows), reactions_df)
    ) == [
        (1, "in/a", at_week(0), 2, at_hour(800)),
        (2, "in/a", at_week(2), 1, at_hour(800)),
    ]


def test_stage_win_probability(spark):
    stage_histories = {
        1: ["new", "new", "won"],
        2: ["new", "lost", "new"],
        3: ["new", "", "parked"],
    }
    page_rows = [
        make_crm_page(
            *(
                make_crm_entry(vid, lead_stage=history[week])
                for vid, history in stage_histories.items()
            ),
            snapshot_date=at_week(week),
        )
        for week in range(3)
    ]
    probabilities_df = stage_win_probability(pages(spark, page_rows), steps=2)
    expected = [
        ("new", 4, 5 / 16, 5 / 16),
        ("won", 0, 1.0, 0.0),
        ("lost", 1, 0.0, 1.0),
        ("parked", 0, 0.0, 0.0),
    ]
    assert_same_rows(probabilities_df.collect(), expected)


def test_contacts_without_link_match_only_when_unambiguous(spark, large_data_plans):
    people = [
        (
            "in/ada",
            "Dr. Ada M. Stöne, PhD",
            "Head of Data at Some Labs, Inc. | pricing",
        ),
        ("IN/ADA/", "Ada Stone", "Head of Data at Some Labs"),
        ("in/other-ada", "Ada Stone", "Chef"),
        ("in/bo", "Bo R.", "Senior Analyst @ Beta Co"),
        ("in/carla", "Carla Whitfield", "Designer at Gamma"),
        *((f"in/kim-{i}", "Kim Lee", "Analyst") for i in range(40)),
    ]
    contacts = [
        make_crm_entry(
            1,
            firstname="ADA",
            lastname="Stone",
            jobtitle="Head of Data",
            company="Some Labs LLC",
        ),
        make_crm_entry(
            2,
            firstname="Bo",
            lastname="Reed",
            jobtitle="Analyst at Beta",
            hs_linkedin_url=" ",
        ),
        make_crm_entry(3, firstname="Carla", lastname="Whitfeld", company="Gamma"),
        make_crm_entry(4, firstname="Carla", lastname="Whitfeld"),
        make_crm_entry(5, firstname="Kim", lastname="Lee", jobtitle="Analyst"),
        make_crm_entry(6, firstname="Ada", lastname="Stone", hs_linkedin_url="in/ada"),
        {"vid": 7},
        make_crm_entry(8, firstname="Carla", lastname="Whitfield"),
        make_crm_entry(9, firstname="Carla", lastname="Whitfield", jobtitle="Pilot"),
    ]
    reactions_df = reactions(
        spark,
        [
            make_touch(link, "p", name=name, occupation=occupation)
            for link, name, occupation in people + people[:1]
        ],
    )
    matches_df = matching.match_people_without_links(
        pages(spark, [make_crm_page(*contacts)]), reactions_df
    )
    assert collect_rows(matches_df, "vid", "outcome", "profile_link") == [
        (1, "matched", "in/ada"),
        (2, "matched", "in/bo"),
        (3, "matched", "in/carla"),
        (4, "unmatched", None),
        (5, "ambiguous", None),
        (7, "unmatched", None),
        (8, "matched", "in/carla"),
        (9, "doubtful", None),
    ]
    assert collect_rows(matches_df.select("vid", "candidate_link").dropna()) == [
        (9, "in/carla")
    ]


def test_matching_precision_and_recall_on_held_out_links(spark, medium_sample):
    pages_df, reactions_df = load_tables(
        spark, medium_sample, "crm_pages", "engagements"
    )
    contacts_df = crm.current_contacts(
        pages_df, [crm.LINK_PROPERTY, "firstname", "lastname", "jobtitle", "company"]
    )
    # In the sample data, duplicate records use the person's link with a numeric suffix.
    base_link = F.regexp_replace(
        canonical_link(crm.LINK_PROPERTY), r"-[0-9]{1,2}\z", ""
    )
    expected_links = dict(
        contacts_df.select("vid", base_link.alias("link")).dropna().collect()
    )
    full_name = F.concat_ws(" ", "firstname", "lastname").alias("contact_name")
    matches_df = matching.match_people(
        contacts_df.select("vid", full_name, "jobtitle", "company"), reactions_df
    )
    matched_links = dict(
        matches_df.select("vid", canonical_link("profile_link").alias("link"))
        .dropna()
        .collect()
    )
    engaged_links = set(collect_values(reactions_df, canonical_link("profile_link")))

    true_positives = sum(
        matched_links.get(vid) == link for vid, link in expected_links.items()
    )
    assert true_positives >= 0.99 * len(matched_links.keys() & expected_links.keys())
    assert true_positives >= 0.9 * sum(
        link in engaged_links for link in expected_links.values()
    )

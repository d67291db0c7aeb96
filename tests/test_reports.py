"""Test report and audit edge cases on inputs small enough to verify by hand."""

from leadloom import schemas
from leadloom.audits import identities, sheet, warehouse
from leadloom.reports import accounts, deliveries, people, posts
from tests.support import (
    MONDAY,
    make_crm_entry,
    make_df,
    at_hour,
    make_crm_page,
    pages,
    reactions,
    collect_rows,
    stage_sizes,
    make_touch,
)


def create_delivery_log(spark, *rows):
    """Build a delivery log from (hour, profile link, status) tuples, duplicating every attempt."""
    attempts = [
        (attempt_id, at_hour(hour), link, status, None)
        for attempt_id, (hour, link, status) in enumerate(rows)
    ]
    return make_df(spark, schemas.DELIVERY_LOG, attempts * 2)


def test_duplicate_scrape_does_not_change_last_touch_attribution(spark):
    engagements_df = reactions(
        spark,
        [
            *(make_touch("a", post) for post in "pqp"),
            make_touch("b", "q"),
            make_touch("c", "q", company_url=""),
        ],
    )
    attribution_df = posts.compute_attribution(
        engagements_df, make_df(spark, schemas.POST_LINKS, [(1, "p", "Launch", "1")])
    )
    assert collect_rows(attribution_df) == [
        ("p", "Launch", 1, 1, 0, 0.5),
        ("q", None, 2, 1, 2, 1.5),
    ]


def test_null_dimension_is_not_treated_as_subtotal(spark):
    engagements_df = reactions(
        spark,
        [
            make_touch("a", "p", reaction_type="like"),
            make_touch("a", "q"),
            make_touch("b", "q"),
        ],
    )
    mix_df = (
        posts.summarize_reaction_mix(engagements_df)
        .filter("summed_over IN (5, 7)")
        .drop("source_user_id", "degree")
    )
    assert collect_rows(mix_df) == [
        (5, "LIKE", 1, 1, 1),
        (5, None, 2, 2, 1),
        (7, None, 3, 2, 2),
    ]


def test_accounts_that_share_an_active_profile_count_each_post_once(
    spark, large_data_plans
):
    account_profiles = [
        ("x", "keen"),
        ("x", "keen"),
        ("x", "b"),
        ("x", "c"),
        ("y", "keen"),
        ("z", "silent"),
        ("z", None),
    ]
    contacts = [
        make_crm_entry(vid, email=f"a@{domain}", hs_linkedin_url=link)
        for vid, (domain, link) in enumerate(account_profiles)
    ]
    touches = [
        *(("keen", f"p{i}") for i in range(30)),
        ("b", "p0"),
        ("b", "q"),
        ("c", "q"),
        ("c", None),
    ]
    engagements_df = reactions(spark, [make_touch(*pair) for pair in touches])
    empty_org_profiles_df = make_df(spark, schemas.ORG_PROFILES, [])
    result_df = accounts.summarize_account_engagement(
        pages(spark, [make_crm_page(*contacts)]), engagements_df, empty_org_profiles_df
    )
    assert collect_rows(
        result_df, "domain", "contacts", "reactions", "reacting_profiles", "posts"
    ) == [
        ("x", 4, 33, 3, 31),
        ("y", 1, 30, 1, 30),
        ("z", 2, 0, 0, 0),
    ]


def test_reverting_to_previous_occupation_creates_new_version(spark):
    scrapes = [
        (9, "Chef"),
        (0, "Chef"),
        (1, " Chef\xa0"),
        (2, "--"),
        (5, "Typo"),
        (5, "Owner"),
    ]
    engagements_df = reactions(
        spark,
        [
            make_touch("a", "p", scraped_at=at_hour(hour), occupation=job)
            for hour, job in scrapes
        ],
    )
    assert collect_rows(people.occupation_history(engagements_df)) == [
        ("a", 1, "Chef", at_hour(0), at_hour(5)),
        ("a", 2, "Owner", at_hour(5), at_hour(9)),
        ("a", 3, "Chef", at_hour(9), None),
    ]


def test_outage_spans_days_and_ends_on_non_retryable_response(spark):
    failed_attempts = [(0, "a", 429), (0, None, None), (99, "a", 503)]
    log_df = create_delivery_log(
        spark, *failed_attempts, (99, "b", 400), (99, "c", 500), (99, "d", 500)
    )
    assert collect_rows(deliveries.detect_outages(log_df)) == [
        (0, at_hour(0), at_hour(99), 3, 1)
    ]


def test_last_touch_includes_reactions_at_delivery_timestamp(spark):
    scrapes = [("p", 1), ("p", 5), ("q", 5), ("later", 6)]
    engagements_df = reactions(
        spark,
        [make_touch("a", post, scraped_at=at_hour(hour)) for post, hour in scrapes],
    )
    log_df = create_delivery_log(
        spark, (5, "a", 201), (0, "a", 201), (5, None, 201), (7, "a", 200)
    )
    last_touch_df = deliveries.get_last_touch_before_delivery(log_df, engagements_df)
    assert collect_rows(last_touch_df, "attempt_id", "post_url", "posts_before") == [
        (0, "q", 2),
        (1, None, 0),
        (2, None, 0),
    ]


def test_delivery_latency_excludes_contacts_created_before_first_reaction(spark):
    engagements_df = reactions(
        spark, [make_touch(person, "p", scraped_at=at_hour(1)) for person in "abcd"]
    )
    log_df = create_delivery_log(
        spark, (0, "a", 201), (9, "a", 201), (1, "b", 201), (3, "c", 201), (3, "d", 429)
    )
    assert collect_rows(
        deliveries.compute_delivery_latency(engagements_df, log_df)
    ) == [(MONDAY, 4, 1, 2, 0, 7200)]


def test_post_sheet_audit_reports_each_issue_type(spark):
    rows = [
        ("p", "A", "1"),
        ("p", "A", "1"),
        ("q", "B", "1"),
        ("q", "B", ""),
        ("r", "C", ""),
        ("", "D", "2"),
    ]
    post_links_df = make_df(
        spark,
        schemas.POST_LINKS,
        [(position, *row) for position, row in enumerate(rows)],
    )
    issues_df = sheet.audit_post_sheet(
        post_links_df, reactions(spark, [make_touch("a", "P"), make_touch("a", None)])
    )
    assert collect_rows(issues_df, "link", "issue") == [
        ("P", "unlisted"),
        *(("p", issue) for issue in ["repeated_link", "shared_id"]),
        *(("q", issue) for issue in ["blank_id", "conflicting_link", "shared_id"]),
        ("r", "blank_id"),
    ]


def test_most_frequent_link_variant_is_preferred(spark):
    links = ["x/a", "HTTPS://www.x/a/?y", "HTTPS://www.x/a/?y", "x/b", "", "?", None]
    engagements_df = reactions(spark, [make_touch(link, "p") for link in links])
    empty_contacts_df = make_df(spark, schemas.CONTACTS, [])
    variants_df = identities.find_link_variants(engagements_df, empty_contacts_df)
    assert collect_rows(variants_df) == [
        (links[1], "x/a", 2, 2, links[1]),
        ("x/a", "x/a", 1, 2, links[1]),
    ]


def test_crm_reconciliation_reports_each_status(spark):
    stored_df = make_df(
        spark,
        schemas.CONTACTS,
        [{"profile_link": link} for link in [*"aacde", "", None]],
    )
    crm_contacts = [
        make_crm_entry(vid, hs_linkedin_url=link)
        for vid, link in [(1, "a"), (None, " a"), (2, "b"), (3, "c"), (3, "c")]
    ]
    log_df = create_delivery_log(spark, (0, "d", 201), (0, "e", 409))
    assert collect_rows(
        warehouse.reconcile_with_crm(
            stored_df, log_df, pages(spark, [make_crm_page(*crm_contacts)])
        )
    ) == [
        ("a", 2, 0, 2, "duplicated"),
        ("b", 0, 0, 1, "not_stored"),
        ("c", 1, 0, 1, "in_sync"),
        ("d", 1, 1, 0, "created_not_listed"),
        ("e", 1, 0, 0, "pending"),
    ]


def test_reaction_mix_task_count_scales_with_input_size(spark, monkeypatch):
    monkeypatch.setattr("leadloom.operators.sizing.ROWS_PER_TASK", 80, raising=False)
    num_people = 10 * (spark.sparkContext.defaultParallelism + 10)
    engagements_df = reactions(
        spark, [make_touch(f"u{i}", f"p{i % 3}") for i in range(num_people)]
    )
    with stage_sizes(spark) as task_counts:
        mix_rows = collect_rows(
            posts.summarize_reaction_mix(engagements_df),
            "summed_over",
            "reactions",
            "profiles",
            "posts",
        )
    assert mix_rows == [
        (grouping_id, num_people, num_people, 3) for grouping_id in range(8)
    ]
    assert max(task_counts) == num_people / 10

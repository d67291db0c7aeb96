"""Tests for the ingest job and warehouse maintenance, using a small export that covers the edge cases."""

import pyarrow.parquet as pq
import pytest

from leadloom import schemas
from leadloom.jobs import maintenance
from leadloom.jobs.ingest import IngestOptions, ingest, ingest_csv, quarantine_table
from leadloom.leads import entities
from leadloom.plans.rehearsal import SimulatedCrash
from leadloom.sources.warehouse import TABLE_KEYS, Warehouse
from tests.support import make_df, reactions, collect_rows, collect_values

COLUMNS = [
    "name",
    "profile_link",
    "company_name",
    "company_url",
    "followers_count",
    "post_url",
]
EXPORT_ROWS = [
    ("Ada Stone", "in/ada", None, None, None, "p/1"),
    ("Ada Stone-Reed", "in/ada", None, None, None, "p/2"),
    ("Bo Reed, CFA®, PhD", "in/bo", None, None, None, "p/2"),
    ("Acme, Inc.", "co/acme", " Acme, Inc. ", "co/acme", "2,400 followers", "p/1"),
    ("Acme, Inc.", "co/acme", " Acme, Inc. ", "co/acme", "2,401 followers", "p/2"),
    ("ACME Inc", "co/acme2", "ACME Inc", "co/acme2", "7 followers", "p/1"),
    ("Beta Co", "co/beta", "Beta Co", "co/beta", None, "p/1"),
    ("Beta Co", "co/beta", "Beta Co", "co/beta", "9 followers", "p/2"),
    ("Cy", "in/cy", None, None, None, "p/9"),
    ("Di  Vale", None, None, None, None, "p/1"),
    (None, None, None, None, None, None),
    ("Eli Fox", "in/eli", None, None, None, "p/3"),
]
SHEET_ROWS = [
    (0, "link", "post", "id"),
    (1, "p/1", "Launch", "1"),
    (2, "p/2", "Recap", "2"),
    (3, "p/2", "Recap copy", "22"),
    (4, "p/3", "Launch repost", "1"),
]


@pytest.fixture
def export(spark):
    return reactions(spark, [dict(zip(COLUMNS, row)) for row in EXPORT_ROWS])


@pytest.fixture
def sheet(spark):
    return make_df(spark, schemas.POST_LINKS, SHEET_ROWS)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


def test_attach_posts_fans_out_on_duplicate_links_and_preserves_all_reactions(
    export, sheet
):
    assert collect_values(entities.attach_posts(export, sheet), "row_seq") == sorted(
        [*range(12), 1, 2, 4, 7]
    )


def test_build_companies_uses_first_complete_row(export):
    companies_df = entities.build_companies(export)
    assert collect_rows(companies_df, "row_seq", "company_id") == [
        (3, "acmeinc"),
        (5, "acmeinc"),
        (7, "betaco"),
    ]


def test_incomplete_company_is_classified_as_contact_unless_strict(export, sheet):
    contacts_df = entities.build_contacts(export, sheet)
    assert collect_rows(contacts_df, "row_seq", "post_id") == [
        (0, "1"),
        (2, "2"),
        (6, "1"),
        (8, None),
        (9, "1"),
        (11, "1"),
    ]
    assert collect_values(
        entities.build_contacts(export, sheet, strict=True), "row_seq"
    ) == [0, 2, 8, 9, 11]


def test_posts_include_unmatched_and_null_urls(export, sheet):
    posts = collect_rows(entities.build_posts(export, sheet), "post_url", "post_id")
    assert posts == [
        ("p/1", "1"),
        ("p/2", "2"),
        ("p/3", "1"),
        ("p/9", None),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("options", "keyless_rows"),
    [
        (IngestOptions(), 1),
        (IngestOptions(null_key_once=True), 0),
        (IngestOptions(batch_id="week-1"), 0),
    ],
)
def test_ingest_is_idempotent_for_non_null_keys(
    export, sheet, warehouse, options, keyless_rows
):
    assert ingest(export, sheet, warehouse, options) == {
        "contacts": 6,
        "companies": 3,
        "posts": 5,
    }
    rerun_counts = ingest(export, sheet, warehouse, options)
    assert rerun_counts == {
        "contacts": keyless_rows,
        "companies": 0,
        "posts": keyless_rows,
    }


def test_null_key_once_inserts_first_null_key(spark, export, sheet, warehouse):
    warehouse.table("contacts").append(
        make_df(spark, schemas.CONTACTS, [{"profile_link": "in/ada"}])
    )
    ingest(export, sheet, warehouse, IngestOptions(null_key_once=True))
    assert collect_values(
        warehouse.read("contacts").filter("profile_link IS NULL"), "name"
    ) == ["Di  Vale"]


def test_skips_company_with_existing_slug_and_different_url(
    spark, export, sheet, warehouse
):
    warehouse.table("companies").append(
        make_df(spark, schemas.COMPANIES, [("acmeinc", "Acme Inc", "co/old", "1")])
    )
    ingest(export, sheet, warehouse)
    assert collect_rows(warehouse.sql("SELECT company_url FROM companies")) == [
        ("co/beta",),
        ("co/old",),
    ]


@pytest.mark.parametrize("last_done", ["contacts", "companies"])
def test_rerun_completes_interrupted_ingest(export, sheet, warehouse, last_done):
    def simulate_crash(target):
        if target == last_done:
            raise SimulatedCrash

    options = IngestOptions(null_key_once=True)
    with pytest.raises(SimulatedCrash):
        ingest(export, sheet, warehouse, options, simulate_crash)
    assert warehouse.read("posts").count() == 0
    ingest(export, sheet, warehouse, options)
    assert [warehouse.read(target).count() for target in TABLE_KEYS] == [6, 3, 5]


def test_missing_column_fails_before_any_write(export, sheet, warehouse, tmp_path):
    with pytest.raises(schemas.MissingColumnsError, match="followers_count"):
        ingest(export.drop("followers_count"), sheet, warehouse)
    assert list(tmp_path.iterdir()) == []


def test_csv_files_load_in_numeric_order_and_invalid_files_are_quarantined_once(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "landed"
    header = ",".join(schemas.EXPORT_HEADERS)
    landing_dir.mkdir()
    (landing_dir / "export-10.csv").write_text(f"{header}\n1,Later,,in/ada,,,p/2\n")
    (landing_dir / "export-9.csv").write_text(f"{header}\n1,Earlier,,in/ada,,,p/1\n")
    (landing_dir / "export-11.csv").write_text("name\nNobody\n")
    (tmp_path / "sheet.csv").write_text("p/1,Launch,1\np/1,Copy,2\n")
    for _ in range(2):
        ingest_csv(spark, str(landing_dir), str(tmp_path / "sheet.csv"), warehouse.path)
    assert collect_rows(warehouse.read("contacts"), "name", "post_id") == [
        ("Earlier", "1")
    ]
    assert collect_rows(
        quarantine_table(spark, warehouse.path).read(), "file_id", "verdict"
    ) == [(11, "missing_columns")]


def test_upsert_and_compaction_are_idempotent(spark, export, sheet, warehouse):
    table = warehouse.table("contacts")
    existing_rows = [
        {"profile_link": "in/ada", "name": "Ada", "post_id": "7", "degree": "1st"},
        {"profile_link": "in/ada"},
    ]
    table.append(
        make_df(
            spark,
            schemas.CONTACTS,
            [*existing_rows, {"name": "A"}, {"name": "A"}, {"name": "B"}],
        )
    )

    assert collect_rows(maintenance.compact_contacts(table), "name", "merged_rows") == [
        ("A", 2),
        ("Ada", 2),
        ("B", 1),
    ]
    assert collect_values(maintenance.compact_contacts(table), "merged_rows") == [
        1,
        1,
        1,
    ]

    maintenance.upsert_contacts(warehouse, export, sheet)
    rows_after_upsert = collect_rows(table.read())
    ada_df = table.read().filter("profile_link = 'in/ada'")
    assert collect_rows(ada_df, "name", "degree", "post_id") == [
        ("Ada Stone-Reed", "1st", "7")
    ]
    assert set(
        collect_values(maintenance.upsert_contacts(warehouse, export, sheet), "action")
    ) == {"unchanged"}
    assert collect_rows(table.read()) == rows_after_upsert
    assert collect_values(warehouse.unlinked_contacts().read(), "name") == ["A", "B"]

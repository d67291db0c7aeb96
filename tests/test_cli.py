"""End-to-end CLI tests, from input files to output files."""

import json

import pytest

from leadloom import schemas
from leadloom.cli import main
from leadloom.leads import senders
from leadloom.leads.delivery import Outbox
from leadloom.plans.catalog import get_named_queries
from leadloom.sources.warehouse import Warehouse
from tests.support import make_crm_entry, make_df, make_crm_page, pages, collect_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands `@` in the command to the test's temporary directory."""
    return lambda command, *args: main(
        [token.replace("@", f"{tmp_path}/") for token in command.split()] + list(args)
    )


def test_dry_run_ingests_csv_and_writes_receipts(spark, run, tmp_path, capsys):
    (tmp_path / "exports").mkdir()
    records = "\n1,Ada Stone,,in/ada,,,p\n1,Bo Reed,,in/bo,,,p\n1,,,in/nameless,,,p\n"
    (tmp_path / "exports" / "1.csv").write_text(
        ",".join(schemas.EXPORT_HEADERS) + records
    )
    (tmp_path / "sheet.csv").write_text("p,Launch,1\n")
    pages(
        spark, [make_crm_page(make_crm_entry(1, hs_linkedin_url="in/bo"))]
    ).write.json(str(tmp_path / "pages"))

    run(
        "run --exports @exports --sheet @sheet.csv --warehouse @stored --pages @pages --outbox @out --dry-run"
    )
    receipts_df = Outbox(spark, str(tmp_path / "out" / "dry-run")).receipts.read()
    assert collect_rows(receipts_df, "profile_link", "status") == [
        ("in/ada", 201),
        ("in/nameless", 400),
    ]
    assert Outbox(spark, str(tmp_path / "out")).receipts.version() == 0
    assert not Warehouse(spark, str(tmp_path / "stored")).delivery_log().exists()

    run(
        "sql --warehouse @stored",
        "SELECT post_name, count(*) FROM contacts JOIN posts USING (post_id) GROUP BY 1",
    )
    assert "Launch|3|" in capsys.readouterr().out.replace(" ", "")


def test_sync_logs_deliveries_and_skips_them_on_next_run(
    spark, run, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        senders, "http_sender", lambda url, headers: senders.accepting_crm()
    )
    warehouse = Warehouse(spark, str(tmp_path / "stored"))
    warehouse.table("contacts").append(
        make_df(spark, schemas.CONTACTS, [{"profile_link": "in/ada"}])
    )
    pages(spark, [make_crm_page()]).write.json(str(tmp_path / "pages"))
    for day in ("monday", "tuesday"):
        run(
            f"sync --warehouse @stored --pages @pages --outbox @{day} --crm-url https://crm.example"
        )
    assert collect_rows(warehouse.delivery_log().read(), "profile_link", "status") == [
        ("in/ada", 201)
    ]
    assert collect_rows(
        Outbox(spark, str(tmp_path / "tuesday")).requests.read(), "action"
    ) == [("skip",)]


def test_incomplete_listing_exits_with_allow_partial_hint(spark, run, tmp_path):
    pages(spark, [make_crm_page(promises=1)]).write.json(str(tmp_path / "pages"))
    with pytest.raises(SystemExit, match="--allow-partial"):
        run("sync --warehouse @stored --pages @pages --outbox @out --dry-run")


def test_enrich_writes_csv_with_header(spark, run, tmp_path):
    pages(spark, [make_crm_page(make_crm_entry(1, email="a@x"))]).write.json(
        str(tmp_path / "pages")
    )
    (tmp_path / "orgs.json").write_text(
        json.dumps({"domain": "x", "body": '{"organization":{"name":"X, Inc."}}'})
    )
    run("enrich --pages @pages --organizations @orgs.json --output @enriched")
    lines = {
        line
        for file in tmp_path.glob("enriched/*.csv")
        for line in file.read_text().splitlines()
    }
    assert len(lines) == 2 and '1,x,"X, Inc.",,,,,,' in lines


def test_maintenance_commands_rewrite_warehouse_tables(spark, run, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "stored"))
    warehouse.table("contacts").append(
        make_df(spark, schemas.CONTACTS, [{"profile_link": "in/ada"}] * 3)
    )
    warehouse.table("posts").append(make_df(spark, schemas.POSTS, [{"post_url": "p"}]))
    (tmp_path / "sheet.csv").write_text("p,Launch,1\n")
    run("compact --warehouse @stored")
    run("backfill --warehouse @stored --sheet @sheet.csv")
    assert warehouse.read("contacts").count() == 1
    assert collect_rows(warehouse.read("posts"), "post_id", "post_name") == [
        ("1", "Launch")
    ]
    (tmp_path / "links.txt").write_text("IN/Ada/\n")
    run("erase --warehouse @stored --links @links.txt")
    assert warehouse.read("contacts").count() == 0


def test_lookup_fails_fast_on_missing_api_key(run):
    with pytest.raises(SystemExit, match="UNSET_KEY"):
        run(
            "lookup --pages @pages --organizations @orgs --directory-url https://d.example --key-variable UNSET_KEY"
        )


def test_lists_and_runs_named_queries(spark, run, small_sample, tmp_path, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        get_named_queries()
    )
    run("query build_posts --output @posts --data", small_sample)
    assert spark.read.parquet(str(tmp_path / "posts")).columns == schemas.POSTS.names

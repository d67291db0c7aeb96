"""Turn reactions to social posts into sales leads."""

import argparse
import datetime
import logging
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadloom.crm.listings import IncompleteListingError
from leadloom.crm.pages import LEAD_LIST
from leadloom.jobs import maintenance
from leadloom.jobs.enrich import enrich
from leadloom.jobs.erasure import erase_people
from leadloom.jobs.ingest import IngestOptions, ingest_csv, ingest_parquet
from leadloom.jobs.lookup import http_directory, look_up_organizations
from leadloom.jobs.sync import SyncOptions, sync_with_delivery_log, sync
from leadloom.leads import senders
from leadloom.leads.delivery import Outbox
from leadloom.leads.entities import PLATFORM
from leadloom.plans.catalog import get_named_queries
from leadloom.schemas import MissingColumnsError
from leadloom.session import get_session
from leadloom.sources.answers import read_crm_pages
from leadloom.sources.post_sheet import read_post_sheet
from leadloom.sources.warehouse import Warehouse
from leadloom.streaming.exports import CsvIngest


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected command."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:34}{query.__doc__}")
        return
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("leadloom").setLevel(logging.INFO)
    spark = get_session(options.master)
    try:
        for step in options.steps:
            step(spark, options)
    except IncompleteListingError as error:
        raise SystemExit(
            f"{error}. Fetch it again, or pass --allow-partial."
        ) from error
    except (MissingColumnsError, FileExistsError) as error:
        raise SystemExit(str(error)) from error


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = IngestOptions(options.platform, options.strict, options.null_key_once)
    if options.progress:
        warehouse = Warehouse(spark, options.warehouse)
        CsvIngest(
            spark, options.exports, options.progress, options.sheet, warehouse, settings
        ).catch_up()
    else:
        job = ingest_parquet if options.parquet else ingest_csv
        job(spark, options.exports, options.sheet, options.warehouse, settings)


def _sync(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse(spark, options.warehouse)
    pages = read_crm_pages(spark, options.pages, options.answers_format)
    settings = SyncOptions(
        options.list_id, options.allow_partial, connections=options.connections
    )
    if options.dry_run:
        # Use a separate outbox so that a real run never treats mock CRM receipts as completed deliveries.
        outbox = Outbox(spark, f"{options.outbox}/dry-run")
        sync(
            warehouse,
            pages,
            outbox,
            senders.validating_crm(),
            settings,
            delivery_log=warehouse.delivery_log().read(),
        )
    else:
        headers = (
            {"Authorization": f"Bearer {_get_secret(options.token_variable)}"}
            if options.token_variable
            else None
        )
        sender = senders.http_sender(options.crm_url, headers)
        sync_with_delivery_log(
            warehouse, pages, Outbox(spark, options.outbox), sender, settings
        )


def _get_secret(env_var: str) -> str:
    if env_var not in os.environ:
        raise SystemExit(f"The environment variable {env_var} is not set")
    return os.environ[env_var]


def _lookup(spark: SparkSession, options: argparse.Namespace) -> None:
    headers = (
        {"X-Api-Key": _get_secret(options.key_variable)}
        if options.key_variable
        else None
    )
    look_up_organizations(
        spark,
        options.pages,
        options.organizations,
        http_directory(options.directory_url, headers),
        list_id=options.list_id,
        file_format=options.answers_format,
        connections=options.connections,
        recheck_after=(
            None
            if options.recheck_days is None
            else datetime.timedelta(days=options.recheck_days)
        ),
    )


def _enrich(spark: SparkSession, options: argparse.Namespace) -> None:
    paths = options.pages, options.organizations, options.output
    enrich(
        spark,
        *paths,
        options.list_id,
        options.answers_format,
        options.normalize_domains,
    )


def _erase(spark: SparkSession, options: argparse.Namespace) -> None:
    erase_people(
        spark.read.text(options.links).toDF("profile_link"),
        Warehouse(spark, options.warehouse),
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    maintenance.compact_contacts(Warehouse(spark, options.warehouse).table("contacts"))


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    posts = Warehouse(spark, options.warehouse).table("posts")
    maintenance.backfill_post_ids(posts, read_post_sheet(spark, options.sheet))


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        Warehouse(spark, options.warehouse).sql(options.statement), options.output
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    _write_or_show(
        get_named_queries()[options.name](spark, options.data), options.output
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    def make_parent_parser() -> argparse.ArgumentParser:
        return argparse.ArgumentParser(add_help=False)

    warehouse_args = make_parent_parser()
    warehouse_args.add_argument(
        "--warehouse",
        required=True,
        help="folder of the stored tables, or catalog:NAMESPACE",
    )

    sheet_args = make_parent_parser()
    sheet_args.add_argument(
        "--sheet",
        required=True,
        help="the post sheet as headerless CSV: link, name, id",
    )

    ingest_args = make_parent_parser()
    ingest_args.add_argument("--exports", required=True, help="folder of CSV exports")
    mode_group = ingest_args.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--parquet",
        action="store_true",
        help="the export and the sheet are Parquet tables",
    )
    mode_group.add_argument(
        "--progress",
        help="folder that remembers the files read, so that only new ones are",
    )
    ingest_args.add_argument(
        "--platform", default=PLATFORM, help="label of the social network"
    )
    ingest_args.add_argument(
        "--strict",
        action="store_true",
        help="keep every company page out of the contacts",
    )
    ingest_args.add_argument(
        "--null-key-once",
        action="store_true",
        help="store one row without a key at most",
    )

    crm_args = make_parent_parser()
    crm_args.add_argument("--pages", required=True, help="folder of landed CRM pages")
    crm_args.add_argument("--list-id", default=LEAD_LIST, help="the CRM list of leads")
    crm_args.add_argument(
        "--answers-format", choices=["json", "parquet"], default="json"
    )

    sync_args = make_parent_parser()
    sync_args.add_argument(
        "--outbox",
        required=True,
        help="new folder for this run; name it again to resume",
    )
    target_group = sync_args.add_mutually_exclusive_group(required=True)
    target_group.add_argument("--crm-url", help="endpoint that creates a contact")
    target_group.add_argument(
        "--dry-run", action="store_true", help="send to a stand-in instead"
    )
    sync_args.add_argument(
        "--token-variable",
        help="environment variable that holds the CRM's bearer token",
    )
    sync_args.add_argument(
        "--connections", type=int, help="most requests in flight at once"
    )
    sync_args.add_argument(
        "--allow-partial", action="store_true", help="send even if the listing has gaps"
    )

    organization_args = make_parent_parser()
    organization_args.add_argument(
        "--organizations", required=True, help="folder of landed directory answers"
    )

    output_args = make_parent_parser()
    output_args.add_argument(
        "--output",
        help="new Parquet folder for the result; by default its first rows are shown",
    )

    parser = argparse.ArgumentParser(prog="leadloom", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, description: str, steps: list, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.set_defaults(steps=steps)
        return subparser

    add_command(
        "ingest",
        "store the new contacts, companies and posts of exports",
        [_ingest],
        warehouse_args,
        sheet_args,
        ingest_args,
    )
    add_command(
        "sync",
        "send the contacts that a CRM list lacks",
        [_sync],
        warehouse_args,
        crm_args,
        sync_args,
    )
    add_command(
        "run",
        "ingest, then sync",
        [_ingest, _sync],
        warehouse_args,
        sheet_args,
        ingest_args,
        crm_args,
        sync_args,
    )
    lookup_parser = add_command(
        "lookup",
        "fetch the directory answers that a CRM list still lacks",
        [_lookup],
        crm_args,
        organization_args,
    )
    lookup_parser.add_argument(
        "--directory-url",
        required=True,
        help="endpoint to ask, with {domain} in place of the domain",
    )
    lookup_parser.add_argument(
        "--key-variable", help="environment variable that holds the directory's API key"
    )
    lookup_parser.add_argument(
        "--connections", type=int, help="most requests in flight at once"
    )
    lookup_parser.add_argument(
        "--recheck-days",
        type=int,
        help="ask again about unknown domains after this many days",
    )
    enrich_parser = add_command(
        "enrich",
        "write the organization facts of a CRM list as CSV",
        [_enrich],
        crm_args,
        organization_args,
    )
    enrich_parser.add_argument(
        "--output", required=True, help="folder of the CSV result, which is replaced"
    )
    enrich_parser.add_argument(
        "--normalize-domains",
        action="store_true",
        help="strip and lower-case them as lookup does",
    )
    erase_parser = add_command(
        "erase",
        "delete people from the warehouse and keep them out",
        [_erase],
        warehouse_args,
    )
    erase_parser.add_argument(
        "--links", required=True, help="text file with one profile link per line"
    )
    add_command(
        "compact",
        "rewrite the stored contacts without their duplicates",
        [_compact],
        warehouse_args,
    )
    add_command(
        "backfill",
        "give stored posts the ids that the sheet has gained since",
        [_backfill],
        warehouse_args,
        sheet_args,
    )
    add_command(
        "sql",
        "run SQL over contacts, companies and posts",
        [_sql],
        warehouse_args,
        output_args,
    ).add_argument("statement")
    query_parser = add_command(
        "query", "run a named query on a data folder", [_query], output_args
    )
    query_parser.add_argument("name", choices=get_named_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="folder of the input tables, each as NAME.parquet"
    )
    add_command("list", "show the named queries", [])
    return parser

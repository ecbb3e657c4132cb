"""Command-line interface: ``run`` the nightly jobs, ``do`` an ad hoc job, write a ``report`` or start a ``stream``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tablekeeper import plans
from tablekeeper.plans.invoices.loading import run_extract_load
from tablekeeper.plans.mail.database import MailDatabase, run_database_backfill
from tablekeeper.plans.operations import housekeeping
from tablekeeper.plans.operations.maintenance import JOBS, Run, run_maintenance
from tablekeeper.plans.points import upkeep
from tablekeeper.plans.promotions import archive, history
from tablekeeper.plans.rewards import cleanup, grant, reversal, settle, validation
from tablekeeper.plans.rewards.feed import run_change_feed
from tablekeeper.plans.workbooks import lists, sync
from tablekeeper.session import build_session
from tablekeeper.settings import Settings
from tablekeeper.sources.store import JobFailed, TableStore
from tablekeeper.sources.tables import open_tables
from tablekeeper.streaming import ingest, points, rewards
from tablekeeper.streaming.feeds import Feed


class Command(NamedTuple):
    """A job's or stream's help text and entry point, which takes a :class:`Run` and any feeds."""

    purpose: str
    start: Callable


OTHER_JOBS = {
    "database-backfill": Command(
        "Fill missing delivery times in a mail table reached over JDBC.",
        lambda ctx: run_database_backfill(
            ctx.store, MailDatabase.from_settings(ctx.settings), ctx.rule
        ),
    ),
    "drain": Command(
        "Repeat capped archive runs until the backlog is gone.",
        lambda ctx: archive.run_drain(ctx.store, ctx.limits),
    ),
    "restore": Command(
        "Move archived promotion rows back if their code is no longer retired.",
        lambda ctx: history.run_restore(ctx.store),
    ),
    "compact-history": Command(
        "Rewrite the promotion history by month, without repeated rows.",
        lambda ctx: history.run_compaction(ctx.store),
    ),
    "validate": Command(
        "Count and quarantine the rows that break the rewards job's assumptions.",
        lambda ctx: _show_summary(
            validation.run_validation(ctx.store, ctx.as_of.date())
        ),
    ),
    "repair-grants": Command(
        "Relink grants that are in the ledger but were never marked in the tracker.",
        lambda ctx: grant.run_grant_repair(ctx.store, ctx.campaign),
    ),
    "catch-up": Command(
        "Settle the awards whose due day had no run.",
        lambda ctx: settle.run_settlement(
            ctx.store, ctx.campaign, ctx.as_of, "overdue"
        ),
    ),
    "remove-duplicates": Command(
        "Leave each merchant one award, and take back the unspent points of the others.",
        lambda ctx: cleanup.run_duplicate_cleanup(ctx.store, ctx.campaign, ctx.as_of),
    ),
    "change-feed": Command(
        "Write what changed in tracker, ledger and profiles since the tables in feed.since (default: the input).",
        lambda ctx: run_change_feed(
            ctx.store,
            open_tables(
                ctx.store.spark, ctx.settings.get("feed.since", ctx.store.source)
            ),
            ctx.store.snapshot(),
        ),
    ),
    "reverse-feed": Command(
        "Take back the changes of the last change feed, so that its days can be run again.",
        lambda ctx: _show_summary(
            reversal.run_reversal(ctx.store, ctx.as_of).groupBy("held_by").count()
        ),
    ),
    "reconcile": Command(
        "Set stored balances to what the ledger adds up to.",
        lambda ctx: upkeep.run_reconciliation(ctx.store, ctx.as_of),
    ),
    "expire": Command(
        "Clear expired points and take them off the balances.",
        lambda ctx: upkeep.run_expiry(ctx.store, ctx.as_of),
    ),
    "archive-ledger": Command(
        "Move used-up, expired ledger rows to history.",
        lambda ctx: upkeep.run_ledger_archive(ctx.store, ctx.as_of.date()),
    ),
    "load-extracts": Command(
        "Load the invoice CSV files in extracts.folder, each invoice once.",
        lambda ctx: run_extract_load(
            ctx.store, ctx.settings.require("extracts.folder")
        ),
    ),
    "sync-workbooks": Command(
        "Load only the uploads that are new or changed, and drop the rows of those that are gone.",
        lambda ctx: _show_summary(_sync_workbooks(ctx).groupBy("action").count()),
    ),
    "grant-lists": Command(
        "Give points to the customers on uploaded lists, once per file.",
        lambda ctx: lists.run_point_grants(
            ctx.store, ctx.campaign, ctx.as_of, ctx.workbooks
        ),
    ),
    "correct-invoices": Command(
        "Apply uploaded invoice corrections, the latest per invoice winning.",
        lambda ctx: lists.run_invoice_corrections(ctx.store, ctx.workbooks),
    ),
    "retire-codes": Command(
        "Retire the confirmed promotion codes of uploaded lists.",
        lambda ctx: lists.run_code_retirement(ctx.store, ctx.workbooks),
    ),
    "rewrite": Command(
        "Merge the folders of the table named by rewrite.table, ordered by any columns in rewrite.order.",
        lambda ctx: housekeeping.run_rewrite(
            ctx.store,
            ctx.settings.require("rewrite.table"),
            ctx.settings.get("rewrite.order", "").replace(",", " ").split(),
        ),
    ),
    "list-unused": Command(
        "List the store's folders that no table needs any more.",
        lambda ctx: print(*housekeeping.find_unreferenced_folders(ctx.store), sep="\n"),
    ),
}

STREAMING_JOBS = {
    "mail": Command(
        "Backfill mails as they arrive.",
        lambda ctx, feed: ingest.start_mail_backfill(ctx.store, feed, ctx.rule),
    ),
    "promotions": Command(
        "Route arriving promotion rows to the live table or to history.",
        lambda ctx, feed: ingest.start_promo_routing(
            ctx.store, feed, ctx.store.read("retired_codes")
        ),
    ),
    "invoices": Command(
        "Keep a clean invoice table from a feed with repeated and late rows.",
        lambda ctx, feed: ingest.start_invoice_dedup(ctx.store, feed),
    ),
    "workbooks": Command(
        "Load each uploaded spreadsheet once.",
        lambda ctx, feed: ingest.start_workbook_ingest(ctx.store, feed),
    ),
    "point-totals": Command(
        "Keep lifetime point totals current from arriving ledger rows.",
        lambda ctx, feed: points.start_point_totals(ctx.store, feed),
    ),
    "point-matches": Command(
        "Match arriving invoices (first inbox) with arriving ledger rows (second inbox).",
        lambda ctx, invoices, ledger: points.start_invoice_matching(
            ctx.store, invoices, ledger
        ),
    ),
    "spend-windows": Command(
        "Total arriving invoices per merchant over the award rule's sliding window.",
        lambda ctx, feed: rewards.start_spend_windows(ctx.store, feed, ctx.campaign),
    ),
    "qualify": Command(
        "Qualify enrolled merchants as their invoices arrive.",
        lambda ctx, feed: rewards.start_qualification(ctx.store, feed, ctx.campaign),
    ),
    "grant": Command(
        "Grant pending points as tracker rows arrive, once per customer.",
        lambda ctx, feed: rewards.start_granting(ctx.store, feed, ctx.campaign),
    ),
}

# Shorthand CLI flags and the config keys they override.
_CONFIG_FLAGS = {
    "--account-id": "rewards.account_id",
    "--points": "rewards.points",
    "--begin": "rewards.begin",
    "--end": "rewards.end",
    "--workbook-folder": "workbook.folder",
}


def discover_reports() -> dict[str, Callable]:
    """Return the public ``(spark, folder)`` functions of all ``queries`` and ``previews`` modules, keyed by name."""
    module_names = (
        module.name
        for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    )
    modules = [
        importlib.import_module(name)
        for name in module_names
        if name.endswith((".queries", ".previews"))
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--input",
        required=True,
        help="a store, or a folder of <table>.parquet; never changed",
    )
    io_parser.add_argument(
        "--output", required=True, help="folder that receives the results"
    )
    io_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="run time in ISO 8601 (default: now)",
    )
    job_parser = argparse.ArgumentParser(add_help=False, parents=[io_parser])
    job_parser.add_argument("--settings", help="INI file with settings")
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="SECTION.KEY=VALUE",
        help="override a setting",
    )
    for flag, config_key in _CONFIG_FLAGS.items():
        job_parser.add_argument(
            flag,
            dest=config_key,
            metavar="VALUE",
            help=f"short for --set {config_key}=VALUE",
        )

    parser = argparse.ArgumentParser(
        prog="tablekeeper", description="Table maintenance for an online shop."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    run_parser = subparsers.add_parser(
        "run",
        parents=[job_parser],
        help="run the nightly jobs and summarise what they wrote",
    )
    run_parser.add_argument("--jobs", nargs="+", choices=JOBS, default=list(JOBS))

    def add_subcommand(
        command: str,
        help_text: str,
        parent: argparse.ArgumentParser,
        choices: dict[str, Command],
    ):
        choices_help = "\n".join(
            f"  {name}: {choice.purpose}" for name, choice in choices.items()
        )
        subparser = subparsers.add_parser(
            command,
            parents=[parent],
            help=help_text,
            epilog=f"names:\n{choices_help}",
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.add_argument("name", choices=choices, metavar="name")
        return subparser

    reports = {
        name: Command(inspect.getdoc(query).splitlines()[0], query)
        for name, query in discover_reports().items()
    }
    add_subcommand("do", "run another job", job_parser, OTHER_JOBS)
    add_subcommand(
        "report", "write the result of a query as Parquet", io_parser, reports
    )
    stream_parser = add_subcommand(
        "stream", "apply the files that arrive in a folder", job_parser, STREAMING_JOBS
    )
    stream_parser.add_argument(
        "--inbox", nargs="+", required=True, help="the folder in which files arrive"
    )
    stream_parser.add_argument(
        "--every",
        help="keep watching at this interval, such as '1 minute' (default: catch up and end)",
    )
    return parser


def _write_report(
    spark: SparkSession, options: argparse.Namespace, as_of: datetime
) -> None:
    query = discover_reports()[options.name]
    query_kwargs = (
        {"as_of": as_of} if "as_of" in inspect.signature(query).parameters else {}
    )
    query(spark, options.input, **query_kwargs).write.parquet(options.output)


def _start_job(
    spark: SparkSession, options: argparse.Namespace, as_of: datetime
) -> None:
    overrides = {
        key: value for key, _, value in (item.partition("=") for item in options.set)
    }
    overrides |= {
        key: value for key in _CONFIG_FLAGS.values() if (value := getattr(options, key))
    }
    ctx = Run(
        TableStore(spark, options.output, options.input),
        as_of,
        Settings.load(options.settings, overrides),
    )
    if options.command == "run":
        _show_summary(run_maintenance(ctx, options.jobs))
    elif options.command == "do":
        OTHER_JOBS[options.name].start(ctx)
    else:
        feeds = [Feed(folder, interval=options.every) for folder in options.inbox]
        STREAMING_JOBS[options.name].start(ctx, *feeds).awaitTermination()


def _sync_workbooks(ctx: Run) -> DataFrame:
    folder = ctx.settings.get("workbook.folder", "")
    return (
        sync.run_folder_sync(ctx.store, folder)
        if folder
        else sync.run_workbook_sync(ctx.store)
    )


def _show_summary(summary_df: DataFrame) -> None:
    summary_df.orderBy(*summary_df.columns).show(truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one CLI command. Return exit status 1 if a job fails or a table or setting is invalid."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    handler = _write_report if options.command == "report" else _start_job
    try:
        handler(spark, options, options.as_of or datetime.now())
    except (JobFailed, ValueError, PySparkException) as error:
        print(f"tablekeeper: {error}", file=sys.stderr)
        return 1
    return 0

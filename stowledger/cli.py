"""Storage accounting for scientific image catalogs.

A catalog or an inventory is a folder or a JDBC URL. Database credentials come from the environment:
CATALOG_DB_USER and CATALOG_DB_PASSWORD, INVENTORY_DB_USER and INVENTORY_DB_PASSWORD.
"""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from datetime import UTC, datetime, timedelta

from pyspark.sql import SparkSession

from stowledger.failures import one_line_reason
from stowledger.inventory import maintenance
from stowledger.inventory.database import DatabaseInventory
from stowledger.inventory.rollups import sized_filesets
from stowledger.inventory.run import attempt_run, run_incremental, run_log
from stowledger.inventory.store import (
    FolderInventory,
    InventoryStore,
    ReadOnlyInventory,
)
from stowledger.plans.defaults import GROUP_QUOTAS, SESSION_GAP_MINUTES
from stowledger.plans.index import get_all_plans
from stowledger.schemas import INVENTORY_SCHEMA, INVENTORY_TABLE
from stowledger.session import build_session
from stowledger.sources.catalog import Catalog
from stowledger.sources.database import Database
from stowledger.sources.export import LiveCatalog
from stowledger.sources.parquet import read_table
from stowledger.sources.versioned import VersionedTable
from stowledger.streaming.files import FileTotals, QuotaAlerts
from stowledger.streaming.images import ImageContainment
from stowledger.streaming.imports import DailyImports, ImportSessions
from stowledger.streaming.inventory import InventoryUpsert
from stowledger.streaming.runtime import StreamContext, StreamingJob

log = logging.getLogger("stowledger")

Options = argparse.Namespace

_STREAMS: dict[str, Callable[[StreamContext, Options], StreamingJob]] = {
    "inventory-upsert": lambda context, options: InventoryUpsert(
        context, _open_catalog(options), _open_inventory(options)
    ),
    "file-totals": lambda context, options: FileTotals(context, _open_catalog(options)),
    "quota-alerts": lambda context, options: QuotaAlerts(
        context, _open_catalog(options), options.levels
    ),
    "import-sessions": lambda context, options: ImportSessions(
        context, _open_catalog(options), options.gap_minutes
    ),
    "daily-imports": lambda context, options: DailyImports(context),
    "image-containment": lambda context, options: ImageContainment(context),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status. Any failure is reported in one line and not retried."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        if options.command is not _cmd_list:
            options.spark = spark or build_session(
                overrides={"spark.log.level": options.spark_log_level}
            )
        with ExitStack() as options.cleanup:
            return options.command(options) or 0
    except Exception as error:
        print(f"error: {one_line_reason(error)}", file=sys.stderr)
        return 1


def _cmd_run(options: Options) -> int:
    """Extract, validate and report; with the dry run switched off, upsert too."""
    summary = attempt_run(
        _open_source(options),
        _open_inventory(options),
        options.output,
        options.dry_run,
        options.run_time,
    )
    print(summary.to_json())
    if summary.reason:
        print(f"error: {summary.reason}", file=sys.stderr)
    return summary.exit_status


def _cmd_attempts(options: Options) -> None:
    """Show the latest attempts that an output folder records."""
    run_log(options.spark, options.output).orderBy("attempt", ascending=False).show(
        truncate=False
    )


def _cmd_incremental(options: Options) -> int:
    """Upsert only the filesets that the inventory lacks or holds as deleted."""
    return (
        0
        if run_incremental(
            _open_catalog(options), _open_inventory(options), options.run_time
        ).passed
        else 1
    )


def _cmd_adopt(options: Options) -> None:
    """Start a folder inventory from a Parquet export of an existing one."""
    FolderInventory.create(
        read_table(options.spark, options.export, INVENTORY_SCHEMA), options.inventory
    )


def _cmd_soft_delete(options: Options) -> None:
    """Mark the rows of a folder inventory whose fileset has left the catalog."""
    maintenance.soft_delete(
        _open_folder_inventory(options),
        _open_catalog(options).filesets,
        options.run_time,
    )


def _cmd_purge(options: Options) -> None:
    """Move long-deleted rows of a folder inventory to an archive."""
    archive = maintenance.open_archive_table(options.spark, options.archive)
    maintenance.purge(_open_folder_inventory(options), archive, options.cutoff)


def _cmd_history(options: Options) -> None:
    """Record changed owners, groups and sizes in a history, which starts from the inventory."""
    history = maintenance.open_history_table(options.spark, options.history)
    if not history.version().number:
        history.replace(
            maintenance.build_initial_history(_open_inventory(options).read())
        )
    maintenance.record_history(
        history, sized_filesets(_open_catalog(options)), options.run_time
    )


def _cmd_unused(options: Options) -> None:
    """List the data folders of an inventory or other table that only older versions need."""
    for folder in VersionedTable(
        options.spark, options.table, INVENTORY_SCHEMA
    ).unused_folders(options.keep):
        print(folder)


def _cmd_sort_catalog(options: Options) -> None:
    """Copy the catalog in id order, so that streams and incremental runs read only what their batches need."""
    _open_catalog(options).sorted_copy(options.output)


def _cmd_stream(options: Options) -> None:
    """Start or resume a streaming job."""
    context = StreamContext(
        options.spark, options.inbox, options.home, options.interval
    )
    _STREAMS[options.job](context, options).start().awaitTermination()


def _cmd_plan(options: Options) -> None:
    """Run a ready-made plan on a data folder, and write its result or show its first rows."""
    result = get_all_plans()[options.name](options.spark, options.data)
    if options.output:
        result.write.format(options.format).option("header", True).save(options.output)
    else:
        result.show(truncate=60)


def _cmd_list(options: Options) -> None:
    """List the ready-made plans."""
    for name, plan in get_all_plans().items():
        print(f"{name:29}{inspect.getdoc(plan).splitlines()[0]}")


def _open_source(options: Options) -> Catalog | LiveCatalog:
    if _is_database(options, "catalog"):
        return LiveCatalog(
            _open_database(options, "catalog"), _account(options, "catalog")
        )
    return Catalog.from_folder(options.spark, options.catalog)


def _open_catalog(options: Options) -> Catalog:
    source = _open_source(options)
    return (
        options.cleanup.enter_context(source.exported())
        if isinstance(source, LiveCatalog)
        else source
    )


def _open_inventory(options: Options) -> InventoryStore:
    if _is_database(options, "inventory"):
        database = _open_database(options, "inventory")
        return DatabaseInventory(
            database, _account(options, "inventory"), options.inventory_table
        )
    if options.inventory.rstrip("/").endswith(".parquet"):
        return ReadOnlyInventory(
            lambda: read_table(options.spark, options.inventory, INVENTORY_SCHEMA)
        )
    return FolderInventory(options.spark, options.inventory)


def _open_folder_inventory(options: Options) -> FolderInventory:
    inventory = _open_inventory(options)
    if not isinstance(inventory, FolderInventory):
        raise ValueError(
            "this command works on a folder inventory, not on a database or an export"
        )
    return inventory


def _is_database(options: Options, role: str) -> bool:
    if getattr(options, role) is None:
        raise ValueError(f"this job needs --{role}")
    return getattr(options, role).startswith("jdbc:")


def _open_database(options: Options, role: str) -> Database:
    env_vars = [f"{role.upper()}_DB_USER", f"{role.upper()}_DB_PASSWORD"]
    missing_vars = [env_var for env_var in env_vars if not os.environ.get(env_var)]
    if missing_vars:
        raise ValueError(
            f"set {' and '.join(missing_vars)} to reach the {role} database"
        )
    return Database(
        options.spark,
        getattr(options, role),
        *(os.environ[env_var] for env_var in env_vars),
    )


def _account(options: Options, role: str) -> str:
    if not (account := getattr(options, f"{role}_account")):
        raise ValueError(
            f"a database needs --{role}-account, the only account under which the job may use it"
        )
    return account


def _build_parser() -> argparse.ArgumentParser:
    catalog_args = argparse.ArgumentParser(add_help=False)
    catalog_args.add_argument(
        "--catalog", help="folder of <table>.parquet, or JDBC URL"
    )
    catalog_args.add_argument(
        "--catalog-account",
        help="needed for a database: the only account that may read it",
    )
    inventory_args = argparse.ArgumentParser(add_help=False)
    inventory_args.add_argument(
        "--inventory",
        help="folder, JDBC URL, or an export named *.parquet, which is only read",
    )
    inventory_args.add_argument(
        "--inventory-table", default=INVENTORY_TABLE, help="its name in the database"
    )
    inventory_args.add_argument(
        "--inventory-account",
        help="needed for a database: the only account that may use it",
    )
    run_time_args = argparse.ArgumentParser(add_help=False)
    run_time_args.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now, UTC",
    )

    parser = argparse.ArgumentParser("stowledger", description=__doc__)
    parser.add_argument(
        "--spark-log-level",
        default="OFF",
        help="such as WARN, to see Spark's own log and traces",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, *parents: argparse.ArgumentParser
    ) -> Callable:
        subparser = subparsers.add_parser(
            name, parents=parents, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser.add_argument

    add_argument = add_command(
        "run", _cmd_run, catalog_args, inventory_args, run_time_args
    )
    add_argument(
        "--output",
        required=True,
        help="folder in which each attempt leaves its summary and report",
    )
    add_argument(
        "--dry-run",
        default=os.environ.get("DRY_RUN"),
        help="false, 0 or no to write (default: $DRY_RUN)",
    )

    add_argument = add_command("attempts", _cmd_attempts)
    add_argument("--output", required=True, help="the output folder of the runs")

    add_command(
        "incremental", _cmd_incremental, catalog_args, inventory_args, run_time_args
    )
    add_command(
        "soft-delete", _cmd_soft_delete, catalog_args, inventory_args, run_time_args
    )

    add_argument = add_command("adopt", _cmd_adopt)
    add_argument(
        "--export",
        required=True,
        help="Parquet file or folder with the 17 inventory columns",
    )
    add_argument("--inventory", required=True, help="folder for the new inventory")

    add_argument = add_command("purge", _cmd_purge, inventory_args)
    add_argument("--archive", required=True, help="folder of the archive")
    add_argument(
        "--cutoff",
        required=True,
        type=datetime.fromisoformat,
        help="rows deleted before this time move",
    )

    add_argument = add_command(
        "history", _cmd_history, catalog_args, inventory_args, run_time_args
    )
    add_argument("--history", required=True, help="folder of the history")

    add_argument = add_command("unused", _cmd_unused)
    add_argument("--table", required=True, help="folder of the table")
    add_argument(
        "--keep",
        type=int,
        default=2,
        help="how many of the latest versions must stay readable",
    )

    add_argument = add_command("sort-catalog", _cmd_sort_catalog, catalog_args)
    add_argument("--output", required=True, help="new folder for the copy")

    add_argument = add_command("stream", _cmd_stream, catalog_args, inventory_args)
    add_argument("job", choices=_STREAMS)
    add_argument(
        "--inbox",
        required=True,
        help="folder in whose <table>/ subfolders Parquet files arrive",
    )
    add_argument(
        "--home", required=True, help="folder for the job's checkpoint and tables"
    )
    add_argument(
        "--interval",
        help="such as '1 minute'; by default the job stops when nothing is waiting",
    )
    add_argument(
        "--levels",
        nargs="+",
        type=int,
        default=GROUP_QUOTAS,
        help="quota levels in bytes",
    )
    add_argument(
        "--gap-minutes",
        type=lambda text: timedelta(minutes=float(text)),
        default=str(SESSION_GAP_MINUTES),
    )

    add_argument = add_command("plan", _cmd_plan)
    add_argument(
        "name", choices=get_all_plans(), metavar="NAME", help="see the list command"
    )
    add_argument(
        "--data", required=True, help="folder with the catalog tables and the inventory"
    )
    add_argument("--output", help="new folder for the result")
    add_argument("--format", choices=("parquet", "json", "csv"), default="parquet")

    add_command("list", _cmd_list)
    return parser

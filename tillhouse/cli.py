"""Command-line interface with one subcommand per job, for use with any scheduler."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import queries as analytics
from tillhouse.datasets import FACTS
from tillhouse.functions.clock import utc_now
from tillhouse.layers import StoredLayers
from tillhouse.models import queries as models
from tillhouse.operators.combine import union_with_labels, union_all
from tillhouse.plans import corrections, daily, maintenance
from tillhouse.plans import rehearsals as job_rehearsals
from tillhouse.plans.silver import merge_pending, exclude_withdrawn
from tillhouse.plans.validation import validate_silver
from tillhouse.reports import queries as reports
from tillhouse.reports.quality import detect_silver_drift
from tillhouse.session import local_session_builder, session_builder
from tillhouse.sources.landing import LandingFolder
from tillhouse.streaming import arrivals, monitors, sales, stock
from tillhouse.streaming import rehearsals as stream_rehearsals
from tillhouse.warehouse import Warehouse

_FACTS = {fact.name: fact for fact in FACTS}
_STREAMS = {
    "landing": arrivals.follow_landing,
    "silver": lambda warehouse: [merge_pending(warehouse, fact) for fact in FACTS],
    "daily-sales": sales.update_daily_sales,
    "latest-stock": stock.update_latest_stock,
    "stockout-alerts": stock.raise_stockout_alerts,
    "file-quality": monitors.update_file_quality,
}


def discover_queries(*modules) -> dict[str, Callable[..., DataFrame]]:
    """Find the public functions in ``modules`` that take ``(spark, root, ...)`` and return a DataFrame."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "root"]
        and inspect.signature(function).return_annotation is DataFrame
    }


REPORTS = discover_queries(reports, analytics, models)
DRY_RUNS = discover_queries(job_rehearsals, stream_rehearsals)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 if a load or job failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    builder = (
        local_session_builder(args.local, args.memory)
        if args.local
        else session_builder()
    )
    spark = spark or builder.appName(f"tillhouse {args.command}").getOrCreate()
    landing = (
        LandingFolder(spark, args.landing) if getattr(args, "landing", None) else None
    )
    return 0 if args.handle(Warehouse(spark, args.root, landing), args) else 1


def _run_primary(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Load the day's files, update Silver and refresh the marts."""
    return daily.run_primary(warehouse, args.at).error is None


def _run_fallback(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Retry a day whose primary run did not succeed."""
    result = daily.run_fallback(warehouse, args.at)
    return result is None or result.error is None


def _catch_up(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run the primary load for each day in a date range."""
    return all(
        result.error is None
        for result in daily.catch_up(warehouse, args.first_day, args.last_day)
    )


def _backfill(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Backfill all layers from the history export, overwriting Bronze."""
    maintenance.backfill(warehouse, args.at)
    return _show_status(warehouse, args)


def _rebuild(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Rebuild Silver and Gold from Bronze."""
    maintenance.rebuild(warehouse)
    return _show_status(warehouse, args)


def _repair_dimensions(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Overwrite both dimensions with the given day's files."""
    if not maintenance.repair_dimensions(warehouse, args.day, args.at):
        print(
            f"The Product or Store file of {args.day} is missing; nothing was changed."
        )
        return False
    _show(maintenance.store_counts_table(warehouse).read())
    return True


def _stream(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run a change feed consumer until it has processed its backlog."""
    _STREAMS[args.name](warehouse)
    return True


def _reset_feed(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Discard pending rows that have not been merged into a Silver fact table."""
    warehouse.feed(_FACTS[args.fact]).reset()
    return True


def _show_status(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    """Show the volume of every table and the backlog of both feeds."""
    _show(maintenance.volumes(warehouse))
    _show(
        union_all(
            monitors.summarize_backlog(
                warehouse.feed(fact), warehouse.silver(fact).read(), fact
            )
            for fact in FACTS
        )
    )
    return True


def _verify(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Check that Silver facts have one row per key, from its latest load; write findings to quality/silver_drift."""
    bronze_dfs = {
        fact: exclude_withdrawn(warehouse, warehouse.bronze(fact).read())
        for fact in FACTS
    }
    drift_dfs = {
        fact.name: detect_silver_drift(
            bronze_dfs[fact], warehouse.silver(fact).read(), fact
        )
        for fact in FACTS
    }
    findings_df = StoredLayers(warehouse).keep(
        "quality/silver_drift", union_with_labels(drift_dfs, "table_name")
    )
    _write_or_show(findings_df, args)
    return findings_df.isEmpty()


def _validate(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    """Compare the Silver facts with a rebuild, row by row; write findings to quality/<fact>_findings."""
    summary_df = validate_silver(warehouse)
    _show(summary_df)
    return summary_df.filter("NOT passed").isEmpty()


def _withdraw(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Roll back faulty fact files from Silver and Gold."""
    corrections.withdraw_files(warehouse, args.files)
    return True


def _refresh_dimensions(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    """Refresh the Silver dimensions from the latest snapshots and rewrite only the affected mart dates."""
    corrections.apply_latest_snapshots(warehouse)
    return True


def _list_unused_folders(warehouse: Warehouse, _: argparse.Namespace) -> bool:
    """List folders no longer used by any table, for cleanup by a retention policy."""
    for table in warehouse.tables():
        for name in table.unused_folders():
            print(f"{table.folder.path}/{name}")
    return True


def _run_report(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run a report, analysis or model on a warehouse or an extract."""
    return _run_query(REPORTS[args.name], warehouse.spark, args)


def _dry_run(warehouse: Warehouse, args: argparse.Namespace) -> bool:
    """Run a job on an extract, in a scratch warehouse."""
    return _run_query(DRY_RUNS[args.name], warehouse.spark, args)


def _run_query(
    query: Callable[..., DataFrame], spark: SparkSession, args: argparse.Namespace
) -> bool:
    hints = inspect.get_annotations(query)
    param_types = {
        name: cls
        for name, hint in hints.items()
        for cls in (date, datetime)
        if hint in (cls, cls | None)
    }
    overrides = dict(args.set)
    if not overrides.keys() <= param_types.keys():
        print(f"{args.name} can be given: {', '.join(param_types) or 'nothing'}")
        return False
    kwargs = {
        name: param_types[name].fromisoformat(value)
        for name, value in overrides.items()
    }
    if "landing_path" in hints:
        kwargs["landing_path"] = args.landing
    _write_or_show(query(spark, args.root, **kwargs), args)
    return True


def _write_or_show(df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show(df)


def _show(df: DataFrame) -> None:
    """Print the first 50 rows without truncating values. Spark adds a footer if there are more rows."""
    df.show(50, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run the jobs and reports of a retail warehouse."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="work on this machine rather than as submitted",
    )
    parser.add_argument(
        "--memory", default="4g", help="the memory to use with --local (default: 4g)"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        reads_files: bool = False,
        accepts_run_time: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handle=handler)
        subparser.add_argument("--root", required=True, help="the data root")
        if reads_files:
            subparser.add_argument(
                "--landing",
                help="the folder of delivered files (default: ROOT/landing)",
            )
        if accepts_run_time:
            subparser.add_argument(
                "--at",
                type=datetime.fromisoformat,
                default=utc_now(),
                help="UTC run time (default: now)",
            )
        return subparser

    add_command("primary", _run_primary, reads_files=True, accepts_run_time=True)
    add_command("fallback", _run_fallback, reads_files=True, accepts_run_time=True)
    catch_up_parser = add_command("catch-up", _catch_up, reads_files=True)
    catch_up_parser.add_argument("first_day", type=date.fromisoformat)
    catch_up_parser.add_argument("last_day", type=date.fromisoformat)
    add_command("backfill", _backfill, reads_files=True, accepts_run_time=True)
    add_command("rebuild", _rebuild)
    repair_parser = add_command(
        "repair-dimensions", _repair_dimensions, reads_files=True, accepts_run_time=True
    )
    repair_parser.add_argument("day", type=date.fromisoformat)
    add_command("stream", _stream, reads_files=True).add_argument(
        "name", choices=_STREAMS
    )
    add_command("reset-feed", _reset_feed).add_argument("fact", choices=_FACTS)
    add_command("withdraw", _withdraw).add_argument(
        "files", nargs="+", help="paths relative to the landing folder"
    )
    add_command("refresh-dimensions", _refresh_dimensions)
    add_command("validate", _validate)
    add_command("status", _show_status)
    verify_parser = add_command("verify", _verify)
    add_command("unused", _list_unused_folders)
    report_parser = add_command("report", _run_report, reads_files=True)
    dry_run_parser = add_command("rehearse", _dry_run)
    for subparser, queries in ((report_parser, REPORTS), (dry_run_parser, DRY_RUNS)):
        subparser.add_argument(
            "name", choices=queries, metavar="NAME", help=", ".join(queries)
        )
        subparser.add_argument(
            "--set", nargs=2, action="append", default=[], metavar=("PARAMETER", "DATE")
        )
    for subparser in (verify_parser, report_parser, dry_run_parser):
        subparser.add_argument(
            "--output",
            help="a new folder for the whole result as Parquet (default: print its head)",
        )
    return parser

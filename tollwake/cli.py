"""Command-line interface for individual stages, the full pipeline, streaming jobs, reports and queries."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from tollwake.operators.dashboard import DEFAULT_MIN_BASELINE
from tollwake.operators.drift import diff_versions
from tollwake.plans import reconciliation, report
from tollwake.plans.gate import Gate
from tollwake.plans.lakehouse import Lakehouse
from tollwake.queries.catalog import discover_queries
from tollwake.session import build_session
from tollwake.settings import POLICY_START, STUDY_MONTHS
from tollwake.sources.dataset import Dataset
from tollwake.sources.month_files import Publication
from tollwake.sources.table import MissingTableError
from tollwake.streaming import chain
from tollwake.streaming.cutoff import Cutoff
from tollwake.streaming.feeds import read_trip_stream
from tollwake.streaming.live import STREAMING_TABLES, LiveLakehouse

_OPTIONS = {
    "--root": {"required": True, "help": "the folder that holds the stored tables"},
    "--source": {
        "required": True,
        "help": "the folder of published month files and the zone lookup",
    },
    "--months": {"nargs": "+", "metavar": "yyyy-MM", "help": "the months to work on"},
    "--policy-start": {
        "type": date.fromisoformat,
        "default": POLICY_START,
        "help": "the first tolled day",
    },
    "--keep-other-months": {
        "action": "store_true",
        "help": "replace only the given months, not the whole table",
    },
    "--published-on": {
        "type": date.fromisoformat,
        "required": True,
        "help": "the date of these editions",
    },
    "--boroughs": {"nargs": "+", "help": "rank only zones of these boroughs"},
    "--min-baseline": {
        "type": float,
        "default": DEFAULT_MIN_BASELINE,
        "help": "least daily trips before the toll",
    },
    "--data": {"required": True, "help": "the folder of input tables"},
    "--output": {
        "help": "a new folder for the whole result as Parquet; without it, the first rows are shown"
    },
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running and look for new files this often, as in '5 minutes'",
    },
    "--drop": {
        "required": True,
        "help": "the folder into which month files and the zone lookup are moved",
    },
    "--min-clean-share": {
        "type": float,
        "default": Gate.min_clean_share,
        "help": "least share of clean rows",
    },
    "--min-size-share": {
        "type": float,
        "default": Gate.min_size_share,
        "help": "least size against the last edition",
    },
    "--allowance": {
        "type": float,
        "default": 24,
        "metavar": "HOURS",
        "help": "how long after its end an hour closes",
    },
    "live_table": {
        "choices": list(STREAMING_TABLES),
        "help": "the table to keep current",
    },
    "name": {"help": "a name from the 'queries' command"},
}


def ingest(args: argparse.Namespace) -> None:
    """Ingest published months into bronze, skipping those already loaded."""
    months = args.months or STUDY_MONTHS
    for result in _build_lakehouse(args).ingest(
        _load_publication(args, months), months
    ):
        print(result.action, result.path)


def transform(args: argparse.Namespace) -> None:
    """Clean bronze months into silver and quarantine the rejected rows."""
    lakehouse = _build_lakehouse(args)
    months = args.months or STUDY_MONTHS
    print(lakehouse.transform(months, args.keep_other_months))
    lakehouse.quarantine_rejects(months, args.keep_other_months)


def aggregate(args: argparse.Namespace) -> None:
    """Rebuild the gold tables from silver."""
    for table_name, row_count in _build_lakehouse(args).aggregate().items():
        print(table_name, row_count)


def run(args: argparse.Namespace) -> None:
    """Ingest, transform and aggregate, rebuilding silver and gold from exactly the given months."""
    months = args.months or STUDY_MONTHS
    print(_build_lakehouse(args).run(_load_publication(args, months), months))


def refresh(args: argparse.Namespace) -> None:
    """Incrementally load newly published months, or resume an interrupted run. Use this for scheduled runs."""
    print(
        _build_lakehouse(args).refresh(
            _load_publication(args, args.months), args.months
        )
    )


def land(args: argparse.Namespace) -> None:
    """Ingest new monthly files from a landing directory into bronze with a checkpointed stream."""
    chain.land(_build_lakehouse(args), args.drop)


def follow(args: argparse.Namespace) -> None:
    """Ingest new monthly files from a landing directory, then update silver, quarantine and gold."""
    print(chain.process_new_files(_build_lakehouse(args), args.drop))


def offer(args: argparse.Namespace) -> None:
    """Publish the incoming months that pass the quality gate, and hold back those that fail."""
    gate = Gate(_build_lakehouse(args), args.min_clean_share, args.min_size_share)
    print(
        report.render_markdown(
            {
                "Verdicts": gate.offer(_load_publication(args), args.published_on).sort(
                    "source_month"
                )
            }
        )
    )


def compare(args: argparse.Namespace) -> None:
    """Preview the rows and amounts that republished months would add and remove, without applying the changes."""
    changes_df = diff_versions(
        _build_lakehouse(args).raw_trips(), _load_publication(args).raw_trips()
    )
    print(report.render_markdown({"Changes by month": changes_df.sort("source_month")}))


def backfill(args: argparse.Namespace) -> None:
    """Load republished months and overwrite only those months in silver and gold."""
    print(_build_lakehouse(args).backfill(_load_publication(args), args.published_on))


def audit(args: argparse.Namespace) -> None:
    """Reconcile row counts across layers, and fail unless every raw row is accounted for."""
    reconciliation_df = reconciliation.reconcile_by_month(_build_lakehouse(args)).sort(
        "source_month"
    )
    monthly_rows = reconciliation_df.collect()
    print(report.render_markdown_table(reconciliation_df.columns, monthly_rows))
    if mismatched_months := [
        row.source_month for row in monthly_rows if not row.rows_balance
    ]:
        raise SystemExit(f"The layers disagree in {mismatched_months}.")


def dashboard(args: argparse.Namespace) -> None:
    """Print the headline metrics, fee trend, borough summary and zone rankings as Markdown."""
    lakehouse = _build_lakehouse(args)
    print(
        report.render_markdown(
            report.build_dashboard_views(
                lakehouse.spark, lakehouse.gold_dir, args.boroughs, args.min_baseline
            )
        )
    )


def stream(args: argparse.Namespace) -> None:
    """Update a streaming table from newly arrived trip files."""
    lakehouse = LiveLakehouse(
        Dataset(build_session(), args.data), args.root, args.policy_start
    )
    if args.every:
        lakehouse.writer(args.live_table).trigger(
            processingTime=args.every
        ).start().awaitTermination()
    else:
        print(args.live_table, lakehouse.catch_up(args.live_table).count())


def cutoff(args: argparse.Namespace) -> None:
    """Process new trip feed records, publish closed hourly windows, and store late-arriving trips separately."""
    job = Cutoff(
        build_session(), args.root, timedelta(hours=args.allowance), args.policy_start
    )
    job.take_delivery(
        read_trip_stream(
            job.spark, Dataset(job.spark, args.data).trip_feeds("trip_feed")
        )
    )
    print(
        f"{job.final_hours().read().count()} final hours, {job.late_trips().count()} late trips waiting"
    )


def fold(args: argparse.Namespace) -> None:
    """Merge the late-arriving trips stored by 'cutoff' into the finalized hourly windows."""
    Cutoff(build_session(), args.root).backfill()


def queries(_: argparse.Namespace) -> None:
    """List the queries and what they return."""
    for name, query_fn in discover_queries().items():
        print(f"{name}: {inspect.getdoc(query_fn).splitlines()[0]}")


def query(args: argparse.Namespace) -> None:
    """Run one query on a directory of input tables."""
    available_queries = discover_queries()
    if args.name not in available_queries:
        raise SystemExit(
            f"There is no query named {args.name}. The 'queries' command lists them."
        )
    result_df = available_queries[args.name](build_session(), args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=False)


_COMMANDS: dict[Callable[[argparse.Namespace], None], tuple[str, ...]] = {
    ingest: ("--root", "--source", "--months"),
    transform: ("--root", "--months", "--policy-start", "--keep-other-months"),
    aggregate: ("--root",),
    run: ("--root", "--source", "--months", "--policy-start"),
    refresh: ("--root", "--source", "--months", "--policy-start"),
    land: ("--root", "--drop"),
    follow: ("--root", "--drop", "--policy-start"),
    offer: (
        "--root",
        "--source",
        "--published-on",
        "--min-clean-share",
        "--min-size-share",
        "--policy-start",
    ),
    compare: ("--root", "--source"),
    backfill: ("--root", "--source", "--published-on", "--policy-start"),
    audit: ("--root",),
    dashboard: ("--root", "--boroughs", "--min-baseline"),
    stream: ("live_table", "--data", "--root", "--policy-start", "--every"),
    cutoff: ("--data", "--root", "--allowance", "--policy-start"),
    fold: ("--root",),
    queries: (),
    query: ("name", "--data", "--output"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    parser = argparse.ArgumentParser(
        prog="tollwake", description="Taxi demand before and after a congestion toll."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for handler, options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            handler.__name__, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler, policy_start=POLICY_START)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tollwake").setLevel(logging.INFO)
    try:
        args.handler(args)
    except MissingTableError as error:
        raise SystemExit(str(error)) from error


def _build_lakehouse(args: argparse.Namespace) -> Lakehouse:
    return Lakehouse(build_session(), args.root, args.policy_start)


def _load_publication(
    args: argparse.Namespace, months: Sequence[str] | None = None
) -> Publication:
    return Publication.from_folder(build_session(), args.source, months)

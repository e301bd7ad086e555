"""Command-line interface: ``python -m casegraph list | run | stream | show | history | check | runs``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from casegraph.operators.graph_views import find_dangling_endpoints
from casegraph.operators.selection import BoundingBox
from casegraph.plans.registry import JOBS, JOBS_BY_AREA, Job
from casegraph.plans.run_log import RUN_LOG, format_anomalies, detect_run_anomalies
from casegraph.session import UsageError, build_session
from casegraph.store import Store
from casegraph.streaming import custody, dispatch, open_calls, unit_timers
from casegraph.streaming.runner import watch_extracts

STREAMS = (
    "calls",
    "units",
    "officers",
    "parties",
    "open_calls",
    "end_open_calls",
    "timers",
    "end_timers",
    "custody",
)


def _items(text: str) -> list[str]:
    return [item.strip() for item in text.split(",") if item.strip()]


_OPTION_PARSERS: dict[Any, Callable[[str], Any]] = {
    str: str,
    str | None: str,
    int: int,
    float: float,
    bool: lambda text: {"true": True, "false": False}[text.lower()],
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    Sequence[str]: _items,
    Sequence[date]: lambda text: [date.fromisoformat(item) for item in _items(text)],
    BoundingBox: lambda text: BoundingBox(*map(float, _items(text))),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the command-line arguments."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("casegraph").setLevel(logging.INFO)
    parser = _build_parser()
    chosen, options = parser.parse_known_args(argv)
    unknown_args = [
        arg
        for arg in options
        if chosen.command is not _run or "=" not in arg or arg.startswith("-")
    ]
    if unknown_args:
        parser.error(f"unrecognized arguments: {' '.join(unknown_args)}")
    chosen.options = dict(arg.split("=", 1) for arg in options)
    try:
        chosen.command(chosen)
    except UsageError as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="casegraph",
        description="Load agency records into a versioned entity graph.",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", _list)

    run = add_command("run", _run)
    run.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the names that 'list' prints"
    )
    run.epilog = "Give the job's own options as NAME=VALUE, with commas between the items of a list."
    run.add_argument(
        "--config",
        type=Path,
        help="a JSON file with any of source, store, output and options",
    )
    run.add_argument("--source", help="the folder or JDBC URL to read")
    run.add_argument("--store", help="the store to load into")
    run.add_argument(
        "--output",
        help="a new folder for the result, as Parquet; without it some rows are printed",
    )

    stream = add_command("stream", _stream)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--source", required=True, help="a folder with a drop folder per table or feed"
    )
    stream.add_argument("--store", required=True)
    stream.add_argument(
        "--interval", help="keep watching at this interval, such as '15 minutes'"
    )
    stream.add_argument(
        "--lateness",
        default=dispatch.DEDUP_WATERMARK_DELAY,
        help="how long the timers wait for late rows",
    )

    show = add_command("show", _show)
    show.add_argument(
        "set", nargs="?", help="the set to print; without it, all sets are listed"
    )
    show.add_argument("--store", required=True)
    show.add_argument("--version", type=int)

    for name, handler in (("history", _history), ("check", _check), ("runs", _runs)):
        add_command(name, handler).add_argument("--store", required=True)
    return parser


def _get_or_create_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_option_types(job: Job) -> dict[str, Any]:
    """Return the types of the job parameters that can be parsed from strings, skipping the session and source."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return {
        parameter.name: parameter.annotation
        for parameter in parameters
        if parameter.annotation in _OPTION_PARSERS
    }


def _parse_options(job: Job, raw_options: Mapping[str, Any]) -> dict[str, Any]:
    types, parsed = _get_option_types(job), {}
    for name, value in raw_options.items():
        if name not in types:
            raise UsageError(
                f"{job.__name__} has no option {name}; it has: {', '.join(types) or 'none'}"
            )
        text = ",".join(map(str, value)) if isinstance(value, list) else str(value)
        try:
            parsed[name] = _OPTION_PARSERS[types[name]](text)
        except (KeyError, TypeError, ValueError) as error:
            raise UsageError(f"cannot read {text!r} as the option {name}") from error
    return parsed


def _list(chosen: argparse.Namespace) -> None:
    """List the jobs with their options."""
    for area, jobs in JOBS_BY_AREA.items():
        print(area.upper())
        for job in jobs:
            options = "".join(
                f" [{name}=]" for name in _get_option_types(job) if name != "store_dir"
            )
            print(
                f"  {job.__name__}{options}\n      {inspect.getdoc(job).splitlines()[0]}"
            )


def _run(chosen: argparse.Namespace) -> None:
    """Run one job."""
    job = JOBS[chosen.job]
    config = json.loads(chosen.config.read_text()) if chosen.config else {}
    source, store, output = (
        getattr(chosen, name) or config.get(name)
        for name in ("source", "store", "output")
    )
    raw_options = config.get("options", {}) | chosen.options
    if not source:
        raise UsageError("give --source, or a configuration with a source")
    if "store_dir" in _get_option_types(job):
        if not store:
            raise UsageError(
                f"{chosen.job} writes to a store: give --store, or a configuration with a store"
            )
        raw_options["store_dir"] = store
    options = _parse_options(job, raw_options)

    result_df = job(_get_or_create_session(), source, **options)
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show()


def _stream(chosen: argparse.Namespace) -> None:
    """Ingest new files from drop folders, once or continuously."""
    store = Store(_get_or_create_session(), chosen.store)
    _start_stream(
        chosen.name, chosen.source, store, chosen.interval, chosen.lateness
    ).awaitTermination()


def _start_stream(
    name: str, source: str, store: Store, interval: str | None, watermark_delay: str
) -> StreamingQuery:
    def read_stream(table: str) -> DataFrame:
        return watch_extracts(store.spark, f"{source}/{table}", table)

    match name:
        case "calls":
            return dispatch.upsert_calls(read_stream("dispatch_calls"), store, interval)
        case "units":
            return dispatch.dedupe_units(read_stream("dispatch_units"), store, interval)
        case "officers":
            return dispatch.stream_graph(
                read_stream("dispatch_units"),
                dispatch.officer_mapping(),
                store,
                interval,
            )
        case "parties":
            return dispatch.link_parties(
                read_stream("dispatch_calls"),
                read_stream("dispatch_persons"),
                store,
                interval,
            )
        case "open_calls":
            return open_calls.follow_calls(
                read_stream("dispatch_units"), store, interval
            )
        case "end_open_calls":
            return open_calls.end_input(read_stream("dispatch_units"), store)
        case "timers":
            return unit_timers.run_timers(
                read_stream("dispatch_units"), store, interval, lateness=watermark_delay
            )
        case "end_timers":
            return unit_timers.run_out_timers(
                read_stream("dispatch_units"), store, lateness=watermark_delay
            )
    return custody.load_custody_files(f"{source}/custody", store, interval)


def _show(chosen: argparse.Namespace) -> None:
    """List a store's sets, or print rows from one set."""
    snapshot = Store(_get_or_create_session(), chosen.store).snapshot()
    if chosen.set is None:
        for name in snapshot.sets:
            print(f"{name}\t{snapshot.versions(name)} version(s)")
    elif chosen.set in snapshot:
        snapshot.read(chosen.set, chosen.version).show()
    else:
        raise UsageError(f"the store has no set {chosen.set}")


def _history(chosen: argparse.Namespace) -> None:
    """List a store's commits, newest first."""
    for commit in Store(_get_or_create_session(), chosen.store).history():
        print(*commit, sep="\t")


def _check(chosen: argparse.Namespace) -> None:
    """Check referential integrity, failing if any stored edge lacks an endpoint of an allowed type."""
    snapshot = Store(_get_or_create_session(), chosen.store).snapshot()
    dangling = (
        find_dangling_endpoints(snapshot.graph(), snapshot.catalog)
        .groupBy("set_name", "side")
        .sum("edges")
        .collect()
    )
    if dangling:
        raise SystemExit(
            "\n".join(
                f"{name}: {count} edge(s) without a {side}"
                for name, side, count in sorted(dangling)
            )
        )
    print("every edge has both its ends")


def _runs(chosen: argparse.Namespace) -> None:
    """Print the counts from each load's latest logged run, and fail if any are anomalous."""
    snapshot = Store(_get_or_create_session(), chosen.store).snapshot()
    if RUN_LOG not in snapshot:
        raise UsageError("the store has no run log; run a load with logged=true")
    log_df = snapshot.read(RUN_LOG)
    latest_df = log_df.groupBy("load_name").max("run").toDF("load_name", "run")
    entries_df = log_df.join(latest_df, latest_df.columns)
    anomalies_df = detect_run_anomalies(log_df)
    entries_df.orderBy("load_name", "set_name").show(entries_df.count(), truncate=False)
    if message := format_anomalies(
        anomalies_df.join(latest_df, latest_df.columns).select(anomalies_df.columns)
    ):
        raise SystemExit(message)

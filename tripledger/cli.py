"""Command-line interface for running one step, the full pipeline or a lake maintenance job."""

import argparse
import json
import logging
import os
from collections.abc import Mapping, Sequence
from dataclasses import is_dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import SparkSession

from tripledger.functions.dates import truncate_to_utc_second
from tripledger.operators.cleaning import normalize_columns
from tripledger.plans.compact import compact_raw
from tripledger.plans.lake import TRIPS_TABLE, Lake
from tripledger.plans.run import STEPS, Run, StepFailed, steps_from
from tripledger.plans.stage import RECENT_DAYS, backfill
from tripledger.plans.star import build_star_schema
from tripledger.session import build_session
from tripledger.sources.api import PaginatedApi
from tripledger.sources.database import Database
from tripledger.sources.files import Folder
from tripledger.sources.state import WatermarkPolicy
from tripledger.streaming.batches import StreamConfig
from tripledger.streaming.layers import restage_and_load

MAINTENANCE_COMMANDS = {
    "backfill": "stage every raw day that is not staged yet",
    "refresh": "carry the raw days named by --day through to the marts",
    "repair": "land the records of --source that no run fetched, and refresh their days",
    "follow": "stage and load raw files as they arrive, checking --every so often or just once",
    "compact": "copy the raw layer without its replays to --target",
    "star": "store the trips as a star schema",
}

# Options each command accepts in addition to --lake, --database and --now. Others are rejected.
COMMAND_OPTIONS = {
    "ingest": {"source", "api_url", "lookback_hours", "monotonic", "capped", "strict"},
    "stage": {"days", "keep", "strict"},
    "load": {"reload", "jdbc_url"},
    "transform": {"reload", "jdbc_url"},
    "dq": {"reload"},
    "export": set(),
    "backfill": {"keep", "strict"},
    "refresh": {"day", "keep", "strict", "reload", "jdbc_url"},
    "repair": {"source", "since", "keep", "strict", "reload", "jdbc_url"},
    "follow": {"every", "keep", "strict"},
    "compact": {"target", "strict"},
    "star": set(),
}
COMMAND_OPTIONS["run"] = {"from"}.union(*(COMMAND_OPTIONS[step] for step in STEPS))

# Read secrets from the environment to keep them out of process lists and job histories.
API_TOKEN_ENV_VAR = "TRIPLEDGER_API_TOKEN"
DATABASE_ENV_VARS = {"user": "TRIPLEDGER_DB_USER", "password": "TRIPLEDGER_DB_PASSWORD"}

log = logging.getLogger("tripledger")


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its reports as one JSON line, and return the exit status."""
    options = parse_options(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        reports = _execute(options, _build_run(build_session(), options))
    except StepFailed as exc:
        log.exception("%s; resume with: run --from %s", exc, exc.step)
        return 1
    print(json.dumps(_to_jsonable(reports)))
    return 0


def parse_options(argv: Sequence[str] | None) -> argparse.Namespace:
    """Parse arguments, exiting on an unknown command or a missing or unsupported option."""
    parser = argparse.ArgumentParser(
        prog="tripledger",
        description="Run one step, all steps in order (run), or a maintenance job.",
        epilog="; ".join(
            f"{name}: {description}"
            for name, description in MAINTENANCE_COMMANDS.items()
        ),
    )
    parser.add_argument("command", choices=[*STEPS, "run", *MAINTENANCE_COMMANDS])
    parser.add_argument("--lake", required=True, help="root folder of all layers")
    parser.add_argument("--database", help="catalog database for the lake's tables")
    parser.add_argument(
        "--now", type=_parse_timestamp, help="the clock, as an ISO time"
    )
    parser.add_argument("--from", choices=STEPS, default=STEPS[0], help="resume here")
    parser.add_argument(
        "--strict", action="store_true", help="fail on bad records and lines"
    )
    parser.add_argument(
        "--reload",
        action="store_true",
        help="load, transform and check unchanged days too",
    )

    ingest_group = parser.add_argument_group("ingest")
    source_group = ingest_group.add_mutually_exclusive_group()
    source_group.add_argument("--source", help="Parquet dataset of source records")
    source_group.add_argument(
        "--api-url", help=f"paged HTTP interface; token in {API_TOKEN_ENV_VAR}"
    )
    ingest_group.add_argument(
        "--lookback-hours", type=_parse_hours, default=WatermarkPolicy.lookback
    )
    ingest_group.add_argument(
        "--monotonic", action="store_true", help="never move the watermark back"
    )
    ingest_group.add_argument(
        "--capped", action="store_true", help="never move it past the clock"
    )

    stage_group = parser.add_argument_group("stage and load")
    stage_group.add_argument(
        "--days", type=int, default=RECENT_DAYS, help="latest raw days to stage"
    )
    stage_group.add_argument(
        "--keep", choices=["first", "last"], default="first", help="copy that wins"
    )
    stage_group.add_argument(
        "--jdbc-url", help="also keep the trips and marts in this database"
    )

    maintenance_group = parser.add_argument_group("maintenance")
    maintenance_group.add_argument("--day", type=date.fromisoformat, action="append")
    maintenance_group.add_argument(
        "--since", type=_parse_timestamp, help="earliest start to repair; 60 days ago"
    )
    maintenance_group.add_argument("--every", help="an interval such as '5 minutes'")
    maintenance_group.add_argument(
        "--target", help="new folder for the compacted raw layer"
    )

    options = parser.parse_args(argv)
    for name in sorted(
        set().union(*COMMAND_OPTIONS.values()) - COMMAND_OPTIONS[options.command]
    ):
        if getattr(options, name) != parser.get_default(name):
            parser.error(f"{options.command} has no use for --{name.replace('_', '-')}")
    options.first = getattr(options, "from")
    includes_ingest = "ingest" == (
        options.first if options.command == "run" else options.command
    )
    if includes_ingest and not (options.source or options.api_url):
        parser.error("ingest needs --source or --api-url")
    for command, required_option in (
        ("refresh", "day"),
        ("repair", "source"),
        ("compact", "target"),
    ):
        if options.command == command and not getattr(options, required_option):
            parser.error(f"{command} needs --{required_option}")
    return options


def _build_run(spark: SparkSession, options: argparse.Namespace) -> Run:
    source = options.source and normalize_columns(spark.read.parquet(options.source))
    if options.api_url:
        source = PaginatedApi(
            options.api_url, os.environ.get(API_TOKEN_ENV_VAR, "").strip()
        )
    credentials = {
        key: os.environ[env_var]
        for key, env_var in DATABASE_ENV_VARS.items()
        if env_var in os.environ
    }
    return Run(
        Lake(Folder(spark, options.lake), options.database),
        options.now or truncate_to_utc_second(datetime.now(timezone.utc)),
        source,
        WatermarkPolicy(
            options.lookback_hours, monotonic=options.monotonic, capped=options.capped
        ),
        days=options.days,
        keep=options.keep,
        strict=options.strict,
        reload=options.reload,
        mirror=options.jdbc_url and Database(spark, options.jdbc_url, credentials),
    )


def _execute(options: argparse.Namespace, run: Run) -> Mapping[str, object]:
    lake = run.lake
    stage_kwargs = {"keep": run.keep, "set_aside": run.broken_lines}
    match options.command:
        case "run":
            return run.execute(steps_from(options.first))
        case "refresh":
            return run.refresh(options.day)
        case "repair":
            return run.repair(options.since or run.policy.bound(None, run.now))
        case "backfill":
            return {"backfill": backfill(lake.raw, lake.staged, **stage_kwargs)}
        case "follow":
            stream_config = StreamConfig(
                lake.root / "progress" / "follow", options.every
            )
            raw_stream = lake.raw.read_stream()
            query = restage_and_load(
                raw_stream, lake, stream_config, options.now, **stage_kwargs
            )
            query.awaitTermination()
            return {
                "follow": [progress.numInputRows for progress in query.recentProgress]
            }
        case "compact":
            target = Folder(lake.root.spark, options.target)
            return {"compact": compact_raw(lake.raw, target, run.broken_lines).days()}
        case "star":
            lake.require(TRIPS_TABLE)
            return {"star": list(build_star_schema(lake.trips.read(), lake.warehouse))}
        case step:
            return run.execute([step])


def _parse_timestamp(text: str) -> datetime:
    return truncate_to_utc_second(datetime.fromisoformat(text))


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _to_jsonable(value: object) -> object:
    """Recursively convert a report to JSON-serializable types."""
    if is_dataclass(value):
        return _to_jsonable(vars(value))
    if isinstance(value, Mapping):
        return {str(key): _to_jsonable(item) for key, item in value.items()}
    if isinstance(value, frozenset):
        return _to_jsonable(sorted(value, key=str))
    if isinstance(value, list):
        return list(map(_to_jsonable, value))
    return value.isoformat() if isinstance(value, date) else value

"""Command-line interface: ``python -m yieldloom <command>``."""

import argparse
import json
import logging
from collections.abc import Callable, Collection, Sequence
from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from yieldloom import schemas
from yieldloom.feeds.replies import FEEDS, SERVICE_FEEDS
from yieldloom.feeds.site_columns import write_wide_table
from yieldloom.feeds.yields import FARMED_ID_RANGE
from yieldloom.functions.times import SECONDS_PER_HOUR
from yieldloom.plans import ingest, unified
from yieldloom.plans.all_jobs import run_all
from yieldloom.plans.archive import archive_days, export_document
from yieldloom.plans.backfill import rebuild_days
from yieldloom.plans.compaction import TARGET_BYTES, compact_facts
from yieldloom.plans.document import append_if_changed, write_document
from yieldloom.plans.history import read_batch_as_of, import_by_day
from yieldloom.plans.incremental import ingest_landed
from yieldloom.plans.publishing import publish_document, publish_polls
from yieldloom.plans.recent import read_recent_facts
from yieldloom.plans.relational import DELIVERY_KEYS, import_tables, publish_table
from yieldloom.plans.repair import repair_polls
from yieldloom.plans.retention import archive_expired
from yieldloom.plans.upgrade import MIGRATIONS, prepare_tables
from yieldloom.quality.health import (
    MAX_AGE_SECONDS,
    check_feed_freshness,
    report_to_json,
    check_service_freshness,
)
from yieldloom.reports import REPORTS
from yieldloom.session import build_session
from yieldloom.sources.facts import FACT_TABLES
from yieldloom.sources.inputs import read_facts
from yieldloom.sources.jdbc import JdbcStore
from yieldloom.sources.registry import PRICED_ID_BOUND, read_registry_csv
from yieldloom.sources.statements import run_statement
from yieldloom.sources.targets import DOCUMENTS, SqlTarget
from yieldloom.sources.warehouse import POLL_TABLES, Warehouse
from yieldloom.streaming import ingest as ingest_streams
from yieldloom.streaming import monitors
from yieldloom.streaming.backlog import MAX_INCREMENT_BYTES, drain_backlog
from yieldloom.streaming.clocks import LiveClock, ReplayedClock
from yieldloom.streaming.editions import Editions
from yieldloom.streaming.pool_hours import pool_hours_stream
from yieldloom.streaming.runner import HOURLY
from yieldloom.streaming.service import Service
from yieldloom.streaming.unified import follow_warehouse

Arguments = argparse.Namespace

STREAMS = {
    "staking": ingest_streams.staking_stream,
    "yields": ingest_streams.yield_stream,
    "prices": ingest_streams.price_stream,
    "listed-assets": ingest_streams.listed_assets_stream,
    "pools": ingest_streams.pool_stream,
    "pool-hours": pool_hours_stream,
    "change-gate": monitors.gate_stream,
    "error-rates": monitors.error_rate_stream,
    "price-jumps": monitors.jump_stream,
}


def _warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(spark, args.warehouse, dict(args.table))


def _replies(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.FEED_REPLIES).parquet(
        args.landing, recursiveFileLookup=True
    )


def _registry_path(args: Arguments) -> str:
    if not args.registry:
        raise SystemExit("Yields and prices need --registry.")
    return args.registry


def _registry(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_registry_csv(spark, _registry_path(args))


def _jdbc_store(spark: SparkSession, args: Arguments) -> JdbcStore:
    return JdbcStore(spark, json.loads(args.connection.read_text(encoding="utf-8")))


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(truncate=40)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Prepare the tables, ingest new data from every feed and refresh the unified table."""
    history = read_facts(spark, args.history).by_name() if args.history else None
    run_all(args.landing, _registry(spark, args), _warehouse(spark, args), history)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Ingest one service's replies from the landing directory."""
    replies = _replies(spark, args)
    warehouse = _warehouse(spark, args)
    id_range, id_bound = (
        (FARMED_ID_RANGE, PRICED_ID_BOUND) if args.core_assets else (None, None)
    )
    match args.service:
        case "staking":
            ingest.ingest_staking(replies, warehouse, args.late)
        case "yields":
            ingest.ingest_yields(replies, _registry(spark, args), warehouse, id_range)
        case "prices":
            ingest.ingest_prices(
                replies, _registry(spark, args), warehouse, id_bound, args.late
            )
        case "pools":
            ingest.ingest_pools(replies, warehouse)


def _update(spark: SparkSession, args: Arguments) -> None:
    """Incrementally ingest new files for all services and show the affected polls."""
    _write_or_show(
        ingest_landed(args.landing, _registry(spark, args), _warehouse(spark, args)),
        args,
    )


def _drain(spark: SparkSession, args: Arguments) -> None:
    """Process a large backlog in size-limited micro-batches and show their sizes."""
    registry = Editions.of_csv(spark, _registry_path(args))
    _write_or_show(
        drain_backlog(args.landing, _warehouse(spark, args), registry, args.max_bytes),
        args,
    )


def _serve(spark: SparkSession, args: Arguments) -> int:
    """Continuously ingest each service's polls, appending to the unified table at startup and on a schedule."""
    clock = (ReplayedClock if args.replay else LiveClock)(
        _warehouse(spark, args), args.interval
    )
    registry = Editions.of_csv(spark, _registry_path(args))
    trigger_interval = None if args.once or args.replay else args.every
    service = Service(
        args.landing, registry, clock, trigger_interval, args.max_age, args.max_bytes
    )
    if trigger_interval:
        service.keep_running(args.retry)
    else:
        service.run_once()
    return int(bool(service.errors))


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Apply all late-arriving replies and show the facts that changed."""
    comparison = repair_polls(
        _replies(spark, args), _registry(spark, args), _warehouse(spark, args)
    )
    is_unchanged = "n_before = n_after AND rate_before <=> rate_after AND amount_before <=> amount_after"
    _write_or_show(comparison.filter(f"NOT ({is_unchanged})"), args)


def _unify(spark: SparkSession, args: Arguments) -> None:
    """Append the current yields of all chains to the unified table."""
    warehouse = _warehouse(spark, args)
    if args.every:
        follow_warehouse(warehouse, every=args.every).awaitTermination()
    else:
        unified.refresh(read_recent_facts(warehouse), warehouse)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Store the merged JSON document if it has changed."""
    warehouse = _warehouse(spark, args)
    append_if_changed(read_recent_facts(warehouse), warehouse)


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Archive the merged document for every completed UTC day not yet archived."""
    warehouse = _warehouse(spark, args)
    archive_days(warehouse.facts(), warehouse, before=datetime.now(UTC).date())


def _document(spark: SparkSession, args: Arguments) -> None:
    """Export the latest merged document, or the archived one for a given day, and print its hash."""
    warehouse = _warehouse(spark, args)
    if args.day:
        print(export_document(warehouse, args.day, args.output))
    else:
        print(
            write_document(warehouse.table("merged_snapshots").read_last(), args.output)
        )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact the fact tables' hourly files into a few files for each past day."""
    for result in compact_facts(_warehouse(spark, args), args.target_bytes):
        print(*result)


def _load(spark: SparkSession, args: Arguments) -> None:
    """Import fact tables from a data directory one day at a time and print the number of rows added to each."""
    print(
        json.dumps(
            import_by_day(
                _warehouse(spark, args), read_facts(spark, args.data).by_name()
            )
        )
    )


def _lookup(spark: SparkSession, args: Arguments) -> None:
    """Show a fact table's latest batch, optionally as of a given time, reading only its date partition."""
    _write_or_show(
        read_batch_as_of(_warehouse(spark, args), args.name, args.as_of), args
    )


def _retain(spark: SparkSession, args: Arguments) -> None:
    """Archive expired facts that no current result depends on and print the retained and archived row counts."""
    for result in archive_expired(
        _warehouse(spark, args), Warehouse(spark, args.archive), args.cutoff
    ):
        print(*result)


def _widen(spark: SparkSession, args: Arguments) -> None:
    """Write the site feed as a wide table with a typed column for every field."""
    write_wide_table(_replies(spark, args), args.output)


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Backfill the unified table with end-of-day snapshots for past days."""
    warehouse = _warehouse(spark, args)
    rebuild_days(warehouse.facts(), warehouse, args.day)


def _upgrade(spark: SparkSession, args: Arguments) -> None:
    """Create missing tables and migrate existing ones to the current schema."""
    prepare_tables(_warehouse(spark, args), dict(args.old))


def _import(spark: SparkSession, args: Arguments) -> None:
    """Import tables from a SQL database into the warehouse."""
    sources: dict[str, list[str]] = {}
    for name, table in args.tables:
        sources.setdefault(name, []).append(table)
    import_tables(_jdbc_store(spark, args), _warehouse(spark, args), sources)


def _publish(spark: SparkSession, args: Arguments) -> None:
    """Sync tables to a SQL database. Each poll's facts and ledger entries are updated atomically."""
    warehouse = _warehouse(spark, args)
    store = _jdbc_store(spark, args)
    table_mapping = dict(args.tables)
    if poll_tables := [name for name in table_mapping if name in POLL_TABLES]:
        actions = publish_polls(
            warehouse, SqlTarget(store, table_mapping), poll_tables, args.dry_run
        )
        _write_or_show(actions.filter("action <> 'keep'"), args)
    if args.dry_run:
        return
    if DOCUMENTS in table_mapping:
        publish_document(read_recent_facts(warehouse), SqlTarget(store, table_mapping))
    for name in table_mapping.keys() & DELIVERY_KEYS:
        publish_table(warehouse, name, store, table_mapping[name])


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Run a streaming query that updates a table as new files arrive."""
    stream_args = [args.landing, _warehouse(spark, args)]
    if args.name in ("yields", "prices", "listed-assets"):
        stream_args.append(Editions.of_csv(spark, _registry_path(args)))
    STREAMS[args.name](
        *stream_args, every=None if args.once else args.every
    ).awaitTermination()


def _health(spark: SparkSession, args: Arguments) -> int:
    """Print a freshness report for feeds and jobs. Only a failed --feed check gives a non-zero exit code."""
    feeds = [args.feed] if args.feed else FEEDS
    report = check_feed_freshness(
        _replies(spark, args), args.as_of, args.max_age, feeds
    )
    errors = {}
    if args.warehouse:
        warehouse = _warehouse(spark, args)
        report = report.union(
            check_service_freshness(warehouse, args.as_of, args.max_age)
        )
        errors = dict(
            warehouse.last_runs().select("service", "error").dropna().collect()
        )
    report_json = report_to_json(report, errors=errors)
    print(report_json)
    return int(json.loads(report_json)["checks"].get(args.feed) == "failed")


def _sql(spark: SparkSession, args: Arguments) -> None:
    """Run a SQL statement against the warehouse tables."""
    warehouse = _warehouse(spark, args)
    tables = {name: warehouse.read(name) for name in schemas.WAREHOUSE}
    tables |= {alias: tables[name] for alias, name in args.alias}
    _write_or_show(
        run_statement(spark, args.statement, tables, dict(args.parameter)), args
    )


def _report(spark: SparkSession, args: Arguments) -> None:
    """Run a report on a data directory or a warehouse."""
    _write_or_show(REPORTS[args.name](spark, args.data), args)


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_table_pair(names: Collection[str], text: str) -> tuple[str, str]:
    name, table = _parse_assignment(text)
    if name not in names:
        raise argparse.ArgumentTypeError(f"{name!r} is none of {', '.join(names)}")
    return name, table


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="yieldloom", description="Cross-chain yield tables on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master; by default, as Spark is configured"
    )
    assignment_kwargs = {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    parser.add_argument("--conf", help="a Spark setting", **assignment_kwargs)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, needs_landing: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        if handler not in (_report, _widen):
            subparser.add_argument(
                "--warehouse",
                required=handler is not _health,
                help="root folder of the tables",
            )
            subparser.add_argument(
                "--table", help="another location for one table", **assignment_kwargs
            )
        if needs_landing:
            subparser.add_argument(
                "--landing", required=True, help="folder of landed Parquet files"
            )
        if handler in (_run, _serve, _update, _drain, _ingest, _repair, _stream):
            subparser.add_argument(
                "--registry", help="the asset list, as CSV with the header ID,Symbol"
            )
        if handler in (_serve, _drain):
            subparser.add_argument(
                "--max-bytes",
                type=int,
                default=MAX_INCREMENT_BYTES,
                help="of files per increment",
            )
        if handler in (_serve, _health):
            subparser.add_argument(
                "--max-age",
                type=int,
                default=MAX_AGE_SECONDS,
                help="seconds until a feed is stale",
            )
        if handler in (_sql, _report, _repair, _update, _drain, _lookup, _publish):
            subparser.add_argument(
                "--output",
                help="new folder for the whole result; without it, a preview is shown",
            )
        return subparser

    add_command("run", _run, needs_landing=True).add_argument(
        "--history", help="data folder of fact tables to import first"
    )

    subparser = add_command("serve", _serve, needs_landing=True)
    subparser.add_argument(
        "--interval",
        type=int,
        default=SECONDS_PER_HOUR,
        help="seconds between unified runs",
    )
    subparser.add_argument(
        "--every", default="1 minute", help="how often to look for new polls"
    )
    subparser.add_argument(
        "--retry",
        type=float,
        default=600,
        help="seconds between restarts of a failed ingest",
    )
    subparser.add_argument(
        "--replay",
        action="store_true",
        help="run once, on a clock that follows the polls' times",
    )
    subparser.add_argument(
        "--once", action="store_true", help="process what has landed and stop"
    )

    add_command("update", _update, needs_landing=True)
    add_command("drain", _drain, needs_landing=True)
    subparser = add_command("ingest", _ingest, needs_landing=True)
    subparser.add_argument("service", choices=SERVICE_FEEDS)
    subparser.add_argument(
        "--core-assets",
        action="store_true",
        help="keep only the low, built-in asset ids",
    )
    subparser.add_argument(
        "--late",
        action="store_true",
        help="also apply staking or price replies that came late",
    )

    add_command("unify", _unify).add_argument(
        "--every", help="keep running and refresh at this interval, such as '1 hour'"
    )
    add_command("repair", _repair, needs_landing=True)
    add_command("merge", _merge)
    add_command("archive", _archive)
    subparser = add_command("document", _document)
    subparser.add_argument(
        "--day", type=date.fromisoformat, help="take the archived document of this day"
    )
    subparser.add_argument(
        "--output",
        required=True,
        help="new folder; its files in name order are the document",
    )
    add_command("compact", _compact).add_argument(
        "--target-bytes", type=int, default=TARGET_BYTES, help="size of a file"
    )
    add_command("backfill", _backfill).add_argument(
        "--day", type=date.fromisoformat, action="append", help="only this day"
    )
    add_command("upgrade", _upgrade).add_argument(
        "--old", help="a table and the path of its old files", **assignment_kwargs
    )

    add_command("load", _load).add_argument(
        "--data", required=True, help="data folder of fact tables"
    )
    add_command("widen", _widen, needs_landing=True).add_argument(
        "--output", required=True, help="new folder for the table"
    )
    subparser = add_command("lookup", _lookup)
    subparser.add_argument("name", choices=FACT_TABLES)
    subparser.add_argument(
        "--as-of", type=_parse_timestamp, help="ISO time; by default, the latest batch"
    )
    subparser = add_command("retain", _retain)
    subparser.add_argument(
        "--archive", required=True, help="root folder of the archived tables"
    )
    subparser.add_argument(
        "--cutoff",
        required=True,
        type=_parse_timestamp,
        help="ISO time from which batches stay",
    )

    publishable_tables = [*POLL_TABLES, *DELIVERY_KEYS, DOCUMENTS]
    for name, handler, tables in (
        ("import", _import, MIGRATIONS),
        ("publish", _publish, publishable_tables),
    ):
        subparser = add_command(name, handler)
        subparser.add_argument(
            "tables",
            nargs="+",
            type=partial(_parse_table_pair, tables),
            metavar="NAME=SQL_TABLE",
        )
        subparser.add_argument(
            "--connection",
            required=True,
            type=Path,
            help="JSON file of Spark JDBC options",
        )
    subparser.add_argument(
        "--dry-run",
        action="store_true",
        help="only list the polls to add, replace and withdraw",
    )

    subparser = add_command("stream", _stream, needs_landing=True)
    subparser.add_argument("name", choices=STREAMS)
    subparser.add_argument(
        "--every", default=HOURLY, help="interval between increments"
    )
    subparser.add_argument(
        "--once", action="store_true", help="process what has landed and stop"
    )

    subparser = add_command("health", _health, needs_landing=True)
    subparser.add_argument("--feed", choices=FEEDS)
    subparser.add_argument(
        "--as-of",
        type=_parse_timestamp,
        default=datetime.now(UTC),
        help="ISO time; by default, now",
    )

    subparser = add_command("sql", _sql)
    subparser.add_argument("statement")
    subparser.add_argument(
        "--parameter", help="the text to bind to :NAME", **assignment_kwargs
    )
    subparser.add_argument(
        "--alias",
        help="a further name, and the table that it stands for",
        **assignment_kwargs,
    )

    subparser = add_command("report", _report)
    subparser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )
    subparser.add_argument(
        "--data", required=True, help="data folder or warehouse root"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("yieldloom").setLevel(logging.INFO)
    spark_conf = {"spark.log.level": "ERROR"} | dict(args.conf)
    spark = SparkSession.getActiveSession() or build_session(args.master, spark_conf)
    return args.action(spark, args) or 0

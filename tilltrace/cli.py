"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count

from tilltrace.connectors import http_report_service, http_sender, token_source
from tilltrace.functions.days import day_start
from tilltrace.plans import (
    audiences,
    daily,
    erasure,
    identity,
    loads,
    outbox,
    reports,
    visits,
)
from tilltrace.plans.inputs import Inputs
from tilltrace.queries.catalog import all_queries
from tilltrace.rules import DEFAULT_RULES, LIVE_CATEGORY, Rules
from tilltrace.session import build_session
from tilltrace.sinks.delivery import Sender
from tilltrace.sinks.store import Store
from tilltrace.sources.tables import Tables
from tilltrace.streaming.live import LiveAttributionStream
from tilltrace.streaming.orders import (
    MatchStatsStream,
    OrderConversionStream,
    OrderUpsertStream,
)
from tilltrace.streaming.pending import PendingOrderStream
from tilltrace.streaming.receipts import DeliveryHealthStream, DeliveryStateStream
from tilltrace.streaming.reports import ReportIngestStream
from tilltrace.streaming.visitors import IdentityStream, WebTouchStream

_MAX_CONCURRENT_POSTS = 8
_FIRST_BACKOFF_SECONDS = 0.25
_URL_SCHEMES = ("https://", "http://")

_WEB_SOURCES = {
    "events": reports.touches_from_events,
    "logged-reports": reports.touches_from_logged_reports,
    "visits": visits.touches_from_visits,
}

_STREAMS = {
    "identity": IdentityStream,
    "web-touches": WebTouchStream,
    "order-upsert": OrderUpsertStream,
    "order-conversions": OrderConversionStream,
    "match-stats": MatchStatsStream,
    "pending-orders": PendingOrderStream,
    "live-attribution": LiveAttributionStream,
    "report-ingest": ReportIngestStream,
    "delivery-state": DeliveryStateStream,
    "delivery-health": DeliveryHealthStream,
}


def _sender(name: str) -> Sender:
    if name.startswith(_URL_SCHEMES):
        return http_sender(name, threads=_MAX_CONCURRENT_POSTS)
    resolved = pkgutil.resolve_name(name)
    return resolved if isinstance(resolved, Sender) else Sender(resolved)


def _build_web_source(args: argparse.Namespace) -> reports.WebSource:
    if args.web in _WEB_SOURCES:
        return _WEB_SOURCES[args.web]
    if not args.web.startswith(_URL_SCHEMES):
        service = pkgutil.resolve_name(args.web)
    elif args.token:
        service = http_report_service(
            args.web, args.token, backoff_seconds=_FIRST_BACKOFF_SECONDS
        )
    else:
        raise SystemExit("a URL for --web needs --token")
    return reports.touches_from_service(service, skip_exhausted=args.skip_exhausted)


def _build_inputs(
    spark: SparkSession, args: argparse.Namespace, rules: Rules = DEFAULT_RULES
) -> Inputs:
    if args.format == "catalog":
        return Inputs(Tables.from_catalog(spark, args.tables), rules)
    return Inputs(Tables.from_folder(spark, args.tables, args.format), rules)


def _open_inputs_and_store(
    spark: SparkSession, args: argparse.Namespace
) -> tuple[Inputs, Store]:
    inputs = _build_inputs(spark, args, Rules(lookback_days=args.lookback_days))
    store = Store(spark, args.store)
    return loads.LoadedInputs(inputs, store) if args.use_loaded else inputs, store


def _open_identity_store(store: Store, buckets: int | None) -> identity.StoredIdentity:
    return (
        identity.BucketedIdentityTable(store, buckets)
        if buckets
        else identity.IdentityTable(store)
    )


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Attribute one day's orders and send their events; a dry run without --sender."""
    inputs, store = _open_inputs_and_store(spark, args)
    identity_store = (
        _open_identity_store(store, args.buckets)
        if args.use_identity or args.buckets
        else None
    )
    web_source = _build_web_source(args)
    run = daily.run_daily(
        inputs,
        store,
        args.date,
        args.category,
        args.sender,
        web_source=web_source,
        identity=identity_store,
    )
    run.match_stats.orderBy("site").show(args.rows, truncate=False)


def _run_test_send(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send the orders of the day before --date under the test category."""
    run = daily.rehearse_yesterday(
        *_open_inputs_and_store(spark, args),
        args.date,
        args.sender,
        _build_web_source(args),
    )
    run.match_stats.orderBy("site").show(args.rows, truncate=False)


def _run_pull(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fetch reports for the lookback window and store their pages, errors and failed attempts."""
    touches = _build_web_source(args)(*_open_inputs_and_store(spark, args), args.date)
    touches.groupBy("site").count().orderBy("site").show(args.rows, truncate=False)


def _run_audiences(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the abandoned-cart audience and the suppression list of visitors who purchased."""
    visitors = audiences.write_audiences(
        *_open_inputs_and_store(spark, args), args.date
    )
    visitors.groupBy("site", "bought").count().orderBy("site", "bought").show(args.rows)


def _run_visits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sessionize server logs into visits, which `daily --web visits` reads as web touches."""
    visits_df = visits.write_visits(*_open_inputs_and_store(spark, args))
    agg_exprs = count("*").alias("visits"), count("phone").alias("with_form")
    visits_df.groupBy("site").agg(*agg_exprs).orderBy("site").show(
        args.rows, truncate=False
    )


def _run_erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy orders, touches and web hits into a new folder, without the customers in --phones."""
    erasure_requests = spark.read.text(args.phones).toDF("phone")
    summary = erasure.erase_customers(
        _build_inputs(spark, args), erasure_requests, args.output
    )
    summary.groupBy("table_name").sum().orderBy("table_name").show(
        args.rows, truncate=False
    )


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild the outbox for a date range, or for all dates."""
    events = outbox.backfill_conversions(
        *_open_inputs_and_store(spark, args), args.category, args.days
    )
    events.groupBy("run_date").count().orderBy("run_date").show(args.rows)


def _run_resume(spark: SparkSession, args: argparse.Namespace) -> None:
    """Send the outbox events that have not been delivered yet."""
    inputs, store = _open_inputs_and_store(spark, args)
    delivery_log = inputs.raw.delivery_log if args.use_delivery_log else None
    receipts = outbox.resume_delivery(
        store, args.sender, args.category, args.days, delivery_log
    )
    receipts.groupBy("status_code").count().orderBy("status_code").show(args.rows)


def _run_catch_up(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build events for late-arriving orders that missed their daily run."""
    events = outbox.late_order_catch_up(
        *_open_inputs_and_store(spark, args), args.category
    )
    events.groupBy("run_date").count().orderBy("run_date").show(args.rows)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store cleaned orders and touches, and quarantine invalid rows."""
    inputs, store = _open_inputs_and_store(spark, args)
    for job in (loads.load_orders, loads.load_touches):
        loaded_df = job(inputs, store, args.loaded_before).all_rows()
        loaded_df.groupBy("status").count().orderBy("status").show(args.rows)


def _identity(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge touches into the stored identity table."""
    inputs, store = _open_inputs_and_store(spark, args)
    touches = inputs.touches
    if args.loaded_since:
        touches = touches.filter(col("loaded_at") >= day_start(args.loaded_since))
    identity.merge_touches(touches, _open_identity_store(store, args.buckets))


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job over the available files, or keep it running with --every."""
    batch_inputs, store = _open_inputs_and_store(spark, args)
    read_options = (
        {"maxBytesPerTrigger": args.batch_mib << 20} if args.batch_mib else {}
    )
    tables = Tables.streamed_from_folder(
        spark, args.tables, args.format, **read_options
    )
    stream_cls = _STREAMS[args.name]
    if stream_cls is LiveAttributionStream and not args.sender:
        raise SystemExit("live-attribution needs --sender")
    if args.resend and (stream_cls is not LiveAttributionStream or args.every):
        raise SystemExit("--resend is for live-attribution without --every")
    extra_args = {
        OrderConversionStream: (batch_inputs, args.category),
        MatchStatsStream: (batch_inputs,),
        LiveAttributionStream: (args.sender, args.category),
    }
    job = stream_cls(
        Inputs(tables, batch_inputs.rules), store, *extra_args.get(stream_cls, ())
    )
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
        return
    job.drain()
    if args.close and stream_cls is PendingOrderStream:
        job.close()
    if args.resend:
        job.resend()
    job.result().show(args.rows, truncate=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a predefined query over a folder of Parquet tables."""
    result = all_queries()[args.name](spark, args.tables)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _option_specs() -> dict[str, dict]:
    parse_date = date.fromisoformat
    return {
        "--tables": dict(
            required=True, help="folder of the raw tables, or their namespace"
        ),
        "--rows": dict(type=int, default=50, help="rows of the summary to print"),
        "--store": dict(
            required=True, help="folder for everything that the job writes"
        ),
        "--format": dict(default="parquet", help="parquet, orc, json, csv or catalog"),
        "--lookback-days": dict(type=int, default=DEFAULT_RULES.lookback_days),
        "--date": dict(
            type=parse_date,
            default=datetime.now(UTC).date(),
            help="default: today (UTC)",
        ),
        "--days": dict(
            type=parse_date,
            nargs=2,
            metavar=("FIRST", "LAST"),
            help="default: all days",
        ),
        "--category": dict(
            default=LIVE_CATEGORY, help="category of the conversion events"
        ),
        "--sender": dict(
            type=_sender, help="a URL, or module:name of a Sender or a send function"
        ),
        "--web": dict(
            default="events",
            help="events, visits, logged-reports, a URL, or module:name of a ReportService",
        ),
        "--token": dict(
            type=token_source, help="env:NAME, file:PATH or module:function"
        ),
        "--skip-exhausted": dict(
            action="store_true", help="go on without unserved report pages"
        ),
        "--use-loaded": dict(
            action="store_true", help="read the tables that `load` has stored"
        ),
        "--use-identity": dict(
            action="store_true", help="read the identity table, not history"
        ),
        "--buckets": dict(
            type=int, help="use the identity table that has this many buckets"
        ),
        "--use-delivery-log": dict(
            action="store_true", help="also trust the delivery_log table"
        ),
        "--loaded-since": dict(
            type=parse_date, help="merge only the touches loaded from this day on"
        ),
        "--loaded-before": dict(
            type=parse_date, help="add only the new rows loaded before this day"
        ),
        "--every": dict(help="trigger interval, such as '5 minutes'"),
        "--batch-mib": dict(
            type=int, help="most input per table and micro-batch, in MiB"
        ),
        "--close": dict(
            action="store_true", help="the streams have ended: expire pending orders"
        ),
        "--resend": dict(
            action="store_true", help="send the live events that were refused again"
        ),
        "--output": dict(help="new folder to write the whole result to"),
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "tilltrace", description="Offline-conversion attribution."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    options = _option_specs()

    def add_command(
        name: str, handler: Callable, *flags: str, required_flag: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, use_loaded=False)
        for flag in ("--tables", *flags, "--rows"):
            subparser.add_argument(flag, **options[flag])
        if required_flag:
            subparser.add_argument(
                required_flag, required=True, **options[required_flag]
            )
        return subparser

    job_flags = ("--store", "--format", "--lookback-days")
    pull_flags = (*job_flags, "--date", "--token", "--skip-exhausted")
    daily_flags = (*pull_flags, "--web", "--use-loaded")
    date_range_flags = (*job_flags, "--days", "--category")
    add_command(
        "daily",
        _run_daily,
        *daily_flags,
        "--category",
        "--sender",
        "--use-identity",
        "--buckets",
    )
    add_command("rehearse", _run_test_send, *daily_flags, required_flag="--sender")
    add_command("pull", _run_pull, *pull_flags, required_flag="--web")
    add_command("audiences", _run_audiences, *job_flags, "--date", "--use-loaded")
    add_command("visits", _run_visits, *job_flags)
    erase_parser = add_command(
        "erase", _run_erase, "--format", required_flag="--output"
    )
    erase_parser.add_argument(
        "--phones", required=True, help="text files with one phone on each line"
    )
    add_command("backfill", _run_backfill, *date_range_flags, "--use-loaded")
    add_command(
        "resume",
        _run_resume,
        *date_range_flags,
        "--use-delivery-log",
        required_flag="--sender",
    )
    add_command("catch-up", _run_catch_up, *job_flags, "--category")
    add_command("load", _run_load, *job_flags, "--loaded-before")
    add_command("identity", _identity, *job_flags, "--loaded-since", "--buckets")
    stream_flags = ("--every", "--batch-mib", "--close")
    stream_parser = add_command(
        "stream",
        _run_stream,
        *job_flags,
        *stream_flags,
        "--category",
        "--sender",
        "--resend",
    )
    stream_parser.add_argument("name", choices=_STREAMS)
    query_parser = add_command("query", _run_query, "--output")
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tilltrace").setLevel(logging.INFO)
    args.run(build_session(), args)

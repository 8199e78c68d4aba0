"""Command line: run a batch job or a streaming job.

    python -m msgflow batch raw_parity_counts --data /exports/day1 --out /shared/out/counts
    python -m msgflow stream enrich --servers broker:9092 --source my-topic \\
        --sinks spark-topic,spark-topic-manual --checkpoint /shared/ck/enrich
    python -m msgflow stream relay --source-path /exports/raw --sink-path /shared/relayed \\
        --checkpoint /shared/ck/relay --marker /shared/stop-relay

A streaming job runs until SIGTERM/SIGINT, or until the marker path exists
when ``--marker`` is given; either way the query is stopped before the
session closes, and a query failure ends the command with an error.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from msgflow.plans import batch
from msgflow.session import build_session
from msgflow.sources import Topic
from msgflow.streaming import control, jobs

STREAM_JOBS = ["enrich", "derive", "count", "relay", "fan-out", "quarantine"]


def batch_jobs() -> dict:
    """Every job of ``msgflow.plans.batch`` that takes (spark, data folder)."""
    out = {}
    for name, fn in inspect.getmembers(batch, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != batch.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            out[name] = fn
    return out


def _topic(name: str | None, servers: str | None, path: str | None, fmt: str = "parquet") -> Topic:
    if servers:
        return Topic(name=name or "", servers=servers)
    if not path:
        raise SystemExit("give --servers with a topic name, or a folder path")
    return Topic(name=name or path.rstrip("/").rsplit("/", 1)[-1], path=path, fmt=fmt)


def _sink(args) -> Topic:
    """A topic named by --sinks, else the folder --sink-path, whatever the source."""
    return _topic(args.sinks, args.servers if args.sinks else None, args.sink_path)


def run_batch(args) -> None:
    jobs_by_name = batch_jobs()
    if args.job not in jobs_by_name:
        raise SystemExit(f"unknown batch job {args.job}; one of: {', '.join(sorted(jobs_by_name))}")
    spark = build_session(args.master)
    try:
        result = jobs_by_name[args.job](spark, args.data)
        result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.out)
    finally:
        spark.stop()


def start_stream(spark, args):
    source = _topic(args.source, args.servers, args.source_path, args.source_format)
    trigger = {"processingTime": args.trigger} if args.trigger else None
    if args.job == "enrich":
        names = (args.sinks or "").split(",") if args.sinks else []
        paths = (args.sink_path or "").split(",") if args.sink_path else []
        if not names and not paths:
            raise SystemExit("enrich needs --sinks or --sink-path")
        sinks = [_topic(n, args.servers, None) for n in names] + [_topic(None, None, p) for p in paths]
        return jobs.start_enrich(spark, source, sinks, args.checkpoint, trigger or jobs.ENRICH_TRIGGER, "earliest")
    trigger = trigger or jobs.CONTINUOUS_TRIGGER
    if args.job == "quarantine":
        if not args.folder:
            raise SystemExit("quarantine needs --folder")
        usable = _sink(args) if (args.sinks or args.sink_path) else None
        return jobs.start_quarantine(spark, source, args.folder, args.checkpoint, usable, trigger)
    sink = _sink(args)
    if args.job == "derive":
        return jobs.start_derive(spark, source, sink, args.checkpoint, trigger)
    if args.job == "count":
        return jobs.start_count(spark, source, sink, args.checkpoint, trigger)
    if args.job == "relay":
        return jobs.start_relay(spark, source, sink, args.checkpoint, trigger)
    folder = args.folder or args.sink_path
    return jobs.start_fan_out(spark, source, folder, sink, args.checkpoint, trigger)


def run_stream(args) -> None:
    spark = build_session(args.master)
    try:
        query = start_stream(spark, args)
        if args.marker:
            shared = "://" in args.marker and not args.marker.startswith("file:")
            check = control.spark_marker_exists(spark, args.marker) if shared else control.marker_exists(args.marker)
            control.wait_until(query, check)
        else:
            control.run_until_signal(query)
    finally:
        spark.stop()


def main(argv: list[str] | None = None) -> None:
    p = argparse.ArgumentParser(prog="msgflow", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = p.add_subparsers(dest="mode", required=True)
    b = sub.add_parser("batch", help="run a batch job over a data folder")
    b.add_argument("job")
    b.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    b.add_argument("--out", required=True, help="Parquet folder for the result")
    b.add_argument("--overwrite", action="store_true")
    b.add_argument("--master")
    s = sub.add_parser("stream", help="run a streaming job until stopped")
    s.add_argument("job", choices=STREAM_JOBS)
    s.add_argument("--servers", help="Kafka bootstrap servers")
    s.add_argument("--source", help="source topic name")
    s.add_argument("--source-path", help="source folder of record files")
    s.add_argument("--source-format", choices=["parquet", "text"], default="parquet", help="record files, or one payload per line")
    s.add_argument("--sinks", help="output topic name(s), comma-separated for enrich")
    s.add_argument("--sink-path", help="output folder(s), comma-separated for enrich")
    s.add_argument("--folder", help="Parquet folder of the fan-out, or the quarantine folder")
    s.add_argument("--checkpoint", required=True)
    s.add_argument("--trigger", help="processing-time interval, e.g. '10 seconds'")
    s.add_argument("--marker", help="stop once this path exists")
    s.add_argument("--master")
    args = p.parse_args(argv)
    if args.mode == "batch":
        run_batch(args)
    else:
        run_stream(args)


if __name__ == "__main__":
    main(sys.argv[1:])

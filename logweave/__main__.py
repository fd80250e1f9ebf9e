"""Command line: run any query as a standalone Spark job, or start a live stream runner.

    python -m logweave list
    python -m logweave ingest visits --input /data/raw --output /data/parsed
    python -m logweave run top_visitors --input /data/raw [--output /data/out/top_visitors] [--show 20]
    python -m logweave run top_visitors --text visit_log=/exports/*.csv
    python -m logweave run event_type_counts --event-log /spark-events/
    python -m logweave run running_task_count --kafka-servers host:9092 --topic spark-listener-events
    python -m logweave stream stream_event_type_counts --folder /shared/streams/events \\
        (--kafka-servers host:9092 --topic spark-listener-events | --files /landing/messages
         | --log-files /spark-events)

`--input` is a folder holding the raw tables as Parquet (visit_log,
title_lines, link_lines, listener_messages); `--text` reads text files instead,
several paths separated by commas; listener queries can also read
Spark event-log files or a whole Kafka topic. Results are written as Parquet
to `--output`, or shown. Stream runners keep their checkpoint, snapshots and
history under `--folder`, which must be on storage every executor can reach.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from functools import partial

from logweave import jobs
from logweave.session import build_session, run_folder
from logweave.plans import archive, links, listener, model, visits
from logweave.sources.tables import read_table, table_path
from logweave.sources.text import read_link_lines, read_numbered_lines, read_visit_lines
from logweave.sources.messages import read_event_log_files, read_event_logs, read_kafka_messages
from logweave.streaming import listener as live
from logweave.streaming import visits as live_visits
from logweave.streaming.sources import read_line_files, read_log_text_files, read_message_files

STREAMS = {
    "stream_application_count": live.stream_application_count,
    "stream_event_type_counts": live.stream_event_type_counts,
    "stream_running_task_count": live.stream_running_task_count,
    "stream_average_task_duration": live.stream_average_task_duration,
    "stream_tasks_longer_than_average": live.stream_tasks_longer_than_average,
    "stream_task_end_counts_per_minute": live.stream_task_end_counts_per_minute,
    "stream_task_time_per_user": live.stream_task_time_per_user,
    "stream_overdue_tasks": live.stream_overdue_tasks,
    "stream_message_counts_per_application": live.stream_message_counts_per_application,
    "stream_task_end_history": live.stream_task_end_history,
    "stream_ingest_listener_events": live.stream_ingest_listener_events,
    "stream_top_visitees": live_visits.stream_top_visitees,
}


def _ingest_visits(spark, folder: str, out: str) -> None:
    visits.write_visits(read_table(spark, folder, "visit_log"), f"{out}/visits", f"{out}/visit_quarantine")


def _ingest_pages(spark, folder: str, out: str) -> None:
    links.write_pages(read_table(spark, folder, "title_lines"), f"{out}/pages")


def _ingest_links(spark, folder: str, out: str) -> None:
    links.write_links(read_table(spark, folder, "link_lines"), f"{out}/links", f"{out}/link_quarantine")


def _ingest_events(spark, folder: str, out: str) -> None:
    listener.write_listener_events(read_table(spark, folder, "listener_messages"), f"{out}/events",
                                   f"{out}/message_quarantine")


def _ingest_event_logs(spark, folder: str, out: str) -> None:
    listener.write_event_logs(read_event_logs(spark, folder), f"{out}/events", f"{out}/line_quarantine")


def _ingest_visit_archive(spark, folder: str, out: str) -> None:
    archive.take_in_releases(read_table(spark, folder, "visit_log"), out)


INGEST = {"visits": _ingest_visits, "visit-archive": _ingest_visit_archive, "pages": _ingest_pages,
          "links": _ingest_links, "events": _ingest_events, "event-logs": _ingest_event_logs}


def message_query(name: str):
    """The plan behind a listener query, as a function of the messages."""
    if name == "ingest_listener_events":
        return listener.listener_events
    return getattr(listener, name, None) or getattr(model, name)


TEXT_TABLES = {
    "visit_log": read_visit_lines,
    "title_lines": partial(read_numbered_lines, text_column="title", full_path=True),
    "link_lines": read_link_lines,
}


def tables_from_text(spark, files: dict[str, str]) -> str:
    """Write the text files of each table as that raw table in a new folder, and return the folder."""
    folder = run_folder(spark, "raw")
    for name, paths in files.items():
        TEXT_TABLES[name](spark, paths.split(",")).write.parquet(table_path(folder, name))
    return folder


def batch_queries() -> dict:
    return {name: fn for name, fn in inspect.getmembers(jobs, inspect.isfunction)
            if not name.startswith("_") and fn.__module__ == jobs.__name__}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="logweave")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run a batch query")
    run.add_argument("query")
    source = run.add_mutually_exclusive_group(required=True)
    source.add_argument("--input", help="folder with the raw tables as Parquet")
    source.add_argument("--event-log", help="Spark event-log files (listener queries)")
    source.add_argument("--kafka-servers", help="read the whole topic once (listener queries)")
    source.add_argument("--text", action="append", metavar="TABLE=PATHS",
                        help="text files of visit_log, title_lines or link_lines; repeat for each table")
    run.add_argument("--topic", help="topic for --kafka-servers")
    run.add_argument("--output", help="write the result here as Parquet")
    run.add_argument("--show", type=int, default=20, help="rows to show when no output is given")
    ingest = sub.add_parser("ingest", help="write a parsed table and its quarantine")
    ingest.add_argument("table", choices=sorted(INGEST))
    ingest.add_argument("--input", required=True,
                        help="folder with the raw tables as Parquet, or of stored event logs")
    ingest.add_argument("--output", required=True, help="folder for the parsed table and its quarantine")
    stream = sub.add_parser("stream", help="start a live stream runner")
    stream.add_argument("query")
    stream.add_argument("--folder", required=True, help="shared folder for checkpoint, snapshots and history")
    stream.add_argument("--kafka-servers")
    stream.add_argument("--topic")
    stream.add_argument("--starting-offsets", default="earliest", help="where a new stream starts in the topic")
    stream.add_argument("--files", help="folder where message (or visit-log) Parquet files arrive")
    stream.add_argument("--log-files", help="folder where Spark event-log text files arrive")
    stream.add_argument("--trigger-seconds", type=int, default=10)
    stream.add_argument("--state-partitions", type=int,
                        help="state-store partitions, fixed at the stream's first start")
    stream.add_argument("--keep-snapshots", type=int,
                        help="snapshots of this run to keep, at least 2 (queries that publish snapshots)")
    stream.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    for p in (run, ingest, stream):
        p.add_argument("--master", help="Spark master, e.g. local[8]; default from spark-submit")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name in sorted(batch_queries()):
            print(name)
        for name in sorted(STREAMS):
            print(name)
        return 0

    spark = build_session(f"logweave {getattr(args, 'query', None) or args.table}", master=args.master)
    if args.command == "ingest":
        INGEST[args.table](spark, args.input, args.output.rstrip("/"))
        return 0

    if args.command == "run":
        if args.input or args.text:
            folder = args.input or tables_from_text(spark, dict(t.split("=", 1) for t in args.text))
            result = batch_queries()[args.query](spark, folder)
        else:
            if args.event_log:
                messages = read_event_log_files(spark, args.event_log)
            else:
                messages = read_kafka_messages(spark, args.kafka_servers, args.topic, "earliest", stream=False)
            result = message_query(args.query)(messages)
        if args.output:
            result.write.mode("overwrite").parquet(args.output)
        else:
            result.show(args.show, truncate=False)
        return 0

    runner = STREAMS[args.query]
    if args.kafka_servers:
        source = read_kafka_messages(spark, args.kafka_servers, args.topic, args.starting_offsets)
    elif args.log_files:
        source = read_log_text_files(spark, args.log_files)
    elif args.query == "stream_top_visitees":
        source = read_line_files(spark, args.files)
    else:
        source = read_message_files(spark, args.files)
    trigger = {"availableNow": True} if args.available_now else {"processingTime": f"{args.trigger_seconds} seconds"}
    options = {"state_partitions": args.state_partitions} if args.state_partitions else {}
    if args.keep_snapshots:
        options["keep"] = args.keep_snapshots
    started = runner(source, args.folder, trigger=trigger, **options)
    query = getattr(started, "query", started)
    query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Run one job from the command line and store its result, or keep a stream running.

    python -m adlogkit list
    python -m adlogkit run funnel_by_region --data /warehouse/adlogs --out /reports/funnel
    python -m adlogkit stream top --servers broker:9092 --topics searches --day today \\
        --out /reports/top --checkpoint /state/top --every "5 seconds"

Jobs are the ``*_job`` functions of the plan, source and streaming modules;
the result is written as Parquet (or shown with ``--show N``).
"""

from __future__ import annotations

import argparse
import importlib
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adlogkit.session import use_utc
from adlogkit.streaming import searches

JOB_MODULES = [
    "adlogkit.plans.funnel",
    "adlogkit.plans.apps",
    "adlogkit.plans.adlog_reports",
    "adlogkit.plans.clicks",
    "adlogkit.plans.web",
    "adlogkit.plans.towers",
    "adlogkit.plans.words",
    "adlogkit.plans.tags",
    "adlogkit.plans.profiles",
    "adlogkit.plans.habits",
    "adlogkit.plans.audience",
    "adlogkit.plans.geo",
    "adlogkit.plans.dimensions",
    "adlogkit.plans.user_functions",
    "adlogkit.sources.adlog",
    "adlogkit.streaming.searches",
]


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    jobs = {}
    for name in JOB_MODULES:
        mod = importlib.import_module(name)
        for attr in dir(mod):
            if attr.endswith("_job") and not attr.startswith("_"):
                jobs[attr[: -len("_job")]] = getattr(mod, attr)
    return jobs


def start_stream(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Start the named stream over Kafka topics, or over a folder in which topic files arrive."""
    use_utc(spark)
    if args.servers:
        records = searches.kafka_stream(spark, args.servers, args.topics, args.starting, args.per_batch)
    else:
        records = searches.stored_topic_stream(spark, args.folder, files_per_batch=args.per_batch)
    if args.stream == "parsed":
        return searches.write_parsed(records, args.out, args.checkpoint, args.every)
    if args.stream == "counts":
        return searches.write_running_counts(records, args.out, args.checkpoint, args.lateness, args.every)
    if args.stream == "top":
        return searches.write_top_searches(records, args.out, args.checkpoint, args.k, args.day, args.every)
    messages = searches.clean_messages(records, args.to_topic)
    return searches.publish_stream(messages, args.checkpoint, args.out, None if args.out else args.servers, args.every)


def _add_stream_command(sub) -> None:
    stream = sub.add_parser("stream", help="keep a search stream running, or work off what has arrived")
    stream.add_argument("stream", choices=["parsed", "counts", "top", "publish"])
    source = stream.add_mutually_exclusive_group(required=True)
    source.add_argument("--servers", help="Kafka servers to read from")
    source.add_argument("--folder", help="folder in which topic files arrive")
    stream.add_argument("--topics", help="topics to read, separated by commas")
    stream.add_argument("--starting", default="earliest", help="earliest, latest, or offsets as JSON")
    stream.add_argument("--per-batch", type=int, help="most records (Kafka) or files (folder) of a batch")
    stream.add_argument("--out", help="folder to write to; 'publish' without it writes to Kafka")
    stream.add_argument("--checkpoint", required=True, help="folder of the stream's progress and state")
    stream.add_argument("--every", help="start a batch at this interval and keep running, such as '5 seconds'")
    stream.add_argument("--day", help="report on this day only, as yyyymmdd, or on today")
    stream.add_argument("--k", type=int, default=10, help="searches reported")
    stream.add_argument("--lateness", help="close a day this long after its end, such as '2 days'")
    stream.add_argument("--to-topic", default=searches.CLEAN_TOPIC, help="topic to publish to")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="adlogkit")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder of <table>.parquet inputs")
    run.add_argument("--out", help="folder to write the result to as Parquet")
    run.add_argument("--mode", default="errorifexists", help="save mode for --out")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    _add_stream_command(sub)
    args = parser.parse_args(argv)

    if args.command == "stream":
        if args.servers and not args.topics:
            parser.error("--servers needs --topics")
        if not args.out and (args.stream != "publish" or not args.servers):
            parser.error("--out is needed unless publishing to Kafka")
        start_stream(SparkSession.builder.appName(f"adlogkit-{args.stream}").getOrCreate(), args).awaitTermination()
        return 0
    jobs = available_jobs()
    if args.command == "list":
        for name in sorted(jobs):
            doc = (jobs[name].__doc__ or "").strip().splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job}; see 'list'")
    spark = SparkSession.builder.appName(f"adlogkit-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.data)
    if args.out:
        result.write.mode(args.mode).parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())

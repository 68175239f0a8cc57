"""Command line for the batch and streaming jobs.

Each subcommand takes its input locations and destinations as arguments and runs one job.
Inputs are Parquet tables in the landing layout (see the README), or the landed CSV and text files
themselves.
"""

from __future__ import annotations

import argparse
import datetime as dt
import os
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedwright.session import size_for_input
from feedwright.sources import files


def _as_of(text: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(text) if text else None


def _stopwords(spark: SparkSession, args):
    if args.text:
        return files.scan_stopwords(spark, args.stopwords)
    return spark.read.parquet(args.stopwords).select(F.col("value").alias("stopword"))


def _plan_rows(spark: SparkSession, args):
    return files.scan_plan_csv(spark, args.rows) if args.text else spark.read.parquet(args.rows)


def _feeds(args) -> dict[int, list[str]]:
    return {feed: paths for feed, paths in ((1, args.feed1), (2, args.feed2)) if paths}


def _jdbc_properties(args) -> dict[str, str]:
    props = {
        "user": os.environ.get("FEEDWRIGHT_JDBC_USER", ""),
        "password": os.environ.get("FEEDWRIGHT_JDBC_PASSWORD", ""),
    }
    return props | ({"driver": args.jdbc_driver} if args.jdbc_driver else {})


def cmd_cleanse(spark: SparkSession, args) -> None:
    from feedwright.plans.cleansing import CleanseOutputs, cleanse_and_merge

    outputs = CleanseOutputs.under(args.out)
    if args.lines:
        lines, header = spark.read.parquet(args.lines), None
    else:
        feeds = _feeds(args)
        lines, header = files.scan_plan_lines(spark, feeds), files.first_lines(spark, sum(feeds.values(), []))
    result = cleanse_and_merge(spark, lines, outputs, header)
    result.records.write.mode("errorifexists").parquet(outputs.records)
    result.audit.show(truncate=False)
    result.reconciliation.show(truncate=False)
    result.duplicates.show(truncate=False)
    result.close()


def cmd_curate(spark: SparkSession, args) -> None:
    from feedwright.plans.curation import CurationOutputs, curate_plans

    outputs = CurationOutputs(args.json, args.csv, args.prepared_table, args.curated_table)
    result = curate_plans(spark, _plan_rows(spark, args), outputs, _as_of(args.as_of))
    print(f"complete rows: {result.complete_rows}")


def cmd_load(spark: SparkSession, args) -> None:
    from feedwright.plans.loading import load_new_files

    print(f"rows added: {load_new_files(_plan_rows(spark, args), args.table, _as_of(args.as_of))}")


def cmd_drift(spark: SparkSession, args) -> None:
    from feedwright.plans.drift import judge_files

    judge_files(_plan_rows(spark, args), args.summaries, args.threshold).where("changed").show(1000, truncate=False)


def cmd_report(spark: SparkSession, args) -> None:
    from feedwright.plans.reporting import ReportOutputs, plan_report

    outputs = ReportOutputs(args.parquet, args.jdbc_url, args.jdbc_table, _jdbc_properties(args))
    result = plan_report(
        spark,
        _plan_rows(spark, args),
        files.scan_lines(spark, args.roster) if args.text else spark.read.parquet(args.roster),
        outputs,
        _as_of(args.as_of),
        args.fallback,
    )
    result.report.orderBy("protocol", "seqno").show(30, truncate=False)


def cmd_landed_report(spark: SparkSession, args) -> None:
    from feedwright.plans.landed import LandedOutputs, landed_plan_report

    outputs = LandedOutputs(
        args.out,
        args.prepared_table,
        args.curated_table,
        args.jdbc_url,
        args.jdbc_table,
        _jdbc_properties(args),
        args.compression,
    )
    result = landed_plan_report(spark, _feeds(args), args.roster, outputs, _as_of(args.as_of), args.fallback)
    result.audit.show(truncate=False)
    result.report.orderBy("protocol", "seqno").show(30, truncate=False)


def cmd_chat(spark: SparkSession, args) -> None:
    from feedwright.plans.chat_keywords import ChatOutputs, chat_keywords_batch

    outputs = ChatOutputs(args.token_table, args.counts, args.rejects)
    records = files.scan_lines(spark, args.records) if args.text else spark.read.parquet(args.records)
    result = chat_keywords_batch(
        spark, records, _stopwords(spark, args), outputs, dedupe_positions=not args.text
    )
    result.counts.orderBy(F.desc("occurance")).show(30, truncate=False)


def cmd_chat_stream(spark: SparkSession, args) -> None:
    from feedwright.sources.streams import stream_files, stream_kafka, stream_socket
    from feedwright.streaming.chat_stream import StreamOutputs, start_keyword_stream

    if args.kafka_servers:
        source = stream_kafka(spark, args.kafka_servers, args.topic, args.starting_offsets)
    elif args.socket:
        host, port = args.socket.rsplit(":", 1)
        source = stream_socket(spark, host, int(port))
    else:
        source = stream_files(spark, args.directory)
    outputs = StreamOutputs(
        args.token_table, args.counts, args.rejects, args.checkpoint, args.hourly, args.totals, args.board
    )
    query = start_keyword_stream(spark, source, lambda: _stopwords(spark, args), outputs, _trigger(args))
    query.awaitTermination()


def _trigger(args) -> dict:
    return {"availableNow": True} if args.once else {"processingTime": f"{args.interval} seconds"}


def cmd_conversations(spark: SparkSession, args) -> None:
    from feedwright.sources.streams import stream_kafka, stream_table
    from feedwright.streaming.conversations import start_conversation_stream

    if args.kafka_servers:
        source = stream_kafka(spark, args.kafka_servers, args.topic, args.starting_offsets)
    else:
        source = stream_table(spark, args.records)
    gap = dt.timedelta(minutes=args.gap)
    start_conversation_stream(source, args.out, args.checkpoint, gap, _trigger(args)).awaitTermination()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="feedwright", description=__doc__)
    sub = p.add_subparsers(dest="command", required=True)

    c = sub.add_parser("cleanse", help="cleanse, merge, deduplicate and split raw plan lines")
    source = c.add_mutually_exclusive_group(required=True)
    source.add_argument("--lines", help="Parquet table of raw plan lines")
    source.add_argument("--feed1", nargs="+", help="text files or folders of the first feed")
    c.add_argument("--feed2", nargs="+", help="text files or folders of the second feed, with --feed1")
    c.add_argument("--out", required=True, help="folder for all outputs; must not exist")
    c.set_defaults(run=cmd_cleanse)

    c = sub.add_parser("curate", help="type, complete, scrub and export CSV-read plan rows")
    c.add_argument("--rows", required=True)
    c.add_argument("--json", required=True)
    c.add_argument("--csv", required=True)
    c.add_argument("--prepared-table", required=True)
    c.add_argument("--curated-table", required=True)
    c.add_argument("--as-of", help="load stamp, ISO 8601; default now")
    c.set_defaults(run=cmd_curate)

    c = sub.add_parser("load", help="add the plan rows of files not loaded before to a catalog table")
    c.add_argument("--rows", required=True)
    c.add_argument("--table", required=True)
    c.add_argument("--as-of", help="load stamp, ISO 8601; default now")
    c.set_defaults(run=cmd_load)

    c = sub.add_parser("drift", help="list landed plan files whose contents have shifted")
    c.add_argument("--rows", required=True)
    c.add_argument("--summaries", required=True, help="folder that keeps a summary of each file")
    c.add_argument("--threshold", type=float, default=0.2)
    c.set_defaults(run=cmd_drift)

    c = sub.add_parser("report", help="enrich plans and publish the ranked report")
    c.add_argument("--rows", required=True)
    c.add_argument("--roster", required=True)
    c.add_argument("--parquet", required=True)
    c.set_defaults(run=cmd_report)

    c = sub.add_parser("landed-report", help="run the whole plan chain from landed text files to the report")
    c.add_argument("--feed1", nargs="+", required=True, help="plan text files or folders of the first feed")
    c.add_argument("--feed2", nargs="+", help="plan text files or folders of the second feed")
    c.add_argument("--roster", nargs="+", required=True, help="text files of customers and states")
    c.add_argument("--out", required=True, help="folder for all files written; must not exist")
    c.add_argument("--prepared-table", required=True)
    c.add_argument("--curated-table", required=True)
    c.add_argument("--compression", default="gzip", choices=["gzip", "bzip2", "none"], help="of the text files written")
    c.set_defaults(run=cmd_landed_report)

    for name in ("report", "landed-report"):
        c = sub.choices[name]
        c.add_argument("--jdbc-url")
        c.add_argument("--jdbc-table")
        c.add_argument("--jdbc-driver")
        c.add_argument("--fallback", default="noprotocol")
        c.add_argument("--as-of", help="load stamp, ISO 8601; default now")

    c = sub.add_parser("chat", help="keyword counts over stored chat records")
    c.add_argument("--records", required=True)
    c.add_argument("--stopwords", required=True)
    c.add_argument("--token-table", required=True)
    c.add_argument("--counts", required=True)
    c.add_argument("--rejects", required=True)
    c.set_defaults(run=cmd_chat)

    c = sub.add_parser("chat-stream", help="micro-batch keyword counts from Kafka or a folder")
    c.add_argument("--kafka-servers")
    c.add_argument("--topic", default="support-chat")
    c.add_argument("--starting-offsets", default="latest")
    c.add_argument("--directory", help="watched folder of chat text files")
    c.add_argument("--socket", help="host:port of a server sending chat lines")
    c.add_argument("--stopwords", required=True)
    c.add_argument("--token-table", required=True)
    c.add_argument("--counts", required=True)
    c.add_argument("--rejects", required=True)
    c.add_argument("--checkpoint", required=True)
    c.add_argument("--hourly", help="folder for keyword counts per hour of record time")
    c.add_argument("--totals", help="folder for running totals over all batches")
    c.add_argument("--board", help="folder for totals with customers and times of use, for timed records")
    c.add_argument("--interval", type=int, default=50)
    c.add_argument("--once", action="store_true", help="process what is available, then stop")
    c.set_defaults(run=cmd_chat_stream)

    c = sub.add_parser("conversations", help="follow support conversations live")
    source = c.add_mutually_exclusive_group(required=True)
    source.add_argument("--kafka-servers")
    source.add_argument("--records", help="folder where Parquet files of chat records arrive")
    c.add_argument("--topic", default="support-chat")
    c.add_argument("--starting-offsets", default="earliest")
    c.add_argument("--out", required=True, help="folder for messages, conversations and closings")
    c.add_argument("--checkpoint", required=True)
    c.add_argument("--gap", type=int, default=30, help="minutes of silence that end a conversation")
    c.add_argument("--interval", type=int, default=50)
    c.add_argument("--once", action="store_true", help="process what is available, then stop")
    c.set_defaults(run=cmd_conversations)

    for name in ("curate", "load", "drift", "report", "chat", "chat-stream"):
        sub.choices[name].add_argument(
            "--text", action="store_true", help="input paths hold landed CSV and text files, not Parquet"
        )
    return p


INPUT_ARGUMENTS = ("lines", "feed1", "feed2", "rows", "roster", "records", "stopwords", "directory")


def main(argv: list[str] | None = None) -> None:
    args = parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"feedwright-{args.command}").getOrCreate()
    given = [getattr(args, a) for a in INPUT_ARGUMENTS if getattr(args, a, None)]
    inputs = [path for paths in given for path in (paths if isinstance(paths, list) else [paths])]
    size_for_input(spark, inputs)
    args.run(spark, args)


if __name__ == "__main__":
    main(sys.argv[1:])

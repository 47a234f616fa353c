"""Command line: run a query over a folder of tables, or start a continuous stream on Kafka.

    python -m clickwire list
    python -m clickwire run top_agents --tables /data/tables --set k=50 --show 50
    python -m clickwire run request_csv_export --tables /data/tables --out /exports/requests.csv
    python -m clickwire stream running_ranking --bootstrap-servers broker:9092 --topic requests \\
        --format avro --out /shared/jobs/ranking --console
    python -m clickwire stream publisher --bootstrap-servers broker:9092 --topic requests \\
        --tables /data/tables --out /shared/jobs/publisher --trigger-seconds 5
"""

from __future__ import annotations

import argparse
import ast
import inspect
import logging

from clickwire.catalog import QUERIES
from clickwire.config import recommended_builder

STREAMS = ("running_ranking", "arrival_batches", "decode_quarantine", "request_table", "agent_dimension", "throughput",
           "publisher")


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def _run(args) -> None:
    fn = QUERIES[args.query]
    params = dict(kv.split("=", 1) for kv in args.set)
    params = {k: _value(v) for k, v in params.items()}
    if args.out and "out" in inspect.signature(fn).parameters:
        params["out"] = args.out
    spark = recommended_builder(args.master).getOrCreate()
    df = fn(spark, args.tables, **params)
    if args.write:
        df.write.mode("errorifexists").parquet(args.write)
    else:
        df.show(n=args.show, truncate=False)


def _stream(args) -> None:
    from clickwire.sources.topics import stream_kafka
    from clickwire.streaming import jobs

    spark = recommended_builder(args.master).getOrCreate()
    if args.job == "publisher":
        from clickwire.plans.generators import start_request_publisher

        if not args.tables:
            raise SystemExit("publisher needs --tables (its agents come from the request table)")
        q = start_request_publisher(spark, args.tables, f"{args.out}/topic", f"{args.out}/checkpoint", f"{args.out}/meter",
                                    rows_per_batch=args.max_offsets_per_trigger or 1000,
                                    kafka=(args.bootstrap_servers, args.topic),
                                    trigger={"processingTime": f"{args.trigger_seconds} seconds"})
        q.awaitTermination()
        return
    source = stream_kafka(spark, args.bootstrap_servers, args.topic, "earliest", args.max_offsets_per_trigger,
                          args.min_partitions)
    trigger = {"processingTime": f"{args.trigger_seconds} seconds"}
    sink, ckpt = f"{args.out}/sink", f"{args.out}/checkpoint"
    if args.job == "running_ranking":
        decoded = jobs.decode(source, args.format, args.bad_payloads)
        q = jobs.start_running_ranking(decoded, sink, ckpt, key="browser" if args.by_browser else "user_agent",
                                       by_browser=args.by_browser, console=args.console, trigger=trigger)
    elif args.job == "arrival_batches":
        decoded = jobs.decode(source, args.format, args.bad_payloads)
        q = jobs.start_arrival_batch_counts(decoded, sink, ckpt, by_browser=args.by_browser, trigger=trigger)
    elif args.job == "decode_quarantine":
        q = jobs.start_decode_quarantine(source, args.format, sink, ckpt, trigger=trigger)
    elif args.job == "request_table":
        q = jobs.start_request_table_upsert(source, f"{args.out}/table", f"{args.out}/quarantine", ckpt, trigger=trigger)
    elif args.job == "agent_dimension":
        q = jobs.start_agent_dimension(source, sink, ckpt, trigger=trigger)
    else:
        q = jobs.start_throughput_meter(source, sink, ckpt, trigger=trigger)
    q.awaitTermination()


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="clickwire", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the queries")
    run = sub.add_parser("run", help="run one query over a folder of Parquet tables")
    run.add_argument("query", choices=sorted(QUERIES))
    run.add_argument("--tables", required=True, help="folder holding requests, json_messages, avro_messages, export_files")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="query parameter")
    run.add_argument("--out", help="folder for what the job writes (exports, topics, sinks, checkpoints)")
    run.add_argument("--write", help="write the result as Parquet here instead of showing it")
    run.add_argument("--show", type=int, default=20)
    stream = sub.add_parser("stream", help="start a continuous job on a Kafka topic")
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("--bootstrap-servers", required=True)
    stream.add_argument("--topic", required=True)
    stream.add_argument("--format", choices=("json", "avro"), default="json")
    stream.add_argument("--bad-payloads", choices=("fail", "skip"), default="fail")
    stream.add_argument("--by-browser", action="store_true")
    stream.add_argument("--console", action="store_true")
    stream.add_argument("--trigger-seconds", type=int, default=300)
    stream.add_argument("--max-offsets-per-trigger", type=int, default=None)
    stream.add_argument("--min-partitions", type=int, default=None,
                        help="split offset ranges over at least this many tasks (spreads decoding)")
    stream.add_argument("--out", required=True, help="shared folder for the sink and checkpoint")
    stream.add_argument("--tables", help="folder of Parquet tables (the publisher draws agents from requests)")
    args = parser.parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    if args.command == "list":
        for name in sorted(QUERIES):
            doc = (inspect.getdoc(QUERIES[name]) or "").splitlines()
            print(f"{name}: {doc[0] if doc else ''}")
    elif args.command == "run":
        _run(args)
    else:
        _stream(args)


if __name__ == "__main__":
    main()

"""Run a salestream job from the command line.

    python -m salestream <job> <tables folder> [<output folder>]

Jobs: ledger (whole ledger job over the camelCase log), incremental (apply the
log to the stored ledger and totals), running (gross totals over the
snake_case log), search-export (documents for a search index), and the
continuous forms ledger-stream and running-stream, which process everything
available and stop; run them again with the same output folder to resume.
With ``--kafka`` and ``--topic``, ledger-stream follows a topic until it is stopped.
"""

from __future__ import annotations

import argparse

from salestream.plans import export, jobs, running
from salestream.session import build_session
from salestream.sources.messages import read_kafka_log
from salestream.streaming import jobs as streams
from salestream.streaming.ledger_stream import start_ledger_stream

JOBS = {
    "ledger": jobs.ledger_batch_job,
    "incremental": jobs.ledger_incremental_job,
    "running": running.running_batch_job,
    "search-export": export.search_export_job,
    "ledger-stream": streams.ledger_stream_job,
    "running-stream": streams.running_stream_job,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="salestream", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("tables", help="folder holding <name>.parquet tables")
    parser.add_argument("output", nargs="?", help="output folder (default: a new folder under spark.checkpoint.dir)")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--kafka", help="Kafka servers to read messages from, instead of the tables")
    parser.add_argument("--topic", help="the topic to follow")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.kafka:
        if args.job != "ledger-stream" or not (args.topic and args.output):
            parser.error("--kafka needs the job ledger-stream, a --topic and an output folder")
        log = read_kafka_log(spark, args.kafka, args.topic)
        start_ledger_stream(log, args.output, f"{args.output}/checkpoint", trigger={"processingTime": "1 minute"}).awaitTermination()
        return
    result = JOBS[args.job](spark, args.tables, args.output)
    print(f"{args.job}: {result.count()} result rows")


if __name__ == "__main__":
    main()

"""Run the sentiment service: ``python -m postpulse.streaming --mode kafka|lines ...``.

One entry point for both paths; ``--mode`` picks the Kafka message stream
(the default) or the line stream. The lexicon is read from a Parquet table and
size-checked; the store and the per-query checkpoints go to shared folders.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from postpulse.functions.scoring import load_lexicon
from postpulse.streaming.jobs import run_service


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m postpulse.streaming")
    parser.add_argument("--mode", choices=("kafka", "lines"), default="kafka")
    parser.add_argument("--lexicon", required=True, help="Parquet table: word, polarity, subjectivity, intensity")
    parser.add_argument("--store", required=True, help="folder of the scored Parquet store")
    parser.add_argument("--checkpoints", required=True, help="folder holding one checkpoint per query")
    parser.add_argument("--bootstrap-servers", default="localhost:9092")
    parser.add_argument("--topic", default="posts-live")
    parser.add_argument("--lines", default=None, help="folder of newline-delimited JSON files (line mode)")
    parser.add_argument("--host", default="localhost")
    parser.add_argument("--port", type=int, default=9999)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("postpulse-service").getOrCreate()
    lexicon = load_lexicon(spark.read.parquet(args.lexicon), allow_join=False)
    run_service(
        spark,
        args.mode,
        lexicon,
        store=args.store,
        checkpoints=args.checkpoints,
        bootstrap_servers=args.bootstrap_servers,
        topic=args.topic,
        lines_path=args.lines,
        host=args.host,
        port=args.port,
    )


if __name__ == "__main__":
    main()

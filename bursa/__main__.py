"""Command-line entry points: ``python -m bursa <job> [options]``.

Every job takes its inputs, date pattern and output folder as arguments. Outputs, stream
checkpoints and keyed tables live under ``--work-dir`` (default: a fresh folder under the
session's ``spark.checkpoint.dir``), so rerunning with the same ``--work-dir`` resumes.

    python -m bursa ingest  --topic T --collection C --pattern 2023-06-2
    python -m bursa ingest  --broker host:9092 --registry R --collection C --starting-offsets latest --continuous
    python -m bursa monitor --topic T --pattern 2024-01 --sink console --continuous
    python -m bursa preview --collection P
    python -m bursa join    --stock-topic T --company-topic K --day 2024-01-11
    python -m bursa model   --collection C --pattern 2023-06 --reg 0.3 --elastic-net 0.8
    python -m bursa archive --topic T
    python -m bursa decode  --values V --registry R --topic-name market.stock_bars
"""

from __future__ import annotations

import argparse
import sys

from bursa.session import build_session, new_job_folder
from bursa.streaming.runner import STATE_PARTITIONS


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m bursa", description=__doc__.split("\n")[0])
    p.add_argument("--master", default=None, help="Spark master (default: from spark-submit)")
    p.add_argument("--work-dir", default=None, help="folder for outputs, checkpoints and keyed tables")
    p.add_argument("--rows", type=int, default=20, help="rows to print")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("ingest", help="upsert topic bars matching a date pattern into the keyed collection")
    source = s.add_mutually_exclusive_group(required=True)
    source.add_argument("--topic", help="folder of decoded topic records")
    source.add_argument("--broker", help="host:port of a broker with registry-framed values; needs --registry")
    s.add_argument("--topic-name", default="market.stock_bars", help="topic to read from the broker")
    s.add_argument("--registry", help="schema registry table")
    s.add_argument("--starting-offsets", default="earliest", choices=["earliest", "latest"])
    s.add_argument("--collection", required=True, help="keyed collection to update; plain Parquet files are copied first")
    s.add_argument("--pattern", default="2023-06-2")
    s.add_argument("--continuous", action="store_true", help="keep running instead of draining once")

    s = sub.add_parser("monitor", help="stream closing prices of bars matching a date pattern")
    s.add_argument("--topic", required=True)
    s.add_argument("--pattern", default="2024-01")
    s.add_argument("--sink", default="parquet", choices=["parquet", "console"])
    s.add_argument("--continuous", action="store_true", help="keep running instead of draining once")

    s = sub.add_parser("preview", help="show a small sample of a collection")
    s.add_argument("--collection", required=True)

    s = sub.add_parser("join", help="join stock records of one day with company records by ticker")
    s.add_argument("--stock-topic", required=True)
    s.add_argument("--company-topic", required=True)
    s.add_argument("--day", default="2024-01-11")
    s.add_argument("--salt-buckets", type=int, default=16)
    s.add_argument("--company-snapshot", action="store_true", help="join against a static company snapshot")
    s.add_argument("--state-partitions", type=int, default=STATE_PARTITIONS, help="kept for the life of the join")
    s.add_argument("--continuous", action="store_true", help="keep running instead of draining once")

    s = sub.add_parser("model", help="fit the close-price model on the collection and score its bars")
    s.add_argument("--collection", required=True)
    s.add_argument("--pattern", default="2023-06")
    s.add_argument("--reg", type=float, default=0.3)
    s.add_argument("--elastic-net", type=float, default=0.8)

    s = sub.add_parser("archive", help="land the stock topic in an exactly-once Parquet folder")
    s.add_argument("--topic", required=True)

    s = sub.add_parser("decode", help="decode registry-framed values of one topic; quarantine bad ones")
    s.add_argument("--values", required=True)
    s.add_argument("--registry", required=True)
    s.add_argument("--topic-name", default="market.stock_bars")
    return p


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "ingest" and args.broker and not args.registry:
        parser.error("--broker needs --registry")
    spark = build_session(app_name=f"bursa-{args.job}", master=args.master)
    work = args.work_dir or new_job_folder(spark, args.job)

    if args.job == "ingest":
        from bursa.plans.ingest import bar_upserts, collection_to_update
        from bursa.plans.raw_values import read_raw_values, upsert_raw_bars
        from bursa.sources.topics import kafka_options, read_stock_topic
        from bursa.streaming.runner import drain

        table = collection_to_update(spark, args.collection, work)
        print(f"updating {table.root}")
        if args.broker:
            options = kafka_options(args.broker, args.topic_name, args.starting_offsets)
            values = read_raw_values(spark, None, stream=True, fmt="kafka", **options)
            upsert_raw_bars(values, args.registry, table, work, args.pattern, not args.continuous)
        else:
            bars = bar_upserts(read_stock_topic(spark, args.topic, stream=True), args.pattern)
            drain(table.upsert_stream(bars, f"{work}/checkpoint", not args.continuous))
        table.read().select("_id", "ticker", "date", "close").show(args.rows, truncate=False)
    elif args.job == "monitor":
        from bursa.plans.monitor import monitor_closes
        from bursa.streaming.runner import drain

        query = monitor_closes(spark, args.topic, args.pattern, work, fmt=args.sink, available_now=not args.continuous)
        if args.continuous:
            query.awaitTermination()
        else:
            drain(query)
            if args.sink == "parquet":
                spark.read.parquet(f"{work}/closes").show(args.rows, truncate=False)
    elif args.job == "preview":
        from bursa.plans.explore import preview_collection

        print(preview_collection(spark, args.collection))
    elif args.job == "join":
        from bursa.plans.explore import join_topics
        from bursa.streaming.runner import drain

        drain(
            join_topics(
                spark, args.stock_topic, args.company_topic, work, args.day, args.salt_buckets,
                company_snapshot=args.company_snapshot, state_partitions=args.state_partitions,
                available_now=not args.continuous,
            )
        )
        spark.read.parquet(f"{work}/pairs").show(args.rows, truncate=False)
    elif args.job == "model":
        from bursa.model.features import training_rows
        from bursa.model.regression import fit_price_model
        from bursa.plans.price_model import score_training_rows
        from bursa.plans.ingest import read_bar_collection

        train = training_rows(read_bar_collection(spark, args.collection), args.pattern).persist()
        model = fit_price_model(train, args.reg, args.elastic_net)
        print(
            f"slot {model.slot.slot} ({model.slot.source} {model.slot.category or ''}) "
            f"weight {model.weight:.6g} intercept {model.intercept:.6g} rows {model.rows}"
        )
        score_training_rows(train, model).show(args.rows, truncate=False)
    elif args.job == "archive":
        from bursa.plans.topic_hygiene import archive_topic
        from bursa.streaming.runner import drain

        drain(archive_topic(spark, args.topic, work))
        print(f"archived to {work}/archive")
    elif args.job == "decode":
        from pyspark.sql import functions as F

        from bursa import schemas
        from bursa.operators.split_write import write_split
        from bursa.plans.raw_values import read_raw_values, read_registry
        from bursa.sources.framed_values import STOCK_TOPIC_NAME, decode_framed

        payload = schemas.STOCK_PAYLOAD if args.topic_name == STOCK_TOPIC_NAME else schemas.COMPANY_PAYLOAD
        values = read_raw_values(spark, args.values, stream=False)
        decoded = decode_framed(values, read_registry(spark, args.registry), [args.topic_name], payload)
        good, bad = write_split(decoded, F.col("reason").isNotNull(), f"{work}/values")
        print(f"decoded rows in {good}\nquarantined values in {bad}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run a job over a folder of tables, or one step on files, topics and tables given by path.

``python -m tripline <job> <data_dir> [--out PATH] [--show N] [--explain]`` runs one job against the tables in
``data_dir`` and writes its result as Parquet to ``--out`` or shows its first rows; ``--explain`` prints the formatted
physical plan of the result instead. These steps take paths of their own:

* ``sql TABLE STATEMENT``: any SQL statement over the raw table, named ``bronze_trips`` in it
* ``clean FILES OUT``: clean export CSV files into a new folder
* ``publish FILES TOPIC``: publish the records of export CSV files
* ``ingest TOPIC TABLE CHECKPOINT``: land messages every 5 seconds until stopped, or with ``--once`` all there are now
* ``replay FILES TOPIC TABLE CHECKPOINT``: publish files while the ingest runs, and stop when all have landed

``--backend kafka`` makes TOPIC a Kafka topic; ``--option NAME=VALUE`` passes settings to its connector. The session
comes from ``SparkSession.builder`` and so from ``spark-submit`` settings; whatever writes tables or checkpoints needs
``spark.checkpoint.dir`` set to a shared folder.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tripline.plans import landing
from tripline.plans.catalog import jobs
from tripline.streaming.ingest import start_ingest

STEPS = {
    "sql": ("table", "statement"),
    "clean": ("files", "out_dir"),
    "publish": ("files", "topic"),
    "ingest": ("topic", "table", "checkpoint"),
    "replay": ("files", "topic", "table", "checkpoint"),
}


def _show(result: DataFrame, args: argparse.Namespace) -> None:
    if args.explain:
        result.explain("formatted")
    elif args.out:
        result.write.mode("error").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


def _run_step(spark: SparkSession, args: argparse.Namespace) -> None:
    options = dict(option.split("=", 1) for option in args.option)
    if args.command == "sql":
        _show(landing.query_table(spark, args.table, args.statement), args)
    elif args.command == "clean":
        landing.clean_files(spark, args.files, args.out_dir)
    elif args.command == "publish":
        print(f"published {landing.publish_files(spark, args.files, args.topic, args.backend, **options)} messages")
    elif args.command == "replay":
        sent = landing.replay_files(spark, args.files, args.topic, args.table, args.checkpoint, backend=args.backend, **options)
        print(f"published and landed {sent} messages")
    else:
        trigger = "available_now" if args.once else "5 seconds"
        start_ingest(spark, args.topic, args.table, args.checkpoint, trigger, args.backend, **options).awaitTermination()


def main(argv: list[str] | None = None) -> None:
    catalog = jobs()
    parser = argparse.ArgumentParser(prog="tripline", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    commands = parser.add_subparsers(dest="command", required=True, metavar="job or step")
    for name in (*STEPS, *sorted(catalog)):
        command = commands.add_parser(name)
        for argument in STEPS.get(name, ("data_dir",)):
            command.add_argument(argument)
        if name in catalog or name == "sql":
            command.add_argument("--out")
            command.add_argument("--show", type=int, default=20)
            command.add_argument("--explain", action="store_true")
        if name in STEPS:
            command.add_argument("--backend", choices=("parquet", "kafka"), default="parquet")
            command.add_argument("--option", action="append", default=[], metavar="NAME=VALUE")
        if name == "ingest":
            command.add_argument("--once", action="store_true")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tripline-{args.command}").getOrCreate()
    if args.command in STEPS:
        _run_step(spark, args)
    else:
        _show(catalog[args.command](spark, args.data_dir), args)


if __name__ == "__main__":
    main()

"""Command line entry point: run the pipeline or refresh one layer or dataset.

    python -m creditlake.cli run     --root ROOT --config FILE [--run-id ID]
    python -m creditlake.cli run     --root ROOT --tables DIR [--run-id ID]
    python -m creditlake.cli refresh --root ROOT --tables DIR --layer silver --dataset pledges
    python -m creditlake.cli refresh --root ROOT --layer gold

``--root`` is the environment root holding bronze/, silver/, gold/, audit/ and
quality/.  ``--config`` names a file that describes the whole run (see
``layers.configuration``); ``--tables`` is a folder with the extracts and the
rule book as ``<name>.parquet``, run as usual.  A failing quality gate exits with
status 2, a faulty configuration with status 1.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from creditlake.layers.configuration import ConfigurationError, read_configuration, run_configured
from creditlake.layers.context import RunContext
from creditlake.layers.pipeline import SourceSpec, refresh_gold, refresh_silver, run
from creditlake.operators.quality import QualityGateError, rules_from_table
from creditlake.schemas import SOURCE_DATASETS
from creditlake.sources.tables import read_table, table_path


def execute(argv: list[str] | None = None) -> DataFrame:
    """Do what the command line says and return the table that it published last."""
    parser = argparse.ArgumentParser(prog="creditlake")
    sub = parser.add_subparsers(dest="command", required=True)
    run_p = sub.add_parser("run", help="run or resume the whole pipeline")
    run_p.add_argument("--root", required=True)
    given = run_p.add_mutually_exclusive_group(required=True)
    given.add_argument("--config")
    given.add_argument("--tables")
    run_p.add_argument("--run-id", default=None)
    ref_p = sub.add_parser("refresh", help="rebuild one layer from stored upstream tables")
    ref_p.add_argument("--root", required=True)
    ref_p.add_argument("--layer", choices=["silver", "gold"], required=True)
    ref_p.add_argument("--dataset", choices=list(SOURCE_DATASETS))
    ref_p.add_argument("--tables", help="folder holding rule_book.parquet (silver refresh)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName("creditlake").getOrCreate()
    ctx = RunContext(root=args.root, run_id=getattr(args, "run_id", None) or str(uuid.uuid4()))
    if args.command == "run" and args.config:
        return run_configured(spark, ctx, read_configuration(spark, args.config))
    if args.command == "run":
        sources = {n: SourceSpec(table_path(args.tables, n)) for n in SOURCE_DATASETS}
        return run(spark, ctx, sources, rules_from_table(read_table(spark, args.tables, "rule_book")))
    if args.layer == "gold":
        return refresh_gold(spark, ctx)
    if not args.dataset or not args.tables:
        parser.error("a silver refresh needs --dataset and --tables")
    return refresh_silver(spark, ctx, args.dataset, rules_from_table(read_table(spark, args.tables, "rule_book")))


def main(argv: list[str] | None = None) -> int:
    try:
        execute(argv)
    except QualityGateError as e:
        print(f"blocked: {e}", file=sys.stderr)
        return 2
    except ConfigurationError as e:
        print(f"configuration: {e}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line for the batch jobs: tables or landed files in, reports or tables out.

    python -m storepulse.cli <job> (--root TABLES | --landed FILES) --out FOLDER
    python -m storepulse.cli <job> [--activity CSV] [--transactions CSV] [--catalog CSV] --out FOLDER
    python -m storepulse.cli nightly_reports_job (--root TABLES | --landed FILES) --out STATE
    python -m storepulse.cli top_products_csv_export --parts FOLDER --out FOLDER

(with the repository on PYTHONPATH; under spark-submit, pass the package with
--py-files and this module as the application).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from storepulse.plans import landed, nightly
from storepulse.session import build_session
from storepulse.sources.landing import parse_activity, parse_transactions, read_landed_files, read_plain_files
from storepulse.sources.tables import Store

REPORT_JOBS = {
    "engaged_users_job": lambda lines, out: landed.engaged_users_job(lines, out),
    "engagement_levels_job": lambda lines, out: landed.engagement_levels_job(lines, out),
    "product_conversion_job": lambda lines, out: landed.product_conversion_job(lines, out),
    "category_conversion_job": lambda lines, out: landed.category_conversion_job(lines, out),
    "category_peak_hour_job": lambda lines, out: landed.category_peak_hour_job(lines, out),
    "category_hourly_purchases_job": lambda lines, out: landed.category_hourly_purchases_job(lines, out),
    "category_top_products_job": lambda lines, out: landed.category_top_products_job(lines, out),
}

TABLE_JOBS = {
    "catalog_ingest": landed.catalog_ingest,
    "ingest_issue_counts": landed.ingest_issue_counts,
}


EXPORT_JOB = "top_products_csv_export"
NIGHTLY_JOB = "nightly_reports_job"
KINDS = ("activity", "transactions", "catalog")


def parse_args(argv: list[str] | None = None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted([*REPORT_JOBS, *TABLE_JOBS, "activity_ingest", "transactions_ingest",
                                                EXPORT_JOB, NIGHTLY_JOB]))
    source = parser.add_mutually_exclusive_group()
    source.add_argument("--root", help="folder holding landing_lines.parquet")
    source.add_argument("--landed", help="folder holding landing/{activity,transactions,catalog}/... CSV files")
    source.add_argument("--parts", help=f"{EXPORT_JOB}: folder of keyed JSON part files")
    for kind in KINDS:
        parser.add_argument(f"--{kind}", help=f"ordinary {kind} CSV: a file, folder or pattern")
    parser.add_argument("--out", required=True, help=f"output folder (must not exist, but for {NIGHTLY_JOB}, which adds to it)")
    parser.add_argument("--strict", action="store_true", help="ingest jobs: refuse input with flagged lines")
    args = parser.parse_args(argv)
    plain = any(getattr(args, kind) for kind in KINDS)
    if plain + bool(args.root or args.landed or args.parts) != 1:
        parser.error("give one source: --root, --landed, --parts or ordinary CSV paths")
    if args.job == NIGHTLY_JOB and plain:
        parser.error(f"{NIGHTLY_JOB} needs dated files: --root or --landed")
    if (args.job == EXPORT_JOB) != bool(args.parts):
        parser.error(f"--parts goes with {EXPORT_JOB} only")
    return args


def read_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """The raw lines named by the arguments; a kind without a path has none."""
    if args.root:
        return Store(spark, args.root).landing
    if args.landed:
        return read_landed_files(spark, args.landed)
    return read_plain_files(spark, {kind: getattr(args, kind) for kind in KINDS if getattr(args, kind)})


def run(spark: SparkSession, argv: list[str]) -> None:
    """Run one job in an existing session."""
    args = parse_args(argv)
    if args.job == EXPORT_JOB:
        landed.top_products_csv_export(spark, args.parts, args.out)
        return
    if args.job == NIGHTLY_JOB:
        lines = nightly.new_landed_lines(spark, args.landed, args.out) if args.landed else read_lines(spark, args)
        nightly.nightly_reports_job(lines, args.out)
        return
    lines = read_lines(spark, args)
    if args.job in REPORT_JOBS:
        REPORT_JOBS[args.job](lines, args.out)
    elif args.job in TABLE_JOBS:
        TABLE_JOBS[args.job](lines).write.mode("errorifexists").parquet(args.out)
    else:
        parsed = parse_activity(lines) if args.job == "activity_ingest" else parse_transactions(lines)
        columns = landed.ACTIVITY_OUT if args.job == "activity_ingest" else landed.TRANSACTIONS_OUT
        landed.write_ingest(parsed, args.out + "/clean", args.out + "/quarantine", columns, strict=args.strict)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(argv)
    spark = build_session(app_name=f"storepulse-{args.job}")
    try:
        run(spark, sys.argv[1:] if argv is None else argv)
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

"""Command line: run the report job on delivered files.

    spark-submit -m payaudit --orders data/pedidos --payments data/pagamentos \\
        --output data/relatorio --year 2025

or ``python -m payaudit ...`` for a local run. The Spark master and settings
come from ``spark-submit`` / ``spark-defaults.conf`` as usual.
"""

from __future__ import annotations

import argparse
import logging
import sys

from pyspark.sql import SparkSession

from payaudit.plans.job import run_report_job, write_report
from payaudit.plans.report import DEFAULT_YEAR
from payaudit.sources.tables import read_orders_table, read_payments_table


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(
        prog="payaudit",
        description="Report of orders whose payment was declined although judged legitimate.",
    )
    parser.add_argument("--orders", required=True, help="order CSV file or folder (or Parquet table)")
    parser.add_argument("--payments", required=True, help="payment JSON Lines file or folder (or Parquet table)")
    parser.add_argument(
        "--input-format",
        choices=["files", "parquet"],
        default="files",
        help="delivered CSV/JSON files (default) or Parquet tables with the declared schemas",
    )
    parser.add_argument("--output", required=True, help="Parquet folder to overwrite")
    parser.add_argument("--year", type=int, default=DEFAULT_YEAR, help="order year (default %(default)s)")
    parser.add_argument("--time-zone", default="UTC", help="zone of the year and of timestamps without offset")
    parser.add_argument("--sep", default=";", help="CSV field separator (default ';')")
    parser.add_argument("--no-header", action="store_true", help="order files have no header line")
    parser.add_argument("--preview-rows", type=int, default=20)
    return parser.parse_args(argv)


def main(argv: list[str] | None = None) -> int:
    args = parse_args(sys.argv[1:] if argv is None else argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("py4j").setLevel(logging.WARNING)
    spark = SparkSession.builder.appName("payaudit-report").getOrCreate()
    try:
        if args.input_format == "parquet":
            write_report(
                read_orders_table(spark, args.orders),
                read_payments_table(spark, args.payments),
                args.output,
                year=args.year,
                time_zone=args.time_zone,
                preview_rows=args.preview_rows,
            )
        else:
            run_report_job(
                spark,
                args.orders,
                args.payments,
                args.output,
                year=args.year,
                time_zone=args.time_zone,
                sep=args.sep,
                header=not args.no_header,
                preview_rows=args.preview_rows,
            )
    except Exception:
        logging.getLogger("payaudit").exception("The report job failed.")
        return 1
    finally:
        spark.stop()
    return 0


if __name__ == "__main__":
    sys.exit(main())

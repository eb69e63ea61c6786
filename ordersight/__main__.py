"""The whole run as a command: python -m ordersight --input orders.csv --output reports"""

from __future__ import annotations

import argparse
import sys

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from .plans.report_file import full_run
from .session import local_session
from .sources.csv_files import read_dropped_files
from .sources.tables import current_version


def main(arguments: list[str] | None = None) -> int:
    """Run over a CSV file or a folder of them; the exit status is 0, or 1 if there is no input.

    A session that is already running, such as that of spark-submit, is used.
    """
    parser = argparse.ArgumentParser(prog="ordersight", description="Turns CSV order files into results, chart data and a report.")
    parser.add_argument("--input", default="data/orders.csv", help="a CSV order file, or a folder of them")
    parser.add_argument("--output", default="outputs", help="the folder for everything written; a later run replaces it")
    parser.add_argument("--table", default="orders", help="the name of the stored order table")
    parser.add_argument("--no-charts", action="store_true", help="leave out the chart datasets")
    given = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or local_session()
    try:
        orders = read_dropped_files(spark, given.input)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        print(f"ordersight: there is no input at {given.input}", file=sys.stderr)
        return 1
    for name, n_rows in full_run(orders, given.output, charts=not given.no_charts, table=given.table).collect():
        print(f"{name}: {n_rows} rows")
    print(f"report: {current_version(spark, f'{given.output}/report_file')}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

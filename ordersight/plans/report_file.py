"""From a folder of CSV order files to every output, with the report as one Markdown file.

Each table row of the report names its section and position, so the file can be
read back in parallel and gives the data exactly as computed. Characters that
would break a table row are written as HTML entities, which Markdown shows as
the characters themselves.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.csv_files import read_dropped_files
from ..sources.tables import current_version, read_csv, write_csv, write_version
from .runs import HOW_TO_LINES, write_datasets

# The report's tables in order, with their titles.
SECTIONS = {
    "report_kpis": "Headline figures",
    "report_monthly": "Monthly trend",
    "month_extremes": "Best and weakest month",
    "report_top_products": "Top products",
    "report_returns": "Return analysis",
}
# "&" comes first when writing and last when reading.
ENTITIES = {"&": "&amp;", "|": "&#124;", "\n": "&#10;", "\r": "&#13;"}
MISSING = "&#8709;"  # shown as an empty-set sign


def _written(cell: Column) -> Column:
    text = reduce(lambda c, e: F.replace(c, F.lit(e[0]), F.lit(e[1])), ENTITIES.items(), cell.cast("string"))
    return F.coalesce(text, F.lit(MISSING))


def _read(cell: Column) -> Column:
    text = reduce(lambda c, e: F.replace(c, F.lit(e[1]), F.lit(e[0])), reversed(ENTITIES.items()), cell)
    return F.when(cell != MISSING, text)


def write_report(tables: dict[str, DataFrame], path: str) -> None:
    """Write the tables of SECTIONS and the how-to section as one UTF-8 file at `path`, in place of an earlier one.

    A table without a position column has one row.
    """
    spark = next(iter(tables.values())).sparkSession
    fixed, parts = [], []
    for number, (section, title) in enumerate(SECTIONS.items()):
        table = tables[section]
        cells = [c for c in table.columns if c != "position"]
        heads = ["section", "position", *cells]
        lines = ["", f"## {title}", "", f"| {' | '.join(heads)} |", "|" + " --- |" * len(heads)]
        fixed += [(number, i - len(lines), line) for i, line in enumerate(lines)]
        position = F.col("position") if "position" in table.columns else F.lit(1)
        row = F.concat_ws(" | ", F.lit(section), position.cast("string"), *[_written(F.col(f"`{c}`")) for c in cells])
        parts.append(table.select(F.lit(number).alias("part"), position.cast("int").alias("place"),
                                  F.concat(F.lit("| "), row, F.lit(" |")).alias("line")))
    fixed += [(len(SECTIONS), i, line) for i, line in enumerate(["", *HOW_TO_LINES])]
    report = reduce(DataFrame.unionByName, parts, spark.createDataFrame(fixed, "part int, place int, line string"))
    report = report.repartition(1).sortWithinPartitions("part", "place").select("line")
    write_version(spark, path, lambda folder: report.write.option("lineSep", "\n").text(folder))


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """The report's table rows as (section, position, cells)."""
    lines = spark.read.option("lineSep", "\n").text(current_version(spark, path))
    # inside a cell no bar is left, so this cuts only between cells
    cells = F.split(F.expr("substring(value, 3, length(value) - 4)"), r" \| ", -1)
    rows = lines.where(F.col("value").startswith("| ")).select(cells.alias("cells"))
    return rows.where(F.col("cells")[0].isin(*SECTIONS)).select(
        F.col("cells")[0].alias("section"), F.col("cells")[1].cast("int").alias("position"),
        F.transform(F.slice("cells", 3, F.size("cells") - 2), _read).alias("cells"))


def full_run(orders: DataFrame, out_dir: str, *, charts: bool = True, table: str = "orders") -> DataFrame:
    """Store the order table and write every result, the chart datasets if wanted, and the report file.

    All of it goes under `out_dir`, in place of an earlier run's output. The run's
    list of datasets, (name, n_rows), is written last and returned.
    """
    datasets, counts = write_datasets(orders, out_dir, charts=charts, table=table)
    write_report(datasets, f"{out_dir}/report_file")
    listed = orders.sparkSession.createDataFrame(counts, "name string, n_rows bigint")
    write_csv(listed, f"{out_dir}/datasets", single_file=True)
    return read_csv(orders.sparkSession, f"{out_dir}/datasets", schema_like=listed)


def csv_report_run(spark: SparkSession, folder: str, out_dir: str, table: str = "orders") -> DataFrame:
    """A full run over the CSV order files in `folder`; the report's data, read back."""
    full_run(read_dropped_files(spark, folder), out_dir, table=table)
    return read_report(spark, f"{out_dir}/report_file")

"""The command line, and the run over all kinds of deliveries."""

from __future__ import annotations

import datetime

from pyspark.sql import functions as F

from ordersight.__main__ import main
from ordersight.plans.all_sources import all_sources_report_run, clean_current_orders
from ordersight.plans.runs import CHARTS, REPORT_DATA, SUMMARIES
from ordersight.session import new_work_dir
from ordersight.sources.feed import FEED_COLUMNS, ORDER_COLUMN_NAMES, csv_lines, feed_extracts, order_feed
from ordersight.sources.tables import read_csv
from row_checks import rows_of

TYPES = [("name", "string"), ("n_rows", "long")]


def datasets(spark, out: str) -> dict[str, int]:
    return {r.name: r.n_rows for r in read_csv(spark, f"{out}/datasets", types=TYPES).collect()}


def test_command_runs_and_leaves_output_when_input_is_missing(spark, tmp_path, capsys):
    # made-up order file
    (tmp_path / "orders.csv").write_text(",".join(ORDER_COLUMN_NAMES) + "\n"
                                         "O1,2024-01-05,C1,Consumer,P1,Desk,Home,Desks,North,Arl,2,10.5,0.1,1,Yes\n")
    out = new_work_dir(spark, "command-test")
    command = ["--input", str(tmp_path / "orders.csv"), "--output", out, "--table", "command_test"]
    assert main(command) == 0
    assert "kpis: 1 rows" in capsys.readouterr().out
    assert set(datasets(spark, out)) == {*SUMMARIES, *CHARTS, *REPORT_DATA}
    assert main(["--input", str(tmp_path / "none.csv"), *command[2:]]) == 1
    assert "there is no input at" in capsys.readouterr().err
    assert set(datasets(spark, out)) == {*SUMMARIES, *CHARTS, *REPORT_DATA}
    assert main([*command, "--no-charts"]) == 0
    assert set(datasets(spark, out)) == {*SUMMARIES, *REPORT_DATA}


def row(**values) -> dict:
    return {c: values.get(c) for c, _ in FEED_COLUMNS} | values


def test_extracts_win_over_dropped_files_and_values_are_cleaned(spark):
    time = datetime.datetime
    schema = ", ".join(f"{c} {kind}" for c, kind in FEED_COLUMNS)
    extracts = spark.createDataFrame([(1, time(2024, 1, 2)), (2, time(2024, 1, 1))], "extract_id long, exported_at timestamp_ntz")
    extracted = spark.createDataFrame([row(extract_id=1, line_no=1, order_id="A ", city="new"),
                                       row(extract_id=2, line_no=9, order_id="A", city="old"),
                                       row(extract_id=2, line_no=1, order_id=" ", city="no id")], schema)
    dropped = spark.createDataFrame([row(extract_id=7, line_no=1, order_id="A", city="dropped"),
                                     row(extract_id=7, line_no=5, order_id="B", city="last", discount=10.0),
                                     row(extract_id=7, line_no=2, order_id="B", city="first"),
                                     row(extract_id=3, line_no=99, order_id="B", city="earlier file")], schema)
    dropped = dropped.withColumnsRenamed({"extract_id": "file_no", "line_no": "record_no"})
    got = clean_current_orders(extracted, dropped, extracts)
    assert sorted((r.order_id, r.city, r.discount) for r in got.collect()) == [("A", "new", None), ("B", "last", 0.1)]


def test_run_over_all_deliveries(spark, tiny_dir):
    feed, lines, extracts = order_feed(spark, tiny_dir), csv_lines(spark, tiny_dir), feed_extracts(spark, tiny_dir)
    dropped = feed.limit(0).select(*ORDER_COLUMN_NAMES, F.lit(0).cast("long").alias("file_no"), F.lit(0).cast("long").alias("record_no"))
    once, twice = (clean_current_orders(f.select(*[c for c, _ in FEED_COLUMNS]), dropped, extracts) for f in (feed, feed.unionByName(feed)))
    assert rows_of(once) == rows_of(twice)
    report = all_sources_report_run(feed, lines, dropped, extracts, new_work_dir(spark, "all-sources"), table="all_sources_test")
    total = report.where("section = 'report_kpis' and position = 1").first().cells[1]
    assert total == f"{spark.table('ordersight.all_sources_test').count():,}"

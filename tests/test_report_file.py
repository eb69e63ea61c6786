"""Dropped CSV files and the run that turns them into a stored report."""

from __future__ import annotations

import datetime

import pytest

from ordersight.operators import report_tables, summaries
from ordersight.operators.charts import month_extremes
from ordersight.operators.enrich import orders_enriched
from ordersight.plans.report_file import SECTIONS, csv_report_run, read_report, write_report
from ordersight.session import new_work_dir
from ordersight.sources.csv_files import read_dropped_files
from ordersight.sources.feed import ORDER_COLUMN_NAMES

HEADER = ",".join(ORDER_COLUMN_NAMES)
# Made-up order files, untidy on purpose.
PLAIN = (f"{HEADER}\n"
         'O1,2024-01-05,C1,Consumer,P1,"Desk, ""big""\n| oak",Home,Desks,North,Arl,2,10.5,0.1,1,Yes\n\n'
         'O2,2024-01-06,C2,Consumer,P1,"Desk, ""big""\n| oak",Home,Desks,North,Arl,two,10.5,0,1,No\n'
         "O3,2024-02-01,C1")
SHUFFLED = ("﻿Returned,note," + ",".join(c for c in reversed(ORDER_COLUMN_NAMES) if c not in ("returned", "shipping_cost"))
            + '\r\nYes,"first\nsecond, ' + "long " * 3000 + '",0,4,3,Arl,North,"",Home," Lamp ",P2,Consumer,C3,31/12/2023,O4\r\n')


@pytest.fixture
def dropped(tmp_path) -> str:
    for name, text in {"a.csv": PLAIN, "b.csv": SHUFFLED, "c.csv": HEADER}.items():
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def test_every_layout_gives_the_same_columns(spark, dropped):
    got = {r.order_id: r for r in read_dropped_files(spark, dropped).collect()}
    assert sorted(got) == ["O1", "O2", "O3", "O4"]
    assert tuple(got["O1"]) == ("O1", datetime.date(2024, 1, 5), "C1", "Consumer", "P1", 'Desk, "big"\n| oak', "Home",
                                "Desks", "North", "Arl", 2, 10.5, 0.1, 1.0, "Yes")
    assert got["O2"].units is None and got["O2"].unit_price == 10.5
    assert got["O3"].customer_id == "C1" and got["O3"].returned is None
    assert tuple(got["O4"]) == ("O4", datetime.date(2023, 12, 31), "C3", "Consumer", "P2", " Lamp ", "Home", "", "North",
                                "Arl", 3, 4.0, 0.0, None, "Yes")


def test_a_file_without_header_is_an_error(spark, tmp_path):
    (tmp_path / "a.csv").write_text("O1,2024-01-05,C1\n")
    with pytest.raises(Exception, match="no header in"):
        read_dropped_files(spark, str(tmp_path)).collect()


def test_files_may_have_any_number_of_fields(spark, tmp_path):
    extra = ['"a, quoted\nname"', *[f"extra_{i}" for i in range(150)]]
    values = ['"x, y"', *["0"] * 150]
    (tmp_path / "wide.csv").write_text(",".join(["order_id", *extra, "product_id", "units"]) + "\n" + ",".join(["O1", *values, "P1", "3"]) + "\n")
    (tmp_path / "narrow.csv").write_text("product_id,order_id,units\nP2,O2,4\n")
    rows = read_dropped_files(spark, str(tmp_path)).select("order_id", "product_id", "units").orderBy("order_id").collect()
    assert [tuple(map(str, r)) for r in rows] == [("O1", "P1", "3"), ("O2", "P2", "4")]


def test_cells_come_back_as_written(spark):
    odd = ["a|b", " | ", "&#124;", "&amp;", "&#8709;", "", None, " x ", "line\nbreak\r\n", "\\|", "∅", '"q"']
    one = spark.createDataFrame([("2024-01", None)], "best_month string, worst_month string")
    table = spark.createDataFrame([(i, v, v) for i, v in enumerate(odd, 1)], "position int, name string, value string")
    path = new_work_dir(spark, "report-test")
    write_report({s: one if s == "month_extremes" else table for s in SECTIONS}, path)
    got = {(r.section, r.position): r.cells for r in read_report(spark, path).collect()}
    want = {(s, i): [v, v] for s in SECTIONS if s != "month_extremes" for i, v in enumerate(odd, 1)}
    assert got == want | {("month_extremes", 1): ["2024-01", None]}


def test_run_reports_the_dropped_orders(spark, dropped):
    got = {(r.section, r.position): r.cells
           for r in csv_report_run(spark, dropped, new_work_dir(spark, "csv-run-test"), table="dropped_test").collect()}
    enriched = orders_enriched(read_dropped_files(spark, dropped))
    want = {}
    for section, table in {
        "report_kpis": report_tables.report_kpis(summaries.kpis(enriched)),
        "report_monthly": report_tables.report_monthly(summaries.monthly_trend(enriched)),
        "report_top_products": report_tables.report_top_products(summaries.top_products(enriched)),
        "report_returns": report_tables.report_returns(summaries.product_returns(enriched)),
    }.items():
        want |= {(section, r.position): [v for c, v in r.asDict().items() if c != "position"] for r in table.collect()}
    want["month_extremes", 1] = list(month_extremes(summaries.monthly_trend(enriched)).first()[:2])
    assert got == want

"""CSV extract loading against a plain-Python reading of the same rules."""

from __future__ import annotations

import csv
import datetime
import re

import duckdb

from ordersight.sources import csv_extracts as X
from ordersight.sources.feed import ORDER_COLUMN_NAMES, csv_lines

ORDER = ORDER_COLUMN_NAMES


def brute_force(lines):
    files = {}
    for e, n, text in set(lines):
        files.setdefault(e, {})[n] = text
    good, bad, checks = set(), set(), {}
    for e, by_no in files.items():
        if 1 not in by_no:
            continue
        head = by_no[1]
        names = [x.strip(" ") for x in (head[1:] if head.startswith("﻿") else head).split(",")]
        low = [x.lower() for x in names]
        pos = {c: (low.index(c) if c in low else -1) for c in ORDER}
        missing = sorted(c for c in ORDER if pos[c] < 0)
        matched = [pos[c] for c in ORDER if pos[c] >= 0]
        checks[e] = (len(names), missing, sorted(x for x in names if x.lower() not in ORDER),
                     matched != sorted(matched), head.startswith("﻿"), not missing)
        if missing:
            bad.add((e, 1, head, "missing_column"))
            continue
        for n, text in by_no.items():
            if n == 1 or re.fullmatch(r"[, ]*", text):
                continue
            f = next(csv.reader([text]))
            if len(f) != len(names):
                bad.add((e, n, text, "field_count"))
                continue
            v = {c: (f[pos[c]] if f[pos[c]] != "" else None) for c in ORDER}
            ok = v["units"] is None or (re.fullmatch(r"-?[0-9]+", v["units"].strip())
                                        and -2 ** 31 <= int(v["units"].strip()) < 2 ** 31)
            for c in ["unit_price", "discount", "shipping_cost"]:
                if v[c] is not None and not re.fullmatch(r"-?([0-9]+\.?[0-9]*|\.[0-9]+)", v[c].strip()):
                    ok = False
            if not ok:
                bad.add((e, n, text, "bad_number"))
                continue
            day = None
            if v["date"] is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v["date"]):
                try:
                    day = datetime.date.fromisoformat(v["date"])
                except ValueError:
                    day = None
            row = [v[c] for c in ORDER]
            row[1] = day
            row[10] = int(v["units"].strip()) if v["units"] is not None else None
            for i, c in [(11, "unit_price"), (12, "discount"), (13, "shipping_cost")]:
                row[i] = float(v[c].strip()) if v[c] is not None else None
            good.add((e, n, *row))
    return good, bad, checks


def check(spark, lines_df, raw):
    good, bad, checks = brute_force(raw)
    assert {tuple(r) for r in X.load_csv_extracts(lines_df).collect()} == good
    assert {tuple(r) for r in X.quarantine(lines_df).collect()} == bad
    got = {r.extract_id: (r.n_columns, list(r.missing), list(r.extra), r.reordered, r.has_bom, r.accepted)
           for r in X.header_check(lines_df).collect()}
    assert got == checks


def test_odd_csv_lines(spark, odd_dir):
    raw = duckdb.connect().execute(
        f"SELECT extract_id, line_no, line FROM '{odd_dir}/csv_lines.parquet'").fetchall()
    check(spark, csv_lines(spark, odd_dir), raw)


def test_made_up_lines(spark):
    # Made-up extract lines for the test: a shuffled header with a byte-order
    # mark and an extra column, quoted commas and quotes, an empty first field,
    # blank and comma-only lines, bad numbers, a short record, a dd/mm/yyyy date,
    # a repeated line, and a second file whose header lacks shipping_cost.
    head = "﻿Returned , order_id,date,customer_id,customer_segment,product_id,product_name,category," \
           "sub_category,region,city,units,unit_price,discount,shipping_cost,channel"
    rows = [
        (7, 1, head),
        (7, 2, 'No,O1,2024-02-29,C1,Consumer,P1,"Desk, ""Pro""",Furniture,Desks,North,Alpha,2,10.50,0.125,5,web'),
        (7, 3, ',O2,2024-02-30,C2,Consumer,P2, Lamp ,Home,Light,South,Beta, 3 ,1.0,0,0,app'),
        (7, 4, 'Yes,O3,01/02/2024,C3,Consumer,P3,Mat,Home,Floor,South,Beta,two,1.0,0,0,app'),
        (7, 5, 'Yes,O4,2024-01-02,C3,Consumer,P3,Mat,Home,Floor,South,Beta,1,"₹1,299",0,0,app'),
        (7, 6, 'Yes,O5,2024-01-02,C3,Consumer,P3,Mat,Home'),
        (7, 7, ''),
        (7, 8, ',,,,'),
        (7, 9, 'No   ,O6,2024-01-03,C4,Corporate,P4,Rug,Home,Floor,East,Gamma,1,.5,0.1,2.,   '),
        (7, 9, 'No   ,O6,2024-01-03,C4,Corporate,P4,Rug,Home,Floor,East,Gamma,1,.5,0.1,2.,   '),
        (8, 1, "order_id,date,customer_id,customer_segment,product_id,product_name,category,sub_category,"
               "region,city,units,unit_price,discount,returned"),
        (8, 2, "O7,2024-01-01,C1,Consumer,P1,Desk,Furniture,Desks,North,Alpha,1,1,0,No"),
    ]
    df = spark.createDataFrame(rows, "extract_id bigint, line_no int, line string")
    check(spark, df, rows)
    loaded = {r.order_id: r for r in X.load_csv_extracts(df).collect()}
    assert loaded["O1"].product_name == 'Desk, "Pro"' and loaded["O1"].discount == 0.125
    assert loaded["O2"].returned is None and loaded["O2"].date is None and loaded["O2"].units == 3
    assert loaded["O6"].returned == "No   " and loaded["O6"].unit_price == 0.5
    assert set(loaded) == {"O1", "O2", "O6"}

"""Feed checks on hand-built rows: lateness boundaries, version changes, name spellings."""

from __future__ import annotations

import datetime

from edge_rows import FEED_SCHEMA
from ordersight.operators import quality as Q

D = datetime.date
T = datetime.datetime


def row(extract_id, line_no, order_id, date, name="Lamp", category="Home", product_id="P1",
        units=1, returned="No", customer="C1", segment="Retail"):
    return (extract_id, line_no, order_id, date, customer, segment, product_id, name, category, "Light",
            "N", "Alpha", units, 10.0, 0.0, 1.0, returned)


def test_late_arrival_boundary(spark):
    # Made-up extract exported on 2025-01-20 (late evening); orders dated 7 and 8 days earlier.
    extracts = spark.createDataFrame([(1, T(2025, 1, 20, 23, 59))], "extract_id bigint, exported_at timestamp_ntz")
    feed = spark.createDataFrame([
        row(1, 1, "A", D(2025, 1, 13)),   # 7 days: on time
        row(1, 2, "B", D(2025, 1, 12)),   # 8 days: late
        row(1, 3, "C", None),             # no date: left out
        row(1, 4, "D", D(1900, 1, 1)),    # placeholder date: late
    ], FEED_SCHEMA)
    got = {r.month: (r.n_rows, r.late_rows) for r in Q.late_arrivals(feed, extracts).collect()}
    assert got == {"2025-01": (2, 1), "1900-01": (1, 1)}


def test_version_conflicts_count_null_as_a_value(spark):
    # Made-up restatements: A changes units and turns its segment NULL; B is only
    # delivered twice identically; C changes nothing but is stored in two extracts.
    feed = spark.createDataFrame([
        row(1, 1, "A", D(2025, 1, 1), units=2),
        row(2, 1, "A", D(2025, 1, 1), units=1, segment=None),
        row(1, 2, "B", D(2025, 1, 2)),
        row(1, 2, "B", D(2025, 1, 2)),
        row(1, 3, "C", D(2025, 1, 3)),
        row(2, 3, "C", D(2025, 1, 3)),
    ], FEED_SCHEMA)
    got = {r.order_id: (r.n_rows, r.n_versions, list(r.changed))
           for r in Q.order_version_conflicts(feed).collect()}
    assert got == {"A": (2, 2, ["customer_segment", "units"])}


def test_product_name_spellings(spark):
    # Made-up names: a decomposed accent, a trailing space, and one name in two categories.
    composed, decomposed = "Cr\u00e8me Lamp", "Cre\u0300me Lamp"
    feed = spark.createDataFrame([
        row(1, 1, "A", D(2025, 1, 1), name=composed),
        row(1, 2, "B", D(2025, 1, 1), name=decomposed),
        row(1, 3, "C", D(2025, 1, 1), name="Mat ", category="Home", product_id="P2"),
        row(1, 4, "D", D(2025, 1, 1), name="Mat", category="Office", product_id="P2"),
        row(1, 5, "E", D(2025, 1, 1), name="Rug", product_id="P3"),
    ], FEED_SCHEMA)
    got = {r.name_key: (r.n_spellings, r.n_categories, r.n_product_ids, list(r.categories))
           for r in Q.product_identity_conflicts(feed).collect()}
    assert got == {composed: (2, 1, 1, ["Home"]), "Mat": (2, 2, 1, ["Home", "Office"])}


def test_reconciliation_keeps_empty_extracts(spark):
    # Made-up extracts: 1 has rows (one delivered twice), 2 has none, 3 is a CSV file.
    extracts = spark.createDataFrame(
        [(1, "parquet", T(2025, 1, 5)), (2, "parquet", T(2025, 1, 6)), (3, "csv", T(2025, 1, 7))],
        "extract_id bigint, file_format string, exported_at timestamp_ntz")
    feed = spark.createDataFrame([
        row(1, 1, "A", D(2025, 1, 1)), row(1, 1, "A", D(2025, 1, 1)), row(1, 2, None, D(2025, 1, 3)),
    ], FEED_SCHEMA)
    got = {r.extract_id: (r.n_rows, r.repeated_rows, r.null_order_ids, r.min_date, r.max_date)
           for r in Q.extract_reconciliation(feed, extracts).collect()}
    assert got == {1: (3, 1, 1, D(2025, 1, 1), D(2025, 1, 3)), 2: (0, 0, 0, None, None)}


def test_profile_of_an_empty_feed(spark):
    empty = spark.createDataFrame([], FEED_SCHEMA)
    rows = {r.column_name: r for r in Q.extract_profile(empty).collect()}
    assert len(rows) == 15
    assert all((r.n_rows, r.nulls, r.distinct_values) == (0, 0, 0) for r in rows.values())
    assert rows["order_id"].padded == 0 and rows["units"].padded is None

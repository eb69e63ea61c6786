"""Order history as of past moments, transfers, and cleaned values."""

from __future__ import annotations

import datetime
import unicodedata

from pyspark.sql import functions as F

from ordersight.operators.cleaning import standardised_orders
from ordersight.operators.history import ORDER_HISTORY_SQL, order_history
from ordersight.operators.quality import transfer_reconciliation
from ordersight.operators.upsert import order_upsert
from ordersight.sources.feed import FEED_COLUMNS, ORDER_COLUMN_NAMES, TEXT_COLUMNS, feed_extracts, order_feed
from row_checks import duck, rows_of, sql_rows

DDL = ", ".join(f"{name} {kind}" for name, kind in FEED_COLUMNS)


def order_line(extract_id: int, line_no: int, **values) -> tuple:
    """A made-up order row."""
    row = {"extract_id": extract_id, "line_no": line_no, "order_id": "A", "units": 1, "unit_price": 2.0} | values
    return tuple(row.get(name) for name, _ in FEED_COLUMNS)


def test_history_equals_the_current_orders_of_each_moment(spark, small_dir):
    feed, extracts = order_feed(spark, small_dir), feed_extracts(spark, small_dir)
    history = order_history(feed, extracts)
    assert rows_of(history) == sql_rows(duck(small_dir), ORDER_HISTORY_SQL)
    moments = sorted(r.exported_at for r in extracts.select("exported_at").collect())
    for moment in (moments[len(moments) // 2], moments[-1]):
        valid = history.where((F.col("valid_from") <= F.lit(moment).cast("timestamp_ntz")) & (
            F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(moment).cast("timestamp_ntz"))))
        then = order_upsert(feed, extracts.where(F.col("exported_at") <= F.lit(moment).cast("timestamp_ntz")))
        assert rows_of(valid.select(*ORDER_COLUMN_NAMES)) == rows_of(then.select(*ORDER_COLUMN_NAMES))


def test_repeating_a_version_starts_no_new_one(spark):
    extracts = spark.sql("SELECT id AS extract_id, TIMESTAMP_NTZ '2024-01-01 00:00:00' + make_dt_interval(int(id)) "
                         "AS exported_at FROM range(5)")
    rows = [order_line(1, 1), order_line(2, 1), order_line(2, 2, units=None), order_line(3, 1, units=None),
            order_line(4, 1), order_line(4, 2, order_id=None)]
    got = order_history(spark.createDataFrame(rows, DDL), extracts).orderBy("version").collect()
    assert [(r.version, r.units, r.valid_from.day, r.valid_to and r.valid_to.day) for r in got] == [
        (1, 1, 2, 3), (2, None, 3, 5), (3, 1, 5, None)]


def test_cleaned_values(spark):
    given = [
        order_line(1, 1, customer_segment=" CORPORATE ", returned="y", discount=10.0, product_name="Cre\u0300me\u2003"),
        order_line(1, 2, customer_segment="Resale", returned=" ", discount=1.0, date=datetime.date(1900, 1, 1)),
        order_line(1, 3, city="a  b", returned="No", discount=0.1),
        order_line(1, 3, city="a  b", returned="No", discount=0.1),
    ]
    cleaned = standardised_orders(spark.createDataFrame(given, DDL))
    got = {r.line_no: r for r in cleaned.collect()}
    assert cleaned.count() == 3
    assert (got[1].customer_segment, got[1].returned, got[1].discount, got[1].product_name) == (
        "Corporate", "Yes", 0.1, "Cr\u00e8me")
    assert got[1].changed == ["customer_segment", "discount", "product_name", "returned"]
    assert (got[2].returned, got[2].date, got[2].discount, got[2].changed) == (None, None, 1.0, ["date", "returned"])
    assert (got[3].city, got[3].changed) == ("a  b", [])


def test_cleaning_again_changes_nothing(spark, odd_dir):
    feed = order_feed(spark, odd_dir)
    once = standardised_orders(feed)
    assert once.count() == feed.select("extract_id", "line_no").distinct().count()
    assert standardised_orders(once).where(F.size("changed") > 0).count() == 0
    for row in once.select(*TEXT_COLUMNS).distinct().collect():
        for text in row:
            assert text is None or text and text == unicodedata.normalize("NFC", text).strip()


def test_every_extract_has_a_transfer_status(spark):
    manifests = spark.createDataFrame([(1, 2), (2, 2), (3, 5), (4, 0)], "extract_id long, rows_sent long")
    extracts = spark.createDataFrame([(1,), (2,), (4,), (5,)], "extract_id long")
    feed = spark.createDataFrame([(1, 1), (1, 1), (1, 2)], "extract_id long, line_no int")
    lines = spark.createDataFrame([(2, 1, "order_id"), (2, 2, "a,b"), (2, 3, ", ,"), (2, 4, ""), (4, 1, "order_id"),
                                   (4, 2, "x"), (6, 1, "order_id")], "extract_id long, line_no int, line string")
    got = transfer_reconciliation(manifests, extracts, feed, lines).orderBy("extract_id").collect()
    assert [tuple(r) for r in got] == [
        (1, 2, 2, 0, "complete"), (2, 2, 1, 1, "short"), (3, 5, 0, 5, "not_received"), (4, 0, 1, -1, "surplus"),
        (5, None, 0, None, "no_manifest"), (6, None, 0, None, "no_manifest")]

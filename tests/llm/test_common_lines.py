"""Lines shared by many documents: against DuckDB, and on small odd tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from ordersight.llm.common_lines import COMMON_LINES_SQL, common_lines_job, without_common_lines


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_job_matches_reference_sql(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
    assert sorted(map(tuple, common_lines_job(spark, folder).collect())) == sorted(con.execute(COMMON_LINES_SQL).fetchall())


def test_first_document_keeps_a_shared_line(spark):
    # made-up texts; "All rights reserved" is shared, short lines never count
    rows = [(3, "one\n  ALL rights reserved\t\nend"), (1, "All rights reserved\nAll rights reserved"), (2, "one\nend"),
            (4, None), (5, ""), (None, "All rights reserved"), (6, "all rights reserved"), (6, "all rights reserved")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS id", "2 AS positions", "3 AS kept", "4 AS row")
    got = without_common_lines(docs)
    assert got.columns == ["doc_id", "text", "id", "positions", "row", "n_lines", "n_dropped", "kept"]
    assert sorted((r.doc_id or 0, r.n_lines, r.n_dropped, r.kept) for r in got.collect()) == [
        (0, 1, 0, "All rights reserved"), (1, 2, 0, "All rights reserved\nAll rights reserved"), (2, 2, 0, "one\nend"),
        (3, 3, 1, "one\nend"), (4, 1, 0, ""), (5, 1, 0, ""), (6, 1, 1, ""), (6, 1, 1, "")]


def test_threshold_counts_documents_not_lines(spark):
    docs = spark.createDataFrame([(1, "shared by two\nshared by three\nshared by two"), (2, "shared by two\nshared by three"),
                                  (3, "shared by three")], "doc_id long, text string")
    got = {r.doc_id: r.kept for r in without_common_lines(docs, min_documents=3).collect()}
    assert got == {1: "shared by two\nshared by three\nshared by two", 2: "shared by two", 3: ""}


def test_empty_table(spark):
    assert without_common_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []

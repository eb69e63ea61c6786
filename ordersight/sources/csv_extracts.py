"""CSV extracts delivered as raw lines: header binding, typed load and quarantine.

Each extract file arrives as rows (extract_id, line_no, line). Line 1 is the
header; columns bind to the 15 order columns by name, ignoring case, a leading
byte-order mark and edge spaces. Records are split with a regular expression
that follows CSV quoting (fields in double quotes, inner quotes doubled), all
in JVM-side column expressions, so parsing scales with the cluster and needs
no Python per line.

A record is loaded when it has exactly as many fields as its header and its
numeric fields parse; otherwise it goes to the quarantine with a reason. A
file whose header lacks an order column loads nothing and is quarantined as a
whole through its header line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .feed import ORDER_COLUMN_NAMES, ORDER_COLUMNS

BOM = "\ufeff"  # byte-order mark some exporters put before the header
# One CSV field after its leading comma: a quoted run with doubled inner
# quotes (and any text up to the next comma), or plain text. Lines are given a
# leading comma so that every field, even an empty first one, is one match.
# The possessive quantifiers never backtrack, so long fields need no deep stack.
_FIELD = r',("[^"]*+(?:""[^"]*+)*+"[^,]*|[^,]*)'
_QUOTED = r'^"([^"]*+(?:""[^"]*+)*+)"(.*)$'
_BLANK = r"^[, ]*$"
_INTEGER = r"^-?[0-9]+$"
_DECIMAL = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
NUMERIC_COLUMNS = {"unit_price", "discount", "shipping_cost"}

REASON_MISSING_COLUMN = "missing_column"
REASON_FIELD_COUNT = "field_count"
REASON_BAD_NUMBER = "bad_number"


def _pos(c: str) -> str:
    return f"_pos_{c}"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """A line delivered twice counts once.

    Copies are identical in every column, so a plain `distinct` (a hash
    aggregate, combined map-side) keeps exactly one of each.
    """
    return lines.select("extract_id", "line_no", "line").distinct()


def header_names(line: Column) -> Column:
    """Header fields split on commas, without a leading BOM, edge spaces trimmed."""
    return F.transform(F.split(F.regexp_replace(line, f"^{BOM}", ""), ",", -1), lambda x: F.trim(x))


def headers(lines: DataFrame) -> DataFrame:
    """One row per file from its line 1: names, 1-based position of each order column (0 if absent)."""
    head = lines.where(F.col("line_no") == 1).select(
        "extract_id", F.col("line").alias("_header"), header_names(F.col("line")).alias("names"))
    lowered = F.transform(F.col("names"), lambda x: F.lower(x))
    return head.select(
        "extract_id", "_header", "names",
        *[F.array_position(lowered, c).cast("int").alias(_pos(c)) for c in ORDER_COLUMN_NAMES],
    )


def _missing() -> Column:
    return F.filter(F.array(*[F.when(F.col(_pos(c)) == 0, F.lit(c)) for c in sorted(ORDER_COLUMN_NAMES)]),
                    lambda x: x.isNotNull())


def header_check(lines: DataFrame) -> DataFrame:
    """Per file: header width, missing and extra names, column order, BOM, and whether it loads."""
    h = headers(distinct_lines(lines))
    order_set = F.array(*[F.lit(c) for c in ORDER_COLUMN_NAMES])
    extra = F.array_sort(F.filter(F.col("names"), lambda x: ~F.array_contains(order_set, F.lower(x))))
    matched = F.filter(F.array(*[F.col(_pos(c)) for c in ORDER_COLUMN_NAMES]), lambda p: p > 0)
    missing = _missing()
    return h.select(
        "extract_id",
        F.size("names").cast("int").alias("n_columns"),
        missing.alias("missing"),
        extra.alias("extra"),
        (matched != F.array_sort(matched)).alias("reordered"),
        F.col("_header").startswith(BOM).alias("has_bom"),
        (F.size(missing) == 0).alias("accepted"),
    )


def split_fields(line: Column) -> Column:
    """CSV fields of a line: quotes removed, doubled quotes undone, other text as written.

    Most lines hold no quote at all and take a plain split on commas; only
    lines with a quote go through the quote-aware pattern and the per-field
    unquoting, which Spark evaluates without generated code.
    """
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)

    def unquote(field: Column) -> Column:
        inner = F.regexp_extract(field, _QUOTED, 1)
        rest = F.regexp_extract(field, _QUOTED, 2)
        return F.when(field.rlike(_QUOTED), F.concat(F.regexp_replace(inner, '""', '"'), rest)).otherwise(field)

    return F.when(F.instr(line, '"') > 0, F.transform(raw, unquote)).otherwise(F.split(line, ",", -1))


def _bound_records(lines: DataFrame) -> DataFrame:
    """Records of files with a complete header, with their fields and the header's layout."""
    distinct = distinct_lines(lines)
    h = headers(distinct)
    complete = h.where(F.size(_missing()) == 0).select(
        "extract_id", F.size("names").alias("_width"), *[_pos(c) for c in ORDER_COLUMN_NAMES])
    # Split before the join, so the fields are computed once per line even
    # when later filters are pushed into the join.
    records = (distinct.where((F.col("line_no") > 1) & ~F.col("line").rlike(_BLANK))
               .withColumn("_fields", split_fields(F.col("line"))))
    # One short row per file goes to every task, so that the split records, which
    # are several times as large as their lines, are not shuffled.
    return records.join(F.broadcast(complete), "extract_id")


def _field(c: str) -> Column:
    """Column c's field, NULL when empty; NULL also past the end of a short record,
    so no evaluation order of the checks below can fail the job."""
    value = F.try_element_at(F.col("_fields"), F.col(_pos(c)))
    return F.when(value != "", value)


def _number_ok(c: str) -> Column:
    v = _field(c)
    if c == "units":
        ok = F.trim(v).rlike(_INTEGER) & F.trim(v).try_cast("int").isNotNull()
    else:
        ok = F.trim(v).rlike(_DECIMAL)
    return v.isNull() | ok


def _typed(c: str, kind: str) -> Column:
    v = _field(c)
    if c == "date":
        return F.when(v.rlike(_ISO_DATE), v.try_cast("date")).alias(c)
    if kind == "int":
        return F.trim(v).try_cast("int").alias(c)
    if kind == "double":
        return F.trim(v).try_cast("double").alias(c)
    return v.alias(c)


def _classified(lines: DataFrame) -> DataFrame:
    bound = _bound_records(lines)
    numbers_ok = F.lit(True)
    for c in ["units", *sorted(NUMERIC_COLUMNS)]:
        numbers_ok = numbers_ok & _number_ok(c)
    reason = (F.when(F.size("_fields") != F.col("_width"), F.lit(REASON_FIELD_COUNT))
              .when(~numbers_ok, F.lit(REASON_BAD_NUMBER)))
    return bound.withColumn("_reason", reason)


def load_csv_extracts(lines: DataFrame) -> DataFrame:
    """Typed order rows of every well-formed record: extract_id, line_no and the 15 columns."""
    good = _classified(lines).where(F.col("_reason").isNull())
    return good.select(
        F.col("extract_id").cast("bigint"), F.col("line_no").cast("int"),
        *[_typed(c, kind) for c, kind in ORDER_COLUMNS])


def quarantine(lines: DataFrame) -> DataFrame:
    """Every refused line with its reason: field_count, bad_number, or missing_column (line 1)."""
    refused = _classified(lines).where(F.col("_reason").isNotNull()).select(
        "extract_id", "line_no", "line", F.col("_reason").alias("reason"))
    h = headers(distinct_lines(lines))
    bad_headers = h.where(F.size(_missing()) > 0).select(
        "extract_id", F.lit(1).cast("int").alias("line_no"), F.col("_header").alias("line"),
        F.lit(REASON_MISSING_COLUMN).alias("reason"))
    return refused.unionByName(bad_headers).select(
        F.col("extract_id").cast("bigint"), F.col("line_no").cast("int"), "line", "reason")

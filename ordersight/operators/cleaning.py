"""Standard spellings and plausible values, so that one customer segment or
product is one group and mistyped figures do not distort a report."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.feed import FEED_COLUMN_NAMES, ORDER_COLUMN_NAMES, TEXT_COLUMNS
from .quality import drop_repeated_deliveries

SEGMENTS = ["Consumer", "Corporate", "Small Business", "Public Sector"]
RETURNED = {"yes": "Yes", "y": "Yes", "no": "No", "n": "No"}
PLACEHOLDER_DATE = "1900-01-01"

# Below U+0300 no character combines with another, so such text is in Unicode NFC already.
_MAY_COMPOSE = r"[^\x{0}-\x{2FF}]"
_EDGE_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Text in Unicode NFC."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s))


def clean_text(text: Column) -> Column:
    """Text in NFC without white space at its ends; NULL when nothing is left.

    Only text that may change under NFC is sent to Python.
    """
    nfc = F.coalesce(composed(F.when(text.rlike(_MAY_COMPOSE), text)), text)
    return F.nullif(F.regexp_replace(nfc, _EDGE_SPACE, ""), F.lit(""))


def spelled(text: Column, spellings: dict[str, str]) -> Column:
    """The standard spelling of a value listed in lower case; other values stay."""
    known = F.create_map(*[F.lit(x) for pair in spellings.items() for x in pair])
    return F.coalesce(F.element_at(known, F.lower(text)), text)


def standardised_orders(feed: DataFrame) -> DataFrame:
    """One row per extract line with cleaned values, and `changed`: the columns that differ."""
    return standardised_rows(drop_repeated_deliveries(feed.select(*FEED_COLUMN_NAMES)))


def standardised_rows(lines: DataFrame) -> DataFrame:
    """Each row with cleaned values, repeats included, and `changed`: the columns that differ.

    Text is trimmed and composed, segments and return flags take their standard
    spelling, a discount above 1 and up to 100 is read as a percentage, and the
    placeholder date becomes NULL. Cleaning twice changes nothing more.
    """
    cleaned = lines.select("*", *[clean_text(F.col(c)).alias(f"{c}_") for c in TEXT_COLUMNS])
    discount, date = F.col("discount"), F.col("date")
    new = {c: F.col(f"{c}_") for c in TEXT_COLUMNS} | {
        "customer_segment": spelled(F.col("customer_segment_"), {s.lower(): s for s in SEGMENTS}),
        "returned": spelled(F.col("returned_"), RETURNED),
        "discount": F.when((discount > 1) & (discount <= 100), discount / 100).otherwise(discount),
        "date": F.when(date != F.lit(PLACEHOLDER_DATE).cast("date"), date),
    }
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(new[c]), F.lit(c)) for c in sorted(new)]))
    return cleaned.select("extract_id", "line_no", *[new.get(c, F.col(c)).alias(c) for c in ORDER_COLUMN_NAMES],
                          changed.alias("changed"))

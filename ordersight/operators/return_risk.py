"""Return-risk scores: a model trained on earlier orders' return flags scores later orders.

Categorical columns are target-encoded with aggregates over the training rows
(each value's smoothed return rate), numeric columns are cleaned, and a
logistic regression from Spark ML is fitted on the result. Encoding tables are
one row per value, joined back by key; fitting is Spark's distributed L-BFGS.
Everything is deterministic for the same input and settings.
"""

from __future__ import annotations

import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import return_flag
from ..session import new_work_dir
from .positions import with_positions

# Categorical columns encoded by their smoothed return rate in the training rows.
# Customer ids are left out: their rates overfit (held-out AUC fell from 0.64 to
# 0.61) and their join would carry the largest key and the hottest account.
# Product names add nothing to product ids.
ENCODED_COLUMNS = ["product_id", "category", "sub_category", "customer_segment", "region", "city"]
NUMERIC_FEATURES = ["f_discount", "f_units", "f_price", "f_shipping", "f_month"]
# Weight of the overall rate when smoothing a value's rate, in rows.
SMOOTHING = 20.0


def _numeric_features(df: DataFrame) -> DataFrame:
    disc = F.col("discount")
    # discounts keyed as percentages (10.0 for 10%) are read as fractions
    fraction = F.when(disc > 1, disc / 100).otherwise(disc)
    return df.withColumns({
        "f_discount": F.coalesce(F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0)), F.lit(0.0)),
        "f_units": F.log1p(F.coalesce(F.greatest(F.col("units").cast("double"), F.lit(0.0)), F.lit(0.0))),
        "f_price": F.log1p(F.coalesce(F.greatest(F.col("unit_price"), F.lit(0.0)), F.lit(0.0))),
        "f_shipping": F.log1p(F.coalesce(F.greatest(F.col("shipping_cost"), F.lit(0.0)), F.lit(0.0))),
        "f_month": F.coalesce(F.month("date").cast("double"), F.lit(0.0)),
    })


def _return_rates(train: DataFrame, prior: float, path: str) -> dict[str, DataFrame]:
    """Each categorical column's smoothed training return rate per value.

    They are stored, so that Spark knows their size: it broadcasts small ones
    instead of shuffling all orders once for every column.
    """
    rates = {}
    for c in ENCODED_COLUMNS:
        (train.where(F.col(c).isNotNull()).groupBy(c)
         .agg(((F.sum("label") + F.lit(SMOOTHING * prior)) / (F.count(F.lit(1)) + F.lit(SMOOTHING))).alias(f"te_{c}"))
         .write.parquet(f"{path}/{c}"))
        rates[c] = train.sparkSession.read.parquet(f"{path}/{c}")
    return rates


def _encode(rates: dict[str, DataFrame], rows: DataFrame, prior: float) -> DataFrame:
    """Attach the return rate of each categorical column's value (prior when unseen or NULL)."""
    out = rows
    for c, known in rates.items():
        out = out.join(known, c, "left").withColumn(f"te_{c}", F.coalesce(F.col(f"te_{c}"), F.lit(prior)))
    return out


def first_later_extract(feed: DataFrame, extracts: DataFrame) -> tuple[datetime.datetime, int] | None:
    """Where the last third of the feed's extracts begins: (exported_at, extract_id).

    The third is rounded up. None if the feed holds no known extract.
    """
    present = extracts.select("exported_at", "extract_id").join(feed.select("extract_id").distinct(), "extract_id", "left_semi")
    placed = with_positions(present, [F.col("exported_at"), F.col("extract_id")])
    n = placed.count()
    row = placed.where(F.col("position") == n - (n + 2) // 3 + 1).first()
    return (row.exported_at, row.extract_id) if row else None


def return_risk_scores(current: DataFrame, since: tuple[datetime.datetime, int],
                       reg_param: float = 0.01, max_iter: int = 50) -> DataFrame:
    """Score current orders of the extract `since` (exported_at, extract_id) and later ones.

    The model is trained on the orders of earlier extracts; without any, or with
    only one kind of label there, nothing can be learnt and the result is empty.
    `current` holds one row per order with its winning extract's id and
    `exported_at`. Returns (order_id, return_probability).
    """
    labelled = current.withColumn("label", return_flag(F.col("returned")).cast("double"))
    # The prior, every encoding and the fit read these columns: store them once.
    spark, path = current.sparkSession, new_work_dir(current.sparkSession, "return_risk")
    # a plain time, like the export times: the session's time zone plays no part
    later = F.struct("exported_at", "extract_id") >= F.struct(
        F.lit(since[0].isoformat(sep=" ")).cast("timestamp_ntz").alias("exported_at"), F.lit(since[1]).cast("long").alias("extract_id"))
    (_numeric_features(labelled).select("order_id", later.alias("later"), "label", *ENCODED_COLUMNS, *NUMERIC_FEATURES)
     .write.parquet(path))
    labelled = spark.read.parquet(path)
    train, score = labelled.where(~F.col("later")), labelled.where("later")
    prior = train.agg(F.avg("label")).first()[0]
    if prior is None or prior in (0.0, 1.0):
        return spark.createDataFrame([], "order_id string, return_probability double")
    rates = _return_rates(train, prior, new_work_dir(spark, "return_rates"))
    features = [f"te_{c}" for c in ENCODED_COLUMNS] + NUMERIC_FEATURES
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                               maxIter=max_iter).fit(assembler.transform(_encode(rates, train, prior)))
    # the fitted model as a column expression: scoring needs no function of the ML library
    margin = sum((F.lit(float(w)) * F.col(c) for w, c in zip(model.coefficients, features)), F.lit(float(model.intercept)))
    return _encode(rates, score, prior).select("order_id", (1 / (1 + F.exp(-margin))).alias("return_probability"))

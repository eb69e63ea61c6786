"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ..session import new_work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """`df` written as Parquet to the shared work folder and read back.

    Cuts the lineage: later jobs read the files, so a lost executor costs only
    its own tasks.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def buckets(spark: SparkSession) -> int:
    """How many groups to deal work into: the session's shuffle partitions."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def text_bytes(text_col: str) -> Column:
    """A text column as UTF-8 bytes, null as empty."""
    return F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))


def quoted(name: str) -> str:
    """A column name that may hold dots or spaces, as select takes it."""
    return "`" + name.replace("`", "``") + "`"


def set_aside(docs: DataFrame, *replaced: str) -> tuple[list[Column], list[StructField]]:
    """The columns of `docs` but those named in `replaced`, under numbers, and their fields.

    Under numbers they clash with no name that an operator uses for itself; the
    fields give their names back.
    """
    gone = {name.lower() for name in replaced}
    fields = [f for f in docs.schema.fields if f.name.lower() not in gone]
    return [F.col(quoted(f.name)).alias(f"c{i}") for i, f in enumerate(fields)], fields


def per_text(docs: DataFrame, text_col: str, schema: str, row: Callable[[bytes], tuple]) -> DataFrame:
    """`docs` with the columns of `schema` in place of the text.

    `row` computes them from each text as UTF-8 bytes, null as empty. Columns
    named like the new ones are replaced; all others stay as they are.
    """
    new = StructType.fromDDL(schema)
    kept, fields = set_aside(docs, text_col, *new.names)
    out, added = StructType(fields + new.fields), to_arrow_schema(new)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [row(v.as_buffer().to_pybytes()) for v in batch.columns[-1]]
            columns = list(zip(*rows)) if rows else [[] for _ in added]
            yield pa.RecordBatch.from_arrays(
                batch.columns[:-1] + [pa.array(c, f.type) for c, f in zip(columns, added)], names=out.names)

    return docs.select(*kept, text_bytes(text_col).alias("text")).mapInArrow(run, out)

"""Global 1-based positions in a sort order, without a single-partition window.

`row_number()` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the sort keys and sorted inside each
partition; a row's position is the number of rows in earlier partitions plus
its place in its own partition. The sorted rows are stored first: range bounds
come from samples, so counting and numbering must see the same partitions. The
per-partition counts form a table with one
row per partition, so broadcasting it is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import new_work_dir


def with_positions(df: DataFrame, order: list[Column], name: str = "position",
                   num_partitions: int | None = None) -> DataFrame:
    """`df` with an int column `name`: 1..n following `order`.

    Ties in `order` get distinct positions in an unspecified order, so callers
    should order by a key that is unique.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id = partition index << 33 | row index in the partition
    tagged = ranged.withColumns({
        "_part": F.spark_partition_id(),
        "_seq": F.monotonically_increasing_id(),
    })
    path = new_work_dir(spark, "positions")
    tagged.write.parquet(path)
    tagged = spark.read.schema(tagged.schema).parquet(path)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local + 1).cast("int"))
            .drop("_part", "_seq", "_offset"))

"""Global row numbering that stays distributed for large inputs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobloom.session import job_dir

# ``monotonically_increasing_id`` holds the partition above this bit and the row's place in it below.
PLACE_BITS = 33


def number_rows(df: DataFrame, order, name: str, start: int = 0) -> DataFrame:
    """Add ``name`` (bigint): the row's position in ``order`` counting from ``start``.

    ``order`` must be a total order. Rows are dealt by ranges of it, sorted and stored; each
    range then adds the number of rows before it. Only these row counts, one for each range, meet in one task.
    """
    spark = df.sparkSession
    path = job_dir(spark, "numbered")
    df.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path).withColumn("_range", F.shiftright("_place", PLACE_BITS))
    place = F.col("_place").bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("_range").agg((F.max(place) + 1).alias("_rows")).select(
        "_range", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before")
    )
    return rows.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_before") + place + start).drop("_range", "_place", "_before")

"""Reading the text tables, and what several operators share."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def extended(schema: StructType, **columns: str) -> StructType:
    """A new schema with more columns, given by name and type."""
    longer = StructType(list(schema.fields))
    for name, kind in columns.items():
        longer.add(name, DataType.fromDDL(kind))
    return longer


_made: set[str] = set()  # folders that this process named and may remove again


def shared_folder(spark: SparkSession) -> str:
    """A new folder name under the session's checkpoint folder, which all executors share.

    A session without that setting gets a temporary folder, which only suits a local master.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        base = tempfile.mkdtemp(prefix="touchline-")
    path = f"{base.rstrip('/')}/{uuid.uuid4().hex}"
    _made.add(path)
    return path


def discarded(spark: SparkSession, path: str) -> None:
    """Remove a table that this process wrote to a `shared_folder`, once a later one has taken its place."""
    if path not in _made:
        raise ValueError(f"{path} was not made by this process")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _made.remove(path)


def written(df: DataFrame) -> DataFrame:
    """`df` written to the shared folder and read back: computed once, and safe against lost executors."""
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


IDS_PER_BUCKET = 250_000


def in_buckets(df: DataFrame, column: str) -> DataFrame:
    """`df` with `_bucket`: ranges of `column` in ascending order, of about as many rows each however the values lie.

    The result is written, so all later steps see the same ranges. Pass identifiers and counts, not texts.
    """
    ranges = df.count() // IDS_PER_BUCKET + 1
    return written(df.repartitionByRange(ranges, column).withColumn("_bucket", F.spark_partition_id()))


def successors(ids: DataFrame, column: str) -> DataFrame:
    """Each unique identifier with the next larger one as `next_id`; the largest is followed by the smallest.

    Only the first identifier of each bucket is ordered in one task.
    """
    dealt = in_buckets(ids.select(column), column)
    inner = dealt.withColumn("_next", F.lead(column).over(Window.partitionBy("_bucket").orderBy(column)))
    firsts = dealt.groupBy("_bucket").agg(F.min(column).alias("_first"))
    order = Window.orderBy("_bucket")
    turn = F.coalesce(F.lead("_first").over(order), F.min("_first").over(Window.partitionBy()))
    return inner.join(firsts.select("_bucket", turn.alias("_turn")), "_bucket").select(column, F.coalesce("_next", "_turn").alias("next_id"))


def running_start(df: DataFrame, order: str, size: str) -> DataFrame:
    """`df` with `start`: the sum of `size` over all smaller identifiers. Only bucket totals are summed in one task."""
    dealt = in_buckets(df, order)
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = dealt.groupBy("_bucket").agg(F.sum(size).alias("_sum"))
    totals = totals.select("_bucket", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_bucket").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    inner = dealt.withColumn("_within", F.coalesce(F.sum(size).over(within), F.lit(0)))
    return inner.join(totals, "_bucket").withColumn("start", F.col("_before") + F.col("_within")).drop("_bucket", "_within", "_before")

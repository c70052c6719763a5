"""Profiles of relations: rows, NULLs and different values of every column."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def column_profile(spark: SparkSession, relations: dict[str, str]) -> DataFrame:
    """One row for each column of the relations, given by name with their layer.

    All columns are counted in one grouping over (relation, column, value), which combines repeated values before the
    shuffle. Values of a column are compared by their text, which differs exactly if they do. Columns of an empty relation
    have zeros.
    """
    tables = {name: spark.table(name) for name in relations}
    columns = [(r, relations[r], i + 1, c) for r, df in tables.items() for i, c in enumerate(df.columns)]
    known = spark.createDataFrame(columns, "relation string, layer string, ordinal int, column_name string")
    values = reduce(DataFrame.unionAll, (_values(name, df) for name, df in tables.items()))
    counted = (
        values.groupBy("relation", "ordinal", "value")
        .agg(F.count("*").alias("n"))
        .groupBy("relation", "ordinal")
        .agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("null_count"),
            F.count("value").alias("distinct_count"),
        )
    )
    counts = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("row_count", "null_count", "distinct_count")]
    return known.join(counted, ["relation", "ordinal"], "left").select("relation", "layer", "ordinal", "column_name", *counts)


def _values(name: str, df: DataFrame) -> DataFrame:
    pairs = [F.struct(F.lit(i + 1).alias("ordinal"), F.col(f"`{c}`").cast("string").alias("value")) for i, c in enumerate(df.columns)]
    return df.select(F.lit(name).alias("relation"), F.inline(F.array(*pairs)))

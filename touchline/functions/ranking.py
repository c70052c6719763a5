"""Standard competition rank that scales past one partition.

``rank()`` over an unpartitioned window pulls every row into one task. Ranks only depend on how
many rows sort strictly ahead, so we count rows per distinct sort key (a partial aggregate, so
hot keys are combined map-side), run the window over that small table, and join the rank back
null-safely. Descending keys put NULL first and ascending keys put NULL last, the ordering the
league reports have always used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _spec(column: str, descending: bool):
    c = F.col(column)
    return c.desc_nulls_first() if descending else c.asc_nulls_last()


def rank_table(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    name: str,
    share_input: bool = False,
) -> DataFrame:
    """One row per distinct sort key of ``df`` with its rank in column ``name``.

    The columns are ``_rk_0 .. _rk_n`` for the sort columns, then ``name``.
    With ``share_input`` the count reads every column of ``df``, so that this branch and the
    one the rank is joined back to plan the same shuffle below ``df`` and Spark runs it once.
    """
    keys = [c for c, _ in order]
    extra = [F.max(F.struct(*df.columns)).alias("_whole_row")] if share_input else []
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows_at_key"), *extra)
    ahead = Window.orderBy(*[_spec(c, d) for c, d in order]).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = (F.coalesce(F.sum("_rows_at_key").over(ahead), F.lit(0)) + 1).cast("bigint")
    if share_input:
        # Reads the whole-row maximum (never NULL for a group that has rows), which keeps every
        # input column alive in this branch.
        rank = F.when(F.col("_whole_row").isNotNull(), rank)
    return counts.select(*[F.col(k).alias(f"_rk_{i}") for i, k in enumerate(keys)], rank.alias(name))


def competition_ranks(
    df: DataFrame,
    ranks: Sequence[tuple[Sequence[tuple[str, bool]], str, Sequence[str]]],
    share_input: bool = False,
) -> DataFrame:
    """Add several ranks, each ``(order, name, partition_by)``, all counted on ``df`` itself.

    A rank within a partition is a plain window. Every other rank table is built from ``df`` (not from
    the result of an earlier join), so the plan holds one small aggregation per rank and one null-safe
    join each.
    """
    out = df
    for order, name, partition_by in ranks:
        if partition_by:
            window = Window.partitionBy(*partition_by).orderBy(*[_spec(c, d) for c, d in order])
            out = out.withColumn(name, F.rank().over(window).cast("bigint"))
            continue
        keys = [c for c, _ in order]
        table = rank_table(df, order, name, share_input)
        cond = [out[k].eqNullSafe(table[f"_rk_{i}"]) for i, k in enumerate(keys)]
        out = out.join(table, cond, "inner").drop(*[f"_rk_{i}" for i in range(len(keys))])
    return out


def competition_rank(
    df: DataFrame,
    order: Sequence[tuple[str, bool]],
    name: str,
    partition_by: Sequence[str] = (),
    share_input: bool = False,
) -> DataFrame:
    """Add ``name``: 1 + rows sorting strictly before each row within its partition.

    ``order`` is a list of ``(column, descending)``; ties share a rank and gaps follow.
    """
    return competition_ranks(df, [(order, name, partition_by)], share_input)

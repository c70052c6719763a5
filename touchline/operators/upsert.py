"""Keyed partial upsert as one aggregation.

A raw table keeps, per key, some columns from the key's earliest record and the rest from its
latest; it never deletes. Stored rows count as earliest. Instead of applying records one at a
time, every candidate row gets an order ``(tier, fetched_at, batch_id, pos, ...)`` with stored
rows in tier 0, and one ``groupBy(key)`` takes ``min_by`` of the kept columns and ``max_by`` of
the overwritten ones. Both are partial aggregates, so a key that recurs in every fetch is
combined before the shuffle; ``max_by`` keeps a NULL value, so an incoming NULL overwrites, and
copies of a row cannot change the result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def surrogate_id(*key: str) -> Column:
    """A stable 60-bit id derived from the natural key, so replays and streams agree on it."""
    text = F.concat_ws(":", *[F.col(k).cast("string") for k in key])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def keyed_upsert(
    stored: DataFrame,
    incoming: DataFrame,
    key: Sequence[str],
    kept: Sequence[str],
    overwritten: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    landed: str = "landed_at",
) -> DataFrame:
    """Fold ``incoming`` records into ``stored`` rows; returns the table in ``columns`` order.

    ``order`` names the incoming columns that sort records into apply order. ``ingested_at``
    becomes the ``landed`` time of each key's latest applied record; untouched rows keep theirs.
    """
    order_types = dict(incoming.dtypes)
    stored_rows = stored.select(
        *key,
        F.struct(F.lit(0).alias("tier"), *[F.lit(None).cast(order_types[c]).alias(c) for c in order]).alias("_ord"),
        F.struct(*kept).alias("_kept"),
        F.struct(*overwritten, "ingested_at").alias("_over"),
    )
    incoming_rows = incoming.select(
        *key,
        F.struct(F.lit(1).alias("tier"), *order).alias("_ord"),
        F.struct(*kept).alias("_kept"),
        F.struct(*overwritten, F.col(landed).alias("ingested_at")).alias("_over"),
    )
    merged = (
        stored_rows.unionByName(incoming_rows)
        .groupBy(*key)
        .agg(F.min_by("_kept", "_ord").alias("_kept"), F.max_by("_over", "_ord").alias("_over"))
    )
    return merged.select(*key, "_kept.*", "_over.*").select(*columns)

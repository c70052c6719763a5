"""Scans of landed feeds and of table folders.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``. Feeds are read
with the declared landing schema; filters on competition, season or batch reach the Parquet
scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.schemas import FEED_SCHEMA, RAW_SCHEMAS

FEEDS = {
    "matches": "match_feed",
    "standings": "standings_feed",
    "scorers": "scorer_feed",
    "teams": "team_feed",
}


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_feed(
    spark: SparkSession, folder: str, feed: str, competition: str | None = None, season: int | None = None
) -> DataFrame:
    """A landing feed (match_feed, standings_feed, scorer_feed or team_feed).

    ``competition`` and ``season`` narrow the scan; the filters are pushed into the Parquet
    reader, so only matching row groups (or partitions, for a partitioned landing) are read.
    """
    df = spark.read.schema(FEED_SCHEMA).parquet(table_path(folder, feed))
    if competition is not None:
        df = df.filter(F.col("competition") == competition)
    if season is not None:
        df = df.filter(F.col("season") == season)
    return df


def read_raw(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A raw table (raw_matches, raw_standings, raw_scorers or raw_teams) with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(table_path(folder, table))


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))

"""Ingest jobs: landed feed rows to keyed raw tables.

Per feed: validate every record, refuse whole batches that hold an invalid record (they go to a
quarantine table with their reasons), fold the accepted records into the raw table in fetch
order ``(fetched_at, batch_id, pos)`` whatever their landing order, and replace the table all or
nothing. The fold functions are pure DataFrame functions; the ``ingest_*`` functions add the
reads and writes against a :class:`Warehouse`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.operators import feeds
from touchline.operators.upsert import keyed_upsert, surrogate_id
from touchline.schemas import RAW_MATCHES, RAW_SCORERS, RAW_STANDINGS, RAW_TEAMS
from touchline.sources.warehouse import Warehouse

FETCH_ORDER = ["fetched_at", "batch_id", "pos"]

# Columns kept from a key's earliest record and columns its latest record overwrites.
MATCH_KEPT = ["competition", "season", "matchday", "utc_date", "home_team_id", "home_team_name", "away_team_id", "away_team_name"]
MATCH_OVERWRITTEN = ["status", "home_score", "away_score", "winner"]
STANDING_KEPT = ["id", "team_name"]
STANDING_OVERWRITTEN = ["matchday", "position", "played", "won", "draw", "lost", "goals_for", "goals_against", "goal_difference", "points"]
SCORER_KEPT = ["id", "player_name", "nationality"]
SCORER_OVERWRITTEN = ["team_id", "team_name", "goals", "assists", "penalties"]
TEAM_KEPT = ["tla", "address", "website", "founded"]
TEAM_OVERWRITTEN = ["team_name", "short_name", "crest_url", "venue"]

QUARANTINE_COLUMNS = ["batch_id", "competition", "season", "reasons"]


def empty(spark, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def fold_matches(
    stored: DataFrame, checked: DataFrame, rejected: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(new raw_matches, refused batches) from checked match records.

    ``rejected`` overrides the refused batches when ``checked`` holds only part of them.
    """
    rejected = feeds.rejected_batches(checked) if rejected is None else rejected
    accepted = feeds.accepted_records(checked, feeds.MATCH_FIELDS, rejected)
    table = keyed_upsert(
        stored, accepted, ["match_id"], MATCH_KEPT, MATCH_OVERWRITTEN, FETCH_ORDER, RAW_MATCHES.fieldNames()
    )
    return table, rejected


def fold_scorers(
    stored: DataFrame, checked: DataFrame, rejected: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(new raw_scorers, refused batches) from checked, counted scorer records."""
    rejected = feeds.rejected_batches(checked) if rejected is None else rejected
    accepted = feeds.accepted_records(checked, feeds.SCORER_FIELDS, rejected).withColumn(
        "id", surrogate_id("competition", "season", "player_id")
    )
    table = keyed_upsert(
        stored,
        accepted,
        ["competition", "season", "player_id"],
        SCORER_KEPT,
        SCORER_OVERWRITTEN,
        FETCH_ORDER,
        RAW_SCORERS.fieldNames(),
    )
    return table, rejected


def fold_teams(
    stored: DataFrame, checked: DataFrame, rejected: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(new raw_teams, refused batches) from checked team records of all competitions."""
    rejected = feeds.rejected_batches(checked) if rejected is None else rejected
    accepted = feeds.accepted_records(checked, feeds.TEAM_FIELDS, rejected)
    table = keyed_upsert(
        stored, accepted, ["team_id"], TEAM_KEPT, TEAM_OVERWRITTEN, FETCH_ORDER, RAW_TEAMS.fieldNames()
    )
    return table, rejected


def fold_standings(
    stored: DataFrame, standings_feed: DataFrame, match_feed: DataFrame | None, matchdays: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """(new raw_standings, refused batches): each accepted batch's first TOTAL table."""
    batches, entries = feeds.standings_batches(standings_feed, match_feed, matchdays)
    accepted = feeds.accepted_standings(batches, entries).withColumn(
        "id", surrogate_id("competition", "season", "team_id")
    )
    table = keyed_upsert(
        stored,
        accepted,
        ["competition", "season", "team_id"],
        STANDING_KEPT,
        STANDING_OVERWRITTEN,
        FETCH_ORDER + ["entry"],
        RAW_STANDINGS.fieldNames(),
    )
    return table, feeds.standings_violations(batches)


def _quarantine(warehouse: Warehouse, name: str, rejected: DataFrame) -> DataFrame:
    """Add refused batches to the quarantine table, one row per batch however often refused."""
    rejected = rejected.select(*QUARANTINE_COLUMNS)
    current = warehouse.table(name)
    merged = rejected if current is None else current.select(*QUARANTINE_COLUMNS).unionByName(rejected)
    merged = merged.groupBy("batch_id").agg(
        F.min("competition").alias("competition"),
        F.min("season").alias("season"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("reasons")))).alias("reasons"),
    )
    return warehouse.replace(name, merged)


def _run(warehouse: Warehouse, table: str, schema: StructType, initial: DataFrame | None, fold, *inputs) -> DataFrame:
    # A warehouse without the table starts from ``initial`` (or empty); the write below creates it.
    stored = warehouse.table(table)
    if stored is None:
        stored = initial.select(*schema.fieldNames()) if initial is not None else empty(warehouse.spark, schema)
    new_table, rejected = fold(stored, *inputs)
    _quarantine(warehouse, f"quarantine_{table.removeprefix('raw_')}", rejected)
    return warehouse.replace(table, new_table)


def _checked(feed: DataFrame, fields) -> DataFrame:
    # Parsed once and kept for the two uses (refused batches, accepted records); rebuilt from
    # the feed if an executor holding it is lost.
    return feeds.checked_records(feed, fields).persist(StorageLevel.MEMORY_AND_DISK)


def ingest_matches(
    warehouse: Warehouse, match_feed: DataFrame | None, initial: DataFrame | None = None, checked: DataFrame | None = None
) -> DataFrame:
    """Fold landed match records into ``raw_matches``; returns the table as written.

    ``checked`` passes match records already checked (and kept) by the caller.
    """
    if checked is not None:
        return _run(warehouse, "raw_matches", RAW_MATCHES, initial, fold_matches, checked)
    checked = _checked(match_feed, feeds.MATCH_FIELDS)
    try:
        return _run(warehouse, "raw_matches", RAW_MATCHES, initial, fold_matches, checked)
    finally:
        checked.unpersist()


def ingest_scorers(warehouse: Warehouse, scorer_feed: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Fold the first fifty records of each landed scorer payload into ``raw_scorers``."""
    checked = _checked(feeds.counted_scorers(scorer_feed), feeds.SCORER_FIELDS)
    try:
        return _run(warehouse, "raw_scorers", RAW_SCORERS, initial, fold_scorers, checked)
    finally:
        checked.unpersist()


def ingest_teams(warehouse: Warehouse, team_feed: DataFrame, initial: DataFrame | None = None) -> DataFrame:
    """Fold landed team records of all competitions into ``raw_teams``."""
    checked = _checked(team_feed, feeds.TEAM_FIELDS)
    try:
        return _run(warehouse, "raw_teams", RAW_TEAMS, initial, fold_teams, checked)
    finally:
        checked.unpersist()


def ingest_standings(
    warehouse: Warehouse,
    standings_feed: DataFrame,
    match_feed: DataFrame | None,
    initial: DataFrame | None = None,
    matchdays: DataFrame | None = None,
) -> DataFrame:
    """Fold each landed standings payload's TOTAL table into ``raw_standings``.

    Matchdays come from ``matchdays`` when given, else from ``match_feed``.
    """
    return _run(
        warehouse, "raw_standings", RAW_STANDINGS, initial, fold_standings, standings_feed, match_feed, matchdays
    )

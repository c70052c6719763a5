"""Declared schemas of the landing feeds and the keyed raw tables.

Nothing is inferred from data: feeds are read with FEED_SCHEMA and raw tables always carry the
column order and types below.
"""

from __future__ import annotations

from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(spec: str) -> StructType:
    types = {"bigint": LongType(), "int": IntegerType(), "string": StringType(), "ts": TimestampNTZType()}
    fields = []
    for part in spec.split(","):
        name, kind = part.split()
        fields.append(StructField(name, types[kind], True))
    return StructType(fields)


# One landed feed row: one JSON record of one fetched payload.
FEED_SCHEMA = _schema(
    "competition string, season int, batch_id bigint, fetched_at ts, landed_at ts, pos int, record string"
)

RAW_MATCHES = _schema(
    "match_id bigint, competition string, season int, matchday int, status string, utc_date ts,"
    " home_team_id bigint, home_team_name string, away_team_id bigint, away_team_name string,"
    " home_score int, away_score int, winner string, ingested_at ts"
)

RAW_STANDINGS = _schema(
    "id bigint, competition string, season int, matchday int, team_id bigint, team_name string,"
    " position int, played int, won int, draw int, lost int, goals_for int, goals_against int,"
    " goal_difference int, points int, ingested_at ts"
)

RAW_SCORERS = _schema(
    "id bigint, competition string, season int, player_id bigint, player_name string,"
    " nationality string, team_id bigint, team_name string, goals int, assists int, penalties int,"
    " ingested_at ts"
)

RAW_TEAMS = _schema(
    "team_id bigint, team_name string, short_name string, tla string, crest_url string,"
    " address string, website string, founded int, venue string, ingested_at ts"
)

RAW_SCHEMAS = {
    "raw_matches": RAW_MATCHES,
    "raw_standings": RAW_STANDINGS,
    "raw_scorers": RAW_SCORERS,
    "raw_teams": RAW_TEAMS,
}

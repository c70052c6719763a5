"""Small invented league data written as a table folder, for golden and edge-case tests.

All teams, players, matches and payloads here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import SparkSession

from touchline.schemas import FEED_SCHEMA, RAW_MATCHES, RAW_SCORERS, RAW_STANDINGS, RAW_TEAMS

LOADED = dt.datetime(2024, 10, 20, 6, 0)
TEAMS = {1: "Zenith", 2: "Albion", 3: "Marsh", 4: "O'Dell", 5: "Quay"}

# (match_id, kick-off, status, home, away, home_score, away_score)
MATCHES = [
    (101, dt.datetime(2024, 8, 10, 15, 0), "FINISHED", 1, 2, 2, 1),
    (102, dt.datetime(2024, 8, 17, 15, 0), "FINISHED", 2, 3, 0, 0),
    (103, dt.datetime(2024, 8, 31, 23, 30), "FINISHED", 3, 1, 1, 3),
    (104, dt.datetime(2024, 9, 1, 0, 30), "FINISHED", 2, 1, 2, 2),
    (105, dt.datetime(2024, 9, 14, 15, 0), "FINISHED", 1, 3, 0, 1),
    (106, dt.datetime(2024, 9, 21, 15, 0), "FINISHED", 4, 1, 0, 5),
    (107, dt.datetime(2024, 10, 5, 15, 0), "FINISHED", 1, 2, 0, 0),
    (108, dt.datetime(2024, 10, 12, 15, 0), "TIMED", 3, 4, None, None),
    (109, dt.datetime(2024, 10, 19, 15, 0), "AWARDED", 2, 4, 3, 0),
]

# team_id: (founded, position, played, goals_for, points); Quay has no standings row.
TEAM_FACTS = {
    1: (1900, 4, 8, 13, 9),
    2: (1880, 6, 3, 2, 4),
    3: (None, 17, 4, 3, 3),
    4: (2000, 18, 0, 0, 0),
    5: (1950, None, None, None, None),
}

# (player_id, team_id, goals, assists, penalties)
SCORERS = [(11, 1, 80, 5, 23), (12, 1, 10, None, None), (13, 2, 10, 0, 0), (14, 99, 0, 5, 0)]


def winner(h, a):
    if h is None or a is None:
        return None
    return "HOME_TEAM" if h > a else "AWAY_TEAM" if a > h else "DRAW"


def raw_tables(spark: SparkSession) -> dict:
    matches = [
        (m, "XL", 2024, m - 100, st, ko, h, TEAMS[h], a, TEAMS[a], hs, as_, winner(hs, as_), LOADED)
        for m, ko, st, h, a, hs, as_ in MATCHES
    ]
    teams = [
        (t, name, name[:3], name[:3].upper(), None, None, None, TEAM_FACTS[t][0], f"{name} Park", LOADED)
        for t, name in TEAMS.items()
    ]
    standings = [
        (t, "XL", 2024, 9, t, TEAMS[t], pos, played, None, None, None, gf, None, None, pts, LOADED)
        for t, (_, pos, played, gf, pts) in TEAM_FACTS.items()
        if pos is not None
    ]
    scorers = [
        (p, "XL", 2024, p, f"Player {p}", None, t, TEAMS.get(t, "Unlisted"), g, a, pen, LOADED)
        for p, t, g, a, pen in SCORERS
    ]
    return {
        "raw_matches": spark.createDataFrame(matches, RAW_MATCHES),
        "raw_teams": spark.createDataFrame(teams, RAW_TEAMS),
        "raw_standings": spark.createDataFrame(standings, RAW_STANDINGS),
        "raw_scorers": spark.createDataFrame(scorers, RAW_SCORERS),
    }


def write_folder(root: str, tables: dict) -> str:
    """Write DataFrames as ``<name>.parquet`` into a new folder under ``root``."""
    folder = os.path.join(root, f"tables-{uuid.uuid4().hex[:8]}")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


# -- landed feed rows -------------------------------------------------------------------------


def match_record(match_id, ko, status, home, away, hs, as_, matchday="auto", names=None, **drop):
    """One match as the feed sends it; ``drop`` names keys to leave out."""
    names = names or TEAMS
    rec = {
        "id": match_id,
        "matchday": match_id - 100 if matchday == "auto" else matchday,
        "status": status,
        "utcDate": ko.strftime("%Y-%m-%dT%H:%M:%SZ"),
        "homeTeam": {"id": home, "name": names[home]},
        "awayTeam": {"id": away, "name": names[away]},
        "score": {"winner": winner(hs, as_), "fullTime": {"home": hs, "away": as_}},
    }
    for key in drop:
        rec.pop(key, None)
    if matchday is None and "matchday_absent" in drop:
        rec.pop("matchday", None)
    return json.dumps(rec)


def feed_rows(spark: SparkSession, batches, competition="XL", season=2024):
    """Feed rows from ``[(batch_id, fetched_at, landed_at, [record text or None, ...]), ...]``."""
    rows = []
    for batch_id, fetched, landed, records in batches:
        if not records:
            rows.append((competition, season, batch_id, fetched, landed, None, None))
        for pos, rec in enumerate(records):
            rows.append((competition, season, batch_id, fetched, landed, pos, rec))
    return spark.createDataFrame(rows, FEED_SCHEMA)


def empty_feed(spark: SparkSession):
    return spark.createDataFrame([], FEED_SCHEMA)

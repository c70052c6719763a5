"""Team ratings from results and strength of opponents."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCHEMA = (
    "competition string, season int, team_id bigint, team_name string, played bigint, won bigint, drawn bigint, "
    "lost bigint, rating double, opponent_rating double"
)


def _rated(pairs: pd.DataFrame) -> pd.DataFrame:
    """Solve the ratings of one competition and season from its counts per pair of teams."""
    ids, team = np.unique(pairs["team_id"], return_inverse=True)
    opponent = np.searchsorted(ids, pairs["opponent_id"])
    met = np.zeros((len(ids), len(ids)))
    met[team, opponent] = pairs["played"]
    teams = pairs.groupby("team_id", sort=True).agg(
        team_name=("team_name", "max"), played=("played", "sum"), won=("won", "sum"), lost=("lost", "sum")
    ).reset_index()
    played = teams["played"].to_numpy()
    rating = np.linalg.solve(np.diag(2.0 + played) - met, 1 + (teams["won"] - teams["lost"]).to_numpy() / 2)
    return teams.assign(
        competition=pairs["competition"].iloc[0],
        season=pairs["season"].iloc[0],
        drawn=teams["played"] - teams["won"] - teams["lost"],
        rating=rating,
        opponent_rating=met @ rating / played,
    )[[column.split()[0] for column in SCHEMA.split(", ")]]


def team_ratings(stg_matches: DataFrame) -> DataFrame:
    """Ratings around 0.5 per competition and season: a win counts more against a strong opponent.

    (2 + played) x rating = 1 + (won - lost) / 2 + the sum of the opponents' ratings, for all teams at once.
    Matches are counted per pair of teams first, so what one task solves grows with the teams of a league only.
    """
    matches = stg_matches.filter(F.col("home_team_id") != F.col("away_team_id"))

    def side(team: str, opponent: str) -> Column:
        return F.struct(
            F.col(f"{team}_team_id").alias("team_id"),
            F.col(f"{team}_team_name").alias("team_name"),
            F.col(f"{opponent}_team_id").alias("opponent_id"),
            (F.col("result") == team.upper()).alias("is_won"),
            (F.col("result") == opponent.upper()).alias("is_lost"),
        )

    sides = matches.select("competition", "season", F.inline(F.array(side("home", "away"), side("away", "home"))))
    pairs = sides.groupBy("competition", "season", "team_id", "opponent_id").agg(
        F.coalesce(F.max("team_name"), F.lit("")).alias("team_name"),
        F.count("*").alias("played"), F.count_if("is_won").alias("won"), F.count_if("is_lost").alias("lost"),
    )
    rated = pairs.groupBy("competition", "season").applyInPandas(_rated, SCHEMA)
    return rated.withColumn("team_name", F.nullif("team_name", F.lit("")))

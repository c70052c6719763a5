"""Staging models: row-wise derived columns over the raw tables.

Each is a lazy projection, so it folds into whatever mart reads it. With ``scope=True`` the
competition and season columns that the single-season models drop are carried through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.numeric import exact_ratio

FINISHED = "FINISHED"
AS_OF_YEAR = 2024


def match_result(home: Column, away: Column) -> Column:
    """HOME or AWAY by the higher score, otherwise DRAW (a missing score is a DRAW)."""
    return F.when(home > away, F.lit("HOME")).when(away > home, F.lit("AWAY")).otherwise(F.lit("DRAW"))


def finished_matches(raw_matches: DataFrame) -> DataFrame:
    """Matches whose status is exactly FINISHED (an AWARDED match does not count)."""
    return raw_matches.filter(F.col("status") == F.lit(FINISHED))


def stg_matches(raw_matches: DataFrame) -> DataFrame:
    """Finished matches with total goals, absolute goal difference and the result."""
    return finished_matches(raw_matches).select(
        "match_id",
        "competition",
        "season",
        "matchday",
        "status",
        F.col("utc_date").alias("match_date"),
        "home_team_id",
        "home_team_name",
        "away_team_id",
        "away_team_name",
        "home_score",
        "away_score",
        "winner",
        (F.col("home_score") + F.col("away_score")).alias("total_goals"),
        F.abs(F.col("home_score") - F.col("away_score")).alias("goal_difference"),
        match_result(F.col("home_score"), F.col("away_score")).alias("result"),
        "ingested_at",
    )


def stg_standings(raw_standings: DataFrame) -> DataFrame:
    """Standings with points and goals per game, exact and rounded half up to 2 places."""
    return raw_standings.select(
        "id",
        "competition",
        "season",
        "matchday",
        "team_id",
        "team_name",
        "position",
        "played",
        "won",
        "draw",
        "lost",
        "goals_for",
        "goals_against",
        "goal_difference",
        "points",
        exact_ratio(F.col("points"), F.col("played"), 2).alias("points_per_game"),
        exact_ratio(F.col("goals_for"), F.col("played"), 2).alias("goals_per_game"),
        "ingested_at",
    )


def stg_scorers(raw_scorers: DataFrame, scope: bool = False) -> DataFrame:
    """Scorers with non-penalty goals and goal contributions; NULL operands give NULL."""
    scope_cols = ["competition", "season"] if scope else []
    return raw_scorers.select(
        *scope_cols,
        "player_id",
        "player_name",
        "nationality",
        "team_id",
        "team_name",
        "goals",
        "assists",
        "penalties",
        (F.col("goals") - F.col("penalties")).alias("non_penalty_goals"),
        (F.col("goals") + F.col("assists")).alias("goal_contributions"),
        "ingested_at",
    )


def stg_teams(raw_teams: DataFrame, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Teams with years since founding as of ``as_of_year``."""
    return raw_teams.select(
        "team_id",
        "team_name",
        "short_name",
        "tla",
        "crest_url",
        "address",
        "website",
        "founded",
        "venue",
        (F.lit(as_of_year) - F.col("founded")).cast("int").alias("years_since_founding"),
        "ingested_at",
    )

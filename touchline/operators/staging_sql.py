"""DuckDB statements of the staging models, over the raw tables registered as views."""


def half_up(n: str, d: str, places: int, percent: bool = False) -> str:
    """Exact ``round(n / d [* 100], places)`` rounded half up for n >= 0, as integer arithmetic."""
    scale = 10**places * (100 if percent else 1)
    return (
        f"(CASE WHEN ({d}) <> 0 THEN ((2 * CAST({n} AS HUGEINT) * {scale} + ({d})) // (2 * ({d})))::DOUBLE"
        f" / {10**places} END)"
    )


STG_MATCHES_SQL = """
SELECT match_id, competition, season, matchday, status, utc_date AS match_date,
       home_team_id, home_team_name, away_team_id, away_team_name, home_score, away_score, winner,
       home_score + away_score AS total_goals, abs(home_score - away_score) AS goal_difference,
       CASE WHEN home_score > away_score THEN 'HOME' WHEN away_score > home_score THEN 'AWAY' ELSE 'DRAW' END AS result,
       ingested_at
FROM raw_matches
WHERE status = 'FINISHED'
"""

STG_STANDINGS_SQL = f"""
SELECT id, competition, season, matchday, team_id, team_name, position, played, won, draw, lost,
       goals_for, goals_against, goal_difference, points,
       {half_up('points', 'played', 2)} AS points_per_game,
       {half_up('goals_for', 'played', 2)} AS goals_per_game,
       ingested_at
FROM raw_standings
"""

STG_SCORERS_SQL = """
SELECT player_id, player_name, nationality, team_id, team_name, goals, assists, penalties,
       goals - penalties AS non_penalty_goals, goals + assists AS goal_contributions, ingested_at
FROM raw_scorers
"""

SCOPED_STG_SCORERS_SQL = """
SELECT competition, season, player_id, player_name, nationality, team_id, team_name, goals, assists, penalties,
       goals - penalties AS non_penalty_goals, goals + assists AS goal_contributions, ingested_at
FROM raw_scorers
"""

STG_TEAMS_SQL = """
SELECT team_id, team_name, short_name, tla, crest_url, address, website, founded, venue,
       CAST(2024 - founded AS INTEGER) AS years_since_founding, ingested_at
FROM raw_teams
"""

SQL = {
    "stg_matches": STG_MATCHES_SQL,
    "stg_standings": STG_STANDINGS_SQL,
    "stg_scorers": STG_SCORERS_SQL,
    "stg_teams": STG_TEAMS_SQL,
}

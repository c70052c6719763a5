"""DuckDB statements of the reports, built on the mart statements."""

from touchline.operators.marts_sql import (
    dim_teams_sql,
    fct_form_table_sql,
    fct_head_to_head_sql,
    fct_monthly_goals_sql,
    fct_player_performance_sql,
    fct_team_performance_sql,
)
from touchline.operators.staging_sql import STG_MATCHES_SQL, STG_STANDINGS_SQL, half_up

FORM_COLUMNS = (
    "form_rank, team_name, form_string, form_points, form_wins, form_draws, form_losses, "
    "form_goals_for, form_goals_against, form_goal_difference"
)
SCORER_COLUMNS = (
    "goals_rank AS rank, player_name, team_name, goals, assists, penalties, non_penalty_goals, "
    "goal_contributions, penalty_pct, team_goals_rank"
)


def settled(columns: str) -> str:
    """Every output column ascending, NULL last: the final tiebreak the reports use."""
    return ", ".join(f"{c.strip()} ASC NULLS LAST" for c in columns.split(","))


SCORER_OUTPUT = (
    "goals_rank, player_name, team_name, goals, assists, penalties, non_penalty_goals, goal_contributions, "
    "penalty_pct, team_goals_rank"
)
SCORER_ORDER = (
    "goals DESC NULLS FIRST, player_id ASC NULLS LAST, team_id ASC NULLS LAST, team_name ASC NULLS LAST, "
    + settled(SCORER_OUTPUT)
)
LEAGUE_COLUMNS = "position, team_name, played, won, draw, lost, goals_for, goals_against, goal_difference, points"
PERFORMANCE_COLUMNS = (
    "team_name, total_games, total_wins, total_draws, total_losses, total_goals_for, total_goals_against, "
    "goal_difference, total_points, points_per_game, home_wins, away_wins"
)
DIRECTORY_COLUMNS = (
    "team_name, short_name, venue, founded, years_since_founding, current_position, current_points, "
    "matches_played, league_tier"
)

LEAGUE_TABLE_SQL = f"""
WITH s AS ({STG_STANDINGS_SQL})
SELECT {LEAGUE_COLUMNS}
FROM s ORDER BY position ASC NULLS LAST, team_id ASC NULLS LAST, {settled(LEAGUE_COLUMNS)}
"""

SCOPED_LEAGUE_TABLE_SQL = f"""
WITH s AS ({STG_STANDINGS_SQL})
SELECT competition, season, {LEAGUE_COLUMNS}
FROM s ORDER BY competition ASC NULLS LAST, season ASC NULLS LAST, position ASC NULLS LAST, team_id ASC NULLS LAST,
         {settled(LEAGUE_COLUMNS)}
"""

FORM_TABLE_SQL = f"""
WITH f AS ({fct_form_table_sql()})
SELECT {FORM_COLUMNS} FROM f ORDER BY form_rank ASC NULLS LAST, team_id ASC NULLS LAST, team_name ASC NULLS LAST, {settled(FORM_COLUMNS)}
"""

TOP_FORM_SQL = f"""
WITH f AS ({fct_form_table_sql()})
SELECT {FORM_COLUMNS} FROM f ORDER BY form_rank, team_id, team_name LIMIT 10
"""

SCOPED_TOP_FORM_SQL = f"""
WITH f AS ({fct_form_table_sql(scope=True)}),
r AS (SELECT *, row_number() OVER (PARTITION BY competition, season ORDER BY form_rank, team_id, team_name) AS place FROM f)
SELECT competition, season, {FORM_COLUMNS} FROM r WHERE place <= 10 ORDER BY competition, season, place
"""

TOP_SCORERS_SQL = f"""
WITH p AS ({fct_player_performance_sql()})
SELECT {SCORER_COLUMNS} FROM p ORDER BY {SCORER_ORDER} LIMIT 20
"""

SCOPED_TOP_SCORERS_SQL = f"""
WITH p AS ({fct_player_performance_sql(scope=True)}),
r AS (SELECT *, row_number() OVER (PARTITION BY competition, season ORDER BY {SCORER_ORDER}) AS place FROM p)
SELECT competition, season, {SCORER_COLUMNS} FROM r WHERE place <= 20 ORDER BY competition, season, place
"""

SCORER_GOAL_BREAKDOWN_SQL = f"""
WITH p AS ({fct_player_performance_sql()}),
top AS (SELECT CAST(row_number() OVER (ORDER BY {SCORER_ORDER}) AS INTEGER) AS place, player_name,
               non_penalty_goals, penalties FROM p ORDER BY {SCORER_ORDER} LIMIT 10)
SELECT place, player_name, measure, value FROM (
  SELECT place, player_name, 'non_penalty_goals' AS measure, non_penalty_goals AS value FROM top
  UNION ALL
  SELECT place, player_name, 'penalties' AS measure, penalties AS value FROM top)
ORDER BY place, measure ASC
"""

TEAM_PERFORMANCE_TABLE_SQL = f"""
WITH p AS ({fct_team_performance_sql()})
SELECT {PERFORMANCE_COLUMNS}
FROM p ORDER BY total_points DESC NULLS FIRST, team_id ASC NULLS LAST, {settled(PERFORMANCE_COLUMNS)}
"""

TEAMS_DIRECTORY_SQL = f"""
WITH d AS ({dim_teams_sql()})
SELECT {DIRECTORY_COLUMNS} FROM d ORDER BY current_position ASC NULLS LAST, team_id ASC NULLS LAST, {settled(DIRECTORY_COLUMNS)}
"""

TEAMS_BY_FOUNDING_SQL = f"""
WITH d AS ({dim_teams_sql()})
SELECT {DIRECTORY_COLUMNS} FROM d
ORDER BY founded ASC NULLS LAST, team_id ASC NULLS LAST, {settled(DIRECTORY_COLUMNS)}
"""

TEAM_NAMES_SQL = f"""
WITH d AS ({dim_teams_sql()}), n AS (SELECT DISTINCT team_name FROM d)
SELECT team_name FROM n ORDER BY team_name COLLATE en ASC NULLS LAST, team_name
"""

TIER_OPTIONS_SQL = f"""
WITH d AS ({dim_teams_sql()})
SELECT league_tier, min(current_position) AS first_position FROM d GROUP BY league_tier
ORDER BY first_position ASC NULLS LAST, league_tier
"""

TIER_DISTRIBUTION_SQL = f"""
WITH d AS ({dim_teams_sql()}),
c AS (SELECT league_tier, count(*) AS teams FROM d GROUP BY league_tier),
t AS (SELECT sum(teams) AS everyone FROM c)
SELECT league_tier, teams, {half_up('teams', 'everyone', 1, percent=True)} AS share
FROM c, t ORDER BY teams DESC, league_tier
"""

RECENT_ORDER = "match_date DESC NULLS FIRST, match_id DESC"

RECENT_MATCHES_SQL = f"""
WITH stg AS ({STG_MATCHES_SQL})
SELECT match_date, home_team_name, home_score, away_score, away_team_name, result, total_goals
FROM stg ORDER BY {RECENT_ORDER} LIMIT 50
"""

GOALS_HISTOGRAM_SQL = f"""
WITH stg AS ({STG_MATCHES_SQL}),
r AS (SELECT total_goals FROM stg ORDER BY {RECENT_ORDER} LIMIT 50),
v AS (SELECT total_goals AS g FROM r WHERE total_goals IS NOT NULL),
b AS (SELECT min(g) AS lo, CAST(ceil((max(g) - min(g) + 1) / 10.0) AS INTEGER) AS width FROM v)
SELECT CAST(lo + ((g - lo) // width) * width AS INTEGER) AS bin_start,
       CAST(lo + ((g - lo) // width) * width + width AS INTEGER) AS bin_end, count(*) AS matches
FROM v, b GROUP BY ALL ORDER BY bin_start
"""

MONTHLY_TRENDS_SQL = f"""
WITH m AS ({fct_monthly_goals_sql()})
SELECT * FROM m ORDER BY month ASC NULLS LAST
"""

MONTHLY_HOME_AWAY_SQL = f"""
WITH m AS ({fct_monthly_goals_sql()})
SELECT month, side, goals FROM (
  SELECT month, 'home_goals' AS side, home_goals AS goals FROM m
  UNION ALL
  SELECT month, 'away_goals' AS side, away_goals AS goals FROM m)
ORDER BY month ASC NULLS LAST, side DESC
"""

# The pair that met most often, asked for second-named team first.
_PAIR = f"""
h AS ({fct_head_to_head_sql()}),
ask AS (SELECT team_b_name AS a, team_a_name AS b FROM h
        WHERE team_a_name IS NOT NULL AND team_b_name IS NOT NULL
        ORDER BY total_matches DESC, team_a_name, team_b_name, team_a_id, team_b_id LIMIT 1),
row AS (SELECT h.*, ask.a, ask.b FROM h, ask
        WHERE ask.a <> ask.b AND ((team_a_name = ask.a AND team_b_name = ask.b) OR (team_a_name = ask.b AND team_b_name = ask.a))
        ORDER BY team_a_id ASC NULLS LAST, team_b_id ASC NULLS LAST LIMIT 1),
pair AS (
  SELECT a AS team_1_name, b AS team_2_name, total_matches,
         CASE WHEN team_a_name = a THEN team_a_wins ELSE team_b_wins END AS team_1_wins, draws,
         CASE WHEN team_a_name = a THEN team_b_wins ELSE team_a_wins END AS team_2_wins,
         CASE WHEN team_a_name = a THEN team_a_goals ELSE team_b_goals END AS team_1_goals,
         CASE WHEN team_a_name = a THEN team_b_goals ELSE team_a_goals END AS team_2_goals,
         total_goals, avg_goals_per_match, first_meeting, last_meeting
  FROM row)
"""

HEAD_TO_HEAD_PAIR_SQL = f"""
WITH {_PAIR}
SELECT * FROM pair
"""

HEAD_TO_HEAD_OUTCOMES_SQL = f"""
WITH {_PAIR},
long AS (
  SELECT 0 AS i, team_1_name || ' Wins' AS outcome, team_1_wins AS matches, total_matches FROM pair
  UNION ALL SELECT 1, 'Draws', draws, total_matches FROM pair
  UNION ALL SELECT 2, team_2_name || ' Wins', team_2_wins, total_matches FROM pair)
SELECT outcome, matches, {half_up('matches', 'total_matches', 1, percent=True)} AS share FROM long ORDER BY i
"""

SQL = {
    "league_table": LEAGUE_TABLE_SQL,
    "scoped_league_table": SCOPED_LEAGUE_TABLE_SQL,
    "form_table": FORM_TABLE_SQL,
    "top_form": TOP_FORM_SQL,
    "scoped_top_form": SCOPED_TOP_FORM_SQL,
    "top_scorers": TOP_SCORERS_SQL,
    "scoped_top_scorers": SCOPED_TOP_SCORERS_SQL,
    "scorer_goal_breakdown": SCORER_GOAL_BREAKDOWN_SQL,
    "team_performance_table": TEAM_PERFORMANCE_TABLE_SQL,
    "teams_directory": TEAMS_DIRECTORY_SQL,
    "teams_by_founding": TEAMS_BY_FOUNDING_SQL,
    "team_names": TEAM_NAMES_SQL,
    "tier_options": TIER_OPTIONS_SQL,
    "tier_distribution": TIER_DISTRIBUTION_SQL,
    "recent_matches": RECENT_MATCHES_SQL,
    "goals_histogram": GOALS_HISTOGRAM_SQL,
    "monthly_trends": MONTHLY_TRENDS_SQL,
    "monthly_home_away": MONTHLY_HOME_AWAY_SQL,
    "head_to_head_pair": HEAD_TO_HEAD_PAIR_SQL,
    "head_to_head_outcomes": HEAD_TO_HEAD_OUTCOMES_SQL,
}

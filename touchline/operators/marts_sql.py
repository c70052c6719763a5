"""DuckDB statements of the marts, built on the staging statements.

Name comparisons use DuckDB's ICU ``en`` collation, which orders like Unicode root collation.
"""

from touchline.operators.staging_sql import (
    SCOPED_STG_SCORERS_SQL,
    STG_MATCHES_SQL,
    STG_SCORERS_SQL,
    STG_STANDINGS_SQL,
    STG_TEAMS_SQL,
    half_up,
)


def _scope(scope: bool, prefix: str = "") -> str:
    return f"{prefix}competition, {prefix}season, " if scope else ""


def team_match_log_sql(scope: bool = False) -> str:
    s = _scope(scope)
    return f"""
WITH stg AS ({STG_MATCHES_SQL})
SELECT {s}match_id, true AS is_home, match_date, matchday, home_team_id AS team_id, home_team_name AS team_name,
       CASE result WHEN 'HOME' THEN 'W' WHEN 'AWAY' THEN 'L' ELSE 'D' END AS result_code,
       CASE result WHEN 'HOME' THEN 3 WHEN 'AWAY' THEN 0 ELSE 1 END AS points,
       home_score AS goals_for, away_score AS goals_against
FROM stg
UNION ALL
SELECT {s}match_id, false AS is_home, match_date, matchday, away_team_id AS team_id, away_team_name AS team_name,
       CASE result WHEN 'AWAY' THEN 'W' WHEN 'HOME' THEN 'L' ELSE 'D' END AS result_code,
       CASE result WHEN 'AWAY' THEN 3 WHEN 'HOME' THEN 0 ELSE 1 END AS points,
       away_score AS goals_for, home_score AS goals_against
FROM stg
"""


def dim_teams_sql(scope: bool = False) -> str:
    return f"""
WITH t AS ({STG_TEAMS_SQL}), s AS ({STG_STANDINGS_SQL})
SELECT {_scope(scope, 's.')}t.team_id, t.team_name, t.short_name, t.tla, t.crest_url, t.address, t.website, t.founded, t.venue,
       t.years_since_founding, s.position AS current_position, s.points AS current_points, s.played AS matches_played,
       CASE WHEN s.position <= 4 THEN 'Champions League' WHEN s.position <= 6 THEN 'Europa League'
            WHEN s.position >= 18 THEN 'Relegation Zone' ELSE 'Mid-Table' END AS league_tier
FROM t LEFT JOIN s ON t.team_id = s.team_id
"""


def fct_team_performance_sql(scope: bool = False) -> str:
    s = _scope(scope)
    hs = _scope(scope, "h.")
    on = "h.competition = a.competition AND h.season = a.season AND " if scope else ""
    return f"""
WITH stg AS ({STG_MATCHES_SQL}),
home AS (
  SELECT {s}home_team_id AS team_id, home_team_name AS team_name, count(*) AS games,
         count(*) FILTER (WHERE result = 'HOME') AS wins, count(*) FILTER (WHERE result = 'DRAW') AS draws,
         count(*) FILTER (WHERE result = 'AWAY') AS losses,
         CAST(sum(home_score) AS BIGINT) AS gf, CAST(sum(away_score) AS BIGINT) AS ga
  FROM stg GROUP BY ALL),
away AS (
  SELECT {s}away_team_id AS team_id, away_team_name AS team_name, count(*) AS games,
         count(*) FILTER (WHERE result = 'AWAY') AS wins, count(*) FILTER (WHERE result = 'DRAW') AS draws,
         count(*) FILTER (WHERE result = 'HOME') AS losses,
         CAST(sum(away_score) AS BIGINT) AS gf, CAST(sum(home_score) AS BIGINT) AS ga
  FROM stg GROUP BY ALL),
j AS (
  SELECT {hs}h.team_id, h.team_name,
         h.games + a.games AS total_games, h.wins + a.wins AS total_wins, h.draws + a.draws AS total_draws,
         h.losses + a.losses AS total_losses, h.gf + a.gf AS total_goals_for, h.ga + a.ga AS total_goals_against,
         3 * (h.wins + a.wins) + h.draws + a.draws AS total_points,
         h.wins AS home_wins, h.draws AS home_draws, h.losses AS home_losses,
         a.wins AS away_wins, a.draws AS away_draws, a.losses AS away_losses
  FROM home h JOIN away a ON {on}h.team_id = a.team_id)
SELECT *, total_goals_for - total_goals_against AS goal_difference,
       {half_up('total_points', 'total_games', 2)} AS points_per_game
FROM j
"""


def fct_player_performance_sql(scope: bool = False) -> str:
    s = _scope(scope)
    part = "PARTITION BY competition, season " if scope else ""
    team_part = "PARTITION BY competition, season, team_id " if scope else "PARTITION BY team_id "
    scorers = SCOPED_STG_SCORERS_SQL if scope else STG_SCORERS_SQL
    return f"""
WITH sc AS ({scorers}), t AS ({STG_TEAMS_SQL}),
p AS (
  SELECT {_scope(scope, 'sc.')}sc.player_id, sc.player_name, sc.nationality, sc.team_id, sc.team_name,
         t.short_name AS team_short_name, t.venue, sc.goals, sc.assists, sc.penalties, sc.non_penalty_goals,
         sc.goal_contributions, {half_up('sc.penalties', 'sc.goals', 1, percent=True)} AS penalty_pct
  FROM sc LEFT JOIN t ON sc.team_id = t.team_id)
SELECT {s}player_id, player_name, nationality, team_id, team_name, team_short_name, venue, goals, assists, penalties,
       non_penalty_goals, goal_contributions, penalty_pct,
       rank() OVER ({part}ORDER BY goals DESC NULLS FIRST) AS goals_rank,
       rank() OVER ({part}ORDER BY assists DESC NULLS FIRST) AS assists_rank,
       rank() OVER ({part}ORDER BY goal_contributions DESC NULLS FIRST) AS contributions_rank,
       rank() OVER ({team_part}ORDER BY goals DESC NULLS FIRST) AS team_goals_rank
FROM p
"""


def fct_form_table_sql(scope: bool = False, n: int = 5) -> str:
    s = _scope(scope)
    part = "PARTITION BY competition, season " if scope else ""
    return f"""
WITH log AS ({team_match_log_sql(scope)}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {s}team_id ORDER BY match_date DESC NULLS FIRST, match_id DESC, is_home DESC) AS r
  FROM log),
agg AS (
  SELECT {s}team_id, team_name, CAST(sum(points) AS BIGINT) AS form_points,
         count(*) FILTER (WHERE result_code = 'W') AS form_wins, count(*) FILTER (WHERE result_code = 'D') AS form_draws,
         count(*) FILTER (WHERE result_code = 'L') AS form_losses,
         CAST(sum(goals_for) AS BIGINT) AS form_goals_for, CAST(sum(goals_against) AS BIGINT) AS form_goals_against,
         string_agg(result_code, '' ORDER BY r) AS form_string
  FROM ranked WHERE r <= {n} GROUP BY ALL)
SELECT {s}team_id, team_name, form_points, form_wins, form_draws, form_losses, form_goals_for, form_goals_against,
       form_string, form_goals_for - form_goals_against AS form_goal_difference,
       rank() OVER ({part}ORDER BY form_points DESC NULLS FIRST, form_goals_for - form_goals_against DESC NULLS FIRST) AS form_rank
FROM agg
"""


def fct_head_to_head_sql(scope: bool = False) -> str:
    s = _scope(scope)
    return f"""
WITH stg AS ({STG_MATCHES_SQL}),
p AS (
  SELECT *, coalesce(home_team_name COLLATE en < away_team_name COLLATE en, false) AS hf,
            coalesce(home_team_name <> away_team_name, false)
              AND NOT coalesce(home_team_name COLLATE en < away_team_name COLLATE en, false) AS af
  FROM stg),
g AS (
  SELECT {s}CASE WHEN hf THEN home_team_id ELSE away_team_id END AS team_a_id,
         CASE WHEN hf THEN home_team_name ELSE away_team_name END AS team_a_name,
         CASE WHEN hf THEN away_team_id ELSE home_team_id END AS team_b_id,
         CASE WHEN hf THEN away_team_name ELSE home_team_name END AS team_b_name,
         count(*) AS total_matches,
         count(*) FILTER (WHERE (hf AND result = 'HOME') OR (af AND result = 'AWAY')) AS team_a_wins,
         count(*) FILTER (WHERE result = 'DRAW') AS draws,
         count(*) FILTER (WHERE (hf AND result = 'AWAY') OR (af AND result = 'HOME')) AS team_b_wins,
         CAST(sum(CASE WHEN hf THEN home_score ELSE away_score END) AS BIGINT) AS team_a_goals,
         CAST(sum(CASE WHEN hf THEN away_score ELSE home_score END) AS BIGINT) AS team_b_goals,
         max(match_date) AS last_meeting, min(match_date) AS first_meeting
  FROM p GROUP BY ALL)
SELECT *, team_a_goals + team_b_goals AS total_goals,
       {half_up('team_a_goals + team_b_goals', 'total_matches', 2)} AS avg_goals_per_match
FROM g
"""


def fct_monthly_goals_sql(scope: bool = False, high: int = 4) -> str:
    s = _scope(scope)
    return f"""
WITH stg AS ({STG_MATCHES_SQL}),
m AS (
  SELECT {s}CAST(date_trunc('month', match_date) AS DATE) AS month, count(*) AS matches_played,
         CAST(sum(total_goals) AS BIGINT) AS total_goals, CAST(sum(home_score) AS BIGINT) AS home_goals,
         CAST(sum(away_score) AS BIGINT) AS away_goals, count(total_goals) AS scored,
         count(*) FILTER (WHERE total_goals = 0) AS scoreless_draws,
         count(*) FILTER (WHERE total_goals >= {high}) AS high_scoring_games, max(total_goals) AS max_goals_in_match
  FROM stg GROUP BY ALL)
SELECT {s}month, matches_played, total_goals, home_goals, away_goals,
       {half_up('total_goals', 'scored', 2)} AS avg_goals_per_match,
       scoreless_draws, high_scoring_games, max_goals_in_match,
       {half_up('home_goals', 'total_goals', 1, percent=True)} AS home_goal_pct,
       {half_up('high_scoring_games', 'matches_played', 1, percent=True)} AS high_scoring_pct
FROM m
"""


SQL = {
    "team_match_log": team_match_log_sql(),
    "dim_teams": dim_teams_sql(),
    "fct_team_performance": fct_team_performance_sql(),
    "fct_player_performance": fct_player_performance_sql(),
    "fct_form_table": fct_form_table_sql(),
    "fct_head_to_head": fct_head_to_head_sql(),
    "fct_monthly_goals": fct_monthly_goals_sql(),
    "scoped_dim_teams": dim_teams_sql(scope=True),
    "scoped_team_performance": fct_team_performance_sql(scope=True),
    "scoped_player_performance": fct_player_performance_sql(scope=True),
    "scoped_form_table": fct_form_table_sql(scope=True),
    "scoped_head_to_head": fct_head_to_head_sql(scope=True),
    "scoped_monthly_goals": fct_monthly_goals_sql(scope=True),
}

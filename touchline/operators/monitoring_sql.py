"""DuckDB statements of the feed-arrival and standings checks."""

from touchline.operators.marts_sql import team_match_log_sql
from touchline.operators.monitoring import RECONCILED
from touchline.operators.staging_sql import STG_STANDINGS_SQL, half_up

LANDING_DELAY_SQL = " UNION ALL ".join(
    f"""
SELECT '{entity}' AS entity, competition, season, count(*) AS batches,
       count(*) FILTER (WHERE coalesce(late, false)) AS late_batches,
       CAST(max(delay_us) // 1000000 AS BIGINT) AS max_delay_seconds,
       {half_up('sum(delay_us)', 'count(*) * 1000000', 1)} AS mean_delay_seconds
FROM (
  SELECT competition, season,
         landed > min(landed) OVER (PARTITION BY competition, season ORDER BY fetched DESC, batch_id DESC
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS late,
         epoch_us(landed) - epoch_us(fetched) AS delay_us
  FROM (SELECT competition, season, batch_id, min(fetched_at) AS fetched, min(landed_at) AS landed
        FROM {feed} GROUP BY competition, season, batch_id))
GROUP BY competition, season"""
    for entity, feed in (
        ("matches", "match_feed"),
        ("standings", "standings_feed"),
        ("scorers", "scorer_feed"),
        ("teams", "team_feed"),
    )
)

_PAIRS = ", ".join(f"s.{a}, CAST(coalesce(c.{b}, 0) AS BIGINT) AS {b}" for a, b in RECONCILED)
_MISMATCH = ", ".join(f"CASE WHEN s.{a} IS DISTINCT FROM coalesce(c.{b}, 0) THEN '{a}' END" for a, b in RECONCILED)

STANDINGS_VS_RESULTS_SQL = f"""
WITH s AS ({STG_STANDINGS_SQL}),
log AS ({team_match_log_sql(scope=True)}),
c AS (
  SELECT competition, season, team_id, count(*) AS matches_played,
         count(*) FILTER (WHERE result_code = 'W') AS matches_won,
         count(*) FILTER (WHERE result_code = 'D') AS matches_drawn,
         count(*) FILTER (WHERE result_code = 'L') AS matches_lost,
         coalesce(sum(goals_for), 0) AS match_goals_for, coalesce(sum(goals_against), 0) AS match_goals_against,
         3 * count(*) FILTER (WHERE result_code = 'W') + count(*) FILTER (WHERE result_code = 'D') AS match_points
  FROM log GROUP BY competition, season, team_id)
SELECT s.competition, s.season, s.team_id, s.team_name, s.matchday, {_PAIRS},
       list_filter([{_MISMATCH}], lambda x: x IS NOT NULL) AS mismatches
FROM s LEFT JOIN c ON s.competition = c.competition AND s.season = c.season AND s.team_id = c.team_id
"""

SQL = {"landing_delay": LANDING_DELAY_SQL, "standings_vs_results": STANDINGS_VS_RESULTS_SQL}

"""DuckDB statements of the change logs and histories."""

from touchline.operators.feeds import MATCH_FIELDS, TEAM_FIELDS
from touchline.operators.feeds_sql import ACCEPTED_STANDINGS_SQL, checked_sql


def _valid_batches_sql(feed: str, fields) -> str:
    return f"""
c AS (SELECT DISTINCT * FROM ({checked_sql(feed, fields)})),
ok AS (SELECT * FROM c WHERE batch_id NOT IN (SELECT batch_id FROM c WHERE len(reasons) > 0))"""


MATCH_CHANGES_SQL = f"""
WITH {_valid_batches_sql("match_feed", MATCH_FIELDS)},
n AS (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at, batch_id, pos) AS n FROM ok)
SELECT b.match_id, b.competition, b.season, b.batch_id, b.pos, b.fetched_at,
       a.status AS old_status, b.status AS new_status, a.utc_date AS old_utc_date, b.utc_date AS new_utc_date,
       a.home_score AS old_home_score, b.home_score AS new_home_score,
       a.away_score AS old_away_score, b.away_score AS new_away_score,
       coalesce(a.status = 'FINISHED' AND b.status = 'FINISHED'
                AND a.home_score + a.away_score + b.home_score + b.away_score IS NOT NULL
                AND (a.home_score <> b.home_score OR a.away_score <> b.away_score), false) AS is_correction
FROM n AS a JOIN n AS b ON a.match_id = b.match_id AND b.n = a.n + 1
WHERE a.status IS DISTINCT FROM b.status OR a.utc_date IS DISTINCT FROM b.utc_date
   OR a.home_score IS DISTINCT FROM b.home_score OR a.away_score IS DISTINCT FROM b.away_score
"""

_DETAILS = ["team_name", "short_name", "tla", "crest_url", "address", "website", "founded", "venue"]
_KNOWN = ", ".join(f"last_value({c} IGNORE NULLS) OVER w AS {c}" for c in _DETAILS)
_CHANGED = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in _DETAILS)

TEAM_HISTORY_SQL = f"""
WITH {_valid_batches_sql("team_feed", TEAM_FIELDS)},
k AS (SELECT team_id, fetched_at, row_number() OVER w AS n, {_KNOWN} FROM ok
      WINDOW w AS (PARTITION BY team_id ORDER BY fetched_at, batch_id, pos ROWS UNBOUNDED PRECEDING)),
v AS (SELECT b.* FROM k AS b LEFT JOIN k AS a ON a.team_id = b.team_id AND b.n = a.n + 1 WHERE b.n = 1 OR {_CHANGED})
SELECT team_id, CAST(row_number() OVER w AS INTEGER) AS version, {', '.join(_DETAILS)},
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY team_id ORDER BY n)
"""

_STANDING = "position, played, won, draw, lost, goals_for, goals_against, goal_difference, points"

STANDINGS_HISTORY_SQL = f"""
{ACCEPTED_STANDINGS_SQL},
fetches AS (
  SELECT batch_id, row_number() OVER w AS n, lead(fetched_at) OVER w AS next_at
  FROM (SELECT DISTINCT competition, season, batch_id, fetched_at FROM accepted)
  WINDOW w AS (PARTITION BY competition, season ORDER BY fetched_at, batch_id)),
held AS (
  SELECT a.*, n, next_at FROM accepted AS a JOIN fetches USING (batch_id)
  QUALIFY row_number() OVER (PARTITION BY a.batch_id, team_id ORDER BY entry DESC) = 1),
runs AS (  -- within one standing, n less its own row number is the same for fetches without a gap
  SELECT *, n - row_number() OVER (PARTITION BY competition, season, team_id, {_STANDING} ORDER BY n) AS run FROM held)
SELECT competition, season, team_id, arg_max(team_name, n) AS team_name, arg_min(batch_id, n) AS first_batch_id,
       min(fetched_at) AS valid_from, last(next_at ORDER BY n) AS valid_to, count(*) AS snapshots, {_STANDING}
FROM runs GROUP BY competition, season, team_id, run, {_STANDING}
"""

SQL = {
    "match_changes": MATCH_CHANGES_SQL,
    "team_history": TEAM_HISTORY_SQL,
    "standings_history": STANDINGS_HISTORY_SQL,
}

"""DuckDB statements of the ingest jobs: validation, batch refusal and the ordered upsert.

Stored rows sort first (tier 0); incoming rows follow in (fetched_at, batch_id, pos) order.
``first`` and ``last`` with ORDER BY keep NULLs, as the upsert requires.
"""

from touchline.operators.feeds import MATCH_FIELDS, SCORER_FIELDS, TEAM_FIELDS
from touchline.operators.feeds_sql import ACCEPTED_STANDINGS_SQL, SCORER_WHERE, checked_sql
from touchline.plans.ingest import (
    MATCH_KEPT,
    MATCH_OVERWRITTEN,
    SCORER_KEPT,
    SCORER_OVERWRITTEN,
    STANDING_KEPT,
    STANDING_OVERWRITTEN,
    TEAM_KEPT,
    TEAM_OVERWRITTEN,
)
from touchline.schemas import RAW_MATCHES, RAW_SCORERS, RAW_STANDINGS, RAW_TEAMS


def surrogate_id_sql(*key: str) -> str:
    return f"CAST(('0x' || substr(md5(concat_ws(':', {', '.join(key)})), 1, 15)) AS BIGINT)"


def upsert_sql(stored: str, incoming: str, key, kept, overwritten, order, columns) -> str:
    """Fold ``incoming`` (with order columns and landed_at) into ``stored`` rows."""
    value_cols = list(kept) + list(overwritten)
    order_nulls = ", ".join(f"NULL AS {c}" for c in order)
    by = "tier, " + ", ".join(order)
    aggs = [f"first({c} ORDER BY {by}) AS {c}" for c in kept]
    aggs += [f"last({c} ORDER BY {by}) AS {c}" for c in list(overwritten) + ["ingested_at"]]
    return f"""
u AS (
  SELECT {', '.join(key)}, 0 AS tier, {order_nulls}, {', '.join(value_cols)}, ingested_at FROM {stored}
  UNION ALL BY NAME
  SELECT {', '.join(key)}, 1 AS tier, {', '.join(order)}, {', '.join(value_cols)}, landed_at AS ingested_at FROM {incoming}),
merged AS (SELECT {', '.join(key)}, {', '.join(aggs)} FROM u GROUP BY {', '.join(key)})
SELECT {', '.join(columns)} FROM merged
"""


def _record_ingest(feed: str, fields, stored: str, key, kept, overwritten, columns, where="true", new_id=None) -> str:
    id_col = f", {surrogate_id_sql(*key)} AS id" if new_id else ""
    return f"""
WITH c AS ({checked_sql(feed, fields, where)}),
rej AS (SELECT DISTINCT batch_id FROM c WHERE len(reasons) > 0),
acc AS (SELECT *{id_col} FROM c WHERE len(reasons) = 0 AND batch_id NOT IN (SELECT batch_id FROM rej)),
{upsert_sql(stored, "acc", key, kept, overwritten, ["fetched_at", "batch_id", "pos"], columns)}
"""


INGEST_MATCHES_SQL = _record_ingest(
    "match_feed", MATCH_FIELDS, "raw_matches", ["match_id"], MATCH_KEPT, MATCH_OVERWRITTEN, RAW_MATCHES.fieldNames()
)

REBUILD_RAW_MATCHES_SQL = _record_ingest(
    "match_feed",
    MATCH_FIELDS,
    "(SELECT * FROM raw_matches WHERE false)",
    ["match_id"],
    MATCH_KEPT,
    MATCH_OVERWRITTEN,
    RAW_MATCHES.fieldNames(),
)

INGEST_SCORERS_SQL = _record_ingest(
    "scorer_feed",
    SCORER_FIELDS,
    "raw_scorers",
    ["competition", "season", "player_id"],
    SCORER_KEPT,
    SCORER_OVERWRITTEN,
    RAW_SCORERS.fieldNames(),
    where=SCORER_WHERE,
    new_id=True,
)

INGEST_TEAMS_SQL = _record_ingest(
    "team_feed", TEAM_FIELDS, "raw_teams", ["team_id"], TEAM_KEPT, TEAM_OVERWRITTEN, RAW_TEAMS.fieldNames()
)

INGEST_STANDINGS_SQL = f"""
{ACCEPTED_STANDINGS_SQL},
acc AS (SELECT *, {surrogate_id_sql('competition', 'season', 'team_id')} AS id FROM accepted),
{upsert_sql("raw_standings", "acc", ["competition", "season", "team_id"], STANDING_KEPT, STANDING_OVERWRITTEN,
            ["fetched_at", "batch_id", "pos", "entry"], RAW_STANDINGS.fieldNames())}
"""

SQL = {
    "ingest_matches": INGEST_MATCHES_SQL,
    "ingest_scorers": INGEST_SCORERS_SQL,
    "ingest_teams": INGEST_TEAMS_SQL,
    "ingest_standings": INGEST_STANDINGS_SQL,
    "rebuild_raw_matches": REBUILD_RAW_MATCHES_SQL,
    "stream_ingest_matches": INGEST_MATCHES_SQL,
    "stream_ingest_scorers": INGEST_SCORERS_SQL,
    "stream_ingest_teams": INGEST_TEAMS_SQL,
    "stream_ingest_standings": INGEST_STANDINGS_SQL,
}

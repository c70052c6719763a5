"""DuckDB statements of the feed checks and flattenings, over the landing feeds as views.

``json_type`` is NULL for an absent path and 'NULL' for a JSON null, which keeps the two apart
as the Spark jobs do with VARIANT.
"""

from touchline.functions.json import UTC_TIMESTAMP_PATTERN
from touchline.operators.feeds import MATCH_FIELDS, SCORER_FIELDS, STANDING_ENTRY_KEYS, TEAM_FIELDS

_SQL_TYPES = {"int": "INTEGER", "bigint": "BIGINT", "string": "VARCHAR"}


def _text(path: str, doc: str = "record") -> str:
    return f"json_extract_string({doc}, '$.{path}')"


def utc_value(path: str) -> str:
    return f"TRY_CAST(regexp_replace({_text(path)}, '(Z|[+-]00:?00)$', '') AS TIMESTAMP)"


def field_reason(f) -> str:
    jt = f"json_type(record, '$.{f.path}')"
    text = _text(f.path)
    if f.kind == "int":
        wrong = f"NOT ({jt} IN ('UBIGINT', 'BIGINT') AND TRY_CAST({text} AS {_SQL_TYPES[f.sql_type]}) IS NOT NULL)"
    elif f.kind == "str":
        wrong = f"{jt} <> 'VARCHAR'"
    else:
        wrong = (
            f"NOT ({jt} = 'VARCHAR' AND regexp_full_match({text}, '{UTC_TIMESTAMP_PATTERN[1:-1]}')"
            f" AND {utc_value(f.path)} IS NOT NULL)"
        )
    absent = f"'absent:{f.path}'" if f.required else "NULL"
    null = "NULL" if f.nullable else f"'null:{f.path}'"
    limit = f" WHEN length({text}) > {f.limit} THEN 'length:{f.path}'" if f.limit else ""
    return f"CASE WHEN {jt} IS NULL THEN {absent} WHEN {jt} = 'NULL' THEN {null} WHEN {wrong} THEN 'type:{f.path}'{limit} END"


def field_value(f) -> str:
    if f.kind == "utc":
        return f"{utc_value(f.path)} AS {f.column}"
    cast = f"TRY_CAST({_text(f.path)} AS {_SQL_TYPES[f.sql_type]})"
    if f.absent_is_zero:
        return f"CASE WHEN json_type(record, '$.{f.path}') IS NULL THEN 0 ELSE {cast} END AS {f.column}"
    return f"{cast} AS {f.column}"


def checked_sql(feed: str, fields, where: str = "true") -> str:
    """Every landed row with its reasons and typed values; malformed JSON reads as empty."""
    reasons = ", ".join(field_reason(f) for f in fields)
    values = ", ".join(field_value(f) for f in fields)
    return f"""
SELECT competition, season, batch_id, fetched_at, landed_at, pos,
       list_sort(list_distinct(list_filter([{reasons}], lambda x: x IS NOT NULL))) AS reasons, {values}
FROM (SELECT competition, season, batch_id, fetched_at, landed_at, pos,
             CASE WHEN json_valid(record) THEN record END AS record
      FROM {feed} WHERE {where})
"""


def violations_sql(feed: str, fields, where: str = "true") -> str:
    return f"""
SELECT DISTINCT batch_id, pos, competition, season, reasons
FROM ({checked_sql(feed, fields, where)}) WHERE len(reasons) > 0
"""


def flatten_sql(feed: str, fields, where: str = "true") -> str:
    cols = ", ".join(f.column for f in fields)
    return f"""
SELECT DISTINCT batch_id, pos, competition, season, {cols}
FROM ({checked_sql(feed, fields, where)}) WHERE len(reasons) = 0
"""


SCORER_WHERE = "pos < 50"

CURRENT_MATCHDAY_SQL = """
SELECT batch_id, min(competition) AS competition, min(season) AS season,
       max(CASE WHEN json_type(record, '$.matchday') IN ('UBIGINT', 'BIGINT')
                 AND TRY_CAST(json_extract_string(record, '$.matchday') AS INTEGER) <> 0
            THEN TRY_CAST(json_extract_string(record, '$.matchday') AS INTEGER) END) AS current_matchday
FROM (SELECT batch_id, competition, season, CASE WHEN json_valid(record) THEN record END AS record FROM match_feed)
GROUP BY batch_id
"""

_ENTRY_VALUES = ", ".join(
    f"TRY_CAST(json_extract_string(e, '$.{key}') AS INTEGER) AS {col}" for key, col in STANDING_ENTRY_KEYS
)
_ENTRY_LACKS = " OR ".join(
    f"json_type(e, '$.{key}') IS NULL" for key in [k for k, _ in STANDING_ENTRY_KEYS] + ["team.id", "team.name"]
)

STANDINGS_BATCHES_SQL = f"""
WITH f AS (SELECT DISTINCT * FROM standings_feed),
info AS (SELECT batch_id, min(competition) AS competition, min(season) AS season FROM f GROUP BY batch_id),
tot AS (
  SELECT batch_id, pos, fetched_at, landed_at, record FROM f
  WHERE record IS NOT NULL AND json_valid(record) AND json_extract_string(record, '$.type') = 'TOTAL'
  QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY pos) = 1),
idx AS (
  SELECT batch_id, pos, fetched_at, landed_at, record,
         unnest(range(0, CAST(coalesce(json_array_length(record, '$.table'), 0) AS BIGINT))) AS entry
  FROM tot),
e AS (
  SELECT batch_id, pos, fetched_at, landed_at, CAST(entry AS INTEGER) AS entry,
         json_extract(record, '$.table[' || entry || ']') AS e
  FROM idx),
entries AS (
  SELECT batch_id, pos, fetched_at, landed_at, entry,
         ({_ENTRY_LACKS} OR json_type(e, '$.team.id') = 'NULL'
          OR coalesce(length(json_extract_string(e, '$.team.name')), 0) > 100) AS bad_entry,
         TRY_CAST(json_extract_string(e, '$.team.id') AS BIGINT) AS team_id,
         json_extract_string(e, '$.team.name') AS team_name, {_ENTRY_VALUES}
  FROM e),
per_batch AS (
  SELECT tot.batch_id, count(entries.entry) AS n_entries, bool_or(entries.bad_entry) AS any_bad
  FROM tot LEFT JOIN entries ON tot.batch_id = entries.batch_id GROUP BY tot.batch_id),
md AS ({CURRENT_MATCHDAY_SQL}),
batches AS (
  SELECT info.batch_id, info.competition, info.season, md.current_matchday AS matchday,
         list_sort(list_filter([
           CASE WHEN per_batch.n_entries IS NULL THEN 'no_total' END,
           CASE WHEN per_batch.n_entries = 0 THEN 'empty_total' END,
           CASE WHEN md.current_matchday IS NULL THEN 'no_matchday' END,
           CASE WHEN per_batch.any_bad THEN 'bad_entry' END], lambda x: x IS NOT NULL)) AS reasons
  FROM info LEFT JOIN per_batch ON info.batch_id = per_batch.batch_id LEFT JOIN md ON info.batch_id = md.batch_id)
"""

STANDINGS_FEED_VIOLATIONS_SQL = f"""
{STANDINGS_BATCHES_SQL}
SELECT batch_id, competition, season, reasons FROM batches WHERE len(reasons) > 0
"""

_STANDING_COLS = "team_id, team_name, " + ", ".join(c for _, c in STANDING_ENTRY_KEYS)

ACCEPTED_STANDINGS_SQL = f"""
{STANDINGS_BATCHES_SQL},
accepted AS (
  SELECT entries.batch_id, entries.entry, batches.competition, batches.season, entries.fetched_at,
         entries.landed_at, entries.pos, batches.matchday, {', '.join('entries.' + c.strip() for c in _STANDING_COLS.split(','))}
  FROM entries JOIN batches ON entries.batch_id = batches.batch_id WHERE len(batches.reasons) = 0)
"""

FLATTEN_STANDINGS_FEED_SQL = f"""
{ACCEPTED_STANDINGS_SQL}
SELECT batch_id, entry, competition, season, matchday, {_STANDING_COLS} FROM accepted
"""

INGEST_COUNTS_SQL = " UNION ALL ".join(
    f"""
SELECT '{entity}' AS entity, competition, season, count(DISTINCT batch_id) AS batches,
       count(DISTINCT CASE WHEN record IS NOT NULL THEN CAST(batch_id AS VARCHAR) || ':' || CAST(pos AS VARCHAR) END) AS records
FROM {feed} GROUP BY competition, season"""
    for entity, feed in (
        ("matches", "match_feed"),
        ("standings", "standings_feed"),
        ("scorers", "scorer_feed"),
        ("teams", "team_feed"),
    )
)

SQL = {
    "match_feed_violations": violations_sql("match_feed", MATCH_FIELDS),
    "scorer_feed_violations": violations_sql("scorer_feed", SCORER_FIELDS, SCORER_WHERE),
    "team_feed_violations": violations_sql("team_feed", TEAM_FIELDS),
    "standings_feed_violations": STANDINGS_FEED_VIOLATIONS_SQL,
    "flatten_match_feed": flatten_sql("match_feed", MATCH_FIELDS),
    "flatten_scorer_feed": flatten_sql("scorer_feed", SCORER_FIELDS, SCORER_WHERE),
    "flatten_team_feed": flatten_sql("team_feed", TEAM_FIELDS),
    "flatten_standings_feed": FLATTEN_STANDINGS_FEED_SQL,
    "current_matchday": CURRENT_MATCHDAY_SQL,
    "ingest_counts": INGEST_COUNTS_SQL,
}

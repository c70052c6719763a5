"""DuckDB statements of the column-test reports."""

from touchline.operators.marts_sql import (
    dim_teams_sql,
    fct_form_table_sql,
    fct_head_to_head_sql,
    fct_monthly_goals_sql,
    fct_player_performance_sql,
    fct_team_performance_sql,
)
from touchline.operators.quality import MART_TESTS, STAGING_TESTS
from touchline.operators.staging_sql import (
    SCOPED_STG_SCORERS_SQL,
    STG_MATCHES_SQL,
    STG_SCORERS_SQL,
    STG_STANDINGS_SQL,
    STG_TEAMS_SQL,
)

STAGING_MODELS = (
    f"stg_matches AS ({STG_MATCHES_SQL}), stg_standings AS ({STG_STANDINGS_SQL}), "
    f"stg_scorers AS ({STG_SCORERS_SQL}), stg_teams AS ({STG_TEAMS_SQL})"
)
MART_MODELS = (
    f"fct_team_performance AS ({fct_team_performance_sql()}), "
    f"fct_player_performance AS ({fct_player_performance_sql()}), "
    f"fct_form_table AS ({fct_form_table_sql()}), fct_head_to_head AS ({fct_head_to_head_sql()}), "
    f"dim_teams AS ({dim_teams_sql()}), fct_monthly_goals AS ({fct_monthly_goals_sql()})"
)


def _failures(model: str, column: str, test: str, values, scope: str = "") -> str:
    if test == "unique":
        return (
            f"(SELECT count(*) FROM (SELECT {scope}{column} FROM {model} WHERE {column} IS NOT NULL "
            f"GROUP BY ALL HAVING count(*) > 1))"
        )
    if test == "not_null":
        return f"(SELECT count(*) FROM {model} WHERE {column} IS NULL)"
    listed = ", ".join(f"'{v}'" for v in values)
    return f"(SELECT count(DISTINCT {column}) FROM {model} WHERE {column} IS NOT NULL AND {column} NOT IN ({listed}))"


def report_sql(models: str, tests, scoped: frozenset = frozenset()) -> str:
    rows = " UNION ALL ".join(
        f"SELECT {i} AS i, '{m}' AS model, '{c}' AS column_name, '{t}' AS test, "
        f"CAST({_failures(m, c, t, v, 'competition, season, ' if m in scoped else '')} AS BIGINT) AS failures"
        for i, (m, c, t, v) in enumerate(tests)
    )
    return f"""
WITH {models}, r AS ({rows})
SELECT model, column_name, test, failures, failures = 0 AS passed FROM r ORDER BY i
"""


def _offending(model: str, column: str, test: str, values) -> str:
    head = f"SELECT '{model}' AS model, '{column}' AS column_name, '{test}' AS test"
    if test == "unique":
        return (
            f"{head}, CAST({column} AS VARCHAR) AS value, count(*) AS rows FROM {model} "
            f"WHERE {column} IS NOT NULL GROUP BY {column} HAVING count(*) > 1"
        )
    if test == "not_null":
        return f"{head}, NULL AS value, count(*) AS rows FROM {model} WHERE {column} IS NULL HAVING count(*) > 0"
    listed = ", ".join(f"'{v}'" for v in values)
    return (
        f"{head}, CAST({column} AS VARCHAR) AS value, count(*) AS rows FROM {model} "
        f"WHERE {column} IS NOT NULL AND {column} NOT IN ({listed}) GROUP BY {column}"
    )


STAGING_TEST_FAILURES_SQL = f"""
WITH {STAGING_MODELS}
{' UNION ALL '.join(_offending(*t) for t in STAGING_TESTS)}
"""

SCOPED_MODELS = (
    f"stg_matches AS ({STG_MATCHES_SQL}), stg_standings AS ({STG_STANDINGS_SQL}), "
    f"stg_scorers AS ({SCOPED_STG_SCORERS_SQL}), stg_teams AS ({STG_TEAMS_SQL}), "
    f"fct_team_performance AS ({fct_team_performance_sql(scope=True)}), "
    f"fct_player_performance AS ({fct_player_performance_sql(scope=True)}), "
    f"fct_form_table AS ({fct_form_table_sql(scope=True)}), fct_head_to_head AS ({fct_head_to_head_sql(scope=True)}), "
    f"dim_teams AS ({dim_teams_sql(scope=True)}), fct_monthly_goals AS ({fct_monthly_goals_sql(scope=True)})"
)
# Every scoped model but the team table carries competition and season.
SCOPED = frozenset(
    ["stg_matches", "stg_standings", "stg_scorers", "fct_team_performance", "fct_player_performance",
     "fct_form_table", "fct_head_to_head", "dim_teams", "fct_monthly_goals"]
)


def _scoped_report_sql() -> str:
    staging = report_sql(SCOPED_MODELS, STAGING_TESTS, SCOPED).replace("ORDER BY i", "")
    marts = report_sql(SCOPED_MODELS, MART_TESTS, SCOPED).replace("ORDER BY i", "")
    return f"""
SELECT 'staging' AS layer, * FROM ({staging}) UNION ALL SELECT 'mart' AS layer, * FROM ({marts})
"""


SQL = {
    "scoped_quality_report": _scoped_report_sql(),
    "staging_quality_report": report_sql(STAGING_MODELS, STAGING_TESTS),
    "mart_quality_report": report_sql(MART_MODELS, MART_TESTS),
    "staging_test_failures": STAGING_TEST_FAILURES_SQL,
}

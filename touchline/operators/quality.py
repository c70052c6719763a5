"""Column tests on models: unique, not_null and accepted_values.

A test passes when it finds nothing. Every test runs even when another fails. Each model is read once:
every row gives one value per test, and one grouping counts the values of all tests of all models.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# (model, column, test, accepted values) for the staging models.
STAGING_TESTS = (
    ("stg_matches", "match_id", "unique", None),
    ("stg_matches", "match_id", "not_null", None),
    ("stg_matches", "home_team_name", "not_null", None),
    ("stg_matches", "away_team_name", "not_null", None),
    ("stg_matches", "home_score", "not_null", None),
    ("stg_matches", "away_score", "not_null", None),
    ("stg_matches", "result", "accepted_values", ("HOME", "AWAY", "DRAW")),
    ("stg_standings", "team_id", "unique", None),
    ("stg_standings", "team_id", "not_null", None),
    ("stg_standings", "team_name", "not_null", None),
    ("stg_standings", "position", "not_null", None),
    ("stg_standings", "points", "not_null", None),
    ("stg_scorers", "player_id", "unique", None),
    ("stg_scorers", "player_id", "not_null", None),
    ("stg_scorers", "player_name", "not_null", None),
    ("stg_scorers", "goals", "not_null", None),
    ("stg_teams", "team_id", "unique", None),
    ("stg_teams", "team_id", "not_null", None),
    ("stg_teams", "team_name", "not_null", None),
)

# The same for the six marts.
MART_TESTS = (
    ("fct_team_performance", "team_id", "unique", None),
    ("fct_team_performance", "team_id", "not_null", None),
    ("fct_team_performance", "team_name", "not_null", None),
    ("fct_team_performance", "total_points", "not_null", None),
    ("fct_team_performance", "total_games", "not_null", None),
    ("fct_player_performance", "player_id", "unique", None),
    ("fct_player_performance", "player_id", "not_null", None),
    ("fct_player_performance", "player_name", "not_null", None),
    ("fct_player_performance", "goals", "not_null", None),
    ("fct_form_table", "team_id", "unique", None),
    ("fct_form_table", "team_id", "not_null", None),
    ("fct_form_table", "team_name", "not_null", None),
    ("fct_head_to_head", "team_a_id", "not_null", None),
    ("fct_head_to_head", "team_b_id", "not_null", None),
    ("fct_head_to_head", "total_matches", "not_null", None),
    ("dim_teams", "team_id", "unique", None),
    ("dim_teams", "team_id", "not_null", None),
    ("dim_teams", "team_name", "not_null", None),
    ("fct_monthly_goals", "month", "unique", None),
    ("fct_monthly_goals", "month", "not_null", None),
    ("fct_monthly_goals", "matches_played", "not_null", None),
    ("fct_monthly_goals", "total_goals", "not_null", None),
)

Test = tuple[str, str, str, Sequence[str] | None]


def _offences(models: dict[str, DataFrame], tests: Sequence[Test], scope: Sequence[str] = ()) -> DataFrame:
    """The values that fail each test, by its place in ``tests``: (place, value, rows). A not_null test has the value NULL."""

    def values(model: str) -> DataFrame:
        df = models[model]
        within = F.array(*[F.col(c).cast("string") for c in scope if c in df.columns]).cast("array<string>")
        rows = []
        for place, (of, column, test, accepted) in enumerate(tests):
            if of != model:
                continue
            empty = F.col(column).isNull()
            fails = {
                "unique": ~empty,
                "not_null": empty,
                "accepted_values": ~empty & ~F.col(column).isin(list(accepted or ())),
            }[test]
            rows.append(F.when(fails, F.struct(
                F.lit(place).alias("place"),
                (within if test == "unique" else F.array().cast("array<string>")).alias("within"),
                F.col(column).cast("string").alias("value"),
            )))
        return df.select(F.inline(F.array_compact(F.array(*rows))))

    named = dict.fromkeys(model for model, *_ in tests)
    counted = reduce(DataFrame.unionByName, map(values, named)).groupBy("place", "within", "value").agg(F.count("*").alias("rows"))
    once = [place for place, (_, _, test, _) in enumerate(tests) if test == "unique"]
    return counted.filter((F.col("rows") > 1) | ~F.col("place").isin(once)).select("place", "value", "rows")


def _named(df: DataFrame, tests: Sequence[Test]) -> DataFrame:
    """One row per test: place, model, column_name and test."""
    rows = [(place, model, column, test) for place, (model, column, test, _) in enumerate(tests)]
    return df.sparkSession.createDataFrame(rows, "place int, model string, column_name string, test string")


def quality_report(models: dict[str, DataFrame], tests: Sequence[Test], scope: Sequence[str] = ()) -> DataFrame:
    """One row per test: model, column_name, test, failures and passed.

    failures counts NULL rows for not_null and distinct offending values for unique and
    accepted_values. With ``scope``, a unique test counts repeats within each scope value of
    the models that carry the scope columns.
    """
    found = _offences(models, tests, scope)
    failures = found.groupBy("place").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("rows")).otherwise(1)).alias("failures")
    )
    return (
        _named(found, tests)
        .join(failures, "place", "left")
        .withColumn("failures", F.coalesce("failures", F.lit(0)).cast("bigint"))
        .orderBy("place")
        .select("model", "column_name", "test", "failures", (F.col("failures") == 0).alias("passed"))
    )


def test_failures(models: dict[str, DataFrame], tests: Sequence[Test]) -> DataFrame:
    """The offending values behind failing tests: model, column_name, test, value, rows."""
    found = _offences(models, tests)
    return found.join(_named(found, tests), "place").select("model", "column_name", "test", "value", "rows")

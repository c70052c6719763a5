"""Runnable jobs over a table folder: one function per published dataset.

Each function takes ``(spark, folder)``, where ``folder`` holds the landing feeds and raw tables
as ``<table>.parquet``, and returns a DataFrame. Jobs that write (ingest, rebuild, quality
reports, refresh, streams) do so in a fresh run folder under the session's checkpoint folder and
return what they wrote, read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators import feed_fields as field_lists
from touchline.operators import feeds, forecasts, history, marts, monitoring, profile, quality, ratings, reports, staging
from touchline.plans import ingest, lasting, refresh
from touchline.session import run_folder
from touchline.sources.landing import FEEDS, read_feed, read_raw
from touchline.sources.warehouse import Warehouse
from touchline.streaming import incremental


# -- staging ----------------------------------------------------------------------------------


def _stg_matches(spark, folder):
    return staging.stg_matches(read_raw(spark, folder, "raw_matches"))


def _stg_standings(spark, folder):
    return staging.stg_standings(read_raw(spark, folder, "raw_standings"))


def _stg_teams(spark, folder):
    return staging.stg_teams(read_raw(spark, folder, "raw_teams"))


def _stg_scorers(spark, folder, scope=False):
    return staging.stg_scorers(read_raw(spark, folder, "raw_scorers"), scope=scope)


def stg_matches(spark: SparkSession, folder: str) -> DataFrame:
    return _stg_matches(spark, folder)


def stg_standings(spark: SparkSession, folder: str) -> DataFrame:
    return _stg_standings(spark, folder)


def stg_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return _stg_scorers(spark, folder)


def stg_teams(spark: SparkSession, folder: str) -> DataFrame:
    return _stg_teams(spark, folder)


def team_match_log(spark: SparkSession, folder: str) -> DataFrame:
    return marts.team_match_log(_stg_matches(spark, folder))


# -- marts ------------------------------------------------------------------------------------


def dim_teams(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_teams(_stg_teams(spark, folder), _stg_standings(spark, folder))


def fct_team_performance(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fct_team_performance(_stg_matches(spark, folder))


def fct_player_performance(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fct_player_performance(_stg_scorers(spark, folder), _stg_teams(spark, folder))


def fct_form_table(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fct_form_table(_stg_matches(spark, folder))


def fct_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fct_head_to_head(_stg_matches(spark, folder))


def fct_monthly_goals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fct_monthly_goals(_stg_matches(spark, folder))


def scoped_dim_teams(spark: SparkSession, folder: str) -> DataFrame:
    return marts.dim_teams(_stg_teams(spark, folder), _stg_standings(spark, folder), scope=True)


def scoped_team_performance(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fct_team_performance(_stg_matches(spark, folder), scope=True)


def scoped_player_performance(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fct_player_performance(_stg_scorers(spark, folder, scope=True), _stg_teams(spark, folder), scope=True)


def scoped_form_table(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fct_form_table(_stg_matches(spark, folder), scope=True)


def scoped_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fct_head_to_head(_stg_matches(spark, folder), scope=True)


def scoped_monthly_goals(spark: SparkSession, folder: str) -> DataFrame:
    return marts.fct_monthly_goals(_stg_matches(spark, folder), scope=True)


# -- reports ----------------------------------------------------------------------------------


def league_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.league_table(_stg_standings(spark, folder))


def scoped_league_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scoped_league_table(_stg_standings(spark, folder))


def form_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.form_table(fct_form_table(spark, folder))


def top_form(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_form(fct_form_table(spark, folder))


def scoped_top_form(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scoped_top_form(scoped_form_table(spark, folder))


def top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_scorers(fct_player_performance(spark, folder))


def scoped_top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scoped_top_scorers(scoped_player_performance(spark, folder))


def scorer_goal_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return reports.scorer_goal_breakdown(fct_player_performance(spark, folder))


def team_performance_table(spark: SparkSession, folder: str) -> DataFrame:
    return reports.team_performance_table(fct_team_performance(spark, folder))


def teams_directory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.teams_directory(dim_teams(spark, folder))


def teams_by_founding(spark: SparkSession, folder: str, tiers: Sequence[str] | None = None) -> DataFrame:
    """Directory teams of the chosen league tiers, by default of all, oldest first."""
    return reports.teams_by_founding(dim_teams(spark, folder), tiers)


def team_names(spark: SparkSession, folder: str) -> DataFrame:
    return reports.team_names(dim_teams(spark, folder))


def tier_options(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tier_options(dim_teams(spark, folder))


def tier_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return reports.tier_distribution(dim_teams(spark, folder))


def recent_matches(spark: SparkSession, folder: str) -> DataFrame:
    return reports.recent_matches(_stg_matches(spark, folder))


def goals_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return reports.goals_histogram(_stg_matches(spark, folder))


def monthly_trends(spark: SparkSession, folder: str) -> DataFrame:
    """All monthly goal figures in calendar order."""
    return reports.monthly_trends(fct_monthly_goals(spark, folder))


def monthly_home_away(spark: SparkSession, folder: str) -> DataFrame:
    return reports.monthly_home_away(fct_monthly_goals(spark, folder))


def busiest_pair(h2h: DataFrame) -> tuple[str, str] | None:
    """Names of the named pair that met most often, second-named team first (one row collected)."""
    row = (
        h2h.filter(F.col("team_a_name").isNotNull() & F.col("team_b_name").isNotNull())
        .orderBy(
            F.col("total_matches").desc(), "team_a_name", "team_b_name", "team_a_id", "team_b_id"
        )
        .select("team_a_name", "team_b_name")
        .limit(1)
        .collect()
    )
    return (row[0]["team_b_name"], row[0]["team_a_name"]) if row else None


def _pair_record(spark: SparkSession, folder: str, teams: tuple[str, str] | None) -> tuple[DataFrame, str, str]:
    """The record of two named teams, from their matches alone; by default the pair that met most often."""
    a, b = teams or busiest_pair(fct_head_to_head(spark, folder)) or ("", "")
    matches = _stg_matches(spark, folder).filter(F.col("home_team_name").isin(a, b) & F.col("away_team_name").isin(a, b))
    return reports.head_to_head_pair(marts.fct_head_to_head(matches), a, b), a, b


def head_to_head_pair(spark: SparkSession, folder: str, teams: tuple[str, str] | None = None) -> DataFrame:
    """The record between two named teams, the first-named first; by default of the pair that met most
    often, asked for in reverse name order."""
    return _pair_record(spark, folder, teams)[0]


def head_to_head_outcomes(spark: SparkSession, folder: str, teams: tuple[str, str] | None = None) -> DataFrame:
    """Wins, draws and losses between two named teams, by default of the pair that met most often."""
    return reports.head_to_head_outcomes(*_pair_record(spark, folder, teams))


# -- quality ----------------------------------------------------------------------------------


def _staging_models(spark, folder):
    return {
        "stg_matches": _stg_matches(spark, folder),
        "stg_standings": _stg_standings(spark, folder),
        "stg_scorers": _stg_scorers(spark, folder),
        "stg_teams": _stg_teams(spark, folder),
    }


def staging_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The nineteen staging column tests, kept as a table."""
    warehouse = Warehouse(spark, run_folder(spark, "staging-quality"))
    report = quality.quality_report(_staging_models(spark, folder), quality.STAGING_TESTS)
    return warehouse.replace("staging_quality_report", report)


def scoped_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 41 column tests on the per-competition-and-season models, unique within each scope."""
    models = _staging_models(spark, folder)
    models["stg_scorers"] = _stg_scorers(spark, folder, scope=True)
    models.update(
        {
            "fct_team_performance": scoped_team_performance(spark, folder),
            "fct_player_performance": scoped_player_performance(spark, folder),
            "fct_form_table": scoped_form_table(spark, folder),
            "fct_head_to_head": scoped_head_to_head(spark, folder),
            "dim_teams": scoped_dim_teams(spark, folder),
            "fct_monthly_goals": scoped_monthly_goals(spark, folder),
        }
    )
    scope = ["competition", "season"]
    staging = quality.quality_report(models, quality.STAGING_TESTS, scope).withColumn("layer", F.lit("staging"))
    mart = quality.quality_report(models, quality.MART_TESTS, scope).withColumn("layer", F.lit("mart"))
    return staging.unionByName(mart).select("layer", "model", "column_name", "test", "failures", "passed")


def staging_test_failures(spark: SparkSession, folder: str) -> DataFrame:
    return quality.test_failures(_staging_models(spark, folder), quality.STAGING_TESTS)


def mart_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build and write the six marts from the raw tables, then test them as written."""
    warehouse = Warehouse(spark, run_folder(spark, "mart-quality"))
    raw = {t: read_raw(spark, folder, t) for t in ("raw_matches", "raw_standings", "raw_scorers", "raw_teams")}
    written = refresh.write_marts(warehouse, refresh.build_marts(raw))
    return warehouse.replace("mart_quality_report", quality.quality_report(written, quality.MART_TESTS))


def standings_vs_results(spark: SparkSession, folder: str) -> DataFrame:
    """Standings rows beside the record their finished matches give."""
    return monitoring.standings_vs_results(_stg_standings(spark, folder), _stg_matches(spark, folder))


# -- feeds ------------------------------------------------------------------------------------


def landing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """How late each feed's batches landed, per competition and season."""
    return monitoring.landing_delay(
        {
            "matches": read_feed(spark, folder, "match_feed"),
            "standings": read_feed(spark, folder, "standings_feed"),
            "scorers": read_feed(spark, folder, "scorer_feed"),
            "teams": read_feed(spark, folder, "team_feed"),
        }
    )


def current_matchday(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.current_matchday(read_feed(spark, folder, "match_feed")).select(
        "batch_id", "competition", "season", "current_matchday"
    )


def ingest_counts(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.ingest_counts(
        {
            "matches": read_feed(spark, folder, "match_feed"),
            "standings": read_feed(spark, folder, "standings_feed"),
            "scorers": read_feed(spark, folder, "scorer_feed"),
            "teams": read_feed(spark, folder, "team_feed"),
        }
    )


def match_feed_violations(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.record_violations(feeds.checked_records(read_feed(spark, folder, "match_feed"), feeds.MATCH_FIELDS))


def scorer_feed_violations(spark: SparkSession, folder: str) -> DataFrame:
    counted = feeds.counted_scorers(read_feed(spark, folder, "scorer_feed"))
    return feeds.record_violations(feeds.checked_records(counted, feeds.SCORER_FIELDS))


def team_feed_violations(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.record_violations(feeds.checked_records(read_feed(spark, folder, "team_feed"), feeds.TEAM_FIELDS))


def standings_feed_violations(spark: SparkSession, folder: str) -> DataFrame:
    batches, _ = feeds.standings_batches(read_feed(spark, folder, "standings_feed"), read_feed(spark, folder, "match_feed"))
    return feeds.standings_violations(batches)


def flatten_match_feed(spark: SparkSession, folder: str) -> DataFrame:
    checked = feeds.checked_records(read_feed(spark, folder, "match_feed"), feeds.MATCH_FIELDS)
    return feeds.valid_records(checked, feeds.MATCH_FIELDS)


def flatten_scorer_feed(spark: SparkSession, folder: str) -> DataFrame:
    counted = feeds.counted_scorers(read_feed(spark, folder, "scorer_feed"))
    return feeds.valid_records(feeds.checked_records(counted, feeds.SCORER_FIELDS), feeds.SCORER_FIELDS)


def flatten_team_feed(spark: SparkSession, folder: str) -> DataFrame:
    checked = feeds.checked_records(read_feed(spark, folder, "team_feed"), feeds.TEAM_FIELDS)
    return feeds.valid_records(checked, feeds.TEAM_FIELDS)


def flatten_standings_feed(spark: SparkSession, folder: str) -> DataFrame:
    batches, entries = feeds.standings_batches(
        read_feed(spark, folder, "standings_feed"), read_feed(spark, folder, "match_feed")
    )
    return feeds.accepted_standings(batches, entries).select(
        "batch_id", "entry", "competition", "season", "matchday", *feeds.STANDING_COLUMNS
    )


# -- history ----------------------------------------------------------------------------------


def match_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Status moves, new kick-off times and score corrections of every match, fetch by fetch."""
    checked = feeds.checked_records(read_feed(spark, folder, "match_feed"), feeds.MATCH_FIELDS)
    return history.match_changes(history.records_of_valid_batches(checked, feeds.MATCH_FIELDS))


def team_history(spark: SparkSession, folder: str) -> DataFrame:
    """Names, venue and other details of every team over time."""
    checked = feeds.checked_records(read_feed(spark, folder, "team_feed"), feeds.TEAM_FIELDS)
    return history.team_history(history.records_of_valid_batches(checked, feeds.TEAM_FIELDS))


def standings_history(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each team held each standing."""
    accepted = feeds.accepted_standings(
        *feeds.standings_batches(read_feed(spark, folder, "standings_feed"), read_feed(spark, folder, "match_feed"))
    )
    warehouse = Warehouse(spark, run_folder(spark, "standings-history"))
    return history.standings_history(warehouse.replace("standings_entries", accepted))


def team_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings of the teams of each competition and season by results and strength of opponents."""
    return ratings.team_ratings(_stg_matches(spark, folder))


def goals_per_club(spark: SparkSession, folder: str) -> DataFrame:
    """Each scorer's goals by the club they were scored for, where the raw table names the latest club only."""
    counted = feeds.counted_scorers(read_feed(spark, folder, "scorer_feed"))
    checked = feeds.checked_records(counted, feeds.SCORER_FIELDS)
    return history.goals_per_club(history.records_of_valid_batches(checked, feeds.SCORER_FIELDS))


def feed_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Every field and JSON type in the records of the four feeds, with counts and first and last fetch."""
    return field_lists.feed_fields({entity: read_feed(spark, folder, feed) for entity, feed in FEEDS.items()})


# -- forecasts --------------------------------------------------------------------------------


def match_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Expected goals and chances of every match still to be decided."""
    return forecasts.match_forecast(read_raw(spark, folder, "raw_matches"))


def season_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Expected final points of each team, and its chances of the title, a European place and relegation."""
    return forecasts.season_outlook(read_raw(spark, folder, "raw_matches"))


# -- ingest -----------------------------------------------------------------------------------


def ingest_matches(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse(spark, run_folder(spark, "ingest-matches"))
    return ingest.ingest_matches(warehouse, read_feed(spark, folder, "match_feed"), read_raw(spark, folder, "raw_matches"))


def ingest_standings(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse(spark, run_folder(spark, "ingest-standings"))
    return ingest.ingest_standings(
        warehouse,
        read_feed(spark, folder, "standings_feed"),
        read_feed(spark, folder, "match_feed"),
        read_raw(spark, folder, "raw_standings"),
    )


def ingest_scorers(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse(spark, run_folder(spark, "ingest-scorers"))
    return ingest.ingest_scorers(warehouse, read_feed(spark, folder, "scorer_feed"), read_raw(spark, folder, "raw_scorers"))


def ingest_teams(spark: SparkSession, folder: str) -> DataFrame:
    warehouse = Warehouse(spark, run_folder(spark, "ingest-teams"))
    return ingest.ingest_teams(warehouse, read_feed(spark, folder, "team_feed"), read_raw(spark, folder, "raw_teams"))


def rebuild_raw_matches(spark: SparkSession, folder: str) -> DataFrame:
    """raw_matches from the whole landing history alone, as a first load or backfill."""
    warehouse = Warehouse(spark, run_folder(spark, "rebuild-matches"))
    return ingest.ingest_matches(warehouse, read_feed(spark, folder, "match_feed"))


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the four feeds, rebuild staging and marts, and return the 41-test report."""
    warehouse = Warehouse(spark, run_folder(spark, "daily-refresh"))
    return refresh.daily_refresh(warehouse, folder, seed_folder=folder)


def resumed_refresh(spark: SparkSession, folder: str, until: str = "2025-03-01") -> DataFrame:
    """Two refreshes on one warehouse: of what landed before `until`, and, going on from there, of the rest."""
    root = run_folder(spark, "resumed-refresh")
    initial = {t: read_raw(spark, folder, t) for t in lasting.KEYS}
    landed = {f: read_feed(spark, folder, f) for f in FEEDS.values()}
    early = F.col("landed_at") < F.lit(until).cast("timestamp_ntz")
    reports = []
    for run, rows in ((1, early), (2, ~early)):
        done = lasting.refresh(Warehouse(spark, f"{root}/warehouse"), {f: df.filter(rows) for f, df in landed.items()}, initial)
        reports.append(done.select(F.lit(run).alias("run"), "*"))
    return reports[0].unionByName(reports[1])


def warehouse_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, NULLs and different values of every column of the raw tables, staging models and marts."""
    return profile.column_profile(spark, lasting.publish({t: read_raw(spark, folder, t) for t in lasting.KEYS}))


# -- streams ----------------------------------------------------------------------------------


def _stream(spark, folder, entity):
    root = run_folder(spark, f"stream-{entity}")
    return incremental.run_until_caught_up(
        spark, Warehouse(spark, f"{root}/warehouse"), folder, entity, f"{root}/checkpoint", seed_folder=folder
    )


def stream_ingest_matches(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(spark, folder, "matches")


def stream_ingest_standings(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(spark, folder, "standings")


def stream_ingest_scorers(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(spark, folder, "scorers")


def stream_ingest_teams(spark: SparkSession, folder: str) -> DataFrame:
    return _stream(spark, folder, "teams")

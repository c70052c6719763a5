"""The daily refresh: four feeds in, raw tables, staging, marts and the column-test report out.

The four ingests are independent and run as concurrent Spark jobs, as do the six mart writes,
so small jobs overlap instead of queueing. The match feed is parsed once: the match ingest
and the standings matchdays share the checked records. Staging models stay lazy views over
the freshly written raw tables, so each mart plan reads the raw Parquet directly with its
filters and columns pushed into the scan. Marts are written, then tested as written.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import feeds, marts, quality, staging
from touchline.plans import ingest
from touchline.sources.landing import read_feed, read_raw
from touchline.sources.warehouse import Warehouse

def concurrently(jobs: dict[str, Callable[[], DataFrame]]) -> dict[str, DataFrame]:
    """Run independent Spark jobs from parallel driver threads; returns their results by name."""
    with ThreadPoolExecutor(max_workers=max(1, len(jobs))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def build_staging(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "stg_matches": staging.stg_matches(raw["raw_matches"]),
        "stg_standings": staging.stg_standings(raw["raw_standings"]),
        "stg_scorers": staging.stg_scorers(raw["raw_scorers"]),
        "stg_teams": staging.stg_teams(raw["raw_teams"]),
    }


def build_marts(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    stg = build_staging(raw)
    return {
        "dim_teams": marts.dim_teams(stg["stg_teams"], stg["stg_standings"]),
        "fct_team_performance": marts.fct_team_performance(stg["stg_matches"]),
        "fct_player_performance": marts.fct_player_performance(stg["stg_scorers"], stg["stg_teams"]),
        "fct_form_table": marts.fct_form_table(stg["stg_matches"]),
        "fct_head_to_head": marts.fct_head_to_head(stg["stg_matches"]),
        "fct_monthly_goals": marts.fct_monthly_goals(stg["stg_matches"]),
    }


def write_marts(warehouse: Warehouse, built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Replace each mart in full (concurrently); returns the marts read back."""
    return concurrently({name: (lambda n=name, df=df: warehouse.replace(n, df)) for name, df in built.items()})


def column_report(staged: dict[str, DataFrame], built: dict[str, DataFrame]) -> DataFrame:
    """All 41 column tests of staging models and marts: layer, model, column_name, test, failures, passed.

    One report, so that a table written from it keeps the order of the tests.
    """
    report = quality.quality_report(staged | built, [*quality.STAGING_TESTS, *quality.MART_TESTS])
    layer = F.when(F.col("model").isin(list(staged)), "staging").otherwise("mart")
    return report.select(layer.alias("layer"), "model", "column_name", "test", "failures", "passed")


def ingest_all(warehouse: Warehouse, landing_folder: str, seed_folder: str | None = None) -> dict[str, DataFrame]:
    """Ingest the four feeds of ``landing_folder``; returns the raw tables as written.

    ``seed_folder`` supplies raw tables for a warehouse that has none yet.
    """
    spark = warehouse.spark

    def seed(table: str) -> DataFrame | None:
        return read_raw(spark, seed_folder, table) if seed_folder else None

    checked_matches = feeds.checked_records(read_feed(spark, landing_folder, "match_feed"), feeds.MATCH_FIELDS)
    checked_matches = checked_matches.persist(StorageLevel.MEMORY_AND_DISK)
    matchdays = feeds.matchdays_from_checked(checked_matches)
    try:
        return concurrently(
            {
                "raw_matches": lambda: ingest.ingest_matches(
                    warehouse, None, seed("raw_matches"), checked=checked_matches
                ),
                "raw_standings": lambda: ingest.ingest_standings(
                    warehouse,
                    read_feed(spark, landing_folder, "standings_feed"),
                    None,
                    seed("raw_standings"),
                    matchdays=matchdays,
                ),
                "raw_scorers": lambda: ingest.ingest_scorers(
                    warehouse, read_feed(spark, landing_folder, "scorer_feed"), seed("raw_scorers")
                ),
                "raw_teams": lambda: ingest.ingest_teams(
                    warehouse, read_feed(spark, landing_folder, "team_feed"), seed("raw_teams")
                ),
            }
        )
    finally:
        checked_matches.unpersist()


def daily_refresh(warehouse: Warehouse, landing_folder: str, seed_folder: str | None = None) -> DataFrame:
    """Run the whole refresh and return the report of all 41 column tests."""
    raw = ingest_all(warehouse, landing_folder, seed_folder)
    written = write_marts(warehouse, build_marts(raw))
    return warehouse.replace("quality_report", column_report(build_staging(raw), written))

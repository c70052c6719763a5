"""A refresh that goes on from the last one, on a warehouse that outlives each run.

The warehouse keeps the raw tables as they were before the first run, and every feed row seen so far. A batch may land
late, or in pieces, and then changes what earlier records gave; so each run folds all rows seen into the first state, in
fetch order. Each record is parsed and checked once, by the run that first sees it. A run without new rows writes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.operators import feeds
from touchline.plans import ingest
from touchline.plans.refresh import build_marts, build_staging, column_report, concurrently, write_marts
from touchline.schemas import RAW_SCHEMAS
from touchline.sources.landing import FEEDS
from touchline.sources.warehouse import Warehouse

KEYS = {
    "raw_matches": ["match_id"],
    "raw_standings": ["competition", "season", "team_id"],
    "raw_scorers": ["competition", "season", "player_id"],
    "raw_teams": ["team_id"],
}

# Feeds whose records are checked one by one, with the rules for them.
CHECKED = {"match_feed": feeds.MATCH_FIELDS, "scorer_feed": feeds.SCORER_FIELDS, "team_feed": feeds.TEAM_FIELDS}


def seen_table(feed: str) -> str:
    return f"checked_{feed}" if feed in CHECKED else f"seen_{feed}"


def keep_new_rows(warehouse: Warehouse, feed: str, landed: DataFrame) -> bool:
    """Add the rows of a feed that the warehouse has not seen yet; says whether there were any.

    Match, scorer and team records are checked here, once, and kept with their reason codes and typed values.
    """
    seen = warehouse.parts(seen_table(feed))
    if seen is None and feed in CHECKED:
        unchecked = warehouse.parts(f"seen_{feed}")  # a warehouse from before the checks were kept
        landed = landed if unchecked is None else landed.unionByName(unchecked)
    new = landed.distinct() if seen is None else landed.subtract(seen.select(*landed.columns))
    if feed in CHECKED:
        new = feeds.checked_records(new, CHECKED[feed], with_record=True)
    return warehouse.add(seen_table(feed), new)


def folded_rows(warehouse: Warehouse) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Each raw table with its refused batches, from the first state and all feed rows seen."""
    seen = {feed: warehouse.parts(seen_table(feed)) for feed in FEEDS.values()}
    first = {table: warehouse.table(f"first_{table}") for table in KEYS}
    matchdays = feeds.matchdays_from_checked(seen["match_feed"])
    return {
        "raw_matches": ingest.fold_matches(first["raw_matches"], seen["match_feed"]),
        "raw_standings": ingest.fold_standings(first["raw_standings"], seen["standings_feed"], None, matchdays),
        "raw_scorers": ingest.fold_scorers(first["raw_scorers"], feeds.counted_scorers(seen["scorer_feed"])),
        "raw_teams": ingest.fold_teams(first["raw_teams"], seen["team_feed"]),
    }


def table_changes(name: str, before: DataFrame, after: DataFrame, refused: DataFrame) -> DataFrame:
    """Rows of a raw table after a run, how many are new or differ in any value but the id, and all refused batches."""
    key = KEYS[name]
    values = F.struct(*[c for c in after.columns if c != "id" and c not in key])
    old, new = before.select(*key, values.alias("old")), after.select(*key, values.alias("new"))
    counts = new.join(old, key, "left").agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("old").isNull()).alias("new_rows"),
        F.count_if(F.col("old").isNotNull() & ~F.col("old").eqNullSafe(F.col("new"))).alias("updated_rows"),
    )
    batches = refused.agg(F.count_distinct("batch_id").alias("rejected_batches"))
    return counts.crossJoin(batches).select(F.lit(name).alias("table_name"), "*")  # one row each


def refresh(warehouse: Warehouse, landed: dict[str, DataFrame], initial: dict[str, DataFrame] | None = None) -> DataFrame:
    """Take in landed feed rows, by feed, and bring raw tables, quarantine, marts and the test report up to date.

    `initial` has the raw tables that a new warehouse starts from; without it they start empty. Returns one row per raw
    table with what the run did to it. Running again on the same rows changes nothing.
    """
    spark = warehouse.spark
    for table in KEYS:
        if warehouse.current_path(f"first_{table}") is None:
            first = initial[table] if initial else ingest.empty(spark, RAW_SCHEMAS[table])
            warehouse.replace(f"first_{table}", first.select(*RAW_SCHEMAS[table].fieldNames()))
    new = concurrently({f: (lambda f=f: keep_new_rows(warehouse, f, landed[f])) for f in FEEDS.values()})
    before = {t: warehouse.table(t) if warehouse.current_path(t) else warehouse.table(f"first_{t}") for t in KEYS}
    quarantine = {t: f"quarantine_{t.removeprefix('raw_')}" for t in KEYS}
    if any(new.values()) or warehouse.current_path("quality_report") is None:
        folded = folded_rows(warehouse)
        tables = {t: table for t, (table, _) in folded.items()}
        tables |= {quarantine[t]: refused.select(*ingest.QUARANTINE_COLUMNS) for t, (_, refused) in folded.items()}
        written = concurrently({name: (lambda n=name, df=df: warehouse.replace(n, df)) for name, df in tables.items()})
        raw = {t: written[t] for t in KEYS}
        marts = write_marts(warehouse, build_marts(raw))
        warehouse.replace("quality_report", column_report(build_staging(raw), marts))
    changes = [table_changes(t, before[t], warehouse.table(t), warehouse.table(quarantine[t])) for t in KEYS]
    return reduce(DataFrame.unionByName, changes)


def publish(raw: dict[str, DataFrame], marts: dict[str, DataFrame] | None = None) -> dict[str, str]:
    """Open raw tables, staging models and marts to SQL by their names; returns the layer of each.

    Staging models stay views on the raw tables, and so do marts that are not given as tables.
    """
    layers = {"raw": raw, "staging": build_staging(raw), "mart": marts or build_marts(raw)}
    for models in layers.values():
        for name, df in models.items():
            df.createOrReplaceTempView(name)
    return {name: layer for layer, models in layers.items() for name in models}

"""Checks on how feeds arrive and whether they agree with each other.

``landing_delay`` watches the landing: how long fetched payloads took to land and how many
landed after a payload fetched later (those are the batches whose order the ingest has to
restore). ``standings_vs_results`` sets each standings row beside the record computed from the
finished matches of the same competition and season, naming the columns that disagree; a feed
that lags or double counts shows up there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.numeric import exact_ratio
from touchline.operators.marts import team_match_log

MICROS_PER_SECOND = 1_000_000


def landing_delay(feeds: dict[str, DataFrame]) -> DataFrame:
    """Per entity, competition and season: batches, late batches and fetch-to-landing delay.

    A batch lands when its first row lands; it is late when a batch fetched after it (by
    fetched_at, then batch_id) landed earlier. Delays are whole seconds (max) and seconds to
    one place (mean).
    """
    out = None
    for entity, feed in feeds.items():
        batches = feed.groupBy("competition", "season", "batch_id").agg(
            F.min("fetched_at").alias("fetched"), F.min("landed_at").alias("landed")
        )
        fetched_later = Window.partitionBy("competition", "season").orderBy(
            F.col("fetched").desc(), F.col("batch_id").desc()
        ).rowsBetween(Window.unboundedPreceding, -1)
        batches = batches.select(
            "competition",
            "season",
            (F.col("landed") > F.min("landed").over(fetched_later)).alias("late"),
            F.timestamp_diff("MICROSECOND", F.col("fetched"), F.col("landed")).alias("delay_us"),
        )
        summary = batches.groupBy("competition", "season").agg(
            F.count(F.lit(1)).alias("batches"),
            F.count_if(F.coalesce(F.col("late"), F.lit(False))).alias("late_batches"),
            F.max("delay_us").alias("max_us"),
            F.sum("delay_us").alias("sum_us"),
        )
        summary = summary.select(
            F.lit(entity).alias("entity"),
            "competition",
            "season",
            "batches",
            "late_batches",
            F.floor(F.col("max_us") / MICROS_PER_SECOND).cast("bigint").alias("max_delay_seconds"),
            exact_ratio(F.col("sum_us"), F.col("batches") * MICROS_PER_SECOND, 1).alias("mean_delay_seconds"),
        )
        out = summary if out is None else out.unionByName(summary)
    return out


# (standings column, computed column) compared by standings_vs_results.
RECONCILED = (
    ("played", "matches_played"),
    ("won", "matches_won"),
    ("draw", "matches_drawn"),
    ("lost", "matches_lost"),
    ("goals_for", "match_goals_for"),
    ("goals_against", "match_goals_against"),
    ("points", "match_points"),
)


def standings_vs_results(stg_standings: DataFrame, stg_matches: DataFrame) -> DataFrame:
    """Each standings row with the record its finished matches give, and the columns that differ.

    Matches are counted per competition, season and team id from both sides; a team with no
    finished match has zero everywhere. ``mismatches`` lists the standings columns whose value
    differs (NULL counts as different from any number).
    """
    code = F.col("result_code")
    log = team_match_log(stg_matches, scope=True)
    computed = log.groupBy("competition", "season", "team_id").agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.count_if(code == "W").alias("matches_won"),
        F.count_if(code == "D").alias("matches_drawn"),
        F.count_if(code == "L").alias("matches_lost"),
        F.coalesce(F.sum("goals_for"), F.lit(0)).alias("match_goals_for"),
        F.coalesce(F.sum("goals_against"), F.lit(0)).alias("match_goals_against"),
    )
    computed = computed.withColumn("match_points", F.lit(3) * F.col("matches_won") + F.col("matches_drawn"))
    keys = ["competition", "season", "team_id"]
    s = stg_standings.alias("s")
    c = computed.alias("c")
    joined = s.join(c, [F.col(f"s.{k}") == F.col(f"c.{k}") for k in keys], "left")
    zero = F.lit(0).cast("bigint")
    pairs = [(F.col(f"s.{a}"), F.coalesce(F.col(f"c.{b}"), zero).alias(b), a) for a, b in RECONCILED]
    return joined.select(
        *[F.col(f"s.{k}").alias(k) for k in keys],
        F.col("s.team_name").alias("team_name"),
        F.col("s.matchday").alias("matchday"),
        *[col for a, b, _ in pairs for col in (a.alias(_), b)],
        F.array_compact(F.array(*[F.when(~a.eqNullSafe(b), F.lit(name)) for a, b, name in pairs])).alias(
            "mismatches"
        ),
    )

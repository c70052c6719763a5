"""Report datasets: the tables and chart inputs users read, each a lazy DataFrame.

Orders end with an id so that ties break the same way every run; top-n reports use an ordered
limit (a per-partition top-k merged once) and per-scope top-n a group-limited window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.numeric import exact_ratio
from touchline.functions.text import collated
from touchline.operators.marts import SCOPE

RECENT_MATCHES = 50
TOP_SCORERS = 20
TOP_FORM = 10
BREAKDOWN_SCORERS = 10
HISTOGRAM_BINS = 10

FORM_COLUMNS = [
    "form_rank",
    "team_name",
    "form_string",
    "form_points",
    "form_wins",
    "form_draws",
    "form_losses",
    "form_goals_for",
    "form_goals_against",
    "form_goal_difference",
]
SCORER_COLUMNS = [
    "goals_rank AS rank",
    "player_name",
    "team_name",
    "goals",
    "assists",
    "penalties",
    "non_penalty_goals",
    "goal_contributions",
    "penalty_pct",
    "team_goals_rank",
]
DIRECTORY_COLUMNS = [
    "team_name",
    "short_name",
    "venue",
    "founded",
    "years_since_founding",
    "current_position",
    "current_points",
    "matches_played",
    "league_tier",
]


def _settled(columns: Sequence[str]) -> list[Column]:
    """Every output column ascending, NULL last: a final tiebreak so equal keys keep one order."""
    return [F.col(c).asc_nulls_last() for c in columns]


LEAGUE_COLUMNS = [
    "position", "team_name", "played", "won", "draw", "lost", "goals_for", "goals_against", "goal_difference", "points",
]
PERFORMANCE_COLUMNS = [
    "team_name", "total_games", "total_wins", "total_draws", "total_losses", "total_goals_for",
    "total_goals_against", "goal_difference", "total_points", "points_per_game", "home_wins", "away_wins",
]
SCORER_OUTPUT = [
    "goals_rank", "player_name", "team_name", "goals", "assists", "penalties", "non_penalty_goals",
    "goal_contributions", "penalty_pct", "team_goals_rank",
]


def league_table(stg_standings: DataFrame) -> DataFrame:
    """Standings by position, missing positions last."""
    return stg_standings.orderBy(
        F.col("position").asc_nulls_last(), F.col("team_id").asc_nulls_last(), *_settled(LEAGUE_COLUMNS)
    ).select(*LEAGUE_COLUMNS)


def scoped_league_table(stg_standings: DataFrame) -> DataFrame:
    """The league table of each competition and season, by position, missing positions last."""
    return stg_standings.orderBy(
        *SCOPE, F.col("position").asc_nulls_last(), F.col("team_id").asc_nulls_last(), *_settled(LEAGUE_COLUMNS)
    ).select(*SCOPE, *LEAGUE_COLUMNS)


def _form_order() -> list[Column]:
    return [F.col("form_rank").asc_nulls_last(), F.col("team_id").asc_nulls_last(), F.col("team_name").asc_nulls_last()]


def form_table(form: DataFrame) -> DataFrame:
    """The form table by rank."""
    return form.orderBy(*_form_order(), *_settled(FORM_COLUMNS)).select(*FORM_COLUMNS)


def top_form(form: DataFrame, n: int = TOP_FORM) -> DataFrame:
    """The ``n`` teams in best form."""
    return form.orderBy(*_form_order()).limit(n).select(*FORM_COLUMNS)


def scoped_top_form(form: DataFrame, n: int = TOP_FORM) -> DataFrame:
    """The ``n`` teams in best form in each competition and season."""
    w = Window.partitionBy(*SCOPE).orderBy(*_form_order())
    return (
        form.withColumn("_place", F.row_number().over(w))
        .filter(F.col("_place") <= n)
        .orderBy(*SCOPE, "_place")
        .select(*SCOPE, *FORM_COLUMNS)
    )


def _scorer_order() -> list[Column]:
    return [
        F.col("goals").desc_nulls_first(),
        F.col("player_id").asc_nulls_last(),
        F.col("team_id").asc_nulls_last(),
        F.col("team_name").asc_nulls_last(),
        *_settled(SCORER_OUTPUT),
    ]


def top_scorers(players: DataFrame, n: int = TOP_SCORERS) -> DataFrame:
    """The ``n`` leading scorers by goals."""
    return players.orderBy(*_scorer_order()).limit(n).selectExpr(*SCORER_COLUMNS)


def scoped_top_scorers(players: DataFrame, n: int = TOP_SCORERS) -> DataFrame:
    """The ``n`` leading scorers of each competition and season."""
    w = Window.partitionBy(*SCOPE).orderBy(*_scorer_order())
    return (
        players.withColumn("_place", F.row_number().over(w))
        .filter(F.col("_place") <= n)
        .orderBy(*SCOPE, "_place")
        .selectExpr(*SCOPE, *SCORER_COLUMNS)
    )


def scorer_goal_breakdown(players: DataFrame, n: int = BREAKDOWN_SCORERS) -> DataFrame:
    """Non-penalty goals and penalties of the ``n`` leading scorers, two rows per scorer."""
    leaders = players.orderBy(*_scorer_order()).limit(n)
    placed = leaders.withColumn("place", F.row_number().over(Window.orderBy(*_scorer_order())).cast("int"))
    long = placed.select(
        "place",
        "player_name",
        F.inline(
            F.array(
                F.struct(F.lit("non_penalty_goals").alias("measure"), F.col("non_penalty_goals").alias("value")),
                F.struct(F.lit("penalties").alias("measure"), F.col("penalties").alias("value")),
            )
        ),
    )
    return long.orderBy("place", F.col("measure").asc())


def team_performance_table(perf: DataFrame) -> DataFrame:
    """Season records by points."""
    return perf.orderBy(
        F.col("total_points").desc_nulls_first(), F.col("team_id").asc_nulls_last(), *_settled(PERFORMANCE_COLUMNS)
    ).select(*PERFORMANCE_COLUMNS)


def filter_tiers(directory: DataFrame, tiers: Sequence[str] | None) -> DataFrame:
    """Directory rows of the chosen tiers: all when None, none for an empty list; exact match."""
    if tiers is None:
        return directory
    if len(tiers) == 0:
        return directory.filter(F.lit(False))
    return directory.filter(F.col("league_tier").isin(list(tiers)))


def teams_directory(dim: DataFrame) -> DataFrame:
    """The team directory by current position, teams without a standing last."""
    return dim.orderBy(
        F.col("current_position").asc_nulls_last(), F.col("team_id").asc_nulls_last(), *_settled(DIRECTORY_COLUMNS)
    ).select(*DIRECTORY_COLUMNS)


def teams_by_founding(dim: DataFrame, tiers: Sequence[str] | None = None) -> DataFrame:
    """Directory teams of the chosen tiers (all when None, none when empty), oldest first."""
    kept = filter_tiers(dim, tiers)
    return kept.orderBy(
        F.col("founded").asc_nulls_last(), F.col("team_id").asc_nulls_last(), *_settled(DIRECTORY_COLUMNS)
    ).select(*DIRECTORY_COLUMNS)


def team_names(dim: DataFrame) -> DataFrame:
    """Distinct team names in root collation order, NULL last."""
    names = dim.select("team_name").distinct()
    return names.orderBy(collated("team_name").asc_nulls_last(), F.col("team_name").asc_nulls_last())


def tier_options(dim: DataFrame) -> DataFrame:
    """League tiers in the order they first appear going down the table."""
    first = dim.groupBy("league_tier").agg(F.min("current_position").alias("first_position"))
    return first.orderBy(F.col("first_position").asc_nulls_last(), F.col("league_tier").asc_nulls_last())


def tier_distribution(dim: DataFrame, tiers: Sequence[str] | None = None) -> DataFrame:
    """Team count and percentage share per tier after the tier filter, largest first.

    The share's denominator is a sum over the per-tier counts, at most one row per tier.
    """
    counts = filter_tiers(dim, tiers).groupBy("league_tier").agg(F.count(F.lit(1)).alias("teams"))
    everyone = F.sum("teams").over(Window.partitionBy())
    return counts.select(
        "league_tier", "teams", exact_ratio(F.col("teams"), everyone, 1, percent=True).alias("share")
    ).orderBy(F.col("teams").desc(), F.col("league_tier").asc_nulls_last())


def _recent(stg_matches: DataFrame, n: int) -> DataFrame:
    return stg_matches.orderBy(F.col("match_date").desc_nulls_first(), F.col("match_id").desc()).limit(n)


def recent_matches(stg_matches: DataFrame, n: int = RECENT_MATCHES) -> DataFrame:
    """The ``n`` most recent finished matches."""
    return _recent(stg_matches, n).select(
        "match_date", "home_team_name", "home_score", "away_score", "away_team_name", "result", "total_goals"
    )


def goals_histogram(stg_matches: DataFrame, n: int = RECENT_MATCHES, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Total goals of the ``n`` most recent matches in ``bins`` equal integer-width bins.

    Bins start at the minimum with width ceil((max - min + 1) / bins); empty bins are absent.
    The bounds come from a window over at most ``n`` rows.
    """
    values = _recent(stg_matches, n).select("total_goals").filter(F.col("total_goals").isNotNull())
    everyone = Window.partitionBy()
    bounded = values.select(
        "total_goals",
        F.min("total_goals").over(everyone).alias("lo"),
        F.max("total_goals").over(everyone).alias("hi"),
    )
    width = F.ceil((F.col("hi") - F.col("lo") + 1) / F.lit(bins)).cast("int")
    binned = bounded.select(
        (F.col("lo") + F.floor((F.col("total_goals") - F.col("lo")) / width).cast("int") * width).alias("bin_start"),
        width.alias("width"),
    )
    return (
        binned.groupBy("bin_start", "width")
        .agg(F.count(F.lit(1)).alias("matches"))
        .select(
            F.col("bin_start").cast("int").alias("bin_start"),
            (F.col("bin_start") + F.col("width")).cast("int").alias("bin_end"),
            "matches",
        )
        .orderBy("bin_start")
    )


def monthly_trends(monthly: DataFrame) -> DataFrame:
    """All monthly columns by month."""
    return monthly.orderBy(F.col("month").asc_nulls_last())


def monthly_home_away(monthly: DataFrame) -> DataFrame:
    """Home and away goals per month in long form."""
    long = monthly.select(
        "month",
        F.inline(
            F.array(
                F.struct(F.lit("home_goals").alias("side"), F.col("home_goals").alias("goals")),
                F.struct(F.lit("away_goals").alias("side"), F.col("away_goals").alias("goals")),
            )
        ),
    )
    return long.orderBy(F.col("month").asc_nulls_last(), F.col("side").desc())


def head_to_head_pair(h2h: DataFrame, a: str, b: str) -> DataFrame:
    """The record between teams named ``a`` and ``b``, oriented so ``a`` comes first.

    Names match exactly; no row when ``a == b`` or they never met; of several rows (the same
    names under different ids) the smallest (team_a_id, team_b_id) wins.
    """
    if a == b:
        h2h = h2h.filter(F.lit(False))
    ab = (F.col("team_a_name") == F.lit(a)) & (F.col("team_b_name") == F.lit(b))
    ba = (F.col("team_a_name") == F.lit(b)) & (F.col("team_b_name") == F.lit(a))
    row = (
        h2h.filter(ab | ba)
        .orderBy(F.col("team_a_id").asc_nulls_last(), F.col("team_b_id").asc_nulls_last())
        .limit(1)
    )
    a_first = F.col("team_a_name") == F.lit(a)
    return row.select(
        F.lit(a).alias("team_1_name"),
        F.lit(b).alias("team_2_name"),
        "total_matches",
        F.when(a_first, F.col("team_a_wins")).otherwise(F.col("team_b_wins")).alias("team_1_wins"),
        "draws",
        F.when(a_first, F.col("team_b_wins")).otherwise(F.col("team_a_wins")).alias("team_2_wins"),
        F.when(a_first, F.col("team_a_goals")).otherwise(F.col("team_b_goals")).alias("team_1_goals"),
        F.when(a_first, F.col("team_b_goals")).otherwise(F.col("team_a_goals")).alias("team_2_goals"),
        "total_goals",
        "avg_goals_per_match",
        "first_meeting",
        "last_meeting",
    )


def head_to_head_outcomes(pair: DataFrame, a: str, b: str) -> DataFrame:
    """Wins of ``a``, draws and wins of ``b`` as three rows with percentage shares."""
    long = pair.select(
        "total_matches",
        F.inline(
            F.array(
                F.struct(F.lit(f"{a} Wins").alias("outcome"), F.col("team_1_wins").alias("matches"), F.lit(0).alias("i")),
                F.struct(F.lit("Draws").alias("outcome"), F.col("draws").alias("matches"), F.lit(1).alias("i")),
                F.struct(F.lit(f"{b} Wins").alias("outcome"), F.col("team_2_wins").alias("matches"), F.lit(2).alias("i")),
            )
        ),
    )
    return long.orderBy("i").select(
        "outcome", "matches", exact_ratio(F.col("matches"), F.col("total_matches"), 1, percent=True).alias("share")
    )

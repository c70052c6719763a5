"""The six marts: team directory, season record, scorer table, form, head-to-head, monthly goals.

Every mart takes ``scope``: False reproduces the single-season models, which pool all
competitions and seasons; True adds competition and season to every grouping, window and
fact-to-fact join (the join to teams stays on team_id, since teams carry no scope). Closing
sorts are left to the reports, so a mart written to storage costs no global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.functions.numeric import exact_ratio
from touchline.functions.ranking import competition_rank, competition_ranks
from touchline.functions.text import sorts_before

SCOPE = ("competition", "season")
FORM_MATCHES = 5
HIGH_SCORING_GOALS = 4


def _scope(scope: bool) -> list[str]:
    return list(SCOPE) if scope else []


def league_tier(position: Column, top: int = 4, second: int = 6, drop: int = 18) -> Column:
    """Tier from table position; a missing position is Mid-Table."""
    return (
        F.when(position <= top, F.lit("Champions League"))
        .when(position <= second, F.lit("Europa League"))
        .when(position >= drop, F.lit("Relegation Zone"))
        .otherwise(F.lit("Mid-Table"))
    )


def dim_teams(stg_teams: DataFrame, stg_standings: DataFrame, scope: bool = False) -> DataFrame:
    """Each team with its standing (one row per standings row, or one empty) and league tier."""
    standings = stg_standings.select(
        *_scope(scope),
        F.col("team_id").alias("_st_team_id"),
        F.col("position").alias("current_position"),
        F.col("points").alias("current_points"),
        F.col("played").alias("matches_played"),
    )
    joined = stg_teams.join(standings, stg_teams["team_id"] == standings["_st_team_id"], "left")
    return joined.select(
        *_scope(scope),
        "team_id",
        "team_name",
        "short_name",
        "tla",
        "crest_url",
        "address",
        "website",
        "founded",
        "venue",
        "years_since_founding",
        "current_position",
        "current_points",
        "matches_played",
        league_tier(F.col("current_position")).alias("league_tier"),
    )


def team_match_log(stg_matches: DataFrame, scope: bool = False) -> DataFrame:
    """Each finished match from both sides: result code, points, goals for and against.

    One scan emits both rows through ``inline``, where a union would read the matches twice.
    """

    def side(is_home: bool) -> Column:
        me, other = ("HOME", "AWAY") if is_home else ("AWAY", "HOME")
        prefix, opp = ("home", "away") if is_home else ("away", "home")
        result = F.col("result")
        return F.struct(
            F.lit(is_home).alias("is_home"),
            F.col(f"{prefix}_team_id").alias("team_id"),
            F.col(f"{prefix}_team_name").alias("team_name"),
            F.when(result == me, F.lit("W")).when(result == other, F.lit("L")).otherwise(F.lit("D")).alias(
                "result_code"
            ),
            F.when(result == me, F.lit(3)).when(result == other, F.lit(0)).otherwise(F.lit(1)).alias("points"),
            F.col(f"{prefix}_score").alias("goals_for"),
            F.col(f"{opp}_score").alias("goals_against"),
        )

    sides = stg_matches.select(
        *_scope(scope), "match_id", "match_date", "matchday", F.inline(F.array(side(True), side(False)))
    )
    return sides.select(
        *_scope(scope),
        "match_id",
        "is_home",
        "match_date",
        "matchday",
        "team_id",
        "team_name",
        "result_code",
        "points",
        "goals_for",
        "goals_against",
    )


def fct_team_performance(stg_matches: DataFrame, scope: bool = False) -> DataFrame:
    """Season record per team, overall and home and away, with points per game.

    Home groups (team id and home name) pair with away groups of the same team id, so a team
    that only played on one side is absent and a renamed team gives a row per name pair.
    """
    keys = _scope(scope) + ["team_id"]
    code = F.col("result_code")
    # The side is read back from an aggregate (not the grouping key), so the split below stays
    # above the aggregation and both sides reuse one exchange and one scan.
    sides = (
        team_match_log(stg_matches, scope)
        .groupBy(*keys, "is_home", "team_name")
        .agg(
            F.max("is_home").alias("home_side"),
            F.count(F.lit(1)).alias("games"),
            F.count_if(code == "W").alias("wins"),
            F.count_if(code == "D").alias("draws"),
            F.count_if(code == "L").alias("losses"),
            F.sum("goals_for").alias("gf"),
            F.sum("goals_against").alias("ga"),
        )
    )
    home = sides.filter(F.col("home_side")).drop("is_home", "home_side")
    away = sides.filter(~F.col("home_side")).drop("is_home", "home_side")
    h = home.alias("h")
    a = away.alias("a")
    joined = h.join(a, [F.col(f"h.{k}") == F.col(f"a.{k}") for k in keys], "inner")

    def total(c: str) -> Column:
        return F.col(f"h.{c}") + F.col(f"a.{c}")

    out = joined.select(
        *[F.col(f"h.{k}").alias(k) for k in keys],
        F.col("h.team_name").alias("team_name"),
        total("games").alias("total_games"),
        total("wins").alias("total_wins"),
        total("draws").alias("total_draws"),
        total("losses").alias("total_losses"),
        total("gf").alias("total_goals_for"),
        total("ga").alias("total_goals_against"),
        (F.lit(3) * total("wins") + total("draws")).alias("total_points"),
        F.col("h.wins").alias("home_wins"),
        F.col("h.draws").alias("home_draws"),
        F.col("h.losses").alias("home_losses"),
        F.col("a.wins").alias("away_wins"),
        F.col("a.draws").alias("away_draws"),
        F.col("a.losses").alias("away_losses"),
    )
    return out.select(
        "*",
        (F.col("total_goals_for") - F.col("total_goals_against")).alias("goal_difference"),
        exact_ratio(F.col("total_points"), F.col("total_games"), 2).alias("points_per_game"),
    )


def fct_player_performance(stg_scorers: DataFrame, stg_teams: DataFrame, scope: bool = False) -> DataFrame:
    """Scorers with team short name and venue, penalty share and four competition ranks.

    ``stg_scorers`` must carry competition and season when ``scope`` is set.
    """
    part = _scope(scope)
    players = stg_scorers.select(
        *part,
        "player_id",
        "player_name",
        "nationality",
        "team_id",
        "team_name",
        "goals",
        "assists",
        "penalties",
        "non_penalty_goals",
        "goal_contributions",
        exact_ratio(F.col("penalties"), F.col("goals"), 1, percent=True).alias("penalty_pct"),
    )
    # Ranks are counted on the scorer rows; the team lookup (team_id is the teams' key, so it
    # adds no rows) is joined afterwards.
    ranked = competition_ranks(
        players,
        [
            ([("goals", True)], "goals_rank", part),
            ([("assists", True)], "assists_rank", part),
            ([("goal_contributions", True)], "contributions_rank", part),
            ([("goals", True)], "team_goals_rank", part + ["team_id"]),
        ],
    )
    teams = stg_teams.select(
        F.col("team_id").alias("_t_team_id"), F.col("short_name").alias("team_short_name"), "venue"
    )
    joined = ranked.join(teams, ranked["team_id"] == teams["_t_team_id"], "left")
    return joined.select(
        *part,
        "player_id",
        "player_name",
        "nationality",
        "team_id",
        "team_name",
        "team_short_name",
        "venue",
        "goals",
        "assists",
        "penalties",
        "non_penalty_goals",
        "goal_contributions",
        "penalty_pct",
        "goals_rank",
        "assists_rank",
        "contributions_rank",
        "team_goals_rank",
    )


def fct_form_table(stg_matches: DataFrame, n: int = FORM_MATCHES, scope: bool = False) -> DataFrame:
    """Form over each team's last ``n`` finished matches, newest first, with a form rank.

    The top-n window becomes a per-team group limit applied before the shuffle, and the
    grouping after it reuses the window's partitioning on team_id.
    """
    part = _scope(scope)
    newest_first = Window.partitionBy(*part, "team_id").orderBy(
        F.col("match_date").desc_nulls_first(), F.col("match_id").desc(), F.col("is_home").desc()
    )
    recent = (
        team_match_log(stg_matches, scope)
        .withColumn("match_recency", F.row_number().over(newest_first))
        .filter(F.col("match_recency") <= n)
    )
    code = F.col("result_code")
    form = recent.groupBy(*part, "team_id", "team_name").agg(
        F.sum("points").alias("form_points"),
        F.count_if(code == "W").alias("form_wins"),
        F.count_if(code == "D").alias("form_draws"),
        F.count_if(code == "L").alias("form_losses"),
        F.sum("goals_for").alias("form_goals_for"),
        F.sum("goals_against").alias("form_goals_against"),
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("match_recency", "result_code"))), lambda x: x["result_code"]),
            "",
        ).alias("form_string"),
    )
    form = form.withColumn("form_goal_difference", F.col("form_goals_for") - F.col("form_goals_against"))
    # The form rows come from a scan, a window and an aggregation; sharing the input lets the
    # rank counts reuse that work instead of repeating it.
    return competition_rank(
        form, [("form_points", True), ("form_goal_difference", True)], "form_rank", part, share_input=True
    )


def canonical_pair(stg_matches: DataFrame, scope: bool = False) -> DataFrame:
    """Each match as (team A, team B): A is the side whose name sorts first in root collation.

    Names that sort as equal, or a NULL name, leave the away side as A. A win is credited only
    where the names differ, be it only in how an accent is encoded.
    """
    home_first = F.coalesce(sorts_before("home_team_name", "away_team_name"), F.lit(False))
    away_first = ~home_first & F.coalesce(F.col("home_team_name") != F.col("away_team_name"), F.lit(False))
    result = F.col("result")

    def oriented(a: str, b: str) -> Column:
        return F.struct(
            F.col(f"{a}_team_id").alias("team_a_id"),
            F.col(f"{a}_team_name").alias("team_a_name"),
            F.col(f"{b}_team_id").alias("team_b_id"),
            F.col(f"{b}_team_name").alias("team_b_name"),
            F.col(f"{a}_score").alias("team_a_goals"),
            F.col(f"{b}_score").alias("team_b_goals"),
        )

    return stg_matches.select(
        *_scope(scope),
        F.when(home_first, oriented("home", "away")).otherwise(oriented("away", "home")).alias("p"),
        ((home_first & (result == "HOME")) | (away_first & (result == "AWAY"))).alias("a_won"),
        ((home_first & (result == "AWAY")) | (away_first & (result == "HOME"))).alias("b_won"),
        (result == "DRAW").alias("drawn"),
        "match_date",
    ).select(*_scope(scope), "p.*", "a_won", "b_won", "drawn", "match_date")


def fct_head_to_head(stg_matches: DataFrame, scope: bool = False) -> DataFrame:
    """Meetings, wins each way, draws, goals and first and last meeting per team pair."""
    pairs = canonical_pair(stg_matches, scope)
    out = pairs.groupBy(*_scope(scope), "team_a_id", "team_a_name", "team_b_id", "team_b_name").agg(
        F.count(F.lit(1)).alias("total_matches"),
        F.count_if("a_won").alias("team_a_wins"),
        F.count_if("drawn").alias("draws"),
        F.count_if("b_won").alias("team_b_wins"),
        F.sum("team_a_goals").alias("team_a_goals"),
        F.sum("team_b_goals").alias("team_b_goals"),
        F.max("match_date").alias("last_meeting"),
        F.min("match_date").alias("first_meeting"),
    )
    total = F.col("team_a_goals") + F.col("team_b_goals")
    return out.select(
        "*",
        total.alias("total_goals"),
        exact_ratio(total, F.col("total_matches"), 2).alias("avg_goals_per_match"),
    )


def fct_monthly_goals(stg_matches: DataFrame, high: int = HIGH_SCORING_GOALS, scope: bool = False) -> DataFrame:
    """Goals per UTC calendar month; only months holding a match appear."""
    month = F.trunc(F.col("match_date").cast("date"), "month").alias("month")
    goals = F.col("total_goals")
    out = stg_matches.groupBy(*_scope(scope), month).agg(
        F.count(F.lit(1)).alias("matches_played"),
        F.sum(goals).alias("total_goals"),
        F.sum("home_score").alias("home_goals"),
        F.sum("away_score").alias("away_goals"),
        F.count(goals).alias("_scored"),
        F.count_if(goals == 0).alias("scoreless_draws"),
        F.count_if(goals >= high).alias("high_scoring_games"),
        F.max(goals).alias("max_goals_in_match"),
    )
    return out.select(
        *_scope(scope),
        "month",
        "matches_played",
        "total_goals",
        "home_goals",
        "away_goals",
        exact_ratio(F.col("total_goals"), F.col("_scored"), 2).alias("avg_goals_per_match"),
        "scoreless_draws",
        "high_scoring_games",
        "max_goals_in_match",
        exact_ratio(F.col("home_goals"), F.col("total_goals"), 1, percent=True).alias("home_goal_pct"),
        exact_ratio(F.col("high_scoring_games"), F.col("matches_played"), 1, percent=True).alias("high_scoring_pct"),
    )

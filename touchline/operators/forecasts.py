"""Forecasts of open matches and of the final table, from the results of a season so far.

Goals are Poisson counts. A team's attack raises its own expected goals and its defence lowers those of its
opponent; both are estimated together with the goals level and the home advantage of the season. Matches are
counted per pair of teams first, so what one task solves grows with the teams of a league only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN = ("SCHEDULED", "TIMED", "IN_PLAY", "PAUSED", "POSTPONED")
SCOPE = ["competition", "season"]
SEASONS = 20_000  # simulated seasons; a chance is then off by 0.0036 in the standard deviation at most
SEASONS_AT_ONCE = 1_000

EXPECTED = "competition string, season int, home_team_id bigint, away_team_id bigint, home_goals double, away_goals double"
OUTLOOK = (
    "competition string, season int, team_id bigint, points bigint, expected_points double, champion double, "
    "champions_league double, europa_league double, relegation double"
)


def _pairs(raw_matches: DataFrame) -> DataFrame:
    """Per competition, season, home and away team: results with their scores, finished matches and open ones."""
    home, away = F.col("home_score"), F.col("away_score")
    finished = F.col("status") == "FINISHED"
    scored = finished & (home >= 0) & (away >= 0)

    def total(value: Column, where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, value)), F.lit(0)).cast("double")

    return (
        raw_matches.filter(F.col("home_team_id") != F.col("away_team_id"))
        .filter(F.col("status").isin("FINISHED", *OPEN))
        .groupBy(*SCOPE, "home_team_id", "away_team_id")
        .agg(
            F.count_if(scored).alias("results"),
            total(home, scored).alias("home_scored"),
            total(away, scored).alias("away_scored"),
            F.count_if(finished).alias("finished"),
            F.count_if(finished & (home > away)).alias("home_won"),
            F.count_if(finished & (home < away)).alias("away_won"),
            total(home.cast("long") - away, finished).alias("difference"),
            F.count_if(F.col("status").isin(*OPEN)).alias("open"),
        )
    )


def _expected_goals(pairs: pd.DataFrame, home: np.ndarray, away: np.ndarray, teams: int) -> np.ndarray:
    """Expected goals of the home and away side of each pair, by Newton steps on the penalised likelihood."""
    rows = np.arange(len(pairs))
    design = np.zeros((2, len(pairs), 2 + 2 * teams))  # level, home advantage, attacks, defences
    design[:, :, 0] = design[0, :, 1] = 1
    for side, (own, other) in enumerate(((home, away), (away, home))):
        design[side, rows, 2 + own] = 1
        design[side, rows, 2 + teams + other] = -1
    x = design.reshape(2 * len(pairs), -1)
    matches = np.tile(pairs["results"].to_numpy(float), 2)
    scored = np.concatenate([pairs["home_scored"], pairs["away_scored"]])

    def value(at: np.ndarray) -> float:
        with np.errstate(over="ignore", invalid="ignore"):
            found = scored @ (x @ at) - matches @ np.exp(x @ at) - at @ at / 2
        return found if np.isfinite(found) else -np.inf

    at = np.zeros(x.shape[1])
    at[0] = np.log(max(scored.sum(), 1) / max(matches.sum(), 1))
    for _ in range(200):
        means = matches * np.exp(x @ at)
        slope = x.T @ (scored - means) - at
        step = np.linalg.solve((x * means[:, None]).T @ x + np.eye(len(at)), slope)
        size, now = 1.0, value(at)
        while size > 1e-9 and value(at + size * step) < now:
            size /= 2
        at = at + size * step if size > 1e-9 else at
        if size <= 1e-9 or np.abs(size * step).max() < 1e-12:
            break
    return np.exp(x @ at).reshape(2, -1)


def _fitted(pairs: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Team ids, places of the home and away teams among them, and the expected goals of each pair."""
    ids, places = np.unique(np.concatenate([pairs["home_team_id"], pairs["away_team_id"]]), return_inverse=True)
    home, away = places[: len(pairs)], places[len(pairs) :]
    return ids, home, away, _expected_goals(pairs, home, away, len(ids))


def outcome_chances(home_goals: np.ndarray, away_goals: np.ndarray) -> np.ndarray:
    """Chances of home win, draw and away win for independent Poisson scores with these means, a row per match."""
    found = np.zeros((len(home_goals), 3))
    for i, means in enumerate(zip(home_goals, away_goals, strict=True)):
        top = max(means)
        counts = np.arange(int(top + 12 * np.sqrt(top)) + 30)
        steps = np.concatenate([[0.0], np.cumsum(np.log(counts[1:]))])  # logarithms of the factorials
        home, away = (np.exp(counts * np.log(m) - m - steps) for m in means)
        draw = home @ away
        win = home[1:] @ np.cumsum(away)[:-1]
        found[i] = win, draw, away[1:] @ np.cumsum(home)[:-1]
    return found / found.sum(axis=1, keepdims=True)


def _forecast(pairs: pd.DataFrame) -> pd.DataFrame:
    goals = _fitted(pairs)[3]
    keys = pairs[[*SCOPE, "home_team_id", "away_team_id"]]
    return keys.assign(home_goals=goals[0], away_goals=goals[1])[(pairs["open"] > 0).to_numpy()]


def _with_chances(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in parts:
        chances = outcome_chances(part["home_goals"].to_numpy(), part["away_goals"].to_numpy())
        yield part.assign(home_win=chances[:, 0], draw=chances[:, 1], away_win=chances[:, 2])


def match_forecast(raw_matches: DataFrame) -> DataFrame:
    """Expected goals and chances of home win, draw and away win for every match still to be decided.

    Only finished matches with two scores count as results. A team without results is taken for an average one.
    """
    keys = [*SCOPE, "home_team_id", "away_team_id"]
    expected = _pairs(raw_matches).groupBy(*SCOPE).applyInPandas(_forecast, EXPECTED)
    chances = expected.mapInPandas(_with_chances, f"{EXPECTED}, home_win double, draw double, away_win double")
    still_open = raw_matches.filter(F.col("status").isin(*OPEN)).select("match_id", *keys, F.col("utc_date").alias("match_date"))
    return still_open.join(chances, keys).select(
        "match_id", *SCOPE, "match_date", "home_team_id", "away_team_id", "home_goals", "away_goals", "home_win", "draw", "away_win"
    )


def _outlook(pairs: pd.DataFrame) -> pd.DataFrame:
    """Play the open matches of one competition and season many times over and count each team's places."""
    ids, home, away, goals = _fitted(pairs)
    teams = len(ids)
    drawn = pairs["finished"] - pairs["home_won"] - pairs["away_won"]

    def per_team(at_home: np.ndarray, on_tour: np.ndarray) -> np.ndarray:
        return np.bincount(home, at_home, teams) + np.bincount(away, on_tour, teams)

    points = per_team(3 * pairs["home_won"] + drawn, 3 * pairs["away_won"] + drawn)
    difference = per_team(pairs["difference"], -pairs["difference"])
    left = pairs["open"].to_numpy()
    chances = np.zeros((len(pairs), 3))
    chances[left > 0] = outcome_chances(goals[0][left > 0], goals[1][left > 0])
    expected = points + per_team(left * (3 * chances[:, 0] + chances[:, 1]), left * (3 * chances[:, 2] + chances[:, 1]))

    match = np.repeat(np.arange(len(pairs)), left)
    at_home, on_tour = (np.eye(teams)[side[match]] for side in (home, away))
    random = np.random.default_rng(zlib.crc32(f"{pairs['competition'].iloc[0]} {pairs['season'].iloc[0]}".encode()))
    places = np.zeros((4, teams))
    for _ in range(SEASONS // SEASONS_AT_ONCE):
        scores = random.poisson(goals[:, match], (SEASONS_AT_ONCE, 2, len(match)))
        margin = (scores[:, 0] - scores[:, 1]).astype(float)
        won, level, lost = margin > 0, margin == 0, margin < 0
        final = points + (3.0 * won + level) @ at_home + (3.0 * lost + level) @ on_tour
        goal_difference = difference + margin @ at_home - margin @ on_tour
        order = np.lexsort((random.random(final.shape), -goal_difference, -final), axis=-1)
        place = np.argsort(order, axis=-1) + 1
        for i, (first, last) in enumerate(((1, 1), (1, 4), (5, 6), (18, teams))):
            places[i] += ((place >= first) & (place <= last)).sum(axis=0)
    shares = dict(zip(("champion", "champions_league", "europa_league", "relegation"), places / SEASONS, strict=True))
    found = pd.DataFrame({"team_id": ids, "points": points.astype("int64"), "expected_points": expected, **shares})
    return found.assign(**{c: pairs[c].iloc[0] for c in SCOPE})[[column.split()[0] for column in OUTLOOK.split(", ")]]


def season_outlook(raw_matches: DataFrame) -> DataFrame:
    """Each team's expected final points and its chances of the title, a European place and relegation.

    Teams rank by points, then goal difference, then by lot. A finished match without a score is a draw without
    goals. The same matches always give the same chances.
    """
    return _pairs(raw_matches).groupBy(*SCOPE).applyInPandas(_outlook, OUTLOOK)

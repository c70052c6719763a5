"""Forecasts against plain versions that go through single matches and every possible score."""

from __future__ import annotations

import math
from itertools import product

import numpy as np
import pytest

from tests import fixtures
from touchline import jobs

PLAYED = [m[3:] for m in fixtures.MATCHES if m[2] == "FINISHED"]
HOME, AWAY = 3, 4  # the teams of the one match still to be played


@pytest.fixture(scope="module")
def folder(spark, tmp_root):
    return fixtures.write_folder(tmp_root, {"raw_matches": fixtures.raw_tables(spark)["raw_matches"]})


def expected_goals():
    """Climb the penalised likelihood in small steps: level, home advantage, then attack and defence by team."""
    def row(own, other, at_home):
        x = np.zeros(10)
        x[[0, 1, 2 + own - 1, 6 + other - 1]] = 1, at_home, 1, -1
        return x

    x = np.array([row(h, a, 1) for h, a, *_ in PLAYED] + [row(a, h, 0) for h, a, *_ in PLAYED])
    y = np.array([m[2] for m in PLAYED] + [m[3] for m in PLAYED])
    at = np.zeros(10)
    for _ in range(20_000):
        at += 0.02 * (x.T @ (y - np.exp(x @ at)) - at)
    return np.exp([row(HOME, AWAY, 1) @ at, row(AWAY, HOME, 0) @ at])


def scores(means):
    """Chance of every score up to 25 goals a side."""
    def chance(k, m):
        return math.exp(-m) * m**k / math.factorial(k)

    return {(h, a): chance(h, means[0]) * chance(a, means[1]) for h, a in product(range(26), repeat=2)}


def test_forecast_is_the_most_likely_one(spark, folder):
    (row,) = jobs.match_forecast(spark, folder).collect()
    assert (row.match_id, row.home_team_id, row.away_team_id) == (108, HOME, AWAY)
    chances = scores((row.home_goals, row.away_goals))
    assert row.home_win == pytest.approx(sum(p for (h, a), p in chances.items() if h > a))
    assert row.draw == pytest.approx(sum(p for (h, a), p in chances.items() if h == a))
    assert row.home_win + row.draw + row.away_win == pytest.approx(1)
    assert (row.home_goals, row.away_goals) == pytest.approx(expected_goals(), abs=1e-6)


def test_outlook_matches_every_possible_score(spark, folder):
    (match,) = jobs.match_forecast(spark, folder).collect()
    champion, points = dict.fromkeys(range(1, 5), 0.0), dict.fromkeys(range(1, 5), 0.0)
    for (h, a), p in scores((match.home_goals, match.away_goals)).items():
        table = {t: [0, 0] for t in champion}
        for home, away, hs, as_ in [*PLAYED, (HOME, AWAY, h, a)]:
            for team, margin in ((home, hs - as_), (away, as_ - hs)):
                table[team][0] += 3 if margin > 0 else margin == 0
                table[team][1] += margin
        best = [t for t in table if table[t] == max(table.values())]
        for team in table:
            champion[team] += p * (team in best) / len(best)
            points[team] += p * table[team][0]
    rows = {r.team_id: r for r in jobs.season_outlook(spark, folder).collect()}
    assert set(rows) == set(champion)
    for team, row in rows.items():
        assert row.expected_points == pytest.approx(points[team], abs=1e-6)
        assert row.champion == pytest.approx(champion[team], abs=0.02)
        assert (row.champions_league, row.europa_league, row.relegation) == (1, 0, 0)


def test_season_without_results_or_matches(spark, tmp_root):
    raw = fixtures.raw_tables(spark)["raw_matches"]
    folder = fixtures.write_folder(tmp_root, {"raw_matches": raw.filter("status = 'TIMED'")})
    (row,) = jobs.match_forecast(spark, folder).collect()
    assert row.home_goals == row.away_goals == 1  # nothing is known
    assert {r.points for r in jobs.season_outlook(spark, folder).collect()} == {0}
    nothing = fixtures.write_folder(tmp_root, {"raw_matches": raw.filter("false")})
    assert jobs.match_forecast(spark, nothing).count() == jobs.season_outlook(spark, nothing).count() == 0

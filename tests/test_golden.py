"""Marts and reports on a small hand-checked season (expected values worked out by hand)."""

from __future__ import annotations

import datetime as dt

import pytest

from tests import fixtures
from touchline import jobs


@pytest.fixture(scope="module")
def folder(spark, tmp_root):
    return fixtures.write_folder(tmp_root, fixtures.raw_tables(spark))


def rows_by(df, key):
    return {r[key]: r.asDict() for r in df.collect()}


def test_stg_matches_results(spark, folder):
    rows = jobs.stg_matches(spark, folder).orderBy("match_id").collect()
    assert [r.match_id for r in rows] == list(range(101, 108))
    assert [r.result for r in rows] == ["HOME", "DRAW", "AWAY", "DRAW", "AWAY", "AWAY", "DRAW"]


def test_standings_ratios_round_half_up(spark, folder):
    got = rows_by(jobs.stg_standings(spark, folder), "team_name")
    assert (got["Zenith"]["points_per_game"], got["Zenith"]["goals_per_game"]) == (1.13, 1.63)
    assert (got["Albion"]["points_per_game"], got["Albion"]["goals_per_game"]) == (1.33, 0.67)
    assert (got["Marsh"]["points_per_game"], got["Marsh"]["goals_per_game"]) == (0.75, 0.75)
    assert (got["O'Dell"]["points_per_game"], got["O'Dell"]["goals_per_game"]) == (None, None)


def test_dim_teams_tiers(spark, folder):
    got = rows_by(jobs.dim_teams(spark, folder), "team_name")
    assert {k: v["league_tier"] for k, v in got.items()} == {
        "Zenith": "Champions League",
        "Albion": "Europa League",
        "Marsh": "Mid-Table",
        "O'Dell": "Relegation Zone",
        "Quay": "Mid-Table",
    }
    assert {k: v["years_since_founding"] for k, v in got.items()} == {
        "Zenith": 124, "Albion": 144, "Marsh": None, "O'Dell": 24, "Quay": 74,
    }


def test_team_performance(spark, folder):
    got = rows_by(jobs.fct_team_performance(spark, folder), "team_name")
    assert set(got) == {"Zenith", "Marsh", "Albion"}  # O'Dell never played away
    cols = ["total_games", "total_wins", "total_draws", "total_losses", "total_goals_for", "total_goals_against",
            "total_points", "home_wins", "home_draws", "home_losses", "away_wins", "away_draws", "away_losses",
            "goal_difference", "points_per_game"]
    assert [got["Zenith"][c] for c in cols] == [6, 3, 2, 1, 12, 5, 11, 1, 1, 1, 2, 1, 0, 7, 1.83]
    assert [got["Marsh"][c] for c in cols] == [3, 1, 1, 1, 2, 3, 4, 0, 0, 1, 1, 1, 0, -1, 1.33]
    assert [got["Albion"][c] for c in cols] == [4, 0, 3, 1, 3, 4, 3, 0, 2, 0, 0, 1, 1, -1, 0.75]


def test_form_table(spark, folder):
    got = [r.asDict() for r in jobs.form_table(spark, folder).collect()]
    assert [(r["team_name"], r["form_string"], r["form_points"], r["form_wins"], r["form_draws"], r["form_losses"],
             r["form_goals_for"], r["form_goals_against"], r["form_goal_difference"], r["form_rank"]) for r in got] == [
        ("Zenith", "DWLDW", 8, 2, 2, 1, 10, 4, 6, 1),
        ("Marsh", "WLD", 4, 1, 1, 1, 2, 3, -1, 2),
        ("Albion", "DDDL", 3, 0, 3, 1, 3, 4, -1, 3),
        ("O'Dell", "L", 0, 0, 0, 1, 0, 5, -5, 4),
    ]


def test_head_to_head(spark, folder):
    ko = {m[0]: m[1] for m in fixtures.MATCHES}
    got = {(r.team_a_name, r.team_b_name): r for r in jobs.fct_head_to_head(spark, folder).collect()}
    expect = {
        ("Albion", "Zenith"): (3, 0, 2, 1, 3, 4, 101, 107, 2.33),
        ("Marsh", "Zenith"): (2, 1, 0, 1, 2, 3, 103, 105, 2.50),
        ("Albion", "Marsh"): (1, 0, 1, 0, 0, 0, 102, 102, 0.00),
        ("O'Dell", "Zenith"): (1, 0, 0, 1, 0, 5, 106, 106, 5.00),
    }
    assert set(got) == set(expect)
    for pair, (n, aw, d, bw, ag, bg, first, last, avg) in expect.items():
        r = got[pair]
        assert (r.total_matches, r.team_a_wins, r.draws, r.team_b_wins, r.team_a_goals, r.team_b_goals) == (
            n, aw, d, bw, ag, bg)
        assert (r.first_meeting, r.last_meeting, r.avg_goals_per_match) == (ko[first], ko[last], avg)


def test_monthly_goals(spark, folder):
    got = [tuple(r) for r in jobs.fct_monthly_goals(spark, folder).orderBy("month").collect()]
    assert got == [
        (dt.date(2024, 8, 1), 3, 7, 3, 4, 2.33, 1, 1, 4, 42.9, 33.3),
        (dt.date(2024, 9, 1), 3, 10, 2, 8, 3.33, 0, 2, 5, 20.0, 66.7),
        (dt.date(2024, 10, 1), 1, 0, 0, 0, 0.0, 1, 0, 0, None, 0.0),
    ]


def test_player_performance_ranks_put_null_first(spark, folder):
    got = rows_by(jobs.fct_player_performance(spark, folder), "player_id")
    cols = ["non_penalty_goals", "goal_contributions", "penalty_pct", "goals_rank", "assists_rank",
            "contributions_rank", "team_goals_rank"]
    assert [got[11][c] for c in cols] == [57, 85, 28.8, 1, 2, 2, 1]
    assert [got[12][c] for c in cols] == [None, None, None, 2, 1, 1, 2]
    assert [got[13][c] for c in cols] == [10, 10, 0.0, 2, 4, 3, 1]
    assert [got[14][c] for c in cols] == [0, 5, None, 4, 2, 4, 1]
    assert got[14]["team_short_name"] is None and got[11]["venue"] == "Zenith Park"


def test_quality_reports_pass_on_clean_data(spark, folder):
    staging = jobs.staging_quality_report(spark, folder).collect()
    marts = jobs.mart_quality_report(spark, folder).collect()
    assert len(staging) == 19 and len(marts) == 22
    assert all(r.passed for r in staging + marts), [r for r in staging + marts if not r.passed]


def test_report_shapes(spark, folder):
    assert [r.team_name for r in jobs.top_form(spark, folder).collect()] == ["Zenith", "Marsh", "Albion", "O'Dell"]
    assert [r.team_name for r in jobs.team_names(spark, folder).collect()] == [
        "Albion", "Marsh", "O'Dell", "Quay", "Zenith"]
    assert [(r.league_tier, r.first_position) for r in jobs.tier_options(spark, folder).collect()] == [
        ("Champions League", 4), ("Europa League", 6), ("Mid-Table", 17), ("Relegation Zone", 18)]
    dist = [(r.league_tier, r.teams, r.share) for r in jobs.tier_distribution(spark, folder).collect()]
    assert dist == [("Mid-Table", 2, 40.0), ("Champions League", 1, 20.0), ("Europa League", 1, 20.0),
                    ("Relegation Zone", 1, 20.0)]
    recent = jobs.recent_matches(spark, folder).collect()
    assert [r.home_team_name for r in recent][:2] == ["Zenith", "O'Dell"] and len(recent) == 7
    hist = [tuple(r) for r in jobs.goals_histogram(spark, folder).collect()]
    # totals 3, 0, 4, 4, 1, 5, 0: lo 0, hi 5, width ceil(6 / 10) = 1
    assert hist == [(0, 1, 2), (1, 2, 1), (3, 4, 1), (4, 5, 2), (5, 6, 1)]


def _folder_with_matches(spark, tmp_root, change):
    tables = fixtures.raw_tables(spark)
    tables["raw_matches"] = change(tables["raw_matches"])
    return fixtures.write_folder(tmp_root, tables)


def test_renamed_team_splits_records_and_fails_unique_tests(spark, tmp_root):
    from pyspark.sql import functions as F

    folder = _folder_with_matches(
        spark, tmp_root,
        lambda m: m.withColumn("home_team_name", F.when(F.col("match_id") == 107, "Zenith FC").otherwise(F.col("home_team_name"))),
    )
    perf = [r.team_name for r in jobs.fct_team_performance(spark, folder).filter("team_id = 1").collect()]
    form = [r.team_name for r in jobs.fct_form_table(spark, folder).filter("team_id = 1").collect()]
    assert sorted(perf) == ["Zenith", "Zenith FC"] and sorted(form) == ["Zenith", "Zenith FC"]
    report = {(r.model, r.test, r.column_name): r.passed for r in jobs.mart_quality_report(spark, folder).collect()}
    assert not report[("fct_team_performance", "unique", "team_id")]
    assert not report[("fct_form_table", "unique", "team_id")]


def test_equal_kickoff_breaks_by_match_id(spark, tmp_root):
    from pyspark.sql import functions as F

    same = dict((m[0], m[1]) for m in fixtures.MATCHES)[107]
    folder = _folder_with_matches(
        spark, tmp_root,
        lambda m: m.withColumn("utc_date", F.when(F.col("match_id") == 106, F.lit(same)).otherwise(F.col("utc_date"))),
    )
    zenith = jobs.fct_form_table(spark, folder).filter("team_id = 1").first()
    assert zenith.form_string == "DWLDW"  # 107 (D) still newest, then 106 (W)


def test_root_collation_orders_pair(spark, tmp_root):
    import datetime as dt

    from touchline.schemas import RAW_MATCHES

    extra = spark.createDataFrame(
        [(110, "XL", 2024, 10, "FINISHED", dt.datetime(2024, 10, 26, 15), 7, "AZ", 8, "Ajax", 1, 2, "AWAY_TEAM", fixtures.LOADED)],
        RAW_MATCHES,
    )
    folder = _folder_with_matches(spark, tmp_root, lambda m: m.unionByName(extra))
    row = jobs.fct_head_to_head(spark, folder).filter("team_a_id IN (7, 8)").first()
    assert (row.team_a_name, row.team_b_name, row.team_a_wins, row.team_b_wins) == ("Ajax", "AZ", 1, 0)


def test_win_counts_between_names_that_only_sort_as_equal(spark, tmp_root):
    from pyspark.sql import functions as F

    composed, decomposed = "Café", "Café"
    path = _folder_with_matches(
        spark,
        tmp_root,
        lambda m: m.filter("match_id = 101").withColumns({"home_team_name": F.lit(composed), "away_team_name": F.lit(decomposed)}),
    )
    (row,) = jobs.fct_head_to_head(spark, path).collect()
    assert (row.team_a_name, row.team_a_wins, row.team_b_wins, row.draws) == (decomposed, 0, 1, 0)


def test_named_pair_is_oriented_as_asked(spark, folder):
    record = jobs.fct_head_to_head(spark, folder).orderBy("team_a_name", "team_b_name").first()
    a, b = record.team_a_name, record.team_b_name
    (same,) = jobs.head_to_head_pair(spark, folder, (a, b)).collect()
    (swapped,) = jobs.head_to_head_pair(spark, folder, (b, a)).collect()
    assert same.total_matches == swapped.total_matches == record.total_matches
    assert jobs.head_to_head_pair(spark, folder, (a, "Nobody's Town")).count() == 0


def test_founding_report_keeps_all_tiers_unless_asked(spark, folder):
    assert jobs.teams_by_founding(spark, folder).count() == jobs.dim_teams(spark, folder).count()
    assert jobs.teams_by_founding(spark, folder, ["Relegation Zone"]).count() == 1

"""Change logs, histories and ratings on small made-up feeds with results worked out by hand."""

from __future__ import annotations

import datetime as dt
import json

from tests import fixtures
from touchline import jobs
from touchline.operators.feed_fields import record_forms

DAY = [dt.datetime(2024, 8, d, 6) for d in range(1, 9)]


def test_match_changes(spark, tmp_root):
    ko, later = dt.datetime(2024, 8, 3, 15), dt.datetime(2024, 8, 4, 15)
    record = fixtures.match_record
    batches = [
        (3, DAY[4], DAY[5], [record(101, later, "FINISHED", 1, 2, 2, 1)]),
        (1, DAY[0], DAY[7], [record(101, ko, "TIMED", 1, 2, None, None)]),
        (2, DAY[1], DAY[1], [record(101, later, "TIMED", 1, 2, None, None)]),
        (4, DAY[5], DAY[5], [record(101, later, "FINISHED", 1, 2, 2, 2)]),
        (4, DAY[5], DAY[5], [record(101, later, "FINISHED", 1, 2, 2, 2)]),  # landed twice
        (5, DAY[6], DAY[6], [record(101, ko, "TIMED", 1, 2, 0, 0), record(None, ko, "TIMED", 1, 2, 0, 0, matchday=1)]),  # refused
    ]
    folder = fixtures.write_folder(tmp_root, {"match_feed": fixtures.feed_rows(spark, batches)})
    rows = jobs.match_changes(spark, folder).orderBy("batch_id").collect()
    assert [(r.batch_id, r.old_status, r.new_status, r.new_away_score, r.is_correction) for r in rows] == [
        (2, "TIMED", "TIMED", None, False), (3, "TIMED", "FINISHED", 1, False), (4, "FINISHED", "FINISHED", 2, True),
    ]
    assert (rows[0].old_utc_date, rows[0].new_utc_date) == (ko, later)


def test_team_history(spark, tmp_root):
    names = [{"name": "Quay"}, {"name": "Quay", "venue": "Pier"}, {"name": "Quay"}, {"name": "Port"}, {"name": "Quay"}]
    batches = [(i, DAY[i], DAY[-i - 1], [json.dumps({"id": 5} | n)]) for i, n in enumerate(names)]
    folder = fixtures.write_folder(tmp_root, {"team_feed": fixtures.feed_rows(spark, batches)})
    rows = jobs.team_history(spark, folder).orderBy("version").collect()
    assert [(r.version, r.team_name, r.venue, r.valid_from, r.valid_to) for r in rows] == [
        (1, "Quay", None, DAY[0], DAY[1]), (2, "Quay", "Pier", DAY[1], DAY[3]),
        (3, "Port", "Pier", DAY[3], DAY[4]), (4, "Quay", "Pier", DAY[4], None),
    ]


def test_standings_history(spark, tmp_root):
    def table(*teams):
        keys = ("playedGames", "won", "draw", "lost", "goalsFor", "goalsAgainst", "goalDifference", "points")
        entries = [{"position": p, "team": {"id": t, "name": f"Team {t}"}} | dict.fromkeys(keys, 0) for t, p in teams]
        return [json.dumps({"type": "TOTAL", "table": entries})]

    tables = [table((1, 1), (2, 2)), table((1, 1), (2, 2)), table((1, 1)), table((1, 2), (2, 2))]
    match = [fixtures.match_record(101, DAY[0], "TIMED", 1, 2, None, None)]
    folder = fixtures.write_folder(tmp_root, {
        "standings_feed": fixtures.feed_rows(spark, [(i, DAY[i], DAY[-i - 1], t) for i, t in enumerate(tables)]),
        "match_feed": fixtures.feed_rows(spark, [(i, DAY[i], DAY[i], match) for i in range(4)]),
    })
    rows = jobs.standings_history(spark, folder).orderBy("team_id", "valid_from").collect()
    assert [(r.team_id, r.position, r.first_batch_id, r.valid_from, r.valid_to, r.snapshots) for r in rows] == [
        (1, 1, 0, DAY[0], DAY[3], 3), (1, 2, 3, DAY[3], None, 1),
        (2, 2, 0, DAY[0], DAY[2], 2), (2, 2, 3, DAY[3], None, 1),
    ]


def test_ratings_solve_their_equations(spark, tmp_root):
    folder = fixtures.write_folder(tmp_root, fixtures.raw_tables(spark))
    rated = {r.team_id: r for r in jobs.team_ratings(spark, folder).collect()}
    played = [m for m in fixtures.MATCHES if m[2] == "FINISHED"]
    assert set(rated) == {t for m in played for t in m[3:5]}
    assert abs(sum(r.rating for r in rated.values()) / len(rated) - 0.5) < 1e-9
    for team, row in rated.items():
        sides = [(a, hs - as_) for *_, h, a, hs, as_ in played if h == team]
        sides += [(h, as_ - hs) for *_, h, a, hs, as_ in played if a == team]
        won, lost = sum(d > 0 for _, d in sides), sum(d < 0 for _, d in sides)
        assert (row.played, row.won, row.drawn, row.lost) == (len(sides), won, len(sides) - won - lost, lost)
        opponents = sum(rated[o].rating for o, _ in sides)
        assert abs((2 + len(sides)) * row.rating - 1 - (won - lost) / 2 - opponents) < 1e-9
        assert abs(row.opponent_rating - opponents / len(sides)) < 1e-9


def scorer(player, team, goals):
    """One scorer as the feed sends it, made up for the tests; `goals` may be left out."""
    record = {"player": {"id": player, "name": f"Player {player}"}, "team": {"id": team, "name": f"Team {team}"}}
    return json.dumps(record | ({} if goals == "absent" else {"goals": goals}))


def test_goals_go_to_the_club_listed_when_they_appear(spark, tmp_root):
    listed = [(1, 4), (2, 6), (2, None), (1, 9), (2, 8)]  # back to club 1, and a correction by one goal at club 2
    batches = [(i, DAY[i], DAY[-i - 1], [scorer(7, team, goals)]) for i, (team, goals) in enumerate(listed)]
    batches.append((0, DAY[0], DAY[7], [scorer(7, 1, 4)]))  # landed twice
    batches.append((9, DAY[6], DAY[6], [scorer(7, 3, 50), scorer(None, 3, 1)]))  # refused as a whole
    batches.append((10, DAY[7], DAY[7], [scorer(8, 3, "absent")]))
    folder = fixtures.write_folder(tmp_root, {"scorer_feed": fixtures.feed_rows(spark, batches)})
    rows = jobs.goals_per_club(spark, folder).orderBy("player_id", "team_id").collect()
    assert [(r.player_id, r.team_id, r.goals, r.first_listed, r.last_listed) for r in rows] == [
        (7, 1, 7, DAY[0], DAY[3]), (7, 2, 1, DAY[1], DAY[4]), (8, 3, 0, DAY[7], DAY[7]),
    ]


def test_feed_fields(spark, tmp_root):
    records = ['{"a": {"b": [1, "x", 2.5]}, "A": null}', '{"a": [], "c": true}', None, "not json", '{"a": {"b": [[]]}}']
    batches = [(1, DAY[0], DAY[0], records), (1, DAY[0], DAY[0], records), (2, DAY[3], DAY[3], ['{"c": false}'])]
    feeds = {name: fixtures.empty_feed(spark) for name in ("match_feed", "standings_feed", "scorer_feed")}
    folder = fixtures.write_folder(tmp_root, feeds | {"team_feed": fixtures.feed_rows(spark, batches)})
    rows = jobs.feed_fields(spark, folder).collect()
    assert {(r.entity, r.first_fetched) for r in rows} == {("teams", DAY[0])}
    assert {(r.path, r.type): (r.records, r.last_fetched) for r in rows} == {
        ("a", "object"): (2, DAY[0]), ("a", "array"): (1, DAY[0]), ("a.b", "array"): (2, DAY[0]),
        ("a.b[]", "number"): (1, DAY[0]), ("a.b[]", "string"): (1, DAY[0]), ("a.b[]", "array"): (1, DAY[0]),
        ("A", "null"): (1, DAY[0]), ("c", "boolean"): (2, DAY[3]),
    }


def test_field_lists_come_once_for_each_form(spark):
    records = [f'{{"a_field_with_a_long_name": {n}}}' for n in range(50)] + ['{"b": null}']
    rows = record_forms(fixtures.feed_rows(spark, [(1, DAY[0], DAY[0], records)]).coalesce(1)).collect()
    assert sum(r.fields is None for r in rows) == 51
    assert sorted(r.fields for r in rows if r.fields is not None) == ['["a_field_with_a_long_name", "number"]', '["b", "null"]']

"""Ingest rules on small invented feeds: partial upsert, refusal, fetch order and replays."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from touchline.operators import feeds, quality, staging
from touchline.plans import ingest
from touchline.sources.warehouse import Warehouse

T0 = dt.datetime(2024, 10, 25, 6, 0)


def day(n: int) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


@pytest.fixture()
def warehouse(spark, tmp_root):
    return Warehouse(spark, os.path.join(tmp_root, f"wh-{uuid.uuid4().hex[:8]}"))


@pytest.fixture(scope="module")
def raw(spark):
    return fixtures.raw_tables(spark)


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_rescheduled_match_keeps_first_date(spark, warehouse, raw):
    rec = fixtures.match_record(108, dt.datetime(2024, 11, 2, 15), "FINISHED", 3, 4, 1, 0)
    feed = fixtures.feed_rows(spark, [(1, day(0), day(1), [rec])])
    out = by_key(ingest.ingest_matches(warehouse, feed, raw["raw_matches"]), "match_id")
    assert len(out) == 9
    r = out[108]
    assert (r.status, r.home_score, r.away_score, r.winner) == ("FINISHED", 1, 0, "HOME_TEAM")
    assert r.utc_date == dt.datetime(2024, 10, 12, 15) and r.ingested_at == day(1)
    assert out[101].ingested_at == fixtures.LOADED


def test_null_scores_overwrite_and_fail_tests(spark, warehouse, raw):
    rec = fixtures.match_record(101, dt.datetime(2024, 8, 10, 15), "FINISHED", 1, 2, None, None)
    feed = fixtures.feed_rows(spark, [(1, day(0), day(0), [rec])])
    table = ingest.ingest_matches(warehouse, feed, raw["raw_matches"])
    stg = staging.stg_matches(table)
    assert stg.filter("match_id = 101").first().result == "DRAW"
    report = {(r.column_name, r.test): r.failures for r in quality.quality_report(
        {"stg_matches": stg, "stg_standings": staging.stg_standings(raw["raw_standings"]),
         "stg_scorers": staging.stg_scorers(raw["raw_scorers"]), "stg_teams": staging.stg_teams(raw["raw_teams"])},
        quality.STAGING_TESTS).filter("model = 'stg_matches'").collect()}
    assert report[("home_score", "not_null")] == 1 and report[("away_score", "not_null")] == 1


def test_repeated_key_in_one_batch_first_keeps_last_overwrites(spark, warehouse, raw):
    recs = [json.dumps({"id": 6, "name": "Name A", "founded": 1901}), json.dumps({"id": 6, "name": "Name B", "founded": 1902})]
    feed = fixtures.feed_rows(spark, [(1, day(0), day(0), recs)])
    out = by_key(ingest.ingest_teams(warehouse, feed, raw["raw_teams"]), "team_id")
    assert (out[6].team_name, out[6].founded, out[6].short_name) == ("Name B", 1901, None)


def test_missing_scorer_keeps_row_and_absent_counts_are_zero(spark, warehouse, raw):
    recs = [
        json.dumps({"player": {"id": 11, "name": "Player 11"}, "team": {"id": 1, "name": "Zenith"}, "goals": 81}),
        json.dumps({"player": {"id": 12, "name": "Player 12"}, "team": {"id": 1, "name": "Zenith"}, "goals": 11,
                    "assists": None, "penalties": None}),
        json.dumps({"player": {"id": 13, "name": "Player 13"}, "team": {"id": 3, "name": "Marsh"}, "goals": 12}),
    ]
    feed = fixtures.feed_rows(spark, [(1, day(0), day(2), recs)])
    out = by_key(ingest.ingest_scorers(warehouse, feed, raw["raw_scorers"]), "player_id")
    assert out[14].ingested_at == fixtures.LOADED and out[14].goals == 0
    assert (out[11].goals, out[11].assists, out[11].penalties) == (81, 0, 0)
    assert (out[12].assists, out[12].penalties) == (None, None)
    assert (out[13].team_id, out[13].team_name, out[13].id) == (3, "Marsh", 13)  # moved team, kept id
    assert out[11].ingested_at == day(2)


def test_fetch_order_wins_over_landing_order_and_copies_count_once(spark, warehouse):
    early = fixtures.match_record(201, dt.datetime(2024, 8, 1), "TIMED", 1, 2, None, None, names={1: "Old", 2: "B"})
    late = fixtures.match_record(201, dt.datetime(2024, 8, 8), "FINISHED", 1, 2, 2, 0, names={1: "New", 2: "B"})
    # The later fetch (batch 7) landed first; the earlier fetch (batch 5) landed days later, twice.
    feed = fixtures.feed_rows(spark, [(7, day(3), day(4), [late]), (5, day(1), day(9), [early]), (5, day(1), day(9), [early])])
    out = ingest.ingest_matches(warehouse, feed).collect()
    assert len(out) == 1
    r = out[0]
    assert (r.home_team_name, r.utc_date, r.status, r.home_score) == ("Old", dt.datetime(2024, 8, 1), "FINISHED", 2)
    assert r.ingested_at == day(4)


def test_invalid_record_refuses_whole_batch(spark, warehouse, raw):
    good = fixtures.match_record(108, dt.datetime(2024, 10, 12, 15), "FINISHED", 3, 4, 2, 2)
    bad = fixtures.match_record(109, dt.datetime(2024, 10, 19, 15), "FINISHED", 2, 4, 1, 0, score=True)
    feed = fixtures.feed_rows(spark, [(1, day(0), day(0), [good, bad])])
    violations = feeds.record_violations(feeds.checked_records(feed, feeds.MATCH_FIELDS)).collect()
    assert [(v.pos, v.reasons) for v in violations] == [
        (1, ["absent:score.fullTime.away", "absent:score.fullTime.home", "absent:score.winner"])]
    out = by_key(ingest.ingest_matches(warehouse, feed, raw["raw_matches"]), "match_id")
    assert out[108].status == "TIMED"  # unchanged
    quarantine = warehouse.table("quarantine_matches").collect()
    assert [(q.batch_id, q.reasons) for q in quarantine] == [(1, violations[0].reasons)]


def test_team_field_limits(spark):
    recs = [json.dumps({"id": 7, "name": "Seven", "tla": "SEVENS"}), json.dumps({"id": None, "name": "X"}),
            json.dumps({"id": "8", "name": 5, "founded": 1.5})]
    feed = fixtures.feed_rows(spark, [(1, day(0), day(0), recs)])
    got = {v.pos: v.reasons for v in feeds.record_violations(feeds.checked_records(feed, feeds.TEAM_FIELDS)).collect()}
    assert got == {0: ["length:tla"], 1: ["null:id"], 2: ["type:founded", "type:id", "type:name"]}


def standings_block(kind, table):
    return json.dumps({"type": kind, "table": table})


def entry(team_id, position, points):
    return {"position": position, "team": {"id": team_id, "name": fixtures.TEAMS[team_id]}, "playedGames": 10,
            "won": 3, "draw": 1, "lost": 6, "points": points, "goalsFor": 9, "goalsAgainst": 12, "goalDifference": -3}


def test_standings_first_total_block_and_matchday(spark, warehouse):
    blocks = [standings_block("HOME", [entry(1, 1, 30)]), standings_block("TOTAL", [entry(1, 2, 20)]),
              standings_block("TOTAL", [entry(1, 3, 10)])]
    standings = fixtures.feed_rows(spark, [(1, day(0), day(0), blocks)])
    matches = fixtures.feed_rows(spark, [(1, day(0), day(0), [
        fixtures.match_record(108, dt.datetime(2024, 10, 12), "TIMED", 3, 4, None, None, matchday=38),
        fixtures.match_record(101, dt.datetime(2024, 8, 10), "FINISHED", 1, 2, 1, 0, matchday=0)])])
    out = ingest.ingest_standings(warehouse, standings, matches).collect()
    assert [(r.team_id, r.position, r.points, r.matchday) for r in out] == [(1, 2, 20, 38)]


def test_standings_refusals(spark, warehouse):
    ok_match = fixtures.match_record(101, dt.datetime(2024, 8, 10), "FINISHED", 1, 2, 1, 0)
    no_md = fixtures.match_record(102, dt.datetime(2024, 8, 17), "FINISHED", 2, 3, 0, 0, matchday=None)
    standings = fixtures.feed_rows(spark, [
        (1, day(0), day(0), [standings_block("HOME", [entry(1, 1, 3)])]),
        (2, day(0), day(0), [standings_block("TOTAL", []), standings_block("TOTAL", [entry(1, 1, 3)])]),
        (3, day(0), day(0), []),
        (4, day(0), day(0), [standings_block("TOTAL", [entry(2, 1, 3)])]),
        (5, day(0), day(0), [standings_block("TOTAL", [{"position": 1, "team": {"id": None, "name": "X"}}])]),
    ])
    matches = fixtures.feed_rows(spark, [(b, day(0), day(0), [ok_match]) for b in (1, 2, 3, 5)] + [
        (4, day(0), day(0), [no_md])])
    batches, _ = feeds.standings_batches(standings, matches)
    got = {r.batch_id: r.reasons for r in feeds.standings_violations(batches).collect()}
    assert got == {1: ["no_total"], 2: ["empty_total"], 3: ["no_total"], 4: ["no_matchday"], 5: ["bad_entry"]}
    assert ingest.ingest_standings(warehouse, standings, matches).count() == 0


def test_replay_changes_nothing(spark, warehouse, raw):
    recs = [fixtures.match_record(108, dt.datetime(2024, 10, 12, 15), "FINISHED", 3, 4, 1, 1)]
    feed = fixtures.feed_rows(spark, [(1, day(0), day(0), recs)])
    first = sorted(map(tuple, ingest.ingest_matches(warehouse, feed, raw["raw_matches"]).collect()))
    second = sorted(map(tuple, ingest.ingest_matches(warehouse, feed).collect()))
    assert first == second


def test_fold_is_independent_of_partitioning(spark, raw):
    recs = [fixtures.match_record(m, ko, st, h, a, hs, as_) for m, ko, st, h, a, hs, as_ in fixtures.MATCHES]
    feed = fixtures.feed_rows(spark, [(1, day(0), day(0), recs[:5]), (2, day(1), day(1), recs[4:])])
    checked = feeds.checked_records(feed, feeds.MATCH_FIELDS)
    one, _ = ingest.fold_matches(raw["raw_matches"].coalesce(1), checked.coalesce(1))
    many, _ = ingest.fold_matches(raw["raw_matches"].repartition(5), checked.repartition(7, F.col("pos")))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_landing_delay_flags_batches_landed_after_later_fetches(spark):
    from touchline.operators import monitoring

    rec = fixtures.match_record(101, dt.datetime(2024, 8, 10, 15), "FINISHED", 1, 2, 2, 1)
    feed = fixtures.feed_rows(spark, [
        (1, day(0), day(0) + dt.timedelta(minutes=5), [rec]),
        (2, day(1), day(3), [rec]),  # lands after batch 3, fetched a day later
        (3, day(2), day(2) + dt.timedelta(seconds=90), [rec]),
    ])
    row = monitoring.landing_delay({"matches": feed}).first()
    assert (row.batches, row.late_batches, row.max_delay_seconds) == (3, 1, 2 * 86400)
    assert row.mean_delay_seconds == round((300 + 2 * 86400 + 90) / 3, 1)

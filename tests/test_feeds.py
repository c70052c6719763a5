"""Feed helpers agree with each other on real landed rows."""

from __future__ import annotations

import os

import pytest

from touchline.operators import feeds
from touchline.sources.landing import read_feed


@pytest.mark.parametrize("folder_name", ["odd", "sf0.01"])
def test_matchdays_from_checked_records_equal_direct_scan(spark, data_root, folder_name):
    feed = read_feed(spark, os.path.join(data_root, folder_name), "match_feed")
    direct = feeds.current_matchday(feed)
    shared = feeds.matchdays_from_checked(feeds.checked_records(feed, feeds.MATCH_FIELDS))
    assert sorted(map(tuple, direct.collect())) == sorted(map(tuple, shared.collect()))


def test_feed_scan_narrows_by_competition_and_season(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    feed = read_feed(spark, folder, "match_feed", competition="XLG", season=2024)
    plan = feed._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(competition,XLG)" in plan and "EqualTo(season,2024)" in plan
    assert {(r.competition, r.season) for r in feed.select("competition", "season").distinct().collect()} == {
        ("XLG", 2024)
    }

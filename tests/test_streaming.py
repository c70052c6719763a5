"""A stream stopped and restarted from its checkpoint ends where the batch ingest does."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from touchline.plans import ingest
from touchline.schemas import FEED_SCHEMA
from touchline.sources.landing import read_feed, read_raw
from touchline.sources.warehouse import Warehouse
from touchline.streaming import incremental

ARROW_FEED = pa.schema(
    [
        ("competition", pa.string()),
        ("season", pa.int32()),
        ("batch_id", pa.int64()),
        ("fetched_at", pa.timestamp("us")),
        ("landed_at", pa.timestamp("us")),
        ("pos", pa.int32()),
        ("record", pa.string()),
    ]
)


def land(df, folder, name):
    """Write feed rows as one landed file (a plain file, as a feed drop would be)."""
    rows = [tuple(r) for r in df.select(*FEED_SCHEMA.fieldNames()).collect()]
    cols = list(zip(*rows)) if rows else [[] for _ in ARROW_FEED]
    table = pa.Table.from_arrays([pa.array(list(c), type=f.type) for c, f in zip(cols, ARROW_FEED)], schema=ARROW_FEED)
    pq.write_table(table, os.path.join(folder, name))


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_restarted_stream_equals_batch_ingest(spark, data_root, tmp_root):
    source = os.path.join(data_root, "sf0.001")
    feed = read_feed(spark, source, "match_feed")
    prior = read_raw(spark, source, "raw_matches")
    run = os.path.join(tmp_root, f"stream-{uuid.uuid4().hex[:8]}")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    # Three drops cut by batch, landed in an order unrelated to fetch order.
    part = F.pmod(F.col("batch_id"), F.lit(3))
    land(feed.filter(part == 2), landing, "match_feed-1.parquet")
    land(feed.filter(part == 0), landing, "match_feed-2.parquet")
    warehouse = Warehouse(spark, os.path.join(run, "warehouse"))
    checkpoint = os.path.join(run, "checkpoint")
    incremental.run_until_caught_up(spark, warehouse, landing, "matches", checkpoint, seed_folder=source, max_files=1)
    # Stopped; the last drop lands (with rows repeated), then the job restarts from its checkpoint.
    land(feed.filter(part == 1).unionAll(feed.filter(part == 1)), landing, "match_feed-3.parquet")
    streamed = incremental.run_until_caught_up(spark, warehouse, landing, "matches", checkpoint, max_files=1)

    batch_wh = Warehouse(spark, os.path.join(run, "batch"))
    expected = ingest.ingest_matches(batch_wh, feed, prior)
    assert rows(streamed) == rows(expected)
    quarantined = warehouse.table("quarantine_matches")
    assert quarantined.count() == quarantined.select("batch_id").distinct().count()
    assert rows(quarantined.select("batch_id")) == rows(batch_wh.table("quarantine_matches").select("batch_id"))


def test_standings_stream_reads_both_feeds(spark, data_root, tmp_root):
    source = os.path.join(data_root, "sf0.001")
    standings = read_feed(spark, source, "standings_feed")
    matches = read_feed(spark, source, "match_feed")
    run = os.path.join(tmp_root, f"stream-{uuid.uuid4().hex[:8]}")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    # Standings land before the matches of the same fetch.
    land(standings, landing, "standings_feed-1.parquet")
    warehouse = Warehouse(spark, os.path.join(run, "warehouse"))
    checkpoint = os.path.join(run, "checkpoint")
    incremental.run_until_caught_up(spark, warehouse, landing, "standings", checkpoint, seed_folder=source)
    land(matches, landing, "match_feed-1.parquet")
    streamed = incremental.run_until_caught_up(spark, warehouse, landing, "standings", checkpoint)
    expected = ingest.ingest_standings(
        Warehouse(spark, os.path.join(run, "batch")), standings, matches, read_raw(spark, source, "raw_standings")
    )
    assert rows(streamed) == rows(expected)


def test_batch_refused_after_part_of_it_was_applied(spark, tmp_root):
    import datetime as dt

    from tests import fixtures

    t0 = dt.datetime(2024, 9, 1, 6)
    good = fixtures.match_record(301, dt.datetime(2024, 9, 7, 15), "FINISHED", 1, 2, 2, 0)
    other = fixtures.match_record(302, dt.datetime(2024, 9, 8, 15), "TIMED", 3, 4, None, None)
    bad = fixtures.match_record(303, dt.datetime(2024, 9, 9, 15), "FINISHED", 2, 3, 1, 1, score=True)
    # Made-up feed: batch 8 arrives in two drops; its second drop holds a record without a score.
    first = fixtures.feed_rows(spark, [(8, t0, t0, [good, other]), (9, t0, t0, [other])])
    second = spark.createDataFrame([("XL", 2024, 8, t0, t0 + dt.timedelta(hours=1), 2, bad)], FEED_SCHEMA)
    run = os.path.join(tmp_root, f"stream-{uuid.uuid4().hex[:8]}")
    landing = os.path.join(run, "landing")
    os.makedirs(landing)
    land(first, landing, "match_feed-1.parquet")
    warehouse = Warehouse(spark, os.path.join(run, "warehouse"))
    checkpoint = os.path.join(run, "checkpoint")
    after_first = incremental.run_until_caught_up(spark, warehouse, landing, "matches", checkpoint)
    assert sorted(r.match_id for r in after_first.collect()) == [301, 302]
    land(second, landing, "match_feed-2.parquet")
    streamed = incremental.run_until_caught_up(spark, warehouse, landing, "matches", checkpoint)
    expected = ingest.ingest_matches(Warehouse(spark, os.path.join(run, "batch")), first.unionAll(second))
    assert rows(streamed) == rows(expected)
    assert [r.match_id for r in streamed.collect()] == [302]  # only batch 9 stands
    assert [r.batch_id for r in warehouse.table("quarantine_matches").collect()] == [8]


def test_restarted_scorer_and_team_streams_equal_batch_ingest(spark, data_root, tmp_root):
    source = os.path.join(data_root, "odd")
    for entity, feed_name, raw_name, fold in (
        ("scorers", "scorer_feed", "raw_scorers", ingest.ingest_scorers),
        ("teams", "team_feed", "raw_teams", ingest.ingest_teams),
    ):
        feed = read_feed(spark, source, feed_name)
        run = os.path.join(tmp_root, f"stream-{uuid.uuid4().hex[:8]}")
        landing = os.path.join(run, "landing")
        os.makedirs(landing)
        part = F.pmod(F.col("batch_id"), F.lit(2))
        land(feed.filter(part == 1), landing, f"{feed_name}-1.parquet")
        warehouse = Warehouse(spark, os.path.join(run, "warehouse"))
        checkpoint = os.path.join(run, "checkpoint")
        incremental.run_until_caught_up(spark, warehouse, landing, entity, checkpoint, seed_folder=source)
        land(feed.filter(part == 0), landing, f"{feed_name}-2.parquet")
        streamed = incremental.run_until_caught_up(spark, warehouse, landing, entity, checkpoint)
        expected = fold(Warehouse(spark, os.path.join(run, "batch")), feed, read_raw(spark, source, raw_name))
        assert rows(streamed) == rows(expected), entity


def test_stream_reads_a_feed_in_any_layout(spark, data_root, tmp_root):
    source = os.path.join(data_root, "sf0.001")
    feed = read_feed(spark, source, "team_feed")
    expected = None
    for layout in ("file", "folder", "partitioned"):
        run = os.path.join(tmp_root, f"layout-{uuid.uuid4().hex[:8]}")
        os.makedirs(run)
        if layout == "file":
            land(feed, run, "team_feed.parquet")
        else:
            writer = feed.repartition(3).write
            (writer.partitionBy("competition", "season") if layout == "partitioned" else writer).parquet(f"{run}/team_feed.parquet")
        warehouse = Warehouse(spark, f"{run}/warehouse")
        streamed = rows(incremental.run_until_caught_up(spark, warehouse, run, "teams", f"{run}/checkpoint", seed_folder=source))
        expected = expected or streamed
        assert streamed == expected and len(streamed) > 0, layout

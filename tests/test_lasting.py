"""Refreshes that follow each other on one warehouse, and columns profiled by relation name."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests import fixtures
from touchline import jobs
from touchline.operators.profile import column_profile
from touchline.plans import lasting
from touchline.sources.landing import FEEDS, read_feed, read_raw
from touchline.sources.warehouse import Warehouse

INGESTS = {
    "raw_matches": jobs.ingest_matches,
    "raw_standings": jobs.ingest_standings,
    "raw_scorers": jobs.ingest_scorers,
    "raw_teams": jobs.ingest_teams,
}


@pytest.fixture(scope="module")
def refreshed(spark, data_root, tmp_root):
    """A warehouse after two refreshes, the second with what landed from March 2025 on, and both reports."""
    folder = os.path.join(data_root, "sf0.001")
    warehouse = Warehouse(spark, os.path.join(tmp_root, f"lasting-{uuid.uuid4().hex[:8]}"))
    landed = {f: read_feed(spark, folder, f) for f in FEEDS.values()}
    early = F.col("landed_at") < F.lit("2025-03-01").cast("timestamp_ntz")
    late = {f: df.filter(~early) for f, df in landed.items()}
    initial = {t: read_raw(spark, folder, t) for t in lasting.KEYS}
    states, reports = [initial], []
    for rows in ({f: df.filter(early) for f, df in landed.items()}, late):
        reports.append({r.table_name: r for r in lasting.refresh(warehouse, rows, initial).collect()})
        states.append({t: warehouse.table(t) for t in lasting.KEYS})
    return folder, warehouse, late, states, reports


def rows_of(df):
    return {tuple(r) for r in df.drop("id").collect()}


@pytest.mark.parametrize("table", list(INGESTS))
def test_second_refresh_equals_one_ingest_of_everything(spark, refreshed, table):
    folder, warehouse, *_ = refreshed
    assert rows_of(warehouse.table(table)) == rows_of(INGESTS[table](spark, folder))


@pytest.mark.parametrize("table", list(INGESTS))
def test_reports_count_what_changed(refreshed, table):
    *_, states, reports = refreshed
    for before, after, report in zip(states[:-1], states[1:], reports, strict=True):
        old, new = ({tuple(r[k] for k in lasting.KEYS[table]): r.asDict() | {"id": 0} for r in s[table].collect()} for s in (before, after))
        changed = sum(1 for k, row in new.items() if k in old and old[k] != row)
        assert (report[table].row_count, report[table].new_rows, report[table].updated_rows) == (len(new), len(new.keys() - old.keys()), changed)


def test_tables_come_from_kept_checks(refreshed):
    _, warehouse, *_ = refreshed
    for table in ("raw_matches", "raw_scorers", "raw_teams"):
        for df in lasting.folded_rows(warehouse)[table]:
            assert "parsejson" not in df._jdf.queryExecution().toString().lower().replace("_", "")


def test_rows_kept_without_checks_are_taken_over(spark, tmp_root):
    # Records made up for the test: two were kept before, one of them lands again with a new one.
    day = datetime(2024, 9, 1, 6)
    batches = [(b, day, day, [f'{{"id": {b}}}']) for b in range(3)]
    warehouse = Warehouse(spark, os.path.join(tmp_root, f"lasting-{uuid.uuid4().hex[:8]}"))
    warehouse.add("seen_team_feed", fixtures.feed_rows(spark, batches[:2]))
    assert lasting.keep_new_rows(warehouse, "team_feed", fixtures.feed_rows(spark, batches[1:]))
    assert sorted(r.batch_id for r in warehouse.parts("checked_team_feed").collect()) == [0, 1, 2]
    assert not lasting.keep_new_rows(warehouse, "team_feed", fixtures.feed_rows(spark, batches))


def test_repeated_refresh_changes_nothing(refreshed):
    _, warehouse, late, states, reports = refreshed
    names = [*lasting.KEYS, "dim_teams", "fct_form_table", "quality_report", "quarantine_matches"]
    paths = [warehouse.current_path(n) for n in names]
    report = lasting.refresh(warehouse, late).collect()
    assert [warehouse.current_path(n) for n in names] == paths
    assert all((r.new_rows, r.updated_rows) == (0, 0) for r in report)
    assert {r.table_name: r.rejected_batches for r in report} == {t: r.rejected_batches for t, r in reports[1].items()}
    assert warehouse.table("quality_report").count() == 41


def test_profile_counts_nulls_empty_texts_and_empty_relations(spark):
    rows = [(1, "a", None), (2, "A", None), (2, "a ", None), (None, "", None), (None, None, None), (None, None, None)]
    spark.createDataFrame(rows, "n int, name string, nothing double").createOrReplaceTempView("profiled_rows")
    spark.createDataFrame([], "n int, `odd.name` string").createOrReplaceTempView("profiled_nothing")
    found = column_profile(spark, {"profiled_rows": "raw", "profiled_nothing": "mart"})
    assert {tuple(r) for r in found.collect()} == {
        ("profiled_rows", "raw", 1, "n", 6, 3, 2),
        ("profiled_rows", "raw", 2, "name", 6, 2, 4),
        ("profiled_rows", "raw", 3, "nothing", 6, 6, 0),
        ("profiled_nothing", "mart", 1, "n", 0, 0, 0),
        ("profiled_nothing", "mart", 2, "odd.name", 0, 0, 0),
    }


def test_all_relations_answer_sql(spark, refreshed):
    _, warehouse, *_ = refreshed
    names = lasting.publish({t: warehouse.table(t) for t in lasting.KEYS})
    assert len(names) == 14
    finished = spark.sql("SELECT count(*) AS n FROM raw_matches WHERE status = 'FINISHED'").first().n
    assert spark.sql("SELECT count(*) AS n FROM stg_matches").first().n == finished
    assert spark.sql("SELECT count(*) AS n FROM dim_teams").first().n == warehouse.table("dim_teams").count()

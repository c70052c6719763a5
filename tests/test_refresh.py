"""The daily refresh reports what the column tests find on the tables it wrote."""

from __future__ import annotations

import os
import uuid

from tests.compare import duckdb_rows
from touchline.plans import refresh
from touchline.sources.warehouse import Warehouse
from touchline.sql_checks import statements


def test_refresh_report_equals_tests_run_on_its_tables(spark, data_root, tmp_root):
    source = os.path.join(data_root, "odd")
    run = os.path.join(tmp_root, f"refresh-{uuid.uuid4().hex[:8]}")
    warehouse = Warehouse(spark, os.path.join(run, "warehouse"))
    report = refresh.daily_refresh(warehouse, source, seed_folder=source)
    got = [tuple(r) for r in report.collect()]
    assert len(got) == 41

    # The raw tables as the refresh left them, exported for an independent run of the tests.
    exported = os.path.join(run, "exported")
    for table in ("raw_matches", "raw_standings", "raw_scorers", "raw_teams"):
        warehouse.table(table).coalesce(1).write.parquet(os.path.join(exported, f"{table}.parquet"))
    sql = statements()
    _, staging = duckdb_rows(exported, sql["staging_quality_report"])
    _, marts = duckdb_rows(exported, sql["mart_quality_report"])
    want = [("staging", *r) for r in staging] + [("mart", *r) for r in marts]
    assert got == want

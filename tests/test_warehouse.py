"""Versioned tables: all-or-nothing replacement, old readers, views for SQL."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from touchline.sources.warehouse import Warehouse


@pytest.fixture()
def warehouse(spark, tmp_root):
    return Warehouse(spark, os.path.join(tmp_root, f"wh-{uuid.uuid4().hex[:8]}"))


def test_failed_write_leaves_previous_version_current(spark, warehouse):
    first = warehouse.replace("t", spark.range(5))
    broken = spark.range(10).select(F.when(F.col("id") == 7, F.raise_error(F.lit("boom"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception):
        warehouse.replace("t", broken)
    assert sorted(r.id for r in warehouse.table("t").collect()) == [0, 1, 2, 3, 4]
    assert first.count() == 5


def test_reader_of_an_old_version_keeps_it(spark, warehouse):
    old = warehouse.replace("t", spark.range(3))
    warehouse.replace("t", spark.range(4))
    assert old.count() == 3 and warehouse.table("t").count() == 4


def test_create_if_absent_keeps_existing_rows(spark, warehouse):
    warehouse.create_if_absent("t", spark.range(2))
    assert warehouse.create_if_absent("t", spark.range(9)).count() == 2


def test_registered_tables_answer_sql(spark, warehouse):
    warehouse.replace("league_rows", spark.range(6))
    warehouse.register("league_rows", "never_written")
    assert spark.sql("SELECT count(*) AS n FROM league_rows").first().n == 6

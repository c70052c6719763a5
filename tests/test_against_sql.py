"""Every query with a DuckDB statement returns the same rows as that statement.

Run over the sf0.01 tables and over the small table copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from tests.compare import assert_same
from touchline import jobs
from touchline.sql_checks import statements

STATEMENTS = statements()


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_query_matches_statement(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    df = getattr(jobs, name)(spark, folder)
    assert_same(df, folder, STATEMENTS[name])

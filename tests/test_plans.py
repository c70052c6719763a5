"""Plan shape and invariance: no Python on the data path, group limits, partitioned windows,
and results that do not depend on time zone or shuffle partition count."""

from __future__ import annotations

import os
import re

import pytest

from touchline import jobs

MARTS = ["fct_form_table", "fct_team_performance", "fct_player_performance", "fct_head_to_head", "fct_monthly_goals",
         "dim_teams", "top_scorers", "recent_matches", "ingest_counts", "match_feed_violations"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", MARTS)
def test_no_python_in_plans(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_form_limits_each_team_before_the_shuffle(spark, data_root):
    plan = plan_text(jobs.fct_form_table(spark, os.path.join(data_root, "sf0.01")))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


@pytest.mark.parametrize("name", ["scoped_form_table", "scoped_player_performance", "scoped_top_scorers", "scoped_top_form"])
def test_scoped_windows_are_partitioned(spark, data_root, name):
    plan = plan_text(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.01")))
    for line in plan.splitlines():
        if "Window [" in line and "windowspecdefinition" in line:
            assert "windowspecdefinition(competition" in line, line


def test_results_do_not_depend_on_time_zone_or_partitions(spark, data_root):
    folder = os.path.join(data_root, "odd")
    names = ["fct_monthly_goals", "fct_form_table", "fct_head_to_head", "ingest_counts", "current_matchday"]
    before = {n: sorted(map(tuple, getattr(jobs, n)(spark, folder).collect()), key=repr) for n in names}
    tz = spark.conf.get("spark.sql.session.timeZone")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        after = {n: sorted(map(tuple, getattr(jobs, n)(spark, folder).collect()), key=repr) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", tz)
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert before == after


def test_finished_filter_and_columns_reach_the_scan(spark, data_root):
    plan = plan_text(jobs.fct_monthly_goals(spark, os.path.join(data_root, "sf0.01")))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,FINISHED)]" in plan
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert "home_team_name" not in schema and "winner" not in schema and "utc_date" in schema


def test_command_line_runs_a_job(spark, data_root, tmp_root):
    from touchline import cli

    assert "daily_refresh" in cli.job_names() and "busiest_pair" not in cli.job_names()
    out = os.path.join(tmp_root, "cli-tier-options")
    cli.main(["tier_options", os.path.join(data_root, "sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() >= 1

"""Physical plans: pruned scans, broadcast lookups, no cross joins, no Python in report plans."""

from __future__ import annotations

import contextlib
import io

from centerline.plans import centers, reports
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_report_summary_plan(spark):
    plan = plan_of(reports.report_run_summary(spark, data_dir("sf0.01"), "ecp"))
    scan = [line for line in plan.splitlines() if "ReadSchema" in line and "SubId" in line][0]
    assert "Tags" not in scan and "Agent" not in scan and "Buyer" not in scan
    assert "BroadcastHashJoin LeftOuter" in plan
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_duplicates_use_aggregation_not_a_window(spark):
    plan = plan_of(reports.duplicate_leads(spark, data_dir("sf0.01")))
    assert "Window" not in plan
    assert "LeftSemi" in plan


def test_name_matching_is_an_equi_join(spark):
    plan = plan_of(centers.center_errors(spark, data_dir("sf0.01")))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_recent_history_limits_each_group_before_the_shuffle(spark):
    plan = plan_of(centers.center_recent_history(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in plan

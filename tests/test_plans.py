"""Physical-plan checks: no Python evaluation, no nested-loop or cartesian joins, no single-partition
shuffles (a window without partition keys), and column pruning at the scans."""

import pytest

from thermoflux.plans import lab, study

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct",
             "SinglePartition")


@pytest.mark.parametrize("job", [study.asof_nearest_skin, study.lookback_interval_join,
                                 lab.prepare_lab_training_set])
def test_plan_shape(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, word


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = study.asof_nearest_skin(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "landed_at" not in plan

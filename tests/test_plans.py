"""Plan shape: no Python in the hot path, no pair explosion in duration aggregates, pruned scans."""

from floorflow.operators import stages
from floorflow.plans import analytics


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stage_duration_never_joins_starts_to_ends(spark, small_dir):
    plan = _plan(analytics.stage_duration(spark, small_dir))
    assert "Join" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "Python" not in plan


def test_stage_pairs_is_an_equi_join(spark, small_dir):
    plan = _plan(analytics.stage_pairs(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(analytics.stage_throughput(spark, small_dir))
    assert "event_id" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,1)]" in plan


def test_no_python_udfs_anywhere(spark, small_dir):
    for name in ["lot_cycles", "wip_by_stage_hour", "worker_stage_duration", "plan_vs_actual_stage_minutes"]:
        assert "Python" not in _plan(getattr(analytics, name)(spark, small_dir))
    assert stages  # operators import without a session

"""Plan shape of every job: no cross joins and no row-at-a-time Python."""

import pytest

from txnlake.__main__ import available_jobs


@pytest.mark.parametrize("name", sorted(available_jobs()))
def test_job_plan_has_no_cross_join_or_row_python(spark, sf0001, name):
    df = available_jobs()[name](spark, sf0001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
    assert "BatchEvalPython" not in plan

"""Plan properties that matter at scale: no Python in the hot path, filters reach the scan."""

from __future__ import annotations

import pytest

from orderlake.config import DEFAULT
from orderlake.operators import analyses
from orderlake.plans import reports
from orderlake.plans.warehouse import Warehouse

HEAVY = ["fact_order_items", "customer_rfm", "cohort_retention", "seller_scorecard", "order_residuals", "sales_kpis"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", HEAVY)
def test_no_python_evaluation_in_plan(spark, data_dir, name):
    plan = _plan(getattr(reports, name)(spark, f"{data_dir}/sf0.001"))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    # A warehouse that keeps no layers, so the plan runs from the raw scan through cleaning.
    wh = Warehouse(spark, f"{data_dir}/sf0.001", DEFAULT, keep=False)
    df = analyses.year_splits(wh.orders, wh.cfg)
    plan = _plan(df)
    assert "ReadSchema: struct<order_status:string,order_purchase_timestamp:string>" in plan

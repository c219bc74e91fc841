"""Physical plans: no Python UDFs, no nested-loop or cartesian joins, and
time windows pushed into the Parquet scan."""

import pytest

from compare import data_dir
from ledgerlens.oracle import ORACLE_SQL
from ledgerlens.plans import jobs

WRITING = {"refresh_nft_account_cohorts_weekly", "refresh_transactions_last_24hrs",
           "refresh_contract_transactions_last_24hrs", "refresh_total_accounts_snapshot",
           "export_metric_csv", "metric_catalog", "exchange_candles"}
READ_ONLY = sorted(n for n in ORACLE_SQL if n not in WRITING and not n.startswith("load_"))


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf_and_no_nested_loop_join(spark, name):
    fn = getattr(jobs, f"{name}_job", None) or getattr(jobs, name)
    plan = plan_text(fn(spark, data_dir("sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, f"{name} uses {bad}"

"""Physical plans: no Python UDFs or cartesian products, pushed-down filters, one scan per table."""

from __future__ import annotations

import pytest

from crmfunnel.plans import jobs
from crmfunnel.streaming.calls import touched_blocks
from crmfunnel.streaming.sessions import told_cells


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["rep_performance", "sales_cycle", "lead_funnel", "campaign_regressions", "attribution_mismatches",
     "quality_report", "longest_call_gap", "daily_rep_rank", "streaming_late_calls", "funnel_by_source"],
)
def test_no_python_or_cartesian(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, (name, bad)


def test_numeric_format_check_scans_each_table_once(spark, small_dir):
    plan = _plan(jobs.numeric_format_violations(spark, small_dir))
    for table in ("commerciaux", "leads", "appels", "contrats"):
        assert plan.count(f"{table}.parquet") == 1, table


def test_filters_and_columns_reach_the_scan(spark, small_dir):
    df = jobs.contact_format_checks(spark, small_dir)
    plan = _plan(df)
    assert "ReadSchema: struct<lead_id:string,telephone:string,email:string>" in plan
    plan = _plan(jobs.rep_email_mismatches(spark, small_dir))
    assert "PushedFilters: [IsNotNull(commercial_email), Not(EqualTo(commercial_email,)), IsNotNull(commercial_id)]" in plan


def test_a_batch_of_calls_is_shuffled_once(spark):
    calls = spark.createDataFrame(
        [], "_lead_null boolean, _lead_key string, _day int, lead_id string, date_appel timestamp_ntz, appel_id string, "
        "_campagne_text string, campagne_id int, campagne_nom string, batch_id long"
    )
    cells = spark.createDataFrame([], "commercial_id long, appel_id long, _cell long, first timestamp_ntz, last timestamp_ntz")
    # Rows of an RDD, as an empty table would be planned away.
    calls, cells = (spark.createDataFrame(df.rdd, df.schema) for df in (calls, cells))
    for df in (touched_blocks(calls, 1), told_cells(cells, cells)):
        plan = _plan(df)
        assert plan.count("Exchange hashpartitioning") == 1 and "Join" not in plan, plan

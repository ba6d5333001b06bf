"""Every query with reference SQL returns exactly the rows its SQL states, at two scales."""

from __future__ import annotations

import pytest

from crmfunnel.operators import  marts, staging
from crmfunnel.plans import jobs
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = {
    "stage_reps": (jobs.stage_reps, staging.STAGE_REPS_SQL),
    "stage_leads": (jobs.stage_leads, staging.STAGE_LEADS_SQL),
    "stage_calls": (jobs.stage_calls, staging.STAGE_CALLS_SQL),
    "stage_contracts": (jobs.stage_contracts, staging.STAGE_CONTRACTS_SQL),
    "contract_staging_rejects": (jobs.contract_staging_rejects, staging.CONTRACT_STAGING_REJECTS_SQL),
    "lead_call_stats": (jobs.lead_call_stats, marts.LEAD_CALL_STATS_SQL),
    "rep_performance": (jobs.rep_performance, marts.REP_PERFORMANCE_SQL),
    "sales_cycle": (jobs.sales_cycle, marts.SALES_CYCLE_SQL),
    "lead_funnel": (jobs.lead_funnel, marts.LEAD_FUNNEL_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, scale, name):
    job, sql = CASES[name]
    directory = data_dir(scale)
    assert_same(job(spark, directory), duck(directory), sql)

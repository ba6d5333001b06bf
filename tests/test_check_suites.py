"""The fused check suites count exactly what the one-check-at-a-time functions return."""

from __future__ import annotations

import pytest

from crmfunnel.functions.parsing import is_blank
from crmfunnel.operators import checks as C
from crmfunnel.operators.marts import rep_performance, sales_cycle
from crmfunnel.operators.staging import stage_all
from crmfunnel.sources.raw import read_raw_tables


def _one_by_one(tables, check, parents):
    df = tables[check.table]
    if check.kind == "not_null":
        return C.check_not_null(df, check.column).count()
    if check.kind == "unique":
        return C.check_unique(df, check.column).count()
    if check.kind == "accepted_values":
        return C.check_accepted_values(df, check.column, check.values).count()
    if check.kind == "regex":
        return C.check_regex(df, check.column, check.values[0]).count()
    if check.kind == "range":
        return C.check_between(df, check.column, check.low, check.high).count()
    where = ~is_blank(check.column) if check.skip_blank else None
    return C.check_relationship(df, check.column, parents[check.parent], check.parent_field, where).count()


@pytest.fixture(scope="module")
def layers(spark):
    from tests.conftest import data_dir

    raw = read_raw_tables(spark, data_dir("odd"))
    st = stage_all(raw.commerciaux, raw.leads, raw.appels, raw.contrats)
    staged = {"commerciaux": st.reps.rows, "leads": st.leads.rows, "appels": st.calls.rows, "contrats": st.contracts.rows}
    marts = {
        "commercial_performance": rep_performance(st.reps.rows, st.calls.rows, st.contracts.rows),
        "contrats_stat": sales_cycle(st.contracts.rows, st.calls.rows, st.leads.rows),
    }
    return raw.as_dict(), staged, marts


@pytest.mark.parametrize("layer", ["raw", "staging", "marts"])
def test_fused_counts_equal_single_checks(layers, layer):
    raw, staged, marts = layers
    tables, checks, parents = {
        "raw": (raw, C.RAW_CHECKS, raw),
        "staging": (staged, C.STAGING_CHECKS, staged),
        "marts": (marts, C.MART_CHECKS, {"leads": staged["leads"]}),
    }[layer]
    report = C.run_checks(tables, checks, parents).collect()
    assert len(report) == len(checks)
    got = {(r.table_name, r.column_name, r.check_name): r.failures for r in report}
    for check in checks:
        key = (check.table, check.column, C._check_name(check))
        assert got[key] == _one_by_one(tables, check, parents), key

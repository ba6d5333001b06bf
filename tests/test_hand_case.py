"""Operators on the hand-worked data set of tests/handcase.py, against results derived by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest
from crmfunnel.operators import checks as C
from crmfunnel.operators import marts as M
from crmfunnel.operators.staging import stage_all
from tests.handcase import hand_tables


@pytest.fixture(scope="module")
def raw(spark):
    return hand_tables(spark)


@pytest.fixture(scope="module")
def staged(raw):
    return stage_all(raw.commerciaux, raw.leads, raw.appels, raw.contrats)


def test_staging(staged):
    leads = {r.lead_id: r.commercial_assigne_id for r in staged.leads.rows.collect()}
    assert leads == {9: 1, 10: None, 11: 2, 12: None}
    calls = {r.appel_id: r for r in staged.calls.rows.collect()}
    assert len(calls) == 6 and calls[3].duree_secondes is None and calls[6].lead_id is None
    assert sorted(r.contrat_id for r in staged.contracts.rows.collect()) == [100, 101, 102]


def test_rep_scorecard(staged):
    rows = M.rep_performance_order(M.rep_performance(staged.reps.rows, staged.calls.rows, staged.contracts.rows))
    got = [tuple(r)[3:] for r in rows.collect()]
    assert got[0] == (4, 2, Decimal("50.00"), 1, 2, Decimal("200.00"), Decimal("1200.00"), Decimal("1200.00"), 600.0, 300, 300.0)
    assert got[1] == (2, 1, Decimal("50.00"), 2, 0, None, Decimal("0.00"), Decimal("0.00"), 0.0, 100, 100.0)
    assert got[2] == (0, 0, Decimal("0.00"), 0, 0, Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), 0.0, 0, 0.0)


def test_sales_cycle(staged):
    rows = M.sales_cycle(staged.contracts.rows, staged.calls.rows, staged.leads.rows).collect()
    got = {r.contrat_id: (r.nombre_appels_avant_signature, r.delai_premier_appel_signature, r.delai_moyen_entre_appels) for r in rows}
    assert got == {100: (3, 5, Decimal("2.50")), 101: (3, 7, Decimal("3.50")), 102: (1, 0, None)}


def test_funnel(staged):
    rows = M.lead_funnel(staged.leads.rows, staged.calls.rows, staged.contracts.rows).collect()
    flags = sorted((r.lead_id, r.created, r.contacted, r.reached, r.multiple_contacts, r.converted) for r in rows)
    assert flags == [(9, 1, 1, 1, 1, 1), (9, 1, 1, 1, 1, 1), (10, 1, 1, 1, 0, 0), (11, 1, 1, 0, 0, 0), (12, 1, 0, 0, 0, 0)]


def test_numeric_format(raw):
    rows = C.numeric_format_violations(raw.as_dict()).collect()
    assert [tuple(r) for r in rows] == [("appels", "3", "duree_secondes not numeric")]

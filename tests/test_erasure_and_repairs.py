"""Erased leads leave no trace but keep totals; repaired rows stage, doubtful ones stay out."""

from __future__ import annotations

import dataclasses

import pytest
from pyspark.sql import functions as F

from crmfunnel.functions.parsing import parse_long
from crmfunnel.operators import erasure
from crmfunnel.operators.repairs import repaired_cells, repaired_tables
from crmfunnel.plans import jobs
from crmfunnel.schemas import raw_schema
from crmfunnel.sources.raw import read_raw_table, read_raw_tables
from crmfunnel.sources.store import TableStore
from tests.conftest import data_dir
from tests.handcase import hand_tables


def test_ids_of_requests_count_as_numbers(spark):
    asked = [("1", "007", "2026-02-30"), ("2", "7 ", "2026-03-02"), ("3", "7", "2026-03-01"), ("4", "x", "2026-01-01"), ("5", "", None), ("6", None, None)]
    found = erasure.requested_leads(spark.createDataFrame(asked, raw_schema("demandes_effacement"))).collect()
    assert [(r.lead_id, str(r.first_request)) for r in found] == [(7, "2026-03-01")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_erasing_keeps_everything_else(spark, scale):
    directory, store = data_dir(scale), TableStore(spark)
    report = jobs.erase_lead_data(spark, directory).collect()
    wanted = [r.lead_id for r in report]
    assert sum(r.call_rows for r in report) and sum(r.lead_rows for r in report)
    after = {}
    for table in (*erasure.REMOVED, *erasure.UNLINKED):
        before, after[table] = read_raw_table(spark, directory, table), store.read("erased", table)
        named = F.coalesce(parse_long("lead_id").isin(wanted), F.lit(False))
        expected = before.filter(~named) if table in erasure.REMOVED else before.withColumn("lead_id", F.when(~named, F.col("lead_id")))
        assert after[table].columns == before.columns
        assert expected.exceptAll(after[table]).isEmpty() and after[table].exceptAll(expected).isEmpty()
    again = erasure.erasure_report(after, store.read("erased", "requests")).collect()
    assert sorted(r.lead_id for r in again) == sorted(wanted)
    assert all(tuple(r)[2:] == (0, 0, 0, 0) for r in again)


# Made-up calls: (duration, campaign, time) as exported, and whether the row can be repaired.
CALLS = [
    (" 45s ", "C3", "05/01/2026 09:30", True),
    ("45s", "c3", "2026-01-05 09:30:00", False),
    ("45 s", "3", "2026-01-05 09:30:00", False),
    ("99999999999s", "3", "2026-01-05 09:30:00", False),
    ("45", "3", "31/02/2026 09:30", False),
    ("45", "3", "2026-01-05 09:30:00", False),
]


def test_a_row_is_released_only_if_all_its_cells_are_mended(spark):
    rows = [(str(k), "9", "1", None, time, length, "connected", campaign, "x") for k, (length, campaign, time, _) in enumerate(CALLS)]
    leads = [("9", *"abcd", "01/02/2026 08:00", "Salon", "N/a"), ("", *"abcd", "01/02/2026 08:00", "Salon", "1")]
    contracts = [("1", "9", "1", "12/06/2026", "A", "849,90", "actif"), ("2", "9", "1", "2026-06-12", "A", "1,849,90", "actif")]
    raw = dataclasses.replace(
        hand_tables(spark),
        appels=spark.createDataFrame(rows, raw_schema("appels")),
        leads=spark.createDataFrame(leads, raw_schema("leads")),
        contrats=spark.createDataFrame(contracts, raw_schema("contrats")),
    )
    assert {tuple(r) for r in repaired_cells(raw).collect()} == {
        ("appels", "0", "duree_secondes", " 45s ", "45"),
        ("appels", "0", "campagne_id", "C3", "3"),
        ("appels", "0", "date_appel", "05/01/2026 09:30", "2026-01-05 09:30:00"),
        ("leads", "9", "date_creation", "01/02/2026 08:00", "2026-02-01 08:00:00"),
        ("leads", "9", "commercial_assigne_id", "N/a", None),
        ("contrats", "1", "date_signature", "12/06/2026", "2026-06-12"),
        ("contrats", "1", "prime_annuelle", "849,90", "849.90"),
    }
    changed = repaired_tables(raw).appels.exceptAll(raw.appels).collect()
    assert [r.appel_id for r in changed] == [str(k) for k, call in enumerate(CALLS) if call[3]]


def test_repairs_leave_nothing_to_repair(spark):
    raw = read_raw_tables(spark, data_dir("sf0.01"))
    assert not repaired_cells(raw).isEmpty()
    assert repaired_cells(repaired_tables(raw)).isEmpty()
    released = repaired_cells(raw).filter("table_name = 'appels'").select("record_id").distinct()
    jobs.repair_quarantined_rows(spark, data_dir("sf0.01"))
    store = TableStore(spark)
    quarantine = store.read("staging", "appels_quarantine")
    assert quarantine.join(released, quarantine.appel_id == released.record_id).isEmpty()
    staged = store.read("staging", "appels").select(F.col("appel_id").cast("string").alias("record_id"))
    assert released.join(staged, "record_id", "left_anti").isEmpty()

"""CSV exports load as raw text exactly; refreshes replace tables in full and repeat identically."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from crmfunnel.plans.refresh import ModelRefreshError, RaggedExportError, audit_refresh, load_raw_exports, refresh_models
from crmfunnel.plans import jobs
from crmfunnel.schemas import RAW_COLUMNS
from crmfunnel.sources.raw import read_raw_tables
from crmfunnel.sources.store import TableStore


def _write(path: str, header: list[str], lines: list[str]) -> None:
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(";".join(header) + "\r\n")
        for line in lines:
            f.write(line + "\r\n")


@pytest.fixture()
def exports(tmp_path):
    # Made-up export rows: empty fields, quoted separators, doubled quotes and a line break.
    paths = {}
    rows = {
        "commerciaux": ['1;r1@example.test;"Nom; avec point-virgule"', '2;;"Dit ""Deux"""', '"";"";x'],
        "leads": ['10;Ana;"deux\nlignes";33600000010;;2026-01-01 08:00:00;Salon;1'],
        "appels": ["1;10;1;r1@example.test;2026-01-02 09:00:00;60;connected;1;Bienvenue"],
        "contrats": ["5;10;1;2026-01-03;Produit;500.00;actif"],
    }
    for table, lines in rows.items():
        p = tmp_path / f"{table}.csv"
        _write(str(p), list(RAW_COLUMNS[table]), lines)
        paths[table] = str(p)
    return paths


def test_csv_round_trip(spark, exports, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    counts = {r.table_name: r.row_count for r in load_raw_exports(spark, exports, store).collect()}
    assert counts == {"commerciaux": 3, "leads": 1, "appels": 1, "contrats": 1}
    reps = [tuple(r) for r in store.read("raw", "commerciaux").orderBy("nom").collect()]
    assert ("1", "r1@example.test", "Nom; avec point-virgule") in reps
    assert ("2", None, 'Dit "Deux"') in reps
    assert ("", "", "x") in reps
    lead = store.read("raw", "leads").first()
    assert lead.nom == "deux\nlignes" and lead.email is None


def test_ragged_export_keeps_previous_table(spark, exports, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    load_raw_exports(spark, exports, store)
    _write(exports["appels"], list(RAW_COLUMNS["appels"]), ["1;10;1", "2;10;1;x;2026-01-02 09:00:00;1;busy;1;B"])
    with pytest.raises(RaggedExportError):
        load_raw_exports(spark, exports, store)
    assert store.read("raw", "appels").count() == 1


@pytest.mark.parametrize("blank", ["", "\r"])
def test_blank_line_keeps_previous_table(spark, exports, tmp_path, blank):
    store = TableStore(spark, str(tmp_path / "wh"))
    load_raw_exports(spark, exports, store)
    with open(exports["commerciaux"], "w", encoding="utf-8", newline="") as f:
        f.write(f"id;email;nom\n1;a;b\n{blank}\n2;a;b\n")
    with pytest.raises(RaggedExportError, match="commerciaux"):
        load_raw_exports(spark, exports, store)
    assert store.read("raw", "commerciaux").count() == 3
    # Inside quotes a blank line is text.
    with open(exports["commerciaux"], "w", encoding="utf-8", newline="") as f:
        f.write(f'id;email;nom\n1;a;"b\n{blank}\nc"\n2;a;b\n')
    load_raw_exports(spark, exports, store)
    assert {r.nom for r in store.read("raw", "commerciaux").collect()} == {f"b\n{blank}\nc", "b"}


def test_refresh_is_repeatable_and_counts_match(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    raw = read_raw_tables(spark, small_dir)
    first = {(r.layer, r.model): r.row_count for r in refresh_models(spark, raw, store).collect()}
    snapshot = sorted(map(tuple, store.read("marts", "commercial_performance").collect()), key=str)
    second = {(r.layer, r.model): r.row_count for r in refresh_models(spark, raw, store).collect()}
    assert first == second and len(first) == 7
    assert snapshot == sorted(map(tuple, store.read("marts", "commercial_performance").collect()), key=str)
    assert first[("staging", "appels")] == jobs.stage_calls(spark, small_dir).count()
    assert first[("marts", "funnel_analysis")] == jobs.lead_funnel(spark, small_dir).count()
    assert spark.table("staging_leads").count() == first[("staging", "leads")]
    assert os.path.isdir(store.path("staging", "appels_quarantine"))


def test_a_failing_model_stops_only_its_dependents(spark, small_dir, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "wh"))
    raw = read_raw_tables(spark, small_dir)
    refresh_models(spark, raw, store)
    old = {name: store.read("marts", name).inputFiles() for name in ("contrats_stat", "funnel_analysis")}
    broken = lambda *frames: spark.range(1).select(F.raise_error(F.lit("made to fail")))
    monkeypatch.setattr("crmfunnel.operators.marts.sales_cycle", broken)
    with pytest.raises(ModelRefreshError, match="not rebuilt: contrats_stat$"):
        refresh_models(spark, raw, store)
    assert store.read("marts", "contrats_stat").inputFiles() == old["contrats_stat"]
    assert store.read("marts", "contrats_stat").count() > 0
    assert store.read("marts", "funnel_analysis").inputFiles() != old["funnel_analysis"]


def test_audit_refresh_counts(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    raw = read_raw_tables(spark, small_dir)
    counts = {r.audit: r.row_count for r in audit_refresh(spark, raw, store).collect()}
    assert len(counts) == 8
    assert counts["orphan_calls"] == jobs.orphan_calls(spark, small_dir).count()
    assert counts["campaign_regressions"] == store.read("audits", "campaign_regressions").count()


def test_quality_report_has_every_declared_check(spark, small_dir):
    report = jobs.quality_report(spark, small_dir).collect()
    assert len(report) == 86
    by_layer = {}
    for r in report:
        by_layer[r.layer] = by_layer.get(r.layer, 0) + 1
        assert r.failures is not None and r.status in ("pass", "warn", "fail")
        assert (r.status == "pass") == (r.failures == 0)
    assert by_layer == {"raw": 37, "staging": 37, "marts": 12}
    assert sum(r.severity == "warn" for r in report) == 37


def test_a_table_is_replaced_whatever_its_columns(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    first = store.write(spark.range(3), "layouts", "t")
    seen = store.read("layouts", "t")
    store.write(spark.range(2).selectExpr("id", "'x' AS more"), "layouts", "t")
    assert store.read("layouts", "t").columns == ["id", "more"]
    assert (first.count(), seen.count(), store.read("layouts", "t").count()) == (3, 3, 2)
    spark.sql("CREATE TABLE layouts.old USING parquet AS SELECT 1 AS a")
    assert store.write(spark.range(4), "layouts", "old").count() == store.read("layouts", "old").count() == 4

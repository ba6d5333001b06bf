"""Models kept current batch by batch equal a full refresh, whatever arrives first."""

from __future__ import annotations

from pyspark.sql import functions as F

from crmfunnel.operators import marts as M
from crmfunnel.operators.staging import stage_all
from crmfunnel.schemas import RAW_COLUMNS, RAW_TABLES, raw_schema
from crmfunnel.streaming.model_refresh import MODELS, IncrementalModels


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.select(a.columns).collect()), key=str)


def _check(models, raw):
    st = stage_all(*[raw[t] for t in ("commerciaux", "leads", "appels", "contrats")])
    reps, leads, calls, contracts = (s.rows for s in (st.reps, st.leads, st.calls, st.contracts))
    want = {
        "commerciaux": reps,
        "leads": leads,
        "appels": calls,
        "contrats": contracts,
        "appels_quarantine": st.calls.quarantine,
        "commercial_performance": M.rep_performance(reps, calls, contracts),
        "contrats_stat": M.sales_cycle(contracts, calls, leads),
        "funnel_analysis": M.lead_funnel(leads, calls, contracts),
    }
    for model, rows in want.items():
        _same(models.current(model), rows)
    return {model: want[model].count() for model in MODELS}


def test_models_follow_arrivals_in_any_order(spark, small_dir, tmp_path):
    raw, halves = {}, {}
    for table in RAW_TABLES:
        rows = spark.read.schema(raw_schema(table)).parquet(f"{small_dir}/{table}.parquet")
        rows = rows.select(*RAW_COLUMNS[table], F.col("_metadata.row_index").alias("_row"))
        raw[table] = rows.drop("_row")
        halves[table] = [rows.filter(F.col("_row") % 2 == k).drop("_row") for k in (0, 1)]
    models = IncrementalModels(spark, str(tmp_path), fold_every=2)
    # Calls and contracts come before the leads and reps that they refer to.
    models.apply(0, {"appels": halves["appels"][0], "contrats": raw["contrats"], "commerciaux": halves["commerciaux"][0]})
    models.apply(1, {"leads": halves["leads"][0]})
    _check(
        models,
        {
            "appels": halves["appels"][0],
            "contrats": raw["contrats"],
            "commerciaux": halves["commerciaux"][0],
            "leads": halves["leads"][0],
        },
    )
    last = {"appels": halves["appels"][1], "leads": halves["leads"][1], "commerciaux": halves["commerciaux"][1]}
    models.apply(2, last)
    models = IncrementalModels(spark, str(tmp_path), fold_every=2)
    models.apply(2, last)
    counts = _check(models, raw)
    assert {r.model: r.row_count for r in models.row_counts().collect()} == counts

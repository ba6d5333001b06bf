"""Streaming and incremental jobs end equal to their batch counterparts, across a stop and restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from crmfunnel.operators import marts as M
from crmfunnel.operators.staging import stage_all
from crmfunnel.schemas import RAW_COLUMNS, raw_schema
from crmfunnel.sources.raw import read_raw_tables
from crmfunnel.streaming import calls as SC

ONCE = {"availableNow": True}


def _slices(spark, directory, table, parts=4):
    rows = spark.read.schema(raw_schema(table)).parquet(f"{directory}/{table}.parquet").select(
        *RAW_COLUMNS[table], F.col("_metadata.row_index").alias("_row")
    )
    n = rows.count()
    size = -(-n // parts)
    return [rows.filter((F.col("_row") >= i * size) & (F.col("_row") < (i + 1) * size)).drop("_row") for i in range(parts)]


def _land(files, folder, first):
    for i, df in enumerate(files, start=first):
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/export-{i:05d}")


def _two_halves(spark, directory, table, root, start):
    files = _slices(spark, directory, table)
    for lo, hi in ((0, 2), (2, 4)):
        _land(files[lo:hi], f"{root}/arrivals", lo)
        queries = start()
        for q in queries if isinstance(queries, list) else [queries]:
            q.awaitTermination()


def _same(a, b):
    assert sorted(map(tuple, a.collect()), key=str) == sorted(map(tuple, b.collect()), key=str)


@pytest.fixture(scope="module")
def batch(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    return raw, stage_all(raw.commerciaux, raw.leads, raw.appels, raw.contrats)


def test_ingest_and_scorecard(spark, small_dir, tmp_path, batch):
    raw, staged = batch
    root = str(tmp_path)
    lookups = SC.StaticLookups.build(spark, raw.commerciaux, raw.leads)

    def start():
        stream = SC.read_call_stream(spark, f"{root}/arrivals/*")
        return [
            SC.start_call_ingest(stream, lookups, f"{root}/ingest", f"{root}/ck/ingest", ONCE),
            SC.start_rep_scorecard(stream, lookups, f"{root}/card", f"{root}/ck/card", ONCE),
            SC.start_lead_funnel_state(stream, lookups, f"{root}/funnel", f"{root}/ck/funnel", ONCE),
        ]

    _two_halves(spark, small_dir, "appels", root, start)
    _same(SC.ingested_calls(spark, f"{root}/ingest"), staged.calls.rows)
    full = M.rep_performance(staged.reps.rows, staged.calls.rows, staged.contracts.rows).filter("total_appels > 0")
    _same(SC.rep_scorecard(spark, f"{root}/card"), full.select(
        "commercial_id", "total_appels", "appels_connectes", "leads_distincts_contactes", "duree_totale_secondes"
    ).distinct())
    stats = M.lead_call_stats(staged.calls.rows)
    _same(
        SC.lead_funnel_state(spark, f"{root}/funnel").select("lead_id", "n_calls", "connected_calls", "last_call"),
        stats.select("lead_id", "total_calls", "connected_calls", "last_call"),
    )


def test_a_batch_caches_figures_not_calls(spark, small_dir, tmp_path, batch, monkeypatch):
    raw, _ = batch
    root = str(tmp_path)
    lookups = SC.StaticLookups.build(spark, raw.commerciaux, raw.leads)
    _land(_slices(spark, small_dir, "appels", 1), f"{root}/arrivals", 0)
    frame = type(raw.appels)
    persist, cached = frame.persist, []
    monkeypatch.setattr(frame, "persist", lambda df, *level: cached.append(df.columns) or persist(df, *level))
    stream = SC.read_call_stream(spark, f"{root}/arrivals/*")
    SC.start_call_ingest(stream, lookups, f"{root}/ingest", f"{root}/ck/ingest", ONCE).awaitTermination()
    assert cached == []
    SC.start_rep_scorecard(stream, lookups, f"{root}/card", f"{root}/ck/card", ONCE).awaitTermination()
    assert cached == [["commercial_id", "lead_id", *SC.REP_TOTALS]]


def _hours(calls):
    hour = F.date_trunc("hour", SC.parse_timestamp("date_appel")).cast("timestamp_ntz").alias("hour")
    return calls.select(hour, "statut").filter("hour IS NOT NULL").groupBy("hour", "statut").count()

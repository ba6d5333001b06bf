"""Invariants the results must satisfy, and presentation orders, on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crmfunnel.plans import jobs


@pytest.fixture(scope="module")
def directory(mid_dir):
    return mid_dir


def test_funnel_flags_are_monotone(spark, directory):
    bad = jobs.lead_funnel(spark, directory).filter(
        (F.col("contacted") < F.col("reached")) | (F.col("reached") < F.col("multiple_contacts"))
    )
    assert bad.count() == 0


def test_contract_rejects_account_for_every_raw_contract(spark, directory):
    raw = jobs._raw(spark, directory)
    rejected = jobs.contract_staging_rejects(spark, directory).count()
    kept_ids = jobs._staged(spark, directory).contracts.rows.select("contrat_id").distinct()
    typed = raw.contrats.select(F.col("contrat_id"), F.col("contrat_id").try_cast("bigint").alias("_id"))
    yielding = typed.join(kept_ids, typed["_id"] == kept_ids["contrat_id"], "left_semi").count()
    assert raw.contrats.count() == rejected + yielding


def test_call_stat_laws(spark, directory):
    stats = jobs.lead_call_stats(spark, directory)
    assert stats.filter(F.col("connected_calls") + F.col("unsuccessful_calls") > F.col("total_calls")).count() == 0
    calls = jobs._staged(spark, directory).calls.rows
    history = jobs.lead_call_history(spark, directory).select(F.sum(F.size("calls"))).first()[0]
    assert history == calls.filter("lead_id IS NOT NULL").count()


def test_daily_activity_sums_to_timed_calls(spark, directory):
    calls = jobs._staged(spark, directory).calls.rows
    want = {r[0]: r[1] for r in calls.filter("commercial_id IS NOT NULL AND date_appel IS NOT NULL").groupBy("commercial_id").count().collect()}
    got = {r[0]: r[1] for r in jobs.daily_rep_activity(spark, directory).groupBy("commercial_id").agg(F.sum("calls")).collect()}
    assert got == want


def test_conversion_by_connected_calls_covers_every_lead(spark, directory):
    leads = jobs._staged(spark, directory).leads.rows.select("lead_id").distinct().count()
    assert jobs.conversion_by_connected_calls(spark, directory).agg(F.sum("leads")).first()[0] == leads


def test_coverage_and_funnel_laws(spark, directory):
    cov = jobs.rep_lead_coverage(spark, directory)
    assert cov.filter(
        (F.col("assigned_called_by_rep") > F.col("assigned_called")) | (F.col("assigned_called") > F.col("assigned_leads"))
    ).count() == 0
    src = jobs.funnel_by_source(spark, directory)
    assert src.filter((F.col("contacted") < F.col("reached")) | (F.col("converted") > F.col("leads"))).count() == 0


def test_identity_cluster_sizes(spark, small_dir):
    clusters = jobs.lead_identity_clusters(spark, small_dir)
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.max("cluster_size").alias("s"))
    assert sizes.filter(F.col("n") != F.col("s")).count() == 0


def _is_sorted(values, key):
    keys = [key(v) for v in values]
    return all(a <= b for a, b in zip(keys, keys[1:]))


def test_presentation_orders(spark, directory):
    card = jobs.rep_performance(spark, directory).collect()
    assert _is_sorted(
        card,
        lambda r: (-r.nombre_contrats, r.taux_conversion_pct is not None, -(r.taux_conversion_pct or 0)),
    )
    for name in ("sales_cycle", "lead_funnel"):
        assert _is_sorted(getattr(jobs, name)(spark, directory).collect(), lambda r: r.lead_id)
    regress = jobs.campaign_regressions(spark, directory).collect()
    assert _is_sorted(regress, lambda r: (r.lead_id is None, r.lead_id or "", r.date_appel is None, r.date_appel or 0))
    assert _is_sorted(jobs.raw_sales_cycle(spark, directory).collect(), lambda r: (r.lead_id is None, r.lead_id or ""))


def test_orphan_calls_order_by_valid_time_last(spark, directory):
    import datetime as dt

    def when(text):
        for fmt in ("%Y-%m-%d %H:%M:%S", "%Y-%m-%d"):
            try:
                if text is not None and len(text) in (10, 19):
                    return dt.datetime.strptime(text, fmt)
            except ValueError:
                continue
        return None

    rows = jobs.orphan_calls(spark, directory).collect()
    keys = [when(r.date_appel) for r in rows]
    assert _is_sorted(keys, lambda k: (k is None, k or dt.datetime.min))

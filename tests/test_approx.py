"""Sketch answers stay within their stated bounds; the review sample is reproducible."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from crmfunnel.operators import approx as X
from crmfunnel.operators.called_leads import EXACT_CALLED_LEADS_SQL
from crmfunnel.operators.staging import stage_all
from crmfunnel.plans.jobs import called_leads_cube
from crmfunnel.sources.raw import read_raw_tables
from tests.conftest import data_dir
from tests.oracle import duck, duck_rows, spark_rows


def _calls(spark, directory):
    raw = read_raw_tables(spark, directory)
    return stage_all(raw.commerciaux, raw.leads, raw.appels, raw.contrats).calls.rows, raw


def test_distinct_leads_within_five_percent(spark, mid_dir):
    calls, _ = _calls(spark, mid_dir)
    exact = {r[0]: r[1] for r in calls.filter("commercial_id IS NOT NULL").groupBy("commercial_id").agg(F.count_distinct("lead_id")).collect()}
    got = {r[0]: r[1] for r in X.approx_distinct_leads_per_rep(calls).collect()}
    assert got.keys() == exact.keys()
    for rep, n in exact.items():
        assert abs(got[rep] - n) <= 0.05 * n, rep


def test_quantiles_within_one_percent_of_rank(spark, mid_dir):
    calls, _ = _calls(spark, mid_dir)
    sets = {}
    for r in calls.filter("statut = 'connected' AND duree_secondes IS NOT NULL AND commercial_id IS NOT NULL").select(
        "commercial_id", "duree_secondes"
    ).collect():
        sets.setdefault(r[0], []).append(r[1])
    for r in X.approx_duration_quantiles(calls).collect():
        values = sorted(sets[r.commercial_id])
        n = len(values)
        assert r.n_calls == n
        for p, got in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(p * n)
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            slack = max(1, 0.01 * n)
            assert positions and min(abs(pos - target) for pos in positions) <= slack


def test_frequent_phones_bounds(spark, mid_dir):
    _, raw = _calls(spark, mid_dir)
    phones = [r[0] for r in raw.leads.select("telephone").collect() if r[0] not in (None, "")]
    counts = {}
    for p in phones:
        counts[p] = counts.get(p, 0) + 1
    got = {r.telephone: r.approx_rows for r in X.frequent_phones(raw.leads).collect()}
    n = len(phones)
    for value, c in counts.items():
        if c >= 0.001 * n:
            assert value in got and abs(got[value] - c) <= 0.1 * c
        if c < 0.0005 * n:
            assert value not in got


def test_sample_is_reproducible_and_sized(spark, mid_dir):
    calls, _ = _calls(spark, mid_dir)
    a = sorted(map(tuple, X.sampled_calls(calls, 11).collect()), key=str)
    b = sorted(map(tuple, X.sampled_calls(calls.repartition(5), 11).collect()), key=str)
    assert a == b
    n = calls.count()
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(len(a) - 0.01 * n) <= 4 * sd
    population = {}
    for row in map(tuple, calls.collect()):
        population[row] = population.get(row, 0) + 1
    drawn = {}
    for row in a:
        drawn[row] = drawn.get(row, 0) + 1
    assert all(population.get(row, 0) >= k for row, k in drawn.items())


def test_sample_handles_a_huge_group_of_copies(spark):
    # Made-up rows: one row repeated 200,000 times beside 2,000 distinct rows.
    copies = spark.range(200_000).select(F.lit(7).alias("k"), F.lit("same").alias("v"))
    distinct = spark.range(2_000).select(F.col("id").alias("k"), F.lit("other").alias("v"))
    df = copies.unionByName(distinct)
    sample = X.sampled_calls(df, 5)
    hot = sample.filter("v = 'same'").count()
    assert abs(hot - 2_000) <= 4 * math.sqrt(200_000 * 0.01 * 0.99)
    assert sample.count() == X.sampled_calls(df.repartition(3), 5).count()


def test_sample_size_is_right_at_any_number_of_copies(spark):
    # Made-up rows: 3,000 different rows, each repeated equally often.
    for copies in (2, 65, 70, 1_000):
        rows = spark.range(3_000 * copies).select((F.col("id") % 3_000).alias("k"))
        n = 3_000 * copies
        for seed in (1, 2):
            assert abs(X.sampled_calls(rows, seed).count() - 0.01 * n) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_distinct_leads_of_small_reps(spark):
    # Made-up calls: reps with 1 to 20 leads each.
    calls = spark.range(4_000).select(
        F.col("id").alias("commercial_id"), F.explode(F.sequence(F.lit(0), F.col("id") % 20)).alias("k")
    ).select("commercial_id", (F.col("commercial_id") * 100 + F.col("k")).alias("lead_id"))
    for r in X.approx_distinct_leads_per_rep(calls).collect():
        exact = r.commercial_id % 20 + 1
        assert abs(r.approx_distinct_leads - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_called_leads_cube_within_five_percent(spark, scale):
    df = called_leads_cube(spark, data_dir(scale))
    columns, exact = duck_rows(duck(data_dir(scale)), EXACT_CALLED_LEADS_SQL)
    assert columns == df.columns
    exact = {row[:-1]: row[-1] for row in exact}
    got = {row[:-1]: row[-1] for row in spark_rows(df)}
    assert got.keys() == exact.keys() and len({row[0] for row in got}) == 16
    assert all(abs(got[row] - n) <= 0.05 * n for row, n in exact.items())

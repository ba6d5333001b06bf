"""Distinct called leads for any mix of source, campaign, rep and month, from stored sketches.

A sketch estimates how many different leads it has seen, and the union of two
sketches is the sketch of both.  So the calls are read once, to store one sketch
per finest combination, and every coarser question merges stored sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmfunnel.functions import sql_text as _sql

DIMENSIONS = ("source", "campagne_id", "commercial_id", "month")
# 2^14 registers: a standard error of 0.8 %, so that an error of 5 % lies six of them away.
PRECISION = 14


def called_leads_summaries(leads: DataFrame, calls: DataFrame) -> DataFrame:
    """One sketch of the called leads per combination of the four dimensions that occurs; NULL is a value of its own.

    A lead with several sources counts under each.
    """
    called = (
        calls.filter(F.col("lead_id").isNotNull())
        .select("lead_id", "campagne_id", "commercial_id", F.to_date(F.trunc("date_appel", "month")).alias("month"))
        .distinct()
    )
    sources = leads.select("lead_id", "source").distinct()
    return called.join(sources, "lead_id").groupBy(*DIMENSIONS).agg(F.hll_sketch_agg("lead_id", PRECISION).alias("leads"))


def _names(grouped_out: Column) -> Column:
    """The dimensions of a grouping, from its id, whose bits mark those left out."""
    last = len(DIMENSIONS) - 1
    kept = [F.when(grouped_out.bitwiseAND(1 << (last - k)) == 0, F.lit(name)) for k, name in enumerate(DIMENSIONS)]
    return F.concat_ws(",", *kept)


def called_leads_cube(summaries: DataFrame) -> DataFrame:
    """Estimated distinct leads for each subset of the dimensions and each combination of its values.

    ``dimensions`` names the subset; the other columns are NULL.  No calls give
    no rows.
    """
    merged = summaries.cube(*DIMENSIONS).agg(
        F.hll_sketch_estimate(F.hll_union_agg("leads")).cast("double").alias("approx_leads"), F.grouping_id().alias("_out")
    )
    return merged.select(_names(F.col("_out")).alias("dimensions"), *DIMENSIONS, "approx_leads")


# Reference SQL (DuckDB, over the raw tables): the exact numbers that the estimates must come near.
EXACT_CALLED_LEADS_SQL = f"""WITH {_sql.staged_ctes()},
called AS (
  SELECT DISTINCT c.lead_id, l.source, c.campagne_id, c.commercial_id, CAST(date_trunc('month', c.date_appel) AS DATE) AS month
  FROM stg_calls c JOIN stg_leads l ON l.lead_id = c.lead_id
)
SELECT concat_ws(',', CASE WHEN grouping(source) = 0 THEN 'source' END, CASE WHEN grouping(campagne_id) = 0 THEN 'campagne_id' END,
                 CASE WHEN grouping(commercial_id) = 0 THEN 'commercial_id' END, CASE WHEN grouping(month) = 0 THEN 'month' END)
         AS dimensions, source, campagne_id, commercial_id, month, count(DISTINCT lead_id)::DOUBLE AS approx_leads
FROM called GROUP BY CUBE (source, campagne_id, commercial_id, month)"""

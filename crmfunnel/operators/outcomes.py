"""What became of the calls: premium credit per campaign and time to signature per source.

Both read staged tables and reduce them to one row per lead, day or campaign
before anything is joined, so repeated calls and very busy leads cost little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmfunnel.functions import sql_text as _sql
from crmfunnel.schemas import ACTIVE


def campaign_premium_credit(contracts: DataFrame, calls: DataFrame) -> DataFrame:
    """Premium of active contracts, shared equally by the campaigns that called the lead up to the signature day.

    A campaign counts once per contract however often it called; NULL is a
    campaign of its own.  Contracts without such a call credit nobody.
    Out: ``campagne_id``, ``contracts`` (rows it shares in), ``premium``.
    """
    signed = (
        contracts.filter((F.col("statut") == ACTIVE) & F.col("lead_id").isNotNull())
        .groupBy("lead_id", "date_signature")
        .agg(F.count(F.lit(1)).alias("contracts"), F.coalesce(F.sum("prime_annuelle"), F.lit(0)).cast("double").alias("total"))
    )
    reached = (
        calls.filter(F.col("lead_id").isNotNull())
        .groupBy("lead_id", "campagne_id")
        .agg(F.to_date(F.min("date_appel")).alias("first_day"))
    )
    touched = signed.join(reached, "lead_id").filter(F.col("first_day") <= F.col("date_signature"))
    campaigns = F.count(F.lit(1)).over(Window.partitionBy("lead_id", "date_signature"))
    return (
        touched.withColumn("share", F.col("total") / campaigns)
        .groupBy("campagne_id")
        .agg(F.sum("contracts").alias("contracts"), F.sum("share").alias("premium"))
    )


def signature_curve(leads: DataFrame, calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Share of called leads that sign within so many days of their first call, per source.

    The Kaplan-Meier estimate: a lead that has not signed counts as
    observed until the last day in the tables, so young leads do not drag the
    share down.  One row per source and number of days at which a lead signs:
    ``at_risk`` leads observed at least that long, ``signed`` of them on that
    day, and the ``signed_share`` up to it.
    """
    starts = calls.filter(F.col("lead_id").isNotNull()).groupBy("lead_id").agg(F.to_date(F.min("date_appel")).alias("start"))
    signatures = (
        contracts.filter((F.col("statut") == ACTIVE) & F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.min("date_signature").alias("signature"))
    )
    last_day = F.greatest(
        calls.agg(F.to_date(F.max("date_appel"))).scalar(), contracts.agg(F.max("date_signature")).scalar()
    )
    observed = (
        leads.select("lead_id", "source")
        .distinct()
        .join(starts.filter(F.col("start").isNotNull()), "lead_id")
        .join(signatures, "lead_id", "left")
    )
    days = F.greatest(F.date_diff(F.coalesce("signature", last_day), F.col("start")), F.lit(0))
    per_day = observed.groupBy("source", days.alias("days")).agg(
        F.count(F.lit(1)).alias("leads"), F.count("signature").alias("signed")
    )
    # From here on a source has at most one row per day.
    source = Window.partitionBy("source")
    at_risk = F.sum("leads").over(source.orderBy(F.desc("days")))
    staying = F.product(1 - F.col("signed") / F.col("at_risk")).over(source.orderBy("days"))
    return (
        per_day.withColumn("at_risk", at_risk)
        .withColumn("signed_share", 1 - staying)
        .filter(F.col("signed") > 0)
        .select("source", "days", "at_risk", "signed", "signed_share")
    )


# Reference SQL (DuckDB, over the raw tables) restating what each query returns.
CAMPAIGN_PREMIUM_CREDIT_SQL = f"""WITH {_sql.staged_ctes()},
active AS (
  SELECT row_number() OVER () AS n, lead_id, date_signature, coalesce(prime_annuelle, 0)::DOUBLE AS premium
  FROM stg_contracts WHERE statut = 'actif' AND lead_id IS NOT NULL
),
touches AS (
  SELECT DISTINCT a.n, a.premium, c.campagne_id
  FROM active a JOIN stg_calls c ON c.lead_id = a.lead_id AND CAST(c.date_appel AS DATE) <= a.date_signature
),
shares AS (SELECT campagne_id, premium / count(*) OVER (PARTITION BY n) AS share FROM touches)
SELECT campagne_id, count(*) AS contracts, sum(share) AS premium FROM shares GROUP BY campagne_id"""

SIGNATURE_CURVE_SQL = f"""WITH {_sql.staged_ctes()},
starts AS (
  SELECT lead_id, CAST(min(date_appel) AS DATE) AS start FROM stg_calls
  WHERE lead_id IS NOT NULL AND date_appel IS NOT NULL GROUP BY 1
),
signatures AS (
  SELECT lead_id, min(date_signature) AS signature FROM stg_contracts
  WHERE statut = 'actif' AND lead_id IS NOT NULL GROUP BY 1
),
spans AS (
  SELECT p.source, g.signature IS NOT NULL AS signs,
         greatest(coalesce(g.signature, greatest((SELECT CAST(max(date_appel) AS DATE) FROM stg_calls),
                                                 (SELECT max(date_signature) FROM stg_contracts))) - s.start, 0) AS days
  FROM (SELECT DISTINCT lead_id, source FROM stg_leads) p
  JOIN starts s ON p.lead_id = s.lead_id LEFT JOIN signatures g ON p.lead_id = g.lead_id
),
events AS (SELECT source, days, count(*) AS signed FROM spans WHERE signs GROUP BY 1, 2),
risks AS (
  SELECT e.source, e.days, e.signed, count(*) AS at_risk
  FROM events e JOIN spans s ON s.source IS NOT DISTINCT FROM e.source AND s.days >= e.days GROUP BY 1, 2, 3
)
SELECT source, CAST(days AS INTEGER) AS days, at_risk, signed,
       1 - product(1 - signed / at_risk) OVER (PARTITION BY source ORDER BY days) AS signed_share
FROM risks"""

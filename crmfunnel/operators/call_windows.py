"""Calls seen from a day: who last reached a lead before it signed, and how many leads a rep called lately.

Both first reduce calls to one row per day, so that what one lead or rep can
bring to a task is bounded by the calendar, not by its calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crmfunnel.functions import sql_text as _sql
from crmfunnel.schemas import CONNECTED

ROLLING_DAYS = 28


def last_caller_before_signature(contracts: DataFrame, calls: DataFrame) -> DataFrame:
    """Each staged contract with the latest connected call of its lead up to the day it signed, and that call's rep.

    Of calls at the same time the larger call id counts, then the larger rep
    id.  Contracts without such a call, or without a lead, stay with NULLs.
    """
    best = (
        calls.filter((F.col("statut") == CONNECTED) & F.col("lead_id").isNotNull() & F.col("date_appel").isNotNull())
        .groupBy("lead_id", F.to_date("date_appel").alias("day"))
        .agg(F.max(F.struct("date_appel", "appel_id", "commercial_id")).alias("call"))
    )
    signed = contracts.filter(F.col("lead_id").isNotNull() & F.col("date_signature").isNotNull())
    days = signed.select("lead_id", F.col("date_signature").alias("day")).distinct().withColumn("signs", F.lit(True))
    # Calls and signatures of a lead are merged day by day, and the latest call so far is carried along.
    so_far = Window.partitionBy("lead_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        best.unionByName(days, allowMissingColumns=True)
        .withColumn("last", F.max("call").over(so_far))
        .filter("signs")
        .select("lead_id", F.col("day").alias("date_signature"), "last")
    )
    kept = ["contrat_id", "lead_id", "date_signature", "commercial_id"]
    found = ["last.date_appel", "last.commercial_id"]
    rows = signed.select(kept).join(last, ["lead_id", "date_signature"], "left").select(*kept, *found)
    without = contracts.filter(F.col("lead_id").isNull() | F.col("date_signature").isNull())
    nothing = [F.lit(None).cast("timestamp_ntz"), F.lit(None).cast("bigint")]
    return rows.union(without.select(*kept, *nothing)).toDF(*kept, "last_connected_at", "last_caller_id")


def rolling_distinct_leads(calls: DataFrame) -> DataFrame:
    """For each rep and day the exact number of distinct leads called on that day and the 27 days before.

    A called lead counts for its rep until 28 days later or until the next day
    on which the rep calls it, from where it counts anew.  So a rep's number
    changes only where such a stretch begins or ends, and a running sum of the
    changes gives every day's number without joining calls to days.
    """
    days = (
        calls.filter("commercial_id IS NOT NULL AND lead_id IS NOT NULL AND date_appel IS NOT NULL")
        .select("commercial_id", "lead_id", F.to_date("date_appel").alias("day"))
        .distinct()
    )
    again = F.lead("day").over(Window.partitionBy("commercial_id", "lead_id").orderBy("day"))
    stretches = days.withColumn("until", F.least(again, F.date_add("day", ROLLING_DAYS)))
    changes = F.array(
        F.struct(F.col("day"), F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change"))
    )
    per_day = (
        stretches.select("commercial_id", F.inline(changes))
        .groupBy("commercial_id", "day")
        .agg(F.sum("change").alias("change"))
    )
    rep = Window.partitionBy("commercial_id").orderBy("day")
    steady = per_day.withColumn("leads_28d", F.sum("change").over(rep)).withColumn("next", F.lead("day").over(rep))
    last_day = days.agg(F.max("day")).scalar()
    until = F.least(F.date_sub("next", 1), last_day)
    return (
        steady.filter(F.col("leads_28d") > 0)
        .withColumn("until", until)
        .filter(F.col("day") <= F.col("until"))
        .select("commercial_id", F.explode(F.sequence("day", "until")).alias("day"), "leads_28d")
    )


# Reference SQL (DuckDB, over the raw tables) restating what each query returns.
LAST_CALLER_BEFORE_SIGNATURE_SQL = f"""WITH {_sql.staged_ctes()},
signed AS (SELECT row_number() OVER () AS n, * FROM stg_contracts),
ranked AS (
  SELECT s.n, c.date_appel, c.commercial_id, row_number() OVER (PARTITION BY s.n ORDER BY c.date_appel DESC,
           c.appel_id DESC NULLS LAST, c.commercial_id DESC NULLS LAST) AS place
  FROM signed s JOIN stg_calls c ON c.lead_id = s.lead_id
  WHERE c.statut = 'connected' AND CAST(c.date_appel AS DATE) <= s.date_signature
)
SELECT s.contrat_id, s.lead_id, s.date_signature, s.commercial_id, r.date_appel AS last_connected_at, r.commercial_id AS last_caller_id
FROM signed s LEFT JOIN ranked r ON r.n = s.n AND r.place = 1"""

ROLLING_DISTINCT_LEADS_SQL = f"""WITH {_sql.staged_ctes()},
called AS (
  SELECT DISTINCT commercial_id, lead_id, CAST(date_appel AS DATE) AS called_on FROM stg_calls
  WHERE commercial_id IS NOT NULL AND lead_id IS NOT NULL AND date_appel IS NOT NULL
)
SELECT commercial_id, CAST(called_on + ahead AS DATE) AS day, count(DISTINCT lead_id) AS leads_28d
FROM called CROSS JOIN (SELECT unnest(range(28))::INTEGER AS ahead)
WHERE called_on + ahead <= (SELECT max(called_on) FROM called)
GROUP BY 1, 2"""

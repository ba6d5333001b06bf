"""From dated changes of leads to intervals in which a lead's source and assigned rep held."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmfunnel.functions import sql_text as _sql
from crmfunnel.functions.parsing import parse_long, parse_timestamp
from crmfunnel.operators.sequences import lag_in_order
from crmfunnel.operators.staging import REJECTED, Staged
from crmfunnel.schemas import RAW_COLUMNS

ATTRIBUTES = ("source", "commercial_assigne_id")
INTERVALS = ("lead_id", "valid_from", "valid_to", *ATTRIBUTES)


def stage_lead_changes(raw: DataFrame) -> Staged:
    """Typed changes (``lead_id``, ``date_modif``, ``version``), and the raw rows that name no lead or no moment.

    ``version`` holds the change id and the attributes, which stay the text they
    were.  It sorts by the change id, then by source and rep, NULLs lowest.
    """
    keys = {"_lead": parse_long("lead_id"), "_time": parse_timestamp("date_modif")}
    typed = raw.withColumns(keys)
    version = F.struct(parse_long("modif_id").alias("modif_id"), *ATTRIBUTES)
    rows = typed.filter("_lead IS NOT NULL AND _time IS NOT NULL").select(
        F.col("_lead").alias("lead_id"), F.col("_time").alias("date_modif"), version.alias("version")
    )
    missing = [F.when(F.col(key).isNull(), F.lit(name)) for key, name in (("_lead", "lead_id"), ("_time", "date_modif"))]
    rejected = F.array_compact(F.array(*missing)).alias(REJECTED)
    bad = typed.filter("_lead IS NULL OR _time IS NULL").select(*RAW_COLUMNS["leads_historique"], rejected)
    return Staged(rows, bad)


def valid_intervals(changes: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """Intervals in which a lead's attributes stayed the same, from one ``version`` per lead and moment.

    They touch and never overlap; the last one of a lead is open.  A lead with
    very many changes is scanned month by month.  Rows that differ in the
    columns ``apart``, which are kept, belong to separate histories.
    """
    group = [*apart, "lead_id"]
    flat = changes.select(*group, "date_modif", *[F.col(f"version.{c}").alias(c) for c in ATTRIBUTES])
    month = F.trunc("date_modif", "month")
    before = lag_in_order(flat, group, ["date_modif"], month, ["date_modif", *ATTRIBUTES])
    same = F.col("previous_date_modif").isNotNull()
    for c in ATTRIBUTES:
        same = same & F.col(c).eqNullSafe(F.col(f"previous_{c}"))
    starts = before.filter(~same).select(*group, F.col("date_modif").alias("valid_from"), *ATTRIBUTES)
    # Seen from the latest one backwards, the previous start is where an interval ends.
    back = F.timestamp_diff("SECOND", F.col("valid_from"), F.lit(dt.datetime(1970, 1, 1)).cast("timestamp_ntz"))
    ends = lag_in_order(
        starts.withColumn("_back", back), group, ["_back"], F.floor(F.col("_back") / (30 * 86_400)), ["valid_from"]
    )
    return ends.withColumnRenamed("previous_valid_from", "valid_to").select(*apart, *INTERVALS)


def attributes_at(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """Each lead's source and assigned rep at a moment; leads without a change until then are missing."""
    at = F.lit(moment).cast("timestamp_ntz")
    holds = (F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    return history.filter(holds).select("lead_id", *ATTRIBUTES)


# Reference SQL (DuckDB, over the raw table) restating the history after all changes.
LEAD_ATTRIBUTE_HISTORY_SQL = f"""WITH ranked AS (
  SELECT {_sql.long('lead_id')} AS lead_id, {_sql.ts('date_modif')} AS changed_at, source, commercial_assigne_id,
         row_number() OVER (PARTITION BY {_sql.long('lead_id')}, {_sql.ts('date_modif')} ORDER BY
           {_sql.long('modif_id')} DESC NULLS LAST, source DESC NULLS LAST, commercial_assigne_id DESC NULLS LAST) AS place
  FROM leads_historique WHERE {_sql.long('lead_id')} IS NOT NULL AND {_sql.ts('date_modif')} IS NOT NULL
),
marked AS (
  SELECT *, row_number() OVER w = 1 OR source IS DISTINCT FROM lag(source) OVER w
            OR commercial_assigne_id IS DISTINCT FROM lag(commercial_assigne_id) OVER w AS starts
  FROM ranked WHERE place = 1 WINDOW w AS (PARTITION BY lead_id ORDER BY changed_at)
)
SELECT lead_id, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY lead_id ORDER BY changed_at) AS valid_to, source, commercial_assigne_id
FROM marked WHERE starts"""

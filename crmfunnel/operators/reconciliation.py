"""Account for every raw row after staging."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmfunnel.functions import sql_text as _sql
from crmfunnel.functions.parsing import is_blank
from crmfunnel.operators.staging import StagedTables, contract_staging_rejects
from crmfunnel.sources.raw import RawTables

COUNTS = ("raw_rows", "blank_id_rows", "quarantined_rows", "rejected_rows", "staged_rows")


def _counted(table: str, df: DataFrame, **counts) -> DataFrame:
    """One row with the given counts over ``df``, also if it is empty, and 0 for the others."""
    found = df.agg(*[value.alias(name) for name, value in counts.items()])
    return found.select(F.lit(table).alias("table_name"), *[F.col(c) if c in counts else F.lit(0).cast("long").alias(c) for c in COUNTS])


def staging_reconciliation(raw: RawTables, staged: StagedTables) -> DataFrame:
    """How many raw rows of each table were dropped, quarantined, rejected or kept, and the staged rows they gave.

    ``staged_rows`` exceeds ``kept_rows`` only where rows refer to a lead or
    rep that is listed more than once.
    """
    rows = F.count(F.lit(1))
    blank = {"commerciaux": is_blank("id"), "leads": is_blank("lead_id")}
    parts = []
    for table, result in zip(("commerciaux", "leads", "appels", "contrats"), (staged.reps, staged.leads, staged.calls, staged.contracts)):
        parts += [
            _counted(table, getattr(raw, table), raw_rows=rows, blank_id_rows=F.count_if(blank.get(table, F.lit(False)))),
            _counted(table, result.quarantine, quarantined_rows=rows),
            _counted(table, result.rows, staged_rows=rows),
        ]
    rejects = contract_staging_rejects(raw.contrats, raw.appels)
    parts.append(_counted("contrats", rejects, rejected_rows=F.count_if(F.col("reason") != "unparseable")))
    sums = reduce(DataFrame.union, parts).groupBy("table_name").agg(*[F.sum(c).alias(c) for c in COUNTS])
    kept = F.col("raw_rows") - F.col("blank_id_rows") - F.col("quarantined_rows") - F.col("rejected_rows")
    return sums.select("table_name", *COUNTS[:-1], kept.alias("kept_rows"), "staged_rows")


def _reconciled(table: str, parsed: str, blank: str, bad: str, staged: str, rejected: str = "0") -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS raw_rows, count(*) FILTER ({blank}) AS blank_id_rows,
  count(*) FILTER (NOT ({blank}) AND ({bad})) AS quarantined_rows, {rejected} AS rejected_rows,
  count(*) FILTER (NOT ({blank}) AND NOT ({bad})) - {rejected} AS kept_rows, (SELECT count(*) FROM {staged}) AS staged_rows
FROM {parsed}"""


def _any_bad(**columns: str) -> str:
    return " OR ".join(_sql.bad(raw, parsed) for raw, parsed in columns.items())


# Reference SQL (DuckDB, over the raw tables) restating what the reconciliation returns.
STAGING_RECONCILIATION_SQL = f"""WITH {_sql.staged_ctes()}
{_reconciled("commerciaux", "commerciaux", "id IS NULL OR id = ''", _any_bad(id=_sql.long("id")), "stg_reps")}
UNION ALL
{_reconciled(
    "leads", "leads", "lead_id IS NULL OR lead_id = ''",
    _any_bad(lead_id=_sql.long("lead_id"), date_creation=_sql.ts("date_creation"), commercial_assigne_id=_sql.long("commercial_assigne_id")),
    "stg_leads",
)}
UNION ALL
{_reconciled(
    "appels", "cp", "false",
    _any_bad(appel_id="p_id", lead_id="p_lead", commercial_id="p_rep", date_appel="p_time", duree_secondes="p_dur", campagne_id="p_camp"),
    "stg_calls",
)}
UNION ALL
{_reconciled(
    "contrats", "kp", "false",
    _any_bad(contrat_id="p_id", lead_id="p_lead", commercial_id="p_rep", date_signature="p_signed", prime_annuelle="p_premium"),
    "stg_contracts",
    "(SELECT count(*) FROM kok LEFT JOIN first_calls f ON kok.p_lead = f.lead_id"
    " WHERE (kok.p_signed >= CAST(f.first_call AS DATE)) IS NOT TRUE)",
)}"""

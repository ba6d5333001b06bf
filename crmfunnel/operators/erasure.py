"""Carry out erasure requests on the raw tables without losing count of calls and contracts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmfunnel.functions import sql_text as _sql
from crmfunnel.functions.parsing import parse_date, parse_long
from crmfunnel.operators.lookups import resolve_reference

# What happens to an erased lead's rows in each table, and the figure that counts them.
REMOVED = {"leads": "lead_rows", "leads_historique": "history_rows"}
UNLINKED = {"appels": "call_rows", "contrats": "contract_rows", "contrats_precedents": "contract_rows"}
_FIGURES = ("lead_rows", "history_rows", "call_rows", "contract_rows")


def requested_leads(requests: DataFrame) -> DataFrame:
    """Each lead that a request names, with the earliest valid request date.

    Ids count as numbers, so '007' and '7 ' name one lead; text that is no id names none.
    """
    named = requests.select(parse_long("lead_id").alias("lead_id"), parse_date("date_demande", trim=False).alias("asked"))
    return named.filter("lead_id IS NOT NULL").groupBy("lead_id").agg(F.min("asked").alias("first_request"))


def without_leads(rows: DataFrame, table: str, erased: DataFrame) -> DataFrame:
    """A raw table that names no lead of ``erased`` (``lead_id``, each once).

    Facts about the lead itself are removed.  Calls and contracts stay, with a
    NULL lead, so that totals per rep, product or month do not change.
    """
    marked = resolve_reference(rows.withColumn("_erased", parse_long("lead_id")), "_erased", erased, "lead_id")
    if table in REMOVED:
        return marked.filter("_erased IS NULL").drop("_erased")
    return marked.withColumn("lead_id", F.when(F.col("_erased").isNull(), F.col("lead_id"))).drop("_erased")


def erasure_report(tables: dict[str, DataFrame], erased: DataFrame) -> DataFrame:
    """One row per requested lead: how many rows of the given tables erasing it removes or unlinks."""
    found = reduce(
        DataFrame.union,
        [tables[t].select(parse_long("lead_id").alias("lead_id"), F.lit(figure).alias("figure")) for t, figure in {**REMOVED, **UNLINKED}.items()],
    )
    counts = (
        found.join(erased.select("lead_id"), "lead_id")
        .groupBy("lead_id")
        .agg(*[F.count_if(F.col("figure") == figure).alias(figure) for figure in _FIGURES])
    )
    figures = [F.coalesce(figure, F.lit(0)).alias(figure) for figure in _FIGURES]
    return erased.join(counts, "lead_id", "left").select("lead_id", "first_request", *figures)


def _named(*tables: str) -> str:
    return " + ".join(f"(SELECT count(*) FROM {t} WHERE {_sql.long(f'{t}.lead_id')} = r.lead_id)" for t in tables)


# Reference SQL (DuckDB, over the raw tables) restating the report.
ERASE_LEAD_DATA_SQL = f"""WITH r AS (
  SELECT {_sql.long('lead_id')} AS lead_id, min({_sql.date_('date_demande')}) AS first_request
  FROM demandes_effacement GROUP BY 1
)
SELECT lead_id, first_request, {_named('leads')} AS lead_rows, {_named('leads_historique')} AS history_rows,
  {_named('appels')} AS call_rows, {_named('contrats', 'contrats_precedents')} AS contract_rows
FROM r WHERE lead_id IS NOT NULL"""

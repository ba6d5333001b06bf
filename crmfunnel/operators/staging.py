"""Staging: type and clean the raw CRM tables.

Every staging function returns a :class:`Staged` pair: the typed rows, and a
quarantine of raw rows holding text that does not parse, so one bad cell
never aborts a refresh.  Parsing strips surrounding white space, turns empty
text into NULL, reads ids as 64-bit integers and accepts only real calendar
values in ISO form (see :mod:`crmfunnel.functions.parsing`).

Foreign keys that point at no parent become NULL, and a key held by several
parent rows repeats the child row once per parent row: the raw tables carry
no key constraint, and a repeated parent is reported by the unique checks
rather than silently collapsed here.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmfunnel.functions import sql_text as _sql
from crmfunnel.functions.parsing import (
    has_text,
    is_blank,
    parse_date,
    parse_int,
    parse_long,
    parse_premium,
    parse_timestamp,
)
from crmfunnel.operators.lookups import resolve_reference
from crmfunnel.schemas import RAW_COLUMNS

REJECTED = "rejected_columns"

STAGED_REP_COLUMNS = ("commercial_id", "email", "nom")
STAGED_LEAD_COLUMNS = (
    "lead_id",
    "prenom",
    "nom",
    "telephone",
    "email",
    "date_creation",
    "source",
    "commercial_assigne_id",
)
STAGED_CALL_COLUMNS = (
    "appel_id",
    "lead_id",
    "commercial_id",
    "date_appel",
    "duree_secondes",
    "statut",
    "campagne_id",
    "campagne_nom",
)
STAGED_CONTRACT_COLUMNS = (
    "contrat_id",
    "lead_id",
    "commercial_id",
    "date_signature",
    "produit",
    "prime_annuelle",
    "statut",
)


@dataclass(frozen=True)
class Staged:
    """Typed rows and the quarantined raw rows (raw columns plus ``rejected_columns``)."""

    rows: DataFrame
    quarantine: DataFrame


Parser = Callable[..., Column]

# Typed output column -> (raw column, parser), per table.
REP_PARSERS: dict[str, tuple[str, Parser]] = {"commercial_id": ("id", parse_long)}
LEAD_PARSERS: dict[str, tuple[str, Parser]] = {
    "lead_id": ("lead_id", parse_long),
    "date_creation": ("date_creation", parse_timestamp),
    "commercial_assigne_id": ("commercial_assigne_id", parse_long),
}
CALL_PARSERS: dict[str, tuple[str, Parser]] = {
    "appel_id": ("appel_id", parse_long),
    "lead_id": ("lead_id", parse_long),
    "commercial_id": ("commercial_id", parse_long),
    "date_appel": ("date_appel", parse_timestamp),
    "duree_secondes": ("duree_secondes", parse_int),
    "campagne_id": ("campagne_id", parse_int),
}
CONTRACT_PARSERS: dict[str, tuple[str, Parser]] = {
    "contrat_id": ("contrat_id", parse_long),
    "lead_id": ("lead_id", parse_long),
    "commercial_id": ("commercial_id", parse_long),
    "date_signature": ("date_signature", parse_date),
    "prime_annuelle": ("prime_annuelle", parse_premium),
}


def _failed(src: str, out: str) -> Column:
    # The cheap NULL test first: the text test only runs for cells that gave no value.
    return F.col(out).isNull() & has_text(F.col(f"raw_{src}"))


def _typed(raw: DataFrame, table: str, parsers: dict[str, tuple[str, Parser]]) -> DataFrame:
    """Raw columns prefixed ``raw_``, parsed columns, and ``_parsed_ok``.

    ``_parsed_ok`` is false when some cell holds text its parser rejected.
    The list of rejected columns is only built for those rows (:func:`_split`),
    so the rows that stage pay for one boolean, not an array.
    """
    parsed = raw.select(
        *[F.col(c).alias(f"raw_{c}") for c in RAW_COLUMNS[table]],
        *[parse(F.col(src)).alias(out) for out, (src, parse) in parsers.items()],
    )
    failures = [_failed(src, out) for out, (src, _) in parsers.items()]
    any_failed = failures[0]
    for f in failures[1:]:
        any_failed = any_failed | f
    return parsed.withColumn("_parsed_ok", ~any_failed)


def _split(typed: DataFrame, table: str, parsers: dict[str, tuple[str, Parser]]) -> tuple[DataFrame, DataFrame]:
    ok = typed.filter(F.col("_parsed_ok"))
    rejected = F.array_compact(F.array(*[F.when(_failed(src, out), F.lit(src)) for out, (src, _) in parsers.items()]))
    bad = typed.filter(~F.col("_parsed_ok")).select(
        *[F.col(f"raw_{c}").alias(c) for c in RAW_COLUMNS[table]], rejected.alias(REJECTED)
    )
    return ok, bad


def stage_reps(raw_reps: DataFrame) -> Staged:
    """Sales rep roster: drop rows whose id is NULL or exactly '', parse the id.

    Out: ``commercial_id`` (bigint), ``email`` and ``nom`` copied unchanged.
    Repeated rows are kept.
    """
    kept = raw_reps.filter(~is_blank("id"))
    ok, bad = _split(_typed(kept, "commerciaux", REP_PARSERS), "commerciaux", REP_PARSERS)
    rows = ok.select("commercial_id", F.col("raw_email").alias("email"), F.col("raw_nom").alias("nom"))
    return Staged(rows, bad)


def stage_leads(raw_leads: DataFrame, reps: DataFrame) -> Staged:
    """Leads: drop blank ``lead_id``, parse ids and creation time, resolve the assigned rep.

    ``reps`` is the staged roster.  An assigned rep that no staged rep row
    carries becomes NULL; a rep listed twice doubles the lead.  Nothing is
    deduplicated.
    """
    kept = raw_leads.filter(~is_blank("lead_id"))
    ok, bad = _split(_typed(kept, "leads", LEAD_PARSERS), "leads", LEAD_PARSERS)
    rows = ok.select(
        "lead_id",
        *[F.col(f"raw_{c}").alias(c) for c in ("prenom", "nom", "telephone", "email")],
        "date_creation",
        F.col("raw_source").alias("source"),
        "commercial_assigne_id",
    )
    rows = resolve_reference(rows, "commercial_assigne_id", reps, "commercial_id")
    return Staged(rows.select(*STAGED_LEAD_COLUMNS), bad)


def stage_calls(raw_calls: DataFrame, leads: DataFrame, reps: DataFrame) -> Staged:
    """Call log: parse ids, time, duration and campaign; null what cannot be trusted.

    ``leads`` and ``reps`` are staged tables.  A negative duration becomes
    NULL, and so does a lead or rep id that no staged row carries.  Only
    unparseable rows leave (to quarantine); a call matching j staged lead
    rows and k staged rep rows appears max(j,1) x max(k,1) times.
    ``commercial_email`` is dropped.
    """
    ok, bad = _split(_typed(raw_calls, "appels", CALL_PARSERS), "appels", CALL_PARSERS)
    rows = ok.select(
        "appel_id",
        "lead_id",
        "commercial_id",
        "date_appel",
        F.when(F.col("duree_secondes") >= 0, F.col("duree_secondes")).alias("duree_secondes"),
        F.col("raw_statut").alias("statut"),
        "campagne_id",
        F.col("raw_campagne_nom").alias("campagne_nom"),
    )
    rows = resolve_reference(rows, "lead_id", leads, "lead_id")
    rows = resolve_reference(rows, "commercial_id", reps, "commercial_id")
    return Staged(rows.select(*STAGED_CALL_COLUMNS), bad)


def first_raw_calls(raw_calls: DataFrame) -> DataFrame:
    """Earliest call time per parsed lead id, over raw calls whose lead id and time parse.

    Out: ``lead_id`` (bigint, unique), ``first_call`` (timestamp_ntz).
    """
    return (
        raw_calls.select(
            parse_long("lead_id").alias("lead_id"), parse_timestamp("date_appel").alias("date_appel")
        )
        .filter(F.col("lead_id").isNotNull() & F.col("date_appel").isNotNull())
        .groupBy("lead_id")
        .agg(F.min("date_appel").alias("first_call"))
    )


def _typed_contracts(raw_contracts: DataFrame) -> DataFrame:
    return _typed(raw_contracts, "contrats", CONTRACT_PARSERS)


def stage_contracts(raw_contracts: DataFrame, raw_calls: DataFrame, leads: DataFrame, reps: DataFrame) -> Staged:
    """Contracts signed on or after the day of their lead's first call.

    The first call comes from the **raw** call log (:func:`first_raw_calls`),
    so it does not depend on whether the calling row itself staged.  A
    contract whose lead was never called, or that has no lead or no
    signature date, is dropped whatever its status.  Then lead and rep ids
    that no staged row carries become NULL, with one row per matching staged
    lead and rep row.  Premiums are rounded half away from zero to cents.
    """
    return stage_contracts_after(raw_contracts, first_raw_calls(raw_calls), leads, reps)


def stage_contracts_after(raw_contracts: DataFrame, first_calls: DataFrame, leads: DataFrame, reps: DataFrame) -> Staged:
    """:func:`stage_contracts` given the first call per lead id (``lead_id``, ``first_call``)."""
    ok, bad = _split(_typed_contracts(raw_contracts), "contrats", CONTRACT_PARSERS)
    signed = (
        ok.join(first_calls, "lead_id", "inner")
        .filter(F.col("date_signature") >= F.to_date("first_call"))
        .select(
            "contrat_id",
            "lead_id",
            "commercial_id",
            "date_signature",
            F.col("raw_produit").alias("produit"),
            "prime_annuelle",
            F.col("raw_statut").alias("statut"),
        )
    )
    rows = resolve_reference(signed, "lead_id", leads, "lead_id")
    rows = resolve_reference(rows, "commercial_id", reps, "commercial_id")
    return Staged(rows.select(*STAGED_CONTRACT_COLUMNS), bad)


def contract_staging_rejects(raw_contracts: DataFrame, raw_calls: DataFrame) -> DataFrame:
    """Every raw contract that staging keeps no copy of, with the first reason that applies.

    Reasons, in order: ``unparseable`` (quarantined), ``no lead id``,
    ``no call`` (its lead id has no first call), ``no signature date``,
    ``signed before first call``.  Out: ``contrat_id`` (raw text), ``reason``.
    """
    typed = _typed_contracts(raw_contracts)
    firsts = first_raw_calls(raw_calls).withColumnRenamed("lead_id", "first_lead_id")
    joined = typed.join(firsts, F.col("lead_id") == F.col("first_lead_id"), "left")
    reason = (
        F.when(~F.col("_parsed_ok"), F.lit("unparseable"))
        .when(F.col("lead_id").isNull(), F.lit("no lead id"))
        .when(F.col("first_call").isNull(), F.lit("no call"))
        .when(F.col("date_signature").isNull(), F.lit("no signature date"))
        .when(F.col("date_signature") < F.to_date("first_call"), F.lit("signed before first call"))
    )
    return (
        joined.select(F.col("raw_contrat_id").alias("contrat_id"), reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


@dataclass(frozen=True)
class StagedTables:
    """The four staged tables with their quarantines."""

    reps: Staged
    leads: Staged
    calls: Staged
    contracts: Staged


def stage_all(commerciaux: DataFrame, leads: DataFrame, appels: DataFrame, contrats: DataFrame) -> StagedTables:
    """Stage all four raw tables in dependency order (reps, leads, then calls and contracts)."""
    reps = stage_reps(commerciaux)
    staged_leads = stage_leads(leads, reps.rows)
    calls = stage_calls(appels, staged_leads.rows, reps.rows)
    contracts = stage_contracts(contrats, appels, staged_leads.rows, reps.rows)
    return StagedTables(reps, staged_leads, calls, contracts)


# Reference SQL (DuckDB, over the raw tables) restating what each staging step returns.
STAGE_REPS_SQL = f"WITH {_sql.staged_ctes()} SELECT * FROM stg_reps"
STAGE_LEADS_SQL = f"WITH {_sql.staged_ctes()} SELECT * FROM stg_leads"
STAGE_CALLS_SQL = f"WITH {_sql.staged_ctes()} SELECT * FROM stg_calls"
STAGE_CONTRACTS_SQL = f"WITH {_sql.staged_ctes()} SELECT * FROM stg_contracts"
CONTRACT_STAGING_REJECTS_SQL = f"""WITH {_sql.staged_ctes()}
SELECT kp.contrat_id,
  CASE WHEN {_sql.bad('kp.contrat_id', 'kp.p_id')} OR {_sql.bad('kp.lead_id', 'kp.p_lead')}
         OR {_sql.bad('kp.commercial_id', 'kp.p_rep')} OR {_sql.bad('kp.date_signature', 'kp.p_signed')}
         OR {_sql.bad('kp.prime_annuelle', 'kp.p_premium')} THEN 'unparseable'
       WHEN kp.p_lead IS NULL THEN 'no lead id'
       WHEN f.first_call IS NULL THEN 'no call'
       WHEN kp.p_signed IS NULL THEN 'no signature date'
       WHEN kp.p_signed < CAST(f.first_call AS DATE) THEN 'signed before first call'
  END AS reason
FROM kp LEFT JOIN first_calls f ON kp.p_lead = f.lead_id
WHERE reason IS NOT NULL"""

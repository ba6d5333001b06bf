"""DuckDB SQL fragments that restate the parsing rules, for the reference SQL of each query.

The reference SQL constants beside the operators state independently, in
plain SQL over the raw tables, what each query returns; the test-suite runs
them in DuckDB and compares.  These helpers spell the shared parsing rules
once so that every constant applies them the same way.
"""

from __future__ import annotations

WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"


def clean(c: str) -> str:
    """Stripped text, empty as NULL."""
    return f"nullif(trim({c}, {WS}), '')"


def long(c: str) -> str:
    t = clean(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def int_(c: str) -> str:
    t = clean(c)
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END)"


def ts(c: str) -> str:
    t = clean(c)
    shape = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
    return f"(CASE WHEN regexp_full_match({t}, '{shape}') THEN TRY_CAST({t} AS TIMESTAMP) END)"


def date_(c: str) -> str:
    t = clean(c)
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({t} AS DATE) END)"


def premium(c: str) -> str:
    t = clean(c)
    return (
        f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)') "
        f"THEN TRY_CAST(round(TRY_CAST({t} AS DECIMAL(38,18)), 2) AS DECIMAL(18,2)) END)"
    )


def bad(raw: str, parsed: str) -> str:
    """True when the cell holds text that does not parse."""
    return f"({clean(raw)} IS NOT NULL AND {parsed} IS NULL)"


def raw_ts(c: str) -> str:
    """A raw time or bare date, untrimmed, as a timestamp; NULL if not valid."""
    shape = "[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?"
    return f"(CASE WHEN regexp_full_match({c}, '{shape}') THEN TRY_CAST({c} AS TIMESTAMP) END)"


def pct(num: str, den: str) -> str:
    """100 * num / den rounded half up to 2 places (non-negative counts), 0 when den is 0."""
    return (
        f"(CASE WHEN ({den}) = 0 THEN 0::DECIMAL(10,2) ELSE "
        f"CAST((20000 * CAST({num} AS HUGEINT) + ({den})) // (2 * CAST({den} AS HUGEINT)) AS DECIMAL(20,0)) / 100 END)"
    )


def staged_ctes() -> str:
    """CTEs ``stg_reps``, ``stg_leads``, ``stg_calls``, ``stg_contracts`` restating staging."""
    return f"""
stg_reps AS (
  SELECT {long('id')} AS commercial_id, email, nom FROM commerciaux
  WHERE id IS NOT NULL AND id <> '' AND NOT {bad('id', long('id'))}
),
lp AS (
  SELECT *, {long('lead_id')} AS p_lead, {ts('date_creation')} AS p_created,
         {long('commercial_assigne_id')} AS p_rep
  FROM leads WHERE lead_id IS NOT NULL AND lead_id <> ''
),
stg_leads AS (
  SELECT lp.p_lead AS lead_id, lp.prenom, lp.nom, lp.telephone, lp.email, lp.p_created AS date_creation,
         lp.source, r.commercial_id AS commercial_assigne_id
  FROM lp LEFT JOIN (SELECT commercial_id FROM stg_reps) r ON lp.p_rep = r.commercial_id
  WHERE NOT ({bad('lp.lead_id', 'lp.p_lead')} OR {bad('lp.date_creation', 'lp.p_created')}
             OR {bad('lp.commercial_assigne_id', 'lp.p_rep')})
),
cp AS (
  SELECT *, {long('appel_id')} AS p_id, {long('lead_id')} AS p_lead, {long('commercial_id')} AS p_rep,
         {ts('date_appel')} AS p_time, {int_('duree_secondes')} AS p_dur, {int_('campagne_id')} AS p_camp
  FROM appels
),
stg_calls AS (
  SELECT cp.p_id AS appel_id, l.lead_id, r.commercial_id, cp.p_time AS date_appel,
         CASE WHEN cp.p_dur >= 0 THEN cp.p_dur END AS duree_secondes, cp.statut, cp.p_camp AS campagne_id,
         cp.campagne_nom
  FROM cp
  LEFT JOIN (SELECT lead_id FROM stg_leads) l ON cp.p_lead = l.lead_id
  LEFT JOIN (SELECT commercial_id FROM stg_reps) r ON cp.p_rep = r.commercial_id
  WHERE NOT ({bad('cp.appel_id', 'cp.p_id')} OR {bad('cp.lead_id', 'cp.p_lead')}
             OR {bad('cp.commercial_id', 'cp.p_rep')} OR {bad('cp.date_appel', 'cp.p_time')}
             OR {bad('cp.duree_secondes', 'cp.p_dur')} OR {bad('cp.campagne_id', 'cp.p_camp')})
),
first_calls AS (
  SELECT {long('lead_id')} AS lead_id, min({ts('date_appel')}) AS first_call FROM appels
  WHERE {long('lead_id')} IS NOT NULL AND {ts('date_appel')} IS NOT NULL GROUP BY 1
),
kp AS (
  SELECT *, {long('contrat_id')} AS p_id, {long('lead_id')} AS p_lead, {long('commercial_id')} AS p_rep,
         {date_('date_signature')} AS p_signed, {premium('prime_annuelle')} AS p_premium
  FROM contrats
),
kok AS (
  SELECT * FROM kp WHERE NOT ({bad('contrat_id', 'p_id')} OR {bad('lead_id', 'p_lead')}
    OR {bad('commercial_id', 'p_rep')} OR {bad('date_signature', 'p_signed')}
    OR {bad('prime_annuelle', 'p_premium')})
),
stg_contracts AS (
  SELECT kok.p_id AS contrat_id, l.lead_id, r.commercial_id, kok.p_signed AS date_signature, kok.produit,
         kok.p_premium AS prime_annuelle, kok.statut
  FROM kok JOIN first_calls f ON kok.p_lead = f.lead_id
  LEFT JOIN (SELECT lead_id FROM stg_leads) l ON kok.p_lead = l.lead_id
  LEFT JOIN (SELECT commercial_id FROM stg_reps) r ON kok.p_rep = r.commercial_id
  WHERE kok.p_signed >= CAST(f.first_call AS DATE)
)"""

"""Marts: rep scorecard, sales cycle, lead funnel and per-lead call statistics.

All inputs are staged tables (see :mod:`crmfunnel.operators.staging`).
Facts are aggregated to their grain *before* they are joined to the entity,
so each join is many-to-one on a small side, and rows whose grouping key is
NULL are dropped before the shuffle wherever they can never join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crmfunnel.functions import sql_text as _sql
from crmfunnel.functions.rates import half_up_ratio, pct
from crmfunnel.schemas import ACTIVE, CANCELLED, CONNECTED, MONEY_SUM, UNSUCCESSFUL_STATUSES

REP_PERFORMANCE_COLUMNS = (
    "commercial_id",
    "nom",
    "email",
    "total_appels",
    "appels_connectes",
    "taux_joignabilite_pct",
    "leads_distincts_contactes",
    "nombre_contrats",
    "taux_conversion_pct",
    "ca_total",
    "ca_actif",
    "prime_moyenne",
    "duree_totale_secondes",
    "duree_moy_connectes_secondes",
)


def is_connected() -> Column:
    """Exact status test: 'Connected' and 'connected ' do not count."""
    return F.col("statut") == F.lit(CONNECTED)


def lead_call_stats(calls: DataFrame) -> DataFrame:
    """One row per non-NULL lead id of the staged calls.

    Out: ``lead_id``, ``first_call``, ``first_connected_call`` (NULL if never
    connected), ``last_call``, ``span_seconds`` (last minus first, whole
    seconds), ``total_calls``, ``connected_calls`` and ``unsuccessful_calls``
    (no answer, voicemail or answering machine; busy and wrong numbers are
    not counted).  Unused columns cost nothing: Catalyst prunes the
    aggregates a caller does not select.
    """
    per_lead = (
        calls.filter(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(
            F.min("date_appel").alias("first_call"),
            F.min(F.when(is_connected(), F.col("date_appel"))).alias("first_connected_call"),
            F.max("date_appel").alias("last_call"),
            F.count(F.lit(1)).alias("total_calls"),
            F.count_if(is_connected()).alias("connected_calls"),
            F.count_if(F.col("statut").isin(*UNSUCCESSFUL_STATUSES)).alias("unsuccessful_calls"),
        )
    )
    return per_lead.select(
        "lead_id",
        "first_call",
        "first_connected_call",
        "last_call",
        F.timestamp_diff("SECOND", F.col("first_call"), F.col("last_call")).alias("span_seconds"),
        "total_calls",
        "connected_calls",
        "unsuccessful_calls",
    )


def call_aggregates(calls: DataFrame) -> DataFrame:
    """Per rep id with staged calls: volume, connected calls, distinct leads and talk time."""
    return (
        calls.filter(F.col("commercial_id").isNotNull())
        .groupBy("commercial_id")
        .agg(
            F.count(F.lit(1)).alias("total_appels"),
            F.count_if(is_connected()).alias("appels_connectes"),
            F.count_distinct("lead_id").alias("leads_distincts_contactes"),
            F.sum("duree_secondes").alias("duree_totale_secondes"),
            F.sum(F.when(is_connected(), F.col("duree_secondes"))).alias("duree_connectes_sum"),
            F.count(F.when(is_connected(), F.col("duree_secondes"))).alias("duree_connectes_n"),
        )
    )


def contract_aggregates(contracts: DataFrame) -> DataFrame:
    """Per rep id: active contracts with a known lead, and their premium sum and count."""
    return (
        contracts.filter(
            (F.col("statut") == F.lit(ACTIVE)) & F.col("lead_id").isNotNull() & F.col("commercial_id").isNotNull()
        )
        .groupBy("commercial_id")
        .agg(
            F.count(F.lit(1)).alias("nombre_contrats"),
            F.sum("prime_annuelle").alias("ca_sum"),
            F.count("prime_annuelle").alias("ca_n"),
        )
    )


def rep_aggregates(calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per rep id: the additive pieces of the scorecard, one row per rep with calls or counted contracts."""
    return call_aggregates(calls).join(contract_aggregates(contracts), "commercial_id", "full")


def scorecard(reps: DataFrame, aggregates: DataFrame) -> DataFrame:
    """The scorecard columns for every staged rep row, from :func:`rep_aggregates`.

    Reps without activity get zeros.  ``taux_conversion_pct`` is contracts
    over distinct contacted leads: 0 without leads, NULL with leads but no
    contract.  ``ca_total`` and ``ca_actif`` are both the active premium sum.
    """
    joined = reps.join(aggregates, "commercial_id", "left")
    total = F.coalesce(F.col("total_appels"), F.lit(0))
    connected = F.coalesce(F.col("appels_connectes"), F.lit(0))
    leads = F.coalesce(F.col("leads_distincts_contactes"), F.lit(0))
    ca = F.coalesce(F.col("ca_sum"), F.lit(0)).cast(MONEY_SUM)
    conversion = F.when(leads == 0, F.lit(0).cast("decimal(10,2)")).otherwise(
        F.when(F.col("nombre_contrats") > 0, pct(F.col("nombre_contrats"), leads))
    )
    return joined.select(
        "commercial_id",
        "nom",
        "email",
        total.alias("total_appels"),
        connected.alias("appels_connectes"),
        pct(connected, total).alias("taux_joignabilite_pct"),
        leads.alias("leads_distincts_contactes"),
        F.coalesce(F.col("nombre_contrats"), F.lit(0)).alias("nombre_contrats"),
        conversion.alias("taux_conversion_pct"),
        ca.alias("ca_total"),
        ca.alias("ca_actif"),
        F.coalesce(F.col("ca_sum").cast("double") / F.col("ca_n"), F.lit(0.0)).alias("prime_moyenne"),
        F.coalesce(F.col("duree_totale_secondes"), F.lit(0)).cast("bigint").alias("duree_totale_secondes"),
        F.coalesce(F.col("duree_connectes_sum").cast("double") / F.col("duree_connectes_n"), F.lit(0.0)).alias(
            "duree_moy_connectes_secondes"
        ),
    )


def rep_performance(reps: DataFrame, calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Scorecard, one row per staged rep row (idle reps included, repeated reps repeated).

    Facts are aggregated per rep before the roster join
    (:func:`rep_aggregates`), then shaped by :func:`scorecard`.
    """
    return scorecard(reps, rep_aggregates(calls, contracts))


def rep_performance_order(df: DataFrame) -> DataFrame:
    """Presentation order of the scorecard: most contracts, then best conversion, NULL first."""
    return df.orderBy(F.desc_nulls_first("nombre_contrats"), F.desc_nulls_first("taux_conversion_pct"))


def sales_cycle(contracts: DataFrame, calls: DataFrame, leads: DataFrame) -> DataFrame:
    """Call effort and time to sign, per non-cancelled staged contract of a called lead.

    One row per contract whose status is not 'annule' (NULL status excluded)
    and whose lead has staged calls, for each staged lead row of that lead.
    ``nombre_appels_avant_signature`` counts *all* the lead's calls, later
    ones included, and ``delai_moyen_entre_appels`` is the first-call-to-
    signature delay divided by (calls - 1), not a mean of the actual gaps:
    that is how the sales team defines both figures.
    """
    stats = lead_call_stats(calls).select(
        "lead_id", "total_calls", "first_call", "first_connected_call"
    )
    open_contracts = contracts.filter(F.col("statut") != F.lit(CANCELLED)).select(
        "lead_id", "contrat_id", "produit", "date_signature"
    )
    lead_rows = leads.select("lead_id", "prenom", "nom")
    joined = open_contracts.join(stats, "lead_id", "inner").join(lead_rows, "lead_id", "inner")
    delay = F.date_diff(F.col("date_signature"), F.to_date("first_call"))
    return joined.select(
        "lead_id",
        "contrat_id",
        "prenom",
        "nom",
        "produit",
        F.col("total_calls").alias("nombre_appels_avant_signature"),
        F.col("first_call").alias("date_premier_appel"),
        F.col("first_connected_call").alias("date_premier_appel_connecte"),
        "date_signature",
        delay.alias("delai_premier_appel_signature"),
        F.when(F.col("total_calls") > 1, half_up_ratio(delay, F.col("total_calls") - 1)).alias(
            "delai_moyen_entre_appels"
        ),
    )


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def lead_funnel(leads: DataFrame, calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Five 0/1 stage flags per staged lead row: created, contacted, reached, multiple contacts, converted.

    A lead row is repeated once per active contract of its lead (one row when
    it has none); ``commercial_contrat_id`` is that contract's rep.  A lead
    can be converted without being reached.  ``multiple_contacts`` needs two
    *connected* calls.
    """
    stats = lead_call_stats(calls).select("lead_id", "total_calls", "connected_calls")
    active = contracts.filter(
        (F.col("statut") == F.lit(ACTIVE)) & F.col("lead_id").isNotNull()
    ).select("lead_id", F.col("commercial_id").alias("commercial_contrat_id"), F.lit(1).alias("_active"))
    joined = leads.join(stats, "lead_id", "left").join(active, "lead_id", "left")
    connected = F.coalesce(F.col("connected_calls"), F.lit(0))
    return joined.select(
        "lead_id",
        "date_creation",
        "source",
        "commercial_assigne_id",
        "commercial_contrat_id",
        F.lit(1).alias("created"),
        _flag(F.col("total_calls").isNotNull()).alias("contacted"),
        _flag(connected >= 1).alias("reached"),
        _flag(connected >= 2).alias("multiple_contacts"),
        _flag(F.col("_active").isNotNull()).alias("converted"),
    )


# Reference SQL (DuckDB, over the raw tables) restating what each mart returns.
LEAD_CALL_STATS_SQL = f"""WITH {_sql.staged_ctes()}
SELECT lead_id, min(date_appel) AS first_call,
       min(CASE WHEN statut = 'connected' THEN date_appel END) AS first_connected_call,
       max(date_appel) AS last_call,
       CAST(epoch(max(date_appel)) - epoch(min(date_appel)) AS BIGINT) AS span_seconds,
       count(*) AS total_calls, count(*) FILTER (statut = 'connected') AS connected_calls,
       count(*) FILTER (statut IN ('no_answer', 'messagerie', 'repondeur')) AS unsuccessful_calls
FROM stg_calls WHERE lead_id IS NOT NULL GROUP BY lead_id"""

REP_PERFORMANCE_SQL = f"""WITH {_sql.staged_ctes()},
cs AS (
  SELECT commercial_id, count(*) AS n, count(*) FILTER (statut = 'connected') AS c,
         count(DISTINCT lead_id) AS leads, sum(duree_secondes) AS dur,
         avg(CASE WHEN statut = 'connected' THEN duree_secondes END) AS dur_c
  FROM stg_calls WHERE commercial_id IS NOT NULL GROUP BY 1
),
ks AS (
  SELECT commercial_id, count(*) AS k, sum(prime_annuelle) AS ca, avg(prime_annuelle::DOUBLE) AS mean_ca
  FROM stg_contracts WHERE statut = 'actif' AND lead_id IS NOT NULL AND commercial_id IS NOT NULL GROUP BY 1
)
SELECT r.commercial_id, r.nom, r.email, coalesce(cs.n, 0) AS total_appels, coalesce(cs.c, 0) AS appels_connectes,
  {_sql.pct('coalesce(cs.c, 0)', 'coalesce(cs.n, 0)')} AS taux_joignabilite_pct,
  coalesce(cs.leads, 0) AS leads_distincts_contactes, coalesce(ks.k, 0) AS nombre_contrats,
  CASE WHEN coalesce(cs.leads, 0) = 0 THEN 0 WHEN ks.k IS NULL THEN NULL
       ELSE {_sql.pct('ks.k', 'cs.leads')} END AS taux_conversion_pct,
  coalesce(ks.ca, 0) AS ca_total, coalesce(ks.ca, 0) AS ca_actif, coalesce(ks.mean_ca, 0) AS prime_moyenne,
  coalesce(cs.dur, 0)::BIGINT AS duree_totale_secondes, coalesce(cs.dur_c, 0) AS duree_moy_connectes_secondes
FROM stg_reps r LEFT JOIN cs ON r.commercial_id = cs.commercial_id LEFT JOIN ks ON r.commercial_id = ks.commercial_id"""

SALES_CYCLE_SQL = f"""WITH {_sql.staged_ctes()},
st AS (
  SELECT lead_id, count(*) AS n, min(date_appel) AS first_call,
         min(CASE WHEN statut = 'connected' THEN date_appel END) AS first_connected
  FROM stg_calls WHERE lead_id IS NOT NULL GROUP BY 1
)
SELECT k.lead_id, k.contrat_id, l.prenom, l.nom, k.produit, st.n AS nombre_appels_avant_signature,
  st.first_call AS date_premier_appel, st.first_connected AS date_premier_appel_connecte, k.date_signature,
  (k.date_signature - CAST(st.first_call AS DATE))::INTEGER AS delai_premier_appel_signature,
  CASE WHEN st.n > 1 THEN round(CAST(k.date_signature - CAST(st.first_call AS DATE) AS DECIMAL(20,0))
       / CAST(st.n - 1 AS DECIMAL(20,0)), 2) END AS delai_moyen_entre_appels
FROM stg_contracts k JOIN st ON k.lead_id = st.lead_id JOIN stg_leads l ON k.lead_id = l.lead_id
WHERE k.statut <> 'annule'"""

LEAD_FUNNEL_SQL = f"""WITH {_sql.staged_ctes()},
st AS (
  SELECT lead_id, count(*) AS n, count(*) FILTER (statut = 'connected') AS c FROM stg_calls
  WHERE lead_id IS NOT NULL GROUP BY 1
),
act AS (SELECT lead_id, commercial_id FROM stg_contracts WHERE statut = 'actif' AND lead_id IS NOT NULL)
SELECT l.lead_id, l.date_creation, l.source, l.commercial_assigne_id, a.commercial_id AS commercial_contrat_id,
  1 AS created, CASE WHEN st.n IS NOT NULL THEN 1 ELSE 0 END AS contacted,
  CASE WHEN coalesce(st.c, 0) >= 1 THEN 1 ELSE 0 END AS reached,
  CASE WHEN coalesce(st.c, 0) >= 2 THEN 1 ELSE 0 END AS multiple_contacts,
  CASE WHEN a.lead_id IS NOT NULL THEN 1 ELSE 0 END AS converted
FROM stg_leads l LEFT JOIN st ON l.lead_id = st.lead_id LEFT JOIN act a ON l.lead_id = a.lead_id"""

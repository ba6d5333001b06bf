"""Funnel, activity, revenue and sequencing analyses over the staged tables.

Every function aggregates facts to their grain before joining them, keeps
exact status comparison ('Connected' is not 'connected') and treats NULL
group keys as their own group unless stated otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmfunnel.functions import sql_text as _sql
from crmfunnel.functions.rates import pct
from crmfunnel.operators.marts import is_connected, lead_call_stats
from crmfunnel.operators.sequences import lag_in_order
from crmfunnel.schemas import ACTIVE


def lead_outcomes(calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per lead id with calls or an active contract: ``contacted``, ``reached``, ``converted`` (0/1)
    and ``connected_calls``.  One row per lead id, so it can be joined many-to-one."""
    stats = lead_call_stats(calls).select(
        "lead_id", F.lit(1).alias("contacted"), "connected_calls"
    )
    active = (
        contracts.filter((F.col("statut") == F.lit(ACTIVE)) & F.col("lead_id").isNotNull())
        .select("lead_id")
        .distinct()
        .withColumn("converted", F.lit(1))
    )
    both = stats.join(active, "lead_id", "full")
    connected = F.coalesce(F.col("connected_calls"), F.lit(0))
    return both.select(
        "lead_id",
        F.coalesce(F.col("contacted"), F.lit(0)).alias("contacted"),
        F.when(connected >= 1, 1).otherwise(0).alias("reached"),
        F.coalesce(F.col("converted"), F.lit(0)).alias("converted"),
        connected.alias("connected_calls"),
    )


def funnel_counts(lead_groups: DataFrame, group: list[str], calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Funnel counts per group of ``lead_groups`` (group columns plus ``lead_id``).

    ``leads`` counts distinct lead ids per group; ``contacted``, ``reached``
    and ``converted`` count those with a staged call, a connected call and an
    active contract; ``conversion_pct`` = 100 x converted / leads.
    """
    pairs = lead_groups.select(*group, "lead_id").distinct()
    joined = pairs.join(lead_outcomes(calls, contracts), "lead_id", "left")
    counts = joined.groupBy(*group).agg(
        F.count(F.lit(1)).alias("leads"),
        F.count_if(F.col("contacted") == 1).alias("contacted"),
        F.count_if(F.col("reached") == 1).alias("reached"),
        F.count_if(F.col("converted") == 1).alias("converted"),
    )
    return counts.withColumn("conversion_pct", pct(F.col("converted"), F.col("leads")))


def funnel_by_source(leads: DataFrame, calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Funnel per acquisition source, exactly as stored (NULL and '' are their own groups)."""
    return funnel_counts(leads, ["source"], calls, contracts)


def funnel_by_creation_week(leads: DataFrame, calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Weekly cohorts: funnel of the leads created in each week starting on Monday."""
    weeks = leads.select(F.trunc(F.to_date("date_creation"), "week").alias("week_start"), "lead_id")
    return funnel_counts(weeks, ["week_start"], calls, contracts)


def funnel_by_assigned_rep(leads: DataFrame, calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Funnel of the leads assigned to each rep (NULL is its own group), whoever called or signed."""
    return funnel_counts(leads, ["commercial_assigne_id"], calls, contracts)


def conversion_by_connected_calls(leads: DataFrame, calls: DataFrame, contracts: DataFrame) -> DataFrame:
    """Conversion rate of leads by their number of connected calls (0 included)."""
    ids = leads.select("lead_id").distinct()
    per_lead = ids.join(lead_outcomes(calls, contracts), "lead_id", "left").select(
        F.coalesce(F.col("connected_calls"), F.lit(0)).cast("bigint").alias("connected_calls"),
        F.coalesce(F.col("converted"), F.lit(0)).alias("converted"),
    )
    counts = per_lead.groupBy("connected_calls").agg(
        F.count(F.lit(1)).alias("leads"), F.sum("converted").cast("bigint").alias("converted")
    )
    return counts.withColumn("conversion_pct", pct(F.col("converted"), F.col("leads")))


def daily_rep_activity(calls: DataFrame) -> DataFrame:
    """Per rep and call day: calls, connected calls, talk seconds and distinct leads."""
    return (
        calls.filter(F.col("commercial_id").isNotNull() & F.col("date_appel").isNotNull())
        .groupBy("commercial_id", F.to_date("date_appel").alias("call_date"))
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_if(is_connected()).alias("connected_calls"),
            F.coalesce(F.sum("duree_secondes"), F.lit(0)).cast("bigint").alias("talk_seconds"),
            F.count_distinct("lead_id").alias("distinct_leads"),
        )
    )


def campaign_performance(calls: DataFrame) -> DataFrame:
    """Per campaign number (NULL its own group): calls, connected calls, distinct leads, connect rate."""
    counts = calls.groupBy("campagne_id").agg(
        F.count(F.lit(1)).alias("calls"),
        F.count_if(is_connected()).alias("connected_calls"),
        F.count_distinct("lead_id").alias("distinct_leads"),
    )
    return counts.withColumn("connect_pct", pct(F.col("connected_calls"), F.col("calls")))


def connect_rate_by_hour(calls: DataFrame) -> DataFrame:
    """Share of calls that connect, per hour of the day (0 to 23) with calls."""
    counts = (
        calls.filter(F.col("date_appel").isNotNull())
        .groupBy(F.hour("date_appel").alias("hour"))
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(is_connected()).alias("connected_calls"))
    )
    return counts.withColumn("connect_pct", pct(F.col("connected_calls"), F.col("calls")))


def premium_by_product(contracts: DataFrame) -> DataFrame:
    """Per product and contract status: contracts, premium total (0 if none) and mean (NULL if none)."""
    return contracts.groupBy("produit", "statut").agg(
        F.count(F.lit(1)).alias("contracts"),
        F.coalesce(F.sum("prime_annuelle"), F.lit(0)).cast("decimal(28,2)").alias("total_premium"),
        (F.sum("prime_annuelle").cast("double") / F.count("prime_annuelle")).alias("mean_premium"),
    )


def monthly_revenue(contracts: DataFrame) -> DataFrame:
    """Active contracts and premium signed per month (first day) and product."""
    return (
        contracts.filter((F.col("statut") == F.lit(ACTIVE)) & F.col("date_signature").isNotNull())
        .groupBy(F.trunc("date_signature", "month").alias("month"), "produit")
        .agg(
            F.count(F.lit(1)).alias("contracts"),
            F.coalesce(F.sum("prime_annuelle"), F.lit(0)).cast("decimal(28,2)").alias("premium"),
        )
    )


def time_to_first_call(leads: DataFrame, calls: DataFrame) -> DataFrame:
    """Speed to lead: minutes from a lead's creation to its first call, truncated toward zero.

    One row per staged lead id with staged calls; negative when the call
    precedes the creation, NULL when either time is unknown.
    """
    created = leads.groupBy("lead_id").agg(F.min("date_creation").alias("created"))
    firsts = (
        calls.filter(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.min("date_appel").alias("first_call"))
    )
    return firsts.join(created, "lead_id", "inner").select(
        "lead_id",
        "created",
        "first_call",
        F.timestamp_diff("MINUTE", F.col("created"), F.col("first_call")).alias("minutes_to_first_call"),
    )


def top_reps_by_premium(contracts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` reps with the most active annual premium, ranked 1..k (ties: lower rep id first).

    Only active contracts with a known lead and rep count.  The top-k is
    taken per partition and merged, never by sorting the whole table.
    """
    totals = (
        contracts.filter(
            (F.col("statut") == F.lit(ACTIVE)) & F.col("lead_id").isNotNull() & F.col("commercial_id").isNotNull()
        )
        .groupBy("commercial_id")
        .agg(
            F.coalesce(F.sum("prime_annuelle"), F.lit(0)).cast("decimal(28,2)").alias("ca_actif"),
            F.count(F.lit(1)).alias("nombre_contrats"),
        )
    )
    order = [F.desc("ca_actif"), F.asc("commercial_id")]
    top = totals.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "commercial_id", "ca_actif", "nombre_contrats"
    )


def rep_lead_coverage(reps: DataFrame, leads: DataFrame, calls: DataFrame) -> DataFrame:
    """Per distinct staged rep id: assigned leads, those called by anyone, those the rep called."""
    assigned = leads.filter(F.col("commercial_assigne_id").isNotNull()).select(
        F.col("commercial_assigne_id").alias("commercial_id"), "lead_id"
    ).distinct()
    called = calls.filter(F.col("lead_id").isNotNull()).select("lead_id").distinct().withColumn("_called", F.lit(1))
    by_rep = (
        calls.filter(F.col("lead_id").isNotNull() & F.col("commercial_id").isNotNull())
        .select("lead_id", "commercial_id")
        .distinct()
        .withColumn("_by_rep", F.lit(1))
    )
    per_pair = assigned.join(called, "lead_id", "left").join(by_rep, ["lead_id", "commercial_id"], "left")
    counts = per_pair.groupBy("commercial_id").agg(
        F.count(F.lit(1)).alias("assigned_leads"),
        F.count("_called").alias("assigned_called"),
        F.count("_by_rep").alias("assigned_called_by_rep"),
    )
    out = reps.select("commercial_id").distinct().join(counts, "commercial_id", "left")
    assigned_n = F.coalesce(F.col("assigned_leads"), F.lit(0))
    called_n = F.coalesce(F.col("assigned_called"), F.lit(0))
    return out.select(
        "commercial_id",
        assigned_n.alias("assigned_leads"),
        called_n.alias("assigned_called"),
        F.coalesce(F.col("assigned_called_by_rep"), F.lit(0)).alias("assigned_called_by_rep"),
        pct(called_n, assigned_n).alias("coverage_pct"),
    )


def assigned_rep_mismatches(contracts: DataFrame, leads: DataFrame) -> DataFrame:
    """Staged contracts signed by a known rep other than the lead's known assigned rep."""
    lead_reps = leads.filter(F.col("commercial_assigne_id").isNotNull()).select("lead_id", "commercial_assigne_id")
    return (
        contracts.filter(F.col("lead_id").isNotNull() & F.col("commercial_id").isNotNull())
        .join(lead_reps, "lead_id", "inner")
        .filter(F.col("commercial_id") != F.col("commercial_assigne_id"))
        .select("contrat_id", "lead_id", "commercial_assigne_id", "commercial_id")
    )


def _nulls_last_key(*cols: str) -> Column:
    return F.struct(*[x for c in cols for x in (F.col(c).isNull(), F.col(c))])


def lead_call_history(calls: DataFrame) -> DataFrame:
    """Every staged call of each lead as an ordered list, for a lead detail view.

    Ordered by time, then call id, status, rep and duration, NULL last.
    """
    fields = ["appel_id", "date_appel", "statut", "commercial_id", "duree_secondes"]
    entry = F.struct(
        _nulls_last_key("date_appel", "appel_id", "statut", "commercial_id", "duree_secondes").alias("k"),
        F.struct(*fields).alias("call"),
    )
    return (
        calls.filter(F.col("lead_id").isNotNull())
        .groupBy("lead_id")
        .agg(F.array_sort(F.collect_list(entry)).alias("_calls"))
        .select("lead_id", F.transform("_calls", lambda e: e["call"]).alias("calls"))
    )


def daily_rep_rank(calls: DataFrame) -> DataFrame:
    """Daily leaderboard: reps ranked by connected calls, ties sharing a rank, no gaps.

    The rank of a rep on a day is 1 + the number of distinct higher
    connected-call counts that day.  It is computed on the few distinct
    counts of each day and joined back, so no task ever holds all the reps
    of a day.
    """
    daily = (
        calls.filter(F.col("commercial_id").isNotNull() & F.col("date_appel").isNotNull())
        .groupBy(F.to_date("date_appel").alias("call_date"), "commercial_id")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(is_connected()).alias("connected_calls"))
    )
    levels = daily.select("call_date", "connected_calls").distinct()
    ranked = levels.withColumn(
        "day_rank",
        F.dense_rank().over(Window.partitionBy("call_date").orderBy(F.desc("connected_calls"))).cast("int"),
    )
    return daily.join(ranked, ["call_date", "connected_calls"], "inner").select(
        "call_date", "commercial_id", "calls", "connected_calls", "day_rank"
    )


def longest_call_gap(calls: DataFrame) -> DataFrame:
    """Per lead with two or more timed calls: the longest silence between successive calls.

    ``gap_end`` is the later call of that gap, the earliest on ties.  Leads
    are split by call day (:func:`lag_in_order`), so a lead with a huge call
    history never lands in one task.
    """
    timed = calls.filter(F.col("lead_id").isNotNull() & F.col("date_appel").isNotNull()).select(
        "lead_id", "date_appel"
    )
    ordered = lag_in_order(
        timed, group=["lead_id"], order=["date_appel"], bucket=F.to_date("date_appel"), values=["date_appel"], prefix="_prev_"
    )
    gap = F.timestamp_diff("SECOND", F.col("_prev_date_appel"), F.col("date_appel"))
    best = F.min(F.when(gap.isNotNull(), F.struct((-gap).alias("neg_gap"), F.col("date_appel").alias("t"))))
    per_lead = ordered.groupBy("lead_id").agg(F.count(F.lit(1)).alias("n_calls"), best.alias("_best"))
    return per_lead.filter(F.col("n_calls") >= 2).select(
        "lead_id", "n_calls", (-F.col("_best.neg_gap")).alias("max_gap_seconds"), F.col("_best.t").alias("gap_end")
    )


# Reference SQL (DuckDB, over the raw tables) restating what each analysis returns.
_OUTCOMES = """
outcomes AS (
  SELECT coalesce(c.lead_id, k.lead_id) AS lead_id, CASE WHEN c.lead_id IS NOT NULL THEN 1 ELSE 0 END AS contacted,
         CASE WHEN coalesce(c.conn, 0) >= 1 THEN 1 ELSE 0 END AS reached,
         CASE WHEN k.lead_id IS NOT NULL THEN 1 ELSE 0 END AS converted, coalesce(c.conn, 0) AS conn
  FROM (SELECT lead_id, count(*) FILTER (statut = 'connected') AS conn FROM stg_calls
        WHERE lead_id IS NOT NULL GROUP BY 1) c
  FULL JOIN (SELECT DISTINCT lead_id FROM stg_contracts WHERE statut = 'actif' AND lead_id IS NOT NULL) k
    ON c.lead_id = k.lead_id
)"""


def _funnel_sql(group_expr: str, group_name: str) -> str:
    return f"""WITH {_sql.staged_ctes()}, {_OUTCOMES},
pairs AS (SELECT DISTINCT {group_expr} AS {group_name}, lead_id FROM stg_leads)
SELECT p.{group_name}, count(*) AS leads, count(*) FILTER (o.contacted = 1) AS contacted,
       count(*) FILTER (o.reached = 1) AS reached, count(*) FILTER (o.converted = 1) AS converted,
       {_sql.pct("count(*) FILTER (o.converted = 1)", "count(*)")} AS conversion_pct
FROM pairs p LEFT JOIN outcomes o ON p.lead_id = o.lead_id GROUP BY p.{group_name}"""


FUNNEL_BY_SOURCE_SQL = _funnel_sql("source", "source")
FUNNEL_BY_CREATION_WEEK_SQL = _funnel_sql("CAST(date_trunc('week', date_creation) AS DATE)", "week_start")
FUNNEL_BY_ASSIGNED_REP_SQL = _funnel_sql("commercial_assigne_id", "commercial_assigne_id")

CONVERSION_BY_CONNECTED_CALLS_SQL = f"""WITH {_sql.staged_ctes()}, {_OUTCOMES},
per_lead AS (
  SELECT coalesce(o.conn, 0) AS k, coalesce(o.converted, 0) AS converted
  FROM (SELECT DISTINCT lead_id FROM stg_leads) l LEFT JOIN outcomes o ON l.lead_id = o.lead_id
)
SELECT k AS connected_calls, count(*) AS leads, sum(converted)::BIGINT AS converted,
       {_sql.pct("sum(converted)", "count(*)")} AS conversion_pct
FROM per_lead GROUP BY k"""

DAILY_REP_ACTIVITY_SQL = f"""WITH {_sql.staged_ctes()}
SELECT commercial_id, CAST(date_appel AS DATE) AS call_date, count(*) AS calls,
       count(*) FILTER (statut = 'connected') AS connected_calls, coalesce(sum(duree_secondes), 0)::BIGINT AS talk_seconds,
       count(DISTINCT lead_id) AS distinct_leads
FROM stg_calls WHERE commercial_id IS NOT NULL AND date_appel IS NOT NULL GROUP BY 1, 2"""

CAMPAIGN_PERFORMANCE_SQL = f"""WITH {_sql.staged_ctes()}
SELECT campagne_id, count(*) AS calls, count(*) FILTER (statut = 'connected') AS connected_calls,
       count(DISTINCT lead_id) AS distinct_leads,
       {_sql.pct("count(*) FILTER (statut = 'connected')", "count(*)")} AS connect_pct
FROM stg_calls GROUP BY campagne_id"""

CONNECT_RATE_BY_HOUR_SQL = f"""WITH {_sql.staged_ctes()}
SELECT hour(date_appel) AS hour, count(*) AS calls, count(*) FILTER (statut = 'connected') AS connected_calls,
       {_sql.pct("count(*) FILTER (statut = 'connected')", "count(*)")} AS connect_pct
FROM stg_calls WHERE date_appel IS NOT NULL GROUP BY 1"""

PREMIUM_BY_PRODUCT_SQL = f"""WITH {_sql.staged_ctes()}
SELECT produit, statut, count(*) AS contracts, coalesce(sum(prime_annuelle), 0) AS total_premium,
       avg(prime_annuelle::DOUBLE) AS mean_premium
FROM stg_contracts GROUP BY produit, statut"""

MONTHLY_REVENUE_SQL = f"""WITH {_sql.staged_ctes()}
SELECT CAST(date_trunc('month', date_signature) AS DATE) AS month, produit, count(*) AS contracts,
       coalesce(sum(prime_annuelle), 0) AS premium
FROM stg_contracts WHERE statut = 'actif' AND date_signature IS NOT NULL GROUP BY 1, 2"""

TIME_TO_FIRST_CALL_SQL = f"""WITH {_sql.staged_ctes()},
c AS (SELECT lead_id, min(date_creation) AS created FROM stg_leads GROUP BY 1),
f AS (SELECT lead_id, min(date_appel) AS first_call FROM stg_calls WHERE lead_id IS NOT NULL GROUP BY 1)
SELECT f.lead_id, c.created, f.first_call,
       CAST(trunc((epoch(f.first_call) - epoch(c.created)) / 60) AS BIGINT) AS minutes_to_first_call
FROM f JOIN c ON f.lead_id = c.lead_id"""

TOP_REPS_BY_PREMIUM_SQL = f"""WITH {_sql.staged_ctes()},
t AS (
  SELECT commercial_id, coalesce(sum(prime_annuelle), 0) AS ca_actif, count(*) AS nombre_contrats
  FROM stg_contracts WHERE statut = 'actif' AND lead_id IS NOT NULL AND commercial_id IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY ca_actif DESC, commercial_id) AS INTEGER) AS rank, commercial_id, ca_actif,
       nombre_contrats
FROM t QUALIFY rank <= 10"""

REP_LEAD_COVERAGE_SQL = f"""WITH {_sql.staged_ctes()},
a AS (SELECT DISTINCT commercial_assigne_id AS rep, lead_id FROM stg_leads WHERE commercial_assigne_id IS NOT NULL),
x AS (
  SELECT a.rep, count(*) AS assigned,
    count(*) FILTER (EXISTS (SELECT 1 FROM stg_calls c WHERE c.lead_id = a.lead_id)) AS called,
    count(*) FILTER (EXISTS (SELECT 1 FROM stg_calls c WHERE c.lead_id = a.lead_id AND c.commercial_id = a.rep))
      AS by_rep
  FROM a GROUP BY a.rep
)
SELECT r.commercial_id, coalesce(x.assigned, 0) AS assigned_leads, coalesce(x.called, 0) AS assigned_called,
       coalesce(x.by_rep, 0) AS assigned_called_by_rep,
       {_sql.pct("coalesce(x.called, 0)", "coalesce(x.assigned, 0)")} AS coverage_pct
FROM (SELECT DISTINCT commercial_id FROM stg_reps) r LEFT JOIN x ON r.commercial_id = x.rep"""

ASSIGNED_REP_MISMATCHES_SQL = f"""WITH {_sql.staged_ctes()}
SELECT k.contrat_id, k.lead_id, l.commercial_assigne_id, k.commercial_id
FROM stg_contracts k JOIN stg_leads l ON k.lead_id = l.lead_id
WHERE k.commercial_id IS NOT NULL AND l.commercial_assigne_id IS NOT NULL
  AND k.commercial_id <> l.commercial_assigne_id"""

DAILY_REP_RANK_SQL = f"""WITH {_sql.staged_ctes()},
d AS (
  SELECT CAST(date_appel AS DATE) AS call_date, commercial_id, count(*) AS calls,
         count(*) FILTER (statut = 'connected') AS connected_calls
  FROM stg_calls WHERE commercial_id IS NOT NULL AND date_appel IS NOT NULL GROUP BY 1, 2
)
SELECT call_date, commercial_id, calls, connected_calls,
       CAST(dense_rank() OVER (PARTITION BY call_date ORDER BY connected_calls DESC) AS INTEGER) AS day_rank
FROM d"""

LONGEST_CALL_GAP_SQL = f"""WITH {_sql.staged_ctes()},
g AS (
  SELECT lead_id, date_appel,
         epoch(date_appel) - epoch(lag(date_appel) OVER (PARTITION BY lead_id ORDER BY date_appel)) AS gap
  FROM stg_calls WHERE lead_id IS NOT NULL AND date_appel IS NOT NULL
),
m AS (SELECT lead_id, count(*) AS n_calls, max(gap) AS max_gap FROM g GROUP BY 1 HAVING count(*) >= 2)
SELECT m.lead_id, m.n_calls, CAST(m.max_gap AS BIGINT) AS max_gap_seconds,
       (SELECT min(g.date_appel) FROM g WHERE g.lead_id = m.lead_id AND g.gap = m.max_gap) AS gap_end
FROM m"""

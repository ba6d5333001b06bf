"""One job per named query: ``job(spark, source_dir) -> DataFrame``.

``source_dir`` holds the four raw tables as ``<name>.parquet``.  Jobs that
own a stored table (staging models, marts) also replace it in the table
store under the session's warehouse directory and return what was stored;
the others only build their DataFrame and leave the action to the caller.
"""

from __future__ import annotations

import secrets
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from crmfunnel.operators import analytics as AN
from crmfunnel.operators import approx as X
from crmfunnel.operators import audits as A
from crmfunnel.operators import call_patterns as CP
from crmfunnel.operators import call_windows as CW
from crmfunnel.operators import called_leads as CL
from crmfunnel.operators import checks as C
from crmfunnel.operators import erasure as E
from crmfunnel.operators import identity as ID
from crmfunnel.operators import models as ML
from crmfunnel.operators import load_changes as LC
from crmfunnel.operators import marts as M
from crmfunnel.operators import outcomes as O
from crmfunnel.operators import pseudonyms as P
from crmfunnel.operators import reconciliation as RC
from crmfunnel.operators import repairs as RP
from crmfunnel.operators import staging as S
from crmfunnel.operators.staging import Staged, StagedTables, stage_all
from crmfunnel.plans import refresh as R
from crmfunnel.sources.raw import RawTables, read_raw_table, read_raw_tables
from crmfunnel.sources.store import TableStore


def _raw(spark: SparkSession, source_dir: str) -> RawTables:
    return read_raw_tables(spark, source_dir)


def _staged(spark: SparkSession, source_dir: str) -> StagedTables:
    raw = _raw(spark, source_dir)
    return stage_all(raw.commerciaux, raw.leads, raw.appels, raw.contrats)


def _store_model(spark: SparkSession, staged: Staged, model: str) -> DataFrame:
    store = TableStore(spark)
    store.write(staged.quarantine, "staging", f"{model}_quarantine")
    return store.write(staged.rows, "staging", model)


# ---------------------------------------------------------------- staging


def stage_reps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged rep roster, stored as staging.commerciaux (quarantine beside it)."""
    return _store_model(spark, _staged(spark, source_dir).reps, "commerciaux")


def stage_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged leads, stored as staging.leads and published as the view ``staging_leads``."""
    staged = _staged(spark, source_dir).leads
    stored = _store_model(spark, staged, "leads")
    TableStore(spark).publish_view(stored, "staging_leads")
    return stored


def stage_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged call log, stored as staging.appels."""
    return _store_model(spark, _staged(spark, source_dir).calls, "appels")


def stage_contracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged contracts, stored as staging.contrats."""
    return _store_model(spark, _staged(spark, source_dir).contracts, "contrats")


def contract_staging_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return S.contract_staging_rejects(raw.contrats, raw.appels)


def staging_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every raw row in staging, one row per raw table."""
    raw, store = _raw(spark, source_dir), TableStore(spark)
    reps, leads = S.stage_reps(raw.commerciaux), S.stage_leads(raw.leads, S.stage_reps(raw.commerciaux).rows)
    # Calls and contracts only look up ids, so these are what is worth computing once.
    rep_ids, lead_ids = store.materialize(reps.rows.select("commercial_id")), store.materialize(leads.rows.select("lead_id"))
    calls = S.stage_calls(raw.appels, lead_ids, rep_ids)
    contracts = S.stage_contracts(raw.contrats, raw.appels, lead_ids, rep_ids)
    known = StagedTables(Staged(rep_ids, reps.quarantine), Staged(lead_ids, leads.quarantine), calls, contracts)
    return RC.staging_reconciliation(raw, known)


def pseudonymise_exports(spark: SparkSession, source_dir: str, secret: bytes | None = None) -> DataFrame:
    """Store all four raw tables with pseudonyms as pseudonymised.<name>; returns the leads.

    Without a secret a new random one is used and forgotten, so that nobody
    can link the pseudonyms to people or to another run.
    """
    masked = P.pseudonymise(_raw(spark, source_dir), secret or secrets.token_bytes(32))
    store = TableStore(spark)
    return {name: store.write(df, "pseudonymised", name) for name, df in masked.as_dict().items()}["leads"]


def erase_lead_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store new versions of all tables that name a lead, as erased.<name>, without the leads in demandes_effacement.

    All five are complete before the first is published.  The exports and
    older versions still hold the data until storage retention removes them.
    Returns what was removed or unlinked per requested lead.
    """
    store = TableStore(spark)
    requested = store.write(E.requested_leads(read_raw_table(spark, source_dir, "demandes_effacement")), "erased", "requests")
    tables = {table: read_raw_table(spark, source_dir, table) for table in (*E.REMOVED, *E.UNLINKED)}
    saved = {table: store.save(E.without_leads(rows, table, requested), "erased", table) for table, rows in tables.items()}
    for table, location in saved.items():
        store.publish(location, "erased", table)
    return E.erasure_report(tables, requested)


def repair_quarantined_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all four tables with repaired cells, where another notation alone kept a row out.

    The repaired raw tables are stored as repaired.<name>, so that staging
    need not judge the cells again.  Replaces the staging tables and their
    quarantines; returns the repaired cells.
    """
    raw, store = _raw(spark, source_dir), TableStore(spark)
    mended = RawTables(**{name: store.write(df, "repaired", name) for name, df in RP.repaired_tables(raw).as_dict().items()})
    reps = _store_model(spark, S.stage_reps(mended.commerciaux), "commerciaux")
    leads = _store_model(spark, S.stage_leads(mended.leads, reps), "leads")
    _store_model(spark, S.stage_calls(mended.appels, leads, reps), "appels")
    _store_model(spark, S.stage_contracts(mended.contrats, mended.appels, leads, reps), "contrats")
    return RP.repaired_cells(raw)


# ---------------------------------------------------------------- marts


def rep_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rep scorecard, stored as marts.commercial_performance, in presentation order."""
    st = _staged(spark, source_dir)
    df = M.rep_performance(st.reps.rows, st.calls.rows, st.contracts.rows)
    stored = TableStore(spark).write(df, "marts", "commercial_performance")
    return M.rep_performance_order(stored)


def sales_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales cycle per contract, stored as marts.contrats_stat, ordered by lead."""
    st = _staged(spark, source_dir)
    df = M.sales_cycle(st.contracts.rows, st.calls.rows, st.leads.rows)
    return TableStore(spark).write(df, "marts", "contrats_stat").orderBy("lead_id")


def lead_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Funnel flags per lead row, stored as marts.funnel_analysis, ordered by lead."""
    st = _staged(spark, source_dir)
    df = M.lead_funnel(st.leads.rows, st.calls.rows, st.contracts.rows)
    return TableStore(spark).write(df, "marts", "funnel_analysis").orderBy("lead_id")


def lead_call_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return M.lead_call_stats(_staged(spark, source_dir).calls.rows)


# ---------------------------------------------------------------- raw audits


def duplicate_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.duplicate_leads(_raw(spark, source_dir).leads)


def orphan_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return A.orphan_calls_order(A.orphan_calls(raw.appels, raw.leads))


def signed_before_first_call(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return A.signed_before_first_call(raw.contrats, raw.appels)


def temporal_order_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return A.temporal_order_violations(raw.contrats, raw.appels)


def rep_email_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return A.rep_email_mismatches(raw.appels, raw.commerciaux)


def attribution_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return A.attribution_mismatches(raw.contrats, raw.appels, raw.leads)


def campaign_regressions(spark: SparkSession, source_dir: str) -> DataFrame:
    return A.campaign_regressions_order(A.campaign_regressions(_raw(spark, source_dir).appels))


def raw_rep_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return M.rep_performance_order(A.raw_rep_performance(raw.commerciaux, raw.appels, raw.contrats))


def raw_sales_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    return A.raw_sales_cycle_order(A.raw_sales_cycle(raw.contrats, raw.appels, raw.leads))


def audit_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the eight audits and store each as audits.<name>; one count row per audit."""
    return R.audit_refresh(spark, _raw(spark, source_dir), TableStore(spark))


def refresh_models(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the four staging tables and three marts; one count row per model."""
    return R.refresh_models(spark, _raw(spark, source_dir), TableStore(spark))


# ---------------------------------------------------------------- data-quality checks


def numeric_format_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.numeric_format_violations(_raw(spark, source_dir).as_dict())


def date_format_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.date_format_violations(_raw(spark, source_dir).as_dict())


def raw_not_null_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.raw_not_null_checks(_raw(spark, source_dir).as_dict())


def raw_unique_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.raw_unique_checks(_raw(spark, source_dir).as_dict())


def raw_relationship_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.raw_relationship_checks(_raw(spark, source_dir).as_dict())


def accepted_value_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.accepted_value_checks(_raw(spark, source_dir).as_dict())


def contact_format_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.contact_format_checks(_raw(spark, source_dir).leads)


def staged_range_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _staged(spark, source_dir)
    return C.staged_range_checks(st.calls.rows, st.contracts.rows)


def _materialized_at_once(store: TableStore, *tables: DataFrame) -> list[DataFrame]:
    """Tables that do not need each other, so that the last tasks of one leave no core idle."""
    with ThreadPoolExecutor(len(tables)) as pool:
        return list(pool.map(store.materialize, tables))


def _materialized_staging(spark: SparkSession, raw: RawTables) -> dict[str, DataFrame]:
    """The four staged tables, each written once under the checkpoint folder, in dependency order.

    The check suites and the models read every staged table several times,
    from concurrent stages.  Writing each table eagerly computes staging
    exactly once (a cache would be filled by whichever stage gets there
    first, after the others had already started computing it too), and
    later tables are staged from the stored earlier ones.  Calls and contracts
    do not need each other and are staged at once.
    """
    store = TableStore(spark)
    reps = store.materialize(S.stage_reps(raw.commerciaux).rows)
    leads = store.materialize(S.stage_leads(raw.leads, reps).rows)
    calls, contracts = _materialized_at_once(
        store, S.stage_calls(raw.appels, leads, reps).rows, S.stage_contracts(raw.contrats, raw.appels, leads, reps).rows
    )
    return {"commerciaux": reps, "leads": leads, "appels": calls, "contrats": contracts}


def _materialized_models(spark: SparkSession, raw: RawTables) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    store = TableStore(spark)
    staged = _materialized_staging(spark, raw)
    scorecard, cycle = _materialized_at_once(
        store,
        M.rep_performance(staged["commerciaux"], staged["appels"], staged["contrats"]),
        M.sales_cycle(staged["contrats"], staged["appels"], staged["leads"]),
    )
    return staged, scorecard, cycle


def staging_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    return C.staging_quality_checks(_materialized_staging(spark, _raw(spark, source_dir)))


def mart_quality_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    staged, scorecard, cycle = _materialized_models(spark, _raw(spark, source_dir))
    return C.mart_quality_checks(scorecard, cycle, staged["leads"])


def quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """All 86 declared checks over raw, staging and mart tables, one row each."""
    raw = _raw(spark, source_dir)
    staged, scorecard, cycle = _materialized_models(spark, raw)
    temporal = A.temporal_order_violations(raw.contrats, raw.appels)
    return C.quality_report(spark, raw.as_dict(), staged, scorecard, cycle, temporal)


# ---------------------------------------------------------------- analyses


def funnel_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _staged(spark, source_dir)
    return AN.funnel_by_source(st.leads.rows, st.calls.rows, st.contracts.rows)


def funnel_by_creation_week(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _staged(spark, source_dir)
    return AN.funnel_by_creation_week(st.leads.rows, st.calls.rows, st.contracts.rows)


def funnel_by_assigned_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _staged(spark, source_dir)
    return AN.funnel_by_assigned_rep(st.leads.rows, st.calls.rows, st.contracts.rows)


def conversion_by_connected_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _staged(spark, source_dir)
    return AN.conversion_by_connected_calls(st.leads.rows, st.calls.rows, st.contracts.rows)


def campaign_premium_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _staged(spark, source_dir)
    return O.campaign_premium_credit(st.contracts.rows, st.calls.rows)


def signature_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _materialized_staging(spark, _raw(spark, source_dir))
    return O.signature_curve(st["leads"], st["appels"], st["contrats"])


def daily_rep_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    return AN.daily_rep_activity(_staged(spark, source_dir).calls.rows)


def campaign_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return AN.campaign_performance(_staged(spark, source_dir).calls.rows)


def connect_rate_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return AN.connect_rate_by_hour(_staged(spark, source_dir).calls.rows)


def premium_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return AN.premium_by_product(_staged(spark, source_dir).contracts.rows)


def monthly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return AN.monthly_revenue(_staged(spark, source_dir).contracts.rows)


def time_to_first_call(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _staged(spark, source_dir)
    return AN.time_to_first_call(st.leads.rows, st.calls.rows)


def top_reps_by_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    return AN.top_reps_by_premium(_staged(spark, source_dir).contracts.rows)


def rep_lead_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _staged(spark, source_dir)
    return AN.rep_lead_coverage(st.reps.rows, st.leads.rows, st.calls.rows)


def assigned_rep_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _staged(spark, source_dir)
    return AN.assigned_rep_mismatches(st.contracts.rows, st.leads.rows)


def lead_call_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return AN.lead_call_history(_staged(spark, source_dir).calls.rows)


def daily_rep_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    return AN.daily_rep_rank(_staged(spark, source_dir).calls.rows)


def longest_call_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    return AN.longest_call_gap(_staged(spark, source_dir).calls.rows)


def called_leads_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct called leads per source, campaign, rep and month in any mix.

    The sketches are stored as summaries.called_leads, which answers further questions without the calls.
    """
    st = _staged(spark, source_dir)
    summaries = CL.called_leads_summaries(st.leads.rows, st.calls.rows)
    return CL.called_leads_cube(TableStore(spark).write(summaries, "summaries", "called_leads"))


def contract_load_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contracts added, removed or changed since the load in contrats_precedents."""
    before, after = (read_raw_table(spark, source_dir, table) for table in ("contrats_precedents", "contrats"))
    return LC.load_changes(before, after, "contrat_id")


def _stored_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """The staged calls, computed once for jobs that read them several times."""
    return TableStore(spark).materialize(_staged(spark, source_dir).calls.rows)


def reached_after_missed_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leads reached only after at least three unanswered calls in a row within a week."""
    return CP.reached_after_missed_calls(_stored_calls(spark, source_dir))


def overlapping_rep_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of calls that one rep held at the same time: shared accounts and wrong call times."""
    return CP.overlapping_rep_calls(_stored_calls(spark, source_dir))


def last_caller_before_signature(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rep who last reached each contract's lead before it signed."""
    st = _staged(spark, source_dir)
    return CW.last_caller_before_signature(TableStore(spark).materialize(st.contracts.rows), st.calls.rows)


def rolling_distinct_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct leads that each rep called in the 28 days up to each day."""
    return CW.rolling_distinct_leads(_stored_calls(spark, source_dir))


def streaming_late_calls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calls arriving more than a day behind the latest call time already seen."""
    return A.late_calls(_raw(spark, source_dir).appels)


def approx_distinct_leads_per_rep(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.approx_distinct_leads_per_rep(_staged(spark, source_dir).calls.rows)


def approx_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.approx_duration_quantiles(_staged(spark, source_dir).calls.rows)


def approx_frequent_phones(spark: SparkSession, source_dir: str) -> DataFrame:
    return X.frequent_phones(_raw(spark, source_dir).leads)


REVIEW_SEED = 20250101


def sampled_call_review(spark: SparkSession, source_dir: str) -> DataFrame:
    """1% sample of staged calls for manual review, with a fixed seed."""
    return X.sampled_calls(_staged(spark, source_dir).calls.rows, REVIEW_SEED)


# ---------------------------------------------------------------- clusters and models


def lead_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    return ID.lead_identity_clusters(_staged(spark, source_dir).leads.rows)


def merge_duplicate_leads(spark: SparkSession, source_dir: str) -> DataFrame:
    """One lead record per person, stored as merged.leads.

    Beside it are merged.lead_map (every lead id and its surviving id) and
    merged.appels and merged.contrats, which hold each staged row of a known
    lead once, under the surviving id.
    """
    raw, store = _raw(spark, source_dir), TableStore(spark)
    reps = S.stage_reps(raw.commerciaux).rows
    leads = store.materialize(S.stage_leads(raw.leads, reps).rows)
    clusters = store.write(ID.lead_identity_clusters(leads), "merged", "lead_map")
    # Staged against lists without repeats, no call or contract is multiplied.
    ids, rep_ids = clusters.select("lead_id"), reps.select("commercial_id").distinct()
    calls = ID.under_surviving_ids(S.stage_calls(raw.appels, ids, rep_ids).rows, clusters)
    contracts = ID.under_surviving_ids(S.stage_contracts(raw.contrats, raw.appels, ids, rep_ids).rows, clusters)
    calls, contracts = store.write(calls, "merged", "appels"), store.write(contracts, "merged", "contrats")
    return store.write(ID.merged_leads(leads, calls, contracts, clusters), "merged", "leads")


def _store_metric(spark: SparkSession, model: str, auc: float) -> None:
    metrics = spark.createDataFrame([(model, "held_out_auc", auc)], "model string, metric string, value double")
    TableStore(spark).write(metrics, "models", f"{model}_metrics")


def conversion_propensity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lead scores; the held-out AUC is stored in models.conversion_propensity_metrics."""
    st = _materialized_staging(spark, _raw(spark, source_dir))
    scored = ML.conversion_propensity(st["leads"], st["appels"], st["contrats"])
    _store_metric(spark, "conversion_propensity", scored.held_out_auc)
    return scored.scores


def call_connect_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Call scores; the held-out AUC is stored in models.call_connect_model_metrics."""
    st = _materialized_staging(spark, _raw(spark, source_dir))
    scored = ML.call_connect_model(st["appels"], st["leads"])
    _store_metric(spark, "call_connect_model", scored.held_out_auc)
    return scored.scores


def rep_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    st = _materialized_staging(spark, _raw(spark, source_dir))
    return ML.rep_segments(M.rep_performance(st["commerciaux"], st["appels"], st["contrats"]))

"""Batch jobs that store results: raw load, full model refresh and the audit run.

Each job replaces its tables in full and returns a small summary frame.
Staged tables are written once and read back for the marts, which cuts the
lineage and keeps the marts from recomputing staging.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crmfunnel.operators import audits as A
from crmfunnel.operators import marts as M
from crmfunnel.operators import staging as S
from crmfunnel.operators.staging import Staged
from crmfunnel.schemas import RAW_TABLES
from crmfunnel.sources.raw import CORRUPT_COLUMN, RawTables, read_raw_csv
from crmfunnel.sources.store import TableStore


class RaggedExportError(ValueError):
    """A CSV export has a row whose field count differs from its header."""


def load_raw_exports(spark: SparkSession, paths: dict[str, str], store: TableStore) -> DataFrame:
    """Load the four ';'-separated exports into raw tables, replacing the previous load.

    ``paths`` maps each raw table name to its export file or folder.  A table
    whose export has a ragged row, a blank line for one, keeps its previous raw
    table and the load raises :class:`RaggedExportError` after the other tables
    are stored.  Each export is read once: its rows are checked while they are
    written, and only then does the table point to them.
    Out: ``table_name, row_count``.
    """
    counts, failed = [], []
    for table in RAW_TABLES:
        checked = Observation()
        ragged = F.count(F.when(F.col(CORRUPT_COLUMN).isNotNull(), 1)).alias("ragged")
        rows = read_raw_csv(spark, paths[table], table).observe(checked, ragged)
        location = store.save(rows.drop(CORRUPT_COLUMN), "raw", table)
        if checked.get["ragged"]:
            failed.append(table)
            continue
        stored = store.publish(location, "raw", table)
        counts.append((table, stored.count()))
    if failed:
        raise RaggedExportError(f"ragged rows in {', '.join(failed)}; previous raw tables kept")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


class ModelRefreshError(RuntimeError):
    """Some models could not be rebuilt; their previous tables are still in place."""


def refresh_models(spark: SparkSession, raw: RawTables, store: TableStore) -> DataFrame:
    """Rebuild every staging table and mart from the raw tables, as one full refresh.

    Staged tables are stored with their quarantines and read back by the
    models after them.  Staged leads are also published as the session view
    ``staging_leads``.  A model that fails keeps its previous table, and so do
    the models that need it; all others are rebuilt before
    :class:`ModelRefreshError` is raised.  Out: ``layer, model, row_count``.
    """
    done: dict[str, DataFrame] = {}
    models: list[tuple[str, str, tuple[str, ...], Callable[..., Staged | DataFrame]]] = [
        ("staging", "commerciaux", (), lambda: S.stage_reps(raw.commerciaux)),
        ("staging", "leads", ("commerciaux",), lambda reps: S.stage_leads(raw.leads, reps)),
        ("staging", "appels", ("leads", "commerciaux"), lambda *known: S.stage_calls(raw.appels, *known)),
        ("staging", "contrats", ("leads", "commerciaux"), lambda *known: S.stage_contracts(raw.contrats, raw.appels, *known)),
        ("marts", "commercial_performance", ("commerciaux", "appels", "contrats"), M.rep_performance),
        ("marts", "contrats_stat", ("contrats", "appels", "leads"), M.sales_cycle),
        ("marts", "funnel_analysis", ("leads", "appels", "contrats"), M.lead_funnel),
    ]
    failures: dict[str, Exception | None] = {}
    for layer, model, needs, build in models:
        if not done.keys() >= set(needs):
            failures[model] = None
            continue
        try:
            built = build(*[done[n] for n in needs])
            if isinstance(built, Staged):
                store.write(built.quarantine, layer, f"{model}_quarantine")
                built = built.rows
            done[model] = store.write(built, layer, model)
        except Exception as error:
            failures[model] = error
    if "leads" in done:
        store.publish_view(done["leads"], "staging_leads")
    if failures:
        cause = next(error for error in failures.values() if error)
        raise ModelRefreshError(f"not rebuilt: {', '.join(failures)}") from cause
    counts = [(layer, model, done[model].count()) for layer, model, _, _ in models]
    return spark.createDataFrame(counts, "layer string, model string, row_count bigint")


AUDITS = (
    "duplicate_leads",
    "orphan_calls",
    "signed_before_first_call",
    "rep_email_mismatches",
    "attribution_mismatches",
    "campaign_regressions",
    "raw_rep_performance",
    "raw_sales_cycle",
)


def audit_frames(raw: RawTables) -> dict[str, DataFrame]:
    """The eight raw-data audits, by name."""
    return {
        "duplicate_leads": A.duplicate_leads(raw.leads),
        "orphan_calls": A.orphan_calls(raw.appels, raw.leads),
        "signed_before_first_call": A.signed_before_first_call(raw.contrats, raw.appels),
        "rep_email_mismatches": A.rep_email_mismatches(raw.appels, raw.commerciaux),
        "attribution_mismatches": A.attribution_mismatches(raw.contrats, raw.appels, raw.leads),
        "campaign_regressions": A.campaign_regressions(raw.appels),
        "raw_rep_performance": A.raw_rep_performance(raw.commerciaux, raw.appels, raw.contrats),
        "raw_sales_cycle": A.raw_sales_cycle(raw.contrats, raw.appels, raw.leads),
    }


# Audits that run at once, so that the last tasks of one do not leave the cluster idle.
AUDITS_AT_ONCE = 4


def audit_refresh(spark: SparkSession, raw: RawTables, store: TableStore) -> DataFrame:
    """Run the eight audits and replace one stored table per audit, named like it.

    Out: ``audit, row_count`` (row counts of the stored tables).
    """

    def stored(audit: tuple[str, DataFrame]) -> tuple[str, int]:
        name, df = audit
        return name, store.write(df, "audits", name).count()

    with ThreadPoolExecutor(AUDITS_AT_ONCE) as pool:
        counts = list(pool.map(stored, audit_frames(raw).items()))
    return spark.createDataFrame(counts, "audit string, row_count bigint").select(
        "audit", F.col("row_count").cast("bigint")
    )

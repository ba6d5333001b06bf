"""All staging tables and marts kept current as rows of any raw table arrive.

Every staged and mart row depends on the rows of one lead and on the roster.
A batch therefore affects the leads that it names, and those that refer to a rep
it brings.  Their models are built twice, from the rows before the batch and
from those with it, and only the difference is stored: each changed row with
the number of copies that it gains or loses.  A table is the sum of its changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crmfunnel.functions.parsing import parse_long
from crmfunnel.operators import marts as M
from crmfunnel.operators import staging as S
from crmfunnel.schemas import RAW_COLUMNS, RAW_TABLES, raw_schema
from crmfunnel.sources.store import TableStore
from crmfunnel.streaming.changelog import BATCH, BatchTotals

COPIES = "_copies"
REP_REFERENCE = {"leads": "commercial_assigne_id", "appels": "commercial_id", "contrats": "commercial_id"}
MODELS = {
    "commerciaux": "staging",
    "leads": "staging",
    "appels": "staging",
    "contrats": "staging",
    "commercial_performance": "marts",
    "contrats_stat": "marts",
    "funnel_analysis": "marts",
}
FIGURES = (
    "total_appels",
    "appels_connectes",
    "leads_distincts_contactes",
    "duree_totale_secondes",
    "duree_connectes_sum",
    "duree_connectes_n",
    "nombre_contrats",
    "ca_sum",
    "ca_n",
)


class IncrementalModels:
    """The seven models under ``root``, equal after every batch to a full refresh of the rows so far.

    Batches count up from 0.  A batch reads only what earlier ones stored and
    replaces its own folders, so running it again changes nothing, and a new
    object on the same folder goes on from there.  Rows that arrived before are
    scanned for the affected leads, but only those are staged again.
    """

    def __init__(self, spark: SparkSession, root: str, fold_every: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fold_every = fold_every
        self.store = TableStore(spark)

    def _changes(self, model: str, columns: list[str]) -> BatchTotals:
        return BatchTotals(f"{self.root}/models/{model}", columns, {COPIES: "sum"}, self.fold_every)

    def _figures(self) -> BatchTotals:
        return BatchTotals(f"{self.root}/rep_figures", ["commercial_id"], dict.fromkeys(FIGURES, "sum"), self.fold_every)

    def _store_arrivals(self, arrived: dict[str, DataFrame], batch_id: int) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
        """The raw rows of this batch and those of all earlier ones, by table."""
        new, old = {}, {}
        for table in RAW_TABLES:
            folder = f"{self.root}/raw/{table}"
            rows = arrived.get(table, self.spark.createDataFrame([], raw_schema(table)))
            rows.select(*RAW_COLUMNS[table]).write.mode("overwrite").parquet(f"{folder}/{BATCH}={batch_id}")
            schema = T.StructType([*raw_schema(table), T.StructField(BATCH, T.LongType())])
            stored = self.spark.read.schema(schema).option("basePath", folder).parquet(f"{folder}/{BATCH}=*")
            new[table] = stored.filter(F.col(BATCH) == batch_id).drop(BATCH)
            old[table] = stored.filter(F.col(BATCH) < batch_id).drop(BATCH)
        return new, old

    def _affected(self, new: dict[str, DataFrame], old: dict[str, DataFrame]) -> dict[str, DataFrame]:
        """The earlier rows whose models this batch may change.

        They belong to a lead that the batch names or that has a row referring
        to one of its reps.  A row without a lead stands alone, so it counts
        only if it refers to such a rep itself.
        """
        reps = new["commerciaux"].select(parse_long("id").alias("_rep")).filter("_rep IS NOT NULL").distinct()
        keyed = {
            table: old[table].withColumns({"_lead": parse_long("lead_id"), "_rep": parse_long(reference)})
            for table, reference in REP_REFERENCE.items()
        }
        named = [new[table].select(parse_long("lead_id").alias("_lead")) for table in keyed]
        named += [rows.join(reps, "_rep", "left_semi").select("_lead") for rows in keyed.values()]
        leads = self.store.materialize(reduce(DataFrame.union, named).filter("_lead IS NOT NULL").distinct())
        found = {}
        for table, rows in keyed.items():
            alone = rows.filter("_lead IS NULL").join(reps, "_rep", "left_semi")
            both = rows.join(leads, "_lead", "left_semi").unionByName(alone)
            found[table] = self.store.materialize(both.select(*RAW_COLUMNS[table]))
        return found

    def _build(self, raw: dict[str, DataFrame], reps: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
        """The lead-wise models and the reps' figures over some leads' raw rows, given the staged roster."""
        leads = S.stage_leads(raw["leads"], reps)
        lead_rows = self.store.materialize(leads.rows)
        calls = S.stage_calls(raw["appels"], lead_rows, reps)
        call_rows = self.store.materialize(calls.rows)
        contracts = S.stage_contracts(raw["contrats"], raw["appels"], lead_rows, reps)
        contract_rows = self.store.materialize(contracts.rows)
        models = {
            "leads": lead_rows,
            "leads_quarantine": leads.quarantine,
            "appels": call_rows,
            "appels_quarantine": calls.quarantine,
            "contrats": contract_rows,
            "contrats_quarantine": contracts.quarantine,
            "contrats_stat": M.sales_cycle(contract_rows, call_rows, lead_rows),
            "funnel_analysis": M.lead_funnel(lead_rows, call_rows, contract_rows),
        }
        return models, M.rep_aggregates(call_rows, contract_rows)

    def _store_change(self, model: str, after: DataFrame, before: DataFrame, batch_id: int) -> None:
        signed = after.withColumn(COPIES, F.lit(1)).unionByName(before.withColumn(COPIES, F.lit(-1)))
        changed = signed.groupBy(*after.columns).agg(F.sum(COPIES).alias(COPIES)).filter(F.col(COPIES) != 0)
        self._changes(model, after.columns).write_batch(changed, batch_id)

    def apply(self, batch_id: int, arrived: dict[str, DataFrame]) -> None:
        """Take in one batch: raw rows by table name, where any table may be missing."""
        new, old = self._store_arrivals(arrived, batch_id)
        affected = self._affected(new, old)
        known, roster = S.stage_reps(old["commerciaux"]), S.stage_reps(new["commerciaux"])
        earlier = self.store.materialize(known.rows)
        everyone = self.store.materialize(earlier.unionByName(roster.rows))
        self._store_change("commerciaux", roster.rows, roster.rows.limit(0), batch_id)
        self._store_change("commerciaux_quarantine", roster.quarantine, roster.quarantine.limit(0), batch_id)

        before, figures_before = self._build(affected, earlier)
        after, figures_after = self._build({t: rows.unionByName(new[t]) for t, rows in affected.items()}, everyone)
        for model, rows in after.items():
            self._store_change(model, rows, before[model], batch_id)

        less = figures_before.select("commercial_id", *[(-F.col(c)).alias(c) for c in FIGURES])
        change = figures_after.select("commercial_id", *FIGURES).unionByName(less).groupBy("commercial_id")
        sums = change.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in FIGURES])
        self._figures().write_batch(sums.withColumn("ca_sum", F.col("ca_sum").cast(M.MONEY_SUM)), batch_id)

        totals = self._figures().current(self.spark, before=batch_id + 1)
        # A mean over nothing is unknown, not zero divided by zero.
        totals = totals.withColumns(
            {
                "ca_sum": F.when(F.col("ca_n") > 0, F.col("ca_sum")),
                "duree_connectes_sum": F.when(F.col("duree_connectes_n") > 0, F.col("duree_connectes_sum")),
            }
        )
        M.scorecard(everyone, totals).write.mode("overwrite").parquet(f"{self.root}/scorecard/{BATCH}={batch_id}")

    def current(self, model: str) -> DataFrame:
        """The rows of a model, or of ``<table>_quarantine``, after the latest batch."""
        if model == "commercial_performance":
            stored = self.spark.read.option("basePath", f"{self.root}/scorecard").parquet(f"{self.root}/scorecard/{BATCH}=*")
            latest = stored.agg(F.max(BATCH)).first()[0]
            return stored.filter(F.col(BATCH) == latest).drop(BATCH)
        stored = self.spark.read.parquet(f"{self.root}/models/{model}/batches/{BATCH}=*")
        columns = [c for c in stored.columns if c != COPIES]
        rows = self._changes(model, columns).current(self.spark).filter(F.col(COPIES) > 0)
        return rows.withColumn(COPIES, F.explode(F.sequence(F.lit(1), F.col(COPIES)))).drop(COPIES)

    def row_counts(self) -> DataFrame:
        """``layer``, ``model`` and ``row_count`` of every model."""
        counts = [
            self.current(model).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(layer).alias("layer"), F.lit(model).alias("model"), "row_count")
            for model, layer in MODELS.items()
        ]
        return reduce(DataFrame.union, counts)

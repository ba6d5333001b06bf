"""Contracts matched with the connected calls of the 30 days before them, while both arrive as streams.

Either side may come first and by any delay, so both are kept.  A batch matches
its new contracts with all calls and its new calls with the earlier contracts,
which finds every match once.  Rows are kept sorted by a bucket of the lead id,
and a batch reads only files with buckets of its own leads.  Calls and
contracts meet in time cells, so a lead with very many of both is spread over
several tasks.

Contracts that no call matches so far are a table of their own.  A contract
leaves it when a late call matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmfunnel.functions import sql_text as _sql
from crmfunnel.functions.parsing import parse_date, parse_long, parse_timestamp
from crmfunnel.schemas import CONNECTED
from crmfunnel.sources.store import TableStore
from crmfunnel.streaming.changelog import BATCH, BatchTotals, appended

DAYS = 30
BUCKET = "_bucket"
COPIES = "_copies"
CALL = [BUCKET, "lead_id", "appel_id", "date_appel"]
CONTRACT = [BUCKET, "lead_id", "contrat_id", "date_signature"]
MATCH = ["contrat_id", "appel_id", "lead_id", "date_signature", "date_appel"]


def both_streams(contracts: DataFrame, calls: DataFrame) -> DataFrame:
    """Raw contracts and raw calls, each a stream or a table, as one: what matching needs of them."""
    told = contracts.select("lead_id", "contrat_id", "date_signature")
    made = calls.select("lead_id", "appel_id", "date_appel", "statut")
    return told.unionByName(made, allowMissingColumns=True)


def matches_between(contracts: DataFrame, calls: DataFrame) -> DataFrame:
    """Pairs of one lead in which the call's day is the day of signature or one of the 30 before."""
    day = F.unix_date(F.to_date("date_appel"))
    signed = F.unix_date("date_signature")
    width = DAYS + 1
    cells = F.array_distinct(F.array(F.floor((signed - DAYS) / width), F.floor(signed / width)))
    pairs = contracts.withColumn("_cell", F.explode(cells)).join(
        calls.drop(BUCKET).withColumn("_cell", F.floor(day / width)), ["lead_id", "_cell"]
    )
    return pairs.filter((signed - day).between(0, DAYS)).select(*MATCH)


class ContractMatches:
    """The matches under ``root``, and the contracts without one.

    Batches count up from 0.  A batch replaces only its own folders, so running
    it again changes nothing, and a new object on the same folder goes on from
    there.  Repeated rows match once.  Rows without a readable id, lead or date
    are skipped.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 1024, fold_every: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket = F.pmod(F.xxhash64("lead_id"), F.lit(buckets)).cast("int")
        self.calls = BatchTotals(f"{self.root}/calls", CALL, {}, fold_every, BUCKET)
        self.contracts = BatchTotals(f"{self.root}/contracts", CONTRACT, {}, fold_every, BUCKET)
        self.waiting = BatchTotals(f"{self.root}/without_call", CONTRACT, {COPIES: "sum"}, fold_every, BUCKET)
        # An empty version, so that the first batch can read what waits before it.
        nothing = spark.createDataFrame([], f"{BUCKET} int, lead_id long, contrat_id long, date_signature date, {COPIES} long")
        nothing.write.mode("overwrite").parquet(f"{self.root}/without_call/batches/{BATCH}=-1")

    def apply(self, batch_id: int, arrived: DataFrame) -> None:
        """Take in one batch of rows of :func:`both_streams`."""
        spark, store = self.spark, TableStore(self.spark)
        typed = arrived.select(
            parse_long("lead_id").alias("lead_id"),
            parse_long("contrat_id").alias("contrat_id"),
            parse_date("date_signature").alias("date_signature"),
            parse_long("appel_id").alias("appel_id"),
            parse_timestamp("date_appel").alias("date_appel"),
            "statut",
        ).withColumn(BUCKET, self.bucket)
        calls = typed.filter(F.col("statut") == CONNECTED).select(*CALL).na.drop()
        self.calls.write_batch(calls.distinct(), batch_id)
        self.contracts.write_batch(typed.select(*CONTRACT).na.drop().distinct(), batch_id)
        new_calls, new_contracts = (side.batch(spark, batch_id) for side in (self.calls, self.contracts))

        # At most one value per bucket comes back, however large the batch.
        touched = new_calls.select(BUCKET).union(new_contracts.select(BUCKET)).distinct()
        buckets = [row[0] for row in touched.collect()]
        leads = new_calls.select("lead_id").union(new_contracts.select("lead_id")).distinct()

        def earlier(side: BatchTotals) -> DataFrame:
            kept = side.current(spark, before=batch_id).filter(F.col(BUCKET).isin(buckets))
            return store.materialize(kept.join(leads, "lead_id", "left_semi"))

        old_calls, old_contracts, waiting = earlier(self.calls), earlier(self.contracts), earlier(self.waiting)
        fresh_contracts = store.materialize(new_contracts.join(old_contracts, CONTRACT, "left_anti"))
        fresh_calls = new_calls.join(old_calls, CALL, "left_anti")
        found = matches_between(fresh_contracts, old_calls.select(*CALL).union(fresh_calls.select(*CALL))).union(
            matches_between(old_contracts, fresh_calls)
        )
        folder = f"{self.root}/matches/{BATCH}={batch_id}"
        found.write.mode("overwrite").parquet(folder)

        matched = spark.read.schema(found.schema).parquet(folder).select(*CONTRACT[1:]).distinct()
        alone = fresh_contracts.join(matched, CONTRACT[1:], "left_anti").select(*CONTRACT, F.lit(1).cast("long").alias(COPIES))
        served = waiting.filter(F.col(COPIES) > 0).join(matched, CONTRACT[1:], "left_semi").select(*CONTRACT, F.lit(-1).cast("long").alias(COPIES))
        self.waiting.write_batch(alone.union(served), batch_id)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
        """Match what a stream of :func:`both_streams` brings."""
        return (
            stream.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(lambda batch, batch_id: self.apply(batch_id, batch))
            .start()
        )

    def matches(self) -> DataFrame:
        """Every match so far, once."""
        return appended(self.spark, f"{self.root}/matches")

    def without_call(self) -> DataFrame:
        """Contracts that no call has matched so far."""
        return self.waiting.current(self.spark).filter(F.col(COPIES) > 0).select(*CONTRACT[1:])


# Reference SQL (DuckDB, over the raw tables) restating both tables after all rows.
_SIDES = f"""signed AS (
  SELECT DISTINCT {_sql.long('contrat_id')} AS contrat_id, {_sql.long('lead_id')} AS lead_id, {_sql.date_('date_signature')} AS date_signature
  FROM contrats WHERE {_sql.long('contrat_id')} IS NOT NULL AND {_sql.long('lead_id')} IS NOT NULL AND {_sql.date_('date_signature')} IS NOT NULL
),
reached AS (
  SELECT DISTINCT {_sql.long('appel_id')} AS appel_id, {_sql.long('lead_id')} AS lead_id, {_sql.ts('date_appel')} AS date_appel
  FROM appels WHERE statut = 'connected' AND {_sql.long('appel_id')} IS NOT NULL AND {_sql.ts('date_appel')} IS NOT NULL
)"""
_MATCHES = "r.lead_id = s.lead_id AND s.date_signature - CAST(r.date_appel AS DATE) BETWEEN 0 AND 30"
CONTRACT_CALL_MATCHES_SQL = f"""WITH {_SIDES}
SELECT s.contrat_id, r.appel_id, s.lead_id, s.date_signature, r.date_appel FROM signed s JOIN reached r ON {_MATCHES}"""
CONTRACTS_WITHOUT_CALL_SQL = f"""WITH {_SIDES}
SELECT s.lead_id, s.contrat_id, s.date_signature FROM signed s WHERE NOT EXISTS (SELECT 1 FROM reached r WHERE {_MATCHES})"""

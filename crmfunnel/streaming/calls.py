"""Structured Streaming jobs over the arriving call log.

The call log arrives as export files in a folder (``read_call_stream``);
leads and reps are static tables staged once and checkpointed.  Every job
keeps its progress in a checkpoint folder on shared storage, so a stopped
job restarts where it left off: file sinks and per-batch changelog folders
(:mod:`crmfunnel.streaming.changelog`) make replayed batches harmless.

Each ``start_*`` function returns the running query; the caller picks the
trigger (``availableNow`` processes what has arrived and stops).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from crmfunnel.functions import sql_text as _sql
from crmfunnel.functions.parsing import is_blank, parse_timestamp
from crmfunnel.operators import audits as A
from crmfunnel.operators.marts import is_connected
from crmfunnel.operators.staging import stage_calls, stage_leads, stage_reps
from crmfunnel.schemas import RAW_COLUMNS, raw_schema
from crmfunnel.sources.store import TableStore
from crmfunnel.streaming.changelog import BATCH, BatchTotals, appended


def read_call_stream(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Raw call exports landing under ``path`` (a folder or glob), as a text stream in arrival order."""
    return (
        spark.readStream.schema(raw_schema("appels"))
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(path)
        .select(*RAW_COLUMNS["appels"])
    )


@dataclass(frozen=True)
class StaticLookups:
    """Staged reps and leads, computed once and checkpointed for reuse by every micro-batch."""

    reps: DataFrame
    leads: DataFrame

    @classmethod
    def build(cls, spark: SparkSession, raw_reps: DataFrame, raw_leads: DataFrame) -> StaticLookups:
        store = TableStore(spark)
        reps = store.materialize(stage_reps(raw_reps).rows)
        leads = store.materialize(stage_leads(raw_leads, reps).rows)
        return cls(reps, leads)


def _start(df: DataFrame, checkpoint: str, trigger: dict, handler=None, mode: str = "append", sink: str | None = None):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).trigger(**trigger)
    if handler is not None:
        return writer.foreachBatch(handler).start()
    return writer.format("parquet").option("path", sink).start()


def start_call_ingest(
    calls: DataFrame, lookups: StaticLookups, output: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Stage arriving calls by the rules of :func:`stage_calls` into ``<output>/rows``.

    Unparseable rows go to ``<output>/quarantine``.  Each micro-batch writes
    its own folder, so a batch replayed after a restart replaces itself
    rather than adding rows twice.  Read the result with :func:`ingested_calls`.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Both writes read the batch, which costs less than caching its text would.
        staged = stage_calls(batch, lookups.leads, lookups.reps)
        staged.rows.write.mode("overwrite").parquet(f"{output}/rows/{BATCH}={batch_id}")
        staged.quarantine.write.mode("overwrite").parquet(f"{output}/quarantine/{BATCH}={batch_id}")

    return _start(calls, checkpoint, trigger, handle)


def ingested_calls(spark: SparkSession, output: str) -> DataFrame:
    return appended(spark, f"{output}/rows")


REP_TOTALS = {"total_appels": "sum", "appels_connectes": "sum", "duree_totale_secondes": "sum"}
LEAD_TOTALS = {"n_calls": "sum", "connected_calls": "sum", "last_call": "max"}


def _rep_tables(output: str) -> tuple[BatchTotals, BatchTotals]:
    pairs = BatchTotals(f"{output}/leads", ["commercial_id", "lead_id"], {})
    return BatchTotals(f"{output}/totals", ["commercial_id"], REP_TOTALS), pairs


def start_rep_scorecard(
    calls: DataFrame, lookups: StaticLookups, output: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Running per-rep call counts, connected calls, talk time and distinct leads.

    Every micro-batch is staged and summed per (rep, lead) pair as a batch job,
    and stores its distinct pairs and, added up from them, the sums per rep.
    Read the scorecard with :func:`rep_scorecard`.
    """
    totals, pairs = _rep_tables(output)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = stage_calls(batch, lookups.leads, lookups.reps).rows.filter(F.col("commercial_id").isNotNull())
        sums = staged.groupBy("commercial_id", "lead_id").agg(
            F.count(F.lit(1)).alias("total_appels"),
            F.count_if(is_connected()).alias("appels_connectes"),
            F.sum("duree_secondes").alias("duree_totale_secondes"),
        )
        sums = sums.persist()
        totals.write_batch(sums.groupBy("commercial_id").agg(*[F.sum(c).alias(c) for c in REP_TOTALS]), batch_id)
        pairs.write_batch(sums.filter(F.col("lead_id").isNotNull()).select("commercial_id", "lead_id"), batch_id)
        sums.unpersist()

    return _start(calls, checkpoint, trigger, handle)


def rep_scorecard(spark: SparkSession, output: str) -> DataFrame:
    totals, pairs = _rep_tables(output)
    leads = pairs.current(spark).groupBy("commercial_id").agg(F.count(F.lit(1)).alias("leads_distincts_contactes"))
    return totals.current(spark).join(leads, "commercial_id", "left").select(
        "commercial_id",
        "total_appels",
        "appels_connectes",
        F.coalesce(F.col("leads_distincts_contactes"), F.lit(0)).alias("leads_distincts_contactes"),
        F.coalesce(F.col("duree_totale_secondes"), F.lit(0)).cast("bigint").alias("duree_totale_secondes"),
    )


def start_lead_funnel_state(
    calls: DataFrame, lookups: StaticLookups, output: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """Per staged lead: call count, connected calls and latest call time, added up batch by batch."""
    table = BatchTotals(output, ["lead_id"], LEAD_TOTALS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = stage_calls(batch, lookups.leads, lookups.reps).rows.filter(F.col("lead_id").isNotNull())
        figures = staged.groupBy("lead_id").agg(
            F.count(F.lit(1)).alias("n_calls"),
            F.count_if(is_connected()).alias("connected_calls"),
            F.max("date_appel").alias("last_call"),
        )
        table.write_batch(figures, batch_id)

    return _start(calls, checkpoint, trigger, handle)


def lead_funnel_state(spark: SparkSession, output: str) -> DataFrame:
    current = BatchTotals(output, ["lead_id"], LEAD_TOTALS).current(spark)
    return current.select(
        "lead_id",
        "n_calls",
        "connected_calls",
        F.when(F.col("connected_calls") >= 1, 1).otherwise(0).alias("reached"),
        F.when(F.col("connected_calls") >= 2, 1).otherwise(0).alias("multiple_contacts"),
        "last_call",
    )


def _hours(output: str, fold_every: int) -> BatchTotals:
    return BatchTotals(output, ["window_start", "statut"], {"n_calls": "sum"}, fold_every)


def start_hourly_call_volume(
    calls: DataFrame, output: str, checkpoint: str, trigger: dict, fold_every: int = 100
) -> StreamingQuery:
    """Calls per clock hour of call time and status; a call counts however late it arrives.

    Each batch stores its own counts, and old batches are folded together, so
    what is kept grows with the hours and not with the calls.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        hour = F.date_trunc("hour", parse_timestamp("date_appel")).cast("timestamp_ntz")
        counts = (
            batch.select(hour.alias("window_start"), "statut")
            .filter(F.col("window_start").isNotNull())
            .groupBy("window_start", "statut")
            .agg(F.count(F.lit(1)).alias("n_calls"))
        )
        _hours(output, fold_every).write_batch(counts, batch_id)

    return _start(calls, checkpoint, trigger, handle)


def hourly_call_volume(spark: SparkSession, output: str, fold_every: int = 100) -> DataFrame:
    return _hours(output, fold_every).current(spark)


def start_orphan_call_alerts(
    calls: DataFrame, raw_leads: DataFrame, output: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """One alert per arriving call whose lead id text matches no lead (NULL included).

    A stream-static anti join into a file sink, which commits each batch
    exactly once, so a restart never repeats an alert.
    """
    known = raw_leads.select("lead_id").filter(F.col("lead_id").isNotNull()).distinct()
    alerts = calls.join(known, "lead_id", "left_anti").select(
        "appel_id", "lead_id", "commercial_id", "date_appel", "statut"
    )
    return _start(alerts, checkpoint, trigger, sink=output)


def start_rep_email_alerts(
    calls: DataFrame, raw_reps: DataFrame, output: str, checkpoint: str, trigger: dict
) -> StreamingQuery:
    """One alert per arriving call and roster row whose typed rep email differs from the roster."""
    roster = raw_reps.select(F.col("id").alias("commercial_id"), F.col("email").alias("roster_email")).filter(
        F.col("commercial_id").isNotNull() & F.col("roster_email").isNotNull()
    )
    alerts = (
        calls.filter(~is_blank("commercial_email") & F.col("commercial_id").isNotNull())
        .join(roster, "commercial_id", "inner")
        .filter(F.col("commercial_email") != F.col("roster_email"))
        .select(
            "appel_id",
            "commercial_id",
            F.col("commercial_email").alias("commercial_email_from_appels"),
            F.col("roster_email").alias("commercial_email_from_commerciaux"),
        )
    )
    return _start(alerts, checkpoint, trigger, sink=output)


# One lead's calls of one day; calls without a valid time form the lead's last block.
CALL_BLOCK = [*A.LEAD_KEY, "_day"]
NO_DAY = 2**31 - 1
# Stored calls are partitioned by periods of so many days.
PERIOD_DAYS = 30


def touched_blocks(calls: DataFrame, batch_id: int) -> DataFrame:
    """Of the blocks that batch ``batch_id``, the newest, has calls of: the first call and the regressions inside.

    Calls carry the values of their preceding call in the block as
    ``_prev_<value>`` and the block's last call as ``_last``.  All of it comes
    from one shuffle and sort of the calls.
    """
    within = Window.partitionBy(*CALL_BLOCK).orderBy(*[F.asc_nulls_last(c) for c in A.CAMPAIGN_ORDER])
    whole = within.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    previous = {f"_prev_{c}": F.lag(c).over(within) for c in A.CAMPAIGN_VALUES}
    placed = calls.withColumns(
        {
            **previous,
            "_newest": F.max(BATCH).over(whole),
            "_begins": F.row_number().over(within) == 1,
            "_last": F.last(F.struct(*A.CAMPAIGN_VALUES)).over(whole),
        }
    )
    kept = placed.filter((F.col("_newest") == batch_id) & (F.col("_begins") | (F.col("campagne_id") < F.col("_prev_campagne_id"))))
    return kept.select(*CALL_BLOCK, "lead_id", *A.CAMPAIGN_VALUES, *previous, "_begins", "_last")


def start_campaign_regressions(calls: DataFrame, output: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Maintain the campaign-regression set as calls arrive, placing late calls by call time.

    Calls are kept in blocks of one lead and day.  A batch recomputes only the
    blocks that its own calls fall in, from the stored calls of those periods:
    the regressions inside each block, and the block's first and last call.
    Its cost therefore depends on how many days the arriving calls span, not on
    the history before them, also for the group of calls without a lead.  A
    block's newest version counts, so a late call can both revoke and create
    regressions.  Read the result with :func:`campaign_regressions`.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        day = F.coalesce(F.unix_date(F.to_date("date_appel")), F.lit(NO_DAY))
        arriving = A.campaign_calls(batch).withColumn("_day", day).withColumn("period", F.floor(F.col("_day") / PERIOD_DAYS))
        folder = f"{output}/calls/{BATCH}={batch_id}"
        arriving.write.mode("overwrite").partitionBy("period").parquet(folder)
        arrived = spark.read.schema(arriving.schema).parquet(folder)
        periods = [r[0] for r in arrived.select("period").distinct().collect()]
        stored = (
            spark.read.schema(T.StructType([*arriving.schema, T.StructField(BATCH, T.LongType())]))
            .option("basePath", f"{output}/calls")
            .parquet(f"{output}/calls/{BATCH}=*")
            .filter((F.col(BATCH) <= batch_id) & F.col("period").isin(periods))
        )
        touched = touched_blocks(stored, batch_id).persist()
        regressed = F.col("campagne_id") < F.col("_prev_campagne_id")
        touched.filter(regressed).drop("_begins", "_last").write.mode("overwrite").parquet(f"{output}/regressions/{BATCH}={batch_id}")
        first = F.struct(*A.CAMPAIGN_VALUES).alias("first")
        ends = touched.filter("_begins").select(*CALL_BLOCK, first, F.col("_last").alias("last"))
        ends.write.mode("overwrite").parquet(f"{output}/blocks/{BATCH}={batch_id}")
        touched.unpersist()

    return _start(calls, checkpoint, trigger, handle)


def campaign_regressions(spark: SparkSession, output: str) -> DataFrame:
    """The regressions inside the newest version of each block, and those from one block of a lead to its next."""
    key = "_lead_null boolean, _lead_key string, _day int"
    values = "campagne_id int, campagne_nom string, date_appel timestamp_ntz"
    previous = "_prev_campagne_id int, _prev_campagne_nom string, _prev_date_appel timestamp_ntz"

    def versions(name: str, columns: str) -> DataFrame:
        reader = spark.read.schema(f"{key}, {columns}, {BATCH} bigint").option("basePath", f"{output}/{name}")
        return reader.parquet(f"{output}/{name}/{BATCH}=*")

    blocks = versions("blocks", f"first struct<{values}>, last struct<{values}>")
    latest = F.max(BATCH).over(Window.partitionBy(*CALL_BLOCK))
    newest = blocks.withColumn("_latest", latest).filter(F.col(BATCH) == F.col("_latest")).drop("_latest")
    inside = versions("regressions", f"lead_id string, {values}, {previous}").join(newest.select(*CALL_BLOCK, BATCH), [*CALL_BLOCK, BATCH])
    before = F.lag("last").over(Window.partitionBy(*A.LEAD_KEY).orderBy("_day"))
    between = newest.withColumn("_last", before).select(
        F.when(~F.col("_lead_null"), F.col("_lead_key")).alias("lead_id"),
        "first.*",
        *[F.col(f"_last.{c}").alias(f"_prev_{c}") for c in A.CAMPAIGN_VALUES],
    )
    return A.regressions_among(inside.select(between.columns).union(between))


# Reference SQL (DuckDB, over the raw tables) for the final state of the call streams.
HOURLY_CALL_VOLUME_SQL = f"""
SELECT date_trunc('hour', {_sql.ts('date_appel')}) AS window_start, statut, count(*) AS n_calls
FROM appels WHERE {_sql.ts('date_appel')} IS NOT NULL GROUP BY 1, 2"""

LEAD_FUNNEL_STATE_SQL = f"""WITH {_sql.staged_ctes()}
SELECT lead_id, count(*) AS n_calls, count(*) FILTER (statut = 'connected') AS connected_calls,
       CASE WHEN count(*) FILTER (statut = 'connected') >= 1 THEN 1 ELSE 0 END AS reached,
       CASE WHEN count(*) FILTER (statut = 'connected') >= 2 THEN 1 ELSE 0 END AS multiple_contacts,
       max(date_appel) AS last_call
FROM stg_calls WHERE lead_id IS NOT NULL GROUP BY lead_id"""

REP_SCORECARD_SQL = f"""WITH {_sql.staged_ctes()}
SELECT commercial_id, count(*) AS total_appels, count(*) FILTER (statut = 'connected') AS appels_connectes,
       count(DISTINCT lead_id) AS leads_distincts_contactes, coalesce(sum(duree_secondes), 0)::BIGINT AS duree_totale_secondes
FROM stg_calls WHERE commercial_id IS NOT NULL GROUP BY commercial_id"""

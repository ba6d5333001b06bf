"""Working sessions of reps, kept current as calls arrive in any order.

A session goes on as long as each call starts at most 30 minutes after the one
before.  Calls within one half-hour cell always belong together, and only
neighbouring cells can be joined.  So all that matters of a cell is its first
and last call time and its number of calls, and these figures merge in any
order: a late call that closes a gap joins two sessions by itself.  A rep has
at most 48 cells a day, however many calls an account shared by many people
makes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmfunnel.functions import sql_text as _sql
from crmfunnel.functions.parsing import parse_long, parse_timestamp
from crmfunnel.streaming.changelog import BATCH, BatchTotals

GAP_SECONDS = 30 * 60
CALL = ["commercial_id", "appel_id", "_cell"]
SESSIONS = "commercial_id long, session_start timestamp_ntz, session_end timestamp_ntz, calls long"


def _seconds(later: Column | str, earlier: Column | str) -> Column:
    return F.timestamp_diff("SECOND", earlier, later)


def told_cells(new: DataFrame, seen: DataFrame) -> DataFrame:
    """The cells that calls were told in by a batch (``_new``) or before it (``_known``), once per call and cell.

    ``_several`` marks the calls of the batch that have several cells by now.
    New and known cells meet in one shuffle by call.
    """
    times = [F.lit(None).cast("timestamp_ntz").alias(c) for c in ("first", "last")]
    both = new.select(*CALL, "first", "last", F.lit(True).alias("_new")).union(seen.select(*CALL, *times, F.lit(False)))
    call = Window.partitionBy("commercial_id", "appel_id")
    cell = Window.partitionBy(*CALL)
    several = F.max("_new").over(call) & (F.min("_cell").over(call) < F.max("_cell").over(call))
    marked = both.withColumn("_several", several).withColumns({"_known": ~F.min("_new").over(cell), "_told": F.max("_new").over(cell)})
    # A known cell that the batch tells again is in its new row.
    return marked.filter(F.col("_new") | ~F.col("_told")).drop("_told")


class CallingSessions:
    """The session table under ``root``.

    Batches count up from 0.  A batch replaces only its own folders, so running
    it again changes nothing, and a new object on the same folder goes on from
    there.  Rows without a readable call id, rep id or time are skipped.
    """

    def __init__(self, spark: SparkSession, root: str, fold_every: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        # Call ids grow with time, so few stored files hold ids of a batch.
        self.calls = BatchTotals(f"{self.root}/calls", CALL, {}, fold_every, "appel_id")
        figures = {"first": "min", "last": "max", "calls": "sum"}
        self.cells = BatchTotals(f"{self.root}/cells", ["commercial_id", "_cell"], figures, fold_every)
        self.repeats = BatchTotals(f"{self.root}/repeats", CALL, {}, fold_every)

    def apply(self, batch_id: int, raw: DataFrame) -> None:
        """Take in one batch of raw calls and store the sessions after it."""
        spark = self.spark
        typed = raw.select(
            parse_long("commercial_id").alias("commercial_id"),
            parse_long("appel_id").alias("appel_id"),
            parse_timestamp("date_appel").alias("time"),
        ).filter("commercial_id IS NOT NULL AND appel_id IS NOT NULL AND time IS NOT NULL")
        seconds = F.timestamp_diff("SECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col("time"))
        arrived = typed.withColumn("_cell", F.floor(seconds / GAP_SECONDS))
        arrived = arrived.groupBy(*CALL).agg(F.min("time").alias("first"), F.max("time").alias("last"))
        folder = f"{self.root}/arrived/{BATCH}={batch_id}"
        arrived.write.mode("overwrite").parquet(folder)
        new = spark.read.schema(arrived.schema).parquet(folder)
        self.calls.write_batch(new.select(*CALL), batch_id)

        ids = new.agg(F.min("appel_id"), F.max("appel_id")).first()
        seen = self.calls.current(spark, before=batch_id).filter(F.col("appel_id").between(*(i or 0 for i in ids)))
        told = told_cells(new, seen).persist()
        fresh = F.count(F.when(~F.col("_known"), 1)).alias("calls")
        figures = told.filter("_new").groupBy("commercial_id", "_cell")
        self.cells.write_batch(figures.agg(F.min("first").alias("first"), F.max("last").alias("last"), fresh), batch_id)

        # A call id told with times in several cells may count too often in a session.
        self.repeats.write_batch(told.filter("_several").select(*CALL), batch_id)
        told.unpersist()
        self._sessions(batch_id).write.mode("overwrite").parquet(f"{self.root}/sessions/{BATCH}={batch_id}")

    def _sessions(self, batch_id: int) -> DataFrame:
        rep = Window.partitionBy("commercial_id").orderBy("_cell")
        begins = F.coalesce(_seconds("first", F.lag("last").over(rep)) > GAP_SECONDS, F.lit(True))
        cells = (
            self.cells.current(self.spark, before=batch_id + 1)
            .withColumn("_begins", begins)
            .withColumn("_session", F.sum(F.col("_begins").cast("int")).over(rep))
        )
        twice = (
            self.repeats.current(self.spark, before=batch_id + 1)
            .join(cells.select("commercial_id", "_cell", "_session"), ["commercial_id", "_cell"])
            .groupBy("commercial_id", "_session", "appel_id")
            .agg((F.count(F.lit(1)) - 1).alias("twice"))
            .groupBy("commercial_id", "_session")
            .agg(F.sum("twice").alias("twice"))
        )
        sessions = cells.groupBy("commercial_id", "_session").agg(
            F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("calls").alias("calls")
        )
        calls = F.col("calls") - F.coalesce("twice", F.lit(0))
        joined = sessions.join(twice, ["commercial_id", "_session"], "left")
        return joined.select("commercial_id", "session_start", "session_end", calls.alias("calls"))

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
        """Keep the sessions current with a stream of raw calls."""
        return (
            stream.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(lambda batch, batch_id: self.apply(batch_id, batch))
            .start()
        )

    def current(self) -> DataFrame:
        """The sessions as the latest batch stored them."""
        folder = f"{self.root}/sessions"
        stored = self.spark.read.schema(f"{SESSIONS}, {BATCH} long").option("basePath", folder).parquet(f"{folder}/{BATCH}=*")
        latest = stored.agg(F.max(BATCH)).first()[0]
        return stored.filter(F.col(BATCH) == latest).drop(BATCH)


# Reference SQL (DuckDB, over the raw calls) restating the sessions after all calls.
CALLING_SESSIONS_SQL = f"""WITH calls AS (
  SELECT DISTINCT {_sql.long('commercial_id')} AS commercial_id, {_sql.long('appel_id')} AS appel_id, {_sql.ts('date_appel')} AS time
  FROM appels
),
marked AS (
  SELECT *, coalesce(time - lag(time) OVER w > INTERVAL 30 MINUTE, true) AS begins FROM calls
  WHERE commercial_id IS NOT NULL AND appel_id IS NOT NULL AND time IS NOT NULL
  WINDOW w AS (PARTITION BY commercial_id ORDER BY time, appel_id)
),
numbered AS (SELECT *, sum(begins::INT) OVER (PARTITION BY commercial_id ORDER BY time, appel_id) AS session FROM marked)
SELECT commercial_id, min(time) AS session_start, max(time) AS session_end, count(DISTINCT appel_id) AS calls
FROM numbered GROUP BY commercial_id, session"""

"""Patterns in the order and length of calls: leads reached at last, and calls that one rep held at the same time.

Both stay parallel when one lead or rep holds a large share of all calls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crmfunnel.functions import sql_text as _sql
from crmfunnel.schemas import CONNECTED, UNSUCCESSFUL_STATUSES

MISSED_AT_LEAST = 3
WITHIN_DAYS = 7


def _seconds(later: Column | str, earlier: Column | str) -> Column:
    return F.timestamp_diff("SECOND", earlier, later)


def reached_after_missed_calls(calls: DataFrame) -> DataFrame:
    """Connected calls that directly follow at least three unanswered ones within the 7 days before.

    Calls of a lead are ordered by time, id and status.  Any call that is not
    unanswered ends a run.  Days are scanned in parallel: each gives its runs,
    of which only the first can have begun on an earlier day and only the last
    can go on.  The ends of the last days complete a day's first run, and from
    the day a week before, which counts in part, its calls are looked up one by
    one.  So no task holds more than a day of one lead's calls.
    """
    rows = (
        calls.filter(F.col("lead_id").isNotNull() & F.col("date_appel").isNotNull())
        .distinct()
        .select("lead_id", F.to_date("date_appel").alias("day"), "date_appel", "appel_id", "statut")
        .withColumn("missed", F.coalesce(F.col("statut").isin(*UNSUCCESSFUL_STATUSES), F.lit(False)))
    )
    in_day = Window.partitionBy("lead_id", "day").orderBy("date_appel", F.asc_nulls_last("appel_id"), F.asc_nulls_last("statut"))
    earlier = in_day.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("run", F.coalesce(F.sum(F.when(F.col("missed"), 0).otherwise(1)).over(earlier), F.lit(0)))

    end = F.when(~F.col("missed"), F.struct("statut", "date_appel", "appel_id"))
    runs = rows.groupBy("lead_id", "day", "run").agg(
        F.sum(F.col("missed").cast("long")).alias("missed_calls"),
        F.min(F.when(F.col("missed"), F.col("date_appel"))).alias("first_missed_at"),
        F.max(end).alias("end"),
    )
    reached = runs.filter(F.col("end.statut") == CONNECTED)
    columns = ["lead_id", "end.date_appel", "end.appel_id", "missed_calls", "first_missed_at"]

    # What each day leaves open: its last run, which is the whole day if nothing ended one.
    days = runs.groupBy("lead_id", "day").agg(
        F.max(F.when(F.col("run") == 0, F.struct("end", "missed_calls", "first_missed_at"))).alias("begin"),
        F.max(F.when(F.col("end").isNull(), F.struct("run", "missed_calls", "first_missed_at"))).alias("last"),
        F.max(F.col("end").isNotNull()).alias("ended"),
    )
    number = F.date_diff("day", F.lit("1970-01-01").cast("date"))
    week = Window.partitionBy("lead_id").orderBy("number").rangeBetween(-WITHIN_DAYS, -1)
    oldest = F.col("number") - WITHIN_DAYS
    pending = (
        days.withColumn("number", number)
        .withColumn("before", F.collect_list(F.struct("number", "ended", "last")).over(week))
        .filter(F.col("begin.end.statut") == CONNECTED)
        .withColumn("whole", F.filter("before", lambda d: d["number"] > oldest))
        .withColumn("since", F.array_max(F.transform(F.filter("whole", lambda d: d["ended"]), lambda d: d["number"])))
        .withColumn("open", F.filter("whole", lambda d: F.col("since").isNull() | (d["number"] >= F.col("since"))))
        .withColumn("reach", F.get(F.filter("before", lambda d: d["number"] == oldest), F.lit(0))["last"]["run"])
        .select(
            "lead_id",
            F.date_sub("day", WITHIN_DAYS).alias("day"),
            F.when(F.col("since").isNull(), F.col("reach")).alias("run"),
            F.col("begin.end").alias("end"),
            (
                F.col("begin.missed_calls")
                + F.aggregate("open", F.lit(0).cast("long"), lambda n, d: n + F.coalesce(d["last"]["missed_calls"], F.lit(0)))
            ).alias("missed_calls"),
            F.least("begin.first_missed_at", F.array_min(F.transform("open", lambda d: d["last"]["first_missed_at"]))).alias(
                "first_missed_at"
            ),
        )
    )
    # A run that no day since has ended may reach back into the day a week before.
    reaching = pending.filter("run IS NOT NULL")
    more = (
        rows.filter("missed")
        .join(reaching.select("lead_id", "day", "run", "end"), ["lead_id", "day", "run"])
        .filter(_seconds("end.date_appel", "date_appel") <= WITHIN_DAYS * 86_400)
        .select("lead_id", "end", F.lit(1).cast("long").alias("missed_calls"), F.col("date_appel").alias("first_missed_at"))
    )
    crossing = (
        pending.select("lead_id", "end", "missed_calls", "first_missed_at")
        .union(more)
        .groupBy("lead_id", "end")
        .agg(F.sum("missed_calls").alias("missed_calls"), F.min("first_missed_at").alias("first_missed_at"))
    )
    found = reached.filter("run > 0").select(columns).union(crossing.select(columns))
    return found.filter(F.col("missed_calls") >= MISSED_AT_LEAST).withColumnRenamed("date_appel", "connected_at")


# Calls are compared in time cells of so many seconds, times a power of the factor: the first that is no shorter than the call.
CELL_SECONDS = 64
CELL_FACTOR = 4


def overlapping_rep_calls(calls: DataFrame) -> DataFrame:
    """Every pair of different calls that one rep held at the same time, with the seconds both lasted.

    Of two such calls, the later one starts while the other lasts.  So each call
    is listed in the one or two time cells that it touches, in cells no shorter
    than itself, and looks for earlier calls in the cell of its start, once per
    cell size in use.  Each pair meets in exactly one cell, and a busy rep is
    spread over as many tasks as there are cells.  A call id with several rows
    counts with its largest overlap.
    """
    rows = (
        calls.filter("appel_id IS NOT NULL AND commercial_id IS NOT NULL AND date_appel IS NOT NULL AND duree_secondes > 0")
        .select(
            "commercial_id",
            "appel_id",
            _seconds("date_appel", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("start"),
            F.col("duree_secondes").cast("long").alias("seconds"),
        )
        .distinct()
        .withColumn("size", F.lit(CELL_SECONDS).cast("long"))
    )
    # The largest cell covers any 32-bit duration, so a few comparisons find the size.
    sizes = [CELL_SECONDS * CELL_FACTOR**k for k in range(14)]
    size = F.array_min(F.filter(F.array(*[F.lit(s).cast("long") for s in sizes]), lambda s: s >= F.col("seconds")))
    rows = rows.withColumn("size", size)
    cells = F.array_distinct(F.array(F.floor(F.col("start") / F.col("size")), F.floor((F.col("start") + F.col("seconds") - 1) / F.col("size"))))
    lasting = rows.select("commercial_id", "size", F.explode(cells).alias("cell"), F.struct("start", "appel_id", "seconds").alias("a"))
    in_use = rows.agg(F.collect_set("size").alias("sizes"))  # at most one per cell size
    starting = rows.drop("size").withColumn("size", F.explode(in_use.scalar())).select(
        "commercial_id",
        "size",
        F.floor(F.col("start") / F.col("size")).alias("cell"),
        F.struct("start", "appel_id", "seconds").alias("b"),
    )
    a_end, b_end = (F.col(f"{c}.start") + F.col(f"{c}.seconds") for c in "ab")
    # The order of (start, id, duration) says which of two calls is the earlier one.
    pairs = lasting.join(starting, ["commercial_id", "size", "cell"]).filter(
        (F.col("a") < F.col("b")) & (F.col("b.start") < a_end) & (F.col("a.appel_id") != F.col("b.appel_id"))
    )
    return pairs.groupBy(
        "commercial_id",
        F.least("a.appel_id", "b.appel_id").alias("first_appel_id"),
        F.greatest("a.appel_id", "b.appel_id").alias("second_appel_id"),
    ).agg(F.max(F.least(a_end, b_end) - F.col("b.start")).alias("overlap_seconds"))


# Reference SQL (DuckDB, over the raw tables) restating what each query returns.
REACHED_AFTER_MISSED_CALLS_SQL = f"""WITH {_sql.staged_ctes()},
calls AS (SELECT DISTINCT * FROM stg_calls WHERE lead_id IS NOT NULL AND date_appel IS NOT NULL),
placed AS (
  SELECT *, row_number() OVER w AS place, coalesce(statut IN ('no_answer', 'messagerie', 'repondeur'), false) AS missed
  FROM calls WINDOW w AS (PARTITION BY lead_id ORDER BY date_appel, appel_id NULLS LAST, statut NULLS LAST)
),
ends AS (
  SELECT *, coalesce(max(CASE WHEN NOT missed THEN place END)
    OVER (PARTITION BY lead_id ORDER BY place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS last_end
  FROM placed
)
SELECT c.lead_id, c.date_appel AS connected_at, c.appel_id, count(*) AS missed_calls, min(m.date_appel) AS first_missed_at
FROM ends c JOIN placed m ON m.lead_id = c.lead_id AND m.place > c.last_end AND m.place < c.place
  AND m.date_appel >= c.date_appel - INTERVAL 168 HOUR
WHERE c.statut = 'connected' GROUP BY c.lead_id, c.place, c.date_appel, c.appel_id HAVING count(*) >= 3"""

OVERLAPPING_REP_CALLS_SQL = f"""WITH {_sql.staged_ctes()},
held AS (
  SELECT DISTINCT commercial_id, appel_id, epoch(date_appel)::BIGINT AS start, epoch(date_appel)::BIGINT + duree_secondes AS stop
  FROM stg_calls WHERE appel_id IS NOT NULL AND commercial_id IS NOT NULL AND date_appel IS NOT NULL AND duree_secondes > 0
)
SELECT a.commercial_id, a.appel_id AS first_appel_id, b.appel_id AS second_appel_id,
       max(least(a.stop, b.stop) - greatest(a.start, b.start)) AS overlap_seconds
FROM held a JOIN held b ON a.commercial_id = b.commercial_id AND a.appel_id < b.appel_id
  AND a.start < b.stop AND b.start < a.stop
GROUP BY ALL"""

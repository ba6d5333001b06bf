"""A dated history of lead attributes that stays right when changes arrive late.

A late change may split a stored interval, shorten it or join two of them.  Each
batch therefore rebuilds the intervals of the leads it names, from their
changes before it and with it, and stores the difference: intervals that no
longer hold are taken back, new ones are added.  Rows are kept sorted by a
bucket of the lead id, so a batch reads only files with its own buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crmfunnel.operators.attribute_history import INTERVALS, stage_lead_changes, valid_intervals
from crmfunnel.sources.store import TableStore
from crmfunnel.streaming.changelog import BATCH, BatchTotals, appended

COPIES = "_copies"
BUCKET = "_bucket"


class LeadAttributeHistory:
    """The history under ``root``: stored changes, intervals, and a quarantine of unusable rows.

    Batches count up from 0.  A batch replaces only its own folders, so running
    it again changes nothing, and a new object on the same folder goes on from
    there.  Arrival order and exact repeats have no effect on the intervals.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 1024, fold_every: int = 100):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bucket = F.pmod(F.xxhash64("lead_id"), F.lit(buckets)).cast("int")
        keys = [BUCKET, "lead_id", "date_modif"]
        self.changes = BatchTotals(f"{self.root}/changes", keys, {"version": "max"}, fold_every, BUCKET)
        self.intervals = BatchTotals(f"{self.root}/intervals", list(INTERVALS), {COPIES: "sum"}, fold_every)

    def apply(self, batch_id: int, raw: DataFrame) -> None:
        """Take in one batch of raw changes."""
        staged = stage_lead_changes(raw)
        staged.quarantine.write.mode("overwrite").parquet(f"{self.root}/quarantine/{BATCH}={batch_id}")
        arrived = staged.rows.withColumn(BUCKET, self.bucket)
        keys = self.changes.keys
        self.changes.write_batch(arrived.groupBy(*keys).agg(F.max("version").alias("version")), batch_id)

        new = self.changes.batch(self.spark, batch_id)
        # At most one value per bucket comes back, however large the batch.
        touched = [row[0] for row in new.select(BUCKET).distinct().collect()]
        stored = self.changes.current(self.spark, before=batch_id).filter(F.col(BUCKET).isin(touched))
        leads = new.select("lead_id").distinct()
        before = TableStore(self.spark).materialize(stored.join(leads, "lead_id", "left_semi").select(*keys, "version"))
        after = before.unionByName(new).groupBy(*keys).agg(F.max("version").alias("version"))
        both = after.withColumn(COPIES, F.lit(1)).unionByName(before.withColumn(COPIES, F.lit(-1)))
        signed = valid_intervals(both, (COPIES,))
        changed = signed.groupBy(*INTERVALS).agg(F.sum(COPIES).alias(COPIES)).filter(F.col(COPIES) != 0)
        self.intervals.write_batch(changed, batch_id)

    def start(self, stream: DataFrame, checkpoint: str, trigger: dict) -> StreamingQuery:
        """Apply the changes of a stream as they arrive; a restart on the same checkpoint goes on where it stopped."""
        return (
            stream.writeStream.option("checkpointLocation", checkpoint)
            .trigger(**trigger)
            .foreachBatch(lambda batch, batch_id: self.apply(batch_id, batch))
            .start()
        )

    def current(self) -> DataFrame:
        """The intervals after all batches."""
        return self.intervals.current(self.spark).filter(F.col(COPIES) > 0).select(*INTERVALS)

    def quarantine(self) -> DataFrame:
        """Raw rows that name no lead or no moment, with the columns at fault."""
        return appended(self.spark, f"{self.root}/quarantine")

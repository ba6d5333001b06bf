"""Approximate aggregates and reproducible sampling over the staged tables.

Sketches keep the shuffled state small and fixed per group: HyperLogLog
for distinct counts, Greenwald-Khanna summaries for quantiles.  Both merge
map-side, so a rep with a tenth of all calls costs one sketch, not a tenth
of the data, in the final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmfunnel.functions.parsing import is_blank
from crmfunnel.operators.marts import is_connected


def approx_distinct_leads_per_rep(calls: DataFrame, precision: int = 14) -> DataFrame:
    """Estimated distinct leads called per rep, from HyperLogLog sketches of ``2**precision`` registers.

    The sketches are sparse while a rep has few leads, so small reps are
    counted almost exactly; at the default precision the standard error of
    large ones is below 1%.
    """
    sketch = F.hll_sketch_agg("lead_id", precision)
    return (
        calls.filter(F.col("commercial_id").isNotNull())
        .groupBy("commercial_id")
        .agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias("approx_distinct_leads"))
    )


def approx_duration_quantiles(calls: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of connected call durations per rep.

    ``percentile_approx`` keeps the rank error within ``n / accuracy``; the
    count is exact.
    """
    connected = calls.filter(
        is_connected() & F.col("duree_secondes").isNotNull() & F.col("commercial_id").isNotNull()
    )
    q = F.percentile_approx("duree_secondes", [0.5, 0.9], accuracy)
    return connected.groupBy("commercial_id").agg(F.count(F.lit(1)).alias("n_calls"), q.alias("_q")).select(
        "commercial_id", "n_calls", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def frequent_phones(raw_leads: DataFrame, min_share: float = 0.00075) -> DataFrame:
    """Phone numbers held by at least ``min_share`` of the lead rows that carry a phone.

    Placeholders such as ``00000000000`` show up here.  Counting is exact:
    the aggregation combines map-side, so even a value held by a third of
    all rows is shuffled as one partial count per task.  The number of rows
    with a phone is counted first (one scalar reaches the driver) and
    becomes the threshold.  The default share sits between the 0.05% that
    must never be reported and the 0.1% that must.
    """
    phones = raw_leads.filter(~is_blank("telephone")).select("telephone")
    total = phones.count()
    counts = phones.groupBy("telephone").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") >= F.lit(total * min_share)).select(
        "telephone", F.col("rows").cast("double").alias("approx_rows")
    )


# Coins are tossed for this many identical rows at a time.
COINS = 1024


def sampled_calls(calls: DataFrame, seed: int, fraction: float = 0.01) -> DataFrame:
    """A reproducible Bernoulli sample: each staged call row kept independently with ``fraction``.

    Identical rows are counted first, combined map-side, and each copy then
    gets its own coin: a hash of the seed, the row and the copy's number.  The
    sample depends only on the seed and the data, never on partitioning or
    task retries.
    """
    cols = [F.col(c) for c in calls.columns]
    counted = calls.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    first = F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"), F.lit(COINS).cast("long")))
    blocks = counted.select("*", first.alias("_first"))
    last = F.least(F.col("_n"), F.col("_first") + COINS - 1)
    heads = F.filter(
        F.sequence(F.col("_first"), last),
        lambda copy: F.pmod(F.xxhash64(F.lit(seed), *cols, copy), F.lit(1 << 52)) < F.lit(int(fraction * (1 << 52))),
    )
    return blocks.select(*calls.columns, F.explode(heads).alias("_copy")).drop("_copy")

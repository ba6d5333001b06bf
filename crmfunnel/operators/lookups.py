"""Reference resolution: keep a foreign key only when its parent exists.

A left join from child to parent that selects the parent's key turns an
invalid reference into NULL and repeats the child once per parent row that
holds the key (the raw tables enforce no key, and the repeat is part of the
staging contract).  Only the parent's key column is shuffled.

Every child row with a NULL key would hash to the same reducer.  Those rows
can never match, so they are spread over :data:`NULL_KEY_SPREAD` partitions
by a hash of their content before the shuffle.  Hot non-NULL keys (one lead
holding a large share of calls) are split by adaptive execution's skew-join
handling, which can split the child side of a left outer join, and a parent
side measured small at run time is broadcast instead of shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NULL_KEY_SPREAD = 64


def resolve_reference(df: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """``df`` with ``key`` nulled where no parent row has it, repeated once per matching parent row."""
    # The parent side's bucket is always 0.  It is written as an expression of
    # the key rather than a literal so that it stays a join key, and the
    # shuffle hashes on (key, bucket) for both sides.
    keys = (
        parent.select(F.col(parent_key).alias("_ref_key"))
        .filter(F.col("_ref_key").isNotNull())
        .withColumn("_ref_bucket", F.pmod(F.xxhash64("_ref_key"), F.lit(1)))
    )
    spread = F.when(
        F.col(key).isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(NULL_KEY_SPREAD))
    ).otherwise(F.lit(0))
    child = df.withColumn("_ref_bucket_child", spread)
    joined = child.join(
        keys,
        (F.col(key) == F.col("_ref_key")) & (F.col("_ref_bucket_child") == F.col("_ref_bucket")),
        "left",
    )
    return joined.withColumn(key, F.col("_ref_key")).select(*df.columns)


def without_parent(df: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` equals no non-NULL parent key, rows with a NULL key included.

    An anti join, with the NULL-key rows (which always survive) spread over
    :data:`NULL_KEY_SPREAD` partitions instead of hashed onto one reducer.
    """
    keys = (
        parent.select(F.col(parent_key).alias("_ref_key"))
        .filter(F.col("_ref_key").isNotNull())
        .distinct()
        .withColumn("_ref_bucket", F.pmod(F.xxhash64("_ref_key"), F.lit(1)))
    )
    spread = F.when(
        F.col(key).isNull(), F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(NULL_KEY_SPREAD))
    ).otherwise(F.lit(0))
    child = df.withColumn("_ref_bucket_child", spread)
    cond = (F.col(key) == F.col("_ref_key")) & (F.col("_ref_bucket_child") == F.col("_ref_bucket"))
    return child.join(keys, cond, "left_anti").select(*df.columns)

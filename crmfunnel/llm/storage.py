"""Shared-storage helpers: every intermediate result lives where all executors can read it."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from crmfunnel.session import checkpoint_root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new path under the session's shared checkpoint folder; nothing is created yet."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` computed once, written as Parquet to the shared folder and read back, which cuts its lineage."""
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")

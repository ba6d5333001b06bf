"""Reading the four raw CRM tables, from Parquet or from the ';'-separated exports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crmfunnel.schemas import RAW_COLUMNS, RAW_TABLES, raw_schema

CORRUPT_COLUMN = "_corrupt_record"
# Stands for "no value" while parsing CSV, so that an unquoted empty field
# reads as NULL and a quoted empty field ("") stays the empty string.
_NULL_SENTINEL = "\u0001"


@dataclass(frozen=True)
class RawTables:
    """The four raw tables, every column a nullable string."""

    commerciaux: DataFrame
    leads: DataFrame
    appels: DataFrame
    contrats: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in RAW_TABLES}


def read_raw_table(spark: SparkSession, directory: str, table: str) -> DataFrame:
    """One raw table stored as ``<directory>/<table>.parquet``, read with its all-text schema."""
    df = spark.read.schema(raw_schema(table)).parquet(f"{directory.rstrip('/')}/{table}.parquet")
    return df.select(*RAW_COLUMNS[table])


def read_raw_tables(spark: SparkSession, directory: str) -> RawTables:
    """All four raw tables from one directory of Parquet files."""
    return RawTables(**{t: read_raw_table(spark, directory, t) for t in RAW_TABLES})


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files as text in ``record``, without the header of each file.

    Large files are read by many tasks.  A line break inside quotes does not
    end a record, and whether a line starts inside quotes depends on all
    quotes before it.  So each block of a file counts its own, a small table
    with one row per block carries the counts from block to block, and only
    records that span lines are put together again.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .text(path)
        .select(
            "value",
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            (F.length("value") - F.length(F.translate("value", '"', ""))).alias("quotes"),
        )
    )
    in_block = Window.partitionBy("file", "block").orderBy("line")
    earlier = (Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("quotes").over(in_block.rowsBetween(*earlier)), F.lit(0)) % 2
    lines = lines.withColumn("before", before)

    in_file = Window.partitionBy("file").orderBy("block")
    blocks = (
        lines.groupBy("file", "block")
        .agg(
            (F.sum("quotes") % 2).alias("odd"),
            F.min("line").alias("first"),
            F.array(*[F.max(F.when(F.col("before") == p, F.col("line"))) for p in (0, 1)]).alias("lasts"),
        )
        .withColumn("carried", F.coalesce(F.sum("odd").over(in_file.rowsBetween(*earlier)), F.lit(0)) % 2)
        .withColumn("last", F.get("lasts", F.col("carried").cast("int")))
        .select(
            "file",
            "block",
            "carried",
            F.first("first").over(in_file).alias("header"),
            F.last("last", ignorenulls=True).over(in_file.rowsBetween(*earlier)).alias("unfinished"),
        )
    )
    starts = F.when(F.col("before") == F.col("carried"), F.col("line"))
    record = F.coalesce(F.last(starts, ignorenulls=True).over(in_block), F.col("unfinished"))
    lines = lines.join(blocks, ["file", "block"]).withColumn("start", record).filter(F.col("start") != F.col("header"))

    whole = (F.col("start") == F.col("line")) & (F.col("quotes") % 2 == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    spanning = lines.filter(~whole).groupBy("file", "start").agg(F.array_join(parts["value"], "\n").alias("record"))
    records = lines.filter(whole).select(F.col("value").alias("record")).union(spanning.select("record"))
    return records.select(F.regexp_replace("record", r"\r\z", "").alias("record"))


def read_raw_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A ';'-separated UTF-8 export, or a folder of them, each with one header line, as raw text.

    Columns bind by position to the table's known names.  An unquoted empty
    field is NULL and a quoted empty field is ``''``; quoted fields may hold
    ``;``, doubled quotes and line breaks.  The result carries an extra
    ``_corrupt_record`` column that is non-NULL on rows whose field count is
    wrong, blank lines included, so the caller can refuse the load (see
    :func:`crmfunnel.plans.refresh.load_raw_exports`).
    """
    columns = [*RAW_COLUMNS[table], CORRUPT_COLUMN]
    options = {
        "sep": ";",
        "quote": '"',
        "escape": '"',
        "nullValue": _NULL_SENTINEL,
        "mode": "PERMISSIVE",
        "columnNameOfCorruptRecord": CORRUPT_COLUMN,
    }
    parsed = F.from_csv("record", ", ".join(f"`{c}` string" for c in columns), options)
    # The parser skips a blank line, which is a row without its fields.
    ragged = F.when(F.col("record") == "", F.col("record")).otherwise(F.col(f"row.{CORRUPT_COLUMN}"))
    rows = read_records(spark, path).withColumn("row", parsed)
    return rows.select(*[f"row.{c}" for c in RAW_COLUMNS[table]], ragged.alias(CORRUPT_COLUMN))

"""Calling sessions equal their reference SQL in any order of arrival, across a restart."""

from __future__ import annotations

import duckdb
import pytest
from pyspark.sql import functions as F

from crmfunnel.schemas import raw_schema
from crmfunnel.sources.raw import read_raw_table
from crmfunnel.streaming.sessions import CALLING_SESSIONS_SQL, CallingSessions
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("scale", ["odd"])
def test_sessions_in_any_order(spark, scale, tmp_path):
    calls = read_raw_table(spark, data_dir(scale), "appels")
    parts = calls.withColumn("part", F.pmod(F.xxhash64("appel_id", F.lit(3)), F.lit(3)))
    for batch_id, part in enumerate((2, 0, 1, 1)):
        arrived = parts.filter(F.col("part") == part).drop("part")
        CallingSessions(spark, str(tmp_path), fold_every=2).apply(min(batch_id, 2), arrived)
    assert_same(CallingSessions(spark, str(tmp_path)).current(), duck(data_dir(scale)), CALLING_SESSIONS_SQL)


def test_late_call_joins_two_sessions(spark, tmp_path):
    # Made-up calls: (id, minute of the day); call 4 is told with two times.
    batches = [[(1, 0), (2, 59), (4, 200)], [(3, 29), (3, 29), (4, 229), (5, 259)], [(6, 89), (None, 5), (7, 300)], []]
    columns = raw_schema("appels").fieldNames()
    so_far, sessions = [], CallingSessions(spark, str(tmp_path / "state"))
    stream = spark.readStream.schema(raw_schema("appels")).parquet(f"{tmp_path}/arrivals/*")
    for batch_id, batch in enumerate(batches):
        rows = []
        for call, m in batch:
            told = {"appel_id": call and str(call), "commercial_id": "1", "date_appel": f"2025-01-01 {m // 60:02d}:{m % 60:02d}:00"}
            rows.append(tuple(told.get(c) for c in columns))
        so_far += rows
        spark.createDataFrame(rows, raw_schema("appels")).coalesce(1).write.parquet(f"{tmp_path}/arrivals/{batch_id}")
        sessions.start(stream, f"{tmp_path}/checkpoint", {"availableNow": True}).awaitTermination()
        con = duckdb.connect()
        con.execute(f"CREATE TABLE appels ({', '.join(f'{c} VARCHAR' for c in columns)})")
        con.executemany(f"INSERT INTO appels VALUES ({', '.join('?' * len(columns))})", so_far)
        assert_same(sessions.current(), con, CALLING_SESSIONS_SQL)
    assert sessions.current().count() == 3

"""The attribute history equals its reference SQL whatever the order in which changes arrive."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from crmfunnel.operators.attribute_history import LEAD_ATTRIBUTE_HISTORY_SQL, attributes_at
from crmfunnel.sources.raw import read_raw_table
from crmfunnel.streaming.attribute_history import LeadAttributeHistory
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CHANGES = "modif_id string, lead_id string, date_modif string, source string, commercial_assigne_id string"


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_arrivals_in_any_order(spark, scale, tmp_path):
    raw = read_raw_table(spark, data_dir(scale), "leads_historique")
    parts = raw.withColumn("part", F.pmod(F.xxhash64("modif_id", F.lit(7)), F.lit(3)))
    for batch_id, part in enumerate((2, 0, 1)):
        history = LeadAttributeHistory(spark, str(tmp_path), fold_every=2)
        history.apply(batch_id, parts.filter(F.col("part") == part).drop("part"))
    history.apply(2, parts.filter("part = 1").drop("part"))  # the last batch runs again
    assert_same(history.current(), duck(data_dir(scale)), LEAD_ATTRIBUTE_HISTORY_SQL)


def _day(d):
    return f"2025-01-{d:02d} 00:00:00"


def test_late_change_splits_an_interval(spark, tmp_path):
    history = LeadAttributeHistory(spark, str(tmp_path))

    def apply(batch_id, *rows):
        history.apply(batch_id, spark.createDataFrame(rows, CHANGES))
        return sorted((r.valid_from.day, r.valid_to and r.valid_to.day, r.source) for r in history.current().collect())

    assert apply(0, ("1", "5", _day(1), "Salon", None), ("2", " 5", _day(20), "Facebook", None)) == [
        (1, 20, "Salon"),
        (20, None, "Facebook"),
    ]
    assert apply(1, ("3", "5", _day(10), "Site Web", None), ("4", "x", _day(10), "Salon", None), ("5", "5", "", "", "")) == [
        (1, 10, "Salon"),
        (10, 20, "Site Web"),
        (20, None, "Facebook"),
    ]
    # The latest change id of a moment counts, and equal neighbours are one interval again.
    assert apply(2, ("6", "5", _day(10), "Salon", None), ("0", "5", _day(20), "Salon", None)) == [
        (1, 20, "Salon"),
        (20, None, "Facebook"),
    ]
    assert {tuple(r.rejected_columns) for r in history.quarantine().collect()} == {("lead_id",), ("date_modif",)}
    assert [r.source for r in attributes_at(history.current(), dt.datetime(2025, 1, 19, 23)).collect()] == ["Salon"]
    assert attributes_at(history.current(), dt.datetime(2024, 12, 31)).count() == 0


def test_one_lead_with_very_many_changes(spark, tmp_path):
    rng = random.Random(4)
    rows = []
    for k in range(3_000):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(hours=rng.randrange(15_000))
        rows.append((str(k), "1" if k % 3 == 0 else str(k), at.isoformat(sep=" "), rng.choice(["a", "b", None, ""]), "4"))
    history = LeadAttributeHistory(spark, str(tmp_path))
    for batch_id in range(2):
        history.apply(batch_id, spark.createDataFrame(rows[batch_id::2], CHANGES))
    at = {}
    for k, lead, time, source, _ in rows:
        if lead == "1":
            at[time] = max(at.get(time, (-1, "")), (int(k), source), key=lambda v: v[0])
    runs = []
    for time in sorted(at):
        if not runs or runs[-1][1] != at[time][1]:
            runs.append((time, at[time][1]))
    want = [(a[0], b and b[0], a[1]) for a, b in zip(runs, [*runs[1:], None])]
    got = history.current().filter("lead_id = 1").orderBy("valid_from").collect()
    assert [(str(r.valid_from), r.valid_to and str(r.valid_to), r.source) for r in got] == want

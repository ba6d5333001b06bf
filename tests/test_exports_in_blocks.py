"""Exports are read by several tasks and still give every cell exactly."""

from __future__ import annotations

import random

import pytest

from crmfunnel.schemas import RAW_COLUMNS
from crmfunnel.sources.raw import CORRUPT_COLUMN, read_raw_csv


def _field(value: str | None) -> str:
    return "" if value is None else '"' + value.replace('"', '""') + '"'


@pytest.mark.parametrize("block", ["64b", "1000b", "1g"])
def test_cells_survive_any_split(spark, tmp_path, block):
    # Made-up cells, full of the characters that matter to the format.
    draw = random.Random(4)
    cells = [None, "", " ", "plain", "é;è", '"', 'a "b"', "two\nlines", '\n"\n;', "x" * 90]
    rows = [tuple(draw.choice(cells) for _ in range(2)) for _ in range(400)]
    rows = [(str(n), *row) for n, row in enumerate(rows)]
    for part in range(2):
        lines = [";".join(RAW_COLUMNS["commerciaux"]), *[";".join(map(_field, row)) for row in rows[part::2]]]
        (tmp_path / f"part-{part}.csv").write_text("\n".join(lines) + "\n", encoding="utf-8")
    settings = {"spark.sql.files.maxPartitionBytes": block, "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        found = read_raw_csv(spark, str(tmp_path), "commerciaux").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert all(row[CORRUPT_COLUMN] is None for row in found)
    assert sorted(map(repr, (tuple(row)[:3] for row in found))) == sorted(map(repr, rows))

"""Matches of contracts and calls equal their reference SQL whichever side arrives first."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from crmfunnel.schemas import raw_schema
from crmfunnel.sources.raw import read_raw_table
from crmfunnel.streaming.contract_matches import (
    CONTRACT_CALL_MATCHES_SQL,
    CONTRACTS_WITHOUT_CALL_SQL,
    ContractMatches,
    both_streams,
)
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("first", ["contrats", "appels"])
def test_either_side_may_run_ahead(spark, tmp_path, first):
    directory = data_dir("odd")
    tables = {t: read_raw_table(spark, directory, t) for t in ("contrats", "appels")}
    half = F.pmod(F.xxhash64("lead_id"), F.lit(2))
    ahead = {t: df.filter(half == 0) if t == first else df.limit(0) for t, df in tables.items()}
    # Half of one side comes first, then everything, which repeats that half, and then the last batch again.
    for batch_id, part in ((0, ahead), (1, tables), (1, tables)):
        matches = ContractMatches(spark, str(tmp_path), fold_every=1)
        matches.apply(batch_id, both_streams(part["contrats"], part["appels"]))
    assert_same(matches.matches(), duck(directory), CONTRACT_CALL_MATCHES_SQL)
    assert_same(matches.without_call(), duck(directory), CONTRACTS_WITHOUT_CALL_SQL)


def test_late_call_and_restart(spark, tmp_path):
    """Made-up rows: a contract waits for its call, which arrives after a stop."""

    def land(table, number, **cells):
        row = tuple(cells.get(c) for c in raw_schema(table).fieldNames())
        spark.createDataFrame([row], raw_schema(table)).coalesce(1).write.parquet(f"{tmp_path}/{table}/{number}")

    def run():
        sides = [spark.readStream.schema(raw_schema(t)).parquet(f"{tmp_path}/{t}/*") for t in ("contrats", "appels")]
        matches = ContractMatches(spark, f"{tmp_path}/state")
        matches.start(both_streams(*sides), f"{tmp_path}/checkpoint", {"availableNow": True}).awaitTermination()
        return [r.appel_id for r in matches.matches().collect()], matches.without_call().count()

    land("contrats", 1, contrat_id="1", lead_id="5", date_signature="2025-03-31")
    land("appels", 1, appel_id="1", lead_id="5", date_appel="2025-02-28 23:59:59", statut="connected")
    assert run() == ([], 1)
    land("appels", 2, appel_id=" 2", lead_id="05", date_appel="2025-03-01 00:00:00", statut="connected")
    assert run() == ([2], 0)
    land("appels", 3, appel_id="2", lead_id="5", date_appel="2025-03-01 00:00:00", statut="connected")
    land("contrats", 3, contrat_id="1", lead_id="5", date_signature="2025-03-31")
    assert run() == ([2], 0)

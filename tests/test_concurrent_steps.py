"""Steps that do not need each other run at once: each waits here until another has begun."""

from __future__ import annotations

import threading

from crmfunnel.plans import jobs, refresh
from crmfunnel.sources.raw import read_raw_tables
from crmfunnel.sources.store import TableStore


def test_audits_run_at_once(spark, small_dir, tmp_path):
    both = threading.Barrier(2, timeout=60)

    class Waiting(TableStore):
        def write(self, df, layer, name):
            both.wait()
            return super().write(df, layer, name)

    counts = refresh.audit_refresh(spark, read_raw_tables(spark, small_dir), Waiting(spark, str(tmp_path)))
    assert [r.audit for r in counts.collect()] == list(refresh.AUDITS)


def test_tables_are_stored_at_once():
    both = threading.Barrier(2, timeout=60)

    class Waiting:
        def materialize(self, table):
            both.wait()
            return table

    assert jobs._materialized_at_once(Waiting(), "calls", "contracts") == ["calls", "contracts"]

"""Merged leads keep every call and contract; pseudonyms keep what is equal equal."""

from __future__ import annotations

import hashlib
import hmac

import pytest
from pyspark.sql import functions as F
from crmfunnel.operators.pseudonyms import pseudonymise
from crmfunnel.plans import jobs
from crmfunnel.sources.store import TableStore
from tests.conftest import data_dir
from tests.handcase import hand_tables


def _stored(raw, folder) -> str:
    for name, df in raw.as_dict().items():
        df.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_leads_sharing_a_phone_become_one(spark, tmp_path):
    merged = {r.lead_id: r for r in jobs.merge_duplicate_leads(spark, _stored(hand_tables(spark), tmp_path)).collect()}
    assert set(merged) == {9, 11, 12}
    one = merged[9]
    assert (one.merged_ids, one.prenom, one.email, one.commercial_assigne_id) == (2, "Bob", "a10@example.test", 1)
    assert (one.calls, one.active_contracts) == (4, 2)
    assert (merged[12].calls, merged[12].active_contracts) == (0, 0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_merging_loses_nothing(spark, scale):
    merged = jobs.merge_duplicate_leads(spark, data_dir(scale))
    staged = jobs.stage_leads(spark, data_dir(scale)).filter("lead_id IS NOT NULL").select("lead_id").distinct().count()
    assert merged.agg(F.sum("merged_ids")).first()[0] == staged
    assert merged.count() == merged.select("lead_id").distinct().count()
    store = TableStore(spark)
    for table in ("appels", "contrats"):
        assert store.read("merged", table).join(merged, "lead_id", "left_anti").isEmpty()


def test_pseudonyms_are_keyed_hashes(spark):
    raw, secret = hand_tables(spark), b"made-up test secret"
    masked = pseudonymise(raw, secret)
    want = {hmac.new(secret, r.email.encode(), hashlib.sha256).hexdigest() for r in raw.leads.collect()}
    assert {r.email for r in masked.leads.collect()} == want
    assert {r.email for r in pseudonymise(raw, b"another").leads.collect()}.isdisjoint(want)
    assert "made-up" not in masked.leads._jdf.queryExecution().toString()

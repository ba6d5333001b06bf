"""Identity clusters equal the connected components found by a plain union-find."""

from __future__ import annotations

from crmfunnel.operators.identity import MAX_LEADS_PER_VALUE, contact_links, lead_identity_clusters
from crmfunnel.operators.staging import stage_all
from crmfunnel.sources.raw import read_raw_tables


def _union_find(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for lead, phone, email in rows:
        parent.setdefault(lead, lead)
        for kind, value in (("p", (phone or "").strip()), ("e", (email or "").strip().lower())):
            if value:
                by_value.setdefault((kind, value), set()).add(lead)
    for leads in by_value.values():
        if len(leads) > MAX_LEADS_PER_VALUE:
            continue
        leads = sorted(leads)
        for other in leads[1:]:
            a, b = find(leads[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = {}
    for lead in parent:
        members.setdefault(find(lead), []).append(lead)
    return {lead: (min(m), len(m)) for m in members.values() for lead in m}


def test_chain_links_transitively(spark):
    # Made-up leads: 1-2 share a phone, 2-3 an email (differing in case and spaces), 4 is alone.
    rows = [(1, "331", "x@a.test"), (2, "331", " Y@a.test"), (3, "339", "y@a.test "), (4, "", None)]
    df = spark.createDataFrame(rows, "lead_id long, telephone string, email string")
    got = {r.lead_id: (r.cluster_id, r.cluster_size) for r in lead_identity_clusters(df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1)}


def test_only_shared_values_link(spark):
    # Made-up leads: 1, 2 and 3 share a phone; nobody shares an email; 4 is alone; the last has no id.
    rows = [(2, "331", "b@a.test"), (3, "331", "c@a.test"), (1, " 331", "a@a.test"), (4, "334", "d@a.test"), (None, "334", "")]
    df = spark.createDataFrame(rows, "lead_id long, telephone string, email string")
    assert sorted(tuple(r) for r in contact_links(df).collect()) == [(2, 1), (3, 1)]
    assert contact_links(df, max_leads_per_value=2).isEmpty()
    clusters = {tuple(r) for r in lead_identity_clusters(df).collect()}
    assert clusters == {(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)}


def test_matches_union_find_on_test_tables(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    leads = stage_all(raw.commerciaux, raw.leads, raw.appels, raw.contrats).leads.rows
    rows = [(r.lead_id, r.telephone, r.email) for r in leads.select("lead_id", "telephone", "email").collect()]
    want = _union_find(rows)
    got = {r.lead_id: (r.cluster_id, r.cluster_size) for r in lead_identity_clusters(leads).collect()}
    assert got == want
